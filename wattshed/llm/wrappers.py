"""Wrapper induction with union-free regular expressions over tags and text (Crescenzi, Mecca and Merialdo, 2001).

A page is a wrapper that matches only itself. Aligning two wrappers generalises them: mismatched text becomes a slot,
unmatched terms that repeat their neighbours become a repeated group, and other unmatched terms become optional.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from heapq import merge
from operator import add, attrgetter

import numpy as np

TEXT = "#text"

# Maximum group length to check for tandem repeats.
_MAX_GROUP = 4
# Minimum number of similar adjacent records in a list. Two could just be an article and its teaser.
_LIST_RECORDS = 3

Tally = Callable[[int, int], int]


@dataclass
class Term:
    """An element with its child terms, or a text node, plus the statistics observed at its position.

    A ``joined`` term continues the previous term's repeated group. A text node is a slot when its ``digest`` is None.
    ``blocks`` holds the indices of the current page's text blocks at this position and is never serialised.
    """

    label: str
    body: list["Term"]
    chars: int = 0
    link_chars: int = 0
    digest: int | None = None
    pages: int = 1
    count: int = 1
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    blocks: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The label without its class names."""
        return self.label.partition(".")[0]

    def size(self) -> int:
        """Return the number of terms in this subtree, including the root."""
        return 1 + sum(term.size() for term in self.body)

    def expression(self) -> str:
        """Render the body as a regular expression, with ``text`` for a constant and ``#slot`` for a slot."""
        parts = []
        for term, next_term in zip(self.body, [*self.body[1:], None]):
            if term.label == TEXT:
                part = "#slot" if term.digest is None else "text"
            else:
                part = f"<{term.label}>{term.expression()}</{term.tag}>"
            part = f"({part})?" if term.optional else part
            opens_group = not term.joined
            closes_group = not (next_term and next_term.joined)
            parts.append(
                "(" * opens_group + part + ")+" * closes_group
                if term.repeated
                else part
            )
        return "".join(parts)


def wrapper_to_json(wrapper: Term) -> str:
    """Serialise a wrapper to JSON."""

    def to_list(term: Term) -> list:
        stats = term.chars, term.link_chars, term.digest, term.pages, term.count
        return [
            term.label,
            list(map(to_list, term.body)),
            *stats,
            *map(int, (term.optional, term.repeated, term.joined)),
        ]

    return json.dumps(to_list(wrapper), separators=(",", ":"))


def load(stored: str) -> Term:
    """Deserialise a wrapper from JSON."""

    def from_list(values: list) -> Term:
        return Term(values[0], list(map(from_list, values[1])), *values[2:])

    return from_list(json.loads(stored))


def generalise(wrapper: Term, other: Term, tally: Tally = add) -> Term:
    """Generalise ``wrapper`` in place to match everything ``other`` does. ``other`` must not be reused afterwards.

    ``tally`` combines the page counts. Pass ``max`` when both terms come from the same page.
    """
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.count += other.count
    wrapper.pages = tally(wrapper.pages, other.pages)
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.joined |= other.joined
    wrapper.blocks += other.blocks
    if wrapper.digest != other.digest:
        wrapper.digest = None
    if wrapper.body or other.body:
        wrapper.body = _align(wrapper.body, other.body, tally)
    return wrapper


def build_repeated_group(terms: Iterable[Term], tally: Tally = max) -> list[Term]:
    """Merge terms, given in any order, into a single repeated group with one term per label."""
    by_label: dict[str, Term] = {}
    for term in terms:
        if by_label.setdefault(term.label, term) is not term:
            generalise(by_label[term.label], term, tally)
    group = [by_label[label] for label in sorted(by_label)]
    for index, term in enumerate(group):
        term.repeated, term.joined, term.optional = True, index > 0, len(group) > 1
    return group


def _extract_features(term: Term, with_texts: bool, path: str = "") -> set:
    path = f"{path}/{term.label}"
    features = (
        {path, (path, term.digest)}
        if with_texts and term.digest is not None
        else {path}
    )
    return features.union(
        *(_extract_features(child, with_texts, path) for child in term.body)
    )


def _jaccard_similarity(one: Term, other: Term, with_texts: bool = False) -> float:
    features = _extract_features(one, with_texts)
    other_features = _extract_features(other, with_texts)
    return len(features & other_features) / len(features | other_features)


def _is_similar(one: Term, other: Term) -> bool:
    return one.label == other.label and _jaccard_similarity(one, other) > 0.5


def _find_best_alignment(left: list[Term], right: list[Term]) -> list[tuple[int, int]]:
    """Return the order-preserving matching of equal labels that maximises similarity in structure and constant text.

    Scoring is vectorised over the right terms, and only two bits per pair are stored for the traceback.
    """
    common_labels = {term.label for term in left} & {term.label for term in right}
    postings = defaultdict(list)
    right_sizes = np.zeros(len(right))
    for j, right_term in enumerate(right):
        if right_term.label in common_labels:
            right_sizes[j] = len(
                features := _extract_features(right_term, with_texts=True)
            )
            for feature in features:
                postings[feature].append(j)
    inverted_index = {
        feature: np.array(indices) for feature, indices in postings.items()
    }

    scores, traceback_bits = np.zeros(len(right) + 1), []
    for i, left_term in enumerate(left):
        if left_term.label in common_labels:
            features = _extract_features(left_term, with_texts=True)
            indices = np.concatenate(
                [
                    inverted_index[feature]
                    for feature in features
                    if feature in inverted_index
                ]
            )
            overlap = np.bincount(indices, minlength=len(right))
            match_scores = np.where(
                overlap,
                scores[:-1] + 0.1 + overlap / (len(features) + right_sizes - overlap),
                0,
            )
            prev_scores, scores = scores, np.zeros(len(scores))
            np.maximum.accumulate(
                np.maximum(match_scores, prev_scores[1:]), out=scores[1:]
            )
            traceback_bits.append(
                (
                    i,
                    *(
                        np.packbits(scores[1:] > gap_scores).tobytes()
                        for gap_scores in (prev_scores[1:], scores[:-1])
                    ),
                )
            )

    pairs, j = [], len(right) - 1
    for i, needs_left, needs_right in reversed(traceback_bits):
        while j >= 0 and needs_left[j // 8] & (mask := 128 >> j % 8):
            is_match = needs_right[j // 8] & mask
            j -= 1
            if is_match:
                pairs.append((i, j + 1))
                break
    return pairs[::-1]


def _excess_slot_chars(term: Term) -> int:
    """Return the number of slot characters minus the number of constant text characters in a subtree."""
    return (term.chars if term.digest is None else -term.chars) + sum(
        map(_excess_slot_chars, term.body)
    )


def collapse_repeated_records(terms: list[Term]) -> list[Term]:
    """Collapse each run of similar adjacent records into one repeated term if its length or most of its text varies.

    A record is a term with multiple children, such as a comment with an author and a body. Runs that never vary are
    left unchanged, because merging them would turn the template's constant text into slots.
    """
    runs: list[list[Term]] = []
    for prev, term in zip([None, *terms], terms):
        if (
            prev
            and not term.joined
            and min(len(prev.body), len(term.body)) > 1
            and _is_similar(prev, term)
        ):
            runs[-1].append(term)
        else:
            runs.append([term])
    for run in runs:
        if len(run) >= _LIST_RECORDS and (
            any(term.repeated for term in run)
            or all(_excess_slot_chars(term) > 0 for term in run)
        ):
            for repeat in run[1:]:
                generalise(run[0], repeat, max)
            run[0].repeated = True
            del run[1:]
    return [term for run in runs for term in run]


def _collapse_tandem_repeat(terms: list[Term], is_unmatched: list[bool]) -> None:
    """Merge two similar trailing runs into one repeated group, in place, if either run is entirely unmatched."""
    for width in range(1, min(_MAX_GROUP, len(terms) // 2) + 1):
        first = slice(-2 * width, -width)
        second = slice(-width, None)
        if (all(is_unmatched[first]) or all(is_unmatched[second])) and all(
            map(_is_similar, terms[first], terms[second])
        ):
            for index, (term, repeat) in enumerate(zip(terms[first], terms[second])):
                generalise(term, repeat, max)
                term.repeated, term.joined = True, term.joined or index > 0
            is_unmatched[first] = map(min, is_unmatched[first], is_unmatched[second])
            del terms[second], is_unmatched[second]
            return


def _align(left: list[Term], right: list[Term], tally: Tally) -> list[Term]:
    labels = [term.label for term in left]
    if labels == [term.label for term in right] and (
        len(set(labels)) == len(labels) or all(map(_is_similar, left, right))
    ):
        return [
            generalise(left_term, right_term, tally)
            for left_term, right_term in zip(left, right)
        ]

    terms: list[Term] = []
    is_unmatched: list[bool] = []

    def append_term(term: Term, unmatched: bool) -> None:
        terms.append(term)
        is_unmatched.append(unmatched)
        _collapse_tandem_repeat(terms, is_unmatched)

    next_left = next_right = 0
    for i, j in [*_find_best_alignment(left, right), (len(left), len(right))]:
        # Merge by label so a host's layouts get the same order regardless of input order and can be aligned later.
        for term in merge(
            left[next_left:i], right[next_right:j], key=attrgetter("label")
        ):
            append_term(term, True)
        if i < len(left):
            append_term(generalise(left[i], right[j], tally), False)
        next_left, next_right = i + 1, j + 1
    for index, term in enumerate(terms):
        term.optional |= is_unmatched[index]
        term.joined &= index > 0 and terms[index - 1].repeated
    return collapse_repeated_records(terms)
