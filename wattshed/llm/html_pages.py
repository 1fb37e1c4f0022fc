"""Parse an HTML page into a wrapper tree and identify the wrapper slots that contain the article."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from zlib import crc32

from wattshed.llm.wrappers import TEXT, Term, build_repeated_group

# Block elements that can appear in any order in body text, and those used for page layout.
PROSE_TAGS = frozenset(
    [
        TEXT,
        *"p h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure tr option".split(),
    ]
)
LAYOUT_TAGS = frozenset(
    "h1 div section article main center table caption thead tbody tfoot td th figcaption address details summary "
    "fieldset hgroup".split()
)
# Tags and class, id or role keywords that identify page chrome (the boilerplate around an article).
CHROME_TAGS = frozenset(
    "nav header footer aside menu dialog form button select".split()
)
ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
CHROME_WORDS = ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer header "
    "hidden masthead menu modal nav navbar navigation newsletter notice pagination popup related replies share "
    "sidebar social subscribe widget".split()
)
# ARIA roles for notices and controls. Not matched against class names, where these words may indicate content.
WIDGET_ROLES = frozenset("alert alertdialog dialog menubar search toolbar".split())
# Class name prefixes that describe an element's features or topic rather than its type: 'has-sidebar', 'tag-cookies'.
MODIFIER_WORDS = frozenset("category has no overflow tag with without".split())

_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | CHROME_TAGS
_ARTICLE_TAGS = ("article", "main")
_INLINE_BOX_TAGS = ("a", "ins", "label", "small", "span")
_REGION_TAGS = LAYOUT_TAGS - {"h1"} | {"form", "tr"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Elements whose depth and height both reach this limit are unwrapped into their parent to bound recursion.
_KEPT_LEVELS = 30

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|template|iframe|svg)(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CAMEL_CASE = re.compile(
    r"(?<![A-Za-z0-9])[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+|Ad)++(?![A-Za-z])"
)
_WORD = re.compile(r"(?<![a-z0-9])([a-z]++)[0-9]*+(?![a-z])")
_NOT_DISPLAYED = re.compile(r"(?i)display\s*:\s*none")

# Text is part of the template if it is constant across this many pages. The current page counts twice.
_TEMPLATE_PAGES = 3
_TEMPLATE_SHARE = 0.2
_TEMPLATE_WEIGHT = 0.05
_ARTICLE_WEIGHT = 4


def _split_name_words(name: str) -> list[str]:
    """Split a name like 'comment-list' or 'commentList' into words. Return [] for generated names and modifiers."""
    words = _WORD.findall(
        _CAMEL_CASE.sub(lambda match: re.sub("(?=[A-Z])", "-", match[0]), name).lower()
    )
    return [] if words[1:] and words[0] in MODIFIER_WORDS else words


def _extract_markers(tag: str, attributes: str) -> set[str]:
    """Return class, role and id words, plus widget and hidden markers. Heading ids are only anchors, so skip them."""
    if not attributes:
        return set()
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    marker_attrs = ("class", "role") if tag[-1].isdigit() else ("class", "role", "id")
    words = {
        word
        for attr in marker_attrs
        for name in values.get(attr, "").split()
        for word in _split_name_words(name)
    }
    if values.get("role", "").lower() in WIDGET_ROLES:
        words.add("widget")
    if "hidden" in values or _NOT_DISPLAYED.search(values.get("style", "")):
        words.add("hidden")
    return words


class Page:
    """A parsed page with ordered text ``blocks`` and a ``wrapper`` tree that references them. Accepts any string."""

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.wrapper = Term("page", [])
        self._open = [self.wrapper]
        self._tags = ["page"]
        self._heights = [0]
        self._unclosed: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = self._link_depth = 0
        self._muted_by: list[str] = []

        parts = _MARKUP.split(html)
        for text, tag, attributes in zip(
            parts[::4], [*parts[2::4], None], [*parts[3::4], None]
        ):
            if text and not self._muted_by:
                self._pieces.append(unescape(text))
                self._link_chars += len(text) if self._link_depth else 0
            if tag:
                self._read_tag(tag.lower(), attributes)
        self._end_block()
        while self._open:
            self._close()

    def _mute(self, tag: str, attributes: str) -> None:
        """Suppress text inside a hidden or ad inline element until the element or its enclosing block ends."""
        if not self._muted_by:
            if tag in _INLINE_BOX_TAGS and not _extract_markers(
                tag, attributes
            ).isdisjoint(("hidden", *ADVERT_WORDS)):
                self._muted_by.append(tag)
        elif tag == self._muted_by[0]:
            self._muted_by.append(tag)
        elif tag == f"/{self._muted_by[0]}":
            self._muted_by.pop()

    def _read_tag(self, tag: str, attributes: str) -> None:
        self._mute(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._open.append(
                Term(".".join([tag, *sorted(_extract_markers(tag, attributes))]), [])
            )
            self._tags.append(tag)
            self._heights.append(0)
            self._unclosed[tag] += 1
        elif tag in ("a", "/a"):
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag[0] == "/" and tag[1:] in _BLOCK_TAGS:
            self._end_block()
            remaining_open = max(0, self._unclosed[tag[1:]] - 1)
            while self._unclosed[tag[1:]] > remaining_open:
                self._close()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()

    def _end_block(self) -> None:
        self._muted_by.clear()
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                stats = (
                    len(text),
                    min(self._link_chars, len(text)),
                    crc32(text.encode()),
                )
                self._open[-1].body.append(
                    Term(TEXT, [], *stats, blocks=[len(self.blocks)])
                )
                self.blocks.append(text)
            self._pieces, self._link_chars = [], 0

    def _close(self) -> None:
        term = self._open.pop()
        height = self._heights.pop()
        self._unclosed[self._tags.pop()] -= 1
        if len(term.body) > 1:
            runs = [
                (is_prose, list(run))
                for is_prose, run in groupby(
                    term.body, lambda child: child.tag in PROSE_TAGS
                )
            ]
            term.body = [
                child
                for is_prose, run in runs
                for child in (
                    build_repeated_group(run) if is_prose and run[1:] else run
                )
            ]
        if term.body and self._open:
            self._open[-1].body += (
                _unwrap_element(term)
                if min(height, len(self._open)) >= _KEPT_LEVELS
                else [term]
            )
            self._heights[-1] = max(self._heights[-1], height + 1)
        if self._link_depth > len(self._open):
            self._link_depth = 0


def _iter_headlines(term: Term) -> Iterator[Term]:
    for child in term.body:
        if child.tag == "h1":
            yield from (text for text in child.body if text.blocks)
        elif child.tag not in ("nav", "footer", "aside"):
            yield from _iter_headlines(child)


def _iter_elements(term: Term) -> Iterator[Term]:
    yield term
    for child in term.body:
        if child.body and child.tag not in ("nav", "footer", "aside"):
            yield from _iter_elements(child)


def _is_chrome(term: Term) -> bool:
    """Check for page chrome. Forms and class names that wrap the article, like 'page fixed-header', are exempt."""
    tag, *words = term.label.split(".")
    if tag in CHROME_TAGS and tag != "form":
        return True
    has_chrome_word = not CHROME_WORDS.isdisjoint(words)
    if not has_chrome_word and tag != "form":
        return False
    # Comments and teasers often use <article> too, but have no headline.
    for element in _iter_elements(term):
        if element.tag == "main" or (
            element.tag == "article"
            and (not has_chrome_word or any(_iter_headlines(element)))
        ):
            return False
    return "header" in words or not any(_iter_headlines(term))


def _unwrap_element(term: Term) -> list[Term]:
    if _is_chrome(term):
        return []
    return (
        term.body if len(term.body) <= _KEPT_LEVELS else build_repeated_group(term.body)
    )


def _iter_filled_slots(term: Term) -> Iterator[Term]:
    if term.blocks:
        yield term
    for child in term.body:
        if not _is_chrome(child):
            yield from _iter_filled_slots(child)


def _count_same_layout_pages(wrapper: Term) -> int:
    """Count the pages that share the current page's layout, i.e. that have text in its longest varying slot."""
    # Duplicate pages also merge their paragraphs into a varying slot, but each contributes the same character count.
    varying_slots = [
        slot
        for slot in _iter_filled_slots(wrapper)
        if slot.digest is None and (slot.count == slot.pages or slot.chars % slot.pages)
    ]
    return max(
        varying_slots,
        key=lambda slot: (slot.chars - slot.link_chars) / slot.pages,
        default=wrapper,
    ).pages


def find_article_blocks(wrapper: Term) -> list[int]:
    """Return the sorted article block indices for the page most recently aligned with its host's wrapper.

    The article is the innermost element that contains most of the host's varying, non-link text. A repeated record,
    such as a comment, counts only once. Template text, link lists and chrome inside the article are excluded.
    """
    min_template_pages = max(
        _TEMPLATE_PAGES, _TEMPLATE_SHARE * _count_same_layout_pages(wrapper)
    )

    def is_template(slot: Term) -> bool:
        return slot.digest is not None and slot.pages >= min_template_pages

    def compute_weight(term: Term) -> float:
        if term.blocks:
            return (
                (term.chars - term.link_chars)
                / term.pages
                * (_TEMPLATE_WEIGHT if is_template(term) else 1)
            )
        if _is_chrome(term):
            return 0
        is_record = term.repeated and len(term.body) > 1 and term.tag != "section"
        total = sum(map(compute_weight, term.body)) * (
            term.pages / term.count if is_record else 1
        )
        return total * (
            _ARTICLE_WEIGHT if term.tag in _ARTICLE_TAGS and not term.repeated else 1
        )

    region = wrapper
    while region.body and region.tag != "article":
        weights = list(map(compute_weight, region.body))
        best = region.body[weights.index(max(weights))]
        if (
            2 * max(weights) <= sum(weights)
            or best.repeated
            or best.tag not in _REGION_TAGS
        ):
            break
        # Varying sibling paragraphs mean the highest-weighted element is only part of the article.
        sibling_slots = [
            slot
            for term in region.body
            if term.tag == "p"
            for slot in _iter_filled_slots(term)
        ]
        if best.tag not in _ARTICLE_TAGS and any(
            slot.digest is None and slot.count > slot.pages for slot in sibling_slots
        ):
            break
        region = best

    slots = [
        slot for slot in _iter_filled_slots(region) if 2 * slot.link_chars <= slot.chars
    ]
    varying_slots = [slot for slot in slots if not is_template(slot)]
    # If most of the article is constant, the host's pages are duplicates, so keep the constant text.
    if 4 * sum(slot.chars for slot in varying_slots) >= sum(
        slot.chars for slot in slots
    ):
        slots = varying_slots
    headlines = list(_iter_headlines(region))
    if slots and not headlines:
        content_slot_ids = {
            id(slot) for slot in _iter_filled_slots(wrapper) if not is_template(slot)
        }
        headlines = [
            slot
            for slot in _iter_headlines(wrapper)
            if slot.digest is None or id(slot) in content_slot_ids
        ][-1:]
    return sorted({block for slot in (*slots, *headlines) for block in slot.blocks})
