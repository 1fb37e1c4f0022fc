"""A generalised suffix automaton (Blumer et al., 1987) over integer word IDs.

While scanning a text word by word, it tracks the longest suffix that occurs in any indexed item. It has at most two
states per item word and is stored in flat arrays.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

NONE = -1


class Automaton(NamedTuple):
    """Flat arrays of states, transitions (moves) and windows, the item n-grams whose matches are reported."""

    link: array
    longest: array
    first_move: array
    move_word: array
    move_target: array
    state_window: array
    window_length: array
    shorter_window: array
    first_owner: array
    owner: array

    def stream(self, words: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return the state and longest match length after each word. ``NONE`` marks an out-of-vocabulary word."""
        (
            suffix_link,
            max_length,
            transition_offsets,
            transition_words,
            transition_targets,
        ) = self[:5]
        states, lengths = [], []
        state = length = 0
        for word in words:
            if word == NONE:
                state = length = 0
            else:
                while state:
                    end = transition_offsets[state + 1]
                    transition = bisect_left(
                        transition_words, word, transition_offsets[state], end
                    )
                    if transition < end and transition_words[transition] == word:
                        break
                    state = suffix_link[state]
                    length = max_length[state]
                else:
                    transition = word
                state = transition_targets[transition]
                length += 1
            states.append(state)
            lengths.append(length)
        return states, lengths

    def windows(self, state: int, length: int) -> Iterator[int]:
        """Yield the windows that are suffixes of the match with this state and length, longest first."""
        window = self.state_window[state]
        while window != NONE:
            if self.window_length[window] <= length:
                yield window
            window = self.shorter_window[window]

    def owners(self, window: int) -> Sequence[int]:
        """Return the indices of the items that contain a window."""
        return self.owner[self.first_owner[window] : self.first_owner[window + 1]]

    def word_pairs(self) -> Iterator[tuple[int, int]]:
        """Yield every distinct bigram in the indexed items."""
        for word in range(self.first_move[1]):
            state = self.move_target[word]
            for next_word in self.move_word[
                self.first_move[state] : self.first_move[state + 1]
            ]:
                yield word, next_word


class _AutomatonBuilder:
    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [NONE]
        self.longest = [0]

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state != NONE and self.moves[state][word] == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, item: Sequence[int]) -> None:
        last = 0
        for word in item:
            if word in self.moves[last]:
                last = self._exact_target(last, word)
                continue
            state = last
            last = self._add_state({}, 0, self.longest[last] + 1)
            while state != NONE and word not in self.moves[state]:
                self.moves[state][word] = last
                state = self.link[state]
            if state != NONE:
                self.link[last] = self._exact_target(state, word)

    def window_states(self, item: Sequence[int], length: int) -> Iterator[int]:
        state = 0
        for count, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= length:
                state = self.link[state]
            if count >= length:
                yield state


def build_automaton(
    items: Sequence[Sequence[int]], window_lengths: Sequence[int]
) -> Automaton:
    """Build an automaton from items, each with its own window length. Word IDs must be contiguous from 0."""
    builder = _AutomatonBuilder()
    for item in items:
        builder.add(item)
    items_by_state = defaultdict(list)
    for index, (item, length) in enumerate(zip(items, window_lengths, strict=True)):
        for state in set(builder.window_states(item, length)):
            items_by_state[state].append((length, index))

    state_window = array("i", [NONE]) * len(builder.link)
    window_length, shorter_window, item_offsets, item_indices = (
        array("i") for _ in range(4)
    )
    for state in sorted(range(1, len(builder.link)), key=builder.longest.__getitem__):
        window = state_window[builder.link[state]]
        for length, index in sorted(items_by_state.get(state, ())):
            if window == NONE or window_length[window] != length:
                shorter_window.append(window)
                window = len(window_length)
                window_length.append(length)
                item_offsets.append(len(item_indices))
            item_indices.append(index)
        state_window[state] = window
    item_offsets.append(len(item_indices))

    return Automaton(
        array("i", builder.link),
        array("i", builder.longest),
        array("i", accumulate(map(len, builder.moves), initial=0)),
        array("i", chain.from_iterable(map(sorted, builder.moves))),
        array(
            "i",
            (
                transitions[word]
                for transitions in builder.moves
                for word in sorted(transitions)
            ),
        ),
        state_window,
        window_length,
        shorter_window,
        item_offsets,
        item_indices,
    )
