"""Detect and remove test set contamination in training documents.

Test items are sharded by text size, and tasks build one suffix automaton per shard. Each pass broadcasts a bounded
number of automata and streams every document through them without a shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so matching is insensitive
to punctuation and spacing.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from wattshed.llm.batches import (
    Kernel,
    append_kernel_columns,
    buffers_to_texts,
    texts_to_buffers,
)
from wattshed.llm.columns import (
    column,
    get_passthrough_columns,
    get_unused_column_name,
    sanitise_text,
)
from wattshed.llm.suffix_automaton import NONE, Automaton, build_automaton
from wattshed.sources.scratch import materialize

# An automaton for this much item text takes about 400 MB to build and about 35 MB once built.
AUTOMATON_BYTES = 4 * 1024**2
AUTOMATA_PER_PASS = 8

_SLICE_BYTES = 2 * 1024**2
_IS_WORD_BYTE = bytes(
    byte >= 0x80 or chr(byte) in ascii_letters + digits for byte in range(256)
)
_FINDINGS_SCHEMA = "n_words long, longest_match long, n_hit long, item_ids array<string>, spans array<struct<start long, end long>>"


class _TokenisedTexts:
    """A batch of texts tokenised into words, with each word's byte range and the index of each text's first word."""

    def __init__(self, texts: pa.Array):
        # Prepend a space to each text so that words do not merge across text boundaries.
        data, self.text_offsets = texts_to_buffers(
            pc.binary_replace_slice(texts, 0, 0, " ")
        )
        lowercased = data.tobytes().lower() + b" "
        self.data = np.frombuffer(lowercased, np.uint8)
        in_word = np.frombuffer(lowercased.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(boundaries, self.text_offsets, "right") // 2
        self.counts = np.diff(self.first)
        self.spellings = buffers_to_texts(
            self.data, np.append(boundaries, len(lowercased))
        ).take(np.arange(0, len(boundaries), 2))

    def in_code_points(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets, in code points, of each word in a row's text."""
        text_start = self.text_offsets[row]
        word_range = slice(self.first[row], self.first[row + 1])
        char_offsets = (
            np.cumsum(
                self.data[text_start : self.text_offsets[row + 1] + 1] & 0xC0 != 0x80
            )
            - 2
        )
        return (
            char_offsets[self.starts[word_range] - text_start],
            char_offsets[self.ends[word_range] - text_start],
        )


def _build_index(items: pa.Table, min_words: int, min_coverage: float) -> tuple:
    words = _TokenisedTexts(items["text"].combine_chunks())
    encoded = words.spellings.dictionary_encode()
    word_ids = encoded.indices.to_pylist()
    offsets = words.first.tolist()
    sequences = [word_ids[start:end] for start, end in zip(offsets, offsets[1:])]
    window_lengths = [
        min(min_words, math.ceil(min_coverage * len(sequence)))
        for sequence in sequences
    ]
    automaton = build_automaton(sequences, window_lengths)
    bigrams = np.array(
        [word << 32 | next_word for word, next_word in automaton.word_pairs()], np.int64
    )
    return tuple(automaton), encoded.dictionary, bigrams, items["id"].to_pylist()


class _Matcher:
    def __init__(self, index: tuple):
        automaton, self.vocabulary, bigrams, self.item_ids = index
        self.automaton = Automaton(*automaton)
        self.pairs = pa.array(bigrams)
        self.shortest_run = min(3, min(self.automaton.window_length, default=3))

    def _stream(self, words: _TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the automaton state and match length at each word.

        Matching restarts at every bigram that appears in no item. Between restarts, a run of one or two words always
        matches in full, so it skips the automaton unless a window could be that short.
        """
        word_ids = (
            pc.index_in(words.spellings, self.vocabulary)
            .fill_null(NONE)
            .to_numpy()
            .astype(np.int64)
        )
        in_vocab = word_ids != NONE
        continues_run = np.zeros(len(word_ids) + 1, bool)
        bigram_ends = np.flatnonzero(in_vocab[1:] & in_vocab[:-1]) + 1
        continues_run[bigram_ends] = pc.is_in(
            pa.array(word_ids[bigram_ends - 1] << 32 | word_ids[bigram_ends]),
            self.pairs,
        )
        continues_run[words.first] = False

        run_lengths = np.diff(np.flatnonzero(~continues_run))
        positions = np.flatnonzero(
            np.repeat(run_lengths >= self.shortest_run, run_lengths) & in_vocab
        )
        stream_indices = np.arange(len(positions)) + np.cumsum(
            ~continues_run[positions]
        )
        stream = np.full(stream_indices[-1] + 1 if len(stream_indices) else 0, NONE)
        stream[stream_indices] = word_ids[positions]

        states = np.zeros(len(word_ids), np.int32)
        lengths = in_vocab.astype(np.int32) + continues_run[:-1]
        states[positions], lengths[positions] = np.array(
            self.automaton.stream(stream.tolist()), np.int32
        )[:, stream_indices]
        return states, lengths

    def search(
        self, words: _TokenisedTexts
    ) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray, set]]]:
        """Return the match length at each word and an iterator of (row, hit mask, item ids) for rows with hits."""
        states, lengths = self._stream(words)
        return lengths, self._hits(words, states, lengths)

    def _hits(
        self, words: _TokenisedTexts, states: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, set]]:
        positions = np.flatnonzero(
            np.frombuffer(self.automaton.state_window, np.int32)[states] != NONE
        )
        rows = np.searchsorted(words.first, positions, "right") - 1
        candidates = np.stack(
            [
                rows,
                positions + 1 - words.first[rows],
                states[positions],
                lengths[positions],
            ],
            axis=1,
        )
        for row, matches in groupby(candidates.tolist(), itemgetter(0)):
            is_hit, windows = np.zeros(words.counts[row], bool), set()
            for _, end, state, length in matches:
                for window in self.automaton.windows(state, length):
                    is_hit[end - self.automaton.window_length[window] : end] = True
                    windows.add(window)
            if windows:
                yield row, is_hit, {
                    self.item_ids[item]
                    for window in windows
                    for item in self.automaton.owners(window)
                }


def _accumulate_findings(
    matchers: Sequence[_Matcher],
    texts: pa.Array,
    longest: pa.Array,
    item_ids: pa.Array,
    spans: pa.Array,
) -> tuple:
    """Merge the matches from the current pass into the findings from previous passes."""
    words = _TokenisedTexts(texts)
    item_ids, spans = item_ids.to_pylist(), spans.to_pylist()
    hit_masks = {
        row: np.zeros(words.counts[row], bool)
        for row, previous_spans in enumerate(spans)
        if previous_spans
    }
    max_lengths = np.zeros(len(words.starts) + 1, np.int32)
    for matcher in matchers:
        match_lengths, row_hits = matcher.search(words)
        np.maximum(max_lengths[:-1], match_lengths, out=max_lengths[:-1])
        for row, is_hit, matched_ids in row_hits:
            hit_masks[row] = is_hit | hit_masks.get(row, False)
            item_ids[row] = sorted({*matched_ids, *item_ids[row]} - {None})

    hit_counts = np.zeros(len(texts), np.int64)
    for row, is_hit in hit_masks.items():
        starts, ends = words.in_code_points(row)
        for span in spans[row]:
            is_hit[slice(*np.searchsorted(starts, [span["start"], span["end"]]))] = True
        runs = np.flatnonzero(np.diff(is_hit, prepend=False, append=False)).reshape(
            -1, 2
        )
        spans[row] = [
            {"start": starts[start], "end": ends[end - 1]} for start, end in runs
        ]
        hit_counts[row] = is_hit.sum()
    longest_in_pass = np.maximum.reduceat(max_lengths, words.first[:-1]) * (
        words.counts > 0
    )
    return (
        words.counts,
        np.maximum(longest.to_numpy(), longest_in_pass),
        hit_counts,
        item_ids,
        spans,
    )


def _build_automata(
    items: DataFrame, shard_bytes: int, min_words: int, min_coverage: float
) -> tuple[DataFrame, int]:
    """Deduplicate the items and build one automaton per shard of about ``shard_bytes``.

    Returns a DataFrame with the pickled ``index`` of each shard (``part``), and the number of shards.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": shard["part"][:1],
                "index": [pickle.dumps(_build_index(shard, min_words, min_coverage))],
            }
        )

    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "id", "text")))).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    sharded_df = items.withColumn(
        "part", pmod(xxhash64("id", "text"), lit(num_shards)).cast("int")
    )
    automata_df = (
        sharded_df.repartitionById(num_shards, "part")
        .groupBy("part")
        .applyInArrow(index_shard, "part int, index binary")
    )
    return materialize(automata_df, "automata"), num_shards


def _match_documents(
    docs_df: DataFrame,
    inputs: Sequence[Column],
    automata_df: DataFrame,
    keep: Sequence[str],
) -> DataFrame:
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    indexes = [
        broadcast(pickle.loads(row["index"])) for row in automata_df.toLocalIterator()
    ]

    def create_kernel() -> Kernel:
        return partial(
            _accumulate_findings, [_Matcher(index.value) for index in indexes]
        )

    return append_kernel_columns(
        docs_df, inputs, _FINDINGS_SCHEMA, create_kernel, keep, _SLICE_BYTES
    )


def find_contamination(
    docs_df: DataFrame,
    items: DataFrame,
    text: str = "text",
    *,
    item_id: str = "item_id",
    item_text: str = "text",
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
    automata_per_pass: int = AUTOMATA_PER_PASS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Annotate each document with its overlap with the test items.

    A match is a hit if it has at least ``min_words`` words or covers at least the fraction ``min_coverage`` of an item.
    The added columns are ``n_words``, ``longest_match`` (in words, whether or not it is a hit), ``n_hit`` (number of
    words in hits), ``item_ids`` (ids of the hit items, as sorted strings) and ``spans`` (each run of hit words, in code
    points, end exclusive).

    Items totalling more than ``automaton_bytes`` are sharded across several automata, and each pass over the documents
    uses up to ``automata_per_pass`` of them. Both limits bound memory usage without affecting the result. Documents
    are never shuffled.

    Null or empty documents and items have no words. Item ids are deduplicated; items with a null id still produce hits
    but are omitted from ``item_ids``. Every document is returned, including duplicates, with its ``keep`` columns (all
    by default). Added columns overwrite input columns of the same name.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A match needs at least one word, and a coverage above 0 and up to 1"
        )
    items = items.select(
        column(item_id).cast("string").alias("id"),
        sanitise_text(item_text).alias("text"),
    )
    automata_df, num_shards = _build_automata(
        items, automaton_bytes, min_words, min_coverage
    )
    *earlier_pass_dfs, final_pass_df = [
        automata_df.filter(
            col("part").between(first_shard, first_shard + automata_per_pass - 1)
        )
        for first_shard in range(0, num_shards, automata_per_pass)
    ]

    # Later passes need the text, so copy it to a temporary column if it is not part of the output.
    passthrough_cols = intermediate_cols = get_passthrough_columns(
        docs_df, StructType.fromDDL(_FINDINGS_SCHEMA).names, keep
    )
    if text not in passthrough_cols:
        temp_col = get_unused_column_name(docs_df, "text")
        docs_df = docs_df.withColumn(temp_col, column(text))
        text = temp_col
        intermediate_cols = [*passthrough_cols, temp_col]
    empty_array = array().cast("array<string>")
    previous_findings = [lit(0), empty_array, empty_array]
    for pass_df in earlier_pass_dfs:
        docs_df = materialize(
            _match_documents(
                docs_df,
                [sanitise_text(text), *previous_findings],
                pass_df,
                intermediate_cols,
            ),
            "matched",
        )
        previous_findings = list(map(col, ["longest_match", "item_ids", "spans"]))
    return _match_documents(
        docs_df,
        [sanitise_text(text), *previous_findings],
        final_pass_df,
        passthrough_cols,
    )


def replace_spans(text: Column, spans: Column, replacement: str = "\n") -> Column:
    """Replace each of the ``spans`` in ``text`` with ``replacement``. Text with no spans is returned unchanged."""
    starts = concat(array(lit(0).cast("long")), spans["end"])
    ends = concat(spans["start"], array(F.length(text).cast("long")))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: text.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return when(size(spans) == 0, text).otherwise(array_join(segments, replacement))
