"""Exact token counts, computed by batch encoding in Arrow functions that return only lengths.

Texts are split into chunks at safe boundaries that no token can span, so the chunk counts sum to the count for the
full text. Chunks are deduplicated within each slice of texts and encoded once, in batches balanced by byte size. The
tokenizer never has to hold a very long text or its token IDs in memory.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wattshed.llm.batches import (
    Kernel,
    append_kernel_columns,
    split_balanced_ranges,
    buffers_to_texts,
    texts_to_buffers,
)
from wattshed.llm.columns import sanitise_text
from wattshed.llm.vocabularies import broadcast_vocabulary, default_vocabulary_path

VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 16 * 1024**2
BATCH_BYTES = 64 * 1024

# Lookup table of bytes that can end a UTF-8 whitespace character. Whitespace runs are never split.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

# Matches where a run of Latin, kana or Han letters, or of digits, ends without whitespace. No byte-level token spans it.
_RUN_END = (
    r"(?<=[A-Za-zぁ-んァ-ン一-龥])(?=[!-@\[-`{-~、。，！？])|(?<=[0-9])(?=[!-/:-~])"
)


@dataclass(frozen=True)
class _Encoder:
    """A tokenizer adapter: a batch token counter, the bytes a text may be split before, and a prefix for each text.

    ``inner_cut`` is a regex for additional safe boundaries, applied only to chunks larger than a batch.
    """

    lengths: Callable[[list[str]], list[int]]
    cut_before: bytes
    prefix: str = ""
    inner_cut: str = ""


def _load_json_encoder(file: bytes) -> _Encoder:
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(file)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_spaces = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in config["added_tokens"]
        )
    )

    def count_chunk_tokens(chunks: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(chunks, add_special_tokens=False))
        )

    if not splits_at_spaces:
        return _Encoder(count_chunk_tokens, b"")
    special_chars = re.escape(
        " " + "".join(token["content"] for token in config["added_tokens"])
    )
    return _Encoder(
        count_chunk_tokens,
        b" \n",
        inner_cut=f"(?:{_RUN_END})(?<![{special_chars}])(?![{special_chars}])",
    )


def _load_sentencepiece_encoder(file: bytes) -> _Encoder:
    """Load a SentencePiece encoder. The model prepends a space to its input, so each chunk's leading space is dropped."""
    model = SentencePieceProcessor(model_proto=file)
    tokens = model.id_to_piece(list(range(len(model))))
    splits_at_spaces = model.normalize("a") == "▁a" and not any(
        "▁" in token.lstrip("▁") for token in tokens
    )

    def count_chunk_tokens(chunks: list[str]) -> list[int]:
        return list(
            map(len, model.encode([chunk[1:] for chunk in chunks], num_threads=1))
        )

    return _Encoder(count_chunk_tokens, b" " if splits_at_spaces else b"", prefix=" ")


_ENCODER_LOADERS = {".json": _load_json_encoder, ".model": _load_sentencepiece_encoder}


def _find_chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, delimiters: bytes
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    for byte in delimiters:
        is_boundary[1:-1] |= data[1:] == byte
    is_boundary[1:] &= ~_IS_WHITESPACE_END_BYTE[data]
    # Never split off a text's last byte: a single-space chunk would be empty once its leading space is dropped.
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_long_chunks(
    data: np.ndarray, offsets: np.ndarray, boundary_pattern: str, batch_bytes: int
) -> np.ndarray:
    """Add split offsets inside chunks larger than a batch, such as minified code or Chinese prose."""
    chunk_regex = re.compile(
        rf".{{1,{batch_bytes}}}+.*?(?:{boundary_pattern}|\Z)", re.DOTALL
    )
    split_offsets = []
    for chunk_index in np.flatnonzero(np.diff(offsets) > batch_bytes):
        start, end = offsets[chunk_index : chunk_index + 2]
        sizes = [
            len(match[0].encode())
            for match in chunk_regex.finditer(data[start:end].tobytes().decode())
        ]
        split_offsets.extend(start + np.cumsum(sizes)[:-1])
    return (
        np.insert(offsets, np.searchsorted(offsets, split_offsets), split_offsets)
        if split_offsets
        else offsets
    )


def _count(texts: pa.Array, encoder: _Encoder, batch_bytes: int) -> np.ndarray:
    if encoder.prefix:
        texts = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, encoder.prefix),
        )
    data, text_offsets = texts_to_buffers(texts)
    offsets = _find_chunk_offsets(data, text_offsets, encoder.cut_before)
    if encoder.inner_cut:
        offsets = _split_long_chunks(data, offsets, encoder.inner_cut, batch_bytes)
    chunks = buffers_to_texts(data, offsets).dictionary_encode()

    token_counts = np.zeros(len(chunks.dictionary), np.int64)
    for start, end in split_balanced_ranges(
        pc.binary_length(chunks.dictionary).to_numpy(), batch_bytes
    ):
        token_counts[start:end] = encoder.lengths(
            chunks.dictionary[start:end].to_numpy(zero_copy_only=False).tolist()
        )
    prefix_sums = np.zeros(len(offsets), np.int64)
    np.cumsum(token_counts[chunks.indices.to_numpy()], out=prefix_sums[1:])
    return np.diff(prefix_sums[np.searchsorted(offsets, text_offsets)])


def count_tokens(
    docs_df: DataFrame,
    text_col: str = "text",
    *,
    vocabulary: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, counted without BOS/EOS tokens, truncation or padding.

    ``vocabulary`` is a '.json' file from the tokenizers library or a SentencePiece '.model'. Special tokens inside a
    text are counted as that library counts them. If a tokenizer or text has no safe boundary, the text is not chunked.

    Null and empty texts have counts of 0. All rows are returned, including duplicates, with their ``keep`` columns
    (all by default). Existing count columns are overwritten. No shuffle is needed.
    """
    vocabulary = vocabulary or default_vocabulary_path(VOCABULARY)
    load_encoder = _ENCODER_LOADERS.get(Path(vocabulary).suffix)
    if load_encoder is None:
        raise ValueError(f"{vocabulary} is neither a '.json' nor a '.model' tokenizer")
    vocabulary_broadcast = broadcast_vocabulary(docs_df.sparkSession, vocabulary)

    def create_kernel() -> Kernel:
        encoder = load_encoder(vocabulary_broadcast.value)
        return lambda texts: [
            pc.binary_length(texts).to_numpy(),
            _count(texts, encoder, batch_bytes),
        ]

    return append_kernel_columns(
        docs_df,
        [sanitise_text(text_col)],
        "n_bytes long, n_tokens long",
        create_kernel,
        keep,
        SLICE_BYTES,
    )
