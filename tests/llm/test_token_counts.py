"""Tests that token counts match the tokenizer libraries' counts for unsplit texts."""

import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    write_corpus,
)
from wattshed.llm.batches import split_balanced_ranges
from wattshed.llm.queries import token_counts
from wattshed.llm.token_counts import _count, _load_json_encoder, count_tokens
from wattshed.llm.vocabularies import default_vocabulary_path


def make_edge_case_texts():
    rng = random.Random(3)
    fragments = [
        *" \n\t\r\x1c\x85\xa0᠎ 　'!1é東😀▁",
        " ",
        " ",
        "s",
        "ll",
        "the",
        "<|endoftext|>",
        "<s>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        "x" * 5000,
        "東京" * 3000,
        *random_texts,
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, name):
    path = default_vocabulary_path(name)
    texts = make_edge_case_texts()
    full_texts = [text or "" for text in texts]
    if name.endswith(".json"):
        encoded = Tokenizer.from_file(path).encode_batch(
            full_texts, add_special_tokens=False
        )
    else:
        encoded = SentencePieceProcessor(model_file=path).encode(full_texts)
    rows = collect_sorted(
        count_tokens(documents(spark, texts), vocabulary=path, batch_bytes=500)
    )
    assert [(row.n_bytes, row.n_tokens) for row in rows] == [
        (len(text.encode()), len(tokens)) for text, tokens in zip(full_texts, encoded)
    ]


@pytest.mark.parametrize("batch_bytes", [1, 200])
def test_long_texts_without_whitespace_are_encoded_in_small_chunks(batch_bytes):
    rng = random.Random(8)
    path = default_vocabulary_path("byte_bpe_50k.json")
    fragments = [*"'{}:,.<|>19Aé東のー。，😀\t", "s", "ll", "the", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=20_000)),
        "東京の天気、晴れ。" * 2000,
        '{"key":[1,2.5]},' * 2000,
    ]
    encoder = _load_json_encoder(Path(path).read_bytes())
    recorded_chunks = []

    def spy_lengths(chunks):
        recorded_chunks.extend(chunks)
        return encoder.lengths(chunks)

    counts = _count(pa.array(texts), replace(encoder, lengths=spy_lengths), batch_bytes)
    assert counts.tolist() == list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )
    assert max(map(len, recorded_chunks)) < 1000


def test_flags_documents_exceeding_context_length(spark, tmp_path):
    rows = collect_sorted(
        token_counts(spark, write_corpus(tmp_path, [" a" * 1024, " a" * 1025, None]))
    )
    assert rows == [(0, 2048, 1024, False), (1, 2050, 1025, True), (2, 0, 0, False)]


def test_batches_are_balanced_by_bytes():
    assert split_balanced_ranges(np.array([1] * 90 + [30] * 3), 100) == [
        (0, 90),
        (90, 93),
    ]
    assert split_balanced_ranges(np.array([500, 1, 1]), 100) == [(0, 1), (1, 3)]
    assert split_balanced_ranges(np.array([0, 0]), 100) == [(0, 2)]
    assert split_balanced_ranges(np.array([]), 100) == []


def test_handles_column_collisions_all_null_texts_and_empty_input(spark):
    docs_df = documents(spark, [None, None]).withColumn("n_tokens", lit("old"))
    assert collect_sorted(count_tokens(docs_df)) == [(0, None, 0, 0), (1, None, 0, 0)]
    assert count_tokens(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        count_tokens(docs_df, vocabulary="ranks.txt")
