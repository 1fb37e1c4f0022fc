"""Tests for secret scanning. All credentials here are synthetic."""

import hashlib
import random
import re
import string

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, write_corpus
from tests.support import read_rows, get_supplied_data_dir
from wattshed.llm.queries import secret_spans
from wattshed.llm.secret_scan import find_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_expected_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCD0123",
        "0123456789ab",
        "é😀",
        "x",
        "\n",
    ]
    texts = [*EDGE_CASE_TEXTS, "token=token: abcdefg", "x " * 200_000 + "secret=abcdef"]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        row["text"] for row in read_rows(get_supplied_data_dir("sf0.001"), "documents")
    ]
    for text, row in zip(
        texts,
        collect_sorted(secret_spans(spark, write_corpus(tmp_path, texts))),
        strict=True,
    ):
        expected = find_expected_spans(text)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind, *_ in SECRET_PATTERNS
        )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        "😀 passwd=hunter22",
        f'token = "{"0a" * 12}"',
        "secret: qZ8xK2vB9mW4tY7rL1pD5hG3",
        "password=short",
    ]
    rows = collect_sorted(secret_spans(spark, write_corpus(tmp_path, texts)))
    expected = ["assign:2:17", "assign:0:33,hex:9:33", "assign:0:32", ""]
    assert [row.spans for row in rows] == expected
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]


def test_detects_unlabelled_random_strings(spark):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
        )
        for _ in range(300)
    ]
    rows = collect_sorted(
        find_secrets(documents(spark, [f"😀 use {key} today" for key in keys]))
    )
    detected = [
        row.secrets == [("random", 6, 6 + len(key))] for key, row in zip(keys, rows)
    ]
    assert sum(detected) >= 297


def test_ignores_digests_identifiers_and_prose(spark):
    texts = [
        "id 7c9e6679-7425-40de-944b-e07fc1f90ae7 or /orders/7C9E6679-7425-40DE-944B-E07FC1F90AE7/items",
        hashlib.sha256(b"a").hexdigest().upper(),
        'integrity="sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQ"',
        "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "getHTTPResponseCodeFromServer MAX_RETRY_COUNT_PER_HOST usr/local/share/fonts 12345678901234567890123",
        "Donaudampfschifffahrtsgesellschaftskapitaen " + "Qz" * 50_000,
    ]
    assert [
        row.secrets for row in collect_sorted(find_secrets(documents(spark, texts)))
    ] == [[]] * len(texts)
    assert (
        secret_spans(spark, get_supplied_data_dir("sf0.01"))
        .agg(F.sum("n_random"))
        .first()[0]
        == 0
    )


def test_handles_extra_columns_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, ["passwd=hunter22"] * 2).withColumns(
        {"doc_id": lit(None), "SECRETS": lit(1)}
    )
    result_df = find_secrets(docs_df.withColumn("a.b", lit("x")))
    assert result_df.columns == ["doc_id", "text", "a.b", "secrets"]
    assert (
        result_df.collect() == [(None, "passwd=hunter22", "x", [("assign", 7, 15)])] * 2
    )
    assert find_secrets(docs_df.limit(0)).count() == 0
