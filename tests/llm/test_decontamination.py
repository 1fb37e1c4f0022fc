"""Test suffix-automaton decontamination against a brute-force n-gram search."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    write_corpus,
)
from tests.support import read_rows, get_supplied_data_dir
from wattshed.llm.decontamination import find_contamination, replace_spans
from wattshed.llm.queries import benchmark_overlap
from wattshed.sources.tables import load_table, create_local_df


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def search(texts, items, min_words=10, min_coverage=1.0):
    item_ids_by_ngram = {}
    for item_id, item in enumerate(map(words_of, items)):
        length = min(min_words, math.ceil(min_coverage * len(item)))
        for start in range(len(item) - length + 1 if item else 0):
            item_ids_by_ngram.setdefault(item[start : start + length], set()).add(
                str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        matched_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]]
        yield len(words), len(matched_positions), sorted(item_ids)


def get_all_ngrams(words):
    return {
        words[start:end] for end in range(len(words) + 1) for start in range(end + 1)
    }


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize(
    ("shortest", "min_words", "min_coverage", "automaton_bytes"),
    [(1, 10, 1.0, 10**6), (4, 6, 1.0, 10**6), (6, 7, 0.5, 10**6), (3, 5, 1.0, 500)],
)
def test_matches_brute_force_on_small_vocabulary(
    spark, shortest, min_words, min_coverage, automaton_bytes
):
    rng = random.Random(shortest)
    items = [
        None,
        "",
        "?!",
        prose(0, shortest, 4),
        *[prose(seed, rng.randint(shortest, 20), 4) for seed in range(30)],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        *[prose(100 + seed, rng.randint(0, 50), 5) for seed in range(300)],
        None,
    ]
    thresholds = {"min_words": min_words, "min_coverage": min_coverage}
    docs = documents(spark, texts)
    rows = collect_sorted(
        find_contamination(
            docs, benchmark(spark, items), automaton_bytes=automaton_bytes, **thresholds
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(
        search(texts, items, **thresholds)
    )
    benchmark_ngrams = set().union(*(get_all_ngrams(words_of(item)) for item in items))
    assert [row.longest_match for row in rows] == [
        max(map(len, get_all_ngrams(words_of(text)) & benchmark_ngrams))
        for text in texts
    ]


@pytest.mark.parametrize(("per_pass", "keep"), [(1, ["doc_id"]), (2, None), (4, None)])
def test_batches_automata_and_merges_spans_across_passes(
    spark, tmp_path, per_pass, keep
):
    items = benchmark(spark, ["a b c", "c d é", "f g", "x y z w"])
    docs = load_table(
        spark, write_corpus(tmp_path, ["a b c d é, f g h x y z w", None]), "documents"
    )
    overlap_df = find_contamination(
        docs, items, automaton_bytes=8, automata_per_pass=per_pass, keep=keep
    )
    assert [row[-5:] for row in collect_sorted(overlap_df)] == [
        (12, 4, 11, ["0", "1", "2", "3"], [(0, 14), (17, 24)]),
        (0, 0, 0, [], []),
    ]
    is_single_pass = overlap_df.inputFiles() == docs.inputFiles()
    assert is_single_pass == (per_pass == 4)


def test_overlap_report_matches_brute_force_on_supplied_corpus_and_long_text(
    spark, tmp_path
):
    data_dir = get_supplied_data_dir("sf0.01")
    texts, items = (
        [row["text"] for row in read_rows(data_dir, table)]
        for table in ("documents", "benchmark")
    )
    texts.append(prose(1, 500_000) + items[3])
    rows = collect_sorted(
        benchmark_overlap(spark, write_corpus(tmp_path, texts, items))
    )
    assert [row[1:6] for row in rows] == [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, item_ids in search(texts, items)
    ]
    assert rows[-1].contaminated


def test_replaces_spans_regardless_of_case_and_punctuation(spark):
    texts = [
        "é😀 WHAT is, the  Answer? Rest; what is the answer",
        "what is",
        "the answer",
        None,
    ]
    overlap_df = find_contamination(
        documents(spark, texts), benchmark(spark, ["What is the answer?"])
    )
    rows = collect_sorted(
        overlap_df.withColumn("text", replace_spans(col("text"), col("spans"), "…"))
    )
    assert [row.text for row in rows] == ["é😀 …? Rest; …", *texts[1:]]
    assert rows[0].spans == [(3, 23), (31, 49)]


def test_handles_null_and_duplicate_item_ids_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["a b c"] * 2).withColumns(
        {"doc_id": lit(1), "spans": lit(0), "_text": lit(5)}
    )
    items = create_local_df(
        spark,
        [(None, "a"), (10, "b"), (10, "b"), (10, "b c"), (9, "c")],
        "item_id long, text string",
    )
    overlap_df = find_contamination(docs, items).select("_text", "n_hit", "item_ids")
    assert overlap_df.collect() == [(5, 3, ["10", "9"])] * 2
    assert (
        find_contamination(docs, items.limit(0)).select("n_words", "n_hit").collect()
        == [(3, 0)] * 2
    )
    assert find_contamination(docs.limit(0), items).count() == 0
