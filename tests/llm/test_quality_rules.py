"""Test line-level cleaning and document quality rules. The low-quality lines are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    get_physical_plan,
    prose,
    write_corpus,
)
from tests.support import read_rows, get_supplied_data_dir
from wattshed.llm.quality_rules import apply_quality_rules, first_failed_line_rule
from wattshed.llm.queries import quality_verdicts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LINE_CASES = {
    "The river rose overnight.": None,
    'She asked, "Who goes there?"\r': None,
    "川が増水した。": None,
    "The pipe a | b joins two commands, and it is used all over the manual.": None,
    "It was late. Nobody came to the door, so we left. Then": None,
    "  ": None,
    "Home | News | About us | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "Read more...": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a list of keywords without any end": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "cheap### pills$$$ here.": "punctuation",
}


def figures(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n\n\nx\n x\n \n ",
        prose(0, 150_000, 30),
    ]
    texts += [prose(seed, seed, 3) for seed in range(100)]
    texts += [
        row["text"] for row in read_rows(get_supplied_data_dir("sf0.001"), "documents")
    ]
    rows = collect_sorted(quality_verdicts(spark, write_corpus(tmp_path, texts)))
    assert [row[1:7] for row in rows] == list(map(figures, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_reports_first_failed_line_rule(spark):
    result_df = documents(spark, LINE_CASES).select(
        "text", first_failed_line_rule(col("text"))
    )
    assert dict(result_df.collect()) == LINE_CASES


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(spark):
    body, menu = prose(1, 30), "Home | News | Contact"
    navigation_lines = "\n".join(prose(seed, 9).replace(" ", " | ") for seed in (2, 3))
    texts = [
        f"{body}\n\n{prose(2, 20)}\n",
        f"{menu}\n{body}\nAll rights reserved.\nend",
        f"{navigation_lines}\n{body}",
    ]
    clean, trimmed, rejected = collect_sorted(
        apply_quality_rules(documents(spark, texts))
    )
    assert (clean.kept, clean.clean_text, clean.lost_share) == (True, texts[0], 0)
    assert (trimmed.kept, trimmed.clean_text) == (True, body)
    assert (
        trimmed.n_navigation_lines,
        trimmed.n_boilerplate_lines,
        trimmed.n_punctuation_lines,
    ) == (1, 1, 1)
    assert trimmed.lost_share == pytest.approx(44 / (44 + len(body)))
    assert (rejected.kept, rejected.base_failed) == (False, False)


def test_quality_verdicts_match_labels(spark):
    data_dir = get_supplied_data_dir("sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    rows = [
        row
        for row in quality_verdicts(spark, data_dir).collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in rows) >= 0.98 * len(rows)


def test_handles_column_collisions_and_empty_input_with_native_plan(spark):
    docs = spark.range(2).select(
        concat(lit("t"), "id").alias("text"), lit("old").alias("KEPT")
    )
    result_df = apply_quality_rules(docs)
    assert result_df.select("kept").collect() == [(False,)] * 2
    assert apply_quality_rules(docs.limit(0)).count() == 0
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(result_df.filter("kept"))
    )
