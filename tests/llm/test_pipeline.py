"""Test the corpus pipeline end to end on synthetic data with low-quality text, duplicates and benchmark leakage."""

from collections import Counter

from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, prose, write_corpus
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import load_table


def test_applies_every_stage_and_preserves_extra_columns(spark, tmp_path):
    benchmark_item = prose(999, 12)
    clean_texts = [prose(seed, 80) for seed in range(90)]
    texts = [
        f"Home | News\n{clean_texts[0]}",
        *clean_texts[1:],
        f"{prose(998, 50)} {benchmark_item}",
        clean_texts[1],
        clean_texts[2] + " End.",
    ]
    texts += [prose(997, 40).replace(" ", " | "), *EDGE_CASE_TEXTS]
    data_dir = write_corpus(tmp_path, texts, [benchmark_item])
    extra_columns = {name: lit("mine") for name in ("kept", "n_hit", "position", "a.b")}
    source = when(col("doc_id") >= 9, "hot")
    docs = load_table(spark, data_dir, "documents").withColumns(
        {"source": source, **extra_columns}
    )

    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        results[name] = docs = materialize(stage(spark, docs, data_dir), name)
    ids_by_stage = {
        name: [row.doc_id for row in collect_sorted(df)] for name, df in results.items()
    }
    assert ids_by_stage["quality_rules"] == list(range(93))
    assert ids_by_stage["near_duplicates"] == list(range(91))
    decontaminated_rows = collect_sorted(results["decontamination"])
    assert [(row.text, row.n_chars) for row in decontaminated_rows] == [
        (text, len(text)) for text in clean_texts
    ]

    mix = (
        results["mixing"]
        .orderBy("_metadata.file_name", "_metadata.row_index")
        .collect()
    )
    assert Counter(row.source for row in mix)[None] == 9 and 67 <= len(mix) - 9 <= 76
    sharded_rows = docs.orderBy("shard", "slot").collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in sharded_rows}
    assert [row[:-2] for row in sharded_rows] == sorted(
        mix, key=lambda row: shard_by_doc_id[row.doc_id]
    )
    assert {row[name] for row in sharded_rows for name in extra_columns} == {"mine"}


def test_returns_empty_result_when_all_documents_are_dropped(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, EDGE_CASE_TEXTS))
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert result.count() == 0
