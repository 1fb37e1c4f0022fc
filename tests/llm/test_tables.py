"""Tests for reading corpus tables."""

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    get_physical_plan,
    write_corpus,
)
from wattshed.llm.tables import load_and_repartition


def test_repartitions_single_file_but_not_directory(spark, tmp_path):
    single_file_df = load_and_repartition(
        spark, write_corpus(tmp_path, EDGE_CASE_TEXTS), "documents"
    )
    single_file_df.write.parquet(str(tmp_path / "parts.parquet"))
    directory_df = load_and_repartition(spark, str(tmp_path), "parts")
    assert (
        [row.text for row in collect_sorted(single_file_df)]
        == [row.text for row in collect_sorted(directory_df)]
        == EDGE_CASE_TEXTS
    )
    assert "Exchange" in get_physical_plan(
        single_file_df
    ) and "Exchange" not in get_physical_plan(directory_df)
