"""Tests for rendezvous sharding: weighted distribution, minimal reassignment and contiguous slots."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, write_corpus
from tests.support import settings
from wattshed.llm.numbering import stored_order
from wattshed.llm.queries import shard_manifest
from wattshed.llm.sharding import assign_shards, rendezvous_shard, write_shards
from wattshed.sources.tables import create_local_df


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def moves(spark, before, after):
    return (
        spark.range(20_000)
        .select(*[rendezvous_shard(col("id"), shards) for shards in (before, after)])
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_sizes = Counter(shard for shard, _ in moves(spark, [1, 2, 0, 5], 1))
    assert [shard_sizes[shard] / 20_000 for shard in range(4)] == pytest.approx(
        [1 / 8, 2 / 8, 0, 5 / 8], abs=0.01
    )


@pytest.mark.parametrize(
    ("after", "changed", "share"),
    [(5, 4, 1 / 5), ([1, 0, 1, 1], 1, 1 / 4), ([1, 1, 3, 1], 2, 1 / 2 - 1 / 4)],
)
def test_resharding_only_moves_keys_to_or_from_changed_shard(
    spark, after, changed, share
):
    moved = [pair for pair in moves(spark, 4, after) if pair[0] != pair[1]]
    assert all(changed in tuple(pair) for pair in moved)
    assert len(moved) / 20_000 == pytest.approx(share, abs=0.01)


def test_assignments_do_not_depend_on_partitioning(spark):
    docs_df = spark.range(2000).toDF("doc_id")
    rows = collect_sorted(assign_shards(docs_df, 8))
    assert_contiguous_slots(rows)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert collect_sorted(assign_shards(docs_df.repartition(5), 8)) == rows


def test_shard_files_preserve_source_order(spark, tmp_path):
    spark.range(3000, 0, -1, 4).toDF("doc_id").write.parquet(str(tmp_path / "in"))
    sharded_df = assign_shards(
        spark.read.parquet(str(tmp_path / "in")), 2, order=stored_order()
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    rows = [
        row
        for file in sorted(tmp_path.glob("out/shard=1/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [row["slot"] for row in rows] == list(range(len(rows))) and len(rows) > 1000
    assert rows == sorted(rows, key=lambda row: -row["doc_id"])


def test_handles_null_and_duplicate_keys_column_collisions_and_empty_input(spark):
    schema = "doc_id long, shard string, _slot int, _stretch int"
    docs_df = create_local_df(
        spark, [(key, "old", 7, 8) for key in (None, None, 1, 1, 2)], schema
    )
    sharded_df = assign_shards(docs_df, 3)
    assert sharded_df.columns == ["doc_id", "_slot", "_stretch", "shard", "slot"]
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert len(rows) == 5 and len({row[:4] for row in rows}) == 3
    assert assign_shards(docs_df.limit(0), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(docs_df, [0, 0])


def test_manifest(spark, tmp_path):
    rows = collect_sorted(
        shard_manifest(spark, write_corpus(tmp_path, EDGE_CASE_TEXTS))
    )
    contents = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [row[1:4] for row in rows] == [
        (len(content) + 1, zlib.crc32(content), "key") for content in contents
    ]
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)
