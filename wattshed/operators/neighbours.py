"""An exact k-nearest-neighbour self-join between rows of different groups.

Space is partitioned into cells with roughly equal point counts. Each point first searches its own cell, which bounds
the distance to its k-th neighbour, and is then shuffled only to the other cells within that radius. Points are shuffled
in packed blocks. Only a few points with identical coordinates are kept as candidates, and hot cells are salted across
several tasks. Once the tree reaches its maximum depth, cells are split into shards, so the number of points per task
stays bounded at any scale.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.operators.cell_search import candidate_mask, summarize_cell, search_cell
from wattshed.operators.joins import (
    ROWS_PER_SALT,
    salt_hot_keys,
    get_shuffle_partitions,
)
from wattshed.operators.kdtree import CellSummary, KdTree, required_depth
from wattshed.operators.point_blocks import (
    POINTS_PER_BLOCK,
    POINTS_PER_CHUNK,
    iter_chunks,
    result_dtype,
    pack_blocks,
    point_dtype,
    split,
    unpack_blocks,
)
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import create_local_df

# Minimum and maximum cell size. Fewer, larger cells need fewer probes, so aim for one cell per task within this range.
POINTS_PER_CELL = (2_000, 200_000)

# These two bound the size of the collected sample (about four million points) and of the broadcast tree.
MAX_DEPTH = 16
SAMPLES_PER_CELL = 64

# Round distances to 12 decimal places so that equal distances tie instead of being ordered by floating-point noise.
_DISTANCE_SCALE = 1e12

_PARTITIONED_SCHEMA = "block binary, is_resident boolean, cell long, low array<double>, high array<double>, label long, others long"
_PROBES_SCHEMA = "cell long, block binary"
_CANDIDATES_SCHEMA = "bucket long, block binary"
_RESULT_SCHEMA = "id long, position int, neighbour long, distance double"


def _broadcast_tree(spark: SparkSession, tree: KdTree) -> Callable[[], KdTree]:
    """Broadcast the tree along with its class, and return a function that deserializes it in a task."""
    tree_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(tree))
    return lambda: pickle.loads(tree_broadcast.value)


def _build_tree(
    points: DataFrame, axes: list[str], num_points: int, points_per_cell: float
) -> KdTree:
    """Build a k-d tree from a sample of the points. Sampling affects only how balanced the cells are."""
    depth = min(MAX_DEPTH, required_depth(num_points, points_per_cell))
    sample = points.select(*axes).sample(
        min(1.0, SAMPLES_PER_CELL * 2**depth / max(1, num_points)), seed=0
    )
    return KdTree(sample.toArrow().to_pandas().drop_duplicates().to_numpy(float), depth)


def _partition_points(
    points: DataFrame, tree: KdTree, axes: list[str], k: int
) -> DataFrame:
    """Pack points into blocks by ``cell``, separating redundant duplicates, and store cell summaries in the tree."""
    get_tree = _broadcast_tree(points.sparkSession, tree)
    schema = to_arrow_schema(StructType.fromDDL(_PARTITIONED_SCHEMA))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_tree = get_tree()
        for chunk in iter_chunks(batches, POINTS_PER_CHUNK):
            records = np.empty(len(chunk), point_dtype(len(axes)))
            records["spot"], records["reach"] = (
                np.column_stack([chunk[axis].to_numpy() for axis in axes]),
                np.inf,
            )
            for name in ("row", "id", "label"):
                records[name] = chunk[name].combine_chunks().to_numpy()
            mask = candidate_mask(records, k)
            blocks = [
                (block.tobytes(), is_candidate, *summarize_cell(cell, block))
                for is_candidate, subset in (
                    (True, records.compress(mask)),
                    (False, records.compress(~mask)),
                )
                for cell, block in split(subset, local_tree.locate(subset["spot"]))
            ]
            yield pa.record_batch(list(map(list, zip(*blocks))), schema=schema)

    partitioned = materialize(
        points.withColumn("row", monotonically_increasing_id()).mapInArrow(
            assign_cells, _PARTITIONED_SCHEMA
        ),
        "cells",
    )
    summaries = (
        partitioned.filter("is_resident")
        .groupBy("cell")
        .agg(
            array(*[F.min(col("low")[index]) for index in range(len(axes))]),
            array(*[F.max(col("high")[index]) for index in range(len(axes))]),
            F.min("label"),
            greatest(F.sum("others"), count_distinct("label") - 1),
        )
    )
    tree.record(CellSummary(*row) for row in summaries.collect())
    return partitioned


def _route_queries(
    queries: DataFrame, dtype: np.dtype, build_probes: Callable[[np.ndarray], pa.Table]
) -> DataFrame:
    """Replicate each query point for every ``cell`` that ``build_probes`` assigns to it."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in iter_chunks(batches, POINTS_PER_CHUNK // POINTS_PER_BLOCK // 4):
            yield from build_probes(unpack_blocks(blocks, dtype)).to_batches()

    return materialize(
        queries.select("block").mapInArrow(route, _PROBES_SCHEMA), "visits"
    )


def _initial_probes(
    partitioned: DataFrame, tree: KdTree, dtype: np.dtype, k: int
) -> DataFrame:
    """Route each block to its own cell, or to nearby cells if its own may have fewer than ``k`` candidates."""
    blocks = partitioned.select("cell", "block")
    sparse_cells = np.flatnonzero(tree.others[tree.cells :] < k).tolist()
    if not sparse_cells:
        return blocks
    get_tree = _broadcast_tree(partitioned.sparkSession, tree)

    def build_probes(queries: np.ndarray) -> pa.Table:
        query_idx, cell = get_tree().first_visits(
            queries["spot"].copy(), queries["label"], k
        )
        return pack_blocks(queries.take(query_idx), cell, "cell")

    sparse_cells_df = broadcast(
        create_local_df(partitioned.sparkSession, zip(sparse_cells), "cell long")
    )
    rerouted = _route_queries(
        blocks.join(sparse_cells_df, "cell", "left_semi"), dtype, build_probes
    )
    return blocks.join(sparse_cells_df, "cell", "left_anti").unionByName(rerouted)


def _remaining_probes(
    initial_results: DataFrame, tree: KdTree, dtype: np.dtype, k: int
) -> DataFrame:
    """Route each query to the unprobed cells that are no farther away than its current k-th neighbour."""
    get_tree = _broadcast_tree(initial_results.sparkSession, tree)

    def build_probes(results: np.ndarray) -> pa.Table:
        # A query with fewer than k matches has already been compared with every row of the other groups.
        sq_radius = results["squared"].max(axis=1)
        queries = results["point"].compress(np.isfinite(sq_radius))
        queries["reach"] = sq_radius = sq_radius[np.isfinite(sq_radius)]
        query_idx, cell = get_tree().further_visits(
            queries["spot"].copy(), queries["label"], k, sq_radius
        )
        return pack_blocks(queries.take(query_idx), cell, "cell")

    return _route_queries(initial_results, result_dtype(dtype, k), build_probes)


def _repartition_and_group(blocks: DataFrame, keys: list[str]) -> GroupedData:
    """Spread the groups evenly over a fixed number of partitions, since cost depends on points rather than bytes."""
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    blocks = blocks.withColumn(
        "task", (sum(map(col, keys)) % num_partitions).cast("int")
    )
    return blocks.repartitionById(num_partitions, "task").groupBy("task", *keys)


def _search_cells(
    probes: DataFrame,
    candidates: DataFrame,
    dtype: np.dtype,
    k: int,
    task_size: int,
    num_shards: int,
    num_buckets: int,
) -> DataFrame:
    """Search the probed cells and return the matches in blocks by ``bucket``. A query's matches share one bucket."""

    def search_cogroup(query_blocks: pa.Table, candidate_blocks: pa.Table) -> pa.Table:
        results = search_cell(
            unpack_blocks(query_blocks, dtype),
            unpack_blocks(candidate_blocks, dtype),
            k,
        )
        return pack_blocks(
            results, pd.util.hash_array(results["point"]["row"]) % num_buckets, "bucket"
        )

    if num_shards > 1:
        first_shard = col("cell") * num_shards
        candidates = candidates.withColumn(
            "cell", first_shard + pmod(xxhash64("block"), lit(num_shards))
        )
        probes = probes.withColumn(
            "cell", explode(sequence(first_shard, first_shard + num_shards - 1))
        )
    *sides, keys = salt_hot_keys(
        probes, candidates, ["cell"], task_size // POINTS_PER_BLOCK
    )
    # Both sides may derive from the same DataFrame, so re-alias the columns to keep the cogroup unambiguous.
    left, right = (
        _repartition_and_group(side.toDF(*side.columns), keys) for side in sides
    )
    return left.cogroup(right).applyInArrow(search_cogroup, _CANDIDATES_SCHEMA)


def _rounded_distances(sq_dists: np.ndarray) -> np.ndarray:
    return np.rint(np.sqrt(sq_dists) * _DISTANCE_SCALE) / _DISTANCE_SCALE


def _select_top_k(
    sq_dists: np.ndarray, neighbours: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the first ``k`` neighbours in each row, ordered by distance and then key."""
    order = np.lexsort((neighbours, _rounded_distances(sq_dists)))[:, :k]
    return np.take_along_axis(sq_dists, order, 1), np.take_along_axis(
        neighbours, order, 1
    )


def _merge_candidates(blocks: pa.Table, dtype: np.dtype, k: int) -> np.ndarray:
    """Merge a bucket's results into one record per query, keeping the ``k`` nearest across all probed cells."""
    results = unpack_blocks(blocks, result_dtype(dtype, k))
    query_idx = pd.factorize(results["point"]["row"])[0]
    probe_numbers = pd.Series(query_idx).groupby(query_idx).cumcount().to_numpy()
    top_k = results.compress(probe_numbers == 0)
    for probe_number in range(1, probe_numbers.max() + 1):
        src_idx = np.flatnonzero(probe_numbers == probe_number)
        dst_idx = query_idx[src_idx]
        combined = (
            np.hstack([top_k[name][dst_idx], results[name][src_idx]])
            for name in ("squared", "neighbour")
        )
        top_k["squared"][dst_idx], top_k["neighbour"][dst_idx] = _select_top_k(
            *combined, k
        )
    return top_k


def find_cross_group_neighbours(
    df: DataFrame,
    key_col: str,
    group_col: str,
    feature_cols: Sequence[str],
    k: int,
    cell_sizes: tuple[int, int] = POINTS_PER_CELL,
) -> DataFrame:
    """Find each row's ``k`` nearest rows in other groups by Euclidean distance over ``feature_cols``.

    ``key_col`` must be a unique bigint and the features must be finite. The result has ``key_col``, a 1-based
    ``position``, the ``neighbour`` key and the ``distance``. Ties in distance are broken by key.
    """
    axes = [f"x{index}" for index in range(len(feature_cols))]
    dtype = point_dtype(len(feature_cols))
    points = df.select(
        col(key_col).alias("id"),
        xxhash64(group_col).alias("label"),
        *[
            col(name).cast("double").alias(axis)
            for name, axis in zip(feature_cols, axes)
        ],
    )

    num_points = points.count()
    cell_size = np.clip(
        num_points / get_shuffle_partitions(df.sparkSession), *cell_sizes
    )
    tree = _build_tree(points, axes, num_points, cell_size)
    partitioned = _partition_points(points, tree, axes, k)
    candidates = partitioned.filter("is_resident").select("cell", "block")
    num_shards = max(1, math.ceil(num_points / tree.cells / cell_sizes[1]))
    task_size = max(ROWS_PER_SALT, 4 * num_points // (tree.cells * num_shards))

    def search(probes: DataFrame) -> DataFrame:
        return _search_cells(
            probes,
            candidates,
            dtype,
            k,
            task_size,
            num_shards,
            max(1, round(num_points / cell_size)),
        )

    def merge_bucket(blocks: pa.Table) -> pa.Table:
        top_k = _merge_candidates(blocks, dtype, k)
        return pack_blocks(
            top_k, np.full(len(top_k), blocks["bucket"][0].as_py()), "bucket"
        )

    def finalize(blocks: pa.Table) -> pa.Table:
        top_k = _merge_candidates(blocks, dtype, k)
        sq_dists, neighbours = _select_top_k(top_k["squared"], top_k["neighbour"], k)
        query_idx, rank = valid = np.nonzero(np.isfinite(sq_dists))
        columns = (
            top_k["point"]["id"][query_idx],
            np.int32(rank + 1),
            neighbours[valid],
            _rounded_distances(sq_dists[valid]),
        )
        return pa.Table.from_arrays(
            columns, ["id", "position", "neighbour", "distance"]
        )

    initial_results = search(_initial_probes(partitioned, tree, dtype, k))
    if num_shards > 1 or (tree.others[tree.cells :] < k).any():
        # Only sharded or sparse cells can give a query multiple initial results to merge.
        initial_results = _repartition_and_group(
            initial_results, ["bucket"]
        ).applyInArrow(merge_bucket, _CANDIDATES_SCHEMA)
    initial_results = materialize(initial_results, "near")
    results = initial_results.unionByName(
        search(_remaining_probes(initial_results, tree, dtype, k))
    )
    return (
        _repartition_and_group(results, ["bucket"])
        .applyInArrow(finalize, _RESULT_SCHEMA)
        .withColumnRenamed("id", key_col)
    )
