"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

In each iteration, every node is labelled with the first node of its neighbourhood in a pseudo-random order, and nodes
with the same label are merged. The graph shrinks by a constant factor in expectation, so even a long chain needs only
a logarithmic number of progressively cheaper iterations. Adjacency lists are never collected. As in the paper, once
the graph has shrunk to a fixed size it is finished by union-find in a single task, which avoids many small iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wattshed.operators.joins import broadcast_if_small
from wattshed.sources.scratch import materialize

# Union-find on this many edges takes about 100 MB.
EDGES_PER_TASK = 1_000_000


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b"))


def _propagate_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        # Input groups are usually stars around their smallest id, so ordering by id first contracts them in one pass.
        return xxhash64(lit(iteration), node_col) if iteration else col(node_col)

    edge_label = when(priority("a") < priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), edge_label.alias("name")
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("name", priority("name")).alias("name")),
        "names",
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labels = broadcast_if_small(labels)
    for end in "ab":
        edges = (
            edges.join(labels.withColumnRenamed("node", end), end)
            .drop(end)
            .withColumnRenamed("name", end)
        )
    return edges


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.concatenate(
        [
            np.empty((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, given edges as the bigint columns ``a`` and ``b``.

    A component is identified by one of its node ids. Nodes with only self-loops are omitted.
    """
    edges = materialize(_drop_self_loops(edges), "edges")
    label_history: list[DataFrame] = []
    while edges.count() > edges_per_task:
        label_history.append(_propagate_labels(edges, len(label_history)))
        edges = materialize(
            _drop_self_loops(_relabel_edges(edges, label_history[-1])).distinct(),
            "edges",
        )

    components = materialize(
        edges.coalesce(1).mapInArrow(_union_find, "node long, component long"),
        "components",
    )
    for labels in reversed(label_history):
        joined = labels.join(
            broadcast_if_small(components.toDF("name", "component")), "name", "left"
        )
        components = materialize(
            joined.select("node", coalesce("component", "name").alias("component")),
            "traced",
        )
    return components
