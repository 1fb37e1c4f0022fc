"""Jaccard similarity self-join on word shingles, with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Compute a MinHash signature for each text, and deduplicate texts with identical shingle sets into one node.
2. Assign nodes to LSH buckets. Nodes that match on a whole signature band share a bucket and are candidates.
3. Group neighbouring candidates into blocks of bounded size. Two blocks that share a bucket form a tile, so each
   pair belongs to exactly one tile, and a skewed bucket is spread across many tiles.
4. Compare candidate signatures incrementally within each tile, pruning a pair once it is very unlikely to reach the
   threshold. Fetch shingles only for nodes that still have a candidate pair.
5. Verify each tile's remaining pairs exactly. Emit each node's link count and one edge that preserves connectivity.

Pairs are stored only as bitmaps within a tile and never materialized as rows. Counting links requires every tile.
Deduplication needs only the classes, so it first connects large groups through a chain of tiles and then skips the
tiles within those groups.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from wattshed.llm import minhash
from wattshed.llm.batches import append_kernel_columns, map_groups
from wattshed.llm.columns import column, get_unused_column_name, sanitise_text
from wattshed.llm.key_filter import split_by_bloom_filter
from wattshed.llm.minhash import SimilarityConfig
from wattshed.operators.components import connected_components
from wattshed.operators.joins import skew_aware_join
from wattshed.sources.scratch import materialize

# Target number of nodes per block. A long text counts as one node per _SHINGLES_PER_NODE shingles.
BLOCK_NODES = 512
_SHINGLES_PER_NODE = 1024

_SLICE_BYTES = 512 * 1024
_TILE = ["low_block", "high_block"]


def _build_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return [
        minhash.hash_shingles(text, similarity.shingle_words)
        for text in texts.to_pylist()
    ]


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        shingle_sets = _build_shingle_sets(batch, similarity)
        signatures = [
            row.tobytes()
            for row in minhash.compute_signatures(shingle_sets, similarity.hashes)
        ]
        return [
            list(map(minhash.fingerprint, shingle_sets)),
            list(map(len, shingle_sets)),
            signatures,
        ]

    sketch_schema = "fingerprint binary, shingle_count long, signature binary"
    sketches = append_kernel_columns(
        texts, [col("text")], sketch_schema, lambda: sketch_batch, ["id"], _SLICE_BYTES
    )
    return materialize(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    min_aggs = [
        F.min(name).alias(name) for name in ("node", "id", "shingle_count", "signature")
    ]
    return materialize(
        sketches.groupBy("fingerprint").agg(*min_aggs, count("*").alias("copies")),
        "nodes",
    )


def _get_bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH ``bucket`` with multiple nodes, with its smallest node id as ``first``."""
    band_bytes = 2 * similarity.band_hashes
    bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    entries = bands.select(bucket.alias("bucket"), "node", "shingle_count")
    bucket_sizes = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    shared_buckets = materialize(
        bucket_sizes.filter(col("size") > 1).drop("size"), "buckets"
    )
    candidates, _ = split_by_bloom_filter(
        entries, col("bucket"), shared_buckets.select("bucket")
    )
    return materialize(candidates.join(shared_buckets, "bucket"), "members")


def _assign_anchors(members: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``weight`` and an ``anchor``, the smallest node id across all its buckets."""
    weight = greatest(F.max("shingle_count") / _SHINGLES_PER_NODE, lit(1))
    return materialize(
        members.groupBy("node").agg(
            F.min("first").alias("anchor"), weight.alias("weight")
        ),
        "anchors",
    )


def _find_hot_anchors(node_anchors: DataFrame, block_nodes: int) -> DataFrame:
    """Return each ``anchor`` that exceeds one block, with the number of ``parts`` to split it into."""
    part_counts = node_anchors.groupBy("anchor").agg(
        ceil(F.sum("weight") / block_nodes).alias("parts")
    )
    return part_counts.filter(col("parts") > 1)


def _assign_blocks(node_anchors: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each ``node`` to a ``block`` by its ``anchor``, salting hot anchors with a ``part`` number."""
    salt = pmod(xxhash64("node"), "parts")
    with_part_counts = skew_aware_join(
        node_anchors, _find_hot_anchors(node_anchors, block_nodes), ["anchor"], "left"
    )
    return with_part_counts.select(
        "node", "anchor", salt.alias("part"), xxhash64("anchor", salt).alias("block")
    )


def _assign_tiles(block_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to the tile for its ``block`` and the ``other`` block, flagging whether its own is lower."""
    low = least("block", "other").alias("low_block")
    high = greatest("block", "other").alias("high_block")
    return block_pairs.select(
        "node", low, high, (col("block") <= col("other")).alias("is_low")
    )


def _assign_candidate_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each node to a tile for every block that it shares a bucket with."""
    member_blocks = members.join(blocks, "node").select("bucket", "node", "block")
    bucket_blocks = member_blocks.select(
        "bucket", col("block").alias("other")
    ).distinct()
    return _assign_tiles(member_blocks.join(bucket_blocks, "bucket")).distinct()


def _assign_adjacent_tiles(blocks: DataFrame) -> DataFrame:
    """Assign each node of a hot anchor to the tiles that pair its block with the previous and next blocks."""
    hot_nodes = blocks.filter(col("part").isNotNull())
    adjacent_blocks = array(
        *[xxhash64("anchor", col("part") + offset) for offset in (-1, 1)]
    )
    return _assign_tiles(hot_nodes.withColumn("other", explode(adjacent_blocks)))


def _assign_remaining_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign tiles as in ``_assign_candidate_tiles``, excluding those within a single negative anchor.

    Anchors are matched before blocks, so the excluded assignments are never generated as rows.
    """
    member_blocks = materialize(
        members.join(blocks, "node").select("bucket", "node", "anchor", "block"),
        "placed",
    )
    bucket_blocks = member_blocks.select(
        "bucket", col("anchor").alias("host"), col("block").alias("other")
    )
    anchor_pairs = member_blocks.join(bucket_blocks.drop("other").distinct(), "bucket")
    anchor_pairs = anchor_pairs.filter(
        (col("anchor") >= 0) | (col("anchor") != col("host"))
    )
    return _assign_tiles(
        anchor_pairs.join(bucket_blocks.distinct(), ["bucket", "host"])
    ).distinct()


def _prune(visits: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Prune each tile's candidate pairs and return the nodes that still have one.

    ``place`` is a node's index within the tile, and ``partners`` is a bitmap of its higher-indexed candidates.
    """
    steps = similarity.pruning_steps()

    def prune_tile(tile: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        *passthrough_cols, is_low, signatures = zip(*rows)
        signature_matrix = np.frombuffer(b"".join(signatures), np.uint16).reshape(
            len(signatures), -1
        )
        pair_mask = np.triu(
            np.not_equal.outer(is_low, is_low) | (tile[0] == tile[1]), 1
        )
        left, right = minhash.find_candidate_pairs(
            signature_matrix, pair_mask, similarity.band_hashes, steps
        )
        is_candidate = np.zeros_like(pair_mask)
        is_candidate[left, right] = True
        indices = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
        for position, (row, bitmap) in enumerate(
            zip(indices, np.packbits(is_candidate[indices][:, indices], axis=1))
        ):
            yield *tile, position, bitmap.tobytes(), *(
                values[row] for values in passthrough_cols
            )

    value_cols = ["node", "copies", "fingerprint", "id_hash", "is_low", "signature"]
    schema = (
        "low_block long, high_block long, place int, partners binary, "
        "node long, copies long, fingerprint binary, id_hash long"
    )
    visits = visits.withColumn("id_hash", xxhash64("id"))
    return materialize(
        map_groups(visits, _TILE, value_cols, prune_tile, schema), "survivors"
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs using exact Jaccard similarity.

    Return a row per tile and linked ``node``, with its count of linked documents (``links``) and component ``root``.
    """

    def shingle_batch(batch: pa.Array) -> list:
        shingle_sets = _build_shingle_sets(batch, similarity)
        return [
            list(map(minhash.fingerprint, shingle_sets)),
            [shingles.tobytes() for shingles in shingle_sets],
        ]

    def verify_tile(tile: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, nodes, copies, bitmaps, shingles = zip(*rows)
        shingle_sets = [np.frombuffer(packed, np.uint64) for packed in shingles]
        candidate_indices = [
            np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            for bitmap in bitmaps
        ]
        adjacency = minhash.verify_candidate_pairs(
            shingle_sets, candidate_indices, similarity.threshold
        )
        for node, n_links, root in zip(
            nodes,
            (adjacency @ np.array(copies)).tolist(),
            minhash.find_component_roots(adjacency),
        ):
            if n_links:
                yield node, n_links, nodes[root]

    candidate_texts, _ = split_by_bloom_filter(
        texts, xxhash64("id"), candidates.select("id_hash")
    )
    shingles_df = append_kernel_columns(
        candidate_texts,
        [col("text")],
        "fingerprint binary, shingles binary",
        lambda: shingle_batch,
        [],
    )
    members = candidates.join(
        shingles_df.dropDuplicates(["fingerprint"]).hint("merge"), "fingerprint"
    )
    value_cols = ["place", "node", "copies", "partners", "shingles"]
    return materialize(
        map_groups(
            members, _TILE, value_cols, verify_tile, "node long, links long, root long"
        ),
        "links",
    )


def _find_links(
    visits: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return _verify_candidates(
        _prune(visits.join(nodes, "node"), similarity), texts, similarity
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("node", "root").toDF("a", "b"))


def _find_spanning_links(
    members: DataFrame, find_links: Callable[[DataFrame], DataFrame], block_nodes: int
) -> DataFrame:
    """Find a subset of links that produces the same connected components as the full set.

    A chain of adjacent tiles, two per node, connects most of a large near-duplicate group. Each component larger than
    one block is then assigned its own negative anchor and compared only with nodes outside it.
    """
    node_anchors = _assign_anchors(members)
    blocks = _assign_blocks(node_anchors, block_nodes)
    if _find_hot_anchors(node_anchors, block_nodes).isEmpty():
        return find_links(_assign_candidate_tiles(members, blocks))

    adjacent_links = find_links(_assign_adjacent_tiles(blocks))
    components = node_anchors.join(_find_components(adjacent_links), "node").withColumn(
        "anchor", -1 - col("component")
    )
    large_components = skew_aware_join(
        components, _find_hot_anchors(components, block_nodes), ["anchor"]
    ).select("node", col("anchor").alias("own"))
    updated_anchors = (
        node_anchors.join(large_components, "node", "left")
        .withColumn("anchor", coalesce("own", "anchor"))
        .drop("own")
    )
    blocks = _assign_blocks(materialize(updated_anchors, "anchors"), block_nodes)
    return adjacent_links.union(find_links(_assign_remaining_tiles(members, blocks)))


def _build_duplicate_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the class of each ``fingerprint`` that has exact duplicates or links. ``n_links`` counts both."""
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_find_components(links), "node")
    )

    members = nodes.join(linked_nodes, "node", "left").select(
        "fingerprint",
        "id",
        "copies",
        coalesce("component", "node").alias("component"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    members = materialize(members.filter(col("n_links") > 0), "linked")
    class_stats = members.groupBy("component").agg(
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        min_by("fingerprint", struct(isnull("id"), "id", "fingerprint")).alias("head"),
    )
    classes = skew_aware_join(members, class_stats, ["component"]).withColumn(
        "is_head", col("fingerprint") == col("head")
    )
    return materialize(
        classes.select("fingerprint", "class_id", "class_size", "n_links", "is_head"),
        "classes",
    )


def _select_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(column(key).alias("id"), sanitise_text(text).alias("text"))


def compute_jaccard_classes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicates and return each document's ``key``, ``class_id``, ``n_links`` and ``class_size``.

    ``n_links`` counts the other documents at or above the similarity threshold, including exact duplicates. A class
    is a connected component of these links, and its id is its smallest key.

    Text is lower-cased and split on ASCII whitespace. A text shorter than a shingle becomes a single shingle, so null,
    empty and blank texts are duplicates of each other. Texts are never truncated. Keys may be null or non-unique:
    each row is a document, and a class with only null keys has a null id. Other columns are ignored.
    """
    texts = _select_texts(docs, key, text)
    sketches = _compute_sketches(texts, similarity)
    nodes = _deduplicate_sketches(sketches)
    members = _get_bucket_members(nodes, similarity)
    tile_assignments = _assign_candidate_tiles(
        members, _assign_blocks(_assign_anchors(members), block_nodes)
    )
    classes = _build_duplicate_classes(
        nodes, _find_links(tile_assignments, nodes, texts, similarity)
    )
    return skew_aware_join(
        sketches.select("id", "fingerprint"), classes, ["fingerprint"], "left"
    ).select(
        col("id").alias(key),
        coalesce("class_id", "id").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep one row with the smallest key from each class of ``compute_jaccard_classes``, preserving all columns.

    Documents with no links pass through without a shuffle. The cost of a near-duplicate group is linear in its size
    rather than quadratic.
    """
    texts = _select_texts(docs, key, text)
    sketches = _compute_sketches(texts, similarity)
    nodes = _deduplicate_sketches(sketches)
    find_links = partial(_find_links, nodes=nodes, texts=texts, similarity=similarity)
    classes = _build_duplicate_classes(
        nodes,
        _find_spanning_links(
            _get_bucket_members(nodes, similarity), find_links, block_nodes
        ),
    )
    candidates, unique_docs = split_by_bloom_filter(
        docs,
        column(key),
        sketches.join(classes, "fingerprint", "left_semi").select("id"),
    )

    def fingerprint_batch(batch: pa.Array) -> list:
        return [list(map(minhash.fingerprint, _build_shingle_sets(batch, similarity)))]

    # Keys may not be unique, so join on the shingle fingerprint instead.
    fingerprint, class_id, is_head = (
        get_unused_column_name(docs, base_name)
        for base_name in ("fingerprint", "class_id", "is_head")
    )
    candidates = append_kernel_columns(
        candidates,
        [sanitise_text(text)],
        f"{fingerprint} binary",
        lambda: fingerprint_batch,
    )
    class_lookup = classes.select("fingerprint", "class_id", "is_head").toDF(
        fingerprint, class_id, is_head
    )
    should_keep = isnull(is_head) | (
        col(is_head) & column(key).eqNullSafe(col(class_id))
    )
    representatives = candidates.join(class_lookup, fingerprint, "left").filter(
        should_keep
    )
    # Deduplicate on an expression other than the join key so Spark can still split a skewed fingerprint in the join.
    representatives = representatives.withColumn(
        fingerprint, F.hex(fingerprint)
    ).dropDuplicates([fingerprint])
    return unique_docs.unionByName(representatives.drop(fingerprint, class_id, is_head))
