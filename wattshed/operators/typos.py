"""Find all pairs of strings at edit distance 1 without a full pairwise comparison within each group.

Each string is split into a few segments. A single edit falls within one segment, so both strings of a pair have the
same prefix and suffix around that segment. That prefix and suffix form the blocking key. Strings in a small block are
compared pairwise.

Large blocks use equi-joins on deletion variants (a string with one character removed) instead. Two strings differ by
a substitution if they share a variant at the same position, and by an insertion if a variant of one equals the other.
The cost therefore scales with input characters and output pairs, not quadratically with group or block size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from wattshed.operators.joins import (
    SALT,
    broadcast_if_small,
    salt_hot_keys,
    get_shuffle_partitions,
)
from wattshed.sources.scratch import materialize

# Long strings are processed in chunks, so the prefix and suffix are hashed once per chunk, not once per character.
PIECE_LENGTH = 64

# More segments and narrower length buckets give smaller blocks, but each string is shuffled once per segment.
PARTS = 3
LENGTH_STEP = 4

# Pairwise comparison is quadratic in the total length of a block's strings.
SMALL_BLOCK_CHARACTERS = 1024


def _delete_char_at(text: Column, place: Column) -> Column:
    """Remove the character at the 1-based position ``place``. Position 0 leaves the string unchanged."""
    return concat(left(text, place - 1), substr(text, place + 1))


def _segment_ids(common_length: Column) -> list[Column]:
    """Return the segment IDs for two strings sharing ``common_length`` characters, bucketed by ``LENGTH_STEP``."""
    length_bucket = (common_length / LENGTH_STEP).cast("int")
    return [length_bucket * PARTS + index for index in range(PARTS)]


def _outside(part: Column) -> tuple[Column, Column]:
    """Return the lengths of the prefix before a segment and the suffix after it."""
    num_positions = (part / PARTS).cast("int") * LENGTH_STEP + 1
    index = part % PARTS
    return (num_positions * index / PARTS).cast("int"), num_positions - (
        num_positions * (index + 1) / PARTS
    ).cast("int")


def _first_differing_segment(longer: Column, shorter: Column) -> Column:
    """Return the ID of the first segment in which two strings differ.

    A pair may share several blocks, so only this segment's block emits it, to avoid duplicates.
    """
    edited_segment, *later_segments = _segment_ids(length(longer) - 1)
    for segment in later_segments:
        prefix_length, _ = _outside(segment)
        edited_segment = when(
            shorter.startswith(left(longer, prefix_length)), segment
        ).otherwise(edited_segment)
    return edited_segment


def _build_blocks(texts: DataFrame, group: str, text: str) -> DataFrame:
    """Group strings by blocking key and return the ``_part`` and ``rows`` of each block with multiple members.

    A block flagged ``is_small`` is collected into one row; a large block has one row per member.
    """
    text_col, (prefix_length, suffix_length) = col(text), _outside(col("_part"))
    # After one edit, the common length is the string's length or one less. Both usually map to the same segments.
    segment_ids = sequence(
        _segment_ids(length(text_col) - 1)[0], _segment_ids(length(text_col))[-1]
    )
    block_key = xxhash64(
        group, "_part", left(text_col, prefix_length), right(text_col, suffix_length)
    )
    members = texts.withColumn("_part", explode(segment_ids)).withColumn(
        "_block", block_key
    )
    # Only hot blocks have a salt above 0. They are known to be large, so their rows need not be co-located for a count.
    members, _, join_keys = salt_hot_keys(
        members, members, ["_block"], spread_by=lit(1)
    )
    is_hot = col(SALT) > 0 if SALT in join_keys else lit(False)
    block_key = when(is_hot, xxhash64(block_key, text_col)).otherwise(block_key)
    # Hashes do not compress, so recompute them after the shuffle instead of shuffling them.
    members = members.repartition(
        get_shuffle_partitions(texts.sparkSession), block_key
    ).withColumn("_block", block_key)

    block_window = Window.partitionBy("_block")
    flags = {
        "is_shared": is_hot | (count("*").over(block_window) > 1),
        "is_small": ~is_hot
        & (F.sum(length(text_col)).over(block_window) <= SMALL_BLOCK_CHARACTERS),
    }
    return (
        members.withColumns(flags)
        .filter("is_shared")
        .groupBy("_block", "_part", "is_small", when(~col("is_small"), text_col))
        .agg(collect_list(struct(*texts.columns)).alias("rows"))
        .select("_part", "is_small", "rows")
    )


def _compare_small_blocks(blocks: DataFrame, key: str, text: str) -> DataFrame:
    """Find rows ``a`` and ``b`` at edit distance 1 in small blocks. The string in ``a`` is never the shorter one."""
    pairs = blocks.withColumn("a", explode("rows")).withColumn("b", explode("rows"))
    text_a = col("a")[text]
    text_b = col("b")[text]
    is_ordered = struct(length(text_a), col("a")[key]) > struct(
        length(text_b), col("b")[key]
    )
    is_one_edit = levenshtein(text_a, text_b, threshold=1) == 1
    return pairs.filter(
        is_ordered
        & is_one_edit
        & (col("_part") == _first_differing_segment(text_a, text_b))
    ).select("a", "b")


def _hash_deletion_variants(
    texts: DataFrame, key: str, group: str, text: str
) -> DataFrame:
    """Hash each string's deletion variant at each position (``place``). Position 0 hashes the original string.

    Only the positions from ``_first`` to ``_last`` are needed for each string.
    """
    text_col = col(text)
    start = col("start")
    chunk = col("piece")
    offset = col("offset")
    context = struct(
        xxhash64(group, left(text_col, start)).alias("before"),
        substring(text_col, start + 1, PIECE_LENGTH).alias("piece"),
        xxhash64(substr(text_col, start + PIECE_LENGTH + 1)).alias("after"),
        xxhash64(substr(text_col, start + PIECE_LENGTH)).alias("after_if_shorter"),
    )
    chunk_starts = texts.withColumn(
        "start", explode(sequence(lit(0), length(text_col), lit(PIECE_LENGTH)))
    )
    # Codegen would defer plain columns to the innermost loop, whereas generator outputs are evaluated once.
    chunks = chunk_starts.select(
        col(key).alias("id"), start, "_first", "_last", inline(array(context))
    )

    original_hash = xxhash64(
        "before", left(chunk, lit(PIECE_LENGTH - 1)), "after_if_shorter"
    )
    variant_hash = xxhash64("before", _delete_char_at(chunk, offset), "after")
    offset_bounds = [
        least(greatest(col(bound) - start, lit(0)), length(chunk))
        for bound in ("_first", "_last")
    ]
    return chunks.withColumn(
        "offset", explode(array_union(array(lit(0)), sequence(*offset_bounds)))
    ).select(
        when(offset == 0, original_hash).otherwise(variant_hash).alias("rest"),
        when(offset == 0, 0).otherwise(start + offset).alias("place"),
        "id",
    )


def _match_deletion_variants(variants: DataFrame) -> DataFrame:
    """Join variants to variants at the same position (substitutions) and to original strings (insertions).

    The many variants with a unique hash are filtered out before the joins.
    """
    hash_count = count("*").over(Window.partitionBy("rest"))
    shared = materialize(
        variants.withColumn("sharers", hash_count)
        .filter(col("sharers") > 1)
        .drop("sharers"),
        "gaps",
    )
    deletions = shared.filter(col("place") > 0)
    originals = shared.filter(col("place") == 0)
    substitutions = deletions.join(
        deletions.withColumnRenamed("id", "other"), ["rest", "place"]
    ).filter(col("id") < col("other"))
    insertions = deletions.join(
        originals.select("rest", col("id").alias("other")), "rest"
    )
    matches = substitutions.select("id", "other", "place", "place").union(
        insertions.select("id", "other", "place", lit(0))
    )
    return matches.toDF("id_a", "id_b", "place_a", "place_b")


def _join_large_blocks(blocks: DataFrame, key: str, group: str, text: str) -> DataFrame:
    """Find rows ``a`` and ``b`` at edit distance 1 in large blocks. The string in ``a`` is never the shorter one."""
    prefix_length, suffix_length = _outside(col("_part"))
    by_text = blocks.select("_part", explode("rows").alias("row")).groupBy("row")
    members = by_text.agg(
        collect_list("_part").alias("parts"),
        F.min(prefix_length + 1).alias("_first"),
        F.max(length(col("row")[text]) - suffix_length).alias("_last"),
    )
    members = materialize(members, "members")
    variants = _hash_deletion_variants(
        members.select("row.*", "_first", "_last"), key, group, text
    )
    max_positions = [F.max(name).alias(name) for name in ("place_a", "place_b")]
    pairs = (
        _match_deletion_variants(variants).groupBy("id_a", "id_b").agg(*max_positions)
    )

    row_lookup = broadcast_if_small(
        members.select(col("row")[key].alias("id"), "row", "parts")
    )
    for side in "ab":
        pairs = pairs.join(
            row_lookup.toDF(f"id_{side}", side, f"parts_{side}"), f"id_{side}"
        )
    text_a = col("a")[text]
    text_b = col("b")[text]
    # Compare the actual strings to rule out hash collisions.
    variants_match = _delete_char_at(text_a, col("place_a")) == _delete_char_at(
        text_b, col("place_b")
    )
    return pairs.filter(
        variants_match
        & array_contains("parts_b", _first_differing_segment(text_a, text_b))
    ).select("a", "b")


def find_one_edit_pairs(texts: DataFrame, key: str, group: str, text: str) -> DataFrame:
    """Pair rows in the same ``group`` whose ``text`` differs by one inserted, deleted or substituted code point.

    ``texts`` must have one row per group and text, with a unique ``key``. Rows with a null in any of the three are
    ignored. The result holds the two rows as structs ``a`` and ``b``, where the text of ``a`` sorts first.
    """
    texts = materialize(
        texts.filter(isnotnull(key) & isnotnull(group) & isnotnull(text)), "texts"
    )
    blocks = materialize(_build_blocks(texts, group, text), "blocks")
    small_blocks = blocks.filter(col("is_small"))
    large_blocks = blocks.filter(~col("is_small"))
    pairs = _compare_small_blocks(small_blocks, key, text).union(
        _join_large_blocks(large_blocks, key, group, text)
    )

    row_a, row_b = col("a"), col("b")
    is_ordered = row_a[text] < row_b[text]
    return pairs.filter(row_a[group] == row_b[group]).select(
        when(is_ordered, row_a).otherwise(row_b).alias("a"),
        when(is_ordered, row_b).otherwise(row_a).alias("b"),
    )
