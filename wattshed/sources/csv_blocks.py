"""Split CSV files of any size into blocks: rows that each hold a fixed number of complete records as decoded text.

Spark shuffles and parses blocks rather than files, so one huge file among many small ones is spread across all tasks.
The columns are ``file_name``, ``modified_at``, ``encoding``, ``header``, ``digest``, ``first_record_no`` and ``text``.
The header is record 0. A file with no records produces one block with null text, and an unreadable file produces one
with null text and null encoding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    is_valid_utf8,
    isnull,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    replace,
    row_number,
    sha2,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from wattshed.functions import csv
from wattshed.operators.joins import skew_aware_join, get_shuffle_partitions
from wattshed.session import SPARK_ERRORS
from wattshed.sources import filesystem
from wattshed.sources.filesystem import Entry
from wattshed.sources.raw_files import (
    is_read_error,
    original_file_name,
    load_entries,
    find_unreadable_files,
)
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import create_local_df

# Small enough that one 4,096-row Parquet reader batch fits in a task's memory.
RECORDS_PER_BLOCK = 250

# When reading a folder, files up to this size are read by a single task; larger ones are split into byte ranges.
WHOLE_FILE_BYTES = 32 * 1024**2

UNREADABLE = "unreadable"

_FILE_COLUMNS = ("file_name", "modified_at", "encoding", "header", "digest")
_BLOCK_COLUMNS = (*_FILE_COLUMNS, "first_record_no", "text")


def is_top_level_file(suffix: str = "") -> Column:
    """Return a predicate matching top-level files whose name ends with ``suffix`` (case-sensitive)."""
    return ~col("file_name").contains("/") & col("file_name").endswith(suffix)


def _create_listing_df(spark: SparkSession, entries: Sequence[Entry]) -> DataFrame:
    rows = [(entry.name, entry.modified_at, entry.size) for entry in entries]
    return create_local_df(
        spark, rows, "file_name string, modified_at timestamp, size long"
    )


def read_files(spark: SparkSession, entries: Sequence[Entry]) -> DataFrame:
    """Read the listed files into a DataFrame of ``file_name``, ``modified_at`` and ``content``."""
    # Spark's file sources skip empty files, so build those rows from the listing.
    empty_files_df = _create_listing_df(
        spark, [entry for entry in entries if not entry.size]
    )
    files_df = empty_files_df.select(
        "file_name", "modified_at", lit(b"").alias("content")
    )
    if any(entry.size for entry in entries):
        non_empty_files_df = load_entries(
            spark, [entry for entry in entries if entry.size], "binaryFile"
        )
        file_name = original_file_name(substring_index("path", "/", -1))
        files_df = files_df.union(
            non_empty_files_df.select(file_name, "modificationTime", "content")
        )
    return files_df


def decode_files(files_df: DataFrame) -> DataFrame:
    """Filter to top-level '.csv' files and add ``encoding``, ``text`` and ``header`` columns."""
    content = col("content")
    return (
        files_df.filter(is_top_level_file(".csv"))
        .withColumn(
            "encoding", csv.get_encoding_name(is_valid_utf8(content.cast("string")))
        )
        .withColumn("text", csv.decode(csv.strip_bom(content), col("encoding")))
        .withColumn("header", csv.parse_header(col("text")))
    )


def split_files_into_blocks(
    files_df: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Split top-level '.csv' files into blocks and repartition them, leaving record parsing to downstream tasks."""
    # Compute the digest in a separate projection; in the generator's select it would be recomputed for every block.
    decoded_df = decode_files(files_df).withColumn("digest", sha2("content", 256))
    exploded_blocks = posexplode_outer(
        csv.split_blocks(col("text"), records_per_block)
    ).alias("block_no", "text")
    blocks_df = decoded_df.select(*_FILE_COLUMNS, exploded_blocks)
    blocks_df = blocks_df.withColumn(
        "first_record_no", zeroifnull("block_no").cast("long") * records_per_block
    )
    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    return blocks_df.select(*_BLOCK_COLUMNS).repartition(
        num_partitions, "file_name", "first_record_no"
    )


def validate_blocks(blocks_df: DataFrame) -> DataFrame:
    """Add each block's ``fault`` and ``record_count`` and materialize the result, unless already validated."""
    if "fault" in blocks_df.columns:
        return blocks_df
    text = col("text")
    fault = (
        when(isnull("encoding"), UNREADABLE)
        .when(text.isNull(), "no_header")
        .when(csv.fits_width(text, array_size("header")), None)
        .when(csv.fits_width(text, lit(None)), "long")
        .otherwise("open_quote")
    )
    validated_df = blocks_df.withColumns(
        {"fault": fault, "record_count": array_size(csv.split_records(text))}
    )
    return materialize(validated_df, "blocks")


def _accumulate_quote_state(df: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Convert ``from_outside`` and ``from_inside`` from per-row quote states to cumulative states over the window.

    The flags say whether a text ends inside a quoted field when it starts outside or inside one, respectively. Each
    row therefore preserves, toggles or resets the state, and the cumulative state is the value of the last reset with
    all later toggles applied.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    odd_flips = col("odd_flips")
    last_reset = last(
        when(from_outside == from_inside, from_outside != odd_flips), ignorenulls=True
    ).over(running_window)
    return df.withColumn(
        "odd_flips", count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    ).withColumns(
        {
            "from_outside": coalesce(last_reset, lit(False)) != odd_flips,
            "from_inside": coalesce(last_reset, lit(True)) != odd_flips,
        }
    )


def _read_lines_by_byte_range(
    spark: SparkSession, entries: Sequence[Entry]
) -> DataFrame:
    """Read lines with their quote state and running record count for both possible start states of their byte range."""
    line = col("value")
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    lines_df = load_entries(spark, entries, "text", lineSep="\n").select(
        original_file_name(file_name).alias("file_name"),
        col("_metadata.file_block_start").alias("range_start"),
        monotonically_increasing_id().alias("line_no"),
        line.cast("binary").alias("line"),
        is_valid_utf8(line).alias("is_utf8"),
        line.isin("", "\r").alias("is_empty"),
        (~csv.is_closed(line)).alias("from_outside"),
        (~line.contains('"') | ~csv.is_closed(concat(lit('"'), line))).alias(
            "from_inside"
        ),
    )
    running_window = (
        Window.partitionBy("file_name", "range_start")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    record_counts = {
        f"ended_{start_state}": count_if(~col(start_state) & ~col("is_empty")).over(
            running_window
        )
        for start_state in ("from_outside", "from_inside")
    }
    lines_df = _accumulate_quote_state(lines_df, running_window).withColumns(
        {**record_counts, "line_no": row_number().over(running_window)}
    )
    return materialize(lines_df, "lines")


def _resolve_range_start_states(lines_df: DataFrame) -> DataFrame:
    """Determine whether each byte range starts inside a quoted field and how many records end before it.

    A file's ``line_hash`` covers the bytes and position of every line, including blank lines. Equal-sized files that
    are read together have the same byte ranges, so their hashes match exactly when their contents do.
    """
    hashes = {
        f"hash_{seed}": xxhash64(lit(seed), "range_start", "line_no", "line")
        for seed in (1, 2)
    }
    ranges_df = lines_df.groupBy("file_name", "range_start").agg(
        bool_and("is_utf8").alias("is_utf8"),
        F.sum(length("line") + 1).alias("line_bytes"),
        *[bit_xor(value).alias(name) for name, value in hashes.items()],
        *[
            max_by(name, "line_no").alias(name)
            for name in (
                "from_outside",
                "from_inside",
                "ended_from_outside",
                "ended_from_inside",
            )
        ],
    )
    running_window = Window.partitionBy("file_name").orderBy("range_start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_count = when(col("starts_inside"), col("ended_from_inside")).otherwise(
        col("ended_from_outside")
    )
    return (
        _accumulate_quote_state(ranges_df, running_window)
        .withColumn("starts_inside", lag("from_outside", 1, False).over(running_window))
        .select(
            "file_name",
            "range_start",
            "starts_inside",
            (F.sum(record_count).over(running_window) - record_count).alias(
                "ended_before"
            ),
            when(
                last("from_outside").over(file_window),
                F.sum(record_count).over(file_window),
            ).alias("unclosed_no"),
            csv.get_encoding_name(bool_and("is_utf8").over(file_window)).alias(
                "encoding"
            ),
            F.sum("line_bytes").over(file_window).alias("line_bytes"),
            concat_ws(":", *[bit_xor(name).over(file_window) for name in hashes]).alias(
                "line_hash"
            ),
        )
    )


def read_large_file_blocks(
    spark: SparkSession,
    entries: Sequence[Entry],
    records_per_block: int = RECORDS_PER_BLOCK,
    keep_unclosed: bool = False,
) -> DataFrame:
    """Blocks of files that many tasks read in byte ranges, even where quoted line breaks cross the ranges.

    An unclosed record runs to the end of its file and has no fields, so a lone quote stands in for its text unless
    ``keep_unclosed`` asks for all of it.
    """
    lines_df = _read_lines_by_byte_range(spark, entries)
    start_states_df = materialize(_resolve_range_start_states(lines_df), "ranges")
    file_level_cols = ("encoding", "unclosed_no", "line_bytes", "line_hash")
    files_df = _create_listing_df(spark, entries).join(
        start_states_df.select("file_name", *file_level_cols).distinct(),
        "file_name",
        "left",
    )

    def select_by_start_state(prefix: str) -> Column:
        return when(col("starts_inside"), col(f"{prefix}_inside")).otherwise(
            col(f"{prefix}_outside")
        )

    ends_in_quotes = select_by_start_state("from")
    record_no = col("record_no")
    numbered_df = (
        lines_df.join(start_states_df, ["file_name", "range_start"])
        .filter(ends_in_quotes | ~col("is_empty"))
        .withColumn(
            "record_no",
            col("ended_before")
            + select_by_start_state("ended_from")
            - (~ends_in_quotes).cast("int"),
        )
        .filter(lit(keep_unclosed) | ~record_no.eqNullSafe(col("unclosed_no")))
        .select("file_name", "encoding", "record_no", "line", "range_start", "line_no")
    )
    unclosed_df = files_df.dropna(subset="unclosed_no")
    if keep_unclosed:
        # A file has a trailing newline if its size, excluding any BOM, equals its line lengths plus one newline each.
        unclosed_df = unclosed_df.filter((col("size") - col("line_bytes")).isin(0, 3))
    last_line = lit(b"" if keep_unclosed else b'"')
    numbered_df = numbered_df.union(
        unclosed_df.select(
            "file_name", "encoding", "unclosed_no", last_line, "size", lit(0)
        )
    )

    sortable_line = struct(
        record_no,
        "range_start",
        "line_no",
        csv.decode(col("line"), col("encoding")).alias("text"),
    )
    blocks_df = materialize(
        numbered_df.groupBy(
            "file_name",
            "encoding",
            (record_no - record_no % records_per_block).alias("first_record_no"),
        ).agg(
            array_join(sort_array(collect_list(sortable_line))["text"], "\n").alias(
                "text"
            )
        ),
        "blocks",
    )

    files_df = files_df.select(
        "file_name", "modified_at", concat_ws(":", "size", "line_hash").alias("digest")
    )
    first_blocks_df = files_df.join(
        blocks_df.filter(col("first_record_no") == 0), "file_name", "left"
    )
    first_blocks_df = first_blocks_df.withColumn(
        "header", csv.parse_header(col("text"))
    )
    first_blocks_df = materialize(
        first_blocks_df.fillna({"encoding": csv.UTF_8, "first_record_no": 0}), "headers"
    )
    headers_df = first_blocks_df.select("file_name", "modified_at", "digest", "header")
    blocks_df = first_blocks_df.unionByName(
        skew_aware_join(
            blocks_df.filter(col("first_record_no") > 0), headers_df, ["file_name"]
        )
    )
    return blocks_df.select(*_BLOCK_COLUMNS)


def read_entry_blocks(
    spark: SparkSession,
    entries: Sequence[Entry],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    keep_unclosed: bool = False,
) -> DataFrame:
    """Read the '.csv' entries of one folder into validated blocks. Unreadable files do not fail the whole read."""

    def read_blocks(files: Sequence[Entry]) -> DataFrame:
        blocks_df = split_files_into_blocks(
            read_files(spark, [file for file in files if file.size <= whole_file_bytes])
        )
        if large_files := [file for file in files if file.size > whole_file_bytes]:
            blocks_df = blocks_df.unionByName(
                read_large_file_blocks(spark, large_files, keep_unclosed=keep_unclosed)
            )
        return blocks_df

    files = [
        entry
        for entry in entries
        if entry.name.endswith(".csv") and not entry.is_folder
    ]
    try:
        return validate_blocks(read_blocks(files))
    except SPARK_ERRORS as error:
        if not is_read_error(error):
            raise
    unreadable_files = set(find_unreadable_files(spark, files))
    unreadable_df = _create_listing_df(spark, list(unreadable_files)).select(
        "file_name", "modified_at", lit(0).alias("first_record_no")
    )
    blocks_df = read_blocks([file for file in files if file not in unreadable_files])
    return validate_blocks(
        blocks_df.unionByName(unreadable_df, allowMissingColumns=True)
    )


def read_folder_blocks(
    spark: SparkSession,
    folder: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    keep_unclosed: bool = False,
) -> DataFrame:
    """Read all top-level '.csv' files in a folder, including hidden files, into validated blocks."""
    return read_entry_blocks(
        spark,
        filesystem.list_folder(spark, folder, hidden=True),
        whole_file_bytes,
        keep_unclosed,
    )
