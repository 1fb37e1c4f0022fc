"""Extract: land each CSV dataset in the raw directory, uncleaned, as its own Parquet table, and publish the raw zone.

Small files are batched for reading, validation and schema inference. On mounted filesystems, the tasks of a single
Spark job write them all, regardless of schema. On other storage, and for files with many rows, there is one job per
distinct schema, however many files share it. Each large dataset gets its own job.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from wattshed.functions import csv
from wattshed.functions.text import quoted
from wattshed.operators.joins import skew_aware_join, get_shuffle_partitions
from wattshed.session import SPARK_ERRORS, find_failing_items, run_concurrently
from wattshed.sources import filesystem
from wattshed.sources.batch_log import read_parts
from wattshed.sources.csv_blocks import (
    WHOLE_FILE_BYTES,
    read_entry_blocks,
    split_files_into_blocks,
    is_top_level_file,
)
from wattshed.sources.csv_records import (
    CsvScan,
    check_files,
    infer_column_types,
    parse_data_records,
    deduplicate_column_names,
)
from wattshed.sources.datasets import (
    BrokenCsvError,
    CsvParser,
    Dataset,
    list_datasets,
    parse_csv,
    signature,
)
from wattshed.sources.scratch import materialize, new_scratch_path
from wattshed.sources.sinks import TABLE_COL, replace_table, replace_tables
from wattshed.sources.small_tables import (
    has_other_files,
    to_parquet_bytes,
    replace_file,
    build_arrow_table,
)
from wattshed.sources.tables import create_local_df
from wattshed.sources.zones import LAKE_SETTING, RAW_PREFIX, Zones

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "dataset string, status string, encoding string, row_count long, column_count int"
)
PREVIEW_ROWS = 3

# Tables with more fields than this (rows x columns) use Spark's writer, which distributes the write across tasks.
SMALL_TABLE_FIELDS = 2_000_000

_OUTCOME_SCHEMA = f"`{TABLE_COL}` string, zone_error string, lake_error string"


class NoCsvFileError(FileNotFoundError):
    """Raised when the raw directory contains no CSV files to extract."""


class _Publisher:
    """Copies tables to the lake as they land. The first error stops further publishing but does not fail the job."""

    def __init__(self, spark: SparkSession, zones: Zones):
        self.lake = zones.lake_zone(spark, "raw")
        self.has_failed = False
        if self.lake is None:
            log.warning(
                "No lake is configured (%s); the raw zone is not published",
                LAKE_SETTING,
            )

    def publish(self, write_to: Callable[[str], object]) -> None:
        if self.lake is None or self.has_failed:
            return
        try:
            write_to(self.lake)
        except SPARK_ERRORS:
            self.has_failed = True
            log.exception("Publishing the raw zone to %s failed", self.lake)


@dataclass(frozen=True)
class _Layout:
    """A group of small datasets with the same schema, with their staged records and per-table row counts."""

    spark: SparkSession
    staged: str
    columns: Sequence[Row]
    sizes: Mapping[str, int]

    def land(self, zone: str, publisher: _Publisher) -> list[str]:
        """Write and publish the tables, and return the names of those that failed to write."""
        part_paths = [self.staged] if any(self.sizes.values()) else []
        records = read_parts(
            self.spark, part_paths, f"`{TABLE_COL}` string, fields array<string>"
        )
        column_names = deduplicate_column_names(
            [column.column_name for column in self.columns]
        )
        typed_columns = [
            expr(
                f"cast(nullif(get(fields, {position - 1}), '') AS {data_type}) AS {quoted(name)}"
            )
            for name, (position, _, data_type) in zip(column_names, self.columns)
        ]

        def write(tables: Sequence[str], target: str) -> None:
            selected_records = (
                records
                if len(tables) == len(self.sizes)
                else records.filter(col(TABLE_COL).isin(list(tables)))
            )
            replace_tables(
                selected_records,
                col(TABLE_COL),
                typed_columns,
                target,
                {table: self.sizes[table] for table in tables},
            )

        failed_tables = find_failing_items(
            self.spark, partial(write, target=zone), list(self.sizes)
        )
        publisher.publish(partial(write, sorted(self.sizes.keys() - failed_tables)))
        return failed_tables


def _dataset_name() -> Column:
    return regexp_replace("file_name", r"\.csv\z", "")


def _table_name() -> Column:
    return concat(lit(RAW_PREFIX), _dataset_name())


def _log_previews(scan: CsvScan) -> None:
    if log.isEnabledFor(logging.INFO):
        preview = array_join(
            F.slice(csv.split_records(col("text")), 2, PREVIEW_ROWS), "\n"
        ).alias("preview")
        previews = (
            scan.sound_blocks()
            .filter(col("first_record_no") == 0)
            .select("file_name", preview)
        )
        shapes = scan.files.select("file_name", "encoding", "row_count", size("header"))
        for row in shapes.join(previews, "file_name").toLocalIterator():
            log.info("%s (%s): %d rows, %d columns\n%s", *row)


def _infer_file_schemas(scan: CsvScan) -> DataFrame:
    """Return each valid file's table name, ``row_count``, inferred ``columns`` and schema hash (``layout``)."""
    columns = sort_array(
        collect_list(struct("position", "column_name", "data_type"))
    ).alias("columns")
    files = infer_column_types(scan.blocks).groupBy("file_name").agg(columns)
    files = files.join(
        scan.files.filter(isnull("fault")).select("file_name", "row_count"), "file_name"
    )
    return materialize(
        files.withColumns(
            {"layout": md5(to_json("columns")), TABLE_COL: _table_name()}
        ),
        "layouts",
    )


def _write_tables(
    batches: Iterator[pa.RecordBatch], zone: str, lake: str | None
) -> Iterator[tuple]:
    """Write and publish tables from sorted blocks, yielding ``(table, zone_error, lake_error)`` for each."""
    blocks = (
        block
        for batch in batches
        for block in zip(
            batch[TABLE_COL].to_pylist(), batch["columns"], batch["records"]
        )
    )
    for table, table_blocks in groupby(blocks, itemgetter(0)):
        if any(has_other_files(target, table) for target in (zone, lake) if target):
            continue
        _, schemas, records = zip(*table_blocks)
        column_names, data_types = zip(
            *map(itemgetter("column_name", "data_type"), json.loads(schemas[0].as_py()))
        )
        arrow_table = build_arrow_table(
            pa.concat_arrays([block.values for block in records]),
            deduplicate_column_names(column_names),
            data_types,
        )
        parquet_bytes = to_parquet_bytes(arrow_table)
        zone_error = replace_file(parquet_bytes, zone, table)
        yield table, zone_error, (
            replace_file(parquet_bytes, lake, table)
            if lake and not zone_error
            else None
        )


def _land_in_tasks(
    scan: CsvScan, files: DataFrame, zone: str, publisher: _Publisher
) -> DataFrame:
    """Write and publish the small tables in one job. Return one row per table, with ``zone_error`` set on failure.

    All tables are skipped unless the zone and the lake are on mounted filesystems. Tables last written by Spark's
    writer are also skipped, because only that writer removes their old part files.
    """
    spark = files.sparkSession
    zone_dir, lake_dir = filesystem.get_local_path(spark, zone), None
    if zone_dir is None or (
        publisher.lake
        and not (lake_dir := filesystem.get_local_path(spark, publisher.lake))
    ):
        return create_local_df(spark, [], _OUTCOME_SCHEMA)
    lake_dir = None if publisher.has_failed else lake_dir

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result_batch in batched(_write_tables(batches, zone_dir, lake_dir), 1024):
            columns = [pa.array(values, pa.string()) for values in zip(*result_batch)]
            yield pa.RecordBatch.from_arrays(
                columns, [TABLE_COL, "zone_error", "lake_error"]
            )

    small_files = files.filter(col("row_count") * size("columns") <= SMALL_TABLE_FIELDS)
    small_files = small_files.select(
        "file_name", TABLE_COL, to_json("columns").alias("columns")
    )
    # Force a sort-merge join: repeated headers compress so well that Spark would wrongly broadcast this side.
    blocks = scan.blocks.join(small_files.hint("merge"), "file_name").repartition(
        get_shuffle_partitions(spark), TABLE_COL
    )
    records = F.filter(
        csv.split_records(col("text")),
        lambda _, index: col("first_record_no") + index > 0,
    )
    records = transform(records, lambda record: csv.split_fields(record))
    blocks = blocks.sortWithinPartitions(TABLE_COL, "first_record_no").select(
        TABLE_COL, "columns", records.alias("records")
    )
    results = materialize(
        blocks.mapInArrow(write_partition, _OUTCOME_SCHEMA), "outcomes"
    )

    for table, error in (
        results.select(TABLE_COL, "zone_error").dropna().toLocalIterator()
    ):
        log.warning("Saving %s failed: %s", table, error)
    if publish_failure := results.select("lake_error").dropna().first():
        publisher.has_failed = True
        log.error(
            "Publishing the raw zone to %s failed: %s",
            publisher.lake,
            publish_failure.lake_error,
        )
    return results


def _stage_by_layout(scan: CsvScan, files: DataFrame) -> list[_Layout]:
    """Stage the parsed records partitioned by ``layout``, so each layout's writes scan only its own partition."""
    spark = files.sparkSession
    if files.isEmpty():
        return []

    staging_path = new_scratch_path(spark, "staged")
    sort_columns = ("layout", TABLE_COL, "first_record_no")
    blocks = skew_aware_join(
        scan.blocks, files.select("file_name", "layout", TABLE_COL), ["file_name"]
    )
    blocks = blocks.select(*sort_columns, "text").repartitionByRange(
        get_shuffle_partitions(spark), *sort_columns
    )
    records = parse_data_records(blocks.sortWithinPartitions(*sort_columns)).select(
        TABLE_COL, "fields", "layout"
    )
    records.write.partitionBy("layout").parquet(staging_path)

    layouts = (
        files.groupBy("layout", "columns")
        .agg(collect_list(struct(TABLE_COL, "row_count")))
        .collect()
    )
    return [
        _Layout(
            spark,
            filesystem.join(staging_path, f"layout={schema_hash}"),
            columns,
            dict(row_counts),
        )
        for schema_hash, columns, row_counts in sorted(
            layouts, key=lambda layout: -len(layout[-1])
        )
    ]


def _land_small(scan: CsvScan, zone: str, publisher: _Publisher) -> DataFrame:
    scan.log_faults()
    _log_previews(scan)
    spark = scan.files.sparkSession
    files = _infer_file_schemas(scan)
    task_results = _land_in_tasks(scan, files, zone, publisher)
    layouts = _stage_by_layout(scan, files.join(task_results, TABLE_COL, "left_anti"))
    failures_by_layout = run_concurrently(
        spark, lambda layout: layout.land(zone, publisher), layouts
    )
    failed_tables = create_local_df(
        spark,
        [(table,) for failures in failures_by_layout for table in failures],
        "unsaved string",
    )
    failed_tables = failed_tables.union(
        task_results.filter(isnotnull("zone_error")).select(TABLE_COL)
    )
    has_landed = isnull("fault") & isnull("unsaved")
    return scan.files.join(
        failed_tables, col("unsaved") == _table_name(), "left"
    ).select(
        _dataset_name().alias("dataset"),
        when(has_landed, "landed").otherwise("failed").alias("status"),
        "encoding",
        when(has_landed, col("row_count")).alias("row_count"),
        when(has_landed, size("header")).alias("column_count"),
    )


def _land_large(
    dataset: Dataset, zone: str, publisher: _Publisher, parse: CsvParser
) -> tuple:
    encoding, table = None, RAW_PREFIX + dataset.name
    try:
        parsed = parse(dataset.entry)
        encoding, (df, row_count) = parsed.encoding, parsed.typed()
        path = replace_table(df, zone, table, row_count > 0)
    except (BrokenCsvError, *SPARK_ERRORS) as error:
        log.warning("Skipping %s: %s", dataset.entry.name, error)
        return dataset.name, "failed", getattr(error, "encoding", encoding), None, None
    shape = row_count, len(df.columns)
    if log.isEnabledFor(logging.INFO):
        preview = "\n".join(map(str, parsed.first_rows(PREVIEW_ROWS)))
        log.info(
            "%s (%s): %d rows, %d columns\n%s",
            dataset.entry.name,
            encoding,
            *shape,
            preview,
        )
    landed_df = df.sparkSession.read.schema(df.schema).parquet(
        filesystem.escape_glob(path)
    )
    publisher.publish(lambda lake: replace_table(landed_df, lake, table, row_count > 0))
    return dataset.name, "landed", encoding, *shape


def extract_files(files: DataFrame, zones: Zones) -> DataFrame:
    """Extract from a DataFrame of raw files and return the same summary as ``run_extract``."""
    if files.filter(is_top_level_file(".csv")).isEmpty():
        raise NoCsvFileError("There is no CSV file among the raw files")
    return _land_small(
        check_files(split_files_into_blocks(files)),
        zones.landed,
        _Publisher(files.sparkSession, zones),
    )


def _extract(
    spark: SparkSession,
    datasets: Sequence[Dataset],
    zones: Zones,
    whole_file_bytes: int,
    parse: CsvParser,
) -> tuple[DataFrame, bool]:
    small_files = [
        dataset.entry
        for dataset in datasets
        if not dataset.entry.is_folder and dataset.entry.size <= whole_file_bytes
    ]
    large_datasets = [
        dataset
        for dataset in datasets
        if dataset.entry.is_folder or dataset.entry.size > whole_file_bytes
    ]

    publisher = _Publisher(spark, zones)
    results = run_concurrently(
        spark,
        lambda dataset: _land_large(dataset, zones.landed, publisher, parse),
        large_datasets,
    )
    summary = create_local_df(spark, results, SUMMARY_SCHEMA)
    if small_files:
        scan = check_files(read_entry_blocks(spark, small_files, whole_file_bytes))
        summary = summary.union(_land_small(scan, zones.landed, publisher))
    return summary, not publisher.has_failed


def run_extract(
    spark: SparkSession,
    zones: Zones,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    only_changed: bool = False,
    parse: CsvParser | None = None,
) -> DataFrame:
    """Land the CSV datasets in the raw directory and return each one's status, encoding and shape.

    A dataset that cannot be read or written is logged and skipped, leaving its existing table unchanged.
    ``only_changed`` makes the run incremental: datasets unchanged since an earlier incremental run landed and
    published them are skipped, so the daily cost depends on new data rather than the whole directory. ``parse``
    lets a downstream job reuse the large datasets parsed here.
    """
    parse = parse or partial(parse_csv, spark, read_once=True)
    datasets = [
        dataset
        for dataset in list_datasets(spark, zones.raw, hidden=True)
        if dataset.suffix == ".csv"
    ]
    if not datasets:
        raise NoCsvFileError(f"There is no CSV file in {zones.raw}")
    if not only_changed:
        return _extract(spark, datasets, zones, whole_file_bytes, parse)[0]

    manifest_path = filesystem.join(zones.landed, "_landed.json")
    lake = zones.lake_zone(spark, "raw")
    previous_signatures = filesystem.read_json(spark, manifest_path) or {}
    current_signatures = {
        dataset.name: signature(spark, [dataset.entry], lake) for dataset in datasets
    }
    changed_datasets = [
        dataset
        for dataset in datasets
        if previous_signatures.get(dataset.name) != current_signatures[dataset.name]
    ]
    summary, is_published = _extract(
        spark, changed_datasets, zones, whole_file_bytes, parse
    )
    if is_published:
        failed_names = {
            row.dataset for row in summary.filter(col("status") == "failed").collect()
        }
        filesystem.write_json(
            spark,
            manifest_path,
            {
                name: value
                for name, value in current_signatures.items()
                if name not in failed_names
            },
        )
    return summary
