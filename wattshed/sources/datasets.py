"""List the datasets in a zone, find the latest one, and read it as CSV or Parquet.

A dataset is a single file or a directory of part files, and may be of any size.
"""

import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    count,
    count_if,
    first,
    from_csv,
    get,
    greatest,
    is_valid_utf8,
    least,
    lit,
    monotonically_increasing_id,
    replace,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wattshed.functions import csv
from wattshed.functions.logic import any_of
from wattshed.functions.numbers import TYPE_WIDENING_ORDER, infer_type_rank
from wattshed.functions.text import quoted
from wattshed.sources import filesystem
from wattshed.sources.csv_blocks import read_large_file_blocks
from wattshed.sources.csv_records import (
    check_files,
    parse_data_records,
    field_at,
    deduplicate_column_names,
)
from wattshed.sources.filesystem import Entry
from wattshed.sources.raw_files import load_entries
from wattshed.sources.scratch import materialize
from wattshed.sources.sinks import TABLE_COL
from wattshed.sources.tables import read_parquet

SUFFIXES = (".csv", ".parquet")

# A Unicode noncharacter, used as the reader's nullValue so that quoted empty fields stay empty strings.
_NEVER_IN_TEXT = chr(0xFDD0)

# Characters that the CSV reader or ``from_csv`` may interpret as null, a byte-order mark or a line terminator.
_READER_MARKS = (_NEVER_IN_TEXT, chr(0xFEFF), chr(0xFFFF))

# A CSV dataset's row count, followed by each column's inferred type as an index into ``TYPE_WIDENING_ORDER``.
Profile = Sequence[int | None]


class BrokenCsvError(ValueError):
    """A CSV dataset has no header, an unclosed quote, a record with too many fields, or mismatched part headers."""

    def __init__(self, path: str, fault: str, encoding: str):
        super().__init__(f"{path} cannot be read: {fault}")
        self.encoding = encoding


@dataclass(frozen=True)
class Dataset:
    """A named file or directory in a zone. ``suffix`` is one of ``SUFFIXES``, or empty for any other format."""

    name: str
    suffix: str
    entry: Entry


def list_datasets(
    spark: SparkSession, folder: str, hidden: bool = False
) -> list[Dataset]:
    """List the datasets in a directory, sorted by name in code-point order ('v9' sorts after 'v10')."""
    datasets = []
    for entry in filesystem.list_folder(spark, folder, hidden):
        is_table = entry.is_folder and entry.name.startswith(f"{TABLE_COL}=")
        name = unquote(entry.name.partition("=")[2]) if is_table else entry.name
        suffix = next((suffix for suffix in SUFFIXES if name.endswith(suffix)), "")
        datasets.append(Dataset(name.removesuffix(suffix), suffix, entry))
    return sorted(datasets, key=lambda dataset: (dataset.name, dataset.suffix))


def get_latest_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Return the dataset whose name sorts last, regardless of arrival time."""
    datasets = list_datasets(spark, folder)
    if not datasets:
        raise FileNotFoundError(f"There is no dataset in {folder}")
    return datasets[-1]


def list_part_files(spark: SparkSession, entry: Entry) -> list[Entry]:
    """List the files that make up a dataset."""
    entries = filesystem.list_folder(spark, entry.path) if entry.is_folder else [entry]
    return [part for part in entries if not part.is_folder]


def signature(spark: SparkSession, entries: Iterable[Entry], *settings: object) -> str:
    """Hash the entries' file metadata (name, path, size and modification time) together with ``settings``."""
    files = [part for entry in entries for part in list_part_files(spark, entry)]
    return hashlib.sha256(repr((files, settings)).encode()).hexdigest()


def _read_irregular_csv(
    spark: SparkSession, entry: Entry, encoding: str, keep_empty_text: bool
) -> DataFrame:
    scan = check_files(
        read_large_file_blocks(
            spark, [part for part in list_part_files(spark, entry) if part.size]
        )
    )
    fault, header, other_header = scan.files.agg(
        F.max("fault"), F.min("header"), F.max("header")
    ).first()
    if fault or header != other_header:
        raise BrokenCsvError(
            entry.path, fault or "its parts have different headers", encoding
        )
    records_df = parse_data_records(
        scan.blocks.orderBy("file_name", "first_record_no"), keep_empty_text
    )
    fields = [
        get("fields", index) if keep_empty_text else field_at(index)
        for index in range(len(header))
    ]
    return records_df.select(*fields).toDF(*deduplicate_column_names(header))


def _check_lines(
    lines_df: DataFrame, header: bytes, num_columns: int, with_profile: bool
) -> Row:
    """Check the lines in one pass and return (all files UTF-8, any file UTF-8, all lines plain, ``Profile``).

    The profile is null unless it is requested and Spark's CSV reader is guaranteed to parse the same fields: each file
    must have the header as its first line and nowhere else, and contain none of ``_READER_MARKS``.
    """
    line, is_plain = F.col("value"), F.col("is_plain")
    is_header = line.cast("binary") == header
    is_non_empty = ~line.isin("", "\r")
    lines_df = lines_df.select(
        line, "_metadata.file_name", "_metadata.file_block_start"
    )
    lines_df = lines_df.withColumn(
        "is_plain", csv.is_plain_line(line, lit(num_columns))
    )
    file_aggs = [
        bool_and(is_valid_utf8(line)).alias("is_utf8"),
        (bool_and(is_plain) & bool_or(is_header)).alias("is_plain"),
    ]
    profile = lit(None)
    if with_profile:
        fields = {
            f"c{index}": F.col(f"record.c{index}") for index in range(num_columns)
        }
        record = from_csv(
            replace(line, lit("\r")),
            ",".join(f"{name} string" for name in fields),
            {"escape": '"'},
        )
        lines_df = lines_df.withColumn(
            "record", when(is_plain & is_non_empty & ~is_header, record)
        )
        header_is_first = first(
            when(is_non_empty & (F.col("file_block_start") == 0), is_header),
            ignorenulls=True,
        )
        has_special_chars = bool_or(any_of(map(line.contains, _READER_MARKS)))
        file_aggs += [
            (
                header_is_first.eqNullSafe(True)
                & (count_if(is_header) == 1)
                & ~has_special_chars
            ).alias("reads_alike"),
            count("record").alias("row_count"),
            *[
                F.max(when(field != "", infer_type_rank(field))).alias(name)
                for name, field in fields.items()
            ],
        ]
        profile = when(
            bool_and("reads_alike"), array(F.sum("row_count"), *map(F.max, fields))
        )
    file_stats_df = lines_df.groupBy("file_name").agg(*file_aggs)
    return file_stats_df.agg(
        bool_and("is_utf8"), bool_or("is_utf8"), bool_and("is_plain"), profile
    ).first()


def _read_csv_text(
    spark: SparkSession, entry: Entry, keep_empty_text: bool, with_profile: bool
) -> tuple[DataFrame, str, Profile | None]:
    """Read a CSV dataset as string columns and detect its encoding: UTF-8, or Latin-1 if any byte is invalid.

    One pass over the lines detects the encoding and checks that each line is a complete, well-formed record. If so,
    Spark's CSV reader loads the dataset, and the same pass can also profile it. Otherwise the records are reassembled
    from byte ranges, since the reader's multi-line mode would read each file in a single task. Empty fields are null,
    including quoted ones unless ``keep_empty_text`` is set.
    """
    lines_df = load_entries(spark, [entry], "text", lineSep="\n")
    line = F.col("value")
    content = line.cast("binary")
    headers = [
        csv.parse_header(csv.decode(content, lit(name))).alias(name)
        for name in (csv.UTF_8, csv.LATIN_1)
    ]
    header_row = (
        lines_df.filter(~line.isin("", "\r"))
        .select(content.alias("content"), *headers)
        .first()
    )
    if header_row is None:
        raise BrokenCsvError(entry.path, "no_header", csv.UTF_8)

    num_columns = len(header_row[csv.LATIN_1] or [""])
    all_utf8, any_utf8, all_plain, profile = _check_lines(
        lines_df, header_row.content, num_columns, with_profile
    )
    encoding = csv.UTF_8 if all_utf8 else csv.LATIN_1
    if not all_plain or all_utf8 != any_utf8:
        return (
            _read_irregular_csv(spark, entry, encoding, keep_empty_text),
            encoding,
            None,
        )

    df = load_entries(
        spark,
        [entry],
        "csv",
        schema=StructType(
            [
                StructField(name, StringType())
                for name in deduplicate_column_names(header_row[encoding])
            ]
        ),
        header=True,
        escape='"',
        encoding="UTF-8" if all_utf8 else "ISO-8859-1",
        nullValue=_NEVER_IN_TEXT if keep_empty_text else "",
    )
    # Partition discovery can add columns that are not in the files, and so not in the profile.
    return df, encoding, profile if len(df.columns) == num_columns else None


@dataclass(frozen=True)
class ParsedCsv:
    """A CSV dataset parsed into string columns, ready for type inference, validation and writing.

    ``texts`` has an ordering column, ``place``, followed by a string column for each of ``names``. It reads directly
    from the CSV files if their ``profile`` is known, and from a scratch table otherwise.
    """

    texts: DataFrame
    names: Sequence[str]
    encoding: str
    profile: Profile | None = None

    def typed(
        self,
        declared: StructType | None = None,
        keep_empty_text: bool = False,
        in_order: bool = False,
    ) -> tuple[DataFrame, int]:
        """Cast each column to the narrowest type that fits all its values, and return the DataFrame and row count.

        Columns in the ``declared`` schema keep their type family instead: strings stay strings, and numeric columns
        stay numeric, widened as needed and with unparseable values set to null.
        """
        min_ranks = {
            field.name.lower(): TYPE_WIDENING_ORDER.index(field.dataType.simpleString())
            for field in declared or []
        }
        names = list(map(quoted, self.names))
        template = "{}" if keep_empty_text else "nullif({}, '')"
        exprs = [
            f"{template.format(source_col)} AS {name}"
            for source_col, name in zip(self.texts.columns[1:], names)
        ]

        def infer_rank(name: str) -> Column:
            col = F.col(quoted(name))
            min_rank = min_ranks.get(name.lower())
            if min_rank is None:
                return F.max(infer_type_rank(col))
            double_rank = TYPE_WIDENING_ORDER.index("double")
            if min_rank >= double_rank:
                return lit(min_rank)
            value_rank = when(
                col.try_cast("double").isNotNull(),
                least(infer_type_rank(trim(col)), lit(double_rank)),
            )
            return greatest(F.max(value_rank), lit(min_rank))

        if self.profile and not declared and not keep_empty_text:
            row_count, *ranks = self.profile
        else:
            row_count, *ranks = (
                self.texts.selectExpr(*exprs)
                .agg(count("*"), *map(infer_rank, self.names))
                .first()
            )
        dtypes = [
            "string" if rank is None else TYPE_WIDENING_ORDER[rank] for rank in ranks
        ]
        text_df = (self.texts.orderBy("place") if in_order else self.texts).selectExpr(
            *exprs
        )
        return (
            text_df.selectExpr(
                *[f"try_cast({n} AS {dtype}) AS {n}" for n, dtype in zip(names, dtypes)]
            ),
            row_count,
        )

    def first_rows(self, num_rows: int) -> list[Row]:
        """Collect the first ``num_rows`` rows, with all values as strings."""
        ordered_df = self.texts if self.profile else self.texts.orderBy("place")
        return ordered_df.limit(num_rows).drop("place").toDF(*self.names).collect()


CsvParser = Callable[[Entry], ParsedCsv]


def parse_csv(
    spark: SparkSession,
    entry: Entry,
    keep_empty_text: bool = False,
    read_once: bool = False,
) -> ParsedCsv:
    """Read a CSV dataset in two passes: one validates the lines, and one parses them into a scratch table.

    Set ``read_once`` if the rows will be read only once, with inferred types, so the scratch table can be skipped.
    Validation then also computes the types and row count, and the second pass is deferred until the rows are read.
    """
    text_df, encoding, profile = _read_csv_text(
        spark, entry, keep_empty_text, with_profile=read_once
    )
    renamed_df = text_df.toDF(*[f"c{index}" for index in range(len(text_df.columns))])
    indexed_df = renamed_df.select(monotonically_increasing_id().alias("place"), "*")
    return ParsedCsv(
        indexed_df if profile else materialize(indexed_df, "parsed"),
        text_df.columns,
        encoding,
        profile,
    )


def read_dataset(
    spark: SparkSession,
    dataset: Dataset,
    declared: StructType | None = None,
    parse: CsvParser | None = None,
) -> DataFrame:
    """Read a dataset as typed CSV with a header or as Parquet, based on its suffix. Other formats raise ValueError.

    CSV rows are returned in file order, unless a ``row_id`` column already records that order and no sort is needed.
    """
    if dataset.suffix == ".parquet":
        return read_parquet(spark, dataset.entry.path)
    if dataset.suffix == ".csv":
        parsed = parse(dataset.entry) if parse else parse_csv(spark, dataset.entry)
        return parsed.typed(
            declared, keep_empty_text=True, in_order="row_id" not in parsed.names
        )[0]
    raise ValueError(
        f"{dataset.entry.path} is neither a '.csv' nor a '.parquet' dataset"
    )
