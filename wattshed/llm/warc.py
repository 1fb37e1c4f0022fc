"""Build WARC 1.1 records (ISO 28500) from pages, and read and write WARC files.

A DataFrame of records has two binary columns: ``header``, the exact bytes from the version line through the blank
line, and ``payload``, the record's content block. In a file, each record is followed by two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from wattshed.llm.batches import map_rows
from wattshed.llm.columns import column, evaluate_once, sanitise_text
from wattshed.operators.joins import skew_aware_join
from wattshed.sources import filesystem
from wattshed.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 10_000
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Extension fields: the record's page id and, for revisits, the original's page id and payload length.
PAGE_FIELD = "Page-ID"
REVISITED_PAGE_FIELD = "Refers-To-Page-ID"
REVISITED_LENGTH_FIELD = "Refers-To-Length"

_LINE_END = "\r\n"
_RECORD_END = 2 * _LINE_END
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)[ \t]*\r$")

# Spark's conv() uses a different base32 alphabet from RFC 4648.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case base32, the format used by WARC tools."""

    def encode_base32(hex_digest: Column) -> Column:
        chunks = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        ]
        return translate(concat(*chunks), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET)

    return evaluate_once(sha1(payload), encode_base32)


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of the first header field matching ``name`` (case-insensitive), or null if missing or empty."""
    value = regexp_extract(
        header.cast("string"), rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1
    )
    return nullif(value, lit(""))


def _build_header(fields: dict[str, Column]) -> Column:
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(_LINE_END, lit("WARC/1.1"), *lines), lit(_RECORD_END)).cast(
        "binary"
    )


def _record_id(capture: Column) -> Column:
    """Build a deterministic name-based UUID, so task retries and revisit references produce the same id."""
    hex_digest = md5(to_json(struct(capture.alias("capture"), "content")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_records(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    *,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Build one WARC record per page, with its UTF-8 encoded HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest key becomes a
    'response', and the others become 'revisit' records that reference it and have an empty content block.

    Null HTML becomes an empty payload, and a null or empty URL becomes 'about:blank'. Line breaks, tabs and spaces in
    a URL are percent-encoded. Null keys sort first, and rows tied for the largest key are all responses. Other columns
    are ignored.
    """
    target_uri = coalesce(nullif(sanitise_text(url), lit("")), lit("about:blank"))
    for character in "\r\n\t ":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    payload = col("payload")
    current = col("own")
    original = col("original")
    captures = pages.select(
        struct(column(key).alias("key"), target_uri.alias("target")).alias("own"),
        sanitise_text(html).cast("binary").alias("payload"),
    ).withColumn("content", sha2(payload, 256))

    by_hash = captures.filter(length(payload) >= min_revisit_bytes).groupBy("content")
    originals = by_hash.agg(
        F.max(current).alias("original"), count("*").alias("copies")
    ).filter(col("copies") > 1)
    captures = skew_aware_join(
        captures,
        materialize(originals.drop("copies"), "originals"),
        ["content"],
        "left",
    )

    is_revisit = original.isNotNull() & ~current["key"].eqNullSafe(original["key"])
    block = when(is_revisit, lit(b"")).otherwise(payload)
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["target"],
        REVISITED_PAGE_FIELD: original["key"],
        REVISITED_LENGTH_FIELD: length(payload),
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(current),
        "WARC-Date": lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": current["target"],
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(payload)),
        PAGE_FIELD: current["key"],
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": when(~is_revisit, "text/html; charset=utf-8"),
        "Content-Length": length(block),
    }
    return captures.select(
        _build_header(fields).alias("header"), block.alias("payload")
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return the page id, full payload size and digest, type and original page of each ``build_page_records`` record.

    A response's size and digest are computed from its payload. The job fails if that digest does not match the header.
    """
    header = col("header")
    payload = col("payload")
    record_type = get_header_field(header, "WARC-Type")
    expected_digest = substring_index(
        get_header_field(header, "WARC-Payload-Digest"), ":", -1
    )
    digest_error = raise_error(
        concat(lit("Damaged payload in "), get_header_field(header, "WARC-Record-ID"))
    )
    is_valid = (record_type == "revisit") | (payload_digest(payload) == expected_digest)
    size = coalesce(
        get_header_field(header, REVISITED_LENGTH_FIELD).cast("long"), length(payload)
    )
    return records.select(
        get_header_field(header, PAGE_FIELD).alias("page_id"),
        size.alias("payload_bytes"),
        when(is_valid, expected_digest).otherwise(digest_error).alias("payload_digest"),
        record_type.alias("record_type"),
        get_header_field(header, REVISITED_PAGE_FIELD).alias("refers_to"),
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write gzipped WARC files to a new directory. Spark's output committer makes task retries safe."""
    writer = records.select(concat("header", "payload").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(output_dir, compression="gzip", lineSep=_RECORD_END)


def _parse_files(files: Iterator[tuple]) -> Iterator[tuple[bytes, bytes]]:
    for path, content in files:
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(b"\x1f\x8b")
            else io.BytesIO(content)
        )
        while version := stream.readline():
            lines = [version]
            while lines[-1] not in (b"\r\n", b""):
                lines.append(stream.readline())
            header = b"".join(lines)
            length_match = _CONTENT_LENGTH.search(header)
            payload = stream.read(int(length_match[1])) if length_match else b""
            if (
                not version.startswith(b"WARC/")
                or not length_match
                or stream.read(4) != _RECORD_END.encode()
            ):
                raise ValueError(
                    f"{path} has a broken record before byte {stream.tell()}"
                )
            yield header, payload


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of WARC files, uncompressed or gzipped per file or per record. A corrupt file fails the job.

    Each task loads a file's raw bytes into memory and decompresses them one record at a time.
    """
    files = spark.read.format("binaryFile").load(filesystem.escape_glob(input_dir))
    return map_rows(
        files.select("path", "content"), _parse_files, "header binary, payload binary"
    )
