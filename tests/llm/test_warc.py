"""Tests for WARC files and the content-addressed archive. All records and corruption are synthetic."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, substring

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import assert_rows_equal
from wattshed.llm import archive as archive_module
from wattshed.llm.archive import Archive
from wattshed.llm.queries import archived_pages
from wattshed.llm.warc import (
    describe_records,
    get_header_field,
    build_page_records,
    read_warc_files,
    write_warc_files,
)
from wattshed.sources.tables import create_local_df

PAGE_SCHEMA = "page_id long, url string, html string"


def record(index, payload):
    return (
        b"WARC/1.0\r\nx-odd:  \xff%d \r\ncontent-length:%d\r\n\r\n"
        % (index, len(payload)),
        payload,
    )


def records(spark, rows):
    return create_local_df(spark, rows, "header binary, payload binary")


def test_edge_case_pages_round_trip(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        prose(1, 300_000),
        *["hot"] * 30,
    ]
    urls = None, "http://a/\r\nPage-ID: 9", "http://é/"
    rows = [(index, urls[index % 3], html) for index, html in enumerate(htmls)]
    rows += [
        (None, "u", "hot"),
        (None, "u", "no id"),
        (99, "u", "twice"),
        (99, "u", "twice"),
    ]
    create_local_df(spark, rows, PAGE_SCHEMA).withColumn(
        "payload", lit(1)
    ).write.parquet(str(tmp_path / "pages.parquet"))

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_page_id = max(
            (
                other_id
                for other_id, _, other_html in rows
                if other_id is not None and (other_html or "") == (html or "")
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None)
            if page_id == response_page_id
            else ("revisit", response_page_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows_equal(archived_pages(spark, str(tmp_path)), expected)


def test_revisits_reference_response_and_small_payloads_are_not_deduplicated(spark):
    pages_df = create_local_df(
        spark,
        [(1, "a", "long"), (2, "b", "long"), (3, "c", "s"), (4, "d", "s")],
        PAGE_SCHEMA,
    )
    header_names = ("Page-ID", "WARC-Type", "WARC-Record-ID", "WARC-Refers-To")
    records_df = build_page_records(pages_df, min_revisit_bytes=2)
    rows = sorted(
        records_df.select(
            *[get_header_field(col("header"), name) for name in header_names], "payload"
        ).collect()
    )
    assert [row[1] for row in rows] == ["revisit", "response", "response", "response"]
    assert rows[0][3:] == (rows[1][2], b"") and len({row[2] for row in rows}) == 4
    with pytest.raises(PySparkException, match="Damaged payload"):
        describe_records(records_df.withColumn("payload", lit(b"other"))).collect()


def test_external_records_round_trip_exactly_and_payloads_are_deduplicated(
    spark, tmp_path, as_if_large
):
    rows = [
        record(index, payload)
        for index, payload in enumerate(
            [bytes(range(256)), b"", b"x", b"x", b"x", b"y"]
        )
    ]
    (tmp_path / "in").mkdir()
    serialized = [header + payload + b"\r\n\r\n" for header, payload in rows]
    (tmp_path / "in/plain.warc").write_bytes(b"".join(serialized[:2]))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, serialized[2:4]))
    )

    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add(read_warc_files(spark, str(tmp_path / "in")))
    archive.add(records(spark, rows[4:]))
    assert archive.table("payloads").count() == 4
    write_warc_files(
        archive.records().coalesce(1).sortWithinPartitions("header"),
        str(tmp_path / "out"),
    )
    assert [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    ] == [b"".join(serialized)]


@pytest.mark.parametrize("stored", [[], [b"rotten"]])
def test_reading_missing_or_corrupt_payload_raises(spark, tmp_path, stored):
    digest = hashlib.sha256(b"sound").digest()
    tables = {
        "headers": {"digest": [digest], "header": [b"h"]},
        "payloads": {
            "digest": pa.array([digest] * len(stored), pa.binary()),
            "payload": pa.array(stored, pa.binary()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    with pytest.raises(PySparkException, match="Missing or damaged"):
        Archive(spark, str(tmp_path)).records().collect()


def test_rejects_digest_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive_module, "_digest", lambda payload: substring(payload, 1, 1)
    )
    archive = Archive(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Different payloads"):
        archive.add(records(spark, [record(1, b"ab"), record(2, b"ac")]))
    assert archive.records().count() == 0


def test_handles_empty_input(spark, tmp_path):
    create_local_df(spark, [], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).count() == 0
