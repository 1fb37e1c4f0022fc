"""Tests for landing large CSV datasets without a scratch table. All files are synthetic, and some cover edge cases."""

from pathlib import Path

import pytest

from tests.folders import write_raw_snapshot, table
from tests.support import settings, work_done
from wattshed.plans.daily import DailyRun
from wattshed.sources.datasets import get_latest_dataset, parse_csv

# Each dataset's part files, and whether line-level profiling can infer its column types.
DATASETS = {
    "numbers": ([b"i,l,d,s,none\n+7,2147483648,1e999, 1,\n-007,1,.5,2,\n"], True),
    "empty, short and repeated rows": (
        [b'\n\r\na,A,\r\n1,"",\r\n\r\n,,\r\n2\r\n2\r\n"3","x,""y""",4\r\n'],
        True,
    ),
    "a late wide value": (
        [b"n,m\n" + b"1,1\n" * 300, b"n,m\n" + b"1,1\n" * 300 + b"1.5,x"],
        True,
    ),
    "latin-1": ([b"s,n,t\r\nCitro\xebn,1,\xe9\r\n\xe9,2,3\r\n"], True),
    "byte-order mark": (["\ufeffn\n1\n".encode()], True),
    "no rows": ([b"x,y\n", b""], True),
    "repeated header": ([b"n\n1\nn\n2\n"], False),
    "late header": ([b"n\n1\n2\n3\n", b"4\nn\n"], False),
    "quoted line break": ([b'n,s\n1,"a\n2"\n'], False),
    "a quoted line of very many commas": (
        [b'n,s\n1,"a\n' + b"," * 21_000 + b'"\n'],
        False,
    ),
    "marks": (["a,b,c\n\ufeff1,\ufdd0,3\uffff\n1,2,3\n".encode()], False),
}


@pytest.mark.parametrize("keep_empty_text", [False, True])
@pytest.mark.parametrize("name", DATASETS)
def test_rows_and_types_match_with_and_without_scratch_table(
    spark, zones, name, keep_empty_text
):
    parts, has_profile = DATASETS[name]
    Path(zones.raw, "a.csv").mkdir()
    for part_no, content in enumerate(parts):
        Path(zones.raw, "a.csv", f"{part_no}.csv").write_bytes(content)
    entry = get_latest_dataset(spark, zones.raw).entry

    def collect_result(parsed_csv):
        df, row_count = parsed_csv.typed()
        return (
            df.dtypes,
            sorted(map(repr, df.collect())),
            row_count,
            parsed_csv.encoding,
            parsed_csv.first_rows(3),
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        direct, materialised = (
            parse_csv(spark, entry, keep_empty_text, read_once)
            for read_once in (True, False)
        )
        assert bool(direct.profile) == has_profile
        assert collect_result(direct) == collect_result(materialised)


def test_older_snapshot_is_scanned_only_to_validate_land_and_publish(spark, zones):
    Path(zones.raw, "a.csv").mkdir()
    write_raw_snapshot(zones, "a.csv/0.csv", *["Alpha,One,180"] * 1000)
    Path(zones.raw, "b.csv").mkdir()
    write_raw_snapshot(zones, "b.csv/0.csv", "Alpha,One,180")
    with work_done(spark) as metrics:
        DailyRun(spark, zones, stages=("extract", "transform"), retries=0).run()
    assert 3000 <= metrics["read"] < 3100
    assert table(spark, f"{zones.lake}/raw", "raw_a").count() == 1000
