"""Pure-Python versions of the shared definitions, for brute-force reference implementations of queries without SQL."""

import csv
import io
import re
from dataclasses import dataclass
from datetime import datetime
from typing import Any

import numpy as np

from tests.support import read_rows
from wattshed.schema import SPEC_SCHEMA

CORE_MEASURES = ("top_speed_kmh", "battery_capacity_kwh", "range_km")
SIZE_COLUMNS = ("length_mm", "width_mm", "height_mm")
DRIVETRAINS = ("FWD", "RWD", "AWD", "4WD")

_LIMITS = dict(zip(CORE_MEASURES, [(1, 500), (5, 300), (20, 2000)]))


def is_blank(name: str | None) -> bool:
    return not (name or "").strip(" ")


def fill_blank_name(name: str | None) -> str:
    return "Unknown" if is_blank(name) else name


def is_kept(row: dict[str, Any]) -> bool:
    return all(row[name] is not None and not row[name] <= 0 for name in CORE_MEASURES)


def is_valid(row: dict[str, Any], *names: str) -> bool:
    return all(
        row[name] is not None and _LIMITS[name][0] <= row[name] <= _LIMITS[name][1]
        for name in names or CORE_MEASURES
    )


def kept_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    rows = filter(is_kept, read_rows(data_dir, table))
    return [
        {
            **row,
            "brand": fill_blank_name(row["brand"]),
            "model": fill_blank_name(row["model"]),
        }
        for row in rows
    ]


def load_standardised_measures(
    data_dir: str,
) -> tuple[list[dict[str, Any]], np.ndarray]:
    """Return the ``vehicle_specs`` rows whose six measures are all valid, and the z-scores of those measures."""
    rows = [
        row
        for row in read_rows(data_dir, "vehicle_specs")
        if is_valid(row) and all((row[name] or 0) > 0 for name in SIZE_COLUMNS)
    ]
    values = np.array(
        [[row[name] for name in CORE_MEASURES + SIZE_COLUMNS] for row in rows], float
    )
    return rows, (values - values.mean(axis=0)) / values.std(axis=0) if rows else values


def litres(text: str | None) -> float | None:
    number = re.sub("[^0-9.]", "", text or "")
    if number.count(".") > 1 or not number.strip("."):
        return None
    return float(number) * (20 if "banana" in text else 1)


def infer_narrowest_type(text: str) -> str:
    if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return "int" if -(2**31) <= int(text) < 2**31 else "bigint"
    return (
        "double"
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        else "string"
    )


def parsed(text: str | None, data_type: str) -> Any:
    if text is None or data_type == "string":
        return text
    if data_type == "double":
        return None if infer_narrowest_type(text) == "string" else float(text)
    return int(text) if infer_narrowest_type(text) in ("int", data_type) else None


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(
        b[:index] + b[index + 1 :] == a for index in range(len(b))
    )


def compute_pareto_tiers(points: list[tuple], max_tiers: int) -> dict[tuple, int]:
    """Map points to Pareto tiers up to ``max_tiers``, maximising the first two values and minimising the third."""
    remaining, tier_by_point = set(points), {}
    for tier in range(1, max_tiers + 1):
        frontier = {
            p
            for p in remaining
            if not any(
                q != p and q[0] >= p[0] and q[1] >= p[1] and q[2] <= p[2]
                for q in remaining
            )
        }
        tier_by_point.update(dict.fromkeys(frontier, tier))
        remaining -= frontier
    return tier_by_point


@dataclass
class CsvFile:
    """A file parsed with Python's ``csv`` module. A record with an unterminated quote is None."""

    name: str
    content: bytes
    modified_at: datetime | None = None

    def __post_init__(self) -> None:
        body = self.content.removeprefix(b"\xef\xbb\xbf")
        try:
            text, self.encoding = body.decode(), "utf-8"
        except UnicodeDecodeError:
            text, self.encoding = body.decode("latin1"), "latin1"
        # Append a sentinel line to detect an unterminated quoted field, which would consume it.
        *records, last = filter(
            None, csv.reader(io.StringIO(text + "\nend", newline=""))
        )
        self.records = records if last == ["end"] else [*records, None]
        self.header = self.records[0] if self.records else None
        self.is_sound = bool(self.header) and all(
            record and len(record) <= len(self.header) for record in self.records
        )

    def padded(self) -> list[list[str | None]]:
        return [
            [
                field or None
                for field in record + [""] * (len(self.header) - len(record))
            ]
            for record in self.records[1:]
        ]

    def types(self) -> list[str]:
        widening_order = ["int", "bigint", "double", "string"]
        rows = self.padded()
        types_by_column = [
            {infer_narrowest_type(row[index]) for row in rows if row[index]}
            for index in range(len(self.header))
        ]
        return [
            max(data_types, key=widening_order.index, default="string")
            for data_types in types_by_column
        ]

    def specifications(self) -> list[dict[str, Any]]:
        row_dicts = [
            dict(reversed(list(zip(map(str.lower, self.header), row))))
            for row in self.padded()
        ]
        return [
            {
                f.name: parsed(row.get(f.name), f.dataType.simpleString())
                for f in SPEC_SCHEMA
            }
            for row in row_dicts
        ]


def read_csv_files(data_dir: str) -> list[CsvFile]:
    """Return the top-level '.csv' files in a data directory's ``raw_files`` table, sorted by name."""
    rows = sorted(read_rows(data_dir, "raw_files"), key=lambda row: row["file_name"])
    return [
        CsvFile(row["file_name"], row["content"], row["modified_at"])
        for row in rows
        if row["file_name"].endswith(".csv") and "/" not in row["file_name"]
    ]
