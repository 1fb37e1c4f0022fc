"""Small synthetic tables covering edge cases that are rare in real data: nulls, NaN, ties, duplicates and hot keys."""

import io
import math
import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_SPEC_FIELDS = {
    "brand": pa.string(),
    "model": pa.string(),
    "top_speed_kmh": pa.int32(),
    "battery_capacity_kwh": pa.float64(),
    "battery_type": pa.string(),
    "range_km": pa.int32(),
    "towing_capacity_kg": pa.int32(),
    "cargo_volume_l": pa.string(),
    "drivetrain": pa.string(),
    **dict.fromkeys(["length_mm", "width_mm", "height_mm"], pa.int32()),
}
SCHEMAS = {
    "vehicle_specs": {"row_id": pa.int64(), **_SPEC_FIELDS, "notes": pa.string()},
    "spec_snapshots": {
        "row_id": pa.int64(),
        "snapshot_name": pa.string(),
        "delivered_at": _TIMESTAMP_TYPE,
        **_SPEC_FIELDS,
    },
    "spec_updates": {
        "update_id": pa.int64(),
        "issued_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "withdrawn": pa.bool_(),
        **_SPEC_FIELDS,
    },
    "raw_files": {
        "file_name": pa.string(),
        "modified_at": _TIMESTAMP_TYPE,
        "content": pa.binary(),
    },
    "stored_brands": {"brand_id": pa.int64(), "brand": pa.string()},
    "stored_models": {
        "model_id": pa.int64(),
        "model": pa.string(),
        "brand": pa.string(),
        "brand_id": pa.int64(),
    },
    "stored_facts": {
        "model_id": pa.int64(),
        "top_speed_kmh": pa.int32(),
        "battery_capacity_kwh": pa.float64(),
        "range_km": pa.int32(),
        **dict.fromkeys(
            ["length_m", "width_m", "height_m", "cargo_volume_l"], pa.float64()
        ),
        "towing_capacity_kg": pa.int32(),
    },
}

_LARGE_INT = 2**62
_BRANDS = [
    "Alpha",
    "Alpha",
    "Alpha",
    "alpha",
    " Alpha",
    "Ålpha",
    "A\u030alpha",
    "Beta, Inc",
    "ΟΔΟΣ",
    "岚汐",
    "￮",
    "🚗",
]
_BRANDS += ["ALL", "Unknown", "\t", "", "  ", None]
_MODELS = [
    "One",
    "one ",
    "Ona",
    "On",
    "Oen",
    "Onee",
    'Two "X"',
    "Line\r\nbreak",
    "007",
    "🚗",
    "🚙",
    "\xa0",
    "",
    " ",
    None,
]
_CARGO = [
    "450",
    "450 L",
    "1,350",
    "22 banana boxes",
    "22 Banana Boxes",
    "400-500",
    "approx. 450",
    "450 l.",
    "banana",
]
_CARGO += ["1.2.3", ".", "９５５", "12\n", "", None]
_SNAPSHOTS = ["s", "s (copy)", "s.1", "s/50%:[a]", "s_v10", "s_v9", "só"]


def _make_random_spec(rng: random.Random, passes_gate: bool = False) -> dict[str, Any]:
    def sample_value(
        valid_value: Any, dropped_values: list[Any], invalid_values: list[Any]
    ) -> Any:
        return (
            rng.choice(dropped_values + ([] if passes_gate else invalid_values))
            if rng.random() < 0.12
            else valid_value
        )

    return {
        "brand": rng.choice(_BRANDS),
        "model": rng.choice(_MODELS) if rng.random() < 0.7 else f"M{rng.randrange(60)}",
        "top_speed_kmh": sample_value(
            rng.choice([1, 150, 150, 150, 151, 256, 500]),
            [None, 0, -1],
            [501, 2**31 - 1],
        ),
        "battery_capacity_kwh": sample_value(
            rng.choice([5.0, 64.08, 64.08, 64.08, 64.09, 70.0, 300.0]),
            [None, 0.0, -0.0, -math.inf],
            [math.nan, math.inf, 4.9, 64000.0],
        ),
        "battery_type": rng.choice(["Lithium-ion", None]),
        "range_km": sample_value(
            rng.choice([20, 400, 400, 400, 440, 441, 2000]),
            [None, 0, -(2**31)],
            [19, 2**31 - 1],
        ),
        "towing_capacity_kg": rng.choice([None, 0, 750]),
        "cargo_volume_l": rng.choice(_CARGO),
        "drivetrain": sample_value(
            rng.choice(["FWD", "RWD", "AWD", "4WD"]),
            [None],
            ["awd", "AWD ", "", "Unknown", "ALL"],
        ),
        **{
            name: sample_value(rng.randrange(1500, 1504), [None, 0], [-1])
            for name in ("length_mm", "width_mm", "height_mm")
        },
    }


def _parquet_bytes(columns: dict[str, list]) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_edge_case_files(rng: random.Random) -> dict[str, bytes]:
    """Return synthetic raw file contents keyed by file name. Most are deliberately corrupted."""
    header = ",".join(_SPEC_FIELDS).replace("kwh", "kWh")
    row = "Škoda,One,180,60.5,Li,400,,450 L,FWD,4500,1800,1500"
    parquet = _parquet_bytes(
        {
            "x": [1, 2, 3, 4],
            "BRAND": ["a", "a", "", None],
            "brand": ["p", "q", "r", "s"],
        }
    )
    files = {
        "plain.csv": f"{header}\n{row}\n{row}\n".encode(),
        "plain (copy).csv": f"{header}\n{row}\n{row}\n".encode(),
        "bom.csv": f"\ufeff\r\n{header.upper()}\r\n\r\n{row}".encode(),
        "latin.csv": b"\xef\xbb\xbfmodel,Brand,br\xe4nd\nC4,Citro\xebn\n\xc3\xa9,\n",
        "numbers.csv": b"range_km,battery_capacity_kwh,top_speed_kmh,a,b\n+07,.5e1, 7,2147483648,1\n"
        b'2147483648,5.,NA,-1,9223372036854775808\n"7\n",NaN,7.0,"",2\n',
        "names.csv": b'brand,BRAND,,table,a.b,"c`d"\nA,B,C,D,E,F\n',
        "quotes.csv": b'brand,model\n"a,""b""\r\n\r\nc",21" rim\n"x"y,\\\n" ",\n \n""\n',
        "many.csv": (
            f"{header}\n" + "".join(f'B{n % 7},"M\n{n}",1,5,{n}\n' for n in range(4500))
        ).encode(),
        "late fault.csv": ("a,b\n" + "1,2\n" * 4100 + "1,2,3\n1\n").encode(),
        "header only.csv": f"{header}\n".encode(),
        "open header.csv": b'a,"b\n1,2\n',
        "cut.csv": b'a,b\n1,2,3\n1,"x""\n2,3\n',
        "empty.csv": b"",
        "blank.csv": b"\n\r\n\n",
        "50% [a]+b.csv": b"a\n1\n",
        "upper.CSV": b"a\n1\n",
        "archive/old.csv": b"a\n1\n",
        "notes.txt": b"a\n1\n",
        "whole.parquet": parquet,
        "cut.parquet": parquet[:-9],
        "none.parquet": b"",
        "brandless.parquet": _parquet_bytes({"x": []}),
    }
    for index in range(40):
        noise = rng.choices(
            [b"a", b"1", b",", b'"', b"\n", b"\r\n", b"\xe9"],
            [6, 6, 3, 2, 4, 1, 0.1],
            k=30,
        )
        files[f"noise {index}.csv"] = b"brand,model,range_km\n" * (
            index % 8 > 0
        ) + b"".join(noise)
    return files


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict[str, Any]]]:
    """Generate all seven tables. A third of the export rows duplicate one spec; a third of the updates share a key."""
    rng = random.Random(seed)
    hot_spec = {
        **_make_random_spec(rng),
        "brand": "Alpha",
        "model": "Hot",
        "top_speed_kmh": 150,
        "battery_capacity_kwh": 70.0,
    }
    hot_spec.update(range_km=440, length_mm=1500, width_mm=1500, height_mm=1500)
    ids = iter(rng.sample(range(-_LARGE_INT // 2, _LARGE_INT // 2), 5000))

    specs = [_make_random_spec(rng) if index % 3 else hot_spec for index in range(600)]
    snapshots = [
        {
            "snapshot_name": name,
            "delivered_at": at(day * 24 + rng.randrange(3)),
            **_make_random_spec(rng, passes_gate=name not in ("s.1", "s_v10")),
        }
        for name, day in zip(_SNAPSHOTS, [2, 1, 0, 6, 3, 3, 4])
        for _ in range(150)
    ]
    snapshots.append(
        {"snapshot_name": "s_empty", "delivered_at": at(50), **hot_spec, "range_km": 0}
    )

    updates = []
    for index in range(500):
        issued_hour = rng.randrange(150)
        message = {
            "update_id": next(ids),
            "issued_at": at(issued_hour),
            "received_at": at(issued_hour + rng.choice([-1, 0, 1, 90])),
        }
        message.update(
            _make_random_spec(rng),
            withdrawn=rng.choice([True, None, False, False, False]),
        )
        if index % 3 == 0:
            message.update(brand="Alpha", model="One")
        updates += [message] * rng.choice([1, 1, 2])

    brands = [
        {"brand_id": index * 3, "brand": name}
        for index, name in enumerate(["Alpha", "Unknown", "🚗", "￮", "Idle"])
    ]
    brand_model_pairs = [
        (brand, model)
        for brand in ("Alpha", "Unknown", "🚗", "alpha")
        for model in ("One", "Unknown", "M1", "M2", "007")
    ]
    models = [
        {
            "model_id": _LARGE_INT + 7 * index,
            "brand": brand,
            "model": model,
            "brand_id": rng.choice([0, 3, 6, 9, 13]),
        }
        for index, (brand, model) in enumerate(brand_model_pairs)
    ]
    facts = [
        {
            "model_id": _LARGE_INT + 7 * rng.choice([1, 1, 1, 1, 1, 1, 99, *range(17)]),
            "top_speed_kmh": rng.choice([180, 180, 180, 181]),
            "battery_capacity_kwh": rng.choice(
                [64.08, 64.09, 64.08, 64.09, -3.005, math.nan, math.inf]
            ),
            "range_km": rng.choice([400, 500]),
            "length_m": rng.choice([None, 4.1]),
            "width_m": None,
            "height_m": rng.choice([0.0, -0.0, 1.5]),
            "cargo_volume_l": rng.choice([None, 450.0, 400500.0]),
            "towing_capacity_kg": 0,
        }
        for _ in range(300)
    ]
    return {
        "vehicle_specs": [
            {"row_id": next(ids), **spec, "notes": rng.choice([None, "", 'a "b"\n🚗'])}
            for spec in specs
        ],
        "spec_snapshots": [
            {"row_id": next(ids), **row}
            for row in rng.sample(snapshots, len(snapshots))
        ],
        "spec_updates": rng.sample(updates, len(updates)),
        "raw_files": [
            {
                "file_name": name,
                "modified_at": at(rng.choice([0, 23.9, 24, 100])),
                "content": content,
            }
            for name, content in make_edge_case_files(rng).items()
        ],
        "stored_brands": brands,
        "stored_models": models,
        "stored_facts": facts,
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict[str, Any]]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
