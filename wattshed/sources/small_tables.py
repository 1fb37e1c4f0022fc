"""Overwrite many small tables, each with its own schema, from the tasks of a single Spark job.

Spark's writer needs one job per schema and commits every table from a single process. When a zone is a mounted
directory, each task can instead write a table as a single file and rename it over the existing one.
"""

import os
from collections.abc import Sequence
from contextlib import suppress
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from wattshed.sources.sinks import table_folder

_FILE_NAME = "part-00000.snappy.parquet"
_NUMBER_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}


def build_arrow_table(
    records: pa.Array, names: Sequence[str], dtypes: Sequence[str]
) -> pa.Table:
    """Convert lists of string fields to an Arrow table with the inferred types. Empty and missing fields are null."""
    offsets = records.offsets.to_numpy()
    fields = records.values
    is_empty = np.append(pc.binary_length(fields).to_numpy() == 0, True)

    def build_column(index: int, dtype: str) -> pa.Array:
        indices = offsets[:-1] + index
        values = fields.take(
            pa.array(
                indices,
                mask=(indices >= offsets[1:]) | is_empty.take(indices, mode="clip"),
            )
        )
        return (
            values
            if dtype == "string"
            else pc.ascii_ltrim(values, "+").cast(_NUMBER_TYPES[dtype])
        )

    return pa.Table.from_arrays(
        [build_column(index, dtype) for index, dtype in enumerate(dtypes)], names
    )


def to_parquet_bytes(table: pa.Table) -> pa.Buffer:
    """Serialize an Arrow table to an in-memory Parquet file."""
    stream = pa.BufferOutputStream()
    with pq.ParquetWriter(stream, table.schema, store_schema=False) as writer:
        if table.num_rows:
            writer.write_table(table)
    return stream.getvalue()


def has_other_files(zone: str, name: str) -> bool:
    """Return whether a table's directory contains anything that ``replace_file`` would not overwrite."""
    try:
        return any(
            entry != _FILE_NAME for entry in os.listdir(table_folder(zone, name))
        )
    except (OSError, ValueError):
        return os.path.exists(table_folder(zone, name))


def replace_file(content: pa.Buffer, zone: str, name: str) -> str | None:
    """Atomically overwrite a single-file table. On failure, leave it unchanged and return the error message."""
    table_dir = table_folder(zone, name)
    temp_path = os.path.join(zone, f".draft-{uuid4().hex}")
    try:
        os.makedirs(zone, exist_ok=True)
        with open(temp_path, "xb") as file:
            file.write(content)
        os.makedirs(table_dir, exist_ok=True)
        os.replace(temp_path, os.path.join(table_dir, _FILE_NAME))
    except (OSError, ValueError) as error:
        with suppress(OSError):
            os.remove(temp_path)
        return str(error)
    return None
