"""Pack points into binary blocks, so Spark sorts and shuffles one row for many points with the same shuffle key."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Small enough that Spark's 4,096-row Parquet read batch fits in task memory.
POINTS_PER_BLOCK = 128

# Number of points grouped by shuffle key at a time.
POINTS_PER_CHUNK = 2**18


def point_dtype(dimensions: int) -> np.dtype:
    """Return the dtype of a point: unique row id, key, group label, squared search radius and coordinates."""
    return np.dtype(
        [
            ("row", "<i8"),
            ("id", "<i8"),
            ("label", "<i8"),
            ("reach", "<f8"),
            ("spot", "<f8", (dimensions,)),
        ]
    )


def result_dtype(query_dtype: np.dtype, k: int) -> np.dtype:
    """Return the dtype of a query point with ``k`` neighbour slots. Unused slots have an infinite distance."""
    return np.dtype(
        [("point", query_dtype), ("squared", "<f8", (k,)), ("neighbour", "<i8", (k,))]
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield tables of ``chunk_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer:
        yield buffer


def split(records: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group the records by key and yield ``(key, block)`` pairs of at most ``POINTS_PER_BLOCK`` records."""
    for key, indices in pd.Series(keys).groupby(keys).indices.items():
        for start in range(0, len(indices), POINTS_PER_BLOCK):
            yield int(key), records.take(indices[start : start + POINTS_PER_BLOCK])


def pack_blocks(records: np.ndarray, keys: np.ndarray, key_col: str) -> pa.Table:
    """Serialize the records by key into a table with ``key_col`` and a binary ``block`` column."""
    blocks = list(split(records, keys))
    packed = pa.array([block.tobytes() for _, block in blocks], pa.binary())
    return pa.table(
        {key_col: pa.array([key for key, _ in blocks], pa.int64()), "block": packed}
    )


def unpack_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all blocks into one read-only array of records."""
    return np.frombuffer(b"".join(blocks["block"].to_pylist()), dtype)
