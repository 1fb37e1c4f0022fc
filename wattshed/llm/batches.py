"""Running Python over Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.llm.columns import column, get_passthrough_columns
from wattshed.operators.joins import get_shuffle_partitions

SLICE_BYTES = 1024**2

_ROWS_PER_STEP = 256

Kernel = Callable[..., Sequence[Any]]


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Cut items into consecutive ranges of about equal total size, each at most ``limit`` plus one item."""
    if not len(sizes):
        return []
    ends = np.cumsum(sizes, dtype=np.int64)
    parts = max(1, -(-int(ends[-1]) // limit))
    cuts = np.searchsorted(ends, ends[-1] * np.arange(1, parts) / parts) + 1
    bounds = np.unique([0, *cuts, len(sizes)]).tolist()
    return list(zip(bounds, bounds[1:]))


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, end to end, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts between consecutive offsets, without copying their bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def append_kernel_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    added: str,
    start: Callable[[], Kernel],
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of the schema ``added`` to the ``keep`` columns.

    Each task with rows calls ``start`` once for a kernel. The kernel takes one Arrow array per input, for rows whose
    first input totals about ``slice_bytes``, and returns one sequence per added column.
    """
    new = StructType.fromDDL(added)
    carried = get_passthrough_columns(rows, new.names, keep)
    schema = StructType([*rows.select(*map(column, carried)).schema, *new])
    names = schema.names
    types = to_arrow_schema(new).types
    width = len(inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in batches:
            kernel = kernel or start()
            for first, end in split_balanced_ranges(
                pc.binary_length(batch.column(0)).to_numpy(), slice_bytes
            ):
                part = batch.slice(first, end - first).columns
                results = [
                    pa.array(values, kind)
                    for values, kind in zip(kernel(*part[:width]), types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*part[width:], *results], names)

    given = rows.select(*inputs, *map(column, carried))
    return given.toDF(*[f"c{index}" for index in range(len(given.columns))]).mapInArrow(
        run, schema
    )


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS_PER_STEP):
            yield from zip(
                *[
                    values.to_pylist()
                    for values in batch.slice(first, _ROWS_PER_STEP).columns
                ]
            )


def map_rows(
    rows: DataFrame, convert: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, as tuples, through a generator."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(convert(_iter_tuples(batches)), _ROWS_PER_STEP):
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    return rows.mapInArrow(run, struct)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    convert: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Stream each group's ``values``, sorted by ``order`` or else by the first, through ``convert(key, tuples)``.

    Unlike a grouped Arrow function, this neither loads a group at once nor pays for a batch per tiny group.
    """
    width = len(keys)

    def by_group(tuples: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(tuples, lambda row: row[:width]):
            yield from convert(key, (row[width:] for row in group))

    dealt = rows.select(*keys, *values).repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    )
    return map_rows(
        dealt.sortWithinPartitions(*keys, *(order or values[:1])), by_group, schema
    )
