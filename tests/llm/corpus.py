"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from wattshed.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "\t a \x0b b\r\n",
    "naïve 東京 😀   x\x1c y ",
    "a\x00b",
    "same",
    "same",
]


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Generate a seeded sequence of random words ending in a full stop."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words)) + "."


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    """Collect all rows sorted by ``key``, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key] or 0))


def write_corpus(
    data_dir: Path, texts: list[str | None], items: Iterable[str | None] = ()
) -> str:
    """Write the ``documents`` table (spread over three sources) and ``benchmark`` table, and return their directory."""
    items = list(items)
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(
            [("web", "books", None)[index % 3] for index in range(len(texts))],
            pa.string(),
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
