"""Intermediate tables stored in the shared checkpoint directory, where they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattshed.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may be unset only in local mode, which uses a temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can read and write"
        )
    temp_dir = tempfile.mkdtemp(prefix="wattshed-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory."""
    path = filesystem.join(get_checkpoint_dir(spark), f"wattshed-{label}-{uuid4().hex}")
    scoped_paths = _scoped_scratch_folders.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, invalidating any DataFrames that read them."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = filesystem.locate(spark, path)
            fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, using ``spark`` if given or else its own session.

    This truncates the lineage, freezes values that depend on partitioning, and gives downstream steps accurate size
    statistics and column pruning.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))
