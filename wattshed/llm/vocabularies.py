"""Locate tokenizer files on the submitting machine and broadcast them, so executors need no local copy."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

FOLDER_VARIABLE = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024**2


def default_vocabulary_path(name: str) -> str:
    """Return the path of the named file in the ``TOKENIZER_DIR`` directory."""
    if FOLDER_VARIABLE not in os.environ:
        raise ValueError(
            f"Pass the path of a tokenizer file, or set {FOLDER_VARIABLE} to the folder of {name}"
        )
    return str(Path(os.environ[FOLDER_VARIABLE], name))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file, rejecting files larger than ``MAX_FILE_BYTES``."""
    file = Path(path)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(file.read_bytes())
