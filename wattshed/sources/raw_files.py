"""Read raw files regardless of their names, and detect unreadable ones.

Spark's readers skip names that start with '_' or '.', and Hadoop cannot build the checksum path for a local file with
a colon in its name. Such files are mounted under safe aliases in ViewFs, so that executors still read them in place.
"""

import hashlib
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index, unhex, when
from pyspark.sql.types import StructType

from wattshed.session import find_failing_items
from wattshed.sources import filesystem
from wattshed.sources.filesystem import Entry

_ALIAS_SUFFIX = ".alias"


def load_entries(
    spark: SparkSession,
    entries: Sequence[Entry],
    file_format: str,
    schema: StructType | None = None,
    **options: object,
) -> DataFrame:
    """Load files or directories with a Spark reader. Use ``original_file_name`` to resolve aliased file names."""
    direct_paths, aliases = [], {}
    for entry in entries:
        if entry.is_hidden or ":" in entry.name:
            aliases[entry.name.encode().hex() + _ALIAS_SUFFIX] = quote(
                entry.path, "/:@"
            )
        else:
            direct_paths.append(filesystem.escape_glob(entry.path))
    mount_table = "wattshed-" + hashlib.sha256(repr(aliases).encode()).hexdigest()[:32]
    if aliases:
        options |= {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": target
            for alias, target in aliases.items()
        }
        options["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
    return spark.read.load(
        direct_paths + [f"viewfs://{mount_table}/{alias}" for alias in aliases],
        file_format,
        schema,
        **options,
    )


def original_file_name(file_name: Column) -> Column:
    """Decode a ``load_entries`` alias back to the original file name, leaving other names unchanged."""
    decoded_name = unhex(substring_index(file_name, ".", 1)).cast("string")
    return when(file_name.endswith(_ALIAS_SUFFIX), decoded_name).otherwise(file_name)


def is_read_error(error: Exception) -> bool:
    """Return whether the error comes from a missing or unreadable input file rather than a general job failure."""
    return any(
        condition in str(error) for condition in ("FAILED_READ_FILE", "PATH_NOT_FOUND")
    )


def find_unreadable_files(spark: SparkSession, entries: Sequence[Entry]) -> list[Entry]:
    """Return the files that cannot be read in full."""
    return find_failing_items(
        spark, lambda batch: load_entries(spark, batch, "text").count(), entries
    )
