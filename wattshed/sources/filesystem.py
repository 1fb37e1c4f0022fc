"""Directory listings and small control files on any file system Spark supports (local, HDFS, abfss, s3a, gs).

Table data never passes through this module; it goes through Spark's readers and writers.
"""

import json
import re
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from wattshed.session import SPARK_ERRORS


@dataclass(frozen=True)
class Entry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_at: datetime

    @classmethod
    def of(cls, path: str, is_folder: bool, size: int, modified_millis: int) -> "Entry":
        """Create an entry from file status fields."""
        modified_at = datetime.fromtimestamp(modified_millis / 1000, timezone.utc)
        return cls(path.rpartition("/")[2], path, is_folder, size, modified_at)

    @property
    def is_hidden(self) -> bool:
        """Whether the name starts with '_' or '.', as with marker files and incomplete uploads."""
        return self.name.startswith(("_", "."))


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


def escape_path_name(name: str) -> str:
    """Percent-encode characters that are unsafe in file names, exactly as Spark does for partition directories."""
    return re.sub(
        r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""",
        lambda match: f"%{ord(match[0]):02X}",
        name,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is only accessible through Spark's connectors."""
    try:
        uri = qualify_path(spark, path)
    except SPARK_ERRORS:
        return None
    return uri.removeprefix("file:") if re.match("file:/(?!/)", uri) else None


def _map_file_statuses(
    spark: SparkSession, statuses: JavaObject, getter: str
) -> list[str]:
    """Call a getter on every ``FileStatus``. The loop runs in the JVM, unless the status class is not public."""
    commons = spark._jvm.org.apache.commons
    invoker = commons.collections4.functors.InvokerTransformer.invokerTransformer(
        getter
    )
    try:
        values = commons.collections4.CollectionUtils.collect(statuses, invoker)
    except Py4JJavaError:
        values = [getattr(status, getter)() for status in statuses]
    joined = commons.lang3.StringUtils.join(values, "\0")
    return joined.split("\0") if joined else []


def list_folder(spark: SparkSession, folder: str, hidden: bool = False) -> list[Entry]:
    """List a directory's entries sorted by name, including hidden entries only if ``hidden`` is set."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {folder}")
    iterator_utils = spark._jvm.org.apache.commons.collections4.IteratorUtils
    statuses = iterator_utils.toList(
        iterator_utils.getIterator(fs.listStatus(hadoop_path))
    )
    fields = [
        _map_file_statuses(spark, statuses, getter)
        for getter in ("getPath", "isDirectory", "getLen", "getModificationTime")
    ]
    entries = [
        Entry.of(path, is_dir == "true", int(size), int(millis))
        for path, is_dir, size, millis in zip(*fields)
    ]
    return sorted(
        (entry for entry in entries if hidden or not entry.is_hidden),
        key=lambda entry: entry.name,
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    (fs, source_path), (_, target_path) = locate(spark, source), locate(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}")


def _write_text_file(fs: JavaObject, hadoop_path: JavaObject, text: str) -> None:
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small file by renaming a temporary file over it, so that readers never see a partial write.

    Falls back to writing in place if the file system's connector does not support rename with overwrite.
    """
    fs, target = locate(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    if not fs.getConf().get(f"fs.AbstractFileSystem.{fs.getUri().getScheme()}.impl"):
        _write_text_file(fs, target, text)
        return
    temp_path = hadoop.Path(target.getParent(), f".draft-{uuid4().hex}")
    _write_text_file(fs, temp_path, text)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, target, options
    )


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON document, or return None if the file does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
