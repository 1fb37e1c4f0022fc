"""Spark session setup for the CLI and helpers for running independent Spark jobs concurrently."""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
SPARK_ERRORS = (Py4JJavaError, PySparkException)

# Defaults that apply unless overridden by the cluster configuration or spark-submit.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Cap file listing parallelism; otherwise Spark launches a task for each of thousands of raw files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session unchanged, or create one with the default settings and the Spark UI disabled."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` for each item in a thread pool, so that small jobs share the cluster instead of queueing."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def find_failing_items(
    spark: SparkSession, job: Callable[[Sequence[Item]], object], items: Sequence[Item]
) -> list[Item]:
    """Run a job on all items, bisect any group that fails, and return the items that fail individually."""
    failed_items, groups = [], [items] if items else []

    def job_fails(group: Sequence[Item]) -> bool:
        try:
            job(group)
        except SPARK_ERRORS as error:
            if len(group) == 1:
                log.warning("A job failed on %s: %s", group[0], error)
            return True
        return False

    while groups:
        groups = [
            group
            for group, has_failed in zip(
                groups, run_concurrently(spark, job_fails, groups)
            )
            if has_failed
        ]
        failed_items += [group[0] for group in groups if len(group) == 1]
        groups = [
            half
            for group in groups
            if len(group) > 1
            for half in (group[::2], group[1::2])
        ]
    return failed_items
