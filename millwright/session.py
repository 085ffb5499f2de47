"""Spark session defaults and helpers for configuration, concurrency and caching."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These only affect performance and display: results are the same on a session without them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_JOBS = 12

_SHARED_CONTEXT_LOCK = Lock()
_context_ref_counts: Counter[tuple[str, ...]] = Counter()
_shared_contexts: dict[tuple[str, ...], ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("millwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job(item)` for all items concurrently, so small feeds do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session setting and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def limit_shuffle_partition_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the AQE advisory shuffle partition size at `max_bytes`."""
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return setting(
        spark, key, min(max_bytes, java_utils.byteStringAsBytes(spark.conf.get(key)))
    )


@contextmanager
def shared_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override settings for concurrent contexts, restoring them when the last context exits."""
    context_key = (spark._jsparkSession.sessionUUID(), *values)
    with _SHARED_CONTEXT_LOCK:
        if context_key not in _shared_contexts:
            with ExitStack() as stack:
                for key, value in values.items():
                    stack.enter_context(setting(spark, key, value))
                _shared_contexts[context_key] = stack.pop_all()
        _context_ref_counts[context_key] += 1
    try:
        yield
    finally:
        with _SHARED_CONTEXT_LOCK:
            _context_ref_counts[context_key] -= 1
            if not _context_ref_counts[context_key]:
                del _context_ref_counts[context_key]
                _shared_contexts.pop(context_key).close()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
