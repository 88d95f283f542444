"""Spark session setup, tuning and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_STEPS = 8
SMALL_BYTES_SETTING = "spark.martworks.smallBytes"
SMALL_BYTES = 16 << 20

_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_SCAN_BYTES = 16 << 20
# Per session: the number of active ``small_scans`` contexts and the original config value to restore.
_scans: dict[SparkSession, tuple[int, str | None]] = {}
_scans_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings.

    These only affect performance: every job returns the same rows in any session, regardless of time zone.
    """
    builder = SparkSession.builder.appName("martworks").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_small(rows: DataFrame) -> bool:
    """Return whether the optimizer's conservative size estimate is too small to justify an extra Spark job."""
    threshold_bytes = int(
        rows.sparkSession.conf.get(SMALL_BYTES_SETTING, str(SMALL_BYTES))
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        < threshold_bytes
    )


def is_plain_table(rows: DataFrame) -> bool:
    """Return whether the optimized plan is a bare scan, so rereading it recomputes no transformations."""
    return rows._jdf.queryExecution().optimizedPlan().children().isEmpty()


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input partitions to roughly one file per scan task.

    With highly compressed files, Spark's default partitions are too large to sort. The session's original
    setting is restored when the last concurrent context exits.
    """
    with _scans_lock:
        ref_count, original_value = _scans.get(spark) or (
            0,
            spark.conf.get(_SCAN_BYTES_SETTING, None),
        )
        spark.conf.set(
            _SCAN_BYTES_SETTING, min(spark._jconf.filesMaxPartitionBytes(), _SCAN_BYTES)
        )
        _scans[spark] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _scans_lock:
            ref_count, original_value = _scans.pop(spark)
            if ref_count > 1:
                _scans[spark] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(_SCAN_BYTES_SETTING)
            else:
                spark.conf.set(_SCAN_BYTES_SETTING, original_value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps in a thread pool so that small tables do not leave the cluster idle.

    Returns their results in order. If one fails, the others still finish before the error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
