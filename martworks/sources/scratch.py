"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martworks.session import run_concurrently
from martworks.sources.files import Location

# Parquet options that delta-encode IDs and timestamps and compress hex digits to half a byte each.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_app_scratch_folders: dict[tuple[str, str], str] = {}
_Name = TypeVar("_Name")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _app_scratch_folders:
        scratch_dir = (
            Location(spark, get_shared_folder(spark)) / f"martworks-{uuid4().hex}"
        )
        scratch_dir.make_until_exit()
        _app_scratch_folders[cache_key] = scratch_dir.uri
    return f"{_app_scratch_folders[cache_key]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to shared scratch storage and reading them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate
    size statistics, so the DataFrame is broadcast only if it really is small.
    """
    return _stored(rows, scratch_path(rows.sparkSession, "rows"), rows.sparkSession)


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None, tight: bool = False
) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on context exit, so long-running jobs do not accumulate them.

    The data is read back in ``spark``, which defaults to the session of ``rows``. ``tight`` applies the same
    compact Parquet options as stored tables, which work well for IDs and timestamps.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "rows")
    try:
        yield _stored(rows, path, spark, tight)
    finally:
        Location(spark, path).discard()


@contextmanager
def all_materialized(
    spark: SparkSession, frames: Mapping[_Name, DataFrame]
) -> Iterator[dict[_Name, DataFrame]]:
    """Apply ``materialized`` to several DataFrames concurrently and yield the results under the same keys."""
    with ExitStack() as stack:
        steps = [
            partial(stack.enter_context, materialized(df)) for df in frames.values()
        ]
        yield dict(zip(frames, run_concurrently(spark, steps)))


def _stored(
    rows: DataFrame, path: str, spark: SparkSession, tight: bool = False
) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**(COMPACT_PARQUET_OPTIONS if tight else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup right after each write, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
