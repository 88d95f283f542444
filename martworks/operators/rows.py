"""Helpers for deduplicating rows by key and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, struct

from martworks.sources.schemas import CHANGE_ORDER


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = CHANGE_ORDER,
) -> DataFrame:
    """Return ``columns`` from the latest row by ``order`` for each non-null key.

    This uses an aggregate, so each task reduces a hot key to one row before the shuffle.
    """
    row_struct = struct(*order, *(name for name in columns if name not in order))
    latest = (
        filter_not_null(df, *keys).groupBy(*keys).agg(F.max(row_struct).alias("winner"))
    )
    return latest.select(*keys, *(f"winner.{name}" for name in columns))


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographically smallest combination of ``columns`` for each non-null key."""
    earliest = (
        filter_not_null(df, *keys)
        .groupBy(*keys)
        .agg(F.min(struct(*columns)).alias("winner"))
    )
    return earliest.select(*keys, "winner.*")


def get_current_state(change_log: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the current state of each entity in a change log."""
    return get_latest_per_key(change_log, [key], columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_keys(key: str, *dfs: DataFrame) -> DataFrame:
    """Union the ``key`` column of several DataFrames, keeping duplicates."""
    return union_all(df.select(key) for df in dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with the name of each DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and ``row_cnt`` of each DataFrame, including empty ones."""
    ones = union_with_label(
        label_col, {name: df.selectExpr("1 AS row_cnt") for name, df in dfs.items()}
    )
    zeros = ones.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(dfs))), lit(0)
    )
    return ones.union(zeros).groupBy(label_col).agg(F.sum("row_cnt").alias("row_cnt"))
