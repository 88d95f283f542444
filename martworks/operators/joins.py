"""Skew-tolerant equi-joins.

These joins never force a broadcast. Spark broadcasts a side that is under its size threshold, and
otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martworks.operators.rows import filter_not_null


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a many-to-one join from ``df`` to ``lookup_df`` on ``keys``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. Grouping by the join key before or after the join would
    prevent that. ``greatest(key, key)`` equals the key but does not match such a grouping's partitioning. It also
    hides the key from the optimizer, so prefer a plain join when the keys cannot be skewed.
    """
    if not nulls_match:
        lookup_df = filter_not_null(lookup_df, *keys)
        df = filter_not_null(df, *keys) if how in ("inner", "left_semi") else df
    aliases = {key: f"_lookup_{key}" for key in keys}
    eq_op = "<=>" if nulls_match else "="
    conditions = [
        f"greatest(`{key}`, `{key}`) {eq_op} greatest(`{alias}`, `{alias}`)"
        for key, alias in aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key appears at least once in ``other_df``."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_semi", nulls_match)


def anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key does not appear in ``other_df``."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_anti", nulls_match)
