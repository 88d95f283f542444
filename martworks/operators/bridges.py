"""Bridge table operators that link a fact to multiple members without double counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from martworks.operators.joins import lookup
from martworks.operators.ordered import transform_by_key_size, deduplicate_small_keys


def with_weights(
    members: DataFrame, keys: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Add an equal ``weight`` to the members of each non-null group, so that a group's weights sum to 1.

    If ``distinct`` is set, members are deduplicated first. Output is range-partitioned by group in one shuffle.
    """

    def weight_by_window(df: DataFrame) -> DataFrame:
        if distinct:
            df = deduplicate_small_keys(
                df, keys, [name for name in df.columns if name not in keys] or keys
            )
        has_group = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in keys))
        return df.withColumn(
            "weight", when(has_group, 1 / count("*").over(Window.partitionBy(*keys)))
        )

    def weight_by_join(df: DataFrame) -> DataFrame:
        df = df.distinct() if distinct else df
        return lookup(df, df.groupBy(*keys).agg((1 / count("*")).alias("weight")), keys)

    return transform_by_key_size(members, keys, weight_by_window, weight_by_join)


def allocate(
    facts: DataFrame,
    amount: Column,
    members: DataFrame,
    join_key: str,
    group_by: Sequence[str],
) -> DataFrame:
    """Allocate each fact's amount equally among its members, then aggregate by the ``group_by`` member columns.

    Returns ``member_cnt``, ``fact_cnt`` and ``amount``. The amounts sum to the total of the facts that have members.
    """
    member_counts = members.groupBy(join_key, *group_by).count()
    group_sizes = member_counts.groupBy(join_key).agg(
        F.sum("count").alias("group_size")
    )
    shares = facts.join(group_sizes, join_key).select(
        join_key, (amount / col("group_size")).alias("share")
    )
    return (
        lookup(member_counts, shares, [join_key], "inner")
        .groupBy(*group_by)
        .agg(
            F.sum("count").alias("member_cnt"),
            count("*").alias("fact_cnt"),
            expr("sum(count * share) AS amount"),
        )
    )
