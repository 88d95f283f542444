"""Exact ranks, medians and top-N rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    row_number,
    shiftright,
    signum,
)

from martworks.operators.joins import lookup
from martworks.operators.ordered import OrderedRows, running_sum
from martworks.sources.scratch import materialize

# Values in one bucket are within about 1.6% of each other, and a few thousand buckets cover the full decimal range.
_BUCKETS_PER_LOG_UNIT = 64


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= n)


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add a rank: 1 plus the number of the key's rows with a greater ``value_col``. Null keys form their own group."""
    value_counts = (
        df.groupBy(*keys, value_col).count().withColumn("_negated", -col(value_col))
    )
    ranks = (
        OrderedRows.of(value_counts, keys, ["_negated"], sized_by=df.select(*keys))
        .with_running({"_greater": running_sum(col("count"))})
        .rows()
        .select(
            *keys,
            value_col,
            (coalesce("_greater", lit(0)) + 1).cast("int").alias(rank_col),
        )
    )
    return lookup(df, ranks, [*keys, value_col], nulls_match=True)


def compute_lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, median_col: str
) -> DataFrame:
    """Compute the exact median of the non-null values per non-null key, taking the lower one for even counts.

    A coarse histogram locates the bucket containing the median, and only the distinct values in that bucket are
    sorted. The input is read twice, but very little of it is shuffled.
    """
    numeric_value = col(value_col).cast("double")
    bucket = floor(
        signum(numeric_value) * log1p(F.abs(numeric_value)) * _BUCKETS_PER_LOG_UNIT
    )
    key_window = Window.partitionBy(*keys)

    def filter_to_median(counts: DataFrame, order_col: str) -> DataFrame:
        preceding_count = F.sum("count").over(key_window.orderBy(order_col)) - col(
            "count"
        )
        return counts.withColumn("_middle", col("_middle") - preceding_count).where(
            "_middle BETWEEN 1 AND count"
        )

    histogram = df.groupBy(*keys, bucket.alias("_band")).agg(
        count(value_col).alias("count")
    )
    histogram = histogram.withColumn(
        "_middle", shiftright(F.sum("count").over(key_window) + 1, 1)
    )
    median_buckets = materialize(filter_to_median(histogram, "_band").drop("count"))
    candidates = lookup(df, median_buckets, keys, "inner").where(
        bucket.eqNullSafe(col("_band"))
    )
    medians = filter_to_median(
        candidates.groupBy(*keys, "_middle", value_col).count(), value_col
    )
    return medians.select(*keys, col(value_col).alias(median_col))
