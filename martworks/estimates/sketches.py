"""Single-pass, bounded-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    to_date,
)

from martworks.functions.arithmetic import MONEY, sum_counts
from martworks.functions.times import month_start
from martworks.operators.rows import get_current_state, filter_not_null
from martworks.operators.subtotals import with_subtotals

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Keeps the rank error of a quantile under 0.2% of the count, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 2048
# 2 ** 14 registers give a standard error of 0.8% on a distinct count.
_DISTINCT_SKETCH_BITS = 14


def price_quantiles(prices: DataFrame) -> DataFrame:
    """Return each product's exact non-null price count and approximate ``QUANTILES``, each an observed price."""
    cents = (col("price") * 100).cast("bigint")
    sketch = kll_sketch_agg_bigint("cents", _QUANTILE_SKETCH_SIZE)
    quantiles = [
        (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
            / 100
        )
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        filter_not_null(prices, "product_id")
        .select("product_id", cents.alias("cents"))
        .groupBy("product_id")
        .agg(count("cents").alias("price_cnt"), sketch.alias("sketch"))
        .where("price_cnt > 0")
        .select("product_id", "price_cnt", *quantiles)
    )


def build_daily_renter_sketches(rent_feed: DataFrame) -> DataFrame:
    """Return the rental count and a HyperLogLog sketch of customer ids for each rental start date."""
    rentals = get_current_state(rent_feed, "rent_id", "customer_id", "start_rent_dttm")
    return (
        filter_not_null(rentals, "customer_id", "start_rent_dttm")
        .groupBy(to_date("start_rent_dttm").alias("day"))
        .agg(
            count("*").alias("rent_cnt"),
            hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("renters"),
        )
    )


def estimate_distinct_renters(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into rental counts and estimated distinct renters per day, per month and overall."""
    measures = [
        sum_counts("rent_cnt").alias("rent_cnt"),
        hll_sketch_estimate(hll_union_agg("renters")).alias("renter_estimate"),
    ]
    grouping_sets = {"day": ["day"], "month": ["month"]}
    totals = with_subtotals(
        daily_sketches.withColumn("month", month_start("day")), grouping_sets, measures
    )
    return totals.selectExpr(
        "level", "coalesce(day, month) AS period_start", "rent_cnt", "renter_estimate"
    )


def find_hot_keys(df: DataFrame, column: str, min_share: float = 0.005) -> DataFrame:
    """Return a column's hot keys (heavy hitters) with their estimated row counts.

    Includes every value with at least ``min_share`` of the non-null rows, and none with less than half of
    that share. The sketch tracks enough items to keep the estimation error within a tenth of ``min_share``.
    """
    k = ceil(2 / min_share)
    max_items_tracked = ceil(40 / min_share)
    return (
        filter_not_null(df, column)
        .agg(
            count("*").alias("total_cnt"),
            expr(f"approx_top_k(`{column}`, {k}, {max_items_tracked}) AS top"),
        )
        .select("total_cnt", inline("top"))
        .where(col("count") >= col("total_cnt") * (0.75 * min_share))
        .selectExpr("item AS key_id", "total_cnt", "count AS row_estimate")
    )
