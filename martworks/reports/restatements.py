"""Month-end close reporting, including restatements of previously reported figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, explode, lead, lit, struct

from martworks.functions.arithmetic import MONEY_TOTAL, sum_money
from martworks.functions.times import month_start, month_sequence
from martworks.operators.joins import semi_join
from martworks.operators.rows import filter_not_null
from martworks.sources.schemas import CHANGE_ORDER
from martworks.sources.scratch import materialize


def compute_restatements(rent_feed: DataFrame) -> DataFrame:
    """Return rental counts and revenue by start month as of each monthly close, with deltas from the prior close.

    Each load month defines a close, and closes are computed incrementally. When a close has a newer version
    of a rental, the old version is reversed and the new one is posted; the figures are running totals of
    those ledger entries. Every window partition has at most one row per calendar month.
    """
    feed_df = rent_feed.withColumn("close_month", month_start("load_dttm"))
    close_months_df = materialize(feed_df.select("close_month").distinct())
    month_window = Window.partitionBy("rent_month").orderBy("close_month")
    # Forward-fill totals until the month's next ledger entry, or through the latest close if there is none.
    (latest_close,) = close_months_df.agg(F.max("close_month")).first()
    last_close = coalesce(
        add_months(lead("close_month").over(month_window), -1), lit(latest_close)
    )
    totals_df = _build_ledger_entries(feed_df).select(
        "*",
        F.sum("rent_cnt_change").over(month_window).alias("rent_cnt"),
        F.sum("revenue_change").over(month_window).cast(MONEY_TOTAL).alias("revenue"),
        last_close.alias("last_close"),
    )
    filled_df = totals_df.withColumn(
        "shown", explode(month_sequence(col("close_month"), col("last_close")))
    )
    report_df = filled_df.selectExpr(
        "shown AS close_month",
        "rent_month",
        "rent_cnt",
        "revenue",
        *(
            f"if(shown = close_month, {name}, 0) AS {name}"
            for name in ("rent_cnt_change", "revenue_change")
        ),
    )
    return semi_join(
        report_df.where("rent_cnt > 0 OR rent_cnt_change < 0"),
        close_months_df,
        ["close_month"],
    )


def _build_ledger_entries(feed_df: DataFrame) -> DataFrame:
    state = struct(
        *CHANGE_ORDER, month_start("start_rent_dttm").alias("rent_month"), "cost"
    )
    prior_window = (
        Window.partitionBy("rent_id")
        .orderBy("close_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entries_sql = "stack(2, new.rent_month, 1, new.cost, old.rent_month, -int(old IS NOT NULL), -old.cost)"
    return (
        filter_not_null(feed_df, "rent_id")
        .groupBy("rent_id", "close_month")
        .agg(F.max(state).alias("new"))
        .withColumn("old", F.max("new").over(prior_window))
        .where("old IS NULL OR new > old")
        .selectExpr("close_month", f"{entries_sql} AS (rent_month, rentals, cost)")
        .where("rentals != 0")
        .groupBy("rent_month", "close_month")
        .agg(
            F.sum("rentals").alias("rent_cnt_change"),
            sum_money("cost").alias("revenue_change"),
        )
    )
