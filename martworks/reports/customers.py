"""Customer reports: licence coverage, cohort retention and daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    isnull,
    lag,
    lead,
    to_date,
)

from martworks.functions.arithmetic import sum_money
from martworks.functions.times import (
    date_sequence,
    end_micros,
    epoch_micros,
    month_start,
    month_diff,
)
from martworks.operators.joins import lookup
from martworks.operators.ordered import running_max, with_running_totals
from martworks.operators.periods import END, START
from martworks.operators.rows import (
    get_current_state,
    filter_not_null,
    get_latest_per_key,
    union_keys,
)
from martworks.reports.fleet import get_rental_periods


def find_rentals_outside_licence(
    rent_feed: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Find completed rentals not fully covered by any single licence the customer has ever held.

    Among licences starting at or before the rental start, only the latest expiry needs to be checked.
    """
    customer_licences = (
        filter_not_null(customer_feed, "customer_id", "licence_id")
        .select("customer_id", "licence_id")
        .distinct()
    )
    licences = get_current_state(
        customer_feed, "licence_id", "licence_from_dttm", "licence_to_dttm"
    )
    uncovered_rentals = with_running_totals(
        get_rental_periods(rent_feed, "customer_id"),
        col(START),
        lookup(customer_licences, licences, ["licence_id"]),
        col("licence_from_dttm"),
        ["customer_id"],
        {"licensed_until": running_max(end_micros("licence_to_dttm"))},
        sized_by=union_keys("customer_id", rent_feed, customer_feed),
    ).where(isnull("licensed_until") | (col("licensed_until") < epoch_micros(END)))
    return lookup(
        uncovered_rentals,
        customer_licences.groupBy("customer_id").count(),
        ["customer_id"],
    ).selectExpr(
        "rent_id",
        "customer_id",
        f"{START} AS start_rent_dttm",
        f"{END} AS end_rent_dttm",
        "coalesce(count, 0) AS licence_cnt",
    )


def compute_cohort_retention(rent_feed: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first rental month."""
    rentals = get_current_state(
        rent_feed, "rent_id", "customer_id", "cost", "start_rent_dttm"
    )
    # Both windows have small partitions: at most one row per calendar month.
    cohort_size = F.max("customer_cnt").over(Window.partitionBy("cohort_month"))
    return (
        filter_not_null(rentals, "customer_id", "start_rent_dttm")
        .groupBy("customer_id", month_start("start_rent_dttm").alias("month"))
        .agg(F.sum("cost").alias("spent"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month", month_diff("month", "cohort_month").alias("months_since")
        )
        .agg(count("*").alias("customer_cnt"), sum_money("spent").alias("revenue"))
        .withColumn("retention", col("customer_cnt") / cohort_size)
        .select("cohort_month", "months_since", "customer_cnt", "retention", "revenue")
    )


def count_daily_active_customers(customer_feed: DataFrame) -> DataFrame:
    """Count end-of-day active customers, activations and deactivations for each day in the feed's date range."""
    activity = customer_feed.withColumns(
        {"day": to_date("changed_dttm"), "active": expr("is_active IS TRUE")}
    )
    # Both windows have small partitions: at most one row per calendar day.
    was_active = lag("active", default=False).over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    day_window = Window.orderBy("day")
    fill_end_date = coalesce(date_sub(lead("day").over(day_window), 1), "day")
    return (
        get_latest_per_key(activity, ["customer_id", "day"], ["active"])
        .withColumn("was_active", was_active)
        .groupBy("day")
        .agg(
            expr("count_if(active > was_active) AS gained"),
            expr("count_if(active < was_active) AS lost"),
        )
        .withColumns(
            {
                "active_cnt": F.sum(col("gained") - col("lost")).over(day_window),
                "until": fill_end_date,
            }
        )
        .withColumn("report_date", explode(date_sequence(col("day"), col("until"))))
        .selectExpr(
            "report_date",
            "active_cnt",
            "if(report_date = day, gained, 0) AS gained_cnt",
            "if(report_date = day, lost, 0) AS lost_cnt",
        )
    )
