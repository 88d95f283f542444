"""Attribution of fines to rentals and aging of unpaid fines."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, lit, struct, to_date, when

from martworks.functions.arithmetic import sum_money
from martworks.functions.times import timestamp_literal
from martworks.operators.ordered import running_max, running_sum
from martworks.operators.periods import START, with_active_period_totals
from martworks.operators.rows import get_current_state, union_keys
from martworks.reports.fleet import get_rental_periods


def match_fines_to_rentals(fine_feed: DataFrame, rent_feed: DataFrame) -> DataFrame:
    """For each fine, count the customer's rentals active at the offence time and return the latest to start."""
    attributed_fines = with_active_period_totals(
        get_current_state(fine_feed, "fine_id", "customer_id", "fixed_dttm"),
        "fixed_dttm",
        get_rental_periods(rent_feed, "customer_id", "car_id"),
        ["customer_id"],
        {
            "running": running_sum(lit(1)),
            "newest": running_max(struct(START, "rent_id", "car_id")),
        },
        sized_by=union_keys("customer_id", fine_feed, rent_feed),
    )
    return attributed_fines.selectExpr(
        "fine_id",
        "customer_id",
        "coalesce(running, 0) AS candidate_cnt",
        "newest.rent_id",
        "newest.car_id",
    )


def compute_unpaid_aging(fine_feed: DataFrame, report_date: date) -> DataFrame:
    """Sum each customer's unpaid fines by aging bucket, ignoring records loaded on or after ``report_date``."""
    feed_as_of = fine_feed.where(
        col("load_dttm") < timestamp_literal(datetime.combine(report_date, time.min))
    )
    age = datediff(lit(report_date), to_date("fixed_dttm"))
    buckets = {
        "due_30": age <= 30,
        "due_90": age.between(31, 90),
        "due_older": age > 90,
        "due_undated": age.isNull(),
    }
    return (
        get_current_state(
            feed_as_of, "fine_id", "customer_id", "fixed_dttm", "cost", "is_paid"
        )
        .where("is_paid IS NOT TRUE")
        .groupBy("customer_id")
        .agg(
            count("*").alias("fine_cnt"),
            *(
                sum_money(when(condition, col("cost"))).alias(bucket)
                for bucket, condition in buckets.items()
            ),
        )
    )
