"""Hourly rate lookups and billing reconciliation for rentals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from martworks.functions.arithmetic import MONEY_TOTAL, divide_half_up
from martworks.functions.times import MICROS_PER_HOUR, epoch_micros
from martworks.operators.history import VALID_FROM, VALID_TO
from martworks.operators.ordered import as_of_join, running_sum, with_running_totals
from martworks.operators.periods import END, START
from martworks.operators.rows import get_current_state, filter_not_null, union_keys
from martworks.reports.fleet import get_rental_periods
from martworks.vault.rates import rate_history


def get_rate_at_rental_start(rent_feed: DataFrame, car_feed: DataFrame) -> DataFrame:
    """Join each rental to its car's rate version as of the rental start, if one exists."""
    rentals = get_current_state(rent_feed, "rent_id", "car_id", "start_rent_dttm")
    rate_versions = rate_history(car_feed).select("car_id", VALID_FROM, "cost_per_hour")
    car_keys = union_keys("car_id", rent_feed, car_feed)
    return as_of_join(
        rentals,
        "start_rent_dttm",
        rate_versions,
        VALID_FROM,
        ["car_id"],
        sized_by=car_keys,
    )


def audit_billing(rent_feed: DataFrame, car_feed: DataFrame) -> DataFrame:
    """Reconcile each completed rental's charge with its cost at the rates in effect during the rental.

    To avoid a range join between rentals and rate versions, the cost is computed as the car's cumulative
    cost at the rental end minus that at the start. The cumulative cost at time t is the sum of
    delta * (t - change time) over all rate changes up to t, which requires two running sums. The rated
    duration is computed the same way, using a value of 1 whenever a rate is in effect.
    """
    event_micros = epoch_micros("at").cast("decimal(19,0)")
    sign = col("sign")
    rate_changes = filter_not_null(rate_history(car_feed), "cost_per_hour").selectExpr(
        "car_id",
        "cost_per_hour",
        f"stack(2, {VALID_FROM}, 1, {VALID_TO}, -1) AS (at, sign)",
    )
    rental_bounds = get_rental_periods(rent_feed, "car_id", "cost").selectExpr(
        "rent_id", "car_id", "cost", f"stack(2, {START}, -1, {END}, 1) AS (at, sign)"
    )

    running_sums = {}
    for metric, delta in {
        "cents": (col("cost_per_hour") * sign * 100).cast("decimal(18,0)"),
        "time": sign,
    }.items():
        running_sums[f"{metric}_speed"] = running_sum(delta)
        running_sums[f"{metric}_offset"] = running_sum(delta * event_micros)

    def sum_over_rental(metric: str) -> Column:
        cumulative_value = col(f"{metric}_speed") * event_micros - col(
            f"{metric}_offset"
        )
        return coalesce(F.sum(sign * cumulative_value), lit(0))

    rated_cost = (
        divide_half_up(sum_over_rental("cents"), lit(MICROS_PER_HOUR)) / 100
    ).cast(MONEY_TOTAL)
    unrated_hours = (F.sum(sign * event_micros) - sum_over_rental("time")).cast(
        "double"
    ) / MICROS_PER_HOUR
    car_keys = union_keys("car_id", rent_feed, car_feed)
    return (
        with_running_totals(
            rental_bounds,
            col("at"),
            rate_changes,
            col("at"),
            ["car_id"],
            running_sums,
            sized_by=car_keys,
        )
        .groupBy("rent_id", "cost")
        .agg(rated_cost.alias("rated_cost"), unrated_hours.alias("unrated_hours"))
        .withColumn("difference", (col("cost") - col("rated_cost")).cast(MONEY_TOTAL))
    )
