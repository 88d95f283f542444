"""Fleet usage reports. Only completed rentals and maintenance jobs with a positive duration are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from martworks.functions.times import MICROS_PER_HOUR, epoch_micros
from martworks.operators import periods
from martworks.operators.periods import END, START
from martworks.operators.rows import (
    get_current_state,
    filter_not_null,
    union_keys,
    union_with_label,
)

_RENTAL_BOUNDS = ("start_rent_dttm", "end_rent_dttm")
_JOB_BOUNDS = ("start_dttm", "end_dttm")
_OVERLAP_COLUMNS = (f"{START} AS overlap_from_dttm", f"{END} AS overlap_to_dttm")


def get_rental_periods(rent_feed: DataFrame, *columns: str) -> DataFrame:
    """Return completed rentals as periods, with ``rent_id`` and the given columns."""
    return periods.as_periods(
        get_current_state(rent_feed, "rent_id", *columns, *_RENTAL_BOUNDS),
        *_RENTAL_BOUNDS,
    )


def get_maintenance_periods(maintenance_feed: DataFrame) -> DataFrame:
    """Return completed maintenance jobs as periods, with ``maintenance_id`` and ``car_id``."""
    return periods.as_periods(
        get_current_state(maintenance_feed, "maintenance_id", "car_id", *_JOB_BOUNDS),
        *_JOB_BOUNDS,
    )


def find_rentals_during_maintenance(
    rent_feed: DataFrame, maintenance_feed: DataFrame
) -> DataFrame:
    """Return rentals and maintenance jobs that overlap for the same car, with the overlap period."""
    overlaps = periods.overlaps(
        get_rental_periods(rent_feed, "car_id"),
        get_maintenance_periods(maintenance_feed),
        ["car_id"],
    )
    return overlaps.selectExpr(
        "`left`.rent_id", "`right`.maintenance_id", "`left`.car_id", *_OVERLAP_COLUMNS
    )


def find_double_bookings(rent_feed: DataFrame) -> DataFrame:
    """Return pairs of overlapping rentals of the same car, lower ID first, with the overlap period."""
    return periods.find_self_overlaps(
        get_rental_periods(rent_feed, "car_id"), ["car_id"], "rent_id"
    ).selectExpr(
        "least(earlier.rent_id, later.rent_id) AS rent_id",
        "greatest(earlier.rent_id, later.rent_id) AS other_rent_id",
        "earlier.car_id",
        *_OVERLAP_COLUMNS,
    )


def utilization(rent_feed: DataFrame, maintenance_feed: DataFrame) -> DataFrame:
    """Compute rented hours, maintenance hours and utilization by car and month, counting overlaps once."""
    periods_by_usage = {
        "rented": get_rental_periods(rent_feed, "car_id"),
        "maintenance": get_maintenance_periods(maintenance_feed),
    }
    usage_periods = union_with_label(
        "use",
        {
            usage: filter_not_null(df, "car_id").toDF("id", "car_id", START, END)
            for usage, df in periods_by_usage.items()
        },
    )
    car_keys = union_keys("car_id", rent_feed, maintenance_feed)

    def sum_hours(usage: str) -> Column:
        duration_micros = when(
            col("use") == usage, epoch_micros(END) - epoch_micros(START)
        ).otherwise(0)
        return (F.sum(duration_micros) / MICROS_PER_HOUR).alias(f"{usage}_hours")

    return (
        periods.split_by_month(
            periods.remove_overlaps(usage_periods, ["car_id", "use"], sized_by=car_keys)
        )
        .groupBy("car_id", "month_start")
        .agg(*map(sum_hours, periods_by_usage))
        .withColumn(
            "utilization", expr("rented_hours / (24 * day(last_day(month_start)))")
        )
    )


def compute_peak_concurrency(rent_feed: DataFrame) -> DataFrame:
    """Return the daily peak number of concurrent rentals and the timestamp when it was first reached."""
    peaks = periods.compute_daily_peaks(
        get_rental_periods(rent_feed),
        sized_by=periods.as_periods(rent_feed, *_RENTAL_BOUNDS),
    )
    return peaks.withColumnRenamed("day", "rent_date")
