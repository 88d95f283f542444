"""Forecasting daily rental starts per car brand."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, to_date, unix_date

from martworks.functions.times import to_epoch_day
from martworks.operators.joins import lookup
from martworks.operators.rows import get_current_state, filter_not_null
from martworks.sources.scratch import materialize

# The trend slope is shrunk by half for a series of this many days, less for longer series and more for shorter.
_SHRINKAGE_PRIOR_DAYS = 56


def count_daily_rental_starts(rent_feed: DataFrame, car_feed: DataFrame) -> DataFrame:
    """Count rental starts per non-null brand and ``day`` (days since 1970-01-01)."""
    rentals = filter_not_null(
        get_current_state(rent_feed, "rent_id", "car_id", "start_rent_dttm"),
        "start_rent_dttm",
    )
    rentals_with_brand = lookup(
        rentals,
        filter_not_null(get_current_state(car_feed, "car_id", "brand"), "brand"),
        ["car_id"],
        "inner",
    )
    return rentals_with_brand.groupBy(
        "brand", unix_date(to_date("start_rent_dttm")).alias("day")
    ).count()


def extrapolate_series(series: np.ndarray, horizon: int) -> np.ndarray:
    """Extrapolate a daily series using a linear trend with multiplicative day-of-week seasonality."""
    past_days = np.arange(len(series))
    future_days = len(series) + np.arange(horizon)
    centred_days = past_days - past_days.mean()
    slope = (
        centred_days
        @ series
        / (centred_days @ centred_days + _SHRINKAGE_PRIOR_DAYS**3 / 12)
    )
    trend = [slope, series.mean() - slope * past_days.mean()]
    expected = np.bincount(
        past_days % 7, np.polyval(trend, past_days).clip(min=0), minlength=7
    )
    weekday_factors = (np.bincount(past_days % 7, series, minlength=7) + 1) / (
        expected + 1
    )
    return np.polyval(trend, future_days).clip(min=0) * weekday_factors[future_days % 7]


def forecast(daily_counts: DataFrame, first_day: date, horizon: int) -> DataFrame:
    """Return forecast and actual rental starts over ``horizon`` days for each brand with prior history.

    ``daily_counts`` comes from ``count_daily_rental_starts``. Per-brand data is too sparse to fit a trend
    and weekly seasonality, so both are fitted to daily totals across all brands since the earliest rental,
    and the forecast is allocated by each brand's historical share. Only data before ``first_day`` is fitted.
    """
    daily_counts = materialize(daily_counts)
    cutoff_day = to_epoch_day(first_day)
    history = daily_counts.where(col("day") < cutoff_day)
    totals = dict(history.groupBy("day").agg(F.sum("count")).collect())
    series = np.array(
        [
            totals.get(day, 0)
            for day in range(min(totals, default=cutoff_day - 1), cutoff_day)
        ],
        dtype=float,
    )
    forecast_per_rental = extrapolate_series(series, horizon) / max(series.sum(), 1)

    forecast_grid = (
        history.groupBy("brand")
        .agg(F.sum("count").alias("rentals"))
        .select(
            "*",
            posexplode(lit(forecast_per_rental.tolist())).alias("offset", "per_rental"),
        )
        .withColumn("day", cutoff_day + col("offset"))
    )
    return forecast_grid.join(
        daily_counts.where(col("day") >= cutoff_day), ["brand", "day"], "left"
    ).selectExpr(
        "brand",
        "date_from_unix_date(day) AS forecast_date",
        "coalesce(count, 0) AS actual_cnt",
        "rentals * per_rental AS forecast_cnt",
    )
