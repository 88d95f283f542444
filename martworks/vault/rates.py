"""The history of each car's hourly rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, to_date, unix_date

from martworks.operators.history import build_scd2_history, build_monthly_snapshots
from martworks.sources.scratch import materialize


def rate_history(car_feed_df: DataFrame) -> DataFrame:
    """Build each car's SCD Type 2 rate history. Only rate changes, including to or from null, open a new version."""
    return build_scd2_history(car_feed_df, ["car_id"], ["cost_per_hour"])


def rate_snapshots(car_feed_df: DataFrame) -> DataFrame:
    """Build the point-in-time table: each car's rate version at the start of each month in the feed's date range."""
    day_bounds = car_feed_df.agg(
        *(unix_date(to_date(agg_fn("changed_dttm"))) for agg_fn in (F.min, F.max))
    ).first()
    start_date, end_date = (date_from_unix_date(lit(day)) for day in day_bounds)
    return build_monthly_snapshots(
        materialize(rate_history(car_feed_df)), ["car_id"], start_date, end_date
    )
