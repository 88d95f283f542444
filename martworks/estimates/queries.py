"""Approximate and model-based queries over a directory of input tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martworks.estimates import demand, fine_payment, price_levels, segments, sketches
from martworks.marts.stages import watched_prices
from martworks.operators.rows import union_with_label
from martworks.sources.dataset import Dataset
from martworks.sources.scratch import scratch_path
from martworks.sources.table import Table

DEFAULT_SCORE_FROM = datetime(2022, 11, 1)
DEFAULT_FORECAST_FROM = date(2023, 2, 1)

# Maps each large input table to its most common join or grouping key.
SKEW_PRONE = {
    "prices": "city_id",
    "people": "location_id",
    "rent_feed": "customer_id",
    "door_feed": "rent_id",
}


def _load_watched_log_cells(spark: SparkSession, folder: str) -> DataFrame:
    return price_levels.compute_log_price_cells(
        watched_prices(*Dataset(spark, folder).tables("prices", "watchlist"))
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's approximate 10th, 50th and 90th price percentiles as a robust price range."""
    return sketches.price_quantiles(Dataset(spark, folder).table("prices"))


def approx_distinct_renters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct renters per day, per month and overall from stored daily sketches."""
    sketch_table = Table(spark, scratch_path(spark, "renter-sketches"))
    sketch_table.replace(
        sketches.build_daily_renter_sketches(Dataset(spark, folder).table("rent_feed"))
    )
    return sketches.estimate_distinct_renters(sketch_table.read())


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hot city, location, customer and rental keys that skew the large input tables."""
    dataset = Dataset(spark, folder)
    hot_keys = {
        f"{name}.{column}": sketches.find_hot_keys(dataset.table(name), column)
        for name, column in SKEW_PRONE.items()
    }
    return union_with_label("column_name", hot_keys)


def city_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate comparable price levels for cities that sell different products."""
    return price_levels.fit_city_price_levels(
        price_levels.compute_log_price_cells(Dataset(spark, folder).table("prices"))
    )


def missing_price_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each watchlist product's price in each city, holding out a tenth of the cells for evaluation."""
    is_held_out = expr("(city_id % 10 + product_id % 10) % 10 = 0")
    return price_levels.estimate_baskets(
        _load_watched_log_cells(spark, folder), is_held_out
    )


def city_price_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cities into five segments by their price profiles over the watchlist products."""
    return segments.segment_cities(_load_watched_log_cells(spark, folder))


def fine_payment_model(
    spark: SparkSession, folder: str, score_from: datetime = DEFAULT_SCORE_FROM
) -> DataFrame:
    """Predict the payment probability of each new fine using a model trained on earlier fines."""
    return fine_payment.predict_payment_probabilities(
        *Dataset(spark, folder).tables("fine_feed", "customer_feed"), score_from
    )


def rental_demand_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = DEFAULT_FORECAST_FROM,
    horizon: int = 28,
) -> DataFrame:
    """Forecast daily rental starts per car brand for ``horizon`` days, using the history before ``first_day``."""
    daily_counts = demand.count_daily_rental_starts(
        *Dataset(spark, folder).tables("rent_feed", "car_feed")
    )
    return demand.forecast(daily_counts, first_day, horizon)
