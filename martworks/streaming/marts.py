"""Streaming marts that process their large input incrementally, without rereading old files.

Spark's state store holds exact running totals, and the mart is derived from them after each batch, so
averages are rounded only once, regardless of how the files were split into batches.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martworks.marts import stages
from martworks.sources.delimited import read_input
from martworks.sources.files import require_no_path_overlap
from martworks.sources.table import Table
from martworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    start,
    read_text_stream,
)


def follow_price_stats(
    spark: SparkSession,
    *,
    prices: str,
    watchlist: str,
    output: str,
    pace: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``price_stats`` table: count, maximum, average and minimum price per watchlist product."""
    require_no_path_overlap(spark, output, [prices, watchlist])
    price_stream = read_text_stream(spark, "prices", prices, pace)
    watchlist_prices = stages.watched_prices(
        price_stream, read_input(spark, "watchlist", watchlist)
    )

    def write_batch(totals: DataFrame, batch: str) -> None:
        avg_price = stages.mean_price().alias("avg_price")
        stats = totals.select(
            "product_id", "price_cnt", "max_price", avg_price, "min_price"
        )
        Table(spark, f"{output}/price_stats").replace(stats, batch)

    totals = stages.price_totals(watchlist_prices, "product_id")
    return start(
        totals, write_batch, f"{output}/_checkpoints/price_stats", pace, "complete"
    )


def follow_city_demographics(
    spark: SparkSession,
    *,
    people: str,
    city_map: str,
    cities: str,
    as_of: date,
    output: str,
    pace: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``city_demographics`` table for every city.

    State is keyed by location, so a corrected crosswalk or a different as-of date applies to all people
    from the next batch onward.
    """
    require_no_path_overlap(spark, output, [people, city_map, cities])

    def write_batch(locations: DataFrame, batch: str) -> None:
        lookups = read_input(spark, "city_map", city_map), read_input(
            spark, "cities", cities
        )
        Table(spark, f"{output}/city_demographics").replace(
            stages.city_demographics(locations, *lookups, as_of), batch
        )

    totals = stages.location_totals(read_text_stream(spark, "people", people, pace))
    return start(
        totals,
        write_batch,
        f"{output}/_checkpoints/city_demographics",
        pace,
        "complete",
    )
