"""Diagnostic queries for debugging the mart pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    row_number,
    when,
)

from martworks.functions.arithmetic import sum_counts
from martworks.marts import stages
from martworks.operators.joins import semi_join, lookup
from martworks.operators.rows import union_with_label
from martworks.sources.scratch import materialize


def stage_row_counts(
    prices: DataFrame,
    watchlist: DataFrame,
    people: DataFrame,
    city_map: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Count rows before and after each join stage to show where rows are dropped or duplicated.

    Counts for fan-out joins are derived from per-key totals, without running the row-level joins.
    """
    cells = materialize(stages.price_cells(prices, watchlist))
    stats = stages.price_stats(cells)
    product_counts = cells.groupBy("product_id").agg(F.sum("row_cnt").alias("row_cnt"))
    expensive_cities = semi_join(
        cities, stages.above_average_cities(cells, stats), ["city_id"]
    )
    city_totals = stages.city_totals(stages.location_totals(people), city_map)

    counts = {
        "prices": prices.agg(F.count("*")),
        "watchlist_pairs": lookup(
            watchlist, product_counts, ["product_id"], "inner"
        ).agg(sum_counts("row_cnt")),
        "watched_prices": product_counts.agg(sum_counts("row_cnt")),
        "above_average": stages.with_avg_price(prices, stats).agg(
            count_if(col("price") > col("avg_price"))
        ),
        "people": people.agg(F.count("*")),
        "people_in_cities": lookup(
            expensive_cities, city_totals, ["city_id"], "inner"
        ).agg(sum_counts("people_cnt")),
    }
    return union_with_label(
        "stage", {stage: count.toDF("row_cnt") for stage, count in counts.items()}
    )


def prices_with_average_and_range(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each watchlist price with its product's average and its city's min and max watchlist price."""
    cells = materialize(stages.price_cells(prices, watchlist))
    city_ranges = cells.groupBy("city_id").agg(
        F.min("min_price").alias("city_min_price"),
        F.max("max_price").alias("city_max_price"),
    )
    prices_with_avg = stages.with_avg_price(
        prices.select("product_id", "city_id", "price"), stages.price_stats(cells)
    )
    return lookup(prices_with_avg, city_ranges, ["city_id"], nulls_match=True)


def highest_prices(
    prices: DataFrame, cities: DataFrame, products: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` prices in deterministic order, with the minimum city and product name for each ID."""
    order = [
        desc_nulls_last("price"),
        asc_nulls_last("product_id"),
        asc_nulls_last("city_id"),
    ]
    top = prices.orderBy(*order).limit(limit).where("price IS NOT NULL")
    ranked = top.select(
        row_number().over(Window.orderBy(*order)).alias("row_no"),
        "city_id",
        "product_id",
        "price",
    )
    city_names = cities.groupBy("city_id").agg(F.min("city").alias("city_name"))
    product_names = products.groupBy("product_id").agg(
        F.min("product").alias("product_name")
    )
    return lookup(
        lookup(ranked, city_names, ["city_id"]), product_names, ["product_id"]
    ).orderBy("row_no")


def crosswalk_coverage(
    people: DataFrame, city_map: DataFrame, cities: DataFrame
) -> DataFrame:
    """Report, per location, how many times each person is counted when joined to cities via the crosswalk."""
    city_row_counts = cities.groupBy("city_id").count()
    match_counts = (
        lookup(city_map, city_row_counts, ["city_id"])
        .groupBy("location_id")
        .agg(F.count("*").alias("map_row_cnt"), F.sum("count").alias("match_cnt"))
    )
    status = (
        when(col("map_row_cnt") == 0, "unmapped")
        .when(col("match_cnt") == 0, "unknown_city")
        .when(col("match_cnt") == 1, "single")
        .otherwise("multiplied")
    )
    locations = stages.location_totals(people).select("location_id", "people_cnt")
    coverage = locations.join(match_counts, "location_id", "left").fillna(
        0, ["map_row_cnt", "match_cnt"]
    )
    return coverage.withColumn("status", status)
