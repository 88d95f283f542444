"""Price comparisons across cities. ``cells`` holds the aggregates returned by ``marts.stages.price_cells``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    covar_pop,
    desc,
    expr,
    stddev_pop,
    try_divide,
    when,
)

from martworks.functions.arithmetic import sum_money
from martworks.functions.times import mean_age
from martworks.marts import stages
from martworks.operators.joins import lookup
from martworks.operators.ranking import compute_lower_median, get_top_n_per_key
from martworks.operators.rows import union_with_label
from martworks.sources.scratch import materialize


def _priced_cells(cells: DataFrame) -> DataFrame:
    return cells.where("city_id IS NOT NULL AND price_cnt > 0").withColumn(
        "city_price", stages.mean_price()
    )


def _join_population_totals(
    cells: DataFrame, people: DataFrame, city_map: DataFrame
) -> DataFrame:
    """Join priced cells to city population totals, computed from the deduplicated crosswalk."""
    population_totals = stages.city_totals(
        stages.location_totals(people), city_map.distinct()
    )
    return lookup(_priced_cells(cells), population_totals, ["city_id"], "inner")


def city_top_products(cells: DataFrame, n: int = 3) -> DataFrame:
    """Return each city's top and bottom ``n`` products by mean price, breaking ties by ascending product id."""
    sort_orders = {"dearest": desc("city_price"), "cheapest": asc("city_price")}
    priced = _priced_cells(cells)
    rankings = {
        side: get_top_n_per_key(
            priced, ["city_id"], [order, "product_id"], n, "rank_no"
        )
        for side, order in sort_orders.items()
    }
    return union_with_label("side", rankings).selectExpr(
        "city_id", "side", "rank_no", "product_id", "city_price AS avg_price"
    )


def city_price_index(cells: DataFrame) -> DataFrame:
    """Compute the ratio of each city's basket cost to the cost of the same products at overall mean prices."""
    return (
        stages.with_avg_price(_priced_cells(cells), stages.price_stats(cells))
        .groupBy("city_id")
        .agg(
            count("*").alias("product_cnt"),
            sum_money("city_price").alias("basket_cost"),
            sum_money("avg_price").alias("overall_cost"),
        )
        .withColumn(
            "price_index", expr("try_divide(double(basket_cost), double(overall_cost))")
        )
    )


def price_outliers(prices: DataFrame, factor: int = 5) -> DataFrame:
    """Return prices more than ``factor`` times above or below the median of their product's positive prices."""
    price = col("price")
    median = col("median_price")
    positive_prices = prices.select("product_id", when(price > 0, price).alias("price"))
    medians = materialize(
        compute_lower_median(positive_prices, ["product_id"], "price", "median_price")
    )
    side = when(price > median * factor, "high").when(price * factor < median, "low")
    return (
        lookup(prices, medians, ["product_id"], "inner")
        .withColumn("side", side)
        .where("side IS NOT NULL")
    )


def population_weighted_prices(
    cells: DataFrame, people: DataFrame, city_map: DataFrame
) -> DataFrame:
    """Compute the population-weighted and unweighted means of each product's city prices."""
    city_price = col("price_sum").cast("double") / col("price_cnt")
    return (
        _join_population_totals(cells, people, city_map)
        .groupBy("product_id")
        .agg(
            count("*").alias("city_cnt"),
            F.sum("people_cnt").alias("people_cnt"),
            (F.sum(city_price * col("people_cnt")) / F.sum("people_cnt")).alias(
                "weighted_price"
            ),
            avg(city_price).alias("plain_price"),
        )
    )


def price_age_correlation(
    cells: DataFrame, people: DataFrame, city_map: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Pearson correlation of city price and city mean age per product; null if either is constant."""
    stddev_product = stddev_pop("age") * stddev_pop("city_price")
    has_variance = (F.min("age") < F.max("age")) & (
        F.min("city_price") < F.max("city_price")
    )
    # Computed manually because Spark's corr raises an error for a constant column.
    correlation = when(
        has_variance,
        F.round(try_divide(covar_pop("age", "city_price"), stddev_product), 6),
    )
    return (
        _join_population_totals(cells, people, city_map)
        .where("user_cnt > 0")
        .withColumn("age", mean_age(col("birth_day_sum"), col("user_cnt"), as_of))
        .groupBy("product_id")
        .agg(count("*").alias("city_cnt"), correlation.alias("correlation"))
    )
