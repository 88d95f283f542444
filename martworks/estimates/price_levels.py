"""Compare cities that sell different products by modelling log price as a city effect plus a product effect."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from martworks.operators.joins import lookup
from martworks.operators.rows import filter_not_null
from martworks.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5
# Log-price residuals further than this from the city median are likely data entry errors and are clipped.
_MAX_RESIDUAL = 0.5
# Prior weight, in cells, that shrinks each city effect towards the average.
_PRIOR_CELLS = 1.0


def compute_log_price_cells(prices: DataFrame) -> DataFrame:
    """Materialize the mean natural log of positive prices as ``value`` for each (city, product) cell."""
    grouped = filter_not_null(prices, "city_id", "product_id").groupBy(
        "city_id", "product_id"
    )
    return materialize(
        grouped.agg(avg(log("price")).alias("value")).where("value IS NOT NULL")
    )


def _estimate_effects(
    cells: DataFrame,
    key: str,
    other_effects: DataFrame | None,
    agg_func: Callable[[Column], Column] = avg,
) -> DataFrame:
    """Estimate the effect per ``key`` by aggregating residuals after subtracting ``other_effects``, if given."""
    if other_effects is None:
        return cells.groupBy(key).agg(agg_func(col("value")).alias("effect"))
    joined = lookup(cells, other_effects, other_effects.columns[:1], "inner")
    return joined.groupBy(key).agg(
        agg_func(col("value") - col("effect")).alias("effect")
    )


def fit_city_price_levels(cells: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each city's ``price_level`` (geometric mean 1) by alternately fitting product and city effects."""
    city_effects = None
    for iteration in range(1, iterations + 1):
        city_effects = _estimate_effects(
            cells, "city_id", _estimate_effects(cells, "product_id", city_effects)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            city_effects = materialize(city_effects)
    price_level = exp(col("effect") - city_effects.agg(avg("effect")).scalar())
    product_counts = cells.groupBy("city_id").agg(count("*").alias("product_cnt"))
    return product_counts.join(city_effects, "city_id").select(
        "city_id", "product_cnt", price_level.alias("price_level")
    )


def estimate_baskets(cells: DataFrame, is_held_out: Column) -> DataFrame:
    """Return an ``estimated_price`` for every city and product, with the observed price where available.

    Cells matching ``is_held_out`` are excluded from training so they can be used to evaluate the model.
    """
    cells = cells.withColumn("held_out", is_held_out)
    training = cells.where("NOT held_out")

    def median(residual: Column) -> Column:
        return percentile_approx(residual, 0.5)

    def shrunk_clipped_mean(residual: Column) -> Column:
        clipped = greatest(
            least(residual, col("level") + _MAX_RESIDUAL), col("level") - _MAX_RESIDUAL
        )
        return F.sum(clipped) / (count("*") + _PRIOR_CELLS)

    city_medians = materialize(
        _estimate_effects(
            training,
            "city_id",
            _estimate_effects(training, "product_id", None, median),
            median,
        )
    )
    product_effects = materialize(
        _estimate_effects(training, "product_id", city_medians, median)
    )
    training_with_medians = lookup(
        training, city_medians.withColumnRenamed("effect", "level"), ["city_id"]
    )
    city_effects = _estimate_effects(
        training_with_medians, "city_id", product_effects, shrunk_clipped_mean
    )

    global_mean = coalesce(training.agg(avg("value")).scalar(), lit(0.0))
    all_products = (
        cells.select("product_id")
        .distinct()
        .join(product_effects, "product_id", "left")
    )
    all_cities = (
        cells.select("city_id").distinct().join(city_effects, "city_id", "left")
    )
    baskets = _cross_join_cities_products(
        all_cities.select("city_id", coalesce("effect", lit(0.0)).alias("city_effect")),
        all_products.select(
            "product_id", coalesce("effect", global_mean).alias("product_effect")
        ),
    )
    return baskets.join(cells, ["city_id", "product_id"], "left").selectExpr(
        "city_id",
        "product_id",
        "exp(value) AS observed_price",
        "held_out IS TRUE AS held_out",
        "exp(city_effect + product_effect) AS estimated_price",
    )


def _cross_join_cities_products(cities: DataFrame, products: DataFrame) -> DataFrame:
    """Cross join cities and products, since the output needs one row per pair.

    Both sides are hashed into blocks and equi-joined on block pairs. This gives several pairs per shuffle
    partition and does not require either side to be small.
    """
    num_blocks = (
        2
        * math.isqrt(int(cities.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        + 1
    )

    def add_block_keys(df: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
        block_expr = f"pmod(hash({prefix}_id), {num_blocks}) AS {prefix}_block"
        return df.selectExpr(
            "*",
            block_expr,
            f"explode(sequence(0, {num_blocks - 1})) AS {other_prefix}_block",
        )

    return add_block_keys(cities, "city", "product").join(
        add_block_keys(products, "product", "city"), ["city_block", "product_block"]
    )
