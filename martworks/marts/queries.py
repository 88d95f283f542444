"""Mart and diagnostic queries that run against a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martworks.marts import diagnostics, stages
from martworks.sources.dataset import Dataset
from martworks.sources.scratch import materialize


def _cells(dataset: Dataset) -> DataFrame:
    return stages.price_cells(*dataset.tables("prices", "watchlist"))


def _demographics(dataset: Dataset, cells: DataFrame, as_of: date) -> DataFrame:
    people, city_map, cities = dataset.tables("people", "city_map", "cities")
    return stages.expensive_city_demographics(
        cells, stages.price_stats(cells), people, city_map, cities, as_of
    )


def price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum, average and minimum price of each watchlist product."""
    return stages.price_stats(_cells(Dataset(spark, folder)))


def above_average_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cities where at least one watchlist product is priced above its overall average."""
    cells = materialize(_cells(Dataset(spark, folder)))
    return stages.above_average_cities(cells, stages.price_stats(cells))


def city_demographics(
    spark: SparkSession, folder: str, as_of: date = stages.DEFAULT_AS_OF
) -> DataFrame:
    """Return the age and gender profile of cities with above-average prices, by descending user count."""
    dataset = Dataset(spark, folder)
    return _demographics(dataset, materialize(_cells(dataset)), as_of).orderBy(
        *stages.demographics_sort_order()
    )


def extreme_cities(
    spark: SparkSession, folder: str, as_of: date = stages.DEFAULT_AS_OF
) -> DataFrame:
    """Return the ``above_average_cities`` with the highest or lowest mean age, or highest male or female share."""
    dataset = Dataset(spark, folder)
    return stages.extreme_cities(
        materialize(_demographics(dataset, materialize(_cells(dataset)), as_of))
    )


def city_price_spread(
    spark: SparkSession, folder: str, as_of: date = stages.DEFAULT_AS_OF
) -> DataFrame:
    """Return the most and least expensive watchlist products and the price spread for ``extreme_cities``."""
    dataset = Dataset(spark, folder)
    cells = materialize(_cells(dataset))
    extremes = stages.extreme_cities(materialize(_demographics(dataset, cells, as_of)))
    return stages.city_price_spread(
        stages.find_cities_by_name(extremes, dataset.table("cities")),
        cells,
        dataset.table("products"),
    )


def prices_with_average_and_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watchlist price with its product's average and its city's price range."""
    return diagnostics.prices_with_average_and_range(
        *Dataset(spark, folder).tables("prices", "watchlist")
    )


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows before and after each join stage of the pipeline."""
    tables = Dataset(spark, folder).tables(
        "prices", "watchlist", "people", "city_map", "cities"
    )
    return diagnostics.stage_row_counts(*tables)


def preview_dearest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest prices with city and product names."""
    return diagnostics.highest_prices(
        *Dataset(spark, folder).tables("prices", "cities", "products")
    )


def crosswalk_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per location, how many people the crosswalk join drops or duplicates."""
    return diagnostics.crosswalk_coverage(
        *Dataset(spark, folder).tables("people", "city_map", "cities")
    )
