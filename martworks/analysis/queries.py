"""Price and population queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martworks.analysis import population, prices
from martworks.marts.stages import DEFAULT_AS_OF, price_cells
from martworks.sources.dataset import Dataset
from martworks.sources.scratch import materialize


def _cells(dataset: Dataset) -> DataFrame:
    return price_cells(*dataset.tables("prices", "watchlist"))


def city_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most and three least expensive watchlist products in each city."""
    return prices.city_top_products(_cells(Dataset(spark, folder)))


def city_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's watchlist basket cost with the cost of the same products at overall mean prices."""
    return prices.city_price_index(materialize(_cells(Dataset(spark, folder))))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices far enough from their product's median to be likely data entry errors."""
    return prices.price_outliers(Dataset(spark, folder).table("prices"))


def population_weighted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean price of each watchlist product, weighted by city population."""
    dataset = Dataset(spark, folder)
    return prices.population_weighted_prices(
        _cells(dataset), *dataset.tables("people", "city_map")
    )


def price_age_correlation(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the correlation between city price and mean resident age for each watchlist product."""
    dataset = Dataset(spark, folder)
    return prices.price_age_correlation(
        _cells(dataset), *dataset.tables("people", "city_map"), as_of
    )


def age_gender_pyramid(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count people by gender and five-year age band for each mapped city."""
    return population.age_gender_pyramid(
        *Dataset(spark, folder).tables("people", "city_map"), as_of
    )


def geography_rollup(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate demographics by country and region, with subtotals and a grand total."""
    return population.geography_rollup(Dataset(spark, folder).table("people"), as_of)


def crosswalk_city_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group cities that share locations into areas so that no person is double-counted."""
    return population.crosswalk_areas(
        *Dataset(spark, folder).tables("city_map", "people")
    )
