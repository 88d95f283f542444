"""Transformations that build the three marts from typed tables.

1. Price statistics for watchlist products.
2. Demographics of cities where a watchlist product is priced above its average.
3. Price spread in those of the cities with the highest or lowest mean age, or highest male or female share.

To avoid join skew, the two large inputs are pre-aggregated: prices into *cells* (one row per city and product)
and people into totals per location. This collapses a hot city or location before it is joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, isnull, struct

from martworks.functions.arithmetic import MONEY, mean_money, share
from martworks.functions.times import mean_age
from martworks.operators.joins import semi_join, lookup
from martworks.sources.schemas import MALE, FEMALE, Layout

DEFAULT_AS_OF = date(2023, 3, 1)

PRICE_STATS = Layout(
    {"product_id": "bigint", "max_price": MONEY, "avg_price": MONEY, "min_price": MONEY}
)
CITY_DEMOGRAPHICS = Layout(
    {
        "city_name": "string",
        "user_cnt": "bigint",
        "age_avg": "int",
        "men_cnt": "bigint",
        "women_cnt": "bigint",
        "men_share": "double",
        "women_share": "double",
    }
)
CITY_PRICE_SPREAD = Layout(
    {
        "city_name": "string",
        "most_expensive_product_name": "string",
        "cheapest_product_name": "string",
        "price_difference": "decimal(19,2)",
    }
)

_PEOPLE_TOTALS = ("people_cnt", "user_cnt", "birth_day_sum", "men_cnt", "women_cnt")


def watched_prices(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter prices to watchlist products. Duplicate watchlist entries do not duplicate rows."""
    return semi_join(prices, watchlist, ["product_id"])


def price_totals(prices: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count and the count, sum, max and min of non-null prices per key. Supports streaming."""
    return prices.groupBy(*keys).agg(
        count("*").alias("row_cnt"),
        count("price").alias("price_cnt"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    )


def price_cells(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute ``price_totals`` per city and watchlist product. The marts need no other price data."""
    return price_totals(watched_prices(prices, watchlist), "city_id", "product_id")


def mean_price() -> Column:
    """Return the average price for a ``price_totals`` row, rounded half-up to cents."""
    return mean_money(col("price_sum"), col("price_cnt"))


def price_stats(cells: DataFrame) -> DataFrame:
    """Compute the maximum, average and minimum price per product, or nulls if it has no valid price."""
    return cells.groupBy("product_id").agg(
        F.max("max_price").alias("max_price"),
        mean_money(F.sum("price_sum"), F.sum("price_cnt")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
    )


def with_avg_price(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add each product's ``avg_price``, dropping rows whose product is not in ``stats``."""
    return lookup(df, stats.select("product_id", "avg_price"), ["product_id"], "inner")


def above_average_cities(cells: DataFrame, stats: DataFrame) -> DataFrame:
    """Return cities with products priced strictly above their rounded average, and the count of such products."""
    above_average = with_avg_price(cells, stats).where("max_price > avg_price")
    return above_average.groupBy("city_id").agg(count("*").alias("product_cnt"))


def location_totals(people: DataFrame) -> DataFrame:
    """Compute additive totals per location. ``user_cnt`` counts non-null birth dates. Supports streaming."""
    return people.groupBy("location_id").agg(
        count("*").alias("people_cnt"),
        count("birth_day").alias("user_cnt"),
        F.sum("birth_day").alias("birth_day_sum"),
        count_if(col("gender") == MALE).alias("men_cnt"),
        count_if(col("gender") == FEMALE).alias("women_cnt"),
    )


def _sum_people_totals(totals: DataFrame, key: Column | str) -> DataFrame:
    return totals.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in _PEOPLE_TOTALS)
    )


def city_totals(locations: DataFrame, city_map: DataFrame) -> DataFrame:
    """Roll up ``location_totals`` by city. A location is counted once per matching crosswalk row."""
    mapped = lookup(
        city_map.where("city_id IS NOT NULL"), locations, ["location_id"], "inner"
    )
    return _sum_people_totals(mapped, "city_id")


def city_demographics(
    locations: DataFrame, city_map: DataFrame, cities: DataFrame, as_of: date
) -> DataFrame:
    """Compute the age and gender profile of each populated city, merging cities that share a name.

    Gender counts include people with no birth date but are divided by ``user_cnt``, so a share can exceed 1.
    """
    named_totals = lookup(
        cities, city_totals(locations, city_map), ["city_id"], "inner"
    )
    user_cnt = col("user_cnt")
    return _sum_people_totals(named_totals, col("city").alias("city_name")).select(
        "city_name",
        "user_cnt",
        mean_age(col("birth_day_sum"), user_cnt, as_of).alias("age_avg"),
        "men_cnt",
        "women_cnt",
        share(col("men_cnt"), user_cnt).alias("men_share"),
        share(col("women_cnt"), user_cnt).alias("women_share"),
    )


def expensive_city_demographics(
    cells: DataFrame,
    stats: DataFrame,
    people: DataFrame,
    city_map: DataFrame,
    cities: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute ``city_demographics`` for the ``above_average_cities``."""
    expensive_cities = semi_join(
        cities, above_average_cities(cells, stats), ["city_id"]
    )
    return city_demographics(location_totals(people), city_map, expensive_cities, as_of)


def demographics_sort_order() -> list[Column]:
    """Return the sort order for demographics output."""
    return [desc("user_cnt"), asc("city_name")]


def extreme_cities(demographics: DataFrame) -> DataFrame:
    """Return the cities with the highest or lowest mean age, or the highest male or female share.

    Ties are included, and each criterion has its own flag column.
    """
    criteria = {
        "is_oldest": (F.max, "age_avg"),
        "is_youngest": (F.min, "age_avg"),
        "is_most_men": (F.max, "men_share"),
        "is_most_women": (F.max, "women_share"),
    }
    extremes = demographics.agg(
        struct(
            *(agg_fn(column).alias(flag) for flag, (agg_fn, column) in criteria.items())
        )
    )
    flag_exprs = [
        f"({column} = extremes.{flag}) IS TRUE AS {flag}"
        for flag, (_, column) in criteria.items()
    ]
    flagged = demographics.withColumn("extremes", extremes.scalar()).selectExpr(
        "city_name", *flag_exprs
    )
    return flagged.where(" OR ".join(criteria))


def find_cities_by_name(city_names: DataFrame, cities: DataFrame) -> DataFrame:
    """Return all cities matching the given ``city_name`` values. One name may match several ``city_id`` values."""
    return semi_join(
        cities.withColumnRenamed("city", "city_name"), city_names, ["city_name"]
    )


def city_price_spread(
    selected_cities: DataFrame, cells: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the most and least expensive products and the price spread per city name.

    Aggregates over all IDs that ``find_cities_by_name`` returned for a name. Price ties are broken by product
    name: max for the most expensive, min for the cheapest. Products with a null name count toward the spread
    but supply no name. A city is dropped if both product names are null.
    """
    product_names = products.groupBy("product_id").agg(
        F.max("product").alias("greatest_name"), F.min("product").alias("smallest_name")
    )
    price_extremes = (
        lookup(cells.where("price_cnt > 0"), product_names, ["product_id"], "inner")
        .groupBy("city_id")
        .agg(
            F.max(struct("max_price", "greatest_name")).alias("dearest"),
            F.min(struct("min_price", isnull("smallest_name"), "smallest_name")).alias(
                "cheapest"
            ),
        )
    )
    return (
        lookup(selected_cities, price_extremes, ["city_id"], "inner")
        .groupBy("city_name")
        .agg(F.max("dearest").alias("dearest"), F.min("cheapest").alias("cheapest"))
        .selectExpr(
            "city_name",
            "dearest.greatest_name AS most_expensive_product_name",
            "cheapest.smallest_name AS cheapest_product_name",
            "dearest.max_price - cheapest.min_price AS price_difference",
        )
        .where(
            "most_expensive_product_name IS NOT NULL OR cheapest_product_name IS NOT NULL"
        )
    )
