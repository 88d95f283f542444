"""Jobs for the three pipeline stages, each reading text files and publishing a mart.

Each job returns ``BUILT``, or ``REUSED`` if ``reuse`` is set and the existing mart is complete and was built
with the same input paths, as-of date and upstream build ID.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from martworks.marts import stages
from martworks.marts.publishing import Mart, Parameters
from martworks.operators.joins import semi_join
from martworks.sources.delimited import read_input
from martworks.sources.files import Location, require_no_path_overlap

BUILT = "built"
REUSED = "reused"


def publish_price_stats(
    spark: SparkSession,
    *,
    prices: str,
    watchlist: str,
    output: str,
    reuse: bool = False,
) -> str:
    """Publish the maximum, average and minimum price of each watchlist product."""

    def build() -> DataFrame:
        cells = stages.price_cells(
            read_input(spark, "prices", prices),
            read_input(spark, "watchlist", watchlist),
        )
        return stages.price_stats(cells)

    inputs = {"prices": prices, "watchlist": watchlist}
    return _build_or_reuse(
        Mart(spark, output, stages.PRICE_STATS),
        build,
        ["product_id"],
        inputs,
        {},
        reuse,
    )


def publish_city_demographics(
    spark: SparkSession,
    *,
    price_stats: str,
    prices: str,
    people: str,
    city_map: str,
    cities: str,
    as_of: date,
    output: str,
    reuse: bool = False,
) -> str:
    """Publish the age and gender profile of cities where a watchlist product is priced above its average."""
    upstream = Mart(spark, price_stats, stages.PRICE_STATS)

    def build() -> DataFrame:
        stats = upstream.read()
        return stages.expensive_city_demographics(
            stages.price_cells(read_input(spark, "prices", prices), watchlist=stats),
            stats,
            read_input(spark, "people", people),
            read_input(spark, "city_map", city_map),
            read_input(spark, "cities", cities),
            as_of,
        )

    inputs = {
        "price_stats": price_stats,
        "prices": prices,
        "people": people,
        "city_map": city_map,
        "cities": cities,
    }
    settings = {"as_of": as_of.isoformat(), "upstream": upstream.build_id()}
    return _build_or_reuse(
        Mart(spark, output, stages.CITY_DEMOGRAPHICS),
        build,
        stages.demographics_sort_order(),
        inputs,
        settings,
        reuse,
    )


def publish_city_price_spread(
    spark: SparkSession,
    *,
    demographics: str,
    cities: str,
    prices: str,
    watchlist: str,
    products: str,
    output: str,
    reuse: bool = False,
) -> str:
    """Publish the most and least expensive watchlist products and the price spread for ``extreme_cities``."""
    upstream = Mart(spark, demographics, stages.CITY_DEMOGRAPHICS)

    def build() -> DataFrame:
        selected = stages.find_cities_by_name(
            stages.extreme_cities(upstream.read()), read_input(spark, "cities", cities)
        )
        city_prices = semi_join(
            read_input(spark, "prices", prices), selected, ["city_id"]
        )
        cells = stages.price_cells(
            city_prices, read_input(spark, "watchlist", watchlist)
        )
        return stages.city_price_spread(
            selected, cells, read_input(spark, "products", products)
        )

    inputs = {
        "demographics": demographics,
        "cities": cities,
        "prices": prices,
        "watchlist": watchlist,
        "products": products,
    }
    settings = {"upstream": upstream.build_id()}
    return _build_or_reuse(
        Mart(spark, output, stages.CITY_PRICE_SPREAD),
        build,
        ["city_name"],
        inputs,
        settings,
        reuse,
    )


def _build_or_reuse(
    mart: Mart,
    build: Callable[[], DataFrame],
    order_by: Sequence[Column | str],
    inputs: Mapping[str, str],
    settings: Parameters,
    reuse: bool,
) -> str:
    require_no_path_overlap(mart.spark, mart.folder, inputs.values())
    parameters = {
        **{
            name: Location(mart.spark, path).canonical()
            for name, path in inputs.items()
        },
        **settings,
    }
    if reuse and mart.was_made_with(parameters):
        return REUSED
    mart.publish(build(), order_by, parameters)
    return BUILT
