"""Build all three marts in one run, writing each to ``<output>/<mart name>``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martworks.marts import jobs, stages
from martworks.marts.publishing import Mart
from martworks.sources.delimited import read_input
from martworks.sources.files import require_no_path_overlap

MARTS = {
    "price_stats": stages.PRICE_STATS,
    "city_demographics": stages.CITY_DEMOGRAPHICS,
    "city_price_spread": stages.CITY_PRICE_SPREAD,
}


@dataclass(frozen=True)
class MartInputs:
    """Paths to the six text inputs. Each may be a file or a directory."""

    prices: str
    watchlist: str
    cities: str
    products: str
    people: str
    city_map: str


def open_mart(spark: SparkSession, output: str, name: str) -> Mart:
    return Mart(spark, f"{output}/{name}", MARTS[name])


def refresh_marts(
    spark: SparkSession,
    *,
    inputs: MartInputs,
    as_of: date,
    output: str,
    force: bool = False,
    on_mart: Callable[[str, str], None] | None = None,
) -> dict[str, str]:
    """Refresh the three marts and return whether each was built or reused.

    Each stage reads the mart published by the previous one. A mart is reused if it is complete, was built with
    the same parameters and no upstream mart was rebuilt, so an interrupted run resumes where it left off. Use
    ``force`` to pick up new data at the same input paths. ``on_mart`` is called as soon as each mart is ready.
    """
    _require_no_output_overlap(spark, inputs, output)
    statuses = {}

    def run_stage(name: str, job: Callable[..., str], **job_kwargs: str | date) -> str:
        mart_path = f"{output}/{name}"
        statuses[name] = job(
            spark, prices=inputs.prices, output=mart_path, reuse=not force, **job_kwargs
        )
        if on_mart:
            on_mart(name, statuses[name])
        return mart_path

    stats_path = run_stage(
        "price_stats", jobs.publish_price_stats, watchlist=inputs.watchlist
    )
    demographics_path = run_stage(
        "city_demographics",
        jobs.publish_city_demographics,
        price_stats=stats_path,
        people=inputs.people,
        city_map=inputs.city_map,
        cities=inputs.cities,
        as_of=as_of,
    )
    run_stage(
        "city_price_spread",
        jobs.publish_city_price_spread,
        demographics=demographics_path,
        cities=inputs.cities,
        watchlist=inputs.watchlist,
        products=inputs.products,
    )
    return statuses


def publish_marts_at_once(
    spark: SparkSession, *, inputs: MartInputs, as_of: date, output: str
) -> dict[str, DataFrame]:
    """Build and publish all three marts in a single pass over each large input, then read them back.

    Intermediate results are cached between stages. This is faster than ``refresh_marts``, but is not resumable.
    """
    _require_no_output_overlap(spark, inputs, output)
    paths = asdict(inputs)
    prices, watchlist, cities, products, people, city_map = (
        read_input(spark, *entry) for entry in paths.items()
    )

    cells = stages.price_cells(prices, watchlist).persist()
    stats = stages.price_stats(cells)
    demographics = stages.expensive_city_demographics(
        cells, stats, people, city_map, cities, as_of
    ).persist()
    spread = stages.city_price_spread(
        stages.find_cities_by_name(stages.extreme_cities(demographics), cities),
        cells,
        products,
    )

    marts = {name: open_mart(spark, output, name) for name in MARTS}
    parameters = {**paths, "as_of": as_of.isoformat()}
    try:
        marts["price_stats"].publish(stats, ["product_id"], parameters)
        marts["city_demographics"].publish(
            demographics, stages.demographics_sort_order(), parameters
        )
        marts["city_price_spread"].publish(spread, ["city_name"], parameters)
    finally:
        demographics.unpersist()
        cells.unpersist()
    return {name: mart.read() for name, mart in marts.items()}


def _require_no_output_overlap(
    spark: SparkSession, inputs: MartInputs, output: str
) -> None:
    for name in MARTS:
        require_no_path_overlap(spark, f"{output}/{name}", asdict(inputs).values())
