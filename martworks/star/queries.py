"""Queries that load individual star schema tables from a folder of feeds.

Each writes to a new scratch directory and returns the stored rows. Queries with a ``cutoff`` write the records
loaded before it, then merge the rest into the table to simulate a nightly incremental load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.joins import lookup
from martworks.operators.merging import with_merge_outcome
from martworks.operators.rows import union_with_label
from martworks.sources.dataset import DEFAULT_CUTOFF, Dataset, split_into_batches
from martworks.sources.schemas import CHANGE_ORDER
from martworks.sources.scratch import scratch_path
from martworks.star import dimensions, doors, fact, model


def _create_scratch_star(spark: SparkSession) -> model.Star:
    return model.Star(spark, scratch_path(spark, "star"))


def _upsert_and_read_dimension(
    spark: SparkSession, folder: str, dimension: model.Dimension, cutoff: datetime
) -> DataFrame:
    star = _create_scratch_star(spark)
    for batch, feeds in split_into_batches(
        Dataset(spark, folder).by_name(dimension.feed), [cutoff]
    ).items():
        dimensions.load_dimension(star, dimension, feeds, batch)
    return star.read(dimension.name).drop(*CHANGE_ORDER)


def dim_customer_upsert(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert the customer dimension. Late-arriving and replayed rows never overwrite newer records."""
    return _upsert_and_read_dimension(spark, folder, model.CUSTOMER, cutoff)


def dim_licence_upsert(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert the licence dimension with the latest state of every licence a customer has ever held."""
    return _upsert_and_read_dimension(spark, folder, model.LICENCE, cutoff)


def dim_fine_upsert(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert the fine dimension as fines are issued, paid and reopened."""
    return _upsert_and_read_dimension(spark, folder, model.FINE, cutoff)


def dim_car_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the car dimension and join each car to its latest maintenance job."""
    star = _create_scratch_star(spark)
    dimensions.load_cars(
        star, Dataset(spark, folder).by_name("car_feed", "maintenance_feed")
    )
    jobs = star.read(model.MAINTENANCE.name).select(
        "maintenance_id", "maintenance_type", "start_date", "end_date"
    )
    return lookup(
        star.read(model.CAR.name).drop(*CHANGE_ORDER), jobs, ["maintenance_id"]
    )


def fct_rent_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the rental fact table with resolved dimension keys, door group keys, cost and rental period."""
    dataset = Dataset(spark, folder)
    rent_feed, door_feed, customers, cars = dataset.tables(
        "rent_feed", "door_feed", "customer_feed", "car_feed"
    )
    table = _create_scratch_star(spark).table(model.FACT)
    table.replace(
        fact.build_fact(rent_feed, doors.get_door_events(door_feed), customers, cars)
    )
    return table.read().select(*model.FACT_COLUMNS)


def fct_rent_merge(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge an incremental batch into the month-partitioned fact table and report each rental's ``outcome``."""
    table = _create_scratch_star(spark).table(model.FACT)
    snapshots = []
    for batch, feeds in split_into_batches(
        Dataset(spark, folder).by_name("rent_feed"), [cutoff]
    ).items():
        fact.merge_rentals(table, feeds["rent_feed"], batch)
        snapshots.append(table.read())
    month_expr = "trunc(date(start_rent_dttm), 'month') AS rent_month"
    return with_merge_outcome(*snapshots, ["rent_id"], fact.RENTAL_COLUMNS).selectExpr(
        "rent_id", month_expr, *fact.RENTAL_COLUMNS, "outcome"
    )


def fct_rent_key_repair(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the facts loaded before the cutoff, with keys repaired for late-arriving customers and cars."""
    feeds = Dataset(spark, folder).by_name("rent_feed", "customer_feed", "car_feed")
    initial_feeds, _ = split_into_batches(feeds, [cutoff]).values()
    table = _create_scratch_star(spark).table(model.FACT)
    rentals = fact.get_current_rentals(initial_feeds["rent_feed"])
    table.replace(
        fact.resolve_keys(
            rentals, initial_feeds["customer_feed"], initial_feeds["car_feed"]
        )
    )
    before_df = table.read()
    fact.repair_keys(table, feeds["customer_feed"], feeds["car_feed"])
    outcome_df = with_merge_outcome(
        before_df, table.read(), ["rent_id"], ["customer_id", "car_id"]
    )
    return outcome_df.selectExpr(
        "rent_id", "customer_id", "car_id", "cost", "outcome = 'updated' AS repaired"
    )


def door_dimensions_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build both door dimensions: each open and close event with its place and validity period."""
    star = _create_scratch_star(spark)
    doors.load_door_dimensions(star, Dataset(spark, folder).table("door_feed"))
    tables = {
        spec.dimension: star.read(spec.dimension)
        .withColumnRenamed(spec.door_key, "door_id")
        .drop(spec.flag)
        for spec in model.DOOR_EVENT_SPECS
    }
    return union_with_label("table_name", tables)


def door_bridges_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build both bridges from rentals to their open and close events, with weights that prevent double counting."""
    star = _create_scratch_star(spark)
    doors.load_door_bridges(star, Dataset(spark, folder).table("door_feed"))
    tables = {
        spec.bridge: star.read(spec.bridge).withColumnsRenamed(
            {spec.group_key: "group_key", spec.door_key: "door_id"}
        )
        for spec in model.DOOR_EVENT_SPECS
    }
    return union_with_label("table_name", tables).drop("valid_from_dttm")
