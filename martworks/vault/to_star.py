"""Derive the star schema from the Data Vault and reconcile the two models.

A link retains every relationship an entity has ever had. Dimensions use link effectivity to find the current one.
The fact table uses only the links and picks the most recently added pair, which is wrong when a correction
reverts to an earlier relationship. Columns that exist only in the star schema are null.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct

from martworks.functions.arithmetic import sum_money
from martworks.functions.times import month_start
from martworks.operators.bridges import with_weights
from martworks.operators.history import VALID_FROM, VALID_TO, get_versions_as_of
from martworks.operators.rows import filter_not_null, get_latest_per_key
from martworks.session import run_concurrently
from martworks.sources.schemas import CHANGE_ORDER
from martworks.sources.table import Table
from martworks.star import model as star_model
from martworks.star.dimensions import with_latest_maintenance, with_unknown_member
from martworks.star.fact import resolve_keys, with_door_groups
from martworks.vault import model
from martworks.vault.model import Link, Vault
from martworks.vault.reading import get_link_effectivity


def get_latest_link_pairs(pairs: DataFrame, link: Link) -> DataFrame:
    """Return the right id with the latest first-load time for each left id. Ties go to the higher id."""
    return get_latest_per_key(
        pairs, [link.left.id], [link.right.id], order=["load_dttm", link.right.id]
    )


def _join_hub_satellite(vault: Vault, satellite: model.Satellite) -> DataFrame:
    """Inner join a satellite to its hub on the business key, which is smaller than the hash key."""
    hub = satellite.hub
    return vault.read(hub).select(hub.id).join(vault.read(satellite), hub.id)


def _join_current_link(df: DataFrame, vault: Vault, link: Link) -> DataFrame:
    return df.join(
        get_link_effectivity(vault, link).where(isnull(VALID_TO)).select(*link.key),
        link.left.id,
        "left",
    )


def _select_dimension_columns(
    df: DataFrame, dimension: star_model.Dimension, **missing_columns: str
) -> DataFrame:
    """Select a dimension's columns, using typed nulls for ``missing_columns`` (column name to data type)."""
    nulls = {
        name: lit(None).cast(data_type) for name, data_type in missing_columns.items()
    }
    return (
        df.withColumns(nulls)
        .selectExpr(dimension.key, *dimension.columns, *CHANGE_ORDER)
        .withColumns(nulls)
    )


def customer_dimension(vault: Vault) -> DataFrame:
    customers = _join_current_link(
        _join_hub_satellite(vault, model.CUSTOMER_INFO), vault, model.CUSTOMER_LICENCE
    )
    return with_unknown_member(
        _select_dimension_columns(customers, star_model.CUSTOMER), "customer_id"
    )


def licence_dimension(vault: Vault) -> DataFrame:
    return _join_hub_satellite(vault, model.LICENCE_INFO).select(
        "licence_id", *model.LICENCE_INFO.columns, *CHANGE_ORDER
    )


def maintenance_dimension(vault: Vault) -> DataFrame:
    jobs = _join_current_link(
        _join_hub_satellite(vault, model.MAINTENANCE_INFO), vault, model.MAINTENANCE_CAR
    )
    return _select_dimension_columns(
        jobs, star_model.MAINTENANCE, maintenance_type="string"
    )


def car_dimension(
    vault: Vault, at: datetime, jobs: DataFrame | None = None
) -> DataFrame:
    """Build the car dimension with rates as of ``at``. Pass ``jobs`` to reuse a stored ``maintenance_dimension``."""
    rates = get_versions_as_of(vault.read(model.CAR_COST), at).select(
        "car_sk", "cost_per_hour"
    )
    with_rates = _join_hub_satellite(vault, model.CAR_INFO).join(
        rates, "car_sk", "left"
    )
    cars = with_unknown_member(
        _select_dimension_columns(with_rates, star_model.CAR, is_available="boolean"),
        "car_id",
    )
    if not vault.table(model.MAINTENANCE_INFO).exists:
        return cars.withColumn("maintenance_id", lit(None).cast("bigint"))
    return with_latest_maintenance(
        cars, maintenance_dimension(vault) if jobs is None else jobs
    )


def fine_dimension(vault: Vault) -> DataFrame:
    """Return one row per customer and offence time, since the vault does not store fine ids."""
    fines = _join_hub_satellite(vault, model.CUSTOMER_FINE)
    return _select_dimension_columns(
        fines, star_model.FINE, fine_id="bigint", valid_to_dttm="timestamp_ntz"
    )


def door_dimension(vault: Vault, side: star_model.DoorEventSpec) -> DataFrame:
    """Return one row per door state period, keyed by its first record. The vault drops consecutive duplicates."""
    states = vault.read(model.DOOR_STATE).where(col("opened_or_closed") == side.state)
    return states.selectExpr(
        f"record_id AS {side.door_key}",
        "rent_id",
        "place",
        VALID_FROM,
        VALID_TO,
        f"true AS {side.flag}",
    )


def door_bridge(
    vault: Vault, side: star_model.DoorEventSpec, periods: DataFrame | None = None
) -> DataFrame:
    """Build the bridge from rentals to door state periods. Pass ``periods`` to reuse a stored ``door_dimension``."""
    periods = door_dimension(vault, side) if periods is None else periods
    members = periods.selectExpr(
        f"rent_id AS {side.group_key}", side.door_key, VALID_FROM
    )
    return with_weights(members, [side.group_key])


def rentals(vault: Vault) -> DataFrame:
    """Build the rental fact table. Door group keys are null if the vault has no door state table."""
    df = _join_hub_satellite(vault, model.RENT_INFO)
    links = {link: vault.read(link) for link in (model.RENT_CUSTOMER, model.RENT_CAR)}
    for link, pairs in links.items():
        df = df.join(get_latest_link_pairs(pairs, link), "rent_id", "left")
    period_exprs = (
        "rent_start_dttm AS start_rent_dttm",
        "rent_end_dttm AS end_rent_dttm",
    )
    df = df.selectExpr(
        "rent_id",
        "customer_id",
        "car_id",
        "rent_cost AS cost",
        *period_exprs,
        *CHANGE_ORDER,
    )
    if vault.table(model.DOOR_STATE).exists:
        df = with_door_groups(df, vault.read(model.DOOR_STATE))
    else:
        df = df.withColumns(
            {
                side.group_key: lit(None).cast("bigint")
                for side in star_model.DOOR_EVENT_SPECS
            }
        )
    return resolve_keys(
        df,
        vault.read(model.CUSTOMER_INFO),
        vault.read(model.CAR_INFO),
        list(links.values()),
    )


def publish_star(vault: Vault, star: star_model.Star, at: datetime) -> None:
    """Overwrite each star table whose source satellite exists in the vault, using car rates as of ``at``.

    The car dimension and the bridges each depend on another star table, which they read back after it is written.
    """

    def publish(
        name: str,
        satellite: model.Satellite,
        build: Callable[[Vault], DataFrame],
        arranged: bool = False,
    ) -> Table | None:
        if not vault.table(satellite).exists:
            return None
        table = star.table(name)
        table.replace(build(vault), arranged=arranged)
        return table

    def publish_cars() -> None:
        jobs = publish(
            star_model.MAINTENANCE.name, model.MAINTENANCE_INFO, maintenance_dimension
        )
        publish(
            star_model.CAR.name,
            model.CAR_INFO,
            partial(car_dimension, at=at, jobs=jobs.read() if jobs else None),
        )

    def publish_doors(side: star_model.DoorEventSpec) -> None:
        # Door states are stored range-partitioned by rental, and the weights are also computed in rental ranges.
        if doors := publish(
            side.dimension,
            model.DOOR_STATE,
            partial(door_dimension, side=side),
            arranged=True,
        ):
            publish(
                side.bridge,
                model.DOOR_STATE,
                partial(door_bridge, side=side, periods=doors.read()),
                arranged=True,
            )

    tasks = [
        partial(publish, star_model.FACT, model.RENT_INFO, rentals),
        partial(
            publish, star_model.CUSTOMER.name, model.CUSTOMER_INFO, customer_dimension
        ),
        partial(
            publish, star_model.LICENCE.name, model.LICENCE_INFO, licence_dimension
        ),
        partial(publish, star_model.FINE.name, model.CUSTOMER_FINE, fine_dimension),
        publish_cars,
        *(partial(publish_doors, side) for side in star_model.DOOR_EVENT_SPECS),
    ]
    run_concurrently(vault.spark, tasks)


def reconcile(rent_feed: DataFrame) -> DataFrame:
    """Report monthly rentals and revenue for which the vault and the star disagree on the customer or car."""
    # Grouping sets give each rental's latest state and each link pair's first load time in a single scan.
    grouping_sets = [["rent_id"], ["rent_id", "customer_id"], ["rent_id", "car_id"]]
    state = struct(*CHANGE_ORDER, "customer_id", "car_id", "cost", "start_rent_dttm")
    aggregated = (
        filter_not_null(rent_feed, "rent_id")
        .withColumn("state", state)
        .groupingSets(grouping_sets, "rent_id", "customer_id", "car_id")
        .agg(F.min("load_dttm").alias("load_dttm"), F.max("state").alias("state"))
    )
    diff_sql = "NOT max(state).{0}_id <=> max(if({0}_id IS NULL, NULL, struct(load_dttm, {0}_id))).{0}_id AS {0}_differs"
    diff_flags = [expr(diff_sql.format(entity)) for entity in ("customer", "car")]
    compared = (
        aggregated.groupBy("rent_id")
        .agg(F.max("state").alias("state"), *diff_flags)
        .select("*", "state.*")
    )
    return compared.groupBy(month_start("start_rent_dttm").alias("rent_month")).agg(
        count("*").alias("rent_cnt"),
        count_if("customer_differs").alias("customer_diff_cnt"),
        count_if("car_differs").alias("car_diff_cnt"),
        sum_money(
            expr("CASE WHEN customer_differs OR car_differs THEN cost END")
        ).alias("revenue_affected"),
    )
