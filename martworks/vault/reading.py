"""Queries over the stored hubs, links and satellites."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from martworks.functions.arithmetic import MONEY_TOTAL
from martworks.functions.times import timestamp_literal
from martworks.operators.history import VALID_FROM, VALID_TO, get_versions_as_of
from martworks.operators.paths import ReachableNodes
from martworks.operators.rows import filter_not_null
from martworks.vault import model
from martworks.vault.model import CurrentSatellite, Hub, Link, Vault, VersionedSatellite


def build_snapshot(
    vault: Vault,
    hub: Hub,
    satellites: Sequence[CurrentSatellite | VersionedSatellite],
    at: datetime,
) -> DataFrame:
    """Left join a hub's keys to its satellite attributes. Only versioned satellites are read as of ``at``."""
    snapshot_df = vault.read(hub).select(hub.sk, hub.id)
    for satellite in satellites:
        satellite_df = vault.read(satellite)
        state_df = (
            get_versions_as_of(satellite_df, at)
            if isinstance(satellite, VersionedSatellite)
            else satellite_df
        )
        snapshot_df = snapshot_df.join(
            state_df.select(hub.sk, *satellite.columns), hub.sk, "left"
        )
    return snapshot_df


def get_link_effectivity(vault: Vault, link: Link) -> DataFrame:
    """Return the validity periods of a link's key pairs. Each left ID has at most one open period."""
    return filter_not_null(vault.read(link.history), link.right.id).select(
        *link.key, VALID_FROM, VALID_TO
    )


def build_customer_snapshot(vault: Vault, at: datetime) -> DataFrame:
    """Return each customer's current details, with their active flag and fine count as of ``at``."""
    join_key = model.CUSTOMER.sk
    fines_df = vault.read(model.CUSTOMER_FINE).where(
        col("fixed_dttm") <= timestamp_literal(at)
    )
    return (
        build_snapshot(
            vault, model.CUSTOMER, [model.CUSTOMER_INFO, model.CUSTOMER_ACTIVITY], at
        )
        .join(
            fines_df.groupBy(join_key).agg(count("*").alias("fine_cnt")),
            join_key,
            "left",
        )
        .fillna(0, ["fine_cnt"])
        .drop(join_key)
    )


def summarize_customer_maintenance_paths(vault: Vault) -> DataFrame:
    """Count the distinct rentals, cars and maintenance jobs reachable from each customer and sum the job costs."""
    rents = ReachableNodes.along(
        vault.read(model.RENT_CUSTOMER).select("customer_sk", "rent_sk")
    )
    cars = rents.then(vault.read(model.RENT_CAR).select("rent_sk", "car_sk"))
    jobs = cars.then(
        vault.read(model.MAINTENANCE_CAR).select("car_sk", "maintenance_sk")
    )
    job_costs_df = vault.read(model.MAINTENANCE_INFO).selectExpr(
        "maintenance_sk AS node", "cost"
    )

    unit_weight = lit(1)
    return (
        vault.read(model.CUSTOMER)
        .selectExpr("customer_sk AS source", "customer_id")
        .join(rents.totals({"rent_cnt": unit_weight}), "source")
        .join(cars.totals({"car_cnt": unit_weight}), "source", "left")
        .join(
            jobs.totals(
                {"maintenance_cnt": unit_weight, "maintenance_cost": col("cost")},
                job_costs_df,
            ),
            "source",
            "left",
        )
        .fillna(0, ["car_cnt", "maintenance_cnt"])
        .withColumn(
            "maintenance_cost", coalesce("maintenance_cost", lit(0)).cast(MONEY_TOTAL)
        )
        .drop("source")
    )
