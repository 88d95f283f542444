"""Vault loads and queries over a folder of feeds.

Each query writes the tables it needs to a new scratch location and reads its result from them. Queries
with a ``cutoff`` run an initial load of the records loaded before it, then an incremental load of the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martworks.operators.history import VALID_FROM, VALID_TO
from martworks.operators.merging import with_merge_outcome
from martworks.operators.rows import union_with_label
from martworks.sources.dataset import DEFAULT_CUTOFF, Dataset, Feeds, split_into_batches
from martworks.sources.schemas import AUDIT_COLUMNS
from martworks.sources.scratch import scratch_path
from martworks.sources.table import Table
from martworks.star import model as star_model
from martworks.star.fact import RENTAL_COLUMNS
from martworks.star.reading import join_dimensions
from martworks.vault import audit, model, rates, reading, to_star
from martworks.vault.loaders import load_table, load_tables
from martworks.vault.staging import stage

DEFAULT_SNAPSHOT_TIME = datetime(2022, 10, 1)
DEFAULT_RATE_TIME = datetime(2023, 3, 1)

_LINK_FEEDS = {link.feed for link in model.LINKS}


def _create_scratch_vault(spark: SparkSession) -> model.Vault:
    return model.Vault(spark, scratch_path(spark, "vault"))


def _load_scratch_vault(
    spark: SparkSession,
    feeds: Feeds,
    specs: Sequence[model.TableSpec],
    *cutoffs: datetime,
) -> model.Vault:
    vault = _create_scratch_vault(spark)
    for batch_id, batch_feeds in split_into_batches(feeds, cutoffs).items():
        load_tables(vault, specs, batch_feeds, batch_id)
    return vault


def _load_and_read_satellite(
    spark: SparkSession, folder: str, spec: model.Satellite, cutoff: datetime, *key: str
) -> DataFrame:
    satellite_df = _load_scratch_vault(
        spark, Dataset(spark, folder).by_name(spec.feed), [spec], cutoff
    ).read(spec)
    return satellite_df.select(
        spec.hub.id, spec.hub.sk, *key, *spec.columns, *AUDIT_COLUMNS
    )


def _write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    table = Table(df.sparkSession, scratch_path(df.sparkSession, name))
    table.replace(df)
    return table.read()


def vault_stage_rents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each rental record with its three hub surrogate keys, a change hash and audit columns."""
    hubs = (model.RENT, model.CUSTOMER, model.CAR)
    attributes = ("cost", "start_rent_dttm", "end_rent_dttm")
    records_df = (
        Dataset(spark, folder)
        .table("rent_feed")
        .select("record_id", "rent_id", *RENTAL_COLUMNS, *AUDIT_COLUMNS)
        .distinct()
    )
    key_columns = [hub.id for hub in hubs] + [hub.sk for hub in hubs]
    return stage(records_df, hubs, attributes).select(
        "record_id", *key_columns, "change_hash", *AUDIT_COLUMNS
    )


def vault_hubs_load(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the five hubs and return each business key with its first-seen source and load time."""
    vault = _load_scratch_vault(
        spark, Dataset(spark, folder).feeds(), model.HUBS, cutoff
    )
    hub_dfs = {
        hub.name: vault.read(hub)
        .select(hub.id, hub.sk, *AUDIT_COLUMNS)
        .toDF("business_id", "hub_sk", *AUDIT_COLUMNS)
        for hub in model.HUBS
    }
    return union_with_label("hub_name", hub_dfs)


def vault_links_load(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the four links and return each hub key pair with its first-seen source and load time."""
    vault = _load_scratch_vault(
        spark, Dataset(spark, folder).by_name(*_LINK_FEEDS), model.LINKS, cutoff
    )
    link_dfs = {
        link.name: vault.read(link)
        .select(
            link.left.id, link.right.id, link.left.sk, link.right.sk, *AUDIT_COLUMNS
        )
        .toDF("left_id", "right_id", "left_sk", "right_sk", *AUDIT_COLUMNS)
        for link in model.LINKS
    }
    return union_with_label("link_name", link_dfs)


def vault_link_effectivity(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the validity periods of all link pairs. A renewal or correction closes a period; the open one is current."""
    vault = _load_scratch_vault(
        spark,
        Dataset(spark, folder).by_name(*_LINK_FEEDS),
        model.LINK_HISTORIES,
        cutoff,
    )
    columns = ("left_id", "right_id", VALID_FROM, VALID_TO)
    return union_with_label(
        "link_name",
        {
            link.name: reading.get_link_effectivity(vault, link).toDF(*columns)
            for link in model.LINKS
        },
    )


def sat_customer_info_load(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load one descriptive row per customer, updated only when an attribute changes."""
    return _load_and_read_satellite(spark, folder, model.CUSTOMER_INFO, cutoff)


def sat_customer_activity_load(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the history of each customer's active flag."""
    return _load_and_read_satellite(
        spark, folder, model.CUSTOMER_ACTIVITY, cutoff, VALID_FROM, VALID_TO
    )


def sat_door_state_load(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the history of each rental's door state and location, handling duplicate and late-arriving events."""
    return _load_and_read_satellite(
        spark, folder, model.DOOR_STATE, cutoff, VALID_FROM, VALID_TO
    )


def sat_customer_fine_load(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load one fine per customer and offence time, with its latest payment status."""
    return _load_and_read_satellite(
        spark, folder, model.CUSTOMER_FINE, cutoff, model.CUSTOMER_FINE.event_time
    )


def car_cost_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly rate history from the full car change log."""
    return _write_and_read_back(
        rates.rate_history(Dataset(spark, folder).table("car_feed")), "rate-history"
    )


def car_cost_history_merge(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge new and late-arriving changes into the rate history and return each version with its merge ``outcome``."""
    vault = _create_scratch_vault(spark)
    snapshot_dfs = []
    for batch_id, feeds in split_into_batches(
        Dataset(spark, folder).by_name("car_feed"), [cutoff]
    ).items():
        load_table(model.CAR_COST, vault, feeds, batch_id)
        snapshot_dfs.append(
            vault.read(model.CAR_COST).select(
                "car_id", VALID_FROM, VALID_TO, "cost_per_hour"
            )
        )
    return with_merge_outcome(
        *snapshot_dfs, ["car_id", VALID_FROM], [VALID_TO, "cost_per_hour"]
    )


def vault_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate version in effect for each car at the start of each month."""
    return _write_and_read_back(
        rates.rate_snapshots(Dataset(spark, folder).table("car_feed")), "rate-snapshots"
    )


def vault_customer_snapshot(
    spark: SparkSession, folder: str, at: datetime = DEFAULT_SNAPSHOT_TIME
) -> DataFrame:
    """Build a snapshot of all customers as of ``at`` from the hub and its three satellites."""
    specs = [
        model.CUSTOMER,
        model.CUSTOMER_INFO,
        model.CUSTOMER_ACTIVITY,
        model.CUSTOMER_FINE,
    ]
    return reading.build_customer_snapshot(
        _load_scratch_vault(
            spark, Dataset(spark, folder).by_name(*model.CUSTOMER.feeds), specs
        ),
        at,
    )


def vault_customer_maintenance_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rentals, cars and maintenance jobs reachable from each customer through the links."""
    specs = [
        model.CUSTOMER,
        model.RENT_CUSTOMER,
        model.RENT_CAR,
        model.MAINTENANCE_CAR,
        model.MAINTENANCE_INFO,
    ]
    feeds = Dataset(spark, folder).by_name("rent_feed", "maintenance_feed")
    return reading.summarize_customer_maintenance_paths(
        _load_scratch_vault(spark, feeds, specs)
    )


def vault_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the vault and count violations per model rule and table."""
    return audit.count_rule_violations(
        _load_scratch_vault(spark, Dataset(spark, folder).feeds(), model.TABLES)
    )


def vault_to_star(
    spark: SparkSession, folder: str, at: datetime = DEFAULT_RATE_TIME
) -> DataFrame:
    """Derive the rental fact table from the vault and join the customer name, car brand and hourly rate."""
    hubs = [model.RENT, model.CUSTOMER, model.CAR]
    links = [model.RENT_CUSTOMER, model.RENT_CAR, model.CUSTOMER_LICENCE.history]
    satellites = [model.CAR_COST, model.RENT_INFO, model.CUSTOMER_INFO, model.CAR_INFO]
    feeds = Dataset(spark, folder).by_name("rent_feed", "customer_feed", "car_feed")
    star = star_model.Star(spark, scratch_path(spark, "star"))
    to_star.publish_star(
        _load_scratch_vault(spark, feeds, satellites + links + hubs), star, at
    )
    facts_df = join_dimensions(star, "customer", "car")
    return facts_df.select(
        "rent_id",
        *RENTAL_COLUMNS,
        "customer.full_name",
        "car.brand",
        "car.cost_per_hour",
    )


def vault_to_star_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the licence, maintenance, fine and door dimensions from the vault and union their stored rows."""
    satellites = [
        model.DOOR_STATE,
        model.LICENCE_INFO,
        model.MAINTENANCE_INFO,
        model.CUSTOMER_FINE,
    ]
    specs = [
        *satellites,
        model.MAINTENANCE_CAR.history,
        model.LICENCE,
        model.MAINTENANCE,
        model.CUSTOMER,
    ]
    feeds = Dataset(spark, folder).by_name(
        "customer_feed", "maintenance_feed", "fine_feed", "door_feed"
    )
    star = star_model.Star(spark, scratch_path(spark, "star"))
    to_star.publish_star(
        _load_scratch_vault(spark, feeds, specs), star, DEFAULT_RATE_TIME
    )

    dimension_names = [
        "dim_licence",
        "dim_maintenance",
        "dim_fine",
        *(door_spec.dimension for door_spec in star_model.DOOR_EVENT_SPECS),
    ]
    dimension_dfs = [
        star.read(name).withColumn("table_name", lit(name)) for name in dimension_names
    ]
    key_columns = (
        "table_name",
        "licence_id",
        "maintenance_id",
        "customer_id",
        "rent_id",
        VALID_FROM,
    )
    attributes = (
        "licence_num",
        "category",
        "car_id",
        "start_date",
        "end_date",
        "place",
        "is_opened",
        "is_closed",
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dimension_dfs
    ).select(*key_columns, VALID_TO, *attributes)


def vault_star_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly rental counts and revenue affected by customer or car mismatches between vault and star schema."""
    return to_star.reconcile(Dataset(spark, folder).table("rent_feed"))
