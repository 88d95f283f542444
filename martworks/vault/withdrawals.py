"""Roll back faulty deliveries from a stored vault."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit

from martworks.functions.arithmetic import MONEY, sum_counts, sum_money
from martworks.operators.merging import replace_keys, get_affected_rows
from martworks.operators.rows import union_with_label, union_all
from martworks.session import run_concurrently
from martworks.sources.dataset import Feeds
from martworks.sources.scratch import all_materialized
from martworks.vault.loaders import get_satellite_changes, build_initial_rows
from martworks.vault.model import (
    STORED_TABLES,
    CurrentSatellite,
    Link,
    TableSpec,
    Vault,
    VersionedSatellite,
    DeliveryRollback,
)

_COST_COLUMNS = ("cost", "cost_per_hour", "rent_cost")
# A table's source feeds and its leading key column.
_SourceKey = tuple[tuple[str, ...], str]


def withdraw(vault: Vault, feeds: Feeds, rollback: DeliveryRollback) -> None:
    """Rebuild every key affected by a rollback from the remaining records in ``feeds``.

    The rollback is recorded first so that later loads cannot re-ingest its records. The affected keys and their
    remaining records are materialized once and shared by all tables that need them.
    """
    vault.record(rollback)
    batch = repr(rollback)
    remaining = vault.admitted(feeds)
    pending = [
        spec
        for spec in STORED_TABLES
        if (table := vault.table(spec)).exists and not table.has_batch(batch)
    ]
    with (
        all_materialized(
            vault.spark, _withdrawn_keys(pending, feeds, rollback)
        ) as faulty,
        all_materialized(
            vault.spark, _get_affected_records(pending, faulty, remaining)
        ) as shared,
    ):
        rebuild = partial(
            _rebuild_affected_keys, vault, faulty, remaining, shared, batch
        )
        run_concurrently(vault.spark, [partial(rebuild, spec) for spec in pending])


def _withdrawn_keys(
    specs: Sequence[TableSpec], feeds: Feeds, rollback: DeliveryRollback
) -> Feeds:
    """Return each feed's rolled-back records, projected to the key columns that identify affected rows in ``specs``."""
    key_columns = {
        name: {
            column for spec in specs if name in spec.feeds for column in spec.subject
        }
        for name in feeds
    }
    is_rolled_back = rollback.covers()
    return {
        name: feeds[name].where(is_rolled_back).select(*sorted(keys))
        for name, keys in key_columns.items()
        if keys
    }


def _get_source_key(spec: TableSpec) -> _SourceKey:
    return spec.feeds, spec.subject[0]


def _get_affected_records(
    specs: Sequence[TableSpec], faulty: Feeds, remaining: Feeds
) -> dict[_SourceKey, DataFrame]:
    """Return the remaining records of the affected ids, keyed by each satellite's source feed and id column."""
    satellites = {
        _get_source_key(spec): spec
        for spec in specs
        if isinstance(spec, CurrentSatellite | VersionedSatellite)
    }
    return {
        source_key: get_affected_rows(
            remaining[spec.feed], faulty[spec.feed], spec.subject
        )
        for source_key, spec in satellites.items()
    }


def _rebuild_affected_keys(
    vault: Vault,
    faulty: Feeds,
    remaining: Feeds,
    shared: Mapping[_SourceKey, DataFrame],
    batch: str,
    spec: TableSpec,
) -> None:
    affected_keys = union_all(faulty[name].select(*spec.subject) for name in spec.feeds)
    if (records := shared.get(_get_source_key(spec))) is None:
        sources = {
            name: get_affected_rows(remaining[name], affected_keys, spec.subject)
            for name in spec.feeds
        }
    elif isinstance(spec, Link):
        # Rebuild only the affected pairs. Other pairs with the same id are carried over unchanged.
        sources = {spec.feed: get_affected_rows(records, affected_keys, spec.subject)}
    else:
        sources = dict.fromkeys(spec.feeds, records)
    if isinstance(spec, VersionedSatellite):
        changes = get_satellite_changes(spec, sources).distinct()
        replace_keys(
            vault.change_log(spec),
            changes,
            spec.subject,
            batch,
            affected_keys,
            rebuilt=True,
        )
    replace_keys(
        vault.table(spec),
        build_initial_rows(spec, sources),
        spec.subject,
        batch,
        affected_keys,
        rebuilt=True,
    )


def summarize_changes(before: Mapping[TableSpec, DataFrame], vault: Vault) -> DataFrame:
    """Report each table's current row count and total cost, and the keys removed and added since ``before``."""

    def summarize_table(spec: TableSpec, previous: DataFrame) -> DataFrame:
        current = vault.read(spec)
        cost = next(
            (col(name) for name in _COST_COLUMNS if name in current.columns),
            lit(None).cast(MONEY),
        )
        old_keys = previous.select(*spec.key, lit(1).alias("was"))
        diff = current.select(*spec.key, cost.alias("cost"), lit(1).alias("is")).join(
            old_keys, list(spec.key), "full"
        )
        return diff.agg(
            sum_counts("is").alias("row_cnt"),
            count_if(isnull("is")).alias("removed_cnt"),
            count_if(isnull("was")).alias("added_cnt"),
            sum_money("cost").alias("cost_sum"),
        )

    return union_with_label(
        "table_name",
        {spec.name: summarize_table(spec, df) for spec, df in before.items()},
    )
