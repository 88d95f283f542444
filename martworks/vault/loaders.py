"""Loaders for each vault table type. Each is idempotent and independent of all other tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, singledispatch

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from martworks.operators.history import build_scd2_history
from martworks.operators.merging import (
    append_new_rows,
    merge_history,
    prefilter_by_keys,
    replace_keys,
    upsert,
)
from martworks.operators.rows import filter_not_null, get_latest_per_key, union_all
from martworks.session import run_concurrently
from martworks.sources.dataset import Feeds
from martworks.sources.schemas import AUDIT_COLUMNS, CHANGE_ORDER
from martworks.vault.model import (
    CurrentSatellite,
    EventSatellite,
    Hub,
    Link,
    Satellite,
    TableSpec,
    Vault,
    VersionedSatellite,
)
from martworks.vault.staging import first_seen_hub_keys, first_seen_link_keys, stage

# Each version carries these columns from the record that opened it.
_PASSTHROUGH_COLUMNS = (*AUDIT_COLUMNS, "record_id")


def load_tables(
    vault: Vault, specs: Iterable[TableSpec], feeds: Feeds, batch: str | None = None
) -> None:
    """Load a batch into the given tables concurrently, excluding records from rolled-back deliveries."""
    feeds = vault.admitted(feeds)
    run_concurrently(
        vault.spark, [partial(load_table, spec, vault, feeds, batch) for spec in specs]
    )


def get_satellite_changes(spec: Satellite, feeds: Feeds) -> DataFrame:
    return feeds[spec.feed].selectExpr(
        *spec.subject, *spec.attributes, *AUDIT_COLUMNS, *CHANGE_ORDER
    )


def build_initial_rows(spec: TableSpec, feeds: Feeds) -> DataFrame:
    """Build the rows for a table's initial load from the given feeds."""
    if isinstance(spec, Hub):
        return stage(first_seen_hub_keys(spec, feeds), [spec])
    if isinstance(spec, Link):
        return stage(first_seen_link_keys(spec, feeds), spec.hubs)
    changes_df = get_satellite_changes(spec, feeds)
    if isinstance(spec, VersionedSatellite):
        return stage(
            build_scd2_history(
                changes_df, spec.subject, spec.columns, _PASSTHROUGH_COLUMNS
            ),
            spec.hubs,
        )
    latest_df = get_latest_per_key(
        changes_df, spec.key, changes_df.columns[len(spec.key) :]
    )
    return stage(
        latest_df, spec.hubs, spec.columns if isinstance(spec, CurrentSatellite) else ()
    )


@singledispatch
def load_table(
    spec: TableSpec, vault: Vault, feeds: Feeds, batch: str | None = None
) -> None:
    """Load a batch into one table, skipping it if ``batch`` is the ID the table just committed."""
    raise TypeError(f"{spec!r} is not a kind of vault table")


@load_table.register(Hub)
@load_table.register(Link)
def _load_keys(
    spec: Hub | Link, vault: Vault, feeds: Feeds, batch: str | None = None
) -> None:
    incoming_keys_df = union_all(
        feeds[name].select(*spec.key) for name in spec.feeds if name in feeds
    )
    append_new_rows(
        vault.table(spec),
        build_initial_rows(spec, feeds),
        spec.key,
        batch,
        filter_not_null(incoming_keys_df, *spec.key),
    )


@load_table.register(EventSatellite)
def _load_events(
    spec: EventSatellite, vault: Vault, feeds: Feeds, batch: str | None = None
) -> None:
    upsert(
        vault.table(spec),
        stage(get_satellite_changes(spec, feeds), spec.hubs),
        spec.key,
        batch,
    )


@load_table.register(VersionedSatellite)
def _load_versions(
    spec: VersionedSatellite, vault: Vault, feeds: Feeds, batch: str | None = None
) -> None:
    merge_history(
        vault.table(spec),
        vault.change_log(spec),
        get_satellite_changes(spec, feeds),
        keys=spec.subject,
        tracked=spec.columns,
        carried=_PASSTHROUGH_COLUMNS,
        batch=batch,
    )


@load_table.register(CurrentSatellite)
def _load_current(
    spec: CurrentSatellite, vault: Vault, feeds: Feeds, batch: str | None = None
) -> None:
    table = vault.table(spec)
    if table.has_batch(batch):
        return
    key = spec.hub.id
    updates_df = build_initial_rows(spec, feeds)
    if table.exists:
        stored_state = struct(
            "change_hash", *AUDIT_COLUMNS, struct(*CHANGE_ORDER).alias("change")
        ).alias("stored")
        is_unchanged = col("change_hash") == col("stored.change_hash")
        # Advance the ordering columns even if the attributes are unchanged, or a late, older change could overwrite the row.
        updates_df = (
            updates_df.join(
                prefilter_by_keys(table.read(), feeds[spec.feed], [key]).select(
                    key, stored_state
                ),
                key,
                "left",
            )
            .where(isnull("stored") | (struct(*CHANGE_ORDER) > col("stored.change")))
            .withColumns(
                {
                    name: when(is_unchanged, col(f"stored.{name}")).otherwise(col(name))
                    for name in AUDIT_COLUMNS
                }
            )
            .drop("stored")
        )
    replace_keys(table, updates_df, [key], batch)
