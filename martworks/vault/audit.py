"""The rules of the vault's model, checked on the stored tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from martworks.operators.constraints import (
    find_key_violations,
    find_orphan_keys,
    find_period_violations,
)
from martworks.operators.grouping import aggregate_by_key
from martworks.operators.history import VALID_FROM, VALID_TO
from martworks.operators.merging import build_key_range_filter
from martworks.operators.rows import (
    filter_not_null,
    union_keys,
    count_rows,
    union_with_label,
    union_all,
)
from martworks.session import run_concurrently
from martworks.sources.dataset import Feeds
from martworks.vault import model
from martworks.vault.model import (
    HUBS,
    LINKS,
    SATELLITES,
    CurrentSatellite,
    Hub,
    TableSpec,
    Vault,
    VersionedSatellite,
)

# Door state is optional for a rental, but every car needs a rate and every customer an activity status.
_REQUIRED_HISTORIES = (model.CAR_COST, model.CUSTOMER_ACTIVITY)


def keys_without_hub(vault: Vault, batch_feeds: Feeds | None = None) -> DataFrame:
    """Return link and satellite surrogate keys missing from their hub. Any orphan key indicates a broken load.

    If ``batch_feeds`` is given, only the ID ranges it covers are read.
    """
    child_dfs = {spec: vault.read(spec) for spec in (*LINKS, *SATELLITES)}

    def find_hub_orphans(hub: Hub) -> DataFrame:
        key_filter = (
            build_key_range_filter(
                union_keys(hub.id, *(batch_feeds[name] for name in hub.feeds)), hub.id
            )
            if batch_feeds
            else lit(True)
        )
        hub_child_dfs = {
            spec.name: df.where(key_filter)
            for spec, df in child_dfs.items()
            if hub in spec.hubs
        }
        hub_df = vault.read(hub).where(key_filter)
        orphans_df = find_orphan_keys(hub_df, hub_child_dfs, hub.sk)
        return (
            orphans_df.limit(0)
            if _keys_match_hub_ids(hub, hub_df, hub_child_dfs.values())
            else orphans_df
        )

    return union_all(
        run_concurrently(vault.spark, [partial(find_hub_orphans, hub) for hub in HUBS])
    )


def _keys_match_hub_ids(
    hub: Hub, hub_df: DataFrame, child_dfs: Iterable[DataFrame]
) -> bool:
    """Return whether every surrogate key is the hash of its business key and every business key is in the hub.

    If so, the hub also contains every surrogate key. Checking this way avoids shuffling the long hash strings.
    """
    valid_id = when(col(hub.sk) == model.hashes([hub])[hub.sk], col(hub.id)).alias("id")
    ids_df = union_all(
        filter_not_null(df, hub.sk).select(valid_id, lit(df is hub_df).alias("in_hub"))
        for df in (hub_df, *child_dfs)
    )
    return (
        ids_df.groupBy("id")
        .agg(bool_or("in_hub").alias("in_hub"))
        .where("id IS NULL OR NOT in_hub")
        .count()
        == 0
    )


def count_rule_violations(vault: Vault) -> DataFrame:
    """Count the violating keys or versions per ``rule_name`` and table.

    The vault loads source data as is, so ``exactly_one`` and ``one_or_many`` also count entities that are
    referenced but have no satellite row, or whose related entity changed. Violations of the other rules
    mean the vault itself is corrupt.
    """

    def find_cardinality_violations(
        hub: Hub, spec: TableSpec, condition: str
    ) -> DataFrame:
        combined_df = (
            vault.read(spec)
            .select(hub.id, lit(1))
            .union(vault.read(hub).select(hub.id, lit(0)))
        )
        return aggregate_by_key(
            combined_df.toDF("id", "rows"), ["id"], F.sum("rows").alias("rows")
        ).where(condition)

    def find_open_version_violations(spec: VersionedSatellite) -> DataFrame:
        counts_df = aggregate_by_key(
            vault.read(spec), [spec.hub.id], count_if(isnull(VALID_TO)).alias("open")
        )
        return counts_df.where("open != 1")

    current_specs = [spec for spec in SATELLITES if isinstance(spec, CurrentSatellite)]
    versioned_specs = [
        spec for spec in SATELLITES if isinstance(spec, VersionedSatellite)
    ]
    violations = {
        "primary_key": {
            spec.name: find_key_violations(vault.read(spec), spec.key)
            for spec in model.TABLES
        },
        "exactly_one": {
            **{
                spec.name: find_cardinality_violations(spec.hub, spec, "rows != 1")
                for spec in current_specs
            },
            **{
                link.name: find_cardinality_violations(link.bound, link, "rows != 1")
                for link in LINKS
            },
        },
        "one_or_many": {
            spec.name: find_cardinality_violations(spec.hub, spec, "rows < 1")
            for spec in _REQUIRED_HISTORIES
        },
        "seamless": {
            spec.name: find_period_violations(
                vault.read(spec),
                [spec.hub.id],
                VALID_FROM,
                VALID_TO,
                row_id="record_id",
            )
            for spec in versioned_specs
        },
        "one_open_version": {
            spec.name: find_open_version_violations(spec) for spec in versioned_specs
        },
    }
    counts_df = union_with_label(
        "rule_name",
        {rule: count_rows("table_name", tables) for rule, tables in violations.items()},
    )
    return counts_df.withColumnRenamed("row_cnt", "breach_cnt")
