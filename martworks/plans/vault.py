"""Load and rollback orchestration for the 18 Data Vault tables and the link histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.constraints import require_no_violations
from martworks.operators.rows import count_rows
from martworks.session import is_plain_table
from martworks.sources.dataset import Feeds
from martworks.sources.scratch import all_materialized
from martworks.vault.audit import keys_without_hub
from martworks.vault.loaders import load_tables
from martworks.vault.model import STORED_TABLES, TABLES, Vault, DeliveryRollback
from martworks.vault.withdrawals import withdraw

_HUB_RULE = "every link and satellite key must be in its hub"


def load_vault(
    spark: SparkSession,
    feeds: Feeds,
    folder: str,
    batch: str,
    verify: bool = True,
    link_histories: bool = True,
) -> Vault:
    """Merge one batch of the six feeds into the vault in ``folder``.

    ``batch`` is the batch ID; rerunning with the same ID skips completed tables and loads the rest.
    Replaying an older batch is a no-op. ``verify`` checks that the batch's keys exist in their hubs.
    ``link_histories`` can be disabled if no star schema is derived from the vault, but the setting
    must be the same for every batch.
    """
    vault = Vault(spark, folder)
    is_incremental = any(vault.table(spec).exists for spec in TABLES)
    # Each merge reads an incremental batch several times, so materialize filtered feeds to avoid recomputing them.
    feeds_to_stage = {
        name: df
        for name, df in feeds.items()
        if is_incremental and not is_plain_table(df)
    }
    with all_materialized(spark, feeds_to_stage) as staged_feeds:
        feeds = {**feeds, **staged_feeds}
        load_tables(vault, STORED_TABLES if link_histories else TABLES, feeds, batch)
        if verify:
            # After an initial load the vault holds only this batch, so a key range filter would prune nothing.
            require_no_violations(
                keys_without_hub(vault, feeds if is_incremental else None), _HUB_RULE
            )
    return vault


def roll_back_deliveries(
    spark: SparkSession, feeds: Feeds, folder: str, withdrawal: DeliveryRollback
) -> Vault:
    """Roll back one source's deliveries for a period, leaving the vault in ``folder`` as if they were never loaded.

    ``feeds`` must contain exactly the records loaded so far. Unaffected keys are preserved. The rollback is
    idempotent and can be rerun after an interruption. Reloading the rolled-back records is a no-op.
    """
    vault = Vault(spark, folder)
    withdraw(vault, feeds, withdrawal)
    require_no_violations(keys_without_hub(vault), _HUB_RULE)
    return vault


def count_vault_rows(vault: Vault) -> DataFrame:
    """Return the row count of each table."""
    return count_rows("table_name", {spec.name: vault.read(spec) for spec in TABLES})
