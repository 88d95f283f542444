"""Stage feed rows for the vault. Rows are deduplicated on their compact business keys before hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martworks.operators.rows import get_earliest_per_key, union_all
from martworks.sources.dataset import Feeds
from martworks.sources.schemas import AUDIT_COLUMNS
from martworks.vault.model import Hub, Link, hashes


def stage(
    df: DataFrame, hubs: Sequence[Hub], attributes: Sequence[str] = ()
) -> DataFrame:
    """Add each hub's surrogate key and, if ``attributes`` are given, their ``change_hash``."""
    return df.withColumns(hashes(hubs, attributes))


def first_seen_hub_keys(hub: Hub, feeds: Feeds) -> DataFrame:
    """Return a hub's distinct business keys with their earliest audit columns, skipping feeds that are not provided."""
    keys_df = union_all(
        feeds[name].select(hub.id, *AUDIT_COLUMNS)
        for name in hub.feeds
        if name in feeds
    )
    return get_earliest_per_key(keys_df, [hub.id], AUDIT_COLUMNS)


def first_seen_link_keys(link: Link, feeds: Feeds) -> DataFrame:
    """Return a link's distinct non-null key pairs with their earliest audit columns."""
    return get_earliest_per_key(
        feeds[link.feed], [link.left.id, link.right.id], AUDIT_COLUMNS
    )
