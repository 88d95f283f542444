"""The rental fact table: one row per rental, built from its latest change.

The source IDs are stored alongside the resolved foreign keys, so a key can be repaired when
its customer or car arrives after the rental (a late-arriving dimension).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when

from martworks.operators.joins import lookup
from martworks.operators.merging import (
    replace_keys,
    get_affected_rows,
    get_changed_rows,
    upsert,
)
from martworks.operators.rows import get_current_state, filter_not_null, union_keys
from martworks.session import is_small
from martworks.sources.schemas import CHANGE_ORDER
from martworks.sources.scratch import materialize
from martworks.sources.table import Table
from martworks.star.model import DOOR_EVENT_SPECS, UNKNOWN_KEY

RENTAL_COLUMNS = ("customer_id", "car_id", "cost", "start_rent_dttm", "end_rent_dttm")
_SOURCE_IDS = {"customer_id": "source_customer_id", "car_id": "source_car_id"}


def get_rental_changes(rent_feed: DataFrame) -> DataFrame:
    return rent_feed.select("rent_id", *RENTAL_COLUMNS, *CHANGE_ORDER)


def get_current_rentals(changes: DataFrame) -> DataFrame:
    return get_current_state(changes, "rent_id", *RENTAL_COLUMNS, *CHANGE_ORDER)


def resolve_keys(
    rentals: DataFrame,
    customers: DataFrame,
    cars: DataFrame,
    id_sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Replace customer and car IDs that are null, or missing from ``customers`` or ``cars``, with ``UNKNOWN_KEY``.

    ``id_sources`` are inputs that contain every ID in ``rentals``. If they are large, the missing IDs are computed
    from them first. That set is usually small enough to broadcast, which avoids shuffling the rentals twice.
    """
    for key, dimension_df in (("customer_id", customers), ("car_id", cars)):
        sources_with_key = [df for df in id_sources if key in df.columns]
        if all(map(is_small, sources_with_key)):
            lookup_keys = dimension_df.select(key).distinct()
            is_known = isnotnull("_listed")
        else:
            referenced_keys = filter_not_null(
                union_keys(key, *sources_with_key), key
            ).distinct()
            lookup_keys = materialize(
                referenced_keys.join(dimension_df.select(key), key, "left_anti")
            )
            is_known = isnull("_listed") & isnotnull(key)
        resolved_key = when(is_known, col(key)).otherwise(UNKNOWN_KEY)
        joined_df = lookup(rentals, lookup_keys.withColumn("_listed", lit(True)), [key])
        rentals = joined_df.withColumns(
            {_SOURCE_IDS[key]: col(key), key: resolved_key}
        ).drop("_listed")
    return rentals


def _restore_source_ids(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {key: col(source_col) for key, source_col in _SOURCE_IDS.items()}
    )


def with_door_groups(rentals: DataFrame, door_events: DataFrame) -> DataFrame:
    """Add a group key for each bridge: the rental ID if it has an event of that type, otherwise null."""
    group_keys = [
        when(bool_or(col("opened_or_closed") == spec.state), col("rent_id")).alias(
            spec.group_key
        )
        for spec in DOOR_EVENT_SPECS
    ]
    return rentals.join(
        door_events.groupBy("rent_id").agg(*group_keys), "rent_id", "left"
    )


def build_fact(
    changes: DataFrame, door_events: DataFrame, customers: DataFrame, cars: DataFrame
) -> DataFrame:
    """Build fact rows for the rentals in ``changes``. ``door_events`` must include all of their events."""
    return resolve_keys(
        with_door_groups(get_current_rentals(changes), door_events),
        customers,
        cars,
        [changes],
    )


def rebuild_rentals(
    table: Table,
    affected_keys: DataFrame,
    rent_feed: DataFrame,
    door_events: DataFrame,
    customers: DataFrame,
    cars: DataFrame,
    batch: str | None = None,
) -> None:
    """Rebuild the facts for the rentals in ``affected_keys`` from their existing rows and a batch of changes."""
    existing = get_affected_rows(table.read(), affected_keys, ["rent_id"])
    changes = get_rental_changes(_restore_source_ids(existing)).unionByName(
        get_rental_changes(rent_feed)
    )
    rebuilt_facts = build_fact(
        changes,
        get_affected_rows(door_events, affected_keys, ["rent_id"]),
        customers,
        cars,
    )
    replace_keys(table, get_changed_rows(rebuilt_facts, existing), ["rent_id"], batch)


def merge_rentals(table: Table, rent_feed: DataFrame, batch: str | None = None) -> None:
    """Upsert a batch into a fact table that uses raw source IDs, rewriting only the affected files."""
    upsert(table, get_rental_changes(rent_feed), ["rent_id"], batch)


def get_repaired_facts(
    facts: DataFrame, customers: DataFrame, cars: DataFrame
) -> DataFrame:
    """Return the facts with an ``UNKNOWN_KEY`` whose customer or car has since arrived, with that key resolved."""
    foreign_keys = struct(*_SOURCE_IDS)
    predicates = [
        f"{key} = {UNKNOWN_KEY} AND {source_col} != {UNKNOWN_KEY}"
        for key, source_col in _SOURCE_IDS.items()
    ]
    unresolved = facts.where(" OR ".join(predicates))
    retried = resolve_keys(
        _restore_source_ids(unresolved.withColumn("_before", foreign_keys)),
        customers,
        cars,
    )
    return retried.where(foreign_keys != col("_before")).drop("_before")


def repair_keys(table: Table, customers: DataFrame, cars: DataFrame) -> None:
    """Upsert the result of ``get_repaired_facts``, rewriting only the affected files."""
    replace_keys(table, get_repaired_facts(table.read(), customers, cars), ["rent_id"])
