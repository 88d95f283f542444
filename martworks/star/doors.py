"""Loads for the two door event dimensions and the two bridge tables that link them to rentals."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

from martworks.operators.bridges import with_weights
from martworks.operators.merging import (
    prefilter_by_keys,
    replace_keys,
    get_affected_rows,
    get_changed_rows,
)
from martworks.operators.ordered import (
    OrderedRows,
    transform_by_key_size,
    deduplicate_small_keys,
)
from martworks.operators.rows import filter_not_null, union_all
from martworks.session import run_concurrently
from martworks.sources.schemas import CHANGE_ORDER, CLOSED, OPENED
from martworks.sources.scratch import materialized
from martworks.star.model import DOOR_EVENT_SPECS, Star


def get_door_events(door_feed: DataFrame) -> DataFrame:
    """Return the open and close events that have a rental ID. Does not deduplicate; also works on streams."""
    events = filter_not_null(door_feed, "rent_id").where(
        col("opened_or_closed").isin(OPENED, CLOSED)
    )
    return events.select("rent_id", "opened_or_closed", "place", *CHANGE_ORDER)


def read_stored_events(star: Star) -> list[DataFrame]:
    """Read the events from each existing door dimension, using the schema of ``get_door_events``."""
    tables = {spec: star.table(spec.dimension) for spec in DOOR_EVENT_SPECS}
    return [
        table.read().selectExpr(
            "rent_id",
            f"'{spec.state}' AS opened_or_closed",
            "place",
            "valid_from_dttm AS changed_dttm",
            f"{spec.door_key} AS record_id",
        )
        for spec, table in tables.items()
        if table.exists
    ]


def _get_affected_rental_events(star: Star, door_feed: DataFrame) -> DataFrame:
    incoming = get_door_events(door_feed)
    existing = read_stored_events(star)
    return (
        incoming.unionByName(
            get_affected_rows(union_all(existing), incoming, ["rent_id"])
        )
        if existing
        else incoming
    )


def _store_events(
    star: Star,
    updates: Mapping[str, tuple[DataFrame, str]],
    door_feed: DataFrame,
    batch: str | None,
) -> None:
    """Upsert each table's new and changed rows, keyed by rental and the given door key.

    The input is already range-partitioned by rental, so an initial load writes it without a shuffle.
    """

    def upsert_table(name: str, df: DataFrame, door_key: str) -> None:
        table = star.table(name)
        if not table.exists:
            table.replace(df, batch, arranged=True)
            return
        rental_keys = door_feed.select(col("rent_id").alias(table.sorted_by))
        df = get_changed_rows(
            df, prefilter_by_keys(table.read(), rental_keys, [table.sorted_by])
        )
        replace_keys(table, df, [table.sorted_by, door_key], batch)

    run_concurrently(
        star.spark,
        [partial(upsert_table, name, *update) for name, update in updates.items()],
    )


def _deduplicate_with_end_times(door_events: DataFrame) -> DataFrame:
    """Deduplicate events and add the time of the rental's next event, range-partitioning by rental in one shuffle."""

    def transform_small_keys(df: DataFrame) -> DataFrame:
        events = deduplicate_small_keys(
            df, ["rent_id"], [*CHANGE_ORDER, "opened_or_closed", "place"]
        )
        next_event_time = lead("changed_dttm").over(
            Window.partitionBy("rent_id").orderBy(*CHANGE_ORDER)
        )
        return events.withColumn("valid_to_dttm", next_event_time)

    def transform_hot_keys(df: DataFrame) -> DataFrame:
        events = OrderedRows.of(
            df.distinct(), ["rent_id"], CHANGE_ORDER, sized_by=df.select("rent_id")
        )
        return events.with_next("valid_to_dttm", col("changed_dttm")).rows()

    return transform_by_key_size(
        door_events, ["rent_id"], transform_small_keys, transform_hot_keys
    )


def load_door_dimensions(
    star: Star, door_feed: DataFrame, batch: str | None = None
) -> None:
    """Upsert a batch into both dimensions. An event is valid until the rental's next open or close event."""
    pending_specs = [
        spec
        for spec in DOOR_EVENT_SPECS
        if not star.table(spec.dimension).has_batch(batch)
    ]
    if not pending_specs:
        return
    with materialized(
        _deduplicate_with_end_times(_get_affected_rental_events(star, door_feed)),
        tight=True,
    ) as periods:
        updates = {}
        for spec in pending_specs:
            dimension_df = periods.where(
                col("opened_or_closed") == spec.state
            ).selectExpr(
                f"record_id AS {spec.door_key}",
                "rent_id",
                "place",
                "changed_dttm AS valid_from_dttm",
                "valid_to_dttm",
                f"true AS {spec.flag}",
            )
            updates[spec.dimension] = (dimension_df, spec.door_key)
        _store_events(star, updates, door_feed, batch)


def load_door_bridges(
    star: Star, door_feed: DataFrame, batch: str | None = None
) -> None:
    """Upsert a batch into both bridges. A rental's weights sum to 1 in each, which prevents double counting."""
    updates = {}
    for spec in DOOR_EVENT_SPECS:
        bridge = star.table(spec.bridge)
        if bridge.has_batch(batch):
            continue
        events = get_door_events(door_feed).where(col("opened_or_closed") == spec.state)
        members = events.selectExpr(
            f"rent_id AS {spec.group_key}",
            f"record_id AS {spec.door_key}",
            "changed_dttm AS valid_from_dttm",
        )
        if bridge.exists:
            members = members.unionByName(
                get_affected_rows(
                    bridge.read().drop("weight"), members, [spec.group_key]
                )
            )
        updates[spec.bridge] = (
            with_weights(members, [spec.group_key], distinct=True),
            spec.door_key,
        )
    _store_events(star, updates, door_feed, batch)
