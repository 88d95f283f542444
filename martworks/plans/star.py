"""Load orchestration for the ten tables of the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, to_json

from martworks.operators.constraints import find_key_violations, require_no_violations
from martworks.operators.merging import build_key_range_filter
from martworks.operators.rows import union_keys, count_rows, union_with_label, union_all
from martworks.session import run_concurrently
from martworks.sources.dataset import Feeds
from martworks.sources.scratch import materialized
from martworks.star import dimensions, doors, fact
from martworks.star.model import (
    CAR,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    FINE,
    LICENCE,
    PRIMARY_KEYS,
    Star,
)

_FEED_KEYS_BY_TABLE = {FACT: ("rent_feed", "rent_id")} | {
    dim.name: (dim.feed, dim.key) for dim in DIMENSIONS
}


def load_star(
    spark: SparkSession, feeds: Feeds, folder: str, batch: str, verify: bool = True
) -> Star:
    """Load the six feeds, in full or as an incremental batch, into the star schema in ``folder``.

    Loads are idempotent and order-independent: the result always equals a single load of all batches.
    ``batch`` is the batch ID; rerunning with the same ID skips completed tables and loads the rest.
    ``verify`` validates the primary keys within the batch's key ranges.
    """
    star = Star(spark, folder)
    is_incremental = star.table(FACT).exists
    load_tasks = [
        partial(doors.load_door_dimensions, star, feeds["door_feed"], batch),
        partial(doors.load_door_bridges, star, feeds["door_feed"], batch),
        partial(dimensions.load_cars, star, feeds, batch),
        *(
            partial(dimensions.load_dimension, star, dimension, feeds, batch)
            for dimension in (CUSTOMER, LICENCE, FINE)
        ),
    ]
    run_concurrently(spark, load_tasks)
    _load_fact(star, feeds, batch)
    if verify:
        require_no_violations(
            find_primary_key_violations(star, feeds if is_incremental else None),
            "primary keys must be filled and unique",
        )
    return star


def _load_fact(star: Star, feeds: Feeds, batch: str) -> None:
    table = star.table(FACT)
    if table.has_batch(batch):
        return
    door_events = union_all(doors.read_stored_events(star))
    customers = star.read(CUSTOMER.name)
    cars = star.read(CAR.name)
    if table.exists:
        repaired_facts = fact.get_repaired_facts(table.read(), customers, cars)
        with materialized(
            union_keys(
                "rent_id", feeds["rent_feed"], feeds["door_feed"], repaired_facts
            ).distinct()
        ) as affected_keys:
            fact.rebuild_rentals(
                table,
                affected_keys,
                feeds["rent_feed"],
                door_events,
                customers,
                cars,
                batch,
            )
    else:
        table.replace(
            fact.build_fact(feeds["rent_feed"], door_events, customers, cars), batch
        )


def find_primary_key_violations(star: Star, batch: Feeds | None = None) -> DataFrame:
    """Return null or duplicate primary keys in all tables, limited to the key ranges of ``batch`` if given."""

    def find_table_violations(name: str) -> DataFrame:
        table = star.table(name)
        key_columns = PRIMARY_KEYS[name]
        df = table.read()
        if batch:
            feed_name, feed_key = _FEED_KEYS_BY_TABLE.get(
                name, ("door_feed", "rent_id")
            )
            batch_keys = batch[feed_name].select(col(feed_key).alias(table.sorted_by))
            df = df.where(
                build_key_range_filter(batch_keys, table.sorted_by)
                | isnull(table.sorted_by)
            )
        return find_key_violations(df, key_columns).select(
            to_json(struct(*key_columns)).alias("key"), "row_cnt"
        )

    violations = run_concurrently(
        star.spark, [partial(find_table_violations, name) for name in PRIMARY_KEYS]
    )
    return union_with_label("table_name", dict(zip(PRIMARY_KEYS, violations)))


def count_star_rows(star: Star) -> DataFrame:
    """Return the row count of each table, excluding placeholder rows."""
    return count_rows("table_name", {name: star.read(name) for name in PRIMARY_KEYS})
