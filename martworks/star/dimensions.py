"""Incremental loads for the customer, licence, car, maintenance and fine dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from martworks.operators.joins import semi_join
from martworks.operators.merging import (
    replace_keys,
    get_affected_rows,
    get_changed_rows,
    upsert,
)
from martworks.operators.rows import filter_not_null, get_latest_per_key, union_keys
from martworks.sources.dataset import Feeds
from martworks.sources.schemas import CHANGE_ORDER
from martworks.sources.scratch import materialized
from martworks.star.model import CAR, MAINTENANCE, UNKNOWN_KEY, Dimension, Star


def with_unknown_member(df: DataFrame, key: str) -> DataFrame:
    """Add the unknown member row that unresolved facts reference. Every column except the key is null."""
    unknown_member = df.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    ).toDF(key)
    return df.unionByName(unknown_member, allowMissingColumns=True)


def _get_dimension_changes(dimension: Dimension, feeds: Feeds) -> DataFrame:
    changes = feeds[dimension.feed].selectExpr(
        dimension.key, *dimension.columns, *CHANGE_ORDER
    )
    return (
        with_unknown_member(changes, dimension.key)
        if dimension.has_unknown_member
        else changes
    )


def load_dimension(
    star: Star, dimension: Dimension, feeds: Feeds, batch: str | None = None
) -> None:
    """Upsert a batch into a dimension. Late-arriving and replayed rows never overwrite newer records."""
    upsert(
        star.table(dimension.name),
        _get_dimension_changes(dimension, feeds),
        [dimension.key],
        batch,
    )


def with_latest_maintenance(cars: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the ``maintenance_id`` of each car's most recently started job, breaking ties by the highest ID."""
    latest_id = max_by("maintenance_id", struct("start_dttm", "maintenance_id")).alias(
        "maintenance_id"
    )
    return cars.join(
        filter_not_null(jobs, "car_id", "start_dttm").groupBy("car_id").agg(latest_id),
        "car_id",
        "left",
    )


def load_cars(star: Star, feeds: Feeds, batch: str | None = None) -> None:
    """Upsert a batch into the maintenance dimension, then into the car dimension that references it.

    A correction can change a maintenance job's car or date, so the foreign key is recomputed for every car
    in the batch and for every car that references a job in the batch.
    """
    load_dimension(star, MAINTENANCE, feeds, batch)
    table = star.table(CAR.name)
    if table.has_batch(batch):
        return
    changes = _get_dimension_changes(CAR, feeds)
    jobs = star.read(MAINTENANCE.name)
    changed_jobs = feeds[MAINTENANCE.feed]
    if not table.exists:
        table.replace(
            with_latest_maintenance(
                get_latest_per_key(changes, [CAR.key], changes.columns[1:]), jobs
            ),
            batch,
        )
        return
    referencing_cars = get_affected_rows(table.read(), changed_jobs, [MAINTENANCE.key])
    affected_keys = union_keys(CAR.key, changes, changed_jobs, referencing_cars)
    with materialized(
        get_affected_rows(table.read(), affected_keys, [CAR.key])
    ) as existing:
        cars = get_latest_per_key(
            changes.unionByName(existing.drop(MAINTENANCE.key)),
            [CAR.key],
            changes.columns[1:],
        )
        updated_cars = with_latest_maintenance(
            cars, semi_join(jobs, affected_keys, [CAR.key])
        )
        replace_keys(table, get_changed_rows(updated_cars, existing), [CAR.key], batch)
