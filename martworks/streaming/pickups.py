"""Match the rental and door streams to detect whether a car was opened soon after its rental started."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.streaming import StreamingQuery

from martworks.functions.times import epoch_micros
from martworks.operators.merging import (
    replace_keys,
    get_affected_rows,
    get_changed_rows,
)
from martworks.operators.ordered import running_min, with_running_totals
from martworks.operators.rows import filter_not_null
from martworks.sources.files import require_no_path_overlap
from martworks.sources.schemas import OPENED
from martworks.sources.table import Table
from martworks.streaming.doors import MAX_LATENESS
from martworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    read_feed_stream,
    start,
)

_START_KEY = ("rent_id", "start_rent_dttm")


def with_first_opening(
    starts: DataFrame, openings: DataFrame, within: timedelta
) -> DataFrame:
    """For each rental start, add the earliest ``opened_dttm`` in the interval ``[start, start + within)``."""
    opened_at = col("opened_dttm")
    # Timestamps are negated, so the running minimum covers open events at or after the start.
    matched = with_running_totals(
        starts,
        -epoch_micros("start_rent_dttm"),
        openings,
        -epoch_micros(opened_at),
        ["rent_id"],
        {"opened_dttm": running_min(opened_at)},
    )
    return matched.withColumn(
        "opened_dttm", when(opened_at - col("start_rent_dttm") < within, opened_at)
    )


def follow_pickups(
    spark: SparkSession,
    *,
    rent_feed: str,
    door_feed: str,
    output: str,
    within: timedelta = timedelta(minutes=15),
    max_lateness: timedelta = MAX_LATENESS,
    pace: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``pickups`` table: each rental start with its first door opening, or null if unmatched.

    Either event may arrive first; records loaded more than ``max_lateness`` after their event time are dropped.
    A stream-stream outer join would delay an unmatched start for that entire period. Instead, it is
    written immediately and updated when its open event arrives.
    """
    require_no_path_overlap(spark, output, [rent_feed, door_feed])
    starts = read_feed_stream(spark, "rent_feed", rent_feed, pace).selectExpr(
        "true AS is_start", "rent_id", "start_rent_dttm AS at", "load_dttm"
    )
    doors = read_feed_stream(spark, "door_feed", door_feed, pace).where(
        col("opened_or_closed") == OPENED
    )
    all_events = starts.unionByName(
        doors.selectExpr(
            "false AS is_start", "rent_id", "changed_dttm AS at", "load_dttm"
        )
    )
    on_time_events = (
        filter_not_null(all_events, "rent_id")
        .where(col("load_dttm") - col("at") <= max_lateness)
        .drop("load_dttm")
    )

    def upsert_batch(events: DataFrame, batch: str) -> None:
        openings = Table(
            spark, f"{output}/openings", by_month_of="opened_dttm", sorted_by="rent_id"
        )
        pickups = Table(
            spark,
            f"{output}/pickups",
            by_month_of="start_rent_dttm",
            sorted_by="rent_id",
        )
        if not openings.has_batch(batch):
            openings.append(
                events.where("NOT is_start")
                .selectExpr("rent_id", "at AS opened_dttm")
                .distinct(),
                batch,
            )
        if pickups.has_batch(batch):
            return

        event_time = col("at")
        window_bounds = events.select(
            explode(array(event_time - within, event_time, event_time + within)).alias(
                "opened_dttm"
            )
        )
        months = openings.months_of(window_bounds)
        affected_starts = (
            events.where("is_start").select("rent_id", "at").toDF(*_START_KEY)
        )
        candidates = get_affected_rows(openings.read(months), events, ["rent_id"])
        if not pickups.exists:
            pickups.replace(
                with_first_opening(affected_starts.distinct(), candidates, within),
                batch,
            )
            return
        existing = get_affected_rows(pickups.read(months), events, ["rent_id"])
        affected_starts = affected_starts.unionByName(
            existing.select(*_START_KEY)
        ).distinct()
        # Include existing matches, since their open event may be in a month that this batch does not read.
        matched = with_first_opening(
            affected_starts,
            candidates.unionByName(existing.select(*candidates.columns)),
            within,
        )
        replace_keys(pickups, get_changed_rows(matched, existing), _START_KEY, batch)

    return start(on_time_events, upsert_batch, f"{output}/_checkpoints/pickups", pace)
