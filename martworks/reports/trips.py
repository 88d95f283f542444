"""Trip flows between pickup and drop-off locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from martworks.functions.times import MICROS_PER_MINUTE, epoch_micros
from martworks.operators.graphs import page_rank
from martworks.sources.schemas import CHANGE_ORDER, CLOSED, OPENED
from martworks.star.doors import get_door_events


def flows(door_feed: DataFrame) -> DataFrame:
    """Return the trip count and average duration for each origin-destination pair.

    A trip runs from a rental's first door-open event to its last door-close event.
    """
    event = struct(*CHANGE_ORDER, "place")
    door_state = col("opened_or_closed")
    open_event = when(door_state == OPENED, event)
    close_event = when(door_state == CLOSED, event)
    trip_minutes = (
        epoch_micros("dropoff.changed_dttm") - epoch_micros("pickup.changed_dttm")
    ) / MICROS_PER_MINUTE
    return (
        get_door_events(door_feed)
        .groupBy("rent_id")
        .agg(F.min(open_event).alias("pickup"), F.max(close_event).alias("dropoff"))
        .where(
            "pickup.changed_dttm < dropoff.changed_dttm AND pickup.place IS NOT NULL AND dropoff.place IS NOT NULL"
        )
        .groupBy(
            col("pickup.place").alias("from_place"),
            col("dropoff.place").alias("to_place"),
        )
        .agg(count("*").alias("trip_cnt"), avg(trip_minutes).alias("avg_minutes"))
    )


def compute_fleet_drift(
    flows_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Estimate each location's long-run share of the fleet by running PageRank on the output of ``flows``."""
    edges_df = flows_df.select("from_place", "to_place", "trip_cnt").toDF(
        "source", "target", "weight"
    )
    return page_rank(edges_df, iterations, damping).toDF("place", "fleet_share")
