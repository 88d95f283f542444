"""Streaming jobs that load tables from the rental feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martworks.sources.files import require_no_path_overlap
from martworks.sources.table import Table
from martworks.star.fact import merge_rentals
from martworks.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    read_feed_stream,
    start,
)
from martworks.vault import model
from martworks.vault.loaders import load_tables


def follow_rentals(
    spark: SparkSession,
    *,
    rent_feed: str,
    output: str,
    pace: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each rental's latest change into the ``rentals`` table, regardless of arrival order."""
    require_no_path_overlap(spark, output, [rent_feed])

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        merge_rentals(
            Table(spark, f"{output}/rentals", "start_rent_dttm", sorted_by="rent_id"),
            batch_df,
            batch_id,
        )

    return start(
        read_feed_stream(spark, "rent_feed", rent_feed, pace),
        merge_batch,
        f"{output}/_checkpoints/rentals",
        pace,
    )


def follow_rent_links(
    spark: SparkSession,
    *,
    rent_feed: str,
    output: str,
    pace: StreamConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append new rental, car and customer hub keys and their links to the vault at ``output``.

    The tables are insert-only, so audit columns reflect the earliest load only if files arrive in load order.
    """
    require_no_path_overlap(spark, output, [rent_feed])
    specs = [model.RENT, model.CAR, model.CUSTOMER, model.RENT_CAR, model.RENT_CUSTOMER]

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        load_tables(
            model.Vault(spark, output), specs, {"rent_feed": batch_df}, batch_id
        )

    return start(
        read_feed_stream(spark, "rent_feed", rent_feed, pace),
        append_batch,
        f"{output}/_checkpoints/rent_links",
        pace,
    )
