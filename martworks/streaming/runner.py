"""Shared streaming utilities: file sources, trigger configuration and micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from martworks.sources.delimited import read_headerless
from martworks.sources.schemas import FEEDS, TEXT_INPUTS
from martworks.sources.scratch import materialized

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamConfig:
    """Trigger settings: run every ``interval`` indefinitely or, if unset, process all available files and stop.

    Every micro-batch processes all ``state_partitions``. Their number is fixed by the first run and defaults
    to the session's shuffle partition count.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamConfig()


def _create_stream_reader(spark: SparkSession, pace: StreamConfig) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", pace.files_per_batch)
        if pace.files_per_batch
        else reader
    )


def read_text_stream(
    spark: SparkSession, name: str, folder: str, pace: StreamConfig
) -> DataFrame:
    """Stream delimited text files from ``folder`` using the named input's schema."""
    return read_headerless(
        _create_stream_reader(spark, pace), folder, TEXT_INPUTS[name]
    )


def read_feed_stream(
    spark: SparkSession, name: str, folder: str, pace: StreamConfig
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the named feed's schema."""
    return _create_stream_reader(spark, pace).schema(FEEDS[name]).parquet(folder)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    pace: StreamConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(df, batch_id)`` for the first micro-batch and each non-empty one after it.

    Batch IDs are unique across streams, and a batch replayed after a restart has the same rows and ID.
    Tables record the ID on commit, which gives exactly-once writes.
    """
    spark = stream_df.sparkSession

    def handle_micro_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # The batch is reused, so materialize it to read its files and update state only once. This also
        # moves it out of the stream's own session, where adaptive query execution may be disabled.
        with materialized(batch_df, spark) as materialized_df:
            if epoch_id == 0 or not materialized_df.isEmpty():
                process_batch(materialized_df, f"{query_id}/{epoch_id}")

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    # The query copies the session config on start, so the override can be reverted right afterwards.
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, pace.state_partitions or original_partitions)
    try:
        return writer.foreachBatch(handle_micro_batch).start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
