"""Read the twelve input tables from a directory of Parquet data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martworks.functions.times import timestamp_literal
from martworks.sources.delimited import typed
from martworks.sources.schemas import FEEDS, TEXT_INPUTS

Feeds = Mapping[str, DataFrame]

# Load timestamp that separates the initial load from the incremental load when a job replays the feeds.
DEFAULT_CUTOFF = datetime(2023, 1, 1)


@dataclass(frozen=True)
class Dataset:
    """A directory with one ``<name>.parquet`` file or subdirectory per input."""

    spark: SparkSession
    folder: str

    def fields(self, name: str) -> DataFrame:
        """Read a text input with its raw schema, without parsing its fields."""
        return self._scan(name, TEXT_INPUTS[name].delivered_schema)

    def table(self, name: str) -> DataFrame:
        """Read a feed, or a text input with its fields parsed to their declared types."""
        return (
            self._scan(name, FEEDS[name])
            if name in FEEDS
            else typed(self.fields(name), TEXT_INPUTS[name])
        )

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def by_name(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def feeds(self) -> Feeds:
        return self.by_name(*FEEDS)

    def _scan(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def split_into_batches(feeds: Feeds, cutoffs: Sequence[datetime]) -> dict[str, Feeds]:
    """Split feeds into consecutive batches at ascending load-time cutoffs, keyed by time range."""
    batches = {}
    for start, end in pairwise([None, *cutoffs, None]):
        in_range = lit(True)
        if start:
            in_range &= col("load_dttm") >= timestamp_literal(start)
        if end:
            in_range &= col("load_dttm") < timestamp_literal(end)
        batches[f"{start or ''}..{end or ''}"] = {
            name: feed.where(in_range) for name, feed in feeds.items()
        }
    return batches
