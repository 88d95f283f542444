"""Identity resolution queries over a folder of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.identity import documents, names
from martworks.sources.dataset import Dataset


def customer_same_as_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are linked by shared passport or licence numbers."""
    return documents.build_same_as_groups(Dataset(spark, folder).table("customer_feed"))


def customer_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one golden record per person, merging personal details across their accounts."""
    return documents.build_golden_records(Dataset(spark, folder).table("customer_feed"))


def customer_fuzzy_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return likely duplicate accounts that share no document, for manual review."""
    customer_feed = Dataset(spark, folder).table("customer_feed")
    return names.find_likely_matches(
        customer_feed, documents.resolve_master_ids(customer_feed)
    )
