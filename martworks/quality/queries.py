"""Entry points that run data quality checks on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.quality import inputs, keys
from martworks.sources.dataset import Dataset
from martworks.sources.schemas import TEXT_INPUTS

_ENTITY_FEEDS = ("customer_feed", "car_feed", "rent_feed", "maintenance_feed")


def input_field_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each input field that are missing or would silently parse to null."""
    dataset = Dataset(spark, folder)
    return inputs.validate_fields({name: dataset.fields(name) for name in TEXT_INPUTS})


def feed_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit daily loads by feed and source for volume, duplicates, null keys and late-arriving records."""
    return inputs.audit_feed_loads(Dataset(spark, folder).feeds())


def check_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate keys in the four lookup tables."""
    return keys.find_lookup_key_violations(
        Dataset(spark, folder).by_name(*keys.LOOKUP_KEYS)
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw keys that would violate the primary key of their target table."""
    dataset = Dataset(spark, folder)
    return keys.find_primary_key_violations(
        {"people": dataset.fields("people"), **dataset.by_name(*keys.VERSIONED_KEYS)}
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the price tables and rental feeds."""
    dataset = Dataset(spark, folder)
    return keys.find_foreign_key_violations(
        {**dataset.by_name("prices", *keys.LOOKUP_KEYS), **dataset.feeds()}
    )


def check_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Find rentals, licences, maintenance jobs and cars that violate an exactly-one or at-least-one rule."""
    return keys.cardinality_problems(Dataset(spark, folder).by_name(*_ENTITY_FEEDS))


def check_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate business keys that are null or not unique."""
    return keys.find_natural_key_violations(
        Dataset(spark, folder).by_name(*_ENTITY_FEEDS)
    )


def check_licence_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid periods, overlaps and gaps in each customer's licence history."""
    return keys.find_licence_period_violations(
        Dataset(spark, folder).table("customer_feed")
    )
