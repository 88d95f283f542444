"""Input profiling: field validation and feed load audits."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    to_date,
)

from martworks.functions.parsing import parse_sql
from martworks.operators.rows import union_with_label
from martworks.sources.dataset import Feeds
from martworks.sources.schemas import TEXT_INPUTS

# Entity key column of each feed.
FEED_KEYS = {
    "customer_feed": "customer_id",
    "car_feed": "car_id",
    "rent_feed": "rent_id",
    "door_feed": "rent_id",
    "maintenance_feed": "maintenance_id",
    "fine_feed": "fine_id",
}


def validate_fields(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the missing and unparseable values in each field of the raw text inputs."""

    def build_field_metrics(field: str, source_type: str, target_type: str) -> Column:
        is_missing = f"{field} IS NULL"
        is_unparseable = "false"
        if source_type == "string":
            is_missing = f"{field} IS NULL OR {field} = ''"
            is_unparseable = (
                f"{field} != '' AND {parse_sql(field, target_type)} IS NULL"
            )
        return expr(
            f"struct('{field}' AS column_name, count(*) AS row_cnt, "
            f"count_if({is_missing}) AS missing_cnt, count_if({is_unparseable}) AS unreadable_cnt)"
        )

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        metrics = [
            build_field_metrics(field, dtype, TEXT_INPUTS[name].columns[field])
            for field, dtype in df.dtypes
        ]
        return df.agg(array(*metrics).alias("fields")).select(inline("fields"))

    return union_with_label(
        "table_name", {name: profile_table(name, df) for name, df in raw_tables.items()}
    )


def audit_feed_loads(
    feeds: Feeds, late_threshold: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Count rows, distinct records, null keys and late-arriving records by feed, source and load date."""
    deliveries_by_feed = {
        name: feed.select(
            "source_id",
            to_date("load_dttm").alias("load_date"),
            "record_id",
            "changed_dttm",
            isnull(FEED_KEYS[name]).alias("null_key"),
            (col("load_dttm") - col("changed_dttm") > late_threshold).alias("late"),
        )
        for name, feed in feeds.items()
    }
    deliveries = union_with_label("feed", deliveries_by_feed)
    return (
        deliveries.groupBy(*deliveries.columns)
        .count()
        .groupBy("feed", "source_id", "load_date")
        .agg(
            F.sum("count").alias("row_cnt"),
            count("*").alias("record_cnt"),
            count_if("null_key").alias("null_key_cnt"),
            count_if("late").alias("late_cnt"),
            F.min("changed_dttm").alias("oldest_changed_dttm"),
        )
    )
