"""Deterministic account matching on passport or licence number, since names are not unique identifiers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    nullif,
    struct,
    translate,
    trim,
    when,
)

from martworks.operators.graphs import connected_components
from martworks.operators.joins import lookup
from martworks.operators.rows import get_current_state, filter_not_null
from martworks.sources.schemas import CHANGE_ORDER

PERSONAL_DETAILS = ("full_name", "passport", "birth_date", "gender", "residence")


def resolve_master_ids(customer_feed: DataFrame) -> DataFrame:
    """Assign each account a ``master_id``: the smallest id transitively linked by any current or past document.

    Document numbers are compared ignoring spaces and ASCII case. Blank numbers never match.
    """
    normalized_number = translate("number", ascii_lowercase + " ", ascii_uppercase)
    documents = (
        filter_not_null(customer_feed, "customer_id")
        .unpivot("customer_id", ["passport", "licence_num"], "document", "number")
        .withColumn("number", nullif(normalized_number, lit("")))
    )
    return connected_components(
        documents, "customer_id", ["document", "number"], "master_id"
    )


def build_same_as_groups(customer_feed: DataFrame) -> DataFrame:
    """Return the result of ``resolve_master_ids`` with the number of accounts in each group."""
    accounts = resolve_master_ids(customer_feed)
    return lookup(
        accounts,
        accounts.groupBy("master_id").agg(count("*").alias("group_size")),
        ["master_id"],
    )


def last_known(column: str) -> Column:
    """Aggregate change records to the latest value of ``column`` that is neither null nor blank."""
    is_populated = trim(col(column).cast("string")) != ""
    return max_by(column, when(is_populated, struct(*CHANGE_ORDER))).alias(column)


def build_golden_records(customer_feed: DataFrame) -> DataFrame:
    """Build one row per person, taking each attribute from their most recently updated account that has it."""
    accounts = get_current_state(
        customer_feed, "customer_id", *PERSONAL_DETAILS, *CHANGE_ORDER
    )
    return (
        accounts.join(resolve_master_ids(customer_feed), "customer_id")
        .groupBy("master_id")
        .agg(count("*").alias("account_cnt"), *map(last_known, PERSONAL_DETAILS))
    )
