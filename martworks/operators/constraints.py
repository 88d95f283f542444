"""Queries that find data model constraint violations, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    expr,
    first,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from martworks.functions.times import end_micros, epoch_micros
from martworks.operators.grouping import aggregate_by_key
from martworks.operators.ordered import OrderedRows, running_max
from martworks.operators.rows import filter_not_null, union_with_label


class ConstraintError(RuntimeError):
    """Raised when stored tables violate a data model constraint."""


def require_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise ``ConstraintError`` with an example row if ``violations`` is not empty."""
    count, example = violations.agg(F.count("*"), first(to_json(struct("*")))).first()
    if count:
        raise ConstraintError(f"{rule}: {count} offending keys, such as {example}")


def find_key_violations(
    df: DataFrame, keys: Sequence[str], identity: Sequence[str] = ()
) -> DataFrame:
    """Return primary key values that are duplicated or contain a null.

    ``row_cnt`` counts the rows per key, and ``distinct_row_cnt`` counts those distinct on the ``identity`` columns.
    """
    has_null = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    non_key_cols = [name for name in identity if name not in keys]
    counts = aggregate_by_key(df, [*keys, *non_key_cols], F.count("*").alias("row_cnt"))
    if non_key_cols:
        counts = counts.groupBy(*keys).agg(
            F.sum("row_cnt").alias("row_cnt"), F.count("*").alias("distinct_row_cnt")
        )
    else:
        counts = counts.withColumn("distinct_row_cnt", lit(1).cast("bigint"))
    return counts.withColumn("has_null", has_null).where("has_null OR row_cnt > 1")


def find_orphan_keys(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Return non-null foreign keys absent from the parent as ``missing_id``, with a ``row_cnt`` per ``child_table``.

    Aggregating over the union of all tables scans the parent once and avoids a join.
    """
    ids = union_with_label(
        "origin",
        {name: df.select(key) for name, df in {"": parent, **children}.items()},
    )
    child_counts = [
        struct(
            lit(name).alias("child_table"),
            count_if(col("origin") == name).alias("row_cnt"),
        )
        for name in children
    ]
    return (
        filter_not_null(ids, key)
        .groupBy(col(key).alias("missing_id"))
        .agg(
            bool_or(col("origin") == "").alias("has_parent"),
            array(*child_counts).alias("counts"),
        )
        .where("NOT has_parent")
        .select("missing_id", inline("counts"))
        .where("row_cnt > 0")
        .select("child_table", lit(key).alias("child_column"), "missing_id", "row_cnt")
    )


def find_cardinality_violations(
    df: DataFrame, parent_col: str, child_col: str, least: int, most: int | None
) -> DataFrame:
    """Return each non-null ``parent_id`` whose distinct non-null child count (``child_cnt``) is out of bounds."""
    grouped = filter_not_null(df, parent_col).groupBy(
        col(parent_col).alias("parent_id")
    )
    counts = grouped.agg(count_distinct(child_col).alias("child_cnt"))
    is_below_min = col("child_cnt") < least
    return counts.where(
        is_below_min if most is None else is_below_min | (col("child_cnt") > most)
    )


def find_period_violations(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    row_id: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return rows with invalid or non-contiguous periods within a key, labeled with a ``problem`` column.

    The problem is no_start, inverted, overlap or gap. Overlaps and gaps are checked against all earlier
    valid periods. A null end means the period is open-ended.
    """
    start = epoch_micros(start_col)
    end = end_micros(end_col)
    max_previous_end = col("_covered_until")
    running_aggs = {"_covered_until": running_max(when(start < end, end))}
    problem = (
        when(start.isNull(), "no_start")
        .when(end <= start, "inverted")
        .when(start < max_previous_end, "overlap")
        .when(start > max_previous_end, "gap")
    )
    return (
        OrderedRows.of(df, keys, [start_col, row_id], sized_by)
        .with_running(running_aggs)
        .rows()
        .select(*df.columns, problem.alias("problem"))
        .where("problem IS NOT NULL")
    )
