"""Build and query SCD Type 2 history from a change log.

A version is valid from ``valid_from_dttm`` (inclusive) to ``valid_to_dttm`` (exclusive); a null end is open-ended.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from martworks.functions.times import (
    timestamp_literal,
    last_date_before,
    start_of_day,
    month_sequence,
)
from martworks.operators.joins import semi_join
from martworks.operators.ordered import (
    OrderedRows,
    transform_by_key_size,
    deduplicate_small_keys,
)
from martworks.operators.rows import get_latest_per_key
from martworks.sources.schemas import CHANGE_ORDER

VALID_FROM = "valid_from_dttm"
VALID_TO = "valid_to_dttm"
IS_NEW, IS_VERSION = "_is_new", "_is_version"


def build_scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    untracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one version per run of changes with identical ``tracked_cols``, using null-safe comparison.

    For changes with the same timestamp, the highest ``record_id`` wins. ``untracked_cols`` are taken
    from the change that starts the version.
    """
    deduped = get_latest_per_key(
        changes,
        [*keys, "changed_dttm"],
        [*tracked_cols, *untracked_cols],
        order=["record_id"],
    )
    state = struct(*tracked_cols)
    return (
        OrderedRows.of(
            deduped.withColumnRenamed("changed_dttm", VALID_FROM),
            keys,
            [VALID_FROM],
            changes.select(*keys),
        )
        .with_previous("_state_before", state)
        .where(~state.eqNullSafe(col("_state_before")))
        .with_next(VALID_TO, col(VALID_FROM))
        .rows()
        .select(*keys, VALID_FROM, VALID_TO, *tracked_cols, *untracked_cols)
    )


def build_changes_and_history(
    changes: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    untracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Return new changes and the full ``build_scd2_history`` of their keys, range-partitioned in one shuffle.

    ``changes`` must flag incoming rows with ``IS_NEW`` and include all existing changes for their non-null keys.
    In the result, ``IS_NEW`` is set on one copy of each previously unseen change. A row flagged ``IS_VERSION``
    represents the version from its ``changed_dttm`` to its ``valid_to_dttm``. A row may have both flags.
    """
    order_cols = list(dict.fromkeys([*CHANGE_ORDER, *tracked_cols, *untracked_cols]))

    def build_for_small_keys(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        prior_window, full_window = (
            window.rowsBetween(Window.unboundedPreceding, end)
            for end in (-1, Window.unboundedFollowing)
        )
        changed_at = col("changed_dttm")
        state = struct(*tracked_cols)
        is_effective = col("_ends_instant")
        is_last_at_timestamp = changed_at.isNotNull() & ~changed_at.eqNullSafe(
            lead(changed_at).over(window)
        )
        previous_state = last(when(is_effective, state), ignorenulls=True).over(
            prior_window
        )
        return (
            deduplicate_small_keys(df, keys, order_cols, [IS_NEW])
            .withColumns(
                {
                    "_ends_instant": is_last_at_timestamp,
                    "_has_news": F.max(IS_NEW).over(full_window),
                }
            )
            .where("_has_news")
            .withColumn(IS_VERSION, is_effective & ~state.eqNullSafe(previous_state))
            .where(f"{IS_NEW} OR {IS_VERSION}")
            .withColumn(
                VALID_TO,
                expr(f"lead(if({IS_VERSION}, changed_dttm, NULL)) IGNORE NULLS").over(
                    window
                ),
            )
            .drop("_ends_instant", "_has_news")
        )

    def build_for_large_keys(df: DataFrame) -> DataFrame:
        new_changes = (
            df.groupBy(*keys, *order_cols)
            .agg(F.min(IS_NEW).alias(IS_NEW))
            .where(IS_NEW)
        )
        versions = build_scd2_history(
            semi_join(df, new_changes, keys), keys, tracked_cols, untracked_cols
        )
        flagged_versions = versions.withColumnRenamed(
            VALID_FROM, "changed_dttm"
        ).withColumn(IS_VERSION, lit(True))
        return new_changes.unionByName(flagged_versions, allowMissingColumns=True)

    return transform_by_key_size(
        changes.select(*keys, *order_cols, IS_NEW),
        keys,
        build_for_small_keys,
        build_for_large_keys,
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each key valid at ``as_of``, omitting keys whose history starts later."""
    as_of_ts = timestamp_literal(as_of)
    return history.where(
        (col(VALID_FROM) <= as_of_ts)
        & (col(VALID_TO).isNull() | (as_of_ts < col(VALID_TO)))
    )


def build_monthly_snapshots(
    history: DataFrame, keys: Sequence[str], start_date: Column, end_date: Column
) -> DataFrame:
    """Return each key's version as of the start of every month from ``start_date`` to ``end_date``.

    Each version is exploded into only the snapshots it covers, which avoids comparing it with every month.
    Before a key's first version, all columns except the key and ``snapshot_dttm`` are null.
    """
    placeholder_versions = history.groupBy(*keys).agg(F.min(VALID_FROM).alias(VALID_TO))
    range_start = greatest(start_date, add_months(last_date_before(col(VALID_FROM)), 1))
    range_end = least(end_date, last_date_before(col(VALID_TO)))
    return (
        history.unionByName(placeholder_versions, allowMissingColumns=True)
        .withColumn("snapshot_dttm", explode(month_sequence(range_start, range_end)))
        .withColumn("snapshot_dttm", start_of_day(col("snapshot_dttm")))
        .select(
            *keys,
            "snapshot_dttm",
            *(name for name in history.columns if name not in (*keys, VALID_TO)),
        )
    )
