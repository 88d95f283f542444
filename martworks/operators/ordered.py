"""Skew-resistant ordered windows that never process a large key in a single task.

Large keys are detected by sampling. All other keys use a regular window: one shuffle and one sort. Rows of
large keys are range-partitioned into *slices* of roughly equal size, regardless of their distribution over
time. The window then runs within each slice, and one summary row per slice carries values across slice boundaries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from martworks.operators.joins import lookup
from martworks.operators.rows import filter_not_null
from martworks.sources.scratch import materialize

LARGE_KEY_ROWS_SETTING = "spark.martworks.largeKeyRows"
MIN_LARGE_KEY_ROWS = 10_000
ROWS_PER_TASK_SETTING = "spark.martworks.rowsPerTask"
ROWS_PER_TASK = 800_000

_MIN_ROWS_PER_TASK = 50_000
_SAMPLES_PER_LARGE_KEY = 20
_SLICE, _KEY_HASH = "_slice", "_key_hash"
_log = logging.getLogger(__name__)


def find_large_keys(keys_df: DataFrame) -> DataFrame | None:
    """Return the hashes of the large (skewed) keys in ``keys_df``, or None if there are none.

    Unless the session configures a row threshold, a key is large if it fills half an average shuffle partition.
    Sampling only affects how a key is processed, never its result.
    """
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _sample_large_keys(keys_df, lambda _: num_partitions)[0]


def _sample_large_keys(
    keys_df: DataFrame, get_num_partitions: Callable[[float], int]
) -> tuple[DataFrame | None, int]:
    """Return the large key hashes (see ``find_large_keys``) and the partition count for the estimated row count."""
    conf = keys_df.sparkSession.conf
    configured_rows = conf.get(LARGE_KEY_ROWS_SETTING, None)
    min_rows = int(configured_rows or MIN_LARGE_KEY_ROWS)
    fraction = min(1.0, _SAMPLES_PER_LARGE_KEY / min_rows)
    key_counts = (
        keys_df.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys_df.columns).alias(_KEY_HASH))
        .count()
    )
    max_count, total = key_counts.agg(F.max("count"), F.sum("count")).first()
    num_partitions = get_num_partitions((total or 0) / fraction)
    half_partition = 0 if configured_rows else (total or 0) / num_partitions / 2
    threshold = max(min_rows * fraction, half_partition)
    if (max_count or 0) < threshold:
        return None, num_partitions
    _log.info(
        "Slicing the large keys of %s, of up to about %d rows",
        keys_df.columns,
        max_count / fraction,
    )
    return (
        materialize(key_counts.where(col("count") >= threshold).select(_KEY_HASH)),
        num_partitions,
    )


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def estimate_large_keys_and_tasks(
    keys_df: DataFrame, extra_row_cnt: int = 0
) -> tuple[DataFrame | None, int]:
    """Return the large key hashes and the number of bounded-size tasks for ``keys_df`` plus ``extra_row_cnt`` rows."""
    spark = keys_df.sparkSession

    def get_num_tasks(row_cnt: float) -> int:
        row_cnt += extra_row_cnt
        usable_cores = min(
            spark.sparkContext.defaultParallelism, int(row_cnt // _MIN_ROWS_PER_TASK)
        )
        return max(math.ceil(row_cnt / get_rows_per_task(spark)), usable_cores, 1)

    return _sample_large_keys(keys_df, get_num_tasks)


def transform_by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform_small`` to the rows of small keys and ``transform_large`` to the rest, and union the results.

    Small keys are range-partitioned, so each stays within one task, and more data means more tasks, not larger ones.
    Windows and aggregations on the keys then need no further shuffle, nor does writing a table sorted by them.
    """
    large_key_hashes, num_tasks = estimate_large_keys_and_tasks(df.select(*keys))
    if large_key_hashes is None:
        return transform_small(df.repartitionByRange(num_tasks, *keys))
    is_large = xxhash64(*keys) == col(_KEY_HASH)
    small_key_result = transform_small(
        df.join(large_key_hashes, is_large, "left_anti").repartitionByRange(
            num_tasks, *keys
        )
    )
    return small_key_result.unionByName(
        transform_large(materialize(df.join(large_key_hashes, is_large, "left_semi")))
    )


def deduplicate_small_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate each small key on ``order``, keeping the first row by ``tiebreakers``. Later windows reuse the sort."""
    current = struct(*order)
    previous = lag(current).over(
        Window.partitionBy(*keys).orderBy(*order, *tiebreakers)
    )
    return (
        df.withColumn("_is_copy", current.eqNullSafe(previous))
        .where("NOT _is_copy")
        .drop("_is_copy")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged. It is null until the first non-null value."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` per key, with small keys in ``whole`` and large keys in ``sliced``.

    Null keys form their own group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedRows:
        """Prepare ``df`` for window operations.

        If ``df`` is expensive to compute, pass ``sized_by``: one or more key columns of its upstream
        input, which is sampled instead.
        """
        keys_df = df.select(*keys) if sized_by is None else sized_by
        large_key_hashes = find_large_keys(keys_df)
        if large_key_hashes is None:
            return cls(keys, order, df, None)
        is_large = xxhash64(*keys_df.columns) == col(_KEY_HASH)
        # Range boundaries are sampled, so materialize the slices to keep them stable across readers and retries.
        slices = df.join(large_key_hashes, is_large, "left_semi").repartitionByRange(
            *keys, *order
        )
        small_key_rows = df.join(large_key_hashes, is_large, "left_anti")
        return cls(
            keys,
            order,
            small_key_rows,
            materialize(slices.withColumn(_SLICE, spark_partition_id())),
        )

    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column) -> OrderedRows:
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def with_previous(self, name: str, value: Column) -> OrderedRows:
        """Add ``value`` from the key's previous row, or null for its first row. ``value`` must be non-null."""
        last_value = RunningAggregate(
            value, lambda column: max_by(column, struct(*self.order)), coalesce
        )
        return self._with(
            {name: last_value}, lambda _, column, window: lag(column).over(window)
        )

    def with_next(self, name: str, value: Column) -> OrderedRows:
        """Add ``value`` from the key's next row, or null for its last row. ``value`` must be non-null."""
        first_value = RunningAggregate(
            value, lambda column: min_by(column, struct(*self.order)), coalesce
        )
        return self._with(
            {name: first_value}, lambda _, column, window: lead(column).over(window)
        )

    def with_running(self, measures: Mapping[str, RunningAggregate]) -> OrderedRows:
        """Add each measure aggregated over the key's preceding rows, excluding the current row."""

        def aggregate_preceding(
            measure: RunningAggregate, column: Column, window: WindowSpec
        ) -> Column:
            return measure.aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        return self._with(measures, aggregate_preceding)

    def _with(
        self,
        measures: Mapping[str, RunningAggregate],
        window_fn: Callable[[RunningAggregate, Column, WindowSpec], Column],
    ) -> OrderedRows:
        """Apply ``window_fn`` within each key or slice, then across the summaries of each key's slices."""

        def build_window_columns(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return {
                name: window_fn(measure, measure.value, window)
                for name, measure in measures.items()
            }

        small_key_rows = self.whole.withColumns(build_window_columns(*self.keys))
        if self.sliced is None:
            return replace(self, whole=small_key_rows)

        slice_key = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_measures = {
            f"_carried_{name}": measure for name, measure in measures.items()
        }
        carryovers = (
            self.sliced.groupBy(*slice_key)
            .agg(
                *(
                    measure.aggregate(measure.value).alias(name)
                    for name, measure in carry_measures.items()
                )
            )
            .withColumns(
                {
                    name: window_fn(measure, col(name), slice_window)
                    for name, measure in carry_measures.items()
                }
            )
            .dropna("all", subset=list(carry_measures))
        )
        # Safe to broadcast: only one key can span each boundary, so there are fewer carryovers than shuffle partitions.
        joined = lookup(
            self.sliced.withColumns(build_window_columns(*slice_key)),
            broadcast(carryovers),
            slice_key,
            nulls_match=True,
        )
        merged = {
            name: measure.merge(col(name), col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        return replace(
            self,
            whole=small_key_rows,
            sliced=joined.withColumns(merged).drop(*carry_measures),
        )


def with_running_totals(
    probes: DataFrame,
    probe_at: Column,
    events: DataFrame,
    event_at: Column,
    keys: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """For each probe row, aggregate the measures over its key's events at or before its position (e.g. a timestamp).

    Both sides are unioned into one timeline, so the cost grows with the sum of their sizes, not the product.
    Null keys and null positions never match.
    """

    def build_sort_columns(df: DataFrame, at: Column, is_probe: bool) -> list[Column]:
        """Sort events before probes at the same position. The hash lets a skewed position be split into slices."""
        return [
            at.alias("_at"),
            lit(is_probe).alias("_is_probe"),
            F.hash(*df.columns).alias("_tie"),
        ]

    values = [
        measure.value.alias(f"_value_{name}") for name, measure in measures.items()
    ]
    valid_events = filter_not_null(
        events.select(*keys, *build_sort_columns(events, event_at, False), *values),
        *keys,
        "_at",
    )
    timeline = probes.select(
        "*", *build_sort_columns(probes, probe_at, True)
    ).unionByName(valid_events, allowMissingColumns=True)
    return (
        OrderedRows.of(timeline, keys, ["_at", "_is_probe", "_tie"], sized_by)
        .with_running(
            {
                name: replace(measure, value=col(f"_value_{name}"))
                for name, measure in measures.items()
            }
        )
        .rows()
        .where("_is_probe")
        .select(*probes.columns, *measures)
    )


def as_of_join(
    facts: DataFrame,
    at: str,
    versions: DataFrame,
    valid_from: str,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left-join each fact to the latest version of its key with ``valid_from`` at or before ``at``."""
    latest_version = running_max(
        struct(
            valid_from,
            *(name for name in versions.columns if name not in (*keys, valid_from)),
        )
    )
    joined = with_running_totals(
        facts,
        col(at),
        versions,
        col(valid_from),
        keys,
        {"_version": latest_version},
        sized_by,
    )
    return joined.select(*facts.columns, "_version.*")
