"""Overlap, coverage and concurrency of time periods, without comparing every pair of periods in a key.

Every function takes DataFrames with the timestamp columns ``period_start`` and ``period_end``, as
produced by ``as_periods``. Periods are half-open intervals: [start, end). For ``sized_by``, see
``OrderedRows.of``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    length,
    log2,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

from martworks.functions.times import (
    date_sequence,
    epoch_micros,
    truncate_to_hour,
    last_date_before,
    start_of_day,
    month_sequence,
)
from martworks.operators.joins import lookup
from martworks.operators.ordered import (
    OrderedRows,
    RunningAggregate,
    running_max,
    running_sum,
    with_running_totals,
)

START = "period_start"
END = "period_end"

_BITS_PER_GRID = 3


def as_periods(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Keep the rows with a positive duration and rename their bounds to the standard period columns."""
    return df.where(col(start_col) < col(end_col)).withColumnsRenamed(
        {start_col: START, end_col: END}
    )


def _tick(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch microseconds, offset so that the result is never negative."""
    return epoch_micros(timestamp_col) + 2**62


def _cell(tick: Column) -> Column:
    """Return the index of the grid cell containing ``tick``, where cells are 2 ** ``_grid`` ticks wide."""
    return call_function("shiftright", tick, col("_grid"))


def _replicate_across_grids(
    probes: DataFrame, gridded_periods: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Replicate each probe row once per grid (at most 63) that contains a period with the same key."""
    grids = gridded_periods.groupBy(*keys).agg(collect_set("_grid").alias("_grid"))
    return lookup(probes, grids, keys, how).withColumn("_grid", explode_outer("_grid"))


def _join_on_start_within_period(
    later: DataFrame, earlier: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join periods by key where ``later`` starts during ``earlier``, returning each side as a struct.

    Each period is binned into the cells it overlaps (at most three) in a grid sized to its duration.
    A start is compared only with the periods in its own cell of each grid.
    """
    first_tick = _tick(START)
    last_tick = _tick(END) - 1
    grid = (
        floor((log2(last_tick - first_tick + 1) + 2) / _BITS_PER_GRID) * _BITS_PER_GRID
    )
    gridded_periods = earlier.withColumn("_grid", grid.cast("int"))
    cells = explode(sequence(_cell(first_tick), _cell(last_tick)))
    binned_periods = gridded_periods.select(
        *keys, "_grid", cells.alias("_cell"), struct(*earlier.columns).alias("earlier")
    )
    probes = _replicate_across_grids(later, gridded_periods, keys, "inner").select(
        *keys,
        "_grid",
        _cell(first_tick).alias("_cell"),
        struct(*later.columns).alias("later"),
    )
    return (
        probes.join(binned_periods, [*keys, "_grid", "_cell"])
        .where(f"earlier.{START} <= later.{START} AND later.{START} < earlier.{END}")
        .select(
            "earlier",
            "later",
            f"later.{START}",
            least(f"earlier.{END}", f"later.{END}").alias(END),
        )
    )


def overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the overlapping pairs per key as ``left`` and ``right`` structs, along with their intersection."""
    right_first = _join_on_start_within_period(left, right, keys).withColumnsRenamed(
        {"later": "left", "earlier": "right"}
    )
    left_first = (
        _join_on_start_within_period(right, left, keys)
        .where(f"earlier.{START} < later.{START}")
        .withColumnsRenamed({"earlier": "left", "later": "right"})
    )
    return left_first.unionByName(right_first)


def find_self_overlaps(
    periods: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each overlapping pair within a key once, as ``earlier`` and ``later`` along with their intersection."""
    pairs = _join_on_start_within_period(periods, periods, keys)
    return pairs.where(
        f"earlier.{START} < later.{START} OR earlier.{id_col} < later.{id_col}"
    )


def with_active_period_totals(
    probes: DataFrame,
    at: str,
    periods: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """For each distinct probe row, aggregate the measures over its key's periods that contain the timestamp ``at``.

    Probes and periods are never joined pairwise, even with thousands of concurrent periods. As in an interval
    tree, each period is split at the coarsest power-of-two boundary inside it. The first part extends to the end
    of a grid cell, so it covers every later probe in that cell; the second covers every earlier probe in the next
    cell. Both are computed as running totals, forward in even cells and backward in odd ones.
    """
    first_tick = _tick(START)
    last_tick = _tick(END) - 1
    gridded_periods = periods.withColumn(
        "_grid", length(F.bin(first_tick.bitwiseXOR(last_tick))) - 1
    )
    endpoints = gridded_periods.withColumn(
        "_tick", explode(array_distinct(array(first_tick, last_tick)))
    )
    replicated_probes = _replicate_across_grids(
        probes, gridded_periods, keys, "left"
    ).withColumn("_tick", _tick(at))

    tick = col("_tick")
    position = when(col("_cell").bitwiseAND(1) == 0, tick).otherwise(-tick)
    grid_totals = with_running_totals(
        replicated_probes.withColumn("_cell", _cell(tick)),
        position,
        endpoints.withColumn("_cell", _cell(tick)),
        position,
        [*keys, "_grid", "_cell"],
        measures,
        sized_by,
    )
    totals = [
        measure.aggregate(col(name)).alias(name) for name, measure in measures.items()
    ]
    return grid_totals.groupBy(*probes.columns).agg(*totals)


def remove_overlaps(
    periods: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> DataFrame:
    """Return disjoint periods with the same coverage per key by trimming the time that earlier periods cover."""
    return (
        OrderedRows.of(
            periods.withColumn("_tie", F.hash("*")), keys, [START, "_tie"], sized_by
        )
        .with_running({"_covered_until": running_max(col(END))})
        .rows()
        .select(*keys, greatest(START, "_covered_until").alias(START), END)
        .where(col(START) < col(END))
    )


def split_by_month(periods: DataFrame) -> DataFrame:
    """Split periods at month boundaries and add a ``month_start`` column."""
    month = col("month_start")
    months = month_sequence(to_date(START), last_date_before(col(END)))
    return periods.withColumn("month_start", explode(months)).withColumns(
        {
            START: greatest(START, start_of_day(month)),
            END: least(END, start_of_day(add_months(month, 1))),
        }
    )


def _to_boundary_events(periods: DataFrame) -> DataFrame:
    """Emit a +1 event at each period start and a -1 event at each end, with the ``hour`` of the event."""
    return periods.selectExpr(
        f"stack(2, {START}, 1, {END}, -1) AS (at, step)"
    ).withColumn("hour", truncate_to_hour("at"))


def compute_daily_peaks(
    periods: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Compute peak concurrency (``peak_cnt``) and when it first occurs (``peak_dttm``) per ``day`` with an active period.

    Each hour's peak is computed from zero, then offset by the number of periods already active when the hour starts.
    Here ``sized_by`` must also be a DataFrame of periods.
    """
    deltas = (
        _to_boundary_events(periods)
        .groupBy("hour", "at")
        .agg(F.sum("step").alias("step"))
    )
    earliest_peak = F.min(struct((-col("level")).alias("depth"), "at", "level")).alias(
        "peak"
    )
    hourly_stats = (
        OrderedRows.of(
            deltas,
            ["hour"],
            ["at"],
            None if sized_by is None else _to_boundary_events(sized_by).select("hour"),
        )
        .with_running({"before": running_sum(col("step"))})
        .rows()
        .withColumn("level", expr("coalesce(before, 0) + step"))
        .groupBy("hour")
        .agg(F.sum("step").alias("net"), F.min("at").alias("first_at"), earliest_peak)
    )

    # The unpartitioned window is safe because at most one row per hour remains.
    hour_window = Window.orderBy("hour")
    hourly_stats = hourly_stats.withColumns(
        {
            "after": F.sum("net").over(hour_window),
            "next_at": lead("first_at").over(hour_window),
        }
    )
    closing_level = col("after")
    midnight_levels = transform(
        when(
            closing_level > 0,
            date_sequence(
                date_add(to_date("hour"), 1), last_date_before(col("next_at"))
            ),
        ),
        lambda day: struct(start_of_day(day).alias("at"), closing_level.alias("level")),
    )
    hour_peak = array(
        struct(
            "peak.at", (closing_level - col("net") + col("peak.level")).alias("level")
        )
    )
    return (
        hourly_stats.select(
            inline(coalesce(concat(hour_peak, midnight_levels), hour_peak))
        )
        .where("level > 0")
        .groupBy(to_date("at").alias("day"))
        .agg(earliest_peak)
        .selectExpr("day", "peak.level AS peak_cnt", "peak.at AS peak_dttm")
    )
