"""Tests for the core operators against hand-computed results and brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, pairwise
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, least, lit

from martworks.operators import periods
from martworks.operators.bridges import allocate
from martworks.operators.constraints import find_period_violations
from martworks.operators.graphs import connected_components
from martworks.operators.history import build_scd2_history
from martworks.operators.merging import merge_history
from martworks.operators.ordered import (
    OrderedRows,
    as_of_join,
    running_max,
    running_sum,
)
from martworks.operators.paths import ReachableNodes
from martworks.operators.ranking import compute_lower_median
from martworks.reports.queries import place_rank
from martworks.reports.sql import TRIP_FLOWS
from martworks.sources.table import Table
from tests.building import day, create_df
from tests.comparing import assert_rows_equal, database

PERIOD_SCHEMA = (
    "id bigint, key bigint, period_start timestamp_ntz, period_end timestamp_ntz"
)


def create_changes_df(spark, *value_day_pairs):
    rows = [
        (1, day(day_number), day_number, value) for value, day_number in value_day_pairs
    ]
    return create_df(
        spark,
        "key bigint, changed_dttm timestamp_ntz, record_id bigint, value int",
        rows,
    )


def random_periods(seed, count):
    """Generate periods lasting from a microsecond to millennia, before and after the epoch, many with shared bounds."""
    rng = random.Random(seed)
    offsets = [
        timedelta(microseconds=sign * 4**power)
        for power in range(28)
        for sign in (-1, 1)
    ]
    timestamps = [
        datetime(1970, 1, 1) + offset for offset in (timedelta(0), *offsets)
    ] + [datetime(9999, 12, 31)]
    return [
        (period_id, rng.choice([1, 1, 2, None]), *sorted(rng.sample(timestamps, 2)))
        for period_id in range(count)
    ]


def test_scd2_history_tracks_null_as_a_value(spark):
    history_df = build_scd2_history(
        create_changes_df(spark, (10, 1), (None, 2), (None, 3)), ["key"], ["value"]
    )
    assert_rows_equal(history_df, [(1, day(1), day(2), 10), (1, day(2), None, None)])


def test_late_arriving_change_splits_existing_version(spark, tmp_path):
    history = Table(spark, str(tmp_path / "history"))
    log = Table(spark, str(tmp_path / "log"))
    initial_df = create_changes_df(spark, (10, 1), (10, 3), (15, 5))
    merge_history(history, log, initial_df, ["key"], ["value"])
    assert_rows_equal(history.read(), [(1, day(1), day(5), 10), (1, day(5), None, 15)])

    expected = [
        (1, day(1), day(2), 10),
        (1, day(2), day(3), 12),
        (1, day(3), day(5), 10),
        (1, day(5), None, 15),
    ]
    for batch_df in (create_changes_df(spark, (12, 2)), initial_df):
        merge_history(history, log, batch_df, ["key"], ["value"])
        assert_rows_equal(history.read(), expected)
        assert log.read().count() == 4


def test_as_of_join_treats_version_start_as_inclusive(spark):
    version_rows = [(1, day(1), 10), (1, day(5), 15), (None, day(0), 7)]
    versions_df = create_df(
        spark, "key bigint, since timestamp_ntz, value int", version_rows
    )
    unmatched = [(1, day(0), None), (1, None, None), (None, day(9), None)]
    expected = [(1, day(1), 10), (1, day(5), 15), (1, day(9), 15), *unmatched]
    facts_df = create_df(spark, "key bigint, at timestamp_ntz", expected)
    assert_rows_equal(
        as_of_join(facts_df, "at", versions_df, "since", ["key"]).drop("since"),
        expected,
    )


def test_sliced_windows_match_brute_force(spark, small_slices):
    rng = random.Random(0)
    rows = [
        (rng.choice([1, 1, None, rng.randrange(30)]), ts, rng.choice([None, 1, 5]))
        for ts in range(300)
    ]
    expected = []
    for key, ts, value in rows:
        preceding = [row for row in rows if row[0] == key and row[1] < ts]
        following = [row[1] for row in rows if row[0] == key and row[1] > ts]
        total = sum(row[2] or 0 for row in preceding) or None
        expected.append(
            (
                key,
                ts,
                value,
                preceding[-1][1] if preceding else None,
                min(following, default=None),
                total,
            )
        )

    ordered = OrderedRows.of(
        create_df(spark, "key bigint, at bigint, value bigint", rows), ["key"], ["at"]
    )
    assert (
        ordered.sliced.select("_slice").distinct().count() == 8
        and not ordered.whole.isEmpty()
    )
    windowed = ordered.with_previous("previous", col("at")).with_next("next", col("at"))
    assert_rows_equal(
        windowed.with_running({"total": running_sum(col("value"))}).rows(), expected
    )


def test_overlaps_match_pairwise_comparison(spark):
    def periods_overlap(a, b):
        return a[1] is not None and a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3])

    left = random_periods(1, 120)
    right = random_periods(2, 80)
    overlaps_df = periods.overlaps(
        create_df(spark, PERIOD_SCHEMA, left),
        create_df(spark, PERIOD_SCHEMA, right),
        ["key"],
    )
    expected = [
        (a[0], b[0], max(a[2], b[2]), min(a[3], b[3]))
        for a in left
        for b in right
        if periods_overlap(a, b)
    ]
    assert_rows_equal(
        overlaps_df.select("left.id", "right.id", periods.START, periods.END), expected
    )

    self_overlaps_df = periods.find_self_overlaps(
        create_df(spark, PERIOD_SCHEMA, left), ["key"], "id"
    )
    id_pairs_df = self_overlaps_df.select(
        least("earlier.id", "later.id"), greatest("earlier.id", "later.id")
    )
    assert_rows_equal(
        id_pairs_df,
        [(a[0], b[0]) for a, b in combinations(left, 2) if periods_overlap(a, b)],
    )


def test_active_period_totals_match_brute_force(spark):
    period_rows = random_periods(3, 150)
    probes = [
        (probe_id, key, start) for probe_id, key, start, _ in random_periods(4, 150)
    ] + [(150, 1, None)]
    expected = []
    for probe_id, key, ts in probes:
        active_ids = [
            row[0]
            for row in period_rows
            if ts and key and row[1] == key and row[2] <= ts < row[3]
        ]
        expected.append(
            (probe_id, key, ts, len(active_ids) or None, max(active_ids, default=None))
        )

    measures = {"count": running_sum(lit(1)), "last": running_max(col("id"))}
    probes_df = create_df(spark, "probe bigint, key bigint, at timestamp_ntz", probes)
    assert_rows_equal(
        periods.with_active_period_totals(
            probes_df,
            "at",
            create_df(spark, PERIOD_SCHEMA, period_rows),
            ["key"],
            measures,
        ),
        expected,
    )


def test_gaps_and_overlaps_are_detected(spark):
    df = create_df(
        spark,
        PERIOD_SCHEMA,
        [(1, 1, day(1), day(4)), (2, 1, day(3), day(5)), (3, 1, day(6), None)],
    )
    violations_df = find_period_violations(
        df, ["key"], periods.START, periods.END, "id"
    )
    assert_rows_equal(
        violations_df.select("id", "problem"), [(2, "overlap"), (3, "gap")]
    )


def test_amount_is_allocated_across_bridge_members(spark):
    facts_df = create_df(spark, "id bigint, cost double", [(1, 90.0), (2, 5.0)])
    bridge_df = create_df(
        spark, "id bigint, place string", [(1, "X"), (1, "X"), (1, "Y"), (3, "Y")]
    )
    assert_rows_equal(
        allocate(facts_df, col("cost"), bridge_df, "id", ["place"]),
        [("X", 2, 1, 60.0), ("Y", 1, 1, 30.0)],
    )


def test_lower_median_is_exact_across_magnitudes(spark):
    rng = random.Random(5)
    centres = list(enumerate([0, 100, -(10**6), 10**17]))
    rows = [
        (key, Decimal(cents + rng.randrange(-50, 50)) / 100)
        for key, cents in centres
        for _ in range(40 + key)
    ]
    values_df = create_df(
        spark, "key bigint, value decimal(18,2)", [*rows, (0, None), (9, None)]
    )
    medians_df = compute_lower_median(values_df, ["key"], "value", "median")
    assert_rows_equal(
        medians_df,
        [
            (key, median_low(value for row_key, value in rows if row_key == key))
            for key in range(4)
        ],
    )


def test_long_chain_and_hot_link_key_each_form_one_component(spark):
    chain = random.Random(6).sample(range(-20, 60), 80)
    chain_rows = [
        (node, link_key)
        for link_key, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    hot_key_rows = [(node, 1000) for node in range(100, 400)]
    df = create_df(
        spark,
        "member bigint, tie bigint",
        [*chain_rows, *hot_key_rows, (500, None), (501, None)],
    )
    expected = [
        *((node, -20) for node in chain),
        *((node, 100) for node, _ in hot_key_rows),
        (500, 500),
        (501, 501),
    ]
    assert_rows_equal(connected_components(df, "member", ["tie"], "group"), expected)


def test_place_rank_matches_power_iteration(spark, any_tables):
    with database(any_tables) as connection:
        flows = connection.sql(TRIP_FLOWS).fetchall()
    place_index = {
        place: index
        for index, place in enumerate({place for flow in flows for place in flow[:2]})
    }
    num_places = max(len(place_index), 1)
    transitions = np.zeros((num_places, num_places))
    for source, target, trips, _ in flows:
        transitions[place_index[source], place_index[target]] = trips
    transitions[transitions.sum(axis=1) == 0] = 1
    ranks = np.full(num_places, 1 / num_places)
    for _ in range(20):
        ranks = 0.15 / num_places + 0.85 * ranks @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    assert_rows_equal(place_rank(spark, any_tables), zip(place_index, ranks.tolist()))


@pytest.mark.parametrize("busy_fan_out", [0, 4, 1000])
def test_reachability_is_independent_of_fan_out_threshold(spark, busy_fan_out):
    rng = random.Random(7)
    edges_by_hop = [
        {(rng.choice([0, rng.randrange(25)]), rng.randrange(25)) for _ in range(70)}
        for _ in range(3)
    ]
    reachable_pairs = edges_by_hop[0]
    for edges in edges_by_hop[1:]:
        reachable_pairs = {
            (source, dst)
            for source, node in reachable_pairs
            for src, dst in edges
            if node == src
        }
    totals = {
        source: sum(node for src, node in reachable_pairs if src == source)
        for source, _ in reachable_pairs
    }

    first_hop, *remaining_hops = (
        create_df(spark, "a bigint, b bigint", sorted(edges)) for edges in edges_by_hop
    )
    reachable = ReachableNodes.along(first_hop)
    for edges in remaining_hops:
        reachable = reachable.then(edges, busy_fan_out)
    assert_rows_equal(reachable.totals({"total": col("node")}), totals.items())


def test_paths_through_many_high_fan_out_nodes_are_not_enumerated(spark):
    edges_df = spark.range(40_000).selectExpr(
        "id div 2", "if(id % 2 = 0, id div 2 % 300, 300 + id div 2 % 101)"
    )
    reachable = ReachableNodes.along(edges_df).then(
        spark.range(401 * 100).selectExpr("id % 401", "id")
    )
    assert reachable.listed.isEmpty()
    assert_rows_equal(
        reachable.totals({"reached": lit(1)}).groupBy("reached").count(),
        [(200, 20_000)],
    )
