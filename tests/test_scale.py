"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from martworks.catalogue import QUERIES
from martworks.functions.times import timestamp_literal
from martworks.operators import periods
from martworks.operators.bounded_joins import bounded_lookup
from martworks.operators.constraints import find_key_violations
from martworks.operators.history import build_scd2_history
from martworks.operators.joins import lookup
from martworks.operators.merging import get_affected_rows
from martworks.operators.ordered import ROWS_PER_TASK_SETTING, OrderedRows, running_sum
from martworks.session import SMALL_BYTES_SETTING
from martworks.sources.dataset import Dataset
from tests.comparing import assert_rows_equal, executed_plan, planned

ROW_COUNT = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key and all timestamps within one second."""
    event_time = timestamp_literal(datetime(2022, 1, 1)) + expr(
        "id * INTERVAL 1 MICROSECOND"
    )
    return spark.range(ROW_COUNT, numPartitions=8).withColumns(
        {"key": expr("if(id % 3 = 0, 0, id)"), "at": event_time}
    )


def test_lookup_between_aggregations_uses_skew_join(spark, skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(
        joined_df.groupBy("key").agg(F.max("at"), F.max("count"))
    )


def test_hot_key_burst_is_split_into_balanced_slices(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ordered = OrderedRows.of(skewed, ["key"], ["at"])
    slice_sizes = [
        size for _, size in ordered.sliced.groupBy("_slice").count().collect()
    ]
    assert sum(slice_sizes) == ROW_COUNT / 3 and max(slice_sizes) < sum(slice_sizes) / 5


def test_scd2_history_without_hot_keys_uses_two_shuffles(spark, sample_tables):
    history_df = build_scd2_history(
        Dataset(spark, sample_tables).table("car_feed"), ["car_id"], ["cost_per_hour"]
    )
    assert executed_plan(history_df).count("Exchange hashpartitioning") == 2


def test_concurrent_periods_are_counted_without_pairwise_join(skewed):
    hot_key_df = skewed.where("key = 0")
    periods_df = periods.as_periods(
        hot_key_df.withColumn("end", expr("at + INTERVAL 1 DAY")), "at", "end"
    )
    totals_df = periods.with_active_period_totals(
        hot_key_df, "at", periods_df, ["key"], {"running": running_sum(lit(1))}
    )
    assert totals_df.where("running = id / 3 + 1").count() == ROW_COUNT / 3


def test_short_periods_on_hot_key_overlap_only_adjacent_periods(skewed):
    periods_df = skewed.where("key = 0").withColumn(
        "end", expr("at + INTERVAL 4 MICROSECONDS")
    )
    assert (
        periods.find_self_overlaps(
            periods.as_periods(periods_df, "at", "end"), ["key"], "id"
        ).count()
        == ROW_COUNT / 3 - 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(QUERIES["unpaid_fines_aging"](spark, sample_tables))
    assert (
        "LessThan(load_dttm" in plan
        and "IsNotNull(fine_id)" in plan
        and "fine_reason" not in plan
    )


def test_batch_key_ranges_are_pushed_down_to_target_scan(
    spark, sample_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000", SMALL_BYTES_SETTING: "0"})
    target_df = Dataset(spark, sample_tables).table("door_feed")
    batch_df = spark.range(500_000, 500_004).union(spark.range(5, 6)).toDF("rent_id")
    plan = planned(get_affected_rows(target_df, batch_df, ["rent_id"]))
    assert "And(GreaterThanOrEqual(rent_id,5),LessThanOrEqual(rent_id,5))" in plan
    assert (
        "And(GreaterThanOrEqual(rent_id,500000),LessThanOrEqual(rent_id,500003))"
        in plan
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("geography_rollup", 1, 3),
        ("revenue_rollup", 2, 7),
        ("revenue_by_brand_and_category", 4, 11),
        ("vault_star_reconciliation", 1, 3),
    ],
)
def test_reports_have_expected_scan_and_shuffle_counts(
    spark, sample_tables, configure, name, scans, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = planned(QUERIES[name](spark, sample_tables))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )


def test_hot_key_threshold_is_relative_to_partition_size(spark, configure):
    df = spark.range(600_000).selectExpr("id % 30 AS key", "id")
    assert OrderedRows.of(df, ["key"], ["id"]).sliced is None
    configure({"spark.sql.shuffle.partitions": "40"})
    assert OrderedRows.of(df, ["key"], ["id"]).whole.isEmpty()


def test_top_n_limit_is_applied_before_the_shuffle(spark, sample_tables):
    assert "3, Partial" in executed_plan(
        QUERIES["city_top_products"](spark, sample_tables)
    )


@pytest.mark.parametrize(
    "name",
    [
        "city_price_spread",
        "rent_maintenance_overlaps",
        "fines_to_rentals",
        "missing_price_estimates",
        "rent_billing_audit",
    ],
)
def test_plans_have_no_nested_loop_joins_or_python_udfs(spark, sample_tables, name):
    plan = planned(QUERIES[name](spark, sample_tables))
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "Pandas")
        if operator in plan
    ]


def test_key_check_scales_partitions_with_row_count_and_counts_hot_key(
    skewed, configure
):
    configure({SMALL_BYTES_SETTING: "0", ROWS_PER_TASK_SETTING: "2000"})
    violations_df = find_key_violations(skewed, ["key"])
    assert violations_df.rdd.getNumPartitions() > ROW_COUNT / 3000
    assert_rows_equal(violations_df, [(0, ROW_COUNT // 3, 1, False)])
    assert_rows_equal(
        find_key_violations(skewed, ["key"], identity=["id"]),
        [(0, ROW_COUNT // 3, ROW_COUNT // 3, False)],
    )


@pytest.mark.parametrize("row_cnt", [ROW_COUNT, 4 * ROW_COUNT])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_bounded_lookup_limits_partition_size_regardless_of_row_count_or_skew(
    spark, configure, row_cnt, hot_key
):
    configure({ROWS_PER_TASK_SETTING: "10000"})
    df = spark.range(row_cnt).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    joined_df = bounded_lookup(
        df, spark.range(row_cnt).selectExpr("id AS key", "-id AS value"), "key", "id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == row_cnt and max(partition_sizes) < 20_000


@pytest.mark.parametrize("how", ["left", "inner"])
def test_bounded_lookup_matches_lookup_on_hot_null_missing_and_duplicate_keys(
    spark, configure, small_slices, how
):
    configure({ROWS_PER_TASK_SETTING: "100"})
    df = spark.range(600).selectExpr(
        "id", "int(array(0, 1, -1, NULL, id)[int(id % 5)]) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS value", "nullif(id % 399, 9) AS key")
    joined_df = bounded_lookup(df, lookup_df, "key", "id", how)
    expected_df = lookup(df, lookup_df, ["key"], how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows_equal(joined_df, expected_df.collect())
