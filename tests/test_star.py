"""Tests for star schema loading: incremental loads, batch replays, failure recovery and key repair."""

from __future__ import annotations

from datetime import datetime

import pytest

from martworks.operators.constraints import ConstraintError
from martworks.operators.ordered import ROWS_PER_TASK_SETTING
from martworks.plans.star import find_primary_key_violations, load_star
from martworks.session import SMALL_BYTES_SETTING
from martworks.sources.dataset import Dataset, split_into_batches
from martworks.star import dimensions, doors, fact, model
from martworks.star.reading import JOIN_PATHS, join_dimensions, join_through_bridge
from tests.building import Stopped, day, feed
from tests.comparing import (
    assert_rows_equal,
    assert_df_equal,
    executed_plan,
    get_file_mtimes,
    planned,
)
from tests.shuffles import shuffled_rows, spy_on_writes


@pytest.fixture(scope="module")
def feeds(spark, odd_tables):
    return Dataset(spark, odd_tables).feeds()


@pytest.fixture(scope="module")
def whole_star(spark, feeds, tmp_path_factory):
    return load_star(spark, feeds, str(tmp_path_factory.mktemp("star")), "all")


@pytest.fixture
def star(spark, tmp_path):
    return model.Star(spark, str(tmp_path))


def assert_same_star(star, expected):
    for name in model.PRIMARY_KEYS:
        assert_df_equal(star.table(name).read(), expected.table(name).read())


def test_reordered_interrupted_and_replayed_batches_match_full_load(
    spark, feeds, whole_star, star, stop_before_commit
):
    early_batch, late_batch = split_into_batches(
        feeds, [datetime(2022, 12, 1)]
    ).values()
    load_star(spark, late_batch, star.folder, "late")
    stop_before_commit("dim_car_close")
    with pytest.raises(Stopped):
        load_star(spark, early_batch, star.folder, "early")
    load_star(spark, early_batch, star.folder, "early")
    assert_same_star(star, whole_star)

    files_before_replay = {
        name: star.table(name).files() for name in model.PRIMARY_KEYS
    }
    load_star(spark, late_batch, star.folder, "late again")
    assert {
        name: star.table(name).files() for name in files_before_replay
    } == files_before_replay


def test_restart_skips_committed_tables(
    spark, feeds, whole_star, star, tmp_path, stop_before_commit
):
    stop_before_commit("dim_car")
    with pytest.raises(Stopped):
        load_star(spark, feeds, star.folder, "all")
    mtimes = {
        name: get_file_mtimes(tmp_path / name)
        for name in model.PRIMARY_KEYS
        if star.table(name).exists
    }
    assert model.PRIMARY_KEYS.keys() - mtimes.keys() == {"dim_car", "fct_rent"}

    load_star(spark, feeds, star.folder, "all")
    assert {name: get_file_mtimes(tmp_path / name) for name in mtimes} == mtimes
    assert_same_star(star, whole_star)


def test_duplicate_primary_key_fails_load(spark, feeds, whole_star, star):
    fines_df = whole_star.read("dim_fine")
    star.table("dim_fine").replace(fines_df.union(fines_df), batch="all")
    with pytest.raises(ConstraintError, match="dim_fine"):
        load_star(spark, feeds, star.folder, "all")


def test_facts_have_valid_customer_and_car_keys_and_joins_do_not_fan_out(whole_star):
    fact_df = whole_star.read(model.FACT)
    for dimension in (model.CUSTOMER, model.CAR):
        assert fact_df.join(
            whole_star.table(dimension.name).read(), dimension.key, "left_anti"
        ).isEmpty()
    assert (
        join_dimensions(whole_star, "licence", "maintenance").count() == fact_df.count()
    )


def test_dimension_upsert_applies_nulls_and_ignores_stale_changes(spark, star):
    for version, residence in ((1, "Aston"), (3, None), (2, "Brill")):
        row = {
            "customer_id": 7,
            "residence": residence,
            "changed_dttm": day(version),
            "record_id": version,
        }
        dimensions.load_dimension(
            star, model.CUSTOMER, {"customer_feed": feed(spark, "customer_feed", row)}
        )
    assert_rows_equal(
        star.read("dim_customer").select("customer_id", "residence"), [(7, None)]
    )
    assert_rows_equal(
        star.table("dim_customer").read().select("customer_id"),
        [(7,), (model.UNKNOWN_KEY,)],
    )


def test_merge_moves_rental_and_rewrites_only_affected_partitions(spark, star):
    def make_rental(rent_id, start, changed):
        return {
            "rent_id": rent_id,
            "start_rent_dttm": day(start),
            "changed_dttm": day(changed),
            "record_id": changed,
        }

    table = star.table(model.FACT)
    fact.merge_rentals(
        table,
        feed(
            spark,
            "rent_feed",
            make_rental(1, start=5, changed=5),
            make_rental(2, start=40, changed=41),
        ),
    )
    february_files = table.read({202202}).inputFiles()

    updates_df = feed(
        spark,
        "rent_feed",
        make_rental(1, start=70, changed=80),
        make_rental(2, start=100, changed=40),
    )
    fact.merge_rentals(table, updates_df)
    assert_rows_equal(
        table.read().select("rent_id", "start_rent_dttm"), [(1, day(70)), (2, day(40))]
    )
    assert table.read({202201}).isEmpty()
    assert table.read({202202}).inputFiles() == february_files

    files_after_merge = set(table.read().inputFiles())
    fact.merge_rentals(table, updates_df)
    assert set(table.read().inputFiles()) == files_after_merge


def test_reassigned_maintenance_job_updates_both_cars(spark, star):
    def load_batch(cars, *jobs):
        columns = ("maintenance_id", "car_id", "start_dttm", "changed_dttm")
        maintenance_df = feed(
            spark, "maintenance_feed", *(dict(zip(columns, job)) for job in jobs)
        )
        dimensions.load_cars(
            star,
            {
                "car_feed": feed(spark, "car_feed", *cars),
                "maintenance_feed": maintenance_df,
            },
        )

    load_batch(
        [{"car_id": 1}, {"car_id": 2}], (10, 1, day(1), day(1)), (11, 1, day(2), day(2))
    )
    load_batch([], (11, 2, day(2), day(3)))
    assert_rows_equal(
        star.read("dim_car").select("car_id", "maintenance_id"), [(1, 10), (2, 11)]
    )


def test_key_repair_is_idempotent(spark, star):
    rentals_df = feed(
        spark,
        "rent_feed",
        {"rent_id": 1, "customer_id": 7, "car_id": 8},
        {"rent_id": 2},
    )
    customers_df = feed(spark, "customer_feed", {"customer_id": 7})
    cars_df = feed(spark, "car_feed")
    table = star.table(model.FACT)
    table.replace(
        fact.resolve_keys(
            fact.get_current_rentals(rentals_df), customers_df.limit(0), cars_df
        )
    )

    fact.repair_keys(table, customers_df, cars_df)
    files_after_repair = table.read().inputFiles()
    fact.repair_keys(table, customers_df, cars_df)
    assert table.read().inputFiles() == files_after_repair
    assert_rows_equal(
        table.read().select("rent_id", "customer_id", "car_id"),
        [(1, 7, -1), (2, -1, -1)],
    )


@pytest.mark.parametrize("load", [doors.load_door_dimensions, doors.load_door_bridges])
def test_initial_load_shuffles_each_door_event_once(spark, star, monkeypatch, load):
    events = [
        {
            "rent_id": i // 4,
            "opened_or_closed": ("opened", "closed")[i % 2],
            "record_id": i,
        }
        for i in range(40)
    ]
    shuffled_row_counts = spy_on_writes(monkeypatch, shuffled_rows)
    load(star, feed(spark, "door_feed", *events))
    assert sum(shuffled_row_counts) == len(events)


def test_slicing_skewed_rentals_preserves_periods_and_weights(
    feeds, whole_star, star, small_slices
):
    doors.load_door_dimensions(star, feeds["door_feed"])
    doors.load_door_bridges(star, feeds["door_feed"])
    for spec in model.DOOR_EVENT_SPECS:
        for name in (spec.dimension, spec.bridge):
            assert_df_equal(star.read(name), whole_star.read(name))


def test_primary_key_check_on_large_star_bounds_task_size(whole_star, configure):
    configure({SMALL_BYTES_SETTING: "0"})
    violations_df = find_primary_key_violations(whole_star)
    assert "Exchange hashpartitioning" not in planned(violations_df)
    assert_rows_equal(violations_df, [])


@pytest.mark.parametrize("side", model.DOOR_EVENT_SPECS, ids=lambda side: side.state)
def test_high_row_count_tables_are_not_broadcast_despite_small_files(
    whole_star, configure, side
):
    def join_events():
        return join_through_bridge(
            whole_star, join_dimensions(whole_star, *JOIN_PATHS), side
        )

    expected = join_events().collect()
    configure({ROWS_PER_TASK_SETTING: "40"})
    actual_df = join_events()
    assert "BroadcastHashJoin" not in executed_plan(actual_df)
    assert expected
    assert_rows_equal(actual_df, expected)
