"""Tests for Data Vault loading: incremental loads, batch replays, failure recovery and the derived star schema."""

from __future__ import annotations

import re
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from martworks.operators.constraints import ConstraintError
from martworks.plans import vault as vault_plans
from martworks.plans.star import load_star
from martworks.plans.vault import load_vault, roll_back_deliveries
from martworks.session import SMALL_BYTES_SETTING
from martworks.sources.dataset import Dataset, split_into_batches
from martworks.sources.schemas import AUDIT_COLUMNS
from martworks.sources.table import Table
from martworks.star import model as star_model
from martworks.star.reading import join_dimensions, join_through_bridge
from martworks.vault import model
from martworks.vault.audit import keys_without_hub, count_rule_violations
from martworks.vault.loaders import load_table, load_tables
from martworks.vault.reading import get_link_effectivity
from martworks.vault.to_star import (
    car_dimension,
    door_bridge,
    maintenance_dimension,
    publish_star,
    rentals,
)
from martworks.vault.withdrawals import withdraw
from tests.building import Stopped, day, feed
from tests.comparing import assert_rows_equal, assert_df_equal, get_file_mtimes, planned
from tests.shuffles import spy_on_scans, spy_on_writes


@pytest.fixture(scope="module")
def feeds(spark, odd_tables):
    return Dataset(spark, odd_tables).feeds()


@pytest.fixture(scope="module")
def whole_vault(spark, feeds, tmp_path_factory):
    return load_vault(spark, feeds, str(tmp_path_factory.mktemp("vault")), "all")


@pytest.fixture
def vault(spark, tmp_path):
    return model.Vault(spark, str(tmp_path))


def load(vault, spec, feed_name, *rows):
    load_table(spec, vault, {feed_name: feed(vault.spark, feed_name, *rows)})


def stored_tables(vault):
    versioned_specs = [
        spec
        for spec in model.STORED_TABLES
        if isinstance(spec, model.VersionedSatellite)
    ]
    change_logs = {
        f"log of {spec.name}": vault.change_log(spec) for spec in versioned_specs
    }
    return {spec.name: vault.table(spec) for spec in model.STORED_TABLES} | change_logs


def stored_files(vault):
    return {name: table.files() for name, table in stored_tables(vault).items()}


def assert_same_vault(vault, expected):
    for (name, table), expected_table in zip(
        stored_tables(vault).items(), stored_tables(expected).values()
    ):
        # Audit columns in current-state satellites identify the source batch, so they depend on batch boundaries.
        ignored_columns = AUDIT_COLUMNS if name.endswith("_info") else ()
        assert_df_equal(
            table.read().drop(*ignored_columns),
            expected_table.read().drop(*ignored_columns),
        )


def test_interrupted_and_replayed_batches_match_full_load(
    spark, feeds, whole_vault, vault, tmp_path, stop_before_commit
):
    early_batch, late_batch = split_into_batches(
        feeds, [datetime(2022, 11, 6, 1, 30)]
    ).values()
    load_vault(spark, early_batch, vault.folder, "early")
    failed_specs = (model.CAR, model.DOOR_STATE)
    for spec in failed_specs:
        stop_before_commit(spec.name)
    with pytest.raises(Stopped):
        load_vault(spark, late_batch, vault.folder, "late")

    mtimes = {
        spec.name: get_file_mtimes(tmp_path / spec.name)
        for spec in model.TABLES
        if spec not in failed_specs
    }
    load_vault(spark, late_batch, vault.folder, "late")
    assert {name: get_file_mtimes(tmp_path / name) for name in mtimes} == mtimes

    assert_same_vault(vault, whole_vault)

    files_before_replay = stored_files(vault)
    load_vault(spark, early_batch, vault.folder, "early")
    assert stored_files(vault) == files_before_replay


def test_resumed_rollback_fully_removes_records_and_prevents_reloading_them(
    spark, feeds, whole_vault, tmp_path, stop_before_commit
):
    rollback = model.DeliveryRollback(
        "backfill", datetime(2022, 7, 1), datetime(2023, 3, 1)
    )
    filtered_feeds = {name: df.where(~rollback.covers()) for name, df in feeds.items()}
    expected = load_vault(spark, filtered_feeds, str(tmp_path / "expected"), "all")
    assert (
        expected.read(model.DOOR_STATE).count()
        < whole_vault.read(model.DOOR_STATE).count()
    )

    vault_dir = str(shutil.copytree(whole_vault.folder, tmp_path / "corrected"))
    stop_before_commit(model.CAR_COST.name)
    with pytest.raises(Stopped):
        roll_back_deliveries(spark, feeds, vault_dir, rollback)
    vault = roll_back_deliveries(spark, feeds, vault_dir, rollback)
    assert_same_vault(vault, expected)
    assert all(
        vault.read(spec).where(rollback.covers()).isEmpty() for spec in model.SATELLITES
    )

    files_after_rollback = stored_files(vault)
    roll_back_deliveries(spark, feeds, vault_dir, rollback)
    load_vault(spark, feeds, vault_dir, "everything again")
    assert stored_files(vault) == files_after_rollback


def test_rollback_shares_feed_scans_across_tables(
    spark, feeds, whole_vault, tmp_path, monkeypatch
):
    vault_dir = str(shutil.copytree(whole_vault.folder, tmp_path / "corrected"))
    count_scans = spy_on_scans(spark, monkeypatch)
    roll_back_deliveries(
        spark, feeds, vault_dir, model.DeliveryRollback("backfill", day(1), day(500))
    )
    # One scan for the rolled-back keys, one shared by all satellites and links, and one per hub with multiple feeds.
    assert [
        count_scans(f"/{name}.parquet")
        for name in ("door_feed", "rent_feed", "maintenance_feed")
    ] == [3, 5, 3]


@pytest.mark.parametrize("small_bytes", ["0", "16000000"])
def test_rollback_handles_null_keys_and_duplicates_and_preserves_other_links(
    spark, vault, configure, small_bytes
):
    configure({SMALL_BYTES_SETTING: small_bytes})

    def make_rent_feed(*records):
        columns = ("record_id", "rent_id", "car_id", "source_id")
        rows = (
            {**dict(zip(columns, record)), "changed_dttm": day(record[0])}
            for record in records
        )
        return {"rent_feed": feed(spark, "rent_feed", *rows)}

    good_rows = [
        (2, 1, 8, "app"),
        (2, 1, 8, "app"),
        (5, None, 7, "app"),
        (6, 3, None, "app"),
    ]
    bad_rows = [
        (3, 1, 9, "bad"),
        (3, 1, 9, "bad"),
        (4, 2, 9, "bad"),
        (7, None, 7, "bad"),
        (8, 3, None, "bad"),
    ]
    late_row = (1, 1, 8, "app")
    specs = [model.RENT_CAR, model.RENT_CAR.history, model.RENT_INFO]
    load_tables(vault, specs, make_rent_feed(*good_rows, *bad_rows))
    load_tables(vault, specs, make_rent_feed(late_row))

    for source_id in ("absent", "bad"):
        withdraw(
            vault,
            make_rent_feed(*good_rows, *bad_rows, late_row),
            model.DeliveryRollback(source_id, day(1), day(9)),
        )
    assert_rows_equal(
        vault.read(model.RENT_CAR).select("rent_id", "car_id", "load_dttm"),
        [(1, 8, day(2))],
    )
    assert_rows_equal(
        get_link_effectivity(vault, model.RENT_CAR), [(1, 8, day(1), None)]
    )
    assert_rows_equal(
        vault.read(model.RENT_INFO).select("rent_id", "record_id"), [(1, 2), (3, 6)]
    )
    assert_rows_equal(
        vault.change_log(model.RENT_CAR.history).read().select("record_id"),
        [(1,), (2,), (6,)],
    )


def test_audit_counts_violations_per_rule(spark, whole_vault, tmp_path):
    vault = model.Vault(
        spark, str(shutil.copytree(whole_vault.folder, tmp_path / "damaged"))
    )
    single_car_rent_id = (
        vault.read(model.RENT_CAR)
        .groupBy("rent_id")
        .count()
        .where("count = 1")
        .first()
        .rent_id
    )
    predicates = {
        model.CAR: "true",
        model.CUSTOMER_INFO: "true",
        model.RENT_CAR: f"rent_id = {single_car_rent_id}",
    }
    for spec, predicate in predicates.items():
        vault.table(spec).append(vault.read(spec).where(predicate).limit(1))

    def corrupt_valid_to(spec, condition, valid_to_expr):
        df = vault.read(spec)
        record_id = df.where(condition).first().record_id
        valid_to = expr(f"if(record_id = {record_id}, {valid_to_expr}, valid_to_dttm)")
        vault.table(spec).replace(df.withColumn("valid_to_dttm", valid_to))

    exceeds_one_second = "valid_to_dttm > valid_from_dttm + INTERVAL 1 SECOND"
    corrupt_valid_to(
        model.CAR_COST, exceeds_one_second, "valid_to_dttm - INTERVAL 1 MICROSECOND"
    )
    corrupt_valid_to(
        model.DOOR_STATE, exceeds_one_second, "valid_to_dttm + INTERVAL 1 MICROSECOND"
    )
    corrupt_valid_to(
        model.CUSTOMER_ACTIVITY,
        "valid_to_dttm IS NULL",
        "valid_from_dttm + INTERVAL 1 DAY",
    )

    baseline, actual = (
        {row[:2]: row[2] for row in count_rule_violations(v).collect()}
        for v in (whole_vault, vault)
    )
    assert {
        key: count - baseline[key]
        for key, count in actual.items()
        if count != baseline[key]
    } == {
        ("primary_key", "h_car"): 1,
        ("primary_key", "s_customer_info"): 1,
        ("exactly_one", "s_customer_info"): 1,
        ("primary_key", "l_rent_car"): 1,
        ("exactly_one", "l_rent_car"): 1,
        ("seamless", "s_car_cost"): 1,
        ("seamless", "s_rent_is_car_opened"): 1,
        ("one_open_version", "s_customer_isactive"): 1,
    }


def test_late_correction_and_reversal_create_three_effectivity_periods(vault):
    for batch in ([(8, 1), (8, 3)], [(9, 2)]):
        rows = (
            {"rent_id": 1, "car_id": car_id, "changed_dttm": day(seq), "record_id": seq}
            for car_id, seq in batch
        )
        load(vault, model.RENT_CAR.history, "rent_feed", *rows)
    expected = [(1, 8, day(1), day(2)), (1, 9, day(2), day(3)), (1, 8, day(3), None)]
    assert_rows_equal(get_link_effectivity(vault, model.RENT_CAR), expected)


def test_licence_renewal_or_removal_end_dates_previous_link(vault):
    for changed_at, pairs in (
        (day(1), [(7, 70), (8, 80)]),
        (day(5), [(7, 71), (8, None)]),
    ):
        rows = (
            {"customer_id": customer, "licence_id": licence, "changed_dttm": changed_at}
            for customer, licence in pairs
        )
        load(vault, model.CUSTOMER_LICENCE.history, "customer_feed", *rows)
    expected = [(7, 70, day(1), day(5)), (7, 71, day(5), None), (8, 80, day(1), day(5))]
    assert_rows_equal(get_link_effectivity(vault, model.CUSTOMER_LICENCE), expected)


def test_missing_hub_key_fails_load(spark, feeds, whole_vault, vault):
    vault.table(model.CAR).replace(
        whole_vault.read(model.CAR).where("car_id != 1"), batch="all"
    )
    with pytest.raises(ConstraintError, match="car_sk"):
        load_vault(spark, feeds, vault.folder, "all")


def test_initial_load_is_validated_without_rescanning_feeds(
    spark, feeds, whole_vault, vault, monkeypatch
):
    def load_with_missing_car(*_):
        shutil.copytree(whole_vault.folder, vault.folder, dirs_exist_ok=True)
        vault.table(model.CAR).replace(whole_vault.read(model.CAR).where("car_id != 1"))

    monkeypatch.setattr(vault_plans, "load_tables", load_with_missing_car)
    count_scans = spy_on_scans(spark, monkeypatch)
    with pytest.raises(ConstraintError, match="car_sk"):
        load_vault(spark, feeds, vault.folder, "all")
    assert count_scans("_feed.parquet") == 0


def test_incremental_load_scans_each_feed_once(
    spark, feeds, whole_vault, vault, monkeypatch
):
    early_batch, late_batch = split_into_batches(feeds, [day(300)]).values()
    load_vault(spark, early_batch, vault.folder, "early", verify=False)
    count_scans = spy_on_scans(spark, monkeypatch)
    load_vault(spark, late_batch, vault.folder, "late")
    assert {name: count_scans(f"/{name}.parquet") for name in feeds} == dict.fromkeys(
        feeds, 1
    )
    assert_same_vault(vault, whole_vault)


def test_empty_batch_in_separate_files_is_not_materialized(
    spark, whole_vault, empty_tables, tmp_path, monkeypatch
):
    vault_dir = str(shutil.copytree(whole_vault.folder, tmp_path / "vault"))
    empty_feeds = Dataset(spark, empty_tables).feeds()
    written_columns = spy_on_writes(monkeypatch, lambda df: df.columns)
    assert stored_files(
        load_vault(spark, empty_feeds, vault_dir, "nothing")
    ) == stored_files(whole_vault)
    assert not [
        name for name, df in empty_feeds.items() if df.columns in written_columns
    ]


def test_every_table_has_surrogate_keys_and_audit_columns(whole_vault):
    assert len(model.TABLES) == 18
    for spec in model.TABLES:
        hubs = [spec] if isinstance(spec, model.Hub) else spec.hubs
        assert {*(hub.sk for hub in hubs), *AUDIT_COLUMNS} <= set(
            whole_vault.read(spec).columns
        )


def test_hub_is_append_only_and_keeps_first_load_timestamp(vault):
    load(
        vault,
        model.CAR,
        "car_feed",
        *({"car_id": car_id, "load_dttm": day(1)} for car_id in (1, 1, 2)),
    )
    initial_files = set(vault.read(model.CAR).inputFiles())
    load(
        vault,
        model.CAR,
        "rent_feed",
        *({"car_id": car_id, "load_dttm": day(2)} for car_id in (2, 3, None)),
    )
    assert_rows_equal(
        vault.read(model.CAR).select("car_id", "load_dttm"),
        [(1, day(1)), (2, day(1)), (3, day(2))],
    )
    assert initial_files < set(vault.read(model.CAR).inputFiles())


def test_large_link_load_aggregates_once_despite_null_keys_and_duplicates(
    vault, configure, monkeypatch
):
    configure({SMALL_BYTES_SETTING: "0"})
    load(vault, model.RENT_CAR, "rent_feed", {"rent_id": 1, "car_id": 8})
    plans = spy_on_writes(monkeypatch, planned)
    pairs = [(1, 8), (1, 9), (1, 9), (2, None), (None, 8)]
    load(
        vault,
        model.RENT_CAR,
        "rent_feed",
        *({"rent_id": rent_id, "car_id": car_id} for rent_id, car_id in pairs),
    )
    # A single aggregation appears twice in the plan: as a partial and a final aggregate.
    assert [
        plan.count("Aggregate(key=[rent_id") + plan.count("Aggregate(keys=[rent_id")
        for plan in plans
    ] == [2]
    assert_rows_equal(
        vault.read(model.RENT_CAR).select("rent_id", "car_id"), [(1, 8), (1, 9)]
    )


def test_unchanged_record_preserves_audit_columns_and_supersedes_older_changes(vault):
    for version, residence in ((1, "Aston"), (3, "Aston"), (2, "Brill")):
        row = {
            "customer_id": 7,
            "residence": residence,
            "changed_dttm": day(version),
            "record_id": version,
        }
        load(vault, model.CUSTOMER_INFO, "customer_feed", row)
    assert_rows_equal(
        vault.read(model.CUSTOMER_INFO).select("residence", "load_dttm"),
        [("Aston", day(1))],
    )


def test_late_unpaid_record_does_not_overwrite_paid_status(vault):
    for version, is_paid in ((1, False), (3, True), (2, False)):
        change = {
            "is_paid": is_paid,
            "changed_dttm": day(version),
            "record_id": version,
        }
        load(
            vault,
            model.CUSTOMER_FINE,
            "fine_feed",
            {"customer_id": 7, "fixed_dttm": day(0), **change},
        )
    assert_rows_equal(vault.read(model.CUSTOMER_FINE).select("is_paid"), [(True,)])


def test_derived_dimensions_match_direct_load_on_shared_attributes(
    spark, feeds, whole_vault, tmp_path
):
    derived_star = star_model.Star(spark, str(tmp_path / "derived"))
    publish_star(whole_vault, derived_star, at=datetime(2030, 1, 1))
    loaded_star = load_star(spark, feeds, str(tmp_path / "loaded"), "all", verify=False)
    for name in star_model.PRIMARY_KEYS:
        assert sorted(derived_star.read(name).dtypes) == sorted(
            loaded_star.read(name).dtypes
        )

    star_only_cols = ("is_available", "maintenance_type")
    for name in ("dim_customer", "dim_licence", "dim_car", "dim_maintenance"):
        assert_df_equal(
            derived_star.read(name).drop(*star_only_cols),
            loaded_star.read(name).drop(*star_only_cols),
        )
    assert derived_star.read("dim_car").where("is_available IS NOT NULL").isEmpty()

    opened_df = join_dimensions(derived_star, "licence").where("car_open IS NOT NULL")
    total_weight_df = join_through_bridge(
        derived_star, opened_df, star_model.OPENINGS
    ).agg(F.sum("weight"))
    assert_rows_equal(total_weight_df, [(float(opened_df.count()),)])


def test_publish_star_does_not_shuffle_hash_keys_or_door_states(
    spark, whole_vault, tmp_path, configure, monkeypatch
):
    expected_df = rentals(whole_vault)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", SMALL_BYTES_SETTING: "0"})
    writes = spy_on_writes(monkeypatch, lambda df: (df.columns, planned(df)))
    star = star_model.Star(spark, str(tmp_path))
    publish_star(whole_vault, star, at=datetime(2030, 1, 1))
    assert not [plan for _, plan in writes if "hashpartitioning(rent_sk" in plan]
    assert [
        "Exchange" in plan
        for columns, plan in writes
        if {"rent_id", "place"} <= set(columns)
    ] == [False, False]
    assert_df_equal(star.read(star_model.FACT), expected_df)


def test_car_dimension_and_bridges_reuse_stored_dimensions(
    spark, whole_vault, tmp_path, monkeypatch
):
    star = star_model.Star(spark, str(tmp_path))
    as_of = datetime(2030, 1, 1)
    count_scans = spy_on_scans(spark, monkeypatch)
    publish_star(whole_vault, star, as_of)
    # The door state satellite is scanned once for each of its two dimensions and once for the fact table.
    assert [
        count_scans(f"/{spec.name}/")
        for spec in (model.DOOR_STATE, model.MAINTENANCE_INFO)
    ] == [3, 1]
    assert_df_equal(
        star.table(star_model.CAR.name).read(), car_dimension(whole_vault, as_of)
    )
    for door_spec in star_model.DOOR_EVENT_SPECS:
        assert_df_equal(
            star.read(door_spec.bridge), door_bridge(whole_vault, door_spec)
        )


def test_car_dimension_ignores_stale_maintenance_from_another_vault(
    spark, whole_vault, vault, tmp_path_factory
):
    star = star_model.Star(spark, str(tmp_path_factory.mktemp("star")))
    as_of = datetime(2030, 1, 1)
    star.table(star_model.MAINTENANCE.name).replace(maintenance_dimension(whole_vault))
    car_id = (
        star.read(star_model.MAINTENANCE.name)
        .dropna(subset=["car_id", "start_dttm"])
        .first()
        .car_id
    )
    cars_df = feed(
        spark, "car_feed", *({"car_id": key} for key in (car_id, car_id, None))
    )
    load_tables(
        vault, [model.CAR, model.CAR_INFO, model.CAR_COST], {"car_feed": cars_df}
    )
    publish_star(vault, star, as_of)
    assert_rows_equal(
        star.read(star_model.CAR.name).select("car_id", "maintenance_id"),
        [(car_id, None)],
    )


def test_orphan_key_check_shuffles_only_when_candidates_exist(
    spark, whole_vault, tmp_path
):
    assert "Exchange" not in planned(keys_without_hub(whole_vault))

    vault = model.Vault(
        spark, str(shutil.copytree(whole_vault.folder, tmp_path / "damaged"))
    )
    # Inject a synthetic corrupt surrogate key. The row's business key still exists in the hub.
    corrupt_df = (
        vault.read(model.CAR_INFO).limit(1).withColumn("car_sk", lit("corrupt"))
    )
    Table(spark, f"{vault.folder}/{model.CAR_INFO.name}").append(corrupt_df)
    assert_rows_equal(keys_without_hub(vault), [("s_car_info", "car_sk", "corrupt", 1)])


def test_audit_of_large_vault_bounds_task_size_for_key_counts(whole_vault, configure):
    configure({SMALL_BYTES_SETTING: "0"})
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", planned(count_rule_violations(whole_vault))
    )
    # Apart from the per-table totals, only the sorts of the three history tables rely on Spark's partition sizing.
    assert sorted(key for key in shuffle_keys if key != "table_name") == [
        "car_id",
        "customer_id",
        "rent_id",
    ]
