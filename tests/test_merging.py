"""Tests for the cost of merging a batch into a table: file rewrites and file accumulation."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martworks.operators import sieve
from martworks.operators.history import build_scd2_history
from martworks.operators.merging import (
    append_new_rows,
    build_key_range_filter,
    merge_history,
    replace_keys,
    upsert,
)
from martworks.operators.ordered import LARGE_KEY_ROWS_SETTING
from martworks.session import SMALL_BYTES_SETTING
from martworks.sources import table as storage
from martworks.sources.table import KEPT_VERSIONS_SETTING, ROWS_PER_FILE_SETTING, Table
from tests.building import day, create_df
from tests.comparing import assert_rows_equal, assert_df_equal, planned
from tests.shuffles import shuffled_rows, spy_on_scans, spy_on_writes


def create_changes_df(spark, ids, changed):
    schema = "id bigint, value int, changed_dttm timestamp_ntz, record_id bigint"
    return create_df(
        spark, schema, [(key, changed, day(changed), changed) for key in ids]
    )


@pytest.fixture
def table(spark, tmp_path, configure):
    """Create a table of 1,000 keys in ten files, configured to use the large-table code path."""
    configure({ROWS_PER_FILE_SETTING: "100", SMALL_BYTES_SETTING: "0"})
    target = Table(spark, str(tmp_path), sorted_by="id")
    upsert(target, create_changes_df(spark, range(1000), changed=5), ["id"])
    assert len(target.files()) == 10
    return target


@pytest.mark.parametrize(
    ("ids", "rewritten"),
    [([450], 1), (range(950, 1010), 1), ([3, *range(950, 1010)], 2), ([2000], 0)],
)
def test_upsert_rewrites_only_files_with_changed_keys(spark, table, ids, rewritten):
    files_before = set(table.files())
    upsert(table, create_changes_df(spark, ids, changed=6), ["id"])
    assert len(files_before - set(table.files())) == rewritten
    assert_rows_equal(
        table.read().select("id", "value"),
        (dict.fromkeys(range(1000), 5) | dict.fromkeys(ids, 6)).items(),
    )


def test_no_op_batch_writes_no_data_files(spark, table, tmp_path):
    files_before = set(tmp_path.glob("rows-*/**/*"))
    upsert(
        table,
        create_changes_df(spark, [1, 500], changed=5).union(
            create_changes_df(spark, [7, 999], changed=4)
        ),
        ["id"],
        "old news",
    )
    append_new_rows(
        table, create_changes_df(spark, [3], changed=9), ["id"], "known key"
    )
    assert set(tmp_path.glob("rows-*/**/*")) == files_before and table.has_batch(
        "known key"
    )


def test_keys_can_be_removed(spark, table):
    replace_keys(
        table,
        create_changes_df(spark, [], 6),
        ["id"],
        removed=create_changes_df(spark, range(5, 1000), 6),
    )
    assert_rows_equal(table.read().select("id"), [(key,) for key in range(5)])


def test_key_range_filter_covers_all_keys_and_excludes_widest_gaps(spark):
    ids = [None, -(2**63), 2**63 - 1, 0, *range(10**6, 10**6 + 50_000, 500)]
    range_filter = build_key_range_filter(create_changes_df(spark, ids, 1), "id")
    filtered_df = create_changes_df(spark, [*ids, -5, 1, 500_000, 10**7], 1).where(
        range_filter
    )
    assert_rows_equal(filtered_df.select("id"), [(key,) for key in ids[1:]])


def test_timestamp_range_filter_is_time_zone_independent(spark):
    def create_timestamps_df(*timestamps):
        return create_df(spark, "at timestamp_ntz", [(ts,) for ts in timestamps])

    # The first timestamp falls in a DST gap in the test session's time zone.
    keys = [
        datetime(2022, 3, 13, 2, 30, 0, 1),
        datetime(1, 1, 2),
        datetime(9999, 12, 30),
    ]
    filtered_df = create_timestamps_df(*keys, day(400)).where(
        build_key_range_filter(create_timestamps_df(*keys, None), "at")
    )
    assert filtered_df.count() == 3 and filtered_df.where("year(at) = 2023").isEmpty()


def test_repeated_upserts_bound_file_count_and_preserve_files_from_previous_runs(
    spark, tmp_path, configure, monkeypatch
):
    configure({KEPT_VERSIONS_SETTING: "2"})
    monkeypatch.setattr(storage, "_MAX_SMALL_WRITES", 3)
    Table(spark, str(tmp_path), sorted_by="id").append(
        create_changes_df(spark, [0], changed=1)
    )
    storage._made.clear()
    previous_run_paths = set(tmp_path.rglob("*"))

    for key in range(9):
        upsert(
            Table(spark, str(tmp_path)),
            create_changes_df(spark, [key], changed=2),
            ["id"],
        )
        assert (
            len(list(tmp_path.glob("_commits/*.json"))) <= 3
            and len(list(tmp_path.glob("rows-*"))) <= 5
        )
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert_rows_equal(
        Table(spark, str(tmp_path)).read().agg(F.sum("id"), F.min("value")), [(36, 2)]
    )


def test_stale_writer_outside_version_retention_fails(spark, tmp_path, configure):
    configure({KEPT_VERSIONS_SETTING: "1"})
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    stale_writer = Table(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(1))


def test_unchanged_rows_in_rewritten_files_are_not_shuffled(
    spark, table, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "100m",
        }
    )
    shuffled_row_counts = spy_on_writes(monkeypatch, shuffled_rows)
    replace_keys(
        table, create_changes_df(spark, range(0, 1000, 100), changed=6), ["id"]
    )
    assert 0 < sum(shuffled_row_counts) < 150
    assert_rows_equal(
        table.read().select("id", "value"),
        [(key, 5 if key % 100 else 6) for key in range(1000)],
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "100m"


def test_rewritten_file_is_scanned_twice_and_rebuilt_rows_once(
    spark, table, tmp_path_factory, monkeypatch
):
    source = Table(spark, str(tmp_path_factory.mktemp("source")))
    source.replace(create_changes_df(spark, [450], changed=6))
    files_before = set(table.files())
    removed_df = create_changes_df(spark, [450, 451], changed=6)
    count_scans = spy_on_scans(spark, monkeypatch)
    replace_keys(table, source.read(), ["id"], removed=removed_df, rebuilt=True)
    (rewritten_file,) = files_before - set(table.files())
    # Of the other three scans, one reads the rebuilt rows and two read the small staged subset of existing rows.
    assert (count_scans(rewritten_file), count_scans(".parquet")) == (2, 5)


def test_rewrite_preserves_null_keys_duplicates_and_bloom_filter_false_positives(
    spark, tmp_path, configure, monkeypatch
):
    configure({ROWS_PER_FILE_SETTING: "100", SMALL_BYTES_SETTING: "0"})
    # A single-block Bloom filter yields many false positives, both inside and outside the batch's key ranges.
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    ids = [None, None, *range(400), *range(0, 400, 3)]
    changed_ids = [*range(20, 120, 2), *range(330, 380)]
    table = Table(spark, str(tmp_path), sorted_by="id")
    table.replace(create_changes_df(spark, ids, changed=5))
    files_before = set(table.files())
    replace_keys(
        table,
        create_changes_df(spark, changed_ids, changed=6),
        ["id"],
        removed=create_changes_df(spark, [None, 3, 3], changed=6),
    )
    unchanged_rows = [(key, 5) for key in ids if key not in (*changed_ids, 3)]
    assert_rows_equal(
        table.read().select("id", "value"),
        unchanged_rows + [(key, 6) for key in changed_ids],
    )
    assert files_before & set(table.files())


def test_derived_columns_are_computed_after_the_shuffle(spark, tmp_path, monkeypatch):
    plans = spy_on_writes(monkeypatch, planned)
    table = Table(spark, str(tmp_path), sorted_by="id", derived={"code": F.hex("id")})
    table.replace(spark.range(10, 12))
    assert plans[0].index("hex(") < plans[0].index("Exchange")
    assert_rows_equal(table.read(), [(10, "A"), (11, "B")])


def test_incremental_history_merge_matches_full_rebuild_with_skewed_keys(
    spark, tmp_path, configure
):
    configure({SMALL_BYTES_SETTING: "0", LARGE_KEY_ROWS_SETTING: "20"})
    choice = random.Random(1).choice
    timestamps = [None, *map(day, range(6))]
    rows = [
        (choice([0] * 10 + [*range(60)]), choice(timestamps), i, choice([1, 2, None]))
        for i in range(400)
    ]
    schema = "id bigint, changed_dttm timestamp_ntz, record_id bigint, value int"
    history, log = (
        Table(spark, str(tmp_path / name), sorted_by="id")
        for name in ("history", "log")
    )
    for batch in (rows[:250] + rows[:30], rows[200:] + rows[380:]):
        merge_history(
            history,
            log,
            create_df(spark, schema, batch),
            ["id"],
            ["value"],
            ["record_id"],
        )
    assert_rows_equal(log.read(), rows)
    assert_df_equal(
        history.read(),
        build_scd2_history(
            create_df(spark, schema, rows), ["id"], ["value"], ["record_id"]
        ),
    )


def test_large_change_log_is_scanned_once_for_batch_with_duplicates_and_null_keys(
    spark, tmp_path, configure, monkeypatch
):
    configure({SMALL_BYTES_SETTING: "0"})
    history, log = (
        Table(spark, str(tmp_path / name), sorted_by="id")
        for name in ("history", "log")
    )
    merge_history(
        history, log, create_changes_df(spark, range(3), changed=5), ["id"], ["value"]
    )
    count_scans = spy_on_scans(spark, monkeypatch)
    merge_history(
        history,
        log,
        create_changes_df(spark, [1, 1, None], changed=4),
        ["id"],
        ["value"],
    )
    assert count_scans(f"{tmp_path}/log/") == 1
    merge_history(
        history, log, create_changes_df(spark, [], changed=6), ["id"], ["value"]
    )
    assert_rows_equal(
        history.read(),
        [(1, day(4), day(5), 4), *((key, day(5), None, 5) for key in range(3))],
    )
