"""Tests for streaming jobs: incremental file ingestion, restarts and recovery from mid-batch failures."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from martworks.sources import sql
from martworks.sources.table import Table
from martworks.streaming import marts, pickups, rentals
from martworks.streaming.runner import StreamConfig
from tests.building import day, feed
from tests.comparing import assert_rows_equal


class StreamingJobHarness:
    """Run a streaming job against its own landing and output directories."""

    def __init__(self, spark, folder, job, *inputs):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.inputs = inputs
        for name in inputs:
            (folder / name).mkdir()

    def land(self, name, *rows):
        feed(self.spark, name, *rows).coalesce(1).write.parquet(
            str(self.folder / name), mode="append"
        )

    def land_text(self, name, text):
        landing_dir = self.folder / name
        (landing_dir / f"{len(list(landing_dir.iterdir()))}.txt").write_text(text)

    def start(self):
        return self.job(
            self.spark,
            **{name: str(self.folder / name) for name in (*self.inputs, "output")},
        )

    def run(self):
        query = self.start()
        query.awaitTermination()
        return query

    def run_killed_and_again(self):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            self.run()
        self.run()

    def read(self, table_name):
        return Table(self.spark, str(self.folder / "output" / table_name)).read()


@pytest.fixture
def site(spark, tmp_path):
    return partial(StreamingJobHarness, spark, tmp_path)


def make_door_event(record_id, state, changed_at, **overrides):
    return {
        "record_id": record_id,
        "rent_id": 1,
        "opened_or_closed": state,
        "changed_dttm": changed_at,
        **overrides,
    }


def test_price_stats_round_once_and_do_not_reprocess_files(site, stop_before_commit):
    job = site(
        partial(marts.follow_price_stats, pace=StreamConfig(files_per_batch=1)),
        "prices",
        "watchlist",
    )
    job.land_text("watchlist", "10\n10\n20\n")
    job.land_text("prices", "1;10;0,01\n1;10;0,02\n1;30;5\n")
    job.land_text("prices", "1;20;n/a\n")
    assert len(job.run().recentProgress) == 2

    job.land_text("prices", "2;10;0,01\n")
    stop_before_commit("price_stats")
    job.run_killed_and_again()
    expected_prices = [Decimal("0.02"), Decimal("0.01"), Decimal("0.01")]
    assert_rows_equal(
        job.read("price_stats"), [(10, 3, *expected_prices), (20, 0, None, None, None)]
    )
    assert sum(progress.numInputRows for progress in job.run().recentProgress) == 0


def test_demographics_accumulate_and_reflect_updated_city_mapping(site):
    job = site(
        partial(marts.follow_city_demographics, as_of=date(2023, 3, 1)),
        "people",
        "city_map",
        "cities",
    )
    job.land_text("cities", "Aston;1\n")
    job.land_text("city_map", "101\t1\n")
    job.land_text("people", "1\t\t0\t1\t\t101\t\n2\t\t0\t2\t\t102\t\n")
    job.run()
    assert_rows_equal(job.read("city_demographics"), [("Aston", 1, 53, 1, 0, 1.0, 0.0)])

    job.land_text("city_map", "102\t1\n")
    job.land_text("people", "3\t\t\t2\t\t101\t\n")
    job.run()
    assert_rows_equal(job.read("city_demographics"), [("Aston", 2, 53, 1, 2, 0.5, 1.0)])


def test_late_start_event_does_not_reopen_closed_rental(site, stop_before_commit):
    job = site(rentals.follow_rentals, "rent_feed")
    job.land(
        "rent_feed",
        {"record_id": 2, "rent_id": 1, "end_rent_dttm": day(2), "changed_dttm": day(2)},
    )
    job.run()
    job.land(
        "rent_feed", {"record_id": 1, "rent_id": 1}, {"record_id": 3, "rent_id": 2}
    )
    stop_before_commit("rentals")
    job.run_killed_and_again()
    assert_rows_equal(
        job.read("rentals").select("rent_id", "end_rent_dttm"), [(1, day(2)), (2, None)]
    )


def test_batch_name_combines_query_id_and_batch_id(site):
    job = site(rentals.follow_rentals, "rent_feed")
    job.land("rent_feed", {"rent_id": 1})
    query_id = job.run().id
    assert Table(job.spark, str(job.folder / "output/rentals")).has_batch(
        f"{query_id}/0"
    )


def test_restart_between_vault_table_commits_creates_no_duplicates(
    site, stop_before_commit
):
    job = site(rentals.follow_rent_links, "rent_feed")
    job.land("rent_feed", {"record_id": 1, "rent_id": 1, "car_id": 8, "customer_id": 7})
    stop_before_commit("l_rent_car")
    job.run_killed_and_again()
    job.land(
        "rent_feed",
        *(
            {"record_id": car, "rent_id": 1, "car_id": car, "load_dttm": day(300)}
            for car in (8, 9)
        ),
    )
    job.run()
    assert_rows_equal(
        job.read("l_rent_car").select("car_id", "load_dttm"),
        [(8, day(1)), (9, day(300))],
    )
    assert [
        job.read(name).count()
        for name in ("h_rent", "h_car", "h_customer", "l_rent_customer")
    ] == [1, 2, 1, 1]


def test_pickups_match_in_any_arrival_order_and_across_month_boundary(
    site, stop_before_commit
):
    job = site(pickups.follow_pickups, "rent_feed", "door_feed")
    start = day(32) - timedelta(minutes=5)

    def make_open_event(rent_id, minutes):
        return make_door_event(
            100 * rent_id + minutes,
            "opened",
            start + timedelta(minutes=minutes),
            rent_id=rent_id,
        )

    def make_rental(rent_id):
        return {
            "record_id": rent_id,
            "rent_id": rent_id,
            "start_rent_dttm": start,
            "changed_dttm": start,
        }

    job.land("rent_feed", make_rental(1), make_rental(3))
    job.land("door_feed", make_open_event(2, 10), make_open_event(3, 15))
    job.run()
    assert_rows_equal(job.read("pickups"), [(1, start, None), (3, start, None)])

    job.land("door_feed", make_open_event(1, 14), make_open_event(1, 6))
    stop_before_commit("pickups")
    job.run_killed_and_again()
    job.land("rent_feed", make_rental(2))
    job.run()
    expected = [
        (1, start, start + timedelta(minutes=6)),
        (2, start, start + timedelta(minutes=10)),
        (3, start, None),
    ]
    assert_rows_equal(job.read("pickups"), expected)

    job.land("door_feed", make_door_event(7, "opened", day(10)))
    job.run()
    assert_rows_equal(job.read("pickups"), expected)
