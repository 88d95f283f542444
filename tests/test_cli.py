"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from martworks.cli import COMMANDS, main
from martworks.reports.sql import TRIP_FLOWS
from martworks.sources.table import Table
from tests.building import feed
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("command", COMMANDS)
def test_command_reports_missing_required_options(command, capsys):
    with pytest.raises(SystemExit):
        main([command])
    assert "the following arguments are required: --" in capsys.readouterr().err


def test_query_writes_parquet_output(spark, odd_tables, tmp_path):
    output_path = str(tmp_path / "flows")
    main(
        [
            "query",
            "--name",
            "trip_flows",
            "--tables",
            odd_tables,
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(spark.read.parquet(output_path), TRIP_FLOWS, odd_tables)


def test_load_rejects_output_path_inside_feeds_directory(spark, odd_tables):
    with pytest.raises(ValueError, match="overlaps"):
        main(
            [
                "load-vault",
                "--feeds",
                odd_tables,
                "--output",
                f"{odd_tables}/vault",
                "--batch",
                "all",
            ]
        )


def test_old_paths_are_listed_as_unused_after_compaction(spark, tmp_path, capsys):
    for _ in range(2):
        Table(spark, str(tmp_path)).append(spark.range(3))
    old_paths = sorted(
        str(path)
        for pattern in ("_commits/*.json", "rows-*")
        for path in tmp_path.glob(pattern)
    )
    main(["compact", f"--table={tmp_path}"])
    main(["unused-paths", f"--table={tmp_path}"])
    assert capsys.readouterr().out.splitlines() == old_paths
    assert Table(spark, str(tmp_path)).read().count() == 6


def test_stream_processes_available_files_and_terminates(spark, tmp_path):
    feed(spark, "rent_feed", {"rent_id": 1}).coalesce(1).write.parquet(
        str(tmp_path / "landing")
    )
    main(
        [
            "follow-rentals",
            f"--rent-feed={tmp_path}/landing",
            f"--output={tmp_path}/output",
            "--files-per-batch=5",
        ]
    )
    assert Table(spark, f"{tmp_path}/output/rentals").read().count() == 1
