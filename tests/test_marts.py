"""End-to-end tests for the three marts, from text inputs to published files, with hand-computed expected results."""

from __future__ import annotations

from dataclasses import asdict, replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from martworks.cli import main
from martworks.marts import jobs, stages
from martworks.plans.marts import (
    MARTS,
    MartInputs,
    publish_marts_at_once,
    refresh_marts,
)
from martworks.sources.delimited import EXPORT_FILE
from tests.building import create_df
from tests.comparing import assert_rows_equal, get_file_mtimes

AS_OF = date(2023, 3, 1)
PEOPLE = [
    (-3653, 1, 101),
    (0, 2, 102),
    (11016, 2, 201),
    (10956, 2, 201),
    ("", 1, 201),
    (7305, 1, 301),
    (5000, 1, 401),
    (6000, 1, 501),
    (7000, 0, 501),
    (-1, 2, 999),
]
INPUT_LINES = {
    "cities": "Aston;1 Brill;2 Corby;3 Дон;4 Ely;5",
    "products": "bread;10 milk;20 tea;30 salt;40",
    "watchlist": "10 20 20 30",
    "prices": "1;10;30,00 1;20;80,50 1;30;80,50 2;10;20,00 2;20;60,00 2;30;100,01 "
    "3;10;10,00 3;20;50,00 3;40;999,00 4;10;40,00 4;20; 5;10;26,00 5;30;n/a",
    "city_map": "101\t1 102\t1 201\t2 301\t3 401\t4 501\t5",
    "people": " ".join(
        f"\t\t{birth_day}\t{gender}\t\t{location}\t"
        for birth_day, gender, location in PEOPLE
    ),
}
EXPECTED_EXPORTS = {
    "price_stats": [
        "product_id;max_price;avg_price;min_price",
        "10;40.00;25.20;10.00",
        "20;80.50;63.50;50.00",
        "30;100.01;90.26;80.50",
    ],
    "city_demographics": [
        "city_name;user_cnt;age_avg;men_cnt;women_cnt;men_share;women_share",
        "Aston;2;58;1;1;0.5;0.5",
        "Brill;2;23;1;2;0.5;1.0",
        "Ely;2;35;1;0;0.5;0.0",
        "Дон;1;39;1;0;1.0;0.0",
    ],
    "city_price_spread": [
        "city_name;most_expensive_product_name;cheapest_product_name;price_difference",
        "Aston;tea;bread;50.50",
        "Brill;tea;bread;80.01",
        "Дон;bread;bread;0.00",
    ],
}


@pytest.fixture
def inputs(tmp_path) -> MartInputs:
    for name, lines in INPUT_LINES.items():
        (tmp_path / name).write_text(lines.replace(" ", "\n"), encoding="utf-8")
    return MartInputs(**{name: str(tmp_path / name) for name in INPUT_LINES})


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "marts"


def read_exports(output):
    return {
        name: (output / name / EXPORT_FILE).read_text(encoding="utf-8").splitlines()
        for name in MARTS
    }


def refresh(spark, inputs, output, as_of=AS_OF, force=False):
    return " ".join(
        refresh_marts(
            spark, inputs=inputs, as_of=as_of, output=str(output), force=force
        ).values()
    )


def test_cli_publishes_expected_exports(spark, inputs, output, capsys):
    path_args = [
        f"--{name.replace('_', '-')}={path}" for name, path in asdict(inputs).items()
    ]
    main(["refresh-marts", *path_args, "--as-of=2023-03-01", f"--output={output}"])
    assert read_exports(output) == EXPECTED_EXPORTS
    assert capsys.readouterr().out.splitlines() == [f"{name}: built" for name in MARTS]


def test_in_memory_pipeline_publishes_expected_exports(spark, inputs, output):
    marts = publish_marts_at_once(spark, inputs=inputs, as_of=AS_OF, output=str(output))
    assert read_exports(output) == EXPECTED_EXPORTS
    assert marts["city_price_spread"].first() == (
        "Aston",
        "tea",
        "bread",
        Decimal("50.50"),
    )


def test_refresh_resumes_after_failure_and_is_idempotent(spark, inputs, output):
    with pytest.raises(AnalysisException):
        refresh(spark, replace(inputs, people=f"{inputs.people}-missing"), output)
    (output / "city_demographics").mkdir()
    (output / "city_demographics" / EXPORT_FILE).write_text("city_name;user")
    price_stats_mtimes = get_file_mtimes(output / "price_stats")
    assert refresh(spark, inputs, output) == "reused built built"
    assert get_file_mtimes(output / "price_stats") == price_stats_mtimes

    output_mtimes = get_file_mtimes(output)
    assert refresh(spark, inputs, output) == "reused reused reused"
    assert get_file_mtimes(output) == output_mtimes


def test_stale_and_corrupt_marts_are_rebuilt(spark, inputs, output):
    later_as_of = date(2024, 3, 1)
    refresh(spark, inputs, output)
    assert refresh(spark, inputs, output, as_of=later_as_of) == "reused built built"

    (output / "city_price_spread" / EXPORT_FILE).write_text("city_name;most")
    assert refresh(spark, inputs, output, as_of=later_as_of) == "reused reused built"

    jobs.publish_price_stats(
        spark,
        prices=inputs.prices,
        watchlist=inputs.watchlist,
        output=f"{output}/price_stats",
    )
    assert refresh(spark, inputs, output, as_of=later_as_of) == "reused built built"
    assert (
        refresh(spark, inputs, output, as_of=later_as_of, force=True)
        == "built built built"
    )


def test_jobs_reject_output_paths_that_overlap_inputs(spark, inputs, output, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    paths = {
        name: getattr(inputs, name)
        for name in ("cities", "prices", "watchlist", "products")
    }
    with pytest.raises(ValueError, match="overlaps"):
        jobs.publish_city_price_spread(
            spark, demographics=str(output), **paths, output=inputs.watchlist
        )
    with pytest.raises(ValueError, match="overlaps"):
        refresh(
            spark,
            replace(inputs, products=str(output / "price_stats" / "products.csv")),
            output,
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def build_price_cells(spark, *prices):
    prices_df = create_df(
        spark, "city_id bigint, product_id bigint, price decimal(18,2)", prices
    )
    return stages.price_cells(prices_df, prices_df)


def test_price_equal_to_rounded_mean_is_not_above_average(spark):
    cells_df = build_price_cells(
        spark, (1, 10, Decimal("0.10")), (2, 10, Decimal("0.11"))
    )
    assert_rows_equal(
        stages.above_average_cities(cells_df, stages.price_stats(cells_df)), []
    )


def test_product_with_null_name_counts_toward_price_spread(spark):
    selected_cities_df = stages.find_cities_by_name(
        create_df(spark, "city_name string", [("Aston",), ("Brill",)]),
        create_df(
            spark,
            "city string, city_id bigint",
            [("Aston", 1), ("Aston", 2), ("Brill", 3)],
        ),
    )
    spread_df = stages.city_price_spread(
        selected_cities_df,
        build_price_cells(spark, (1, 10, 9), (2, 20, 2), (2, 10, 2), (3, 10, 5)),
        create_df(
            spark, "product string, product_id bigint", [(None, 10), ("milk", 20)]
        ),
    )
    assert_rows_equal(spread_df, [("Aston", None, "milk", Decimal("7.00"))])


def test_duplicate_crosswalk_rows_fan_out_and_null_birth_dates_give_null_shares(spark):
    people_df = create_df(
        spark,
        "birth_day int, gender int, location_id bigint",
        [(0, 1, 101), (None, 2, 201)],
    )
    demographics_df = stages.city_demographics(
        stages.location_totals(people_df),
        create_df(
            spark, "location_id bigint, city_id bigint", [(101, 1), (101, 1), (201, 2)]
        ),
        create_df(spark, "city string, city_id bigint", [("Aston", 1), ("Brill", 2)]),
        AS_OF,
    )
    assert_rows_equal(
        demographics_df,
        [("Aston", 2, 53, 2, 0, 1.0, 0.0), ("Brill", 0, None, 0, 1, None, None)],
    )
