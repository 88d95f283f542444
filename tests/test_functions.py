"""Tests for column expressions. All malformed numbers are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from martworks.functions import arithmetic, times
from martworks.functions.hashing import fingerprint, surrogate_key
from martworks.functions.parsing import parse_sql
from tests.building import create_df

PRICES = {
    "12,5": "12.50",
    "12.50": "12.50",
    " -3,1 ": "-3.10",
    "0,125": "0.13",
    "-0,125": "-0.13",
    "0,00499999999999999999999999999999999999999999": "0.00",
    "+,5": "0.50",
    "7,": "7.00",
    "1e2": "100.00",
    "1,25E-1": "0.13",
    "0e50": "0.00",
    "1e-999999999": "0.00",
    "9999999999999999,994": "9999999999999999.99",
}
UNPARSEABLE_PRICES = [
    "",
    " ",
    ",",
    "NaN",
    "1 234,5",
    "1,234,5",
    "5 rub",
    "1e",
    "1d",
    "٣",
    "\t5",
    "5\n",
]
OVERSIZED_PRICES = ["9999999999999999,995", "1e16", "1e999999999"]


def parse_texts(spark, texts, data_type):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.selectExpr("text", parse_sql("text", data_type)).collect())


def test_prices_are_rounded_half_up_to_cents(spark):
    assert parse_texts(spark, PRICES, arithmetic.MONEY) == {
        text: Decimal(value) for text, value in PRICES.items()
    }


def test_invalid_prices_parse_to_null(spark):
    texts = [*UNPARSEABLE_PRICES, *OVERSIZED_PRICES, None]
    assert parse_texts(spark, texts, arithmetic.MONEY) == dict.fromkeys(texts)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_accepts_only_signed_ascii_digits_in_range(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {" 7 ": 7, "02": 2, "+5": 5, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "1.0", "1e2", "\\N", "x", "", "٣", "\t7", "1970-01-01"]
    )
    assert parse_texts(spark, expected, "int") == expected


def test_mean_money_avoids_double_rounding(spark):
    count = 10**15 + 1
    total_below_midpoint = Decimal(count // 2) / 100
    cases = {
        (total_below_midpoint, count): Decimal("0.00"),
        (Decimal("180.51"), 2): Decimal("90.26"),
        (Decimal("-180.51"), 2): Decimal("-90.26"),
        (None, 0): None,
    }
    df = create_df(spark, "total decimal(18,2), count bigint", list(cases))
    means = df.withColumn(
        "mean", arithmetic.mean_money(col("total"), col("count"))
    ).collect()
    assert {(total, count): mean for total, count, mean in means} == cases


def test_shares_are_rounded_half_up(spark):
    df = create_df(
        spark, "part bigint, whole bigint", [(23, 40), (29, 200), (3, 2), (1, 0)]
    )
    shares = df.select(arithmetic.share(col("part"), col("whole"))).collect()
    assert [share for (share,) in shares] == [0.58, 0.15, 1.5, None]


def test_mean_age_is_truncated_toward_zero(spark):
    as_of = date(2023, 3, 1)
    expected_age_by_days = {1461: 4, 1460: 3, -365: 0, -366: -1}
    df = create_df(
        spark,
        "born bigint",
        [(times.to_epoch_day(as_of) - days,) for days in expected_age_by_days],
    )
    ages = df.select(times.mean_age(col("born"), lit(1), as_of)).collect()
    assert [age for (age,) in ages] == list(expected_age_by_days.values())


def test_timestamp_in_session_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2022, 3, 13, 2, 30, 0, 7)
    df = create_df(spark, "at timestamp_ntz", [(dst_gap_time,)])
    row = df.select(times.epoch_micros("at"), times.truncate_to_hour("at")).first()
    assert row == (
        (dst_gap_time - datetime(1970, 1, 1)) // timedelta(microseconds=1),
        datetime(2022, 3, 13, 2),
    )


def test_fingerprints_distinguish_column_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "-"),
        (None, None),
        ("1:a", None),
    ]
    hashes = (
        create_df(spark, "x string, y string", pairs * 2)
        .select(fingerprint("x", "y"))
        .collect()
    )
    assert len(set(hashes)) == len(pairs)


def test_surrogate_keys_differ_by_entity_and_propagate_null(spark):
    df = create_df(spark, "id bigint", [(1,), (None,)])
    non_null_row, null_row = df.select(
        surrogate_key("car", col("id")), surrogate_key("rent", col("id"))
    ).collect()
    assert non_null_row[0] != non_null_row[1]
    assert null_row == (None, None)
