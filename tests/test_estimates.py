"""Tests comparing sketches with exact results, and models with brute force and held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from martworks.estimates import (
    demand,
    fine_payment,
    price_levels,
    queries,
    segments,
    sketches,
)
from martworks.functions.times import to_epoch_day
from martworks.sources import sql
from martworks.sources.dataset import Dataset
from tests.building import day, feed, create_df
from tests.comparing import assert_rows_equal, assert_df_equal, database


def fetch(tables_dir, statement):
    with database(tables_dir) as connection:
        return connection.sql(statement).fetchall()


def log_price_matrix(tables_dir, prices_sql):
    """Return the city IDs, product IDs and city-by-product matrix of mean log prices, with NaN for missing cells."""
    predicate = "price > 0 AND city_id IS NOT NULL AND product_id IS NOT NULL"
    cells = fetch(
        tables_dir,
        f"SELECT city_id, product_id, avg(ln(price)) FROM {prices_sql} WHERE {predicate} GROUP BY ALL",
    )
    cities, products = (sorted({cell[axis] for cell in cells}) for axis in (0, 1))
    matrix = np.full((len(cities), len(products)), np.nan)
    for city, product, value in cells:
        matrix[bisect_left(cities, city), bisect_left(products, product)] = value
    return cities, products, matrix


@pytest.fixture(params=["larger_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, tables):
    valid_prices_sql = (
        f"{sql.TYPED_PRICES} WHERE product_id IS NOT NULL AND price IS NOT NULL"
    )
    exact = dict(
        fetch(
            tables,
            f"SELECT product_id, list(price ORDER BY price) FROM {valid_prices_sql} GROUP BY 1",
        )
    )
    rows = queries.approx_price_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (product, len(prices)) for product, prices in exact.items()
    )
    for row in rows:
        prices, tolerance = exact[row.product_id], 0.01 * row.price_cnt + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.price_cnt
                <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark):
    price = Decimal("9999999999999999.99")
    prices_df = create_df(
        spark, "product_id bigint, price decimal(18,2)", [(1, price), (2, None)]
    )
    assert_rows_equal(
        sketches.price_quantiles(prices_df), [(1, 1, price, price, price)]
    )


def test_approx_distinct_renters_are_within_tolerance_at_every_rollup_level(
    spark, tables
):
    exact = fetch(
        tables,
        f"""SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month' ELSE 'total' END,
                   coalesce(day, month), count(*), count(DISTINCT customer_id)
            FROM (SELECT *, start_rent_dttm::DATE AS day, date_trunc('month', day)::DATE AS month FROM {sql.RENTALS})
            WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY GROUPING SETS (day, month, ())""",
    )
    estimates = {
        (row.level, row.period_start): row
        for row in queries.approx_distinct_renters(spark, tables).collect()
    }
    assert len(estimates) == len(exact)
    for level, start, rentals, renters in exact:
        assert estimates[level, start].rent_cnt == rentals
        assert estimates[level, start].renter_estimate == pytest.approx(
            renters, rel=0.03, abs=2
        )


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, tables):
    rows = queries.approx_hot_keys(spark, tables).collect()
    for table, column in queries.SKEW_PRONE.items():
        counts = dict(
            fetch(
                tables,
                f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1",
            )
        )
        total = sum(counts.values())
        hot_keys = {
            row.key_id: row for row in rows if row.column_name == f"{table}.{column}"
        }
        assert {
            key for key, count in counts.items() if count >= 0.005 * total
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert row.total_cnt == total and counts[key] >= 0.0025 * total
            assert row.row_estimate == pytest.approx(counts[key], abs=0.0025 * total)


def test_price_levels_match_numpy_reference(spark, tables):
    cities, _, values = log_price_matrix(tables, sql.TYPED_PRICES)
    effects = np.zeros(len(cities))
    for _ in range(10):
        effects = np.nanmean(
            values - np.nanmean(values - effects[:, None], axis=0), axis=1
        )
    expected = zip(
        cities,
        np.isfinite(values).sum(axis=1).tolist(),
        np.exp(effects - effects.mean()).tolist(),
    )
    assert_rows_equal(queries.city_price_levels(spark, tables), expected)


def test_price_estimates_beat_product_mean_baseline_on_held_out_cells(
    spark, larger_tables
):
    cities, products, values = log_price_matrix(larger_tables, sql.WATCHED_PRICES)
    rows = sorted(queries.missing_price_estimates(spark, larger_tables).collect())
    assert [row[:2] for row in rows] == [
        (city, product) for city in cities for product in products
    ]
    observed, held_out, estimated = (
        np.array(rows, dtype=float).T[2:].reshape(3, *values.shape)
    )
    np.testing.assert_allclose(np.log(observed), values, atol=1e-9)

    test_mask = np.isfinite(values) & (np.add.outer(cities, products) % 10 == 0)
    assert (held_out == test_mask).all()
    product_means = np.nanmean(np.where(test_mask, np.nan, values), axis=0)
    assert (
        np.abs(np.log(estimated) - values)[test_mask].mean()
        <= 0.85 * np.abs(product_means - values)[test_mask].mean()
    )


def test_recovers_synthetic_city_and_product_effects_despite_outlier(spark):
    values = np.add.outer(np.linspace(-0.3, 0.3, 15), np.linspace(2, 8, 30))
    with_outlier = values.copy()
    with_outlier[1, 1] += np.log(100)
    rows = [(*cell, float(value)) for cell, value in np.ndenumerate(with_outlier)]
    cells_df = create_df(spark, "city_id bigint, product_id bigint, value double", rows)
    for row in (
        price_levels.estimate_baskets(cells_df, expr("2 * city_id = product_id"))
        .where("held_out")
        .collect()
    ):
        assert np.log(row.estimated_price) == pytest.approx(
            values[row.city_id, row.product_id], abs=0.03
        )


def test_expensive_city_is_not_treated_as_outlier(spark):
    rows = [
        (city, product, product + (1.2 if city == 0 else 0.0))
        for city in range(5)
        for product in range(60)
    ]
    cells_df = create_df(spark, "city_id bigint, product_id bigint, value double", rows)
    estimates_df = price_levels.estimate_baskets(
        cells_df, expr("city_id = 0 AND product_id = 0")
    )
    assert np.log(
        estimates_df.where("held_out").first().estimated_price
    ) == pytest.approx(1.2, abs=0.03)


def test_held_out_prices_do_not_leak_into_estimates(spark, odd_tables):
    cells_df = price_levels.compute_log_price_cells(
        Dataset(spark, odd_tables).table("prices")
    )
    held_out = expr("city_id = 3 OR product_id = 2")
    altered_df = cells_df.withColumn(
        "value", when(held_out, 30.0).otherwise(col("value"))
    )
    result_df, rerun_df = (
        price_levels.estimate_baskets(df, held_out).drop("observed_price")
        for df in (cells_df, altered_df)
    )
    assert_df_equal(result_df, rerun_df)
    assert all(0 < row.estimated_price < 1000 for row in result_df.collect())


def test_assigns_each_city_to_nearest_centroid(spark, tables):
    cities, _, values = log_price_matrix(tables, sql.WATCHED_PRICES)
    profiles = np.nan_to_num(values - np.nanmean(values, axis=0))
    city_ids, sizes, labels, distances = map(
        np.array, zip(*sorted(queries.city_price_segments(spark, tables).collect()))
    )
    assert (
        city_ids.tolist() == cities and (sizes == np.isfinite(values).sum(axis=1)).all()
    )
    assert set(labels) == set(range(5))

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    np.testing.assert_allclose(
        distances, np.linalg.norm(profiles - centroids[labels], axis=1), atol=1e-9
    )
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1),
        atol=1e-9,
    )


def test_segments_are_independent_of_input_partitioning(spark, odd_tables):
    cells_df = price_levels.compute_log_price_cells(
        Dataset(spark, odd_tables).table("prices")
    )
    assert_df_equal(
        segments.segment_cities(cells_df),
        segments.segment_cities(cells_df.repartition(7, "value")),
    )


@pytest.mark.parametrize(
    "levels", [[1.0], [1.0, 2.0, 2.0], [0.0, 0.001, 0.002, 5.0, 30.0, 30.0]]
)
def test_creates_one_segment_per_distinct_profile_for_small_inputs(spark, levels):
    cells_df = create_df(
        spark,
        "city_id bigint, value double, product_id bigint",
        [(*city, 1) for city in enumerate(levels)],
    )
    assert {row.segment for row in segments.segment_cities(cells_df).collect()} == set(
        range(len(set(levels)))
    )


def test_segmentation_handles_large_product_counts(spark):
    cells_df = spark.range(6 * 12_000).selectExpr(
        "id % 6 AS city_id", "id div 6 AS product_id", "double(id % 2) AS value"
    )
    result_df = segments.segment_cities(
        cells_df.where("city_id > 0 OR product_id BETWEEN 5 AND 11990"), 2
    ).orderBy("city_id")
    sizes, labels = zip(*result_df.select("product_cnt", "segment").collect())
    assert sizes == (11_986, *[12_000] * 5) and labels in ((0, 1) * 3, (1, 0) * 3)


def test_payment_model_beats_training_base_rate(spark, larger_tables):
    ((base_rate,),) = fetch(
        larger_tables,
        f"SELECT avg(is_paid::INT) FROM {sql.FINES} WHERE fixed_dttm < '2022-11-01'",
    )
    scored_df = (
        queries.fine_payment_model(spark, larger_tables)
        .dropna()
        .select("is_paid", "paid_probability")
    )
    paid, predicted = np.array(scored_df.collect(), dtype=float).T
    assert len(paid) >= 1000
    assert np.mean((predicted - paid) ** 2) <= 0.9 * np.mean((base_rate - paid) ** 2)


def test_scores_all_new_fines_without_label_leakage(spark, odd_tables):
    fines_df, customers_df = Dataset(spark, odd_tables).tables(
        "fine_feed", "customer_feed"
    )
    flipped_df = fines_df.withColumn(
        "is_paid", expr("is_paid != (fixed_dttm >= TIMESTAMP_NTZ '2022-11-01')")
    )
    score_from = datetime(2022, 11, 1)
    result_df, rerun_df = (
        fine_payment.predict_payment_probabilities(df, customers_df, score_from)
        for df in (fines_df, flipped_df)
    )
    assert_df_equal(result_df.drop("is_paid"), rerun_df.drop("is_paid"))
    new_fines = fetch(
        odd_tables,
        f"SELECT fine_id, is_paid FROM {sql.FINES} WHERE fixed_dttm >= '2022-11-01'",
    )
    assert_rows_equal(
        result_df.where("paid_probability BETWEEN 0 AND 1").drop("paid_probability"),
        new_fines,
    )


def test_payment_model_learns_synthetic_pattern(spark):
    def make_fine(fine_id, reason, fixed_day, is_paid=None):
        return {
            "fine_id": fine_id,
            "fine_reason": reason,
            "fixed_dttm": day(fixed_day),
            "is_paid": is_paid,
        }

    training_fines = [make_fine(i, "speeding", 1, is_paid=i < 90) for i in range(100)]
    training_fines += [
        make_fine(i, "towing", 1, is_paid=i < 110) for i in range(100, 200)
    ]
    new_fines = [
        make_fine(200 + i, reason, 9)
        for i, reason in enumerate([" Speeding", "towing", "unheard of", None])
    ]
    scored_df = fine_payment.predict_payment_probabilities(
        feed(spark, "fine_feed", *training_fines, *new_fines),
        feed(spark, "customer_feed"),
        day(5),
    )
    assert [
        row.paid_probability for row in sorted(scored_df.collect())
    ] == pytest.approx([0.9, 0.1, 0.5, 0.5], abs=0.03)


def test_payment_probability_defaults_to_half_without_training_data(spark):
    fines_df = feed(spark, "fine_feed", {"fine_id": 1, "fixed_dttm": day(5)})
    assert_rows_equal(
        fine_payment.predict_payment_probabilities(
            fines_df, feed(spark, "customer_feed"), day(1)
        ),
        [(1, None, 0.5)],
    )


def test_forecast_beats_per_brand_daily_mean_baseline(spark, larger_tables):
    starts_sql = f"(SELECT brand, start_rent_dttm::DATE AS day FROM {sql.RENTALS} JOIN {sql.CARS} USING (car_id))"
    mean_sql = "count(*) / (DATE '2023-02-01' - min(min(day)) OVER ())"
    training_sql = f"{starts_sql} WHERE brand IS NOT NULL AND day < '2023-02-01'"
    means = dict(
        fetch(larger_tables, f"SELECT brand, {mean_sql} FROM {training_sql} GROUP BY 1")
    )
    actual = dict(
        fetch(
            larger_tables, f"SELECT (brand, day), count(*) FROM {starts_sql} GROUP BY 1"
        )
    )

    forecast_df = queries.rental_demand_forecast(spark, larger_tables)
    expected_keys = [
        (brand, date(2023, 2, day_of_month))
        for brand in means
        for day_of_month in range(1, 29)
    ]
    assert_rows_equal(
        forecast_df.drop("forecast_cnt"),
        [(*key, actual.get(key, 0)) for key in expected_keys],
    )
    rows = forecast_df.collect()
    error = sum(abs(row.forecast_cnt - row.actual_cnt) for row in rows)
    assert error < sum(abs(means[row.brand] - row.actual_cnt) for row in rows)


def test_future_data_does_not_leak_into_forecast(spark, odd_tables):
    first_day = date(2023, 2, 1)
    starts_df = demand.count_daily_rental_starts(
        *Dataset(spark, odd_tables).tables("rent_feed", "car_feed")
    )
    history_df = starts_df.where(col("day") < to_epoch_day(first_day))
    result_df, rerun_df = (
        demand.forecast(df, first_day, 28).drop("actual_cnt")
        for df in (starts_df, history_df)
    )
    assert_df_equal(result_df, rerun_df)
    assert (
        result_df.where("forecast_cnt BETWEEN 0 AND 1000").count()
        == result_df.count()
        > 0
    )


def test_old_history_affects_forecast(spark):
    first_day = date(2023, 2, 1)

    def forecast_brand_totals(old_count):
        recent_rows = [
            ("new", to_epoch_day(first_day) - days_ago, 5) for days_ago in range(1, 400)
        ]
        old_rows = [
            ("old", to_epoch_day(first_day) - days_ago, old_count)
            for days_ago in range(500, 520)
        ]
        starts_df = create_df(
            spark, "brand string, day int, count bigint", recent_rows + old_rows
        )
        return dict(
            demand.forecast(starts_df, first_day, 28)
            .groupBy("brand")
            .sum("forecast_cnt")
            .collect()
        )

    baseline = forecast_brand_totals(1)
    increased = forecast_brand_totals(9)
    assert 0 < baseline["old"] < increased["old"] and increased["new"] < baseline["new"]


def test_extrapolates_trend_and_weekly_seasonality():
    days = np.arange(378)
    series = (100 + days) * np.where(days % 7 == 5, 2.0, 1.0)
    np.testing.assert_allclose(
        demand.extrapolate_series(series[:364], 14), series[364:], rtol=0.02
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_price_quantiles,
        queries.approx_hot_keys,
        queries.city_price_levels,
        queries.missing_price_estimates,
        queries.city_price_segments,
        queries.fine_payment_model,
        queries.rental_demand_forecast,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_tables, query):
    assert_rows_equal(query(spark, empty_tables), [])
