"""Tests for fuzzy matching of accounts by name. All people and documents are synthetic."""

from __future__ import annotations

from datetime import date

from martworks.identity.documents import resolve_master_ids
from martworks.identity.names import find_likely_matches
from martworks.identity.queries import customer_fuzzy_matches
from martworks.sources.dataset import Dataset
from tests.building import feed
from tests.comparing import assert_rows_equal
from tests.shuffles import shuffled_rows

BIRTH_DATE = date(1980, 2, 29)


def matches(spark, *accounts):
    columns = ("full_name", "birth_date", "residence", "passport")
    rows = [
        {"customer_id": i, **dict(zip(columns, account))}
        for i, account in enumerate(accounts)
    ]
    customer_feed = feed(spark, "customer_feed", *rows)
    return find_likely_matches(customer_feed, resolve_master_ids(customer_feed)).select(
        "customer_id", "match_customer_id"
    )


def test_misspelt_and_reordered_names_match_with_same_birth_date(spark):
    matching_names = [
        "ВЕТРОВА  marta",
        "Mrta Ветрова",
        "Marta Веттрова",
        "Narta Ветрова",
        "Matra Ветрова",
    ]
    non_matching_names = ["Berit Ветрова", "Marta", "", None]
    matches_df = matches(
        spark,
        *(
            (name, BIRTH_DATE)
            for name in [
                "Marta Ветрова",
                *matching_names,
                *non_matching_names,
                "",
                None,
            ]
        ),
    )
    assert_rows_equal(matches_df, [(i, 0) for i in range(1, 6)])


def test_missing_birth_date_falls_back_to_residence_even_with_duplicate_names(spark):
    matches_df = matches(
        spark,
        ("Marta Lind", BIRTH_DATE, "Aston"),
        ("Marta Lind", None, " aston"),
        ("Marta Lind", None, "Brill"),
        ("Oskar Berg", BIRTH_DATE, "Aston"),
        ("Oskar Berg", date(1999, 1, 1), "Aston"),
        ("Oskar Berg", None, "Aston"),
        ("Oskar Berg", None, "Aston"),
    )
    assert_rows_equal(matches_df, [(1, 0), (5, 3), (5, 4), (6, 3), (6, 5)])


def test_matching_tolerates_day_month_swaps_multiple_typos_and_misspelt_residences(
    spark,
):
    matches_df = matches(
        spark,
        ("Ingrid Holm", date(1975, 3, 11), "Aston"),
        ("Ingrid Holm", date(1975, 11, 3), "Brill"),
        ("Konstantin Weber", BIRTH_DATE, "Corby"),
        ("Konstatnin Veber", BIRTH_DATE, "Corby"),
        ("Konstentyn Weber", BIRTH_DATE, "Corby"),
        ("Katharina Weber", BIRTH_DATE, "Corby"),
        ("Pavel Novak", None, "Upper Dunton"),
        ("Novak Pavel", None, "Upper Duntn"),
        ("Pavel Novak", None, "Lower Dunton"),
    )
    assert_rows_equal(matches_df, [(1, 0), (3, 2), (4, 2), (7, 6)])


def test_accounts_already_linked_by_document_are_excluded(spark):
    assert_rows_equal(
        matches(
            spark,
            ("Marta Lind", BIRTH_DATE, None, "px 1"),
            ("Marta Lind", BIRTH_DATE, None, "PX1"),
        ),
        [],
    )


def test_many_duplicate_accounts_produce_one_match_each(spark):
    assert_rows_equal(
        matches(spark, *[("Marta Lind", BIRTH_DATE)] * 300),
        [(i, 0) for i in range(1, 300)],
    )


def test_matches_are_unique_and_scored(spark, any_tables, sample_tables):
    rows = customer_fuzzy_matches(spark, any_tables).collect()
    assert rows or any_tables != sample_tables
    assert len({(row.customer_id, row.match_customer_id) for row in rows}) == len(rows)
    assert all(
        row.match_customer_id < row.customer_id and 0 < row.score <= 1 for row in rows
    )


def test_name_matching_recall_and_precision_against_document_links(
    spark, larger_tables
):
    customer_feed = Dataset(spark, larger_tables).table("customer_feed")
    master_ids_df = resolve_master_ids(customer_feed)
    master_ids = dict(master_ids_df.collect())
    candidates = find_likely_matches(
        customer_feed,
        master_ids_df.selectExpr("customer_id", "customer_id AS master_id"),
    ).collect()

    true_positives = [
        row
        for row in candidates
        if master_ids[row.customer_id] == master_ids[row.match_customer_id]
    ]
    duplicate_ids = {
        customer_id
        for customer_id, master_id in master_ids.items()
        if customer_id != master_id
    }
    assert len({row.customer_id for row in true_positives}) >= 0.85 * len(duplicate_ids)
    assert len(true_positives) >= 0.75 * len(candidates)


def test_unmatched_names_are_not_shuffled_once_per_signature(spark):
    unmatched_accounts = [
        ("Konstantin Weber", date(1700 + i, 1, 1)) for i in range(200)
    ]
    matches_df = matches(
        spark,
        ("Marta Lind", BIRTH_DATE),
        ("Mrta Lind", BIRTH_DATE),
        *unmatched_accounts,
    )
    assert 0 < shuffled_rows(matches_df) < 4 * len(unmatched_accounts)
    assert_rows_equal(matches_df, [(1, 0)])
