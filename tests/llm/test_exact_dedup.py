"""Test exact deduplication and the Bloom filters that find duplicate candidates."""

from __future__ import annotations

from martworks.llm import bloom, queries, sql
from martworks.llm.bloom import BloomFilter
from martworks.llm.exact_dedup import find_duplicate_groups, drop_copies
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import assert_no_python_udfs, documents, prose

LONG_TEXT = prose(50_000, 1)
ROWS = [
    *[(1, "Ab é"), (2, "aB é"), (3, "ab É"), (4, "ab  é"), (None, "AB é")],
    *[(5, None), (6, ""), (7, "twice"), (7, "twice"), (None, "alone")],
    *[(8, LONG_TEXT), (9, LONG_TEXT), (10, LONG_TEXT + "."), (8, "another text")],
]


def test_query_matches_reference_sql(spark, sample_tables):
    result = queries.exact_dedup(spark, sample_tables)
    assert_matches_sql(result, sql.EXACT_DEDUP, sample_tables)
    assert_no_python_udfs(result)


def test_finds_duplicate_groups_in_edge_case_rows(spark):
    expected = [
        *[
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (None, 2, 3, False),
        ],
        *[
            (5, 6, 2, False),
            (6, 6, 2, True),
            (7, 7, 2, True),
            (7, 7, 2, True),
            (None, None, 1, True),
        ],
        *[(8, 9, 2, False), (9, 9, 2, True), (10, 10, 1, True), (8, 8, 1, True)],
    ]
    assert_rows_equal(
        find_duplicate_groups(documents(spark, ROWS)).drop("text_sha256"), expected
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    expected_rows = [ROWS[i] for i in (1, 2, 3, 6, 7, 9, 11, 12, 13)]
    assert_rows_equal(
        drop_copies(documents(spark, ROWS)), documents(spark, expected_rows).collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()


def test_bloom_filter_has_low_false_positive_rate(spark):
    keys = spark.range(30_000).selectExpr("if(id % 3 = 0, id % 300, id) AS key")
    candidates, unique_keys = BloomFilter.of_repeats(keys, "key").split(keys, "key")
    assert unique_keys.where("key % 3 = 0").isEmpty()
    assert 10_000 <= candidates.count() == 30_000 - unique_keys.count() < 10_800


def test_bloom_filter_at_size_limit_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 2)
    keys = spark.range(2000).selectExpr("id div 2 AS key")
    bloom_filter = BloomFilter.of_repeats(keys, "key")
    assert bloom_filter.words.count() == 2
    assert bloom_filter.split(keys, "key")[1].isEmpty()
