"""Tests comparing word-level and byte-level substring deduplication with brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from martworks.llm import queries, sql
from martworks.llm.substring_dedup import remove_repeated_passages
from martworks.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, prose, read_rows, words


def generate_overlapping_documents(seed):
    """Generate documents from overlapping slices of a few passages. One slice appears in most documents."""
    rng = random.Random(seed)
    passages = [words(40, i) for i in range(4)] + [["la"] * 40, ["tick", "tock"] * 20]

    def sample_span():
        start = rng.randrange(30)
        shared = rng.choice(passages)[start : start + rng.randint(3, 25)]
        return shared + words(rng.randint(0, 4), rng.random())

    texts = (
        sample_span()
        + passages[0][:12] * (rng.random() < 0.7)
        + sample_span()
        + sample_span()
        for _ in range(60)
    )
    return [
        (doc_id, rng.choice([" ", " ", "\n", "  "]).join(text))
        for doc_id, text in enumerate(texts)
    ]


def remove_previously_seen_windows(rows, window):
    ranked = [
        (2**63 if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for rank, tokens in sorted(ranked):
        for start in range(len(tokens) - window + 1):
            first_seen.setdefault(tuple(tokens[start : start + window]), rank)
    for (doc_id, _), (rank, tokens) in zip(rows, ranked):
        removed = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - window + 1):
            removed[start : start + window] |= (
                first_seen[tuple(tokens[start : start + window])] < rank
            )
        deduped = b" ".join(
            word for word, is_removed in zip(tokens, removed) if not is_removed
        )
        yield doc_id, deduped.decode(), len(tokens), int(removed.sum())


def without_repeated_bytes(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed[start : start + length] = True
        span_cnt = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        yield doc_id, np.frombuffer(text, np.uint8)[~removed].tobytes(), len(
            text
        ), span_cnt


@pytest.mark.parametrize(("window", "first_length"), [(9, 2), (1, 13)])
def test_prefix_doubling_dedup_matches_brute_force(spark, window, first_length):
    rows = generate_overlapping_documents(window) + edge_case_documents()
    result_df = remove_repeated_passages(documents(spark, rows), window, first_length)
    assert_rows_equal(
        result_df.drop("removed"), remove_previously_seen_windows(rows, window)
    )


def test_removes_fifty_shared_words_but_keeps_forty_nine(spark):
    self_repeating_text = f"{prose(49, 1)} end {prose(60, 2)} {prose(60, 2)}"
    rows = [
        (1, prose(60, 1)),
        (2, f"start {prose(50, 1)} end"),
        (3, self_repeating_text),
    ]
    result_df = remove_repeated_passages(documents(spark, rows)).where("n_removed > 0")
    assert_rows_equal(result_df, [(2, "start end", 52, 50, [(1, 51)])])


def test_substring_dedup_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_tables),
        sql.SUBSTRING_DEDUP,
        sample_tables,
    )


@pytest.mark.parametrize(
    ("length", "shard_bytes", "crowd"),
    [(41, 300, 3), (400, 1 << 19, 64), (4, 50_000, 1)],
)
def test_suffix_array_dedup_matches_brute_force_regardless_of_sharding(
    spark, length, shard_bytes, crowd
):
    rows = generate_overlapping_documents(length) + edge_case_documents()
    result_df = remove_repeated_bytes(
        documents(spark, rows), length, shard_bytes, crowd
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "kept", "n_bytes", "size(removed)"),
        without_repeated_bytes(rows, length),
    )


def test_suffix_array_dedup_query_matches_brute_force(spark, small_tables):
    rows = read_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            span_cnt,
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, deduped, size, span_cnt in without_repeated_bytes(rows, 400)
    ]
    assert any(span_cnt for *_, span_cnt, _ in expected)
    assert_rows_equal(queries.suffix_array_dedup(spark, small_tables), expected)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_removes_nothing_from_texts_shorter_than_window(spark, remove, rows):
    assert_rows_equal(
        remove(documents(spark, rows)).select("doc_id", "removed"),
        [(doc_id, []) for doc_id, _ in rows],
    )
