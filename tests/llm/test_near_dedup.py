"""Tests comparing MinHash estimates with exact weighted Jaccard similarity, and clusters with brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from martworks.llm import near_dedup, queries
from martworks.llm.bag_minhash import Bags
from martworks.llm.near_dedup import drop_near_copies, cluster_near_duplicates
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, prose, read_rows, words


def bag(text, shingle_size=5):
    tokens = (text or "").encode().lower().split()
    return Counter(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, 1))
    )


def jaccard_similarity(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(rows):
    bags = [(doc_id, bag(text)) for doc_id, text in rows if doc_id is not None]
    clusters = {doc_id: doc_id for doc_id, _ in bags}
    for (left_id, left_bag), (right_id, right_bag) in combinations(bags, 2):
        if (
            clusters[left_id] != clusters[right_id]
            and jaccard_similarity(left_bag, right_bag) >= 0.8
        ):
            low, high = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    sizes = Counter(clusters[doc_id] for doc_id, _ in bags)
    members = [(doc_id, clusters.get(doc_id)) for doc_id, _ in rows]
    return [
        (doc_id, cluster_id, sizes[cluster_id] or 1, cluster_id == doc_id)
        for doc_id, cluster_id in members
    ]


def generate_near_duplicates(count, seed):
    """Generate texts by changing up to five words of an earlier text. IDs are shuffled to hide the generation order."""
    rng = random.Random(seed)
    texts = [words(150, seed)]
    while len(texts) < count:
        texts.append(list(rng.choice(texts)))
        for _ in range(rng.randint(0, 5)):
            texts[-1][rng.randrange(150)] = str(rng.random())
    return list(zip(rng.sample(range(seed, seed + count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    "texts",
    [
        ("a b c d", "a b c e"),
        ("a " * 5, "a " * 7),
        ("a " * 100 + "b c", "a " * 37 + "b b b"),
        ("a b", "c d"),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(texts):
    left, right = Bags.of([text.encode() for text in texts], 1).signatures(20_000)
    assert (left == right).mean() == pytest.approx(
        jaccard_similarity(*(bag(text, 1) for text in texts)), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = [prose(size, size).encode() * 3 for size in (0, 2, 40, 20_000)]
    unbatched = [Bags.of([text], 5).signatures(192)[0] for text in texts]
    assert (
        np.isfinite(unbatched).all()
        and (Bags.of(texts, 5).signatures(192) == unbatched).all()
    )


def test_clusters_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 8000)
    rows = (
        generate_near_duplicates(120, 0)
        + generate_near_duplicates(15, 500)
        + edge_case_documents()
    )
    expected = brute_force_clusters(rows)
    assert 20 < len({cluster_id for _, cluster_id, *_ in expected}) < 100
    assert_rows_equal(cluster_near_duplicates(documents(spark, rows)), expected)


def test_dedup_uses_shingle_counts_and_inclusive_threshold(spark):
    phrase = prose(10, 7) + " "
    retained = [(1, prose(14, 1)), (3, prose(14, 3)), (4, prose(11, 3))]
    retained += [(5, phrase * 2), (6, phrase * 9), (None, phrase * 9)]
    duplicates = [(2, prose(12, 1).replace("a", "A")), (7, phrase * 10), retained[0]]
    assert_rows_equal(
        drop_near_copies(documents(spark, retained + duplicates)),
        documents(spark, retained).collect(),
    )


def test_near_duplicates_query_matches_brute_force(spark, small_tables):
    expected = brute_force_clusters(
        read_rows(small_tables, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.near_duplicates(spark, small_tables), expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
