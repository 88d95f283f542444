"""Tests for source mixing: per-source targets, sampling and sharding."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from martworks.llm import queries
from martworks.llm.mixing import plan_mix, split_quotas
from tests.building import create_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    edge_case_documents,
    prose,
    read_rows,
)


def compute_capped_targets(sizes):
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in sizes.keys() - capped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return {name: scale * weight for name, weight in weights.items()} | capped
        capped |= over_cap


def assert_meets_targets(report, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    assert len(report) == len(rows)
    for source, target in compute_capped_targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        repeats = {row.taken / row.size for row in source_rows if row.size}
        assert repeats <= {0, 1} or repeats <= {1, 2} or repeats <= {2, 3}


@pytest.fixture(scope="module")
def rows():
    sources = (
        ["hot"] * 150
        + ["Zeta"] * 40
        + ["alpha"] * 30
        + ["～"] * 25
        + ["😀"] * 2
        + ["b"] * 9
    )
    edge_cases = [(doc_id, text, None) for doc_id, text in edge_case_documents()]
    return (
        [(i, prose(200 + i % 90, i), source) for i, source in enumerate(sources)]
        + edge_cases
        + [(-1, "", "wordless")]
    )


def test_source_mix_query_meets_targets(spark, sample_tables):
    report_df = queries.source_mix(spark, sample_tables)
    assert_meets_targets(
        report_df.collect(),
        read_rows(sample_tables, "documents", "doc_id", "text", "source"),
    )
    assert_no_python_udfs(report_df)


def test_shards_match_report_regardless_of_input_order_and_partitioning(
    spark, rows, configure
):
    def build_mix(docs_df):
        return plan_mix(
            docs_df, col("source_rank") % 3 + 1, block_docs=2, shard_words=20_000
        )

    mix = build_mix(documents(spark, rows))
    report = mix.report().collect()
    sampled = mix.rows().withColumn("partition", spark_partition_id()).collect()
    assert_meets_targets(report, set(rows))
    assert mix.rows().columns == mix.docs.columns
    expected_counts = Counter({(row.doc_id, row.size): 0 for row in report})
    for row in report:
        expected_counts[row.doc_id, row.size] += row.taken // max(row.size, 1)
    assert (
        Counter((row.doc_id, len(row.text.encode().split())) for row in sampled)
        == expected_counts
    )

    shards = defaultdict(list)
    for row in sampled:
        shards[row.partition].append(row.source)
    assert len(shards) == mix.shard_cnt > 2
    for sources in shards.values():
        assert (
            len(set(sources)) > 3 and abs(len(sources) - len(sampled) / len(shards)) < 8
        )

    configure({"spark.sql.shuffle.partitions": "3"})
    rerun_df = build_mix(documents(spark, reversed(rows)).repartition(5)).rows()
    assert rerun_df.withColumn("partition", spark_partition_id()).collect() == sampled


def test_split_quotas_are_exact_and_disjoint_with_hypergeometric_variance(spark):
    quotas, shard_cnt = [30_000, 14_000, 6000, 3], 501
    total = sum(quotas)
    sources_df = create_df(
        spark, "source_rank int, quota bigint", list(enumerate(quotas))
    )
    allocations = split_quotas(sources_df, total, shard_cnt, 0).collect()
    counts = np.zeros((len(quotas), shard_cnt))
    for allocation in sorted(allocations):
        assert allocation.first_slot == counts[allocation.source_rank].sum()
        counts[allocation.source_rank, allocation.shard] = allocation.quota
    assert counts.sum(axis=1).tolist() == quotas and np.ptp(counts.sum(axis=0)) == 1
    fractions = np.array(quotas[:3]) / total
    assert counts[:3].var(axis=1) == pytest.approx(
        total / shard_cnt * fractions * (1 - fractions), rel=0.2
    )


def test_skips_null_and_negative_weights_and_caps_at_max_epochs(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b", "wanted"),
            (2, "c d e f g h i j", "unweighted"),
            (3, "k", "negative"),
        ],
    )
    weight = expr("CASE source WHEN 'wanted' THEN 0.5 WHEN 'negative' THEN -1 END")
    report_df = plan_mix(docs_df, weight, share=2, max_epochs=4).report()
    assert_rows_equal(
        report_df.select("doc_id", "target", "taken"),
        [(1, 8.0, 8), (2, 0.0, 0), (3, 0.0, 0)],
    )


@pytest.mark.parametrize("wordless", [[], [(1, None, "a"), (2, " ", None)]])
def test_empty_or_blank_input_returns_empty_mix(spark, wordless):
    mix = queries.plan_rotating_mix(documents(spark, wordless))
    assert mix.rows().isEmpty()
    assert_rows_equal(
        mix.report(), [(doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in wordless]
    )
