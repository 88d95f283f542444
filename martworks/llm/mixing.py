"""Mix sources to target weights with a splitting tree, using only DataFrame functions.

Each source's documents are sampled in a seeded order, over multiple epochs if needed, until its target is
met. The samples are grouped into blocks, which gives every source an exact block quota. A binary tree over
the output shards then splits those quotas: each node samples its left child's allocation from a multivariate
hypergeometric distribution, matching a global shuffle of the blocks. Each shard gets a disjoint range of a
source's slots, and a permutation maps the source's blocks to those slots. Finally, each shard is shuffled
independently.

All randomness comes from hashes of the seed and the data, so reruns and task retries are deterministic. The
number of sources is assumed to be small: tables with one row per source are processed by a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from martworks.llm.documents import DOC_KEY_COLUMNS, doc_join_keys, text_or_empty
from martworks.operators.joins import lookup
from martworks.sources.scratch import materialize

_DOCUMENT_KEY = (*DOC_KEY_COLUMNS, "source")
_LEVELS_PER_STAGE = 8
# A prime larger than any block count, so multiplying by it modulo that count permutes the blocks.
_STRIDE = 11400714819323198549


@dataclass(frozen=True)
class Mix:
    """Sampling and sharding plan for a data mix.

    ``sizes`` has one row per document and ``sources`` has each source's ``source_size`` and ``target``. ``draws``
    has a row for each time a document is sampled, with its ``epoch``, ``shard`` and in-shard sort key, ``place``.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame
    shard_cnt: int

    def rows(self) -> DataFrame:
        """Return the sampled rows with all columns, including repeats, shuffled into one partition per shard."""
        packed = self.docs.select(
            struct("*").alias("row"), *doc_join_keys(), _source_column()
        )
        sampled = lookup(packed, self.draws, _DOCUMENT_KEY, "inner", nulls_match=True)
        shard_window = Window.partitionBy("shard").orderBy(
            "place", xxhash64(col("row").cast("string"))
        )
        shuffled = sampled.repartitionById(self.shard_cnt, "shard").withColumn(
            "previous", lag("place").over(shard_window)
        )
        return shuffled.where("NOT previous <=> place").select("row.*")

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per document."""
        sample_counts = self.draws.groupBy(*_DOCUMENT_KEY).count()
        with_counts = lookup(self.sizes, sample_counts, _DOCUMENT_KEY, nulls_match=True)
        return lookup(
            with_counts, self.sources, ["source"], nulls_match=True
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(count, 0) AS taken",
            "source",
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_docs: int = 8,
    shard_words: int = 4_000_000,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the word count of ``docs``, in shards of about ``shard_words`` words.

    ``weight`` is an expression over ``source`` and ``source_rank``, the source's zero-based rank in code point
    order, nulls last. Each source's target is capped at ``max_epochs`` times its word count, and the excess is
    redistributed to the others by weight. Documents are never truncated and the last one is chosen by best fit,
    so a source typically misses its target by a few words, and by at most half a document.

    Documents without words and sources without a positive weight are never sampled. Rows with the same
    ``doc_id``, ``text`` and ``source`` count as one document, and any of the three may be null.
    """
    doc_word_cnt = regexp_count(text_or_empty(), lit(r"\S+")).cast("long")
    sizes = materialize(
        docs.select(
            "doc_id", *doc_join_keys(), _source_column(), doc_word_cnt.alias("size")
        ).distinct()
    )
    sources = materialize(_compute_source_targets(sizes, weight, share, max_epochs))
    sampled = materialize(_sample_documents(_rank_for_sampling(sizes, sources, seed)))
    totals = sampled.groupBy("source_rank").agg(
        expr("sum(repeats) draw_cnt"), expr("sum(repeats * size) words")
    )
    quotas = materialize(totals.withColumn("quota", ceil(col("draw_cnt") / block_docs)))
    block_cnt, word_cnt = (
        total or 0 for total in quotas.agg(F.sum("quota"), F.sum("words")).first()
    )
    shard_cnt = max(1, min(block_cnt, math.ceil(word_cnt / shard_words)))

    allocations = split_quotas(quotas, block_cnt, shard_cnt, seed)
    slots = allocations.selectExpr(
        "source_rank",
        "shard",
        "explode(sequence(first_slot, first_slot + quota - 1)) AS slot",
    )
    # Samples are numbered in the source's sampling order. The best-fit document comes last regardless of rank.
    block_expr = f"cast(least(epoch * doc_cnt + rank, draw_cnt - 1) div {block_docs} AS decimal(17))"
    draws = (
        lookup(sampled, quotas, ["source_rank"])
        .withColumn("epoch", expr("explode(sequence(0, repeats - 1))"))
        .withColumn(
            "slot",
            expr(
                f"bigint(pmod({block_expr} * {_STRIDE} + xxhash64(source, {seed}), quota))"
            ),
        )
        .join(slots, ["source_rank", "slot"])
        .select(
            *_DOCUMENT_KEY,
            "doc_id",
            "epoch",
            "shard",
            xxhash64(*_DOCUMENT_KEY, "epoch", lit(seed)).alias("place"),
        )
    )
    return Mix(docs, sizes, sources, draws, shard_cnt)


def split_quotas(
    quotas: DataFrame, block_cnt: int, shard_cnt: int, seed: int
) -> DataFrame:
    """Distribute the ``quota`` of each ``source_rank`` across shards whose sizes differ by at most one block.

    ``block_cnt`` is the sum of all quotas. Returns ``shard``, ``source_rank``, ``first_slot`` and ``quota``
    for each non-empty allocation.
    """

    def count_blocks(low_col: str, high_col: str) -> Column:
        return expr(
            f"{high_col} * {block_cnt}L div {shard_cnt} - {low_col} * {block_cnt}L div {shard_cnt}"
        )

    def sample_source(state: Column, source: Column) -> Column:
        """Sample one source's count, treating its blocks as the successes among those left by earlier sources."""
        draw_seed = xxhash64("low", "high", source["source_rank"], lit(seed))

        def update_state(count: Column) -> Column:
            return _sampling_state(
                state["left"] - source["quota"],
                state["wanted"] - count,
                array_append(state["drawn"], count),
            )

        # Wrap the sample in an array so that Spark evaluates it once, although it is referenced twice.
        return transform(
            array(
                _sample_hypergeometric(
                    state["left"], source["quota"], state["wanted"], draw_seed
                )
            ),
            update_state,
        )[0]

    initial_state = _sampling_state(
        count_blocks("low", "high"),
        count_blocks("low", "middle"),
        array().cast("array<long>"),
    )
    left_child_counts = aggregate("shares", initial_state, sample_source)["drawn"]
    children_expr = """inline(array(
        struct(low, middle AS high, zip_with(shares, drawn, (s, n) ->
            struct(s.source_rank AS source_rank, s.first_slot AS first_slot, n AS quota)) AS shares),
        struct(middle AS low, high, zip_with(shares, drawn, (s, n) ->
            struct(s.source_rank AS source_rank, s.first_slot + n AS first_slot, s.quota - n AS quota)) AS shares)))"""

    shares_expr = "sort_array(collect_list(struct(source_rank, 0L AS first_slot, quota))) AS shares"
    nodes = quotas.selectExpr("0 AS low", f"{shard_cnt} AS high", shares_expr)
    for level in range(1, (shard_cnt - 1).bit_length() + 1):
        nodes = nodes.withColumn("middle", expr("int((low + high) div 2)")).withColumn(
            "drawn", left_child_counts
        )
        nodes = nodes.selectExpr(children_expr).where("low < high")
        nodes = nodes.withColumn("shares", expr("filter(shares, s -> s.quota > 0)"))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("low")
    return nodes.selectExpr("low AS shard", "inline(shares)").repartition(
        "shard", "source_rank"
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _compute_source_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common level, capped at its limit.

    With sources sorted by when they saturate, each gives a candidate level that assumes all earlier ones are
    saturated. The candidates increase while that holds and decrease afterwards, so the maximum is correct.
    """
    global_window = Window.partitionBy()
    saturation_level = try_divide("limit", "weight")
    saturated_words = F.sum("limit").over(
        global_window.orderBy(saturation_level.asc_nulls_last(), "source_rank")
    ) - col("limit")
    remaining_weight = F.sum("weight").over(
        global_window.orderBy(saturation_level.desc_nulls_first(), desc("source_rank"))
    )
    return (
        sizes.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            count_if(col("size") > 0).alias("doc_cnt"),
        )
        .withColumn(
            "source_rank",
            row_number().over(global_window.orderBy(asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("limit", col("source_size") * max_epochs)
        .withColumn(
            "level",
            try_divide(
                F.sum("source_size").over(global_window) * float(share)
                - saturated_words,
                remaining_weight,
            ),
        )
        .withColumn("level", coalesce(F.max("level").over(global_window), lit(0.0)))
        .withColumn("target", least("limit", col("weight") * col("level")))
        .select("source", "source_rank", "source_size", "doc_cnt", "target")
    )


def _rank_for_sampling(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return non-empty documents with their zero-based ``rank`` and cumulative word count (``through``) per source.

    A source of n documents is hashed into sqrt(n) buckets, so each window partition holds about sqrt(n) rows.
    """
    bucketed = (
        lookup(sizes.where("size > 0"), sources, ["source"], nulls_match=True)
        .withColumn("lot", xxhash64(*DOC_KEY_COLUMNS, lit(seed)))
        .withColumn("pile", expr("pmod(lot, ceil(sqrt(doc_cnt)))"))
    )
    bucket_keys = ["source_rank", "pile"]
    source_window = Window.partitionBy("source_rank").orderBy("pile")
    bucket_totals = bucketed.groupBy(bucket_keys).agg(
        F.count("*").alias("docs"), F.sum("size").alias("words")
    )
    bucket_offsets = bucket_totals.withColumns(
        {
            name: F.sum(name).over(source_window) - col(name)
            for name in ("docs", "words")
        }
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy("lot", *DOC_KEY_COLUMNS)
    rank = col("docs") + row_number().over(bucket_window) - 1
    cumulative_words = col("words") + F.sum("size").over(bucket_window)
    return bucketed.join(bucket_offsets, bucket_keys).withColumns(
        {"rank": rank, "through": cumulative_words}
    )


def _sample_documents(ranked_docs: DataFrame) -> DataFrame:
    """Return the sampled documents with their number of ``repeats``."""
    # Sample a document in every epoch in which it fits entirely within the target.
    with_repeats = materialize(
        ranked_docs.withColumn(
            "repeats", expr("floor((target - through) / source_size) + 1")
        )
    )

    # Add the best-fitting unsampled document of the last epoch if it brings the total closer to the target.
    gaps = with_repeats.groupBy("source_rank").agg(
        expr("max(target) - sum(repeats * size) AS gap")
    )
    candidates = lookup(
        with_repeats.where("repeats = floor(target / source_size)"),
        gaps,
        ["source_rank"],
    )
    best_fit = expr("min(struct(abs(gap - size), rank)).rank AS closing")
    with_best_fit = lookup(
        with_repeats,
        candidates.where("size < 2 * gap").groupBy("source_rank").agg(best_fit),
        ["source_rank"],
    )
    return with_best_fit.withColumn(
        "repeats", expr("repeats + int(rank <=> closing)")
    ).where("repeats > 0")


def _sampling_state(
    remaining_blocks: Column, remaining_draws: Column, counts: Column
) -> Column:
    return struct(
        remaining_blocks.alias("left"),
        remaining_draws.alias("wanted"),
        counts.alias("drawn"),
    )


def _sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` are among ``draws`` items taken from ``population`` without replacement.

    Uses the Gumbel-max trick, computing each outcome's log-probability from the previous one. By Hoeffding's
    bound, the truncated tails have a total probability below 1e-21.
    """
    mean = draws * (successes / population)
    max_deviation = 5 * sqrt(least(successes, draws))
    min_count = greatest(
        lit(0), draws + successes - population, floor(mean - max_deviation)
    )
    max_count = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_odds: Column, best: Column) -> Column:
        return struct(log_odds.alias("log_odds"), best.alias("best"))

    def make_candidate(score: Column, count: Column) -> Column:
        return struct(score.alias("score"), count.alias("count"))

    def update_state(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        candidate = make_candidate(acc["log_odds"] - log(-log(uniform)), count)
        return make_state(
            acc["log_odds"] + log(ratio), greatest(acc["best"], candidate)
        )

    initial_state = make_state(lit(0.0), make_candidate(lit(-math.inf), min_count))
    return aggregate(sequence(min_count, max_count), initial_state, update_state)[
        "best"
    ]["count"]
