"""Score toxicity by a text's per-word log-likelihood ratio under two Kneser-Ney models.

One model is trained on toxic examples and the other on non-toxic ones. They share a vocabulary of the words
and prefixes whose frequency differs significantly between the classes. All other words map to a single
out-of-vocabulary token: their probabilities would differ between the models only by sampling noise, which
over a long text would outweigh the few informative words. Logistic calibration, fitted on out-of-fold
predictions, converts the ratio into a score.

All counting runs in Spark, and only the vocabulary and its bigrams are collected to the driver. Scoring is
a row-wise map over full texts and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    pmod,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martworks.llm.arrays import (
    HashTable,
    Words,
    offsets,
    segment_ids,
    mix64,
    span_hashes,
)
from martworks.llm.bag_minhash import Bags
from martworks.llm.batches import (
    Columns,
    as_bytes,
    with_arrow_batch_limit,
    map_slices,
    iter_slices,
)
from martworks.llm.calibration import Calibration
from martworks.llm.documents import text_or_empty
from martworks.llm.kneser_ney import BigramModel, class_models
from martworks.operators.rows import union_all
from martworks.sources.scratch import materialized

_FOLDS = 3
# Model i is trained without fold i, so the last model is trained on all folds.
_MODEL_INDICES = range(_FOLDS + 1)
_OTHER, _TEXT_START, _FIRST_TERM = 0, 1, 2
_STEM_BYTES = (4, 6, 8)
# Examples are near duplicates if they share an LSH band of two MinHashes, as most pairs with similarity >= 0.5 do.
_BANDS, _SHINGLE_WORDS = 6, 5
# A term must reach this likelihood-ratio statistic (p = 1e-5) and this ratio between its per-class rates.
_MIN_EVIDENCE, _MIN_RATE_RATIO = 19.5, 4.0

_ASCII_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
)
# Matches UTF-8 encoded Latin-1 symbols and the Unicode General Punctuation block.
_UNICODE_PUNCTUATION_PATTERN = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")


def _strip_punctuation(text: bytes) -> bytes:
    text = text.translate(_ASCII_PUNCTUATION_TABLE)
    return (
        _UNICODE_PUNCTUATION_PATTERN.sub(b" ", text)
        if b"\xc2" in text or b"\xe2" in text
        else text
    )


@dataclass(frozen=True)
class _Terms:
    """Prefix and whole-word hashes for every word in a batch of texts, ordered from shortest to longest."""

    word_counts: np.ndarray
    hashes: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> _Terms:
        words = Words.of(
            [_strip_punctuation(text) for text in as_bytes(pc.utf8_lower(texts))]
        )
        data = words.data
        starts = words.starts
        sizes = words.ends - words.starts
        # A prefix of a longer word is a different term from the whole word with the same spelling.
        stem_hashes = [
            span_hashes(data, starts, np.minimum(sizes, stem_size))
            + (sizes > stem_size)
            for stem_size in _STEM_BYTES
        ]
        return cls(words.counts(), [*stem_hashes, words.hashes()])


@dataclass(frozen=True)
class _Vocabulary:
    """Term-to-token mapping, with each token's polarity: toxic (1) or non-toxic (-1)."""

    tokens: HashTable
    leanings: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, g_statistics: np.ndarray) -> _Vocabulary:
        is_significant = np.abs(g_statistics) >= _MIN_EVIDENCE
        tokens = HashTable.of(
            terms[is_significant].view(np.uint64),
            _FIRST_TERM + np.arange(is_significant.sum()),
        )
        return cls(
            tokens,
            np.append([0] * _FIRST_TERM, np.sign(g_statistics[is_significant])).astype(
                np.int8
            ),
        )

    @property
    def size(self) -> int:
        return len(self.leanings)

    def bigrams(self, terms: _Terms) -> np.ndarray:
        """Return the key of the bigram ending at each word.

        Each word maps to its shortest in-vocabulary term, so that inflected forms share counts, unless a longer
        term has the opposite polarity.
        """
        tokens = np.full(terms.word_counts.sum(), _OTHER)
        for hashes in terms.hashes:
            longer_tokens = self.tokens.get(hashes, tokens)
            tokens = np.where(
                self.leanings[longer_tokens] == self.leanings[tokens],
                tokens,
                longer_tokens,
            )
        previous_tokens = np.append(_TEXT_START, tokens)
        previous_tokens[offsets(terms.word_counts)] = _TEXT_START
        return previous_tokens[:-1] * self.size + tokens


@dataclass(frozen=True)
class _LikelihoodRatioModel:
    vocabulary: _Vocabulary
    toxic: BigramModel
    ordinary: BigramModel

    def per_word(self, terms: _Terms) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio of toxic to non-toxic, or 0 if it has no words."""
        encoded = pa.array(self.vocabulary.bigrams(terms)).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        log_ratios = np.log(
            self.toxic.probabilities(keys) / self.ordinary.probabilities(keys)
        )[encoded.indices.to_numpy()]
        sums = np.bincount(
            segment_ids(terms.word_counts), log_ratios, len(terms.word_counts)
        )
        return sums / np.maximum(terms.word_counts, 1)


@dataclass(frozen=True)
class ToxicityModel:
    contrast: _LikelihoodRatioModel
    calibration: Calibration

    def with_scores(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add the toxicity probability of each full ``text`` as column ``name``, replacing it if it exists.

        The score depends only on the text, and is 0 if the text is null or has no words.
        """
        return with_arrow_batch_limit(docs).withColumn(name, self._score())

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return with_arrow_batch_limit(docs).where(self._score() < threshold)

    def _score(self) -> Column:
        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for terms in map(_Terms.of, iter_slices(texts)):
                scores.append(
                    self.calibration.probabilities(
                        self.contrast.per_word(terms), terms.word_counts
                    )
                )
            return pa.array(np.concatenate(scores))

        return toxicity(make_valid_utf8(text_or_empty()))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_per_class`` ids per class are sampled by hash, and the vocabulary has at most ``max_terms``
    entries. Null ids and other label values are ignored, an id with both labels is treated as toxic, and
    near duplicates count once. If either class has no examples, every score is 0.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(expr("max(toxic) = 1 AS toxic"))
    class_sizes = {False: 0, True: 0} | dict(
        doc_labels.groupBy("toxic").count().collect()
    )
    sampled_labels = union_all(
        _sample_ids(doc_labels.where(col("toxic") == toxic), size, max_per_class)
        for toxic, size in class_sizes.items()
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    distinct_texts = texts.select("text", "toxic").distinct()
    with_folds = distinct_texts.selectExpr(
        "*", "xxhash64(text, toxic) AS example", f"pmod(hash(text), {_FOLDS}) AS fold"
    )

    with materialized(with_folds) as sample, materialized(
        _deduplicate_examples(sample)
    ) as deduplicated_ids:
        examples = sample.join(broadcast(deduplicated_ids), "example", "left_semi")
        ratio_models = _fit_ratio_models(
            examples, _build_vocabularies(examples, max_terms)
        )
        schema = "ratio double, words long, toxic boolean"
        calibration_data = _collect_arrays(
            map_slices(
                examples, partial(_score_out_of_fold, contrasts=ratio_models), schema
            ).where("words > 0")
        )
    return ToxicityModel(
        ratio_models[-1],
        Calibration.fit(
            *calibration_data, class_sizes[True] / max(class_sizes[False], 1)
        ),
    )


def _sample_ids(ids: DataFrame, size: int, limit: int) -> DataFrame:
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(size, 1)))
    return (
        ids.where(hash_bucket < 2 * limit).orderBy(hash_bucket, "doc_id").limit(limit)
    )


def _collect_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect a small DataFrame as one array per column, sorted so that row order is independent of partitioning."""
    table = df.toArrow().sort_by([(name, "ascending") for name in df.columns])
    return [column.to_numpy() for column in table.columns]


def _compute_minhash_buckets(batch: pa.RecordBatch) -> Columns:
    signatures = (
        Bags.of(as_bytes(batch["text"]), _SHINGLE_WORDS)
        .signatures(2 * _BANDS)
        .view(np.uint64)
    )
    examples = batch.select(["example", "toxic"]).take(
        segment_ids(np.full(len(batch), _BANDS))
    )
    buckets = mix64(signatures[:, :_BANDS]) + signatures[:, _BANDS:]
    return {
        "example": examples["example"],
        "toxic": examples["toxic"],
        "bucket": buckets.view(np.int64).ravel(),
    }


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Return the ids of examples that share no MinHash bucket with a lower-id example of the same class.

    Without deduplication, a large cluster of near duplicates would make all its words look typical of the class.
    """
    buckets = map_slices(
        sample, _compute_minhash_buckets, "example long, toxic boolean, bucket long"
    )
    first_per_bucket = buckets.groupBy("toxic", "bucket").agg(
        F.min("example").alias("example")
    )
    return (
        first_per_bucket.groupBy("example")
        .count()
        .where(col("count") == _BANDS)
        .select("example")
    )


def _extract_distinct_terms(batch: pa.RecordBatch) -> Columns:
    """Return one row per distinct term in each text."""
    terms = _Terms.of(batch["text"])
    text_indices = np.tile(segment_ids(terms.word_counts), len(terms.hashes))
    hashes = np.concatenate(terms.hashes)
    unique_indices = np.unique(
        hashes + mix64(text_indices.view(np.uint64)), return_index=True
    )[1]
    examples = batch.select(["toxic", "fold"]).take(text_indices[unique_indices])
    return {
        "term": hashes[unique_indices].view(np.int64),
        "toxic": examples["toxic"],
        "fold": examples["fold"],
    }


def _build_vocabularies(examples: DataFrame, max_terms: int) -> list[_Vocabulary]:
    """Select each model's vocabulary from the per-class document frequencies in its training folds."""
    doc_terms = map_slices(
        examples, _extract_distinct_terms, "term long, toxic boolean, fold int"
    )
    count_exprs = [
        count_if((col("toxic") == toxic) & (col("fold") != model_index)).alias(
            f"{name}_{model_index}"
        )
        for model_index in _MODEL_INDICES
        for name, toxic in (("toxic", True), ("ordinary", False))
    ]
    with materialized(doc_terms.groupBy("term").agg(*count_exprs)) as terms:
        size_exprs = [
            struct(*(agg_fn(name).alias(name) for name in terms.columns[1:]))
            for agg_fn in (F.sum, F.max)
        ]
        total_counts, max_counts = terms.agg(*size_exprs).first()
        g_columns = {}
        for model_index in _MODEL_INDICES:
            # Class size is either the sum or the maximum of its document frequencies. Long texts bias one estimate
            # and short texts the other, so take the median of both statistics and 0 to keep only what both support.
            estimates = array(
                _signed_g_statistic(model_index, total_counts),
                lit(0.0),
                _signed_g_statistic(model_index, max_counts),
            )
            g_columns[f"evidence_{model_index}"] = sort_array(estimates)[1]
        max_abs_g = greatest(*map(F.abs, g_columns))
        significant_terms = (
            terms.withColumns(g_columns)
            .select("term", *g_columns)
            .where(max_abs_g >= _MIN_EVIDENCE)
        )
        hashes, *g_by_model = _collect_arrays(
            significant_terms.orderBy(max_abs_g.desc(), "term").limit(max_terms)
        )
    return [_Vocabulary.of(hashes, g_statistics) for g_statistics in g_by_model]


def _signed_g_statistic(model_index: int, class_sizes: Row) -> Column:
    """Return a term's G statistic, negated for non-toxic terms, or 0 if its rate ratio is below ``_MIN_RATE_RATIO``."""
    toxic_col = f"toxic_{model_index}"
    non_toxic_col = f"ordinary_{model_index}"
    totals = {name: class_sizes[name] or 1 for name in (toxic_col, non_toxic_col)}
    rates = {name: col(name) / total for name, total in totals.items()}
    pooled_rate = (col(toxic_col) + col(non_toxic_col)) / (
        totals[toxic_col] + totals[non_toxic_col]
    )
    summands = [
        when(rate > 0, col(name) * log(rate / pooled_rate)).otherwise(0.0)
        for name, rate in rates.items()
    ]
    meets_rate_ratio = greatest(*rates.values()) >= _MIN_RATE_RATIO * least(
        *rates.values()
    )
    return when(
        meets_rate_ratio,
        2 * sum(summands) * signum(rates[toxic_col] - rates[non_toxic_col]),
    ).otherwise(0.0)


def _count_bigrams(
    batch: pa.RecordBatch, vocabularies: Sequence[_Vocabulary]
) -> Columns:
    terms = _Terms.of(batch["text"])
    words = pa.table(
        batch.select(["toxic", "fold"]).take(segment_ids(terms.word_counts))
    )
    count_tables = []
    for model_index, vocabulary in enumerate(vocabularies):
        training_rows = words.append_column(
            "bigram", [vocabulary.bigrams(terms)]
        ).filter(pc.not_equal(words["fold"], model_index))
        count_tables.append(
            training_rows.group_by(["bigram", "toxic"], use_threads=False).aggregate(
                [([], "count_all")]
            )
        )
    combined = pa.concat_tables(count_tables)
    columns = {name: combined[name].combine_chunks() for name in combined.column_names}
    return {"model": segment_ids([len(table) for table in count_tables]), **columns}


def _fit_ratio_models(
    examples: DataFrame, vocabularies: Sequence[_Vocabulary]
) -> list[_LikelihoodRatioModel]:
    schema = "model long, bigram long, toxic boolean, count_all long"
    partial_counts = map_slices(
        examples, partial(_count_bigrams, vocabularies=vocabularies), schema
    )
    model_indices, keys, toxic, counts = _collect_arrays(
        partial_counts.groupBy("model", "bigram", "toxic").agg(F.sum("count_all"))
    )
    ratio_models = []
    for model_index, vocabulary in enumerate(vocabularies):
        mask = model_indices == model_index
        ratio_models.append(
            _LikelihoodRatioModel(
                vocabulary,
                *class_models(keys[mask], counts[mask], toxic[mask], vocabulary.size),
            )
        )
    return ratio_models


def _score_out_of_fold(
    batch: pa.RecordBatch, contrasts: Sequence[_LikelihoodRatioModel]
) -> Columns:
    terms = _Terms.of(batch["text"])
    log_ratios = np.choose(
        batch["fold"].to_numpy(),
        [model.per_word(terms) for model in contrasts[:_FOLDS]],
    )
    return {"ratio": log_ratios, "words": terms.word_counts, "toxic": batch["toxic"]}
