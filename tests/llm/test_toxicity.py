"""Tests for the Kneser-Ney smoothing formula and toxicity scores on held-out labels. The toxic words are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from martworks.llm import queries
from martworks.llm.kneser_ney import class_models
from martworks.llm.toxicity import fit_toxicity
from tests.building import create_df
from tests.comparing import assert_rows_equal, planned
from tests.llm.corpus import documents, edge_case_documents, read_rows, words

NON_TOXIC_WORDS = words(300, 0)
TOXIC_WORDS = ["zorblax", "quux", "wyzzle"]


def text(seed, toxic_words=(), size=80):
    rng = random.Random(seed)
    tokens = rng.choices(NON_TOXIC_WORDS, k=size) + list(toxic_words)
    rng.shuffle(tokens)
    return " ".join(tokens)


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, text(i, random.Random(i).choices(TOXIC_WORDS, k=2 + i % 3) * (i % 4 == 0)))
        for i in range(400)
    ]
    near_duplicates = [
        (i, text(0, TOXIC_WORDS) + f" and a harmless {i} refrain")
        for i in range(400, 480)
    ]
    label_rows = [(i, int(i % 4 == 0 or i >= 400)) for i in range(480)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9004, 0),
        (9006, 0),
        (12345, 1),
    ]
    docs_df = documents(spark, rows + near_duplicates + edge_case_documents())
    return fit_toxicity(
        docs_df, labels(spark, label_rows + edge_case_labels), max_per_class=200
    )


def test_class_model_probabilities_match_formula_and_sum_to_one():
    size = 3
    keys = np.array([0 * size + 1, 1 * size + 1, 0 * size + 0, 0 * size + 1])
    counts = np.array([4, 1, 9, 1])
    first, second = class_models(
        keys, counts, np.array([True, True, False, False]), size
    )
    for model in (first, second):
        assert model.probabilities(np.arange(size**2)).reshape(size, size).sum(
            axis=1
        ) == pytest.approx(1)

    # Token 0 ends one of the three distinct bigrams, and that bigram occurs only in the second class.
    shared = (1 - 0.75) / 3 + 0.75 * 2 / 3 / size
    assert first.probabilities(np.array([0]))[0] == pytest.approx(
        0.75 * 1 / 4 * (0.75 * 1 / 2 * shared)
    )
    continuation = (1 - 0.75) / 2 + 0.75 * 2 / 2 * shared
    assert second.probabilities(np.array([0]))[0] == pytest.approx(
        (9 - 0.75) / 10 + 0.75 * 2 / 10 * continuation
    )


def test_detects_toxic_words_regardless_of_case_inflection_or_position(spark, model):
    toxic_ending = text(1002, size=9000) + " quux a" * 400
    toxic = [
        text(1000, ["“ZORBLAX!”", "Quux,", "wyzzle"]),
        text(1001, ["zorblaxes"] * 3),
        toxic_ending,
    ]
    clean = [
        text(1003),
        text(1004, size=30_000),
        text(1005, size=3),
        "and a harmless refrain",
        "never seen before",
    ]
    retained = [*enumerate(clean), *edge_case_documents()]
    result_df = model.drop_toxic(documents(spark, [*enumerate(toxic), *retained]), 0.7)
    assert_rows_equal(result_df, documents(spark, retained).collect())
    assert "Exchange" not in planned(result_df)


def test_texts_without_words_score_zero(spark, model):
    scored_df = model.with_scores(
        documents(spark, [(1, None), (2, ""), (None, " ?! ")])
    )
    assert_rows_equal(scored_df.select("score"), [(0.0,)] * 3)
    assert model.with_scores(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, marks):
    docs_df = documents(spark, [(1, text(1, TOXIC_WORDS)), (2, None)])
    assert_rows_equal(
        fit_toxicity(docs_df, labels(spark, marks))
        .with_scores(docs_df)
        .select("score"),
        [(0.0,)] * 2,
    )


def test_toxicity_query_has_high_precision_and_recall_on_held_out_labels(
    spark, larger_tables
):
    true_labels = dict(read_rows(larger_tables, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, larger_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    toxic, predicted = np.array(
        [(true_labels[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    # One in sixteen documents labelled toxic contains no toxic words, which limits recall.
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.95
