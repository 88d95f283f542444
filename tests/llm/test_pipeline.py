"""Integration tests that run the corpus pipeline stages in sequence."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from martworks.sources.scratch import materialize
from tests.llm.corpus import documents, edge_case_documents, prose, read_rows


def stage_outputs(spark, docs_df, tables_dir):
    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, tables_dir))
        outputs[name] = docs_df.collect()
    return outputs


def test_each_stage_processes_previous_stage_output(spark, sample_tables):
    labels = dict(read_rows(sample_tables, "labels", "doc_id", "toxic"))
    stored_rows = read_rows(sample_tables, "documents", "doc_id", "text", "lang")
    toxic_text = next(
        text
        for doc_id, text, lang in stored_rows
        if labels.get(doc_id) and lang == "en"
    )
    duplicates = [
        (2, prose(200, 2), "a"),
        (3, prose(200, 2).replace("a", "A"), "b"),
        (4, prose(199, 2), "c"),
    ]
    rows = [(1, toxic_text, "a"), *duplicates, *edge_case_documents()]
    outputs = stage_outputs(spark, documents(spark, rows), sample_tables)
    ids = {
        name: Counter(row.doc_id for row in output) for name, output in outputs.items()
    }

    assert Counter(row[0] for row in rows) - ids["toxicity"] == Counter([1])
    assert ids["toxicity"] - ids["exact_dedup"] == Counter([2, 9001, 9006, None])
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([4, 9003])
    assert (
        ids["mix_sources"].keys() <= ids["near_dedup"].keys() - {9002}
        and ids["mix_sources"][3] == 3
    )
    assert ids["byte_bpe"] == ids["mix_sources"]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in outputs["byte_bpe"]
    )


def test_all_stages_handle_empty_input(spark, small_tables):
    assert not any(stage_outputs(spark, documents(spark, []), small_tables).values())


def test_pipeline_tokenises_distinct_documents_at_most_three_times(spark, small_tables):
    texts = dict(read_rows(small_tables, "documents", "doc_id", "text"))
    result = corpus_pipeline.run(spark, small_tables).collect()
    repeats = Counter(row.doc_id for row in result)
    assert len({texts[doc_id] for doc_id in repeats}) == len(repeats) > len(texts) / 2
    assert max(repeats.values()) <= 3 and all(row.round_trips for row in result)
