"""Deduplicate passages across documents by iteratively doubling the window length.

A long window can only repeat if the shorter windows inside it do. Short windows are therefore counted first,
and only the passages in which they repeat advance to windows of twice the length. Iteration stops when no
candidates remain or the full length is reached.

Below the full length, it is enough to count each long window's minimizer, the short window with the lowest
hash: identical long windows have the same minimizer, and adjacent windows usually share one. The final level
counts every remaining window by a 128-bit hash. Each level is an aggregation, so even a passage found in a
third of all documents is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, expr

from martworks.llm.arrays import (
    Words,
    merge_overlapping_windows,
    segment_ids,
    concat_ranges,
    run_starts,
    mix64,
    sliding_minimum,
    window_hashes,
)
from martworks.llm.batches import Columns, as_bytes, to_list_array, map_slices
from martworks.llm.documents import DOC_KEY_COLUMNS, utf8_texts, join_findings
from martworks.operators.joins import lookup
from martworks.sources.scratch import materialize

_CANDIDATES_SCHEMA = "doc long, version int, passages array<struct<start: long, end: long, text: binary>>"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining words joined by spaces as ``text``, ``n_words``,
    ``n_removed``, and the ``removed`` spans as zero-based, half-open word ranges. ``first_length`` is the
    window length of the first level and does not affect the result.

    Repeats within a single document are kept, as are texts shorter than a window. Rows with the same id are
    never deduplicated against each other, and a null id sorts last.
    """
    if min(window, first_length) < 1:
        raise ValueError("window lengths must be positive")
    texts = utf8_texts(docs)
    length = min(first_length, window)
    initial_candidates = texts.select(
        *DOC_KEY_COLUMNS, expr("array(struct(0L AS start, text)) AS passages")
    )
    candidates = _prune_candidates(initial_candidates, length, window)
    while length < window and not candidates.isEmpty():
        length = min(2 * length, window)
        candidates = _prune_candidates(candidates, length, window)

    spans = arrays_zip(
        col("passages.start").alias("start"), col("passages.end").alias("end")
    )
    removed = candidates.select(*DOC_KEY_COLUMNS, spans.alias("removed")).distinct()
    return map_slices(
        join_findings(texts, removed, "left").select("doc_id", "text", "removed"),
        _remove_passages,
        _RESULT_SCHEMA,
    )


def _prune_candidates(candidates: DataFrame, length: int, window: int) -> DataFrame:
    """Run one pruning level and return the parts of the candidate passages that may still be duplicates.

    A window is cleared (ruled out as a duplicate) if its key occurs in only one document. At the full
    length, it is cleared in the first document that contains it.
    """
    keys = map_slices(
        candidates,
        partial(_extract_window_keys, length=length, window=window),
        "key long, check long, doc long",
    )
    doc_ranges = keys.groupBy("key", "check").agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last_doc")
    )
    cleared_keys = (
        doc_ranges if length == window else doc_ranges.where("doc = last_doc")
    )
    joined = lookup(
        candidates,
        cleared_keys.groupBy("doc").agg(collect_list("key").alias("cleared")),
        ["doc"],
    )
    remaining = map_slices(
        joined,
        partial(_trim_passages, length=length, window=window),
        _CANDIDATES_SCHEMA,
    )
    return materialize(remaining.where("size(passages) > 0"))


@dataclass(frozen=True)
class _Windows:
    """Full-length windows of a batch's passages, with the start word index, batch row and current-level key of each."""

    words: Words
    word_hashes: np.ndarray
    passage_rows: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, length: int, window: int) -> _Windows:
        words = Words.of(as_bytes(batch["passages"].flatten().field("text")))
        passage_rows = segment_ids(batch["passages"].value_lengths().to_numpy())
        window_counts = np.maximum(words.counts() - window + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        hashes = words.hashes()
        keys = sliding_minimum(window_hashes(hashes, length), window - length + 1)[
            starts
        ]
        return cls(
            words,
            hashes,
            passage_rows,
            starts,
            np.repeat(passage_rows, window_counts),
            keys.view(np.int64),
        )


def _extract_window_keys(batch: pa.RecordBatch, length: int, window: int) -> Columns:
    windows = _Windows.of(batch, length, window)
    run_offsets = run_starts(windows.keys, windows.rows)
    # Only the final level needs a second hash: a collision at a lower level just delays pruning a candidate.
    check_hashes = np.zeros(len(run_offsets), np.int64)
    if length == window:
        check_hashes = window_hashes(mix64(windows.word_hashes), window)[
            windows.starts[run_offsets]
        ].view(np.int64)
    return {
        "key": windows.keys[run_offsets],
        "check": check_hashes,
        "doc": batch["doc"].take(windows.rows[run_offsets]),
    }


def _trim_passages(batch: pa.RecordBatch, length: int, window: int) -> Columns:
    """Trim each row's passages to the words covered by windows whose key is not in the row's ``cleared`` list."""
    windows = _Windows.of(batch, length, window)
    words = windows.words
    run_offsets = run_starts(windows.keys, windows.rows)
    salts = mix64(np.arange(len(batch), dtype=np.uint64)).view(np.int64)
    cleared_rows = segment_ids(batch["cleared"].value_lengths().fill_null(0).to_numpy())
    cleared_keys = pa.array(batch["cleared"].flatten().to_numpy() ^ salts[cleared_rows])
    is_cleared = pc.is_in(
        windows.keys[run_offsets] ^ salts[windows.rows[run_offsets]], cleared_keys
    ).to_numpy(zero_copy_only=False)
    is_candidate = np.repeat(
        ~is_cleared, np.diff(run_offsets, append=len(windows.keys))
    )

    starts, ends = merge_overlapping_windows(windows.starts[is_candidate], window)
    passage_indices = np.searchsorted(words.bounds, starts, "right") - 1
    shifts = (
        batch["passages"].flatten().field("start").to_numpy()[passage_indices]
        - words.bounds[passage_indices]
    )
    byte_spans = zip(words.starts[starts], words.ends[ends - 1])
    texts = pa.array([words.data[start:end] for start, end in byte_spans], pa.binary())
    passages = pa.StructArray.from_arrays(
        [starts + shifts, ends + shifts, texts], ["start", "end", "text"]
    )
    passage_counts = np.bincount(
        windows.passage_rows[passage_indices], minlength=len(batch)
    )
    return {
        "doc": batch["doc"],
        "version": batch["version"],
        "passages": to_list_array(passages, passage_counts),
    }


def _remove_passages(batch: pa.RecordBatch) -> Columns:
    removed = [spans or [] for spans in batch["removed"].to_pylist()]
    texts, counts_before, counts_after = [], [], []
    for text, spans in zip(as_bytes(batch["text"]), removed):
        words = text.split()
        counts_before.append(len(words))
        for span in reversed(spans):
            del words[span["start"] : span["end"]]
        counts_after.append(len(words))
        texts.append(b" ".join(words))
    return {
        "doc_id": batch["doc_id"],
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": counts_before,
        "n_removed": np.subtract(counts_before, counts_after),
        "removed": removed,
    }
