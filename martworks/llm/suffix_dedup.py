"""Remove byte substrings that repeat anywhere in a corpus, using suffix arrays over size-bounded shards.

Identical substrings must be co-located in one shard, so the corpus is partitioned by content:

1. Every window of the target length selects an *anchor*, a substring of half that length, based only on the
   window's bytes. A window whose anchor occurs only once cannot repeat.
2. Every other anchor is assigned a partition key (``home``) that identifies one of the text blocks containing
   it. Adjacent windows with the same key form a *piece*, and identical pieces are counted and sent once.
3. Pieces are packed into shards without splitting a partition key. In a shard's suffix array, identical
   windows are adjacent entries whose common prefix is at least a window long.
4. The pieces of a hot anchor (``crowded``) would skew a partition, so they are spread over all shards. Each
   shard emits a 128-bit hash of every distinct window in them, and a hash emitted by multiple shards also
   marks a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from martworks.llm.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    merge_overlapping_windows,
    sliding_uint64,
    offsets,
    concat_ranges,
    run_starts,
    sliding_minimum,
    span_hashes,
)
from martworks.llm.batches import (
    Columns,
    arrow_schema,
    as_bytes,
    to_list_array,
    with_arrow_batch_limit,
    map_slices,
)
from martworks.llm.documents import DOC_KEY_COLUMNS, utf8_texts, join_findings
from martworks.llm.suffix_arrays import build_plcp_array, build_suffix_array
from martworks.operators.joins import lookup
from martworks.sources.scratch import materialize, materialized

_HOME_BYTES = 1 << 12
# Pieces are also split at this interval, so that a very long or periodic text cannot overflow a shard.
_PIECE_BYTES = 1 << 16
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RUNS_SCHEMA = (
    "doc long, version int, start long, end long, anchor long, occurrences long"
)
_FINDINGS_SCHEMA = f"piece binary, spans {_SPANS_TYPE}, reports array<struct<start: long, hash: binary, repeated: boolean>>"
_RESULT_SCHEMA = f"doc_id long, kept binary, n_bytes long, removed {_SPANS_TYPE}"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 19, crowd: int = 64
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also occurs at another position in any document.

    Returns one row per input row: ``doc_id``, the ``kept`` bytes, ``n_bytes`` before removal, and the maximal
    ``removed`` spans as zero-based, half-open byte ranges. All occurrences are removed, including the first,
    and a span boundary may split a multi-byte character. Matches never cross documents, so texts shorter than
    ``length`` are unchanged. Duplicate rows count as separate occurrences, and ids may be null.

    A shard is closed once it reaches ``shard_bytes``, and an anchor is treated as a hot key if it occurs in
    more than ``crowd`` places. Neither setting affects the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = utf8_texts(docs)
    with materialized(
        map_slices(
            texts.drop("doc_id"), partial(_anchor_runs, length=length), _RUNS_SCHEMA
        )
    ) as runs:
        piece_bounds = materialize(_piece_bounds(runs, crowd))
    with materialized(_split_into_pieces(texts, piece_bounds, length)) as pieces:
        with materialized(_search_shards(pieces, length, shard_bytes)) as shard_results:
            removed = materialize(
                _document_spans(pieces, _piece_spans(shard_results, length))
            )
    return map_slices(
        join_findings(texts, removed, "left").select("doc_id", "text", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _anchor_runs(batch: pa.RecordBatch, length: int) -> Columns:
    """Return the runs of window start positions that share an anchor, with the anchor's occurrence count per run."""
    texts = as_bytes(batch["text"])
    data = b"".join(texts)
    bounds = offsets([len(text) for text in texts])
    anchor_bytes = (length + 1) // 2
    # Select the anchor with the lowest prefix hash. The low 32 bits store its position, so ties go to the leftmost.
    priorities = (
        sliding_uint64(data) & LOW_BYTE_MASKS[min(anchor_bytes, 8)]
    ) * np.uint64(GOLDEN) & ~LOW_BYTE_MASKS[4]
    priorities |= np.arange(len(data), dtype=np.uint64)
    minimizers = sliding_minimum(priorities, length - anchor_bytes + 1)

    limits = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    edges = np.unique(np.concatenate([run_starts(minimizers), bounds, limits]))
    rows = np.searchsorted(bounds, edges[:-1], "right") - 1
    in_bounds = edges[:-1] < limits[rows]
    starts, ends, rows = edges[:-1][in_bounds], edges[1:][in_bounds], rows[in_bounds]
    anchor_starts = (minimizers[starts] & LOW_BYTE_MASKS[4]).view(np.int64)
    anchors = span_hashes(
        data, anchor_starts, np.full(len(anchor_starts), anchor_bytes)
    ).view(np.int64)

    starts = starts - bounds[rows]
    ends = ends - bounds[rows]
    run_offsets = run_starts(anchors, rows, starts // _HOME_BYTES)
    occurrences = np.diff(run_offsets, append=len(anchors))
    return {
        **{name: batch[name].take(rows[run_offsets]) for name in DOC_KEY_COLUMNS},
        "start": starts[run_offsets],
        "end": ends[run_offsets + occurrences - 1],
        "anchor": anchors[run_offsets],
        "occurrences": occurrences,
    }


def _piece_bounds(runs: DataFrame, crowd: int) -> DataFrame:
    """Return the first and last run of each piece, per document. ``home`` is null for hot anchors."""
    block_id = xxhash64(*DOC_KEY_COLUMNS, expr(f"start div {_HOME_BYTES}"))
    partition_keys = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"),
        when(count("*") <= crowd, F.min(block_id)).alias("home"),
    )
    keyed_runs = lookup(
        runs.drop("occurrences"),
        partition_keys.where("total > 1").drop("total"),
        ["anchor"],
        "inner",
    )
    label = struct("home", expr(f"start div {_PIECE_BYTES} AS stretch")).alias("label")
    sorted_runs = sort_array(collect_set(struct("start", "end", label))).alias("runs")
    merges_with_previous = (
        "get(runs, i - 1).end <=> run.start AND get(runs, i - 1).label = run.label"
    )
    merges_with_next = (
        "get(runs, i + 1).start <=> run.end AND get(runs, i + 1).label = run.label"
    )
    return (
        keyed_runs.groupBy(*DOC_KEY_COLUMNS)
        .agg(sorted_runs)
        .selectExpr(
            *DOC_KEY_COLUMNS,
            f"filter(runs, (run, i) -> NOT ({merges_with_previous})) AS firsts",
            f"filter(runs, (run, i) -> NOT ({merges_with_next})) AS lasts",
        )
    )


def _split_into_pieces(
    texts: DataFrame, piece_bounds: DataFrame, length: int
) -> DataFrame:
    content_expr = f"substring(text, int(a.start + 1), int(z.end - a.start + {length - 1})) AS content"
    pieces_expr = f"inline(zip_with(firsts, lasts, (a, z) -> struct(a.start AS start, a.label.home AS home, {content_expr})))"
    pieces = join_findings(texts, piece_bounds, "inner").selectExpr(
        *DOC_KEY_COLUMNS, pieces_expr
    )
    return pieces.withColumn("piece", unhex(substring(sha2("content", 256), 1, 32)))


def _search_shards(pieces: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    output_schema = arrow_schema(_FINDINGS_SCHEMA)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _pack_shards(batches, shard_bytes):
            yield pa.RecordBatch.from_pydict(
                _search_shard(shard, length), output_schema
            )

    distinct_pieces = pieces.groupBy("home", "piece", "content").agg(
        count("*").alias("copies")
    )
    keyed_pieces = distinct_pieces.withColumns(
        {"crowded": isnull("home"), "home": coalesce("home", xxhash64("piece"))}
    )
    return (
        with_arrow_batch_limit(keyed_pieces)
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(search_partition, _FINDINGS_SCHEMA)
    )


def _pack_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[dict]]:
    """Pack pieces into shards without splitting a partition key. The input must be sorted by ``home``."""
    shard, size = [], 0
    for batch in batches:
        for piece in batch.to_pylist():
            if size >= shard_bytes and piece["home"] != shard[-1]["home"]:
                yield shard
                shard, size = [], 0
            shard.append(piece)
            size += len(piece["content"])
    if shard:
        yield shard


def _search_shard(pieces: list[dict], length: int) -> Columns:
    """Return each piece's duplicate spans within the shard, and the window hashes to compare across shards."""
    data = b"".join(piece["content"] + b" " for piece in pieces)
    bounds = offsets([len(piece["content"]) + 1 for piece in pieces])
    text = np.frombuffer(data, np.uint8).astype(np.int16) + 2
    text[bounds[1:] - 1] = 1
    text[-1] = 0
    suffix_array = build_suffix_array(text)
    group_by_position = np.empty(len(text), np.int32)
    group_by_position[suffix_array] = np.cumsum(
        build_plcp_array(text, suffix_array)[suffix_array] < length
    )

    window_counts = np.diff(bounds) - length
    window_starts = concat_ranges(bounds[:-1], window_counts)
    group_ids = group_by_position[window_starts]
    is_repeated = (
        np.bincount(
            group_ids, np.repeat([piece["copies"] for piece in pieces], window_counts)
        )[group_ids]
        > 1
    )
    hot_indices = np.flatnonzero(
        np.repeat([piece["crowded"] for piece in pieces], window_counts)
    )
    report_indices = hot_indices[
        np.sort(np.unique(group_ids[hot_indices], return_index=True)[1])
    ]
    hashes = [
        xxhash.xxh3_128_digest(data[start : start + length])
        for start in window_starts[report_indices].tolist()
    ]

    starts, ends = merge_overlapping_windows(window_starts[is_repeated], length)
    span_counts, report_counts = (
        np.diff(np.searchsorted(positions, bounds))
        for positions in (starts, window_starts[report_indices])
    )
    span_shifts = np.repeat(bounds[:-1], span_counts)
    report_shifts = np.repeat(bounds[:-1], report_counts)
    spans = pa.StructArray.from_arrays(
        [starts - span_shifts, ends - span_shifts], ["start", "end"]
    )
    reports = pa.StructArray.from_arrays(
        [
            window_starts[report_indices] - report_shifts,
            pa.array(hashes, pa.binary()),
            is_repeated[report_indices],
        ],
        ["start", "hash", "repeated"],
    )
    return {
        "piece": [piece["piece"] for piece in pieces],
        "spans": to_list_array(spans, span_counts),
        "reports": to_list_array(reports, report_counts),
    }


def _piece_spans(shard_results: DataFrame, length: int) -> DataFrame:
    """Collect each piece's spans that repeat within its shard or across shards."""
    reports = shard_results.select("piece", inline("reports"))
    duplicate_hashes = reports.groupBy("hash").count().where("count > 1").select("hash")
    cross_shard_matches = lookup(
        reports.where("NOT repeated"), duplicate_hashes, ["hash"], "left_semi"
    )
    spans = shard_results.select("piece", inline("spans")).union(
        cross_shard_matches.select("piece", "start", col("start") + length)
    )
    return spans.groupBy("piece").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _document_spans(pieces: DataFrame, piece_spans: DataFrame) -> DataFrame:
    """Convert piece spans to document offsets and sort them per document. Spans may overlap."""
    joined = lookup(
        pieces.select(*DOC_KEY_COLUMNS, "piece", "start"),
        piece_spans,
        ["piece"],
        "inner",
    )
    shift_expr = (
        "transform(spans, s -> struct(start + s.start AS start, start + s.end AS end))"
    )
    spans = joined.selectExpr(*DOC_KEY_COLUMNS, f"explode({shift_expr}) AS span")
    return spans.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("span")).alias("spans")
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = as_bytes(batch["text"])
    cleaned_texts = []
    removed_spans = []
    for text, spans in zip(texts, batch["spans"].to_pylist()):
        merged = []
        for span in spans or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        gaps = zip(
            [0, *(span["end"] for span in merged)],
            [*(span["start"] for span in merged), len(text)],
        )
        cleaned_texts.append(b"".join(text[start:end] for start, end in gaps))
        removed_spans.append(merged)
    return {
        "doc_id": batch["doc_id"],
        "kept": cleaned_texts,
        "n_bytes": [len(text) for text in texts],
        "removed": removed_spans,
    }
