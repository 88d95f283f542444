"""Byte-level BPE tokenization from a rank file, vectorized over padded matrices.

A regex pre-tokenizes each text into pieces. The distinct pieces in a batch are bucketed by length, with one
matrix row per piece. Each round merges the leftmost lowest-rank pair in every row, shifts the remaining tokens
left, and looks up the two new pairs in a hash table. Rows with no remaining merges are removed from the matrix.

Encoding and decoding are narrow transformations, so neither requires a shuffle.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from martworks.llm.arrays import HashTable, offsets, concat_ranges
from martworks.llm.batches import to_list_array, with_arrow_batch_limit
from martworks.llm.documents import text_or_empty
from martworks.llm.pieces import split_pieces

_PADDING = -1
_NO_MERGE = np.iinfo(np.int32).max
# Each merge scans the whole row, so the matrix algorithm is quadratic in piece length.
_MAX_MATRIX_WIDTH = 1024


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: token id to bytes, byte to token id, and token pair to merged token id.

    A token's id is its rank, and lower ranks merge first.
    """

    tokens: pa.Array
    byte_tokens: np.ndarray
    merges: HashTable

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line. Only the driver needs access to the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_tokens, HashTable.of(_pair_keys(left, right), merged))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, or ``_NO_MERGE`` if there is none (e.g. the pair includes padding)."""
        return self.merges.get(_pair_keys(left, right).ravel(), _NO_MERGE).reshape(
            left.shape
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, output_col: str = "token_ids"
) -> DataFrame:
    """Tokenize each row's full ``text`` into ``output_col``, replacing any existing column of that name.

    No special tokens are used. Null or empty text produces an empty array, and invalid UTF-8 is replaced with
    U+FFFD.
    """

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return _encode_texts(texts, vocabulary)

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every expression that uses the ids.
    return with_arrow_batch_limit(docs).withColumn(
        output_col, encode_udf.asNondeterministic()(make_valid_utf8(text_or_empty()))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode ``ids_col`` to bytes in ``output_col``. A null array, null id or unknown id produces null."""

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, vocabulary)

    return with_arrow_batch_limit(df).withColumn(output_col, decode_udf(ids_col))


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` as in ``encode``, plus a ``round_trips`` flag for whether they decode back to the text.

    Uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
    """

    @arrow_udf("struct<ids: array<int>, round_trips: boolean>")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = _encode_texts(texts, vocabulary)
        round_trips = pc.equal(
            _decode_token_ids(ids, vocabulary), texts.cast(pa.binary())
        )
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trips"])

    return (
        with_arrow_batch_limit(docs)
        .withColumn(
            "token_ids",
            round_trip_udf.asNondeterministic()(make_valid_utf8(text_or_empty())),
        )
        .withColumn("round_trips", col("token_ids.round_trips"))
        .withColumn("token_ids", col("token_ids.ids"))
    )


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pieces, text_offsets = split_pieces(texts.to_pylist())
    dict_encoded = pieces.cast(pa.binary()).dictionary_encode()
    ids, starts, sizes = _encode_pieces(dict_encoded.dictionary, vocabulary)
    indices = dict_encoded.indices.to_numpy()
    return to_list_array(
        ids[concat_ranges(starts[indices], sizes[indices])],
        np.diff(offsets(sizes[indices])[text_offsets]),
    )


def _decode_token_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = id_lists.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.tokens))
    )
    tokens = vocabulary.tokens.take(pc.if_else(in_range, flat_ids, None))
    decoded = pc.binary_join(
        to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64)


def _encode_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of token ids, along with each piece's start offset and token count."""
    vocab_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    lengths = pc.binary_length(pieces).to_numpy()
    # A piece found in the vocabulary is encoded as a single token, even if no merge sequence produces it.
    matched_indices = np.flatnonzero(vocab_ids >= 0)
    chunks = [(matched_indices, vocab_ids[matched_indices, None])]
    bucket_widths = np.where(
        vocab_ids >= 0, 0, 2 ** np.ceil(np.log2(np.maximum(lengths, 1)))
    )
    for width in np.unique(bucket_widths[bucket_widths > 0]).astype(int):
        indices = np.flatnonzero(bucket_widths == width)
        raw_bytes = pc.binary_join(
            to_list_array(pieces.take(indices), np.array([len(indices)])), b""
        )[0].as_py()
        matrix = np.full((len(indices), width), _PADDING, np.int32)
        matrix[np.arange(width) < lengths[indices, None]] = vocabulary.byte_tokens[
            np.frombuffer(raw_bytes, np.uint8)
        ]
        merge_fn = _merge_in_rounds if width <= _MAX_MATRIX_WIDTH else _merge_by_heap
        chunks += [
            (indices[rows], tokens) for rows, tokens in merge_fn(matrix, vocabulary)
        ]

    piece_order = np.concatenate([indices for indices, _ in chunks])
    starts, sizes = np.empty((2, len(pieces)), np.int64)
    sizes[piece_order] = np.concatenate(
        [(tokens != _PADDING).sum(axis=1) for _, tokens in chunks]
    )
    starts[piece_order] = offsets(sizes[piece_order])[:-1]
    return (
        np.concatenate([tokens[tokens != _PADDING] for _, tokens in chunks]),
        starts,
        sizes,
    )


def _merge_in_rounds(
    tokens: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply one merge per row per round, yielding the indices and padded tokens of rows as they finish."""
    tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=_PADDING)
    ranks = vocabulary.merged(tokens[:, :-1], tokens[:, 1:])
    row_ids = np.arange(len(tokens))
    while len(row_ids):
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(pos)), pos]
        can_merge = min_ranks != _NO_MERGE
        if not can_merge.all():
            yield row_ids[~can_merge], tokens[~can_merge]
            row_ids, tokens, ranks, pos, min_ranks = (
                arr[can_merge] for arr in (row_ids, tokens, ranks, pos, min_ranks)
            )

        prefix_mask = np.arange(ranks.shape[1]) < pos[:, None]
        tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(row_ids))
        tokens[rows, pos] = min_ranks
        ranks[rows, pos - 1] = vocabulary.merged(tokens[rows, pos - 1], min_ranks)
        ranks[rows, pos] = vocabulary.merged(min_ranks, tokens[rows, pos + 1])


def _merge_by_heap(
    matrix: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge wide rows in ``O(n log n)`` using a heap, with the same merge order as ``_merge_in_rounds``."""
    occupied = vocabulary.merges.values >= 0
    merges = dict(
        zip(
            vocabulary.merges.keys[occupied].tolist(),
            vocabulary.merges.values[occupied].tolist(),
        )
    )
    for row_id, row in enumerate(matrix):
        tokens = [_PADDING, *row[row != _PADDING].tolist(), _PADDING]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        pairs = (
            (merges.get(tokens[pos] << 32 | tokens[pos + 1]), pos)
            for pos in range(len(tokens) - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            if merges.get(tokens[pos] << 32 | tokens[next_pos[pos]]) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = rank, _PADDING
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    rank := merges.get(tokens[left] << 32 | tokens[next_pos[left]])
                ) is not None:
                    heapq.heappush(heap, (rank, left))
        yield np.array([row_id]), np.array([tokens], np.int32)
