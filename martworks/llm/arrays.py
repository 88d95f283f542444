"""Vectorised word splitting, hashing and sliding windows over batches of texts, using flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_MAX_VECTORISED_BYTES = 24


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    values ^= values >> 27
    values *= np.uint64(_SECOND_MULTIPLIER)
    values ^= values >> 31
    return values


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def segment_ids(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def merge_overlapping_windows(
    starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows and return the merged starts and ends. ``starts`` must be in ascending order."""
    is_boundary = (
        np.diff(starts, prepend=-length, append=np.iinfo(np.int64).max // 2) >= length
    )
    return starts[is_boundary[:-1]], starts[is_boundary[1:]] + length


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def span_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span."""
    lanes = sliding_uint64(data)
    hashes = mix64(
        (lanes[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * np.uint64(GOLDEN)
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                lanes[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), sizes[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start : start + size]) for start, size in spans),
        np.uint64,
    )
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``length`` hashes by recursively combining its halves."""
    if length == 1:
        return hashes
    half = length // 2
    half_hashes = window_hashes(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(GOLDEN, half, 1 << 64)) + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(GOLDEN) + hashes[length - 1 :]
        if length % 2
        else combined
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as spans of one buffer. Text ``i`` starts at word ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        data = b" ".join([b"", *texts, b""])
        in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets([len(text) + 1 for text in texts])),
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends - self.starts)


@dataclass(frozen=True)
class HashTable:
    """A vectorised linear-probing hash table that maps distinct 64-bit keys to non-negative integers."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashTable:
        capacity = max(4 << len(keys).bit_length(), 1 << 12)
        table = cls(np.zeros(capacity, np.uint64), np.full(capacity, -1, np.int32))
        slots = table._first_slots(keys)
        while len(keys):
            can_insert = np.zeros(len(keys), bool)
            can_insert[np.unique(slots, return_index=True)[1]] = True
            can_insert &= table.values[slots] < 0
            table.keys[slots[can_insert]], table.values[slots[can_insert]] = (
                keys[can_insert],
                values[can_insert],
            )
            keys = keys[~can_insert]
            values = values[~can_insert]
            slots = (slots[~can_insert] + 1) % capacity
        return table

    def get(self, keys: np.ndarray, default: int | np.ndarray) -> np.ndarray:
        slots = self._first_slots(keys)
        results = self.values[slots]
        pending = np.flatnonzero((results >= 0) & (self.keys[slots] != keys))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) % len(self.keys)
            results[pending] = self.values[next_slots]
            pending = pending[
                (results[pending] >= 0) & (self.keys[next_slots] != keys[pending])
            ]
        return np.where(results < 0, default, results)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(GOLDEN) >> (65 - len(self.keys).bit_length())).view(
            np.int64
        )
