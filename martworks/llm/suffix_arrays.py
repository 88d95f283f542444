"""Build a shard's suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and its PLCP array.

A text is an array of non-negative integers terminated by a unique 0 sentinel.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PENDING = -1
_SHORTEST_WAVE, _LONGEST_WAVE = 160, 1 << 15
_MAX_COMPARISON_WIDTH = 1 << 12


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    A suffix is *S-type* if it is smaller than the next one and *L-type* if it is larger. An *LMS* (leftmost
    S-type) suffix is an S-type suffix preceded by an L-type one. The first induced sort orders the LMS
    substrings. Their ranks form a reduced text of at most half the length, whose suffix array orders the LMS
    suffixes for the final induced sort.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    order = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[order[is_lms[order]]]
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    all_unique = int(ranks.max()) + 1 == len(ranks)
    return buckets.induce(
        lms_positions[lms_order if all_unique else build_suffix_array(ranks)]
    )


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its suffix array predecessor.

    When both suffixes are preceded by the same symbol, the value is one less than at the previous position.
    Only the remaining, irreducible positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    previous_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(previous_symbols != previous_symbols[predecessors])
    match_ends = np.zeros(len(text), np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text) - irreducible
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat((text[:-1] < text[1:])[run_ends], np.diff(run_ends, prepend=-1)), True
    )


class _Buckets:
    """Bucket layout of a suffix array: one bucket per first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        self.text = text
        self.ends = np.cumsum(sizes)[1::2]
        self.for_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        self.larger_before = np.roll(np.where(is_s_type, -1, text), 1)
        self.smaller_before = np.roll(np.where(is_s_type, text, -1), 1)
        self.smaller_before[0] = -1

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the suffix order from sorted LMS suffixes: L-type in a forward scan, then S-type in a backward scan."""
        # Suffix 0 has no predecessor, so it serves as a placeholder that the scan skips.
        order = np.where(self.for_smaller, 0, _PENDING)
        symbols = self.text[sorted_lms]
        order[
            self.ends[symbols]
            - np.cumsum(np.bincount(symbols))[symbols]
            + np.arange(len(sorted_lms))
        ] = sorted_lms
        _scan(order, np.append(0, self.ends[:-1]), self.larger_before)

        reversed_order = np.where(self.for_smaller[::-1], _PENDING, order[::-1])
        reversed_order[-1] = len(order) - 1
        _scan(reversed_order, len(order) - self.ends, self.smaller_before)
        return reversed_order[::-1]


def _scan(
    order: np.ndarray, bucket_heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan ``order`` and write each suffix's predecessor, if it has a bucket, to that bucket's next free slot.

    All suffixes up to the first pending slot can be processed as one vectorized chunk (a wave). Chunks too
    small to amortize the NumPy overhead fall back to a scalar loop.
    """
    order_view = memoryview(order)
    heads_view = memoryview(bucket_heads)
    buckets_view = memoryview(predecessor_buckets)
    pos = chunk_size = 0
    while pos < len(order):
        lookahead = order[
            pos : pos + min(4 * max(chunk_size, _SHORTEST_WAVE), _LONGEST_WAVE)
        ]
        min_index = int(lookahead.argmin())
        chunk_size = min_index if lookahead[min_index] == _PENDING else len(lookahead)
        if chunk_size < _SHORTEST_WAVE:
            chunk_size = 2 * _SHORTEST_WAVE
            for suffix in order_view[pos : pos + chunk_size]:
                if (bucket := buckets_view[suffix]) >= 0:
                    order_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        else:
            buckets = predecessor_buckets[lookahead[:chunk_size]]
            source_indices = (buckets >= 0).nonzero()[0]
            source_indices = source_indices[
                buckets[source_indices].argsort(kind="stable")
            ]
            buckets = buckets[source_indices].astype(np.int64)
            target_slots = (
                bucket_heads[buckets]
                + np.arange(len(source_indices))
                - buckets.searchsorted(buckets)
            )
            order[target_slots] = lookahead[source_indices] - 1
            np.add.at(bucket_heads, buckets, 1)
        pos += chunk_size


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return, in text order, the dense rank of each substring that runs from one LMS position to the next."""
    starts = lms_positions[lms_order]
    sizes = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    is_new = np.ones(len(starts), bool)
    is_new[same_size + 1] = (
        _common_prefix_lengths(
            text, starts[same_size], starts[same_size + 1], sizes[same_size]
        )
        < sizes[same_size]
    )
    ranks = np.empty(len(starts), np.min_scalar_type(-int(is_new.sum())))
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, capped at that pair's limit."""
    windows = sliding_window_view(
        np.pad(text, (0, _MAX_COMPARISON_WIDTH)), _MAX_COMPARISON_WIDTH
    )
    prefix_lengths = np.zeros(len(left), np.int64)
    active_pairs, offset = np.arange(len(left)), 0
    while len(active_pairs):
        width = min(max(len(text) // len(active_pairs), 8), _MAX_COMPARISON_WIDTH)
        mismatches = (
            windows[left[active_pairs] + offset, :width]
            != windows[right[active_pairs] + offset, :width]
        )
        match_lengths = mismatches.argmax(axis=1)
        match_lengths[(match_lengths == 0) & ~mismatches[:, 0]] = width
        prefix_lengths[active_pairs] += match_lengths
        offset += width
        active_pairs = active_pairs[
            (match_lengths == width) & (offset < limits[active_pairs])
        ]
    return np.minimum(prefix_lengths, limits)
