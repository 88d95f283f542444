"""BagMinHash signatures (Ertl, 2018) and exact similarity checks for bags (multisets) of word shingles.

Similarity is weighted Jaccard: the sum of the per-shingle minimum counts, divided by the sum of the
per-shingle maximum counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from martworks.llm.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    Words,
    offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    mix64,
    window_hashes,
)

_POINTS_PER_ROUND = 1 << 14
_CELLS_PER_PRODUCT = 1 << 22


@dataclass(frozen=True)
class Bags:
    """A batch of bags as flat arrays: each bag's distinct ``shingles``, with their bag index and count."""

    sizes: np.ndarray
    bag_of: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], shingle_size: int) -> Bags:
        """Shingle each text after ASCII lowercasing. A text with too few words, or none, yields one shingle."""
        words = Words.of([text.lower() for text in texts])
        word_counts = words.counts()
        starts = offsets(word_counts + shingle_size)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        sizes = np.maximum(word_counts - shingle_size + 1, 1)
        shingles = mix64(
            window_hashes(padded, shingle_size)[concat_ranges(starts[:-1], sizes)]
        )
        for start, end in pairwise(offsets(sizes).tolist()):
            shingles[start:end].sort()
        bag_ids = segment_ids(sizes)
        first_indices = run_starts(shingles, bag_ids)
        return cls(
            sizes,
            bag_ids[first_indices],
            shingles[first_indices],
            np.diff(first_indices, append=len(shingles)),
        )

    def items(self) -> np.ndarray:
        """Return a distinct hash for each occurrence of a shingle, so bags can be treated as sets."""
        return np.repeat(self.shingles, self.weights) + concat_ranges(
            0, self.weights
        ).view(np.uint64)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per bag. Equal bags have equal digests."""
        hashes = mix64(self.items())
        sums = np.add.reduceat(
            np.stack([hashes, mix64(hashes)], axis=1), offsets(self.sizes)[:-1]
        )
        return [pair.tobytes() for pair in sums]

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature of ``size`` slots per bag. A slot matches with probability equal to the bags' similarity.

        The weight axis is discretised into unit cells. Each shingle has a Poisson process of rate 1 in every
        cell, each point is assigned to a random slot, and a slot keeps the earliest point from the cells below
        its shingle's weight. The processes form a hierarchy: one runs per power-of-two range of cells (1, 2,
        3-4, 5-8, ...) at their combined rate, and one random bit per level selects a point's cell. The cost is
        therefore logarithmic in the weight. A process stops once its time passes every slot of its bag.
        """
        level_counts = np.frexp(self.weights - 1)[1] + 1
        shingle_ids = segment_ids(level_counts)
        levels = concat_ranges(0, level_counts)
        lower_bounds = (1 << levels) >> 1
        cells, filled_cells = (
            np.maximum(lower_bounds, 1),
            self.weights[shingle_ids] - lower_bounds,
        )
        bag_ids, seeds = self.bag_of[shingle_ids], mix64(
            self.shingles[shingle_ids] + levels.view(np.uint64)
        )

        min_times = np.full((len(self.sizes), size), np.inf)
        # Integer ticks sum exactly, so arrival times do not depend on how draws are batched into rounds.
        ticks = np.zeros(len(seeds), np.int64)
        num_drawn = 0
        while len(seeds):
            steps = np.arange(
                num_drawn + 1,
                num_drawn + 2 + _POINTS_PER_ROUND // len(seeds),
                dtype=np.uint64,
            )
            draws = mix64(seeds + (steps * np.uint64(GOLDEN))[:, None])
            wait_times = np.log(((draws >> 32).view(np.int64) + 0.5) * 2.0**-32) * -(
                2.0**32
            )
            arrivals = ticks + np.cumsum(wait_times.astype(np.int64), axis=0)
            times = arrivals / cells
            partial = np.flatnonzero(filled_cells < cells)
            exceeds_weight = (
                mix64(draws[:, partial]).view(np.int64) & (cells[partial] - 1)
            ) >= filled_cells[partial]
            times[:, partial] = np.where(exceeds_weight, np.inf, times[:, partial])
            slots = bag_ids * size + (
                (draws & LOW_BYTE_MASKS[4]) * np.uint64(size) >> 32
            ).view(np.int64)
            np.minimum.at(min_times.ravel(), slots.ravel(), times.ravel())

            active = np.flatnonzero(
                arrivals[-1] / cells < min_times.max(axis=1)[bag_ids]
            )
            ticks = arrivals[-1, active]
            seeds, bag_ids, cells, filled_cells = (
                array[active] for array in (seeds, bag_ids, cells, filled_cells)
            )
            num_drawn += len(steps)
        return min_times


def meets_threshold(
    overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether the Jaccard similarity for the given overlap and bag sizes is at least ``threshold``."""
    return overlap / (left_size + right_size - overlap) >= threshold


def verify_pairs(
    bags: Bags, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether each candidate pair of bags has an exact similarity of at least ``threshold``."""
    items = np.split(bags.items(), offsets(bags.sizes)[1:-1])
    overlaps = [
        len(np.intersect1d(items[i], items[j], assume_unique=True))
        for i, j in zip(left, right)
    ]
    return meets_threshold(
        np.array(overlaps), bags.sizes[left], bags.sizes[right], threshold
    )


def similarity_matrix(bags: Bags, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the pairs whose exact similarity meets ``threshold``. The diagonal is undefined."""
    rows = segment_ids(bags.sizes)
    _, columns, doc_freqs = np.unique(
        bags.items(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[columns] > 1
    is_candidate = (
        np.bincount(rows[is_shared], minlength=len(bags.sizes)) / bags.sizes
        >= threshold
    )
    is_shared &= is_candidate[rows]
    rows = (np.cumsum(is_candidate) - 1)[rows[is_shared]]
    columns = np.unique(columns[is_shared], return_inverse=True)[1]

    sizes = bags.sizes[is_candidate].astype(np.int32)
    column_cnt = columns.max(initial=-1) + 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    block_width = _CELLS_PER_PRODUCT // max(len(sizes), 1)
    for start in range(0, column_cnt, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (len(sizes), min(block_width, column_cnt - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    is_similar = np.zeros((len(is_candidate), len(is_candidate)), bool)
    is_similar[np.ix_(is_candidate, is_candidate)] = meets_threshold(
        overlaps, sizes[:, None], sizes, threshold
    )
    return is_similar
