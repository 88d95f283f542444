"""Two interpolated Kneser-Ney bigram models that back off to one shared distribution.

Each class interpolates its discounted bigram counts with its continuation counts, which in turn back off
to the pooled continuation counts of both classes. An n-gram unseen in one class therefore still gets a
probability that reflects how many distinct contexts it has in the other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from martworks.llm.arrays import HashTable

DISCOUNT = 0.75


@dataclass(frozen=True)
class BigramModel:
    """Bigram model over token ids in ``[0, vocab_size)``, keyed by ``prev_token * vocab_size + token``."""

    bigrams: HashTable
    discounted: np.ndarray
    backoff_weights: np.ndarray
    continuations: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, shared_probs: np.ndarray
    ) -> BigramModel:
        vocab_size = len(shared_probs)
        prev_tokens = keys // vocab_size
        totals = np.bincount(prev_tokens, counts, vocab_size)
        distinct_successors = np.bincount(prev_tokens, minlength=vocab_size)
        return cls(
            HashTable.of(keys.astype(np.uint64), np.arange(1, len(keys) + 1)),
            np.append(0.0, (counts - DISCOUNT) / totals[prev_tokens]),
            np.where(
                distinct_successors > 0,
                DISCOUNT * distinct_successors / np.maximum(totals, 1),
                1.0,
            ),
            _continuation_probabilities(keys, shared_probs),
        )

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return P(token | previous token) for each bigram key."""
        prev_tokens, tokens = np.divmod(keys, len(self.continuations))
        discounted_probs = self.discounted[self.bigrams.get(keys.astype(np.uint64), 0)]
        return (
            discounted_probs
            + self.backoff_weights[prev_tokens] * self.continuations[tokens]
        )


def class_models(
    keys: np.ndarray, counts: np.ndarray, class_mask: np.ndarray, vocab_size: int
) -> list[BigramModel]:
    """Fit one model on the bigram counts selected by ``class_mask`` and another on the rest."""
    shared_probs = _continuation_probabilities(
        np.unique(keys), np.full(vocab_size, 1 / vocab_size)
    )
    return [
        BigramModel.of(keys[mask], counts[mask], shared_probs)
        for mask in (class_mask, ~class_mask)
    ]


def _continuation_probabilities(keys: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Return each token's discounted share of the distinct bigrams, interpolated with ``fallback``."""
    if not len(keys):
        return fallback
    context_counts = np.bincount(keys % len(fallback), minlength=len(fallback))
    return (
        np.maximum(context_counts - DISCOUNT, 0)
        + DISCOUNT * np.count_nonzero(context_counts) * fallback
    ) / len(keys)
