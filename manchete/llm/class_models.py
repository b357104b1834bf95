"""Interpolated Kneser-Ney n-gram models for two classes of sequences, with backoff to shared counts.

Each order subtracts a discount from every count, capped at the count itself, and the subtracted mass becomes the counts
of the next lower order. With a fixed discount below 1 these are the usual continuation counts. Each class's unigrams
back off to a distribution pooled over both classes, so an n-gram that is rare in both is about equally likely under
both. Every token is represented by its own 64-bit hash, and no n-gram is pruned.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from manchete.llm.arrays import HashArray, factorize, hash_uint64, segment_sums

NUM_CLASSES = 2
# Total pseudocount reserved for out-of-vocabulary tokens in the shared distribution.
_UNKNOWN_COUNT = 1.0


def histories(tokens: np.ndarray, offsets: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the token hashes at lags 0 to `order - 1`, padded with 0 before the start of each sequence."""
    columns = [tokens]
    sequence_starts = offsets[offsets < len(tokens)]
    while len(columns) < order:
        columns.append(np.roll(columns[-1], 1))
        columns[-1][sequence_starts] = 0
    return columns


def _hash_contexts(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Hash each token's preceding context at every context length, starting from zero."""
    contexts = [np.zeros_like(columns[0])]
    for lagged_tokens in columns[1:]:
        contexts.append(hash_uint64(contexts[-1] + lagged_tokens + np.uint64(1)))
    return contexts


def deduplicate_ngrams(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the `histories` of the distinct n-grams and each input n-gram's index into them."""
    unique_hashes, inverse = factorize(_hash_contexts(columns)[-1] + columns[0])
    unique_indices = np.empty(len(unique_hashes), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return [column[unique_indices] for column in columns], inverse


def _sum_counts_by_index(
    counts: np.ndarray, indices: np.ndarray, size: int
) -> np.ndarray:
    return np.stack([np.bincount(indices, row, size) for row in counts]).astype(
        np.float64
    )


class Discount(NamedTuple):
    """A count discount: a `fixed` amount plus `per_other` times the same n-gram's count in the other class.

    The second term offsets bias from the languages or sources that the training examples happen to come from.
    """

    fixed: float
    per_other: float

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts, floored at zero. `counts` has one row per class."""
        return np.maximum(counts - self.fixed - self.per_other * counts[::-1], 0.0)


class _ClassLookupTable:
    """Maps hash keys to one value per class, with a default for missing keys."""

    def __init__(
        self, keys: np.ndarray, values: np.ndarray, default: np.ndarray | float
    ):
        default = np.broadcast_to(default, (NUM_CLASSES, 1))
        is_non_default = (values != default).any(axis=0)
        self._places = HashArray(
            keys[is_non_default], np.arange(is_non_default.sum(), dtype=np.int32)
        )
        self._values = np.hstack([values[:, is_non_default], default])

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self._places.get(keys, -1), axis=1)


class ClassModels(NamedTuple):
    """Unigram probabilities and, for each higher order, discounted n-gram probabilities and backoff weights."""

    alone: _ClassLookupTable
    longer: list[tuple[_ClassLookupTable, _ClassLookupTable]]

    @classmethod
    def estimate(
        cls,
        columns: Sequence[np.ndarray],
        counts: np.ndarray,
        discount: Discount,
        min_order: int = 1,
    ) -> "ClassModels":
        """Estimate the models from the `histories` of distinct n-grams and one row of counts per class.

        The larger class's counts are first scaled down to the smaller class's total, so that rarity is comparable
        across classes. N-grams with fewer than `min_order` tokens are fully discounted.
        """
        totals = counts.sum(axis=1, keepdims=True)
        counts = counts * (totals.min() / np.maximum(totals, 1))
        higher_orders = []
        while len(columns) > 1:
            context = _hash_contexts(columns)[-1]
            discounted = discount.kept(counts) * (
                np.count_nonzero(columns, axis=0) >= min_order
            )
            distinct, inverse = factorize(context)
            ngram_probs = (
                discounted
                / np.maximum(
                    _sum_counts_by_index(counts, inverse, len(distinct)), discount.fixed
                )[:, inverse]
            )
            backoff = 1.0 - _sum_counts_by_index(ngram_probs, inverse, len(distinct))
            higher_orders.insert(
                0,
                (
                    _ClassLookupTable(context + columns[0], ngram_probs, 0.0),
                    _ClassLookupTable(distinct, backoff, 1.0),
                ),
            )
            columns, inverse = deduplicate_ngrams(columns[:-1])
            counts = _sum_counts_by_index(counts - discounted, inverse, len(columns[0]))
        discounted = discount.kept(counts) * (min_order == 1)
        ngram_probs = discounted / np.maximum(
            counts.sum(axis=1, keepdims=True), discount.fixed
        )
        shared_counts = (counts - discounted).sum(axis=0)
        prob_per_count = (1.0 - ngram_probs.sum(axis=1, keepdims=True)) / (
            shared_counts.sum() + _UNKNOWN_COUNT
        )
        unigram_probs = ngram_probs + prob_per_count * np.where(
            shared_counts > 0, shared_counts, _UNKNOWN_COUNT
        )
        return cls(
            _ClassLookupTable(
                columns[0], unigram_probs, prob_per_count * _UNKNOWN_COUNT
            ),
            higher_orders,
        )

    def log_ratios(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's log-likelihood ratio of class 1 to class 0."""
        columns, inverse = deduplicate_ngrams(
            histories(tokens, offsets, len(self.longer) + 1)
        )
        probs = self.alone.get(columns[0])
        for context, (ngram_probs, backoff) in zip(
            _hash_contexts(columns)[1:], self.longer
        ):
            probs = ngram_probs.get(context + columns[0]) + backoff.get(context) * probs
        return segment_sums(np.log(probs[1] / probs[0])[inverse], offsets)
