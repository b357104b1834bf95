"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), over a block of sequences.

Sequences are split into segments that are processed in vectorized batches, so the number of NumPy calls does not grow
with the longest sequence. Splitting is exact: each segment of a long sequence is first reduced to a transfer matrix from
its first state to the state after its end, and these matrices give the forward and backward messages at every boundary.
"""

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from manchete.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
)

SEGMENT_LENGTH = 512
# End-of-sequence symbol. It terminates every sequence and occurs nowhere else.
END_SYMBOL = 0

_SYMBOLS_PER_BATCH = 180_000
_SYMBOLS_IN_CACHE = 8192
_RESCALE_INTERVAL = 8


class HmmParameters(NamedTuple):
    """Initial-state, transition and emission probabilities, or the corresponding expected counts."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _SegmentBatch(NamedTuple):
    """Segments sorted longest first, with symbols in time-major order. Each step has one symbol per active segment."""

    segments: np.ndarray
    symbols: np.ndarray
    steps: list[slice]
    lasts: np.ndarray


class Trellis:
    """Forward-backward inference for a block of sequences under one model.

    States are on the last axis of every array, so each symbol's emission probabilities are contiguous in memory.
    """

    def __init__(self, model: HmmParameters, symbols: np.ndarray, offsets: np.ndarray):
        self._model, self._symbols = model, symbols
        self._emitted = np.ascontiguousarray(model.emission.T)
        self._ones = np.ones(len(model.start))
        segment_counts = -(-np.diff(offsets) // SEGMENT_LENGTH)
        self._sequences = parent_indices(lengths_to_offsets(segment_counts))
        self._numbers = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        self._starts = offsets[self._sequences] + SEGMENT_LENGTH * self._numbers
        self._lengths = np.minimum(
            offsets[self._sequences + 1] - self._starts, SEGMENT_LENGTH
        )
        self._pasts = np.tile(model.start, (len(self._starts), 1))
        self._futures = np.ones_like(self._pasts)
        self._chances = np.empty(
            (min(len(symbols), _SYMBOLS_PER_BATCH + SEGMENT_LENGTH), len(model.start))
        )
        self._link_segments(segment_counts)

    def _side_by_side(self, segments: np.ndarray) -> Iterator[_SegmentBatch]:
        """Yield the segments in batches of bounded size."""
        segments = segments[np.argsort(-self._lengths[segments], kind="stable")]
        for batch_slice in slice_by_size(self._lengths[segments], _SYMBOLS_PER_BATCH):
            batch = segments[batch_slice]
            starts, lengths = self._starts[batch], self._lengths[batch]
            active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
            symbols = [
                self._symbols[t:].take(starts[:num_active])
                for t, num_active in enumerate(active_counts.tolist())
            ]
            offsets = lengths_to_offsets(active_counts)
            steps = list(starmap(slice, pairwise(offsets.tolist())))
            last_offsets = offsets[lengths - 1]
            yield _SegmentBatch(
                batch,
                np.concatenate(symbols, dtype=np.intp),
                steps,
                last_offsets + np.arange(len(batch)),
            )

    def _transfers(
        self, segments: np.ndarray, initial_probs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the unnormalized joint probability of each segment and the next state, per row of `initial_probs`."""
        for batch in self._side_by_side(segments):
            product = np.repeat(initial_probs[:, None], len(batch.segments), axis=1)
            for t, step in enumerate(batch.steps):
                emission_probs = self._emitted.take(batch.symbols[step], axis=0)
                active = product[:, : len(emission_probs)]
                np.matmul(active * emission_probs, self._model.transition, out=active)
                if t % _RESCALE_INTERVAL == 0:
                    active *= np.outer(
                        1 / (active.sum(axis=0) @ self._ones), self._ones
                    )
            yield batch.segments, product.swapaxes(0, 1)

    def _link_segments(self, segment_counts: np.ndarray) -> None:
        start = self._model.start
        first_segments = lengths_to_offsets(segment_counts)[:-1]
        transfers = np.zeros((len(self._starts), len(start), len(start)))
        # The initial distribution of a sequence's first segment is known, so one row can replace its full matrix.
        for segments, initial_probs in (
            first_segments[segment_counts > 1],
            start[None],
        ), (np.flatnonzero(self._numbers), np.eye(len(start))):
            for batch, matrices in self._transfers(segments, initial_probs):
                transfers[batch] = matrices
        for step in range(1, segment_counts.max(initial=0)):
            first_segments = first_segments[segment_counts > step]
            segment_counts = segment_counts[segment_counts > step]
            forward_idx = first_segments + step
            backward_idx = first_segments + segment_counts - step
            forward_messages = np.einsum(
                "ni,nij->nj", self._pasts[forward_idx - 1], transfers[forward_idx - 1]
            )
            backward_messages = np.einsum(
                "nij,nj->ni", transfers[backward_idx], self._futures[backward_idx]
            )
            self._pasts[forward_idx] = forward_messages / forward_messages.sum(
                axis=1, keepdims=True
            )
            self._futures[backward_idx - 1] = backward_messages / backward_messages.sum(
                axis=1, keepdims=True
            )

    def _forward(
        self, batch: _SegmentBatch
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return the forward probabilities, which the next call overwrites, and the scale factors of rescaled steps."""
        priors, scales = self._pasts[batch.segments], {}
        for t, step in enumerate(batch.steps):
            alpha = self._chances[step]
            np.multiply(
                priors[: len(alpha)],
                self._emitted.take(batch.symbols[step], axis=0),
                out=alpha,
            )
            if t % _RESCALE_INTERVAL == 0:
                scales[t] = (alpha @ self._ones)[:, None]
                alpha /= scales[t]
            priors = alpha.dot(self._model.transition)
        return self._chances[: len(batch.symbols)], scales

    def log10_likelihoods(self) -> np.ndarray:
        """Return each sequence's base-10 log-likelihood, marginalized over all state paths."""
        log_likelihoods = np.zeros(len(self._starts))
        for batch in self._side_by_side(np.arange(len(log_likelihoods))):
            alphas, scales = self._forward(batch)
            totals = np.log10(alphas[batch.lasts] @ self._ones)
            for scale in scales.values():
                totals[: len(scale)] += np.log10(scale[:, 0])
            log_likelihoods[batch.segments] = totals
        return np.bincount(self._sequences, log_likelihoods)

    def expected_counts(self) -> HmmParameters:
        """Compute the expected initial-state, transition and emission counts (the Baum-Welch E-step)."""
        transposed_transition = np.ascontiguousarray(self._model.transition.T)
        starts, transitions, emissions = map(np.zeros_like, self._model)
        for batch in self._side_by_side(np.arange(len(self._starts))):
            posteriors, scales = self._forward(batch)
            # Normalize at the end of each segment, then reuse the forward scale factors, so every posterior sums to 1.
            messages = self._futures[batch.segments]
            final_alphas = posteriors[batch.lasts]
            messages /= (final_alphas * messages.dot(transposed_transition)).sum(
                axis=1, keepdims=True
            )
            betas = messages.dot(transposed_transition)
            # No transition follows the end of a sequence.
            messages[batch.symbols[batch.lasts] == END_SYMBOL] = 0.0
            for t, step in reversed(list(enumerate(batch.steps))):
                state_probs = posteriors[step]
                message = messages[: len(state_probs)]
                beta = betas[: len(state_probs)]
                transitions += state_probs.T.dot(message)
                state_probs *= beta
                np.multiply(
                    beta, self._emitted.take(batch.symbols[step], axis=0), out=message
                )
                if t in scales:
                    message /= scales[t]
                message.dot(transposed_transition, out=beta)
            starts += (self._numbers[batch.segments] == 0) @ posteriors[batch.steps[0]]
            for chunk_start in range(0, len(posteriors), _SYMBOLS_IN_CACHE):
                chunk = slice(chunk_start, chunk_start + _SYMBOLS_IN_CACHE)
                for counts, weights in zip(emissions, posteriors[chunk].T):
                    np.add.at(counts, batch.symbols[chunk], weights)
        return HmmParameters(starts, transitions * self._model.transition, emissions)
