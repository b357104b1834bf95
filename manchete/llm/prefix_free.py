"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A trigger is a window whose minimum rolling hash is at its first or last position (a closed syncmer; Edgar, 2021). This
depends only on the window's bytes and guarantees a trigger in every substring of the target length, however
repetitive the text is. A phrase runs from one trigger to the end of the next. No phrase suffix that includes the
closing trigger is a proper prefix of another. Two corpus suffixes can therefore be ordered by their phrase suffixes,
with ties broken by the parse suffixes that follow.

Equal substrings have the same first trigger, so suffixes can be partitioned by trigger, sorted in separate tasks,
and compared only up to the target length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from manchete.llm.arrays import (
    hash_uint64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from manchete.llm.texts import to_byte_buffer


class Triggers(NamedTuple):
    """The byte offset, text index and content hash of each trigger in a batch, ordered by offset."""

    places: np.ndarray
    texts: np.ndarray
    hashes: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _dense_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row of bytes in lexicographic order."""
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64) - 1


class ParseResult(NamedTuple):
    """A batch of texts encoded as phrase `ids`, with `offsets` marking the text boundaries.

    The `dictionary` holds the distinct phrases in lexicographic order, padded with zeros. Phrases overlap by a trigger,
    and `advances` holds the number of bytes from each phrase's start to the next phrase or the end of the text.
    """

    dictionary: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    advances: np.ndarray

    def suffix_ranks(self) -> np.ndarray:
        """Compute the suffix array rank of each parse suffix by prefix doubling. Equal suffixes share a rank."""
        ranks, prefix_length = self.ids, 1
        suffix_lengths = self.offsets[parent_indices(self.offsets) + 1] - np.arange(
            len(ranks)
        )
        while prefix_length < suffix_lengths.max(initial=0):
            next_ranks = np.where(
                suffix_lengths > prefix_length, np.roll(ranks, -prefix_length) + 1, 0
            )
            ranks = np.unique(
                ranks * (len(ranks) + 1) + next_ranks, return_inverse=True
            )[1]
            prefix_length = 2 * prefix_length
        return ranks

    def common_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes of parse suffix pairs, including partial phrases."""
        lcp = np.zeros_like(left)
        pending = np.arange(len(left))
        is_last = np.roll(run_start_mask(parent_indices(self.offsets)), -1)
        while len(pending):
            can_extend = (
                (self.ids[left] == self.ids[right]) & ~is_last[left] & ~is_last[right]
            )
            differs = (
                self.dictionary[self.ids[left[~can_extend]]]
                != self.dictionary[self.ids[right[~can_extend]]]
            )
            lcp[pending[~can_extend]] += np.where(
                differs.any(axis=1), differs.argmax(axis=1), differs.shape[1]
            )
            lcp[pending[can_extend]] += self.advances[left[can_extend]]
            pending = pending[can_extend]
            left = left[can_extend] + 1
            right = right[can_extend] + 1
        return lcp


class PrefixFreeParser:
    """Parses texts to find repeated substrings of `length` bytes."""

    def __init__(self, length: int):
        if length < 4:
            raise ValueError("The length must be at least 4")
        self.length = length
        self._rolled = min(8, length // 4)
        # Triggers are at most `width - _rolled` bytes apart. This is the largest width guaranteeing one per substring.
        self.width = (length + self._rolled + 1) // 2

    def triggers(self, data: np.ndarray, offsets: np.ndarray) -> Triggers:
        """Find the triggers in a batch of texts. Triggers never cross text boundaries."""
        ngrams = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        ngrams = ngrams & np.uint64((1 << 8 * self._rolled) - 1)
        rolling_hashes = np.ascontiguousarray(
            (ngrams * np.uint64(0xD6E8FEB86659FD93)).view("<u4")[1::2]
        )
        last_offset = self.width - self._rolled
        min_hashes = _sliding_minimum(rolling_hashes, last_offset + 1)
        positions = np.flatnonzero(
            (min_hashes == rolling_hashes[: len(min_hashes)])
            | (min_hashes == rolling_hashes[last_offset:])
        )
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + self.width <= offsets[text_indices + 1]
        positions = positions[in_bounds]
        hashes = np.uint64(0)
        for shift in (*range(0, last_offset, self._rolled), last_offset):
            hashes = hash_uint64(hashes ^ ngrams[positions + shift])
        return Triggers(positions, text_indices[in_bounds], hashes.view(np.int64))

    def string_starts(
        self, triggers: Triggers, offsets: np.ndarray, is_unique: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group candidate duplicate substrings by first trigger and return each trigger's first start and count.

        A substring cannot be a duplicate if it contains a trigger that `is_unique` in the corpus.
        """
        positions, text_indices, _ = triggers
        first_starts = np.maximum(
            np.append(0, positions[:-1] + 1), offsets[text_indices]
        )
        next_unique = np.minimum.accumulate(
            np.where(is_unique, positions, offsets[-1])[::-1]
        )[::-1]
        last_starts = np.minimum(
            positions,
            np.minimum(offsets[text_indices + 1], next_unique + self.width - 1)
            - self.length,
        )
        return first_starts, np.maximum(0, last_starts - first_starts + 1)

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> ParseResult:
        """Split texts into phrases delimited by triggers and text boundaries."""
        positions, text_indices, _ = self.triggers(data, offsets)
        trigger_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
        starts = np.insert(positions, trigger_offsets[:-1], offsets[:-1])
        stops = np.insert(positions + self.width, trigger_offsets[1:], offsets[1:])
        phrases = self._padded(data, starts, stops - starts)
        ids = _dense_ranks(phrases)
        dictionary = phrases[np.unique(ids, return_index=True)[1]]
        return ParseResult(
            dictionary,
            ids,
            trigger_offsets + np.arange(len(offsets)),
            np.diff(starts, append=len(data)),
        )

    def _padded(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return byte slices as the zero-padded rows of a matrix wide enough for any phrase."""
        max_width = 2 * self.width - self._rolled
        padded = sliding_window_view(
            np.append(data, np.zeros(max_width, np.uint8)), max_width
        )[starts]
        padded *= np.tri(max_width + 1, max_width, -1, np.uint8).take(sizes, axis=0)
        return padded

    def suffix_order(
        self, contexts: pa.Array, trigger_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of the contexts' substrings and a mask of those that differ from their predecessor.

        A context spans the substrings that share a first trigger, and `trigger_positions` holds that trigger's offset
        in each context. Substrings are indexed consecutively across contexts.
        """
        data, offsets = to_byte_buffer(contexts)
        parsed = self.parse(data, offsets)
        counts = np.diff(offsets) - self.length + 1
        context_ids = np.repeat(np.arange(len(counts)), counts)
        shifts = concat_ranges(np.zeros_like(counts), counts)

        # Every substring starts in its context's first phrase, so only those dictionary suffixes need sorting.
        phrase_ids, first_contexts, phrase_indices = np.unique(
            parsed.ids[parsed.offsets[:-1]], return_index=True, return_inverse=True
        )
        suffix_counts = np.zeros_like(phrase_ids)
        np.maximum.at(suffix_counts, phrase_indices, counts)
        suffix_offsets = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
        starts = (
            np.repeat(phrase_ids * parsed.dictionary.shape[1], suffix_counts)
            + suffix_offsets
        )
        sizes = (
            np.repeat(trigger_positions[first_contexts] + self.width, suffix_counts)
            - suffix_offsets
        )
        dictionary_ranks = _dense_ranks(
            self._padded(parsed.dictionary.ravel(), starts, sizes)
        )

        phrase_suffix_ranks = dictionary_ranks[
            lengths_to_offsets(suffix_counts)[phrase_indices[context_ids]] + shifts
        ]
        tail_starts = parsed.offsets[:-1] + 1
        order = np.argsort(
            phrase_suffix_ranks * len(parsed.ids)
            + parsed.suffix_ranks()[tail_starts][context_ids]
        )
        differs = run_start_mask(phrase_suffix_ranks[order])
        context_ids = context_ids[order]
        shifts = shifts[order]
        ties = np.flatnonzero(~differs)
        pairs, pair_indices = np.unique(
            context_ids[ties] * len(counts) + context_ids[ties - 1], return_inverse=True
        )
        lcp = parsed.common_bytes(
            tail_starts[pairs // max(len(counts), 1)],
            tail_starts[pairs % max(len(counts), 1)],
        )
        differs[ties] = (
            trigger_positions[context_ids[ties]] - shifts[ties] + lcp[pair_indices]
            < self.length
        )
        return order, differs
