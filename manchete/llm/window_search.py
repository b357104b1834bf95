"""Sliding-window SimHash fingerprints, and multi-index hashing to search them (Norouzi et al., 2012)."""

from collections.abc import Iterator, Sequence

import numpy as np

from manchete.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_size

# Each bit's votes are counted in a single byte.
MAX_WINDOW_SIZE = 255

_NUM_BLOCKS = 4
_WINDOW_BATCH_SIZE = 4096
_CANDIDATE_BATCH_SIZE = 1 << 20


def window_fingerprints(
    feature_hashes: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """For each window size, return the SimHash of every window: the bitwise strict majority of its feature hashes."""
    results = [
        np.empty(max(0, len(feature_hashes) - size + 1), np.uint64)
        for size in window_sizes
    ]
    for start in range(0, len(feature_hashes), _WINDOW_BATCH_SIZE):
        batch = feature_hashes[
            start : start + _WINDOW_BATCH_SIZE + max(window_sizes, default=0)
        ]
        # Eight counters are packed into each integer. Carries between them cancel when prefix sums are subtracted.
        prefix_sums = np.zeros((len(batch) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(batch.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=prefix_sums[1:],
        )
        for size, fingerprints in zip(window_sizes, results):
            output = fingerprints[start : start + _WINDOW_BATCH_SIZE]
            votes = prefix_sums[size : size + len(output)] - prefix_sums[: len(output)]
            output[:] = np.packbits(votes.ravel().view(np.uint8) > size // 2).view(
                np.uint64
            )
    return results


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


class MultiIndex:
    """Finds every indexed fingerprint within a Hamming radius of a query.

    Split `radius + 1` into thresholds for the four 16-bit blocks. By the pigeonhole principle, a match differs by fewer
    bits than the threshold in at least one block. Each block is therefore indexed under all values that close to it,
    and a search needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block_index, block in enumerate(_blocks(fingerprints)[: radius + 1]):
            within_radius = (
                np.bitwise_count(np.arange(1 << 16))
                <= (radius - block_index) // _NUM_BLOCKS
            )
            flip_masks = np.flatnonzero(within_radius).astype(np.uint16)
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=1 << 16)
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matches as (query indices, fingerprint indices). A pair may appear up to four times."""
        for block, (is_occupied, offsets, entries) in zip(
            _blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.intp)
            starts = offsets[keys]
            counts = offsets[keys + 1] - offsets[keys]
            for batch in slice_by_size(counts, _CANDIDATE_BATCH_SIZE):
                query_ids = np.repeat(hits[batch], counts[batch])
                candidate_ids = entries[concat_ranges(starts[batch], counts[batch])]
                within_radius = (
                    np.bitwise_count(
                        queries[query_ids] ^ self._fingerprints[candidate_ids]
                    )
                    <= self._radius
                )
                yield query_ids[within_radius], candidate_ids[within_radius]
