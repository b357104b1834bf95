"""Ragged arrays stored as flat NumPy arrays with offsets. List `i` is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Batch items into consecutive slices with total size at most `max_size`. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers. The hash is bijective, so there are no collisions."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of `window_size` hashes."""
    num_windows = max(0, len(hashes) - window_size + 1)
    combined = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return hash_uint64(combined)


class HashArray:
    """A compact, read-only map with unique uint64 keys, stored as parallel arrays of sorted hashes and their values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = hash_uint64(keys)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order]

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        """Return the value for each key, using `default` for missing keys."""
        if not len(self._hashes):
            return np.full(len(keys), default, self._values.dtype)
        hashes = hash_uint64(keys)
        indices = np.searchsorted(self._hashes[:-1], hashes)
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)
