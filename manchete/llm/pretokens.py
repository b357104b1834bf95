"""Pre-tokenization for byte-level vocabularies, and caching of per-pre-token results."""

import base64
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from manchete.llm.arrays import run_start_mask
from manchete.llm.texts import (
    NUM_CODE_POINTS,
    Words,
    to_byte_strings,
    to_byte_buffer,
    character_class_mask,
    to_code_points,
    from_bytes,
)

# The split pattern used by the public byte-level vocabularies. Each match is a pre-token.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_MAX_CACHED_LENGTH = 48


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, where each line holds a Base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PreTokenizer:
    """Finds the matches of `PRETOKEN_PATTERN` in a batch of texts using vectorized character class lookups."""

    def __init__(self):
        self._kinds = np.full(NUM_CODE_POINTS, _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_SPACE, r"\s"),
        ):
            self._kinds[character_class_mask(pattern)] = char_class

    def split(self, texts: pa.Array) -> Words:
        """Split texts into pre-tokens as bytes. Concatenating a text's pre-tokens reproduces the text."""
        code_points, offsets = to_code_points(texts)
        starts = np.flatnonzero(self._boundaries(code_points, offsets))
        data, _ = to_byte_buffer(texts)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        encoded = from_bytes(data, byte_offsets[starts]).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    def _boundaries(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token, with a trailing True for the end of the input."""
        char_classes = self._kinds.take(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[offsets] = True
        boundaries = is_text_boundary | np.append(run_start_mask(char_classes), True)

        # Split off the last whitespace character before non-whitespace. A plain space joins the next pre-token.
        is_space = char_classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        boundaries[:-2] |= is_last_space
        boundaries[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for shift, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + shift]]
                matches = matches[code_points[matches + shift] == ord(letter)]
            boundaries[matches + 1] = False
            boundaries[matches + 1 + len(suffix)] = True
        return boundaries


class GenerationalCache:
    """Caches a function's results for recently used short byte strings, in two generations of about `size` each."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable], size: int = 340_000):
        self._compute, self._size = compute, size
        self._recent, self._older = {}, {}

    def __len__(self) -> int:
        return len(self._recent) + len(self._older)

    def for_each(self, keys: pa.Array) -> list:
        """Return the result for each key, computing all cache misses in one batch."""
        keys = to_byte_strings(keys)
        results = list(map(self._recent.get, keys))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        resolved = {keys[index]: self._older.get(keys[index]) for index in miss_indices}
        uncached_keys = [key for key, result in resolved.items() if result is None]
        resolved.update(zip(uncached_keys, self._compute(uncached_keys)))
        for index in miss_indices:
            results[index] = resolved[keys[index]]
        if len(self._recent) + len(resolved) > self._size:
            self._recent, self._older = {}, self._recent
        self._recent.update(
            entry for entry in resolved.items() if len(entry[0]) <= _MAX_CACHED_LENGTH
        )
        return results
