"""Model-free word, symbol and repetition counts. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from manchete.llm.arrays import (
    factorize,
    hash_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
    window_hashes,
)
from manchete.llm.tasks import Columns
from manchete.llm.texts import Words, to_byte_strings, to_byte_buffer

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
# Longer texts are processed in chunks of this many words to limit memory use. Results do not depend on this value.
WORDS_PER_STEP = 1 << 20

_SYMBOLS = b"#*$%&|<>"
# Must be a power of two.
_REPEAT_WINDOW_WORDS = 8


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def steps(num_words: int) -> list[slice]:
    """Return slices that cover `num_words` words in chunks of `WORDS_PER_STEP`. There is always at least one."""
    return [
        slice(start, start + WORDS_PER_STEP)
        for start in range(0, max(num_words, 1), WORDS_PER_STEP)
    ]


def _has_duplicate_hash(word_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash occurs more than once."""
    hashes = np.empty(max(len(word_keys) - _REPEAT_WINDOW_WORDS + 1, 0), np.uint64)
    for chunk in steps(len(hashes)):
        hashes[chunk] = window_hashes(
            hash_uint64(word_keys[chunk.start : chunk.stop + _REPEAT_WINDOW_WORDS - 1]),
            _REPEAT_WINDOW_WORDS,
        )
    sorted_hashes = np.sort(hashes)
    is_duplicate = ~run_start_mask(sorted_hashes)
    return pc.is_in(
        hashes, pa.array(sorted_hashes[is_duplicate & run_start_mask(is_duplicate)])
    ).to_numpy(zero_copy_only=False)


def _mark_duplicate_windows(
    word_keys: np.ndarray, starts: np.ndarray, is_repeated: np.ndarray
) -> np.ndarray:
    """Flag duplicate windows in `is_repeated` and return one start per distinct window. `starts` must be ascending."""
    # Prefix doubling: assign collision-free IDs to words, then to pairs, and so on. Each window stays contiguous.
    lengths = np.diff(starts, append=len(word_keys)).clip(max=_REPEAT_WINDOW_WORDS)
    ids = factorize(word_keys[concat_ranges(starts, lengths)])[1]
    width = 1
    while width < _REPEAT_WINDOW_WORDS:
        ids = factorize(ids[:-width] << 32 | ids[width:])[1]
        width = 2 * width
    ids = ids[lengths_to_offsets(lengths)[:-1]]
    counts = np.bincount(ids)
    is_repeated[starts[counts[ids] > 1]] = True
    start_by_id = np.empty_like(counts)
    start_by_id[ids] = starts
    return starts[start_by_id[ids] == starts]


def _is_in_repeat(words: Words) -> np.ndarray:
    """Return a mask of the words inside a window that repeats within its text. Hashes only select the candidates."""
    word_keys = np.repeat(
        np.arange(len(words.offsets) - 1, dtype=np.uint64) << np.uint64(32),
        np.diff(words.offsets),
    )
    word_keys |= words.ids.view(np.uint64)
    is_candidate = _has_duplicate_hash(word_keys)
    is_repeated = np.zeros(len(word_keys), bool)
    candidate_starts = (
        chunk.start + np.flatnonzero(is_candidate[chunk])
        for chunk in steps(len(is_candidate))
    )
    distinct_starts = [
        _mark_duplicate_windows(word_keys, starts, is_repeated)
        for starts in candidate_starts
    ]
    if len(distinct_starts) > 1:
        _mark_duplicate_windows(word_keys, np.concatenate(distinct_starts), is_repeated)
    for _ in range(1, _REPEAT_WINDOW_WORDS):
        is_repeated[1:] = is_repeated[1:] | is_repeated[:-1]
    return is_repeated


def compute_statistics(texts: pa.Array, words: Words) -> Columns:
    """Compute the `STATISTICS_SCHEMA` columns from a block of texts and their words."""
    data, offsets = to_byte_buffer(words.distinct)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": words.total(
            segment_sums(np.isin(np.arange(256), list(_SYMBOLS))[data], offsets)
        ),
        "n_dup_lines": list(map(_count_duplicate_lines, to_byte_strings(texts))),
        "n_repeat_words": segment_sums(_is_in_repeat(words), words.offsets),
    }
