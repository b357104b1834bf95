"""Detect periodic runs of words, such as repetition loops in generated text, with sparse dynamic programming.

Words are scanned in order. An earlier occurrence of a word, `lag` words back, increments the match length of that
lag's diagonal. A diagonal ends when the next word does not extend it, and is immediately emitted as a run if it is
long enough. Only matches are processed, and only active diagonals are kept in memory.

Each word is matched with all its occurrences in the previous `NEAR_LAGS` words. Beyond that, only occurrences that can
belong to a run are visited: for each power of two n, the latest one that ends the same n-gram. No run is missed, since
a full period never recurs at a smaller lag, and this avoids quadratic time on a text of one repeated word.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.arrays import (
    factorize,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
    segment_sums,
)
from manchete.llm.documents import hidden_name
from manchete.llm.tasks import Columns, with_measures
from manchete.llm.texts import Words, to_byte_buffer, from_bytes, split_words

# Must be a power of two.
NEAR_LAGS = 64
MATCHES_PER_STEP = 1 << 19

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _context_lengths(lags: np.ndarray) -> np.ndarray:
    """For each lag, return the number of words known to match when its diagonal is first visited."""
    return np.where(lags <= NEAR_LAGS, 1, 1 << np.frexp(lags - 1)[1].astype(np.int64))


def _pack_and_sort_positions(
    context_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Pack context IDs (high bits) with positions (low bits) and sort. Uses in-place ops, as a text may be huge."""
    packed = context_ids << _POSITION_BITS
    packed |= positions
    packed.sort()
    return packed


def _find_recurrences(
    listed: np.ndarray, reach: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matches to visit for this context length, and each position's context ID (0 if it does not recur)."""
    context_ids = np.zeros(len(reach), np.int32)
    matches = [listed[:0]]
    last_group_id = 0
    for start in range(1, len(listed), MATCHES_PER_STEP):
        batch = listed[start - 1 : start + MATCHES_PER_STEP]
        positions = batch[1:] & _POSITION_MASK
        lags = np.diff(batch)
        is_repeat = lags <= reach[positions]
        group_ids = last_group_id + np.cumsum(~is_repeat)
        positions = positions[is_repeat]
        lags = lags[is_repeat]
        last_group_id = group_ids[-1]
        context_ids[positions] = context_ids[positions - lags] = (
            group_ids[is_repeat] + 1
        )
        if length > NEAR_LAGS:
            in_range = (lags > length // 2) & (lags <= length)
            matches.append(positions[in_range] << _POSITION_BITS | lags[in_range])
    return np.concatenate(matches), context_ids


def _double_contexts(context_ids: np.ndarray, length: int) -> np.ndarray:
    """Return the end positions of adjacent pairs of recurring contexts of this length, packed and sorted by pair ID."""
    is_pair = (context_ids[length:] > 0) & (context_ids[:-length] > 0)
    pair_ids = factorize(
        np.stack([context_ids[:-length][is_pair], context_ids[length:][is_pair]], 1)
        .view(np.int64)
        .ravel()
    )[1]
    return _pack_and_sort_positions(
        pair_ids, np.arange(length, len(context_ids), dtype=np.int32)[is_pair]
    )


def _iter_far_matches(listed: np.ndarray, reach: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the matches beyond `NEAR_LAGS` for each context length, packed as position (high bits) and lag (low bits).

    `listed` holds the packed positions sorted by word ID, and `reach` the maximum lag at each position. A context that
    does not recur within that lag is not extended, so ordinary prose is pruned after a few doublings.
    """
    context_ids = _find_recurrences(listed, reach, 1)[1]
    length = 1
    while context_ids.any():
        matches, context_ids = _find_recurrences(
            _double_contexts(context_ids, length), reach, 2 * length
        )
        length *= 2
        yield matches


def _count_near_matches(
    listed: np.ndarray, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's index in `listed` and its number of earlier matches within `reach` and `NEAR_LAGS`."""
    ranks, counts = np.empty((2, len(listed)), np.int32)
    for start in range(0, len(listed), MATCHES_PER_STEP):
        batch = listed[start : start + MATCHES_PER_STEP]
        positions = batch & _POSITION_MASK
        batch_ranks = np.arange(start, start + len(batch))
        ranks[positions] = batch_ranks
        counts[positions] = batch_ranks - np.searchsorted(
            listed, batch - np.minimum(reach[positions], NEAR_LAGS)
        )
    return ranks, counts


def _iter_matches(
    words: Words, min_repeats: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each batch of words, yield its slice and the positions and lags of the matches to visit."""
    sizes = np.diff(words.offsets)
    positions = np.arange(len(words.ids), dtype=np.int32)
    text_starts, max_periods = (
        np.repeat(values.astype(np.int32), sizes)
        for values in (words.offsets[:-1], sizes // min_repeats)
    )
    max_lags = np.minimum(positions - text_starts, max_periods)
    packed = _pack_and_sort_positions(words.ids, positions)
    del text_starts, max_periods
    far_matches = np.sort(
        np.concatenate([packed[:0], *_iter_far_matches(packed, max_lags)])
    )
    ranks, counts = _count_near_matches(packed, max_lags)
    for batch in slice_by_size(counts + 1, MATCHES_PER_STEP):
        current = np.repeat(positions[batch], counts[batch])
        previous = (
            packed[concat_ranges(ranks[batch] - counts[batch], counts[batch])]
            & _POSITION_MASK
        )
        far_batch = far_matches[
            slice(
                *np.searchsorted(
                    far_matches,
                    [batch.start << _POSITION_BITS, batch.stop << _POSITION_BITS],
                )
            )
        ]
        yield batch, np.append(current, far_batch >> _POSITION_BITS), np.append(
            current - previous, far_batch & _POSITION_MASK
        )


def _iter_runs(words: Words, min_words: int, min_repeats: int) -> Iterator[np.ndarray]:
    """Yield the runs that end in each batch as a matrix whose rows are the starts, lengths and smallest periods."""
    active_lags = active_lengths = np.empty(0, np.int64)
    for batch, positions, lags in _iter_matches(words, min_repeats):
        # Key each match by its next position, and carry each active diagonal over as one match just before the batch.
        carryover = active_lags << _POSITION_BITS | batch.start
        cells = np.sort(np.append(carryover, lags << _POSITION_BITS | positions + 1))
        first_indices = np.flatnonzero(np.diff(cells, prepend=0) != 1)
        cell_counts = np.diff(first_indices, append=len(cells))
        lags = cells[first_indices] >> _POSITION_BITS
        diagonal_starts = cells[first_indices] & _POSITION_MASK
        match_lengths = _context_lengths(lags)
        match_lengths[diagonal_starts == batch.start] = active_lengths
        match_lengths = match_lengths + cell_counts - 1
        ends = diagonal_starts + cell_counts - 1
        is_active = (ends == batch.stop) & (batch.stop < len(words.ids))
        active_lags = lags[is_active]
        active_lengths = match_lengths[is_active]
        lengths = match_lengths + lags
        is_run = ~is_active & (lengths >= np.maximum(min_words, min_repeats * lags))
        runs = np.stack([ends - lengths, lengths, lags])[:, is_run]
        # Multiples of a period give the same span and sort after it, so deduplicating keeps the smallest period.
        yield runs[
            :, np.unique(runs[0] << _POSITION_BITS | runs[1], return_index=True)[1]
        ]


def _retained_word_mask(words: Words, runs: Iterable[np.ndarray]) -> np.ndarray:
    """Return a mask of the words to keep, excluding any word inside a run after that run's first period."""
    coverage_deltas = np.zeros(len(words.ids) + 1, np.int32)
    for starts, lengths, periods in runs:
        np.add.at(coverage_deltas, starts + periods, 1)
        np.add.at(coverage_deltas, starts + lengths, -1)
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0


def _describe_runs(min_words: int, min_repeats: int, texts: pa.Array) -> Columns:
    words = split_words(texts)
    runs = np.hstack(
        [np.empty((3, 0), np.int64), *_iter_runs(words, min_words, min_repeats)]
    )
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    offsets = np.searchsorted(starts, words.offsets)
    fields = {
        "start": starts - words.offsets[parent_indices(offsets)],
        "length": lengths,
        "period": periods,
    }
    word_mask = _retained_word_mask(words, [runs])
    retained_words = pa.ListArray.from_arrays(
        lengths_to_offsets(segment_sums(word_mask, words.offsets)),
        words.distinct.take(words.ids[word_mask]),
    )
    return {
        "n_words": np.diff(words.offsets),
        "runs": pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        ),
        "collapsed": pc.binary_join(
            retained_words, pa.scalar(" ", words.distinct.type)
        ),
    }


def _cut(min_words: int, min_repeats: int, texts: pa.Array) -> pa.Array:
    """Return the texts as bytes with runs collapsed, dropping each removed word's preceding whitespace too."""
    words, (data, offsets) = split_words(texts), to_byte_buffer(texts)
    is_space = _IS_SPACE[data]
    is_boundary = np.append(is_space, True)
    is_boundary[offsets] = True
    word_ends = np.flatnonzero(~is_space & is_boundary[1:]) + 1
    # The first word of a text is always retained, which also preserves the previous text's trailing whitespace.
    word_mask = np.append(
        _retained_word_mask(words, _iter_runs(words, min_words, min_repeats)), True
    )
    byte_mask = np.repeat(word_mask, np.diff(word_ends, prepend=0, append=len(data)))
    return from_bytes(
        data[byte_mask], lengths_to_offsets(segment_sums(byte_mask, offsets))
    )


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 3:
        raise ValueError(
            f"A run must hold its period at least 3 times, not {min_repeats}"
        )


def with_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add the columns `n_words`, `runs` and `collapsed`, the text with each run truncated to its first period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at least
    `min_words` words that contains its smallest period at least `min_repeats` times.
    It has a zero-based `start`, a `length` and a `period`, all in words. Runs may overlap and are sorted by start, then
    period. `collapsed` drops every word that lies in a run after its first period and joins the rest with spaces.

    A null, empty or blank text has no runs and collapses to an empty string. Rows are processed independently with no
    shuffle, including duplicate rows and rows with a null ID. Worst-case time is O(n log n) for a text of n words.
    """
    _validate_min_repeats(min_repeats)
    schema = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return with_measures(docs, partial(_describe_runs, min_words, min_repeats), schema)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Truncate every run in `text` to its first period. See `with_periodic_runs`.

    Words are removed along with their preceding whitespace; all other line breaks and indentation are preserved. Texts
    without runs, including null and empty ones, are unchanged. All rows and other columns are preserved.
    """
    _validate_min_repeats(min_repeats)
    temp_col = hidden_name("kept")
    collapsed_df = with_measures(
        docs,
        lambda texts: {temp_col: _cut(min_words, min_repeats, texts)},
        f"{temp_col} binary",
    )
    return collapsed_df.withColumn(
        "text", F.when(F.isnotnull("text"), F.col(temp_col).cast("string"))
    ).drop(temp_col)
