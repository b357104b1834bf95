"""Find all word pairs at edit distance 1 using a variable-length gram index (Li, Wang and Yang, 2007).

The dictionary contains only frequent substrings. From each position in a word, a gram is extended until it is not in
the dictionary or reaches the word's maximum gram length, so common substrings get long grams and posting lists stay
short. A gram depends only on its own characters, so one edit affects at most as many grams as overlap one character:
the word's `bound`. Each word probes its `bound` + 1 shortest posting lists, and every match must appear in at least
one of them. Candidates are count-filtered against its other lists using gram bitmaps, and the remainder are verified.

The dictionary and posting lists are keyed by word length. A word of length n probes those for lengths n and n - 1.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.arrays import (
    HashArray,
    hash_uint64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)
from manchete.llm.pruning import build_count_histogram, find_count_threshold
from manchete.llm.tasks import (
    Columns,
    map_batches,
    map_blocks,
    broadcast_model,
    rebatch_by_bucket,
)
from manchete.llm.texts import to_code_points
from manchete.sources.scratch import stage

# Tuning parameters; none affects the result. `FREQUENT` is the minimum count for a dictionary entry, raised if needed
# to stay within `DICTIONARY_SIZE`. Posting lists with more than `TILE_SIDE` words are split into tiles.
FREQUENT = 128
DICTIONARY_SIZE = 2_000_000
TILE_SIDE = 8192

_MAX_GRAM_LENGTH = 12
_POSITIONS_PER_WORD = 32
_BLOCK_BYTES = 256 << 10
_PAIRS_PER_BATCH = 1 << 18
_LETTERS_PER_BATCH = 1 << 20
_ENTRIES_SCHEMA = "bucket long, turn long, is_listed boolean, id long, bound int, bitmap long, text string"


class _PaddedWords:
    """Code points of words padded with boundary markers, for matching words `length_delta` (0 or 1) shorter."""

    def __init__(self, words: pa.Array, length_delta: int):
        marker = pa.scalar(" ", words.type)
        separator = pa.scalar("", words.type)
        self.letters, self.offsets = to_code_points(
            pc.binary_join_element_wise(marker, words, marker, separator)
        )
        self.word = parent_indices(self.offsets)
        self.listed_length = (np.diff(self.offsets) - length_delta)[self.word]
        # Two grams of this length fit without overlapping, so no edit affects all of a word's grams.
        self.longest = np.minimum(self.listed_length // 2, _MAX_GRAM_LENGTH)
        self._room = np.minimum(
            self.longest, self.offsets[self.word + 1] - np.arange(len(self.letters))
        )

    def empty_strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return every start position and the seed hash of its empty substring."""
        return np.arange(len(self.letters)), hash_uint64(
            self.listed_length.astype(np.uint64)
        )

    def grow(
        self, starts: np.ndarray, hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend substrings by one character to `length`, dropping those that would exceed their length limit."""
        fits = self._room[starts] >= length
        return starts[fits], hash_uint64(
            hashes[fits] + self.letters[starts[fits] + length - 1]
        )


class Grams(NamedTuple):
    """Grams sorted by word and position.

    `frequency` is 0 for grams not in the dictionary. See `_assign_posting_lists` for `stride`.
    """

    word: np.ndarray
    place: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    frequency: np.ndarray
    stride: np.ndarray


def _count_candidate_grams(block: pa.RecordBatch) -> Iterator[Columns]:
    """Count all substrings that could become grams."""
    for length_delta in (0, 1):
        padded = _PaddedWords(block["text"], length_delta)
        starts, hashes = padded.empty_strings()
        for length in range(1, _MAX_GRAM_LENGTH + 1):
            starts, hashes = padded.grow(starts, hashes, length)
            yield dict(
                zip(
                    ("hash", "count"),
                    np.unique(hashes.view(np.int64), return_counts=True),
                )
            )


def build_gram_dictionary(words: DataFrame) -> HashArray:
    """Build a frequency lookup for up to `DICTIONARY_SIZE` frequent substrings of the words in the `text` column."""
    counts_df = map_blocks(
        words.select("text"),
        _count_candidate_grams,
        "hash long, count long",
        _BLOCK_BYTES,
    )
    counts_df = counts_df.groupBy("hash").agg(F.sum("count").alias("count"))
    frequent_df = stage(counts_df.filter(F.col("count") >= FREQUENT), "frequent-grams")
    top_grams = frequent_df.filter(
        F.col("count")
        >= find_count_threshold(build_count_histogram(frequent_df), DICTIONARY_SIZE)
    ).toArrow()
    return HashArray(
        top_grams["hash"].to_numpy().view(np.uint64), top_grams["count"].to_numpy()
    )


def decompose(
    words: pa.Array, dictionary: HashArray, length_delta: int = 0
) -> tuple[Grams, np.ndarray]:
    """Return the words' grams and, for each word, the maximum number of grams that one edit can affect."""
    padded = _PaddedWords(words, length_delta)
    gram_chunks = []
    starts, hashes = padded.empty_strings()
    for length in range(1, _MAX_GRAM_LENGTH + 1):
        starts, hashes = padded.grow(starts, hashes, length)
        frequencies = dictionary.get(hashes, 0)
        is_gram = (frequencies == 0) | (padded.longest[starts] == length)
        gram_chunks.append(
            (
                starts[is_gram],
                starts[is_gram] + length,
                hashes[is_gram],
                frequencies[is_gram],
            )
        )
        starts = starts[~is_gram]
        hashes = hashes[~is_gram]
    columns = [np.concatenate(column) for column in zip(*gram_chunks)]
    order = np.argsort(columns[0])
    starts = columns[0][order]
    ends = columns[1][order]
    strides = 1 + padded.listed_length // _POSITIONS_PER_WORD
    contains_next = np.append(ends[1:] <= ends[:-1], False) & (strides[starts] == 1)
    starts, ends, hashes, frequencies = (
        column[order[~contains_next]] for column in columns
    )
    size = len(padded.letters) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    word_idx = padded.word[starts]
    grams = Grams(
        word_idx,
        starts - padded.offsets[word_idx],
        ends - starts,
        hashes,
        frequencies,
        strides[starts],
    )
    return grams, np.maximum.reduceat(coverage, padded.offsets[:-1])


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (hashes >> np.uint64(58))


def _assign_posting_lists(
    grams: Grams, bounds: np.ndarray, length_delta: int
) -> Iterator[tuple[np.ndarray, int, bool]]:
    """Yield gram indices, their leftward position shift, and whether they are postings (True) or probes (False).

    Very long words probe only every `stride`-th position to avoid being replicated once per character. The sampled
    grams still include two that do not overlap, so at least one is unaffected by any single edit.
    """
    if not length_delta:
        yield np.flatnonzero((grams.place + 1) % grams.stride <= 1), 0, True
    eligible = np.flatnonzero(grams.place % grams.stride == 0)
    eligible = eligible[
        np.lexsort(
            (-grams.length[eligible], grams.frequency[eligible], grams.word[eligible])
        )
    ]
    word_idx = grams.word[eligible]
    rarest = eligible[
        np.arange(len(word_idx)) - np.searchsorted(word_idx, word_idx)
        <= bounds[word_idx]
    ]
    for shift in range(length_delta + 1):
        yield rarest[grams.place[rarest] >= shift], shift, False


def _build_index_entries(
    block: pa.RecordBatch, dictionary: HashArray
) -> Iterator[Columns]:
    """Yield posting and probe rows. A `bucket` is a posting list, or one tile of a long list's postings and probes.

    Probes match only postings with a lower `turn`, so words of equal length are compared in only one direction.
    """
    ids = block["id"].to_numpy()
    for length_delta in (0, 1):
        grams, bounds = decompose(block["text"], dictionary, length_delta)
        bitmaps = np.bitwise_or.reduceat(
            _bits(grams.hash), np.flatnonzero(run_start_mask(grams.word))
        ).view(np.int64)
        for gram_idx, shift, is_posting in _assign_posting_lists(
            grams, bounds, length_delta
        ):
            num_salts = 1 + grams.frequency[gram_idx] // TILE_SIDE
            gram_idx = np.repeat(gram_idx, num_salts)
            replica = concat_ranges(np.zeros_like(num_salts), num_salts)
            num_salts = np.repeat(num_salts, num_salts)
            word_idx = grams.word[gram_idx]
            salt = hash_uint64(ids.view(np.uint64)).view(np.int64)[word_idx] % num_salts
            tile = (
                salt * num_salts + replica if is_posting else replica * num_salts + salt
            )
            list_key = hash_uint64(
                grams.hash[gram_idx]
                ^ hash_uint64((grams.place[gram_idx] - shift).astype(np.uint64))
            )
            yield {
                "bucket": hash_uint64(list_key + tile.astype(np.uint64)).view(np.int64),
                "turn": (
                    np.full(len(word_idx), np.iinfo(np.int64).max)
                    if length_delta
                    else ids[word_idx]
                ),
                "is_listed": np.full(len(word_idx), is_posting),
                "id": ids[word_idx],
                "bound": bounds[word_idx],
                "bitmap": bitmaps[word_idx],
                "text": block["text"].take(word_idx),
            }


def _are_one_edit_apart(
    code_points: np.ndarray, offsets: np.ndarray, longer: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Check each pair for edit distance 1, using the first mismatch from the left and the first from the right."""
    lengths = offsets[other + 1] - offsets[other]
    length_delta = offsets[longer + 1] - offsets[longer] - lengths
    starts = lengths_to_offsets(lengths)[:-1]
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    other_code_points = code_points[concat_ranges(offsets[other], lengths)]
    left_mismatches = other_code_points != code_points.take(
        concat_ranges(offsets[longer], lengths), mode="clip"
    )
    right_mismatches = other_code_points != code_points.take(
        concat_ranges(offsets[longer] + length_delta, lengths), mode="clip"
    )
    first = np.minimum.reduceat(
        np.where(left_mismatches, positions, len(code_points)), starts
    )
    last = np.maximum.reduceat(np.where(right_mismatches, positions, -1), starts)
    return ((length_delta == 0) & (first == last)) | (
        (length_delta == 1) & (last < first)
    )


def _merge(entries: pa.RecordBatch) -> Iterator[Columns]:
    """Yield verified pairs. `entries` must contain complete buckets, each sorted by `turn`."""
    ids = entries["id"].to_numpy()
    bounds = entries["bound"].to_numpy()
    bitmaps = entries["bitmap"].to_numpy().view(np.uint64)
    code_points, offsets = to_code_points(entries["text"])
    # One edit changes the count parity of at most two characters, which is much cheaper to check than edit distance.
    parities = np.bitwise_xor.reduceat(
        _bits(hash_uint64(code_points.astype(np.uint64))), offsets[:-1]
    )
    is_posting = entries["is_listed"].to_numpy(zero_copy_only=False)
    is_bucket_start = run_start_mask(entries["bucket"].to_numpy())
    postings = np.flatnonzero(is_posting)
    probes = np.flatnonzero(~is_posting)
    postings_before = lengths_to_offsets(is_posting)[:-1]
    starts = postings_before[is_bucket_start][np.cumsum(is_bucket_start)[probes] - 1]
    counts = postings_before[probes] - starts
    for probe_slice in slice_by_size(counts, _PAIRS_PER_BATCH):
        probe = np.repeat(probes[probe_slice], counts[probe_slice])
        other = postings[concat_ranges(starts[probe_slice], counts[probe_slice])]
        is_candidate = np.bitwise_count(parities[probe] ^ parities[other]) <= 2
        probe = probe[is_candidate]
        other = other[is_candidate]
        is_candidate = (
            np.bitwise_count(bitmaps[probe] & ~bitmaps[other]) <= bounds[probe]
        )
        is_candidate &= (
            np.bitwise_count(bitmaps[other] & ~bitmaps[probe]) <= bounds[other]
        )
        probe = probe[is_candidate]
        other = other[is_candidate]
        for pair_slice in slice_by_size(
            offsets[other + 1] - offsets[other], _LETTERS_PER_BATCH
        ):
            is_match = _are_one_edit_apart(
                code_points, offsets, probe[pair_slice], other[pair_slice]
            )
            yield {
                "id": ids[probe[pair_slice][is_match]],
                "other": ids[other[pair_slice][is_match]],
            }


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return distinct (`id`, `other`) pairs of words that differ by one inserted, deleted or substituted code point.

    `words` must be a materialized table with a unique `id` per distinct `word`, and no null or empty values.
    """
    spark = words.sparkSession
    # Repartition explicitly: Spark would size tasks by bytes, which is a poor estimate of the work per word.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = words.select("id", F.col("word").alias("text")).repartition(
        num_partitions, "id"
    )
    dictionary = broadcast_model(spark, build_gram_dictionary(words))
    entries_df = map_blocks(
        words,
        lambda block: _build_index_entries(block, dictionary.value),
        _ENTRIES_SCHEMA,
        _BLOCK_BYTES,
    )

    def merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buckets in rebatch_by_bucket(batches):
            yield from _merge(buckets)

    sorted_df = entries_df.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket", "turn", "is_listed"
    )
    return map_batches(sorted_df, merge_buckets, "id long, other long").distinct()
