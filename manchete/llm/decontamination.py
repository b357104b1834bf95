"""Benchmark decontamination: find documents that contain a benchmark item.

Matching ignores case and punctuation. In scripts written without spaces, each character is treated as a word.

Sliding windows of roughly each item's length are fingerprinted with SimHash over word bigrams. A multi-index returns
all item windows within a Hamming radius. Each candidate is verified by finding the nearby passage whose shingles have
the highest exact weighted Jaccard similarity to the item's.

Window sizes come from a small fixed set, so the cost per word does not grow with the number of distinct item lengths.
An item's window size and stride are chosen so that every excerpt with enough weight to match contains a full window.

A single-shard benchmark is broadcast, which avoids shuffling documents. A larger one stays distributed: one pass over
the corpus finds the few candidate documents for every shard, and the tasks that receive them index and search it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from manchete.llm.arrays import HashArray, concat_ranges, segment_sums, window_hashes
from manchete.llm.documents import (
    DOC_KEY,
    anti_join_by_key,
    semi_join_by_key,
    select_key_and_text,
    left_join_by_key,
)
from manchete.llm.passages import find_best_passage
from manchete.llm.screening import (
    SIGNATURES_SCHEMA,
    find_candidate_shards,
    compute_signature,
)
from manchete.llm.tasks import (
    Columns,
    iter_blocks,
    map_blocks,
    shared_briefly,
    sanitized_text,
    with_measures,
)
from manchete.llm.texts import to_byte_buffer, split_normalized_words
from manchete.llm.window_search import MAX_WINDOW_SIZE, MultiIndex, window_fingerprints
from manchete.operators.relational import (
    broadcast_if_small,
    replicate_rows,
    skew_join,
    union_all,
)
from manchete.operators.running import running
from manchete.sources.scratch import stage

# Maximum text size of a shard, exceeded by at most one item. Keeps the 16-bit blocks of the shard's index sparse.
SHARD_BYTES = 512 << 10
# Approximate amount of document text that one task searches against a shard. Neither size affects the result.
LANE_BYTES = 32 << 20

_MATCHES_SCHEMA = (
    "doc_id long, version long, item_id long, similarity double, first_word long"
)

# Odd window sizes in word bigrams, spaced geometrically at three steps per doubling. Size 0 means a single word.
_WINDOW_SIZES = np.unique(
    np.append((MAX_WINDOW_SIZE / 2 ** (np.arange(24) / 3)).astype(int) | 1, 0)
)
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)
# UTF-8 lead bytes of the characters in these scripts.
_UNSPACED_LEAD_BYTE_MASK = (np.arange(256) >= 0xE0) & (np.arange(256) != 0xE2)
# More windows per item improve recall: each is another chance for an edited copy to fall within the radius.
_MIN_WINDOWS = 8


class MatchConfig(NamedTuple):
    """Shingle size in words, minimum similarity for a match, and Hamming radius for candidate search."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    lead_positions = np.flatnonzero(data >= 0xE0)
    needs_spaces = pa.array(
        segment_sums(
            _UNSPACED_LEAD_BYTE_MASK[data[lead_positions]],
            np.searchsorted(lead_positions, offsets),
        )
        > 0
    )
    if needs_spaces.true_count:
        spaced = pc.replace_substring_regex(
            texts.filter(needs_spaces), _UNSPACED_SCRIPT_PATTERN, r" \1 "
        )
        texts = pc.replace_with_mask(texts, needs_spaces, spaced)
    words = split_normalized_words(texts)
    return words.distinct_hashes()[words.ids], words.offsets


def _fingerprints(words: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """Fingerprint the window starting at each word, for every window size. `sizes` must be ascending."""
    return [words] * (0 in sizes) + window_fingerprints(
        window_hashes(words, 2), [size for size in sizes if size]
    )


class _WindowIndex(NamedTuple):
    """An index over windows of one size, with the source item of each window."""

    index: MultiIndex
    items: np.ndarray


class Shard:
    """An indexed subset of benchmark items. `weights` holds the shingle weights below the default of 1."""

    def __init__(
        self,
        item_ids: pa.Array,
        texts: pa.Array,
        weights: HashArray,
        config: MatchConfig,
    ):
        self._item_ids, self._rules = item_ids, config
        hashes, self._offsets = _hash_words(texts)
        self._words, self._lengths = hashes, np.diff(self._offsets)
        self._weights = weights.get(window_hashes(hashes, config.shingle_words), 1.0)
        self._excerpts = np.fromiter(
            map(self._shortest_excerpt, range(len(texts))), np.int64
        )
        nonempty = np.flatnonzero(self._lengths)
        sizes = _WINDOW_SIZES[
            np.searchsorted(_WINDOW_SIZES, self._excerpts[nonempty], "right") - 1
        ]
        self._windows = {
            size: self._index(nonempty[sizes == size], size)
            for size in np.unique(sizes).tolist()
        }

    @classmethod
    def of(cls, parts: pa.Table, config: MatchConfig) -> "Shard":
        """Build a shard from rows that hold either `item_id` and `text`, or `shingle` and `weight`."""
        items, weight_rows = (
            parts.filter(parts[name].is_valid()) for name in ("text", "weight")
        )
        weights = HashArray(
            weight_rows["shingle"].to_numpy().view(np.uint64),
            weight_rows["weight"].to_numpy(),
        )
        return cls(
            items["item_id"].combine_chunks(),
            items["text"].combine_chunks(),
            weights,
            config,
        )

    def signatures(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the widths, hashes and shares of the signature shingles of each item that has words."""
        for width, words, weights in map(self._shingles, np.flatnonzero(self._lengths)):
            shingles, shares = compute_signature(
                window_hashes(words, width), weights, self._rules.min_similarity
            )
            yield np.full(len(shares), width), shingles.view(np.int64), shares

    def _shingles(self, item: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Return an item's shingle width, word hashes and shingle weights. A very short item is a single shingle."""
        start, stop, width = *self._offsets[item : item + 2], self._rules.shingle_words
        if stop - start < width:
            return int(stop - start), self._words[start:stop], np.ones(1)
        return width, self._words[start:stop], self._weights[start : stop - width + 1]

    def _shortest_excerpt(self, item: int) -> int:
        """Return the length, in bigrams, of the item's shortest run of shingles with enough weight to match."""
        width, _, weights = self._shingles(item)
        prefix_sums = np.append(0.0, weights.cumsum())
        stops = np.searchsorted(
            prefix_sums,
            prefix_sums + self._rules.min_similarity * prefix_sums[-1] * (1 - 1e-8),
        )
        return (
            (stops - np.arange(len(prefix_sums)))[stops < len(prefix_sums)].min()
            + width
            - 2
        )

    def _index(self, items: np.ndarray, size: int) -> _WindowIndex:
        max_starts = self._lengths[items] - 1 - size
        min_counts = 1 + np.ceil(
            max_starts / (self._excerpts[items] - size + 1)
        ).astype(np.int64)
        counts = np.minimum(
            max_starts + 1,
            np.maximum(min_counts, _MIN_WINDOWS + max_starts // max(size, 1)),
        )
        starts = np.rint(
            concat_ranges(np.zeros_like(items), counts)
            * np.repeat(max_starts / np.maximum(counts - 1, 1), counts)
        )
        items = np.repeat(items, counts)
        starts = starts.astype(np.int64)
        [fingerprints] = _fingerprints(self._words, [size])
        return _WindowIndex(
            MultiIndex(fingerprints[self._offsets[items] + starts], self._rules.radius),
            items,
        )

    def _candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return distinct (text, item, chunk) indices, where the item-length chunk contains a matching window's start."""
        candidates = [np.empty((0, 3), np.int64)]
        fingerprints = _fingerprints(hashes, list(self._windows))
        for (size, windows), queries in zip(self._windows.items(), fingerprints):
            for positions, window_indices in windows.index.search(queries):
                texts = np.searchsorted(offsets, positions, "right") - 1
                items = windows.items[window_indices]
                triples = np.column_stack(
                    [texts, items, (positions - offsets[texts]) // self._lengths[items]]
                )
                candidates.append(
                    np.unique(triples[positions + size < offsets[texts + 1]], axis=0)
                )
        return np.unique(np.concatenate(candidates), axis=0).tolist()

    def _verify(self, words: np.ndarray, item: int, chunk: int) -> tuple[float, int]:
        """Return the similarity and starting word index of the best passage that overlaps the given text chunk."""
        length = self._lengths[item]
        min_similarity = self._rules.min_similarity
        shingle_words, item_words, weights = self._shingles(item)
        max_length = int(length / min_similarity) + 1
        search_start = max(0, chunk * length - max_length)
        doc_shingles = window_hashes(
            words[search_start : (chunk + 1) * length + max_length], shingle_words
        )
        similarity, start = find_best_passage(
            doc_shingles,
            window_hashes(item_words, shingle_words),
            weights,
            min_similarity,
        )
        return similarity, int(search_start + start)

    def matches(self, block: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the best passage that meets the threshold for each document and item. Ties go to the earliest."""
        hashes, offsets = _hash_words(block["text"])
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, chunk in self._candidates(hashes, offsets):
            best_similarity, _ = best.get((text, item), (0.0, 0))
            if best_similarity < 1:
                similarity, first_word = self._verify(
                    hashes[offsets[text] : offsets[text + 1]], item, chunk
                )
                if similarity > best_similarity:
                    best[text, item] = similarity, first_word
        if best:
            (texts, items), (similarities, first_words) = np.array(list(best)).T, zip(
                *best.values()
            )
            match_columns = {
                "item_id": self._item_ids.take(items),
                "similarity": similarities,
                "first_word": first_words,
            }
            yield {
                **{
                    name: block[name].take(texts)
                    for name in block.column_names
                    if name != "text"
                },
                **match_columns,
            }


def _find_shared_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each `shingle` found in multiple distinct items, with its `weight` and the `shards` that contain it."""

    def extract_shingles(texts: pa.Array) -> Columns:
        hashes, offsets = _hash_words(texts)
        words_by_text = np.split(hashes, offsets[1:-1])
        return {
            "shingles": [
                np.unique(window_hashes(words, shingle_words)).view(np.int64)
                for words in words_by_text
            ]
        }

    distinct_texts = items.groupBy("text").agg(F.collect_set("shard").alias("shards"))
    shards = F.flatten(F.collect_set("shards")).alias("shards")
    return (
        with_measures(distinct_texts, extract_shingles, "shingles array<long>")
        .select("shards", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg((1 / (1 + F.log(F.count("*")))).alias("weight"), shards)
        .where("weight < 1")
    )


def _build_signatures(parts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each shard's signature shingles, with each shingle's maximum share across the shard's items."""
    schema = to_arrow_schema(StructType.fromDDL(SIGNATURES_SCHEMA))

    def build_shard_signatures(shard_rows: pa.Table) -> pa.Table:
        if not (
            columns := [
                np.concatenate(column)
                for column in zip(*Shard.of(shard_rows, config).signatures())
            ]
        ):
            return schema.empty_table()
        return pa.table(
            [pa.repeat(shard_rows["shard"][0], len(columns[0])), *columns],
            schema=schema,
        )

    signatures = parts.groupBy("shard").applyInArrow(
        build_shard_signatures, SIGNATURES_SCHEMA
    )
    return signatures.groupBy("shard", "width", "shingle").agg(
        F.max("share").alias("share")
    )


def _search_shards(
    texts: DataFrame, parts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find matches across shards. Shards with many candidates are salted by `lane`; duplicate rows are searched once."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signatures = stage(
        _build_signatures(parts.repartition(num_partitions, "shard"), config),
        "signatures",
    )
    doc_shards = find_candidate_shards(texts, signatures, _hash_words)
    candidates = semi_join_by_key(
        texts, broadcast_if_small(doc_shards.select(*DOC_KEY))
    ).groupBy(*DOC_KEY)
    candidates = candidates.agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    )
    shard_docs = stage(
        left_join_by_key(candidates, doc_shards), "suspect-texts"
    ).withColumn("shard", F.explode("shards"))
    salt_counts = stage(
        shard_docs.groupBy("shard").agg(
            F.ceil(F.sum(_size()) / LANE_BYTES).alias("lane")
        ),
        "lanes",
    )
    shard_docs = skew_join(shard_docs.drop("shards"), salt_counts, "shard").withColumn(
        "lane", F.pmod(F.xxhash64(*DOC_KEY), F.col("lane"))
    )
    parts = parts.join(salt_counts, "shard").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lane") - 1))
    )
    spark_schema = StructType.fromDDL(f"{_MATCHES_SCHEMA}, copies long")
    arrow_schema = to_arrow_schema(spark_schema)

    def search_shard(doc_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
        shard = Shard.of(shard_rows, config)
        batches = doc_rows.select([*DOC_KEY, "copies", "text"]).to_batches()
        results = (
            columns
            for batch in batches
            for block in iter_blocks(batch["text"])
            for columns in shard.matches(batch[block])
        )
        return pa.Table.from_batches(
            (pa.record_batch(columns, schema=arrow_schema) for columns in results),
            arrow_schema,
        )

    shard_docs, parts = (
        df.repartition(num_partitions, "shard", "lane").groupBy("shard", "lane")
        for df in (shard_docs, parts)
    )
    matches = stage(
        shard_docs.cogroup(parts).applyInArrow(search_shard, spark_schema), "matches"
    )
    return replicate_rows(matches, "copies", "copy").drop("copies", "copy")


def _size() -> Column:
    return F.octet_length("text") + 16


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, shard_bytes: int
) -> DataFrame:
    if config.shingle_words < 2 or not 0 < config.min_similarity <= 1:
        raise ValueError(
            "A shingle must have at least two words, and the similarity must be above 0 and at most 1"
        )
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    size = _size()
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(1024))
    items = running(items, [], bucket, ["item_id", "text"], {"end": (F.sum, size)})
    items = stage(
        items.withColumn("shard", F.floor((F.col("end") - size) / shard_bytes)), "items"
    )
    shared = (
        _find_shared_shingles(items, config.shingle_words)
        .withColumn("shard", F.explode("shards"))
        .drop("shards")
    )
    parts = union_all(
        [
            items.select("shard", "item_id", "text"),
            stage(shared.distinct(), "shared-shingles"),
        ]
    )
    if items.agg(F.max("shard")).first()[0]:
        return _search_shards(select_key_and_text(docs), parts, config)
    with shared_briefly(docs.sparkSession, Shard.of(parts.toArrow(), config)) as shard:
        return stage(
            map_blocks(
                select_key_and_text(docs),
                lambda block: shard.value.matches(block),
                _MATCHES_SCHEMA,
            ),
            "matches",
        )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per matching document and item: `doc_id`, `item_id`, `similarity` and zero-based `first_word`.

    `benchmark` must have `item_id` and `text` columns. Similarity is measured on the document's best passage, which may
    be shorter or longer than the item. A shingle shared by n distinct items has weight 1 / (1 + ln n) in each, so that
    boilerplate instructions do not cause a match. Items shorter than a shingle must occur in full, and items that are
    null or have no words match nothing. Items are deduplicated, while duplicate documents produce duplicate matches.
    Null ids are preserved.
    """
    return _find_matches(docs, benchmark, config, shard_bytes).drop("version")


def remove_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns. See `find_benchmark_matches`."""
    return anti_join_by_key(
        docs,
        broadcast_if_small(
            _find_matches(docs, benchmark, config, SHARD_BYTES).select(*DOC_KEY)
        ),
    )
