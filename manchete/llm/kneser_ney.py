"""Interpolated Kneser-Ney models (Chen and Goodman, 1998) over sequences of 16-bit symbols, one model per label.

An n-gram of up to four symbols is packed into a 64-bit integer, with its last symbol in the lowest bits. Spark counts
the n-grams of all texts and derives the lower-order continuation counts. No pruning is applied.

A symbol's cost in bits (its negative log2 probability) is decomposed into a sum, with one term for each observed
context preceding it and one for each observed n-gram ending at it. The terms can therefore be partitioned into shards
of any size, whose partial sums add up to the exact cost.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.arrays import HashArray, lengths_to_offsets, concat_ranges
from manchete.llm.tasks import Columns, iter_blocks, map_batches
from manchete.operators.relational import count_by, skew_join, union_all
from manchete.sources.scratch import stage

BITS_PER_SYMBOL = 16
NUM_SYMBOLS = 1 << BITS_PER_SYMBOL
# Padding symbol for positions before the start of a text.
START_SYMBOL = 0

# Encodes a block of texts as a flat array of n-grams and the offset of each text in that array.
TextEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _ngram_mask(order: int) -> int:
    return (1 << BITS_PER_SYMBOL * order) - 1


def extract_ngrams(symbols: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each symbol."""
    if not 1 <= order <= 4:
        raise ValueError("The order must be from 1 to 4")
    text_starts = offsets[offsets < len(symbols)]
    lanes = np.zeros((len(symbols), 4), "<u2")
    lanes[:, 0] = symbols
    for lag in range(1, order):
        symbols = np.roll(symbols, 1)
        symbols[text_starts] = START_SYMBOL
        lanes[:, lag] = symbols
    return lanes.view("<u8").ravel()


class _TermIndex:
    """Maps each n-gram or context of one order to the labels it was observed with and its cost in bits for each."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, bits: np.ndarray):
        sort_order = np.argsort(keys)
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._places = HashArray(
            unique_keys.view(np.uint64), np.arange(len(unique_keys), dtype=np.int32)
        )
        self._offsets = lengths_to_offsets(np.append(counts, 0))
        self._labels = labels[sort_order]
        self._bits = bits[sort_order]

    def add_to(self, totals: np.ndarray, keys: np.ndarray) -> None:
        key_ids = self._places.get(keys, len(self._offsets) - 2)
        counts = self._offsets[key_ids + 1] - self._offsets[key_ids]
        term_indices = concat_ranges(self._offsets[key_ids], counts)
        totals[
            self._labels[term_indices], np.repeat(np.arange(len(keys)), counts)
        ] += self._bits[term_indices]


class Shard:
    """A subset of the rows from `compute_model_terms`, indexed in sorted hash arrays."""

    def __init__(self, terms: pa.Table):
        self._kinds = {}
        for group in terms.group_by(["n", "is_context"]).aggregate([]).to_pylist():
            group_terms = terms.filter(
                (pc.field("n") == group["n"])
                & (pc.field("is_context") == group["is_context"])
            )
            arrays = (group_terms[name].to_numpy() for name in ("key", "label", "bits"))
            self._kinds[group["n"], group["is_context"]] = _TermIndex(*arrays)

    def bits(self, ngrams: np.ndarray, labels: int) -> np.ndarray:
        """Return, per label, what this shard adds to the `BITS_PER_SYMBOL` base cost of each n-gram's last symbol."""
        totals = np.zeros((labels, len(ngrams)))
        for (order, is_context), index in sorted(self._kinds.items()):
            index.add_to(
                totals,
                (ngrams & np.uint64(_ngram_mask(order)))
                >> np.uint64(BITS_PER_SYMBOL * is_context),
            )
        return totals


def count_ngrams(examples: DataFrame, encode: TextEncoder) -> DataFrame:
    """Return the `count` of each (`label`, `gram`) pair, given rows with an integer `label` and a `text`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                texts = batch["text"].filter(labels == label)
                for block in iter_blocks(texts):
                    ngrams, _ = encode(texts[block])
                    unique_ngrams, counts = (
                        pa.array(ngrams.view(np.int64)).value_counts().flatten()
                    )
                    yield {
                        "label": np.full(len(unique_ngrams), label),
                        "gram": unique_ngrams,
                        "count": counts,
                    }

    partial_counts = map_batches(
        examples.select("label", "text"),
        count_batches,
        "label int, gram long, count long",
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add the lower-order n-grams with their continuation counts (the number of distinct preceding symbols)."""
    counts_by_order = [counts.withColumn("n", F.lit(order))]
    for lower_order in range(order - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(_ngram_mask(lower_order)).alias("gram")
        counts_by_order.append(
            count_by(counts_by_order[-1], ["label", suffix], "count").withColumn(
                "n", F.lit(lower_order)
            )
        )
    return union_all(counts_by_order)


def compute_model_terms(counts: DataFrame, order: int) -> DataFrame:
    """Compute the cost in `bits` of each (`label`, `key`) pair from the output of `count_ngrams`.

    A key is an n-gram of order `n` or, if `is_context` is true, such an n-gram without its last symbol.
    """
    counts = stage(_with_lower_orders(stage(counts, "grams"), order), "all-grams")
    counts = counts.withColumn("context", F.shiftrightunsigned("gram", BITS_PER_SYMBOL))
    singletons, doubletons = (
        F.count_if(F.col("count") == frequency) for frequency in (1, 2)
    )
    # Ney's discount estimate, smoothed towards 3/4 when there are too few rare n-grams for it to be reliable.
    discounts = counts.groupBy("label", "n").agg(
        ((singletons + 3) / (singletons + 2 * doubletons + 4)).alias("discount")
    )
    contexts = counts.groupBy("label", "n", "context").agg(
        F.sum("count").alias("total"), F.count("*").alias("kinds")
    )
    contexts = skew_join(contexts, discounts, ["label", "n"]).withColumn(
        "left_over", F.expr("discount * kinds / total")
    )
    contexts = stage(contexts, "contexts")
    ngrams = skew_join(counts, contexts, ["label", "n", "context"])
    ngrams = ngrams.select(
        "label",
        "n",
        "gram",
        "left_over",
        F.expr("(count - discount) / total").alias("own"),
    )
    ngrams = stage(ngrams, "discounted")

    # Lower-order probability of each n-gram's last symbol, interpolated over suffixes of increasing length.
    interpolated = ngrams.withColumn("lower", F.lit(1 / NUM_SYMBOLS))
    for lower_order in range(1, order):
        suffixes = (
            ngrams.filter(F.col("n") == lower_order)
            .drop("n")
            .toDF("label", "ending", "its_left_over", "its_own")
        )
        interpolated = interpolated.withColumn(
            "ending",
            F.when(
                F.col("n") > lower_order,
                F.col("gram").bitwiseAND(_ngram_mask(lower_order)),
            ),
        )
        lower_prob = F.expr("coalesce(its_own + its_left_over * lower, lower)").alias(
            "lower"
        )
        interpolated = skew_join(
            interpolated, suffixes, ["label", "ending"], "left"
        ).select(*ngrams.columns, lower_prob)
    ngram_terms = interpolated.select(
        "label",
        "n",
        F.lit(False),
        "gram",
        -F.log2(F.expr("1 + own / (left_over * lower)")),
    )
    context_terms = contexts.select(
        "label", "n", F.lit(True), "context", -F.log2("left_over")
    )
    return ngram_terms.union(context_terms).toDF(
        "label", "n", "is_context", "key", "bits"
    )
