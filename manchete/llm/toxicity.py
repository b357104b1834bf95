"""Toxicity scoring with Kneser-Ney language models of toxic and non-toxic texts.

Each class has a word n-gram model and a within-word character n-gram model, which provides signal for rare words.
The per-word log-likelihood ratio between the classes is calibrated to a probability by logistic regression. The
discount and the calibration are fitted by cross-validation: every example is scored by models trained on the other
folds.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.llm.arrays import hash_uint64, parent_indices, run_start_mask
from manchete.llm.class_models import (
    NUM_CLASSES,
    ClassModels,
    Discount,
    deduplicate_ngrams,
    histories,
)
from manchete.llm.documents import hidden_name
from manchete.llm.tasks import (
    Columns,
    iter_blocks,
    map_blocks,
    broadcast_model,
    sanitized_text,
    with_measures,
)
from manchete.llm.texts import Words, to_code_points, split_normalized_words
from manchete.operators.relational import union_all
from manchete.sources.scratch import scratch_scope, stage

NUM_FOLDS = 5
CHAR_NGRAM_ORDER = 4
# Shorter character n-grams indicate the language rather than the class, so their counts are shared across classes.
MIN_LETTERS = 3
DISCOUNTS = (
    Discount(16, 8),
    Discount(8, 8),
    Discount(4, 8),
    Discount(2, 8),
    Discount(2, 2),
    Discount(0.75, 0),
)

# Ratios beyond this are scaled logarithmically, so that a few very short texts do not flatten the logistic curve.
_LINEAR_RATIO = 0.05
_BLOCK_BYTES = 1 << 20


def _hash_letters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the character hashes of the distinct words and each word's offset into them."""
    code_points, offsets = to_code_points(words.distinct)
    return hash_uint64(code_points.astype(np.uint64)), offsets


def _dictionary_encode_words(texts: pa.Array) -> Words:
    words = split_normalized_words(texts)
    encoded = words.distinct.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp)[words.ids],
        words.offsets,
    )


def _document_frequencies(term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the number of texts that contain each term ID."""
    doc_term_keys = np.sort(parent_indices(offsets) << 32 | term_ids)
    return np.bincount(doc_term_keys[run_start_mask(doc_term_keys)] & 0xFFFFFFFF)


def _extract_word_ngrams(
    words: Words, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    columns, ngram_ids = deduplicate_ngrams(
        histories(words.distinct_hashes()[words.ids], words.offsets, order)
    )
    return columns, _document_frequencies(ngram_ids, words.offsets)


def _char_ngrams(words: Words, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    char_hashes, offsets = _hash_letters(words)
    columns, ngram_ids = deduplicate_ngrams(histories(char_hashes, offsets, order))
    return columns, np.bincount(
        ngram_ids,
        _document_frequencies(words.ids, words.offsets)[parent_indices(offsets)],
    ).astype(np.int64)


class _NgramCounts(NamedTuple):
    """Histories of the distinct n-grams, with the `count` per `gram` and `cell` (fold and class) in long format."""

    columns: list[np.ndarray]
    gram: np.ndarray
    cell: np.ndarray
    count: np.ndarray

    def models(
        self, discount: Discount, held_out_fold: int, min_order: int
    ) -> ClassModels:
        num_ngrams, (fold, label) = len(self.columns[0]), np.divmod(
            self.cell.astype(np.intp), NUM_CLASSES
        )
        counts = np.bincount(
            label * num_ngrams + self.gram,
            self.count * (fold != held_out_fold),
            NUM_CLASSES * num_ngrams,
        )
        counts = counts.reshape(NUM_CLASSES, num_ngrams)
        is_seen = counts.any(axis=0)
        return ClassModels.estimate(
            [column[is_seen] for column in self.columns],
            counts[:, is_seen],
            discount,
            min_order,
        )


def _count(examples: DataFrame, extract_ngrams: Callable, order: int) -> _NgramCounts:
    """Count the examples' n-grams. Repeats within a text count once, and the sample size bounds the result."""
    column_names = [f"back_{lag}" for lag in range(order)]

    def count_block(block: pa.RecordBatch) -> Iterator[Columns]:
        cells = block["cell"].to_numpy()
        for cell in np.unique(cells):
            columns, counts = extract_ngrams(
                _dictionary_encode_words(block["text"].filter(cells == cell)), order
            )
            ngram_columns = {
                name: column.view(np.int64)
                for name, column in zip(column_names, columns)
            }
            yield {**ngram_columns, "cell": np.full(len(counts), cell), "count": counts}

    partial_counts = map_blocks(
        examples, count_block, " long, ".join([*column_names, "count", "cell byte"])
    )
    table = (
        partial_counts.groupBy(*column_names, "cell")
        .agg(F.sum("count").cast("int").alias("count"))
        .toArrow()
    )
    columns, ngram_ids = deduplicate_ngrams(
        [table[name].to_numpy().view(np.uint64) for name in column_names]
    )
    return _NgramCounts(
        columns,
        ngram_ids.astype(np.int32),
        table["cell"].to_numpy(),
        table["count"].to_numpy(),
    )


class _Models(NamedTuple):
    of_words: ClassModels
    of_letters: ClassModels

    @classmethod
    def estimate(
        cls,
        words: _NgramCounts,
        chars: _NgramCounts,
        discount: Discount,
        held_out_fold: int = -1,
    ) -> "_Models":
        return cls(
            words.models(discount, held_out_fold, 1),
            chars.models(discount, held_out_fold, MIN_LETTERS),
        )

    def log_ratios(self, words: Words) -> pa.Array:
        totals = self.of_words.log_ratios(
            words.distinct_hashes()[words.ids], words.offsets
        )
        totals = totals + words.total(self.of_letters.log_ratios(*_hash_letters(words)))
        lengths = np.diff(words.offsets)
        return pa.array(totals / np.maximum(lengths, 1), mask=lengths == 0)


def _with_log_ratio(
    docs: DataFrame, models: Broadcast, output_col: str = "log_ratio"
) -> DataFrame:
    return with_measures(
        docs,
        lambda texts: {
            output_col: models.value.log_ratios(split_normalized_words(texts))
        },
        f"{output_col} double",
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, per_class: int, max_bytes: int
) -> tuple[DataFrame, list[float]]:
    """Sample the IDs with the smallest hashes. Return their `cell` and `text`, and each class's sampling fraction."""
    is_toxic = (F.col("toxic").cast("int") > 0).cast("int")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(is_toxic).alias("label"))
    )
    doc_labels = stage(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)

    def sample_class(label: int) -> DataFrame:
        # Pre-filter to a small multiple of the sample size to keep the sort cheap.
        candidates = doc_labels.filter(
            (F.col("label") == label)
            & (sample_key * class_counts.get(label, 0) < 2 * per_class + 100)
        )
        return candidates.orderBy(sample_key, "doc_id").limit(per_class)

    texts = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(union_all(map(sample_class, range(NUM_CLASSES)))), "doc_id"
    )
    texts = stage(texts, "labelled-texts")
    doc_sizes = texts.groupBy("doc_id", "label").agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("label").orderBy(sample_key, "doc_id")
    )
    within_budget = doc_sizes.filter(F.col("size") <= max_bytes).withColumn(
        "size", cumulative_size
    )
    within_budget = stage(within_budget.filter(F.col("size") <= max_bytes), "sample")
    sample_counts = dict(within_budget.groupBy("label").count().collect())
    sampled = texts.join(F.broadcast(within_budget), "doc_id", "left_semi")
    examples = sampled.groupBy("text").agg(F.max("label").alias("label"))
    cell = F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)) * NUM_CLASSES + F.col("label")
    fractions = [
        sample_counts.get(label, 1) / class_counts.get(label, 1)
        for label in range(NUM_CLASSES)
    ]
    return stage(examples.select(cell.alias("cell"), "text"), "examples"), fractions


def _score_fold(
    counts: Broadcast, discounts: Sequence[Discount], examples: pa.Table
) -> pa.Table:
    """Compute `log_ratio` for one fold's examples under each discount, using models trained on the other folds."""
    texts, (folds, labels) = examples["text"].combine_chunks(), np.divmod(
        examples["cell"].to_numpy(), NUM_CLASSES
    )
    words = [
        split_normalized_words(texts[block])
        for block in iter_blocks(texts, _BLOCK_BYTES)
    ]
    scored = []
    for discount_id, discount in enumerate(discounts):
        models = _Models.estimate(*counts.value, discount, folds[0])
        ratios = pa.concat_arrays(list(map(models.log_ratios, words)))
        scored.append(
            pa.table(
                {
                    "discount": np.full(len(labels), discount_id),
                    "log_ratio": ratios,
                    "label": labels,
                }
            )
        )
    return pa.concat_tables(scored).drop_null()


def _fit_logistic_regression(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit by Newton's method and return loss, slope and intercept. A small L2 penalty handles separable classes."""
    if len(np.unique(labels)) < NUM_CLASSES:
        return (
            0.0,
            0.0,
            float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))),
        )
    features = np.column_stack([scores, np.ones(len(scores))])
    weights, penalty = np.zeros(2), 1e-3 * np.eye(2)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
            + weights @ penalty @ weights / 2
        )

    for _ in range(25):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )
        weights = min(
            (weights - step * step_size for step_size in (1, 0.25, 0.05, 0)), key=loss
        )
    return float(loss(weights)), float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast n-gram models, their `discount`, and the logistic calibration of the per-word log-likelihood ratio."""

    models: Broadcast
    discount: Discount
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        per_class: int = 20_000,
        bytes_per_class: int = 6 << 20,
        order: int = 2,
        discounts: Sequence[Discount] = DISCOUNTS,
    ) -> "ToxicityModel":
        """Train on the documents that `labels` marks by `doc_id` as `toxic` (1) or not (0).

        The training sample is bounded: for each class, it holds the full texts of at most `per_class` IDs, sampled by
        hash and totalling at most `bytes_per_class`. Scores are adjusted to the class balance of all labels. Null IDs
        and labels are ignored, an ID or text with conflicting labels is toxic, and texts are deduplicated. If either
        class has no examples, all texts get the same score, which is below 0.5 unless all examples are toxic.
        """
        spark = docs.sparkSession
        with scratch_scope(spark):
            examples, (non_toxic_fraction, toxic_fraction) = _sample_examples(
                docs, labels, per_class, bytes_per_class
            )
            counts = _count(examples, _extract_word_ngrams, order), _count(
                examples, _char_ngrams, CHAR_NGRAM_ORDER
            )
            score_fold = partial(_score_fold, broadcast_model(spark, counts), discounts)
            folds = examples.withColumn(
                "fold", F.expr(f"int(cell div {NUM_CLASSES})")
            ).repartitionById(NUM_FOLDS, "fold")
            schema = "discount long, log_ratio double, label long"
            cv_scores = (
                folds.groupBy("fold")
                .applyInArrow(lambda fold: score_fold(fold), schema)
                .toArrow()
            )
        discount_ids, ratios, targets = (
            column.to_numpy() for column in cv_scores.sort_by("log_ratio").columns
        )
        scaled_ratios = np.arcsinh(ratios / _LINEAR_RATIO)
        calibrations = [
            _fit_logistic_regression(
                scaled_ratios[discount_ids == i], targets[discount_ids == i]
            )
            for i in range(len(discounts))
        ]
        discount, (_, slope, intercept) = min(
            zip(discounts, calibrations),
            key=lambda candidate: round(candidate[1][0], 3),
        )
        models = broadcast_model(spark, _Models.estimate(*counts, discount))
        return cls(
            models,
            discount,
            slope,
            intercept + math.log(non_toxic_fraction / toxic_fraction),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `log_ratio` (per-word log-likelihood ratio), `score` (0 to 1) and `predicted` (1 if `score` >= 0.5).

        Only the text is used. Texts that are null or have no words get a null ratio and a score of 0. All rows and
        other columns are preserved.
        """
        scored = _with_log_ratio(docs, self.models).withColumn(
            "score", self._probability("log_ratio")
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def without_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, with the input schema unchanged."""
        ratio_col = hidden_name("log_ratio")
        return (
            _with_log_ratio(docs, self.models, ratio_col)
            .filter(self._probability(ratio_col) < 0.5)
            .drop(ratio_col)
        )

    def _probability(self, ratio_col: str) -> Column:
        logit = self.intercept + self.slope * F.asinh(F.col(ratio_col) / _LINEAR_RATIO)
        return F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))
