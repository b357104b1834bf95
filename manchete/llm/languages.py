"""Language identification using one character-level Kneser-Ney model per language.

Each text is assigned the language with the lowest per-character cross-entropy. Two-fold cross-validation on the
labelled texts calibrates both the confidence score and the cross-entropy threshold above which a text is rejected as
matching none of the known languages.

The models are materialized as a table and broadcast in shards of bounded size, with one pass over the texts per shard.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions.vectors import weighted_sum
from manchete.llm.arrays import factorize, segment_sums
from manchete.llm.documents import hidden_name
from manchete.llm.kneser_ney import (
    BITS_PER_SYMBOL,
    NUM_SYMBOLS,
    Shard,
    count_ngrams,
    extract_ngrams,
    compute_model_terms,
)
from manchete.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    broadcast_model,
    shared_briefly,
    sanitized_text,
    with_measures,
)
from manchete.llm.texts import NUM_CODE_POINTS, character_class_mask, to_code_points
from manchete.operators.blocks import to_vectors
from manchete.operators.relational import skew_join, union_all
from manchete.sources.scratch import scratch_scope, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
# Approximate number of model terms (at most 32 bytes each) per broadcast shard. Does not affect results.
SHARD_TERMS = 4_000_000

_WORD_SEPARATOR = ord(" ")
_NUM_FOLDS = 2
# Text blocks shrink beyond this many languages, because each n-gram in a block stores one cost per language.
_LANGUAGES_PER_BLOCK = 32
# Beyond roughly this length, a text's cross-entropy varies more with its topic than with sampling noise.
_SETTLED_LENGTH = 1000
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-10, 7)]


class _CharNgramEncoder:
    """Encodes a text as n-grams of lowercased letters and marks, with a single separator after each run of them.

    A letter above U+FFFF is encoded, and counted, as two UTF-16 code units.
    """

    def __init__(self, order: int):
        self._order = order
        word_code_points = np.flatnonzero(character_class_mask(r"\p{L}\p{M}"))
        self._symbols = np.full(NUM_CODE_POINTS, _WORD_SEPARATOR, "<u4")
        self._symbols[word_code_points] = [
            ord(chr(code_point).lower()[0]) for code_point in word_code_points
        ]
        self._is_letter = character_class_mask(r"\p{L}")

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, offsets = to_code_points(texts)
        symbols = self._symbols.take(code_points)
        is_separator = symbols == _WORD_SEPARATOR
        follows_separator = np.append(True, is_separator)
        follows_separator[offsets] = True
        has_no_letter = segment_sums(self._is_letter.take(code_points), offsets) == 0
        drop_mask = is_separator & follows_separator[:-1] | np.repeat(
            has_no_letter, np.diff(offsets)
        )
        offsets = offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
        symbols = symbols[~drop_mask]
        offsets += np.searchsorted(np.flatnonzero(symbols >= NUM_SYMBOLS), offsets)
        code_units = np.frombuffer(
            str(symbols.data, "utf-32-le").encode("utf-16-le"), "<u2"
        )
        return extract_ngrams(code_units, offsets, self._order), offsets


class _Models(NamedTuple):
    """The materialized output of `compute_model_terms`, the number of languages, and the broadcast encoder."""

    terms: DataFrame
    languages: int
    alphabet: Broadcast

    def with_entropies(self, docs: DataFrame) -> DataFrame:
        num_shards = math.ceil(self.terms.count() / SHARD_TERMS)
        if num_shards <= 1:
            return self._measure(
                docs,
                broadcast_model(docs.sparkSession, Shard(self.terms.toArrow())),
                BITS_PER_SYMBOL,
            )
        join_key = hidden_name("digest")
        digest = F.unhex(F.sha2(sanitized_text(), 256))
        partials = []
        for shard_id in range(num_shards):
            terms = self.terms.filter(
                F.pmod(F.xxhash64("key"), F.lit(num_shards)) == shard_id
            )
            with shared_briefly(docs.sparkSession, Shard(terms.toArrow())) as shard:
                scored = self._measure(
                    docs.select(digest.alias(join_key), "text"),
                    shard,
                    BITS_PER_SYMBOL * (not shard_id),
                )
                partials.append(
                    stage(scored.drop("text").dropDuplicates([join_key]), "entropies")
                )
        total = weighted_sum("cross_entropies", "weight", self.languages).alias(
            "cross_entropies"
        )
        entropies = (
            union_all(partials)
            .withColumn("weight", F.lit(1))
            .groupBy(join_key, "n_characters")
            .agg(total)
        )
        return skew_join(
            docs.drop(*entropies.columns).withColumn(join_key, digest),
            entropies,
            join_key,
        ).drop(join_key)

    def _measure(
        self, docs: DataFrame, shard: Broadcast, base_bits: float
    ) -> DataFrame:
        num_languages = self.languages
        encoder = self.alphabet

        def compute_entropies(texts: pa.Array) -> Columns:
            ngrams, offsets = encoder.value.spell(texts)
            ngrams, ngram_ids = factorize(ngrams)
            lengths = np.diff(offsets)
            entropies = np.zeros((len(texts), num_languages))
            for language_id, bits in enumerate(
                shard.value.bits(ngrams, num_languages) + base_bits
            ):
                entropies[:, language_id] = segment_sums(
                    bits[ngram_ids], offsets
                ) / np.maximum(lengths, 1)
            return {"n_characters": lengths, "cross_entropies": to_vectors(entropies)}

        block_bytes = (
            BLOCK_BYTES
            * _LANGUAGES_PER_BLOCK
            // max(num_languages, _LANGUAGES_PER_BLOCK)
        )
        return with_measures(
            docs,
            compute_entropies,
            "n_characters long, cross_entropies array<double>",
            block_bytes,
        )


def _confidence(entropy: Column, sharpness: Column | float) -> Column:
    """Return the softmax probability of the language with this cross-entropy. Logits scale with sqrt(text length)."""
    scale = F.sqrt("n_characters") * sharpness
    return 1 / F.aggregate(
        "cross_entropies", F.lit(0.0), lambda acc, x: acc + F.exp((entropy - x) * scale)
    )


def _excess_entropy(entropy: Column, median_entropy: Column) -> Column:
    """Return how far a cross-entropy exceeds the median, scaled to allow for the higher variance of short texts."""
    return (entropy - median_entropy) / F.sqrt(
        1 / F.col("n_characters") + 1 / _SETTLED_LENGTH
    )


def _literal_array_get(values: list, kind: str, place: Column) -> Column:
    return F.get(F.lit(values).cast(f"array<{kind}>"), place)


class Calibration(NamedTuple):
    """The median cross-entropy per language, the maximum accepted excess entropy, and the confidence scale factor."""

    usual_entropies: list[float]
    most_surprise: float
    sharpness: float


def _calibrate(
    held_out: DataFrame, num_languages: int, false_rejection_rate: float
) -> Calibration:
    """Calibrate on held-out scores. Values are rounded to bound the size of the histograms behind exact percentiles."""
    label_entropy = F.get("cross_entropies", F.col("label"))
    medians = dict(
        held_out.groupBy("label").agg(F.median(F.round(label_entropy, 3))).collect()
    )
    median_entropies = [
        medians.get(label, BITS_PER_SYMBOL / 2) for label in range(num_languages)
    ]
    if not medians:
        return Calibration(median_entropies, 0.0, 1.0)
    excess = F.round(
        _excess_entropy(
            label_entropy,
            _literal_array_get(median_entropies, "double", F.col("label")),
        ),
        1,
    )
    loss = -F.log(
        F.greatest(_confidence(label_entropy, F.col("sharpness")), F.lit(1e-6))
    )
    losses = (
        held_out.withColumn("sharpness", F.explode(F.lit(_SHARPNESS_GRID)))
        .groupBy("sharpness")
        .agg(F.avg(loss))
    )
    sharpness, _ = min(losses.collect(), key=lambda row: (round(row[1], 4), row[0]))
    # Small samples underestimate the tail, so the threshold gets a margin that shrinks as the sample size grows.
    margin = 1 + 0.5 / F.sqrt(F.count("*") * false_rejection_rate)
    return Calibration(
        median_entropies,
        held_out.agg(F.percentile(excess, 1 - false_rejection_rate) * margin).first()[
            0
        ],
        sharpness,
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier holding the known languages in alphabetical order, their models, and the calibration."""

    languages: list[str]
    models: _Models
    calibration: Calibration

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, false_rejection_rate: float = 0.01
    ) -> "LanguageIdentifier":
        """Train on the `text` of all rows with a non-null `lang`. Rows are not deduplicated.

        `false_rejection_rate` is the fraction of texts in a known language that may be rejected. A language whose texts
        all fall into one fold cannot be cross-validated, so its median cross-entropy defaults to `BITS_PER_SYMBOL / 2`.
        Raises `ValueError` if `lang` has more than `MAX_LANGUAGES` distinct values, which suggests bad input.
        """
        spark = docs.sparkSession
        labelled = docs.select(F.col("lang").cast("string"), sanitized_text()).filter(
            F.col("lang").isNotNull()
        )
        languages = sorted(
            name
            for (name,) in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if (num_languages := len(languages)) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        language_id = (
            F.array_position(
                F.lit(languages).cast("array<string>"), F.col("lang")
            ).cast("int")
            - 1
        )
        fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int")

        # Train three sets of models at once: one per fold, and a final set on all texts.
        encoder = broadcast_model(spark, _CharNgramEncoder(order))
        label = F.col("label")
        counts = count_ngrams(
            labelled.withColumn("label", fold * num_languages + language_id),
            lambda texts: encoder.value.spell(texts),
        )
        counts = counts.withColumn(
            "label",
            F.explode(
                F.array(label, label % num_languages + _NUM_FOLDS * num_languages)
            ),
        )
        terms = stage(
            compute_model_terms(
                counts.groupBy("label", "gram").agg(F.sum("count").alias("count")),
                order,
            ),
            "terms",
        )
        *fold_models, final_models = (
            _Models(
                terms.withColumn("label", label - label_offset).filter(
                    label.between(0, num_languages - 1)
                ),
                num_languages,
                encoder,
            )
            for label_offset in (0, num_languages, _NUM_FOLDS * num_languages)
        )
        with scratch_scope(spark):
            labelled = labelled.withColumn("label", language_id)
            held_out = union_all(
                models.with_entropies(labelled.filter(fold != i))
                for i, models in enumerate(fold_models)
            )
            # Only an empty model assigns every symbol the base cost of BITS_PER_SYMBOL.
            is_modelled = (F.col("n_characters") > 0) & (
                F.get("cross_entropies", label) != BITS_PER_SYMBOL
            )
            held_out = stage(held_out.filter(is_modelled).drop("text"), "entropies")
            return cls(
                languages,
                final_models,
                _calibrate(held_out, num_languages, false_rejection_rate),
            )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its probability as `score`, and a `rejected` flag for texts matching no known language.

        Predictions use only the text; `n_characters` and `cross_entropies` (in bits, one per language) hold the
        underlying metrics. Ties resolve to the first language. A text that is null or has no letters is labelled `und`,
        scores 0 and is rejected, as is every text if no language was learned. All rows and other columns are preserved.
        """
        median_entropies, rejection_threshold, sharpness = self.calibration
        min_entropy = F.array_min("cross_entropies")
        best_index = (F.array_position("cross_entropies", min_entropy) - 1).cast("int")
        is_determined = (F.col("n_characters") > 0) & min_entropy.isNotNull()
        is_outlier = (
            _excess_entropy(
                min_entropy, _literal_array_get(median_entropies, "double", best_index)
            )
            > rejection_threshold
        )
        prediction_cols = {
            "lang_pred": F.when(
                is_determined, _literal_array_get(self.languages, "string", best_index)
            ).otherwise(UNDETERMINED),
            "score": F.when(
                is_determined, _confidence(min_entropy, sharpness)
            ).otherwise(0.0),
            "rejected": F.when(is_determined, is_outlier).otherwise(True),
        }
        return self.models.with_entropies(docs).withColumns(prediction_cols)
