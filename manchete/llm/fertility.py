"""Quality filters based on tokenizer fertility: how well public vocabularies fit a text.

Low-quality text splits into short tokens, triggers byte fallback, or repeats a few tokens. Typical values vary by
language, script and length, so the acceptance bands used to reject outliers are fitted on comparable texts.
Each word is tokenized as if preceded by a space, so the metrics do not depend on a text's layout.
"""

from collections.abc import Mapping, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from manchete.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from manchete.llm.pretokens import PRETOKEN_PATTERN, read_ranks
from manchete.llm.tasks import Columns, broadcast_model, with_measures
from manchete.llm.text_statistics import STATISTICS_SCHEMA, compute_statistics, steps
from manchete.llm.texts import Words, character_class_mask, to_code_points, split_words
from manchete.operators.relational import broadcast_if_small, count_by, skew_join
from manchete.sources.scratch import stage

# Recognized Unicode scripts. Other letters are labeled "Other", and texts without letters are labeled "None".
SCRIPTS = (
    *(
        "Latin",
        "Greek",
        "Cyrillic",
        "Armenian",
        "Hebrew",
        "Arabic",
        "Devanagari",
        "Bengali",
        "Tamil",
        "Telugu",
    ),
    *("Thai", "Georgian", "Hangul", "Ethiopic", "Hiragana", "Katakana", "Han"),
)
# Maps each metric to the minimum half-width of its band around the median.
MEASURES = {
    "chars_per_token": 0.25,
    "byte_fallback_share": 0.05,
    "token_entropy": 0.04,
    "collision_entropy": 0.04,
}

_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30
_BLOCK_BYTES = 6 << 20
_DEVIATIONS_PER_QUARTILE = 0.6745
_ANY_LENGTH = -1
_STRATUM_COLUMNS = ["kind", "script", "length_class"]


class _SentencePieceVocabulary:
    """A SentencePiece model, whose fallback tokens are single bytes."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        self.is_fallback = np.array(
            [
                self._model.is_byte(token)
                for token in range(self._model.get_piece_size())
            ]
        )

    def encode(self, words: list[str], _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._model.encode(words, num_threads=1) if words else []
        return np.fromiter(chain.from_iterable(tokens), np.int64), lengths_to_offsets(
            np.fromiter(map(len, tokens), np.int64)
        )


class _TiktokenVocabulary:
    """A byte-level `.tiktoken` vocabulary, whose fallback tokens are those containing a partial UTF-8 character."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self._model = Encoding(
            Path(path).stem,
            pat_str=PRETOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._sizes, self.is_fallback = np.zeros((2, self._model.n_vocab), np.int64)
        for token, rank in ranks.items():
            self._sizes[rank], self.is_fallback[rank] = (
                len(token),
                token.decode(errors="ignore").encode() != token,
            )

    def encode(
        self, words: list[str], byte_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._model.encode_to_numpy(
            " ".join(["", *words]), disallowed_special=()
        ).astype(np.int64)
        return tokens, np.searchsorted(
            lengths_to_offsets(self._sizes[tokens]),
            lengths_to_offsets(byte_lengths + 1),
        )


def _count_token_frequencies(
    words: Words, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text token frequencies and each text's offset into them, given the tokens of every distinct word."""
    lengths = np.diff(offsets)
    text_keys = np.arange(len(words.offsets)) << 32
    partial_counts = []
    for chunk in steps(len(words.ids)):
        word_ids = words.ids[chunk]
        keys = tokens[
            concat_ranges(offsets[word_ids], tokens_per_word := lengths[word_ids])
        ]
        keys |= np.repeat(
            text_keys[:-1],
            segment_sums(
                tokens_per_word, (words.offsets - chunk.start).clip(0, len(word_ids))
            ),
        )
        partial_counts.append(np.unique(keys, return_counts=True))
    keys, freqs = map(np.concatenate, zip(*partial_counts))
    if len(partial_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        freqs = np.bincount(inverse, freqs).astype(np.int64)
    return freqs, np.searchsorted(keys, text_keys)


def _fit(
    vocabulary: _SentencePieceVocabulary | _TiktokenVocabulary,
    words: Words,
    char_counts: np.ndarray,
) -> list[pa.Array]:
    """Compute the `MEASURES` for each text. Entropies are normalized by the maximum for the text's token count.

    Collision (Renyi) entropy is more sensitive than Shannon entropy to one dominant token, such as a menu separator.
    """
    distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
    tokens, offsets = vocabulary.encode(
        distinct_words, pc.binary_length(words.distinct).to_numpy()
    )
    freqs, text_offsets = _count_token_frequencies(words, tokens, offsets)
    token_counts = segment_sums(freqs, text_offsets)
    safe_counts = np.maximum(token_counts, 1)
    max_entropy = np.log2(np.maximum(token_counts, 2))
    metrics = (
        char_counts / safe_counts,
        words.total(segment_sums(vocabulary.is_fallback[tokens], offsets))
        / safe_counts,
        1
        - segment_sums(freqs * np.log2(freqs), text_offsets)
        / safe_counts
        / max_entropy,
        1
        - np.log2(
            np.maximum(segment_sums(freqs * freqs, text_offsets), 1) / safe_counts
        )
        / max_entropy,
    )
    return [pa.array(metric, mask=token_counts == 0) for metric in metrics]


class _TextProfiler:
    """Computes text statistics, the dominant script and tokenizer metrics for blocks of texts."""

    def __init__(self, vocabularies: Mapping[str, str]):
        self.columns = {
            f"{metric}_{name}": min_half_width
            for name in vocabularies
            for metric, min_half_width in MEASURES.items()
        }
        self._vocabularies = [
            (
                _SentencePieceVocabulary(path)
                if path.endswith(".model")
                else _TiktokenVocabulary(path)
            )
            for path in vocabularies.values()
        ]
        self._script_names = pa.array([*SCRIPTS, "Other", "None"])
        self._scripts = np.where(
            character_class_mask(r"\p{L}"), len(SCRIPTS), len(SCRIPTS) + 1
        ).astype(np.uint8)
        for script_id, script in enumerate(SCRIPTS):
            self._scripts[character_class_mask(rf"\p{{{script}}}")] = script_id

    def _script(self, words: Words) -> pa.Array:
        """Return each text's dominant script, based on the first character of each word."""
        first_chars, _ = to_code_points(pc.utf8_slice_codeunits(words.distinct, 0, 1))
        num_scripts = len(self._script_names)
        flat_indices = (
            parent_indices(words.offsets) * num_scripts
            + self._scripts[first_chars][words.ids]
        )
        counts = np.bincount(
            flat_indices, minlength=(len(words.offsets) - 1) * num_scripts
        ).reshape(-1, num_scripts)[:, :-1]
        return self._script_names.take(
            np.where(counts.any(axis=1), counts.argmax(axis=1), num_scripts - 1)
        )

    def measure(self, texts: pa.Array) -> Columns:
        words = split_words(texts)
        stats = compute_statistics(texts, words)
        char_counts = stats["word_chars"] + stats["n_words"]
        metrics = chain.from_iterable(
            _fit(vocabulary, words, char_counts) for vocabulary in self._vocabularies
        )
        return {
            **stats,
            "script": self._script(words),
            **dict(zip(self.columns, metrics)),
        }


class BandConfig(NamedTuple):
    """Band half-width in robust standard deviations, and the minimum sample size for a reliable band."""

    deviations: float = 5.0
    fewest_texts: int = 30


def _fallback_pools() -> Column:
    """Return a stratum's reference pools in fallback order, from the most specific to the whole corpus."""
    kinds = F.col("kind"), F.col("script"), F.lit("")
    lengths = F.col("length_class"), F.lit(_ANY_LENGTH).cast("long")
    pools = (
        F.struct(kind.alias("of"), length.alias("length"))
        for kind in kinds
        for length in lengths
    )
    return F.array_distinct(F.array(*pools))


def _fit_bands(
    metrics_df: DataFrame, columns: Mapping[str, float], config: BandConfig
) -> DataFrame:
    """Compute the `low_` and `high_` bounds of every metric column for each stratum.

    Duplicates count once, and values are rounded so that exact quartiles can be computed from bounded histograms. The
    deviation is estimated from the quartile nearer the median, which is robust to outliers on the other side.
    """
    deduplicated = (
        metrics_df.filter(~F.col("base_failed"))
        .select(*_STRATUM_COLUMNS, "word_chars", *columns)
        .distinct()
    )
    values = deduplicated.unpivot(
        _STRATUM_COLUMNS, list(columns), "measure", "value"
    ).withColumn("value", F.round("value", 3))
    pooled = count_by(values, values.columns, "texts").withColumn(
        "pool", F.explode(_fallback_pools())
    )
    histograms = pooled.groupBy("pool", "measure", "value").agg(
        F.sum("texts").alias("texts")
    )
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("texts")).alias(
        "quartiles"
    )
    pool_stats = histograms.groupBy("pool", "measure").agg(
        quartiles, F.sum("texts").alias("texts")
    )

    candidates = (
        metrics_df.select(*_STRATUM_COLUMNS)
        .distinct()
        .select("*", F.posexplode(_fallback_pools()).alias("distance", "pool"))
    )
    is_small = F.col("texts") < config.fewest_texts
    is_final_fallback = (F.col("pool.of") == "") & (F.col("pool.length") != _ANY_LENGTH)
    candidates = (
        skew_join(candidates, pool_stats, "pool")
        .filter(~is_small | is_final_fallback)
        .groupBy(*_STRATUM_COLUMNS, "measure")
    )
    selected_pools = candidates.agg(
        F.min_by(F.struct("quartiles", "texts"), F.struct(is_small, "distance")).alias(
            "pool"
        )
    )

    q1, median, q3 = (F.col("pool.quartiles")[i] for i in range(3))
    robust_std = F.least(median - q1, q3 - median) / _DEVIATIONS_PER_QUARTILE
    small_sample_factor = F.sqrt(
        F.greatest(config.fewest_texts / F.col("pool.texts"), F.lit(1.0))
    )
    bounds = []
    for name, min_half_width in columns.items():
        half_width = F.when(
            F.col("measure") == name,
            small_sample_factor
            * F.greatest(config.deviations * robust_std, F.lit(min_half_width)),
        )
        bounds += [
            F.max(median - half_width).alias(f"low_{name}"),
            F.max(median + half_width).alias(f"high_{name}"),
        ]
    return selected_pools.groupBy(*_STRATUM_COLUMNS).agg(*bounds)


def assess_documents(
    docs: DataFrame,
    vocabularies: Mapping[str, str],
    config: BandConfig = BandConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, the quality metrics and a `kept` flag for every row.

    `vocabularies` maps names to `.model` or `.tiktoken` files. The output columns are:

    - `n_words`; `word_chars`, code points in words; `n_symbols`, occurrences of `#*$%&|<>`; `n_dup_lines`, lines that
      contain a word and duplicate an earlier line; `n_repeat_words`, words in 8-grams that repeat within the text.
    - `base_failed`: the text has fewer than 20 words, or over 30% of them are repeated. Null and empty texts fail.
    - `kept`: `base_failed` is false and `out_of_band`, the list of metrics outside their bands, is empty.
    - `script`, and each of the `MEASURES` suffixed with each vocabulary name. Metrics are null for texts without words.

    Bands are fitted on texts with the same `lang` and log2 length bucket or, if there are too few, on all lengths. If
    that is still too few, or `lang` is missing, they fall back to all texts in the same script and then to the whole
    corpus. If the corpus itself is too small, the band for all texts of similar length is widened to compensate.
    Bounds are inclusive. Rows with null or duplicate ids are assessed independently.
    """
    profiler = _TextProfiler(vocabularies)
    columns = profiler.columns
    broadcast_profiler = broadcast_model(docs.sparkSession, profiler)
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    df = docs.select(
        F.struct(*keep).alias("given"), language.cast("string").alias("lang"), "text"
    )
    schema = ", ".join(
        [STATISTICS_SCHEMA, "script string", *(f"{name} double" for name in columns)]
    )
    n_words = F.col("n_words")
    derived_cols = {
        "base_failed": (n_words < _MIN_WORDS)
        | (100 * F.col("n_repeat_words") > _MAX_REPEATED_PERCENT * n_words),
        "kind": F.coalesce(F.concat(F.lit("language "), "lang"), "script"),
        "length_class": F.floor(F.log2(n_words + 1)),
    }
    df = with_measures(
        df, lambda texts: broadcast_profiler.value.measure(texts), schema, _BLOCK_BYTES
    )
    metrics_df = stage(df.drop("text").withColumns(derived_cols), "fertility")

    bands_df = broadcast_if_small(
        stage(_fit_bands(metrics_df, columns, config), "bands")
    )
    violations = [
        F.when(~F.col(name).between(F.col(f"low_{name}"), F.col(f"high_{name}")), name)
        for name in columns
    ]
    assessed_df = skew_join(metrics_df, bands_df, _STRATUM_COLUMNS, "left")
    assessed_df = assessed_df.withColumn(
        "out_of_band", F.array_compact(F.array(*violations))
    )
    passes_filters = (~F.col("base_failed") & (F.size("out_of_band") == 0)).alias(
        "kept"
    )
    stat_cols = [field.split()[0] for field in STATISTICS_SCHEMA.split(",")]
    return assessed_df.select(
        "given.*",
        *stat_cols,
        "base_failed",
        passes_filters,
        "out_of_band",
        "script",
        *columns,
    )
