"""A hidden Markov language model, trained with Baum-Welch on all texts in a corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token. A state emits
a symbol, which in turn emits a word. Each frequent word has a dedicated symbol. Other words share one symbol per suffix
bucket and split its probability in proportion to their smoothed counts. The broadcast model therefore has a fixed size,
while the full word counts stay in a table that grows with the corpus and is joined. If the whole vocabulary is small
enough to broadcast, every word can be given a dedicated symbol instead.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.arrays import hash_uint64, parent_indices
from manchete.llm.forward_backward import END_SYMBOL, HmmParameters, Trellis
from manchete.llm.pruning import build_count_histogram, find_count_threshold
from manchete.llm.tasks import (
    Columns,
    iter_blocks,
    map_batches,
    map_blocks,
    setting,
    broadcast_model,
    shared_briefly,
    sanitized_text,
    with_measures,
)
from manchete.llm.texts import Words, to_byte_buffer, from_bytes, split_words
from manchete.operators.relational import skew_join
from manchete.sources.scratch import scratch_scope, stage

# Additive smoothing pseudocount for every word, including unknown words.
SMOOTHING = 0.1

_NUM_SUFFIX_BUCKETS = 4096
_SUFFIX_BYTES = 3
_MAX_BROADCAST_WORD_LENGTH = 64
_BLOCK_BYTES = 4 << 20
_NUM_SEEDS = 32
_SEED_SYMBOLS = 256
# Weight, in tokens, of the prior that shrinks each state's emissions toward the corpus distribution.
_PRIOR_TOKENS = 100.0


def _stage_from_texts(df: DataFrame, label: str) -> DataFrame:
    """Stage `df` with Arrow batches limited to two blocks, since the JVM and Python each hold several copies."""
    with setting(
        df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(2 * _BLOCK_BYTES * 15 // 16),
    ):
        return stage(df, label)


def _tokens(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash each word's trailing bytes to a bucket. Suffixes are a strong signal of language and punctuation."""
    data, offsets = to_byte_buffer(words)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << np.uint64(8) | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        )
    return (hash_uint64(suffixes) % np.uint64(_NUM_SUFFIX_BUCKETS)).astype(np.int64)


def _count_words(block: pa.RecordBatch) -> Iterator[Columns]:
    """Count the words in a block. The empty string, which is never a real word, represents EOS."""
    words = _tokens(block["text"])
    yield {
        "word": words.distinct,
        "ending": _hash_suffixes(words.distinct),
        "count": np.bincount(words.ids),
    }
    yield {"word": [""], "ending": [-1], "count": [len(block)]}


def _symbol_dtype(num_symbols: int) -> type:
    return np.uint16 if num_symbols <= 1 << 16 else np.uint32


class Lexicon(NamedTuple):
    """The most frequent words and their counts, in descending order of frequency.

    Symbol IDs are assigned to EOS, then the suffix buckets, then the first `own` words.
    """

    words: pa.Array
    counts: np.ndarray
    own: int

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index, or `len(self.words)` if it is missing.

        Every call builds a hash table, so the smaller array is used as the build side.
        """
        if len(self.words) <= len(distinct_words):
            return (
                pc.index_in(distinct_words, self.words)
                .fill_null(len(self.words))
                .to_numpy()
            )
        indices = np.full(len(distinct_words) + 1, len(self.words))
        indices[pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()] = (
            np.arange(len(self.words))
        )
        return indices[:-1]

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol sequences, their offsets, and each distinct word's count (0 if not in the lexicon)."""
        indices = self._places(words.distinct)
        symbols = 1 + np.where(
            indices < self.own,
            _NUM_SUFFIX_BUCKETS + indices,
            _hash_suffixes(words.distinct),
        )
        symbols_with_eos = np.insert(
            symbols.astype(_symbol_dtype(1 + _NUM_SUFFIX_BUCKETS + self.own))[
                words.ids
            ],
            words.offsets[1:],
            END_SYMBOL,
        )
        return (
            symbols_with_eos,
            words.offsets + np.arange(len(words.offsets)),
            np.append(self.counts, 0)[indices],
        )

    def spell(self, texts: pa.Array) -> Columns:
        """Encode each text as a packed binary sequence of symbols."""
        symbols, offsets, _ = self.look_up(_tokens(texts))
        return {"symbols": from_bytes(symbols, offsets * symbols.itemsize)}


def _build_lexicon(
    vocabulary: DataFrame, max_words: int, own_symbols: int | None
) -> Lexicon:
    byte_length = F.octet_length("word")
    words = vocabulary.filter(byte_length > 0)
    if own_symbols is not None:
        words = words.filter(byte_length <= _MAX_BROADCAST_WORD_LENGTH)
        words = words.filter(
            F.col("count")
            >= find_count_threshold(build_count_histogram(words), max_words)
        )
    elif (
        words.agg(F.sum(F.ceil(byte_length / _MAX_BROADCAST_WORD_LENGTH))).first()[0]
        or 0
    ) > max_words:
        raise ValueError(
            f"To give every word its own symbol, raise broadcast_words from {max_words}"
        )
    top_words = (
        words.select("word", "count")
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    counts = top_words["count"].to_numpy()
    # Rare words have too few observations to estimate per-state emission probabilities.
    num_dedicated = (
        len(counts)
        if own_symbols is None
        else min(own_symbols, int((counts >= 5).sum()))
    )
    return Lexicon(top_words["word"].combine_chunks(), counts, num_dedicated)


def _sum_over_sequences(
    sequences: DataFrame,
    matrix_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
    num_symbols: int,
) -> np.ndarray:
    """Sum `matrix_fn` over all sequences. Each task computes a partial sum, and Spark aggregates them element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(math.prod(shape))
        for batch in batches:
            for block in iter_blocks(batch["symbols"], _BLOCK_BYTES):
                data, offsets = to_byte_buffer(batch["symbols"][block])
                symbols = data.view(_symbol_dtype(num_symbols))
                total += matrix_fn(symbols, offsets // symbols.itemsize).ravel()
        yield {"cell": np.flatnonzero(total), "count": total[total != 0]}

    cells = (
        map_batches(sequences, sum_partition, "cell int, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in cells.columns), math.prod(shape)
    ).reshape(shape)


def _initialize_emissions(
    sequences: DataFrame, states: int, num_symbols: int
) -> np.ndarray:
    """Compute initial emission counts, avoiding the many extra passes that random initialization needs.

    Texts are clustered by which of the corpus's top words they use most. The two clusters whose merge loses the
    least likelihood are then merged repeatedly until one cluster per state remains.
    """
    num_seeds = max(_NUM_SEEDS, states)
    seed_symbols = slice(
        1 + _NUM_SUFFIX_BUCKETS, 1 + _NUM_SUFFIX_BUCKETS + _SEED_SYMBOLS
    )

    def count_symbols_by_seed(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_idx = parent_indices(offsets)
        is_seed_symbol = (symbols >= seed_symbols.start) & (symbols < seed_symbols.stop)
        cells = text_idx[is_seed_symbol] * _SEED_SYMBOLS + (
            symbols[is_seed_symbol] - seed_symbols.start
        )
        term_counts = np.bincount(
            cells, minlength=(len(offsets) - 1) * _SEED_SYMBOLS
        ).reshape(-1, _SEED_SYMBOLS)
        row_offsets = term_counts.argmax(axis=1) % num_seeds * num_symbols
        return np.bincount(
            row_offsets[text_idx] + symbols, minlength=num_seeds * num_symbols
        ).reshape(num_seeds, num_symbols)

    def log_likelihood(counts: np.ndarray) -> np.ndarray:
        return (
            counts
            * np.log(
                np.maximum(counts, 1) / np.maximum(counts.sum(-1, keepdims=True), 1)
            )
        ).sum(-1)

    clusters = _sum_over_sequences(
        sequences, count_symbols_by_seed, (num_seeds, num_symbols), num_symbols
    )
    while len(clusters) > states:
        counts = clusters[:, seed_symbols]
        left, right = np.triu_indices(len(clusters), 1)
        cluster_scores = log_likelihood(counts)
        closest = np.argmin(
            cluster_scores[left]
            + cluster_scores[right]
            - log_likelihood(counts[left] + counts[right])
        )
        clusters[left[closest]] += clusters[right[closest]]
        clusters = np.delete(clusters, right[closest], axis=0)
    return clusters


def _maximization_step(counts: HmmParameters, masses: np.ndarray) -> HmmParameters:
    """Run the M-step. Small pseudocounts ensure that no sequence has zero probability."""
    smoothed = (
        counts.start + 0.01,
        counts.transition + 0.01,
        counts.emission + masses * (_PRIOR_TOKENS / masses.sum()),
    )
    return HmmParameters(
        *(weights / weights.sum(axis=-1, keepdims=True) for weights in smoothed)
    )


def _expectation_step(sequences: DataFrame, model: HmmParameters) -> HmmParameters:
    """Run the E-step in one pass over all sequences, summing expected counts across partitions."""
    states, num_symbols = model.emission.shape

    def stack_expected_counts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            Trellis(model_broadcast.value, symbols, offsets).expected_counts()
        )

    with shared_briefly(sequences.sparkSession, model) as model_broadcast:
        total = _sum_over_sequences(
            sequences,
            stack_expected_counts,
            (states, 1 + states + num_symbols),
            num_symbols,
        )
    return HmmParameters(total[:, 0], total[:, 1 : 1 + states], total[:, 1 + states :])


class _Scorer(NamedTuple):
    """Text scorer. Emissions in `model` are per unit of smoothed count, so word counts must be multiplied in later."""

    lexicon: Lexicon
    model: HmmParameters

    def measure(self, texts: pa.Array) -> Columns:
        words = _tokens(texts)
        symbols, offsets, counts = self.lexicon.look_up(words)
        unmatched_idx = np.flatnonzero((counts == 0)[words.ids])
        return {
            "n_tokens": np.diff(offsets),
            "log_states": Trellis(self.model, symbols, offsets).log10_likelihoods(),
            "log_counts": words.total(np.log10(counts + SMOOTHING)),
            "unlisted": pa.ListArray.from_arrays(
                np.searchsorted(unmatched_idx, words.offsets),
                words.distinct.take(words.ids[unmatched_idx]),
            ),
        }


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A fitted model: full vocabulary counts, HMM parameters, and the total smoothed word count per symbol."""

    vocabulary: DataFrame
    lexicon: Lexicon
    parameters: HmmParameters
    masses: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 8,
        passes: int = 3,
        own_symbols: int | None = 12_000,
        broadcast_words: int = 400_000,
    ) -> "HiddenMarkovModel":
        """Build the vocabulary and run `passes` Baum-Welch iterations over all texts.

        `broadcast_words` limits how many word counts are looked up without a join; above `own_symbols` it does not
        affect results. If `own_symbols` is None, every word gets a dedicated symbol regardless of frequency or length,
        and the whole vocabulary must fit the limit. Rows are not deduplicated. With no rows, every token is unknown.
        """
        spark = docs.sparkSession
        texts = docs.select(sanitized_text())
        partial_counts = map_blocks(
            texts, _count_words, "word string, ending int, count long", 2 * _BLOCK_BYTES
        )
        word_counts = partial_counts.groupBy("word", "ending").agg(
            F.sum("count").alias("count")
        )
        vocabulary = _stage_from_texts(word_counts, "vocabulary")
        lexicon = _build_lexicon(vocabulary, broadcast_words, own_symbols)
        symbol_lexicon = Lexicon(
            lexicon.words.take(np.arange(lexicon.own)),
            lexicon.counts[: lexicon.own],
            lexicon.own,
        )

        token_counts, distinct_counts = np.zeros((2, 1 + _NUM_SUFFIX_BUCKETS), np.int64)
        for suffix_bucket, num_tokens, num_words in (
            vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
        ):
            token_counts[1 + suffix_bucket], distinct_counts[1 + suffix_bucket] = (
                num_tokens,
                num_words,
            )
        masses = np.append(
            token_counts + SMOOTHING * distinct_counts,
            symbol_lexicon.counts + SMOOTHING,
        )
        masses[END_SYMBOL] = token_counts[END_SYMBOL] + SMOOTHING
        # Add one unknown word to each suffix bucket and subtract the words that have dedicated symbols.
        masses[1 : 1 + _NUM_SUFFIX_BUCKETS] += SMOOTHING - np.bincount(
            _hash_suffixes(symbol_lexicon.words),
            symbol_lexicon.counts + SMOOTHING,
            _NUM_SUFFIX_BUCKETS,
        )

        with scratch_scope(spark):
            sequences = _stage_from_texts(
                with_measures(texts, symbol_lexicon.spell, "symbols binary").drop(
                    "text"
                ),
                "symbols",
            )
            sticky_transitions = np.eye(states) + 0.01
            initial_counts = HmmParameters(
                np.ones(states),
                sticky_transitions,
                _initialize_emissions(sequences, states, len(masses)),
            )
            model = _maximization_step(initial_counts, masses)
            for _ in range(passes):
                model = _maximization_step(_expectation_step(sequences, model), masses)
        return cls(
            vocabulary,
            lexicon,
            model,
            masses,
            int(token_counts[END_SYMBOL]),
            int(token_counts.sum()),
            int(distinct_counts.sum()),
        )

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score each row, returning the `keep` columns plus:

        - `n_tokens`, `n_known`: the text's token count, and how many of those tokens were seen in training.
        - `train_tokens`: the token count of the training corpus.
        - `score`: the exact log10 probability of the text, marginalized over all state paths.
        - `base_score`: the log10 probability under a smoothed unigram model.

        A null or empty text is scored as EOS alone. Rows with null or duplicate IDs are scored independently.
        """
        scaled_params = self.parameters._replace(
            emission=self.parameters.emission / self.masses
        )
        scorer = broadcast_model(
            docs.sparkSession, _Scorer(self.lexicon, scaled_params)
        )
        schema = "n_tokens long, log_states double, log_counts double, unlisted array<string>"
        df = docs.select(F.struct(*keep).alias("kept"), "text")
        df = with_measures(
            df, lambda texts: scorer.value.measure(texts), schema, _BLOCK_BYTES
        )
        df = _stage_from_texts(
            df.drop("text").withColumn("row", F.monotonically_increasing_id()),
            "likelihoods",
        )

        # Words missing from the lexicon were scored as unknown. Correct for those found in the full vocabulary.
        matched_df = skew_join(
            df.select("row", F.explode("unlisted").alias("word")),
            self.vocabulary,
            "word",
        )
        corrections_df = matched_df.groupBy("row").agg(
            F.count("*").alias("found"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("gain"),
        )
        log_counts = (
            F.col("log_counts") + F.col("gain") + math.log10(self.texts + SMOOTHING)
        )
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        num_unknown = F.col("unlisted") - F.col("found") + (0 if self.texts else 1)
        return (
            df.withColumn("unlisted", F.size("unlisted"))
            .join(corrections_df, "row", "left")
            .fillna(0, ["found", "gain"])
            .select(
                "kept.*",
                "n_tokens",
                (F.col("n_tokens") - num_unknown).alias("n_known"),
                F.lit(self.tokens).cast("long").alias("train_tokens"),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                (log_counts + F.col("log_states")).alias("score"),
            )
        )
