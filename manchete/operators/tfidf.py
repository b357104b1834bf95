"""TF-IDF with no limit on vocabulary size.

Each text is tokenized once, and its terms are counted and weighted within the row using a broadcast table of the most
frequent terms. If that covers the whole vocabulary, no shuffle is needed. Otherwise the rows are staged and only their
rare terms are joined to the rest of it. Rare terms are never hot keys, and duplicate texts are never grouped together.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions.scores import TIE_SCALE, smoothed_idf
from manchete.functions.text import terms
from manchete.operators.relational import (
    BROADCAST_BYTES,
    count_by,
    min_count_within_budget,
    skew_join,
    estimate_row_bytes,
)
from manchete.operators.term_rows import WEIGHTED_TERMS_SCHEMA, CommonTerms
from manchete.sources.scratch import scratch_broadcast, stage

# A small in-memory collection, or a DataFrame of any size with a `word` column.
StopWords = Collection[str] | DataFrame


def _remove_stop_words(rows: DataFrame, stop_words: StopWords) -> DataFrame:
    if isinstance(stop_words, DataFrame):
        return skew_join(
            rows, stop_words.select(F.col("word").alias("term")), "term", "left_anti"
        )
    return rows.filter(~F.col("term").isin(*stop_words)) if stop_words else rows


def _collect_stop_words_if_small(stop_words: StopWords) -> pa.Array | None:
    """Return the stop words as an Arrow array, or None if they are a DataFrame larger than `BROADCAST_BYTES`."""
    if not isinstance(stop_words, DataFrame):
        return pa.array(list(stop_words), pa.string())
    words = stop_words.select("word")
    can_broadcast = (
        words.agg(F.sum(estimate_row_bytes(words))).first()[0] or 0
    ) <= BROADCAST_BYTES
    return words.toArrow()["word"].combine_chunks() if can_broadcast else None


def distinct_terms(
    documents: DataFrame, text: str, stop_words: StopWords = ()
) -> DataFrame:
    """Explode `text` into one row per distinct `term` without a shuffle, and drop the `text` column."""
    exploded = documents.withColumn(
        "term", F.explode(F.array_distinct(terms(F.col(text))))
    ).drop(text)
    return _remove_stop_words(exploded, stop_words)


def term_counts(
    documents: DataFrame, text: str, stop_words: StopWords = ()
) -> DataFrame:
    """Return the `term_count` per document and `term`. All columns other than `text` form the document key.

    Rows are repartitioned by document key before tokenizing, so neither this count nor later per-document
    steps have to shuffle the far more numerous term rows.
    """
    key_cols = documents.drop(text).columns
    exploded = documents.repartition(*key_cols).select(
        *key_cols, F.explode(terms(F.col(text))).alias("term")
    )
    return count_by(
        _remove_stop_words(exploded, stop_words), [*key_cols, "term"], "term_count"
    )


def document_frequencies(
    documents: DataFrame,
    text: str,
    stop_words: StopWords = (),
    copies: str | None = None,
) -> DataFrame:
    """Count the rows containing each `term` as `df`, optionally weighted by the `copies` column."""
    weight = F.col(copies) if copies else F.lit(1)
    return (
        distinct_terms(documents, text, stop_words)
        .groupBy("term")
        .agg(F.sum(weight).alias("df"))
    )


def term_statistics(
    documents: DataFrame, text: str, stop_words: StopWords = ()
) -> DataFrame:
    """Compute the document frequency (`df`) and total `occurrences` of each `term` in a single pass."""
    # Concatenate each document's distinct terms with all its terms; the position determines which count a term adds to.
    tokenized = documents.select(terms(F.col(text)).alias("all")).withColumn(
        "once", F.array_distinct("all")
    )
    combined = tokenized.select(
        F.size("once").alias("distinct"), F.concat("once", "all").alias("both")
    )
    combined = combined.select(
        "distinct", F.posexplode_outer("both").alias("at", "term")
    ).dropna()
    is_distinct = F.col("at") < F.col("distinct")
    stats = combined.groupBy("term").agg(
        F.count_if(is_distinct).alias("df"),
        F.count_if(~is_distinct).alias("occurrences"),
    )
    return _remove_stop_words(stats, stop_words)


@dataclass(frozen=True)
class Vocabulary:
    """The document frequency (`df`) of each `term` in a corpus, and the total document count."""

    frequencies: DataFrame
    documents: int

    def staged(self) -> "Vocabulary":
        """Materialize the vocabulary so it can be sized and reused without rescanning the corpus."""
        return Vocabulary(stage(self.frequencies, "vocabulary"), self.documents)

    def with_idf(self) -> DataFrame:
        """Return the frequencies with an added `idf` column."""
        return self.frequencies.withColumn(
            "idf", smoothed_idf(F.col("df"), self.documents)
        )

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Add `df` (0 for out-of-vocabulary terms) and `tfidf` to rows of `term` and `term_count`."""
        joined = skew_join(
            counts, self.frequencies.select("term", "df"), "term", "left"
        ).fillna(0, ["df"])
        return joined.withColumn(
            "tfidf", F.col("term_count") * smoothed_idf(F.col("df"), self.documents)
        )

    def unit_vectors(
        self, documents: DataFrame, text: str, stop_words: StopWords = ()
    ) -> DataFrame:
        """Replace `text` with one row per in-vocabulary `term`, along with its `term_count` and `tfidf`.

        The `tfidf` weights of each input row are L2-normalized.
        """
        passthrough_cols = documents.drop(text).columns
        weighted = self._in_rows(documents, text, stop_words, passthrough_cols)
        cells = weighted.select(
            *passthrough_cols, F.sqrt("_squares").alias("_length"), F.inline("_cells")
        )
        return cells.withColumn("tfidf", F.col("tfidf") / F.col("_length")).drop(
            "_length"
        )

    def best_terms(
        self,
        documents: DataFrame,
        text: str,
        stop_words: StopWords,
        k: int,
        kept: list[str],
    ) -> DataFrame:
        """Return each row's `kept` columns and its top `k` terms by descending TF-IDF as `keywords`."""
        weighted = self._in_rows(documents, text, stop_words, kept, k)
        sort_keys = F.transform(
            "_cells",
            lambda cell: F.struct(
                -F.rint(cell.tfidf * TIE_SCALE), cell.term.alias("term")
            ),
        )
        return weighted.select(
            *kept,
            F.slice(F.sort_array(sort_keys), 1, k).getField("term").alias("keywords")
        )

    def _in_rows(
        self,
        documents: DataFrame,
        text: str,
        stop_words: StopWords,
        kept: list[str],
        k: int | None = None,
    ) -> DataFrame:
        """Return the `kept` columns with `_cells` for all in-vocabulary terms, or for the top-`k` candidates."""
        common_terms = self._common(stop_words)
        broadcast = scratch_broadcast(documents.sparkSession, common_terms)

        @F.arrow_udf(WEIGHTED_TERMS_SCHEMA)
        def score_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                (
                    broadcast.value.known(batch)
                    if k is None
                    else broadcast.value.best(batch, k)
                )
                for batch in batches
            )

        # Use a generator rather than a projection, so a downstream filter does not evaluate the UDF a second time.
        term_cols = F.inline(F.array(score_terms(terms(F.col(text))))).alias(
            "_cells", "_squares", "_rare"
        )
        rows = documents.select(*kept, term_cols)
        if common_terms.is_complete:
            return rows
        rows = stage(rows.withColumn("_row", F.monotonically_increasing_id()), "terms")
        rare = rows.select("_row", F.inline("_rare"))
        rare = self.weigh(
            rare
            if common_terms.stop_words is not None
            else _remove_stop_words(rare, stop_words)
        )
        rare = (rare.filter("df > 0") if k is None else rare).groupBy("_row")
        cell = F.struct("term", "term_count", "tfidf")
        rare = rare.agg(
            F.collect_list(cell).alias("_more"),
            F.sum(F.col("tfidf") ** 2).alias("_more_squares"),
        )
        return rows.join(rare, "_row", "left").withColumns(
            {
                "_cells": F.coalesce(F.concat("_cells", "_more"), "_cells"),
                "_squares": F.col("_squares") + F.coalesce("_more_squares", F.lit(0.0)),
            }
        )

    def _common(self, stop_words: StopWords) -> CommonTerms:
        lookup = _remove_stop_words(
            self.frequencies.filter(F.col("df") >= max(self._least_broadcast_df, 1)),
            stop_words,
        )
        lookup = lookup.select("term", "df").toArrow()
        return CommonTerms(
            lookup,
            self._least_broadcast_df,
            self.documents,
            _collect_stop_words_if_small(stop_words),
        )

    @cached_property
    def _least_broadcast_df(self) -> int:
        """A `df` threshold such that the terms at or above it fit in `BROADCAST_BYTES`, or 0 if all terms fit."""
        frequencies = self.frequencies.select("term", "df")
        return min_count_within_budget(
            frequencies, "df", estimate_row_bytes(frequencies), BROADCAST_BYTES
        )
