"""Per-row term counts and TF-IDF weights, computed against the broadcast part of a vocabulary.

Native Spark would need a shuffle to group each document's terms, and its map lookups are linear scans.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from manchete.functions.scores import TIE_SCALE

# `cells` holds the weighted terms, `squares` their sum of squared weights, and `rare` the terms still to be looked up.
WEIGHTED_TERMS_SCHEMA = (
    "cells array<struct<term: string, term_count: long, tfidf: double>>, squares double, "
    "rare array<struct<term: string, term_count: long>>"
)


class _Cells(NamedTuple):
    """Parallel arrays sorted by `row`. `term` indexes into the batch's sorted distinct terms."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    df: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Cells":
        return _Cells(*(array[indexer] for array in self))


@dataclass(frozen=True)
class CommonTerms:
    """A lookup table of `term` and `df` for terms that occur in at least `least_df` of the corpus's `documents`.

    It covers the whole vocabulary if `least_df` is 0. `stop_words` is None if there are too many to broadcast,
    in which case any unlisted term may be a stop word.
    """

    listed: pa.Table
    least_df: int
    documents: int
    stop_words: pa.Array | None

    @property
    def is_complete(self) -> bool:
        """Whether every term can be weighted from the broadcast data alone."""
        return not self.least_df and self.stop_words is not None

    def known(self, terms: pa.ListArray) -> pa.StructArray:
        """Return each document's terms that are or may be in the vocabulary, as `WEIGHTED_TERMS_SCHEMA`."""
        distinct_terms, cells = self._count(terms)
        return self._nest(
            len(terms),
            distinct_terms,
            cells.take(cells.df > 0) if self.is_complete else cells,
        )

    def best(self, terms: pa.ListArray, k: int) -> pa.StructArray:
        """Return each document's top-`k` candidate terms, as `WEIGHTED_TERMS_SCHEMA` and by descending weight.

        A rare term's `df` lies between 0 and `least_df`, which gives upper and lower bounds on its weight. It is
        kept only if its upper bound reaches the document's `k`-th largest lower bound.
        """
        distinct_terms, cells = self._count(terms)
        lower_bounds = np.rint(
            self._tfidf(cells.count, np.maximum(cells.df, self.least_df)) * TIE_SCALE
        )
        if self.stop_words is None:
            lower_bounds[cells.df == 0] = 0.0
        order = np.lexsort((-lower_bounds, cells.row))
        cells = cells.take(order)
        lower_bounds = lower_bounds[order]
        kth_idx = np.searchsorted(cells.row, np.arange(len(terms)))[cells.row] + k - 1
        is_candidate = np.arange(len(kth_idx)) <= kth_idx
        if not self.is_complete:
            upper_bounds = np.rint(self._tfidf(cells.count, 0) * TIE_SCALE) + 1
            is_candidate |= (cells.df == 0) & (
                upper_bounds >= lower_bounds.take(kth_idx, mode="clip")
            )
        return self._nest(len(terms), distinct_terms, cells.take(is_candidate))

    def _tfidf(self, counts: np.ndarray, doc_freq: np.ndarray | int) -> np.ndarray:
        return counts * (np.log((1.0 + self.documents) / (1.0 + doc_freq)) + 1.0)

    def _count(self, terms: pa.ListArray) -> tuple[pa.Array, _Cells]:
        """Return a batch's distinct terms and its counts per row and term. Unlisted terms get a `df` of 0."""
        encoded = terms.flatten().dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        distinct_terms = encoded.dictionary.take(order)
        term_ids = np.argsort(order)[encoded.indices.to_numpy()]
        rows = np.repeat(np.arange(len(terms)), terms.value_lengths().fill_null(0))
        keys = rows * len(distinct_terms) + term_ids
        if self.stop_words is not None:
            keys = keys[
                ~pc.is_in(distinct_terms, self.stop_words).to_numpy(
                    zero_copy_only=False
                )[term_ids]
            ]
        keys, counts = np.unique(keys, return_counts=True)
        rows, term_ids = np.divmod(keys, max(len(distinct_terms), 1))
        doc_freq = np.zeros(len(distinct_terms) + 1, np.int64)
        doc_freq[
            pc.index_in(self.listed["term"], distinct_terms).fill_null(-1).to_numpy()
        ] = self.listed["df"].to_numpy()
        return distinct_terms, _Cells(rows, term_ids, counts, doc_freq[term_ids])

    def _nest(
        self, num_rows: int, distinct_terms: pa.Array, cells: _Cells
    ) -> pa.StructArray:
        def to_list_array(subset: _Cells, **extra_fields: np.ndarray) -> pa.ListArray:
            batch = pa.record_batch(
                {
                    "term": distinct_terms.take(subset.term),
                    "term_count": subset.count,
                    **extra_fields,
                }
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(subset.row, np.arange(num_rows + 1)),
                batch.to_struct_array(),
            )

        is_resolved = (cells.df > 0) | self.is_complete
        resolved = cells.take(is_resolved)
        rare = cells.take(~is_resolved)
        tfidf = self._tfidf(resolved.count, resolved.df)
        squared_norms = np.bincount(resolved.row, tfidf**2, num_rows).astype(np.float64)
        columns = {
            "cells": to_list_array(resolved, tfidf=tfidf),
            "squares": squared_norms,
            "rare": to_list_array(rare),
        }
        return pa.record_batch(columns).to_struct_array()
