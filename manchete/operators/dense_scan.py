"""Per-task top-k search of a bounded block of queries against a bounded block of candidates.

Candidates are scanned in strips, by descending norm. A dot product cannot exceed the product of the two
norms (Cauchy-Schwarz), so a query terminates early once no remaining candidate can enter its top-k. Among
identical vectors only the first few can win the tie-break, so many duplicates cost no more than a few.

That bound is loose when vectors concatenate heterogeneous signals and different signals dominate in queries and in
candidates. Given the widths of these `parts`, a query also skips any strip ruled out by the sum of per-part bounds,
and candidates that these bounds rule out for every query in a batch are pruned from the strips.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from manchete.functions.scores import TIE_SCALE, TIE_TOLERANCE
from manchete.operators.blocks import to_matrix

QUERIES_PER_STEP = 1024
_STRIP_SIZE = 1024
_RESULTS_PER_STEP = 1 << 20


class Hits(NamedTuple):
    """Parallel arrays of query index, candidate index and score."""

    query: np.ndarray
    item: np.ndarray
    score: np.ndarray

    def take(self, indexer: np.ndarray) -> "Hits":
        return Hits(*(array[indexer] for array in self))


def part_norms(matrix: np.ndarray, parts: Sequence[int]) -> np.ndarray:
    """Return the norms of the positive and of the negative elements in each part of each row.

    The dot product of two rows cannot exceed the dot product of their part norms.
    """
    offsets = np.cumsum([0, *parts[:-1]])
    split_by_sign = (matrix.clip(min=0.0), matrix.clip(max=0.0))
    return np.sqrt(
        np.hstack(
            [np.add.reduceat(values**2, offsets, axis=1) for values in split_by_sign]
        )
    ) * (1.0 + 1e-12)


def _may_reach_threshold(
    candidate_norms: np.ndarray, query_norms: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask of candidates that may reach any query's threshold, using part norms instead of pairwise scores.

    Each query is scaled to a threshold of 1, and the per-part maximum serves as an upper bound for all queries.
    """
    if not (thresholds > 0.0).all():
        return np.ones(len(candidate_norms), bool)
    return ~(candidate_norms @ (query_norms / thresholds[:, None]).max(axis=0) < 1.0)


class Candidates:
    """A block of `item` and `factors` rows, sorted by item so that ties go to the lower index."""

    def __init__(self, block: pa.Table, width: int):
        block = block.sort_by("item")
        self._width = width
        self._items = block["item"].combine_chunks()
        matrix = to_matrix(block["factors"], width)
        norms = np.linalg.norm(matrix, axis=1)
        # The checksum makes identical vectors adjacent, and the stable sort keeps them in item order.
        checksums = (matrix * np.cos(np.arange(width))).sum(axis=1)
        self._order = np.lexsort((checksums, -norms))
        self._matrix, self._lengths = matrix[self._order], norms[self._order]
        is_new_vector = (self._matrix != np.roll(self._matrix, 1, axis=0)).any(axis=1)
        self._copy_numbers = rank_within_groups(np.cumsum(is_new_vector))
        self._parts: Sequence[int] = ()
        self.nbytes = block.nbytes

    def in_parts(self, parts: Sequence[int]) -> "Candidates":
        """Enable per-part score bounds for the given part widths, if any, and return self."""
        self._parts, self._part_lengths = parts, (
            part_norms(self._matrix, parts) if parts else None
        )
        return self

    def search(self, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the `key`, `rank`, `item` and `score` of each query's top matches in this block.

        Each query has `factors`, a minimum score (`bar`), an item to exclude (`skip`) and a result limit (`depth`).
        """
        queries = queries.sort_by([("depth", "descending")])
        while len(queries) and len(self._items):
            max_depth = min(queries["depth"][0].as_py(), len(self._items))
            batch_size = max(1, min(QUERIES_PER_STEP, _RESULTS_PER_STEP // max_depth))
            batch = queries.slice(0, batch_size)
            queries = queries.slice(batch_size)
            hits = self._best(batch, batch["bar"].to_numpy().copy(), max_depth)
            yield pa.record_batch(
                {
                    "key": batch["key"].combine_chunks().take(hits.query),
                    "rank": rank_within_groups(hits.query),
                    "item": self._items.take(hits.item),
                    "score": hits.score,
                }
            )

    def _scan(
        self, queries: pa.Table, thresholds: np.ndarray, max_depth: int
    ) -> Iterator[Hits]:
        """Yield each strip's hits that reach `thresholds`, which the caller may raise in place between strips."""
        matrix = to_matrix(queries["factors"], self._width)
        query_norms = np.linalg.norm(matrix, axis=1) * (1.0 + 1e-12)
        excluded = pc.index_in(queries["skip"], self._items).fill_null(-1).to_numpy()
        norms_by_part = part_norms(matrix, self._parts) if self._parts else None
        strip_size = max(_STRIP_SIZE, max_depth)
        # Here and below, allow one extra result because the excluded item may take up a slot.
        eligible = np.flatnonzero(self._copy_numbers <= max_depth + 1)
        for strip_index in count():
            if self._parts:
                eligible = eligible[
                    _may_reach_threshold(
                        self._part_lengths[eligible],
                        norms_by_part,
                        thresholds - TIE_TOLERANCE,
                    )
                ]
            if not len(eligible):
                return
            strip = eligible[:strip_size]
            eligible = eligible[strip_size:]
            active = np.flatnonzero(
                query_norms * self._lengths[strip[0]] >= thresholds - TIE_TOLERANCE
            )
            if not len(active):
                return
            if self._parts:
                active = active[
                    norms_by_part[active] @ self._part_lengths[strip].max(axis=0)
                    >= thresholds[active] - TIE_TOLERANCE
                ]
                if not len(active):
                    continue
            scores = matrix[active] @ self._matrix[strip].T
            cutoffs = thresholds[active]
            if strip_index == 0 and max_depth < scores.shape[1] - 1:
                cutoffs = np.maximum(
                    cutoffs, np.partition(scores, -max_depth - 1)[:, -max_depth - 1]
                )
            rows, columns = np.divmod(
                np.flatnonzero(scores >= (cutoffs - TIE_TOLERANCE)[:, None]),
                scores.shape[1],
            )
            hits = Hits(
                active[rows], self._order[strip[columns]], scores[rows, columns]
            )
            yield hits.take(hits.item != excluded[hits.query])

    def _best(self, queries: pa.Table, thresholds: np.ndarray, max_depth: int) -> Hits:
        depths = queries["depth"].to_numpy()
        kth_items = np.full(len(queries), len(self._items))
        top_hits = Hits(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        for hits in self._scan(queries, thresholds, max_depth):
            margin = (
                np.rint(hits.score * TIE_SCALE)
                - np.rint(thresholds * TIE_SCALE)[hits.query]
            )
            new_hits = hits.take(
                (margin > 0) | ((margin == 0) & (hits.item < kth_items[hits.query]))
            )
            top_hits = Hits(*map(np.concatenate, zip(top_hits, new_hits)))
            top_hits = top_hits.take(
                np.lexsort(
                    (
                        top_hits.item,
                        -np.rint(top_hits.score * TIE_SCALE),
                        top_hits.query,
                    )
                )
            )
            free_slots = depths[top_hits.query] - rank_within_groups(top_hits.query)
            kth_hits = top_hits.take(free_slots == 0)
            top_hits = top_hits.take(free_slots >= 0)
            thresholds[kth_hits.query], kth_items[kth_hits.query] = (
                kth_hits.score,
                kth_hits.item,
            )
        return top_hits


def rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the 1-based position of each element within its run of equal keys."""
    return np.arange(1, len(sorted_keys) + 1) - np.searchsorted(
        sorted_keys, sorted_keys
    )
