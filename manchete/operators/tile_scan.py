"""Per-task scoring of a tile: a bounded block of vectors compared with another block or with itself.

Each vector is split into a head (its projection onto the tile's top principal directions) and a residual. The dot product
of two heads plus the product of their residual norms is a cheap upper bound on the score (Li et al., 2017).
Exact scores are computed only for the rows and columns of a strip where that bound reaches a score threshold.
"""

from collections.abc import Iterator

import numpy as np

from manchete.functions.scores import TIE_SCALE, TIE_TOLERANCE
from manchete.operators.dense_scan import Hits, rank_within_groups

NO_THRESHOLD = -float(np.finfo(float).max)

_STRIP_SIZE = 256
_STRIPS_PER_STEP = 16
_ELEMENTS_PER_HEAD_ELEMENT = 4
# Margin added to each upper bound to absorb rounding error, relative to the product of the two norms.
_MARGIN = 1e-12

# Yields (row indices, column indices, scores) for each strip of a tile.
ScoreStrips = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left @ right.T


def compute_sketches(matrix: np.ndarray) -> np.ndarray | None:
    """Return low-dimensional sketches whose dot products are upper bounds on those of the rows.

    Return None if they would prune too little: the heads hold at most half of the squared norms, as with isotropic vectors.
    """
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    if not np.isfinite(norms).all() or len(matrix) < matrix.shape[1]:
        return None
    unit_vectors = matrix / norms.clip(min=np.finfo(float).tiny)
    eigenvalues, eigenvectors = np.linalg.eigh(unit_vectors.T @ unit_vectors)
    split_index = len(eigenvalues) - len(eigenvalues) // _ELEMENTS_PER_HEAD_ELEMENT
    if eigenvalues[split_index:].sum() <= eigenvalues[:split_index].sum():
        return None
    residuals, heads = np.hsplit(matrix @ eigenvectors, [split_index])
    return np.hstack(
        [
            heads,
            np.linalg.norm(residuals, axis=1, keepdims=True),
            np.sqrt(_MARGIN) * norms,
        ]
    )


def iter_score_strips(
    matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray | None, bars: np.ndarray
) -> ScoreStrips:
    """Yield scores of `rows` against `columns`, or against each other if `columns` is None. Unused entries are -inf.

    `bars` holds per-vector thresholds, which the caller may raise between strips. Pairs below both thresholds may be pruned.
    """
    sketches = compute_sketches(matrix)
    if columns is None:
        for strip in np.split(rows, range(_STRIP_SIZE, len(rows), _STRIP_SIZE)):
            strip_vectors = matrix[strip]
            upper_triangle = np.full((len(strip), len(strip)), -np.inf)
            for row in range(len(strip)):
                upper_triangle[row, row + 1 :] = _multiply(
                    strip_vectors[row], strip_vectors[row + 1 :]
                )
            yield strip, strip, upper_triangle
    for start in range(0, len(rows), _STRIP_SIZE):
        candidates = rows[start + _STRIP_SIZE :] if columns is None else columns
        batch_size = _STRIPS_PER_STEP * _STRIP_SIZE
        for batch in np.split(
            candidates, range(batch_size, len(candidates), batch_size)
        ):
            strip = rows[start : start + _STRIP_SIZE]
            if sketches is not None:
                bounds = sketches[strip] @ sketches[batch].T
                may_qualify = (bounds >= bars[strip, None] - TIE_TOLERANCE) | (
                    bounds >= bars[batch] - TIE_TOLERANCE
                )
                strip = strip[may_qualify.any(axis=1)]
                batch = batch[may_qualify.any(axis=0)]
            yield strip, batch, _multiply(matrix[strip], matrix[batch])


def reaching(scored: ScoreStrips, bars: np.ndarray) -> Iterator[Hits]:
    """Yield the pairs that meet the score threshold, which is the same for all vectors."""
    for rows, columns, scores in scored:
        row_idx, column_idx = np.nonzero(scores >= bars[0] - TIE_TOLERANCE)
        yield Hits(rows[row_idx], columns[column_idx], scores[row_idx, column_idx])


def best_both_ways(depth: int, scored: ScoreStrips, bars: np.ndarray) -> Iterator[Hits]:
    """Yield the top `depth` neighbours per vector in a tile, buffering hits to amortize pruning and threshold updates."""
    buffer, pending_count = [], 0

    def prune_to_top_k() -> Hits:
        hits = Hits(*map(np.concatenate, zip(*buffer)))
        hits = hits.take(
            np.lexsort((hits.item, -np.rint(hits.score * TIE_SCALE), hits.query))
        )
        ranks = rank_within_groups(hits.query)
        np.maximum.at(bars, hits.query[ranks == depth], hits.score[ranks == depth])
        return hits.take(ranks <= depth)

    for rows, columns, strip_scores in scored:
        for seeds, candidates, scores in (
            (rows, columns, strip_scores),
            (columns, rows, strip_scores.T),
        ):
            if (
                len(candidates) > depth
                and (is_unset := bars[seeds] == NO_THRESHOLD).any()
            ):
                bars[seeds[is_unset]] = np.partition(scores[is_unset], -depth)[
                    :, -depth
                ].clip(min=NO_THRESHOLD)
            seed_idx, candidate_idx = np.nonzero(
                scores >= bars[seeds, None] - TIE_TOLERANCE
            )
            buffer.append(
                Hits(
                    seeds[seed_idx],
                    candidates[candidate_idx],
                    scores[seed_idx, candidate_idx],
                )
            )
            pending_count += len(seed_idx)
        if pending_count > 4 * depth * len(bars):
            buffer, pending_count = [prune_to_top_k()], 0
    yield prune_to_top_k()
