"""Find the passage of a text most similar to an item, by the weighted Jaccard similarity of their shingles."""

import numpy as np

# Use fixed-point weights so that summation order cannot break ties or keep an exact copy from scoring 1.
_FIXED_POINT_SCALE = 1 << 30


def _find_saturation_starts(
    shingle_ids: np.ndarray, item_counts: np.ndarray
) -> np.ndarray:
    """For each occurrence, return the latest start at which it exceeds the item's count of that shingle, or -1."""
    order = np.argsort(shingle_ids, kind="stable")
    earlier_indices = np.arange(len(order)) - item_counts[shingle_ids[order]]
    is_surplus = earlier_indices >= np.searchsorted(
        shingle_ids[order], shingle_ids[order]
    )
    latest_starts = np.full(len(order), -1)
    latest_starts[order[is_surplus]] = order[earlier_indices[is_surplus]]
    return latest_starts


def find_best_passage(
    text: np.ndarray, item: np.ndarray, weights: np.ndarray, min_similarity: float
) -> tuple[float, int]:
    """Return the similarity and start of the span of text shingles most similar to the item, the earliest on ties.

    Shingles are treated as multisets. `weights` applies to the item's shingles; all other shingles have weight 1.
    If no span reaches `min_similarity`, both results are 0.
    """
    weights = np.rint(weights * _FIXED_POINT_SCALE).astype(np.int64)
    distinct, first_indices, item_counts = np.unique(
        item, return_index=True, return_counts=True
    )
    shingle_ids = np.searchsorted(distinct[:-1], text)
    positions = np.flatnonzero(distinct[shingle_ids] == text)
    shingle_ids = shingle_ids[positions]
    item_weight = weights.sum()
    match_weights = weights[first_indices][shingle_ids]
    saturation_starts = _find_saturation_starts(shingle_ids, item_counts)

    # An optimal span starts at a matching shingle, and never right after another match that would raise its score.
    is_within_count = np.bincount(shingle_ids, minlength=len(distinct)) <= item_counts
    is_candidate_start = (
        match_weights[::-1].cumsum()[::-1] / item_weight >= min_similarity
    )
    is_candidate_start[1:] &= ~(
        (np.diff(positions) == 1) & is_within_count[shingle_ids[:-1]]
    )
    best = 0.0, 0
    for start in np.flatnonzero(is_candidate_start):
        intersection = np.cumsum(
            match_weights[start:] * (saturation_starts[start:] < start)
        )
        unmatched_weight = _FIXED_POINT_SCALE * (
            positions[start:] - positions[start] - np.arange(len(intersection))
        )
        similarity = float(
            np.max(
                intersection
                / (
                    item_weight
                    + unmatched_weight
                    + match_weights[start:].cumsum()
                    - intersection
                )
            )
        )
        if similarity >= min_similarity and similarity > best[0]:
            best = similarity, int(positions[start])
        if similarity == 1:
            break
    return best
