"""Weighting and scoring expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at nine decimal places so that floating-point summation order does not affect ranking.
TIE_SCALE = 1e9
# Scores within this tolerance may still tie, so bound-based pruning must not discard them.
TIE_TOLERANCE = 2.0 / TIE_SCALE
DEFAULT_TIME_WEIGHT = 0.5


def score_sort_order(score_col: str, tiebreak_col: str) -> list[Column]:
    """Return the sort keys for ranking: rounded score descending, then `tiebreak_col` ascending."""
    return [F.rint(F.col(score_col) * TIE_SCALE).desc(), F.col(tiebreak_col).asc()]


def smoothed_idf(document_frequency: Column, num_documents: int) -> Column:
    """Compute inverse document frequency as if one extra document contained every term. The result is at least 1."""
    return F.ln((1.0 + num_documents) / (1.0 + document_frequency)) + 1.0


def engagement_weight(
    time_on_page: Column,
    scroll_percentage: Column,
    max_time_on_page: float | None,
    time_weight: float = DEFAULT_TIME_WEIGHT,
) -> Column:
    """Compute a weighted average of max-normalized time on page and scroll depth. The result is not clamped.

    Return null if either metric is null, or if `max_time_on_page` is None or 0.
    """
    if not max_time_on_page:
        return F.lit(None).cast("double")
    weighted_time = time_weight * time_on_page.cast("double") / max_time_on_page
    return weighted_time + (1.0 - time_weight) * scroll_percentage / 100.0
