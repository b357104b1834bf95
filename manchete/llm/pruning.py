"""Select the most frequent entries from a table of counts without sorting it."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_LEVELS_PER_DOUBLING = 4


def build_count_histogram(counts_df: DataFrame, *keys: str) -> list[Row]:
    """Collect a log-scale histogram of `count` per key, with at most 256 buckets.

    Each bucket has its min (`least`) and max (`most`) count and size (`entries`). Counts 1 and 2 get their own buckets.
    """
    bucket = F.round(F.log2("count") * _LEVELS_PER_DOUBLING)
    aggregations = (
        F.min("count").alias("least"),
        F.max("count").alias("most"),
        F.count("*").alias("entries"),
    )
    return counts_df.groupBy(*keys, bucket).agg(*aggregations).collect()


def find_count_threshold(histogram: Iterable[Row], max_entries: int) -> int:
    """Return the lowest inclusive count threshold, at histogram resolution, that keeps at most `max_entries`."""
    for bucket in sorted(histogram, key=lambda bucket: -bucket.most):
        max_entries -= bucket.entries
        if max_entries < 0:
            return bucket.most + 1
    return 1
