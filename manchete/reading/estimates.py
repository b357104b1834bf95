"""Approximate aggregations that merge sketches across partitions to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions.parsing import finite_or_null
from manchete.operators.relational import count_by, skew_join
from manchete.reading.events import deduplicate_events
from manchete.sources.scratch import stage

# 2^13 registers give a standard error of about 1.2%.
_AUDIENCE_PRECISION = 13
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MEASURES = ["number_of_clicks", "time_on_page", "scroll_percentage"]


def estimate_audience_sizes(reads: DataFrame) -> DataFrame:
    """Estimate the number of distinct readers per `page` using HyperLogLog."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _AUDIENCE_PRECISION)
    valid_reads = reads.dropna(subset=["user_id", "page"])
    return valid_reads.groupBy("page").agg(
        F.hll_sketch_estimate(sketch).alias("reader_estimate")
    )


def engagement_quantiles(events: DataFrame, page_sections: DataFrame) -> DataFrame:
    """Compute the exact `value_count` and approximate median and upper quantiles per section and `measure`."""

    def summarize_measure(measure: str):
        value = finite_or_null(F.col(measure).cast("double"))
        quantiles = F.percentile_approx(
            value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )

    reads = skew_join(
        deduplicate_events(events, "page", *_MEASURES), page_sections, "page"
    )
    summaries = reads.groupBy("section").agg(
        F.array(*map(summarize_measure, _MEASURES)).alias("summaries")
    )
    return summaries.select("section", F.inline("summaries")).filter(
        F.col("value_count") > 0
    )


def heavy_hitter_pages(reads: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the pages with at least `min_share` of all reads, with their count as `read_estimate`.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch would.
    """
    counts = stage(
        count_by(reads.filter(F.col("page") != ""), ["page"], "read_estimate"), "counts"
    )
    return counts.filter(
        F.col("read_estimate") / counts.agg(F.sum("read_estimate")).scalar()
        >= min_share
    )
