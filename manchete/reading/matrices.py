"""Sparse reader-by-article matrices in long format. Pairs with no reads have no row and are implicitly 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions.parsing import finite_or_null
from manchete.functions.scores import DEFAULT_TIME_WEIGHT, engagement_weight
from manchete.operators.relational import skew_join
from manchete.operators.sparse_search import nearest_neighbours

CELL_KEYS = ["user_id", "page"]

# The input measures for each matrix.
ENGAGEMENT_COLUMNS = ["time_on_page", "scroll_percentage"]
CLICK_COLUMNS = ["number_of_clicks"]

ENGAGEMENT_TOTALS_SCHEMA = (
    "user_id string, page string, read_count bigint, measured bigint, total_time double, total_scroll double, "
    "time_on_page double"
)


def longest_time(reads: DataFrame) -> float | None:
    """Return the maximum time on page, used to normalize read times."""
    return reads.agg(F.max("time_on_page")).first()[0]


def read_weight(
    max_time: float | None, time_weight: float = DEFAULT_TIME_WEIGHT
) -> Column:
    """Compute the engagement weight of a historical or live read."""
    return engagement_weight(
        F.col("time_on_page"),
        finite_or_null(F.col("scroll_percentage")),
        max_time,
        time_weight,
    )


def explain_weights(reads: DataFrame, max_time: float | None) -> DataFrame:
    """Return each read's normalized time and scroll depth, and their mean as `weight`."""
    return reads.select(
        "user_id",
        "pos",
        "page",
        F.try_divide("time_on_page", F.lit(max_time)).alias("normalized_time"),
        (F.col("scroll_percentage") / 100.0).alias("normalized_scroll"),
        read_weight(max_time).alias("weight"),
    )


def engagement_matrix(
    reads: DataFrame, max_time: float | None, time_weight: float = DEFAULT_TIME_WEIGHT
) -> DataFrame:
    """Compute the `read_count` and mean `weight` per reader and page. The mean is 0 if all weights are null."""
    weight = F.coalesce(F.avg(read_weight(max_time, time_weight)), F.lit(0.0))
    return reads.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("read_count"), weight.alias("weight")
    )


def engagement_totals(reads: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the matrix's partial aggregates per reader, page and extra key, independent of time normalization.

    `measured` counts the reads with both measures, and `total_time` and `total_scroll` sum over those reads.
    Counts and totals are additive, while `time_on_page` is a maximum.
    """
    time, scroll = (
        finite_or_null(F.col(measure).cast("double")) for measure in ENGAGEMENT_COLUMNS
    )
    has_both_measures = time.isNotNull() & scroll.isNotNull()
    return reads.groupBy(*CELL_KEYS, *extra_keys).agg(
        F.count("*").alias("read_count"),
        F.count_if(has_both_measures).alias("measured"),
        F.sum(F.when(has_both_measures, time)).alias("total_time"),
        F.sum(F.when(has_both_measures, scroll)).alias("total_scroll"),
        F.max(time).alias("time_on_page"),
    )


def engagement_matrix_from_totals(
    totals: DataFrame, max_time: float | None
) -> DataFrame:
    """Build the `engagement_matrix` by merging any number of `engagement_totals` rows per reader and page."""
    mean_time, mean_scroll = (
        F.try_divide(F.sum(total), F.sum("measured"))
        for total in ("total_time", "total_scroll")
    )
    weight = F.coalesce(engagement_weight(mean_time, mean_scroll, max_time), F.lit(0.0))
    return totals.groupBy(*CELL_KEYS).agg(
        F.sum("read_count").alias("read_count"), weight.alias("weight")
    )


def click_totals(reads: DataFrame) -> DataFrame:
    """Compute the `read_count` and total `clicks` per reader and page, ignoring reads with null keys or clicks."""
    clicks = F.sum("number_of_clicks").cast("double")
    valid_reads = reads.dropna(subset=[*CELL_KEYS, "number_of_clicks"])
    return valid_reads.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("read_count"), clicks.alias("clicks")
    )


def mean_clicks(totals: DataFrame) -> DataFrame:
    """Convert `click_totals` into click matrix entries."""
    return totals.select(
        *CELL_KEYS,
        "read_count",
        (F.col("clicks") / F.col("read_count")).alias("mean_clicks")
    )


def click_matrix(reads: DataFrame) -> DataFrame:
    """Compute the `read_count` and `mean_clicks` per reader and page, ignoring reads with null keys or clicks."""
    return mean_clicks(click_totals(reads))


def co_read_neighbours(matrix: DataFrame, k: int = 5) -> DataFrame:
    """Find the `k` nearest neighbours of each `seed` page by cosine similarity of positive reader engagement."""
    # The join drops null pages on one side only. Filtering both sides lets them reuse one shuffle of the reads.
    positive_entries = matrix.filter((F.col("weight") > 0) & F.col("page").isNotNull())
    norms = positive_entries.groupBy("page").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    )
    normalized = skew_join(positive_entries, norms, "page").withColumn(
        "weight", F.col("weight") / F.col("length")
    )
    return nearest_neighbours(
        normalized, "page", "user_id", "weight", k
    ).withColumnRenamed("shared", "shared_readers")
