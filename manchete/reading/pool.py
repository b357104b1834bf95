"""The candidate pool: reads of articles that are recent or popular enough to be recommended."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.functions.periods import shift_timestamp, utc_date
from manchete.operators.ranking import ascending, global_top_k
from manchete.operators.relational import count_by

RECENCY_WINDOW = timedelta(days=30)
POPULAR_READS = 100


def is_recent(df: DataFrame, lookback: timedelta = RECENCY_WINDOW) -> Column:
    """Check whether `issued` is within `lookback` of the latest `issued` in `df`, regardless of wall-clock time."""
    return (
        F.col("issued") >= df.agg(shift_timestamp(F.max("issued"), -lookback)).scalar()
    )


def filter_recent_by_date(interactions: DataFrame, days: int) -> DataFrame:
    """Keep reads of articles issued within `days` of the latest one, comparing UTC dates and ignoring time of day."""
    latest_date = interactions.agg(utc_date(F.max("issued"))).scalar()
    return interactions.filter(
        F.date_diff(latest_date, utc_date(F.col("issued"))) <= days
    )


def most_clicked(interactions: DataFrame, k: int = POPULAR_READS) -> DataFrame:
    """Return the top `k` individual reads by clicks, with their `rank`. Clicks are not aggregated per article."""
    key_cols = ["user_id", "pos", "page"]
    tiebreakers = ascending(
        *key_cols, *sorted(set(interactions.columns) - set(key_cols))
    )
    valid_reads = interactions.filter(F.col("number_of_clicks").isNotNull())
    return global_top_k(valid_reads, [F.desc("number_of_clicks"), *tiebreakers], k)


def candidate_pool(
    interactions: DataFrame,
    lookback: timedelta = RECENCY_WINDOW,
    popular: int = POPULAR_READS,
) -> DataFrame:
    """Union reads of recent articles with the most-clicked reads, deduplicating on all columns except `pos`."""
    recent_reads = interactions.filter(is_recent(interactions, lookback))
    candidates = recent_reads.union(most_clicked(interactions, popular).drop("rank"))
    deduplicated = candidates.groupBy(*interactions.drop("pos").columns).agg(
        F.min("pos").alias("pos")
    )
    return deduplicated.select(*interactions.columns)


def pool_pages(pool: DataFrame) -> DataFrame:
    """Return each `page` in the pool with its read count as `copies`."""
    return count_by(pool, ["page"], "copies")


def pool_pages_by_clicks(counts: DataFrame, popular: int = POPULAR_READS) -> DataFrame:
    """Compute `pool_pages` from a pre-aggregated `read_count` per `page` and `number_of_clicks`.

    The input must include each page's `issued`. Ties in click count are broken by ascending `page`.
    """
    counts = counts.withColumn("recent", F.coalesce(is_recent(counts), F.lit(False)))
    top_clicked = global_top_k(
        counts.dropna(subset=["number_of_clicks"]),
        [F.desc("number_of_clicks"), "page"],
        popular,
    )
    remaining_slots = (
        popular - F.sum("read_count").over(Window.orderBy("rank")) + F.col("read_count")
    )
    older_popular = top_clicked.withColumn(
        "read_count", F.least("read_count", remaining_slots)
    ).filter("read_count > 0 AND NOT recent")
    candidates = counts.filter("recent").unionByName(older_popular.drop("rank"))
    return candidates.groupBy("page").agg(F.sum("read_count").alias("copies"))
