"""Batch processing of live read events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions.parsing import finite_or_null
from manchete.functions.periods import utc_date
from manchete.operators.relational import skew_join
from manchete.operators.running import exact_median
from manchete.sources.scratch import stage


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select `event_id` and the given columns and drop redeliveries, which are identical in every column."""
    return events.select("event_id", *columns).distinct()


def distinct_reads(events: DataFrame) -> DataFrame:
    """Deduplicate redelivered and resent reads, keeping the smallest `event_id` and counting occurrences as `copies`."""
    dedup_keys = events.drop("event_id", "received_at").columns
    deduplicated = events.groupBy(*dedup_keys).agg(
        F.min("event_id").alias("event_id"),
        F.min_by("received_at", "event_id").alias("received_at"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select(*events.columns, "copies")


def with_articles(events: DataFrame, categorized_articles: DataFrame) -> DataFrame:
    """Left join deduplicated events to every article row for their page. `matched` is false if there is none."""
    article_metadata = categorized_articles.select(
        "page", F.lit(True).alias("matched"), "title", "section", "section_group"
    )
    return skew_join(
        deduplicate_events(events, "user_id", "page"), article_metadata, "page", "left"
    ).fillna(False, ["matched"])


def daily_engagement(events: DataFrame) -> DataFrame:
    """Aggregate reads, readers, clicks, median time and mean scroll depth per `page` and UTC `read_date`."""
    group_keys = ["page", "read_date"]
    dated_events = events.dropna(subset=["page", "read_at"]).withColumn(
        "read_date", utc_date(F.col("read_at"))
    )
    reads = deduplicate_events(
        dated_events,
        *group_keys,
        "user_id",
        "number_of_clicks",
        "time_on_page",
        "scroll_percentage"
    )
    reads = stage(reads.drop("event_id"), "reads")
    totals = reads.groupBy(*group_keys).agg(
        F.count("*").alias("read_count"),
        F.count_distinct("user_id").alias("reader_count"),
        F.coalesce(F.sum("number_of_clicks"), F.lit(0)).alias("total_clicks"),
        F.avg(finite_or_null(F.col("scroll_percentage"))).alias("mean_scroll"),
    )
    return totals.join(
        exact_median(reads, group_keys, "time_on_page", "median_time"),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "read_count",
        "reader_count",
        "total_clicks",
        "median_time",
        "mean_scroll"
    )
