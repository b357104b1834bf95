"""Sessionization of reads by merging time spans, so that sessions can be extended in any arrival order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.functions.periods import period_number, shift_timestamp

SESSION_GAP = timedelta(minutes=30)

SPAN_SCHEMA = (
    "user_id string, started_at timestamp, read_count bigint, "
    "last struct<read_at: timestamp, event_id: bigint, page: string>"
)


def aggregate_spans(reads: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate deduplicated reads per reader and time slot of length `gap`, within which a session cannot split.

    This yields at most a few dozen rows per reader and day, regardless of read volume.
    """
    return (
        reads.groupBy("user_id", period_number(F.col("read_at"), gap).alias("slot"))
        .agg(
            F.min("read_at").alias("started_at"),
            F.count("*").alias("read_count"),
            F.max(F.struct("read_at", "event_id", "page")).alias("last"),
        )
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame, *extra_aggs: Column, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each reader's spans that overlap or are at most `gap` apart, also computing `extra_aggs` per session."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "last")
    previous_end = F.max("last.read_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", F.col("started_at") > shift_timestamp(previous_end, gap)
    )
    return (
        flagged_spans.withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("read_count").alias("read_count"),
            F.max("last").alias("last"),
            *extra_aggs,
        )
        .drop("session")
    )


def format_sessions(sessions: DataFrame) -> DataFrame:
    """Project merged spans to the session report schema."""
    return sessions.select(
        "user_id",
        "started_at",
        F.col("last.read_at").alias("ended_at"),
        "read_count",
        F.col("last.page").alias("last_page"),
    )
