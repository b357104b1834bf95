"""Per-user sessionization and request follow-ups. A late event recomputes only the results it can affect."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.functions.periods import DAY, period_number, shift_timestamp
from manchete.operators.relational import skew_join, union_all
from manchete.reading import sessions
from manchete.reading.sequences import FOLLOW_UP_WINDOW, follow_ups
from manchete.session import run_concurrently
from manchete.sources.incremental import DatedTable, KeyedTable, SpanTable
from manchete.sources.scratch import stage
from manchete.streaming.job import StreamJob

_READ_COLUMNS = ["user_id", "page", "read_at"]


def _get_days_within_margin(
    batch_df: DataFrame, event_time: Column, margin: timedelta
) -> set[int]:
    """Return the UTC day numbers within `margin` of the batch's event times. `margin` must be under 12 hours."""
    boundary_days = F.array(
        *(
            period_number(shift_timestamp(event_time, offset), DAY)
            for offset in (-margin, margin)
        )
    )
    return {
        day for (day,) in batch_df.select(F.explode(boundary_days)).distinct().collect()
    }


class ReadingSessions(StreamJob):
    """Maintains each user's reading sessions, including open ones.

    Spark's session windows are finalized once the watermark passes. These sessions accept arbitrarily late events,
    which may extend a session or merge two. They are partitioned by day, and a batch reads only the affected days.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        keys = ["user_id", "started_at", "last"]
        self.sessions = SpanTable(
            spark,
            f"{base_dir}/sessions",
            sessions.SPAN_SCHEMA,
            keys,
            "started_at",
            "last.read_at",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select("event_id", *_READ_COLUMNS).dropna()

    def apply(self, batch_df: DataFrame, version: int) -> None:
        ended_at = F.col("last.read_at")
        gap = sessions.SESSION_GAP
        existing = self.sessions.read_days(
            _get_days_within_margin(batch_df, F.col("read_at"), gap), before=version
        )
        cutoffs = batch_df.groupBy("user_id").agg(
            shift_timestamp(F.min("read_at"), -gap).alias("horizon")
        )
        reopened = existing.join(cutoffs, "user_id").filter(
            ended_at >= F.col("horizon")
        )
        span = F.struct("started_at", "last")
        spans = union_all(
            [sessions.aggregate_spans(batch_df), reopened.withColumn("stored_as", span)]
        )
        merged = sessions.merge_spans(
            spans, F.collect_set("stored_as").alias("stored_as")
        ).withColumn("span", span)
        # Upsert each merged session keyed by its span, and delete the stored spans it supersedes.
        changes = merged.select(
            "user_id",
            "read_count",
            "span",
            F.inline(F.array_union(F.array("span"), "stored_as")),
        )
        self.sessions.add(changes, version, deleted=span != F.col("span"))

    def result(self) -> DataFrame:
        return sessions.format_sessions(self.sessions.read())


class RequestFollowUps(StreamJob):
    """Matches each request to the user's reads in the next 30 minutes, regardless of arrival order.

    Requests and reads are partitioned by day, and a batch reads only the affected days. A row with a bad timestamp
    therefore adds one day to the scan instead of forcing a scan of the full history.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.requests = DatedTable(
            spark,
            f"{base_dir}/requests",
            "request_id bigint, user_id string, requested_at timestamp",
            "requested_at",
        )
        self.reads = DatedTable(
            spark,
            f"{base_dir}/reads",
            "event_id bigint, user_id string, page string, read_at timestamp",
            "read_at",
        )
        self.follow_ups = KeyedTable(
            spark,
            f"{base_dir}/follow_ups",
            "request_id bigint, followup_count bigint, first_page string",
            ["request_id"],
        )

    def prepare(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        reads = events.select("event_id", *_READ_COLUMNS).dropna()
        return union_all([requests.select(*self.requests.columns), reads])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        event_time = F.coalesce("requested_at", "read_at")
        # Requests up to two windows earlier are recomputed, using reads up to two windows later.
        _, _, days = run_concurrently(
            self.spark,
            lambda: self.requests.add(batch_df.dropna(subset=["request_id"]), version),
            lambda: self.reads.add(batch_df.dropna(subset=["event_id"]), version),
            lambda: _get_days_within_margin(batch_df, event_time, 2 * FOLLOW_UP_WINDOW),
        )
        requests = self.requests.read_days(days)
        reads = self.reads.read_days(days)

        time_bucket = period_number(event_time, FOLLOW_UP_WINDOW)
        batch_keys = batch_df.select(
            "user_id", F.explode(F.array(time_bucket - 1, time_bucket)).alias("slot")
        )
        batch_keys = batch_keys.select(
            F.struct("user_id", "slot").alias("visit")
        ).distinct()
        join_key = F.struct(
            "user_id",
            period_number(F.col("requested_at"), FOLLOW_UP_WINDOW).alias("slot"),
        )
        affected = stage(
            skew_join(
                requests.withColumn("visit", join_key), batch_keys, "visit", "left_semi"
            ),
            "affected",
        )
        self.follow_ups.add(follow_ups(affected, reads), version)

    def result(self) -> DataFrame:
        return self.follow_ups.read()
