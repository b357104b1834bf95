"""As-of and range joins over each reader's timeline.

Each join is computed as a running aggregate over the sorted union of both sides, so the cost per reader
scales with requests + reads rather than requests * reads. Reads with the same timestamp are
pre-aggregated, since no time boundary can separate them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions.periods import floor_divide, to_micros, period_number
from manchete.operators.ranking import top_k
from manchete.operators.relational import count_by, skew_join, union_all
from manchete.operators.running import running

FOLLOW_UP_WINDOW = timedelta(minutes=30)

# Maximum span of a reader's timeline that a single task sorts.
_SORT_BUCKET_DURATION = timedelta(minutes=10)


def next_articles(reads: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` other pages most often read directly after each `seed` page, with their `share` of transitions."""
    page_views = reads.filter(F.col("read_at").isNotNull() & (F.col("page") != ""))
    page_views = page_views.select("user_id", "read_at", "page").distinct()
    aggregates = {"previous": (F.max, F.struct("read_at", "page"))}
    sort_bucket = period_number(F.col("read_at"), _SORT_BUCKET_DURATION)
    with_previous = running(
        page_views,
        ["user_id"],
        sort_bucket,
        ["read_at", "page"],
        aggregates,
        inclusive=False,
    )
    transitions = with_previous.select(
        F.col("previous.page").alias("seed"), "page"
    ).filter("seed <> page")
    pair_counts = count_by(transitions, ["seed", "page"], "transitions")
    totals = pair_counts.groupBy("seed").agg(F.sum("transitions").alias("total"))
    top_pages = top_k(pair_counts, ["seed"], [F.desc("transitions"), "page"], k).join(
        totals, "seed"
    )
    return top_pages.select(
        "seed",
        "rank",
        "page",
        "transitions",
        (F.col("transitions") / F.col("total")).alias("share"),
    )


def last_known_reads(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the user's latest read that had both occurred and been received as of each request."""
    request_users = requests.select("user_id").distinct()
    reads = (
        skew_join(
            events.dropna(subset=["page", "read_at"]),
            request_users,
            "user_id",
            "left_semi",
        )
        .groupBy("user_id", F.greatest("read_at", "received_at").alias("at"))
        .agg(F.max(F.struct("read_at", "event_id", "page")).alias("read"))
    )
    timeline = union_all(
        [
            reads,
            requests.select("user_id", F.col("requested_at").alias("at"), "request_id"),
        ]
    )
    # On timestamp ties, reads (null request_id) sort before requests.
    sort_order = ["at", F.asc_nulls_first("request_id")]
    sort_bucket = period_number(F.col("at"), _SORT_BUCKET_DURATION)
    with_latest_read = running(
        timeline, ["user_id"], sort_bucket, sort_order, {"read": (F.max, F.col("read"))}
    )
    return with_latest_read.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        "read.event_id",
        F.col("read.page").alias("last_page"),
        F.col("read.read_at").alias("last_read_at"),
    )


def _duplicate_for_sweeps(
    df: DataFrame, timestamp_col: str, period: timedelta, is_request: bool
) -> DataFrame:
    """Emit each row twice, with its `slot` and `position` in a backward and a `forward` sweep.

    A read keeps its own time slot in both sweeps; a request uses the next slot in the forward sweep. Positions
    are doubled so that a request can be placed just after the reads with the same timestamp.
    """
    micros = F.unix_micros(timestamp_col)
    is_forward = F.col("forward")
    position = F.pmod(micros, F.lit(to_micros(period))) * 2 + int(is_request)
    return df.withColumn("forward", F.explode(F.lit([False, True]))).withColumns(
        {
            "slot": floor_divide(micros, to_micros(period))
            + (is_forward & F.lit(is_request)).cast("int"),
            "position": F.when(is_forward, position).otherwise(-position),
        }
    )


def follow_ups(
    requests: DataFrame, reads: DataFrame, period: timedelta = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Return the user's read count and first page read within `period` after each request.

    `reads` must be deduplicated. Time is bucketed into slots of length `period`, so the window after a request
    covers the end of its own slot and the start of the next: one backward and one forward running total.
    """
    sweep_keys = ["user_id", "slot", "forward"]
    request_sweeps = _duplicate_for_sweeps(
        requests, "requested_at", period, True
    ).select(*sweep_keys, "position", "request_id")
    read_sweeps = _duplicate_for_sweeps(
        reads.dropna(subset=["page", "read_at"]), "read_at", period, False
    )
    read_sweeps = (
        skew_join(
            read_sweeps,
            request_sweeps.select(*sweep_keys).distinct(),
            sweep_keys,
            "left_semi",
        )
        .groupBy(*sweep_keys, "position")
        .agg(
            F.count("*").alias("reads"),
            F.min(F.struct("read_at", "event_id", "page")).alias("read"),
        )
    )
    aggregates = {
        "reads": (F.sum, F.coalesce("reads", F.lit(0))),
        "read": (F.min, F.col("read")),
    }
    sort_bucket = F.shiftright("position", 26)  # About half a minute per bucket.
    return (
        running(
            union_all([read_sweeps, request_sweeps]),
            sweep_keys,
            sort_bucket,
            ["position"],
            aggregates,
        )
        .filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.sum("reads").alias("followup_count"),
            F.min("read").getField("page").alias("first_page"),
        )
    )
