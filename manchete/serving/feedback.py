"""Attribution of user reads to served recommendations."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions.periods import period_number, shift_timestamp
from manchete.operators.relational import count_by, skew_join, union_all
from manchete.operators.running import running
from manchete.reading.sequences import FOLLOW_UP_WINDOW
from manchete.sources.scratch import stage

_JOIN_KEYS = ["user_id", "id"]
# Maximum span of a reader-page timeline that a single task sorts.
_SORT_BUCKET_DURATION = timedelta(minutes=1)


def _attribute_reads(
    impressions: DataFrame, reads: DataFrame, period: timedelta
) -> DataFrame:
    """Return `read_count` and `first_read_at` for each `request_id` and `rank` with at least one attributed read.

    This as-of join is a running maximum over the sorted union of impressions and reads, so the cost per reader
    and page scales with impressions + reads rather than impressions * reads.
    """
    request_time = F.col("requested_at").alias("at")
    unique_impressions = impressions.dropna(subset=_JOIN_KEYS).groupBy(
        *_JOIN_KEYS, request_time
    )
    unique_impressions = unique_impressions.agg(
        F.max(F.struct("requested_at", "request_id", "rank")).alias("offer")
    )
    reads = reads.select(
        "user_id", F.col("page").alias("id"), F.col("read_at").alias("at")
    ).dropna()
    reads = count_by(
        skew_join(
            reads, impressions.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi"
        ),
        [*_JOIN_KEYS, "at"],
        "reads",
    )
    timeline = stage(union_all([unique_impressions, reads]), "offers-and-reads")
    # On timestamp ties, reads sort first because they cannot result from a simultaneous impression.
    sort_order = ["at", F.asc_nulls_last("reads")]
    sort_bucket = period_number(F.col("at"), _SORT_BUCKET_DURATION)
    with_latest_impression = running(
        timeline,
        _JOIN_KEYS,
        sort_bucket,
        sort_order,
        {"offer": (F.max, F.col("offer"))},
    )
    attributed = with_latest_impression.filter(
        F.isnotnull("reads")
        & (F.col("at") <= shift_timestamp(F.col("offer.requested_at"), period))
    )
    aggregates = F.sum("reads").alias("read_count"), F.min("at").alias("first_read_at")
    return attributed.groupBy("offer.request_id", "offer.rank").agg(*aggregates)


def compute_feedback(
    served: DataFrame,
    requests: DataFrame,
    reads: DataFrame,
    period: timedelta = FOLLOW_UP_WINDOW,
) -> DataFrame:
    """Label each served (`request_id`, `rank`, `id`) with its outcome, based on the deduplicated `reads`.

    A read is attributed to the user's latest prior request that recommended the page, if it is within `period`;
    ties go to the highest request ID. The `outcome` is `untracked` if `user_id` is null, `read` if a read was
    attributed, `passed_over` if an item further down the same list was read, and `unread` otherwise.
    """
    request_details = requests.select(
        "request_id", "endpoint", "user_id", "requested_at"
    )
    impressions = skew_join(
        served.select("request_id", "rank", "id"), request_details, "request_id"
    )
    attributions = stage(_attribute_reads(impressions, reads, period), "credits")
    max_read_ranks = attributions.groupBy("request_id").agg(
        F.max("rank").alias("deepest")
    )
    outcome = (
        F.when(F.isnull("user_id"), "untracked")
        .when(F.col("read_count") > 0, "read")
        .when(F.col("deepest") > F.col("rank"), "passed_over")
        .otherwise("unread")
    )
    joined = skew_join(
        skew_join(impressions, max_read_ranks, "request_id", "left"),
        attributions,
        ["request_id", "rank"],
        "left",
    )
    return joined.fillna(0, ["read_count"]).select(
        "request_id",
        "endpoint",
        "user_id",
        "rank",
        "id",
        outcome.alias("outcome"),
        "read_count",
        "first_read_at",
    )
