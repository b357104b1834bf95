"""Jobs that turn reading histories into training data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.functions.parsing import list_length
from manchete.operators.relational import union_all, filter_by_support
from manchete.plans.portal import INTERACTIONS, Portal
from manchete.reading import histories, interactions, matrices, pool
from manchete.reading.readers import ANONYMOUS, LOGGED, READER_KEYS, has_user_type
from manchete.reading.stored_histories import StoredHistories
from manchete.session import run_concurrently

log = logging.getLogger(__name__)

_QUARANTINE_TABLE = "ragged_histories"
_SAMPLE_TABLES = {LOGGED: "sample_logged", ANONYMOUS: "sample_anonymous"}


def unpack_histories(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explode packed histories into one typed row per read.

    `pos` is the read's position in its lists, and unparseable values become null. Rows whose lists differ in
    length cannot be aligned and are quarantined in `ragged_histories`.
    """
    portal = Portal(spark, data_dir, work_dir)
    portal.write(
        _QUARANTINE_TABLE, histories.ragged_rows(portal.table("reader_histories"))
    )
    return histories.unpack(portal.histories)


def prepare_interactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the `interactions` training table, partitioned by reader type.

    It holds the reads of the validation readers, each with its article's `issued`, `section` and
    `section_group`. Unknown articles and sections read only once by a reader type are excluded. Ragged
    histories are quarantined, and the row count after each step is logged. If `work_dir` is the data
    directory, downstream jobs reuse this table.
    """
    portal = Portal(spark, data_dir, work_dir)
    raw_histories = portal.table("reader_histories")
    read_count_expr = F.sum(
        F.when(~histories.is_ragged(), list_length(F.col("history")))
    )
    stored_df, _, (history_count, read_count) = run_concurrently(
        spark,
        lambda: portal.derive(INTERACTIONS, portal.prepare_interactions, "user_type"),
        lambda: portal.write(_QUARANTINE_TABLE, histories.ragged_rows(raw_histories)),
        interactions.filter_validation_histories(raw_histories, portal.validation)
        .agg(F.count("*"), read_count_expr)
        .first,
    )
    counts = history_count, read_count or 0, stored_df.count()
    log.info(
        "%d histories after filtering, %d reads after unpacking, %d after cleaning",
        *counts
    )
    return stored_df


def stage_training_samples(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a 2% sample of each reader type's interactions, stratified by section.

    Sample sizes are exact and sampling is deterministic. The output tables are `sample_logged` and
    `sample_anonymous`.
    """
    portal = Portal(spark, data_dir, work_dir)
    sample = interactions.sample(portal.interactions)
    return union_all(
        portal.write(name, sample.filter(has_user_type(user_type)))
        for user_type, name in _SAMPLE_TABLES.items()
    )


def weighted_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement weight and its components for each logged-in read.

    `weight` is the mean of `normalized_time` (a fraction of the maximum time on page) and `normalized_scroll`.
    """
    reads = Portal(spark, data_dir).logged_engagement
    return matrices.explain_weights(reads, matrices.longest_time(reads))


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-item matrix for the engagement model.

    One row per logged-in reader and page read, with the `read_count` and the mean `weight` of those reads.
    """
    return Portal(spark, data_dir).matrix


def click_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-item matrix for the click model.

    One row per logged-in reader and page, with the `read_count` and `mean_clicks` of the reads that have a known
    click count.
    """
    return matrices.click_matrix(Portal(spark, data_dir).logged_clicks)


def candidate_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the anonymous reads whose articles are recommendation candidates.

    The pool contains the reads of articles issued within 30 days of the newest one, plus the top 100 individual
    reads by click count.
    """
    return Portal(spark, data_dir).pool


def recent_reads(
    spark: SparkSession, data_dir: str, days: int = pool.RECENCY_WINDOW.days
) -> DataFrame:
    """Select the anonymous reads of articles published at most `days` UTC calendar days before the newest one."""
    return pool.filter_recent_by_date(Portal(spark, data_dir).anonymous, days)


def most_clicked_reads(
    spark: SparkSession, data_dir: str, count: int = pool.POPULAR_READS
) -> DataFrame:
    """Rank the top anonymous reads by click count. These add older articles to the candidate pool."""
    return pool.most_clicked(Portal(spark, data_dir).anonymous, count)


def reader_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reader's distinct articles in the order in which they were first read."""
    return interactions.pages_in_reading_order(Portal(spark, data_dir).page_views)


def keep_supported_articles(
    spark: SparkSession, data_dir: str, at_least: int = 5
) -> DataFrame:
    """Filter logged-in interactions to articles that meet the minimum support for training, `at_least`.

    Each remaining row includes its page's read count as `support`.
    """
    views = Portal(spark, data_dir).interactions_of(LOGGED, details=())
    return filter_by_support(views.select("user_id", "pos", "page"), ["page"], at_least)


def merge_reads_into_histories(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge live read events into the stored packed histories for the next training run.

    One row per reader and type, with reads deduplicated and ordered by time. Ragged rows and invalid reads are
    quarantined. The job is idempotent.
    """
    portal = Portal(spark, data_dir, work_dir)
    store = StoredHistories(spark, portal.folder("current_histories"))
    store.start_from_export(portal.histories)
    store.merge(portal.events)
    return store.histories.read().select(
        *READER_KEYS, "history_size", "history", "timestamp_history"
    )
