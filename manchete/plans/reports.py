"""Data quality and readership reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.catalogue.revisions import current_versions
from manchete.catalogue.sections import get_page_sections
from manchete.operators.relational import profile_columns, union_all
from manchete.plans.portal import Portal
from manchete.reading import drift, estimates, events, interactions, reports, sequences
from manchete.reading.histories import find_history_problems, pages_read, unpack
from manchete.sources.scratch import stage
from manchete.sources.tables import table_path

_RAW_INPUTS = ("articles", "reader_histories", "validation_readers", "read_events")


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the column completeness of the raw input tables.

    Returns one row per table and column, with its stored `data_type`, the `row_count` and the `present_count` of
    values that are neither null nor NaN.
    """
    return union_all(
        profile_columns(spark.read.parquet(table_path(data_dir, name))).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in _RAW_INPUTS
    )


def audit_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the readers whose histories are malformed.

    Returns one row per `user_id` and `problem`, with the affected `row_count`. The problems are `repeated_reader`,
    `ragged`, `odd_type`, `wrong_size`, `bad_time`, `bad_number` and `reread`.
    """
    return find_history_problems(Portal(spark, data_dir).histories)


def distinct_articles_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume of the reading histories before filtering.

    Returns exact counts of entries, readers, pages and reader-page pairs per `user_type`, including invalid types.
    """
    return reports.reading_volume(pages_read(Portal(spark, data_dir).histories))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each stage of training data preparation to show where they are dropped.

    Returns the `row_count` per reader type and `stage`: `typed`, `listed`, `entries`, `joined`, `cleaned` and
    `sampled`, plus the remaining `readers` and `pages`.
    """
    portal = Portal(spark, data_dir)
    return interactions.stage_counts(
        portal.histories, portal.validation, portal.categorized
    )


def section_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sections by read count for each reader type.

    Returns one row per type and `section`, with its `read_count`, `share` and `rank`.
    """
    return reports.section_shares(Portal(spark, data_dir).page_views)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the 2% sample preserves the section distribution.

    Returns the row count and share of each `section` in the logged-in sample and in the remainder. The latest-news
    section is excluded before splitting.
    """
    return reports.split_balance(
        *interactions.split(
            interactions.exclude_section(Portal(spark, data_dir).logged)
        )
    )


def unknown_articles_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages missing from the article export, whose reads are therefore dropped from training.

    Returns one row per `page`, with its exported and live read counts, its reader count and an `in_updates` flag.
    """
    portal = Portal(spark, data_dir)
    return reports.unknown_articles(
        pages_read(portal.histories), portal.events, portal.articles, portal.updates
    )


def taxonomy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a switch from the basic to the extended taxonomy.

    Returns each `section` with its group in both taxonomies, a `changed` flag, and its page and read counts.
    """
    portal = Portal(spark, data_dir)
    return reports.taxonomy_changes(
        portal.articles, pages_read(portal.histories), portal.rules
    )


def top_engaged_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged-in reader's top five articles by engagement.

    Articles are ranked by their `weight` in `interaction_matrix` and include their `section_group`.
    """
    portal = Portal(spark, data_dir)
    return reports.top_engaged_pages(portal.matrix, portal.logged_engagement)


def reader_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an interest profile for each reader.

    Returns one row per reader and type: `top_section` with its share of their reads, `top_group`, and the five
    `keywords` that appear in the most articles they read.
    """
    portal = Portal(spark, data_dir)
    viewed_pages = stage(portal.page_views.select("page").distinct(), "pages")
    return reports.reader_interests(portal.page_views, portal.enriched(viewed_pages))


def article_age_at_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of article age at read time, to assess the candidate pool's 30-day window.

    Returns the `read_count` and the group's `cumulative_share` per `section_group` and `age_days`.
    """
    return reports.article_ages(
        Portal(spark, data_dir).interactions_of(details=["read_at"])
    )


def reading_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift between live reads and the training data, to indicate when to retrain.

    Returns one row per arrival `day`, `user_type` and `feature`: section, article age, clicks, time and scroll
    depth. The `distance` ranges from 0 for identical distributions to 1 for disjoint ones.
    """
    portal = Portal(spark, data_dir)
    catalogue = portal.rules.categorize(
        current_versions(portal.articles, portal.updates)
    )
    train_interactions = portal.interactions_of(details=["read_at", *drift.MEASURES])
    return drift.daily_drift(
        train_interactions, drift.live_reads(portal.events, catalogue)
    )


def next_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common transitions from each article.

    For each `seed` page, returns the five pages most often read immediately after it, with their `transitions` and
    `share`.
    """
    return sequences.next_articles(
        unpack(Portal(spark, data_dir).histories, details=["read_at"])
    )


def distinct_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live reads, removing both redeliveries and resends under a new ID.

    Each read keeps its smallest `event_id`, with its number of occurrences in `copies`.
    """
    return events.distinct_reads(Portal(spark, data_dir).events)


def reads_with_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live reads with their article's title, section and section group.

    Reads of unknown pages are kept with `matched` set to false. Reads in the latest-news section are excluded.
    """
    portal = Portal(spark, data_dir)
    return interactions.exclude_section(
        events.with_articles(portal.events, portal.categorized)
    )


def article_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live reads into daily engagement metrics for each article.

    Returns reads, readers, clicks, exact median time and mean scroll depth per `page` and UTC `read_date`.
    """
    return events.daily_engagement(Portal(spark, data_dir).events)


def seed_from_last_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the caller's latest read as of each request, as a better seed than the default.

    Returns one row per request. To prevent data leakage, a read counts only if it had both occurred and arrived
    by the request time.
    """
    portal = Portal(spark, data_dir)
    return sequences.last_known_reads(portal.requests, portal.events)


def approx_article_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readers per page across histories and live reads, without materializing the reader sets.

    The `reader_estimate` is typically within about 1% of the true count.
    """
    portal = Portal(spark, data_dir)
    return estimates.estimate_audience_sizes(
        union_all([pages_read(portal.histories), portal.events])
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement quantiles of live reads to identify outliers that distort the engagement weight.

    Returns one row per `section` and `measure`, with the exact `value_count` and approximate `p50`, `p90` and
    `p99`.
    """
    portal = Portal(spark, data_dir)
    return estimates.engagement_quantiles(
        portal.events, get_page_sections(portal.categorized)
    )


def approx_heavy_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles that account for at least 0.1% of all exported reads, in a single pass.

    There are no false negatives, and each `read_estimate` is an exact count.
    """
    return estimates.heavy_hitter_pages(pages_read(Portal(spark, data_dir).histories))
