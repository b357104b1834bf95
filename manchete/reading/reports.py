"""Exact aggregate reports on article readership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.catalogue.sections import BASIC, EXTENDED, SectionRules
from manchete.functions.periods import DAY, floor_divide, to_micros
from manchete.functions.scores import score_sort_order
from manchete.operators.ranking import collect_in_rank_order, top_k
from manchete.operators.relational import (
    broadcast_if_small,
    count_by,
    skew_join,
    union_all,
    with_total,
)
from manchete.operators.running import rank_by_count
from manchete.reading.events import deduplicate_events
from manchete.reading.readers import READER_KEYS
from manchete.sources.scratch import stage


def section_shares(interactions: DataFrame) -> DataFrame:
    """Return the `read_count` per user type and section, with its `share` and `rank` within the user type."""
    counts = stage(
        count_by(interactions, ["user_type", "section"], "read_count"), "sections"
    )
    share = (F.col("read_count") / F.col("total")).alias("share")
    shares = with_total(counts, ["user_type"], "read_count", "total").select(
        *counts.columns, share
    )
    return rank_by_count(shares, ["user_type"], F.col("read_count"), "section")


def split_balance(sample: DataFrame, remainder: DataFrame) -> DataFrame:
    """Return each section's row count and share in both the sample and the remainder."""
    splits = {"sample": sample, "rest": remainder}
    tagged = union_all(
        df.select("section", F.lit(1).alias(split)) for split, df in splits.items()
    )
    counts = tagged.groupBy("section").agg(
        *[F.count(split).alias(f"{split}_rows") for split in splits]
    )
    counts = stage(counts, "sections")
    totals = {split: counts.agg(F.sum(f"{split}_rows")).scalar() for split in splits}
    return counts.withColumns(
        {
            f"{split}_share": F.try_divide(f"{split}_rows", totals[split])
            for split in splits
        }
    )


def reading_volume(reads: DataFrame) -> DataFrame:
    """Return exact counts of entries and of distinct readers, pages and reader-page pairs per `user_type`."""
    pairs = count_by(reads, [*READER_KEYS, "page"], "entries")
    return pairs.groupBy("user_type").agg(
        F.sum("entries").alias("entry_count"),
        F.count_distinct("user_id").alias("reader_count"),
        # Wrap in a struct so that a null page counts as a distinct value.
        F.count_distinct(F.struct("page")).alias("page_count"),
        F.count("*").alias("pair_count"),
    )


def unknown_articles(
    reads: DataFrame, events: DataFrame, articles: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return read and reader counts for pages missing from the article export, flagging those found in `updates`."""
    exported_pages = broadcast_if_small(articles.select("page").distinct())

    def filter_unmatched(df: DataFrame) -> DataFrame:
        return skew_join(
            df.filter(F.col("page").isNotNull()), exported_pages, "page", "left_anti"
        )

    unmatched = union_all(
        [
            filter_unmatched(reads).select("user_id", "page"),
            deduplicate_events(filter_unmatched(events), "user_id", "page"),
        ]
    )
    counts = unmatched.groupBy("page").agg(
        F.count_if(F.isnull("event_id")).alias("history_reads"),
        F.count("event_id").alias("live_reads"),
        F.count_distinct("user_id").alias("reader_count"),
    )
    updated_pages = updates.select("page", F.lit(True).alias("in_updates")).distinct()
    return counts.join(updated_pages, "page", "left").fillna(False, ["in_updates"])


def taxonomy_changes(
    articles: DataFrame, reads: DataFrame, rules: SectionRules
) -> DataFrame:
    """Compare each section's group under both taxonomies, with the page and read counts a switch would affect."""
    pages = rules.categorize(articles).select("page", "section").dropna().distinct()
    sections = (
        skew_join(pages, count_by(reads, ["page"], "reads"), "page", "left")
        .groupBy("section")
        .agg(
            F.count("*").alias("page_count"),
            F.coalesce(F.sum("reads"), F.lit(0)).alias("read_count"),
        )
    )
    with_groups = rules.with_group(
        rules.with_group(sections, BASIC, "basic_group"), EXTENDED, "extended_group"
    )
    changed = (F.col("basic_group") != F.col("extended_group")).alias("changed")
    return with_groups.select(
        "section", "basic_group", "extended_group", changed, "page_count", "read_count"
    )


def top_engaged_pages(
    matrix: DataFrame, interactions: DataFrame, k: int = 5
) -> DataFrame:
    """Return each reader's top `k` pages by weight, with the article's section group."""
    page_groups = interactions.select("page", "section_group").distinct()
    page_groups = page_groups.groupBy("page").agg(
        F.min("section_group").alias("section_group")
    )
    top_pages = skew_join(
        top_k(matrix, ["user_id"], score_sort_order("weight", "page"), k),
        page_groups,
        "page",
    )
    return top_pages.select("user_id", "rank", "page", "weight", "section_group")


def reader_interests(
    interactions: DataFrame, keywords: DataFrame, k: int = 5
) -> DataFrame:
    """Return each reader's most-read section and group, and top `k` keywords by number of articles read."""

    def get_most_read(column: str) -> DataFrame:
        top_value = F.min(
            F.struct((-F.col("reads")).alias("negated"), F.col(column).alias("name"))
        )
        counts = count_by(interactions, [*READER_KEYS, column], "reads")
        return counts.groupBy(*READER_KEYS).agg(
            top_value.alias(column), F.sum("reads").alias("read_count")
        )

    page_keywords = keywords.select(
        "page", F.explode("keywords").alias("keyword")
    ).distinct()
    reader_keywords = skew_join(
        interactions.select(*READER_KEYS, "page").distinct(), page_keywords, "page"
    )
    top_keywords = top_k(
        count_by(reader_keywords, [*READER_KEYS, "keyword"], "pages"),
        READER_KEYS,
        [F.desc("pages"), "keyword"],
        k,
    )
    return (
        get_most_read("section")
        .join(get_most_read("section_group").drop("read_count"), READER_KEYS)
        .join(
            top_keywords.groupBy(*READER_KEYS).agg(
                collect_in_rank_order("keyword").alias("keywords")
            ),
            READER_KEYS,
            "left",
        )
        .select(
            *READER_KEYS,
            "read_count",
            F.col("section.name").alias("top_section"),
            (-F.col("section.negated") / F.col("read_count")).alias("section_share"),
            F.col("section_group.name").alias("top_group"),
            F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
        )
    )


def article_ages(interactions: DataFrame) -> DataFrame:
    """Return read counts and their cumulative share by section group and article age in whole days."""
    age_days = floor_divide(
        F.unix_micros("read_at") - F.unix_micros("issued"), to_micros(DAY)
    )
    dated_reads = interactions.dropna(subset=["read_at", "issued"])
    counts = count_by(
        dated_reads, ["section_group", age_days.alias("age_days")], "read_count"
    )
    group_window = Window.partitionBy("section_group")
    read_sum = F.sum("read_count")
    return counts.withColumn(
        "cumulative_share",
        read_sum.over(group_window.orderBy("age_days")) / read_sum.over(group_window),
    )
