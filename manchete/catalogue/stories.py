"""Cluster pages into stories: connected components of pages that share at least three keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.operators.components import connected_components
from manchete.operators.relational import count_by, find_outlier_keys, skew_join
from manchete.sources.scratch import stage

MIN_SHARED_KEYWORDS = 3

# Each distinct version of a page adds up to five keywords. Above this limit, enumerating triples is too expensive.
MAX_KEYWORDS_FOR_TRIPLES = 30


def _find_edges_by_triples(page_keywords: DataFrame) -> DataFrame:
    """Connect pages that share three keywords by linking each to the smallest page ID with the same keyword triple."""
    triples = page_keywords.groupBy("page").agg(
        F.sort_array(F.collect_list("keyword")).alias("rest")
    )
    keyword_cols = [f"keyword_{i}" for i in range(MIN_SHARED_KEYWORDS)]
    for col_name in keyword_cols:
        triples = triples.select("*", F.posexplode("rest").alias("at", col_name))
        triples = triples.withColumn(
            "rest", F.slice("rest", F.col("at") + 2, F.size("rest"))
        ).drop("at")
    triples = triples.drop("rest")
    min_pages = triples.groupBy(*keyword_cols).agg(
        F.min("page").alias("other"), F.count("*").alias("pages")
    )
    return skew_join(
        triples, min_pages.filter(F.col("pages") > 1), keyword_cols
    ).select("page", "other")


def _find_edges_by_overlap_count(
    outlier_page_keywords: DataFrame, page_keywords: DataFrame
) -> DataFrame:
    """Find edges for the few pages with too many keywords for triples, by counting shared keywords per page pair."""
    matches = skew_join(
        page_keywords, outlier_page_keywords.toDF("other", "keyword"), "keyword"
    )
    return (
        count_by(matches, ["page", "other"], "shared")
        .filter(F.col("shared") >= MIN_SHARED_KEYWORDS)
        .drop("shared")
    )


def cluster_stories(keywords: DataFrame) -> DataFrame:
    """Cluster on `keywords` and return each `page` with its `story` (the cluster's smallest page ID) and `story_size`."""
    exploded = stage(
        keywords.select(
            "page", F.explode_outer("keywords").alias("keyword")
        ).distinct(),
        "keywords",
    )
    page_keywords = exploded.filter(F.col("keyword").isNotNull())
    outlier_pages = find_outlier_keys(
        page_keywords, ["page"], fewest=MAX_KEYWORDS_FOR_TRIPLES + 1
    )
    edges = _find_edges_by_triples(
        skew_join(page_keywords, outlier_pages, "page", "left_anti")
    ).union(
        _find_edges_by_overlap_count(
            skew_join(page_keywords, outlier_pages, "page", "left_semi"), page_keywords
        )
    )
    roots = connected_components(edges).toDF("page", "root")
    pages = exploded.select("page").distinct().join(roots, "page", "left")
    stories = pages.select("page", F.coalesce("root", "page").alias("story"))
    non_root_counts = count_by(roots, [F.col("root").alias("story")], "followers")
    with_counts = skew_join(stories, non_root_counts, "story", "left").fillna(
        0, ["followers"]
    )
    return with_counts.select(
        "page", "story", (F.col("followers") + 1).alias("story_size")
    )
