"""Find related articles across the catalogue by exact cosine similarity of their full bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.catalogue.keywords import with_body_id
from manchete.functions.scores import score_sort_order
from manchete.operators.ranking import first_per_key, top_k
from manchete.operators.relational import (
    broadcast_if_small,
    find_outlier_keys,
    skew_join,
)
from manchete.operators.sparse_tiles import nearest_in_tiles
from manchete.operators.tfidf import StopWords, Vocabulary
from manchete.sources.scratch import stage
from manchete.sources.tables import repartition_if_small


def _get_min_body_per_page(
    articles: DataFrame, duplicate_pages: DataFrame
) -> DataFrame:
    """Return the lexicographically smallest non-null `body` per `page`. Only `duplicate_pages` need sorting."""
    bodies = articles.select("page", "body").dropna()
    deduplicated = first_per_key(
        skew_join(bodies, duplicate_pages, "page", "left_semi"), ["page"], ["body"]
    )
    return skew_join(bodies, duplicate_pages, "page", "left_anti").union(deduplicated)


def find_related_by_body(
    articles: DataFrame,
    vocabulary: Vocabulary,
    stop_words: StopWords,
    k: int = 5,
    threshold: float = 0.3,
) -> DataFrame:
    """Return up to `k` other pages per `seed` page with a `score` of at least `threshold`, and their `rank`.

    Each page uses its lexicographically smallest body. Pages with identical bodies are searched once, with the
    smallest page ID as the canonical page (`leader`). If duplicate bodies and pages are few enough to broadcast,
    all other bodies are vectorized and packed without a shuffle, and their vectors are stored only once.
    """
    duplicate_pages = find_outlier_keys(articles, ["page"], fewest=2)
    pages = with_body_id(_get_min_body_per_page(articles, duplicate_pages))
    duplicate_bodies = (
        pages.groupBy("body_id")
        .agg(F.min("page").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    duplicate_bodies = broadcast_if_small(stage(duplicate_bodies, "shared-bodies"))
    page_to_canonical = stage(
        skew_join(pages, duplicate_bodies, "body_id").select("page", "leader"), "copies"
    )
    canonical_pages = broadcast_if_small(
        page_to_canonical.filter("page = leader").select("page")
    )
    non_canonical_pages = broadcast_if_small(
        page_to_canonical.filter("page <> leader").select("page")
    )

    def vectorize(bodies: DataFrame) -> DataFrame:
        return vocabulary.unit_vectors(
            bodies.select(F.col("page").alias("leader"), "body"), "body", stop_words
        )

    distinct_bodies = skew_join(
        _get_min_body_per_page(repartition_if_small(articles, gain=2), duplicate_pages),
        non_canonical_pages,
        "page",
        "left_anti",
    )
    neighbours = nearest_in_tiles(
        vectorize(distinct_bodies),
        "leader",
        "term",
        "tfidf",
        k,
        threshold,
        grouped=True,
    ).drop("rank")
    self_matches = (
        vectorize(skew_join(pages, canonical_pages, "page", "left_semi"))
        .select("leader")
        .distinct()
    )
    matches = neighbours.union(self_matches.select("leader", "leader", F.lit(1.0)))

    # Keeping `k + 1` pages per body and per seed is enough, because only the seed itself is filtered out later.
    top_pages_per_body = broadcast_if_small(
        top_k(page_to_canonical, ["leader"], ["page"], k + 1).drop("rank")
    )
    matches = (
        skew_join(matches, top_pages_per_body, "leader", "left")
        .withColumn("page", F.coalesce("page", "leader"))
        .drop("leader")
    )
    candidates = stage(
        top_k(matches, ["seed"], score_sort_order("score", "page"), k + 1), "lists"
    )
    unique_body_matches = skew_join(
        candidates, canonical_pages.toDF("seed"), "seed", "left_anti"
    ).filter(F.col("rank") <= k)
    duplicate_body_matches = (
        skew_join(candidates, canonical_pages.toDF("seed"), "seed", "left_semi")
        .withColumnRenamed("seed", "leader")
        .drop("rank")
    )
    duplicate_body_matches = (
        skew_join(
            page_to_canonical.withColumnRenamed("page", "seed"),
            duplicate_body_matches,
            "leader",
        )
        .filter("seed <> page")
        .drop("leader")
    )
    return unique_body_matches.unionByName(
        top_k(duplicate_body_matches, ["seed"], score_sort_order("score", "page"), k)
    ).select("seed", "rank", "page", "score")
