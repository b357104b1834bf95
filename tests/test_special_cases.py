"""Test edge cases that typical data does not exercise."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from manchete.catalogue import related
from manchete.catalogue.keywords import fit_vocabulary
from manchete.catalogue.stories import cluster_stories
from manchete.models import segments
from manchete.models.engagement import EngagementModel
from manchete.models.implicit import recommend_with_implicit_als
from manchete.models.served import ModelFolders
from manchete.plans.recommending import approx_reader_recommendations
from tests.support import (
    as_matrix,
    assert_ranked_lists,
    reference_top_k,
    collect_sorted_tuples,
)

READS_SCHEMA = (
    "user_id string, page string, time_on_page double, scroll_percentage double"
)


def test_story_clustering_is_exact_for_pages_with_many_keywords(spark):
    version_rows = [
        ("wide", [f"w{start + offset}" for offset in range(5)])
        for start in range(0, 500, 5)
    ]
    other_rows = [
        ("a", ["w1", "w250", "w499", "x", "y"]),
        ("b", ["w499", "x", "y"]),
        ("two_shared", ["w1", "w2", "z"]),
        ("without", []),
        *[("wider", [f"v{i}", f"w{i % 3}"]) for i in range(40)],
    ]
    stories_df = cluster_stories(
        spark.createDataFrame(
            version_rows + other_rows, "page string, keywords array<string>"
        )
    )
    assert collect_sorted_tuples(stories_df) == [
        ("a", "a", 4),
        ("b", "a", 4),
        ("two_shared", "two_shared", 1),
        ("wide", "a", 4),
        ("wider", "a", 4),
        ("without", "without", 1),
    ]


def test_related_by_body_finds_rare_pairs_sharing_only_low_weight_terms(spark):
    def build_body(page: int) -> str:
        unique_terms = [f"own{page}_{i}" for i in range(12 if page < 10 else 3)]
        return " ".join(
            [
                "news",
                *unique_terms,
                *(f"pair{page // 2}_{i}" for i in range(25 if page < 10 else 0)),
            ]
        )

    df = spark.createDataFrame(
        [(f"p{page}", build_body(page)) for page in range(20_010)],
        "page string, body string",
    )
    actual_df = related.find_related_by_body(
        df, fit_vocabulary(df, stop_words=[]).staged(), stop_words=[]
    )
    assert collect_sorted_tuples(actual_df.select("seed", "page")) == [
        (f"p{page}", f"p{page ^ 1}") for page in range(10)
    ]


def test_recommends_niche_pages_to_niche_readers_despite_low_norm_loadings(
    spark, tmp_path
):
    popular_reads = [
        (f"u{reader}", f"lead{reader % 12}", 1.0 + reader % 7, 50.0)
        for reader in range(3000)
    ]
    niche_reads = [
        (f"few{reader}", f"niche{page}", 5.0 + page / 400, 90.0)
        for reader in range(3)
        for page in range(400)
    ]
    model = EngagementModel.train(
        spark.createDataFrame(popular_reads + niche_reads, READS_SCHEMA),
        ModelFolders(str(tmp_path)).engagement,
    )
    (readers, factors), (pages, loadings) = as_matrix(
        model.readers, "user_id"
    ), as_matrix(model.loadings, "page")
    scores = zip(readers, factors @ loadings.T)
    expected = {
        reader: reference_top_k(dict(zip(pages, row)), 5) for reader, row in scores
    }
    assert all(
        np.linalg.norm(loadings[pages.index(page)]) < 0.1
        for page, _ in expected["few0"]
    )
    assert_ranked_lists(
        approx_reader_recommendations(spark, str(tmp_path), str(tmp_path)),
        "user_id",
        "page",
        expected,
    )


def test_zero_matrix_yields_recommendations_ordered_by_page(spark, tmp_path):
    reads_df = spark.createDataFrame(
        [("ana", "b", 0.0, 50.0), ("rui", "a", None, 50.0)], READS_SCHEMA
    )
    model = EngagementModel.train(reads_df, str(tmp_path))
    expected = [
        (reader, rank, page, 0.0)
        for reader in ("ana", "rui")
        for rank, page in ((1, "a"), (2, "b"))
    ]
    assert collect_sorted_tuples(model.loadings) == [("a", []), ("b", [])]
    assert (
        collect_sorted_tuples(model.recommend())
        == collect_sorted_tuples(recommend_with_implicit_als(model.matrix))
        == expected
    )
    assert collect_sorted_tuples(
        segments.segment_readers(model.readers, model.rank)
    ) == [("ana", 1, 0.0), ("rui", 1, 0.0)]


@pytest.fixture
def three_points(spark):
    rows = [(f"u{i}", [float(i % 3) ** 2, 1.0]) for i in range(7)]
    return spark.createDataFrame(rows, "user_id string, factors array<double>")


def test_segment_count_is_capped_by_distinct_reader_vectors(three_points):
    actual = collect_sorted_tuples(segments.segment_readers(three_points, 2))
    assert actual == [(f"u{i}", i % 3 + 1, pytest.approx(0.0)) for i in range(7)]


def test_empty_clusters_are_reseeded_with_farthest_points(three_points):
    filled_df = segments._fill_empty_clusters(
        three_points.withColumn("cluster", F.lit(1)), 2, 4
    )
    assert (
        filled_df.select("cluster").distinct().count()
        == filled_df.select("cluster", "factors").distinct().count()
        == 3
    )
