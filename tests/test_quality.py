"""Test model predictions and approximate results against held-out reads, exact results and simple baselines."""

from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from manchete.plans import catalogue, recommending, reports, training
from manchete.plans.sql import build_query
from tests.support import (
    connect_duckdb,
    to_dense_matrix,
    run_reference_query,
    compute_ranking_metrics,
    submit_concurrently,
)

CASES = [
    (catalogue.approx_similar_bodies, "large_dir"),
    (catalogue.approx_similar_bodies, "messy_dir"),
    (catalogue.predict_section_group, "large_dir"),
    (catalogue.predict_section_group, "messy_dir"),
    (recommending.implicit_feedback_recommender, "large_dir"),
    (recommending.implicit_feedback_recommender, "sample_dir"),
    (recommending.implicit_feedback_recommender, "messy_dir"),
    (training.tune_engagement_model, "sample_dir"),
    *[
        (job, dir_fixture)
        for job in (
            reports.approx_article_readers,
            reports.approx_engagement_quantiles,
            reports.approx_heavy_articles,
        )
        for dir_fixture in ("large_dir", "messy_dir")
    ],
]


@pytest.fixture(scope="module")
def result(spark, request):
    cases = [(job, request.getfixturevalue(dir_fixture)) for job, dir_fixture in CASES]
    for futures in submit_concurrently(
        {case: partial(case[0], spark, case[1]) for case in cases}
    ):
        yield lambda job, data_dir, futures=futures: futures[job, data_dir].result()


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_query(data_dir, query, **tables):
    with connect_duckdb(data_dir) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).fetchall()


def validate_ranked_lists(table, key_col):
    """Assert that pages are unique and ranks are contiguous and ordered by score; return the ranked pages per key."""
    rows_by_key = defaultdict(list)
    for row in table.sort_by(
        [(key_col, "ascending"), ("rank", "ascending")]
    ).to_pylist():
        rows_by_key[row[key_col]].append(row)
    for rows in rows_by_key.values():
        assert [row["rank"] for row in rows] == list(
            range(1, len({row["page"] for row in rows}) + 1)
        )
        assert rows == sorted(
            rows, key=lambda row: (-round(row["score"], 9), row["page"])
        )
    return {key: [row["page"] for row in rows] for key, rows in rows_by_key.items()}


def test_similar_bodies_have_exact_scores_and_full_recall(result, data_dir):
    actual = result(catalogue.approx_similar_bodies, data_dir)
    query = f"""
        WITH cells AS (SELECT page, term, tfidf FROM ({build_query("body_tfidf")}) WHERE copy_no = 1)
        SELECT list(page), list(tfidf) FROM cells GROUP BY term
    """
    postings = run_query(data_dir, query)
    page_to_index = {
        page: i
        for i, page in enumerate({page for pages, _ in postings for page in pages})
    }
    scores = np.zeros((len(page_to_index), len(page_to_index)))
    for pages, weights in postings:
        indices = [page_to_index[page] for page in pages]
        scores[np.ix_(indices, indices)] += np.outer(weights, weights)
    np.fill_diagonal(scores, 0.0)
    top_scores = np.sort(scores, axis=1)[:, -5:]
    cutoff_scores = np.where(top_scores >= 0.3, top_scores, np.inf).min(axis=1)

    assert max(map(len, validate_ranked_lists(actual, "seed").values())) <= 5
    seeds, pages = (
        [page_to_index[page] for page in actual[name].to_pylist()]
        for name in ("seed", "page")
    )
    np.testing.assert_allclose(actual["score"], scores[seeds, pages], atol=1e-9)
    assert scores[seeds, pages].min() >= 0.3
    assert np.sum(scores[seeds, pages] >= cutoff_scores[seeds] - 1e-9) == np.sum(
        top_scores >= 0.3
    )


def test_predicts_group_for_every_ungrouped_page_from_body_only(result, data_dir):
    query = f"SELECT DISTINCT ON (page) page, section, section_group, body FROM ({build_query('labelled_articles')})"
    pages = {
        row[0]: row[1:]
        for row in run_query(data_dir, f"{query} ORDER BY page, url, title, body")
    }
    actual = result(catalogue.predict_section_group, data_dir).to_pylist()
    assert sorted(row["page"] for row in actual) == sorted(
        page for page in pages if pages[page][1] == "Outro"
    )
    trained_groups = {group for _, group, _ in pages.values()} - {"Outro"}
    prediction_by_body = {}
    for row in actual:
        section, _, body = pages[row["page"]]
        prediction = row["predicted_group"], row["confidence"]
        assert (
            row["section"] == section
            and prediction[0] in trained_groups
            and 0 < prediction[1] <= 1
        )
        assert prediction_by_body.setdefault(body, prediction) == prediction


def test_predicted_groups_beat_majority_baseline_on_extended_taxonomy(
    result, large_dir
):
    query = f"""
        SELECT avg((predicted_group = section_group)::INT), avg((section_group = 'Estados')::INT)
        FROM proposed JOIN ({build_query("first_rules")}) USING (section) WHERE taxonomy = 'extended'
    """
    [(accuracy, baseline)] = run_query(
        large_dir, query, proposed=result(catalogue.predict_section_group, large_dir)
    )
    assert accuracy > 2 * baseline


def test_implicit_feedback_recommends_five_pages_per_reader(result, data_dir):
    actual = result(recommending.implicit_feedback_recommender, data_dir)
    matrix = run_reference_query(data_dir, "interaction_matrix")
    rankings = validate_ranked_lists(actual, "user_id")
    assert set(rankings) == set(matrix["user_id"].to_pylist()) and {
        len(pages) for pages in rankings.values()
    } == {5}
    assert set(actual["page"].to_pylist()) <= set(matrix["page"].to_pylist())
    assert np.isfinite(actual["score"]).all()


@pytest.mark.parametrize(
    ("folder", "margin"), [("large_dir", 1.3), ("sample_dir", 1.0)]
)
def test_implicit_feedback_beats_popularity_baseline(result, request, folder, margin):
    data_dir = request.getfixturevalue(folder)
    rankings = validate_ranked_lists(
        result(recommending.implicit_feedback_recommender, data_dir), "user_id"
    )
    baseline = (
        run_reference_query(data_dir, "evaluate_popular_baseline")
        .sort_by("user_type")["hit_rate"][0]
        .as_py()
    )
    assert (
        compute_ranking_metrics(data_dir, "Logged", rankings.get)["hit_rate"]
        > margin * baseline
    )


def test_tuning_metrics_match_exact_svd(result, sample_dir):
    actual = result(training.tune_engagement_model, sample_dir).to_pylist()
    assert sorted((row["k"], row["time_percent"]) for row in actual) == [
        (k, percent) for k in (20, 50, 100) for percent in (25, 50, 75)
    ]
    best = min(
        actual, key=lambda row: (-row["hit_rate"], row["k"], row["time_percent"])
    )
    for row in actual:
        time_weight = row["time_percent"] / 100
        query = build_query("interaction_matrix").replace(
            "0.5 * time", f"{time_weight} * time"
        )
        with connect_duckdb(sample_dir) as connection:
            entries = connection.sql(
                query.replace("0.5 * scroll", f"{1 - time_weight} * scroll")
            ).to_arrow_table()
        readers, pages, matrix = to_dense_matrix(entries, "user_id", "page", "weight")
        loadings = np.linalg.svd(matrix, full_matrices=False).Vh[: row["k"]].T
        projected = matrix @ loadings
        scores = (
            (projected - projected.mean(axis=0)) / projected.std(axis=0) @ loadings.T
        )
        rankings = dict(
            zip(readers, np.array(pages)[np.argsort(-scores)[:, :5]].tolist())
        )
        expected = compute_ranking_metrics(sample_dir, "Logged", rankings.get)
        assert (row["reader_count"], row["best"]) == (
            expected["reader_count"],
            row is best,
        )
        assert row["hit_rate"] == pytest.approx(expected["hit_rate"], abs=0.02)


def test_approx_distinct_reader_counts_are_within_tolerance(result, data_dir):
    query = f"""
        SELECT page, count(DISTINCT user_id)
        FROM (SELECT page, user_id FROM read_events UNION SELECT page, user_id FROM ({build_query("unpack_histories")}))
        WHERE page IS NOT NULL AND user_id IS NOT NULL GROUP BY page
    """
    actual = dict(
        row.values()
        for row in result(reports.approx_article_readers, data_dir).to_pylist()
    )
    assert actual == pytest.approx(dict(run_query(data_dir, query)), rel=0.04)


def test_finds_all_heavy_hitters_with_exact_counts(result, data_dir):
    query = f"SELECT page, count(*) FROM ({build_query('unpack_histories')}) WHERE page <> '' GROUP BY page"
    exact_counts = dict(run_query(data_dir, query))
    total = sum(exact_counts.values())
    actual = dict(
        row.values()
        for row in result(reports.approx_heavy_articles, data_dir).to_pylist()
    )
    assert actual == {
        page: read_count
        for page, read_count in exact_counts.items()
        if read_count >= total / 1000
    }
