"""Test persisted models against dense SVD and provide brute-force references for their recommendations."""

import json

import numpy as np
import pytest
from manchete.plans import training
from manchete.session import run_concurrently
from tests.support import (
    as_matrix,
    assert_same_rows,
    reference_top_k,
    connect_duckdb,
    to_dense_matrix,
    run_reference_query,
)


class TrainedModels:
    """Engagement and content models trained on a data directory, with reference scores computed in NumPy."""

    def __init__(self, spark, data_dir, work_dir):
        self.data_dir, self.work_dir = data_dir, work_dir
        self.engagement, self.content = run_concurrently(
            spark,
            lambda: training.train_engagement_model(
                spark, data_dir, work_dir
            ).toArrow(),
            lambda: training.train_content_model(spark, data_dir, work_dir)
            .toArrow()
            .sort_by("page"),
        )
        self.readers, self.pages, self.matrix = to_dense_matrix(
            self.sql("interaction_matrix"), "user_id", "page", "weight"
        )
        self.loadings = as_matrix(self.engagement, "page")[1]
        projected = self.matrix @ self.loadings
        self.means = projected.mean(axis=0)
        self.deviations = projected.std(axis=0)
        self.points = (projected - self.means) / self.deviations
        self.reader_scores = {
            reader: dict(zip(self.pages, row))
            for reader, row in zip(self.readers, self.points @ self.loadings.T)
        }
        self.pool, self.factors = as_matrix(self.content, "page")
        self.copies = dict(zip(self.pool, self.content["copies"].to_pylist()))
        self.page_scores = {
            seed: dict(zip(self.pool, row))
            for seed, row in zip(self.pool, self.factors @ self.factors.T)
        }

    def sql(self, name):
        return run_reference_query(self.data_dir, name)

    def rows(self, query):
        with connect_duckdb(self.data_dir) as connection:
            return connection.sql(query).fetchall()

    def for_reader(self, reader, k=5, excluded_pages=()):
        scores = self.reader_scores[reader]
        return reference_top_k(
            {page: scores[page] for page in scores if page not in excluded_pages}, k
        )

    def for_seed(self, seed, k=5):
        return reference_top_k(
            {
                page: score
                for page, score in self.page_scores[seed].items()
                if page != seed
            },
            k,
        )

    def answers(self, endpoint):
        """Map each request ID for the endpoint to (reader or seed page, ranked list), or None if rejected."""
        responses = {}
        query = f"SELECT request_id, user_id, page, coalesce(top_n, 5) FROM feed_requests WHERE endpoint = '{endpoint}'"
        for request_id, reader, page, top_n in self.rows(query):
            if top_n < 1 or (endpoint == "user" and reader not in self.reader_scores):
                responses[request_id] = None
            elif endpoint == "user":
                responses[request_id] = reader, self.for_reader(reader, top_n)
            else:
                seed = page if page in self.copies else self.pool[0]
                responses[request_id] = seed, self.for_seed(seed, top_n)
        return responses

    def details(self):
        rows = self.rows(
            "SELECT DISTINCT ON (page) page, url, title, body FROM articles ORDER BY ALL"
        )
        return {
            row[0]: dict(zip(["id", "url", "title", "conteudo"], row)) for row in rows
        }


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def trained(spark, request, tmp_path_factory):
    return TrainedModels(
        spark,
        request.getfixturevalue(request.param),
        str(tmp_path_factory.mktemp("models")),
    )


def assert_near_optimal_projection(matrix, projected, rank):
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:rank]
    np.testing.assert_allclose(
        np.linalg.norm(projected, axis=0),
        singular_values[singular_values > 1e-6 * singular_values[0]],
        rtol=0.01,
    )


def test_engagement_model_matches_truncated_svd(trained):
    assert sorted(trained.engagement["page"].to_pylist()) == trained.pages
    rank = trained.loadings.shape[1]
    np.testing.assert_allclose(
        trained.loadings.T @ trained.loadings, np.eye(rank), atol=1e-9
    )
    assert_near_optimal_projection(
        trained.matrix, trained.matrix @ trained.loadings, 20
    )


def test_content_model_weights_pages_by_pool_frequency(trained):
    entries = trained.sql("content_tfidf")
    pages, _, matrix = to_dense_matrix(entries, "page", "term", "tfidf")
    assert trained.copies == dict(
        zip(entries["page"].to_pylist(), entries["copies"].to_pylist())
    )
    copies = [trained.copies[page] for page in pages]
    assert_near_optimal_projection(
        np.repeat(matrix, copies, axis=0),
        np.repeat(trained.factors, copies, axis=0),
        100,
    )
    assert np.linalg.norm(trained.factors, axis=1).max() <= 1 + 1e-9


def test_training_is_deterministic(spark, trained):
    engagement_df, content_df = run_concurrently(
        spark,
        lambda: training.train_engagement_model(spark, trained.data_dir),
        lambda: training.train_content_model(spark, trained.data_dir),
    )
    assert_same_rows(engagement_df, trained.engagement, 1e-7)
    assert_same_rows(content_df, trained.content, 1e-7)


def test_spectrum_matches_exact_singular_values(spark, trained):
    actual = (
        training.engagement_spectrum(spark, trained.data_dir)
        .toPandas()
        .sort_values("component")
    )
    expected = np.linalg.svd(trained.matrix, compute_uv=False)[:20]
    expected = expected[expected > 1e-6 * expected[0]]
    assert actual.component.tolist() == list(range(1, len(expected) + 1))
    np.testing.assert_allclose(actual.singular_value, expected, rtol=1e-5)
    np.testing.assert_allclose(
        actual.energy_share,
        np.cumsum(expected**2) / np.sum(trained.matrix**2),
        rtol=1e-5,
    )
