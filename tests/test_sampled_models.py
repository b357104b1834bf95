"""Test models trained on the 2% sample against dense SVD of the persisted sample."""

from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from manchete.plans import reading, recommending, training
from tests.support import (
    assert_ranked_lists,
    reference_top_k,
    content_weights,
    engagement_weights,
    run_reference_query,
    compute_ranking_metrics,
    reader_scores,
    submit_concurrently,
)

JOBS = [
    reading.stage_training_samples,
    recommending.recommend_from_sample,
    recommending.similar_from_sample,
    training.evaluate_sampled_models,
]


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    for futures in submit_concurrently(
        {job: partial(job, spark, sample_dir) for job in JOBS}
    ):
        yield lambda job, futures=futures: futures[job].result().to_pandas()


def to_ranked_lists(ranked_pdf, key_col: str) -> dict[str, list[str]]:
    return ranked_pdf.sort_values("rank").groupby(key_col).page.agg(list).to_dict()


def test_recommendations_match_reference_on_sampled_reads(result):
    reads = result(reading.stage_training_samples).query("user_type == 'Logged'")
    scores = reader_scores(engagement_weights(reads))
    expected = {reader: reference_top_k(row, 5) for reader, row in scores.iterrows()}
    assert_ranked_lists(
        pa.table(result(recommending.recommend_from_sample)),
        "user_id",
        "page",
        expected,
    )


def test_related_articles_match_reference_on_sampled_candidate_pool(result, sample_dir):
    reads = result(reading.stage_training_samples).query("user_type == 'Non-Logged'")
    assert len(reads) < 100, "so every read with clicks is among the most clicked"
    is_recent = reads.issued >= reads.issued.max() - timedelta(days=30)
    copies = (
        reads[is_recent | reads.number_of_clicks.notna()]
        .drop(columns="pos")
        .drop_duplicates()
        .page.value_counts()
    )
    weights = content_weights(
        run_reference_query(sample_dir, "content_text")
        .to_pandas()
        .groupby("page")
        .content.min(),
        copies,
    )
    factors = (
        weights
        @ np.linalg.svd(np.repeat(weights, copies, axis=0), full_matrices=False)
        .Vh[:100]
        .T
    )
    expected = {
        seed: reference_top_k(row.drop(seed), 5)
        for seed, row in (factors @ factors.T).iterrows()
    }
    assert_ranked_lists(
        pa.table(result(recommending.similar_from_sample)), "seed", "page", expected
    )


def test_sampled_models_are_evaluated_on_all_training_readers(result, sample_dir):
    pages_by_reader = to_ranked_lists(
        result(recommending.recommend_from_sample), "user_id"
    )
    pages_by_seed = to_ranked_lists(result(recommending.similar_from_sample), "seed")
    reads = (
        run_reference_query(sample_dir, "prepare_interactions")
        .to_pandas()
        .query("user_type == 'Non-Logged'")
    )
    sorted_reads = reads[reads.page.isin(pages_by_seed)].sort_values(
        ["pos", "page"], ascending=[True, False]
    )
    seed_by_reader = dict(zip(sorted_reads.user_id, sorted_reads.page))
    recommenders = {
        "Logged": lambda reader: pages_by_reader.get(reader, []),
        "Non-Logged": lambda reader: pages_by_seed[
            seed_by_reader.get(reader, min(pages_by_seed))
        ],
    }
    actual = (
        result(training.evaluate_sampled_models).set_index("user_type").to_dict("index")
    )
    for user_type, recommend in recommenders.items():
        assert actual[user_type] == pytest.approx(
            compute_ranking_metrics(sample_dir, user_type, recommend)
        )
