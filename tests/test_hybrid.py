"""Test the hybrid feed for exact results under its learned weights and for ranking quality on held-out reads."""

from collections import defaultdict
from copy import copy

import pytest
from manchete.models.hybrid import HybridModel, _first_reads
from manchete.operators import blocks, dense_index
from manchete.plans import training
from manchete.plans.portal import Portal
from tests.support import (
    connect_duckdb,
    run_reference_query,
    compute_ranking_metrics,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def portal(spark, sample_dir, tmp_path_factory):
    return Portal(spark, sample_dir, str(tmp_path_factory.mktemp("hybrid")))


@pytest.fixture(scope="module")
def model(portal):
    return portal.hybrid_model()


def test_hybrid_model_beats_popularity_baseline_on_held_out_reads(
    spark, portal, model, sample_dir
):
    assert min(model.weights.values()) > 0
    visits = model.content.with_last_pool_read(
        portal.page_views.select("user_id").distinct(), portal.page_views
    )
    recommendations = defaultdict(list)
    for row in model.recommend(visits).orderBy("rank").collect():
        recommendations[row.user_id].append(row.page)
    reported = (
        training.evaluate_hybrid_feed(spark, sample_dir, portal.work_dir)
        .toPandas()
        .set_index("user_type")
    )
    for baseline in run_reference_query(
        sample_dir, "evaluate_popular_baseline"
    ).to_pylist():
        metrics = compute_ranking_metrics(
            sample_dir, baseline["user_type"], recommendations.get
        )
        assert metrics["hit_rate"] > baseline["hit_rate"]
        assert reported.loc[baseline["user_type"]].to_dict() == pytest.approx(metrics)


def test_training_seeds_are_point_in_time_correct(portal, sample_dir):
    query = """
        SELECT user_id, page, (
            SELECT earlier.page FROM read_events earlier
            WHERE earlier.user_id = first.user_id AND earlier.page IS NOT NULL
                AND earlier.read_at < first.read_at AND earlier.received_at < first.read_at
            ORDER BY earlier.read_at DESC, earlier.event_id DESC LIMIT 1
        )
        FROM (SELECT user_id, page, min(read_at) AS read_at FROM read_events GROUP BY ALL) first
        WHERE user_id IS NOT NULL AND page IS NOT NULL AND read_at IS NOT NULL ORDER BY ALL
    """
    with connect_duckdb(sample_dir) as connection:
        assert (
            collect_sorted_tuples(_first_reads(portal.events))
            == connection.sql(query).fetchall()
        )


def test_saved_hybrid_model_requires_matching_component_versions(portal, model):
    assert (
        HybridModel.find(portal.models.hybrid, model.engagement, model.content).weights
        == model.weights
    )
    retrained = copy(model.content)
    retrained.version += 1
    assert HybridModel.find(portal.models.hybrid, model.engagement, retrained) is None


def test_hybrid_model_above_broadcast_limit_uses_stored_index(
    portal, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 128 << 10)
    HybridModel.train(
        portal.page_views, portal.events, str(tmp_path), model.engagement, model.content
    )
    monkeypatch.delattr(dense_index, "_lay_out")
    loaded = HybridModel.find(str(tmp_path), model.engagement, model.content)
    loaded.weights = model.weights
    assert loaded.index.is_stored and loaded.index.has_bins
    visits = model.content.with_last_pool_read(
        portal.page_views.select("user_id").distinct(), portal.page_views
    )
    actual, expected = (
        collect_sorted_tuples(
            hybrid.recommend(visits).select("user_id", "rank", "page")
        )
        for hybrid in (loaded, model)
    )
    assert actual == expected
