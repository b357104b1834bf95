"""Test jobs on precomputed embeddings against brute force, including invalid vectors and mixed dimensions."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from manchete.plans import embeddings
from tests.support import assert_ranked_lists, reference_top_k, collect_sorted_tuples


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stored(data_dir):
    return {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def usable(stored):
    return {
        vec_id: np.array(vector)
        for vec_id, vector in stored.items()
        if vector
        and all(element is not None and math.isfinite(element) for element in vector)
    }


@pytest.fixture(scope="module")
def scores(usable):
    return {
        seed_id: {
            vec_id: float(seed_vec @ vec)
            for vec_id, vec in usable.items()
            if vec_id != seed_id and len(vec) == len(seed_vec)
        }
        for seed_id, seed_vec in usable.items()
    }


def test_standardize_factors_returns_z_scores(spark, data_dir, usable):
    expected = {}
    for position in range(max(map(len, usable.values()))):
        elements = {
            vec_id: vector[position]
            for vec_id, vector in usable.items()
            if len(vector) > position
        }
        mean, stddev = (
            np.mean(list(elements.values())),
            np.std(list(elements.values())) or 1.0,
        )
        expected |= {
            (vec_id, position + 1): (element - mean) / stddev
            for vec_id, element in elements.items()
        }
    actual = collect_sorted_tuples(embeddings.standardize_factors(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(expected)
    np.testing.assert_allclose(
        [row[2] for row in actual], [expected[row[:2]] for row in actual], atol=1e-9
    )


def test_pairwise_similarity_finds_all_pairs_meeting_threshold(spark, data_dir, scores):
    actual = collect_sorted_tuples(embeddings.pairwise_similarity(spark, data_dir))
    expected = sorted(
        (a, b)
        for a in scores
        for b, score in scores[a].items()
        if a < b and round(score, 9) >= 0.3
    )
    assert [row[:2] for row in actual] == expected
    np.testing.assert_allclose(
        [row[2] for row in actual], [scores[a][b] for a, b in expected]
    )


def test_neighbours_are_top_k_vectors_of_same_dimension(spark, data_dir, scores):
    expected = {
        seed_id: reference_top_k(candidates, 5)
        for seed_id, candidates in scores.items()
    }
    assert_ranked_lists(
        embeddings.factor_neighbours(spark, data_dir), "seed_id", "vec_id", expected
    )


def test_lookup_neighbours_uses_stored_pairs_for_every_vector(
    spark, data_dir, stored, scores
):
    expected = []
    for seed_id in sorted(stored):
        neighbours = {
            vec_id: score
            for vec_id, score in scores.get(seed_id, {}).items()
            if round(score, 9) >= 0.3
        }
        expected.append(
            (
                seed_id,
                len(neighbours),
                [vec_id for vec_id, _ in reference_top_k(neighbours, 5)] or None,
            )
        )
    assert (
        collect_sorted_tuples(embeddings.lookup_neighbours(spark, data_dir)) == expected
    )
