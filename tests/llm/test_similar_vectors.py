"""Test near-duplicate vector clustering against a brute-force all-pairs comparison."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from manchete.llm import jobs, multi_index, similar_vectors
from manchete.llm.multi_index import MultiIndex, normalize_rows
from manchete.llm.similar_vectors import with_vector_groups
from manchete.operators.blocks import to_vectors
from tests.llm.corpora import sorted_tuples, read_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def random_unit_vectors(count: int, dim: int = 32, seed: int = 0) -> np.ndarray:
    return normalize_rows(np.random.default_rng(seed).normal(size=(count, dim)))


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, seed: int = 1
) -> np.ndarray:
    """Rotate each unit vector so that it has exactly the given cosine similarity to the original."""
    orthogonal = random_unit_vectors(*unit_vectors.shape, seed + 100)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def groups(spark, matrix: np.ndarray, **kwargs) -> tuple[np.ndarray, np.ndarray]:
    table = pa.table(
        {"vec_id": np.arange(len(matrix)), "embedding": to_vectors(matrix)}
    )
    result = (
        with_vector_groups(spark.createDataFrame(table).repartition(3), **kwargs)
        .toArrow()
        .sort_by("vec_id")
    )
    n_links, components, is_kept = (
        result[name].to_numpy() for name in ("n_links", "component_id", "kept")
    )
    assert (is_kept == (components == np.arange(len(matrix)))).all()
    return n_links, components


def reference_similarity_clusters(
    matrix: np.ndarray, threshold: float = 0.9
) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = normalize_rows(matrix.astype(float))
    left, right = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
    components = np.arange(len(matrix))
    while (components[left] != components[right]).any():
        np.minimum.at(components, left, components[right])
    return np.bincount(left) - 1, components


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts pairwise cosine similarity computations."""
    pair_count = spark.sparkContext.accumulator(0)
    original_cosines = similar_vectors._cosines

    def spy_cosines(left, right):
        pair_count.add(len(left) * len(right))
        return original_cosines(left, right)

    monkeypatch.setattr(similar_vectors, "_cosines", spy_cosines)
    return pair_count


def test_traversal_visits_cells_in_distance_order():
    unit_vectors = random_unit_vectors(300, 9)
    index = MultiIndex.fit(unit_vectors, 64 * 100, 0.9)
    centroids = np.array(
        [[*left, *right] for left in index.first for right in index.second]
    )
    nearest_cells = np.argsort(
        ((unit_vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1
    )
    assert (
        index.grid == 100 and (index.cells(unit_vectors) == nearest_cells[:, 0]).all()
    )
    for probes in (1, 7, 100, 500):
        assert (index.traverse(unit_vectors, probes) == nearest_cells[:, :probes]).all()
    assert (
        index.probes_to_reach(unit_vectors[0], nearest_cells[0]) == np.arange(1, 101)
    ).all()


def test_routing_batch_size_shrinks_with_probe_count(spark, monkeypatch):
    def checked_visits(index, unit_vectors, assigned_cells, probes):
        assert len(unit_vectors) * probes < 100 + probes
        return original_visits(index, unit_vectors, assigned_cells, probes)

    original_visits = MultiIndex.visits
    monkeypatch.setattr(
        similar_vectors,
        "MultiIndex",
        type("Bounded", (MultiIndex,), {"visits": checked_visits}),
    )
    monkeypatch.setattr(similar_vectors, "_VISITS_PER_STEP", 100)
    matrix = np.vstack(
        [random_unit_vectors(200), rotate_to_cosine(random_unit_vectors(200), 0.92)]
    )
    np.testing.assert_array_equal(
        groups(spark, matrix, recall=1), reference_similarity_clusters(matrix)
    )


def test_recalls_near_threshold_links_without_comparing_all_pairs(
    spark, monkeypatch, compared
):
    monkeypatch.setattr(multi_index, "VECTORS_PER_CELL", 4)
    base = random_unit_vectors(2000, 64)
    matrix = np.vstack(
        [base, rotate_to_cosine(base, 0.901), rotate_to_cosine(base, 0.899, seed=2)]
    ).astype(np.float32)
    actual_links = groups(spark, matrix)[0]
    expected_links = reference_similarity_clusters(matrix)[0]
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.96 * expected_links.sum()
    assert compared.value < 0.15 * len(matrix) ** 2 / 2


@pytest.mark.parametrize("tile_bytes", [similar_vectors.TILE_BYTES, 24 << 10])
def test_full_recall_is_exact_for_duplicates_dense_clusters_and_chains(
    spark, monkeypatch, tile_bytes
):
    monkeypatch.setattr(similar_vectors, "TILE_BYTES", tile_bytes)
    base = random_unit_vectors(300)
    angles = np.linspace(0, 3, 9)[:, None]
    dense_clusters = [
        rotate_to_cosine(np.tile(base[0], (150, 1)), cosine, seed)
        for seed, cosine in enumerate((0.995, 0.95, 0.88))
    ]
    adjacent_cluster = rotate_to_cosine(
        np.tile(rotate_to_cosine(base[:1], 0.9, seed=7), (120, 1)), 0.99, seed=8
    )
    chain = np.cos(angles) * base[1] + np.sin(angles) * rotate_to_cosine(base[1:2], 0.0)
    matrix = np.random.default_rng(3).permutation(
        np.vstack(
            [base, base[:40], 3 * base[:9], *dense_clusters, adjacent_cluster, chain]
        )
    )
    np.testing.assert_array_equal(
        groups(spark, matrix, recall=1), reference_similarity_clusters(matrix)
    )


def test_large_near_duplicate_clusters_skip_pairwise_comparison(spark, compared):
    base = random_unit_vectors(3000)
    matrix = np.vstack(
        [
            rotate_to_cosine(np.tile(base[0], (3000, 1)), 0.99),
            np.tile(base[1], (3000, 1)),
            base[2:],
        ]
    )
    n_links, components = groups(spark, matrix)
    assert (n_links[:6000] == 2999).all() and not n_links[6000:].any()
    assert (components[:6000] == np.repeat([0, 3000], 3000)).all()
    assert compared.value < 3000**2 / 2


def test_dense_clusters_missed_by_sampling_are_counted_exactly_within_cells(
    spark, monkeypatch, compared
):
    def fit_without_dense_clusters(*args):
        index = MultiIndex.fit(*args)
        return replace(
            index,
            first=coarse_index.first,
            second=coarse_index.second,
            crowds=index.crowds[:0],
        )

    base = random_unit_vectors(300)
    coarse_index = MultiIndex.fit(base, len(base), 0.9)
    monkeypatch.setattr(
        similar_vectors, "MultiIndex", SimpleNamespace(fit=fit_without_dense_clusters)
    )
    cluster_specs = [
        (base[0], 2000, 0.995),
        (rotate_to_cosine(base[:1], 0.6), 1000, 0.99),
        (base[0], 100, 0.905),
        (base[0], 50, 0.97),
    ]
    dense_clusters = [
        rotate_to_cosine(np.tile(centroid, (size, 1)), cosine, seed)
        for seed, (centroid, size, cosine) in enumerate(cluster_specs, 5)
    ]
    matrix = np.random.default_rng(3).permutation(
        np.vstack([base, *dense_clusters, dense_clusters[0][:200]])
    )
    np.testing.assert_array_equal(
        groups(spark, matrix, recall=1), reference_similarity_clusters(matrix)
    )
    assert compared.value < len(matrix) ** 2 / 2 / 3


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    singletons = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [3.0, None, 1.0, 0.0],
        [nan, 1.0, 0.0],
        [inf, 1.0, 0.0],
    ] * 2 + [[3.0, 1.0]]
    expected = [
        (20 + i, vector, 0, 20 + i, True) for i, vector in enumerate(singletons)
    ] + [
        (5, [3.0, 1.0, 0.0], 3, -4, False),
        (5, [3.0, 1.0, 0.0], 3, -4, False),
        (None, [3 * 2.0**900, 2.0**900, 0.0], 3, -4, False),
        (-4, [3 * 2.0**-900, 0.0, 2.0**-900], 3, -4, True),
        (5, [0.0, 0.0, -1.0], 0, 5, True),
        (None, [0.0, -1.0, 0.0], 0, None, False),
        (None, None, 0, None, False),
        (7, [2.0], 1, 7, True),
        (8, [0.5], 1, 7, False),
        (9, [-1.0], 0, 9, True),
    ]
    input_df = with_conflicting_columns(
        spark.createDataFrame([row[:2] for row in expected], SCHEMA),
        "kept",
        "node",
        "identity",
    )
    result_df = with_vector_groups(input_df)
    assert sorted(result_df.columns) == sorted(
        [*input_df.columns, "n_links", "component_id"]
    )
    actual = result_df.select(
        "vec_id", "n_links", "component_id", "kept", "node"
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (row[0], *row[2:], "own") for row in expected
    )


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert with_vector_groups(empty_df).count() == 0
    with pytest.raises(ValueError, match="above 0"):
        with_vector_groups(empty_df, threshold=0)


def test_job_meets_recall_target_on_sample(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    result = (
        jobs.group_similar_vectors(spark, sample_dir, threshold=0.35)
        .toArrow()
        .sort_by("vec_id")
    )
    assert result.column_names == ["vec_id", "n_links", "component_id", "kept"]
    actual_links = result["n_links"].to_numpy()
    expected_links = reference_similarity_clusters(
        np.array([row[1] for row in rows]), 0.35
    )[0]
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.95 * expected_links.sum() > 0
