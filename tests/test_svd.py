"""Tests for the distributed truncated SVD, using NumPy's dense SVD as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from manchete.operators import blocks, slices, sparse_parts, svd_basis
from manchete.operators.sparse_parts import PartitionedMatrix
from manchete.operators.svd import NotConverged, truncated_svd
from tests.support import as_matrix, physical_plan


def compute_svd(spark, matrix, rank, num_partitions=3, **options):
    rows, columns = np.nonzero(np.vstack([np.ones(matrix.shape[1]), matrix[1:]]))
    entries_df = spark.createDataFrame(
        pa.table({"r": rows, "c": columns, "v": matrix[rows, columns]})
    )
    model = truncated_svd(
        entries_df.repartition(num_partitions), "r", "c", "v", rank, **options
    )
    assert model.loadings.columns == ["c", "factors"]
    loadings = as_matrix(model.loadings, "c")[1]
    np.testing.assert_allclose(
        as_matrix(model.projections, "r")[1],
        matrix[np.unique(rows)] @ loadings,
        atol=1e-9,
    )
    return np.array(model.singular_values), loadings


def assert_valid_svd(matrix, singular_values, loadings, rank, rtol):
    expected_values = np.linalg.svd(matrix, compute_uv=False)[:rank]
    expected_values = expected_values[expected_values > 1e-6 * expected_values[0]]
    np.testing.assert_allclose(singular_values, expected_values, rtol=rtol)
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ loadings, axis=0), expected_values, rtol=rtol
    )
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(len(expected_values)), atol=1e-9
    )


def random_sparse_matrix(num_rows, num_cols, density=0.03, seed=1):
    rng = np.random.default_rng(seed)
    return rng.random((num_rows, num_cols)) * (
        rng.random((num_rows, num_cols)) < density
    )


def matrix_with_singular_values(singular_values, num_rows=90, num_cols=70):
    rng = np.random.default_rng(2)
    left, right = (
        np.linalg.qr(rng.normal(size=(dim, len(singular_values))))[0]
        for dim in (num_rows, num_cols)
    )
    return left * singular_values @ right.T


def matrix_with_outlier():
    matrix = random_sparse_matrix(300, 400)
    matrix[7, 9] = 3e5
    return matrix


MATRICES = {
    "flat spectrum": random_sparse_matrix(900, 800, 0.01),
    "one huge cell": matrix_with_outlier(),
    "rank three": matrix_with_singular_values([5.0, 2.0, 1.0]),
    "values down to the negligible": matrix_with_singular_values(
        [1.0, 1e-2, 1e-4, 1e-5, 1e-7, 1e-9]
    ),
    "tiny numbers": random_sparse_matrix(60, 80, 0.2) * 1e-30,
    "fewer columns than components": random_sparse_matrix(50, 4, 0.5),
    "one row": random_sparse_matrix(1, 90, 0.5),
    "one cell": np.array([[-2.0]]),
    "equal values": np.diag([3.0] * 4 + [1.0] * 200),
    "one value above a plateau": np.diag([1.2] + [1.0] * 1500),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_match_numpy(spark, name):
    assert_valid_svd(
        MATRICES[name],
        *compute_svd(spark, MATRICES[name], 10, tolerance=1e-4),
        10,
        1e-4
    )


def test_default_tolerance_is_within_one_percent(spark):
    matrix = MATRICES["flat spectrum"]
    assert_valid_svd(matrix, *compute_svd(spark, matrix, 50), 50, 0.01)


@pytest.mark.parametrize(
    "block_bytes", [blocks.BLOCK_BYTES, 800], ids=["broadcast", "distributed"]
)
def test_zero_matrix_preserves_columns_and_has_no_components(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    singular_values, loadings = compute_svd(spark, np.zeros((3, 5)), 4)
    assert len(singular_values) == 0 and loadings.shape == (5, 0)


def test_raises_not_converged_when_max_passes_is_too_low(spark):
    with pytest.raises(NotConverged, match="did not converge"):
        compute_svd(spark, MATRICES["flat spectrum"], 10, tolerance=1e-6, max_passes=2)


def test_loadings_for_repeated_singular_values_are_stable_under_rounding_error(spark):
    matrix = np.diag([4.0, 3.0] + [2.0] * 15 + list(np.linspace(0.01, 0.5, 300)))
    perturbed = matrix * (
        1 + 2e-16 * np.random.default_rng(3).integers(-1, 2, matrix.shape)
    )
    np.testing.assert_allclose(
        compute_svd(spark, matrix, 8)[1],
        compute_svd(spark, perturbed, 8, 5)[1],
        atol=1e-7,
    )


def test_cache_eviction_between_passes_does_not_change_loadings(spark, monkeypatch):
    matrix = random_sparse_matrix(200, 300)
    expected = compute_svd(spark, matrix, 4)
    original_append_image = svd_basis.BroadcastBasis.append_image

    def append_image_with_cache_eviction(basis, first):
        spark.catalog.clearCache()
        original_append_image(basis, first)

    monkeypatch.setattr(
        svd_basis.BroadcastBasis, "append_image", append_image_with_cache_eviction
    )
    np.testing.assert_allclose(compute_svd(spark, matrix, 4)[1], expected[1], atol=1e-9)


def test_partial_sums_too_large_to_collect_are_aggregated_on_executors(
    spark, monkeypatch
):
    monkeypatch.setattr(svd_basis, "MOST_CELLS_PER_PART", 40)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 64 << 10)
    matrix = random_sparse_matrix(200, 300)
    assert_valid_svd(matrix, *compute_svd(spark, matrix, 4), 4, 0.01)


def test_distributed_basis_matches_broadcast_basis(spark, monkeypatch):
    matrix = random_sparse_matrix(200, 300)
    matrix[0], matrix[:, 0] = 0.3, 0.4
    broadcast_svd = compute_svd(spark, matrix, 4, tolerance=1e-4)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8 << 10)
    distributed_svd = compute_svd(spark, matrix, 4, tolerance=1e-4)
    assert_valid_svd(matrix, *distributed_svd, 4, 1e-4)
    np.testing.assert_allclose(distributed_svd[1], broadcast_svd[1], atol=1e-8)


def test_distributed_basis_handles_low_rank_matrix(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8 << 10)
    matrix = MATRICES["rank three"]
    assert_valid_svd(matrix, *compute_svd(spark, matrix, 10), 10, 1e-8)


def test_distributed_pass_does_not_reshuffle_matrix(spark, monkeypatch):
    def spy_gram_times(matrix, *args):
        product_df = original_gram_times(matrix, *args)
        plans.append(physical_plan(product_df).split("InMemoryTableScan")[0])
        return product_df

    plans = []
    original_gram_times = PartitionedMatrix.gram_times
    monkeypatch.setattr(PartitionedMatrix, "gram_times", spy_gram_times)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 32 << 10)
    compute_svd(spark, random_sparse_matrix(20, 300), 4)
    assert plans and not any(
        "Exchange" in plan.split("FlatMapCoGroupsInArrow")[1] for plan in plans
    )


def test_distributed_pass_stores_only_new_blocks_and_tolerates_cache_eviction(
    spark, monkeypatch
):
    def store_with_cache_eviction(basis, block, block_index, end):
        block_widths.append(
            end - (basis._blocks[block_index - 1].end if block_index else 0)
        )
        if len(block_widths) == 4:
            spark.catalog.clearCache()
        original_store(basis, block, block_index, end)

    matrix = random_sparse_matrix(80, 300)
    block_widths = []
    original_store = svd_basis.DistributedBasis._store
    broadcast_svd = compute_svd(spark, matrix, 4)
    monkeypatch.setattr(svd_basis.DistributedBasis, "_store", store_with_cache_eviction)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 32 << 10)
    np.testing.assert_allclose(
        compute_svd(spark, matrix, 4)[1], broadcast_svd[1], atol=1e-8
    )
    assert len(block_widths) > 4 and max(block_widths) == block_widths[0]


@pytest.mark.parametrize(
    "block_bytes", [blocks.BLOCK_BYTES, 64 << 10], ids=["broadcast", "distributed"]
)
def test_warm_start_finds_new_component(spark, monkeypatch, block_bytes):
    old_matrix = random_sparse_matrix(400, 500)
    new_matrix = np.block(
        [
            [old_matrix, np.zeros((400, 20))],
            [np.zeros((20, 500)), np.full((20, 20), 0.3)],
        ]
    )
    loadings = np.linalg.svd(old_matrix, full_matrices=False).Vh[:4].T
    warm_start_df = spark.createDataFrame(
        pa.table({"c": np.arange(500), "factors": blocks.to_vectors(loadings)})
    )
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    assert_valid_svd(
        new_matrix, *compute_svd(spark, new_matrix, 4, start=warm_start_df), 4, 0.01
    )


def test_warm_start_converges_in_fewer_passes(spark):
    matrix = MATRICES["flat spectrum"]
    loadings = np.linalg.svd(matrix[:-1], full_matrices=False).Vh[:10].T
    warm_start_df = spark.createDataFrame(
        pa.table({"c": np.arange(800), "factors": blocks.to_vectors(loadings)})
    )
    assert_valid_svd(
        matrix,
        *compute_svd(spark, matrix, 10, max_passes=3, start=warm_start_df),
        10,
        0.01
    )
    with pytest.raises(NotConverged):
        compute_svd(spark, matrix, 10, max_passes=3)


def test_hot_columns_are_not_shuffled_and_communities_are_colocated(spark, monkeypatch):
    def spy_gram_times(matrix, *args):
        if not column_counts:
            column_counts.append(
                sum(len(request.places) // 4 for request in matrix.requests.collect())
            )
            column_counts.append(
                sum(
                    len(partition.numbers) // 8 for partition in matrix.packed.collect()
                )
            )
        return original_gram_times(matrix, *args)

    communities = np.kron(
        np.diag(np.linspace(1, 2, 12)), random_sparse_matrix(60, 40, 0.2)
    )
    matrix = np.random.default_rng(4).permutation(
        np.hstack([random_sparse_matrix(720, 100, 0.2), communities])
    )
    broadcast_svd = compute_svd(spark, matrix, 2)
    column_counts = []
    original_gram_times = PartitionedMatrix.gram_times
    monkeypatch.setattr(PartitionedMatrix, "gram_times", spy_gram_times)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 110 * 22 * 8)
    np.testing.assert_allclose(
        compute_svd(spark, matrix, 2)[1], broadcast_svd[1], atol=1e-8
    )
    num_partitions = np.count_nonzero(communities) // 220
    random_baseline = sum(
        np.count_nonzero(matrix[i::num_partitions, 100:].any(axis=0))
        for i in range(num_partitions)
    )
    assert (
        column_counts[0] < random_baseline / 2.5
        and column_counts[0] < column_counts[1] - 90 * num_partitions
    )


def test_hot_column_sums_are_preaggregated_per_task(spark, monkeypatch):
    def spy_add_up(partial_sums_df, *args):
        if not column_counts:
            column_counts.extend(
                len(row.places) // 4 for row in partial_sums_df.collect()
            )
        return original_add_up(partial_sums_df, *args)

    num_cores = spark.sparkContext.defaultParallelism
    matrix = np.pad(
        matrix_with_singular_values([5.0, 2.0], 60 * num_cores, 20), ((0, 0), (0, 30))
    )
    broadcast_svd = compute_svd(spark, matrix, 2)
    column_counts = []
    original_add_up = slices.add_up
    monkeypatch.setattr(slices, "add_up", spy_add_up)
    monkeypatch.setattr(sparse_parts, "MOST_CELLS_PER_PART", 200)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 40 * 22 * 8)
    np.testing.assert_allclose(
        compute_svd(spark, matrix, 2)[1], broadcast_svd[1], atol=1e-8
    )
    # Each core processes six matrix partitions, each containing the 20 hot columns.
    # The first row has explicit entries for all 50 columns and is aggregated separately.
    assert 20 <= sum(column_counts) - 50 <= 20 * num_cores


def test_distributed_pass_does_not_accumulate_sort_buffers_per_task(spark, monkeypatch):
    def spy_sum(df, *args):
        calls.append(
            (physical_plan(df).split("InMemoryTableScan")[0], df.rdd.getNumPartitions())
        )
        return original_sum(df, *args)

    session = spark.newSession()
    calls = []
    original_sum = blocks.sum_over_partitions
    session.conf.set("spark.sql.shuffle.partitions", 200)
    monkeypatch.setattr(blocks, "sum_over_partitions", spy_sum)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8 << 10)
    matrix = MATRICES["rank three"]
    assert_valid_svd(matrix, *compute_svd(session, matrix, 3), 3, 1e-8)
    assert any("SortMergeJoin" in plan for plan, _ in calls) and not any(
        "Sort [" in plan for plan, _ in calls
    )
    assert max(num_partitions for _, num_partitions in calls) <= max(
        4, spark.sparkContext.defaultParallelism
    )
