"""Connect all 64-bit fingerprints within a Hamming radius using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions, with thresholds of at least -1 that sum to `radius - m + 1`. Any two fingerprints
within the radius are then within the threshold of at least one partition. For each fingerprint, the search picks the
thresholds with the fewest expected candidates, probes every value within them, and verifies the candidates.

When all partitions have hot buckets, as with many near duplicates, it is cheaper to probe every full 64-bit value
within the radius. This bounds both the work per fingerprint and the bucket size regardless of skew. The estimates
affect only performance: every choice of thresholds finds every edge.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from manchete.llm.arrays import hash_uint64, concat_ranges, slice_by_size
from manchete.llm.tasks import Columns, map_batches, broadcast_model, rebatch_by_bucket
from manchete.operators.blocks import sum_over_partitions

FINGERPRINT_BITS = 64

_CELL_BITS = 16
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 16
_ROWS_PER_BATCH = 1 << 20


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, flips) for flips in range(threshold + 1))


def _enumerate_hamming_ball(partition: list[int], threshold: int) -> np.ndarray:
    """Return all XOR masks that flip at most `threshold` of the partition's bits."""
    flipped = (
        bits
        for flips in range(threshold + 1)
        for bits in combinations(partition, flips)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in flipped], np.uint64)


def choose_partition_count(num_fingerprints: int, radius: int) -> int:
    """Return the lowest-cost bit partition count for uniform fingerprints. Larger inputs favor wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        num_probes = sum(
            _hamming_ball_size(width, len(units) - 1)
            for units in np.array_split(range(radius + 1), num_partitions)
        )
        return (
            num_partitions + num_probes
        ) * _PROBE_COST + num_probes * num_fingerprints / 2**width

    return min(range(1, radius + 2), key=estimate_cost)


def group_correlated_bits(
    correlations: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Partition the bits evenly, greedily adding the bit most correlated with those already in the partition.

    This concentrates skew in a few partitions, which fingerprints in hot buckets can then skip.
    """
    abs_correlations = np.abs(correlations)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for slots in np.array_split(range(FINGERPRINT_BITS), num_partitions):
        partition: list[int] = []
        for _ in slots:
            partition.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, partition or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(partition)
    return partitions


def _compute_cell_ids(bits: np.ndarray, partition: list[int]) -> np.ndarray:
    """XOR-fold a partition's bits into a 16-bit cell ID, so flipping one input bit flips one bit of the ID."""
    return np.bitwise_xor.reduce(
        bits[:, partition] << np.arange(len(partition)) % _CELL_BITS, axis=1
    )


def compute_histograms(
    fingerprints: np.ndarray, partitions: list[list[int]]
) -> np.ndarray:
    """Count the fingerprints per cell for each partition."""
    bits = _bits(fingerprints)
    return np.stack(
        [
            np.bincount(_compute_cell_ids(bits, partition), minlength=1 << _CELL_BITS)
            for partition in partitions
        ]
    )


def _build_cost_table(histogram: np.ndarray, width: int, radius: int) -> np.ndarray:
    """Estimate the cost of probing and candidate verification, indexed by threshold and cell."""
    total = histogram.sum()
    cells = np.arange(len(histogram))
    # Many values share a cell. Attribute any count beyond random variation to the probed value.
    mean = total / 2 ** min(width, _CELL_BITS)
    cost_by_distance = np.zeros((radius + 1, len(histogram)))
    cost_by_distance[0] = (
        _PROBE_COST
        + total / 2**width
        + np.maximum(0, histogram - mean - 4 * math.sqrt(mean))
    )
    for bit in range(width):
        cost_by_distance[1:] += cost_by_distance[:-1, cells ^ 1 << bit % _CELL_BITS]
    return cost_by_distance.cumsum(axis=0)


class SearchPlan:
    """Bit partitions and their estimated costs. The full fingerprint is appended as the last partition."""

    def __init__(
        self, partitions: list[list[int]], histograms: np.ndarray, radius: int
    ):
        self.partitions = [*partitions, list(range(FINGERPRINT_BITS))]
        self._radius = radius
        self._tables = [
            _build_cost_table(histogram, len(bits), radius)
            for histogram, bits in zip(histograms, partitions)
        ]
        self._whole_cost = _PROBE_COST * _hamming_ball_size(FINGERPRINT_BITS, radius)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return estimated costs indexed by partition, threshold (starting at 0) and fingerprint."""
        bits = _bits(fingerprints)
        return np.stack(
            [
                table[:, _compute_cell_ids(bits, partition)]
                for table, partition in zip(self._tables, self.partitions)
            ]
        )

    def thresholds(self, costs: np.ndarray) -> np.ndarray:
        """Find the lowest-cost thresholds per partition and fingerprint using dynamic programming.

        A threshold of t uses t + 1 units, and the full budget of `radius + 1` units must be allocated.
        """
        budget = self._radius + 1
        fingerprint_idx = np.arange(costs.shape[2])
        min_costs = np.full((budget + 1, len(fingerprint_idx)), np.inf)
        min_costs[0], choices = 0, []
        for partition_costs in costs:
            options = np.full((budget + 1, *min_costs.shape), np.inf)
            options[0] = min_costs
            for allocated in range(1, budget + 1):
                options[allocated, allocated:] = (
                    min_costs[:-allocated] + partition_costs[allocated - 1]
                )
            min_costs = options.min(axis=0)
            choices.append(options.argmin(axis=0))
        use_all_bits = min_costs[budget] > self._whole_cost
        remaining = np.where(use_all_bits, 0, budget)
        allocated = [np.where(use_all_bits, budget, 0)]
        for choice in reversed(choices):
            allocated.append(choice[remaining, fingerprint_idx])
            remaining = remaining - allocated[-1]
        return np.stack(allocated[::-1]) - 1

    def rows(self, fingerprints: np.ndarray) -> Iterator[Columns]:
        """Yield index entries and probes for the fingerprints, keyed by bucket."""
        costs, fingerprints = self.costs(fingerprints), fingerprints.view(np.uint64)
        # A bucket that alone costs more than the full 64-bit Hamming ball is never probed, so it needs no entries.
        is_reachable = [*(costs[:, 0] <= self._whole_cost), slice(None)]
        for partition_idx, (partition, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(costs))
        ):
            mask = np.uint64(sum(1 << bit for bit in partition))
            probe_groups = [
                (fingerprints[thresholds == t], t, True)
                for t in np.unique(thresholds)
                if t >= 0
            ]
            for members, threshold, is_probe in [
                (fingerprints[is_reachable[partition_idx]], 0, False),
                *probe_groups,
            ]:
                flip_masks = _enumerate_hamming_ball(partition, threshold)
                for batch_slice in slice_by_size(
                    np.full(len(members), len(flip_masks)), _ROWS_PER_BATCH
                ):
                    buckets = hash_uint64(
                        ((members[batch_slice, None] ^ flip_masks) & mask).ravel()
                    ) + np.uint64(partition_idx)
                    yield {
                        "bucket": buckets.view(np.int64),
                        "fingerprint": np.repeat(
                            members[batch_slice], len(flip_masks)
                        ).view(np.int64),
                        "is_probe": np.full(len(buckets), is_probe),
                    }


def _reduce_to_spanning_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Reduce edges to a forest that links each fingerprint to the smallest one in its connected component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"left": nodes[non_roots], "right": nodes[roots[non_roots]]}


def _verify(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in rebatch_by_bucket(batches):
        buckets, fingerprints, is_probe = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        probes = fingerprints[is_probe]
        entries = fingerprints[~is_probe]
        starts = np.searchsorted(buckets[~is_probe], buckets[is_probe])
        counts = (
            np.searchsorted(buckets[~is_probe], buckets[is_probe], "right") - starts
        )
        for probe_slice in slice_by_size(counts, _ROWS_PER_BATCH):
            left = np.repeat(probes[probe_slice], counts[probe_slice])
            right = entries[concat_ranges(starts[probe_slice], counts[probe_slice])]
            is_edge = (left > right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= radius
            )
            yield _reduce_to_spanning_edges(left[is_edge], right[is_edge])


def _build_search_plan(
    fingerprints_df: DataFrame, radius: int, num_partitions: int | None
) -> SearchPlan:
    num_tasks = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    num_fingerprints = fingerprints_df.count()

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = _bits(batch[0].to_numpy()).astype(np.float64)
        return bits.T @ bits

    joint_probs = sum_over_partitions(
        fingerprints_df,
        num_tasks,
        count_cooccurrences,
        (FINGERPRINT_BITS, FINGERPRINT_BITS),
    ) / max(num_fingerprints, 1)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(covariances.diagonal() + 1e-12)
    correlations = covariances / np.outer(std_devs, std_devs)
    partitions = group_correlated_bits(
        correlations, num_partitions or choose_partition_count(num_fingerprints, radius)
    )
    shape = len(partitions), 1 << _CELL_BITS
    histograms = sum_over_partitions(
        fingerprints_df,
        num_tasks,
        lambda batch: compute_histograms(batch[0].to_numpy(), partitions),
        shape,
    )
    return SearchPlan(partitions, histograms, radius)


def find_edges_within_radius(
    fingerprints_df: DataFrame, radius: int, num_partitions: int | None = None
) -> DataFrame:
    """Return (`left`, `right`) edges that connect any two fingerprints within `radius`, directly or transitively.

    `fingerprints_df` must have a single column of distinct fingerprints. The connected components are exact, but
    not every matching pair is returned: each task reduces its pairs to a forest.
    """
    if (
        not 0 <= radius < FINGERPRINT_BITS
        or not 1 <= (num_partitions or 1) <= FINGERPRINT_BITS
    ):
        raise ValueError(
            "The radius must be from 0 to 63, and the partitions from 1 to 64"
        )
    plan = broadcast_model(
        fingerprints_df.sparkSession,
        _build_search_plan(fingerprints_df, radius, num_partitions),
    )

    def index_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from plan.value.rows(batch[0].to_numpy())

    entries_df = map_batches(
        fingerprints_df,
        index_and_probe,
        "bucket long, fingerprint long, is_probe boolean",
    )
    # Sort deterministically so that a retried task produces the same forest.
    entries_df = entries_df.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return map_batches(entries_df, partial(_verify, radius), "left long, right long")
