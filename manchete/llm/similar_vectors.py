"""Cluster near-duplicate embeddings: link vectors whose cosine similarity meets a threshold, then find components.

Identical vectors collapse into one `node` with a count of `copies`. Each node is assigned to one cell of a `MultiIndex`
and probes as many of its nearest cells as the target recall requires. Neighbouring cells are packed into bins, and a
node is shuffled once to each bin it probes. A task verifies one tile: a bounded `lane` of queries against a bounded
`shard` of a bin. It returns per-node link counts and a spanning forest rather than pairs, so its output is no larger
than its input.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.llm.arrays import lengths_to_offsets, run_start_mask, slice_by_size
from manchete.llm.documents import hidden_name
from manchete.llm.multi_index import MultiIndex, normalize_rows, split_by_dense_clusters
from manchete.llm.tasks import Columns, map_batches, broadcast_model
from manchete.operators.blocks import to_matrix
from manchete.operators.components import connected_components
from manchete.operators.relational import count_by, skew_join, union_all
from manchete.sources.scratch import stage

log = logging.getLogger(__name__)

# Row and byte limits for the sample used to fit the index. All vectors are still indexed and searched.
SAMPLE_ROWS = 32_768
SAMPLE_BYTES = 64 << 20
# Number of sampled vectors compared against all others to measure recall.
MEASURED_ROWS = 512
# Total size of the vectors on each side of a tile.
TILE_BYTES = 16 << 20

_TRIAL_ROWS = 4096
_MIN_TILE_SIZE = 512
_ROWS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 1 << 20
_VISITS_PER_STEP = 1 << 21
_LINKS_SCHEMA = "node long, links long, joined long"


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to doubles, scaling each by a power of two to keep its square in range without rounding."""
    matrix = to_matrix(column, width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _iter_normalized_batches(
    batches: Iterator[pa.RecordBatch], width: int, probes: int = 1
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded batches of nodes with their unit vectors. The batch size shrinks as `probes` grows."""
    for batch in filter(len, batches):
        for chunk in pa.table(batch).to_batches(
            min(_ROWS_PER_BATCH, math.ceil(_VISITS_PER_STEP / probes))
        ):
            yield chunk, normalize_rows(_matrix(chunk["vector"], width))


def _schema_with_field(nodes: DataFrame, field: str) -> str:
    return ", ".join([*map(" ".join, nodes.dtypes), field])


def _sample_unit_vectors(nodes: DataFrame, count: int, width: int) -> np.ndarray:
    size = max(1, min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * width)))
    # Oversample slightly so that the limit determines the sample without sorting the whole table.
    sampled = nodes.filter(
        F.col("identity.high") / 2.0**64 + 0.5 <= (1.1 * size + 40) / count
    )
    return normalize_rows(
        _matrix(
            sampled.orderBy("identity")
            .limit(size)
            .select("vector")
            .toArrow()["vector"],
            width,
        )
    )


def _place(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Add the index `cell` that each node is assigned to."""
    index_bc = broadcast_model(nodes.sparkSession, index)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, unit_vectors in _iter_normalized_batches(
            batches, index_bc.value.width
        ):
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "cell": index_bc.value.cells(unit_vectors),
            }

    return map_batches(nodes, assign_cells, _schema_with_field(nodes, "cell int"))


def _min_probes_for_recall(links_by_probes: np.ndarray, recall: float) -> int:
    """Return the minimum number of probes that achieves `recall`."""
    return int(
        np.searchsorted(np.cumsum(links_by_probes), recall * links_by_probes.sum())
    )


def _choose_probe_count(
    indexed_nodes: DataFrame, index: MultiIndex, sample: np.ndarray, recall: float
) -> int:
    """Choose a probe count that achieves `recall` on both a sample's true links and borderline links."""
    if recall >= 1:
        return index.grid
    sample = sample[-_TRIAL_ROWS:]
    model_bc = broadcast_model(
        indexed_nodes.sparkSession,
        (index, sample[index.cells(sample) < index.grid][:MEASURED_ROWS]),
    )

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_index, queries = model_bc.value
        query_cells = local_index.cells(queries)
        for batch, unit_vectors in _iter_normalized_batches(batches, local_index.width):
            cells = batch["cell"].to_numpy()
            cosines = queries @ unit_vectors.T
            is_linked = (
                (cosines >= math.cos(local_index.angle))
                & (cosines < 1 - 1e-12)
                & (cells >= query_cells[:, None])
            )
            for query_idx in np.flatnonzero(is_linked.any(axis=1)):
                target_cells, link_counts = np.unique(
                    cells[is_linked[query_idx]], return_counts=True
                )
                yield {
                    "probes": local_index.probes_to_reach(
                        queries[query_idx], target_cells
                    ),
                    "links": link_counts,
                }

    probe_stats = map_batches(
        indexed_nodes.filter(F.col("cell") < index.grid),
        count_true_links,
        "probes long, links long",
    )
    required_probes, link_counts = (
        column.to_numpy()
        for column in probe_stats.groupBy("probes").sum("links").toArrow().columns
    )
    true_links = np.bincount(required_probes, link_counts)
    borderline_links = np.bincount(index.probes_at_the_limit(sample))
    probes = max(
        1,
        _min_probes_for_recall(true_links, recall),
        _min_probes_for_recall(borderline_links, recall),
    )
    n_found = true_links[: probes + 1].sum()
    log.info(
        "Visiting %d of %d cells finds %d of %d sampled links",
        probes,
        index.grid,
        n_found,
        link_counts.sum(),
    )
    return probes


def _assign_cells_to_bins(
    indexed_nodes: DataFrame, index: MultiIndex, tile_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's bin and each bin's node count. The index bounds the number of cells collected."""
    cells, sizes = (
        column.to_numpy()
        for column in count_by(indexed_nodes, ["cell"], "size").toArrow().columns
    )
    sizes = np.bincount(cells, sizes, index.grid + len(index.crowds)).astype(np.int64)
    bin_starts = [bin_slice.start for bin_slice in slice_by_size(sizes, tile_size)]
    return np.searchsorted(
        bin_starts, np.arange(len(sizes)), "right"
    ) - 1, np.add.reduceat(sizes, bin_starts)


def _route_to_bins(
    indexed_nodes: DataFrame, index: MultiIndex, bins: np.ndarray, probes: int
) -> DataFrame:
    """Add each node's own `bin` and its `visits`, which list the `cells` to probe in each bin."""
    model_bc = broadcast_model(indexed_nodes.sparkSession, (index, bins))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_index, cell_to_bin = model_bc.value
        for batch, unit_vectors in _iter_normalized_batches(
            batches, local_index.width, probes
        ):
            node_cells = batch["cell"].to_numpy()
            rows, cells = local_index.visits(unit_vectors, node_cells, probes)
            run_starts = np.flatnonzero(
                run_start_mask(rows) | run_start_mask(cell_to_bin[cells])
            )
            cells_by_bin = pa.ListArray.from_arrays(
                np.append(run_starts, len(cells)), cells
            )
            probe_fields = {
                "bin": cell_to_bin[cells[run_starts]],
                "cells": cells_by_bin,
            }
            offsets = np.searchsorted(rows[run_starts], np.arange(len(batch) + 1))
            probe_lists = pa.ListArray.from_arrays(
                offsets, pa.record_batch(probe_fields).to_struct_array()
            )
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "bin": cell_to_bin[node_cells],
                "visits": probe_lists,
            }

    return map_batches(
        indexed_nodes,
        route,
        _schema_with_field(
            indexed_nodes,
            "bin long, visits array<struct<bin: long, cells: array<int>>>",
        ),
    )


class _UnionFind:
    """Disjoint sets with bulk unions from an adjacency matrix."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        roots = self._parents[members]
        while ((parents := self._parents[roots]) != roots).any():
            roots = self._parents[members] = parents
        return roots

    def join(self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray) -> None:
        """Merge linked sets. Each member follows one cross-set link per round, so the pairs are never enumerated."""
        while (
            adjacency := adjacency
            & ((left := self.roots(left))[:, None] != (right := self.roots(right)))
        ).any():
            rows = adjacency.any(axis=1)
            columns = adjacency.any(axis=0)
            sources = np.append(left[rows], right[columns])
            targets = np.append(
                right[adjacency.argmax(axis=1)[rows]],
                left[adjacency.argmax(axis=0)[columns]],
            )
            np.minimum.at(
                self._parents,
                np.maximum(sources, targets),
                np.minimum(sources, targets),
            )


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_products = np.outer(
        np.einsum("ij,ij->i", left, left), np.einsum("ij,ij->i", right, right)
    )
    return left @ right.T / np.sqrt(squared_norm_products)


def _cogroup_by_cell(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each cell with the row indices of its queries and candidates. `candidates` must be sorted by cell."""
    probed_cells = queries["cells"].combine_chunks()
    candidate_cells = candidates["cell"].to_numpy()
    order = np.argsort(probed_cells.flatten().to_numpy())
    cells = probed_cells.flatten().to_numpy()[order]
    query_idx = probed_cells.value_parent_indices().to_numpy()[order]
    for cell in np.intersect1d(cells, candidate_cells):
        bounds = [cell, cell + 1]
        yield cell, query_idx[slice(*np.searchsorted(cells, bounds))], np.arange(
            *np.searchsorted(candidate_cells, bounds)
        )


class _LinkCounter:
    """Link counts for a tile's nodes, numbered in order. A query links only to candidates above its lower bound."""

    def __init__(self, copies: np.ndarray):
        self._copies = copies
        self.links = np.zeros(len(copies), np.int64)
        self.forest = _UnionFind(len(copies))

    def add(
        self,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        candidates: np.ndarray,
        is_similar: np.ndarray,
    ) -> None:
        """Count the pairs marked in the `is_similar` matrix."""
        has_match = is_similar.any(axis=1)
        queries = queries[has_match]
        adjacency = is_similar[has_match] & (lower_bounds[has_match, None] < candidates)
        self.links[queries] += adjacency @ self._copies[candidates]
        self.links[candidates] += self._copies[queries] @ adjacency
        self.forest.join(queries, candidates, adjacency)

    def add_all(
        self, queries: np.ndarray, lower_bounds: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Count all query-candidate pairs using prefix sums. `candidates` must be in ascending order."""
        starts = np.searchsorted(candidates, lower_bounds, "right")
        prefix_sums = lengths_to_offsets(self._copies[candidates])
        deltas = np.zeros(len(candidates) + 1, np.int64)
        np.add.at(deltas, starts, self._copies[queries])
        self.links[queries] += prefix_sums[-1] - prefix_sums[starts]
        self.links[candidates] += np.cumsum(deltas[:-1])
        linked_nodes = np.append(
            queries[starts < len(candidates)],
            candidates[starts.min(initial=len(candidates)) :],
        )
        self.forest.join(
            linked_nodes, linked_nodes[:1], np.ones((len(linked_nodes), 1), bool)
        )


def _verify(
    queries: pa.Table, candidates: pa.Table, width: int, threshold: float
) -> pa.Table:
    """Return the link count and local component root (`joined`) of each node that has links in the tile."""
    candidates = candidates.sort_by([("cell", "ascending"), ("node", "ascending")])
    combined = pa.concat_tables(
        side.select(["node", "copies"]) for side in (queries, candidates)
    )
    nodes, first_idx, local_ids = np.unique(
        combined["node"].to_numpy(), return_index=True, return_inverse=True
    )
    counter = _LinkCounter(combined["copies"].to_numpy()[first_idx])
    query_cells = queries["cell"].to_numpy()
    query_nodes, candidate_nodes = np.split(local_ids, [len(queries)])
    left = _matrix(queries["vector"], width)
    right = _matrix(candidates["vector"], width)
    for cell, query_idx, candidate_idx in _cogroup_by_cell(queries, candidates):
        # Nodes in the same cell find each other, so only the one with the lower id counts the link.
        lower_bounds = np.where(
            query_cells[query_idx] == cell, query_nodes[query_idx], -1
        )
        for rows, columns, all_linked in split_by_dense_clusters(
            left[query_idx], right[candidate_idx], math.acos(threshold)
        ):
            target_idx = candidate_idx[columns]
            if all_linked:
                counter.add_all(
                    query_nodes[query_idx[rows]],
                    lower_bounds[rows],
                    candidate_nodes[target_idx],
                )
            elif n_pairs := len(rows) * len(target_idx):
                for chunk in np.array_split(
                    rows, math.ceil(n_pairs / _PAIRS_PER_BATCH)
                ):
                    is_similar = (
                        _cosines(left[query_idx[chunk]], right[target_idx]) >= threshold
                    )
                    counter.add(
                        query_nodes[query_idx[chunk]],
                        lower_bounds[chunk],
                        candidate_nodes[target_idx],
                        is_similar,
                    )
    linked_idx = np.flatnonzero(counter.links)
    return pa.table(
        {
            "node": nodes[linked_idx],
            "links": counter.links[linked_idx],
            "joined": nodes[counter.forest.roots(linked_idx)],
        }
    )


def _search_bins(
    routed_nodes: DataFrame,
    bin_sizes: np.ndarray,
    tile_size: int,
    width: int,
    threshold: float,
) -> DataFrame:
    """Verify each bin in tiles of `tile_size` queries by `tile_size` candidates. Bins never outnumber cells."""
    spark = routed_nodes.sparkSession
    queries = routed_nodes.select(
        "node", "copies", "vector", "cell", F.inline("visits")
    )
    shard_counts = spark.createDataFrame(
        pa.table(
            {"bin": np.arange(len(bin_sizes)), "shard": -(-bin_sizes // tile_size)}
        )
    )
    lane_counts = queries.groupBy("bin").agg(
        F.ceil(F.count("*") / tile_size).alias("lane")
    )
    tile_grid = F.broadcast(
        stage(lane_counts.join(shard_counts.filter("shard > 0"), "bin"), "tiles")
    )

    def group_by_tile(
        rows: DataFrame, hash_col: str, replicate_col: str
    ) -> GroupedData:
        # Both sides come from the same table, so re-alias the columns to avoid ambiguous self-join references.
        return (
            rows.toDF(*rows.columns)
            .join(tile_grid, "bin")
            .withColumn(hash_col, F.pmod(F.xxhash64("node"), F.col(hash_col)))
            .withColumn(
                replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
            )
            .groupBy("bin", "lane", "shard")
        )

    tiles = group_by_tile(queries, "lane", "shard").cogroup(
        group_by_tile(routed_nodes.drop("visits"), "shard", "lane")
    )
    return tiles.applyInArrow(
        lambda lane, shard: _verify(lane, shard, width, threshold), _LINKS_SCHEMA
    )


def _link_within_dense_clusters(members: DataFrame) -> DataFrame:
    clusters = members.groupBy("cell").agg(
        F.sum("copies").alias("size"), F.min("node").alias("joined")
    )
    return skew_join(members, clusters, "cell").select(
        "node", (F.col("size") - F.col("copies")).alias("links"), "joined"
    )


def _find_links(
    nodes: DataFrame, count: int, width: int, threshold: float, recall: float
) -> DataFrame:
    """Return `_LINKS_SCHEMA` rows for nodes of one width. Each link is counted once per endpoint."""
    # Use smaller tiles when the table would fill only a few, to keep parallelism high.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_size = min(
        math.ceil(TILE_BYTES / (8 * max(width, 8))),
        max(math.ceil(count / math.sqrt(n_partitions)), _MIN_TILE_SIZE),
    )
    sample = _sample_unit_vectors(nodes, count, width)
    index = MultiIndex.fit(sample, count, threshold)
    indexed_nodes = stage(
        _place(nodes.select("node", "copies", "vector"), index), "cells"
    )
    bins, bin_sizes = _assign_cells_to_bins(indexed_nodes, index, tile_size)
    routed_nodes = stage(
        _route_to_bins(
            indexed_nodes,
            index,
            bins,
            _choose_probe_count(indexed_nodes, index, sample, recall),
        ),
        "visits",
    )
    links = _search_bins(routed_nodes, bin_sizes, tile_size, width, threshold)
    return links.unionByName(
        _link_within_dense_clusters(indexed_nodes.filter(F.col("cell") >= index.grid))
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash to use as the vector's key, since Spark compares vectors far more slowly."""
    halves = (
        F.xxhash64(F.lit(half), F.size(vector), vector).alias(half)
        for half in ("high", "low")
    )
    return F.struct(*halves)


def _groups(nodes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return the `identity`, `n_links` and `component_id` of each node that has links or exact duplicates."""
    width_counts = count_by(nodes, ["width"], "nodes").filter("nodes > 1").collect()
    links_by_width = [
        _find_links(nodes.filter(nodes.width == width), count, width, threshold, recall)
        for width, count in width_counts
    ]
    duplicate_links = (
        nodes.filter("copies > 1")
        .select("node", F.col("copies") - 1, "node")
        .toDF("node", "links", "joined")
    )
    links = stage(union_all([duplicate_links, *links_by_width]), "links")
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("n_links"))
        .join(nodes.drop("vector"), "node")
    )
    linked_nodes = linked_nodes.join(
        connected_components(links.select("node", "joined")), "node", "left"
    )
    linked_nodes = stage(
        linked_nodes.withColumn("root", F.coalesce("root", "node")), "linked"
    )
    component_ids = linked_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(linked_nodes, component_ids, "root").select(
        "identity", "n_links", "component_id"
    )


def with_vector_groups(
    rows: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    vector: str = "embedding",
    key: str = "vec_id",
) -> DataFrame:
    """Add `n_links`, `component_id` and a `kept` flag to each row.

    Two rows are linked only if the search finds them to have a cosine similarity of at least `threshold`, in double
    precision. `recall` is the approximate fraction of borderline links found; closer pairs are found more often, and a
    recall of 1 finds every link. `component_id` is the smallest integer `key` in the row's connected component, and a
    row is kept if that is its own key.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Each width gets its
    own index, and vectors of different widths are not linked. Every row counts as a separate vector, so duplicate rows
    link to each other and share the same `kept` value. Rows with a null key are linked as usual but never kept, and a
    component of only such rows has a null `component_id`. Other columns are preserved. Empty input gives empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall <= 1:
        raise ValueError(
            f"Threshold and recall must be above 0 and at most 1, not {threshold} and {recall}"
        )
    column = F.col(vector)
    row_id = F.col(key).cast("long")
    is_valid = vectors.is_valid_vector(column.cast(vectors.VECTOR_TYPE)) & F.exists(
        column, lambda element: element != 0
    )
    valid_rows = (
        rows.filter(is_valid)
        .select(_hash_vector(column), row_id, column)
        .toDF("identity", "id", "vector")
    )
    nodes = valid_rows.groupBy("identity").agg(
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        F.first("vector").alias("vector"),
    )
    nodes = stage(
        nodes.withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("vector")}
        ),
        "vectors",
    )
    identity_col, links_col, component_col = map(
        hidden_name, ("identity", "links", "component")
    )
    groups = _groups(nodes, threshold, recall).toDF(
        identity_col, links_col, component_col
    )
    component_id = F.coalesce(component_col, row_id)
    output_columns = {
        "n_links": F.coalesce(links_col, F.lit(0)),
        "component_id": component_id,
        "kept": F.coalesce(component_id == row_id, F.lit(False)),
    }
    joined = rows.join(groups, _hash_vector(column) == F.col(identity_col), "left")
    return joined.withColumns(output_columns).drop(
        identity_col, links_col, component_col
    )
