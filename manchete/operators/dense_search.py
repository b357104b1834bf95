"""Exact maximum inner product search between two DataFrames of `factors`, without a cross join.

The head of a `SearchIndex` is searched map-side. If the index has more candidates, the head matches set a score
threshold (`bar`) for each query, which is then routed once to each bin with a cell that could meet that threshold. The
bounds follow Ram and Gray (2012) and Teflioudi et al. (2015).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from manchete.functions.scores import TIE_TOLERANCE, score_sort_order
from manchete.operators import blocks
from manchete.operators.cones import ANGLE_MARGIN, pairwise_angles
from manchete.operators.dense_index import SearchIndex, tile_size
from manchete.operators.dense_scan import QUERIES_PER_STEP, Candidates, part_norms
from manchete.operators.ranking import top_k, variable_top_k
from manchete.operators.relational import count_by
from manchete.sources.scratch import stage

_LARGE_HEAD_BYTES = 4 << 20
_SCANNED_BYTES_PER_TASK = 1 << 41
_ROUTED_QUERIES_PER_BATCH = 10_000


def _extend_schema(df: DataFrame, **columns) -> StructType:
    return StructType(
        [
            *df.schema,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def _match_schema(queries: DataFrame) -> StructType:
    return _extend_schema(
        queries.select("key"),
        rank=LongType(),
        item=queries.schema["skip"].dataType,
        score=DoubleType(),
    )


def _search_head(queries: DataFrame, index: SearchIndex) -> DataFrame:
    head_broadcast = index.shared_head()
    if index.head.nbytes > _LARGE_HEAD_BYTES:
        # Spark sizes partitions by bytes, which does not reflect the compute cost of each query.
        num_tasks = math.ceil(
            queries.count() * index.head.nbytes / _SCANNED_BYTES_PER_TASK
        )
        queries = queries.repartition(
            max(num_tasks, queries.sparkSession.sparkContext.defaultParallelism), "key"
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from head_broadcast.value.search(pa.table(batch))

    return queries.mapInArrow(search_batches, _match_schema(queries))


def _route_queries(
    queries: DataFrame, cell_stats: pa.Table, axes: np.ndarray, parts: list[int]
) -> DataFrame:
    """Emit each query once per `bin` in which a candidate could meet its score threshold."""
    bounds = cell_stats.select(["cone", "angle", "shortest", "longest", "bin"])
    cone_ids, cell_angles, min_norms, max_norms, bins = (
        column.to_numpy() for column in bounds.columns
    )
    bins, bin_offsets = np.unique(bins, return_index=True)
    part_norm_bounds = (
        blocks.to_matrix(cell_stats["part_lengths"], 2 * len(parts)) if parts else None
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(QUERIES_PER_STEP):
                matrix = blocks.to_matrix(chunk["factors"], axes.shape[1])
                min_angles = (
                    pairwise_angles(matrix, axes)[:, cone_ids]
                    - cell_angles
                    - ANGLE_MARGIN
                )
                max_projections = (
                    np.cos(min_angles.clip(min=0.0))
                    * np.linalg.norm(matrix, axis=1)[:, None]
                )
                upper_bounds = np.maximum(
                    max_projections * max_norms * (1.0 + 1e-12),
                    max_projections * min_norms,
                )
                if parts:
                    upper_bounds = np.minimum(
                        upper_bounds, part_norms(matrix, parts) @ part_norm_bounds.T
                    )
                may_match = (
                    upper_bounds >= chunk["bar"].to_numpy()[:, None] - TIE_TOLERANCE
                )
                query_idx, bin_idx = np.nonzero(
                    np.logical_or.reduceat(may_match, bin_offsets, axis=1)
                )
                for start in range(0, len(query_idx), _ROUTED_QUERIES_PER_BATCH):
                    batch_slice = slice(start, start + _ROUTED_QUERIES_PER_BATCH)
                    yield chunk.take(query_idx[batch_slice]).append_column(
                        "bin", pa.array(bins[bin_idx[batch_slice]])
                    )

    return queries.mapInArrow(route_batches, _extend_schema(queries, bin=LongType()))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, dim: int, parts: list[int]
) -> pa.Table:
    field_types = [
        queries["key"].type,
        pa.int64(),
        candidates["item"].type,
        pa.float64(),
    ]
    schema = pa.schema(zip(["key", "rank", "item", "score"], field_types))
    return pa.Table.from_batches(
        Candidates(candidates, dim).in_parts(parts).search(queries), schema
    )


def _search_bins(
    routed_queries: DataFrame, binned_candidates: DataFrame, dim: int, parts: list[int]
) -> DataFrame:
    """Search each bin in bounded tiles, each pairing a query bucket (`lane`) with a candidate bucket (`shard`)."""
    rows_per_bucket = tile_size(dim)
    query_buckets = routed_queries.groupBy("bin").agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("lane")
    )
    candidate_buckets = binned_candidates.groupBy("bin").agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("shard")
    )
    bucket_counts = F.broadcast(query_buckets.join(candidate_buckets, "bin"))

    def group_by_tile(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> GroupedData:
        return (
            df.join(bucket_counts, "bin")
            .withColumn(salt_col, F.pmod(F.xxhash64(id_col, "bin"), F.col(salt_col)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .groupBy("bin", "lane", "shard")
        )

    candidates = binned_candidates.select("bin", "item", "factors")
    tiles = group_by_tile(routed_queries, "key", "lane", "shard").cogroup(
        group_by_tile(candidates, "item", "shard", "lane")
    )
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, dim, parts),
        _match_schema(routed_queries),
    )


def _search_tail(queries: DataFrame, index: SearchIndex, max_k: int) -> DataFrame:
    head_matches = stage(_search_head(queries, index), "head-matches")
    scores = head_matches.select("key", F.col("rank").alias("depth"), "score")
    queries = (
        queries.join(scores, ["key", "depth"], "left")
        .withColumn("bar", F.coalesce("score", "bar"))
        .drop("score")
    )
    routed_queries = stage(
        _route_queries(queries, index.outline, index.axes, index.parts), "visits"
    )
    # The size of `index.outline` bounds this collect. A query returns at most k duplicate vectors and skips one.
    bin_ids = [
        bin_id for (bin_id,) in routed_queries.select("bin").distinct().collect()
    ]
    binned_candidates = index.bins.filter(
        F.col("bin").isin(bin_ids) & (F.col("copy") <= max_k + 1)
    )
    return head_matches.unionByName(
        _search_bins(routed_queries, binned_candidates, index.width, index.parts)
    )


def _top_matches_per_block(
    queries: DataFrame,
    candidates: DataFrame | SearchIndex,
    item_col: str,
    k: int | Column,
    skip: str | None,
) -> tuple[DataFrame, int | None]:
    """Return each query's top matches per candidate block, and the maximum `k` (None if there is only one block)."""
    if isinstance(k, int) and k < 1:
        raise ValueError(f"A list must have at least one place, not {k}")
    index = (
        candidates
        if isinstance(candidates, SearchIndex)
        else SearchIndex.build(candidates, item_col)
    )
    prepared = queries.select(
        F.struct(*queries.drop("factors").columns).alias("key"),
        "factors",
        F.lit(-math.inf).alias("bar"),
        (F.col(skip) if skip else F.lit(None))
        .cast(index.candidates.schema["item"].dataType)
        .alias("skip"),
        F.lit(k).cast("long").alias("depth"),
    )
    if index.has_bins:
        prepared = stage(prepared, "queries")
        max_k = (
            k if isinstance(k, int) else prepared.agg(F.max("depth")).first()[0] or 1
        )
        matches = _search_tail(prepared, index, max_k)
    else:
        matches = _search_head(prepared, index)
        max_k = None
    return (
        matches.select("key.*", "rank", F.col("item").alias(item_col), "score"),
        max_k,
    )


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame | SearchIndex,
    item_col: str,
    k: int | Column,
    skip: str | None = None,
) -> DataFrame:
    """Return the `k` candidates with the highest dot product for each query, or all of them if there are fewer.

    Both sides must have `factors` of the same dimension. `candidates` is a materialized DataFrame or, for repeated
    searches, its index. `item_col` identifies a candidate, and the other columns of `queries` form the query key. The
    result has the key columns, `rank`, `item_col` and `score`. Ties are broken by ascending item. `k` must be at least
    1 and may vary by query. `skip` is a query column holding an item to exclude, such as the query itself.
    """
    matches, max_k = _top_matches_per_block(queries, candidates, item_col, k, skip)
    if max_k is None:
        return matches
    return variable_top_k(
        matches,
        queries.drop("factors").columns,
        score_sort_order("score", item_col),
        F.lit(k),
        max_k,
    )


def find_top_matches_excluding(
    queries: DataFrame,
    candidates: DataFrame | SearchIndex,
    item_col: str,
    k: int,
    exclusions: DataFrame,
) -> DataFrame:
    """Like `find_top_matches`, but omit the query-item pairs in `exclusions`, which must be materialized and distinct.

    Each query over-fetches by its number of exclusions so that enough items remain. The matches are filtered
    block by block, so the results of a query that excludes most items never end up in a single task.
    """
    keys = queries.drop("factors").columns
    queries_with_counts = queries.join(
        count_by(exclusions, keys, "_excluded"), keys, "left"
    ).fillna(0, ["_excluded"])
    matches, _ = _top_matches_per_block(
        queries_with_counts, candidates, item_col, F.col("_excluded") + k, None
    )
    ranked = top_k(
        matches.join(exclusions, [*keys, item_col], "left_anti"),
        keys,
        score_sort_order("score", item_col),
        k,
    )
    return ranked.select(*keys, "rank", item_col, "score")
