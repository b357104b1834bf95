"""Dot-product similarity self-join over a `factors` column, scoring each pair at most once.

Identical vectors are deduplicated, with their smallest id as `leader`, and expanded back to all ids at the end. The
distinct vectors of each dimension (`width`) are sorted by magnitude, then by cone (angular cluster), and split into
blocks. A tile is an unordered pair of blocks, and is pruned if the norms and the angles between its cones prove that no
pair in it can qualify. Within a tile, partial norms prune further. Neither bound helps for uniformly distributed
vectors of equal norm, where the cost is quadratic, as it is for any exact method in high dimensions.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.functions.scores import TIE_SCALE, TIE_TOLERANCE, score_sort_order
from manchete.operators import blocks, tile_scan
from manchete.operators.cones import (
    ANGLE_MARGIN,
    pairwise_angles,
    find_axes,
    with_cones,
)
from manchete.operators.dense_scan import Hits, rank_within_groups
from manchete.operators.ranking import collect_in_rank_order, top_k
from manchete.operators.relational import count_by, replicate_rows, skew_join
from manchete.operators.running import running_by_range
from manchete.sources.scratch import scratch_broadcast, stage

# Approximate sample size for fitting the cone axes, reduced for wide vectors. The axes do not affect the results.
_SAMPLE_ROWS = 16_384
_TYPICAL_WIDTH = 128
# Safety factor applied to score upper bounds to cover rounding error in the norms.
_MARGIN = 1.0 + 1e-12
# Number of candidates a task buffers before pruning them.
_PRUNE_BATCH_SIZE = 1 << 20

# Selects the pairs to keep from a tile's score strips, given each vector's score threshold.
_HitSelector = Callable[[tile_scan.ScoreStrips, np.ndarray], Iterator[Hits]]


def _axes_by_width(distinct_df: DataFrame) -> dict[int, np.ndarray]:
    weighted_count = (
        distinct_df.agg(
            F.sum(F.greatest(F.size("factors") / _TYPICAL_WIDTH, F.lit(1.0)))
        ).first()[0]
        or 1.0
    )
    draws_df = distinct_df.select(
        (F.col("identity.high") / 2.0**64 + 0.5).alias("draw"), "factors"
    )
    sample = (
        draws_df.filter(F.col("draw") * weighted_count <= _SAMPLE_ROWS)
        .toArrow()
        .sort_by("draw")
    )
    widths = pc.list_value_length(sample["factors"])
    return {
        width: find_axes(
            blocks.to_matrix(sample["factors"].filter(pc.equal(widths, width)), width)
        )
        for width in pc.unique(widths).to_pylist()
    }


def _may_reach_threshold(
    axes: np.ndarray | None, left: pa.StructArray, right: pa.StructArray
) -> bool:
    """Return whether the cone bounds of two blocks allow any pair across them to reach either vector's threshold."""
    (cone, spread, max_norm, required), (
        other_cone,
        other_spread,
        other_max_norm,
        other_required,
    ) = ([field.to_numpy() for field in side.flatten()] for side in (left, right))
    axis_angles = (
        pairwise_angles(axes[cone], axes[other_cone])
        if axes is not None and len(axes)
        else 0.0
    )
    cosines = np.cos(
        (axis_angles - spread[:, None] - other_spread - ANGLE_MARGIN).clip(
            0.0, np.pi / 2
        )
    )
    return bool(
        (
            (cosines * other_max_norm >= required[:, None])
            | (cosines * max_norm[:, None] >= other_required)
        ).any()
    )


class _VectorBlocks:
    """Deduplicated `vectors` assigned to blocks, with `members` mapping each item to its distinct vector.

    With `repeated_apart`, vectors shared by several items are flagged as `repeated` and isolated in odd-numbered blocks.
    """

    def __init__(self, df: DataFrame, item: str, repeated_apart: bool = False):
        # Deduplicate on a 128-bit hash, which Spark compares much faster than the vector itself.
        hash_cols = (
            F.xxhash64(F.lit(half), "factors").alias(half) for half in ("high", "low")
        )
        hashed_df = df.select(
            F.col(item).alias("item"), "factors", F.struct(*hash_cols).alias("identity")
        )
        distinct_df = top_k(hashed_df, ["identity"], ["item"], 1).select(
            "identity", F.col("item").alias("leader"), "factors"
        )
        distinct_df = distinct_df.withColumns(
            {"width": F.size("factors"), "length": vectors.norm(F.col("factors"))}
        )
        distinct_df = stage(distinct_df, "distinct-vectors")
        members = skew_join(
            hashed_df, distinct_df.select("identity", "leader"), "identity"
        ).select("item", "leader")
        self.members = stage(members, "members")
        self._axes = _axes_by_width(distinct_df)
        block_size = F.ceil(
            blocks.BLOCK_BYTES / 4 / (8 * F.greatest("width", F.lit(8)))
        )
        group_cols = ["width"]
        block = F.ceil(F.col("place") / block_size)
        if repeated_apart:
            duplicates = count_by(self.members, ["leader"], "copies").filter(
                "copies > 1"
            )
            duplicates = stage(
                duplicates.select("leader", F.lit(1).alias("repeated")),
                "repeated-vectors",
            )
            distinct_df = skew_join(distinct_df, duplicates, "leader", "left").fillna(
                0, ["repeated"]
            )
            group_cols = ["width", "repeated"]
            block = 2 * block - F.col("repeated")
        order = [F.round(F.log2("length")).desc(), "cone", F.desc("length"), "leader"]
        indexed_df = running_by_range(
            with_cones(distinct_df, self._axes),
            group_cols,
            order,
            {"place": (F.sum, F.lit(1))},
        )
        self.vectors = stage(indexed_df.withColumn("block", block), "blocks")

    def likeliest_tiles(self) -> DataFrame:
        """Pair each block with the highest-norm block and, if its norms are close, with itself and its predecessor."""
        block_stats = self.vectors.groupBy("width", "block").agg(
            F.max("length").alias("longest")
        )
        block_stats = skew_join(
            block_stats,
            self.vectors.groupBy("width").agg(F.max("length").alias("overall")),
            "width",
        )
        others = F.when(
            F.expr("2 * longest >= overall"), F.expr("array(1, block, block - 1)")
        ).otherwise(F.lit([1]))
        return block_stats.select(
            "width", "block", F.explode(F.array_distinct(others)).alias("other")
        ).filter("other > 0")

    def tiles(self, vectors_df: DataFrame) -> DataFrame:
        """Return the block pairs, with `other` <= `block`, where a score could reach a vector's threshold (`bar`)."""
        # Minimum projection a neighbour needs onto the vector. A zero vector ties with everything, so it needs every tile.
        min_projection = F.coalesce(
            F.try_divide(F.col("bar") - TIE_TOLERANCE, "length"), F.lit(0.0)
        )
        cone_bounds = F.struct(
            "cone", F.max("angle"), F.max("length") * _MARGIN, F.min(min_projection)
        )
        cone_stats = vectors_df.groupBy("width", "block", "cone").agg(
            cone_bounds.alias("cell")
        )
        block_stats = cone_stats.groupBy("width", "block").agg(
            F.collect_list("cell").alias("cells")
        )
        other_stats = block_stats.toDF("width", "other", "other_cells")
        tiles = skew_join(
            replicate_rows(block_stats, "block", "other"),
            other_stats,
            ["width", "other"],
        )
        axes = scratch_broadcast(vectors_df.sparkSession, self._axes)

        def prune_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = zip(
                    batch["width"].to_pylist(), batch["cells"], batch["other_cells"]
                )
                mask = [
                    _may_reach_threshold(
                        axes.value.get(width), left.values, right.values
                    )
                    for width, left, right in sides
                ]
                yield batch.select(["width", "block", "other"]).filter(
                    pa.array(mask, pa.bool_())
                )

        return tiles.mapInArrow(
            prune_tiles, tiles.select("width", "block", "other").schema
        )

    def compare(
        self, vectors_df: DataFrame, tiles: DataFrame, select_hits: _HitSelector
    ) -> DataFrame:
        """Score the given tiles and return the selected pairs as `seed`, `leader` and `score`."""
        tile = F.struct("width", "block", "other").alias("tile")
        tile_blocks = tiles.select(
            tile,
            "width",
            F.explode(F.array_distinct(F.array("block", "other"))).alias("block"),
        )
        tile_rows = vectors_df.join(tile_blocks, ["width", "block"]).select(
            "tile", "block", "place", "leader", "factors", "bar"
        )

        def scan_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(batches).sort_by("leader")
            width, block, other_block = rows["tile"][0].as_py().values()
            leaders = rows["leader"].combine_chunks()
            thresholds = rows["bar"].to_numpy().copy()
            # Vectors adjacent in block order share candidates, so putting them in one strip maximises pruning.
            order = np.argsort(rows["place"].to_numpy())
            is_row = rows["block"].to_numpy()[order] == block
            columns = None if block == other_block else order[~is_row]
            strips = tile_scan.iter_score_strips(
                blocks.to_matrix(rows["factors"], width),
                order[is_row],
                columns,
                thresholds,
            )
            for seeds, neighbours, scores in select_hits(strips, thresholds):
                yield pa.record_batch(
                    {
                        "seed": leaders.take(seeds),
                        "leader": leaders.take(neighbours),
                        "score": scores,
                    }
                )

        # Set the partition count explicitly: Spark sizes tasks by bytes, which does not reflect a tile's compute cost.
        num_partitions = int(
            tile_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            tile_rows.repartition(num_partitions, "tile")
            .groupBy("tile")
            .applyInArrow(scan_tile, self.with_themselves().schema)
        )

    def with_themselves(self, condition: Column | bool = True) -> DataFrame:
        """Return the self-score of each distinct vector matching `condition`, i.e. the score of any two of its members."""
        score = vectors.dot("factors", "factors").alias("score")
        return self.vectors.filter(F.lit(condition)).select(
            F.col("leader").alias("seed"), "leader", score
        )


def find_similar_pairs(df: DataFrame, item: str, threshold: float) -> DataFrame:
    """Return all pairs `left_id` < `right_id` of items of equal dimension whose `score` is at least `threshold`.

    Pairs can far outnumber items, so only those involving a duplicated vector are joined to its members. The rest
    already have their final ids and are emitted from their tile without a shuffle.
    """
    index = _VectorBlocks(df, item, repeated_apart=True)
    vectors_df = index.vectors.withColumn("bar", F.lit(float(threshold)))
    tiles = stage(index.tiles(vectors_df), "tiles")
    has_duplicates = F.expr("block % 2 = 1 OR other % 2 = 1")
    direct_pairs = index.compare(
        vectors_df, tiles.filter(~has_duplicates), tile_scan.reaching
    ).dropna(subset=["seed", "leader"])
    leader_pairs = index.compare(
        vectors_df, tiles.filter(has_duplicates), tile_scan.reaching
    )
    leader_pairs = leader_pairs.union(index.with_themselves(F.col("repeated") == 1))
    expanded_pairs = skew_join(
        skew_join(leader_pairs, index.members.toDF("seed_item", "seed"), "seed"),
        index.members,
        "leader",
    )
    id_cols = ["seed_item", "item"]
    pairs = (
        expanded_pairs.filter("seed <> leader OR seed_item < item")
        .select(*id_cols, "score")
        .union(direct_pairs)
    )
    pairs = pairs.filter(
        F.rint(F.col("score") * TIE_SCALE) >= round(threshold * TIE_SCALE)
    )
    return pairs.select(
        F.least(*id_cols).alias("left_id"),
        F.greatest(*id_cols).alias("right_id"),
        "score",
    )


def find_nearest_neighbours(df: DataFrame, item: str, depth: int) -> DataFrame:
    """Return each item's (`seed`) top `depth` neighbours of equal dimension by dot product, with their `rank`.

    Ties are broken by the smaller item id. The most promising tiles are searched first. This sets the score threshold
    for entering each neighbour list, which is then used to prune the remaining tiles.
    """
    if depth < 1:
        raise ValueError(f"A list must have at least one place, not {depth}")
    index = _VectorBlocks(df, item)
    select_top_k = partial(tile_scan.best_both_ways, depth)
    initial_tiles = index.likeliest_tiles()
    first_pass = index.compare(
        index.vectors.withColumn("bar", F.lit(tile_scan.NO_THRESHOLD)),
        initial_tiles,
        select_top_k,
    )
    first_pass = stage(
        top_k(first_pass, ["seed"], score_sort_order("score", "leader"), depth),
        "first-lists",
    )

    thresholds = first_pass.filter(F.col("rank") == depth).select(
        F.col("seed").alias("leader"), F.col("score").alias("bar")
    )
    vectors_df = index.vectors.join(thresholds, "leader", "left").fillna(
        tile_scan.NO_THRESHOLD, ["bar"]
    )
    tiles = index.tiles(vectors_df).join(
        initial_tiles, initial_tiles.columns, "left_anti"
    )
    candidates = (
        first_pass.drop("rank")
        .union(index.compare(vectors_df, tiles, select_top_k))
        .union(index.with_themselves())
    )

    # Keeping `depth` + 1 items per vector and per list is enough, since only the seed itself is removed later.
    top_members = top_k(index.members, ["leader"], ["item"], depth + 1).drop("rank")
    candidates = top_k(
        candidates, ["seed"], score_sort_order("score", "leader"), depth + 1
    ).drop("rank")
    leader_neighbours = top_k(
        skew_join(candidates, top_members, "leader"),
        ["seed"],
        score_sort_order("score", "item"),
        depth + 1,
    )
    leader_neighbours = leader_neighbours.select(
        F.col("seed").alias("leader"), "item", "score"
    )
    neighbours = skew_join(
        index.members.toDF("seed", "leader"), leader_neighbours, "leader"
    ).filter("seed <> item")
    neighbours = top_k(neighbours, ["seed"], score_sort_order("score", "item"), depth)
    return neighbours.select("seed", "rank", F.col("item").alias(item), "score")


def _cut(buffer: list[pa.RecordBatch], depth: int) -> list[pa.RecordBatch]:
    """Return each seed's top `depth` buffered candidates, ordered as in `score_sort_order`."""
    candidates = pa.Table.from_batches(buffer).combine_chunks()
    sort_keys = candidates.append_column(
        "rounded", pc.round(pc.multiply(candidates["score"], TIE_SCALE))
    )
    order = pc.sort_indices(
        sort_keys,
        [("seed_id", "ascending"), ("rounded", "descending"), ("partner", "ascending")],
    )
    seeds = pc.dictionary_encode(
        candidates["seed_id"].take(order).combine_chunks(), "encode"
    ).indices.to_numpy()
    return candidates.take(
        order.filter(rank_within_groups(seeds) <= depth)
    ).to_batches()


def _prune_to_top_k(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop candidates outranked by `depth` others. A rank limit alone would first sort all of the task's rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _PRUNE_BATCH_SIZE:
            buffer = _cut(buffer, depth)
            if 2 * sum(map(len, buffer)) > _PRUNE_BATCH_SIZE:
                yield from buffer
                buffer = []
    if buffer:
        yield from _cut(buffer, depth)


def build_neighbour_lists(seeds: DataFrame, pairs: DataFrame, depth: int) -> DataFrame:
    """Return each `seed_id`'s `partner_count` and top `neighbours` (null if none) from stored `find_similar_pairs` output."""
    directed_pairs = pairs.union(pairs.select("right_id", "left_id", "score")).toDF(
        "seed_id", "partner", "score"
    )
    candidates = directed_pairs.mapInArrow(
        partial(_prune_to_top_k, depth), directed_pairs.schema
    )
    neighbours = top_k(
        candidates, ["seed_id"], score_sort_order("score", "partner"), depth
    )
    return (
        seeds.join(
            count_by(directed_pairs, ["seed_id"], "partner_count"), "seed_id", "left"
        )
        .join(
            neighbours.groupBy("seed_id").agg(
                collect_in_rank_order("partner").alias("neighbours")
            ),
            "seed_id",
            "left",
        )
        .fillna(0, ["partner_count"])
    )
