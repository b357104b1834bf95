"""Index for exact maximum inner product search over `factors`. It is persisted with a model, so it is built only once.

A size-bounded subset of the candidates, the head, is broadcast. Any remaining candidates are partitioned into cells
by direction and norm, or by per-signal norms, and small cells are packed into tile-sized bins. Per-cell bounds (the
outline) determine which bins a query must scan. Persisted candidates are partitioned by bin, so the other bins are
pruned on read.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.operators import blocks
from manchete.operators.cones import NO_CONE, with_cones
from manchete.operators.dense_scan import Candidates, part_norms
from manchete.operators.relational import broadcast_if_small, min_count_within_budget
from manchete.operators.running import number_rows
from manchete.sources.scratch import PickleByValue, scratch_broadcast, stage
from manchete.sources.versions import Draft, Version

_CONES_PER_BLOCK = 16
_MAX_CONES = 256
_LENGTH_BANDS = 32
_BANDS_PER_HALVING = 4
_TILES_PER_BLOCK = 4
_MAX_GRID_CELLS = 4096
_STRENGTH_SCALE = 1024


def _block_capacity(width: int) -> int:
    """Return the number of candidates, including their ids, that fit in one block."""
    return blocks.BLOCK_BYTES // (8 * max(width, 8))


def tile_size(width: int) -> int:
    """Return the number of rows per side (queries and candidates) that one task compares."""
    return math.ceil(_block_capacity(width) / _TILES_PER_BLOCK)


def _part_lengths(parts: Sequence[int]) -> Column:
    @F.arrow_udf("array<double>")
    def compute_part_norms(factors: pa.Array) -> pa.Array:
        return blocks.to_vectors(
            part_norms(blocks.to_matrix(factors, sum(parts)), parts)
        )

    return compute_part_norms("factors")


def _compute_cell_bounds(
    assigned: DataFrame, width: int, parts: Sequence[int]
) -> pa.Table:
    """Return the maximum `angle`, the `shortest` and `longest` norm and the `bin` of each (`band`, `cone`) cell.

    Cells with similar norms share a bin, since a query that scans one tends to scan the others. The cone and band
    counts bound the number of cells. If `parts` is given, each cell also gets its maximum `part_lengths`.
    """
    aggregates = (
        F.max("angle").alias("angle"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    if parts:
        assigned = assigned.withColumn("part_lengths", _part_lengths(parts))
        max_part_norms = [
            F.max(F.col("part_lengths")[i]) for i in range(2 * len(parts))
        ]
        aggregates += (F.array(*max_part_norms).alias("part_lengths"),)
    cells = (
        assigned.groupBy("band", "cone")
        .agg(*aggregates, F.count("*").alias("size"))
        .toArrow()
    )
    cells = cells.sort_by([("band", "ascending"), ("cone", "ascending")])
    bins, free_slots = [0], tile_size(width)
    for size in cells["size"].to_pylist():
        bins.append(bins[-1] + (size > free_slots))
        free_slots = (tile_size(width) if size > free_slots else free_slots) - size
    return cells.drop_columns("size").append_column(
        "bin", pa.array(bins[1:], pa.int64())
    )


def _number_duplicates(candidates: DataFrame) -> DataFrame:
    """Add `copy`, the row number among identical vectors, since a top-k result can hold at most k of them."""
    # Use a 128-bit hash as the key, because Spark would sort the vector itself far more slowly.
    hash_cols = {name: F.xxhash64(F.lit(name), "factors") for name in ("high", "low")}
    return number_rows(
        candidates.withColumns(hash_cols), list(hash_cols), ["item"], "copy"
    ).drop(*hash_cols)


def _partition_by_direction(
    candidates: DataFrame, width: int
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Return the head, the remaining candidates with their cells, and the cone axes sampled from the head.

    The first copy of each vector is sampled into the head with probability proportional to its squared norm. Vectors
    with a large enough norm are always included, and the head holds at most about one block.
    """
    staged = stage(candidates, "candidates")
    capacity = _block_capacity(width)
    is_first = F.col("copy") == 1
    norm = F.col("length")
    count, sum_squares, max_norm = (
        staged.filter(is_first).agg(F.count("*"), F.sum(norm**2), F.max(norm)).first()
    )
    in_head = is_first & (
        (F.xxhash64("item") / 2.0**64 + 0.5) * sum_squares < norm**2 * capacity
    )
    head = staged.filter(in_head).select("item", "factors")

    num_cones = min(_MAX_CONES, math.ceil(_CONES_PER_BLOCK * count / capacity))
    sample = head.orderBy(F.xxhash64(F.lit("axis"), "item")).limit(num_cones).toArrow()
    axes = (
        blocks.to_matrix(sample["factors"], width)
        if len(sample)
        else np.zeros((1, width))
    )
    halvings = -F.log2(F.try_divide(norm, F.lit(max_norm)))
    band = F.least(F.floor(halvings * _BANDS_PER_HALVING), F.lit(_LENGTH_BANDS - 1))
    return (
        head,
        with_cones(staged.filter(~in_head), {width: axes}).withColumn("band", band),
        axes,
    )


def _partition_by_signals(
    candidates: DataFrame, width: int, parts: Sequence[int]
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Like `_partition_by_direction`, for concatenated signals where the largest scale dominates norm and direction.

    The head holds the candidates with the highest `strength`, which combines the signal norms, each scaled by its
    standard deviation. Cells form a grid over those norms, strongest first, so their bounds stay tight as they grow.
    """
    slices = zip(accumulate(parts, initial=1), parts)
    signal_norms = {
        f"signal_{start}": vectors.norm(F.slice("factors", start, size))
        for start, size in slices
    }
    staged, is_first = (
        stage(candidates.withColumns(signal_norms), "candidates"),
        F.col("copy") == 1,
    )
    stats = (
        staged.filter(is_first)
        .agg(*(F.struct(F.min(name), F.stddev_pop(name)) for name in signal_norms))
        .first()
    )
    scaled = [
        (F.col(name) - minimum) / (stddev or 1.0)
        for name, (minimum, stddev) in zip(signal_norms, stats)
    ]
    staged = staged.withColumn("strength", F.floor(sum(scaled) ** 2 * _STRENGTH_SCALE))
    min_strength = min_count_within_budget(
        staged.filter(is_first), "strength", F.lit(1), _block_capacity(width)
    )
    in_head = is_first & (F.col("strength") >= min_strength)

    num_levels = math.floor(_MAX_GRID_CELLS ** (1 / len(parts)))
    spans = [
        span or 1.0
        for span in staged.filter(is_first & ~in_head).agg(*map(F.max, scaled)).first()
    ]
    levels = [
        F.floor(F.least(signal / span * num_levels, F.lit(num_levels - 1)))
        for signal, span in zip(scaled, spans)
    ]
    cell = sum(level * num_levels**i for i, level in enumerate(levels))
    band = (
        cell
        - F.floor(sum(level * span for level, span in zip(levels, spans)))
        * _MAX_GRID_CELLS
    )
    assigned = staged.filter(~in_head).withColumns(
        {"band": band, "cone": F.lit(NO_CONE), "angle": F.lit(math.pi)}
    )
    return (
        staged.filter(in_head).select("item", "factors"),
        assigned.drop("strength", *signal_norms),
        np.zeros((1, width)),
    )


def _lay_out(
    candidates: DataFrame, width: int, parts: Sequence[int]
) -> dict[str, DataFrame]:
    """Build the index tables for a candidate set too large to fit in the head."""
    spark = candidates.sparkSession
    numbered = _number_duplicates(
        candidates.withColumn("length", vectors.norm(F.col("factors")))
    )
    head, assigned, axes = (
        _partition_by_signals(numbered, width, parts)
        if parts
        else _partition_by_direction(numbered, width)
    )
    assigned = stage(assigned, "cells")
    cell_bounds = spark.createDataFrame(_compute_cell_bounds(assigned, width, parts))
    binned = assigned.join(
        F.broadcast(cell_bounds.select("band", "cone", "bin")), ["band", "cone"]
    )
    axes = pa.table({"cone": np.arange(len(axes)), "factors": blocks.to_vectors(axes)})
    return {
        "index_head": head,
        "index_axes": spark.createDataFrame(axes).coalesce(1),
        "index_outline": cell_bounds.coalesce(1),
        "index_bins": binned.select("item", "factors", "copy", "bin"),
    }


class SearchIndex:
    """Search index over materialized `candidates` with equal-width `factors`, keyed by the column named by `item`."""

    def __init__(
        self,
        candidates: DataFrame,
        item: str,
        facts: dict[str, Any],
        tables: Version | dict[str, DataFrame],
    ):
        self.candidates = candidates.select(F.col(item).alias("item"), "factors")
        self.facts = facts
        self.width: int = facts["width"]
        self.has_bins: bool = facts["has_bins"]
        self.parts: list[int] = facts.get("parts", [])
        self.is_stored = isinstance(tables, Version)
        self._read = tables.read if self.is_stored else tables.__getitem__
        self._pinned: Broadcast | None = None

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        item: str,
        draft: Draft | None = None,
        parts: Sequence[int] = (),
    ) -> "SearchIndex":
        """Build the index in scratch space or in a model's draft, which should publish `facts` as `index`.

        If the vectors concatenate heterogeneous signals, pass their widths as `parts` for much better pruning.
        """
        count, width = candidates.agg(
            F.count("*"), F.coalesce(F.max(F.size("factors")), F.lit(0))
        ).first()
        parts = [part for part in parts if part] if count else []
        has_bins = count > _block_capacity(width)
        tables = (
            _lay_out(
                candidates.select(F.col(item).alias("item"), "factors"), width, parts
            )
            if has_bins
            else {}
        )
        if draft and has_bins:
            bins = draft.write(
                "index_bins", tables.pop("index_bins").hint("rebalance", "bin"), "bin"
            )
            tables = {
                **dict(zip(tables, draft.write_all(**tables))),
                "index_bins": bins,
            }
        return cls(
            candidates,
            item,
            {"width": width, "has_bins": has_bins, "parts": parts},
            tables,
        )

    @classmethod
    def open(cls, version: Version, candidates: DataFrame, item: str) -> "SearchIndex":
        """Load the index published with these candidates, or build a new one if the version has none."""
        if "index" not in version.facts:
            return cls.build(candidates, item)
        return cls(candidates, item, version.facts["index"], version)

    def among(self, items: DataFrame) -> "SearchIndex":
        """Return the index filtered to the ids in the single-column `items`, without rebuilding it.

        A subset that fits in one block becomes the head. Otherwise the cells are kept, as their bounds still hold.
        """
        subset = stage(
            self.candidates.join(items.toDF("item").distinct(), "item", "left_semi"),
            "candidates",
        )
        if not self.has_bins or subset.count() <= _block_capacity(self.width):
            return SearchIndex(subset, "item", {**self.facts, "has_bins": False}, {})
        item_ids = broadcast_if_small(subset.select("item"))
        head, bins = (
            self._read(name).join(item_ids, "item", "left_semi")
            for name in ("index_head", "index_bins")
        )
        # Renumber duplicates: a later copy may be needed now that earlier ones are filtered out.
        duplicates = stage(bins.filter("copy > 1").drop("copy"), "copies")
        tables = {name: self._read(name) for name in ("index_axes", "index_outline")}
        tables |= {
            "index_head": head,
            "index_bins": bins.filter("copy = 1").unionByName(
                _number_duplicates(duplicates)
            ),
        }
        return SearchIndex(subset, "item", self.facts, tables)

    @cached_property
    def head(self) -> Candidates:
        """The block of candidates that every query scans."""
        head = self._read("index_head") if self.has_bins else self.candidates
        return Candidates(head.toArrow(), self.width).in_parts(self.parts)

    @cached_property
    def axes(self) -> np.ndarray:
        """The axis of each cone."""
        return blocks.to_matrix(
            self._read("index_axes").toArrow().sort_by("cone")["factors"], self.width
        )

    @cached_property
    def outline(self) -> pa.Table:
        """The bounds of each cell, sorted by `bin`."""
        return self._read("index_outline").toArrow().sort_by("bin")

    @cached_property
    def bins(self) -> DataFrame:
        """The `item`, `factors`, `copy` and `bin` of the candidates outside the head."""
        return self._read("index_bins")

    def shared_head(self) -> Broadcast:
        """Return the head as a broadcast variable, reusing the pinned one if available."""
        return self._pinned or scratch_broadcast(
            self.candidates.sparkSession, self.head
        )

    def pin(self) -> None:
        """Keep the head broadcast alive across searches and scratch scopes until `unpin` is called."""
        self._pinned = (
            self._pinned
            or self.candidates.sparkSession.sparkContext.broadcast(
                PickleByValue(self.head)
            )
        )

    def unpin(self) -> None:
        """Destroy the pinned broadcast. Searches created while it was pinned can no longer be evaluated."""
        if self._pinned:
            self._pinned.destroy()
        self._pinned = None
