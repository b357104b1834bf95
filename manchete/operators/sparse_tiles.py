"""Exact nearest neighbours among sparse vectors with many high-frequency features, such as full-text documents.

Bounds prune few pairs of such vectors, and a join would shuffle each remaining pair once per feature. Instead, the
vectors are packed into staged blocks of bounded size. Each pair of blocks (a tile) is scored in one task, which emits
only the top k per seed, so no other pairs are materialized. Compute cost is quadratic in the number of items.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from manchete.functions.scores import TIE_SCALE, TIE_TOLERANCE, score_sort_order
from manchete.operators.dense_scan import Hits, rank_within_groups
from manchete.operators.ranking import top_k
from manchete.sources.scratch import stage

CELLS_PER_BLOCK = 500_000

# Write one file per block, so a scan loads one block at a time and tiles are distributed evenly across tasks.
_BLOCK_WRITE_OPTIONS = {"maxRecordsPerFile": "1", "compression": "zstd"}
# A feature shared by more than this fraction of a tile's pairs is cheaper to multiply as a dense column.
_DENSE_SHARE = 1 / 256
_MAX_DENSE_CELLS = 4 << 20
_SCORES_PER_STEP = 1 << 20
_PRODUCTS_PER_STEP = 1 << 20


class _Block(NamedTuple):
    """A sparse block in COO format, sorted by item. `rows` and `columns` index into `items` and `features`."""

    items: pa.Array
    features: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.StructScalar) -> "_Block":
        items, features, *cell_arrays = (packed[name].values for name in cls._fields)
        return cls(items, features, *(array.to_numpy() for array in cell_arrays))

    def take(self, cells: np.ndarray | slice) -> "_Block":
        return self._replace(
            rows=self.rows[cells],
            columns=self.columns[cells],
            weights=self.weights[cells],
        )

    def in_terms_of(self, features: pa.Array) -> "_Block":
        """Reindex the columns against `features`, dropping the cells of any other feature."""
        columns = (
            pc.index_in(self.features, features).fill_null(-1).to_numpy()[self.columns]
        )
        return self._replace(features=features, columns=columns).take(columns >= 0)

    def sizes(self) -> np.ndarray:
        return np.bincount(self.columns, minlength=len(self.features))

    def split(self, dense_columns: np.ndarray) -> tuple[np.ndarray, "_Block"]:
        """Split into a dense matrix of `dense_columns`, which must be sorted, and a block of the remaining cells."""
        is_dense = np.isin(self.columns, dense_columns)
        dense = np.zeros((len(self.items), len(dense_columns)))
        cells = self.take(is_dense)
        dense[cells.rows, np.searchsorted(dense_columns, cells.columns)] = cells.weights
        return dense, self.take(~is_dense)


def _pack(cells: pa.Table) -> pa.RecordBatch:
    cells = cells.sort_by("item")
    items, features = (
        cells[name].combine_chunks().dictionary_encode() for name in ("item", "feature")
    )
    arrays = (
        items.dictionary,
        features.dictionary,
        items.indices,
        features.indices,
        cells["weight"].combine_chunks(),
    )
    fields = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in zip(_Block._fields, arrays)
    }
    return pa.record_batch(fields)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Pack cells grouped by item into blocks without splitting an item. A block exceeds `size` by at most one item."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += len(batch)
        while num_buffered > size:
            cells = pa.Table.from_batches(buffer)
            overflow = pc.index(
                pc.not_equal(cells["item"][size:], cells["item"][size - 1]), True
            ).as_py()
            if overflow < 0:
                break
            yield _pack(cells[: size + overflow])
            buffer = cells[size + overflow :].to_batches()
            num_buffered = num_buffered - size - overflow
    if num_buffered:
        yield _pack(pa.Table.from_batches(buffer))


def _iter_score_batches(
    left: _Block, right: _Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset of each batch of left items and the batch's dot products with all right items."""
    left = left.in_terms_of(right.features)
    height = len(left.items)
    width = len(right.items)
    pair_counts = left.sizes() * right.sizes()
    dense_columns = np.argsort(-pair_counts)[: _MAX_DENSE_CELLS // max(height, width)]
    dense_columns = np.sort(
        dense_columns[pair_counts[dense_columns] > _DENSE_SHARE * height * width]
    )
    (dense_left, left), (dense_right, right) = left.split(dense_columns), right.split(
        dense_columns
    )
    right, column_sizes = (
        right.take(np.argsort(right.columns, kind="stable")),
        right.sizes(),
    )
    column_ends = np.cumsum(column_sizes)
    step = math.ceil(_SCORES_PER_STEP / width)
    for offset in range(0, height, step):
        scores = dense_left[offset : offset + step] @ dense_right.T
        cells = left.take(
            slice(
                *np.searchsorted(
                    left.rows, np.array([offset, offset + step], left.rows.dtype)
                )
            )
        )
        chunk_ids = np.cumsum(column_sizes[cells.columns]) // _PRODUCTS_PER_STEP
        for chunk in (
            cells.take(chunk_ids == chunk_id) for chunk_id in np.unique(chunk_ids)
        ):
            counts = column_sizes[chunk.columns]
            right_idx = np.arange(counts.sum()) + np.repeat(
                column_ends[chunk.columns] - np.cumsum(counts), counts
            )
            flat_idx = (
                np.repeat((chunk.rows - offset).astype(np.intp) * width, counts)
                + right.rows[right_idx]
            )
            np.add.at(
                scores.ravel(),
                flat_idx,
                np.repeat(chunk.weights, counts) * right.weights[right_idx],
            )
        yield offset, scores


class _TopKLists:
    """Tracks the running top `k` neighbours of each item in a block."""

    def __init__(self, seeds: pa.Array, candidates: pa.Array, k: int):
        self._seeds = seeds
        self._partners = candidates
        self._k = k
        self._bars = np.zeros(len(seeds))
        self._hits: list[Hits] = []
        self._unsorted = 0

    def offer(self, hits: Hits) -> None:
        self._hits.append(
            hits.take(hits.score >= self._bars[hits.query] - TIE_TOLERANCE)
        )
        self._unsorted += len(self._hits[-1].query)
        if self._unsorted > self._k * len(self._seeds):
            self._cut()

    def _cut(self) -> Hits:
        hits = Hits(*map(np.concatenate, zip(*self._hits)))
        hits = hits.take(
            np.lexsort((hits.item, -np.rint(hits.score * TIE_SCALE), hits.query))
        )
        ranks = rank_within_groups(hits.query)
        kth_hits = hits.take(ranks == self._k)
        self._bars[kth_hits.query], self._hits, self._unsorted = (
            kth_hits.score,
            [hits.take(ranks <= self._k)],
            0,
        )
        return self._hits[0]

    def rows(self) -> pa.RecordBatch:
        seeds, items, scores = self._cut()
        return pa.record_batch(
            {
                "seed": self._seeds.take(seeds),
                "item": self._partners.take(items),
                "score": scores,
            }
        )


def _search_tile(
    left: _Block, right: _Block, is_diagonal: bool, k: int, min_score: float
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top `k` neighbours in the other block, in both directions."""
    left_top_k = _TopKLists(left.items, right.items, k)
    right_top_k = _TopKLists(right.items, left.items, k)
    for offset, scores in _iter_score_batches(left, right):
        rows, columns = np.divmod(np.flatnonzero(scores >= min_score), scores.shape[1])
        hits = Hits(rows + offset, columns, scores[rows, columns])
        if is_diagonal:
            hits = hits.take(hits.query != hits.item)
        else:
            left_top_k.offer(hits)
        right_top_k.offer(Hits(hits.item, hits.query, hits.score))
    yield from (
        neighbours.rows()
        for neighbours in ([right_top_k] if is_diagonal else [left_top_k, right_top_k])
    )


def nearest_in_tiles(
    cells: DataFrame,
    item: str,
    feature: str,
    weight: str,
    k: int,
    min_score: float = 0.0,
    grouped: bool = False,
) -> DataFrame:
    """Return the top `k` neighbours by dot product for each item (`seed`), keeping scores of at least `min_score`.

    `cells` must have one positive weight per item and feature, and is read once. Set `grouped` to skip its shuffle
    if each item's cells are contiguous within one partition, as when they are exploded from one row. Only items that
    share a feature are neighbours. The result has `seed`, `rank`, `item` and `score`. Ties go to the smaller item.
    """
    cells = (
        cells.select(item, feature, weight).toDF("item", "feature", "weight").dropna()
    )
    min_score = max(min_score, np.finfo(float).tiny)
    if not grouped:
        cells = cells.repartition("item").sortWithinPartitions("item")
    id_fields = (
        StructField(f"{name}s", ArrayType(cells.schema[name].dataType))
        for name in ("item", "feature")
    )
    schema = StructType(
        [
            *id_fields,
            *StructType.fromDDL(
                "rows array<int>, columns array<int>, weights array<double>"
            ),
        ]
    )
    blocks = cells.mapInArrow(partial(_pack_partition, size=CELLS_PER_BLOCK), schema)
    blocks = stage(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        "blocks",
        options=_BLOCK_WRITE_OPTIONS,
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_row, right_row in zip(*batch.columns):
                is_diagonal = left_row["block"] == right_row["block"]
                yield from _search_tile(
                    _Block.unpack(left_row),
                    _Block.unpack(right_row),
                    is_diagonal,
                    k,
                    min_score,
                )

    # The join hint makes each task read its blocks from the staged table, avoiding both a broadcast and a shuffle.
    left, right = (
        blocks.select(F.struct("*").alias(side)) for side in ("left", "right")
    )
    tiles = left.join(
        right.hint("shuffle_replicate_nl"), F.col("left.block") <= F.col("right.block")
    )
    hits = tiles.mapInArrow(
        search_partition,
        cells.select("item", "item", "weight").toDF("seed", "item", "score").schema,
    )
    neighbours = top_k(hits, ["seed"], score_sort_order("score", "item"), k)
    return neighbours.select("seed", "rank", F.col("item").alias(item), "score")
