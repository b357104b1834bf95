"""The Krylov basis for the truncated SVD: a growing set of vectors with one element per matrix column.

The sparse matrix X always stays on the cluster. The basis is broadcast if one block of it fits in `BLOCK_BYTES`,
so a pass over X needs no shuffle. Otherwise each block is a table: only the elements for the densest columns are
broadcast, and each partition of X receives just the other elements it needs. In both cases, X is partitioned by
row once and never reshuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions.vectors import zeros
from manchete.operators import blocks
from manchete.operators.relational import count_by, min_count_within_budget, skew_join
from manchete.operators.slices import (
    SLICE_SCHEMA,
    as_matrix,
    as_slice,
    assign_slice_numbers,
    to_rows,
    to_slices,
)
from manchete.operators.sparse_parts import (
    MOST_CELLS_PER_PART,
    PartitionedMatrix,
    as_part,
    cache_by_key,
    gram_times,
)
from manchete.sources.scratch import (
    RollingStage,
    scratch_broadcast,
    scratch_scope,
    stage,
)

_MIN_CELLS_PER_COLUMN = 3
_MIN_CELLS_PER_PART = 20_000
_TASKS_PER_CORE = 2
_ROWS_PER_BATCH = 10_000
_TASKS_PER_BLOCK = 2
_SLICES_PER_TASK = 8
_STEPS_PER_BLOCK = 8
_MIN_BYTES_PER_STEP = 1 << 20


class Basis(Protocol):
    """A tall-and-skinny matrix B with `width` columns, manipulated only through small matrices."""

    width: int

    def append_probes(self, count: int) -> None:
        """Append pseudo-random columns that depend only on the column ids of X."""

    def append_image(self, first: int) -> None:
        """Append X^T X B[:, first:], which takes one pass over X."""

    def products(self, first: int) -> np.ndarray:
        """Return B^T B[:, first:]."""

    def rewrite(self, first: int, transform: np.ndarray) -> None:
        """Replace B[:, first:] with B @ transform."""

    def table(self) -> DataFrame:
        """Return B as a DataFrame of `column` and `factors`."""

    def projections(self) -> DataFrame:
        """Return X B as a DataFrame of `row` and `factors`."""

    def close(self) -> None:
        """Release the data cached on the cluster."""


def _random_vectors(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` values between -1 and 1 for each 64-bit seed, using SplitMix64."""
    increments = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.astype(np.uint64)[:, None] + increments
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> np.uint64(31))).astype(np.int64) / 2.0**63


def _row_chunks(height: int, width: int) -> list[slice]:
    """Split the rows of a matrix into chunks that each take a fraction of `BLOCK_BYTES`."""
    step = math.ceil(
        max(blocks.BLOCK_BYTES / _STEPS_PER_BLOCK, _MIN_BYTES_PER_STEP)
        / (8 * max(width, 1))
    )
    return [
        slice(offset, min(offset + step, height)) for offset in range(0, height, step)
    ]


class BroadcastBasis:
    """A basis small enough to broadcast. X is cached by row, and row length is bounded by the height of the basis.

    A buffer for `max_width` vectors is preallocated, updated in place and broadcast a few vectors at a time,
    so the total memory used by copies stays small relative to the buffer.
    """

    def __init__(self, cells: DataFrame, columns: pa.Table, max_width: int):
        self._spark = cells.sparkSession
        self._columns = columns["column"].combine_chunks()
        self._seeds = columns["seed"].to_numpy()
        self._room = np.empty((max_width, len(columns)))
        self.width = len(columns["factors"][0])
        self._room[: self.width] = blocks.to_matrix(columns["factors"], self.width).T
        num_cells = pc.sum(columns["size"]).as_py()
        # Each task returns a dense block, which is only worth the cost if it aggregates several cells per column.
        useful_partitions = math.ceil(
            num_cells / max(_MIN_CELLS_PER_PART, _MIN_CELLS_PER_COLUMN * len(columns))
        )
        num_cores = self._spark.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(num_cells / MOST_CELLS_PER_PART),
            min(num_cores, useful_partitions),
        )
        self._tasks = min(num_partitions, _TASKS_PER_CORE * num_cores)
        broadcast_ids = self._shared_columns = scratch_broadcast(
            self._spark, self._columns
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, partition in as_part(batches, broadcast_ids.value):
                yield pa.record_batch(
                    {
                        name: [array.tobytes()]
                        for name, array in partition._asdict().items()
                    }
                )

        self._by_row = cells.repartition(num_partitions, "row")
        self._packed = self._by_row.mapInArrow(
            pack_partition, "rows binary, columns binary, values binary"
        ).persist()

    @property
    def _vectors(self) -> np.ndarray:
        return self._room[: self.width]

    def append_probes(self, count: int) -> None:
        for chunk in _row_chunks(len(self._seeds), count):
            self._room[self.width : self.width + count, chunk] = _random_vectors(
                self._seeds[chunk], count
            ).T
        self.width += count

    def append_image(self, first: int) -> None:
        last_block = self._vectors[first:]
        for chunk in _row_chunks(*last_block.shape):
            self._room[self.width :][chunk] = self._image(last_block[chunk])
        self.width += len(last_block)

    def _image(self, vectors: np.ndarray) -> np.ndarray:
        broadcast_vectors = self._spark.sparkContext.broadcast(vectors)
        gram_product = blocks.sum_over_partitions(
            self._packed,
            self._tasks,
            lambda packed: gram_times(packed, broadcast_vectors.value),
            vectors.shape,
        )
        broadcast_vectors.destroy()
        return gram_product

    def products(self, first: int) -> np.ndarray:
        return self._vectors @ self._vectors[first:].T

    def rewrite(self, first: int, transform: np.ndarray) -> None:
        end = first + transform.shape[1]
        for chunk in _row_chunks(len(self._seeds), transform.shape[1]):
            self._room[first:end, chunk] = transform.T @ self._vectors[:, chunk]
        self.width = end

    def table(self) -> DataFrame:
        factors = blocks.to_vectors(self._vectors.T)
        return self._spark.createDataFrame(
            pa.table({"column": self._columns, "factors": factors})
        )

    def projections(self) -> DataFrame:
        broadcast_ids = self._shared_columns
        broadcast_vectors = scratch_broadcast(self._spark, self._vectors)

        def project_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row_ids, partition in as_part(batches, broadcast_ids.value):
                yield from partition.project(
                    row_ids, broadcast_vectors.value
                ).to_batches(_ROWS_PER_BATCH)

        return self._by_row.mapInArrow(
            project_partition,
            self._by_row.select("row", zeros(0).alias("factors")).schema,
        )

    def close(self) -> None:
        self._packed.unpersist()


class _Block(NamedTuple):
    """Contiguous basis columns up to `end`, held as a stored table of slices and its cached copy."""

    stored: DataFrame
    cached: DataFrame
    end: int


class DistributedBasis:
    """A basis of any height, with its rows partitioned into slices of bounded size.

    Each block is written once and cached in slice order, so no pass shuffles, sorts or rewrites earlier blocks.
    """

    def __init__(self, cells: DataFrame, columns: DataFrame, width: int, capacity: int):
        self._spark = cells.sparkSession
        min_tasks = self._spark.sparkContext.defaultParallelism
        self._tasks = max(
            math.ceil(_TASKS_PER_BLOCK * columns.count() / capacity), min_tasks
        )
        columns = stage(
            assign_slice_numbers(columns, _SLICES_PER_TASK * self._tasks),
            "numbered-columns",
        )
        self._numbers = columns.select("column", "number")
        is_hot = F.col("size") >= max(
            min_count_within_budget(columns, "size", F.lit(1), capacity), 2
        )
        hot_columns = np.sort(
            columns.filter(is_hot).select("number").toArrow()["number"].to_numpy()
        )
        cells = skew_join(
            cells,
            columns.select("column", "number", "size", is_hot.alias("is_hot")),
            "column",
        )
        indexed_cells = cells.drop("column").withColumnRenamed("number", "column")
        self._matrix = PartitionedMatrix(
            indexed_cells, hot_columns, capacity, self._tasks
        )
        self._seeds = self._cache(to_slices(columns, "seed"))
        self._stages: dict[int, RollingStage] = defaultdict(
            lambda: RollingStage("basis")
        )
        self._blocks: list[_Block] = []
        self._pending: list[Callable[[np.ndarray, np.ndarray], np.ndarray]] = []
        self._pass = ExitStack()
        self.width = self._unchanged = 0
        if width:
            self._store(to_slices(columns, "factors"), 0, width)

    def _cache(self, slices: DataFrame) -> DataFrame:
        return cache_by_key(slices, "slice", self._tasks)

    def _store(self, slices: DataFrame, place: int, end: int) -> None:
        """Checkpoint `slices` as a single block that replaces all blocks from index `place` onward."""
        checkpointed = self._stages[place].advance(slices)
        for block in self._blocks[place:]:
            block.cached.unpersist()
        self._blocks[place:] = [_Block(checkpointed, self._cache(checkpointed), end)]
        self.width, self._unchanged, self._pending = end, end, []

    def _side_by_side(self) -> DataFrame:
        """Join the seeds and all blocks on `slice`, returning one row per slice."""
        joined = self._seeds.withColumnRenamed("vectors", "seeds")
        for index, block in enumerate(self._blocks):
            block_slices = block.cached.select(
                "slice", F.col("vectors").alias(f"block_{index}")
            )
            joined = joined.join(block_slices.hint("merge"), "slice")
        return joined

    def _current(self) -> Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]:
        """Return a function that decodes a `_side_by_side` batch into slices of B and applies pending updates."""
        updates = list(self._pending)

        def decode_slices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            for slice_id, height, seeds, *buffers in zip(*batch.to_pydict().values()):
                matrix = np.hstack(
                    [as_matrix(buffer, height) for buffer in buffers or [b""]]
                )
                for update in updates:
                    matrix = update(matrix, np.frombuffer(seeds, np.int64))
                yield slice_id, matrix

        return decode_slices

    def _settle(self, first: int) -> _Block:
        """Checkpoint the changed columns and all of B[:, first:] as the last block, and return that block."""
        unchanged_ends = [
            block.end
            for block in self._blocks
            if block.end <= min(first, self._unchanged)
        ]
        start = max(unchanged_ends, default=0)
        decode_slices = self._current()

        def extract_changes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    as_slice(slice_id, matrix[:, start:])
                    for slice_id, matrix in decode_slices(batch)
                )

        self._store(
            self._side_by_side().mapInArrow(extract_changes, SLICE_SCHEMA),
            len(unchanged_ends),
            self.width,
        )
        return self._blocks[-1]

    def append_probes(self, count: int) -> None:
        self._pending.append(
            lambda matrix, seeds: np.hstack([matrix, _random_vectors(seeds, count)])
        )
        self.width += count

    def append_image(self, first: int) -> None:
        count = self.width - first
        last_block = self._settle(first)
        self._pass.close()
        with scratch_scope(self._spark) as broadcasts:
            gram_product = self._matrix.gram_times(last_block.cached, count)
            self._pass = broadcasts.pop_all()
        # Cache without checkpointing: the product derives from stored tables in one step and is replaced next pass.
        self.width = self._unchanged = self.width + count
        self._blocks.append(_Block(gram_product, self._cache(gram_product), self.width))

    def products(self, first: int) -> np.ndarray:
        decode_slices = self._current()

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                matrix.T @ matrix[:, first:] for _, matrix in decode_slices(batch)
            )

        num_tasks = _TASKS_PER_CORE * self._spark.sparkContext.defaultParallelism
        return blocks.sum_over_partitions(
            self._side_by_side(), num_tasks, sum_batch, (self.width, self.width - first)
        )

    def rewrite(self, first: int, transform: np.ndarray) -> None:
        self._pending.append(
            lambda matrix, _: np.hstack([matrix[:, :first], matrix @ transform])
        )
        self.width, self._unchanged = first + transform.shape[1], min(
            first, self._unchanged
        )

    def _whole(self) -> DataFrame:
        return (
            self._settle(0)
            if self._pending or len(self._blocks) != 1
            else self._blocks[0]
        ).stored

    def table(self) -> DataFrame:
        return (
            to_rows(self._whole(), self.width)
            .join(self._numbers, "number")
            .select("column", "factors")
        )

    def projections(self) -> DataFrame:
        return stage(self._matrix.times(self._whole(), self.width), "projections")

    def close(self) -> None:
        basis_caches = [self._seeds, *(block.cached for block in self._blocks)]
        for cached in (self._matrix.packed, self._matrix.requests, *basis_caches):
            cached.unpersist()
        self._pass.close()


def _with_initial_factors(columns: DataFrame, start: DataFrame) -> DataFrame:
    """Add warm-start `factors`, filling missing ones with random values whose combined norm matches the rest."""
    columns = stage(columns.join(start, "column", "left"), "columns")
    width, num_missing = columns.agg(
        F.max(F.size("factors")), F.count_if(F.isnull("factors"))
    ).first()
    scale = math.sqrt(3 / max(num_missing, 1)) / 2.0**63
    random_factors = F.transform(
        zeros(width or 0), lambda _, index: F.xxhash64("column", index) * scale
    )
    return columns.withColumn("factors", F.coalesce("factors", random_factors))


def create_initial_basis(
    cells: DataFrame, block_width: int, max_blocks: int, start: DataFrame | None
) -> Basis | None:
    """Create a broadcast or distributed basis for `cells` (`row`, `column`, `value`), or None if there are no cells.

    The basis is empty unless `start` provides initial `column` and `factors` rows, and can grow to `max_blocks`.
    """
    columns = count_by(cells, ["column"], "size").withColumn(
        "seed", F.xxhash64("column")
    )
    columns = (
        columns.withColumn("factors", zeros(0))
        if start is None
        else _with_initial_factors(columns, start)
    )
    capacity = blocks.BLOCK_BYTES // (8 * block_width)
    collected = columns.limit(capacity + 1).toArrow()
    if len(collected) > capacity:
        return DistributedBasis(cells, columns, len(collected["factors"][0]), capacity)
    return (
        BroadcastBasis(cells, collected.sort_by("column"), max_blocks * block_width)
        if len(collected)
        else None
    )
