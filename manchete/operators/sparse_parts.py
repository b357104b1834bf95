"""A sparse matrix X partitioned by row into packed parts, and products of its Gram matrix X^T X with dense vectors."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from manchete.functions.vectors import zeros
from manchete.operators import blocks, slices
from manchete.operators.factors import project
from manchete.operators.placement import assign_row_partitions
from manchete.operators.relational import skew_join
from manchete.sources.scratch import scratch_broadcast, stage

MOST_CELLS_PER_PART = 2_000_000

_BLOCKS_PER_PART = 2
# Capped because a task allocates a sort buffer for the vector elements shuffled to each of its parts.
_MAX_PARTS_PER_TASK = 8
_PACKED_SCHEMA = "part long, numbers binary, rows binary, columns binary, values binary"


class MatrixPart(NamedTuple):
    """A set of complete rows of X in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns])

    def project(self, row_ids: pa.Array, vectors: np.ndarray) -> pa.Table:
        """Return each `row` and, as `factors`, its dot products with the rows of `vectors`."""
        projected = np.empty((len(row_ids), len(vectors)))
        for i, vector in enumerate(vectors):
            projected[:, i] = self.times(vector)
        return pa.table({"row": row_ids, "factors": blocks.to_vectors(projected)})


def _unpack(packed: pa.RecordBatch | pa.Table) -> Iterator[MatrixPart]:
    for arrays in packed.select(MatrixPart._fields).to_pylist():
        yield MatrixPart(
            *map(np.frombuffer, arrays.values(), (np.int64, np.int64, np.float64))
        )


def as_part(
    batches: Iterator[pa.RecordBatch], columns: pa.Array
) -> Iterator[tuple[pa.Array, MatrixPart]]:
    """Yield a partition's row ids and its cells as a `MatrixPart`, or nothing if the partition is empty."""
    if batches := list(batches):
        cells = pa.Table.from_batches(batches)
        rows = pc.dictionary_encode(cells["row"].combine_chunks())
        coordinates = (
            np.asarray(ids, np.int64)
            for ids in (rows.indices, pc.index_in(cells["column"], columns))
        )
        yield rows.dictionary, MatrixPart(*coordinates, cells["value"].to_numpy())


def gram_times(packed: pa.RecordBatch | pa.Table, vectors: np.ndarray) -> np.ndarray:
    """Compute X^T X v for each row v of `vectors`, summed over the parts of X in `packed`."""
    products = np.zeros(vectors.shape)
    for part in _unpack(packed):
        for product, vector in zip(products, vectors):
            product += np.bincount(
                part.columns, part.values * part.times(vector)[part.rows], len(vector)
            )
    return products


def cache_by_key(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Eagerly cache the rows partitioned and sorted by `key`, so grouping or joining on it needs no shuffle or sort."""
    cached_df = (
        rows.repartition(num_partitions, key).sortWithinPartitions(key).persist()
    )
    # Spark only uses a cache's partitioning once the cache is materialised.
    cached_df.write.format("noop").mode("append").save()
    return cached_df


def _pack(cells: pa.Table) -> pa.Table:
    """Pack a part into a single row, encoding each column as an index into the part's own `numbers`."""
    numbers = pc.unique(cells["column"]).sort()
    [(row_ids, part)] = as_part(cells.to_batches(), numbers)
    arrays = {
        name: [array.tobytes()]
        for name, array in {"numbers": numbers.to_numpy(), **part._asdict()}.items()
    }
    return pa.table(
        {
            "part": cells["part"][:1],
            **arrays,
            "ids": pa.ListArray.from_arrays([0, len(row_ids)], row_ids),
        }
    )


def _gram_product_for_part(
    packed: pa.Table, numbers: np.ndarray, is_hot: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    products = gram_times(packed, vectors).T
    masks = {slices.NO_PART: is_hot, packed["part"][0].as_py(): ~is_hot}
    return pa.Table.from_batches(
        [
            slices.as_pieces(part, numbers[mask], products[mask])
            for part, mask in masks.items()
        ]
    )


def _project_part(
    packed: pa.Table, _numbers: np.ndarray, _is_hot: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    return next(_unpack(packed)).project(packed["ids"][0].values, vectors)


class PartitionedMatrix:
    """X cached as parts of complete rows, each small enough that the vector elements it needs fit in a few blocks.

    Columns are numbered by `slices.assign_slice_numbers`, `block_height` is the number of rows per block, and slices
    are cached in `slice_tasks` partitions. The elements of the `hot` columns, which fit in one block and are needed by
    nearly every part, are broadcast, and each task returns their sums once for all its parts. The remaining elements
    are shuffled to the parts that need them, and rows are partitioned to keep the number of such parts low. Rows too
    large for one part are handled separately, using joins that spread them across tasks.
    """

    def __init__(
        self, cells: DataFrame, hot: np.ndarray, block_height: int, slice_tasks: int
    ):
        spark = cells.sparkSession
        cells = stage(cells, "numbered-cells")
        parts = assign_row_partitions(
            cells, block_height, _BLOCKS_PER_PART * block_height, MOST_CELLS_PER_PART
        )
        cells = stage(
            skew_join(cells.select("row", "column", "value"), parts, "row"),
            "placed-cells",
        )
        last_part, has_oversized_rows = cells.agg(
            F.max("part"), F.bool_or(F.isnull("part"))
        ).first()
        self._long = cells.filter("part IS NULL") if has_oversized_rows else None
        self._projected = cells.select("row", zeros(0).alias("factors")).schema
        self._parts = (last_part or 0) + 1
        self._tasks = max(self._parts, spark.sparkContext.defaultParallelism)
        self._hot = hot_broadcast = scratch_broadcast(spark, hot)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed in batch.to_pylist():
                    cold = np.setdiff1d(
                        np.frombuffer(packed["numbers"], np.int64),
                        hot_broadcast.value,
                        assume_unique=True,
                    )
                    yield slices.as_pieces(
                        packed["part"], cold, np.empty((len(cold), 0))
                    )

        schema = StructType.fromDDL(_PACKED_SCHEMA).add(
            "ids", ArrayType(cells.schema["row"].dataType)
        )
        packed = (
            cells.filter("part IS NOT NULL").groupBy("part").applyInArrow(_pack, schema)
        )
        self.packed = cache_by_key(packed, "part", self._tasks)
        self._slice_tasks = slice_tasks
        requests = self.packed.select("part", "numbers").mapInArrow(
            build_requests, slices.PIECE_SCHEMA
        )
        self.requests = cache_by_key(requests, "slice", slice_tasks)

    def gram_times(self, block: DataFrame, count: int) -> DataFrame:
        """Multiply X^T X by the last `count` vectors of `block`. Both the input and the result are slices."""
        products = self._per_part(
            self.packed.drop("ids"),
            block,
            count,
            _gram_product_for_part,
            slices.PIECE_SCHEMA,
        )
        if self._parts > (
            parallelism := block.sparkSession.sparkContext.defaultParallelism
        ):
            num_partitions = max(
                parallelism, math.ceil(self._parts / _MAX_PARTS_PER_TASK)
            )
            products = slices.combine_pieces(
                products.coalesce(num_partitions), count, self._hot
            )
        if self._long is not None:
            oversized_products = project(
                self._long,
                "column",
                "row",
                "value",
                self._long_times(block, count),
                count,
            )
            products = products.union(
                slices.to_pieces(
                    oversized_products.withColumnRenamed("column", "number")
                )
            )
        return slices.add_up(products, block, self._slice_tasks)

    def times(self, block: DataFrame, count: int) -> DataFrame:
        """Multiply X by the last `count` vectors of a block of slices, returning `row` and `factors`."""
        projected = self._per_part(
            self.packed, block, count, _project_part, self._projected
        )
        return (
            projected
            if self._long is None
            else projected.union(self._long_times(block, count))
        )

    def _long_times(self, block: DataFrame, count: int) -> DataFrame:
        vectors = slices.to_rows(block, count).withColumnRenamed("number", "column")
        return project(self._long, "row", "column", "value", vectors, count)

    def _per_part(
        self,
        parts: DataFrame,
        block: DataFrame,
        count: int,
        func: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` to each part, its column numbers, its hot-column mask and the vectors restricted to its columns."""
        hot = self._hot
        hot_rows = scratch_broadcast(
            block.sparkSession, slices.collect(block, count, self._hot)
        )

        def apply_to_part(packed: pa.Table, pieces: pa.Table) -> pa.Table:
            numbers = np.frombuffer(packed["numbers"][0].as_py(), np.int64)
            is_hot = np.isin(numbers, hot.value)
            matrix = np.empty((len(numbers), count))
            cold_values = np.frombuffer(
                b"".join(pieces.sort_by("slice")["vectors"].to_pylist())
            )
            matrix[is_hot] = hot_rows.value[np.searchsorted(hot.value, numbers[is_hot])]
            matrix[~is_hot] = cold_values.reshape((~is_hot).sum(), count)
            return func(packed, numbers, is_hot, np.ascontiguousarray(matrix.T))

        cold_pieces = slices.fetch_vectors(
            block, count, self.requests, self._slice_tasks
        ).repartition(self._tasks, "part")
        return (
            parts.groupBy("part")
            .cogroup(cold_pieces.groupBy("part"))
            .applyInArrow(apply_to_part, schema)
        )
