"""A tall dense matrix stored as a table of slices, each packing a bounded number of rows into one binary value.

A row's `number` encodes its slice id in the high bits and its offset within the slice in the low bits. A piece is a
subset of one slice's rows, sent to or from a `part` of another matrix. This lets Spark shuffle a few large values
instead of individual rows.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.operators import blocks

SLICE_SCHEMA = "slice long, height long, vectors binary"
PIECE_SCHEMA = "slice long, part long, places binary, vectors binary"
# Sentinel `part` value for a piece that is not assigned to any part.
NO_PART = -1

_OFFSET_BITS = 32
_BATCH_BYTES = 4 << 20


def assign_slice_numbers(rows: DataFrame, num_slices: int) -> DataFrame:
    """Hash-partition rows by their unique `column` into `num_slices` slices and add each row's `number`."""
    sliced_df = rows.withColumn(
        "slice", F.pmod(F.xxhash64("column"), F.lit(num_slices))
    )
    offset = F.row_number().over(Window.partitionBy("slice").orderBy("column")) - 1
    return sliced_df.withColumn("number", F.shiftleft("slice", _OFFSET_BITS) + offset)


def as_matrix(vectors: bytes, height: int) -> np.ndarray:
    """Decode the binary value of a slice or piece into a matrix with `height` rows."""
    return np.frombuffer(vectors).reshape(height, -1)


def as_slice(number: int, matrix: np.ndarray) -> pa.RecordBatch:
    """Encode a matrix as a single `SLICE_SCHEMA` record."""
    return pa.record_batch(
        {"slice": [number], "height": [len(matrix)], "vectors": [matrix.tobytes()]}
    )


def as_pieces(part: int, numbers: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    """Encode matrix rows as one `PIECE_SCHEMA` record per slice. Their `numbers` must be in ascending order."""
    slice_ids, starts = np.unique(numbers >> _OFFSET_BITS, return_index=True)
    arrays = {"places": numbers.astype(np.uint32), "vectors": matrix}
    encoded = {
        name: [piece.tobytes() for piece in np.split(array, starts)[1:]]
        for name, array in arrays.items()
    }
    binary_cols = {
        name: pa.array(pieces, pa.binary()) for name, pieces in encoded.items()
    }
    return pa.record_batch(
        {"slice": slice_ids, "part": np.full(len(slice_ids), part), **binary_cols}
    )


def _values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        blocks.to_matrix(column, len(column[0]))
        if pa.types.is_list(column.type)
        else column.to_numpy()
    )


def to_slices(rows: DataFrame, value_col: str) -> DataFrame:
    """Pack a numeric or vector column into slices. `rows` must come from `assign_slice_numbers`."""

    def pack_slice(group: pa.Table) -> pa.Table:
        return pa.table(
            as_slice(
                group["slice"][0].as_py(), _values(group.sort_by("number")[value_col])
            )
        )

    return (
        rows.select("slice", "number", value_col)
        .groupBy("slice")
        .applyInArrow(pack_slice, SLICE_SCHEMA)
    )


def to_pieces(rows: DataFrame) -> DataFrame:
    """Pack rows with a unique `number` and their `factors` into `NO_PART` pieces."""

    def pack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by("number")
            yield as_pieces(
                NO_PART, batch["number"].to_numpy(), _values(batch["factors"])
            )

    return rows.mapInArrow(pack_pieces, PIECE_SCHEMA)


def to_rows(slices: DataFrame, count: int) -> DataFrame:
    """Unpack slices into each row's `number` and its last `count` elements as `factors`."""

    def unpack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in _rows(batches):
            numbers = (record["slice"] << _OFFSET_BITS) + np.arange(record["height"])
            yield pa.record_batch(
                {"number": numbers, "factors": blocks.to_vectors(_last(record, count))}
            )

    return slices.mapInArrow(unpack_slices, "number long, factors array<double>")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _last(whole: dict, count: int) -> np.ndarray:
    matrix = as_matrix(whole["vectors"], whole["height"])
    return matrix[:, matrix.shape[1] - count :]


def collect(slices: DataFrame, count: int, numbers: Broadcast) -> np.ndarray:
    """Collect the last `count` elements of the rows with the given ascending `numbers`. They must fit in one block."""

    def select_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in _rows(batches):
            start = record["slice"] << _OFFSET_BITS
            offsets = (
                numbers.value[
                    slice(
                        *np.searchsorted(
                            numbers.value, [start, start + record["height"]]
                        )
                    )
                ]
                - start
            )
            yield as_slice(record["slice"], _last(record, count)[offsets])

    selected = slices.mapInArrow(select_rows, SLICE_SCHEMA).toArrow().sort_by("slice")
    return np.frombuffer(b"".join(selected["vectors"].to_pylist())).reshape(
        len(numbers.value), count
    )


def _map_slices(
    pieces: DataFrame, slices: DataFrame, func: Callable, schema: str, tasks: int
) -> DataFrame:
    """Apply `func` to each slice and an iterator over its pieces, without loading all the pieces into memory."""

    def apply_per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), itemgetter("slice")):
            yield from func(next(group), group)

    # Spark skips this shuffle if both inputs are cached and partitioned by slice into `tasks` partitions.
    combined_df = pieces.unionByName(slices, allowMissingColumns=True).repartition(
        tasks, "slice"
    )
    return combined_df.sortWithinPartitions(
        "slice", F.asc_nulls_first("part")
    ).mapInArrow(apply_per_slice, schema)


def fetch_vectors(
    slices: DataFrame, count: int, requests: DataFrame, tasks: int
) -> DataFrame:
    """Look up the rows of pieces that lack vectors, returning `slice`, `part` and the last `count` elements as `vectors`."""

    def lookup_vectors(whole: dict, pieces: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        matrix = _last(whole, count)
        buffer = []
        buffer_bytes = 0
        for piece in pieces:
            vectors = matrix[np.frombuffer(piece["places"], np.uint32)].tobytes()
            buffer.append(
                {"slice": piece["slice"], "part": piece["part"], "vectors": vectors}
            )
            if (buffer_bytes := buffer_bytes + len(vectors)) > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return _map_slices(
        requests, slices, lookup_vectors, "slice long, part long, vectors binary", tasks
    )


def combine_pieces(pieces: DataFrame, count: int, numbers: Broadcast) -> DataFrame:
    """Sum the `NO_PART` pieces within each task (a map-side combine) and pass the others through.

    Each summed row must have `count` elements and be listed in `numbers`, which must fit in one block.
    """

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(numbers.value), count))
        is_seen = np.zeros(len(numbers.value), bool)
        for batch in batches:
            yield batch.filter(pc.not_equal(batch["part"], NO_PART))
            for piece in batch.filter(pc.equal(batch["part"], NO_PART)).to_pylist():
                offsets = np.frombuffer(piece["places"], np.uint32).astype(np.int64)
                rows = np.searchsorted(
                    numbers.value, (piece["slice"] << _OFFSET_BITS) + offsets
                )
                totals[rows] += as_matrix(piece["vectors"], len(rows))
                is_seen[rows] = True
        yield as_pieces(NO_PART, numbers.value[is_seen], totals[is_seen])

    return pieces.mapInArrow(combine_partition, PIECE_SCHEMA)


def add_up(pieces: DataFrame, like: DataFrame, tasks: int) -> DataFrame:
    """Sum the pieces into slices with the same heights as those in `like`. Every slice must have at least one piece."""

    def sum_pieces(
        whole: dict, slice_pieces: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        matrix = None
        for piece in slice_pieces:
            offsets = np.frombuffer(piece["places"], np.uint32)
            vectors = as_matrix(piece["vectors"], len(offsets))
            if matrix is None:
                matrix = np.zeros((whole["height"], vectors.shape[1]))
            matrix[offsets] += vectors
        yield as_slice(whole["slice"], matrix)

    return _map_slices(
        pieces, like.select("slice", "height"), sum_pieces, SLICE_SCHEMA, tasks
    )
