"""Convert blocks of vectors between Spark columns and NumPy arrays."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum size of a dense block that is collected or broadcast. Anything larger stays distributed.
BLOCK_BYTES = 64 << 20

_MOST_BLOCKS_COLLECTED = 2
_STRIPES_PER_BLOCK = 8


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-width vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def _sum_by_stripe(pieces: pa.Table) -> dict[int, np.ndarray]:
    """Merge the partial sums for each stripe."""
    totals: dict[int, np.ndarray] = {}
    for stripe, partial_sum in zip(pieces["stripe"].to_pylist(), pieces["piece"]):
        totals[stripe] = totals.get(stripe, 0.0) + np.frombuffer(
            partial_sum.as_buffer()
        )
    return totals


def _stripes_to_table(stripes: dict[int, np.ndarray]) -> pa.Table:
    return pa.table(
        {
            "stripe": list(stripes),
            "piece": [values.tobytes() for values in stripes.values()],
        }
    )


def sum_over_partitions(
    table: DataFrame,
    tasks: int,
    summand: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum `summand(batch)`, a matrix of bounded `shape`, over all batches of `table` using at most `tasks` tasks.

    If the partial sums are too large in total, they are split into stripes and reduced on the executors,
    so only the final sum is collected to the driver.
    """
    size_in_blocks = tasks * math.prod(shape) * 8 / BLOCK_BYTES
    num_stripes = (
        math.ceil(size_in_blocks * _STRIPES_PER_BLOCK)
        if size_in_blocks > _MOST_BLOCKS_COLLECTED
        else 1
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((summand(batch) for batch in batches), np.zeros(shape))
        yield from _stripes_to_table(
            dict(enumerate(np.array_split(total.ravel(), num_stripes)))
        ).to_batches()

    schema = "stripe long, piece binary"
    partials = table.coalesce(tasks).mapInArrow(sum_partition, schema)
    if num_stripes > 1:
        partials = partials.groupBy("stripe").applyInArrow(
            lambda group: _stripes_to_table(_sum_by_stripe(group)), schema
        )
    totals = _sum_by_stripe(partials.toArrow())
    return np.concatenate([totals[stripe] for stripe in range(num_stripes)]).reshape(
        shape
    )
