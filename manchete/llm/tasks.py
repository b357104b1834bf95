"""Helpers for running NumPy and Arrow functions inside Spark tasks, on blocks of bounded size."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from manchete.llm.arrays import run_start_mask, slice_by_size
from manchete.sources.scratch import scratch_broadcast, scratch_scope

# Bytes of text processed at a time. Intermediate arrays use tens of times as much memory.
BLOCK_BYTES = 2 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]

# For each overridden config key, its original value followed by the active overrides.
_values: dict[tuple[SparkSession, str], list[str]] = {}
_values_lock = threading.Lock()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config that does not affect results. The last context to exit restores it."""
    with _values_lock:
        values = _values.setdefault((spark, key), [spark.conf.get(key)])
        values.append(value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _values_lock:
            del values[values.index(value, 1)]
            spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _values[spark, key]


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice a column into blocks of about `block_bytes` without splitting any value."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes)


def with_measures(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    inputs: Sequence[Column | str] = (),
) -> DataFrame:
    """Add the columns that `func` computes for each block of texts. No other column leaves the JVM.

    If `inputs` is given, those columns are passed instead of the text, and the first determines the block boundaries.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch.field(0), block_bytes):
                yield pa.record_batch(
                    func(*batch[block].flatten()), schema=arrow_schema
                ).to_struct_array()

    # Unlike a projection, a generator prevents a downstream filter from evaluating the UDF a second time.
    output_columns = F.inline(
        F.array(compute_measures(F.struct(*(inputs or [sanitized_text()]))))
    )
    return docs.drop(*spark_schema.names).select("*", output_columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition. Columns missing from its output are filled with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            nulls = pa.nulls(max(map(len, columns.values())))
            yield pa.record_batch(
                {name: columns.get(name, nulls) for name in arrow_schema.names},
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of rows, with blocks sized by the `text` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in iter_blocks(batch["text"], block_bytes):
                yield from func(batch[block])

    return map_batches(df, process_partition, schema)


def rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by `bucket` so that no bucket is split across batches. Buckets must be of bounded size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = np.flatnonzero(
            run_start_mask(combined["bucket"].to_numpy())
        )[-1]
        pending = [combined[last_bucket_start:]]
        if last_bucket_start:
            yield combined[:last_bucket_start]
    yield from pending


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers cache it across tasks."""
    return scratch_broadcast(spark, model)


@contextmanager
def shared_briefly(spark: SparkSession, model: Any) -> Iterator[Broadcast]:
    """Like `broadcast_model`, but release the broadcast on exit. Tables staged inside the context are retained."""
    with scratch_scope(spark) as scope:
        model_bc = broadcast_model(spark, model)
        cleanup = scope.pop_all()
    with cleanup:
        yield model_bc
