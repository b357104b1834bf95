"""Deduplicate read events into a single table that all downstream read-event jobs consume."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from manchete.sources import schemas
from manchete.sources.tables import create_stream_reader
from manchete.streaming.job import trigger

# Deduplication state grows without bound, so store it on disk in RocksDB with changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _deduplicate_locally(events: DataFrame) -> DataFrame:
    """Drop duplicate events within each Arrow batch before the shuffle. Only event IDs are sent to Python.

    Unlike a batch query, a streaming query deduplicates only after the shuffle, so a heavily duplicated event
    would overload a single task.
    """

    @F.pandas_udf("boolean")
    def is_first_occurrence(event_ids: pd.Series) -> pd.Series:
        return ~event_ids.duplicated()

    return events.where(is_first_occurrence.asNondeterministic()("event_id"))


class EventDeduplicator:
    """Appends each event exactly once, however late it or its duplicates arrive.

    Downstream jobs therefore do not need to track event IDs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._checkpoint = f"{base_dir}/checkpoint"
        self._rows = f"{base_dir}/rows"

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "1 minute". If None, process available data and stop."""
        writer = (
            _deduplicate_locally(events)
            .dropDuplicates(["event_id"])
            .writeStream.trigger(**trigger(interval))
        )
        with _query_start_lock, _state_store_defaults(self._spark):
            return writer.start(
                self._rows, "parquet", checkpointLocation=self._checkpoint
            )

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all available events and return the deduplicated `stream`."""
        self.start(events).awaitTermination()
        return self.stream()

    def stream(self) -> DataFrame:
        """Return a stream of deduplicated events from committed batches only. The job must be started first."""
        return create_stream_reader(
            self._spark, schemas.to_ddl(schemas.TABLES["read_events"])
        ).parquet(self._rows)
