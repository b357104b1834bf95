"""Packed reader histories, updated incrementally with live reads for the next training run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.functions.parsing import LIST_SEPARATOR, finite_or_null, list_length
from manchete.functions.periods import DAY, period_number
from manchete.operators import running
from manchete.operators.relational import broadcast_if_small, count_by, skew_join
from manchete.reading.histories import (
    LIST_COLUMNS,
    MEASURES,
    ragged_rows,
    unpack,
    zip_lists,
)
from manchete.reading.readers import READER_KEYS, has_user_type
from manchete.session import run_concurrently
from manchete.sources import schemas
from manchete.sources.incremental import AppendTable, KeyedTable
from manchete.sources.scratch import stage

# A seventh list stores each entry's event ID, so deduplication keeps the highest ID across merges too.
_LIST_COLUMNS = {**LIST_COLUMNS, "event_id": "event_id_history"}
_PACKED_SCHEMA = {
    **dict.fromkeys(READER_KEYS, "string"),
    "history_size": "bigint",
    **dict.fromkeys(_LIST_COLUMNS.values(), "string"),
}
_SEGMENT_KEYS = [*READER_KEYS, "day"]
_ENTRY_SCHEMA = {
    **dict.fromkeys(READER_KEYS, "string"),
    "page": "string",
    "read_at": "timestamp",
    **dict.fromkeys(MEASURES, "double"),
    "event_id": "bigint",
}


def _to_entries(reads: DataFrame) -> DataFrame:
    """Convert reads to the entry schema, adding a rejection `reason` that is null for valid rows."""
    page = F.col("page")
    reason = (
        F.when(F.isnull("user_id"), "missing_user_id")
        .when(~has_user_type().eqNullSafe(True), "odd_type")
        .when(F.isnull("read_at"), "missing_read_at")
        .when(page.isNull() | (page == "") | page.contains(","), "bad_page")
    )
    normalized_cols = {
        "read_at": F.timestamp_millis(F.unix_millis("read_at")),
        **{
            measure: finite_or_null(F.col(measure).cast("double"))
            for measure in MEASURES
        },
    }
    return reads.withColumns(normalized_cols).select(
        *_ENTRY_SCHEMA, reason.alias("reason")
    )


def _filter_valid(entries: DataFrame) -> DataFrame:
    return entries.filter(F.isnull("reason")).drop("reason")


def _reopen(packed: DataFrame) -> DataFrame:
    """Unpack rows produced by `_pack_segments` into individual entries."""
    numeric_cols = {
        name: F.nullif(name, F.lit("")).cast(_ENTRY_SCHEMA[name])
        for name in (*MEASURES, "event_id")
    }
    read_at = F.timestamp_millis(F.col("read_at").cast("long"))
    return (
        zip_lists(packed, _LIST_COLUMNS)
        .withColumns({"read_at": read_at, **numeric_cols})
        .select(*_ENTRY_SCHEMA)
    )


def _with_day(entries: DataFrame) -> DataFrame:
    return entries.withColumn("day", period_number(F.col("read_at"), DAY))


def _concat_packed_rows(
    packed: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Concatenate packed rows, in order, into one row per key. Using a single sorted array keeps all lists aligned."""
    parts = F.sort_array(
        F.collect_list(F.struct(*order_by, *_LIST_COLUMNS.values()))
    ).alias("parts")
    list_cols = [
        F.array_join(f"parts.{name}", LIST_SEPARATOR, "").alias(name)
        for name in _LIST_COLUMNS.values()
    ]
    aggregated = packed.groupBy(*keys).agg(
        F.sum("history_size").alias("history_size"), parts
    )
    return aggregated.select(*keys, "history_size", *list_cols)


def _pack_daily_segments(entries: DataFrame, all_fit: bool) -> DataFrame:
    """Deduplicate reads and pack them into one segment per reader and day.

    If each segment fits in one range bucket (`all_fit`), all steps share one shuffle. Otherwise, pack bucket by bucket.
    """
    if all_fit:
        entries = entries.repartition(*_SEGMENT_KEYS)
    read_keys = ["read_at", "page"]
    latest_event = F.max(F.struct("event_id", *MEASURES)).alias("source")
    reads = (
        entries.groupBy(*_SEGMENT_KEYS, *read_keys)
        .agg(latest_event)
        .select(*_SEGMENT_KEYS, *read_keys, "source.*")
    )
    values = {
        **{field: F.col(field) for field in _LIST_COLUMNS},
        "read_at": F.unix_millis("read_at"),
    }
    single_entry_cols = {
        "history_size": F.lit(1),
        **{
            list_col: values[field].cast("string")
            for field, list_col in _LIST_COLUMNS.items()
        },
    }
    reads = running.with_range_buckets(
        reads, _SEGMENT_KEYS, read_keys, all_fit
    ).withColumns(single_entry_cols)
    buckets = _concat_packed_rows(reads, [*_SEGMENT_KEYS, "piece"], read_keys)
    return (
        buckets.drop("piece")
        if all_fit
        else _concat_packed_rows(buckets, _SEGMENT_KEYS, ["piece"])
    )


def _pack_segments(entries: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Pack all entries into segments. Only `hot_keys` (readers or reader-days) may exceed one range bucket."""
    entries = _with_day(entries)
    hot_keys = stage(hot_keys, "busy")
    if hot_keys.isEmpty():
        return _pack_daily_segments(entries, all_fit=True)
    hot_keys = broadcast_if_small(hot_keys)
    small_segments = _pack_daily_segments(
        skew_join(entries, hot_keys, hot_keys.columns, "left_anti"), all_fit=True
    )
    return small_segments.unionByName(
        _pack_daily_segments(
            skew_join(entries, hot_keys, hot_keys.columns, "left_semi"), all_fit=False
        )
    )


def _count_entries(entries: DataFrame) -> DataFrame:
    """Return a row count (`size`) for each segment of valid entries and for each distinct invalid entry."""
    detail_cols = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in _ENTRY_SCHEMA
        if name not in READER_KEYS
    }
    return count_by(
        _with_day(entries).withColumns(detail_cols),
        [*_ENTRY_SCHEMA, "day", "reason"],
        "size",
    )


class StoredHistories:
    """Stores one packed, time-ordered history per reader and user type, and quarantines invalid records.

    Histories are assembled from `segments`, which holds the same lists with one row per reader and day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.segments = KeyedTable(
            spark,
            f"{folder}/segments",
            schemas.to_ddl({**_PACKED_SCHEMA, "day": "bigint"}),
            _SEGMENT_KEYS,
        )
        self.histories = KeyedTable(
            spark, f"{folder}/histories", schemas.to_ddl(_PACKED_SCHEMA), READER_KEYS
        )
        self.ragged = AppendTable(
            spark, f"{folder}/ragged", schemas.to_ddl(schemas.READER_HISTORIES)
        )
        self.unusable = AppendTable(
            spark,
            f"{folder}/unusable",
            schemas.to_ddl({**_ENTRY_SCHEMA, "reason": "string"}),
        )

    def start_from_export(self, histories: DataFrame) -> None:
        """Initialize the tables from the exported histories, unless a previous run already did."""
        entries = _to_entries(
            unpack(histories).withColumn("event_id", F.lit(None).cast("long"))
        )

        def initialize_histories() -> None:
            if not self.segments.has(0):
                sizes = histories.groupBy(*READER_KEYS).agg(
                    F.sum(list_length(F.col("history"))).alias("size")
                )
                hot_keys = sizes.filter(F.col("size") > running.PIECE_ROWS).select(
                    *READER_KEYS
                )
                self.segments.start(_pack_segments(_filter_valid(entries), hot_keys))
            self.histories.start(
                _concat_packed_rows(self.segments.read(), READER_KEYS, ["day"])
            )

        run_concurrently(
            self._spark,
            initialize_histories,
            lambda: self.ragged.start(ragged_rows(histories)),
            lambda: self.unusable.start(entries.dropna(subset=["reason"])),
        )

    def merge(self, events: DataFrame) -> None:
        """Merge live reads, unpacking only the affected segments. After a failure, retry with the same events."""
        entries = _to_entries(events)
        entry_counts = stage(_count_entries(entries), "tally")
        affected_segments = _filter_valid(entry_counts).select(*_SEGMENT_KEYS, "size")

        def upsert_histories() -> None:
            stored_segments = self.segments.read()
            # A segment can exceed one range bucket only if its new or stored entries fill more than half a bucket.
            sizes = affected_segments.union(
                stored_segments.select(*_SEGMENT_KEYS, "history_size")
            )
            hot_keys = sizes.filter(F.col("size") > running.PIECE_ROWS // 2).select(
                *_SEGMENT_KEYS
            )
            stored_entries = _reopen(
                stored_segments.join(affected_segments, _SEGMENT_KEYS, "semi")
            )
            self.segments.add(
                _pack_segments(
                    _filter_valid(entries).unionByName(stored_entries), hot_keys
                )
            )

            # Rebuild each affected reader's history from the newly written segments and the unchanged ones.
            affected_days = affected_segments.groupBy(*READER_KEYS).agg(
                F.collect_list("day").alias("days")
            )
            unchanged = (
                stored_segments.join(affected_days, READER_KEYS)
                .filter(~F.array_contains("days", F.col("day")))
                .drop("days")
            )
            current_segments = unchanged.repartition(*READER_KEYS).unionByName(
                self.segments.last_added().repartition(*READER_KEYS)
            )
            self.histories.add(
                _concat_packed_rows(current_segments, READER_KEYS, ["day"])
            )

        quarantined_ids = self.unusable.read().select("event_id")
        newly_rejected = skew_join(
            entry_counts.dropna(subset=["reason"]),
            quarantined_ids,
            "event_id",
            "left_anti",
        )
        run_concurrently(
            self._spark, upsert_histories, lambda: self.unusable.add(newly_rejected)
        )
