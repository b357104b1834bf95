"""Tests for streaming jobs with clock skew, late-arriving events and duplicate deliveries."""

import os
import random
from datetime import timedelta
from threading import Lock

import numpy as np
import pyarrow.parquet as pq
import pytest

from manchete.catalogue.keywords import build_content_texts
from manchete.reading.interactions import article_labels
from manchete.reading.sequences import follow_ups
from manchete.sources import files
from manchete.sources.tables import stream_table
from manchete.streaming.events import EventDeduplicator
from manchete.streaming.intake import WeightedReads
from manchete.streaming.visits import ReadingSessions, RequestFollowUps
from tests import made_up
from tests.support import (
    collect_sorted_tuples,
)

NUM_CHUNKS = 3


def test_clock_skew_does_not_trigger_full_history_scan(spark, tmp_path, monkeypatch):
    def make_batch(days: list[int]):
        rows = [
            (
                day,
                None,
                "ana",
                made_up.EXPORTED_AT + timedelta(days=day, hours=12),
                None,
                None,
            )
            for day in days
        ]
        rows += [
            (None, day, "ana", None, f"p{day}", ts + timedelta(minutes=5))
            for day, _, _, ts, _, _ in rows
        ]
        id_schema = "request_id long, event_id long, user_id string"
        return spark.createDataFrame(
            rows, f"{id_schema}, requested_at timestamp, page string, read_at timestamp"
        )

    def spy_follow_ups(requests_df, reads_df):
        scanned_file_counts.append(len(reads_df.inputFiles()))
        return follow_ups(requests_df, reads_df)

    scanned_file_counts = []
    job = RequestFollowUps(spark, str(tmp_path))
    monkeypatch.setattr("manchete.streaming.visits.follow_ups", spy_follow_ups)
    job.apply(make_batch(list(range(20))), 1)
    job.apply(make_batch([-9000, 20]), 2)
    assert scanned_file_counts == [20, 2]
    assert collect_sorted_tuples(job.result()) == [
        (day, 1, f"p{day}") for day in (-9000, *range(21))
    ]


def test_clock_skew_does_not_trigger_full_session_scan(spark, tmp_path, monkeypatch):
    def timestamp_at(hours: float):
        return made_up.EXPORTED_AT + timedelta(hours=hours)

    def make_batch(user_id: str, hours: list[float]):
        rows = [
            (int(4 * hour), user_id, f"p{hour}", timestamp_at(hour)) for hour in hours
        ]
        return spark.createDataFrame(
            rows, "event_id long, user_id string, page string, read_at timestamp"
        )

    def spy_read_days(days, before):
        stored_df = original_read_days(days, before)
        scanned_file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    scanned_file_counts = []
    job = ReadingSessions(spark, str(tmp_path))
    original_read_days = job.sessions.read_days
    noon_offsets = [24 * day + 12 for day in range(20)]
    monkeypatch.setattr(job.sessions, "read_days", spy_read_days)
    job.apply(
        make_batch("ana", noon_offsets).union(
            make_batch("bot", [step / 2 for step in range(240)])
        ),
        1,
    )
    job.apply(make_batch("ana", [-9000 * 24, noon_offsets[-1] + 0.5]), 2)
    job.apply(make_batch("bot", [60.25]), 3)
    job.apply(make_batch("bot", [120]), 4)
    assert scanned_file_counts == [0, 1, 2, 4]
    sessions = (
        job.result()
        .toArrow()
        .sort_by([("user_id", "ascending"), ("started_at", "ascending")])
    )
    assert list(
        zip(
            *sessions.select(["started_at", "ended_at", "read_count"])
            .to_pydict()
            .values()
        )
    ) == [
        *(
            (timestamp_at(hour), timestamp_at(hour), 1)
            for hour in (-9000 * 24, *noon_offsets[:-1])
        ),
        (timestamp_at(noon_offsets[-1]), timestamp_at(noon_offsets[-1] + 0.5), 2),
        (timestamp_at(0), timestamp_at(120), 242),
    ]


def test_month_late_event_is_kept_and_duplicates_are_dropped(spark, tmp_path):
    def make_event(event_id: int, day: int) -> tuple:
        ts = made_up.EXPORTED_AT + timedelta(days=day)
        return event_id, "ana", "Logged", "a", ts, ts, 1, 1, 1.0, 1

    job = WeightedReads(spark, str(tmp_path / "work"), 1.0)
    deduplicator = EventDeduplicator(spark, str(tmp_path / "events"))
    (tmp_path / "read_events.parquet").mkdir()
    batches = [
        [make_event(1, 0), make_event(2, 30)],
        [make_event(1, 0), make_event(2, 30), make_event(3, 1), make_event(4, 29)],
    ]
    for batch_index, events in enumerate(batches):
        table = made_up.make_arrow_table("read_events", events)
        pq.write_table(
            table, tmp_path / "read_events.parquet" / f"{batch_index}.parquet"
        )
        job.catch_up(
            deduplicator.catch_up(stream_table(spark, str(tmp_path), "read_events"))
        )
    assert collect_sorted_tuples(job.result().select("event_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert any((tmp_path / "events" / "checkpoint" / "state").rglob("*.changelog"))
    assert not (tmp_path / "work" / "checkpoint" / "state").exists()


def test_bulk_duplicates_are_dropped_before_state_store(spark, tmp_path):
    ts = made_up.EXPORTED_AT
    events = [
        (i if i % 3 else 0, "ana", "Logged", "a", ts, ts, 1, 1, 1.0, 1)
        for i in range(30_000)
    ]
    made_up.write_tables(tmp_path, {"read_events": events})
    query = EventDeduplicator(spark, str(tmp_path / "work")).start(
        stream_table(spark, str(tmp_path), "read_events")
    )
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/work/rows").count() == 20_001
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )
