"""Tests for persisted job output: reruns, failure recovery, incremental updates and the CLI."""

import csv
import logging
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from manchete import cli
from manchete.models import content, engagement
from manchete.models.served import ModelFolders
from manchete.operators import running
from manchete.plans import catalogue, ingest, reading, training
from manchete.plans.portal import Portal
from manchete.reading import interactions, stored_histories
from manchete.reading.histories import unpack
from manchete.reading.stored_histories import StoredHistories
from manchete.session import run_concurrently
from manchete.sources import files, schemas
from manchete.sources.tables import read_table
from tests import made_up
from tests.support import assert_same_rows, run_reference_query, collect_sorted_tuples

EXPORT_FILES = {
    "articles": ["itens1.csv", "itens2.csv", "itens3.csv"],
    "reader_histories": ["treino1.csv", "treino2.csv"],
    "validation_readers": ["validacao.csv"],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Return a CSV export directory for the messy dataset and a directory of the expected ingested tables."""
    csv_dir = tmp_path_factory.mktemp("export")
    tables = made_up.generate_messy_portal()
    for name, shards in EXPORT_FILES.items():
        tables[name] = [
            tuple(None if value == "" else value for value in row)
            for row in tables[name]
        ]
        header = [
            schemas.CSV_HEADERS.get(column, column) for column in schemas.TABLES[name]
        ]
        for index, shard in enumerate(shards):
            with (csv_dir / shard).open("w", newline="", encoding="utf-8") as file:
                csv.writer(file).writerows(
                    [header, *tables[name][index :: len(shards)]]
                )
    return str(csv_dir), made_up.write_tables(tmp_path_factory.mktemp("loaded"), tables)


def fail(*_, **__):
    raise OSError("disk full")


def test_prepare_data_is_idempotent_and_output_supports_training(
    spark, export, tmp_path
):
    csv_dir, expected_dir = export
    staged_dir = made_up.write_tables(tmp_path, made_up.RULE_TABLES, skip=EXPORT_FILES)
    for _ in range(2):
        enriched_df = ingest.prepare_data(
            spark, csv_dir, csv_dir, staged_dir, staged_dir
        )
    ingest.ingest_validation_file(spark, csv_dir, staged_dir)
    assert_same_rows(
        enriched_df,
        run_reference_query(expected_dir, "enriched_articles").select(
            enriched_df.columns
        ),
    )
    for name in EXPORT_FILES:
        assert_same_rows(
            read_table(spark, staged_dir, name), read_table(spark, expected_dir, name)
        )
    assert Portal(spark, staged_dir)._has_stored("enriched_articles")
    assert_same_rows(
        training.content_tfidf(spark, staged_dir),
        run_reference_query(expected_dir, "content_tfidf"),
    )


def test_sampled_models_remain_usable_after_failed_retraining(
    spark, sample_dir, tmp_path, monkeypatch
):
    work_dir = str(tmp_path)
    run_concurrently(
        spark,
        lambda: training.train_engagement_model(
            spark, sample_dir, work_dir, sample=True
        ),
        lambda: training.train_content_model(spark, sample_dir, work_dir, sample=True),
    )
    monkeypatch.setattr(engagement, "truncated_svd", fail)
    with pytest.raises(OSError, match="disk full"):
        training.train_engagement_model(spark, sample_dir, work_dir)

    engagement_model, content_model = ModelFolders(work_dir).load(spark)
    user_type_counts = Counter(
        run_reference_query(sample_dir, "prepare_interactions")["user_type"].to_pylist()
    )
    assert engagement_model.matrix.groupBy().sum("read_count").first()[0] == -(
        -user_type_counts["Logged"] // 50
    )
    assert (
        0
        < content_model.vocabulary.documents
        <= -(-user_type_counts["Non-Logged"] // 50)
    )
    assert engagement_model.recommend().count() == 5 * engagement_model.readers.count()


def test_prepare_interactions_partitions_by_user_type_and_quarantines_ragged_rows(
    spark, messy_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "manchete"):
        reading.prepare_interactions(spark, messy_dir, str(tmp_path))
    counts = (
        run_reference_query(messy_dir, "stage_counts")
        .to_pandas()
        .pivot(index="user_type", columns="stage")["row_count"]
    )
    assert caplog.records[-1].args == tuple(
        counts[["listed", "entries", "cleaned"]].sum()
    )
    for user_type, expected_count in counts.cleaned.items():
        assert (
            spark.read.parquet(
                f"{tmp_path}/interactions.parquet/user_type={user_type}"
            ).count()
            == expected_count
        )
    ragged_count = sum(
        run_reference_query(messy_dir, "split_histories")["ragged"].to_pylist()
    )
    assert (
        read_table(spark, str(tmp_path), "ragged_histories").count() == ragged_count > 0
    )


def test_stored_interactions_are_reused_until_sources_change(
    spark, messy_dir, tmp_path, monkeypatch
):
    data_dir = made_up.write_tables(tmp_path, made_up.generate_messy_portal())
    for _ in range(2):
        reading.prepare_interactions(spark, data_dir, data_dir)
    monkeypatch.setattr(interactions, "prepare", fail)
    for job in (reading.click_matrix, reading.candidate_pool):
        assert_same_rows(
            job(spark, data_dir), run_reference_query(messy_dir, job.__name__)
        )
    monkeypatch.undo()
    made_up.write_tables(tmp_path, made_up.RULE_TABLES)
    assert reading.click_matrix(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "file", ["shard=1/part.parquet", "shard=1/more.parquet"], ids=["rewritten", "added"]
)
def test_nested_file_change_invalidates_stored_interactions(
    spark, messy_dir, tmp_path, file
):
    tables = made_up.generate_messy_portal()
    data_dir = made_up.write_tables(tmp_path, tables, skip=["reader_histories"])
    histories = made_up.make_arrow_table("reader_histories", tables["reader_histories"])
    table_dir = tmp_path / "reader_histories.parquet"
    (table_dir / "shard=1").mkdir(parents=True)
    pq.write_table(histories[:20], table_dir / "shard=1/part.parquet")
    reading.prepare_interactions(spark, data_dir, data_dir)
    pq.write_table(
        histories if (table_dir / file).exists() else histories[20:], table_dir / file
    )
    assert_same_rows(
        reading.click_matrix(spark, data_dir),
        run_reference_query(messy_dir, "click_matrix"),
    )


def test_training_samples_are_stratified_by_section(spark, sample_dir):
    sample = reading.stage_training_samples(spark, sample_dir).toArrow().to_pylist()
    population = run_reference_query(sample_dir, "prepare_interactions").to_pylist()
    assert Counter(tuple(row.values()) for row in sample) <= Counter(
        tuple(row.values()) for row in population
    )
    for user_type in ("Logged", "Non-Logged"):
        counts = Counter(
            row["section"] for row in population if row["user_type"] == user_type
        )
        sample_size = -(-counts.total() // 50)
        quotas = Counter(
            {
                section: sample_size * count // counts.total()
                for section, count in counts.items()
            }
        )
        by_remainder = sorted(
            counts,
            key=lambda section: (
                -(sample_size * counts[section] % counts.total()),
                section,
            ),
        )
        quotas.update(by_remainder[: sample_size - quotas.total()])
        assert (
            Counter(row["section"] for row in sample if row["user_type"] == user_type)
            == quotas
        )


def test_refresh_vocabulary_is_idempotent(spark, messy_dir, tmp_path):
    catalogue.refresh_vocabulary(spark, messy_dir, str(tmp_path))
    rerun_df = catalogue.refresh_vocabulary(spark, messy_dir, str(tmp_path))
    assert_same_rows(rerun_df, run_reference_query(messy_dir, "refresh_vocabulary"))


def test_merge_keeps_history_lists_aligned(spark, tmp_path):
    def make_df(name, *rows):
        return spark.createDataFrame(made_up.make_arrow_table(name, rows))

    def make_event(event_id, user_id, page, offset_micros, clicks, scroll):
        ts = made_up.EXPORTED_AT + timedelta(microseconds=offset_micros)
        return event_id, user_id, "Logged", page, ts, ts, clicks, None, scroll, 1

    start_millis = int(made_up.EXPORTED_AT.timestamp() * 1000)
    timestamps = f"{start_millis + 5}, {start_millis}, NaT"
    store = StoredHistories(spark, str(tmp_path))
    store.start_from_export(
        make_df(
            "reader_histories",
            (
                "ana",
                "Logged",
                3,
                "b, a, c",
                timestamps,
                "1, x, 3",
                "4, 5, 6",
                "7, 8, 9",
                "1, 1, 1",
                None,
            ),
            ("rui", "Logged", 2, "a, b", str(start_millis), "1", "1", "1", "1", None),
        )
    )
    events = [
        make_event(9, "ana", "b", 5999, 90, float("nan")),
        make_event(3, "eva", "a", 0, None, 1.5),
        make_event(4, "eva", "a,b", 0, 1, 1.0),
    ]
    for batch in (
        events,
        [*events, make_event(8, "ana", "b", 5000, 80, 80.0)],
        [make_event(7, "ana", "b", 5001, 70, 70.0)],
    ):
        store.merge(make_df("read_events", *batch))
        assert collect_sorted_tuples(
            unpack(store.histories.read()).drop("user_type", "read_at")
        ) == [
            ("ana", 0, "a", None, 5.0, 8.0, 1.0),
            ("ana", 1, "b", 90.0, None, None, 1.0),
            ("eva", 0, "a", None, None, 1.5, 1.0),
        ]
    assert collect_sorted_tuples(store.ragged.read().select("user_id")) == [("rui",)]
    assert collect_sorted_tuples(store.unusable.read().select("page", "reason")) == [
        ("a,b", "bad_page"),
        ("c", "missing_read_at"),
    ]


def test_merge_unpacks_only_affected_days(spark, tmp_path, monkeypatch):
    def make_events_df(event_ids):
        timestamps = (
            made_up.EXPORTED_AT.replace(hour=0) + timedelta(minutes=10 * (i // 2))
            for i in event_ids
        )
        rows = [
            (i, "ana", "Logged", f"p{i % 2}", ts, ts, 1, 1, 1.0, 1)
            for i, ts in zip(event_ids, timestamps)
        ]
        return spark.createDataFrame(made_up.make_arrow_table("read_events", rows))

    def spy_reopen(packed_df):
        unpacked_counts.append(original_reopen(packed_df).count())
        return original_reopen(packed_df)

    unpacked_counts = []
    original_reopen = stored_histories._reopen
    monkeypatch.setattr(stored_histories, "_reopen", spy_reopen)
    monkeypatch.setattr(running, "PIECE_ROWS", 50)
    store = StoredHistories(spark, str(tmp_path))
    store.merge(
        make_events_df([event_id for event_id in range(2880) if event_id != 1000])
    )
    store.merge(make_events_df([1000]))
    [row] = store.histories.read().collect()
    assert unpacked_counts == [0, 287]
    assert (row.history_size, row.event_id_history) == (
        2880,
        ", ".join(map(str, range(2880))),
    )


def test_only_high_volume_days_are_split_into_chunks(spark, tmp_path, monkeypatch):
    def spy_split(df, keys):
        user_counts.append(collect_sorted_tuples(df.groupBy("user_id").count()))
        return original_split(df, keys)

    def make_history(user_id, millis):
        ones = ", ".join("1" for _ in millis)
        return (
            user_id,
            "Logged",
            0,
            ones,
            ", ".join(map(str, millis)),
            ones,
            ones,
            ones,
            ones,
            None,
        )

    def make_event(event_id, user_id, millis):
        ts = datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=millis)
        return event_id, user_id, "Logged", "1", ts, ts, 1, 1, 1.0, 1

    user_counts = []
    original_split = running._small_and_large
    monkeypatch.setattr(running, "_small_and_large", spy_split)
    monkeypatch.setattr(running, "PIECE_ROWS", 10)
    store = StoredHistories(spark, str(tmp_path))
    histories = [
        make_history("ana", range(8)),
        make_history("ana", range(4, 12)),
        make_history("eva", [0]),
        make_history("rui", range(8)),
    ]
    store.start_from_export(
        spark.createDataFrame(made_up.make_arrow_table("reader_histories", histories))
    )
    events = [make_event(millis, "rui", millis) for millis in range(7, 12)] + [
        make_event(1, "eva", 86_400_000)
    ]
    store.merge(spark.createDataFrame(made_up.make_arrow_table("read_events", events)))
    expected_history = ", ".join(map(str, range(12)))
    actual_df = store.histories.read().select("user_id", "timestamp_history")
    assert collect_sorted_tuples(actual_df) == [
        ("ana", expected_history),
        ("eva", "0, 86400000"),
        ("rui", expected_history),
    ]
    assert user_counts == [[("ana", 12)], [("rui", 12)]]


def test_invalid_events_are_quarantined_exactly_once(spark, tmp_path):
    ts = made_up.EXPORTED_AT
    events = [
        (1, None, "Logged", "a", ts, ts, 1, 2, 3.0, 4),
        (2, "ana", None, "a", ts, ts, None, None, None, None),
        (3, "ana", "Logged", "a", None, ts, 1, 2, 3.0, 4),
        (4, "ana", "Logged", None, ts, ts, 1, 2, 3.0, 4),
        (5, "ana", "Logged", "", ts, ts, 1, 2, 3.0, 4),
        (6, "ana", "Logged", "a", ts, ts, 1, 2, 3.0, 4),
    ]
    store = StoredHistories(spark, str(tmp_path))
    store.segments.parts_per_merge = 2
    for batch in (2 * events, events, []):
        store.merge(
            spark.createDataFrame(made_up.make_arrow_table("read_events", batch))
        )
        assert collect_sorted_tuples(
            store.histories.read().select("user_id", "history_size", "history")
        ) == [("ana", 1, "a")]
    assert collect_sorted_tuples(
        store.unusable.read().select(
            "event_id", "page", F.isnull("read_at"), "time_on_page", "reason"
        )
    ) == [
        (1, "a", False, 2.0, "missing_user_id"),
        (2, "a", False, None, "odd_type"),
        (3, "a", True, 2.0, "missing_read_at"),
        (4, None, False, 2.0, "bad_page"),
        (5, "", False, 2.0, "bad_page"),
    ]


def test_cli_runs_job_with_options(spark, messy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "first_rows",
            "--data-dir",
            messy_dir,
            "--count",
            "2",
            "--save-to",
            f"{tmp_path}/rows",
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rows").select("rank")
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    "arguments", [["--help"], ["stage_training_samples", "--help"]]
)
def test_cli_help_includes_job_description(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        cli.main(arguments)
    assert "2% sample" in capsys.readouterr().out


def test_docs_list_all_cli_jobs():
    jobs_doc = (
        Path(__file__)
        .parent.parent.joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(cli.jobs())
