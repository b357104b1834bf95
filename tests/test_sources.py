"""Test CSV ingestion, version publishing, incremental tables and scratch storage."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest
from manchete.plans import catalogue, ingest
from manchete.sources import files, schemas, scratch, versions
from manchete.sources.scratch import RollingStage, scratch_scope, stage
from manchete.sources.tables import read_table, repartition_if_small
from tests import made_up
from tests.support import assert_same_rows, run_reference_query, collect_sorted_tuples

# Synthetic field values that CSV readers are known to parse incorrectly.
EDGE_CASE_STRINGS = [
    "a\r\nb\rc\nd",
    " x\\",
    '\\"q", "',
    '"',
    '""',
    "\r",
    "\n",
    ' "a" ',
    "NA",
    "null",
    "#1",
    "ação 台北 📰",
    "\t",
]


def write_csv(path: Path, header, rows, line_ending="\n", encoding="utf-8"):
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_ending).writerows([header, *rows])


def test_article_ingestion_preserves_characters_across_csv_formats(spark, tmp_path):
    export_dir = tmp_path / "export [2024] {a}"
    export_dir.mkdir()
    header = list(schemas.ARTICLES)
    rows = [
        (f"p{i}", "", "x", text, text, text * 3, text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    rows.append(tuple(header))
    write_csv(export_dir / "itens1.csv", header, rows)
    write_csv(export_dir / "itens2.csv", header, rows, line_ending="\r\n")
    write_csv(
        export_dir / "itens 3.csv",
        header[::-1],
        [row[::-1] for row in rows],
        encoding="utf-8-sig",
    )
    write_csv(export_dir / "itens4.csv", header, [])
    write_csv(export_dir / "outros.csv", ["other"], [["ignored"]])
    staged_df = ingest.ingest_article_shards(
        spark, str(export_dir), str(tmp_path / "staged")
    )
    assert collect_sorted_tuples(staged_df) == sorted(
        3 * [tuple(text or None for text in row) for row in rows]
    )


def test_rule_tables_are_loaded_by_file_name(spark, tmp_path):
    for name, rules in made_up.RULE_TABLES.items():
        write_csv(tmp_path / f"{name}.csv", schemas.TABLES[name], rules)
    counts_df = ingest.ingest_rules(spark, str(tmp_path), str(tmp_path / "staged"))
    assert dict(counts_df.collect()) == {
        name: len(rules) for name, rules in made_up.RULE_TABLES.items()
    }
    for name, rules in made_up.RULE_TABLES.items():
        assert collect_sorted_tuples(
            read_table(spark, str(tmp_path / "staged"), name)
        ) == sorted(rules)


def test_large_stop_word_and_rule_tables_are_fully_applied(spark, tmp_path):
    tables = made_up.generate_messy_portal()
    tables["stop_words"] = [
        *zip(f"unused{i}" for i in range(20_000)),
        *tables["stop_words"],
    ]
    tables["section_aliases"] = [
        *((f"unused{i}", "xx") for i in range(20_000)),
        *tables["section_aliases"],
    ]
    data_dir = made_up.write_tables(tmp_path, tables)
    for job in (catalogue.content_text, catalogue.audit_catalogue):
        assert_same_rows(
            job(spark, data_dir), run_reference_query(data_dir, job.__name__)
        )


def test_shards_with_different_schemas_are_merged_by_column_name(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["body", "page"], [["text", "p1"]])
    write_csv(tmp_path / "b.csv", ["page", "update_id", "title"], [["p2", 2**40, ""]])
    merged_df = ingest.merge_unlike_shards(
        spark, str(tmp_path), str(tmp_path / "staged")
    )
    assert collect_sorted_tuples(
        merged_df.select("page", "update_id", "title", "body")
    ) == [
        ("p1", None, None, "text"),
        ("p2", 2**40, None, None),
    ]


def test_unpublished_version_is_not_visible(spark, tmp_path):
    base_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        versions.get_latest_version(spark, base_dir)
    first_draft = versions.Draft(spark, base_dir)
    first_draft.write("rows", spark.range(3))
    first_draft.publish(note="kept")
    versions.Draft(spark, base_dir).write("rows", spark.range(99))
    assert versions.get_latest_version(spark, base_dir).facts == {"note": "kept"}

    snapshot_df = versions.get_latest_version(spark, base_dir).read("rows")
    retry_draft = versions.Draft(spark, base_dir)
    retry_draft.write("rows", spark.range(5))
    assert retry_draft.publish().number == 2
    assert (
        versions.get_latest_version(spark, base_dir).read("rows").count(),
        snapshot_df.count(),
    ) == (5, 3)


SCHEMA = "key string, value bigint"


def input_files_exist(df) -> list[bool]:
    return list(
        {Path(urlparse(file_uri).path).exists() for file_uri in df.inputFiles()}
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = stage(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_df = stage(unscoped_df, "inside")
        assert input_files_exist(scoped_df) == [True]
    assert (input_files_exist(unscoped_df), input_files_exist(scoped_df)) == (
        [True],
        [False],
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(unscoped_df.inputFiles()[0]).path.startswith(
        urlparse(checkpoint_dir).path
    )


def test_scratch_tables_fall_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with scratch_scope(session):
        file_uri = stage(session.range(3), "rows").inputFiles()[0]
    assert urlparse(file_uri).path.startswith(
        urlparse(session.conf.get("spark.sql.warehouse.dir")).path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_local_dir_is_verified_as_shared_once_on_cluster(spark, monkeypatch, master):
    def simulate_unshared_storage(df, path, session):
        return write_and_reopen(df, path, session).filter("id > 0")

    write_and_reopen = scratch._write_and_reopen
    monkeypatch.setattr(scratch, "_proven_shared", set())
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="every executor"
    ):
        patch.setattr(scratch, "_write_and_reopen", simulate_unshared_storage)
        stage(spark.range(3), "rows")
    assert stage(spark.range(3), "rows").count() == 3
    monkeypatch.setattr(scratch, "_is_shared", lambda *_: False)
    assert stage(spark.range(3), "rows").count() == 3


def test_rolling_checkpoint_retains_only_latest_state(spark):
    checkpoint = RollingStage("steps")
    first_df = checkpoint.advance(spark.range(3))
    second_df = checkpoint.advance(first_df.filter("id > 0"))
    assert (input_files_exist(first_df), collect_sorted_tuples(second_df)) == (
        [False],
        [(1,), (2,)],
    )


def test_only_tables_with_few_files_are_repartitioned(spark, large_dir):
    single_file_df = read_table(spark, large_dir, "articles")
    multi_file_df = stage(
        single_file_df.repartition(spark.sparkContext.defaultParallelism), "many"
    )
    assert repartition_if_small(multi_file_df) is multi_file_df
    assert repartition_if_small(single_file_df).rdd.getNumPartitions() == min(
        4, spark.sparkContext.defaultParallelism
    )
