"""Check physical plans for performance problems that timings on small datasets would not reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from manchete.catalogue.keywords import fit_vocabulary, with_keywords
from manchete.operators import relational, tfidf
from manchete.plans import catalogue, reading, recommending, reports
from manchete.sources.tables import read_table
from tests.support import assert_same_rows, run_reference_query, physical_plan


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    for setting in (
        "autoBroadcastJoinThreshold",
        "adaptive.autoBroadcastJoinThreshold",
    ):
        session.conf.set(f"spark.sql.{setting}", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame staged or saved during the test, in write order."""
    plans, original_write = [], DataFrame.write

    def write_spy(df: DataFrame) -> DataFrameWriter:
        plans.append(physical_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    return plans


def test_reads_are_exploded_and_labelled_without_extra_shuffle(
    session, written, messy_dir
):
    reading.click_matrix(session, messy_dir)
    explode_plan = written[0]
    assert set(
        re.findall(
            r"Exchange hashpartitioning\((?:coalesce\()?(?:_lookup_)?(\w+)",
            explode_plan,
        )
    ) == {"user_id"}
    assert set(re.findall(r"split\((\w+)", explode_plan)) == {
        "history",
        "number_of_clicks_history",
    }
    assert "EqualTo(user_type,Logged)" in explode_plan
    assert "body" not in explode_plan and "timestamp_history_new" not in explode_plan


def test_labels_too_large_to_broadcast_use_shuffle_join(
    session, written, messy_dir, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 1000)
    assert_same_rows(
        reading.click_matrix(session, messy_dir),
        run_reference_query(messy_dir, "click_matrix"),
    )
    assert "Broadcast" not in written[0]


def test_reads_are_never_shuffled_by_section(session, written, messy_dir):
    reports.split_balance(session, messy_dir)
    assert not re.search(
        r"Exchange hashpartitioning\(.*coalesce\(section", "".join(written)
    )


def test_top_keywords_uses_one_scan_and_no_shuffle(session, messy_dir):
    plan = physical_plan(catalogue.top_keywords(session, messy_dir))
    assert "Exchange" not in plan and "sha2" not in plan
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "weigh",
    [with_keywords, lambda df, vocabulary, _: vocabulary.unit_vectors(df, "body")],
)
def test_bodies_are_tokenized_once_with_large_vocabulary(
    session, written, messy_dir, monkeypatch, weigh
):
    monkeypatch.setattr(tfidf, "BROADCAST_BYTES", 500)
    articles_df = read_table(session, messy_dir, "articles")
    final_plan = physical_plan(
        weigh(articles_df, fit_vocabulary(articles_df, []).staged(), [])
    )
    _, staged_plan = written
    assert (
        staged_plan.count("regexp_extract_all") == 1 and "Exchange" not in staged_plan
    )
    assert "regexp_extract_all" not in final_plan and "sha2" not in final_plan
    assert len(re.findall("ReadSchema:.*body", final_plan)) <= 1


def test_co_read_neighbours_scans_pairs_once_per_step(session, written, messy_dir):
    final_plan = physical_plan(recommending.co_read_neighbours(session, messy_dir))
    scan_counts = [
        len(re.findall("FileScan.*manchete-rare-pairs", plan))
        for plan in (*written, final_plan)
    ]
    assert scan_counts[-2:] == [1, 1] and sum(scan_counts) == 2


def test_history_merge_scans_events_twice_without_staging_reads(
    session, written, messy_dir
):
    reading.merge_reads_into_histories(session, messy_dir)
    assert len(re.findall("FileScan.*read_events", "".join(written))) == 2
    assert not re.search("FileScan.*manchete-groups", "".join(written))


@pytest.mark.parametrize(
    "job",
    [
        recommending.co_read_neighbours,
        reports.split_balance,
        reports.seed_from_last_read,
    ],
)
def test_plans_avoid_cross_joins_nested_loops_and_row_wise_python_udfs(
    session, written, messy_dir, job
):
    final_plan = physical_plan(job(session, messy_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        "".join([*written, final_plan]),
    )
