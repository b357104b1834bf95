"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from manchete.llm import jobs, periodic_runs
from manchete.llm.periodic_runs import with_periodic_runs, collapse_periodic_runs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_tuples,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_periodic_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> tuple[list[tuple], str]:
    """Return the runs and collapsed text by brute force, assigning each span its smallest period."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        lengths = boundaries[1::2] - boundaries[::2] + period
        for run in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault(
                (int(boundaries[2 * run]), int(lengths[run])), period
            )
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )


def generate_nested_repeats(seed: int) -> str:
    """Generate nested repeats from a tiny vocabulary, with periods from one word to hundreds."""
    rng = random.Random(seed)
    words = rng.choices("ab", k=rng.randint(1, 3))
    while len(words) < 500:
        words = words * rng.randint(1, 5) + words[: rng.randint(0, len(words))]
        words = (
            rng.choices("abc", k=rng.randint(0, 2))
            + words
            + rng.choices("abc", k=rng.randint(0, 2))
        )
    return " ".join(words)


def assert_matches_reference(
    texts: list[str], min_words: int = 6, min_repeats: int = 4
):
    results = pa.table(
        periodic_runs._describe_runs(
            min_words, min_repeats, pa.array(texts, pa.string())
        )
    ).to_pylist()
    actual = [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in results
    ]
    assert actual == [
        reference_periodic_runs(tokenize(text), min_words, min_repeats)
        for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aab", max_size=60).map(" ".join), min_size=1, max_size=4))
def test_runs_do_not_cross_document_boundaries(texts):
    assert_matches_reference(texts)


@pytest.mark.parametrize(
    ("near_lags", "matches_per_step"), [(64, 1 << 19), (64, 300), (1, 7)]
)
@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (1, 3), (40, 5)])
def test_detects_nested_runs_regardless_of_chunking(
    monkeypatch, near_lags, matches_per_step, min_words, min_repeats
):
    monkeypatch.setattr(periodic_runs, "NEAR_LAGS", near_lags)
    monkeypatch.setattr(periodic_runs, "MATCHES_PER_STEP", matches_per_step)
    assert_matches_reference(
        [generate_nested_repeats(seed) for seed in range(12)], min_words, min_repeats
    )


@pytest.mark.parametrize("period", [1, 2, 63, 64, 65, 128, 129, 700])
def test_minimum_run_length_boundary(period):
    words = generate_text(period, period).split() * 6
    min_length = max(6, 4 * period)
    assert_matches_reference(
        [
            " ".join(words[:length])
            for length in (min_length - 1, min_length, min_length + 1)
        ]
    )


def test_edge_case_rows_preserve_columns_without_shuffle(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "Go go\tgo\ngo  go go go go"),
        *[(10, "x y x y x y x y z z z z z z")] * 2,
    ]
    result_df = with_periodic_runs(
        with_conflicting_columns(make_df(spark, rows), "runs", "start")
    )
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.runs)), row.collapsed)
        for row in result_df.collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (*row, *reference_periodic_runs(tokenize(row[1]))) for row in rows
    )
    assert result_df.columns.count("runs") == 1 and result_df.first().start == "own"
    assert "hashpartitioning" not in physical_plan(result_df)
    assert with_periodic_runs(make_df(spark, [])).count() == 0


def test_collapsing_runs_preserves_surrounding_whitespace(spark):
    def reference_collapse(text: str) -> str:
        runs, _ = reference_periodic_runs(tokenize(text))
        dropped_positions = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        return "".join(
            token for i, token in enumerate(tokens) if i not in dropped_positions
        )

    rng = random.Random(1)
    mixed_whitespace_texts = [
        re.sub(
            " ",
            lambda _: rng.choice([" ", "\r\n", "\t\v\f "]),
            generate_nested_repeats(seed),
        )
        for seed in range(6)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(mixed_whitespace_texts, 20),
        *[(9, " Title\n\n" + "  é b\n" * 5 + "end\n")] * 2,
        (10, "x " * 9),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "kept")
    result_df = collapse_periodic_runs(docs)
    assert result_df.columns == docs.columns
    actual = sorted_tuples(result_df.select("doc_id", "text").collect())
    assert actual == sorted_tuples(
        (doc_id, text and reference_collapse(text)) for doc_id, text in rows
    )
    assert (9, " Title\n\n  é b\nend\n") in actual and collapse_periodic_runs(
        make_df(spark, [])
    ).count() == 0


def test_very_long_runs_avoid_quadratic_time(spark):
    rows = [
        (1, "na " * 300_000),
        (2, " ".join([" ".join(map(str, range(50_000)))] * 5)),
    ]
    results = with_periodic_runs(make_df(spark, rows)).orderBy("doc_id").collect()
    assert [list(map(tuple, row.runs)) for row in results] == [
        [(0, 300_000, 1)],
        [(0, 250_000, 50_000)],
    ]
    assert results[0].collapsed == "na"


def test_fully_periodic_text_stays_within_memory_budget(monkeypatch):
    monkeypatch.setattr(periodic_runs, "MATCHES_PER_STEP", 1 << 14)
    texts = pa.array(["na hey ho " * 100_000])
    tracemalloc.start()
    result = periodic_runs._describe_runs(6, 4, texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        result["collapsed"].to_pylist() == ["na hey ho"] and peak_bytes < 60 * 300_000
    )


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="at least 3 times"):
        with_periodic_runs(make_df(spark, []), min_repeats=2)


def test_job_matches_reference_on_sample(spark, sample_dir):
    results = jobs.collapse_loops(spark, sample_dir).collect()
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    actual = {
        row.doc_id: (list(map(tuple, row.runs)), row.collapsed) for row in results
    }
    assert actual == {
        doc_id: reference_periodic_runs(tokenize(text))
        for doc_id, text in texts.items()
    }
