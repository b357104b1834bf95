"""Helpers for comparing results."""

import math
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from manchete.plans.sql import build_query


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_query(name)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, dict):
        return [_normalize_value(item) for item in value.values()]
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value


def _sort_key(value) -> str:
    if isinstance(value, list):
        return repr(
            [
                _sort_key(item)
                for item in sorted(value, key=lambda item: isinstance(item, float))
            ]
        )
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
):
    """Assert that both tables have the same columns and rows, including duplicates and ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    left, right = (
        sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    mismatches = [(a, b) for a, b in zip(left, right) if not _is_close(a, b, tolerance)]
    assert (
        len(left) == len(right) and not mismatches
    ), f"{len(left)} and {len(right)} rows: {mismatches[:2]}"


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(x is None, x) for x in row],
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text: the initial plan, or the final plan once `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def submit_concurrently(
    actions: Mapping[Hashable, Callable[[], DataFrame]],
) -> Iterator[dict[Hashable, Future]]:
    """Yield futures for use in a fixture. Actions run concurrently because small jobs spend most of their time waiting."""
    pool = ThreadPoolExecutor(6)
    yield {
        key: pool.submit(lambda action=action: action().toArrow())
        for key, action in actions.items()
    }
    pool.shutdown(cancel_futures=True)


def as_matrix(table: DataFrame | pa.Table, key_col: str) -> tuple[list, np.ndarray]:
    """Return the sorted keys and a matrix of the `factors` vectors in the same order."""
    sorted_table = (table.toArrow() if isinstance(table, DataFrame) else table).sort_by(
        key_col
    )
    return sorted_table[key_col].to_pylist(), np.array(
        sorted_table["factors"].to_pylist()
    )


def to_dense_matrix(
    table: pa.Table, row_key: str, column_key: str, value: str
) -> tuple[list, list, np.ndarray]:
    """Pivot a long-format table and return its sorted row ids, sorted column ids and dense matrix."""
    pivoted = (
        table.to_pandas()
        .pivot(index=row_key, columns=column_key, values=value)
        .fillna(0.0)
    )
    return list(pivoted.index), list(pivoted.columns), pivoted.to_numpy()


def engagement_weights(reads: pd.DataFrame) -> pd.DataFrame:
    """Build the dense user-by-page engagement matrix from reads."""
    scroll = reads.scroll_percentage.where(np.isfinite(reads.scroll_percentage))
    weights = 0.5 * reads.time_on_page / reads.time_on_page.max() + scroll / 200
    return weights.groupby([reads.user_id, reads.page]).mean().unstack().fillna(0.0)


def reader_scores(matrix: pd.DataFrame) -> pd.DataFrame:
    """Score every user-page pair using an exact SVD of the dense engagement matrix."""
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    loadings = components[singular_values > 1e-6 * singular_values[0]][:20].T
    projected = matrix.to_numpy() @ loadings
    scores = (projected - projected.mean(axis=0)) / projected.std(axis=0) @ loadings.T
    return pd.DataFrame(scores, matrix.index, matrix.columns)


def content_weights(texts: Mapping[str, str], page_counts: pd.Series) -> pd.DataFrame:
    """Build the dense page-by-term TF-IDF matrix. `page_counts` gives each page's number of occurrences in the pool."""
    term_counts = [
        Counter(re.findall(r"\w\w+", texts[page].lower())) for page in page_counts.index
    ]
    term_counts = pd.DataFrame(term_counts, page_counts.index).fillna(0.0)
    weights = term_counts * (
        np.log((1 + page_counts.sum()) / (1 + page_counts @ (term_counts > 0))) + 1
    )
    return weights / np.linalg.norm(weights, axis=1, keepdims=True)


def reference_top_k(scores: Mapping, k: int) -> list[tuple]:
    """Return the top `k` (item, score) pairs, breaking ties by item."""
    return sorted(scores.items(), key=lambda pair: (-round(pair[1], 9), pair[0]))[:k]


def assert_ranked_lists(
    actual: DataFrame | pa.Table,
    key_col: str,
    item_col: str,
    expected: Mapping[Hashable, list[tuple]],
):
    """Assert that the table contains exactly the expected (item, score) list for each key, ranked from 1."""
    rows = (actual.toArrow() if isinstance(actual, DataFrame) else actual).to_pylist()
    actual_rows = sorted(
        (row[key_col], row["rank"], row[item_col], row["score"]) for row in rows
    )
    expected_rows = sorted(
        (key, rank, *entry)
        for key, top_k in expected.items()
        for rank, entry in enumerate(top_k, 1)
    )
    assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
    np.testing.assert_allclose(
        [row[3] for row in actual_rows], [row[3] for row in expected_rows], atol=1e-8
    )


def compute_ranking_metrics(
    data_dir: str, user_type: str, recommend: Callable[[str], list[str]]
) -> dict[str, float]:
    """Compute hit rate, recall and MRR on held-out reads for training-set users of the given type."""
    query = f"""
        SELECT user_id, list(page)
        FROM ({build_query("held_out_reads")})
        SEMI JOIN ({build_query("prepare_interactions")}) USING (user_id, user_type)
        WHERE user_type = '{user_type}'
        GROUP BY user_id
    """
    with connect_duckdb(data_dir) as connection:
        held_out = connection.sql(query).fetchall()
    hits = [
        [rank for rank, page in enumerate(recommend(user_id), 1) if page in relevant]
        for user_id, relevant in held_out
    ]
    return {
        "reader_count": len(hits),
        "hit_rate": np.mean([bool(ranks) for ranks in hits]),
        "recall": np.mean(
            [len(ranks) / len(relevant) for ranks, (_, relevant) in zip(hits, held_out)]
        ),
        "mrr": np.mean([1 / ranks[0] if ranks else 0 for ranks in hits]),
    }
