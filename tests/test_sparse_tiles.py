"""Test full-text similarity search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from manchete.catalogue.keywords import fit_vocabulary
from manchete.catalogue.related import find_related_by_body
from manchete.operators import sparse_tiles
from tests.support import (
    assert_ranked_lists,
    reference_top_k,
    physical_plan,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("floor", [0.0, 0.6])
def test_nearest_neighbours_are_exact_across_blocks_and_with_ties(
    spark, monkeypatch, floor
):
    for name, limit in {
        "CELLS_PER_BLOCK": 700,
        "_SCORES_PER_STEP": 900,
        "_PRODUCTS_PER_STEP": 20,
    }.items():
        monkeypatch.setattr(sparse_tiles, name, limit)
    rng = np.random.default_rng(1)
    matrix = rng.random((300, 400)) * (rng.random((300, 400)) < 1 / np.arange(1, 401))
    matrix[::9] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    items, features = np.nonzero(matrix)
    df = spark.createDataFrame(
        pa.table({"id": items, "term": features, "value": matrix[items, features]})
    )
    expected = {
        seed: reference_top_k(
            {
                item: score
                for item, score in enumerate(row)
                if item != seed and score >= floor
            },
            5,
        )
        for seed, row in enumerate(matrix @ matrix.T)
    }
    assert_ranked_lists(
        sparse_tiles.nearest_in_tiles(df, "id", "term", "value", 5, floor),
        "seed",
        "id",
        expected,
    )


def test_related_by_body_staged_rows_are_bounded_by_term_count(spark, monkeypatch):
    def write_spy(df):
        row_counts.append(df.count())
        return original_write.fget(df)

    rng = np.random.default_rng(2)
    row_counts = []
    original_write = DataFrame.write
    bodies = [
        "news " * 20 + " ".join(f"word{n}" for n in rng.choice(300, 20, replace=False))
        for _ in range(400)
    ]
    articles_df = spark.createDataFrame(
        [(f"p{page}", body) for page, body in enumerate(bodies)], ["page", "body"]
    )
    vocabulary = fit_vocabulary(articles_df, []).staged()
    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    assert find_related_by_body(articles_df, vocabulary, []).count() == 5 * 400
    assert max(row_counts) <= 21 * 400


def test_related_by_body_does_not_stage_raw_text_or_per_term_rows(spark, monkeypatch):
    def write_spy(df):
        written_dfs.append(df)
        return original_write.fget(df)

    written_dfs, original_write = [], DataFrame.write
    articles_df = spark.createDataFrame(
        [(f"p{n}", f"pair{n // 2} own{n}") for n in range(8)], ["page", "body"]
    )
    vocabulary = fit_vocabulary(articles_df, []).staged()
    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    actual_df = find_related_by_body(articles_df, vocabulary, [])
    assert collect_sorted_tuples(actual_df.select("seed", "page")) == [
        (f"p{page}", f"p{page ^ 1}") for page in range(8)
    ]
    assert not any({"body", "term"} & set(df.columns) for df in written_dfs)
    [packing_plan] = (
        physical_plan(df) for df in written_dfs if "weights" in df.columns
    )
    assert (
        "Generate" in packing_plan
        and "Exchange" not in packing_plan.split("Generate")[0]
    )


def test_related_by_body_returns_full_top_k_with_duplicates_and_versions(spark):
    rows = [(page, "aa bb") for page in ("a", "b", "b", "c", "d", None)]
    rows += [
        ("c", "zz"),
        ("d", None),
        ("e", "aa bb cc"),
        ("f", "."),
        ("g", "."),
        ("h", None),
        ("i", "zz"),
    ]
    articles_df = spark.createDataFrame(rows, "page string, body string")
    actual_df = find_related_by_body(
        articles_df, fit_vocabulary(articles_df, []).staged(), [], k=2
    )
    pages_by_seed = {"a": "bc", "b": "ac", "c": "ab", "d": "ab", "e": "ab"}
    expected = [
        (seed, rank, page)
        for seed, pages in pages_by_seed.items()
        for rank, page in enumerate(pages, 1)
    ]
    assert collect_sorted_tuples(actual_df.drop("score")) == expected


@pytest.mark.parametrize("batch_size", [1, 4, 100])
def test_blocks_split_on_item_boundaries_for_any_batch_size(batch_size):
    items = np.repeat([5, 3, 9, 1, 7], [2, 3, 12, 4, 2])
    entries = pa.table(
        {"item": items, "feature": np.arange(len(items)), "weight": np.ones(len(items))}
    )
    packed = pa.Table.from_batches(
        sparse_tiles._pack_partition(iter(entries.to_batches(batch_size)), 5)
    )
    assert packed["items"].to_pylist() == [[3, 5], [9], [1, 7]]
    assert [len(weights) for weights in packed["weights"]] == [5, 12, 6]
