"""Document keys and joins that handle null or duplicate ids.

A document is identified by its id and text, so rows that match on both are the same document. Documents are sorted by
id, nulls last, and then by `version`, a hash of the text.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.llm.tasks import sanitized_text

DOC_KEY = ("doc_id", "version")


def _version_hash() -> Column:
    return F.xxhash64(sanitized_text())


def _key_columns() -> list[Column]:
    return [F.col("doc_id").cast("long"), _version_hash()]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and sanitized `text` for every row."""
    return docs.select(*_key_columns(), sanitized_text()).toDF(*DOC_KEY, "text")


def document_sort_order() -> list[Column]:
    """Return the expressions that sort a DataFrame by `DOC_KEY`, with null ids last."""
    return [F.col("doc_id").isNull(), F.col("doc_id"), F.col("version")]


def hidden_name(purpose: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().int}"


def _join_on_key(
    docs: DataFrame, join_key: list[Column], right_df: DataFrame, how: str
) -> DataFrame:
    temp_cols = list(map(hidden_name, DOC_KEY))
    condition = [
        left_col.eqNullSafe(F.col(right_name))
        for left_col, right_name in zip(join_key, temp_cols)
    ]
    docs = docs.drop(*right_df.drop(*DOC_KEY).columns)
    return docs.join(
        right_df.withColumnsRenamed(dict(zip(DOC_KEY, temp_cols))), condition, how
    ).drop(*temp_cols)


def left_join_by_key(docs: DataFrame, right_df: DataFrame) -> DataFrame:
    """Add the columns of `right_df`, which must be unique on `DOC_KEY`. Unmatched documents get nulls."""
    return _join_on_key(docs, _key_columns(), right_df, "left")


def semi_join_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `DOC_KEY` is in `keys_df`."""
    return _join_on_key(docs, _key_columns(), keys_df.select(*DOC_KEY), "left_semi")


def anti_join_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `DOC_KEY` is not in `keys_df`."""
    return _join_on_key(docs, _key_columns(), keys_df.select(*DOC_KEY), "left_anti")


def join_and_deduplicate(docs: DataFrame, right_df: DataFrame) -> DataFrame:
    """Deduplicate `docs` by `DOC_KEY` and inner join with `right_df`, which must be unique on that key."""
    # A non-null key lets the deduplication and the join share one shuffle.
    temp_cols = list(map(hidden_name, ("has_no_id", *DOC_KEY)))
    id_exprs = [
        F.col("doc_id").isNull(),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
    ]
    deduplicated = docs.withColumns(
        dict(zip(temp_cols, [*id_exprs, _version_hash()]))
    ).dropDuplicates(temp_cols)
    right_df = right_df.withColumns(
        dict(zip(temp_cols, [*id_exprs, F.col("version")]))
    ).drop(*DOC_KEY)
    return deduplicated.join(right_df, temp_cols).drop(*temp_cols)
