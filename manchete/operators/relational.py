"""Joins, unions and counts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from manchete.sources.scratch import stage

# Maximum estimated size of a broadcast DataFrame.
BROADCAST_BYTES = 64 << 20
COPIES_PER_CHUNK = 10_000

_BYTES_PER_FIELD = 24
_LEVELS_PER_DOUBLING = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of strings, numbers and timestamps, erring on the high side."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns))
    return sum(
        (F.coalesce(F.octet_length(column), F.lit(0)) for column in string_cols),
        fixed_bytes,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly estimate the DataFrame's size and add a broadcast hint if it is within `BROADCAST_BYTES`.

    Use this for joins whose other side should not be shuffled. Without the hint, Spark may start that shuffle: it
    estimates a narrow projection from the full file sizes, and many clusters disable automatic broadcast joins.
    """
    size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def min_count_within_budget(
    df: DataFrame, count: str, cost: Column, budget: int
) -> int:
    """Return a `count` threshold such that the rows at or above it cost at most `budget` in total, or 0 if all fit.

    Uses a histogram of at most about 500 buckets to avoid sorting the data.
    """
    bucket = F.floor(F.log2(F.greatest(count, F.lit(1))) * _LEVELS_PER_DOUBLING)
    for _, max_count, bucket_cost in sorted(
        df.groupBy(bucket).agg(F.max(count), F.sum(cost)).collect(), reverse=True
    ):
        if (budget := budget - bucket_cost) < 0:
            return max_count + 1
    return 0


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows` to `lookup`, splitting skewed keys of `rows` across tasks. Null keys never match.

    Spark broadcasts `lookup` if it finds it small enough. Otherwise adaptive query execution splits skewed
    partitions, but only if both sides come directly from a shuffle and no downstream step relies on the join's
    partitioning. A lookup aggregated by the join key, or a later grouping by that key, would prevent this.
    A null-safe comparison is partitioned differently from the plain key and so meets both conditions.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    for key in keys:
        lookup = lookup.filter(F.col(key).isNotNull())
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def count_by(
    rows: DataFrame, keys: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Count the rows per key."""
    return rows.groupBy(*keys).agg(F.count("*").alias(output_col))


def with_total(
    rows: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the per-group or global sum of `column`. Avoids a window, which would process each group in a single task."""
    if not keys:
        return rows.withColumn(output_col, rows.agg(F.sum(column)).scalar())
    return skew_join(
        rows, rows.groupBy(*keys).agg(F.sum(column).alias(output_col)), keys
    )


def replicate_rows(df: DataFrame, copies: str, index_col: str) -> DataFrame:
    """Replicate each row `copies` times with a 1-based index. Rows with many copies are exploded across tasks."""
    chunks = df.withColumn(
        "_from", F.explode(F.sequence(F.lit(1), copies, F.lit(COPIES_PER_CHUNK)))
    )
    is_hot = F.col(copies) > COPIES_PER_CHUNK
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks = chunks.filter(~is_hot).union(
        chunks.filter(is_hot).repartition(num_partitions, *chunks.columns)
    )
    chunk_end = F.least(copies, F.col("_from") + (COPIES_PER_CHUNK - 1))
    return chunks.withColumn(index_col, F.explode(F.sequence("_from", chunk_end))).drop(
        "_from"
    )


def filter_by_support(
    rows: DataFrame, keys: Sequence[str], min_support: int
) -> DataFrame:
    """Keep the rows whose key occurs at least `min_support` times, adding that count as `support`."""
    return skew_join(
        rows,
        count_by(rows, keys, "support").filter(F.col("support") >= min_support),
        keys,
    )


def find_outlier_keys(
    rows: DataFrame, keys: Sequence[str], fewest: int = 1, most: int | None = None
) -> DataFrame:
    """Find rare or frequent keys: those whose row count, returned as `size`, is between `fewest` and `most` inclusive.

    The result is staged and, if small, marked for broadcast so that joining to it does not shuffle the rows.
    """
    key_counts = count_by(rows, keys, "size").filter(F.col("size") >= fewest)
    return broadcast_if_small(
        stage(
            key_counts if most is None else key_counts.filter(F.col("size") <= most),
            "keys",
        )
    )


def count_flags(
    rows: DataFrame, key: str, flags: dict[str, Column], flag_col: str
) -> DataFrame:
    """Return one row per key and named aggregate in `flags` whose value (`row_count`) is positive."""
    counts = rows.groupBy(key).agg(
        *[count.alias(flag) for flag, count in flags.items()]
    )
    return counts.unpivot(key, list(flags), flag_col, "row_count").filter(
        F.col("row_count") > 0
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and number of values that are neither null nor NaN."""

    def profile_field(field) -> Column:
        column = F.col(f"`{field.name}`")
        is_present = column.isNotNull()
        if isinstance(field.dataType, (FloatType, DoubleType)):
            is_present &= ~F.isnan(column)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                "data_type"
            ),
            F.count("*").alias("row_count"),
            F.count_if(is_present).alias("present_count"),
        )

    profiles = df.agg(
        F.array(*[profile_field(field) for field in df.schema]).alias("columns")
    )
    return profiles.select(F.inline("columns"))
