"""Global and per-group ranking and top-k selection.

Spark also applies a constant rank limit before the shuffle, so a skewed group shuffles only `k` rows
from each input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.sources.scratch import stage

Order = Sequence[Column | str]

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Order, rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. Each group is sorted in a single task, so it must be small."""
    return df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"),
    )


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    rank_col: str,
    *limits: int | Column
) -> DataFrame:
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    for limit in limits:
        ranked = ranked.filter(F.col(rank_col) <= limit)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("long"))


def top_k(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group with their 1-based rank."""
    return _rank_and_limit(df, keys, order, rank_col, k)


def variable_top_k(
    df: DataFrame, keys: Sequence[str], order: Order, k: Column, max_k: int
) -> DataFrame:
    """Like `top_k`, but `k` varies by group and is at most `max_k`.

    Spark only pushes down small, constant rank limits. Groups with a small `k` therefore also get a constant limit,
    regardless of the other groups. Groups with a large `k` are salted across tasks, each emitting only its local top `k`.
    """
    spark = df.sparkSession
    threshold = max(int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)), 1)
    if max_k <= threshold:
        return _rank_and_limit(df, keys, order, "rank", k, max_k)
    df = stage(df, "unranked")
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(spark.sparkContext.defaultParallelism))
    local_top_k = _rank_and_limit(
        df.filter(k > threshold).withColumn("_lane", salt),
        [*keys, "_lane"],
        order,
        "rank",
        k,
    ).drop("_lane")
    small_k_ranked = _rank_and_limit(
        df.filter(k <= threshold), keys, order, "rank", k, threshold
    )
    return small_k_ranked.unionByName(
        _rank_and_limit(local_top_k, keys, order, "rank", k)
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order`."""
    return top_k(df, keys, order, 1, "_place").drop("_place")


def global_top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows of the whole DataFrame with their 1-based rank."""
    return with_rank(df.orderBy(*order).limit(k), [], order)


def collect_in_rank_order(value: Column | str) -> Column:
    """Aggregate a group's values into an array sorted by `rank`. Assumes that ranking has bounded the group size."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(
        F.collect_list(F.struct("rank", value.alias("value")))
    ).getField("value")
