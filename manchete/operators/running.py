"""Running aggregates over groups of any size.

A plain window sorts each group in a single task. These operators split a group into consecutive buckets,
sort them independently, and seed each bucket with the aggregate of the preceding ones.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.operators.ranking import Order, with_rank
from manchete.operators.relational import count_by, find_outlier_keys, skew_join
from manchete.sources.scratch import stage

# Maximum rows of one group that a task sorts or collects when the group has no natural buckets.
PIECE_ROWS = 1 << 16

RunningAggregate = tuple[Callable[[str], Column], Column]


def running(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Order,
    aggregates: Mapping[str, RunningAggregate],
    inclusive: bool = True,
) -> DataFrame:
    """Add a per-group running aggregate column for each entry in `aggregates`.

    Rows are sorted by ascending `bucket` and then by `order`. Each entry pairs a function that can merge
    its own partial results (`F.sum`, `F.min`, `F.max`, `F.bit_xor`) with the value to aggregate.
    The current row is excluded unless `inclusive` is true.
    """
    rows = rows.withColumns(
        {"_bucket": bucket, **{name: value for name, (_, value) in aggregates.items()}}
    )

    def aggregate_over(window) -> dict[str, Column]:
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        rows.groupBy(*keys, "_bucket")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()])
        .withColumns({**aggregate_over(preceding_buckets), "_is_row": F.lit(False)})
        .dropna(how="all", subset=list(aggregates))
    )
    bucket_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        rows.withColumn("_is_row", F.lit(True))
        .unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(aggregate_over(bucket_window))
        .filter("_is_row")
        .drop("_bucket", "_is_row")
    )


def _stage_range_partitions(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Sort and stage the rows, adding a monotonically increasing ID (`_place`) and its range bucket (`_piece`).

    The sort uses range partitioning, which balances the tasks regardless of the value distribution.
    """
    staged = stage(
        rows.orderBy(*keys, *order).withColumn(
            "_place", F.monotonically_increasing_id()
        ),
        "ordered",
    )
    return staged.withColumn("_piece", F.expr(f"_place div {PIECE_ROWS}"))


def running_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like `running`, for sort keys without natural buckets, such as strings. `order` must have no ties."""
    return running(
        _stage_range_partitions(rows, keys, order),
        keys,
        F.col("_piece"),
        ["_place"],
        aggregates,
    ).drop("_place", "_piece")


def _small_and_large(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into groups of at most `PIECE_ROWS` rows and larger groups (None if there are none)."""
    rows = stage(rows, "groups")
    hot_keys = find_outlier_keys(rows, keys, fewest=PIECE_ROWS + 1)
    if hot_keys.isEmpty():
        return rows, None
    return skew_join(rows, hot_keys, keys, "left_anti"), skew_join(
        rows, hot_keys, keys, "left_semi"
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group. `order` must have no ties. Only large groups incur the cost of splitting."""
    small_groups, large_groups = _small_and_large(rows, keys)
    numbered = with_rank(small_groups, keys, order, output_col)
    if large_groups is None:
        return numbered
    return numbered.unionByName(
        running_by_range(large_groups, keys, order, {output_col: (F.sum, F.lit(1))})
    )


def with_range_buckets(
    rows: DataFrame, keys: Sequence[str], order: Order, all_fit: bool = False
) -> DataFrame:
    """Add a per-group bucket ID (`piece`) that is non-decreasing in `order`, with at most `PIECE_ROWS` rows per bucket.

    Set `all_fit` to skip staging and counting when every group is known to fit in one bucket.
    """
    small_groups, large_groups = (
        (rows, None) if all_fit else _small_and_large(rows, keys)
    )
    bucketed = small_groups.withColumn("piece", F.lit(0))
    if large_groups is None:
        return bucketed
    return bucketed.unionByName(
        _stage_range_partitions(large_groups, keys, order)
        .drop("_place")
        .withColumnRenamed("_piece", "piece")
    )


def number_values(values: DataFrame, column: str, output_col: str) -> DataFrame:
    """Assign deterministic, consecutive IDs starting at 1. `column` must be unique."""
    bucket = F.pmod(F.xxhash64(column), F.lit(1 << 16))
    return running(values, [], bucket, [column], {output_col: (F.sum, F.lit(1))})


def rank_by_count(
    rows: DataFrame, keys: Sequence[str], count: Column, tiebreak_col: str
) -> DataFrame:
    """Add each row's `rank` within its group, by descending `count` and then ascending `tiebreak_col`."""
    bucket = F.struct(
        (-count).alias("count"), F.substring(tiebreak_col, 1, 2).alias("start")
    )
    return running(rows, keys, bucket, [tiebreak_col], {"rank": (F.sum, F.lit(1))})


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of an integer column per group, ignoring nulls. All-null groups are omitted.

    A histogram locates the one or two buckets containing the median, and only their distinct values are sorted.
    """
    values = rows.dropna(subset=[value_col]).withColumn(
        "_bucket", F.shiftright(value_col, 14)
    )
    freq = F.col("_times")
    preceding_count = F.col("_before")
    midpoint = F.col("_half")
    contains_median = midpoint.between(preceding_count, preceding_count + freq)
    window = Window.partitionBy(*keys)
    histogram = count_by(values, [*keys, "_bucket"], "_times").withColumns(
        {
            "_before": F.sum(freq).over(window.orderBy("_bucket")) - freq,
            "_half": F.sum(freq).over(window) / 2,
        }
    )
    candidates = skew_join(
        values, histogram.filter(contains_median).drop("_times"), [*keys, "_bucket"]
    )
    offset_in_bucket = (
        F.sum(freq).over(Window.partitionBy(*keys, "_bucket").orderBy(value_col)) - freq
    )
    value_counts = count_by(
        candidates, [*keys, "_bucket", "_before", "_half", value_col], "_times"
    )
    middle_values = value_counts.withColumn(
        "_before", preceding_count + offset_in_bucket
    ).filter(contains_median)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
