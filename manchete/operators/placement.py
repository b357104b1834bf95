"""Partitioning of a sparse matrix that co-locates rows with shared columns.

Each (partition, column) pair adds network traffic to every pass over the matrix. To reduce it, each row is assigned one
of its columns as an anchor, and rows with the same anchor are co-located. Anchors are in turn clustered by their
`parent` (the most common other anchor among the rows that contain them) and by its parent, so that a community of
readers spans few partitions. The leading sort key is the largest column two hops away, which separates audiences that
do not even share a hot column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.operators.relational import skew_join
from manchete.operators.running import running_by_range
from manchete.sources.scratch import stage

_LEVELS_PER_DOUBLING = 8
_HASH_BITS = 48


def assign_row_partitions(
    entries: DataFrame,
    max_row_entries: int,
    cold_per_partition: int,
    entries_per_partition: int,
) -> DataFrame:
    """Assign each `row` a partition (`part`), or null if the row has more than `max_row_entries` entries.

    `entries` must be materialized and include the `size` and `is_hot` flag of each entry's `column`. Hot columns are
    sent to every partition anyway, so a row's anchor is its largest cold column. A partition exceeds its limits by at
    most one row.
    """
    # Build a surrogate key that increases with column size: log-scaled size in the high bits, a hash in the low bits.
    size_bits = F.shiftleft(F.floor(F.log2("size") * _LEVELS_PER_DOUBLING), _HASH_BITS)
    entries = entries.select(
        "row",
        "is_hot",
        (size_bits + F.pmod(F.xxhash64("column"), F.lit(1 << _HASH_BITS))).alias("key"),
    )
    is_cold = ~F.col("is_hot")
    row_stats = entries.groupBy("row").agg(
        F.max("key").alias("largest"),
        F.coalesce(F.max(F.when(is_cold, F.col("key"))), F.min("key")).alias("anchor"),
        F.greatest(
            F.count_if(is_cold) / cold_per_partition,
            F.count("*") / entries_per_partition,
        ).alias("load"),
        (F.count("*") <= max_row_entries).alias("fits"),
    )
    row_stats = stage(row_stats, "rows")
    cooccurrences = (
        skew_join(entries, row_stats, "row")
        .groupBy("key", "anchor")
        .agg(F.count("*"), F.max("largest"))
    )
    parent = F.max_by(
        "anchor", F.struct(F.col("anchor") != F.col("key"), "rows", "anchor")
    )
    anchors = (
        cooccurrences.toDF("key", "anchor", "rows", "largest")
        .groupBy("key")
        .agg(parent, F.max("largest"))
    )
    anchors = stage(anchors.toDF("anchor", "parent", "lead"), "anchors")
    hierarchy = skew_join(
        anchors,
        anchors.select("anchor", "parent").toDF("parent", "grandparent"),
        "parent",
    )
    hierarchy = skew_join(
        hierarchy, anchors.select("anchor", "lead").toDF("lead", "audience"), "lead"
    )
    order = ["audience", "grandparent", "parent", "anchor", "row"]
    aggregates = {"load": (F.sum, F.when(F.col("fits"), F.col("load")))}
    cumulative_load = running_by_range(
        skew_join(row_stats, hierarchy, "anchor"), [], order, aggregates
    )
    return cumulative_load.select(
        "row", F.when(F.col("fits"), F.floor("load")).alias("part")
    )
