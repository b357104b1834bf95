"""Exact-size stratified sampling that never sorts a whole stratum."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.functions.periods import floor_divide
from manchete.operators.ranking import with_rank
from manchete.operators.relational import (
    broadcast_if_small,
    count_by,
    replicate_rows,
    skew_join,
    with_total,
)
from manchete.operators.running import rank_by_count
from manchete.sources.scratch import stage

_BUCKET_BITS = 16
# The product of two row counts can overflow a 64-bit integer.
_WIDE_DECIMAL = "decimal(18,0)"


def sample_size(population: Column, fraction: Fraction) -> Column:
    """Return `population * fraction`, rounded up to a whole number of rows."""
    return floor_divide(
        population * fraction.numerator + (fraction.denominator - 1),
        fraction.denominator,
    )


def allocate_quotas(
    stratum_sizes: DataFrame,
    within: Sequence[str],
    stratum_col: str,
    fraction: Fraction,
) -> DataFrame:
    """Allocate each population's sample across its strata using the largest remainder method.

    Ties are broken by ascending `stratum_col`. `stratum_sizes` has one row per stratum with its `size`; the result
    has its `quota` instead.
    """
    total = F.col("total")
    target_size = sample_size(total, fraction)
    numerator = target_size.cast(_WIDE_DECIMAL) * F.col("size").cast(_WIDE_DECIMAL)
    base_quotas = with_total(stratum_sizes, within, "size", "total").withColumn(
        "whole", floor_divide(numerator, total)
    )
    base_quotas = with_total(stage(base_quotas, "strata"), within, "whole", "given")
    ranked = rank_by_count(base_quotas, within, F.pmod(numerator, total), stratum_col)
    quota = F.col("whole") + (F.col("rank") <= target_size - F.col("given")).cast(
        "long"
    )
    return ranked.select(*within, stratum_col, quota.alias("quota"))


def _with_sampling_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add a deterministic 128-bit sampling key (`_ticket`) hashed from the seed, row content and duplicate index."""
    columns = df.columns
    numbered = replicate_rows(count_by(df, columns, "_copies"), "_copies", "_copy")
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*columns, *[F.isnull(name) for name in columns], "_copy"]
    hashes = [
        F.xxhash64(F.lit(seed), F.lit(half), *hash_inputs).alias(half)
        for half in ("high", "low")
    ]
    return numbered.select(*columns, F.struct(*hashes).alias("_ticket"))


def _find_stratum_cutoffs(
    keyed_rows: DataFrame, within: Sequence[str], stratum_col: str, fraction: Fraction
) -> DataFrame:
    """Find the largest sampling key within each stratum's quota. A histogram limits the sort to one bucket."""
    stratum_keys = [*within, stratum_col]
    bucketed = keyed_rows.select(*stratum_keys, "_ticket").withColumn(
        "_bucket", F.shiftright("_ticket.high", 64 - _BUCKET_BITS)
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*stratum_keys).orderBy("_bucket")
    )
    cutoff_buckets = (
        count_by(bucketed, [*stratum_keys, "_bucket"], "size")
        .withColumn("before", cumulative_size - F.col("size"))
        .join(
            allocate_quotas(
                count_by(keyed_rows, stratum_keys, "size"),
                within,
                stratum_col,
                fraction,
            ),
            stratum_keys,
        )
        .withColumn("places", F.col("quota") - F.col("before"))
        .filter(F.col("places").between(1, F.col("size")))
    )
    candidates = skew_join(
        bucketed,
        broadcast_if_small(stage(cutoff_buckets, "deciding-buckets")),
        [*stratum_keys, "_bucket"],
    )
    cutoffs = with_rank(candidates, stratum_keys, ["_ticket"]).filter(
        F.col("rank") == F.col("places")
    )
    return cutoffs.select(*stratum_keys, F.col("_ticket").alias("_last"))


def stratified_split(
    df: DataFrame,
    stratum_col: str,
    fraction: Fraction,
    seed: int,
    within: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into a proportional sample of exact size and the remainder.

    Each combination of the `within` columns is sampled as a separate population. These columns and the string column
    `stratum_col` must not be null. Rows in a stratum have equal selection probability, and a given seed selects the
    same rows regardless of input order or partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    keyed_rows = stage(_with_sampling_keys(df, seed), "tickets")
    cutoffs = stage(
        _find_stratum_cutoffs(keyed_rows, within, stratum_col, fraction), "last-tickets"
    )
    joined = skew_join(
        keyed_rows, broadcast_if_small(cutoffs), [*within, stratum_col], "left"
    )
    is_sampled = F.col("_last").isNotNull() & (F.col("_ticket") <= F.col("_last"))
    return joined.filter(is_sampled).select(*df.columns), joined.filter(
        ~is_sampled
    ).select(*df.columns)
