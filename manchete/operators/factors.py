"""Projection and standardization of latent `factors`."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.operators.relational import skew_join

# A component whose standard deviation is this small relative to its mean is constant up to floating-point error.
_CONSTANT_TOLERANCE = 1e-10


def project(
    entries: DataFrame,
    row_key: str,
    column_key: str,
    value_col: str,
    loadings: DataFrame,
    dim: int,
    *extra_aggs: Column
) -> DataFrame:
    """Multiply a sparse matrix by a dense one: per `row_key`, sum its columns' `factors` weighted by `value_col`.

    Entries whose column is missing from `loadings` are ignored. `extra_aggs` aggregate each row's remaining entries.
    """
    joined = skew_join(entries, loadings.select(column_key, "factors"), column_key)
    return joined.groupBy(row_key).agg(
        *extra_aggs, vectors.weighted_sum("factors", value_col, dim).alias("factors")
    )


def _explode_factors(df: DataFrame) -> DataFrame:
    return df.select("*", F.posexplode("factors").alias("position", "element")).drop(
        "factors"
    )


def _compute_moments(df: DataFrame) -> DataFrame:
    """Compute each component's mean and standard deviation, avoiding rounding error for constant components."""
    is_constant = F.min("element") == F.max("element")
    mean = F.when(is_constant, F.min("element")).otherwise(F.avg("element"))
    stddev = F.when(is_constant, 0.0).otherwise(F.stddev_pop("element"))
    return (
        _explode_factors(df)
        .groupBy("position")
        .agg(mean.alias("mean"), stddev.alias("deviation"))
    )


def z_scores(df: DataFrame) -> DataFrame:
    """Return one row per vector and 1-based `component`, with its z-score as `z`. Vectors may differ in dimension."""
    z = F.coalesce(
        F.try_divide(F.col("element") - F.col("mean"), F.col("deviation")), F.lit(0.0)
    )
    # The moments are safe to broadcast: they have one row per component of the highest-dimensional vector.
    return (
        _explode_factors(df)
        .join(F.broadcast(_compute_moments(df)), "position")
        .select(
            *df.drop("factors").columns,
            (F.col("position") + 1).cast("long").alias("component"),
            z.alias("z")
        )
    )


@dataclass(frozen=True)
class Scaler:
    """Per-component mean and population standard deviation. Constant components use a standard deviation of 1."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Fit a scaler to the `factors` column. Collects one row per component to the driver."""
        moments = sorted(_compute_moments(df).collect())
        return cls(
            [row.mean for row in moments],
            [
                (
                    row.deviation
                    if row.deviation > _CONSTANT_TOLERANCE * abs(row.mean)
                    else 1.0
                )
                for row in moments
            ],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace `factors` with their z-scores."""
        centred = F.zip_with(
            "factors", vectors.literal_vector(self.means), lambda x, mean: x - mean
        )
        z = F.zip_with(
            centred,
            vectors.literal_vector(self.deviations),
            lambda x, stddev: x / stddev,
        )
        return df.withColumn("factors", z)
