"""The two reader types, and the validation list that selects readers for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions.parsing import split_list
from manchete.operators.relational import count_by

LOGGED = "Logged"
ANONYMOUS = "Non-Logged"
USER_TYPES = (LOGGED, ANONYMOUS)

READER_KEYS = ["user_id", "user_type"]


def has_user_type(*user_types: str) -> Column:
    """Check whether `user_type` exactly matches one of the given types, defaulting to `USER_TYPES`."""
    return F.col("user_type").isin(*(user_types or USER_TYPES))


def listed_readers(validation: DataFrame) -> DataFrame:
    """Return the distinct validation readers of a known type, with their row count as `listings`."""
    return count_by(
        validation.filter(F.col("user_id").isNotNull() & has_user_type()),
        READER_KEYS,
        "listings",
    )


def held_out_reads(validation: DataFrame) -> DataFrame:
    """Return the distinct pages that each validation reader read after the export."""
    reads = validation.filter(has_user_type()).select(
        *READER_KEYS, F.explode(split_list(F.col("history"))).alias("page")
    )
    return reads.filter(F.col("page") != "").distinct()


def fill_missing_user_types(report: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Add a row for each known `user_type` missing from the report, with `count_cols` filled with 0."""
    user_types = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(USER_TYPES)))
    )
    return (
        user_types.toDF("user_type")
        .join(report, "user_type", "left")
        .fillna(0, list(count_cols))
    )
