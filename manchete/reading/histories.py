"""Packed reading histories: one row per reader, with six parallel lists serialized as strings."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions.parsing import (
    from_epoch_millis,
    list_length,
    split_list,
    to_number,
)
from manchete.operators.relational import count_flags
from manchete.reading.readers import READER_KEYS, has_user_type

MEASURES = [
    "number_of_clicks",
    "time_on_page",
    "scroll_percentage",
    "page_visits_count",
]
# The fields recorded for each read in addition to its page.
DETAILS = ["read_at", *MEASURES]

# Maps each read field to its source list column.
LIST_COLUMNS = {
    "page": "history",
    "read_at": "timestamp_history",
    **{measure: f"{measure}_history" for measure in MEASURES},
}


def is_ragged() -> Column:
    """Check whether the six lists differ in length, which prevents aligning their elements."""
    return (
        F.size(
            F.array_distinct(
                F.array(
                    *[
                        list_length(F.col(list_col))
                        for list_col in LIST_COLUMNS.values()
                    ]
                )
            )
        )
        > 1
    )


def ragged_rows(histories: DataFrame) -> DataFrame:
    """Return the rows with mismatched list lengths that `unpack` drops, so they can be quarantined."""
    return histories.filter(is_ragged())


def zip_lists(histories: DataFrame, list_columns: Mapping[str, str]) -> DataFrame:
    """Zip and explode the lists into one row per input row and zero-based `pos`, leaving elements as strings."""
    zipped = F.arrays_zip(
        *[
            split_list(F.col(list_col)).alias(field)
            for field, list_col in list_columns.items()
        ]
    )
    exploded = histories.select(*READER_KEYS, F.posexplode(zipped).alias("pos", "read"))
    return exploded.select(*READER_KEYS, "pos", "read.*")


def unpack(histories: DataFrame, details: Sequence[str] = DETAILS) -> DataFrame:
    """Explode histories into one typed row per read. Unparseable elements become null and ragged rows are dropped.

    Only the lists for `page` and the given `details` are split, because Spark cannot prune `arrays_zip` inputs.
    """
    parsers = {"read_at": from_epoch_millis, **dict.fromkeys(MEASURES, to_number)}
    raw_reads = zip_lists(
        histories.filter(~is_ragged()),
        {field: LIST_COLUMNS[field] for field in ["page", *details]},
    )
    parsed_cols = [parsers[field](F.col(field)).alias(field) for field in details]
    return raw_reads.select(
        *READER_KEYS, F.col("pos").cast("long"), "page", *parsed_cols
    )


def pages_read(histories: DataFrame) -> DataFrame:
    """Return only the reader keys and `page` for each row of `unpack`."""
    return unpack(histories, details=()).drop("pos")


def find_history_problems(histories: DataFrame) -> DataFrame:
    """Run data quality checks and return the failing `row_count` per `user_id` and `problem`."""

    def has_invalid_element(field: str, parser) -> Column:
        return F.exists(
            split_list(F.col(LIST_COLUMNS[field])),
            lambda element: parser(element).isNull(),
        )

    history = F.col("history")
    actual_size = F.when(history.isNotNull(), list_length(history)).otherwise(0)
    can_unpack = F.col("unpacks")
    row_checks = {
        "ragged": F.col("ragged"),
        "odd_type": ~has_user_type().eqNullSafe(True),
        "wrong_size": ~F.col("history_size").eqNullSafe(actual_size),
        "bad_time": can_unpack & has_invalid_element("read_at", from_epoch_millis),
        "bad_number": can_unpack
        & reduce(
            or_, [has_invalid_element(measure, to_number) for measure in MEASURES]
        ),
        "reread": can_unpack
        & (F.size(F.array_distinct(split_list(history))) < actual_size),
    }
    flagged_histories = (
        histories.withColumn("ragged", is_ragged())
        .withColumn("unpacks", ~F.col("ragged") & history.isNotNull())
        .withColumns(row_checks)
    )
    problem_counts = {
        "repeated_reader": F.when(F.count("*") > 1, F.count("*")),
        **{problem: F.count_if(problem) for problem in row_checks},
    }
    return count_flags(flagged_histories, "user_id", problem_counts, "problem")
