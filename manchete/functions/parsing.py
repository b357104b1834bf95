"""Strict parsers for string fields in the exports. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_EPOCH_MILLIS_PATTERN = r"\A[0-9]{1,13}\z"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_HOUR_MINUTE_PATTERN}:[0-5][0-9][+-]{_HOUR_MINUTE_PATTERN}\z"


def split_list(text: Column) -> Column:
    """Split a delimited string without trimming its elements. Null input returns `[null]`."""
    return F.coalesce(
        F.split(text, LIST_SEPARATOR), F.array(F.lit(None).cast("string"))
    )


def list_length(text: Column) -> Column:
    """Count the elements `split_list` would return, without building the array."""
    separator_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(LIST_SEPARATOR))
    )
    return F.coalesce((separator_bytes / len(LIST_SEPARATOR)).cast("int"), F.lit(0)) + 1


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def to_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. A plain cast would also accept `NaN`, `inf` and `1d`."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def from_epoch_millis(text: Column) -> Column:
    """Parse a string of 1 to 13 digits as a timestamp in milliseconds since the Unix epoch."""
    return F.when(
        text.rlike(_EPOCH_MILLIS_PATTERN), F.timestamp_millis(text.try_cast("long"))
    )


def parse_timestamp(text: Column) -> Column:
    """The instant of a real time written exactly like `2024-03-01 13:05:00-03:00`.

    The offset is applied by hand because Spark refuses those beyond 18 hours.
    """
    local_time = F.concat(text.substr(1, 19), F.lit("Z")).try_cast("timestamp")
    offset_seconds = (
        text.substr(21, 2).try_cast("int") * 3600
        + text.substr(24, 2).try_cast("int") * 60
    )
    sign = F.when(text.substr(20, 1) == "-", -1).otherwise(1)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.timestamp_seconds(F.unix_seconds(local_time) - sign * offset_seconds),
    )
