"""Dense vectors, held as `array<double>` columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from manchete.functions.parsing import finite_or_null

VECTOR_TYPE = "array<double>"


def literal_vector(values: Iterable[float]) -> Column:
    """A literal vector."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), VECTOR_TYPE
    )


def zeros(width: int) -> Column:
    """The zero vector."""
    return F.array_repeat(F.lit(0.0), width).cast(VECTOR_TYPE)


def is_valid_vector(vector: Column) -> Column:
    """Whether the vector has elements and all of them are finite."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda element: finite_or_null(element).isNotNull()
    )


def scale_vector(vector: Column, factor: Column | float) -> Column:
    """The vector times a number."""
    return F.transform(vector, lambda element: element * factor)


def dot(left: Column | str, right: Column | str) -> Column:
    """The dot product of two vectors of one width, or null if either is missing."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b),
        F.lit(0.0),
        lambda total, x: total + x,
    )


def unrolled_dot(left: str, right: str, width: int) -> Column:
    """As `dot`, for a known width. It runs as generated code, which a loop over the elements does not."""
    return sum(
        (F.col(left)[position] * F.col(right)[position] for position in range(width)),
        F.lit(0.0),
    )


def norm(vector: Column) -> Column:
    """The Euclidean length."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def distance(left: Column, right: Column) -> Column:
    """The Euclidean distance between two vectors of one width."""
    return norm(F.zip_with(left, right, lambda a, b: a - b))


def weighted_sum(vector: str, weight: str, width: int) -> Column:
    """Aggregate: the sum of `weight` times `vector`, as plain sums that combine before the shuffle."""
    sums = ", ".join(
        f"sum(`{weight}` * `{vector}`[{position}])" for position in range(width)
    )
    return F.expr(f"array({sums})").cast(VECTOR_TYPE)
