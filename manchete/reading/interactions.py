"""Training interactions: validation readers' reads, enriched with article date, section and section group."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions.parsing import parse_timestamp
from manchete.operators.relational import (
    broadcast_if_small,
    count_by,
    find_outlier_keys,
    skew_join,
    union_all,
)
from manchete.operators.running import number_rows
from manchete.operators.sampling import sample_size, stratified_split
from manchete.reading.histories import DETAILS, pages_read, unpack
from manchete.reading.readers import READER_KEYS, fill_missing_user_types, has_user_type
from manchete.sources.scratch import stage

SAMPLE_FRACTION = Fraction(2, 100)
SAMPLE_SEED = 42
LATEST_NEWS = "ultimas-noticias"


def filter_validation_histories(
    histories: DataFrame, validation: DataFrame, *user_types: str
) -> DataFrame:
    """Filter histories to readers who appear in the validation list with the same known user type."""
    validation_readers = (
        validation.filter(has_user_type(*user_types)).select(*READER_KEYS).distinct()
    )
    return skew_join(
        histories.filter(has_user_type(*user_types)),
        validation_readers,
        READER_KEYS,
        "left_semi",
    )


def article_labels(categorized_articles: DataFrame) -> DataFrame:
    """Select the metadata used to enrich reads from each article row with a non-null section.

    If the result is small enough to broadcast, the join avoids shuffling the much larger reads table.
    """
    valid_articles = categorized_articles.filter(
        F.col("section").isNotNull()
    ).withColumn("issued", parse_timestamp(F.col("issued")))
    return broadcast_if_small(
        valid_articles.select("page", "issued", "section", "section_group")
    )


def label_reads(
    histories: DataFrame, labels: DataFrame, details: Sequence[str] = DETAILS
) -> DataFrame:
    """Unpack histories and join them to `article_labels` on `page`, giving one row per read and matching label row."""
    return skew_join(unpack(histories, details), labels, "page")


def drop_singleton_sections(reads: DataFrame) -> DataFrame:
    """Drop (`user_type`, `section`) strata with only one read, since they cannot be split into two sets."""
    stratum_keys = ["user_type", "section"]
    return skew_join(
        reads, find_outlier_keys(reads, stratum_keys, most=1), stratum_keys, "left_anti"
    )


def prepare(
    histories: DataFrame,
    validation: DataFrame,
    categorized_articles: DataFrame,
    *user_types: str,
    details: Sequence[str] = DETAILS,
) -> DataFrame:
    """Build the training table for the given reader types (both by default), with the given `details` columns.

    The reads are staged so the packed lists are parsed only once, even if the result is reused.
    """
    reads = label_reads(
        filter_validation_histories(histories, validation, *user_types),
        article_labels(categorized_articles),
        details,
    )
    return drop_singleton_sections(stage(reads, "reads"))


def exclude_section(rows: DataFrame, section: str = LATEST_NEWS) -> DataFrame:
    """Filter out the given section, keeping rows with a null section."""
    return rows.filter(~F.col("section").eqNullSafe(section))


def split(
    interactions: DataFrame,
    fraction: Fraction = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split interactions into a sample and a remainder, stratified by section within each reader type."""
    return stratified_split(
        interactions, "section", fraction, seed, within=["user_type"]
    )


def sample(interactions: DataFrame) -> DataFrame:
    """Materialize the sample from `split` so that downstream steps scan only the sampled rows."""
    return stage(split(interactions)[0], "sample")


def pages_in_reading_order(interactions: DataFrame) -> DataFrame:
    """Return each reader's distinct pages with a one-based `seq`, in order of first occurrence."""
    first_seen = interactions.groupBy(*READER_KEYS, "page").agg(
        F.min("pos").alias("pos")
    )
    return number_rows(first_seen, READER_KEYS, ["pos", "page"], "seq").drop("pos")


def stage_counts(
    histories: DataFrame, validation: DataFrame, categorized_articles: DataFrame
) -> DataFrame:
    """Return the `row_count` after each preparation `stage`, plus the matrix dimensions, per `user_type`."""
    validation_histories = filter_validation_histories(histories, validation)
    read_counts = stage(
        count_by(pages_read(validation_histories), [*READER_KEYS, "page"], "reads"),
        "entries",
    )
    page_counts = read_counts.groupBy("user_type", "page").agg(
        F.sum("reads").alias("reads")
    )
    joined = skew_join(
        page_counts,
        count_by(categorized_articles, ["page", "section"], "versions"),
        "page",
        "left",
    )
    joined = stage(
        joined.withColumn("rows", F.col("reads") * F.coalesce("versions", F.lit(1))),
        "joined",
    )
    section_counts = joined.groupBy("user_type", "section").agg(
        F.sum("rows").alias("rows")
    )
    cleaned = skew_join(
        joined,
        section_counts.filter(F.col("rows") > 1),
        ["user_type", "section"],
        "left_semi",
    )
    pages = cleaned.select("user_type", "page").distinct()
    readers = (
        skew_join(read_counts, pages, ["user_type", "page"], "left_semi")
        .select(*READER_KEYS)
        .distinct()
    )
    stages = {
        "typed": (histories, F.lit(1)),
        "listed": (validation_histories, F.lit(1)),
        "entries": (read_counts, F.col("reads")),
        "joined": (joined, F.col("rows")),
        "cleaned": (cleaned, F.col("rows")),
        "readers": (readers, F.lit(1)),
        "pages": (pages, F.lit(1)),
    }
    stage_rows = union_all(
        df.select("user_type", weight.alias(name))
        for name, (df, weight) in stages.items()
    )
    totals = stage_rows.groupBy("user_type").agg(
        *[F.sum(name).alias(name) for name in stages]
    )
    totals = fill_missing_user_types(totals, stages).withColumn(
        "sampled", sample_size(F.col("cleaned"), SAMPLE_FRACTION)
    )
    return totals.unpivot("user_type", None, "stage", "row_count")
