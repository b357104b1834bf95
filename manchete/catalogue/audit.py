"""Data quality checks for articles: duplicate pages, missing fields, invalid timestamps and too few terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.catalogue.keywords import (
    KEYWORDS_PER_ARTICLE,
    count_body_terms,
    with_body_id,
)
from manchete.functions.parsing import parse_timestamp
from manchete.functions.text import fingerprint, terms, extract_url_section
from manchete.operators.relational import count_by, count_flags, skew_join
from manchete.operators.tfidf import StopWords


def _with_term_count(articles: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add `terms`, the number of distinct terms in the body. A small, in-memory stop word list avoids a shuffle."""
    if isinstance(stop_words, DataFrame):
        counts = count_by(count_body_terms(articles, stop_words), ["body_id"], "terms")
        return (
            skew_join(with_body_id(articles), counts, "body_id", "left")
            .drop("body_id")
            .fillna(0, ["terms"])
        )
    stop_list = F.lit(list(stop_words)).cast("array<string>")
    return articles.withColumn(
        "terms", F.size(F.array_except(terms(F.coalesce("body", F.lit(""))), stop_list))
    )


def find_catalogue_problems(articles: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return one row per `page` and `problem`, with the number of affected rows as `row_count`."""
    row_checks = {
        "no_section": extract_url_section(F.col("url")).isNull(),
        "bad_issued": parse_timestamp(F.col("issued")).isNull(),
        "few_terms": F.col("terms") < KEYWORDS_PER_ARTICLE,
        "missing_detail": F.isnull("url") | F.isnull("title") | F.isnull("body"),
    }
    row_hash = fingerprint(F.to_json(F.struct(*articles.columns)))
    flagged = _with_term_count(articles, stop_words).withColumns(
        {**row_checks, "version": row_hash}
    )
    row_count = F.count("*")
    problem_counts = {
        "repeated_page": F.when(row_count > 1, row_count),
        "conflicting_page": F.when(F.min("version") != F.max("version"), row_count),
        **{problem: F.count_if(problem) for problem in row_checks},
    }
    return count_flags(flagged, "page", problem_counts, "problem")
