"""Predict editorial groups for ungrouped articles with naive Bayes over the terms in the article body.

The model is a table with one row per term, so it needs no vocabulary size limit or feature hashing.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.catalogue.keywords import count_body_terms, with_body_id
from manchete.catalogue.sections import UNGROUPED
from manchete.functions import vectors
from manchete.operators.factors import project
from manchete.operators.relational import count_by, skew_join
from manchete.operators.tfidf import StopWords, distinct_terms
from manchete.sources.scratch import stage

SMOOTHING = 0.1


def _term_log_probabilities(
    labelled: DataFrame, groups: list[str], stop_words: StopWords
) -> DataFrame:
    """Return each `term` with its smoothed log-probability per group as `factors`."""
    terms = distinct_terms(labelled, "body", stop_words)
    group_counts = [
        F.count_if(F.col("section_group") == group) + SMOOTHING for group in groups
    ]
    smoothed = stage(
        terms.groupBy("term").agg(F.array(*group_counts).alias("counts")), "term-counts"
    )
    totals = smoothed.withColumn("one", F.lit(1.0)).agg(
        vectors.weighted_sum("counts", "one", len(groups))
    )
    log_probs = F.zip_with("counts", "totals", lambda count, total: F.ln(count / total))
    return smoothed.withColumn("totals", totals.scalar()).select(
        "term", log_probs.alias("factors")
    )


def predict_groups(pages: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return a `predicted_group` and `confidence` for each ungrouped page in the materialized, categorized `pages`.

    Only the body is used. A body with no known terms is assigned the most frequent group.
    """
    labelled = pages.filter(F.col("section_group") != UNGROUPED)
    ungrouped = pages.filter(F.col("section_group") == UNGROUPED)
    # Safe to collect: the rule table bounds the number of groups.
    group_sizes = dict(sorted(count_by(labelled, ["section_group"], "pages").collect()))
    if not group_sizes:
        null_columns = {
            "predicted_group": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return ungrouped.select("page", "section").withColumns(null_columns)

    term_log_probs = _term_log_probabilities(labelled, list(group_sizes), stop_words)
    term_presence = count_body_terms(ungrouped, stop_words).withColumn(
        "present", F.lit(1.0)
    )
    likelihoods = project(
        term_presence, "body_id", "term", "present", term_log_probs, len(group_sizes)
    )
    priors = vectors.literal_vector(math.log(size) for size in group_sizes.values())
    posterior = F.zip_with(
        F.coalesce("factors", vectors.zeros(len(group_sizes))),
        priors,
        lambda a, b: a + b,
    )
    scored = skew_join(
        with_body_id(ungrouped), likelihoods, "body_id", "left"
    ).withColumn("posterior", posterior)
    scored = scored.withColumn("best", F.array_max("posterior"))
    sum_exp = F.aggregate(
        "posterior", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("best"))
    )
    prediction = F.element_at(
        F.lit(list(group_sizes)),
        F.array_position("posterior", F.col("best")).cast("int"),
    )
    return scored.select(
        "page",
        "section",
        prediction.alias("predicted_group"),
        (1.0 / sum_exp).alias("confidence"),
    )
