"""Daily feature drift between live reads and the training data.

Both datasets are reduced to value counts. The distances are exact, but the training data is aggregated only once:
each day joins only on the values it contains, and no feature is sorted in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions.parsing import finite_or_null, parse_timestamp
from manchete.functions.periods import utc_date
from manchete.operators.relational import count_by, skew_join
from manchete.operators.running import running_by_range
from manchete.reading.events import deduplicate_events
from manchete.reading.readers import has_user_type
from manchete.session import run_concurrently
from manchete.sources.scratch import stage

MEASURES = ("number_of_clicks", "time_on_page", "scroll_percentage")
FEATURES = ("section", "article_age", *MEASURES)

_SERIES_KEYS = ["user_type", "feature"]
_DAILY_KEYS = ["day", *_SERIES_KEYS]


def live_reads(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Deduplicate events of known reader types and add the UTC arrival `day` and the page's `section` and `issued`.

    Expects a categorized catalogue with one row per page. Unmatched reads are kept with null `section` and `issued`.
    """
    dated_events = events.filter(has_user_type()).withColumn(
        "day", utc_date(F.col("received_at"))
    )
    article_metadata = catalogue.select(
        "page", "section", parse_timestamp(F.col("issued")).alias("issued")
    )
    return skew_join(
        deduplicate_events(
            dated_events, "day", "user_type", "page", "read_at", *MEASURES
        ),
        article_metadata,
        "page",
        "left",
    )


def _value(field_name: str, value: Column) -> Column:
    """Wrap a value in a struct type shared by all features, preserving nulls. A double would lose precision on ages."""
    fields = {
        "text": F.lit(""),
        "micros": F.lit(0).cast("long"),
        "number": F.lit(0.0),
        field_name: value,
    }
    return F.when(
        value.isNotNull(),
        F.struct(*(field.alias(name) for name, field in fields.items())),
    )


def _histograms(reads: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences (`times`) of each `value` per key and `feature`, including nulls."""
    feature_cols = [
        _value("text", F.col("section")),
        _value("micros", F.unix_micros("read_at") - F.unix_micros("issued")),
        *(
            _value("number", finite_or_null(F.col(name).cast("double")) + 0.0)
            for name in MEASURES
        ),
    ]
    wide = reads.select(*keys, *feature_cols).toDF(*keys, *FEATURES)
    unpivoted = wide.unpivot(list(keys), None, "feature", "value")
    return stage(count_by(unpivoted, unpivoted.columns, "times"), "values")


def _total_variation_distances(train: DataFrame, live: DataFrame) -> DataFrame:
    """Compute total variation distance by summing positive live-minus-train share differences (half the L1 distance)."""
    joined = skew_join(
        live,
        train.withColumnRenamed("times", "trained"),
        [*_SERIES_KEYS, "value"],
        "left",
    )
    share_diff = F.col("times") / F.col("live_count") - F.coalesce(
        "trained", F.lit(0)
    ) / F.col("train_count")
    return joined.groupBy(*_DAILY_KEYS).agg(
        F.least(F.sum(F.greatest(share_diff, F.lit(0.0))), F.lit(1.0)).alias("distance")
    )


def _ks_distances(train: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance.

    Only live values need checking: the live CDF is furthest above the training CDF at a live value, and furthest
    below it just before one.
    """
    live_values = live.select(*_SERIES_KEYS, "value", F.lit(0).alias("times"))
    train_counts = (
        train.unionByName(live_values)
        .groupBy(*_SERIES_KEYS, "value")
        .agg(F.sum("times").alias("trained"))
    )
    train_counts, live = run_concurrently(
        live.sparkSession,
        lambda: running_by_range(
            train_counts,
            _SERIES_KEYS,
            ["value"],
            {"trained_so_far": (F.sum, F.col("trained"))},
        ),
        lambda: running_by_range(
            live, _DAILY_KEYS, ["value"], {"so_far": (F.sum, F.col("times"))}
        ),
    )
    d_plus = F.expr("so_far / live_count - trained_so_far / train_count")
    d_minus = F.expr(
        "(trained_so_far - trained) / train_count - (so_far - times) / live_count"
    )
    return (
        skew_join(live, train_counts, [*_SERIES_KEYS, "value"])
        .groupBy(*_DAILY_KEYS)
        .agg(F.max(F.greatest(d_plus, d_minus)).alias("distance"))
    )


def daily_drift(interactions: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the `distance` between `live_reads` and the training interactions per `day`, `user_type` and `feature`.

    The distance ranges from 0 to 1: total variation for sections, and Kolmogorov-Smirnov for the other features.
    `train_count` and `live_count` count the non-null, finite values. The distance is null if either count is 0.
    """
    train, live = run_concurrently(
        live.sparkSession,
        lambda: _histograms(interactions, "user_type"),
        lambda: _histograms(live, "day", "user_type"),
    )
    non_null_count = F.coalesce(
        F.sum(F.when(F.isnotnull("value"), F.col("times"))), F.lit(0)
    )
    totals = live.groupBy(*_DAILY_KEYS).agg(non_null_count.alias("live_count"))
    totals = totals.join(
        train.groupBy(*_SERIES_KEYS).agg(non_null_count.alias("train_count")),
        _SERIES_KEYS,
        "left",
    )
    totals = stage(totals.fillna(0, ["train_count"]), "sizes")

    train = train.filter("value IS NOT NULL")
    is_section = F.col("feature") == "section"
    live = skew_join(
        live.filter("value IS NOT NULL"), totals.filter("train_count > 0"), _DAILY_KEYS
    )
    distances = _total_variation_distances(
        train.filter(is_section), live.filter(is_section)
    )
    distances = distances.union(
        _ks_distances(train.filter(~is_section), live.filter(~is_section))
    )
    return totals.join(distances, _DAILY_KEYS, "left").select(
        *_DAILY_KEYS, "train_count", "live_count", "distance"
    )
