"""Hybrid recommender that blends engagement, content, popularity and freshness into one feed for any visitor.

The blend is a logistic regression that separates pages read after the export from random negative
samples. Because it is linear, a score is a single dot product of a visitor vector and a page vector, so
the feed is the exact top-k over all known pages rather than a reranked shortlist. Missing visitor or
page signals default to 0, so cold-start visitors fall back to popularity and freshness.
"""

from datetime import timedelta
from functools import cached_property

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.functions.periods import to_micros, shift_timestamp
from manchete.models.content import ContentModel
from manchete.models.engagement import EngagementModel
from manchete.operators.dense_index import SearchIndex
from manchete.operators.dense_search import find_top_matches
from manchete.operators.relational import skew_join
from manchete.operators.running import number_values
from manchete.reading.matrices import CELL_KEYS
from manchete.reading.sequences import last_known_reads
from manchete.session import run_concurrently
from manchete.sources import versions
from manchete.sources.scratch import stage

SIGNALS = ("engagement", "content", "popularity", "freshness")
HALF_LIFE = timedelta(days=7)

_NEGATIVE_SAMPLES_PER_READ = 3


def _build_page_profiles(
    interactions: DataFrame, engagement: EngagementModel, content: ContentModel
) -> DataFrame:
    """Return every page that was read, with its `number`, `popularity`, `freshness` and available model factors."""
    pages = interactions.groupBy("page").agg(
        F.log1p(F.count_distinct("user_id")).alias("popularity"),
        F.unix_micros(F.max("issued")).alias("issued"),
    )
    age = interactions.agg(F.unix_micros(F.max("issued"))).scalar() - F.col("issued")
    return (
        number_values(pages, "page", "number")
        .join(
            engagement.loadings.select("page", F.col("factors").alias("page_taste")),
            "page",
            "left",
        )
        .join(
            content.pages.select("page", F.col("factors").alias("page_topic")),
            "page",
            "left",
        )
        .withColumn(
            "freshness", F.coalesce(F.pow(0.5, age / to_micros(HALF_LIFE)), F.lit(0.0))
        )
        .drop("issued")
    )


def _build_candidate_vectors(
    pages: DataFrame, engagement: EngagementModel, content: ContentModel
) -> DataFrame:
    """Concatenate each page profile into one `factors` vector. Signal weights are applied on the query side."""
    taste = F.coalesce("page_taste", vectors.zeros(engagement.rank))
    topic = F.coalesce("page_topic", vectors.zeros(content.rank))
    return pages.select(
        "page",
        F.concat(taste, topic, F.array("popularity", "freshness")).alias("factors"),
    )


def _with_profiles(
    visits: DataFrame, engagement: EngagementModel, content: ContentModel
) -> DataFrame:
    """Join `taste` factors on `user_id` and `topic` factors on `seed`, with nulls for keys unknown to a model."""
    visits = skew_join(
        visits,
        engagement.readers.withColumnRenamed("factors", "taste"),
        "user_id",
        "left",
    )
    return skew_join(
        visits, content.seeds.withColumnRenamed("factors", "topic"), "seed", "left"
    )


def _first_reads(later_reads: DataFrame) -> DataFrame:
    """Return distinct visitor-page pairs, each with the feed's `seed` as of just before the first read."""
    earliest = (
        later_reads.dropna(subset=[*CELL_KEYS, "read_at"])
        .groupBy(*CELL_KEYS)
        .agg(F.min("read_at").alias("at"))
    )
    as_of = shift_timestamp(F.col("at"), -timedelta.resolution).alias("requested_at")
    seeded = last_known_reads(
        earliest.select(F.struct(*CELL_KEYS).alias("request_id"), "user_id", as_of),
        later_reads,
    )
    return seeded.select("request_id.*", F.col("last_page").alias("seed"))


def _build_training_examples(later_reads: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each distinct later read (`label` 1) plus random negatives (`label` 0) for the same visitor and seed."""
    positives = skew_join(
        _first_reads(later_reads), pages.select("page", "number"), "page"
    )
    samples = positives.withColumn(
        "draw", F.explode(F.sequence(F.lit(0), F.lit(_NEGATIVE_SAMPLES_PER_READ)))
    )
    sampled_number = (
        F.pmod(F.xxhash64(*CELL_KEYS, "draw"), pages.agg(F.max("number")).scalar()) + 1
    )
    is_positive = F.col("draw") == 0
    page_number = F.when(is_positive, F.col("number")).otherwise(sampled_number)
    return samples.select(
        "user_id",
        "seed",
        page_number.alias("number"),
        is_positive.cast("double").alias("label"),
    )


def _fit_signal_weights(examples: DataFrame) -> dict[str, float]:
    """Fit signal weights on examples with visitor and page profiles. Return equal weights if there are no examples."""
    signals = F.array(
        F.coalesce(vectors.dot("taste", "page_taste"), F.lit(0.0)),
        F.coalesce(vectors.dot("topic", "page_topic"), F.lit(0.0)),
        "popularity",
        "freshness",
    )
    examples = stage(examples.select("label", signals.alias("signals")), "examples")
    if examples.isEmpty():
        return dict.fromkeys(SIGNALS, 1.0)
    regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    model = regression.fit(examples.withColumn("features", array_to_vector("signals")))
    return dict(zip(SIGNALS, model.coefficients.toArray().tolist()))


class HybridModel:
    """A persisted blend of the two served models, with page profiles in `pages` and signal weights in `weights`."""

    def __init__(
        self,
        version: versions.Version,
        engagement: EngagementModel,
        content: ContentModel,
    ):
        self.engagement = engagement
        self.content = content
        self.pages = version.read("pages")
        self.weights: dict[str, float] = version.facts["weights"]
        self._stored = version

    @cached_property
    def index(self) -> SearchIndex:
        """The page search index built at training time."""
        return SearchIndex.open(
            self._stored,
            _build_candidate_vectors(self.pages, self.engagement, self.content),
            "page",
        )

    @classmethod
    def find(
        cls, model_dir: str, engagement: EngagementModel, content: ContentModel
    ) -> "HybridModel | None":
        """Load the latest blend in `model_dir`. Return None if it is missing or was trained on other model versions."""
        latest = next(
            versions.list_versions_descending(content.pages.sparkSession, model_dir),
            None,
        )
        if latest and latest.facts["blends"] == [engagement.version, content.version]:
            return cls(latest, engagement, content)
        return None

    @classmethod
    def train(
        cls,
        interactions: DataFrame,
        later_reads: DataFrame,
        model_dir: str,
        engagement: EngagementModel,
        content: ContentModel,
    ) -> "HybridModel":
        """Train and publish a blend. Profiles come from the export, and labels and seeds from `later_reads`."""
        draft = versions.Draft(interactions.sparkSession, model_dir)
        pages = draft.write(
            "pages", _build_page_profiles(interactions, engagement, content)
        )
        examples = _with_profiles(
            _build_training_examples(later_reads, pages), engagement, content
        )
        signal_widths = [engagement.rank, content.rank, 1, 1]
        weights, index_metadata = run_concurrently(
            interactions.sparkSession,
            lambda: _fit_signal_weights(skew_join(examples, pages, "number")),
            lambda: SearchIndex.build(
                _build_candidate_vectors(pages, engagement, content),
                "page",
                draft,
                signal_widths,
            ).facts,
        )
        base_versions = [engagement.version, content.version]
        return cls(
            draft.publish(weights=weights, index=index_metadata, blends=base_versions),
            engagement,
            content,
        )

    def recommend(
        self, visits: DataFrame, depth: int | Column = 5, exclude_col: str | None = None
    ) -> DataFrame:
        """Return the top `depth` pages for distinct `user_id` and `seed` rows. Either value may be unknown.

        `exclude_col` names an additional column holding a page to exclude.
        """
        zero_taste = vectors.zeros(self.engagement.rank)
        zero_topic = vectors.zeros(self.content.rank)
        query_vector = F.concat(
            vectors.scale_vector(
                F.coalesce("taste", zero_taste), self.weights["engagement"]
            ),
            vectors.scale_vector(
                F.coalesce("topic", zero_topic), self.weights["content"]
            ),
            vectors.literal_vector(
                [self.weights["popularity"], self.weights["freshness"]]
            ),
        )
        queries = _with_profiles(visits, self.engagement, self.content).select(
            *visits.columns, query_vector.alias("factors")
        )
        return find_top_matches(queries, self.index, "page", depth, exclude_col)
