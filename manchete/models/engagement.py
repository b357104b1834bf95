"""The recommender for logged-in readers: a truncated SVD of the reader-page engagement matrix."""

from dataclasses import asdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.functions.scores import DEFAULT_TIME_WEIGHT, TIE_SCALE
from manchete.operators.dense_index import SearchIndex
from manchete.operators.dense_search import find_top_matches, find_top_matches_excluding
from manchete.operators.factors import Scaler, project
from manchete.operators.relational import skew_join
from manchete.operators.svd import truncated_svd
from manchete.reading.events import deduplicate_events
from manchete.reading.matrices import (
    CELL_KEYS,
    ENGAGEMENT_COLUMNS,
    engagement_matrix,
    longest_time,
    engagement_matrix_from_totals,
)
from manchete.reading.readers import LOGGED, has_user_type
from manchete.session import run_concurrently
from manchete.sources import versions
from manchete.sources.scratch import stage

RANK = 20


class EngagementModel:
    """A persisted model: the engagement `matrix`, page `loadings`, and standardized reader factors in `readers`."""

    def __init__(self, version: versions.Version):
        self.version = version.number
        self.matrix = version.read("matrix")
        self.loadings = version.read("loadings")
        self.scaler = Scaler(**version.facts["scaler"])
        self.readers = self.scaler.apply(version.read("projections"))
        self.singular_values: list[float] = version.facts["singular_values"]
        self.longest_time: float | None = version.facts["longest_time"]
        self.time_share: float = version.facts["time_share"]
        self.occasion: str | None = version.facts.get("occasion")
        self.rank = len(self.singular_values)
        self._stored = version

    @cached_property
    def index(self) -> SearchIndex:
        """The page search index built at training time."""
        return SearchIndex.open(self._stored, self.loadings, "page")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EngagementModel":
        """Load the latest model version published in `folder`."""
        return cls(versions.get_latest_version(spark, folder))

    @classmethod
    def train(
        cls,
        interactions: DataFrame,
        folder: str,
        rank: int = RANK,
        time_share: float = DEFAULT_TIME_WEIGHT,
    ) -> "EngagementModel":
        """Fit a model, publish it as a new version in `folder`, and return the reloaded model."""
        max_time = longest_time(interactions)
        matrix = engagement_matrix(interactions, max_time, time_share)
        return cls._fit(
            matrix, folder, rank, None, longest_time=max_time, time_share=time_share
        )

    @classmethod
    def from_totals(
        cls,
        totals: DataFrame,
        folder: str,
        start: DataFrame | None = None,
        occasion: str | None = None,
    ) -> "EngagementModel":
        """Fit and publish a model like `train`, but from `engagement_totals`.

        Pass previous loadings as `start` to warm-start the SVD and save passes over the matrix. `occasion` is stored
        in the model's metadata, so that a rerun job can detect that it has already published the model.
        """
        max_time = longest_time(totals)
        metadata = {
            "longest_time": max_time,
            "time_share": DEFAULT_TIME_WEIGHT,
            "occasion": occasion,
        }
        return cls._fit(
            engagement_matrix_from_totals(totals, max_time),
            folder,
            RANK,
            start,
            **metadata
        )

    @classmethod
    def _fit(
        cls, matrix: DataFrame, folder: str, rank: int, start: DataFrame | None, **facts
    ) -> "EngagementModel":
        draft = versions.Draft(matrix.sparkSession, folder)
        svd = truncated_svd(
            draft.write("matrix", matrix),
            "user_id",
            "page",
            "weight",
            rank,
            start=start,
        )
        index_metadata, scaler_params = run_concurrently(
            matrix.sparkSession,
            lambda: SearchIndex.build(
                draft.write("loadings", svd.loadings), "page", draft
            ).facts,
            lambda: asdict(Scaler.fit(draft.write("projections", svd.projections))),
        )
        return cls(
            draft.publish(
                singular_values=svd.singular_values,
                scaler=scaler_params,
                index=index_metadata,
                **facts
            )
        )

    def recommend(
        self, readers: DataFrame | None = None, depth: int | Column = 5
    ) -> DataFrame:
        """Return the top pages, including those already read, for every reader or for the distinct rows of `readers`.

        `readers` must have a `user_id` column. Other columns are passed through, and unknown readers produce no rows.
        """
        queries = (
            self.readers
            if readers is None
            else skew_join(readers, self.readers, "user_id")
        )
        return find_top_matches(queries, self.index, "page", depth)

    def recommend_unread(self, reads: DataFrame, depth: int = 5) -> DataFrame:
        """Return the top pages for every reader, excluding that reader's pages in `reads`."""
        seen = skew_join(
            reads.select(*CELL_KEYS),
            self.readers.select("user_id"),
            "user_id",
            "left_semi",
        ).distinct()
        seen = skew_join(seen, self.loadings.select("page"), "page", "left_semi")
        return find_top_matches_excluding(
            self.readers, self.index, "page", depth, stage(seen, "seen")
        )

    def explain(self, recommendations: DataFrame) -> DataFrame:
        """Return each recommended `page` with an `already_read` flag and the top contributor to its score.

        `because_page` is the other page in the reader's history with the largest `contribution`. Both are null if no
        other page contributes positively.
        """
        scaled = F.zip_with(
            "factors",
            vectors.literal_vector(self.scaler.deviations),
            lambda x, stddev: x / stddev,
        )
        recommended = skew_join(
            recommendations,
            self.loadings.select("page", scaled.alias("scaled")),
            "page",
        )
        history = skew_join(self.matrix, self.loadings, "page").withColumnRenamed(
            "page", "because_page"
        )
        # Every reader in the matrix has at least one entry, so the inner join keeps every recommendation.
        pairs = skew_join(history, recommended, "user_id")
        pairs = pairs.withColumn(
            "contribution",
            F.col("weight") * vectors.unrolled_dot("scaled", "factors", self.rank),
        )
        is_same_page = F.col("because_page") == F.col("page")
        quantized_contribution = F.rint(F.col("contribution") * TIE_SCALE)
        top_contributor = F.min(
            F.when(
                ~is_same_page & (quantized_contribution > 0),
                F.struct(-quantized_contribution, "because_page", "contribution"),
            )
        )
        return (
            pairs.groupBy("user_id", "rank", "page")
            .agg(
                F.bool_or(is_same_page).alias("already_read"),
                top_contributor.alias("reason"),
            )
            .select(
                "user_id",
                "rank",
                "page",
                "already_read",
                "reason.because_page",
                "reason.contribution",
            )
        )

    def fold_in(self, events: DataFrame) -> DataFrame:
        """Project logged-in readers, known or new, into the latent space using only their live read events."""
        reads = events.filter(has_user_type(LOGGED) & F.col("user_id").isNotNull())
        reads = skew_join(reads, self.loadings.select("page"), "page", "left_semi")
        reads = deduplicate_events(reads, *CELL_KEYS, *ENGAGEMENT_COLUMNS)
        matrix = engagement_matrix(reads, self.longest_time, self.time_share)
        known_pages = F.count("*").alias("known_pages")
        return self.scaler.apply(
            project(
                matrix,
                "user_id",
                "page",
                "weight",
                self.loadings,
                self.rank,
                known_pages,
            )
        )


def spectrum(matrix: DataFrame, rank: int = RANK, tolerance: float = 1e-4) -> DataFrame:
    """Return the leading singular values of a materialized engagement matrix and their cumulative `energy_share`."""
    singular_values = truncated_svd(
        matrix, "user_id", "page", "weight", rank, tolerance, max_passes=200
    ).singular_values
    energy = matrix.agg(
        F.sum(F.col("weight") * F.col("weight")).alias("energy"),
        vectors.literal_vector(singular_values).alias("all"),
    )
    component = F.col("position") + 1
    cumulative_energy = vectors.norm(F.slice("all", 1, component)) ** 2
    return energy.select(
        "*", F.posexplode("all").alias("position", "singular_value")
    ).select(
        component.cast("long").alias("component"),
        "singular_value",
        F.least(cumulative_energy / F.col("energy"), F.lit(1.0)).alias("energy_share"),
    )
