"""A second recommender for logged-in readers, trained on mean clicks and restricted to a candidate pool."""

from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.operators.dense_index import SearchIndex
from manchete.operators.dense_search import find_top_matches
from manchete.operators.factors import Scaler
from manchete.operators.svd import truncated_svd
from manchete.reading.matrices import click_matrix
from manchete.session import run_concurrently
from manchete.sources import versions
from manchete.sources.scratch import stage

RANK = 50
POPULAR_READS = 10


class ClickModel:
    """A persisted model with latent factors for `readers` and `pages`, each standardized independently."""

    def __init__(self, version: versions.Version):
        self.version = version.number
        self.readers = Scaler(**version.facts["readers"]).apply(
            version.read("projections")
        )
        self.loadings = version.read("loadings")
        self.pages = Scaler(**version.facts["pages"]).apply(self.loadings)
        self._stored = version

    @cached_property
    def index(self) -> SearchIndex:
        """The search index over all pages, built at training time and reused for every pool."""
        return SearchIndex.open(self._stored, self.pages, "page")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ClickModel":
        """Load the latest model version published in `folder`."""
        return cls(versions.get_latest_version(spark, folder))

    @classmethod
    def train(
        cls, interactions: DataFrame, folder: str, rank: int = RANK
    ) -> "ClickModel":
        """Fit a model, publish it as a new version in `folder`, and return the reloaded model."""
        spark = interactions.sparkSession
        draft = versions.Draft(spark, folder)
        matrix = stage(click_matrix(interactions), "clicks")
        svd = truncated_svd(matrix, "user_id", "page", "mean_clicks", rank)

        def write_loadings_and_index() -> dict:
            loadings = draft.write("loadings", svd.loadings)
            scaler = Scaler.fit(loadings)
            return {
                "pages": asdict(scaler),
                "index": SearchIndex.build(scaler.apply(loadings), "page", draft).facts,
            }

        reader_metadata, page_metadata = run_concurrently(
            spark,
            lambda: asdict(Scaler.fit(draft.write("projections", svd.projections))),
            write_loadings_and_index,
        )
        return cls(
            draft.publish(
                singular_values=svd.singular_values,
                readers=reader_metadata,
                **page_metadata
            )
        )

    def factors(self) -> DataFrame:
        """Return the union of reader and page factors, with columns `side`, `id` and `factors`."""
        readers = self.readers.select(
            F.lit("reader").alias("side"), F.col("user_id").alias("id"), "factors"
        )
        return readers.union(self.pages.select(F.lit("page"), "page", "factors"))

    def recommend(self, pool: DataFrame, depth: int = 5) -> DataFrame:
        """Return the top `depth` pages from `pool` for every reader."""
        return find_top_matches(
            self.readers, self.index.among(pool.select("page")), "page", depth
        )
