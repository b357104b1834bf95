"""The recommender for anonymous readers: latent semantic analysis of the pool's keywords, sections and groups."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.functions import vectors
from manchete.functions.scores import score_sort_order
from manchete.operators.dense_index import SearchIndex
from manchete.operators.dense_search import find_top_matches
from manchete.operators.factors import project
from manchete.operators.ranking import first_per_key, collect_in_rank_order, top_k
from manchete.operators.relational import skew_join
from manchete.operators.svd import truncated_svd
from manchete.operators.tfidf import Vocabulary, document_frequencies
from manchete.reading.interactions import pages_in_reading_order
from manchete.session import run_concurrently
from manchete.sources import versions
from manchete.sources.scratch import stage

RANK = 100


def pool_documents(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each pool `page` with its `copies` and `content`, taking the minimum content if article rows conflict."""
    return pages.join(
        texts.groupBy("page").agg(F.min("content").alias("content")), "page", "left"
    )


def fit_pool_vocabulary(documents: DataFrame) -> Vocabulary:
    """Fit a vocabulary on materialized `pool_documents`, weighting each document by its `copies` in the pool."""
    num_documents = documents.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    return Vocabulary(
        document_frequencies(documents, "content", copies="copies"), num_documents
    )


def content_vectors(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the L2-normalized TF-IDF entries of each page's `content`, ignoring out-of-vocabulary terms."""
    return vocabulary.unit_vectors(documents, "content")


def default_seed(pages: DataFrame) -> Column:
    """Return the fallback for a missing seed: the minimum `page` in the pool, or null if the pool is empty."""
    return pages.agg(F.min("page")).scalar()


class ContentModel:
    """A persisted model: the pool's `pages` with copies and factors, term `loadings`, and the `vocabulary`."""

    def __init__(self, version: versions.Version):
        self.version = version.number
        self.pages = version.read("pages")
        self.loadings = version.read("loadings")
        self.vocabulary = Vocabulary(version.read("terms"), version.facts["documents"])
        self.singular_values: list[float] = version.facts["singular_values"]
        self.occasion: str | None = version.facts.get("occasion")
        self.rank = len(self.singular_values)
        self._stored = version

    @cached_property
    def index(self) -> SearchIndex:
        """The page search index built at training time."""
        return SearchIndex.open(self._stored, self.pages, "page")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ContentModel":
        """Load the latest model version published in `folder`."""
        return cls(versions.get_latest_version(spark, folder))

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        folder: str,
        rank: int = RANK,
        start: DataFrame | None = None,
        occasion: str | None = None,
    ) -> "ContentModel":
        """Fit a model on materialized `pool_documents`, publish it as a new version, and return the reloaded model.

        Pass previous loadings as `start` to warm-start the SVD and save passes over the matrix. `occasion` is stored
        in the model's metadata.
        """
        draft = versions.Draft(documents.sparkSession, folder)
        vocabulary = fit_pool_vocabulary(documents)
        vocabulary = Vocabulary(
            draft.write("terms", vocabulary.with_idf()), vocabulary.documents
        )
        tfidf = stage(content_vectors(documents, vocabulary), "content")
        # Scaling a row by sqrt(copies) yields the same components as repeating it that many times.
        weighted_tfidf = tfidf.withColumn("tfidf", F.col("tfidf") * F.sqrt("copies"))
        svd = truncated_svd(weighted_tfidf, "page", "term", "tfidf", rank, start=start)
        unscaled = vectors.scale_vector(F.col("factors"), 1.0 / F.sqrt("copies"))
        pages = documents.select("page", "copies").join(svd.projections, "page", "left")
        pages = pages.withColumn(
            "factors", F.coalesce(unscaled, vectors.zeros(svd.rank))
        )
        index_metadata, _ = run_concurrently(
            documents.sparkSession,
            lambda: SearchIndex.build(draft.write("pages", pages), "page", draft).facts,
            lambda: draft.write("loadings", svd.loadings),
        )
        metadata = {
            "singular_values": svd.singular_values,
            "documents": vocabulary.documents,
            "occasion": occasion,
        }
        return cls(draft.publish(index=index_metadata, **metadata))

    @property
    def seeds(self) -> DataFrame:
        """Every page in the model as a `seed`, with its `factors`."""
        return self.pages.select(F.col("page").alias("seed"), "factors")

    def topics(self, num_terms: int = 10) -> DataFrame:
        """Return the top terms by absolute loading for each `component`, numbered from 1."""
        term_loadings = self.loadings.select(
            "term", F.posexplode("factors").alias("position", "loading")
        )
        top_terms = top_k(
            term_loadings.withColumn("size", F.abs("loading")),
            ["position"],
            score_sort_order("size", "term"),
            num_terms,
        )
        position = F.col("position")
        singular_value = vectors.literal_vector(self.singular_values)[position].alias(
            "singular_value"
        )
        return top_terms.select(
            (position + 1).cast("long").alias("component"),
            singular_value,
            "rank",
            "term",
            "loading",
        )

    def similar(
        self, seeds: DataFrame | None = None, depth: int | Column = 5
    ) -> DataFrame:
        """Return the most similar other pages by dot product, for every page or for the distinct rows of `seeds`.

        `seeds` must have a `seed` column. Its other columns are passed through, and unknown seeds produce no rows.
        """
        queries = self.seeds if seeds is None else skew_join(seeds, self.seeds, "seed")
        return find_top_matches(queries, self.index, "page", depth, skip="seed")

    def similar_rows(self, depth: int = 5) -> DataFrame:
        """Return the most similar pool rows per page, ranking each copy separately and skipping one copy of the seed."""
        matches = skew_join(
            find_top_matches(self.seeds, self.index, "page", depth + 1),
            self.pages.drop("factors"),
            "page",
        )
        num_repeats = F.least(
            F.col("copies") - (F.col("page") == F.col("seed")).cast("int"), F.lit(depth)
        )
        exploded = matches.withColumn(
            "place", F.explode(F.array_repeat("rank", num_repeats.cast("int")))
        )
        return top_k(exploded, ["seed"], ["place"], depth).select(
            "seed", "rank", "page", "score"
        )

    def lists_for_history(self, interactions: DataFrame, depth: int = 5) -> DataFrame:
        """Return the `neighbours` of each page in each reader's history, or null for pages outside the pool."""
        neighbours = (
            self.similar(depth=depth)
            .groupBy("seed")
            .agg(collect_in_rank_order("page").alias("neighbours"))
        )
        neighbours = self.seeds.join(neighbours, "seed", "left").select(
            F.col("seed").alias("page"),
            F.coalesce("neighbours", F.array().cast("array<string>")).alias(
                "neighbours"
            ),
        )
        history = skew_join(
            pages_in_reading_order(interactions), neighbours, "page", "left"
        )
        return history.select(
            "user_id",
            "page",
            "seq",
            F.isnotnull("neighbours").alias("in_pool"),
            "neighbours",
        )

    def with_last_pool_read(
        self, readers: DataFrame, interactions: DataFrame
    ) -> DataFrame:
        """Add a `seed` column with the last pool page that each `user_id` read, or null if there is none."""
        pool_reads = skew_join(
            interactions, self.pages.select("page"), "page", "left_semi"
        )
        latest_reads = first_per_key(pool_reads, ["user_id"], [F.desc("pos"), "page"])
        return readers.join(
            latest_reads.select("user_id", F.col("page").alias("seed")),
            "user_id",
            "left",
        )

    def fold_in(self, texts: DataFrame, depth: int = 5) -> DataFrame:
        """Return the most similar pool pages for unseen articles, given as `page` and `content`."""
        known_terms = F.count("*").alias("known_terms")
        tfidf = content_vectors(texts, self.vocabulary)
        projections = project(
            tfidf, "page", "term", "tfidf", self.loadings, self.rank, known_terms
        )
        return find_top_matches(
            projections.withColumnRenamed("page", "seed"), self.index, "page", depth
        )
