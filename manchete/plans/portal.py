"""Access to a data directory and to the derived tables and models shared by several jobs."""

from collections.abc import Callable, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from manchete.catalogue.keywords import (
    build_content_texts,
    fit_vocabulary,
    with_keywords,
)
from manchete.catalogue.sections import SectionRules
from manchete.models.clicks import ClickModel
from manchete.models.content import ContentModel, pool_documents
from manchete.models.engagement import EngagementModel
from manchete.models.hybrid import HybridModel
from manchete.models.served import ModelFolders
from manchete.operators.relational import broadcast_if_small, skew_join
from manchete.operators.tfidf import StopWords, Vocabulary
from manchete.reading import interactions
from manchete.reading.histories import DETAILS
from manchete.reading.matrices import (
    CLICK_COLUMNS,
    ENGAGEMENT_COLUMNS,
    engagement_matrix,
    longest_time,
)
from manchete.reading.pool import candidate_pool, pool_pages
from manchete.reading.readers import ANONYMOUS, LOGGED, has_user_type
from manchete.session import run_concurrently
from manchete.sources import files, tables, versions
from manchete.sources.scratch import scratch_folder, stage

ENRICHED_ARTICLES = "enriched_articles"
INTERACTIONS = "interactions"

# Sources of each derived table. A stored table is reused as long as its source files are unchanged.
_SOURCES = {
    ENRICHED_ARTICLES: ["articles", "section_aliases", "section_groups", "stop_words"],
    INTERACTIONS: [
        "reader_histories",
        "validation_readers",
        "articles",
        "section_aliases",
        "section_groups",
    ],
}


class Portal:
    """Per-job access to tables and models. Shared inputs are loaded or computed lazily and cached on the instance."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self._data_dir = str(data_dir)
        self._work_dir = work_dir
        self._lock = Lock()

    @property
    def work_dir(self) -> str:
        """The configured work directory, or a scratch directory created on first use."""
        with self._lock:
            self._work_dir = self._work_dir or scratch_folder(self.spark, "work")
            return str(self._work_dir)

    @property
    def models(self) -> ModelFolders:
        return ModelFolders(self.work_dir)

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory."""
        return tables.read_table(self.spark, self._data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table from the data directory as a file stream."""
        return tables.stream_table(self.spark, self._data_dir, name)

    def folder(self, name: str) -> str:
        """Return a path under the work directory for a job's own tables."""
        return f"{self.work_dir}/{name}"

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a table to the work directory, overwriting any existing one, and read it back."""
        return tables.write_table(df, self.work_dir, name, partition_by)

    def written(self, name: str) -> DataFrame | None:
        """Read a table from the work directory, or return None if no write has completed."""
        success_markers = files.find(
            self.spark, tables.table_path(self.work_dir, name), "_SUCCESS"
        )
        return (
            tables.read_table(self.spark, self.work_dir, name)
            if success_markers
            else None
        )

    def derive(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        *partition_by: str,
        **source_dirs: str,
    ) -> DataFrame:
        """Write a derived table and its source fingerprint. `source_dirs` overrides the data directory per source."""
        fingerprint = tables.fingerprint_tables(
            self.spark, self._sources(name, **source_dirs)
        )
        stored_df = self.write(name, compute(), *partition_by)
        tables.write_source_fingerprint(self.spark, self.work_dir, name, fingerprint)
        return stored_df

    def _sources(self, derived_table: str, **source_dirs: str) -> list[str]:
        return [
            tables.table_path(source_dirs.get(name, self._data_dir), name)
            for name in _SOURCES[derived_table]
        ]

    def _has_stored(self, derived_table: str) -> bool:
        return tables.is_up_to_date(
            self.spark, self._data_dir, derived_table, self._sources(derived_table)
        )

    @cached_property
    def articles(self) -> DataFrame:
        return self.table("articles")

    @cached_property
    def histories(self) -> DataFrame:
        return tables.repartition_if_small(self.table("reader_histories"))

    @cached_property
    def validation(self) -> DataFrame:
        return self.table("validation_readers")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("read_events")

    @cached_property
    def updates(self) -> DataFrame:
        return self.table("article_updates")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("feed_requests")

    @cached_property
    def stop_words(self) -> StopWords:
        rows = tables.collect_if_small(self.table("stop_words"))
        return (
            broadcast_if_small(self.table("stop_words"))
            if rows is None
            else [row.word for row in rows]
        )

    @cached_property
    def rules(self) -> SectionRules:
        return SectionRules.from_tables(
            self.table("section_aliases"), self.table("section_groups")
        )

    @cached_property
    def categorized(self) -> DataFrame:
        return self.rules.categorize(self.articles)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return fit_vocabulary(self.articles, self.stop_words).staged()

    def with_keywords(self, articles: DataFrame) -> DataFrame:
        """Replace each article's body with its keywords, using the vocabulary of the full export."""
        return with_keywords(
            articles, self.vocabulary, self.stop_words, keep_body=False
        )

    def enriched(self, pages: DataFrame) -> DataFrame:
        """Return article rows for distinct `pages` with section, group and keywords. Other bodies are not scored."""
        pages = broadcast_if_small(pages.select("page"))
        if self._has_stored(ENRICHED_ARTICLES):
            return skew_join(
                self.table(ENRICHED_ARTICLES).drop("body"), pages, "page", "left_semi"
            )
        return self.with_keywords(
            skew_join(self.categorized, pages, "page", "left_semi")
        )

    def prepare_interactions(
        self, *user_types: str, details: Sequence[str] = DETAILS
    ) -> DataFrame:
        """Build the interactions from the packed histories, ignoring any stored copy in the data directory."""
        return interactions.prepare(
            self.histories,
            self.validation,
            self.categorized,
            *user_types,
            details=details,
        )

    def interactions_of(
        self, *user_types: str, details: Sequence[str] = DETAILS
    ) -> DataFrame:
        """Return interactions for `user_types` (both by default), with only the detail columns in `details`."""
        if not self._has_stored(INTERACTIONS):
            return self.prepare_interactions(*user_types, details=details)
        return (
            self.table(INTERACTIONS)
            .filter(has_user_type(*user_types))
            .drop(*set(DETAILS).difference(details))
        )

    @cached_property
    def interactions(self) -> DataFrame:
        """The interactions of both reader types."""
        return self.interactions_of()

    @cached_property
    def page_views(self) -> DataFrame:
        """The interactions of both reader types, without read timestamps or metrics."""
        return self.interactions_of(details=())

    @cached_property
    def logged(self) -> DataFrame:
        """The interactions of logged-in readers."""
        return self.interactions_of(LOGGED)

    @cached_property
    def logged_engagement(self) -> DataFrame:
        """The interactions of logged-in readers, with time on page and scroll depth as the only detail columns."""
        return self.interactions_of(LOGGED, details=ENGAGEMENT_COLUMNS)

    @cached_property
    def logged_clicks(self) -> DataFrame:
        """The interactions of logged-in readers, with clicks as the only detail column."""
        return self.interactions_of(LOGGED, details=CLICK_COLUMNS)

    @cached_property
    def anonymous(self) -> DataFrame:
        """The interactions of anonymous readers."""
        return self.interactions_of(ANONYMOUS)

    @cached_property
    def matrix(self) -> DataFrame:
        """The engagement matrix of logged-in readers."""
        return engagement_matrix(
            self.logged_engagement, longest_time(self.logged_engagement)
        )

    @cached_property
    def pool(self) -> DataFrame:
        """The anonymous reads whose articles are recommendation candidates."""
        return candidate_pool(self.anonymous)

    def pool_documents(self, sample: bool = False) -> DataFrame:
        """Stage the page texts for the candidate pool built from all anonymous interactions or their 2% sample."""

        def stage_pool_pages() -> DataFrame:
            pool = (
                candidate_pool(interactions.sample(self.anonymous))
                if sample
                else self.pool
            )
            return stage(pool_pages(pool), "pool")

        if self._has_stored(ENRICHED_ARTICLES):
            pages = stage_pool_pages()
        else:
            pages, _ = run_concurrently(
                self.spark, stage_pool_pages, lambda: self.vocabulary
            )
        return stage(
            pool_documents(pages, build_content_texts(self.enriched(pages))),
            "documents",
        )

    def train_engagement_model(self, sample: bool = False) -> EngagementModel:
        """Train and publish an engagement model, using all logged-in interactions or their 2% sample."""
        reads = interactions.sample(self.logged) if sample else self.logged_engagement
        return EngagementModel.train(reads, self.models.engagement)

    def train_content_model(self, sample: bool = False) -> ContentModel:
        """Train and publish a content model, using the pool from all anonymous interactions or their 2% sample."""
        return ContentModel.train(self.pool_documents(sample), self.models.content)

    def train_click_model(self) -> ClickModel:
        """Train and publish a click model."""
        return ClickModel.train(self.logged_clicks, self.models.clicks)

    def engagement_model(self) -> EngagementModel:
        """Load the engagement model from the work directory, or train it if none is published."""
        if versions.is_published(self.spark, self.models.engagement):
            return EngagementModel.load(self.spark, self.models.engagement)
        return self.train_engagement_model()

    def content_model(self) -> ContentModel:
        """Load the content model from the work directory, or train it if none is published."""
        if versions.is_published(self.spark, self.models.content):
            return ContentModel.load(self.spark, self.models.content)
        return self.train_content_model()

    def click_model(self) -> ClickModel:
        """Load the click model from the work directory, or train it if none is published."""
        if versions.is_published(self.spark, self.models.clicks):
            return ClickModel.load(self.spark, self.models.clicks)
        return self.train_click_model()

    def served_models(self) -> tuple[EngagementModel, ContentModel]:
        """Load the engagement and content models concurrently, training any that are missing."""
        engagement, content = run_concurrently(
            self.spark, self.engagement_model, self.content_model
        )
        return engagement, content

    def hybrid_model(self) -> HybridModel:
        """Load the hybrid model, or train it if none exists for the latest versions of the served models."""
        base_models = self.served_models()
        model_dir = self.models.hybrid
        return HybridModel.find(model_dir, *base_models) or HybridModel.train(
            self.page_views, self.events, model_dir, *base_models
        )
