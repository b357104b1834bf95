"""Jobs that train models and evaluate them on held-out reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.models import content, engagement, evaluation
from manchete.models.segments import segment_readers
from manchete.operators.relational import union_all
from manchete.plans.portal import Portal
from manchete.reading.readers import held_out_reads
from manchete.session import run_concurrently
from manchete.sources.scratch import stage


def train_engagement_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sample: bool = False,
) -> DataFrame:
    """Train and publish the model for logged-in readers, on all interactions or on the 2% sample.

    The model is a rank-20 decomposition of `interaction_matrix`. Returns each `page` with its `factors`, reloaded
    from storage. Earlier versions are retained, so a failed run does not affect any feed.
    """
    return Portal(spark, data_dir, work_dir).train_engagement_model(sample).loadings


def train_content_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sample: bool = False,
) -> DataFrame:
    """Train and publish the model for anonymous readers, on all interactions or on the 2% sample.

    The model is a rank-100 decomposition of `content_tfidf`. Returns each candidate `page` with its `copies` and
    `factors`, reloaded from storage. Earlier versions are retained, so a failed run does not affect any feed.
    """
    return Portal(spark, data_dir, work_dir).train_content_model(sample).pages


def train_click_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and publish the rank-50 decomposition of `click_matrix`.

    Returns one row per `side` (`reader` or `page`) and `id`, with `factors` standardized within each side.
    """
    return Portal(spark, data_dir, work_dir).train_click_model().factors()


def content_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the content model's input: TF-IDF entries for each candidate page's `content_text` output.

    Each page is weighted by its `copies` in the pool, so frequently read articles influence the weights most.
    """
    documents = Portal(spark, data_dir).pool_documents()
    tfidf_entries = content.content_vectors(
        documents, content.fit_pool_vocabulary(documents)
    )
    return tfidf_entries.select("page", "term", "copies", "term_count", "tfidf")


def engagement_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top singular values of the engagement matrix, to help choose the model rank.

    Returns one row per leading `component`, with its `singular_value` and cumulative `energy_share`. The
    job fails if the values do not converge.
    """
    return engagement.spectrum(stage(Portal(spark, data_dir).matrix, "matrix"))


def reader_factors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each logged-in reader's standardized factors from the stored engagement model."""
    return Portal(spark, data_dir, work_dir).engagement_model().readers


def content_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, terms: int = 10
) -> DataFrame:
    """List the top terms for each component of the stored content model.

    Returns each `component` with its `singular_value` and its top terms, whose `rank` is by absolute `loading`.
    """
    return Portal(spark, data_dir, work_dir).content_model().topics(terms)


def fold_in_readers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute factors for logged-in readers, including new ones, using only their live reads.

    Applies the stored engagement model and its scaling without refitting. `known_pages` is the number of pages
    used to compute the `factors`.
    """
    portal = Portal(spark, data_dir, work_dir)
    return portal.engagement_model().fold_in(portal.events)


def reader_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster logged-in readers into eight segments with similar preferences.

    Returns each `user_id` with its `segment`, numbered by descending size, and its `distance` from that segment's
    centroid.
    """
    model = Portal(spark, data_dir, work_dir).engagement_model()
    return segment_readers(model.readers, model.rank)


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training coverage of the held-out reads, an upper bound on what the models can predict.

    Returns the number of held-out reader-page pairs per reader type, and how many of them have a reader, a page,
    or both known to the model.
    """
    portal = Portal(spark, data_dir)
    return evaluation.coverage(held_out_reads(portal.validation), portal.interactions)


def evaluate_popular_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a popularity baseline that recommends the five most-read articles.

    Returns the `reader_count`, `hit_rate`, `recall` and `mrr` on the held-out reads for each reader type.
    """
    portal = Portal(spark, data_dir)
    eval_reads = evaluation.evaluated_reads(
        held_out_reads(portal.validation), portal.page_views
    )
    return evaluation.measure(eval_reads, evaluation.popular_lists(portal.page_views))


def evaluate_recommenders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate both served models with the same method as `evaluate_popular_baseline`.

    Recommendations are personalized for logged-in readers and seeded by the last pool page read for anonymous ones.
    """
    portal = Portal(spark, data_dir, work_dir)
    models, page_views = run_concurrently(
        spark, portal.served_models, lambda: portal.page_views
    )
    return evaluation.measure_served(
        held_out_reads(portal.validation), page_views, *models
    )


def evaluate_sampled_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the 2% sample and evaluate them, to show how cheaper training affects the hit rate.

    Uses the same readers as `evaluate_recommenders`. A logged-in reader absent from the sample counts as a miss.
    """
    portal = Portal(spark, data_dir)
    *models, page_views = run_concurrently(
        spark,
        lambda: portal.train_engagement_model(sample=True),
        lambda: portal.train_content_model(sample=True),
        lambda: portal.page_views,
    )
    return evaluation.measure_served(
        held_out_reads(portal.validation), page_views, *models
    )


def evaluate_hybrid_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate the `hybrid_feed` model on the held-out reads, for comparison with its component models.

    Uses the same readers and metrics as `evaluate_recommenders`. The hybrid model is not trained on these reads.
    """
    portal = Portal(spark, data_dir, work_dir)
    return evaluation.measure_blended(
        held_out_reads(portal.validation), portal.page_views, portal.hybrid_model()
    )


def tune_engagement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over three ranks and three time-versus-scroll weightings for the engagement model.

    Returns one row per `k` and `time_percent`, with its held-out `hit_rate`. One row is flagged as `best`.
    """
    portal = Portal(spark, data_dir)
    return evaluation.tune_engagement(
        portal.logged_engagement, held_out_reads(portal.validation)
    )


def backtest_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the engagement model on daily live reads to measure model decay and the benefit of retraining.

    Returns one row per `day` and `policy`: `frozen` keeps the exported model, and `daily` refits it nightly. Of the
    day's `reader_count`, `served_readers` are in the model, and `hit_rate` is the fraction of them who read a
    recommended page. `known_share` is the fraction of the day's reader-page pairs whose page is in the model.
    The served model is not modified.
    """
    portal = Portal(spark, data_dir)
    return evaluation.backtest(portal.logged_engagement, portal.events)


def recommendation_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure the catalogue coverage and diversity of the served models' recommendations.

    Returns each `model` with its `list_count` and `page_count`, the `listed_pages` and their `catalogue_share`, the
    `gini` coefficient of page recommendation counts, and the `mean_overlap` between two lists, in pages.
    """
    portal = Portal(spark, data_dir, work_dir)
    engagement_model, content_model = portal.served_models()
    reach_metrics = run_concurrently(
        spark,
        lambda: evaluation.reach(
            engagement_model.recommend(),
            "user_id",
            engagement_model.loadings,
            portal.articles,
        ),
        lambda: evaluation.reach(
            content_model.similar(), "seed", content_model.pages, portal.articles
        ),
    )
    metrics_by_model = zip(("engagement", "content"), reach_metrics)
    return union_all(
        metrics.select(F.lit(name).alias("model"), "*")
        for name, metrics in metrics_by_model
    )
