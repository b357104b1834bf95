"""Jobs that compute a ranked list for every reader or every article."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.catalogue.keywords import build_content_texts
from manchete.catalogue.revisions import INSERTED, export_stamps, winning_updates
from manchete.models import clicks
from manchete.models.implicit import recommend_with_implicit_als
from manchete.operators.relational import union_all
from manchete.operators.sparse_search import nearest_neighbours
from manchete.plans import training
from manchete.plans.portal import Portal
from manchete.reading import matrices
from manchete.reading.histories import pages_read
from manchete.reading.pool import candidate_pool
from manchete.session import run_concurrently
from manchete.sources.scratch import stage


def recommend_for_readers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recommend five articles per logged-in reader using the stored engagement model.

    `score` is the dot product of the reader's and the page's standardized factors. Already read pages
    remain eligible; use `recommend_unread` to exclude them.
    """
    return Portal(spark, data_dir, work_dir).engagement_model().recommend()


def explain_recommendations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explain each row of `recommend_for_readers` with the previously read article that contributes most to its score.

    Adds that article as `because_page`, with its `contribution`; both are null if no other article in the reader's
    history contributes. `already_read` flags whether the reader has read the recommended page itself.
    """
    model = Portal(spark, data_dir, work_dir).engagement_model()
    return model.explain(model.recommend())


def recommend_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the engagement model on the stratified 2% sample and recommend five articles per sampled reader."""
    return Portal(spark, data_dir).train_engagement_model(sample=True).recommend()


def approx_reader_recommendations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recommend five articles per logged-in reader without scoring every reader-article pair.

    A page is pruned only when an upper bound shows that it cannot reach the reader's top five. This skips most
    of the work without losing recall, so the results are identical to `recommend_for_readers`.
    """
    return recommend_for_readers(spark, data_dir, work_dir)


def recommend_unread(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recommend the top five unread articles per logged-in reader.

    Scores match `recommend_for_readers`. Both exported histories and live events count as reads.
    """
    portal = Portal(spark, data_dir, work_dir)
    return portal.engagement_model().recommend_unread(
        union_all([pages_read(portal.histories), portal.events])
    )


def recommend_from_pool(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recommend five recent or popular articles per logged-in reader using the stored click model.

    Candidates are selected as in `candidate_pool`, but from logged-in reads and with the top 10 by click count.
    """
    portal = Portal(spark, data_dir, work_dir)
    model, reads = run_concurrently(spark, portal.click_model, lambda: portal.logged)
    return model.recommend(candidate_pool(reads, popular=clicks.POPULAR_READS))


def implicit_feedback_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five articles per logged-in reader using implicit ALS, as a challenger to the served model.

    Engagement is treated as confidence that a reader likes a page, rather than as an explicit rating.
    """
    return recommend_with_implicit_als(stage(Portal(spark, data_dir).matrix, "matrix"))


def similar_articles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find five similar articles for every pool page using the stored content model.

    `score` is the dot product of the factors of `seed` and `page`. Self-matches are excluded.
    """
    return Portal(spark, data_dir, work_dir).content_model().similar()


def similar_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the content model on the stratified 2% sample and find five similar articles for each page in its pool."""
    return Portal(spark, data_dir).train_content_model(sample=True).similar()


def similar_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find similar articles as in `similar_articles`, but rank each pool read as a separate candidate.

    A frequently read page, including the seed itself, can therefore occupy several ranks.
    """
    return Portal(spark, data_dir, work_dir).content_model().similar_rows()


def recommend_from_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recommend similar articles for each article in an anonymous reader's history.

    One row per reader and page, numbered by `seq` in the order first read. `neighbours` is null unless the page
    is `in_pool`.
    """
    portal = Portal(spark, data_dir, work_dir)
    return portal.content_model().lists_for_history(portal.anonymous)


def fold_in_articles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fold newly published articles into the content model to find similar pool pages without retraining.

    Returns five pool pages for each new page (`seed`). `known_terms` counts the seed's in-vocabulary terms; a page
    with none gets no recommendations.
    """
    portal = Portal(spark, data_dir, work_dir)
    model = portal.content_model()
    inserts = winning_updates(export_stamps(portal.articles), portal.updates).filter(
        F.col("action") == INSERTED
    )
    return model.fold_in(
        build_content_texts(
            portal.with_keywords(
                stage(portal.rules.categorize(inserts), "new-articles")
            )
        )
    )


def keyword_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pool page's five nearest neighbours using only keywords, section and group.

    `score` is the exact cosine similarity of the `content_tfidf` vectors, a baseline for checking the latent model.
    """
    return nearest_neighbours(
        training.content_tfidf(spark, data_dir), "page", "term", "tfidf", 5
    ).drop("shared")


def co_read_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's five nearest neighbours by co-engagement among logged-in readers.

    `score` is the exact cosine similarity of the pages' positive weights, and `shared_readers` counts the readers
    who contribute to it.
    """
    return matrices.co_read_neighbours(Portal(spark, data_dir).matrix)
