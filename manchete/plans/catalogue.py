"""Jobs on the article catalogue."""

from pyspark.sql import DataFrame, SparkSession

from manchete.catalogue import keywords, stories, vocabulary
from manchete.catalogue.audit import find_catalogue_problems
from manchete.catalogue.details import representatives
from manchete.catalogue.related import find_related_by_body
from manchete.catalogue.revisions import StoredCatalogue, export_stamps, winning_updates
from manchete.catalogue.sections import EXTENDED
from manchete.functions.parsing import parse_timestamp
from manchete.functions.periods import utc_date
from manchete.models.grouping import predict_groups
from manchete.operators.ranking import ascending, global_top_k
from manchete.plans.portal import Portal
from manchete.sources.scratch import stage
from manchete.sources.tables import repartition_if_small


def categorize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a section and an editorial group to each article row.

    `section` is the URL's first path segment, with full state names abbreviated, or null.
    `section_group` comes from the basic taxonomy and defaults to `Outro` when no rule matches.
    """
    return Portal(spark, data_dir).categorized.select(
        "page", "url", "section", "section_group"
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five keywords for each article row.

    `keywords` lists the body's terms by descending catalogue-wide TF-IDF, excluding stop words.
    A short or missing body gives a shorter or empty list.
    """
    portal = Portal(spark, data_dir)
    return portal.with_keywords(portal.articles.select("page", "body"))


def stage_slim_catalogue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the catalogue without its text columns, as a lightweight table for exploration.

    `slim_catalogue` has each article row's `page`, UTC `issued_date`, `section`, `keywords` and its
    `section_group` in the extended taxonomy.
    """
    portal = Portal(spark, data_dir, work_dir)
    enriched = portal.with_keywords(portal.rules.categorize(portal.articles, EXTENDED))
    issued_date = utc_date(parse_timestamp(enriched.issued)).alias("issued_date")
    return portal.write(
        "slim_catalogue",
        enriched.select("page", issued_date, "section", "section_group", "keywords"),
    )


def content_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the content model's input text for each article row that has a section.

    `content` repeats the section and group after every keyword, giving them the same weight as all keywords
    combined.
    """
    portal = Portal(spark, data_dir)
    return keywords.build_content_texts(portal.with_keywords(portal.categorized))


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every term in the catalogue, with no minimum frequency.

    One row per `term`, with its document frequency (`df`), total `occurrences` and smoothed `idf`.
    """
    portal = Portal(spark, data_dir)
    return keywords.describe_vocabulary(portal.articles, portal.stop_words)


def body_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize article bodies into a sparse TF-IDF matrix for external text models.

    One row per article row and `term`, with its `term_count` and `tfidf`, L2-normalized per body.
    `copy_no` distinguishes article rows with a duplicate `page`.
    """
    portal = Portal(spark, data_dir)
    return keywords.body_vectors(portal.articles, portal.vocabulary, portal.stop_words)


def first_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first `count` rows of the catalogue.

    Rows are ordered by page, URL, issue time and title, so the result does not depend on the table's physical
    layout.
    """
    columns = ["page", "url", "issued", "title"]
    return global_top_k(
        Portal(spark, data_dir).articles, ascending(*columns), count
    ).select("rank", *columns)


def audit_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages with data quality problems for editorial review.

    One row per `page` and `problem`, with the affected `row_count`. The problems are `repeated_page`,
    `conflicting_page`, `no_section`, `bad_issued`, `few_terms` and `missing_detail`.
    """
    portal = Portal(spark, data_dir)
    return find_catalogue_problems(
        repartition_if_small(portal.articles), portal.stop_words
    )


def upsert_catalogue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert article updates into a stored catalogue with one version per page.

    The latest `modified` wins; ties prefer an update over the export, then the highest `update_id`. `action`
    records whether the page was `kept`, `updated` or `inserted`. The job is idempotent.
    """
    portal = Portal(spark, data_dir, work_dir)
    catalogue = StoredCatalogue(spark, portal.folder("current_catalogue"))
    catalogue.start_from_export(portal.articles)
    catalogue.merge(portal.updates)
    return catalogue.read()


def _stored_vocabulary(portal: Portal) -> vocabulary.StoredVocabulary:
    store = vocabulary.StoredVocabulary(
        portal.spark, portal.folder("vocabulary"), portal.stop_words
    )
    store.start_from_export(portal.articles)
    return store


def keywords_for_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract keywords for new and updated articles using the export's stored vocabulary, without refitting.

    One row per page that an update inserts or replaces. `new_terms` counts out-of-vocabulary terms,
    which indicates when to run `refresh_vocabulary`.
    """
    portal = Portal(spark, data_dir, work_dir)
    export_vocabulary = _stored_vocabulary(portal).as_exported()
    updates = stage(
        winning_updates(export_stamps(portal.articles), portal.updates), "winners"
    )
    enriched = keywords.with_keywords(
        updates, export_vocabulary, portal.stop_words, keep_body=False
    )
    new_terms = keywords.with_new_term_count(
        updates, export_vocabulary, portal.stop_words
    ).select("page", "new_terms")
    return enriched.join(new_terms, "page").select(
        "page", "update_id", "keywords", "new_terms"
    )


def refresh_vocabulary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored vocabulary, reading only the bodies that changed.

    One row per `term`, with `df_before`, `df_after` and, if the term still occurs, `idf_after`.
    """
    portal = Portal(spark, data_dir, work_dir)
    store = _stored_vocabulary(portal)
    store.follow(portal.articles, portal.updates)
    return vocabulary.compare(store.as_exported(), store.read())


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages into stories so that feeds can be deduplicated by story.

    A story is a connected component of pages linked by three shared keywords. Each `page` gets its `story`,
    identified by the smallest page ID in the cluster, and the `story_size`.
    """
    return stories.cluster_stories(top_keywords(spark, data_dir))


def approx_similar_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar articles by full text, including articles not covered by any model.

    Returns up to five other pages per `seed` page with a cosine `score` of at least 0.3. Bodies are compared
    block by block, with no loss of recall.
    """
    portal = Portal(spark, data_dir)
    return find_related_by_body(portal.articles, portal.vocabulary, portal.stop_words)


def predict_section_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an editorial group for each page that the rules leave in `Outro`.

    A classifier trained on the bodies of already grouped pages outputs a `predicted_group` and its
    `confidence`.
    """
    portal = Portal(spark, data_dir)
    pages = portal.rules.categorize(representatives(portal.articles)).drop(
        "url", "title"
    )
    return predict_groups(stage(pages, "pages"), portal.stop_words)
