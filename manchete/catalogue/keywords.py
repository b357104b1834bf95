"""Vocabulary fitting, keyword extraction and TF-IDF vectors for article bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.catalogue.sections import SectionRules
from manchete.functions.text import content_text, fingerprint
from manchete.operators.relational import (
    count_by,
    replicate_rows,
    find_outlier_keys,
    skew_join,
)
from manchete.operators.running import running_by_range
from manchete.operators.tfidf import (
    StopWords,
    Vocabulary,
    document_frequencies,
    term_counts,
    term_statistics,
)
from manchete.sources.tables import repartition_if_small

KEYWORDS_PER_ARTICLE = 5


def fit_vocabulary(articles: DataFrame, stop_words: StopWords) -> Vocabulary:
    """Fit a vocabulary on the article bodies. Every row counts as a document, including duplicate and empty ones."""
    return Vocabulary(
        document_frequencies(
            repartition_if_small(articles, gain=2), "body", stop_words
        ),
        articles.count(),
    )


def describe_vocabulary(articles: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return the document frequency (`df`), `occurrences` and `idf` of every term in the article bodies."""
    return Vocabulary(
        term_statistics(repartition_if_small(articles), "body", stop_words),
        articles.count(),
    ).with_idf()


def with_body_id(articles: DataFrame) -> DataFrame:
    """Add `body_id`, a content hash that identifies each distinct body."""
    return articles.withColumn("body_id", fingerprint(F.col("body")))


def count_body_terms(articles: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count terms per `body_id`. Bodies are deduplicated first, so each is tokenized only once."""
    bodies = with_body_id(articles.select("body")).dropDuplicates(["body_id"])
    return term_counts(bodies, "body", stop_words)


def with_keywords(
    articles: DataFrame,
    vocabulary: Vocabulary,
    stop_words: StopWords,
    k: int = KEYWORDS_PER_ARTICLE,
    keep_body: bool = True,
) -> DataFrame:
    """Add `keywords`: up to `k` top terms from the body, in descending TF-IDF order.

    Each body is scanned once, and is shuffled only if `keep_body` is set and the vocabulary is too large to broadcast.
    """
    passthrough_cols = articles.drop(
        "keywords", *([] if keep_body else ["body"])
    ).columns
    return vocabulary.best_terms(
        repartition_if_small(articles), "body", stop_words, k, passthrough_cols
    )


def with_new_term_count(
    articles: DataFrame, vocabulary: Vocabulary, stop_words: StopWords
) -> DataFrame:
    """Add `new_terms`, the number of distinct out-of-vocabulary terms in the body."""
    oov_terms = skew_join(
        count_body_terms(articles, stop_words),
        vocabulary.frequencies,
        "term",
        "left_anti",
    )
    joined = skew_join(
        with_body_id(articles),
        count_by(oov_terms, ["body_id"], "new_terms"),
        "body_id",
        "left",
    )
    return joined.drop("body_id").fillna(0, ["new_terms"])


def enrich(
    articles: DataFrame, rules: SectionRules, stop_words: StopWords
) -> DataFrame:
    """Add `section`, `section_group` and `keywords` to a full catalogue."""
    return with_keywords(
        rules.categorize(articles),
        fit_vocabulary(articles, stop_words).staged(),
        stop_words,
    )


def build_content_texts(enriched: DataFrame) -> DataFrame:
    """Return `page` and a `content` text built from keywords, section and group. Skip rows without a section."""
    content = content_text(F.col("keywords"), F.col("section"), F.col("section_group"))
    return enriched.filter(F.col("section").isNotNull()).select(
        "page", content.alias("content")
    )


def _with_copy_number(articles: DataFrame) -> DataFrame:
    """Number each page's non-null bodies as `copy_no`, ordered by body. Only duplicate pages need sorting."""
    bodies = articles.select("page", "body").filter(F.col("body").isNotNull())
    duplicate_pages = find_outlier_keys(articles, ["page"], fewest=2)
    version_counts = count_by(
        skew_join(bodies, duplicate_pages, "page", "left_semi"),
        ["page", "body"],
        "copies",
    )
    running_totals = running_by_range(
        version_counts, ["page"], ["body"], {"last": (F.sum, F.col("copies"))}
    )
    copy_no = F.col("last") - F.col("copies") + F.col("copy")
    numbered = replicate_rows(running_totals, "copies", "copy").select(
        "page", "body", copy_no.alias("copy_no")
    )
    return numbered.union(
        skew_join(bodies, duplicate_pages, "page", "left_anti").withColumn(
            "copy_no", F.lit(1)
        )
    )


def body_vectors(
    articles: DataFrame, vocabulary: Vocabulary, stop_words: StopWords
) -> DataFrame:
    """Return the sparse document-term matrix: `page`, `copy_no`, `term`, `term_count` and L2-normalized `tfidf`."""
    return vocabulary.unit_vectors(
        _with_copy_number(repartition_if_small(articles)), "body", stop_words
    )
