"""Test keyword extraction against a pure-Python reference, with full, partial and no vocabulary broadcast."""

import math
import random
from collections import Counter

import pytest

from manchete.catalogue.keywords import body_vectors, fit_vocabulary, with_keywords
from manchete.operators import tfidf
from tests.support import assert_same_rows, reference_top_k

ARTICLES_SCHEMA = "page int, body string"
STOP_WORDS = ["w1"]


def generate_bodies(count: int, seed: int) -> list[str | None]:
    """Generate bodies with skewed word frequencies, plus duplicate, null, empty, short and tied-score cases."""
    rng = random.Random(seed)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(150))
        for _ in range(count)
    ]
    return [
        *texts,
        texts[0],
        None,
        "",
        "w2 w2 w3",
        " ".join(f"once{seed}_{i}" for i in range(9)),
    ]


def extract_terms(body: str | None) -> list[str]:
    return [word for word in (body or "").split() if word not in STOP_WORDS]


def reference_keywords(body: str | None, corpus: list[str | None]) -> list[str]:
    doc_frequencies = Counter(
        term for doc in corpus for term in set(extract_terms(doc))
    )
    scores = {
        term: count * (math.log((1 + len(corpus)) / (1 + doc_frequencies[term])) + 1)
        for term, count in Counter(extract_terms(body)).items()
    }
    return [term for term, _ in reference_top_k(scores, 5)]


@pytest.mark.parametrize("broadcast_bytes", [tfidf.BROADCAST_BYTES, 10_000, 0])
def test_keywords_match_reference_for_seen_and_unseen_bodies(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tfidf, "BROADCAST_BYTES", broadcast_bytes)
    corpus = generate_bodies(60, seed=1)
    vocabulary = fit_vocabulary(
        spark.createDataFrame(enumerate(corpus), ARTICLES_SCHEMA), STOP_WORDS
    ).staged()
    body_by_page = dict(enumerate(corpus + generate_bodies(20, seed=2)))
    actual = with_keywords(
        spark.createDataFrame(body_by_page.items(), ARTICLES_SCHEMA),
        vocabulary,
        STOP_WORDS,
    )
    expected = {
        page: reference_keywords(body, corpus) for page, body in body_by_page.items()
    }
    assert dict(actual.select("page", "keywords").collect()) == expected


def test_large_vocabulary_join_shuffles_few_terms(spark, monkeypatch):
    shuffled_row_counts = []
    original_weigh = tfidf.Vocabulary.weigh

    def spy_weigh(vocabulary, term_counts):
        shuffled_row_counts.append(term_counts.count())
        return original_weigh(vocabulary, term_counts)

    monkeypatch.setattr(tfidf.Vocabulary, "weigh", spy_weigh)
    monkeypatch.setattr(tfidf, "BROADCAST_BYTES", 20_000)
    corpus = generate_bodies(200, seed=3)
    articles = spark.createDataFrame(enumerate(corpus), ARTICLES_SCHEMA)
    with_keywords(articles, fit_vocabulary(articles, STOP_WORDS).staged(), STOP_WORDS)
    assert (
        shuffled_row_counts[0]
        < sum(len(set(extract_terms(body))) for body in corpus) / 4
    )


def test_body_vectors_are_independent_of_broadcast_limit(spark, monkeypatch):
    articles = spark.createDataFrame(
        enumerate(generate_bodies(60, seed=4)), ARTICLES_SCHEMA
    )
    expected = body_vectors(
        articles, fit_vocabulary(articles, STOP_WORDS), STOP_WORDS
    ).toArrow()
    monkeypatch.setattr(tfidf, "BROADCAST_BYTES", 10_000)
    assert_same_rows(
        body_vectors(articles, fit_vocabulary(articles, STOP_WORDS), STOP_WORDS),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [tfidf.BROADCAST_BYTES, 60_000, 3000])
def test_stop_words_dataframe_matches_list_at_any_broadcast_limit(
    spark, monkeypatch, broadcast_bytes
):
    stop_words = [f"w{i}" for i in range(1, 9000, 3)]
    articles = spark.createDataFrame(
        enumerate(generate_bodies(40, seed=5)), ARTICLES_SCHEMA
    )
    frequencies = fit_vocabulary(articles.limit(20), stop_words).staged().frequencies
    for transform in (with_keywords, body_vectors):
        expected = transform(
            articles, tfidf.Vocabulary(frequencies, 20), stop_words
        ).toArrow()
        with monkeypatch.context() as patch:
            patch.setattr(tfidf, "BROADCAST_BYTES", broadcast_bytes)
            stop_words_df = spark.createDataFrame(zip(stop_words), "word string")
            assert_same_rows(
                transform(articles, tfidf.Vocabulary(frequencies, 20), stop_words_df),
                expected,
            )
