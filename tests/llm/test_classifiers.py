"""Test Kneser-Ney models against reference implementations, and language and toxicity classifiers on held-out data."""

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from zlib import crc32

import numpy as np
import pytest

from manchete.llm import jobs, languages
from manchete.llm.class_models import Discount
from manchete.llm.kneser_ney import NUM_SYMBOLS
from manchete.llm.languages import LanguageIdentifier
from manchete.llm.toxicity import DISCOUNTS, ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

OTHER_SYLLABLES = ("sch", "ung", "ei", "zu", "keit", "ö", "pf")
# Synthetic insults.
INSULTS = ("Grobnik!", "snarfle,", "wazzock")
LABELS_SCHEMA = "doc_id long, toxic int"
LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


def ngrams(tokens: Sequence[str], order: int) -> list[tuple]:
    padded = (None,) * (order - 1) + tuple(tokens)
    return [padded[i : i + order] for i in range(len(tokens))]


def reference_cross_entropy(train_texts: list[str], text: str) -> float:
    """Compute the cross-entropy of `text` under a reference interpolated Kneser-Ney character 4-gram model."""
    counts = [
        Counter(gram for train_text in train_texts for gram in ngrams(train_text, 4))
    ]
    while len(counts) < 4:
        counts.insert(0, Counter(observed[1:] for observed in counts[0]))
    probs = np.full(len(text), 1 / NUM_SYMBOLS)
    for order, gram_counts in enumerate(counts, 1):
        count_of_counts = Counter(gram_counts.values())
        counts_by_context = defaultdict(list)
        discount = (count_of_counts[1] + 3) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 4
        )
        for observed, count in gram_counts.items():
            counts_by_context[observed[:-1]].append(count)
        for i, gram in enumerate(ngrams(text, order)):
            if observed := counts_by_context[gram[:-1]]:
                probs[i] = (
                    max(gram_counts[gram] - discount, 0)
                    + discount * len(observed) * probs[i]
                ) / sum(observed)
    return -np.log2(probs).mean()


@pytest.mark.parametrize("shard_terms", [languages.SHARD_TERMS, 900])
def test_cross_entropies_match_reference_regardless_of_shard_size(
    spark, monkeypatch, shard_terms
):
    monkeypatch.setattr(languages, "SHARD_TERMS", shard_terms)
    corpora = {
        "aa": [generate_text(n, 40) for n in range(6)],
        "bb": [generate_text(n, 40, OTHER_SYLLABLES) for n in range(6)],
    }
    corpora["cc"] = ["b"]
    rows = [(None, text, lang) for lang, texts in corpora.items() for text in texts]
    identifier = LanguageIdentifier.fit(make_df(spark, rows, LABELLED_DOCS_SCHEMA))
    assert identifier.models.terms.count() > 1800
    test_texts = [
        generate_text(9, 30),
        generate_text(9, 30),
        generate_text(9, 30, OTHER_SYLLABLES),
        "zzz baz",
        "b",
    ]
    predicted = identifier.predict(
        with_conflicting_columns(make_df(spark, enumerate(test_texts)), "n_characters")
    ).orderBy("doc_id")
    expected = [
        [reference_cross_entropy(texts, text) for texts in corpora.values()]
        for text in test_texts
    ]
    np.testing.assert_allclose(
        [row.cross_entropies for row in predicted.collect()], expected, rtol=1e-9
    )


def test_rejects_unseen_script_with_small_training_set(spark):
    identifier = LanguageIdentifier.fit(
        make_df(
            spark,
            [(n, generate_text(n, 60), "aa") for n in range(8)],
            LABELLED_DOCS_SCHEMA,
        )
    )
    predicted = identifier.predict(
        make_df(spark, [(1, generate_text(99, 60)), (2, "ζωή και θάλασσα")])
    )
    assert dict(predicted.select("doc_id", "rejected").collect()) == {1: False, 2: True}


def test_identifies_known_languages_and_rejects_unknown(spark):
    rows = [(n, generate_text(n, 10 + n), "aa") for n in range(150)]
    rows += [(n, generate_text(n, 10 + n, OTHER_SYLLABLES), "bb") for n in range(150)]
    rows += [
        (None, "ζωή και θάλασσα", "cc"),
        (1, None, "aa"),
        (2, generate_text(1, 50, ("xx",)), None),
    ]
    identifier = LanguageIdentifier.fit(
        with_conflicting_columns(
            make_df(spark, rows, "doc_id long, text string, lang string")
        )
    )
    test_rows = [(20, generate_text(999, 40, OTHER_SYLLABLES).upper()), (21, "θάλασσα")]
    test_rows += [(22, generate_text(5, 40, ("ka", "ti", "no", "re")))]
    predicted = identifier.predict(
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_ROWS + test_rows), "score", "lang"
        )
    ).collect()
    actual = {row.doc_id: (row.lang_pred, row.rejected) for row in predicted}
    assert len(predicted) == len(EDGE_CASE_ROWS + test_rows) and all(
        0 <= row.score <= 1 for row in predicted
    )
    assert [actual[doc_id] for doc_id in (1, 2, 3, 5)] == [("und", True)] * 4
    assert [actual[doc_id] for doc_id in (8, 20, 21)] == [
        ("aa", False),
        ("bb", False),
        ("cc", False),
    ]
    assert actual[2**62][0] == "aa" and actual[22][1]


def test_distinguishes_non_bmp_characters(spark):
    # Synthetic words made of rare ideographs whose code points share the same low bits.
    texts = [
        "".join(chr(base + n) for n in (1, 2, 3, 1, 2))
        for base in (0x20000, 0x20800, 0x30000)
    ]
    docs = make_df(
        spark,
        [(doc_id, text, f"l{doc_id}") for doc_id, text in enumerate(["plain", *texts])],
        LABELLED_DOCS_SCHEMA,
    )
    predicted = (
        LanguageIdentifier.fit(docs)
        .predict(docs.coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predicted] == ["l0", "l1", "l2", "l3"]
    code_units = [
        tuple(np.frombuffer(row.text.encode("utf-16-le"), "<u2")) for row in predicted
    ]
    expected = [
        [reference_cross_entropy([train_text], text) for train_text in code_units]
        for text in code_units
    ]
    np.testing.assert_allclose(
        [row.cross_entropies for row in predicted], expected, rtol=1e-9
    )


def test_identical_languages_tie_and_empty_model_predicts_undetermined(spark):
    schema = "doc_id long, text string, lang string"
    docs = make_df(spark, [(1, "same text", "bb"), (2, "same text", "aa")], schema)
    assert {
        (row.lang_pred, row.score)
        for row in LanguageIdentifier.fit(docs).predict(docs).collect()
    } == {("aa", 0.5)}
    empty_model = LanguageIdentifier.fit(make_df(spark, [], schema))
    assert {
        (row.lang_pred, row.score) for row in empty_model.predict(docs).collect()
    } == {("und", 0.0)}
    assert empty_model.predict(make_df(spark, [])).isEmpty()


def test_language_accuracy_on_held_out_sample_data(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predicted = jobs.identify_languages(spark, sample_dir).collect()
    held_out = [row for row in predicted if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert len(predicted) == len(labels) and accuracy > 0.95
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.05
    assert np.mean([row.rejected for row in held_out]) < 0.08


def generate_toxic_text(seed: int, num_words: int) -> str:
    return " ".join(
        f"{generate_text(100 * seed + i, 19)} {INSULTS[(seed + i) % 3]}"
        for i in range(num_words // 20)
    )


def test_toxicity_handles_edge_case_rows_with_capped_sample(spark):
    rows = [
        (n, generate_toxic_text(n, 100) if n % 4 == 0 else generate_text(n, 100))
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (100, 0),
        (101, None),
        (None, 1),
        (1, 1),
        (9999, 1),
        (102, 0),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows + EDGE_CASE_ROWS), "score", "toxic", "log_ratio"
    )
    model = ToxicityModel.fit(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "text"),
        per_class=60,
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.predicted} == set(range(100, 500, 4))
    assert {row.score for row in scored if row.doc_id in (1, 2, 3)} == {0.0}
    clean_docs = model.without_toxic(docs)
    assert (
        clean_docs.columns == docs.columns and clean_docs.count() == len(scored) - 100
    )


@pytest.mark.parametrize(
    "labels", [[], [(7, 0), (8, 0)]], ids=["no labels", "one class"]
)
def test_keeps_all_docs_when_trained_without_toxic_examples(spark, labels):
    model = ToxicityModel.fit(
        make_df(spark, EDGE_CASE_ROWS), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.without_toxic(make_df(spark, EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )
    assert model.score(make_df(spark, [])).isEmpty()


def test_toxicity_error_rates_on_held_out_sample_data(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored = jobs.score_toxicity(spark, sample_dir).collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )


def build_reference_log_ratio(
    counts: list[Counter], order: int, discount: Discount, min_order: int = 1
) -> Callable:
    """Build a reference log-likelihood ratio for two Kneser-Ney models that back off to their pooled discount mass."""
    min_total = min(class_counts.total() for class_counts in counts)
    scales = [min_total / class_counts.total() for class_counts in counts]
    counts, levels = [
        Counter({gram: n * scale for gram, n in c.items()})
        for c, scale in zip(counts, scales)
    ], []
    for _ in range(order):
        discounted, totals, backoff_mass, lower_counts = (
            [Counter(), Counter()] for _ in range(4)
        )
        for label in (0, 1):
            for gram, count in counts[label].items():
                discount_mass = min(
                    count, discount.fixed + discount.per_other * counts[1 - label][gram]
                )
                discount_mass = (
                    discount_mass
                    if len(gram) - gram.count(None) >= min_order
                    else count
                )
                discounted[label][gram] = count - discount_mass
                totals[label][gram[:-1]] += count
                backoff_mass[label][gram[:-1]] += discount_mass
                lower_counts[label][gram[1:] or gram] += discount_mass
        counts, levels = lower_counts, [(discounted, totals, backoff_mass), *levels]
    pooled_counts = counts[0] + counts[1]
    normalizer = pooled_counts.total() + 1

    def ngram_probability(gram: tuple, label: int) -> float:
        probability = pooled_counts.get(gram[-1:], 1) / normalizer
        for length, (discounted, totals, backoff_mass) in enumerate(levels, 1):
            if total := totals[label][context := gram[-length:-1]]:
                probability = (
                    discounted[label][gram[-length:]]
                    + backoff_mass[label][context] * probability
                ) / total
        return probability

    return lambda tokens: sum(
        math.log(ngram_probability(gram, 1) / ngram_probability(gram, 0))
        for gram in ngrams(tokens, order)
    )


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@pytest.mark.parametrize("discount", [DISCOUNTS[-1], Discount(2, 2)])
def test_log_ratios_match_reference(spark, discount):
    rows = [
        (n, generate_toxic_text(n, 60) if n % 3 == 0 else generate_text(n, 60))
        for n in range(90)
    ]
    labels = [(n, int(n % 3 == 0)) for n, _ in rows if crc32(str(n).encode()) % 5]
    word_counts = [Counter(), Counter()]
    char_counts = [Counter(), Counter()]
    for doc_id, label in labels:
        words = tokenize(rows[doc_id][1])
        word_counts[label].update(set(ngrams(words, 2)))
        char_counts[label].update(
            gram for word in set(words) for gram in ngrams(word, 4)
        )
    word_ratio = build_reference_log_ratio(word_counts, 2, discount)
    char_ratio = build_reference_log_ratio(char_counts, 4, discount, 3)
    tokenized = [tokenize(text) for _, text in rows]
    expected = [
        (word_ratio(words) + sum(map(char_ratio, words))) / len(words)
        for words in tokenized
    ]
    model = ToxicityModel.fit(
        make_df(spark, rows),
        make_df(spark, labels, LABELS_SCHEMA),
        discounts=[discount],
    )
    actual = model.score(make_df(spark, rows)).orderBy("doc_id").collect()
    np.testing.assert_allclose([row.log_ratio for row in actual], expected, atol=1e-9)


def test_distinguishes_classes_by_word_order_alone(spark):
    def make_text(doc_id: int) -> str:
        pairs = random.Random(doc_id).choices(range(20), k=20)
        return " ".join(
            f"you{pair} are{pair} and" if doc_id % 2 else f"are{pair} you{pair} and"
            for pair in pairs
        )

    docs = make_df(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    model = ToxicityModel.fit(
        docs,
        make_df(spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA),
    )
    assert all(row.predicted == row.doc_id % 2 for row in model.score(docs).collect())


@pytest.mark.parametrize("bound", [{"per_class": 100}, {"bytes_per_class": 13_000}])
def test_capped_sample_preserves_class_prior(spark, bound):
    docs = make_df(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(1500)]
    )
    labels = make_df(
        spark,
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(1000)],
        LABELS_SCHEMA,
    )
    held_out = (
        ToxicityModel.fit(docs, labels, **bound)
        .score(docs.filter("doc_id >= 1000"))
        .collect()
    )
    assert np.mean([row.score for row in held_out]) == pytest.approx(0.1, abs=0.05)
