"""Test quality metrics against reference implementations, and learned bands against synthetic junk and labels."""

import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from manchete.llm import fertility, jobs, text_statistics
from manchete.llm.fertility import MEASURES, assess_documents
from manchete.llm.pretokens import PRETOKEN_PATTERN, read_ranks, resolve_vocabulary_path
from manchete.llm.text_statistics import compute_statistics
from manchete.llm.texts import split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_tuples,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

VOCABULARIES = {
    "pieces": resolve_vocabulary_path("piece_bpe_32k.model"),
    "bytes": resolve_vocabulary_path(jobs.MULTILINGUAL_RANKS),
}
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    fails_rules = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a a a a ", "é#\n", "\n", " \r", " ", "<"])
        ),
        min_size=1,
    )
)
def test_counts_match_reference(fragments):
    texts = pa.array(map("".join, fragments))
    for words_per_step in (text_statistics.WORDS_PER_STEP, 5):
        with patch.object(text_statistics, "WORDS_PER_STEP", words_per_step):
            actual = list(zip(*compute_statistics(texts, split_words(texts)).values()))
        assert actual == [reference_counts(text)[:-1] for text in texts.to_pylist()]


def test_chunked_profiling_matches_single_pass_within_memory_budget(monkeypatch):
    texts = pa.array(
        [
            generate_text(1, 50),
            "",
            " ".join([generate_text(2, 10_000)] * 2) + " na hey ho" * 60_000,
            generate_text(3, 50),
            "",
        ]
    )
    profiler = fertility._TextProfiler(VOCABULARIES)
    single_pass = pa.table(profiler.measure(texts))
    monkeypatch.setattr(text_statistics, "WORDS_PER_STEP", 4096)
    tracemalloc.start()
    chunked = pa.table(profiler.measure(texts))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        chunked == single_pass and single_pass["n_repeat_words"][2].as_py() == 200_000
    )
    assert peak_bytes < 45 * 200_000


def test_edge_case_metrics_match_reference_tokenizers(spark):
    assessed = assess_documents(
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_ROWS), "kept", "script", "kind"
        ),
        VOCABULARIES,
    ).collect()
    expected = [
        (doc_id, *(counts := reference_counts(text)), not counts[-1])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_tuples(row[:8] for row in assessed) == sorted_tuples(expected)

    sp_processor = SentencePieceProcessor(model_file=VOCABULARIES["pieces"])
    ranks = read_ranks(VOCABULARIES["bytes"])
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizers = {
        "pieces": (sp_processor.encode, sp_processor.is_byte),
        "bytes": (
            lambda text: encoding.encode_ordinary(f" {text}"),
            lambda token_id: "�" in encoding.decode([token_id]),
        ),
    }
    by_id = {row.doc_id: row for row in assessed}
    for doc_id in (-7, 6, 8):
        text = " ".join(WORD_PATTERN.findall(dict(EDGE_CASE_ROWS)[doc_id]))
        for name, (encode, is_fallback) in tokenizers.items():
            ids = encode(text)
            entropy = -sum(
                n / len(ids) * math.log(n / len(ids), len(ids))
                for n in Counter(ids).values()
            )
            assert by_id[doc_id][f"chars_per_token_{name}"] == pytest.approx(
                (len(text) + 1) / len(ids)
            )
            assert by_id[doc_id][f"byte_fallback_share_{name}"] == pytest.approx(
                np.mean(list(map(is_fallback, ids)))
            )
            assert by_id[doc_id][f"token_entropy_{name}"] == pytest.approx(entropy)
            collision_prob = sum((n / len(ids)) ** 2 for n in Counter(ids).values())
            assert by_id[doc_id][f"collision_entropy_{name}"] == pytest.approx(
                -math.log(collision_prob, len(ids))
            )
    assert (by_id[1].script, by_id[1].token_entropy_bytes, by_id[8].script) == (
        "None",
        None,
        "Latin",
    )


def test_bands_are_learned_per_language_or_script(spark):
    ethiopic = [chr(0x1200 + offset) for offset in range(0, 70, 3)]
    rows = [(n, generate_text(n, 100), "aa") for n in range(60)] + [
        (n, generate_text(n, 100, ethiopic), None) for n in range(60, 120)
    ]
    rows += [(n, generate_text(0, 100), "aa") for n in range(120, 300)] + [
        (300, generate_text(300, 100, ethiopic), "rare")
    ]
    # Synthetic junk: the wrong script for a known language, random characters, and a three-word vocabulary.
    low_entropy_text = " ".join(random.Random(3).choices(["ba", "ko", "ri"], k=100))
    junk_texts = [
        generate_text(1, 100, ethiopic),
        generate_text(2, 100, "x7#q@z"),
        low_entropy_text,
    ]
    rows += [(400 + i, text, "aa") for i, text in enumerate(junk_texts)]
    assessed = assess_documents(
        make_df(spark, rows, "doc_id long, text string, lang string"), VOCABULARIES
    ).collect()
    rejected = {row.doc_id: row.out_of_band for row in assessed if not row.kept}
    assert set(rejected) == {400, 401, 402}
    assert (
        "byte_fallback_share_pieces" in rejected[400]
        and "chars_per_token_bytes" in rejected[401]
    )
    assert "token_entropy_pieces" in rejected[402]


@pytest.mark.parametrize("good_texts", [200, 12])
def test_script_fallback_rejects_junk_regardless_of_language(spark, good_texts):
    rows = [(n, generate_text(n, 100), "aa") for n in range(good_texts)] + [
        (300, generate_text(300, 100), "rare")
    ]
    # Synthetic junk documents.
    rows += [
        (400 + n, generate_text(n, 100, "x7#q@z"), language)
        for n, language in enumerate(["aa", "rare", None])
    ]
    docs = make_df(spark, rows, "doc_id long, text string, lang string")
    assessed = assess_documents(docs, VOCABULARIES, keep=["doc_id", "lang"]).collect()
    assert {row.doc_id for row in assessed if not row.kept} == {400, 401, 402}
    for row in assessed:
        groups = (
            [other for other in assessed if other[name] == row[name]]
            for name in ("lang", "script")
        )
        group, expected_flags = (
            next((group for group in groups if len(group) >= 30), assessed),
            [],
        )
        for name, (metric, min_half_width) in product(VOCABULARIES, MEASURES.items()):
            q1, median, q3 = np.percentile(
                [round(member[f"{metric}_{name}"], 3) for member in group], [25, 50, 75]
            )
            half_width = (
                max(5 * min(median - q1, q3 - median) / 0.6745, min_half_width)
                * max(30 / len(group), 1) ** 0.5
            )
            expected_flags += [f"{metric}_{name}"] * int(
                abs(row[f"{metric}_{name}"] - median) > half_width
            )
        assert row.out_of_band == expected_flags


def test_empty_input_returns_no_rows(spark):
    assert assess_documents(make_df(spark, []), VOCABULARIES).isEmpty()


def test_job_agrees_with_quality_labels(spark, sample_dir):
    assessed = jobs.assess_quality(spark, sample_dir).collect()
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted_tuples(row[:7] for row in assessed) == sorted_tuples(expected)
    quality_labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    bad_kept, good_kept = (
        [row.kept for row in assessed if quality_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(good_kept) > 0.95 and np.mean(bad_kept) < 0.2
