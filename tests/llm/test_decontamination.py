"""Test benchmark contamination detection against brute-force results and injected copies."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from manchete.llm import decontamination, jobs, screening
from manchete.llm.decontamination import (
    find_benchmark_matches,
    remove_contaminated_docs,
)
from manchete.llm.passages import find_best_passage
from manchete.llm.window_search import MultiIndex, window_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_tuples,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_fingerprints_equal_bitwise_majority_of_each_window():
    features = np.random.default_rng(1).integers(0, 2**64, 9000, np.uint64)
    features[5000:5400] = 2**64 - 1
    prefix_sums = (
        np.unpackbits(np.append(np.uint64(0), features).view(np.uint8))
        .reshape(-1, 64)
        .cumsum(axis=0)
    )
    for size, actual in zip((1, 11, 255), window_fingerprints(features, (1, 11, 255))):
        assert (
            actual
            == np.packbits(2 * (prefix_sums[size:] - prefix_sums[:-size]) > size).view(
                np.uint64
            )
        ).all()
    assert [len(actual) for actual in window_fingerprints(features[:5], (5, 11))] == [
        1,
        0,
    ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_index_finds_all_pairs_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = np.repeat(rng.integers(0, 2**64, 100, np.uint64), 2)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (12, 1000), np.uint64)
    queries = np.append(
        indexed, np.tile(indexed, 5) ^ np.bitwise_xor.accumulate(bit_flips)
    )
    actual = {
        pair
        for pairs in MultiIndex(indexed, radius).search(queries)
        for pair in zip(*pairs)
    }
    assert actual == set(
        map(tuple, np.argwhere(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


def jaccard(item: list, passage: list, weights: dict) -> float:
    multisets = Counter(item) & Counter(passage), Counter(item) | Counter(passage)
    intersection, union = (
        sum(weights.get(shingle, 1) for shingle in multiset.elements())
        for multiset in multisets
    )
    return intersection / union


def shingles(words: list[str]) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(5))))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 6), max_size=20),
    st.lists(st.integers(0, 5), min_size=1, max_size=8),
    st.sampled_from([0.1, 0.5, 0.8, 1.0]),
)
def test_best_passage_matches_brute_force(text, item, threshold):
    weights = {shingle: 0.5 ** (shingle % 3) for shingle in item}
    spans = [
        (jaccard(item, text[start:stop], weights), start)
        for start, stop in combinations(range(len(text) + 1), 2)
    ]
    expected = max(
        (span for span in spans if span[0] >= threshold),
        key=lambda span: span[0],
        default=(0, 0),
    )
    item_weights = np.array([weights[shingle] for shingle in item])
    assert (
        find_best_passage(
            np.array(text, np.uint64),
            np.array(item, np.uint64),
            item_weights,
            threshold,
        )
        == expected
    )


def test_embedded_excerpt_matches_only_when_long_enough(spark):
    items = {
        length: [f"item{length}word{n}" for n in range(length)]
        for length in (9, 15, 24, 38, 59, 120, 317)
    }
    rows, expected = [], []
    for length, words in items.items():
        min_size = next(
            size for size in range(5, length + 1) if 5 * (size - 4) >= 4 * (length - 4)
        )
        for start in range(length - min_size + 1):
            expected.append((len(rows), length, (min_size - 4) / (length - 4), 70))
            for size in (min_size, min_size - 1):
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            [
                                generate_text(start, 70),
                                *words[start : start + size],
                                generate_text(size, 70),
                            ]
                        ),
                    )
                )
    benchmark = make_df(
        spark,
        [(length, " ".join(words)) for length, words in items.items()],
        ITEMS_SCHEMA,
    )
    matches = find_benchmark_matches(make_df(spark, rows), benchmark)
    assert sorted_tuples(matches.collect()) == expected


def test_detects_copies_with_inserted_or_deleted_words(spark):
    rng = random.Random(1)
    items = []
    rows = []
    expected_ids = set()
    for i in range(600):
        words = generate_text(5000 + i, rng.randint(30, 200)).split()
        edited = list(words)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 2)] = ["added"] * rng.randint(
                0, 2
            )
        items.append((i, " ".join(words)))
        rows.append(
            (i, " ".join([generate_text(i, 40), *edited, generate_text(1000 + i, 40)]))
        )
        if jaccard(shingles(words), shingles(edited), {}) >= 0.8:
            expected_ids.add(i)
    matches = find_benchmark_matches(
        make_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert all(row.doc_id == row.item_id for row in matches)
    assert (
        len(expected_ids & {row.doc_id for row in matches})
        >= 0.98 * len(expected_ids)
        > 300
    )


def test_long_text_of_repeated_word_matches_once_at_offset_zero(spark):
    matches = find_benchmark_matches(
        make_df(spark, [(1, "la " * 100_000)]),
        make_df(spark, [(2, "la " * 40)], ITEMS_SCHEMA),
    )
    assert sorted_tuples(matches.collect()) == [(1, 2, 1.0, 0)]


@pytest.mark.parametrize("shard_bytes", [4 << 20, 6000])
def test_detects_injected_copies_without_false_positives(spark, shard_bytes):
    items = {
        length: generate_text(1000 + length, length)
        for length in (5, 6, 13, 14, 29, 50, 100, 300, 900)
    }
    words = items[100].split()
    rows = [
        (100 + length, f"{generate_text(length, 33)} {text} {generate_text(77, 20)}")
        for length, text in items.items()
    ]
    rows += [
        (20, items[29].upper().replace(" ", ",\n “")),
        (21, " ".join([*words[:50], "changed", *words[51:]])),
        (22, " ".join(words[8:])),
        (23, " ".join(words[:60])),
        (24, " ".join(words[60:])),
        (25, " ".join(reversed(words))),
        (None, items[14]),
        (26, f"{items[13]} {items[50]}"),
        (26, f"{items[13]} {items[50]}"),
    ]
    edge_case_items = [
        (13, items[13]),
        (1, None),
        (2, ""),
        (3, "solo"),
        (None, items[6]),
    ]
    benchmark = make_df(spark, [*items.items(), *edge_case_items], ITEMS_SCHEMA)
    docs = with_conflicting_columns(
        make_df(spark, rows + EDGE_CASE_ROWS), "item_id", "similarity"
    )
    matches = find_benchmark_matches(
        docs,
        with_conflicting_columns(benchmark, "shard", "doc_id"),
        shard_bytes=shard_bytes,
    ).collect()
    expected = [(100 + length, length, 1.0, 33) for length in items] + [
        (106, None, 1.0, 33),
        (None, 14, 1.0, 0),
    ]
    expected += [(20, 29, 1.0, 0), (21, 100, 91 / 101, 0), (22, 100, 88 / 96, 0)]
    expected += [(4, 3, 1.0, 0), *2 * [(26, 13, 1.0, 0), (26, 50, 1.0, 13)]]
    assert sorted_tuples(matches) == sorted_tuples(expected)


def test_shared_instruction_alone_does_not_match(spark):
    instruction = generate_text(1, 90)
    benchmark = make_df(
        spark,
        [(n, f"{instruction} {generate_text(100 + n, 8)}") for n in range(40)],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, f"{instruction} {generate_text(5, 8)}"),
        (1, f"{instruction} {generate_text(107, 8)}"),
        (None, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "item_id")
    clean_docs = remove_contaminated_docs(docs, benchmark)
    assert (
        clean_docs.columns == docs.columns
        and sorted_tuples(clean_docs.select("doc_id", "text").collect()) == rows[::2]
    )


def test_detects_short_items_and_items_without_spaces(spark):
    # The questions are synthetic.
    items = [
        "Who wrote Bako Ritum?",
        "Name three lanpis",
        "vudo serumer",
        "下列哪一项是巴科河最长的支流？请说明理由。",
    ]
    rows = [
        (i, f"{generate_text(i, 30)} {item} {generate_text(9, 5)}")
        for i, item in enumerate(items)
    ]
    rows += [
        (13, f"第三题{items[3]}答案如下"),
        (20, "Who wrote Bako? Name three. vudo"),
        (21, "下列哪一项是正确的"),
    ]
    matches = find_benchmark_matches(
        make_df(spark, rows), make_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert sorted_tuples(matches.collect()) == [
        *((i, i, 1.0, 30) for i in range(4)),
        (13, 3, 1.0, 3),
    ]


def test_detects_questions_quoted_without_shared_instruction(spark):
    instruction = generate_text(1, 30).split()
    questions = [generate_text(100 + i, 45).split() for i in range(500)]
    items = [shingles(instruction + question) for question in questions]
    item_frequencies = Counter(shingle for item in items for shingle in set(item))
    weights = {
        shingle: 1 / (1 + math.log(count))
        for shingle, count in item_frequencies.items()
    }
    quotes = [question[i % 5 :] for i, question in enumerate(questions[:200])]
    expected = {
        (doc_id, item_id)
        for doc_id, quote in enumerate(map(shingles, quotes))
        for item_id, item in enumerate(items)
        if not set(quote).isdisjoint(item) and jaccard(item, quote, weights) >= 0.8
    }
    rows = [
        (doc_id, " ".join(["filler"] * 40 + quote + ["filler"] * 40))
        for doc_id, quote in enumerate(quotes)
    ]
    benchmark = make_df(
        spark,
        [(i, " ".join(instruction + question)) for i, question in enumerate(questions)],
        ITEMS_SCHEMA,
    )
    assert {
        row[:2]
        for row in find_benchmark_matches(make_df(spark, rows), benchmark).collect()
    } == expected
    assert 80 <= len(expected) < 200


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9), max_size=20),
    st.lists(st.integers(0, 8), min_size=1, max_size=12),
    st.sampled_from([0.1, 0.5, 0.8, 1.0]),
)
def test_screening_has_no_false_negatives(text, item, threshold):
    weights = {shingle: 0.5 ** (shingle % 3) for shingle in item}
    item_weights = np.array([weights[shingle] for shingle in item])
    signature, signature_weights = screening.compute_signature(
        np.array(item, np.uint64), item_weights, threshold
    )
    if (
        sum(map(weights.get, (Counter(item) & Counter(text)).elements()))
        >= threshold * item_weights.sum()
    ):
        assert signature_weights[np.isin(signature, text)].sum() >= 1 - 1e-9


@pytest.mark.parametrize("filter_cells", [1 << 22, 1])
def test_sharded_search_matches_single_shard_and_scans_only_candidates(
    spark, monkeypatch, filter_cells
):
    def spy_matches(shard, block):
        num_searched.add(len(block))
        return original_matches(shard, block)

    items = [
        (i, f"{generate_text(1, 10)} {generate_text(100 + i, 60)}") for i in range(200)
    ]
    quotes = [
        (i, f"{generate_text(i, 20)} {text.split(maxsplit=i % 25)[-1]}")
        for i, text in items
    ]
    clean = [
        (1000 + i, f"{generate_text(1, 10)} {generate_text(5000 + i, 60)}")
        for i in range(500)
    ]
    docs = make_df(spark, quotes + clean + 350 * quotes[:1])
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    expected = sorted_tuples(find_benchmark_matches(docs, benchmark).collect())
    num_searched = spark.sparkContext.accumulator(0)
    original_matches = decontamination.Shard.matches
    monkeypatch.setattr(
        decontamination,
        "Shard",
        type("Counting", (decontamination.Shard,), {"matches": spy_matches}),
    )
    monkeypatch.setattr(decontamination, "LANE_BYTES", 1000)
    monkeypatch.setattr(screening, "FILTER_CELLS", filter_cells)
    assert (
        sorted_tuples(
            find_benchmark_matches(docs, benchmark, shard_bytes=10_000).collect()
        )
        == expected
    )
    assert 100 < len(expected) - 350 <= num_searched.value <= len(quotes)


def test_sharded_search_returns_no_matches_without_tokens_or_documents(spark):
    tokenless_items = make_df(spark, [(1, None), (2, "?"), (3, "")], ITEMS_SCHEMA)
    assert find_benchmark_matches(
        make_df(spark, EDGE_CASE_ROWS), tokenless_items, shard_bytes=16
    ).isEmpty()
    assert find_benchmark_matches(
        make_df(spark, []),
        make_df(spark, enumerate("abc"), ITEMS_SCHEMA),
        shard_bytes=16,
    ).isEmpty()


def test_empty_tables(spark):
    assert find_benchmark_matches(
        make_df(spark, []), make_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    ).isEmpty()
    assert remove_contaminated_docs(
        make_df(spark, EDGE_CASE_ROWS), make_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)


def test_job_finds_exact_copies_in_sample_data(spark, sample_dir):
    def read_normalized_texts(table: str, id_col: str) -> list[tuple]:
        rows = read_rows(sample_dir, table, id_col, "text")
        return [
            (row_id, re.sub(r"\W+", " ", f" {text.lower()} ")) for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    docs = read_normalized_texts("documents", "doc_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    matches = jobs.find_benchmark_leaks(spark, sample_dir).collect()
    assert expected and expected == {row[:2] for row in matches if row.similarity == 1}
