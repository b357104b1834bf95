"""Test substring deduplication against a reference that tracks every previously seen substring in a set."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_digest

from manchete.llm import jobs, repeats
from manchete.llm.prefix_free import PrefixFreeParser
from manchete.llm.repeats import with_repeats, remove_repeated_spans
from manchete.llm.texts import to_byte_buffer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_tuples,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def reference_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Return the document ID, repeated spans and retained bytes for each row."""

    def sort_key(document: tuple) -> tuple:
        return (
            document[0] is None,
            document[0],
            int.from_bytes(xxh64_digest(document[1], 42), signed=True),
        )

    documents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = set()
    results = {}
    for doc_id, data in sorted(set(documents), key=sort_key):
        is_repeated = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                is_repeated[start : start + length] = True
            seen.add(substring)
        spans = [run.span() for run in re.finditer(b"\x01+", is_repeated.tobytes())]
        results[doc_id, data] = (
            spans,
            np.frombuffer(data, np.uint8)[~is_repeated].tobytes(),
        )
    return [(document[0], *results[document]) for document in documents]


def assert_matches_reference(docs, rows: list[tuple], length: int, **kwargs):
    actual = with_repeats(docs, length, **kwargs).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.repeated_spans)), row.kept) for row in actual
    ]
    assert sorted_tuples(actual) == sorted_tuples(reference_repeats(rows, length))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text("ab\0", max_size=200) | st.text(max_size=80).map(lambda text: text * 4),
        min_size=1,
    ),
    length=st.sampled_from([4, 5, 9, 16, 33, 100]),
)
def test_parser_covers_each_substring_once_and_sorts_them(texts, length):
    parser, (data, offsets) = PrefixFreeParser(length), to_byte_buffer(pa.array(texts))
    triggers = parser.triggers(data, offsets)
    starts, counts = parser.string_starts(
        triggers, offsets, np.zeros(len(triggers.places), bool)
    )
    contexts = [
        data[start : start + count + length - 1].tobytes()
        for start, count in zip(starts, counts)
        if count
    ]

    def extract_substrings(chunks) -> list[bytes]:
        return [
            chunk[i : i + length]
            for chunk in chunks
            for i in range(len(chunk) - length + 1)
        ]

    substrings = extract_substrings(contexts)
    assert substrings == extract_substrings(text.encode() for text in texts)
    order, is_distinct = parser.suffix_order(
        pa.array(contexts, pa.binary()), (triggers.places - starts)[counts > 0]
    )
    assert [substrings[i] for i in order] == sorted(substrings)
    assert [substrings[i] for i in order[is_distinct]] == sorted(set(substrings))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_and_empty_inputs_match_reference(spark, rows):
    assert_matches_reference(
        with_conflicting_columns(
            make_df(spark, rows), "kept", "repeated_spans", "marks", "start"
        ),
        rows,
        100,
    )


@pytest.mark.parametrize(("length", "block_bytes"), [(12, 7), (100, 230)])
def test_detects_repeats_across_block_boundaries(
    spark, monkeypatch, length, block_bytes
):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", block_bytes)
    passage = generate_text(1, 60)
    rows = [
        (
            n,
            f"{generate_text(10 + n, 5 + 7 * n)} {passage[n : n + 100 + 9 * n]}é{generate_text(40 + n, n)}",
        )
        for n in range(20)
    ]
    rows += [
        (20, "a" * 1500),
        (21, "çã " * 400),
        (22, f"{generate_text(90, 50)} " * 3),
        (None, passage),
        (23, None),
    ]
    assert_matches_reference(make_df(spark, rows), rows, length)


@pytest.mark.parametrize("length", [12, 100])
def test_splitting_skewed_buckets_preserves_all_repeats(spark, length):
    rng = random.Random(length)
    passage = generate_text(1, 40)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {passage[rng.randrange(60) :][: rng.randrange(80, 200)]}{n}",
        )
        for n in range(300)
    ]
    rows += [(300 + n, "".join(rng.choices("ab", k=400))) for n in range(20)]
    rows += [
        (400, "a" * 25_000),
        (401, "é" * 333),
        (402, "abc" * 70),
        (403, "x" * length),
        (404, "y" * (length + 1)),
    ]
    rows += [(500 + n % 40, passage) for n in range(90)]
    assert_matches_reference(
        make_df(spark, rng.sample(rows, len(rows))), rows, length, bucket_phrases=8
    )


def test_span_removal_keeps_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(1, 40)
    rows = [
        (1, f"ö{passage}é"),
        (2, f"new Ķ{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "kept", "n_bytes", "repeated_spans"
    )
    result_df = remove_repeated_spans(docs)
    assert result_df.columns == docs.columns
    assert sorted_tuples(result_df.select("doc_id", "text").collect()) == [
        rows[0],
        (2, "new  end"),
        (4, None),
        (5, ""),
    ]


def test_job_matches_reference_on_sample(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, reference_repeats(rows, 100)
        )
    ]
    assert sorted_tuples(
        jobs.measure_repeats(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_parse_reconstructs_texts_and_ranks_suffixes():
    texts = [
        (
            generate_text(1, 60) + generate_text(i % 3, 30) + generate_text(2, 20)
        ).encode()
        for i in range(5)
    ]
    parse = PrefixFreeParser(20).parse(
        np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    )
    phrases = [
        parse.dictionary[phrase_id, :size].tobytes()
        for phrase_id, size in zip(parse.ids, parse.advances)
    ]
    ends = np.repeat(parse.offsets[1:], np.diff(parse.offsets))
    suffixes = [b"".join(phrases[start:end]) for start, end in enumerate(ends)]
    assert [suffixes[start] for start in parse.offsets[:-1]] == texts and len(
        parse.dictionary
    ) < len(phrases) / 2
    assert parse.suffix_ranks().tolist() == list(
        map(sorted(set(suffixes)).index, suffixes)
    )
