"""Test token counting, encoding and decoding against each vocabulary's reference library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from manchete.llm import byte_pairs, jobs
from manchete.llm.pretokens import (
    PRETOKEN_PATTERN,
    GenerationalCache,
    PreTokenizer,
    read_ranks,
    resolve_vocabulary_path,
)
from manchete.llm.token_counts import TokenCounter, with_token_counts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_tuples,
    read_rows,
    with_conflicting_columns,
)

MERGES = resolve_vocabulary_path("byte_bpe_50k.json")
RANKS = resolve_vocabulary_path(jobs.MULTILINGUAL_RANKS)
# Synthetic fragments covering every branch of the split pattern. The last is a letter only since Unicode 17.
FRAGMENTS = [
    *"'''sStrevmld   \n\t  \x1c\x85a1²!.é你🙂",
    "'ll",
    "'re",
    "<|endoftext|>",
    "\U000323b0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)
LONG_PIECES = [
    "a" * 30_001,
    "ab" * 9000,
    " " * 5000 + "x",
    "".join(random.Random(1).choices("etaoinshr", k=40_000)),
]


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer()


@pytest.fixture(scope="module")
def count_both_ways():
    counter = TokenCounter(MERGES)
    reference = Tokenizer.from_file(MERGES)
    return counter.count, lambda text: len(
        reference.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.Codec(RANKS)


@pytest.fixture(scope="module")
def packed_ids():
    reference = tiktoken.Encoding(
        "ranks",
        pat_str=PRETOKEN_PATTERN,
        mergeable_ranks=read_ranks(RANKS),
        special_tokens={},
    )
    return lambda text: np.array(reference.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS[:-1]), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_pretokens_equal_regex_matches(splitter, texts):
    pretokens = splitter.split(pa.array(texts))
    actual = [
        pretokens.distinct.take(ids).to_pylist()
        for ids in np.split(pretokens.ids, pretokens.offsets[1:-1])
    ]
    assert actual == [
        [match.encode() for match in regex.findall(PRETOKEN_PATTERN, text)]
        for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_token_counts_match_reference_tokenizer(count_both_ways, texts):
    count_tokens, reference_count = count_both_ways
    assert count_tokens(pa.array(texts)).tolist() == list(map(reference_count, texts))


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_token_ids_match_tiktoken_and_round_trip(codec, packed_ids, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(packed_ids, texts))
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_very_long_pretokens_match_reference(count_both_ways, codec, packed_ids):
    count_tokens, reference_count = count_both_ways
    assert count_tokens(pa.array(LONG_PIECES)).tolist() == list(
        map(reference_count, LONG_PIECES)
    )
    assert codec.encode(pa.array(LONG_PIECES)).to_pylist() == list(
        map(packed_ids, LONG_PIECES)
    )


@settings(deadline=None, max_examples=200)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    texts=st.lists(st.text("ab", min_size=1, max_size=60)),
)
def test_merge_can_enable_lower_rank_merge(tokens, texts):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): 256 + 997 * i for i, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "shuffled", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    actual = byte_pairs.RankMerger(ranks).encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == list(
        map(reference.encode, texts)
    )


def test_rank_queue_orders_by_rank_then_position():
    rng = random.Random(2)
    queue = byte_pairs.RankQueue(300_000)
    entries = [
        (rng.choice([0, 63, 64, 4095, 4096, 300_000, rng.randrange(300_000)]), n)
        for n in range(500)
    ]
    for entry in rng.sample(entries, len(entries)):
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


def test_cache_size_stays_bounded():
    cache = GenerationalCache(lambda pretokens: map(len, pretokens), size=10)
    for start in range(0, 1000, 3):
        pretokens = [b"x" * 500, *(str(i).encode() for i in range(start, start + 6))]
        assert (
            cache.for_each(pa.array(pretokens)) == list(map(len, pretokens))
            and len(cache) <= 20
        )


@pytest.mark.parametrize("ids", [b"\x01", (60_000).to_bytes(4, "little")])
def test_decode_rejects_invalid_token_ids(codec, ids):
    with pytest.raises(ValueError):
        codec.decode(pa.array([ids]))


def test_token_counter_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError):
        TokenCounter(resolve_vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_transforms_preserve_input_rows_and_columns(
    spark, count_both_ways, packed_ids, rows
):
    docs = with_conflicting_columns(
        make_df(spark, rows), "N_Tokens", "token_ids", "decoded"
    )
    token_counts = with_token_counts(docs, MERGES).select(
        "doc_id", "n_bytes", "n_tokens", "version"
    )
    expected = [
        (doc_id, len((text or "").encode()), count_both_ways[1](text), "own")
        for doc_id, text in rows
    ]
    assert sorted_tuples(token_counts.collect()) == sorted_tuples(expected)

    decoded = byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).select(
        "doc_id", "token_ids", "decoded"
    )
    expected = [
        (doc_id, packed_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted_tuples(decoded.collect()) == sorted_tuples(expected)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        byte_pairs.encode(docs, RANKS, decode_again=True).select("decoded").first()[0]
        == "a�b".encode()
    )


def test_tokenizer_jobs_match_reference_on_sample(
    spark, sample_dir, count_both_ways, packed_ids
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), n := count_both_ways[1](text), n > 512)
        for doc_id, text in rows
    ]
    assert sorted_tuples(
        jobs.count_tokens(spark, sample_dir).collect()
    ) == sorted_tuples(expected)

    def compute_count_and_digests(text: str) -> tuple:
        ids = packed_ids(text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [(doc_id, *compute_count_and_digests(text)) for doc_id, text in rows]
    assert sorted_tuples(
        jobs.verify_encoding(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
