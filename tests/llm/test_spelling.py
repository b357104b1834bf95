"""Test spelling variants against a brute-force reference. All words and misspellings are synthetic."""

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from itertools import combinations, product

import pyarrow as pa
import pytest

from manchete.llm import gram_index, jobs
from manchete.llm.gram_index import (
    decompose,
    build_gram_dictionary,
    find_one_edit_pairs,
)
from manchete.llm.spelling import (
    find_spelling_variants,
    with_root_spellings,
    extract_word_occurrences,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_tuples,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_TABLE))


def find_neighbours(words: Collection[str]) -> dict[str, set[str]]:
    neighbours = {word: set() for word in words}
    deletion_index = defaultdict(list)
    for word in words:
        for pos in range(len(word)):
            deletion_index[pos, word[:pos] + word[pos + 1 :]].append(word)
    for (_, remainder), group in deletion_index.items():
        for left, right in combinations(
            [*group, remainder] if remainder in neighbours else group, 2
        ):
            neighbours[left].add(right)
            neighbours[right].add(left)
    return neighbours


def reference_variants(
    counts: Mapping[str, int], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = find_neighbours(counts)
    top_neighbour = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted_tuples(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def generate_misspellings(words: list[str], letters: str = "abkré𝔞") -> list[str]:
    rng, spellings = random.Random(1), set(words)
    for word in words * 3:
        pos = rng.randrange(len(word) + 1)
        spellings.add(
            word[:pos] + rng.choice(["", *letters]) + word[pos + rng.randrange(2) :]
        )
    return sorted(spellings - {""})


VOCABULARIES = {
    "syllables": generate_misspellings(generate_text(1, 3000).split()),
    "every word of two letters": [
        "".join(word) for size in range(1, 10) for word in product("ab", repeat=size)
    ],
    "a third with one stem": generate_misspellings(
        generate_text(2, 1000).split()
        + [f"international{w}" for w in generate_text(3, 500).split()]
    ),
    "long": generate_misspellings(
        [generate_text(size, size).replace(" ", "") for size in (5, 6, 12, 30, 200)]
        * 20
        + ["a" * 90] * 30
    ),
}


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize(
    ("frequent", "size", "side"),
    [(128, 2_000_000, 8192), (3, 2_000_000, 60), (3, 50, 8192)],
)
def test_finds_each_one_edit_pair_once_for_any_dictionary_config(
    spark, monkeypatch, name, frequent, size, side
):
    for setting, value in {
        "FREQUENT": frequent,
        "DICTIONARY_SIZE": size,
        "TILE_SIDE": side,
    }.items():
        monkeypatch.setattr(gram_index, setting, value)
    words = VOCABULARIES[name]
    actual = find_one_edit_pairs(
        make_df(spark, enumerate(words), "id long, word string")
    ).collect()
    expected = [
        (word, other)
        for word, others in find_neighbours(words).items()
        for other in others
        if word < other
    ]
    assert sorted(
        (min(words[a], words[b]), max(words[a], words[b])) for a, b in actual
    ) == sorted(expected)


def test_grams_vary_in_length_and_respect_edit_bound(spark):
    words = VOCABULARIES["syllables"]
    grams, bounds = decompose(
        pa.array(words),
        build_gram_dictionary(make_df(spark, zip(words), "text string")),
    )
    assert len(set(grams.length)) >= 4
    word_grams = defaultdict(set)
    for word, *gram in zip(grams.word, grams.place, grams.hash):
        word_grams[words[word]].add(tuple(gram))
    for (word, others), bound in zip(find_neighbours(words).items(), bounds):
        assert bound < len(word_grams[word])
        assert all(
            len(word_grams[word] - word_grams[other]) <= bound
            for other in others
            if len(other) == len(word)
        )


def test_variant_chains_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = {"stations"[: 3 + step] + "x" * (5 - step): 5**step for step in range(6)}
    counts = {
        **chain,
        "abcdef": 2,
        "abcdeé": 10,
        "abcdez": 10,
        "qwerty": 2,
        "qwertyu": 9,
    }
    words = [*Counter(counts).elements(), None, ""]
    occurrences = with_conflicting_columns(
        make_df(spark, zip(words), "word string"), "n", "id", "form", "root"
    )
    actual = sorted_tuples(find_spelling_variants(occurrences, min_count=1).collect())
    assert actual == reference_variants(counts, min_count=1)
    assert ("staxxxxx", "statxxxx", "stations", 1, 1, 5) in actual and (
        "abcdef",
        "abcdez",
        "abcdez",
        2,
        2,
        10,
    ) in actual


def test_groups_variants_in_edge_case_rows_and_very_long_words(spark):
    long_word = generate_text(4, 1000).replace(" ", "")
    rows = [
        *EDGE_CASE_ROWS,
        (9, "ÀBCdef×ghi " * 5 + "Àbcdef×gh"),
        (10, f"{long_word} " * 5 + long_word[1:]),
    ]
    occurrences = extract_word_occurrences(
        with_conflicting_columns(make_df(spark, rows), "word")
    )
    counts = Counter(word for _, text in rows for word in tokenize(text))
    actual = sorted_tuples(
        find_spelling_variants(occurrences, min_length=1, min_count=1).collect()
    )
    assert actual == reference_variants(counts, min_length=1, min_count=1)


def test_replaces_variants_with_roots_and_preserves_other_data(spark):
    roots = [
        ("statoins", "stations"),
        ("statoins", "statuins"),
        ("açcao", "acçao"),
        ("solo", None),
        (None, "nothing"),
    ]
    variants = make_df(spark, roots, "word string, root string")
    misspelled = "Statoins,\n STATOINS2statoins xstatoins açcao"
    corrected = "Stations,\n STATIONS2stations xstatoins acçao"

    def make_rows(text: str) -> list[tuple]:
        return [
            *EDGE_CASE_ROWS,
            (30, text),
            (30, text),
            (30, "another text"),
            (None, text),
            (31, f"{text} " * 5000),
        ]

    docs = with_conflicting_columns(
        make_df(spark, make_rows(misspelled)), "word", "root", "version"
    )
    actual = with_root_spellings(docs, variants)
    assert actual.columns == docs.columns
    assert sorted_tuples(actual.select("doc_id", "text").collect()) == sorted_tuples(
        make_rows(corrected)
    )
    assert with_root_spellings(make_df(spark, []), variants.limit(0)).count() == 0


def test_empty_input_returns_no_variants(spark):
    assert (
        find_spelling_variants(extract_word_occurrences(make_df(spark, []))).count()
        == 0
    )


def test_frequency_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError, match="above 1"):
        find_spelling_variants(extract_word_occurrences(make_df(spark, [])), ratio=1)


def test_group_spellings_job_matches_reference_on_sample(spark, sample_dir):
    counts = Counter(
        word
        for (text,) in read_rows(sample_dir, "documents", "text")
        for word in tokenize(text)
    )
    assert sorted_tuples(
        jobs.group_spellings(spark, sample_dir).collect()
    ) == reference_variants(counts)
