"""Test the hidden Markov model against reference forward-backward and unigram implementations."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from manchete.llm import jobs
from manchete.llm.arrays import lengths_to_offsets
from manchete.llm.forward_backward import (
    END_SYMBOL,
    SEGMENT_LENGTH,
    HmmParameters,
    Trellis,
)
from manchete.llm.hidden_markov import HiddenMarkovModel, Lexicon
from manchete.llm.texts import split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    sorted_tuples,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (n, generate_text(n, 80) if n % 2 else generate_text(n, 80, ("xy", "zo", "qua")))
    for n in range(60)
] + EDGE_CASE_ROWS[:-1]


def random_model(n_states: int, n_symbols: int) -> HmmParameters:
    rng = np.random.default_rng(1)
    transition = 0.01 * rng.dirichlet(np.ones(n_states), n_states) + 0.99 * np.eye(
        n_states
    )
    return HmmParameters(
        rng.dirichlet(np.ones(n_states)),
        transition,
        rng.dirichlet(30 * np.ones(n_symbols), n_states),
    )


def reference_forward_backward(
    model: HmmParameters, sequence: np.ndarray
) -> tuple[float, HmmParameters]:
    """Return the log10 likelihood and expected counts of one sequence, computed sequentially in log space."""
    start, transition, emission = map(np.log, model)
    forward, backward = np.zeros((2, len(sequence), len(start)))
    forward[0] = start + emission[:, sequence[0]]
    for t in range(1, len(sequence)):
        forward[t] = (
            np.logaddexp.reduce(forward[t - 1, :, None] + transition)
            + emission[:, sequence[t]]
        )
        backward[-t - 1] = np.logaddexp.reduce(
            transition + emission[:, sequence[-t]] + backward[-t], axis=1
        )
    log_likelihood = np.logaddexp.reduce(forward[-1])
    state_posteriors = np.exp(forward + backward - log_likelihood)
    transition_posteriors = np.exp(
        forward[:-1, :, None]
        + transition
        + (emission.T[sequence] + backward)[1:, None]
        - log_likelihood
    )
    emission_counts = np.stack(
        [
            np.bincount(sequence, weights, emission.shape[1])
            for weights in state_posteriors.T
        ]
    )
    return log_likelihood / math.log(10), HmmParameters(
        state_posteriors[0], transition_posteriors.sum(axis=0), emission_counts
    )


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(
    training_texts: list[str | None], text: str | None, counts: Counter | None = None
) -> tuple:
    counts = counts or Counter(
        token for training_text in training_texts for token in tokens(training_text)
    )
    total = counts.total()
    frequencies = [counts[token] for token in tokens(text)]
    score = sum(
        math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for count in frequencies
    )
    return len(frequencies), sum(count > 0 for count in frequencies), total, score


def assert_close(actual: list, expected: list):
    actual, expected = sorted_tuples(actual), sorted_tuples(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    np.testing.assert_allclose(
        [row[-1] for row in actual], [row[-1] for row in expected], rtol=1e-9, atol=1e-9
    )


@pytest.fixture(scope="module")
def model(spark):
    return HiddenMarkovModel.fit(
        make_df(spark, TRAINING_ROWS),
        states=3,
        passes=2,
        own_symbols=20,
        broadcast_words=60,
    )


def test_likelihood_equals_sum_over_all_paths():
    (start, transition, emission), sequence = (model := random_model(3, 4)), np.array(
        [2, 1, 3, 3, END_SYMBOL]
    )
    paths = map(np.array, itertools.product(range(3), repeat=len(sequence)))
    total = sum(
        start[p[0]] * transition[p[:-1], p[1:]].prod() * emission[p, sequence].prod()
        for p in paths
    )
    assert Trellis(
        model, sequence, np.array([0, 5])
    ).log10_likelihoods() == pytest.approx([math.log10(total)])


def test_segmented_forward_backward_matches_reference():
    model = random_model(4, 9)
    rng = np.random.default_rng(2)
    lengths = [
        1,
        2,
        SEGMENT_LENGTH - 1,
        SEGMENT_LENGTH,
        SEGMENT_LENGTH + 1,
        4 * SEGMENT_LENGTH + 7,
        30,
        2 * SEGMENT_LENGTH,
    ]
    sequences = [
        np.append(rng.integers(1, 9, length - 1), END_SYMBOL) for length in lengths
    ]
    trellis = Trellis(model, np.concatenate(sequences), lengths_to_offsets(lengths))
    likelihoods, counts = zip(
        *(reference_forward_backward(model, sequence) for sequence in sequences)
    )
    np.testing.assert_allclose(trellis.log10_likelihoods(), likelihoods, rtol=1e-10)
    for actual, expected in zip(trellis.expected_counts(), zip(*counts)):
        np.testing.assert_allclose(actual, sum(expected), rtol=1e-7)


def test_edge_case_counts_and_likelihoods_match_reference(spark, model):
    scored = model.score(
        with_conflicting_columns(
            make_df(spark, EDGE_CASE_ROWS), "score", "word", "kept"
        )
    ).collect()
    training_texts = [text for _, text in TRAINING_ROWS]
    assert_close(
        [row[:-1] for row in scored],
        [
            (doc_id, *reference_unigram_scores(training_texts, text))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )

    counts = Counter(token for text in training_texts for token in tokens(text))

    def reference_log_likelihood(text: str | None) -> float:
        symbols = np.frombuffer(
            model.lexicon.spell(pa.array([text or ""]))["symbols"][0].as_py(), np.uint16
        )
        conditional_probs = (
            np.array([counts[token] for token in tokens(text)]) + 0.1
        ) / model.masses[symbols]
        return (
            reference_forward_backward(model.parameters, symbols)[0]
            + np.log10(conditional_probs).sum()
        )

    assert_close(
        [(row.doc_id, row.score) for row in scored],
        [(doc_id, reference_log_likelihood(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_symbol_mass_covers_known_words_and_one_unknown_per_shared_symbol(model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text)[:-1])
    encoded = model.lexicon.spell(pa.array([b" ".join(counts).decode()]))["symbols"][
        0
    ].as_py()
    known_mass = np.bincount(
        np.frombuffer(encoded, np.uint16),
        np.array([*counts.values(), len(TRAINING_ROWS)]) + 0.1,
    )
    n_shared_symbols = len(known_mass) - 1 - model.lexicon.own
    np.testing.assert_allclose(
        model.masses - known_mass,
        [0] + [0.1] * n_shared_symbols + [0] * model.lexicon.own,
        atol=1e-9,
    )


def test_training_increases_likelihood(spark, model):
    docs = make_df(spark, TRAINING_ROWS)
    untrained = HiddenMarkovModel.fit(
        docs, states=3, passes=0, own_symbols=20, broadcast_words=60
    )
    before, after = (
        sum(row.score for row in hmm.score(docs).collect())
        for hmm in (untrained, model)
    )
    assert after > before


def test_fit_and_score_handle_empty_input(spark):
    empty_model = HiddenMarkovModel.fit(make_df(spark, []), passes=1)
    assert empty_model.score(make_df(spark, [])).isEmpty()
    [row] = empty_model.score(make_df(spark, [(1, "two words")])).collect()
    assert row[:5] == pytest.approx((1, 3, 0, 0, 0.0)) and -math.inf < row.score < 0


def test_job_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 10 == 0, text)
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, text in rows if not held_out for token in tokens(text)
    )
    scored = jobs.score_likelihood(spark, sample_dir).collect()
    assert_close(
        [row[:-1] for row in scored],
        [(*row[:2], *reference_unigram_scores([], row[2], counts)) for row in rows],
    )
    assert (
        np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.85
    )


def test_supports_dedicated_emissions_for_full_vocabulary(spark):
    rows = [
        (n, " ".join(f"word{1000 * n + i}" for i in range(1000))) for n in range(70)
    ] + [(70, "x" * 200)]
    model = HiddenMarkovModel.fit(
        make_df(spark, rows), states=2, passes=1, own_symbols=None
    )
    start, transition, emission = model.parameters
    symbol_by_word = {
        word: emission.shape[1] - 70_001 + i
        for i, word in enumerate(model.lexicon.words.to_pylist())
    }
    assert model.lexicon.own == len(symbol_by_word) == 70_001
    for words in (["word69999", "word7"], ["x" * 200]):
        forward_probs = start
        for symbol in [*map(symbol_by_word.get, words), 0]:
            forward_probs = forward_probs * emission[:, symbol] @ transition
        assert model.score(
            make_df(spark, [(1, " ".join(words))])
        ).first().score == pytest.approx(np.log10(forward_probs.sum()))
    with pytest.raises(ValueError, match="broadcast_words"):
        HiddenMarkovModel.fit(
            make_df(spark, rows), own_symbols=None, broadcast_words=70_000
        )


def test_lookup_hashes_batch_instead_of_larger_lexicon(monkeypatch):
    def spy_index_in(values, value_set):
        value_set_sizes.append(len(value_set))
        return original_index_in(values, value_set)

    value_set_sizes = []
    original_index_in = pc.index_in
    monkeypatch.setattr(pc, "index_in", spy_index_in)
    lexicon = Lexicon(
        pa.array([f"word{n}" for n in range(1000)]), np.arange(1000, 0, -1), 10
    )
    assert lexicon.look_up(split_words(pa.array(["word999 other word3"])))[
        2
    ].tolist() == [1, 0, 997]
    assert value_set_sizes == [3]


def test_first_segment_uses_single_state_vector(monkeypatch):
    def spy_matmul(left, right, **kwargs):
        operand_sizes.append(max(left.size, right.size))
        return original_matmul(left, right, **kwargs)

    model = random_model(8, 9)
    sequence = np.append(np.arange(SEGMENT_LENGTH) % 8 + 1, END_SYMBOL)
    operand_sizes = []
    original_matmul = np.matmul
    monkeypatch.setattr(np, "matmul", spy_matmul)
    actual = Trellis(
        model, np.tile(sequence, 20), lengths_to_offsets([len(sequence)] * 20)
    ).log10_likelihoods()
    np.testing.assert_allclose(
        actual, reference_forward_backward(model, sequence)[0], rtol=1e-10
    )
    assert 0 < sum(operand_sizes) < 2 * 8 * 20 * SEGMENT_LENGTH
