"""Test the GRU against a reference implementation and corpus scores against unigram counts."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hireloom.llm import gru
from hireloom.llm.fitting import sigmoid
from hireloom.llm.language_model import ModelConfig, score_documents
from hireloom.llm.queries import language_model_scores
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import unigram_scores
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture
def weights():
    template = gru.initialize_weights(np.ones((3, 4)), hidden=5)
    return template.over(
        np.random.default_rng(1).normal(0, 0.7, len(template.flatten()))
    )


def reference_log_likelihood(weights, symbols):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(5), 0.0
    for prev_symbol, symbol in zip([gru.END_SYMBOL, *symbols], symbols):
        input_proj = weights.inputs[:, prev_symbol]
        hidden_proj = state @ weights.recurrent
        reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_idx, member_idx = divmod(symbol, 4)
        total += log_softmax(weights.classes @ state + weights.class_bias[:, 0])[
            class_idx
        ]
        member_logits = (
            weights.members[class_idx] @ state + weights.member_bias[class_idx, :, 0]
        )
        total += log_softmax(member_logits)[member_idx]
    return total


def test_hidden_state_persists_across_windows_and_resets_between_documents(weights):
    rng = Random(1)
    lengths = [0, 70, 1, 15, 16, 33, 0, 40] * 3
    texts = [[*rng.choices(range(1, 12), k=n), gru.END_SYMBOL] for n in lengths]
    stream = np.array(sum(texts, []), gru.SYMBOL_TYPE)
    counts = np.array(list(map(len, texts)))
    expected = [reference_log_likelihood(weights, text) for text in texts]
    assert gru.log_likelihoods(weights, stream, counts) == pytest.approx(
        expected, rel=1e-4
    )


def test_sequence_probabilities_sum_to_one(weights):
    targets = np.array(list(product(range(12), repeat=2))).T
    inputs = np.stack((np.full(144, gru.END_SYMBOL), targets[0]))
    window = gru.UnrolledWindow(weights, np.zeros((144, 5)), inputs, targets)
    assert np.exp(window.log_likelihoods.sum(axis=0)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    state = rng.normal(size=(6, 5))
    symbols = rng.integers(12, size=(8, 6))
    params = weights.flatten()

    def loss(delta):
        window = gru.UnrolledWindow(
            weights.over(params + delta), state, symbols[:-1], symbols[1:]
        )
        return -window.log_likelihoods.sum()

    expected = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(params)) * 1e-6
    ]
    actual = (
        gru.UnrolledWindow(weights, state, symbols[:-1], symbols[1:])
        .gradient()
        .flatten()
    )
    assert actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("listed_words", [30, 10**6])
def test_counts_are_exact_regardless_of_vocabulary_size(odd_docs, listed_words):
    config = ModelConfig(listed_words=listed_words, learning_rates=())
    scored_df = score_documents(odd_docs, col("doc_id").isin(5, 7), config)
    train_texts = [text for n, text in EDGE_CASE_ROWS if n not in (5, 7)]
    expected = unigram_scores(train_texts, [text for _, text in EDGE_CASE_ROWS])
    # The untrained network uses only token counts, so it should match the unigram baseline.
    matches_baseline = F.abs(col("score") / col("base_score") - 1) < 0.001
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS, matches_baseline),
        [(n, *values, True) for (n, _), values in zip(EDGE_CASE_ROWS, expected)],
    )


def test_model_learns_non_adjacent_word_dependencies(spark):
    def generate_clauses(seed, endings):
        rng = Random(seed)
        return " ".join(
            f"{'ab'[n]} and then {endings[n]}" for n in rng.choices([0, 1], k=20)
        )

    rows = [(n, generate_clauses(n, "xy")) for n in range(300)]
    rows += [(-1, generate_clauses(999, "xy")), (-2, generate_clauses(999, "yx"))]
    scored_df = score_documents(make_documents_df(spark, rows), col("doc_id") < 0)
    swapped, correct = sorted(scored_df.filter("held_out").collect())
    assert correct.score > -12 and swapped.score < correct.score - 20


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    config = ModelConfig(learning_rates=(0.01,))
    scored_df = score_documents(
        make_documents_df(spark, [(1, "a b")]), lit(True), config
    )
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS, col("score") < 0), [(1, 3, 0, 0, 0.0, True)]
    )
    assert score_documents(no_docs, lit(False), config).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    scores = language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert sum(row.score for row in scores) > 0.97 * sum(
        row.base_score for row in scores
    )
