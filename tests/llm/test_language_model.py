"""Test the GRU against numerical gradients and a reference loop, and check held-out scores."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    text,
    with_conflicting_columns,
    split_words,
)
from wheelsdown.llm import gru
from wheelsdown.llm.language_model import Training, fit_language_model


@pytest.fixture
def network():
    template = gru.Network.initial(np.ones(3 * gru.CLASS_SIZE), units=3, seed=0)
    return template.with_values(
        np.random.default_rng(1).normal(0, 0.7, template.values().size)
    )


def make_token_stream(*lengths):
    random_tokens = np.random.default_rng(2).integers
    sequences = [
        [*random_tokens(1, 3 * gru.CLASS_SIZE, length), gru.END] for length in lengths
    ]
    return sequences, np.concatenate(sequences).astype(np.uint16)


def reference_log_likelihood(network, tokens):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(3), 0
    for previous, token in zip([gru.END, *tokens], tokens):
        input_proj = np.append(network.embeddings[previous], 1) @ network.inputs
        hidden_proj = state @ network.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_idx, member_idx = divmod(token, gru.CLASS_SIZE)
        total += log_softmax(network.classes @ np.append(state, 1))[class_idx]
        total += log_softmax(network.members[class_idx] @ np.append(state, 1))[
            member_idx
        ]
    return total


def test_hidden_state_persists_through_each_document(network, monkeypatch):
    monkeypatch.setattr(gru, "SCORING_LANES", 4)
    sequences, tokens = make_token_stream(5, 0, 15, 16, 200, 31, 0)
    actual = gru.log_likelihoods(network, tokens, np.cumsum([0, *map(len, sequences)]))
    assert actual == pytest.approx(
        [reference_log_likelihood(network, seq) for seq in sequences]
    )


@pytest.mark.parametrize("shift", [-500, 500])
def test_scores_are_numerically_stable_for_extreme_logits(network, shift):
    _, tokens = make_token_stream(40)
    expected = gru.log_likelihoods(network, tokens, np.array([0, 41]))
    shifted = network.with_values(network.values().astype(np.float32))
    shifted.classes[:, -1] += shift
    shifted.members[1, :, -1] += shift
    actual = gru.log_likelihoods(shifted, tokens, np.array([0, 41]))
    assert actual == pytest.approx(expected, rel=1e-4)


def test_backpropagation_matches_numerical_gradient(network):
    _, tokens = make_token_stream(6, 12, 7)

    def run_first_window(params):
        lanes = np.array([0, 16]), np.array([16, 12])
        return next(gru.windows(network.with_values(params), tokens, *lanes))

    params = network.values()
    gradient = run_first_window(params).gradient().values()
    for indices in network.with_values(np.arange(len(params))):
        step = np.zeros(len(params))
        step[indices] = np.random.default_rng(3).normal(0, 1e-6, indices.shape)
        loss_delta = (
            run_first_window(params - step).log_probabilities
            - run_first_window(params + step).log_probabilities
        )
        assert loss_delta.sum() == pytest.approx(2 * gradient @ step, rel=1e-5)


def test_model_computes_exact_counts_and_learns_word_order(spark):
    rng = random.Random(1)
    cycle = [f"w{i}" for i in range(12)]
    ordered = [
        (cycle * 9)[rng.randrange(12) :][:80] + random_words(i, 4) for i in range(400)
    ]
    rows = [
        *enumerate(map(text, ordered)),
        *enumerate(EDGE_CASE_TEXTS + ["W1 É é", "unseen"], 397),
    ]
    rows += [(None, "no id"), rows[1], (401, text(cycle * 300))]
    held_out = col("doc_id") % 5 == 0
    docs = with_conflicting_columns(documents(spark, rows))
    training = Training(
        classes=5, first_round_documents=150, epochs=2, frequent_words=3000
    )
    model = fit_language_model(docs, held_out, training)

    rows += [(1000 + 5 * i, text(rng.sample(ordered[5 * i], 84))) for i in range(20)]
    actual = model.score(
        with_conflicting_columns(documents(spark, rows)), held_out
    ).collect()
    tokenized = [
        (doc_id, doc_id in range(0, 2000, 5), [*split_words(t, lower=True), ""])
        for doc_id, t in rows
    ]
    counts = Counter(
        token
        for _, is_held_out, tokens in tokenized
        if not is_held_out
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, is_held_out, tokens in tokenized:
        base_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                base_score,
            )
        )
    assert_same_rows([row[:-1] for row in actual], expected)

    by_id = {row.doc_id: row for row in actual}
    assert all(-np.inf < row.score < 0 for row in actual)
    for doc_id in range(0, 100, 5):
        assert (
            by_id[doc_id].score
            > by_id[doc_id].base_score + 20
            > by_id[1000 + doc_id].score + 20
        )

    # The probabilities of all texts with at most one word cannot sum to more than 1.
    single_word_rows = model.score(
        documents(spark, enumerate([*counts, "unknown"]))
    ).collect()
    assert sum(10**row.score for row in single_word_rows) < 1


@pytest.mark.parametrize("rows", [[], [(1, "held out")]])
def test_handles_empty_training_set(spark, rows):
    docs = documents(spark, rows)
    held_out = lit(True)
    actual = fit_language_model(docs, held_out).score(docs, held_out).collect()
    assert [row[:-1] for row in actual] == [(1, True, 3, 0, 0, 0.0)] * len(rows)
