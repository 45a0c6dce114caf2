from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from recgraph.llm import gru
from recgraph.llm.gru import END_TOKEN_ID, Network, NetworkConfig
from recgraph.llm.lm_scoring import (
    language_model_scores,
    load_language_model,
    save_language_model,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import collect_values_by_key, get_sample_data_dir

SMALL_SHAPE = NetworkConfig(hidden=3, classes=2, class_size=3)


def make_random_network() -> Network:
    return Network(
        SMALL_SHAPE,
        np.random.default_rng(0).normal(size=len(Network(SMALL_SHAPE).flat)),
    )


def assert_counts(scores_pdf, train_rows: list[tuple], rows: list[tuple]) -> None:
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), base_score)
        )
    actual = scores_pdf.sort_values("doc_id")[
        ["doc_id", "n_tokens", "n_known", "base_score"]
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


def test_gradients_match_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    window = *rng.integers(0, SMALL_SHAPE.units, (2, 5, 4)), rng.normal(
        size=(SMALL_SHAPE.hidden, 4)
    )
    gradient, grad_buffer = (
        Network(SMALL_SHAPE, np.zeros_like(network.flat)) for _ in range(2)
    )
    network.backpropagate(*window, gradient)
    for index, perturbation in enumerate(np.eye(len(network.flat)) * 1e-6):
        loss_plus, loss_minus = (
            Network(SMALL_SHAPE, network.flat + sign * perturbation).backpropagate(
                *window, grad_buffer
            )[0]
            for sign in (1, -1)
        )
        assert gradient.flat[index] == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, abs=1e-5
        )


def test_hidden_state_persists_across_windows_and_resets_between_documents(monkeypatch):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", 7)
    network = make_random_network()
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, SMALL_SHAPE.units, num_words), END_TOKEN_ID)
        for num_words in (3, 0, 40, 3, 11)
    ]
    grad_buffer = Network(SMALL_SHAPE, np.zeros_like(network.flat))
    initial_state = np.zeros((SMALL_SHAPE.hidden, 1))
    expected = [
        -network.backpropagate(
            np.roll(seq, 1)[:, None], seq[:, None], initial_state, grad_buffer
        )[0]
        for seq in sequences
    ]
    lengths = np.array([len(seq) for seq in sequences])
    np.testing.assert_allclose(
        network.log_likelihoods(np.concatenate(sequences), lengths), expected
    )


def test_next_token_probabilities_sum_to_one():
    network = make_random_network()
    grad_buffer = Network(SMALL_SHAPE, np.zeros_like(network.flat))
    state = np.full((SMALL_SHAPE.hidden, 1), 0.5)
    losses = [
        network.backpropagate(
            np.array([[2]]), np.array([[token_id]]), state, grad_buffer
        )[0]
        for token_id in range(SMALL_SHAPE.units)
    ]
    assert np.exp(np.negative(losses)).sum() == pytest.approx(1)


def test_sample_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_data(
    spark,
):
    rows = sample_rows("documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scores_pdf = language_model_scores(spark, get_sample_data_dir("sf0.01")).toPandas()
    assert_counts(scores_pdf, train_rows, rows)
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    held_out_totals = scores_pdf[scores_pdf.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.2


def test_scores_depend_on_word_order_and_match_after_model_reload(spark, tmp_path):
    model = train_language_model(
        documents(spark, [(n, "a b c d " * 50) for n in range(60)])
    )
    input_df = documents(
        spark, [(1, "a b c d " * 9), (2, "d c b a " * 9), (3, "a stranger")]
    )
    scores = collect_values_by_key(score_documents(input_df, model), "doc_id", "score")
    assert scores[1] > scores[2] + 20

    save_language_model(model, f"{tmp_path}/model")
    loaded_model = load_language_model(spark, f"{tmp_path}/model")
    assert (
        collect_values_by_key(
            score_documents(input_df, loaded_model), "doc_id", "score"
        )
        == scores
    )


@pytest.mark.parametrize("trained", [20, 0])
def test_scores_edge_case_rows_with_joined_token_counts(spark, trained):
    rng = random.Random(3)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, 80) for _ in range(20)),
                generate_text(rng, 30_000),
            ]
        )
    )
    rows += rows[7:10]
    model = train_language_model(
        documents(spark, rows[:trained]), NetworkConfig(4, 4, 4), [0.01]
    )
    scores_pdf = score_documents(
        documents(spark, [*rows, (None, "a")]), model, common_words=5
    ).toPandas()
    assert_counts(scores_pdf, rows[:trained], rows)
    assert (np.isfinite(scores_pdf.score) & (scores_pdf.score < 0)).all()
    assert score_documents(documents(spark, []), model).isEmpty()
