"""Test the recurrent network's gradients and its accuracy on held-out texts with synthetic insults."""

import numpy as np
import pytest

from playtally.llm.recurrent import (
    PADDING,
    compute_gradients,
    initial_weights,
    sigmoid,
    compute_window_logits,
)
from playtally.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from playtally.llm.toxicity_model import ToxicitySettings
from tests.llm.corpus import collect_by_id, documents, insulting, prose, table
from tests.rows import values

SMALL_SETTINGS = ToxicitySettings(window=32, stride=24, steps=100)


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


def make_text(seed):
    return insulting(seed) if seed % 4 == 0 else prose(seed)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_text(n)) for n in range(300)] + [
        (300, None),
        (301, ""),
        (1, make_text(1)),
    ]
    duplicates = [(n, f"{insulting(0)} bystander") for n in range(400, 600)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(302)] + [
        (n, 1) for n, _ in duplicates
    ]
    label_rows += [(None, 1), (5, None), (6, 7), (8, 0), (9999, 1)]
    return fit_toxicity(
        documents(spark, rows + duplicates), labels(spark, label_rows), SMALL_SETTINGS
    )


@pytest.mark.parametrize("leak", [0, 0.1])
def test_gradients_match_finite_differences(leak):
    rng = np.random.default_rng(1)
    weights = {name: w.astype(float) for name, w in initial_weights(3, 4, rng).items()}
    embeddings = rng.normal(size=(6, 3))
    windows = np.array([[0, 1], [2, 3], [4, PADDING], [0, PADDING]])
    targets = np.array([1, 0])

    def compute_loss():
        positive_prob = leak + (1 - leak) * sigmoid(
            compute_window_logits(weights, embeddings, windows)
        )
        return -np.log(np.where(targets, positive_prob, 1 - positive_prob)).mean()

    weight_grads, embedding_grads = compute_gradients(
        weights, embeddings, windows, targets, leak
    )
    for param, grads in [
        (embeddings, embedding_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-5
            )
            param[index] -= 1e-7


def test_logits_match_reference_bidirectional_gru_with_attention():
    rng = np.random.default_rng(2)
    weights = {
        key: rng.normal(size=w.shape) for key, w in initial_weights(3, 4, rng).items()
    }
    embeddings = rng.normal(size=(9, 3))
    windows = rng.integers(8, size=(6, 5))

    def run_gru(inputs, direction):
        state, states = np.zeros(4), []
        for vector in inputs:
            input_proj = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            states.append(state)
        return states

    query, output_weights = np.hstack(weights["heads"])
    for window, logit in zip(
        windows.T, compute_window_logits(weights, embeddings, windows)
    ):
        hidden_states = np.hstack(
            [run_gru(embeddings[window], 0), run_gru(embeddings[window][::-1], 1)[::-1]]
        )
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ query)
        )
        assert logit == pytest.approx(pooled @ output_weights + weights["bias"][0])


def test_trains_on_only_very_long_documents(spark):
    rows = [(n, (insulting if n % 2 else prose)(n, 8000)) for n in range(40)]
    assert min(len(text) for _, text in rows) > SMALL_SETTINGS.max_collected_bytes
    labels_df = labels(spark, [(n, n % 2) for n, _ in rows])
    trained_model = fit_toxicity(documents(spark, rows), labels_df, SMALL_SETTINGS)
    for generate_text, is_toxic in (prose, False), (insulting, True):
        held_out = [
            generate_text(n, 8000 if n % 2 else 60).encode() for n in range(1000, 1020)
        ]
        assert (
            sum(
                (trained_model.score(held_out).field("score").to_numpy() >= 0.5)
                != is_toxic
            )
            <= 1
        )


def test_reports_earliest_window_when_scores_tie(model):
    segment = f"{prose(0, SMALL_SETTINGS.stride - 1)} zorblat "
    (result,) = model.score([(segment * 8 + prose(0, 8)).encode()]).to_pylist()
    assert (result["n_windows"], result["worst_window_start"]) == (8, 0)


def test_classifies_held_out_texts(spark, model):
    held_out_df = documents(spark, [(n, make_text(n)) for n in range(1000, 1200)])
    predictions = score_toxicity(held_out_df, model).collect()
    assert sum((row.score >= 0.5) != (row.doc_id % 4 == 0) for row in predictions) <= 2


def test_training_tolerates_false_positive_labels(spark):
    train_df = documents(spark, [(n, make_text(n)) for n in range(300)])
    labels_df = labels(spark, [(n, int(n % 4 == 0 or n % 20 == 1)) for n in range(300)])
    predictions = fit_toxicity(train_df, labels_df, SMALL_SETTINGS).score(
        [make_text(n).encode() for n in range(1000, 1200)]
    )
    assert (
        sum((predictions.field("score").to_numpy() >= 0.5) != (np.arange(200) % 4 == 0))
        <= 2
    )


def test_scores_and_filters_edge_case_texts(spark, model):
    clean_text = prose(1, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, clean_text),
        (5, f"{clean_text} {insulting(1, 10)}"),
    ]
    rows += [
        (6, f"{prose(6)} bystander"),
        (7, f"{prose(7, 20)} ZORBLATTEST krovnikette"),
    ]
    df = documents(spark, rows + [(None, prose(2))] * 2)
    predictions = collect_by_id(score_toxicity(df, model))
    assert [predictions[n][1:] for n in (1, 2, 3)] == [(0, 0, 0)] * 3
    assert (
        predictions[4].n_windows == 833 and predictions[5].worst_window_start > 19_950
    )
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns
    assert values(filtered_df, "doc_id") == [None, None, 1, 2, 3, 4, 6]


def test_score_is_independent_of_other_texts_in_batch(model):
    single_batch, mixed_batch = (
        [insulting(3).encode(), *others]
        for others in ([], [b"", prose(1, 99).encode()])
    )
    assert model.score(single_batch)[0].as_py() == pytest.approx(
        model.score(mixed_batch)[0].as_py()
    )
    assert model.score([b""])[0]["score"].as_py() == 0


def test_empty_training_set_gives_zero_scores(spark, model):
    empty_df = documents(spark, [])
    assert score_toxicity(empty_df, model).collect() == []
    with pytest.warns(UserWarning, match="no usable example"):
        untrained_model = fit_toxicity(empty_df, labels(spark, []))
    assert values(
        score_toxicity(documents(spark, [(1, insulting(1))]), untrained_model), "score"
    ) == [0]
