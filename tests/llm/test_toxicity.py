import random

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm import jobs, recurrent, toxicity, toxicity_model
from oddsmith.llm.toxicity_model import WINDOW_WORDS, Windows
from oddsmith.llm.word_inputs import WordInputs
from oddsmith.workspace import create_small_df
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    measure_peak_memory,
    random_text,
    collect_retained_docs,
)
from tests.support import load, get_query_plan

# Synthetic insults that share a stem. The last one is held out from training.
INSULTS = [
    "grobnik",
    "grobnug",
    "grobnash",
    "grobnel",
    "grobnor",
    "grobnuzz",
    "grobnette",
]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    labels = [int(n % 4 == 0) for n in range(240)]

    def make_text(label):
        insult = (
            rng.choice([*INSULTS[:-1], f"grobn{random_text(rng.random(), 1)}"]) * label
        )
        return f"{random_text(rng.random(), rng.randrange(90))} {insult} {random_text(rng.random(), 30)}"

    return toxicity_model.train(
        [make_text(label) for label in labels], labels, toxic_share=0.25
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    is_padding = np.tri(5, 4, -2, bool)
    d_logits = rng.normal(size=4)
    recurrent.forward(weights, inputs, is_padding, trace := [])
    gradients, d_inputs = recurrent.backward(weights, trace, d_logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for idx in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[idx] += step
                losses.append(recurrent.forward(weights, inputs, is_padding) @ d_logits)
            assert gradient[idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("n_words", [0, 1, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(n_words):
    windows = Windows.of(pa.array([" ".join(map(str, range(n_words)))])).words
    assert (
        set(windows[windows >= 0].tolist()) == set(range(n_words))
        and windows.shape[1] == WINDOW_WORDS
    )
    assert (windows[1:, 0] < windows[:-1, -1]).all()


def test_flags_single_insult_at_any_position_and_retains_edge_case_rows(spark, model):
    long_text = random_text(3, 20_000)
    toxic_rows = [
        (6, f"{long_text} {INSULTS[0]}"),
        (None, f"{INSULTS[1].upper()}! {long_text}"),
        (12, f"ka {INSULTS[-1]}"),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + toxic_rows)

    assert collect_retained_docs(toxicity.drop_toxic(docs_df, model)) == sort_null_safe(
        EDGE_CASE_ROWS
    )
    scores_df = toxicity.score_toxicity(docs_df, model)
    assert [(0 <= row.score <= 1, row.predicted) for row in scores_df.collect()] == [
        (True, 0)
    ] * 14 + [(True, 1)] * 3
    assert "Exchange" not in get_query_plan(scores_df)


def reference_logit(weights, vectors, n_words):
    """Compute the logit for one window with an unbatched bidirectional GRU and attention pooling."""
    states = []
    for direction, sequence in enumerate((vectors, vectors[::-1])):
        state = np.zeros(toxicity_model.UNITS)
        direction_states = []
        for vector in sequence:
            input_proj = np.split(
                weights["from_input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            state_proj = np.split(weights["from_state"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - state_proj[gate]))
                for gate in (0, 1)
            )
            direction_states.append(
                state := update * state
                + (1 - update) * np.tanh(input_proj[2] + reset * state_proj[2])
            )
        states.append(direction_states[::-1] if direction else direction_states)
    states = np.hstack(states)[:n_words]
    attention = np.exp(states @ weights["attention"])
    return (
        attention / attention.sum() @ states @ weights["output"]
        + weights["output_bias"][0]
    )


@pytest.mark.parametrize(
    "text",
    [
        "ka lo",
        f"{random_text(1, 70)} {INSULTS[2]} {random_text(2, 99)}",
        random_text(3, 700),
    ],
    ids=len,
)
def test_scores_match_reference_implementation(model, text):
    vocabularies = (Windows.of(pa.array([word])).vocabulary for word in text.split())
    vectors = np.array(
        [
            WordInputs.of(vocabulary, model.lexicon).vectors(model.weights)[0]
            for vocabulary in vocabularies
        ]
    )
    last_start = max(len(vectors) - WINDOW_WORDS, 0)
    windows = [
        vectors[start:][:WINDOW_WORDS]
        for start in (*range(0, last_start, toxicity_model.STRIDE_WORDS), last_start)
    ]
    logits = [
        reference_logit(
            model.weights,
            np.pad(window, ((0, WINDOW_WORDS - len(window)), (0, 0))),
            len(window),
        )
        for window in windows
    ]
    expected_count = sum(
        1 / (1 + np.exp(-logit))
        for logit in sorted(logits)[-toxicity_model.POOLED_WINDOWS :]
    )
    density = expected_count / min(len(windows), toxicity_model.DILUTING_WINDOWS) ** 0.5
    margin = model.head @ [max(logits), expected_count, density, 1]
    assert model.score(pa.array([text]))[0] == pytest.approx(
        1 / (1 + np.exp(-margin)), rel=1e-3
    )


def test_insult_is_not_detected_without_learned_embeddings(model):
    ablated_model = model.from_arrays(
        model.as_arrays() | model.lexicon.empty_embeddings()
    )
    toxic_score, clean_score = ablated_model.score(
        pa.array([f"ka {INSULTS[0]} lo", "ka mi lo"])
    )
    assert toxic_score == pytest.approx(clean_score)


def test_chunked_scoring_preserves_scores_and_bounds_memory(model, monkeypatch):
    encoded_file = random.Random(1).randbytes(500_000).hex()
    batch = pa.array(
        [
            "",
            f"{random_text(1, 9000)} {INSULTS[0]} {random_text(2, 9000)}",
            "",
            encoded_file,
            "ka",
            "",
        ]
    )
    expected = model.score(batch)
    monkeypatch.setattr(toxicity_model, "_CODES_AT_ONCE", 10_000)
    assert model.score(batch) == pytest.approx(expected, abs=1e-5)
    assert measure_peak_memory(lambda: model.score(batch)) < 15 * batch.nbytes


def test_training_sample_is_bounded_and_skips_invalid_labels(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity_model, "train", lambda texts, labels, *_: list(zip(labels, texts))
    )
    docs_df = documents(
        spark,
        [(n, f"text {n:05}") for n in range(40)] + [(1, "x" * 99), (None, "no id")],
    )
    labels = [*((n, 0) for n in range(30)), (1, 1), (31, None), (32, 7), (None, 1)]
    sample = toxicity.fit_toxicity(
        docs_df,
        create_small_df(spark, labels, "doc_id long, toxic int"),
        9,
        max_bytes=55,
    )
    assert [label for label, _ in sample] == [0, 0, 0, 0, 0, 1] and sample[-1] == (
        1,
        "text 00001",
    )


@pytest.mark.parametrize("seed", range(3))
def test_long_text_does_not_exhaust_sample_byte_budget(spark, monkeypatch, seed):
    monkeypatch.setattr(toxicity_model, "train", lambda texts, *_: texts)
    docs_df = documents(
        spark, [(n, f"text {n:05}") for n in range(40)] + [(40, "x" * 990)]
    )
    sample = toxicity.fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "0 as toxic"), max_bytes=1000, seed=seed
    )
    assert sorted(sample) == [f"text {n:05}" for n in range(40)]


def test_removes_near_duplicates_at_any_sample_size():
    duplicates = [f"{random_text(1, 90)} {random_text(n, 9)}" for n in range(100, 200)]
    unique_texts = ["", *(random_text(n, n) for n in range(2, 80))]
    assert (
        toxicity.filter_near_duplicates(duplicates + unique_texts)
        == duplicates[:1] + unique_texts
    )
    assert (
        toxicity.filter_near_duplicates(duplicates)
        == toxicity.filter_near_duplicates(duplicates[:3])
        == duplicates[:1]
    )


def test_model_fit_on_empty_input_predicts_non_toxic(spark):
    model = toxicity.fit_toxicity(
        documents(spark, []), create_small_df(spark, [], "doc_id long, toxic int")
    )
    assert model.score(pa.array(["", random_text(1, 500)])).max() < 0.1
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(spark, medium_dir):
    labels = {row["doc_id"]: row["toxic"] for row in load(medium_dir, "labels")}
    rows = [
        row
        for row in jobs.toxicity_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    y_true = np.array([labels[row.doc_id] for row in rows])
    scores = np.array([row.score for row in rows])
    assert brute_force.auc(scores, y_true) > 0.9
    assert (scores[y_true == 1] >= 0.7).mean() > 0.75 and (
        scores[y_true == 0] >= 0.7
    ).mean() < 0.03
