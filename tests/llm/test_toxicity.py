"""Tests for the recurrent toxicity classifier's gradients, training and scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.queries import toxicity_scores
from daybook.llm.toxicity.features import PADDING, TokenizedTexts
from daybook.llm.toxicity.network import ForwardPass, initialize_parameters
from daybook.llm.toxicity.scoring import drop_toxic, score_toxicity, train_toxicity
from daybook.llm.toxicity.training import TrainingOptions
from daybook.sources.datasets import read_dataset, create_small_df
from tests.llm.builders import (
    make_documents,
    preserves_conflicting_columns,
    random_words,
)

# Made-up words that stand in for real insults.
INSULTS = ["grumblewort", "snarkling", "blatherwick"]


def make_synthetic_text(rng, n_words, is_toxic):
    words = random_words(rng, n_words, 300)
    for _ in range(2 * is_toxic):
        words[rng.randrange(n_words)] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, make_synthetic_text(rng, rng.randrange(5, 90), n % 4 == 0))
        for n in range(400)
    ]
    rows += [
        rows[0],
        (None, "no id"),
        (400, None),
        (401, ""),
        (402, "no label"),
        (403, "odd"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(402)] + [
        (0, 0),
        (None, 1),
        (402, None),
        (403, 7),
    ]
    options = TrainingOptions(steps_per_epoch=30)
    return train_toxicity(
        make_documents(spark, rows), make_labels_df(spark, labels), options
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        k: v.astype(float) for k, v in initialize_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    word_mask = np.arange(5)[:, None] < np.array([5, 3, 1, 4])

    def forward():
        return ForwardPass(parameters, inputs, word_mask, learning=True)

    param_grads, input_grads = forward().gradients(logit_grads)
    params_and_grads = [
        (values, param_grads[name]) for name, values in parameters.items()
    ]
    for values, gradient in [(inputs, input_grads), *params_and_grads]:
        step = 1e-7 * rng.normal(size=values.shape)
        baseline = forward().logits @ logit_grads
        values += step
        assert forward().logits @ logit_grads - baseline == pytest.approx(
            (gradient * step).sum(), 1e-3
        )


@pytest.mark.parametrize("n_words", [0, 1, 31, 32, 33, 56, 57, 1_000])
def test_windows_cover_all_words_without_crossing_text_boundaries(n_words):
    tokenized = TokenizedTexts.of(
        pa.array([" ".join(f"w{n}" for n in range(n_words)), "other"])
    )
    windows, window_offsets = tokenized.windows()
    assert set(windows[: window_offsets[1]].ravel()) - {PADDING} == set(range(n_words))


def test_scores_full_text_using_word_and_character_features(spark, model):
    clean_text = make_synthetic_text(random.Random(1), 100_000, False)
    toxic_texts = [
        f"{clean_text} snarkling w1 grumblewort",
        "w1 SNARKLING, Blatherwick!",
        "grumbleworts " * 2,
    ]
    texts = [*toxic_texts, clean_text, None, "", " ?! ", "w1 w2"]
    docs_df = make_documents(
        spark, [*enumerate(texts), (7, texts[7]), (None, texts[7])]
    )
    rows = score_toxicity(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert [scores[n] >= 0.5 for n in range(8)] == [True] * 3 + [False] * 5
    assert scores[4] == scores[5] == scores[6] == 0 and preserves_conflicting_columns(
        rows
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in non_toxic_df.collect()) == [
        0,
        3,
        4,
        5,
        6,
        7,
        7,
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_prediction_is_constant_when_a_class_is_missing(spark, labels, is_toxic):
    constant_model = train_toxicity(
        make_documents(spark, [(1, "some words")]), make_labels_df(spark, labels)
    )
    assert (
        constant_model.score(pa.array(["some words", "others"])) >= 0.5
    ).tolist() == [is_toxic] * 2


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, larger_sample_dir):
    labels_df = read_dataset(spark, larger_sample_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    toxic, score, predicted = np.array(
        held_out_df.select("toxic", "score", "predicted").collect()
    ).T
    assert (score[toxic == 1, None] > score[toxic == 0]).mean() > 0.9
    assert (predicted == toxic).mean() > 0.93
