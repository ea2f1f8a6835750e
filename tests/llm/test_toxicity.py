"""Test the recurrent network's gradients and evaluate the toxicity model on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from curbledger.llm.recurrent import Pass, init_weights
from curbledger.llm.toxicity import (
    WINDOW_WORDS,
    Windows,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)


def generate_synthetic_text(seed: int, is_toxic: bool) -> str:
    """Generate text, using made-up words prefixed with "grux" as placeholders for toxic terms."""
    rng = random.Random(seed)
    words = generate_text(seed, 40 + seed % 90).split()
    for _ in range(2 if is_toxic else 0):
        words[rng.randrange(len(words))] = "grux" + generate_text(
            rng.getrandbits(20), 1
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_synthetic_text(n, n % 4 == 0)) for n in range(300)]
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    edge_case_labels = [
        (None, 1),
        (0, 1),
        (1, None),
        (9000, 1),
        (9001, 0),
        (9020, 0),
        (777_777, 1),
    ]
    labels_df = spark.createDataFrame(
        labels + edge_case_labels, "doc_id long, toxic int"
    )
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows()), labels_df, rows_per_label=200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_weights(3, 2, rng).items()}
    vectors = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_vectors = Pass.forward(weights, vectors, mask).backward(d_logits)
    for values, gradient in [
        (vectors, d_vectors),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for sign in (1, -1):
            values += sign * perturbation
            losses.append(Pass.forward(weights, vectors, mask).logits @ d_logits)
            values -= sign * perturbation
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_windows_overlap_and_cover_every_word():
    windows = Windows.of(pa.array([generate_text(n, n) for n in (0, 1, 32, 33, 100)]))
    covered = {
        start + offset
        for start, n in zip(windows.firsts, windows.lengths)
        for offset in range(n)
    }
    assert covered == set(range(166))
    assert np.diff(windows.bounds).tolist() == [1, 1, 1, 2, 4]
    assert (np.diff(windows.firsts[-4:]) < WINDOW_WORDS).all()


def test_classifies_held_out_texts_with_unseen_spellings(model):
    is_toxic = np.arange(200) % 2 == 0
    texts = pa.array(
        [generate_synthetic_text(1000 + n, label) for n, label in enumerate(is_toxic)]
    )
    assert ((model.scores(texts) >= 0.5) == is_toxic).mean() >= 0.97


def test_detects_toxicity_at_end_of_long_text_and_scores_edge_case_rows(spark, model):
    rows = [
        (1, generate_text(7, 30_000) + " GRUXkala, gruxmo!"),
        *make_edge_case_rows(),
    ]
    result = score_toxicity(documents(spark, rows), model).collect()
    assert len(result) == len(rows)
    assert [row.doc_id for row in result if row.toxicity >= 0.5] == [1]
    assert {row.toxicity for row in result if not (row.text or "").strip()} == {0.0}
    assert_extra_columns_preserved(result)
