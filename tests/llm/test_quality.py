"""Tests for the byte-level CNN quality classifier: gradients, input coverage and predictions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from spokecast.llm import byte_cnn
from spokecast.llm.quality import fit_quality
from spokecast.sources.tables import create_dataframe
from tests.compare import rows
from tests.llm.corpora import documents, edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def text(doc_id, num_words=40):
    """Generate synthetic text, inserting junk characters into every third document."""
    junk = "$$$ ###" if doc_id % 3 == 0 else ""
    return f"{generate_text(doc_id, num_words - doc_id % 40)} {junk} {generate_text(-doc_id, doc_id % 40)}"


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (900, 1),
        (901, None),
        (None, 0),
    ]
    corpus_df = documents(spark, [(n, text(n)) for n in range(300)] + edge_case_rows())
    return fit_quality(
        corpus_df, create_dataframe(spark, labels, LABELS_SCHEMA), steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    shapes = {name: value.shape for name, value in byte_cnn.init_weights(rng).items()}
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    texts = pa.array([generate_text(1, 50), "short", None])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        probs = byte_cnn.predict({**weights, name: weights[name] + delta}, texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in byte_cnn.compute_gradients(weights, texts, labels).items():
        delta = rng.normal(0, 1e-7, shapes[name])
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(
            central_difference, rel=1e-4
        ), name


@pytest.mark.parametrize("size", [0, 1, 120, 121, 224, 225, 5000])
def test_overlapping_chunks_cover_every_byte(size):
    starts = byte_cnn.Chunks.of(pa.array(["x" * size])).starts
    assert starts[0] == 0 and starts[-1] == max(size - byte_cnn.CHUNK, 0)
    assert all(0 < step <= byte_cnn.STRIDE < byte_cnn.CHUNK for step in np.diff(starts))


def test_classifies_held_out_texts_correctly(spark, model):
    held_out_df = documents(spark, [(n, text(n)) for n in range(300, 400)])
    scores = rows(held_out_df.select("doc_id", model.score("text")))
    assert all((score > 0.5) == (doc_id % 3 > 0) for doc_id, score in scores)


def test_detects_junk_at_end_of_long_text(model):
    clean_text = generate_text("long", 30_000)
    clean_score, junk_score = byte_cnn.predict(
        model.weights, pa.array([clean_text, f"{clean_text} $$$ ###"])
    )
    assert clean_score > 0.5 > junk_score


def test_edge_case_rows_get_valid_probabilities(spark, model):
    scores = rows(
        documents(spark, edge_case_rows()).select("doc_id", model.score("text"))
    )
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == pytest.approx(dict(scores)[901])


def test_scores_default_to_half_without_labels(spark):
    model = fit_quality(
        documents(spark, []), create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert rows(documents(spark, []).select(model.score("text"))) == []
    assert rows(documents(spark, [(1, "text")]).select(model.score("text"))) == [(0.5,)]
