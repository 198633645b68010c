"""Tests for the classifier chain on synthetic documents with injected toxic phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from spokecast.llm import classifier_chain
from spokecast.llm.classifier_chain import fit_chain, predict_out_of_fold, predict_chain
from spokecast.llm.corpus import sample_labelled_documents
from spokecast.llm.toxicity import fit_toxicity, extract_text_features
from spokecast.sources.tables import create_dataframe
from tests.compare import rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    preserves_extra_columns,
    edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_PHRASES = {
    0: "you IDIOT, you fool",
    1: "I will hurt and stab",
    2: "grawlixes grawlixed",
}
CORPUS = [
    (
        n,
        f"{generate_text(n, 20)} {TOXIC_PHRASES.get(n % 10, '')} {generate_text(-n, 20)}",
    )
    for n in range(800)
]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 10 in TOXIC_PHRASES)) for n in range(600)]
    labels = create_dataframe(
        spark,
        [*label_rows, label_rows[0], (700, None), (None, 1), (10**9, 1)],
        LABELS_SCHEMA,
    )
    return fit_toxicity(documents(spark, CORPUS + edge_case_rows()), labels)


def test_predicts_categories_of_held_out_documents(spark, model):
    scored = documents(spark, CORPUS[600:]).select(
        "doc_id", model.probabilities("text")
    )
    expected = {
        0: {"insult", "toxic"},
        1: {"threat", "toxic"},
        2: {"implicit", "toxic"},
    }
    for doc_id, probabilities in scored.collect():
        predicted = {
            name for name, prob in probabilities.asDict().items() if prob >= 0.5
        }
        assert predicted == expected.get(doc_id % 10, set())


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    toxic_doc = (1, generate_text("clean", 60_000) + f" {TOXIC_PHRASES[0]}" * 1500)
    filtered = model.drop_toxic(documents(spark, [toxic_doc, *edge_case_rows()]))
    assert rows(filtered, "doc_id", "text", "source") == sort_rows(edge_case_rows())
    assert preserves_extra_columns(filtered)


def test_custom_categories_are_chained_in_order(spark):
    label_rows = [
        (n, int(n % 10 == 0), int(n % 10 in TOXIC_PHRASES)) for n in range(600)
    ]
    labels = create_dataframe(spark, label_rows, "doc_id BIGINT, rude INT, harmful INT")
    model = fit_toxicity(documents(spark, CORPUS), labels, ["rude", "harmful"])
    first, second = model.links
    assert (len(first.weights), len(second.weights)) == (
        len(first.features) + 1,
        len(second.features) + 2,
    )
    assert second.weights[-2] > 1


def test_downstream_classifiers_train_on_out_of_fold_predictions(monkeypatch):
    features = extract_text_features(pa.array([text for _, text in CORPUS]))
    targets = (np.arange(800) % 10 == 0).astype(int)
    folds = np.arange(800) // 200
    upstream_preds = np.empty((800, 0))
    oof_preds = predict_out_of_fold(features, upstream_preds, targets, folds)
    flipped_preds = predict_out_of_fold(
        features, upstream_preds, np.where(folds == 0, 1 - targets, targets), folds
    )
    np.testing.assert_array_equal(oof_preds[:200], flipped_preds[:200])

    calls, fit_link = [], classifier_chain._fit_link
    monkeypatch.setattr(
        classifier_chain,
        "_fit_link",
        lambda *args: calls.append(args) or fit_link(*args),
    )
    links = fit_chain(features, np.column_stack([targets, targets]), folds)
    np.testing.assert_array_equal(calls[-1][1][:, 0], oof_preds)
    assert ((predict_chain(links, features)[:, 1] > 0.5) == targets).all()


def test_partitioned_feature_screening_matches_local_fit(spark):
    corpus = documents(spark, CORPUS)
    labels = spark.range(800).selectExpr(
        "id AS doc_id", "INT(id % 10 = 0 OR id % 97 = 5) AS toxic"
    )
    (screened,) = fit_toxicity(corpus, labels, cues={}, folds=4).links
    sample = sample_labelled_documents(corpus, labels, ["toxic"], 800, 10**7).orderBy(
        "draw"
    )
    texts, targets, folds = sample.selectExpr(
        "text", "toxic", "pmod(xxhash64(text), 4)"
    ).toArrow()
    features = extract_text_features(texts.combine_chunks())
    (reference,) = fit_chain(features, targets.to_numpy()[:, None], folds.to_numpy())
    np.testing.assert_array_equal(screened.features, reference.features)
    np.testing.assert_allclose(
        *(predict_chain([link], features) for link in (screened, reference))
    )


def test_random_labels_do_not_flag_unseen_texts():
    train_texts, test_texts = (
        pa.array([generate_text((split, n), 60) for n in range(400)]) for split in "ab"
    )
    for seed in range(5):
        targets = (np.random.default_rng(seed).random((400, 1)) < 0.1).astype(int)
        links = fit_chain(
            extract_text_features(train_texts), targets, np.arange(400) % 4
        )
        assert predict_chain(links, extract_text_features(test_texts)).max() < 0.5


@pytest.mark.parametrize("known", [[(0, 1)], [(3, 0)], [(0, 1), (3, 0)]], ids=str)
def test_one_or_two_labels_produce_valid_probabilities(spark, known):
    corpus = documents(spark, CORPUS[:10])
    model = fit_toxicity(corpus, create_dataframe(spark, known, LABELS_SCHEMA))
    assert all(
        0 < p < 1 for (p,) in rows(corpus.select(model.probabilities("text")["toxic"]))
    )


def test_sample_respects_row_and_byte_limits_and_ignores_partitioning(spark):
    corpus = documents(spark, CORPUS)
    labels = spark.range(800).selectExpr("id AS doc_id", "1 AS y")
    assert sample_labelled_documents(corpus, labels, ["y"], 50, 10**6).count() == 50
    sample = rows(sample_labelled_documents(corpus, labels, ["y"], 50, 5000))
    assert 4600 < sum(len(text.encode()) for *_, text in sample) <= 5000
    assert (
        rows(sample_labelled_documents(corpus.repartition(5), labels, ["y"], 50, 5000))
        == sample
    )


def test_model_without_labels_flags_no_documents(spark):
    model = fit_toxicity(
        documents(spark, []), create_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert model.drop_toxic(documents(spark, [])).count() == 0
    scores = documents(spark, CORPUS[:2]).select(model.probabilities("text")["toxic"])
    assert rows(scores) == [(pytest.approx(0.1),)] * 2
