"""Tests for the language and toxicity classifiers: gradients, held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pytest

from clickledger.llm.language import (
    ByteNetwork,
    fit_language_classifier,
    identify_languages,
)
from clickledger.llm.queries import document_languages, toxicity_scores
from clickledger.llm.toxicity import (
    FactorizationMachine,
    TermCounts,
    fit_toxicity,
    score_toxicity,
)
from clickledger.llm.training import balanced_sample
from tests.llm.support import make_corpus_df, make_document, make_documents, random_text
from tests.support import sample_data_dir, read_table_rows

LABELS_SCHEMA = "doc_id long, toxic int"
ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ"}


def assert_gradients(parameters, gradients, loss) -> None:
    """Check each gradient against a finite difference of the loss in a random direction."""
    for parameter, gradient in zip(parameters, gradients, strict=True):
        step = np.random.default_rng(0).normal(0, 1e-7, parameter.shape)
        base_loss = loss()
        parameter += step
        assert loss() - base_loss == pytest.approx((gradient * step).sum(), rel=0.01)
        parameter -= step


def fold_index(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_sample_is_bounded_balanced_and_weighted(spark):
    df = spark.range(20_000).selectExpr("id AS doc_id", "id < 50 AS label")
    sample = balanced_sample(df, 1000, seed=0).collect()
    assert sum(row.label for row in sample) == 50
    assert 450 < len(sample) - 50 < 550
    assert sum(row.weight for row in sample) == pytest.approx(20_000, rel=0.1)
    assert balanced_sample(df.repartition(3), 1000, seed=0).collect() == sample


def test_network_gradients():
    rng = np.random.default_rng(1)
    shapes = [(257, 4), (8, 3), (12, 3), (6,), (6, 2), (2,)]
    embeddings, narrow, wide, *head = (rng.normal(0, 0.5, shape) for shape in shapes)
    network = ByteNetwork(["a", "b"], embeddings, [narrow, wide], *head)
    windows = rng.integers(257, size=(16, 10))
    labels = rng.integers(2, size=10)
    assert_gradients(
        network.parameters(),
        network.gradients(windows, labels),
        lambda: -np.log(network.probabilities(windows)[np.arange(10), labels]).mean(),
    )


def test_language_prediction_uses_the_full_text(spark):
    languages = enumerate(list(ALPHABETS) * 20)
    rows = [
        make_document(n, random_text(n, 30, ALPHABETS[lang]), lang)
        for n, lang in languages
    ]
    network = fit_language_classifier(make_corpus_df(spark, rows), steps=60)
    mostly_greek = f"{random_text(1, 3000, ALPHABETS['latin'])} {random_text(2, 4000, ALPHABETS['greek'])}"
    docs = make_corpus_df(
        spark, make_documents([mostly_greek, "bad cafe", "γδ", "42!", "", None])
    )
    predictions = [
        row.lang_pred for row in sorted(identify_languages(docs, network).collect())
    ]
    assert predictions == ["greek", "latin", "greek", "und", "und", "und"]


def test_language_identification_handles_edge_cases(spark, awkward_rows):
    docs = make_corpus_df(spark, awkward_rows)
    result = identify_languages(docs, fit_language_classifier(docs)).collect()
    assert len(result) == len(awkward_rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.doc.text or ""))
        assert row.lang_pred == ("en" if has_letter else "und")
        assert row.score == pytest.approx(float(has_letter))


def test_held_out_language_accuracy(spark, sample_dir, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows}
    result = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(row.held_out == (fold_index(row.doc_id, 3) == 1) for row in result)
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )


def test_factorization_machine_gradients():
    rng = np.random.default_rng(2)
    parameters = [rng.normal(0, 0.5, shape) for shape in [(1,), (4,), (4, 2)]]
    bias, weights, factors = parameters
    matrix = TermCounts(np.array([0, 1, 3, 1, 2]), np.ones(5), np.array([0, 3, 3, 5]))

    def loss():
        logits = [
            bias[0]
            + sum(weights[terms])
            + np.triu(factors[terms] @ factors[terms].T, 1).sum()
            for terms in ([0, 1, 3], [], [1, 2])
        ]
        return np.log1p(np.exp(np.array([-1, 1, 1]) * logits)).mean()

    model = FactorizationMachine(np.arange(4), *parameters)
    assert_gradients(parameters, model.gradients(matrix, np.array([1, 0, 0])), loss)


def test_learns_pairwise_interactions_that_a_linear_model_cannot(spark):
    # Synthetic insults and groups: each insult is toxic for only one of the two groups.
    rng = random.Random(3)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(600)]
    texts = [
        f"{random_text(n, 8)} {('zorp', 'quux')[insult]} {('vulcans', 'wookiees')[group]}"
        for n, (insult, group) in enumerate(cases)
    ]
    toxic = [int(insult == group) for insult, group in cases]
    docs = make_corpus_df(spark, make_documents(texts))
    labels = spark.createDataFrame(list(enumerate(toxic[:400])), LABELS_SCHEMA)

    def accuracy(rank):
        scores = score_toxicity(
            docs.filter("doc_id >= 400"), fit_toxicity(docs, labels, rank=rank)
        )
        return np.mean(
            [(row.score > 0.5) == toxic[row.doc_id] for row in scores.collect()]
        )

    assert accuracy(rank=4) > 0.98
    assert accuracy(rank=0) < 0.8


def test_detects_toxic_passage_in_text_much_longer_than_training_examples(spark):
    # "zorp" and "quux" are synthetic insults.
    toxic = [int(n % 8 == 0) for n in range(200)]
    texts = [random_text(n, 30) + " zorp quux" * label for n, label in enumerate(toxic)]
    texts += [random_text(200, 5000), f"{random_text(200, 5000)} zorp quux"]
    docs = make_corpus_df(spark, make_documents(texts))
    model = fit_toxicity(
        docs, spark.createDataFrame(list(enumerate(toxic)), LABELS_SCHEMA)
    )
    clean_row, toxic_row = sorted(
        score_toxicity(docs.filter("doc_id >= 200"), model).collect()
    )
    assert clean_row.score < 0.3 < toxic_row.score


def test_toxicity_scoring_handles_edge_cases(spark, awkward_rows):
    docs = make_corpus_df(spark, awkward_rows)
    toxic_ids = [7, 9, 77, None]
    clean_ids = [7, 3, 8, 16, 20]
    labels = [(n, 1) for n in toxic_ids] + [(n, 0) for n in clean_ids] + [(21, None)]
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    result = score_toxicity(docs, model).collect()
    assert len(result) == len(awkward_rows)
    assert all(0 <= row.score <= 1 for row in result)
    assert len({row.score for row in result if not row.doc.text}) <= 1


def test_empty_training_set_gives_default_predictions(spark):
    docs = make_corpus_df(spark, [make_document(1, "some words", lang=None)])
    model = fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(docs, model).first().score == 0.5
    assert identify_languages(docs, fit_language_classifier(docs)).first()[1:3] == (
        "und",
        0.0,
    )


def test_held_out_toxicity_f1_score(spark):
    data_dir = sample_data_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    result = toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == (fold_index(row.doc_id, 4) == 2) for row in result)
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in result
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.9
