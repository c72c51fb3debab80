"""Tests for the quality and toxicity classifiers, including training samples and gradients."""

import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows
from varietal.llm import (
    byte_network,
    quality_classifier,
    queries,
    toxicity,
    word_network,
)
from varietal.llm.corpus import read_corpus
from varietal.llm.training import TrainingSample, fit_classifier
from varietal.sources.tables import create_local_table

LABELS_SCHEMA = "doc_id bigint, label int"


def make_sample(texts, labels) -> TrainingSample:
    return TrainingSample(pa.array(texts), np.array(labels), 0.0)


def random_toxic_text(rng, n_words: int) -> str:
    # 'zorgwyx' is a placeholder for a toxic word.
    return f"{random_text(rng, n_words // 2)} zorgwyx{rng.choice('aeo')} {random_text(rng, n_words // 2)}"


def cross_entropy(network, texts, labels) -> float:
    scores = network.probabilities(pa.array(texts))
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def assert_gradient_matches_numeric(network, weights, gradient, texts, labels):
    direction = gradient / np.linalg.norm(gradient)
    losses = []
    for step in (1e-6, -2e-6):
        weights += step * direction
        losses.append(cross_entropy(network, texts, labels))
    weights += 1e-6 * direction
    assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
        np.linalg.norm(gradient), rel=1e-3
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.3, 0.98),
        (queries.toxicity_scores, "toxic", 0.7, 0.85),
    ],
)
def test_meets_minimum_f1_on_held_out_documents(
    spark, query, label, threshold, least_f1
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{label} AS truth"
    )
    rows = query(spark, data_dir).join(labels, "doc_id", "left").toPandas()
    modulus, remainder = queries.HELD_OUT_FOLDS[label]
    assert len(rows) == read_corpus(spark, data_dir, "documents").count()
    folds = rows.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % modulus)
    assert (rows.held_out == (folds == remainder)).all()
    assert (
        rows.score.between(0, 1).all()
        and (rows.predicted == (rows.score >= threshold)).all()
    )
    held_out = rows[rows.held_out & rows.truth.notna()]
    true_positives = (held_out.predicted * held_out.truth).sum()
    assert (
        2 * true_positives / (held_out.predicted.sum() + held_out.truth.sum())
        >= least_f1
    )
    train_ids = queries.training_labels(spark, data_dir, label).toPandas().doc_id
    assert not train_ids.isin(held_out.doc_id).any()


def test_training_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, random_text(rng, 10)) for n in range(60)] + [
        (60, "x" * 5000),
        (None, "no id"),
        (1, None),
    ]
    labels = [(n, n % 2) for n in range(61)] + [(None, 1), (3, None), (5, 7), (999, 1)]
    labels_df = create_local_table(spark, labels, LABELS_SCHEMA)
    first, second = (
        fit_classifier(
            documents(spark, rows, partitions),
            labels_df,
            lambda sample: sample,
            40,
            1200,
        ).network
        for partitions in (1, 5)
    )
    assert first.texts == second.texts and first.has_both_labels
    assert sum(len(text.encode()) for text in first.texts.to_pylist()) <= 1200
    assert set(first.texts.to_pylist()) <= {text or "" for _, text in rows}
    assert first.prior_logit == pytest.approx(np.log(31 / 32))


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 252, 253, 1000])
def test_chunks_cover_every_byte_window(length):
    text = random.Random(length).randbytes(length)
    width = byte_network.FILTER_BYTES
    chunks, counts = byte_network.split_into_chunks([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[1:-1]]
    assert list(counts) == [1, len(text_chunks), 1]
    assert all(
        any(text[i : i + width] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_network_gradients_match_finite_differences():
    rng = random.Random(1)
    texts = [random_text(rng, n) for n in (3, 40, 90, 20)]
    labels = np.array([0, 1, 0, 1])

    def to_float64(weights):
        return {name: array.astype(float) for name, array in weights.items()}

    fitted = byte_network.ByteNetwork.fit(make_sample(texts, labels), steps=3, seed=0)
    network = byte_network.ByteNetwork(to_float64(fitted.weights))
    for name, gradient in network.gradients(
        [text.encode() for text in texts], labels
    ).items():
        assert_gradient_matches_numeric(
            network, network.weights[name], gradient, texts, labels
        )

    fitted = word_network.WordNetwork.fit(make_sample(texts, labels), steps=3, seed=0)
    embedding = np.random.default_rng(0).normal(0, 0.2, fitted.embedding.shape)
    embedding[0] = 0
    network = word_network.WordNetwork(embedding, to_float64(fitted.weights))
    buckets, sequences = word_network.encode(pa.array(texts))
    weight_grads, rows, row_grads = network.gradients(
        [buckets[words] for words in sequences], labels
    )
    for name, gradient in weight_grads.items():
        assert_gradient_matches_numeric(
            network, network.weights[name], gradient, texts, labels
        )
    embedding_grad = np.zeros_like(embedding)
    np.add.at(embedding_grad, rows[rows > 0], row_grads[rows > 0])
    assert_gradient_matches_numeric(network, embedding, embedding_grad, texts, labels)


def test_quality_filter_scores_full_text_and_preserves_edge_case_rows(spark):
    rng = random.Random(2)
    # Synthetic low-quality text.
    junk = [random_text(rng, 60).replace(" ", "$$$ ") for _ in range(20)]
    train_rows = [
        *enumerate(junk),
        *((n, random_text(rng, 60)) for n in range(20, 60)),
        (60, ""),
    ]
    labels = create_local_table(
        spark, [(n, int(n >= 20)) for n, _ in train_rows], LABELS_SCHEMA
    )
    model = quality_classifier.fit_quality_model(
        documents(spark, train_rows), labels, steps=60
    )
    good = [
        (1, random_text(rng, 50)),
        (None, random_text(rng, 150_000)),
        (2, None),
        (3, ""),
    ]
    junk_with_clean_prefix = (4, random_text(rng, 2000) + " " + " ".join(junk * 30))
    docs = documents(spark, [*good, good[0], junk_with_clean_prefix])
    filtered = quality_classifier.filter_by_quality(
        with_conflicting_columns(docs, "score"), model
    )
    assert_same_rows(
        filtered, [(*row, None, None, "own score") for row in (*good, good[0])]
    )


def test_toxicity_filter_scores_full_text_and_preserves_edge_case_rows(spark):
    rng = random.Random(3)
    train_rows = [
        (n, random_toxic_text(rng, 40) if n % 3 == 0 else random_text(rng, 40))
        for n in range(300)
    ]
    labels = create_local_table(
        spark, [(n, int(n % 3 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = toxicity.fit_toxicity_model(documents(spark, train_rows), labels, steps=100)
    long_text = " ".join([train_rows[1][1]] * 3000)
    clean = [
        (1001, long_text, "en"),
        (None, train_rows[2][1], None),
        (1002, None, "de"),
        (1003, "", "de"),
    ]
    toxic = [
        (1001, long_text + " «Zorgwyxa»!", "en"),
        (None, random_toxic_text(rng, 10), None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean, clean[1], *toxic]), "doc_key", "row"
    )
    expected = [(*row, None, "own doc_key", "own row") for row in (*clean, clean[1])]
    assert_same_rows(toxicity.drop_toxic(docs, labels, model), expected)


def test_calibration_adjusts_language_thresholds_only_with_sufficient_evidence(spark):
    scores = {"en": (0.1, 0.9), "de": (0.1, 0.405), None: (0.855, 0.95)}
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 10
    rows += [("fr", 0.2, 1), ("fr", 0.1, 0)]
    scored = create_local_table(spark, rows, "lang string, score double, label int")
    expected = [("en", 0.7), ("de", 0.4), (None, 0.86)]
    assert_same_rows(toxicity.calibrate_thresholds(scored), expected)


@pytest.mark.parametrize("copies", [1, 9])
def test_languages_with_few_labels_fall_back_to_global_threshold(spark, copies):
    examples = [
        ("0.1", "de", 0),
        ("0.405", "de", 1),
        ("0.2", "fr", 0),
        ("0.5", None, 1),
    ] * copies
    rows = [(n, text, lang) for n, (text, lang, _) in enumerate(examples)]
    labels = [(n, label) for n, (*_, label) in enumerate(examples)]
    docs = documents(spark, [*rows, (-1, "0.45", "es"), (-2, "0.3", "es")])
    # Stub model: the score is the document text cast to a double.
    model = SimpleNamespace(score=lambda: docs.text.cast("double"), fitted_ids=[])
    classified = toxicity.classify_toxicity(
        docs, create_local_table(spark, labels, LABELS_SCHEMA), model
    )
    expected = [
        (doc_id, 0.4, label == 1) for doc_id, label in (*labels, (-1, 1), (-2, 0))
    ]
    assert_same_rows(classified.select("doc_id", "threshold", "toxic"), expected)


def test_score_defaults_to_one_half_without_labels(spark):
    empty_docs = documents(spark, [])
    empty_labels = create_local_table(spark, [], LABELS_SCHEMA)
    docs = documents(spark, [(1, "text"), (2, None)])
    quality_model = quality_classifier.fit_quality_model(empty_docs, empty_labels)
    assert_same_rows(docs.select(quality_model.score()), [(0.5,)] * 2)
    toxicity_model = toxicity.fit_toxicity_model(empty_docs, empty_labels)
    classified = toxicity.classify_toxicity(docs, empty_labels, toxicity_model).select(
        "score", "toxic"
    )
    assert_same_rows(classified, [(0.5, False)] * 2)
    assert quality_classifier.filter_by_quality(empty_docs, quality_model).isEmpty()
    assert toxicity.drop_toxic(empty_docs, empty_labels, toxicity_model).isEmpty()
