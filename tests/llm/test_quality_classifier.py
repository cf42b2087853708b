"""Test the byte-level quality classifier against numerical gradients and held-out labels."""

import random
import zlib

import numpy as np
import pytest

from campaignmart.llm.byte_network import (
    CHUNK,
    ForwardPass,
    TrainingSchedule,
    initial_weights,
)
from campaignmart.llm.jobs import classifier_scores
from campaignmart.llm.quality_classifier import (
    SampleLimits,
    classify,
    drop_low_quality,
    fit_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    records,
    read_table_rows,
)
from tests.support import create_df, rows

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture
def weights():
    weights = initial_weights(seed=1)
    return weights | {
        "output": np.random.default_rng(1).normal(0, 0.3, weights["output"].shape)
    }


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(2)
    labels = np.array([1, 0, 1])
    texts = [rng.bytes(length) for length in (500, 300, 9)]
    gradients = ForwardPass(weights, texts, training=True).gradients(labels)

    def compute_loss(name: str, step: np.ndarray) -> float:
        probabilities = ForwardPass(
            weights | {name: weights[name] + step}, texts
        ).probabilities
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in gradients.items():
        step = 1e-4 * gradient / np.linalg.norm(gradient)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2e-4 == pytest.approx(np.linalg.norm(gradient), rel=0.03), name


def test_score_depends_on_bytes_at_any_position_but_not_on_other_texts(weights):
    baseline = b"a" * (40 * CHUNK)
    perturbed = [
        baseline[:pos] + b"#" + baseline[pos + 1 :]
        for pos in (0, CHUNK - 1, CHUNK, len(baseline) - 1)
    ]
    scores = ForwardPass(weights, [*perturbed, baseline]).probabilities
    assert np.abs(scores[:-1] - scores[-1]).min() > 1e-6
    assert ForwardPass(weights, [baseline]).probabilities[0] == pytest.approx(
        scores[-1], abs=1e-7
    )


def test_rejects_unseen_low_quality_text_and_scores_edge_cases(spark):
    rng = random.Random(18)
    texts = [
        (
            generate_prose(rng, rng.randint(3, 20))
            if doc_id % 2
            else generate_low_quality_text(rng, doc_id)
        )
        for doc_id in range(700)
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 20_000)], 1000),
        (None, texts[1]),
        (1, texts[1]),
    ]
    docs = documents(spark, [*enumerate(texts), *edge_case_rows])
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(500)),
        (1, 1),
        (600, None),
        (601, 7),
        (None, 0),
        (5000, 0),
    ]
    classifier = fit_classifier(
        docs,
        create_df(spark, LABELS_SCHEMA, labels),
        SampleLimits(max_rows=400),
        TrainingSchedule(steps=200),
    )

    result = rows(classify(docs, classifier))
    scores = {doc_id: score for doc_id, score, _ in result}
    assert len(result) == len(texts) + len(edge_case_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in result
    )
    assert (
        np.mean([(scores[doc_id] >= 0.5) == doc_id % 2 for doc_id in range(500, 700)])
        > 0.97
    )
    assert (scores[None], scores[1000]) == pytest.approx((scores[1], scores[1001]))
    filtered_docs = drop_low_quality(docs, classifier)
    assert filtered_docs.columns == docs.columns
    assert rows(filtered_docs, "doc_id") == [
        (doc_id,) for doc_id, _, predicted in result if predicted
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_when_labels_are_empty_or_single_class(spark, labels, score):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    result = records(
        classify(docs, fit_classifier(docs, create_df(spark, LABELS_SCHEMA, labels)))
    )
    assert [row["score"] for row in result] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_job_predicts_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    result = records(classifier_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in result
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in result
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
