"""Tests for the quality classifier on unseen texts, and for its solver against a known optimum."""

import numpy as np
import pyarrow as pa
import pytest

from barsignals.llm.quality_classifier import (
    ClassifierOptions,
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from tests.support import make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = (
    lambda words: "$$$ ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[1:2] * len(words)),
)


def make_labelled_example(doc_id: int) -> tuple[int, str, int]:
    text = generate_text(doc_id, 20 + doc_id % 100)
    return (
        (doc_id, text, 1)
        if doc_id % 4
        else (doc_id, TEXT_CORRUPTIONS[doc_id % 3](text.split()), 0)
    )


@pytest.fixture(scope="module")
def model(session):
    examples = [make_labelled_example(n) for n in range(200)]
    edge_case_labels = [
        (None, 1),
        (9001, 1),
        (9008, 1),
        (9008, 1),
        (9004, 0),
        (9004, 1),
        (9005, None),
        (9006, 7),
        (555, 0),
    ]
    labels_df = make_df(
        session,
        LABELS_SCHEMA,
        [(n, quality) for n, _, quality in examples] + edge_case_labels,
    )
    return fit_quality_model(
        make_documents(session, [row[:2] for row in examples] + EDGE_CASE_ROWS),
        labels_df,
    )


def test_classifies_unseen_texts_and_filter_preserves_columns(session, model):
    unseen_examples = [make_labelled_example(n) for n in range(1000, 1100)]
    docs_df = make_documents(session, [row[:2] for row in unseen_examples])
    assert sorted(collect_tuples(score_quality(docs_df, model).drop("score"))) == [
        (n, quality) for n, _, quality in unseen_examples
    ]
    assert sorted(collect_tuples(drop_low_quality(docs_df, model))) == sorted(
        collect_tuples(docs_df.where("doc_id % 4 != 0"))
    )


def test_scores_all_edge_case_rows(session, model):
    scored_rows = collect_tuples(
        score_quality(make_documents(session, EDGE_CASE_ROWS), model)
    )
    assert sort_rows(row[:1] for row in scored_rows) == sort_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )
    assert len({score for n, score, _ in scored_rows if n in (9001, 9002, 9003)}) == 1
    assert score_quality(make_documents(session, []), model).isEmpty()


def test_score_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        generate_text(1, 3000),
        generate_text(1, 3000) + " END!!",
        "END!! " + generate_text(2, 5),
    ]
    batch_scores = model.scores(pa.array(texts))
    assert batch_scores[0] != batch_scores[1] and list(batch_scores) == [
        model.scores(pa.array([text]))[0] for text in texts
    ]


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([(9004, 0)], -1)])
def test_prediction_is_constant_with_fewer_than_two_classes(session, labels, side):
    degenerate_model = fit_quality_model(
        make_documents(session, EDGE_CASE_ROWS[:4]),
        make_df(session, LABELS_SCHEMA, labels),
    )
    assert list(
        np.sign(degenerate_model.scores(pa.array(["Alone", "other"])) - 0.5)
    ) == [side, side]


def test_log_count_ratios_compare_per_class_feature_frequencies():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1, 2])],
        np.array([1, 1, -1]),
        smoothing=1,
    )
    assert ratios[:4] == pytest.approx(
        [*np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5)), 0]
    )


def test_dual_coordinate_descent_finds_maximum_margin():
    """The normalized feature vectors are (0.6, 0.8), (0, 1) and the zero vector."""
    feature_indices = [np.array(features, int) for features in ([0, 1], [1], [])]
    strict_options = ClassifierOptions(cost=100, max_epochs=5000, tolerance=1e-10)
    weights, bias = dual_coordinate_descent(
        feature_indices[::2], np.array([3.0, 4.0]), np.array([1, -1]), strict_options
    )
    assert (*weights, bias) == pytest.approx((1.2, 1.6, -1))
    weights, bias = dual_coordinate_descent(
        feature_indices, np.array([3.0, 4.0]), np.array([1, 1, -1]), strict_options
    )
    assert (*weights, bias) == pytest.approx((2 / 3, 2, -1))
