"""Tests for document quality scoring. The low-quality texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_only_adds_columns,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_prose,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.samples import collect_row_counts, table
from topicferry.llm import ordinal, runs
from topicferry.llm.quality import fit_quality_model, score_quality, select_by_quality

RATINGS_SCHEMA = "doc_id bigint, grade int"
GRADES = (1, 2, 4, 5)


def generate_graded_texts(count, seed):
    """Generate texts in which lower grades have more words uppercased and suffixed with ``##``."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        noise_rate = (0.9, 0.45, 0.15, 0.0)[i % 4]
        words = generate_prose(rng, 20).split()
        texts.append(
            " ".join(
                f"{w.upper()}##" if rng.random() < noise_rate else w for w in words
            )
        )
    return texts


def simulate_examples(count):
    """Sample training examples from a cumulative logit model with known weights and thresholds."""
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 3.0])
    features = rng.normal(size=(count, 3))
    ranks = np.searchsorted(thresholds, features @ weights + rng.logistic(size=count))
    block = ordinal.Examples(
        ranks, np.full(count, 3), np.tile([0, 1, 2], count), features.ravel()
    )
    return [block], weights, thresholds


@pytest.fixture(scope="module")
def model(spark):
    ratings = table(spark, [(n, GRADES[n % 4]) for n in range(400)], RATINGS_SCHEMA)
    return fit_quality_model(documents(spark, generate_graded_texts(400, 1)), ratings)


def test_gradient_matches_finite_differences():
    blocks = simulate_examples(50)[0]
    point = np.random.default_rng(1).normal(size=6)

    def loss(params):
        return ordinal.penalised_loss(params, blocks, 3, 0.7)

    numerical_grad = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert loss(point)[1] == pytest.approx(numerical_grad, rel=1e-5)


def test_fit_recovers_known_weights_and_thresholds():
    blocks, weights, thresholds = simulate_examples(20_000)
    fitted_params = ordinal.fit_cumulative_logit(blocks, 3, 4, penalty=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_predicts_grades_of_unseen_texts_and_filters_by_tail_probability(spark, model):
    docs = documents(spark, generate_graded_texts(100, 2))
    grades = np.tile(GRADES, 25)
    assert list(model.thresholds) == sorted(model.thresholds)
    predicted_grades = collect_by_id(score_quality(docs, model, 4), "expected_grade")
    assert np.abs(predicted_grades - grades).mean() < 0.3
    tail_probs = [
        collect_by_id(score_quality(docs, model, min_grade), "tail_probability")
        for min_grade in (1, 3, 5, 6)
    ]
    assert set(tail_probs[0]) == {1.0} and set(tail_probs[-1]) == {0.0}
    assert (np.diff(tail_probs, axis=0) <= 0).all()
    selected_ids = collect_by_id(select_by_quality(docs, model, 3), "doc_id")
    assert selected_ids == np.flatnonzero(grades >= 3).tolist()


def test_model_is_independent_of_partitioning(spark, model):
    ratings = table(
        spark, [(n, GRADES[n % 4]) for n in reversed(range(400))], RATINGS_SCHEMA
    )
    refitted_model = fit_quality_model(
        documents(spark, generate_graded_texts(400, 1)).repartition(5), ratings
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = make_edge_case_documents(spark)
    rows = assert_only_adds_columns(
        score_quality(docs, model, 2), "expected_grade", "tail_probability"
    )
    assert {(row.expected_grade, row.tail_probability) for row in rows[:3]} == {
        (1.0, 0.0)
    }
    assert rows[4].expected_grade == rows[5].expected_grade
    assert collect_row_counts(select_by_quality(docs, model, 1)) == collect_row_counts(
        docs
    )
    assert select_by_quality(documents(spark, []), model, 2).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, 1.0)),
        ([(0, 1), (3, None), (None, 2), (4, 0), (4, 3), (7, 3), (99, 1)], (3.0, 1.0)),
        ([(3, 1)], (1.0, 0.0)),
    ],
)
def test_fewer_than_two_grades_yield_constant_model(spark, ratings, expected):
    docs = make_edge_case_documents(spark)
    constant_model = fit_quality_model(
        docs, with_conflicting_columns(table(spark, ratings, RATINGS_SCHEMA))
    )
    scored_df = score_quality(docs, constant_model, 2)
    assert list(
        collect_row_counts(scored_df, "expected_grade", "tail_probability")
    ) == [expected]


def test_quality_scores_are_accurate_on_held_out_labels(spark, data_dir):
    scores = {row.doc_id: row for row in runs.quality_scores(spark, data_dir).collect()}
    labels = fetch_sql_rows(data_dir, "SELECT doc_id, quality FROM labels")
    confusion_matrix = Counter(
        (label, scores[doc_id].predicted)
        for doc_id, label in labels
        if scores[doc_id].held_out
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total() >= 0.95
    assert confusion_matrix[0, 0] > 3 * confusion_matrix[0, 1]
