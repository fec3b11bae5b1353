"""Tests for quality scoring, using synthetic clean and deliberately corrupted texts."""

import random

import numpy as np
import pytest

from lapforge.llm import quality
from lapforge.llm.quality import (
    STATISTICS,
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from lapforge.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

SCHEMA = "text string, label int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text[:12] * 40,
]


def make_examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(count)]
    return [
        (rng.choice(TEXT_CORRUPTIONS)(text), 0) if rng.random() < 0.25 else (text, 1)
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    return fit_quality_model(
        make_df(
            spark, SCHEMA, [*make_examples(1, 200), ("x", None), ("y", 5)]
        ).repartition(4)
    )


def test_unseen_texts_score_close_to_their_labels(spark, model):
    scored_df = score_quality(make_df(spark, SCHEMA, make_examples(2, 200)), model)
    assert scored_df.filter("abs(score - label) > 0.3").isEmpty()


def test_distributed_fit_matches_local_ridge_solution(model):
    texts, labels = zip(*make_examples(1, 200))
    features = model.features(compute_document_statistics(Texts(texts)))
    gram = features.T @ features + quality.RIDGE * np.eye(quality.FEATURE_COUNT)
    assert model.weights == pytest.approx(
        np.linalg.lstsq(gram, (labels - np.mean(labels)) @ features)[0], abs=1e-7
    )


def test_scores_match_brute_force_leave_one_out_isotonic_calibration(spark):
    rng = random.Random(6)
    rows = [
        (text, label ^ (rng.random() < 0.2)) for text, label in make_examples(6, 50)
    ]
    model = fit_quality_model(
        make_df(spark, SCHEMA, rows).repartition(3), feature_count=24
    )
    texts = [text for text, _ in rows]
    labels = np.array([label for _, label in rows])
    features = model.features(compute_document_statistics(Texts(texts)))

    def fit_predict_ridge(
        train_index: np.ndarray, test_features: np.ndarray
    ) -> np.ndarray:
        gram = features[train_index].T @ features[train_index] + quality.RIDGE * np.eye(
            24
        )
        return (
            labels.mean()
            + test_features
            @ np.linalg.lstsq(
                gram, (labels[train_index] - labels.mean()) @ features[train_index]
            )[0]
        )

    loo_scores = np.array(
        [fit_predict_ridge(np.arange(50) != i, features[i]) for i in range(50)]
    )
    bin_edges = np.linspace(-0.5, 1.5, quality.CALIBRATION_BINS + 1)[1:-1]
    row_bins = np.unique(np.digitize(loo_scores, bin_edges), return_inverse=True)[1]
    bin_ids = range(row_bins.max() + 1)
    isotonic_curve = [
        max(
            min(
                labels[(low <= row_bins) & (row_bins <= high)].mean()
                for high in bin_ids[bin_id:]
            )
            for low in bin_ids[: bin_id + 1]
        )
        for bin_id in bin_ids
    ]
    test_texts = [text for text, _ in make_examples(7, 40)] + EDGE_CASE_TEXTS
    raw_scores = fit_predict_ridge(
        np.arange(50), model.features(compute_document_statistics(Texts(test_texts)))
    )
    expected = np.interp(
        raw_scores,
        [loo_scores[row_bins == bin_id].mean() for bin_id in bin_ids],
        isotonic_curve,
    )
    scored_rows = collect_by_id(score_quality(documents(spark, test_texts), model))
    assert [
        scored_rows[doc_id].score for doc_id in range(len(test_texts))
    ] == pytest.approx(expected, abs=1e-6)
    assert len(set(isotonic_curve)) > 2


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(3)
    noisy_rows = [
        (text, int(rng.random() < (0.8 if label else 0.1)))
        for text, label in make_examples(3, 1500)
    ]
    model = fit_quality_model(make_df(spark, SCHEMA, noisy_rows))
    texts, labels = map(np.array, zip(*make_examples(4, 300)))
    scores = model.score(compute_document_statistics(Texts(texts.tolist())))
    assert [scores[labels == 0].mean(), scores[labels == 1].mean()] == pytest.approx(
        [0.1, 0.8], abs=0.06
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scale = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(np.ones(3), scale, 1.5, 20_000, 0)(points)
    squared_distances = (((points[:, None] - points) / scale) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / (2 * 1.5**2)), abs=0.04
    )


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    counts = np.array([2, 1, 0, 3, 2.0])
    positives = np.array([0, 1, 0, 1, 2.0])
    knots, values = quality.fit_isotonic_curve(
        counts, counts * [1, 2, 3, 4, 5], positives
    )
    assert (knots.tolist(), values.tolist()) == ([1, 2, 4, 5], [0, 0.5, 0.5, 1])


def test_document_statistics_match_hand_computed_values():
    null_stats, text_stats, duplicate_stats = compute_document_statistics(
        Texts([None, "Go go $$ 42\nlong end.", "Go go $$ 42\nlong end."])
    )
    expected_ratios = [
        11 / 21,
        1 / 21,
        2 / 21,
        1 / 21,
        2 / 21,
        1 / 21,
        2 / 6,
        2 / 6,
        1 / 6,
        1 / 6,
        1 / 6,
        0,
        0,
    ]
    assert text_stats == pytest.approx(
        [np.log(7), np.log1p(16 / 6), np.log(4), *expected_ratios]
    )
    assert (text_stats == duplicate_stats).all()
    assert null_stats.tolist() == [0] * len(STATISTICS)


def test_edge_case_and_very_long_texts_get_valid_probabilities(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(random.Random(5), 100_000)]),
        "score statistics",
    )
    rows = collect_by_id(score_quality(docs_df, model))
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert rows[0].score == rows[1].score


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0.5), ([("a", 1), (None, 1), ("a", 1)], 1.0), ([("a", 0)], 0.0)],
)
def test_fit_handles_empty_or_single_class_training_data(spark, rows, score):
    model = fit_quality_model(make_df(spark, SCHEMA, rows), feature_count=16)
    assert_rows(
        score_quality(documents(spark, ["any text"]), model).select("score"), [(score,)]
    )
