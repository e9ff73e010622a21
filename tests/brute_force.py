"""Brute-force reference implementations of the jobs, using features computed in DuckDB without Spark."""

from __future__ import annotations

from functools import cache
from statistics import fmean

import numpy as np

from starsift.plans.features_sql import BIGRAM_TFIDF
from tests.corpus import CLASSES
from tests.support import read_rows, run_sql


@cache
def bigram_vectors(data_dir: str) -> dict[int, np.ndarray]:
    """Return the dense TF-IDF vector of each training review, keyed by row id."""
    vectors = {
        row["row_id"]: np.zeros(5_000)
        for row in read_rows(data_dir, "training_reviews")
    }
    for entry in run_sql(data_dir, BIGRAM_TFIDF):
        vectors[entry["row_id"]][entry["bucket"]] = entry["tfidf"]
    return vectors


@cache
def distances(data_dir: str) -> dict[int, dict[int, float]]:
    """Return the pairwise Euclidean distances between training reviews."""
    vectors = bigram_vectors(data_dir)
    matrix = np.array(list(vectors.values()))
    matrix = matrix[:, matrix.any(axis=0)]
    return {
        row_id: dict(zip(vectors, np.linalg.norm(matrix - row, axis=1)))
        for row_id, row in zip(vectors, matrix)
    }


def actual_vs_predicted(scored: list[dict]) -> list[dict]:
    """Return the rating-derived ``sentiment`` and the ``predicted`` label for each rated review with text."""
    pairs = (
        (row["overall"], row["predicted_sentiment"])
        for row in scored
        if row["review_text"]
    )
    return [
        {"sentiment": CLASSES[(rating < 4) + (rating < 3)], "predicted": label.title()}
        for rating, label in pairs
        if rating is not None and not np.isnan(rating)
    ]


def macro_recall(rows: list[dict]) -> float:
    """Return the unweighted mean of per-class recall, comparing ``predicted`` with ``sentiment``."""
    return fmean(
        fmean(row["predicted"] == label for row in rows if row["sentiment"] == label)
        for label in CLASSES
    )


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean log loss with an L2 penalty of 0.1, and its gradient. Parameter column 0 is the intercept."""
    logits = parameters[:, 0] + features @ parameters[:, 1:].T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    errors = (np.exp(log_probs) - np.eye(len(parameters))[labels]) / len(labels)
    objective = -log_probs[np.arange(len(labels)), labels].mean() + 0.05 * np.sum(
        parameters[:, 1:] ** 2
    )
    return objective, np.column_stack(
        [errors.sum(axis=0), errors.T @ features + 0.1 * parameters[:, 1:]]
    )


def relative_optimality_gap(
    features: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> float:
    """Estimate the relative optimality gap by gradient descent. ``parameters`` apply to unscaled features."""
    stddevs = features.std(axis=0, ddof=1)
    has_variance = stddevs > 1e-12
    scaled_features = (features - features.mean(axis=0))[:, has_variance] / stddevs[
        has_variance
    ]
    intercepts = parameters[:, 0] + parameters[:, 1:] @ features.mean(axis=0)
    scaled_parameters = np.column_stack(
        [intercepts, (parameters[:, 1:] * stddevs)[:, has_variance]]
    )
    initial_loss, _ = logistic_objective(scaled_features, labels, scaled_parameters)
    for _ in range(300):
        loss, gradient = logistic_objective(scaled_features, labels, scaled_parameters)
        scaled_parameters -= 0.2 * gradient
    return initial_loss / loss - 1
