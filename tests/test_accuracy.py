"""Tests that the models meet minimum macro recall thresholds on the generated reviews."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from starsift.plans import holdout, scoring
from tests.brute_force import actual_vs_predicted, macro_recall
from tests.support import collect_by_key, read_rows, collect_rows


@pytest.mark.parametrize(
    ("job", "floor"),
    [
        (holdout.logistic_holdout, 0.52),
        (holdout.naive_bayes_holdout, 0.43),
        (holdout.decision_tree_holdout, 0.43),
        (holdout.random_forest_holdout, 0.52),
        (holdout.linear_svm_holdout, 0.48),
        (holdout.boosted_trees_holdout, 0.52),
        (holdout.combined_features_holdout, 0.6),
    ],
)
def test_holdout_recall_meets_threshold(spark, sample_dir, job, floor):
    assert (
        macro_recall(
            collect_rows(job(spark, sample_dir).where("split_name != 'train'"))
        )
        >= floor
    )


def test_retrained_model_recall_on_stored_reviews_meets_threshold(spark, sample_dir):
    scores = collect_by_key(
        scoring.retrain_and_score_store(spark, sample_dir), "review_id"
    )
    scored_reviews = [
        row | scores[row["review_id"]] for row in read_rows(sample_dir, "review_store")
    ]
    assert macro_recall(actual_vs_predicted(scored_reviews)) >= 0.52


def test_three_models_score_every_stored_review(spark, sample_dir):
    reviews_by_id = {
        row["review_id"]: row for row in read_rows(sample_dir, "review_store")
    }
    rows = scoring.score_with_chosen_model(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(reviews_by_id, ("serving", "unigram", "naive_bayes"))
    )
    assert np.allclose([sum(row[3:]) for row in rows], 1)
    unigram_predictions = [
        reviews_by_id[row.review_id] | {"predicted_sentiment": row.sentiment}
        for row in rows
        if row.model == "unigram"
    ]
    assert macro_recall(actual_vs_predicted(unigram_predictions)) >= 0.75
