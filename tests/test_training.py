"""Tests for training, evaluating, comparing and saving classifiers."""

from __future__ import annotations

import json
import logging
import time
from statistics import fmean

import numpy as np
import pyarrow.csv
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from starsift.operators import classifiers
from starsift.operators.classifiers import TrainingSet
from starsift.operators.compact import compact_to_table
from starsift.operators.evaluation import METRICS, compute_metrics
from starsift.operators.features import BIGRAM_FEATURES
from starsift.plans import features, features_sql, holdout, scoring
from starsift.session import materialize
from starsift.sources.tables import Tables
from tests import corpus
from tests.brute_force import macro_recall
from tests.corpus import CLASSES
from tests.support import collect_by_key, run_sql

SENTIMENT_BY_ROW_ID = {
    row["row_id"]: row["sentiment"]
    for row in corpus.reviews()
    if row["sentiment"] != "Unknown"
}


@pytest.mark.parametrize(
    "job",
    [
        holdout.logistic_holdout,
        holdout.naive_bayes_holdout,
        holdout.decision_tree_holdout,
        holdout.random_forest_holdout,
        holdout.linear_svm_holdout,
        holdout.boosted_trees_holdout,
        holdout.combined_features_holdout,
    ],
)
def test_classifiers_generalize_to_holdout_reviews(spark, corpus_dir, caplog, job):
    caplog.set_level(logging.INFO, "starsift")
    rows = collect_by_key(job(spark, corpus_dir), "row_id")

    assert {key: row["sentiment"] for key, row in rows.items()} == SENTIMENT_BY_ROW_ID
    assert all(
        row["predicted"] in CLASSES and 1 / 3 <= row.get("probability", 1) <= 1
        for row in rows.values()
    )
    # A tree of depth 5 is too shallow to capture the many ways the reviews express sentiment.
    min_recall = 0.5 if job is holdout.decision_tree_holdout else 0.85
    assert (
        macro_recall([row for row in rows.values() if row["split_name"] != "train"])
        > min_recall
    )
    assert caplog.text.count("weighted_f1") == 2


def test_decision_tree_distinguishes_high_term_counts_and_predicts_unsampled_rows(
    spark, tables
):
    ratings_and_lengths = [*[(5.0, 41), (3.0, 61), (1.0, 81)] * 100, *[(5.0, 0)] * 9]
    rows = [
        {"row_id": key, "overall": rating, "review_text": "good " * n}
        for key, (rating, n) in enumerate(ratings_and_lengths)
    ]
    tables.write("training_reviews", rows)
    predictions = holdout.decision_tree_holdout(
        spark, tables.path, max_examples=100
    ).collect()
    assert len(predictions) == len(rows)
    assert fmean(row.predicted == row.sentiment for row in predictions) > 0.95


def test_fit_preserves_input_partition_count(spark, corpus_dir):
    labeled_df = features.build_hashed_reviews(
        Tables(spark, corpus_dir), BIGRAM_FEATURES
    ).where("sentiment != 'Unknown'")
    model = TrainingSet.balanced(labeled_df.repartition(3), BIGRAM_FEATURES).fit(
        LogisticRegression(maxIter=1)
    )
    assert model.classifier.summary.predictions.rdd.getNumPartitions() == 3


def test_holdout_reviews_do_not_leak_into_training(spark, corpus_dir, tables):
    before = collect_by_key(holdout.naive_bayes_holdout(spark, corpus_dir), "row_id")
    holdout_ids = {key for key, row in before.items() if row["split_name"] != "train"}
    corrupted_fields = {"review_text": "I love the cable", "overall": 1.0}
    tables.write(
        "training_reviews",
        [
            row | corrupted_fields if row["row_id"] in holdout_ids else row
            for row in corpus.reviews()
        ],
    )
    after = collect_by_key(holdout.naive_bayes_holdout(spark, tables.path), "row_id")
    assert all(
        after[key] == pytest.approx(before[key]) for key in before.keys() - holdout_ids
    )


def test_metrics_match_mllib(spark):
    pairs = (
        np.random.default_rng(1)
        .choice(3, size=(300, 2), p=[0.6, 0.3, 0.1])
        .astype(float)
        .tolist()
    )
    df = spark.createDataFrame([*pairs, (0.0, 7.0)], "label double, prediction double")
    actual = (
        compute_metrics(df, "label", "prediction", [0.0, 1.0, 2.0])
        .select(*METRICS)
        .first()
    )
    metric_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    assert list(actual) == pytest.approx(
        [
            MulticlassClassificationEvaluator(metricName=n).evaluate(df)
            for n in metric_names
        ]
    )


def test_retrained_model_scores_stored_reviews(spark, corpus_dir, tmp_path):
    scores = collect_by_key(
        scoring.retrain_and_score_store(spark, corpus_dir, store=str(tmp_path)),
        "review_id",
    )

    scored_reviews = {
        row["row_id"]: row | scores[row["row_id"]]
        for row in corpus.reviews(200, seed=2)
    }
    labeled_reviews = [row for row in scored_reviews.values() if "written_as" in row]
    assert (
        fmean(
            row["predicted_sentiment"] == row["written_as"].lower()
            for row in labeled_reviews
        )
        > 0.95
    )
    empty_text_scores = [
        (row["predicted_sentiment"], row["probability"])
        for row in scored_reviews.values()
        if not row["review_text"]
    ]
    assert empty_text_scores == [(None, None), ("unknown", None)]
    stored_df = (
        Tables(spark, corpus_dir)
        .stored_reviews(str(tmp_path))
        .select("review_id", "predicted_sentiment")
    )
    assert dict(stored_df.collect()) == {
        key: row["predicted_sentiment"] for key, row in scored_reviews.items()
    }


def test_exported_splits_include_all_row_copies_with_vectors_and_exclude_text(
    spark, corpus_dir, tmp_path
):
    rows = collect_by_key(
        features.export_training_splits(spark, corpus_dir, output=str(tmp_path)),
        "row_id",
    )
    expected_vectors = {key: {} for key in SENTIMENT_BY_ROW_ID}
    for entry in run_sql(corpus_dir, features_sql.UNIGRAM_TFIDF):
        expected_vectors.get(entry["row_id"], {})[entry["bucket"]] = entry["tfidf"]

    json_records = [
        json.loads(line)
        for path in tmp_path.rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    csv_records = [
        record
        for path in tmp_path.rglob("*.csv")
        for record in pyarrow.csv.read_csv(path).to_pylist()
    ]
    csv_records = [
        record | {"tfidf": json.loads(record["tfidf"])} for record in csv_records
    ]

    assert rows.keys() == SENTIMENT_BY_ROW_ID.keys()
    assert len(csv_records) / (len(json_records) + len(csv_records)) == pytest.approx(
        0.1, abs=0.03
    )
    for count_column, records in (
        ("json_copies", json_records),
        ("csv_copies", csv_records),
    ):
        assert sorted(record["row_id"] for record in records) == sorted(
            k for k in rows for _ in range(rows[k][count_column])
        )
    for record in (*json_records, *csv_records):
        assert list(record) == [
            "row_id",
            "class_index",
            "polarity",
            "review_len",
            "word_count",
            "tfidf",
            "split_name",
        ]
        vector = record["tfidf"]
        assert dict(zip(vector["indices"], vector["values"])) == pytest.approx(
            expected_vectors[record["row_id"]]
        )


def test_compacting_training_data_does_not_change_random_forest(
    spark, corpus_dir, tmp_path
):
    labeled_df = features.build_hashed_reviews(
        Tables(spark, corpus_dir), BIGRAM_FEATURES
    ).where("sentiment != 'Unknown'")
    train_df = materialize(
        labeled_df.selectExpr("*", "1 AS copies").repartition(7, labeled_df.row_id % 5)
    )

    def fit_and_describe_forest(counts_df) -> list[str]:
        forest = TrainingSet(counts_df, BIGRAM_FEATURES, "copies").fit(
            classifiers.random_forest(), max_examples=500
        )
        return forest.classifier.toDebugString.splitlines()[1:]

    assert fit_and_describe_forest(
        compact_to_table(train_df, str(tmp_path / "counts"))
    ) == fit_and_describe_forest(train_df)
