"""Jobs that evaluate classifiers on held-out reviews.

Each job splits the rated reviews first, then balances the training set and fits every stage, including IDF, on that
set only. It logs validation and test metrics, and returns a prediction for every rated review.
Tree models are limited to approximately ``max_examples`` training rows.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.labels import CLASSES, UNRATED
from starsift.operators import classifiers
from starsift.operators.classifiers import MAX_TREE_EXAMPLES, TrainingSet
from starsift.operators.evaluation import compute_metrics
from starsift.operators.features import BIGRAM_FEATURES, COMBINED_FEATURES, FeatureSet
from starsift.operators.sampling import with_split
from starsift.plans.common import log_summary
from starsift.plans.features import build_hashed_reviews
from starsift.sources.tables import Tables


def _predict_holdout(
    tables: Tables,
    estimator: Estimator,
    features: FeatureSet = BIGRAM_FEATURES,
    max_examples: int | None = None,
) -> DataFrame:
    rated = with_split(
        build_hashed_reviews(tables, features).where(col("sentiment") != UNRATED)
    )
    is_train = col("split_name") == "train"
    predictions = (
        TrainingSet.balanced(rated.where(is_train), features)
        .fit(estimator, max_examples)
        .predict(rated)
    )
    log_summary(
        "Held out",
        compute_metrics(
            predictions.where(~is_train),
            "sentiment",
            "predicted",
            CLASSES,
            by=["split_name"],
        ),
    )
    return predictions.drop(*features.inputs)


def logistic_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout evaluation for the production estimator, logistic regression on lemma bigrams."""
    return _predict_holdout(Tables(spark, data_dir), classifiers.logistic_regression())


def naive_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout evaluation for multinomial naive Bayes."""
    return _predict_holdout(Tables(spark, data_dir), classifiers.naive_bayes())


def decision_tree_holdout(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_TREE_EXAMPLES
) -> DataFrame:
    """Run holdout evaluation for a shallow decision tree."""
    return _predict_holdout(
        Tables(spark, data_dir), classifiers.decision_tree(), max_examples=max_examples
    )


def random_forest_holdout(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_TREE_EXAMPLES
) -> DataFrame:
    """Run holdout evaluation for a random forest."""
    return _predict_holdout(
        Tables(spark, data_dir), classifiers.random_forest(), max_examples=max_examples
    )


def linear_svm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout evaluation for a one-vs-rest linear SVM."""
    return _predict_holdout(Tables(spark, data_dir), classifiers.linear_svm())


def boosted_trees_holdout(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_TREE_EXAMPLES
) -> DataFrame:
    """Run holdout evaluation for one-vs-rest gradient-boosted trees."""
    return _predict_holdout(
        Tables(spark, data_dir), classifiers.boosted_trees(), max_examples=max_examples
    )


def combined_features_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout evaluation for logistic regression on combined unigram, bigram, polarity and length features."""
    return _predict_holdout(
        Tables(spark, data_dir), classifiers.logistic_regression(), COMBINED_FEATURES
    )
