"""Jobs for batch scoring reviews and updating stored scores.

Jobs that modify the store write to ``store``. If it does not exist yet, it is initialized from the
``review_store`` table, which is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, count, count_if, get, lit, lower

from starsift.functions.arrays import argmax
from starsift.functions.labels import CLASSES, UNRATED, class_number, rating_class
from starsift.functions.text import tokenize
from starsift.operators import classifiers, merging
from starsift.operators.classifiers import TrainingSet
from starsift.operators.features import BIGRAM_FEATURES, BIGRAMS
from starsift.operators.preparation import TextPreprocessor
from starsift.operators.sampling import union_all
from starsift.operators.scoring import Scorer, prediction_columns
from starsift.plans.common import log, save_table, training_reviews
from starsift.plans.features import build_hashed_reviews
from starsift.plans.training import every_rated_review_once, train_unigram_model
from starsift.schema import SCORE_COLUMNS
from starsift.session import run_concurrently, rebalance_scan
from starsift.sources.folders import Folder
from starsift.sources.models import load_scorer, save_model
from starsift.sources.store import ReviewStore
from starsift.sources.tables import Tables

# Margins within this tolerance count as tied, since rounding error alone can change their order.
TIED_MARGINS = 1e-6


def _texts_to_reviews(spark: SparkSession, texts: Sequence[str], key: str) -> DataFrame:
    """Convert ``texts`` to a DataFrame of unrated reviews with zero-based IDs."""
    rows = [(index, text, None, None) for index, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, f"{key} bigint, review_text string, summary string, overall double"
    )


def _load_scoring_input(
    tables: Tables, texts: Sequence[str], store: str | None
) -> DataFrame:
    df = (
        _texts_to_reviews(tables.spark, texts, "review_id")
        if texts
        else rebalance_scan(tables.stored_reviews(store))
    )
    return df.select("review_id", "review_text", "summary")


def check_predictions_match(
    scorer: Scorer, reviews: DataFrame, predicted: DataFrame
) -> None:
    """Raise if a reloaded model's labels for raw ``reviews`` differ from the training job's ``predicted`` labels."""
    margins_df = scorer.measure(reviews, scorer.model.margins()).select(
        "row_id", "margins"
    )
    margin_gap = array_max("margins") - get(
        "margins", class_number(col("predicted"), CLASSES)
    )
    joined_df = margins_df.join(predicted.select("row_id", "predicted"), "row_id")
    if mismatch_count := joined_df.agg(count_if(margin_gap > TIED_MARGINS)).first()[0]:
        raise RuntimeError(
            f"The reloaded model predicts differently for {mismatch_count} training reviews"
        )


def score_reviews(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score each training review and write its sentiment, probability and polarity."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model)
    reviews_df = training_reviews(tables).select("row_id", *scorer.text_columns)
    return save_table(
        scorer.score(reviews_df).drop(*scorer.text_columns), output, "scores"
    )


def prepare_serving_features(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    texts: Sequence[str] = (),
    polarity: bool = True,
    model: str | None = None,
) -> DataFrame:
    """Build features for the deployed model (or ``model``) from stored reviews, or from ``texts`` if provided."""
    tables = Tables(spark, data_dir)
    return (
        tables.scorer(model, polarity)
        .prepare(_load_scoring_input(tables, texts, store))
        .drop("review_text", "summary")
    )


def check_saved_model(
    spark: SparkSession,
    data_dir: str,
    texts: Sequence[str] = (),
    model: str | None = None,
) -> DataFrame:
    """Return class probabilities and rating-derived labels for the training reviews, or for ``texts``.

    The deployed model receives lemmas of uncleaned text. An explicit ``model`` uses its training-time preprocessing.
    """
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model, polarity=False) if model else None
    margins = (scorer.model if scorer else tables.serving_model()).margins()
    reviews_df = (
        _texts_to_reviews(spark, texts, "row_id") if texts else training_reviews(tables)
    )
    if scorer:
        margins_df = scorer.measure(reviews_df, margins)
    else:
        margins_df = TextPreprocessor(lemma_forms=tables.lemma_forms).add(
            reviews_df, tokenize(col("review_text")), margins
        )
    expected = rating_class(col("overall"))
    prediction = argmax(col("margins"))
    return margins_df.select(
        "row_id",
        expected.alias("expected_label"),
        prediction.alias("prediction"),
        *prediction_columns(col("margins")),
    )


def _build_default_scorers(tables: Tables) -> dict[str, Scorer]:
    """Train, save and reload unigram and naive Bayes models, and return their scorers with the deployed one."""
    folder = Folder.scratch(tables.spark, "models")

    def train_naive_bayes(path: str) -> DataFrame:
        training_set = every_rated_review_once(tables)
        fitted_model = training_set.fit(classifiers.naive_bayes())
        save_model(fitted_model, Folder(tables.spark, path), tables.preparer)
        return fitted_model.predict(
            training_set.examples.select("row_id", BIGRAMS.counts)
        )

    jobs = {
        "unigram": partial(train_unigram_model, tables.spark, tables.data_dir),
        "naive_bayes": train_naive_bayes,
    }

    def train_scorer(name: str) -> Scorer:
        predictions_df = jobs[name]((folder / name).path)
        scorer = load_scorer(folder / name)
        check_predictions_match(scorer, training_reviews(tables), predictions_df)
        return scorer

    return {
        "serving": tables.scorer(polarity=False),
        **dict(zip(jobs, run_concurrently(tables.spark, train_scorer, jobs))),
    }


def score_with_chosen_model(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = (),
    texts: Sequence[str] = (),
    store: str | None = None,
) -> DataFrame:
    """Return each model's predicted label and class probabilities for the stored reviews, or for ``texts``.

    ``models`` lists model paths, and each model applies its training-time preprocessing. If omitted, the deployed
    model is compared with newly trained and saved unigram and naive Bayes models.
    """
    tables = Tables(spark, data_dir)
    scorers = {
        path: tables.scorer(path, polarity=False) for path in models
    } or _build_default_scorers(tables)
    reviews_df = _load_scoring_input(tables, texts, store)
    margin_dfs = (
        scorer.measure(reviews_df, scorer.model.margins()).select(
            "review_id", lit(name).alias("model"), "margins"
        )
        for name, scorer in scorers.items()
    )
    return union_all(margin_dfs).select(
        "review_id", "model", *prediction_columns(col("margins"))
    )


def merge_updates(updates_df: DataFrame, target: ReviewStore) -> None:
    """Merge the latest score update for each review into the store."""
    stored_ids_df = target.read().select("review_id")
    latest_df = target.set_scores(merging.get_latest_updates(updates_df.distinct()))
    unmatched_count = (
        latest_df.join(stored_ids_df, "review_id", "left_anti")
        .agg(F.sum("updates_seen"))
        .first()[0]
    )
    log.info("Updates that match no review: %d", unmatched_count or 0)


def apply_score_updates(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge pending score updates into the store, keeping the most recently issued update per review."""
    tables = Tables(spark, data_dir)
    target = tables.started_store(store)
    merge_updates(tables.read("score_updates"), target)
    return target.read().select(
        "review_id", "asin", "review_text", *SCORE_COLUMNS, "update_id"
    )


def backfill(target: ReviewStore, scorer: Scorer) -> DataFrame:
    """Compute, store and return scores for unscored reviews that have text."""
    reviews_df = target.read()
    unscored_df = rebalance_scan(
        merging.filter_unscored(reviews_df).select("review_id", *scorer.text_columns),
        like=reviews_df,
    )
    return target.set_scores(
        scorer.score(unscored_df).select("review_id", *SCORE_COLUMNS)
    )


def backfill_unscored_reviews(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Backfill scores missing after a bulk load or crash, leaving all other reviews unchanged."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model)
    target = tables.started_store(store)
    existing_df = target.read().select(
        "review_id", *SCORE_COLUMNS, lit(False).alias("backfilled")
    )
    return merging.overwrite_scores(
        existing_df, backfill(target, scorer).withColumn("backfilled", lit(True))
    )


def rescore_store_changes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Rescore all stored reviews with the current model and count transitions between old and new labels."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model)
    target, reviews_df = tables.store_to_change(store)
    with_old_label_df = rebalance_scan(reviews_df).withColumn(
        "old_sentiment", lower("predicted_sentiment")
    )
    rescored_df = target.replace(
        scorer.score(with_old_label_df).select(*with_old_label_df.columns)
    )
    return rescored_df.groupBy(
        "old_sentiment", col("predicted_sentiment").alias("new_sentiment")
    ).agg(count("*").alias("reviews"), avg("polarity").alias("mean_new_polarity"))


def retrain_and_score_store(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Train, save and reload a new model, then rescore the store using its training-time preprocessing."""
    tables = Tables(spark, data_dir)
    rated_df = build_hashed_reviews(tables, BIGRAM_FEATURES).where(
        col("sentiment") != UNRATED
    )
    fitted_model = TrainingSet.balanced(rated_df, BIGRAM_FEATURES).fit(
        classifiers.logistic_regression()
    )
    folder = Folder.given_or_scratch(spark, model, "model")
    save_model(fitted_model, folder, tables.preparer)
    scorer = load_scorer(folder)
    check_predictions_match(
        scorer, training_reviews(tables), fitted_model.predict(rated_df)
    )

    target, reviews_df = tables.store_to_change(store)
    return target.replace(scorer.score(rebalance_scan(reviews_df))).select(
        "review_id", "predicted_sentiment", "probability"
    )
