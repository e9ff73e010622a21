"""Context-aware jobs that learn lemmas from ``annotated_reviews`` and an opinion lexicon from ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.labels import UNRATED
from starsift.functions.text import clean_text
from starsift.operators import classifiers, opinions, sampling
from starsift.operators.classifiers import TrainingSet
from starsift.operators.features import BIGRAM_FEATURES, BIGRAMS
from starsift.operators.preparation import (
    LEMMAS,
    TAGGED_WORDS,
    TextPreprocessor,
    with_labels,
)
from starsift.operators.word_classes import Tagger
from starsift.plans.common import training_reviews
from starsift.plans.scoring import check_predictions_match
from starsift.session import materialize, run_concurrently, rebalance_scan
from starsift.sources.folders import Folder
from starsift.sources.models import load_scorer, save_model
from starsift.sources.tables import Tables


def _fit_preprocessor(tables: Tables) -> TextPreprocessor:
    return TextPreprocessor(
        tables.stop_words, tagger=Tagger.learn(tables.read("annotated_reviews"))
    )


def _materialize_senses(
    labelled: DataFrame, preprocessor: TextPreprocessor
) -> DataFrame:
    return materialize(
        opinions.with_senses(labelled, preprocessor).select(
            "row_id", "sentiment", "senses", "degrees"
        )
    )


def contextual_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens, excluding stop words, with context-aware part-of-speech tags and lemmas."""
    tables = Tables(spark, data_dir)
    labelled = with_labels(training_reviews(tables))
    tagged = _fit_preprocessor(tables).add(
        labelled, clean_text(col("combined_text")), TAGGED_WORDS, LEMMAS
    )
    return tagged.select("row_id", "tokens", "word_classes", "lemmas")


def contextual_polarity(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Return each review's polarity and contributing opinions, using word senses, degree modifiers and negation.

    Each fold is scored with a lexicon trained on the other folds to prevent label leakage.
    """
    tables = Tables(spark, data_dir)
    reviews = sampling.with_fold(
        _materialize_senses(
            with_labels(training_reviews(tables)), _fit_preprocessor(tables)
        ),
        folds,
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return opinions.with_opinions(
            reviews.where(is_held_out),
            opinions.learn_lexicon(reviews.where(~is_held_out)),
        )

    scored = sampling.union_all(
        run_concurrently(spark, score_fold, range(1, folds + 1))
    )
    return scored.select("row_id", "polarity", "opinions")


def contextual_train_and_score(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Train on context-aware lemmas, save all artifacts to ``model``, and score the store with the reloaded model.

    Any job that takes a ``model`` can load these artifacts, and will then use their lexicon to compute polarity.
    """
    tables = Tables(spark, data_dir)
    preprocessor = _fit_preprocessor(tables)
    rated = with_labels(training_reviews(tables)).where(col("sentiment") != UNRATED)
    term_counts = preprocessor.add(
        rated, clean_text(col("combined_text")), BIGRAMS.term_counts()
    )
    term_counts = materialize(term_counts.select("row_id", "sentiment", BIGRAMS.counts))
    classifier = TrainingSet.balanced(term_counts, BIGRAM_FEATURES).fit(
        classifiers.logistic_regression()
    )

    folder = Folder.given_or_scratch(spark, model, "model")
    save_model(
        classifier,
        folder,
        preprocessor,
        opinions.learn_lexicon(_materialize_senses(rated, preprocessor)),
    )
    scorer = load_scorer(folder)
    check_predictions_match(scorer, rated, classifier.predict(term_counts))

    target, reviews = tables.store_to_change(store)
    scored = scorer.score(rebalance_scan(reviews), measures=[LEMMAS])
    return target.replace(scored).select(
        "review_id", "lemmas", "predicted_sentiment", "probability", "polarity"
    )
