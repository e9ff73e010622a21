"""Jobs that preprocess and profile the text of the training reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, size

from starsift.functions.dates import date_parts
from starsift.functions.text import clean_text
from starsift.operators import preparation, spelling
from starsift.operators.preparation import (
    LEMMA_COUNT,
    LEMMAS,
    PROCESSED_TEXT,
    TEXT_STATS,
)
from starsift.plans.common import (
    load_training_lemmas,
    training_reviews,
    load_training_words,
)
from starsift.sources.tables import Tables


def _load_without_stop_words(tables: Tables) -> DataFrame:
    labelled = preparation.with_labels(training_reviews(tables))
    return preparation.filter_stop_words(
        labelled, clean_text(col("combined_text")), tables.stop_words
    )


def label_reviews(spark: SparkSession, data_dir: str, separator: str = "") -> DataFrame:
    """Derive each review's training label from its star rating, and concatenate its body and summary."""
    reviews = Tables(spark, data_dir).read("training_reviews")
    return preparation.with_labels(reviews, separator).select(
        "row_id", "combined_text", "sentiment"
    )


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review body and remove markup, punctuation, newlines and words containing digits."""
    reviews = training_reviews(Tables(spark, data_dir))
    return reviews.select(
        "row_id", clean_text(col("review_text")).alias("cleaned_text")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each cleaned review body and count how many were removed."""
    tables = Tables(spark, data_dir)
    cleaned_text = clean_text(col("review_text"))
    reviews = preparation.filter_stop_words(
        training_reviews(tables), cleaned_text, tables.stop_words
    )
    return reviews.select("row_id", "processed_text", "removed")


def lemmatize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens and lemmas, with a count of each."""
    return preparation.with_tokens(
        load_training_lemmas(Tables(spark, data_dir), PROCESSED_TEXT, LEMMAS)
    ).select(
        "row_id",
        "tokens",
        "lemmas",
        size("tokens").alias("words_count"),
        size("lemmas").alias("lemmatized_count"),
    )


def review_bigrams(spark: SparkSession, data_dir: str, length: int = 2) -> DataFrame:
    """Return each review's lemma n-grams, which the classifier uses as input terms."""
    ngrams = load_training_lemmas(
        Tables(spark, data_dir), preparation.lemma_ngrams(length, "bigrams")
    )
    return ngrams.select("row_id", "bigrams")


def review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's mean word polarity, with simple negation handling, and its lexicon match count."""
    tables = Tables(spark, data_dir)
    scored = load_training_words(
        tables, preparation.word_polarity(tables.polarity_words)
    )
    return scored.select("row_id", "matches", "polarity")


def review_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and word count of each preprocessed text."""
    return _load_without_stop_words(Tables(spark, data_dir)).select(
        "row_id", "review_len", "word_count"
    )


def review_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review's date string into month, day and year."""
    date_columns = date_parts(col("review_time"))
    return (
        Tables(spark, data_dir)
        .read("training_reviews")
        .withColumns(date_columns)
        .select("row_id", *date_columns)
    )


def misspelled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words in each review that are in neither the dictionary nor the domain vocabulary."""
    tables = Tables(spark, data_dir)
    spellchecked = spelling.with_misspellings(
        load_training_words(tables, spelling.unknown_words(tables.dictionary))
    )
    return spellchecked.select("row_id", "misspelled", "misspelled_count")


def misspelling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank out-of-vocabulary words by document frequency to identify gaps in the domain vocabulary."""
    tables = Tables(spark, data_dir)
    return spelling.misspelling_totals(
        load_training_words(tables, spelling.unknown_words(tables.dictionary))
    )


def lemma_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that still have lemmas after preprocessing, as a data quality check."""
    return preparation.lemma_coverage(
        load_training_lemmas(Tables(spark, data_dir), LEMMA_COUNT)
    )


def empty_lemma_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that have no lemmas after preprocessing, with their raw text."""
    preprocessed = load_training_lemmas(
        Tables(spark, data_dir), PROCESSED_TEXT, LEMMA_COUNT
    )
    empty_reviews = preparation.with_tokens(preparation.without_lemmas(preprocessed))
    return empty_reviews.select(
        "row_id", "reviewer_id", "review_text", "summary", "tokens"
    )


def complete_reviews_by_class(
    spark: SparkSession, data_dir: str, sentiment: str | None = None
) -> DataFrame:
    """Return preprocessed, rated reviews with no missing values, optionally filtered to the ``sentiment`` class."""
    preprocessed = _load_without_stop_words(Tables(spark, data_dir))
    if sentiment:
        complete_reviews = preparation.split_complete_reviews_by_class(preprocessed)[
            sentiment
        ]
    else:
        complete_reviews = preparation.filter_complete_reviews(preprocessed)
    return complete_reviews.select(
        "row_id", "sentiment", "reviewer_id", "asin", "processed_text"
    )


def class_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the review count, text length and polarity of the training data by year and class."""
    tables = Tables(spark, data_dir)
    review_stats = load_training_words(
        tables, TEXT_STATS, preparation.word_polarity(tables.polarity_words)
    )
    mean_columns = [
        avg(name).alias(f"mean_{name}")
        for name in ("review_len", "word_count", "polarity")
    ]
    stats_with_dates = review_stats.withColumns(date_parts(col("review_time")))
    return stats_with_dates.groupBy("date_year", "sentiment").agg(
        count("*").alias("reviews"), *mean_columns
    )
