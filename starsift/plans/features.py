"""Jobs that compute features and term statistics from the training reviews."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json

from starsift.functions.labels import UNRATED
from starsift.operators import sampling, vocabulary
from starsift.operators.features import (
    BIGRAM_FEATURES,
    BIGRAMS,
    COMBINED_FEATURES,
    UNIGRAM_FEATURES,
    UNIGRAMS,
    FeatureSet,
    explode_vectors,
    with_scaled_features,
)
from starsift.operators.preparation import (
    LEMMA_COUNT,
    LEMMAS,
    TEXT_STATS,
    lemma_ngrams,
    with_labels,
    word_polarity,
)
from starsift.plans.common import save_table, load_training_lemmas
from starsift.session import materialize
from starsift.sources.exports import export_csv, export_json, with_vector_struct
from starsift.sources.folders import Folder
from starsift.sources.tables import Tables


def build_hashed_reviews(
    tables: Tables,
    features: FeatureSet,
    *keep_cols: str,
    reviews: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return the ID, label and feature inputs of each training review, materialized by ``store``.

    Text is preprocessed once here, so training, prediction and evaluation can reuse the same narrow DataFrame.
    """
    columns = ["row_id", "sentiment", *features.inputs, *keep_cols]
    measures = [space.term_counts() for space in features.spaces]
    measures += [
        measure
        for measure in (TEXT_STATS, LEMMA_COUNT)
        if measure.columns.keys() & columns
    ]
    if "polarity" in columns:
        measures.append(word_polarity(tables.polarity_words))
    return store(
        load_training_lemmas(tables, *measures, reviews=reviews).select(*columns)
    )


def hashed_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each review's lemma bigrams per hash bucket, using 5,000 buckets."""
    hashed = PipelineModel(BIGRAMS.hashing()).transform(
        load_training_lemmas(Tables(spark, data_dir), LEMMAS)
    )
    entries = explode_vectors(hashed, ["row_id"], "bucket", term_count=BIGRAMS.counts)
    return entries.withColumn("term_count", col("term_count").cast("int"))


def fit_bigram_idf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the inverse document frequency of every bigram bucket."""
    doc_freqs = BIGRAMS.document_frequencies(
        load_training_lemmas(Tables(spark, data_dir), BIGRAMS.term_counts())
    )
    buckets = np.arange(BIGRAMS.buckets, dtype=np.int32)
    weights = pa.table(
        {"bucket": buckets, "doc_freq": doc_freqs.per_bucket, "idf": doc_freqs.idf}
    )
    return save_table(spark.createDataFrame(weights), output, "idf")


def bigram_tfidf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each review's ID, class index and bigram TF-IDF vector, and return the exploded vector entries."""
    hashed = build_hashed_reviews(Tables(spark, data_dir), BIGRAM_FEATURES)
    class_index = sampling.class_index(sampling.class_sizes(hashed)).alias(
        "class_index"
    )
    df = BIGRAM_FEATURES.vectorize(hashed).select(
        "row_id", class_index, col(BIGRAMS.tfidf).alias("vector")
    )
    entries = explode_vectors(
        save_table(df, output, "features"),
        ["row_id", "class_index"],
        "bucket",
        tfidf="vector",
    )
    return entries.select("row_id", "bucket", "class_index", "tfidf")


def unigram_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's lemma unigram counts and TF-IDF weights, using 10,000 hash buckets."""
    vectorized = UNIGRAM_FEATURES.vectorize(
        build_hashed_reviews(Tables(spark, data_dir), UNIGRAM_FEATURES)
    )
    entries = explode_vectors(
        vectorized,
        ["row_id"],
        "bucket",
        term_count=UNIGRAMS.counts,
        tfidf=UNIGRAMS.tfidf,
    )
    return entries.withColumn("term_count", col("term_count").cast("int"))


def combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each review's unigram, bigram, polarity and length features. Return non-zero entries, raw and scaled."""
    assembled = COMBINED_FEATURES.vectorize(
        build_hashed_reviews(Tables(spark, data_dir), COMBINED_FEATURES)
    )
    scaled = with_scaled_features(assembled, COMBINED_FEATURES.vector, "scaled")
    entries = explode_vectors(
        scaled,
        ["row_id"],
        "feature",
        raw_value=COMBINED_FEATURES.vector,
        scaled_value="scaled",
    )
    return entries.where(col("raw_value") != 0)


def select_frequent_terms(
    spark: SparkSession, data_dir: str, min_reviews: int = 5, size: int = 5_000
) -> DataFrame:
    """Build a vocabulary of the most frequent lemma unigrams and bigrams."""
    counts = load_training_lemmas(
        Tables(spark, data_dir),
        vocabulary.term_frequencies(UNIGRAMS.length, BIGRAMS.length),
    )
    return vocabulary.frequent_terms(counts, min_reviews, size)


def top_bigrams_by_class(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the unhashed lemma bigrams with the highest total TF-IDF in each class."""
    tables = Tables(spark, data_dir)
    term_counts = load_training_lemmas(
        tables, vocabulary.term_frequencies(BIGRAMS.length)
    )
    top_terms = vocabulary.top_terms_by_class(
        term_counts, tables.read("training_reviews").count(), count
    )
    return top_terms.select(
        "sentiment",
        "place",
        col("term").alias("bigram"),
        "occurrences",
        "doc_freq",
        "weight",
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigrams and bigrams per hash bucket to check whether there are enough buckets."""
    spaces = [UNIGRAMS, BIGRAMS]
    measures = [lemma_ngrams(space.length, space.name) for space in spaces]
    return vocabulary.estimate_bucket_load(
        load_training_lemmas(Tables(spark, data_dir), *measures), spaces
    )


def export_training_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export class-balanced features without text or identifying data: train and validation as JSON, test as CSV.

    Returns each rated review's scalar features and its record count in each file format.
    """
    tables = Tables(spark, data_dir)
    scalar_cols = ["polarity", "review_len", "word_count"]
    hashed = build_hashed_reviews(tables, UNIGRAM_FEATURES, *scalar_cols)
    class_sizes = sampling.class_sizes(with_labels(tables.read("training_reviews")))
    rated = (
        UNIGRAM_FEATURES.vectorize(hashed)
        .where(col("sentiment") != UNRATED)
        .withColumns(
            {
                "class_index": sampling.class_index(class_sizes),
                "tfidf": col(UNIGRAMS.tfidf),
            }
        )
    )
    output_cols = ["row_id", "class_index", *scalar_cols]
    oversampled = sampling.oversample(
        with_vector_struct(rated, "tfidf", UNIGRAMS.buckets), class_sizes
    ).select(
        *output_cols,
        "tfidf",
        sampling.split_name(col("row_id"), col("copy_no")).alias("split_name"),
    )

    folder = Folder.given_or_scratch(spark, output, "splits")
    is_test = col("split_name") == "test"
    exports = {
        "json_copies": export_json(
            oversampled.where(~is_test), folder / "train_validation"
        ),
        "csv_copies": export_csv(
            oversampled.where(is_test).withColumn("tfidf", to_json("tfidf")),
            folder / "test",
        ),
    }
    result = rated.select(*output_cols)
    for count_col, records in exports.items():
        record_counts = records.groupBy("row_id").agg(
            F.count("*").cast("int").alias(count_col)
        )
        result = result.join(record_counts, "row_id", "left")
    return result.fillna(0, subset=list(exports))
