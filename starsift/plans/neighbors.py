"""Similarity and nearest-neighbor search jobs over the bigram TF-IDF vectors of training reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when

from starsift.functions.labels import CLASSES, UNRATED, class_name
from starsift.operators import neighbors, sampling
from starsift.operators.evaluation import compute_metrics
from starsift.operators.features import BIGRAM_FEATURES, BIGRAMS
from starsift.plans.common import log_summary
from starsift.plans.features import build_hashed_reviews
from starsift.sources.tables import Tables


def _build_bigram_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return BIGRAM_FEATURES.vectorize(
        build_hashed_reviews(Tables(spark, data_dir), BIGRAM_FEATURES)
    )


def similar_review_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 10.0
) -> DataFrame:
    """Return all review pairs that share a term and whose distance is below ``threshold``."""
    return neighbors.similar_pairs(
        _build_bigram_vectors(spark, data_dir), BIGRAMS.tfidf, threshold
    )


def first_review_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each review to the first with identical terms. Unlike listing duplicate pairs, this scales linearly."""
    return neighbors.first_copies(
        build_hashed_reviews(Tables(spark, data_dir), BIGRAM_FEATURES), BIGRAMS.counts
    )


def nearest_rated_reviews(
    spark: SparkSession, data_dir: str, count: int = neighbors.NEIGHBORS
) -> DataFrame:
    """Return the nearest rated neighbors of each unrated review."""
    vectors_df = _build_bigram_vectors(spark, data_dir)
    is_unrated = col("sentiment") == UNRATED
    neighbors_df = neighbors.nearest(
        vectors_df.where(is_unrated),
        vectors_df.where(~is_unrated),
        BIGRAMS.tfidf,
        count,
    )
    return neighbors_df.select(
        "row_id", posexplode("neighbors").alias("position", "neighbor")
    ).select(
        "row_id",
        (col("position") + 1).alias("place"),
        "neighbor.neighbor_id",
        "neighbor.distance",
    )


def knn_holdout(
    spark: SparkSession,
    data_dir: str,
    count: int = neighbors.NEIGHBORS,
    majority: bool = False,
) -> DataFrame:
    """Classify validation reviews by median or ``majority`` vote of their nearest training neighbors."""
    vectors_df = _build_bigram_vectors(spark, data_dir)
    class_sizes = sampling.class_sizes(vectors_df)
    rated_df = sampling.with_split(vectors_df.where(col("sentiment") != UNRATED))
    is_validation = col("split_name") == "validation"
    train_df = rated_df.where(col("split_name") == "train").withColumn(
        "vote", sampling.class_index(class_sizes)
    )
    neighbors_df = neighbors.nearest(
        rated_df.where(is_validation), train_df, BIGRAMS.tfidf, count, carry=["vote"]
    )

    vote = (neighbors.majority_vote if majority else neighbors.median_vote)(
        col("neighbors.vote")
    )
    predictions_df = rated_df.join(neighbors_df, "row_id", "left").select(
        "row_id",
        "sentiment",
        "split_name",
        col("neighbors.neighbor_id").alias("neighbor_ids"),
        when(vote.isNotNull(), class_name(vote, list(class_sizes))).alias("predicted"),
    )
    log_summary(
        "Validation",
        compute_metrics(
            predictions_df.where(is_validation), "sentiment", "predicted", CLASSES
        ),
    )
    return predictions_df
