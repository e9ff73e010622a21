"""Score updates and inserts for stored reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, row_number, struct, when

from starsift.schema import SCORE_COLUMNS

# Columns set by a score update: the scores, the ID of the update they came from, and the update count.
SCORE_STATE_COLUMNS = (*SCORE_COLUMNS, "update_id", "updates_seen")


def overwrite_scores(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Update matching reviews with the columns of ``scores``, which must have at most one row per review.

    The join key is unique on both sides, so the join cannot be skewed.
    """
    update_cols = [name for name in scores.columns if name != "review_id"]
    joined_df = reviews.join(
        scores.select("review_id", struct(*update_cols).alias("new")),
        "review_id",
        "left",
    )
    update_exprs = {
        c: when(col("new").isNotNull(), col("new")[c]).otherwise(col(c))
        for c in update_cols
    }
    return joined_df.withColumns(update_exprs).drop("new")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the scores with the highest ``update_id`` for each review, and its update count as ``updates_seen``."""
    return updates.groupBy("review_id").agg(
        *[max_by(name, "update_id").alias(name) for name in SCORE_COLUMNS],
        F.max("update_id").alias("update_id"),
        count("*").alias("updates_seen"),
    )


def filter_unscored(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have text but no prediction."""
    return reviews.where(
        col("predicted_sentiment").isNull() & col("review_text").isNotNull()
    )


def filter_new_reviews(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows to insert: all rows without a ``given_id``, plus the first row for each ID not yet stored."""
    # Each task shuffles only its first row per ID, so a heavily duplicated ID does not cause skew.
    row_num = row_number().over(Window.partitionBy("review_id").orderBy("line_id"))
    deduped_df = (
        df.where(col("given_id").isNotNull())
        .withColumn("claim", row_num)
        .where("claim = 1")
        .drop("claim")
    )
    new_df = deduped_df.join(existing_df.select("review_id"), "review_id", "left_anti")
    return new_df.unionByName(df.where(col("given_id").isNull()))
