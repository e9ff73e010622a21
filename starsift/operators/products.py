"""Product-level reports.

Products are keyed by exact ``asin``; null and the empty string each count as one product. Every report
uses partial aggregation before the shuffle, so a hot key with a third of all reviews adds no extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    isnan,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from starsift.functions.dates import is_valid_epoch_seconds, utc_date
from starsift.functions.labels import sentiment_counts
from starsift.operators.ranking import with_row_number, top_n

GRAINS = ("day", "week", "month", "quarter", "year")


def _volume_sort_order() -> list[Column]:
    return [desc("total_reviews"), asc_nulls_first("asin")]


def _counts() -> list[Column]:
    return sentiment_counts(col("predicted_sentiment"))


def _mean_polarity() -> Column:
    return avg(when(~isnan("polarity"), col("polarity"))).alias("mean_polarity")


def product_counts(reviews: DataFrame) -> DataFrame:
    """Count the reviews per product as ``total_reviews``."""
    return reviews.groupBy("asin").agg(F.count("*").alias("total_reviews"))


def top_products(reviews: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products, ranked by review count."""
    return top_n(product_counts(reviews), _volume_sort_order(), count)


def named_product_counts(
    reviews: DataFrame, arrival_col: str, first_arrival_col: str
) -> DataFrame:
    """Count ``reviews`` per non-empty ``asin``, with the minimum of ``arrival_col`` as ``first_arrival_col``."""
    reviews_with_asin = reviews.where(col("asin") != "")
    return reviews_with_asin.groupBy("asin").agg(
        F.count("*").alias("reviews"), F.min(arrival_col).alias(first_arrival_col)
    )


def top_product_details(reviews: DataFrame, count: int) -> DataFrame:
    """Return the most reviewed products with sentiment counts and percentages rounded to one decimal place."""

    def percentage(label: str) -> Column:
        # Use integer arithmetic for exact half-up rounding.
        return expr(f"(2000 * {label} + total_reviews) div (2 * total_reviews)") / 10

    top_ranked = top_n(
        reviews.groupBy("asin").agg(*_counts()), _volume_sort_order(), count
    )
    return top_ranked.withColumns(
        {
            f"{name}_pct": percentage(name)
            for name in ("positive", "negative", "neutral")
        }
    )


def top_product_scorecard(reviews: DataFrame, count: int) -> DataFrame:
    """Return the most reviewed products with their share of all reviews, net sentiment and mean polarity."""
    top_ranked = top_n(
        reviews.groupBy("asin").agg(*_counts(), _mean_polarity()),
        _volume_sort_order(),
        count,
    )
    return top_ranked.select(
        "place",
        "asin",
        "total_reviews",
        (col("total_reviews") / reviews.agg(F.count("*")).scalar()).alias(
            "volume_share"
        ),
        ((col("positive") - col("negative")) / col("total_reviews")).alias("net_score"),
        "mean_polarity",
    )


def get_top_product_reviews(reviews: DataFrame, count: int) -> DataFrame:
    """Return all reviews of the most reviewed products, with the product's rank as ``product_place``.

    The ranking has at most ``count`` rows, so it is broadcast to avoid shuffling the reviews.
    """
    top_ranked = top_products(reviews, count).select(
        col("place").alias("product_place"), col("asin").alias("leader")
    )
    return reviews.join(
        broadcast(top_ranked), col("asin").eqNullSafe(col("leader"))
    ).drop("leader")


def sentiment_trend(reviews: DataFrame, grain: str) -> DataFrame:
    """Count sentiments per product and UTC calendar period, with the period's first day as ``<grain>_start``."""
    if grain not in GRAINS:
        raise ValueError(f"The grain must be one of {GRAINS}, not {grain!r}")
    review_date = utc_date(col("unix_review_time"))
    period_start = review_date if grain == "day" else trunc(review_date, grain)
    valid_reviews = reviews.where(is_valid_epoch_seconds(col("unix_review_time")))
    return valid_reviews.groupBy("asin", period_start.alias(f"{grain}_start")).agg(
        *_counts()
    )


def filter_recent_reviews(
    reviews: DataFrame, as_of: int, lookback_seconds: int
) -> DataFrame:
    """Keep reviews written between ``as_of - lookback_seconds`` and ``as_of``, inclusive."""
    return reviews.where(
        col("unix_review_time").between(as_of - lookback_seconds, as_of)
    )


def product_ranking(reviews: DataFrame, with_polarity: bool = False) -> DataFrame:
    """Return every product with its sentiment counts and its rank by review count as ``place``."""
    aggregates = [*_counts(), _mean_polarity()] if with_polarity else _counts()
    return with_row_number(
        reviews.groupBy("asin").agg(*aggregates), _volume_sort_order()
    )


def sentiment_histogram(reviews: DataFrame) -> DataFrame:
    """Return every product with an array of review counts per sentiment label, sorted by label."""
    per_label = reviews.groupBy("asin", col("predicted_sentiment").alias("sentiment"))
    return (
        per_label.agg(F.count("*").alias("reviews"))
        .groupBy("asin")
        .agg(
            F.sum("reviews").alias("total_reviews"),
            sort_array(collect_list(struct("sentiment", "reviews"))).alias(
                "sentiments"
            ),
        )
    )


def sentiment_shift(reviews: DataFrame, as_of: int, period_seconds: int) -> DataFrame:
    """Compare each product's negative review share in the ``period_seconds`` up to ``as_of`` with the prior period."""
    review_time = col("unix_review_time")
    is_recent = review_time > as_of - period_seconds
    is_negative = col("predicted_sentiment") == "negative"
    periods = {"earlier": ~is_recent, "recent": is_recent}
    counts = [
        count_if(in_period).alias(f"{name}_reviews")
        for name, in_period in periods.items()
    ]
    shares = [
        try_divide(count_if(in_period & is_negative), count_if(in_period)).alias(
            f"{name}_negative_share"
        )
        for name, in_period in periods.items()
    ]
    return (
        reviews.where(
            (review_time > as_of - 2 * period_seconds) & (review_time <= as_of)
        )
        .groupBy("asin")
        .agg(*counts, *shares)
        .withColumn(
            "shift", col("recent_negative_share") - col("earlier_negative_share")
        )
    )
