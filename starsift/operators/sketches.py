"""Approximate statistics for the review store, computed with fixed-size mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    inline,
    isnan,
    length,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from starsift.operators.products import product_counts

# The frequent-items sketch's error is at most 3.5 / counters as a fraction of the row count: 0.035% here.
TRACKED_PRODUCTS = 10_000
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def find_frequent_products(reviews: DataFrame, min_share: float) -> DataFrame:
    """Find products with at least ``min_share`` of the reviews that have a non-empty ``asin``.

    Runs in one pass without a group-by. There are no false negatives, and no product with less than half
    that share is reported.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = max(TRACKED_PRODUCTS, 10 * top_k)
    aggregated = reviews.where(col("asin") != "").agg(
        call_function("approx_top_k", col("asin"), lit(top_k), lit(max_tracked)).alias(
            "leaders"
        ),
        count("*").alias("rows"),
    )
    return (
        aggregated.select("rows", inline("leaders").alias("asin", "estimated_reviews"))
        .where(col("estimated_reviews") >= col("rows") * (0.75 * min_share))
        .drop("rows")
    )


def _approx_quantiles(
    df: DataFrame, measures: dict[str, Column], percentiles: Sequence[int]
) -> DataFrame:
    fractions = [percentile / 100 for percentile in percentiles]

    def build_quantile_agg(name: str, value: Column) -> Column:
        estimates = percentile_approx(
            value.cast("double"), fractions, QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("measure"),
            count(value).alias("value_count"),
            estimates.alias("all"),
        )

    aggregated = df.agg(
        array(
            *[build_quantile_agg(name, value) for name, value in measures.items()]
        ).alias("measures")
    )
    return (
        aggregated.select(inline("measures"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .select(
            "measure", "pct", "value_count", get("all", "position").alias("estimate")
        )
    )


def volume_quantiles(reviews: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate quantiles of review count per non-empty ``asin``, text length and polarity."""
    products = product_counts(reviews.where(col("asin") != ""))
    per_review = {
        "text_length": length("review_text"),
        "polarity": when(~isnan("polarity"), col("polarity")),
    }
    per_product = {"reviews_per_product": col("total_reviews")}
    return _approx_quantiles(products, per_product, percentiles).union(
        _approx_quantiles(reviews, per_review, percentiles)
    )
