"""Reporting jobs that read the review store at ``store``, defaulting to the ``review_store`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from starsift.functions.dates import DAY, HOUR
from starsift.functions.labels import STORED_LABELS, is_rated, rating_class
from starsift.operators import dashboards, evaluation, products, sketches
from starsift.schema import SCORE_COLUMNS
from starsift.sources.tables import Tables

# Reports take the reference time as a parameter for reproducibility. The default is 2024-07-01 00:00 UTC.
DEFAULT_CLOCK = 1_719_792_000


def offline_dashboard(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    page: int = 4,
    per_page: int = 10,
) -> DataFrame:
    """Return one page of the history dashboard, with sentiment totals and pagination links."""
    reviews_df = Tables(spark, data_dir).stored_reviews(store)
    display_df = reviews_df.select(
        "review_id", "reviewer_id", "asin", "review_text", *SCORE_COLUMNS
    )
    return dashboards.history_page(display_df, page, per_page)


def live_dashboard(
    spark: SparkSession, data_dir: str, store: str | None = None, count: int = 10
) -> DataFrame:
    """Return a live dashboard snapshot with sentiment totals and the most reviewed products."""
    return dashboards.live_summary(Tables(spark, data_dir).stored_reviews(store), count)


def store_overview(
    spark: SparkSession, data_dir: str, store: str | None = None, count: int = 3
) -> DataFrame:
    """Return the store's total row count, counts per label and first ``count`` reviews."""
    return dashboards.overview(Tables(spark, data_dir).stored_reviews(store), count)


def paginate_store(
    spark: SparkSession, data_dir: str, store: str | None = None, per_page: int = 10
) -> DataFrame:
    """Assign each review a dashboard page number so that any page can be served by a lookup."""
    return dashboards.paginate(Tables(spark, data_dir).stored_reviews(store), per_page)


def sort_reviews(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each review's sort position for each of the five dashboard columns."""
    return dashboards.sort_positions(Tables(spark, data_dir).stored_reviews(store))


def review_feed(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    polls: int = 1_000_005,
    count: int = 10,
) -> DataFrame:
    """Return the reviews in the rotating feed after the given number of polls."""
    reviews_df = Tables(spark, data_dir).stored_reviews(store)
    return dashboards.feed(
        reviews_df.select("review_id", "asin", "reviewer_id", "predicted_sentiment"),
        polls,
        count,
    )


def review_display_rows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Format each review for display with a text preview, missing-value placeholders and a polarity band."""
    return dashboards.display_rows(Tables(spark, data_dir).stored_reviews(store))


def recent_product_sentiment(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    clock: int = DEFAULT_CLOCK,
    hours: int = 24,
) -> DataFrame:
    """Return review and sentiment counts per product for the ``hours`` up to ``clock``, ranked by volume."""
    reviews_df = Tables(spark, data_dir).stored_reviews(
        store, (clock - hours * HOUR, clock)
    )
    return products.product_ranking(
        products.filter_recent_reviews(reviews_df, clock, hours * HOUR)
    )


def product_sentiment_shift(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    clock: int = DEFAULT_CLOCK,
    days: int = 90,
) -> DataFrame:
    """Compare each product's share of negative reviews between the latest and previous periods."""
    reviews_df = Tables(spark, data_dir).stored_reviews(
        store, (clock - 2 * days * DAY, clock)
    )
    return products.sentiment_shift(reviews_df, clock, days * DAY)


def product_sentiment_histogram(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each product's review count, with nested counts per stored label."""
    return products.sentiment_histogram(Tables(spark, data_dir).stored_reviews(store))


def top_products(
    spark: SparkSession, data_dir: str, store: str | None = None, count: int = 3
) -> DataFrame:
    """Return the top products ranked by all-time review count."""
    return products.top_products(Tables(spark, data_dir).stored_reviews(store), count)


def top_product_details(
    spark: SparkSession, data_dir: str, store: str | None = None, count: int = 3
) -> DataFrame:
    """Return sentiment counts and percentages for the most reviewed products."""
    return products.top_product_details(
        Tables(spark, data_dir).stored_reviews(store), count
    )


def top_product_scorecard(
    spark: SparkSession, data_dir: str, store: str | None = None, count: int = 3
) -> DataFrame:
    """Compare the most reviewed products by volume, net sentiment and mean polarity."""
    return products.top_product_scorecard(
        Tables(spark, data_dir).stored_reviews(store), count
    )


def top_product_reviews(
    spark: SparkSession, data_dir: str, store: str | None = None, count: int = 3
) -> DataFrame:
    """Return all reviews of the most reviewed products."""
    reviews_df = products.get_top_product_reviews(
        Tables(spark, data_dir).stored_reviews(store), count
    )
    return reviews_df.select(
        "review_id",
        "product_place",
        "asin",
        "reviewer_id",
        "review_text",
        *SCORE_COLUMNS,
    )


def top_product_trend(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    count: int = 3,
    grain: str = "month",
) -> DataFrame:
    """Aggregate volume and sentiment for the most reviewed products by day, week, month, quarter or year."""
    reviews_df = Tables(spark, data_dir).stored_reviews(store)
    return products.sentiment_trend(
        products.get_top_product_reviews(reviews_df, count), grain
    )


def _actual_vs_predicted(reviews: DataFrame) -> DataFrame:
    """Return the ``actual`` and ``predicted`` classes for reviews with both a rating and a prediction."""
    rating = col("overall")
    prediction = col("predicted_sentiment")
    return reviews.where(is_rated(rating) & prediction.isNotNull()).select(
        rating_class(rating).alias("actual"), lower(prediction).alias("predicted")
    )


def prediction_metrics(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Evaluate the stored predictions against the star ratings."""
    eval_df = _actual_vs_predicted(Tables(spark, data_dir).stored_reviews(store))
    return evaluation.compute_metrics(
        eval_df, "actual", "predicted", STORED_LABELS
    ).select("reviews", *evaluation.METRICS)


def prediction_confusion(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the confusion matrix for the stored predictions, with per-class recall and precision."""
    return evaluation.confusion(
        _actual_vs_predicted(Tables(spark, data_dir).stored_reviews(store)),
        "actual",
        "predicted",
    )


def approx_top_products(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    min_share: float = 0.01,
) -> DataFrame:
    """Find frequently reviewed products (heavy hitters), with memory usage independent of catalogue size."""
    return sketches.find_frequent_products(
        Tables(spark, data_dir).stored_reviews(store), min_share
    )


def approx_volume_statistics(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate quantiles of reviews per product, text length and polarity."""
    return sketches.volume_quantiles(
        Tables(spark, data_dir).stored_reviews(store), percents
    )
