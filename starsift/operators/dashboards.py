"""Dashboard queries over the review store: totals, pagination, sort orders and the rotating feed.

``review_id`` defines the ingestion order.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    grouping,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.functions import display
from starsift.functions.labels import ascii_lower, sentiment_counts
from starsift.operators.ranking import with_row_number, slice_rows
from starsift.session import run_concurrently

# Maps the position column of each dashboard sort order to the column it sorts by.
SORT_ORDERS = {
    "by_reviewer": "reviewer_id",
    "by_product": "asin",
    "by_text": "review_text",
    "by_sentiment": "predicted_sentiment",
    "by_polarity": "polarity",
}


def sentiment_totals(reviews: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return a single row of sentiment counts over all reviews."""
    label = col("predicted_sentiment")
    return reviews.agg(*sentiment_counts(ascii_lower(label) if ignore_case else label))


def label_counts(reviews: DataFrame) -> DataFrame:
    """Count ``reviews`` per stored label, including null."""
    return reviews.groupBy("predicted_sentiment").agg(F.count("*").alias("reviews"))


def overview(reviews: DataFrame, limit: int) -> DataFrame:
    """Return the total count, label counts and first ``limit`` reviews as three sections of one table."""
    counts_df = label_counts(reviews)
    total = counts_df.agg(
        lit("total").alias("section"),
        coalesce(F.sum("reviews"), lit(0)).alias("reviews"),
    )
    labels = counts_df.withColumn("section", lit("sentiment"))
    earliest_df = (
        reviews.select("review_id", "predicted_sentiment", "review_text")
        .orderBy("review_id")
        .limit(limit)
    )
    samples = earliest_df.withColumns({"section": lit("first"), "reviews": lit(1)})
    sections = total.unionByName(labels, allowMissingColumns=True).unionByName(
        samples, allowMissingColumns=True
    )
    return sections.select(
        "section", "predicted_sentiment", "review_id", "reviews", "review_text"
    )


def live_summary(reviews: DataFrame, top_n: int) -> DataFrame:
    """Return sentiment totals and the most reviewed products with an ASIN, breaking ties by ingestion order.

    A rollup computes per-product counts and the grand total in one scan. Only its top rows are formatted.
    """
    count_cols = {
        "positive": "positive",
        "negative": "negative",
        "neutral": "neutral",
        "total": "total_reviews",
    }

    def build_row(
        section: str, rank: Column | int, name: Column | str, count: Column
    ) -> Column:
        fields = {"section": section, "place": rank, "name": name, "reviews": count}
        return struct(*[lit(value).alias(field) for field, value in fields.items()])

    agg_exprs = (
        *sentiment_counts(ascii_lower(col("predicted_sentiment"))),
        F.min("review_id").alias("first_seen"),
    )
    rollup_df = reviews.rollup("asin").agg(
        (grouping("asin") == 0).alias("is_product"), *agg_exprs
    )
    sort_keys = ("is_product", -col("total_reviews"), "first_seen")
    top_df = (
        rollup_df.where("NOT is_product OR asin != ''")
        .orderBy(*sort_keys)
        .limit(1 + top_n)
    )

    ranked = sort_array(
        collect_list(
            when(col("is_product"), struct(*sort_keys, "asin", "total_reviews"))
        )
    )
    product_rows = transform(
        ranked,
        lambda row, i: build_row("product", i + 1, row["asin"], row["total_reviews"]),
    )
    # The maximum is always the grand total, since no per-product count can exceed it.
    sentiment_rows = [
        build_row("sentiment", rank, name, coalesce(F.max(column), lit(0)))
        for rank, (name, column) in enumerate(count_cols.items(), start=1)
    ]
    return top_df.agg(
        concat(array(*sentiment_rows), product_rows).alias("lines")
    ).select(inline("lines"))


def history_page(reviews: DataFrame, page: int, per_page: int) -> DataFrame:
    """Return one page of reviews, with overall sentiment totals and pagination links on each row."""
    if page < 1 or per_page < 1:
        raise ValueError(
            f"Pages and their size start at 1; got page {page} of size {per_page}"
        )
    totals = sentiment_totals(reviews).select(struct("*")).scalar()
    page_df = slice_rows(reviews, "review_id", (page - 1) * per_page, per_page)
    total_pages = display.page_count(col("totals.total_reviews"), per_page)
    return page_df.withColumn("totals", totals).select(
        *page_df.columns,
        "totals.positive",
        "totals.negative",
        "totals.neutral",
        total_pages.alias("total_pages"),
        display.page_links(lit(page), total_pages).alias("page_range"),
    )


def paginate(reviews: DataFrame, per_page: int) -> DataFrame:
    """Return each review's page number, position within the page and pagination links."""
    numbered_df = with_row_number(
        reviews.select("review_id"), ["review_id"], total="rows"
    )
    page, total_pages = (
        display.page_count(col(name), per_page) for name in ("place", "rows")
    )
    return numbered_df.select(
        "review_id",
        page.alias("page_no"),
        ((col("place") - 1) % per_page + 1).cast("int").alias("slot"),
        total_pages.alias("total_pages"),
        display.page_links(page, total_pages).alias("page_range"),
    )


def sort_positions(reviews: DataFrame) -> DataFrame:
    """Return each review's position in every dashboard sort order, with nulls first and ties in ingestion order.

    Each order is a range-partitioned sort on its column and the review ID. The sorts run concurrently.
    """

    def rank_by(name: str) -> DataFrame:
        column = SORT_ORDERS[name]
        # Adding zero normalizes -0.0 to 0.0.
        key = col(column) + 0.0 if column == "polarity" else col(column)
        return with_row_number(
            reviews.select("review_id", key.alias("key")),
            ["key", "review_id"],
            name,
            drop=["key"],
        )

    ranked_dfs = run_concurrently(
        reviews.sparkSession, rank_by, SORT_ORDERS, at_once=len(SORT_ORDERS)
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), ranked_dfs
    )
    return union_df.groupBy("review_id").agg(
        *[F.max(name).alias(name) for name in SORT_ORDERS]
    )


def feed(reviews: DataFrame, num_polls: int, visible: int) -> DataFrame:
    """Return the reviews for the last ``visible`` of ``num_polls`` polls, with the latest in ``slot`` 1.

    Each poll shows the next review in ingestion order, wrapping around after the last one.
    """
    num_reviews = max(reviews.count(), 1)
    first_poll = max(num_polls - visible, 0) + 1
    skip = (first_poll - 1) % num_reviews
    df = slice_rows(reviews, "review_id", skip, visible, "row").withColumn(
        "row", col("row").cast("bigint") + skip
    )
    if (num_wrapped := min(skip + visible - num_reviews, skip)) > 0:
        df = df.union(slice_rows(reviews, "review_id", 0, num_wrapped, "row"))

    polls_df = reviews.sparkSession.range(
        first_poll, num_polls + 1, numPartitions=1
    ).select(
        (num_polls + 1 - col("id")).cast("int").alias("slot"),
        col("id").alias("poll_no"),
        ((col("id") - 1) % num_reviews + 1).alias("row"),
    )
    return polls_df.join(df, "row").drop("row")


def display_rows(reviews: DataFrame) -> DataFrame:
    """Format each review as a table row with placeholders for missing values, a text preview and its polarity."""
    polarity = col("polarity")
    return reviews.select(
        "review_id",
        display.fill_null_or_empty(col("asin")).alias("product"),
        display.fill_null_or_empty(col("reviewer_id")).alias("reviewer"),
        display.preview(col("review_text")).alias("preview"),
        display.fill_null_or_empty(col("predicted_sentiment"), "neutral").alias(
            "sentiment"
        ),
        display.polarity_band(polarity).alias("polarity_band"),
        display.polarity_text(polarity).alias("polarity_text"),
    )
