"""Streaming metrics over review messages.

Each monitor updates the result in its folder after every micro-batch, resumes from its checkpoint after a
restart, and returns the current result when the stream ends. Messages are decoded and scored map-side;
only ids and labels are shuffled. Word lookup tables that are too large to broadcast need a join, which a
stream cannot run before its stateful operators; in that case each batch is scored separately and staged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
)

from starsift.functions.dates import (
    DAY,
    epoch_seconds,
    is_valid_epoch_seconds,
    utc_date,
)
from starsift.functions.labels import STORED_LABELS, rating_class, sentiment_counts
from starsift.operators.dashboards import sentiment_totals
from starsift.operators.evaluation import compute_metrics
from starsift.operators.products import named_product_counts
from starsift.operators.ranking import top_n
from starsift.operators.scoring import Scorer
from starsift.sources.folders import BatchTable, Folder, VersionedOutput
from starsift.sources.json_lines import decode_reviews
from starsift.streaming.relay import run_staged
from starsift.streaming.repeats import deduplicate_stream, deduplicate_within_partitions
from starsift.streaming.runner import BatchWriter, run_stream

Transform = Callable[[DataFrame], DataFrame]

COUNTS_SCHEMA = "total_reviews bigint, positive bigint, negative bigint, neutral bigint"
DAILY_ACCURACY_SCHEMA = "received_date date, reviews bigint, correct bigint, accuracy double, weighted_f1 double"
TOP_PRODUCTS_SCHEMA = "place int, asin string, reviews bigint, first_message_id bigint"
LATEST_REVIEWS_SCHEMA = (
    "slot int, message_id bigint, asin string, reviewer_id string, review_text string, "
    "unix_review_time bigint, predicted_sentiment string"
)


def _predict_sentiment(
    reviews: DataFrame, scorer: Scorer, *extra_columns: Column | str
) -> DataFrame:
    return scorer.score(reviews).select(
        "message_id", "predicted_sentiment", *extra_columns
    )


def _run_stateful_stream(
    messages: DataFrame,
    transforms: tuple[Transform, Transform],
    use_staging: bool,
    write_batch: BatchWriter,
    output_mode: str,
    folder: Folder,
    every: str | None,
) -> None:
    """Stream ``messages`` through two ``transforms``, scoring then stateful aggregation, into ``write_batch``."""
    predict, aggregate = transforms
    if not use_staging:
        run_stream(
            aggregate(predict(messages)), write_batch, folder, output_mode, every
        )
        return

    def process_staged(predictions: DataFrame) -> None:
        run_stream(aggregate(predictions), write_batch, folder, output_mode)

    run_staged(messages, predict, process_staged, folder / "relay", every)


def _maintain_table(
    stream: DataFrame,
    output_mode: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    schema: str,
    folder: Folder,
    every: str | None,
) -> DataFrame:
    """Overwrite a small table on each batch with ``merge(previous table, batch)``, which must be idempotent."""
    table = VersionedOutput(folder / "result")

    def write_batch(batch: DataFrame, _: int) -> None:
        table.replace(merge(table.read_table(schema), batch).write.parquet)

    run_stream(stream, write_batch, folder, output_mode, every)
    return table.read_table(schema)


def running_totals(
    messages: DataFrame, scorer: Scorer, folder: Folder, every: str | None = None
) -> DataFrame:
    """Return one row with the running total, positive, negative and neutral review counts."""

    def predict(batch: DataFrame) -> DataFrame:
        return _predict_sentiment(
            decode_reviews(batch, "payload", scorer.text_columns), scorer
        )

    def aggregate(predictions: DataFrame) -> DataFrame:
        return sentiment_totals(deduplicate_stream(predictions))

    def write_batch(totals: DataFrame, _: int) -> None:
        table.replace(totals.write.parquet)

    table = VersionedOutput(folder / "result")
    _run_stateful_stream(
        messages,
        (predict, aggregate),
        scorer.needs_joins,
        write_batch,
        "complete",
        folder,
        every,
    )
    result = table.read_table(COUNTS_SCHEMA)
    return result.agg(
        *[coalesce(F.max(name), lit(0)).alias(name) for name in result.columns]
    )


def running_top_products(
    messages: DataFrame, limit: int, folder: Folder, every: str | None = None
) -> DataFrame:
    """Return the ``limit`` most reviewed named products, breaking ties by lowest first message id.

    A product's rank can only improve when its own row changes, so the new top N is a subset of the previous
    top N and the products updated in the batch. The rest of the state is never read.
    """
    reviews = deduplicate_stream(
        decode_reviews(messages, "payload", ["asin"]).select("message_id", "asin")
    )

    def merge_top_products(current: DataFrame, batch: DataFrame) -> DataFrame:
        candidates = batch.unionByName(current.drop("place")).groupBy("asin")
        merged = candidates.agg(
            F.max("reviews").alias("reviews"),
            F.min("first_message_id").alias("first_message_id"),
        )
        return top_n(merged, [desc("reviews"), "first_message_id"], limit)

    product_counts = named_product_counts(reviews, "message_id", "first_message_id")
    return _maintain_table(
        product_counts, "update", merge_top_products, TOP_PRODUCTS_SCHEMA, folder, every
    )


def latest_reviews(
    messages: DataFrame,
    scorer: Scorer,
    limit: int,
    folder: Folder,
    every: str | None = None,
) -> DataFrame:
    """Return the latest ``limit`` reviews by message id, newest first. Stateless; scores only each batch's latest."""
    fields = ["asin", "reviewer_id", "unix_review_time", *scorer.text_columns]

    def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
        valid_ids = decode_reviews(batch, "payload", columns=[]).distinct()
        latest_ids = [
            row.message_id for row in valid_ids.orderBy(desc("message_id")).take(limit)
        ]
        new_reviews = decode_reviews(
            batch.where(col("message_id").isin(latest_ids)).distinct(),
            "payload",
            fields,
        )
        scored = scorer.score(new_reviews).select(*current.drop("slot").columns)
        candidates = scored.union(current.drop("slot")).dropDuplicates(["message_id"])
        return top_n(candidates, [desc("message_id")], limit, "slot")

    return _maintain_table(
        messages.select("message_id", "payload"),
        "append",
        merge_latest,
        LATEST_REVIEWS_SCHEMA,
        folder,
        every,
    )


def product_windows(
    messages: DataFrame,
    scorer: Scorer,
    duration: int,
    slide: int,
    folder: Folder,
    every: str | None = None,
) -> DataFrame:
    """Count sentiments per product over sliding event-time windows. ``duration`` and ``slide`` are in seconds.

    There is no watermark, so every window stays in state; :func:`product_days` is the bounded-state variant.
    """
    event_time = col("unix_review_time")

    def predict(batch: DataFrame) -> DataFrame:
        reviews = decode_reviews(
            batch, "payload", ["asin", "unix_review_time", *scorer.text_columns]
        )
        return _predict_sentiment(
            reviews.where(is_valid_epoch_seconds(event_time)),
            scorer,
            "asin",
            event_time,
        )

    def aggregate(predictions: DataFrame) -> DataFrame:
        window = F.window(
            timestamp_seconds(event_time), f"{duration} seconds", f"{slide} seconds"
        )
        return (
            deduplicate_stream(predictions)
            .withColumn("window_start", unix_seconds(window["start"]))
            .groupBy("asin", "window_start")
            .agg(*sentiment_counts(col("predicted_sentiment")))
        )

    table = BatchTable(
        folder / "result", f"asin string, window_start bigint, {COUNTS_SCHEMA}"
    )
    _run_stateful_stream(
        messages,
        (predict, aggregate),
        scorer.needs_joins,
        table.add,
        "update",
        folder,
        every,
    )
    return table.read_latest("asin", "window_start")


def product_days(
    messages: DataFrame,
    scorer: Scorer,
    watermark_delay: int,
    folder: Folder,
    every: str | None = None,
) -> DataFrame:
    """Count sentiments per product and UTC day, keeping state only for the last ``watermark_delay`` seconds.

    Late reviews behind the watermark set by earlier batches are dropped. Reviews dated after their arrival
    time are filtered out, since one could advance the watermark past every open window. A backlog is staged in
    slices by ``message_id``, so windows close and are evicted from state while the stream catches up.
    """
    event_time = col("unix_review_time")

    def predict(batch: DataFrame) -> DataFrame:
        reviews = decode_reviews(
            batch, "payload", ["asin", "unix_review_time", *scorer.text_columns]
        )
        valid_reviews = reviews.where(
            event_time.between(0, epoch_seconds(col("received_at")))
        )
        return _predict_sentiment(valid_reviews, scorer, "asin", event_time)

    def aggregate(predictions: DataFrame) -> DataFrame:
        # The watermark starts at the epoch and drops rows at or before it; add 1 ms to retain timestamp 0.
        return (
            deduplicate_within_partitions(predictions, "message_id")
            .withColumn("written_at", timestamp_millis(event_time * 1000 + 1))
            .withWatermark("written_at", f"{watermark_delay} seconds")
            .dropDuplicates(["message_id", "written_at"])
            .groupBy(
                "asin", F.window("written_at", f"{DAY} seconds").alias("review_date")
            )
            .agg(*sentiment_counts(col("predicted_sentiment")))
            .withColumn("review_date", utc_date(unix_seconds(col("review_date.start"))))
        )

    table = BatchTable(
        folder / "result", f"asin string, review_date date, {COUNTS_SCHEMA}"
    )
    _run_stateful_stream(
        messages, (predict, aggregate), True, table.add, "update", folder, every
    )
    return table.read_latest("asin", "review_date")


def daily_accuracy(
    messages: DataFrame, scorer: Scorer, folder: Folder, every: str | None = None
) -> DataFrame:
    """Compute the model's accuracy and weighted F1 per arrival date, over reviews with text and a rating."""

    def predict(batch: DataFrame) -> DataFrame:
        reviews = decode_reviews(batch, "payload", ["overall", *scorer.text_columns])
        received_date = col("received_at").cast("date").alias("received_date")
        actual = rating_class(col("overall")).alias("actual")
        return _predict_sentiment(
            reviews.dropna(subset=["review_text", "overall"]),
            scorer,
            received_date,
            actual,
        )

    def aggregate(predictions: DataFrame) -> DataFrame:
        deduplicated = deduplicate_stream(predictions)
        metrics = compute_metrics(
            deduplicated,
            "actual",
            "predicted_sentiment",
            STORED_LABELS,
            by=["received_date"],
        )
        return metrics.select(
            "received_date", "reviews", "correct", "accuracy", "weighted_f1"
        )

    table = BatchTable(folder / "result", DAILY_ACCURACY_SCHEMA)
    _run_stateful_stream(
        messages,
        (predict, aggregate),
        scorer.needs_joins,
        table.add,
        "update",
        folder,
        every,
    )
    return table.read_latest("received_date")
