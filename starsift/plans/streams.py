"""Streaming jobs.

Each job reads ``topic`` (a directory or ``kafka://servers/name``), or replays the ``review_messages`` table.
Results and checkpoints are stored in ``output``, so restarting with the same ``output`` resumes the job. It stops
and returns its result after processing the backlog, unless ``every`` sets a trigger interval to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.dates import DAY, HOUR
from starsift.operators.merging import SCORE_STATE_COLUMNS
from starsift.operators.products import product_ranking
from starsift.plans.ingest import review_lines
from starsift.schema import REVIEW_COLUMNS, SCORE_COLUMNS
from starsift.sources.folders import Folder
from starsift.sources.store import ReviewStore
from starsift.sources.tables import Tables
from starsift.sources.topics import open_topic
from starsift.streaming import monitors
from starsift.streaming.consumer import Consumer
from starsift.streaming.updates import apply_update_stream


def message_stream(
    tables: Tables, topic: str | None, whole_backlog: bool = False
) -> DataFrame:
    """Stream messages from the beginning of ``topic``, or of the archive table if no topic is given."""
    if topic:
        return open_topic(tables.spark, topic).stream(whole_backlog)
    return tables.stream("review_messages", whole_backlog)


def consume_score_store(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    model: str | None = None,
    output: str | None = None,
    every: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Store, score and log every streamed review, quarantine invalid messages, and return the stored messages.

    Reviews are written to a store under ``output``, or to ``store``, which other jobs may also write to.
    """
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model)
    review_store = ReviewStore(Folder(spark, store)) if store else None
    if review_store and not output:
        consumer = Consumer.of_store(review_store, scorer)
    else:
        consumer = Consumer(
            Folder.given_or_scratch(spark, output, "consumer"), scorer, review_store
        )
    consumer.run(message_stream(tables, topic), every)
    return (
        consumer.store.read()
        .dropna(subset="message_id")
        .select("message_id", *REVIEW_COLUMNS, *SCORE_COLUMNS)
    )


def stream_quarantine(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Store the streamed reviews unscored, and return the messages that cannot be decoded or scored."""
    consumer = Consumer(Folder.given_or_scratch(spark, output, "consumer"))
    consumer.run(message_stream(Tables(spark, data_dir), topic), every)
    return consumer.quarantine.read().drop("batch")


def lines_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: publish review files, consume and score them, and rank the stored products."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model)
    folder = Folder.given_or_scratch(spark, output, "system")
    topic = open_topic(spark, (folder / "topic").path)
    topic.publish(review_lines(tables, source))
    consumer = Consumer(folder, scorer)
    consumer.run(topic.stream())
    return product_ranking(consumer.store.read(), with_polarity=True)


def stream_sentiment_totals(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    model: str | None = None,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running totals of positive, negative and neutral reviews."""
    tables = Tables(spark, data_dir)
    folder = Folder.given_or_scratch(spark, output, "totals")
    return monitors.running_totals(
        message_stream(tables, topic),
        tables.scorer(model, polarity=False),
        folder,
        every,
    )


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    output: str | None = None,
    every: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Track the top products by cumulative review count."""
    folder = Folder.given_or_scratch(spark, output, "leaders")
    return monitors.running_top_products(
        message_stream(Tables(spark, data_dir), topic), count, folder, every
    )


def stream_latest_reviews(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    model: str | None = None,
    output: str | None = None,
    every: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Track the latest reviews with their predicted sentiment."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model, polarity=False)
    folder = Folder.given_or_scratch(spark, output, "latest")
    return monitors.latest_reviews(
        message_stream(tables, topic), scorer, count, folder, every
    )


def stream_product_windows(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    model: str | None = None,
    output: str | None = None,
    every: str | None = None,
    slide_seconds: int = 6 * HOUR,
) -> DataFrame:
    """Compute sentiment counts per product over sliding 24-hour windows, including all late-arriving reviews."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model, polarity=False)
    folder = Folder.given_or_scratch(spark, output, "windows")
    return monitors.product_windows(
        message_stream(tables, topic), scorer, DAY, slide_seconds, folder, every
    )


def stream_daily_with_lateness(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    model: str | None = None,
    output: str | None = None,
    every: str | None = None,
    lateness_hours: int = 48,
) -> DataFrame:
    """Compute daily sentiment counts per product with bounded state, finalizing days after the allowed lateness."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model, polarity=False)
    folder = Folder.given_or_scratch(spark, output, "days")
    # The monitor batches the backlog by ID. Batching by file could finalize a day before an earlier message is read.
    messages = message_stream(tables, topic, whole_backlog=True)
    return monitors.product_days(messages, scorer, lateness_hours * HOUR, folder, every)


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    model: str | None = None,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the deployed model's daily accuracy and F1 on streamed reviews that have a star rating."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model, polarity=False)
    folder = Folder.given_or_scratch(spark, output, "accuracy")
    return monitors.daily_accuracy(message_stream(tables, topic), scorer, folder, every)


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream ``score_updates`` into the store, handling duplicate and out-of-order updates."""
    tables = Tables(spark, data_dir)
    review_store = tables.started_store(store)
    apply_update_stream(tables.stream("score_updates"), review_store, every)
    return (
        review_store.read()
        .select("review_id", *SCORE_STATE_COLUMNS)
        .fillna(0, subset="updates_seen")
    )
