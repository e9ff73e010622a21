"""Multi-step store maintenance jobs. Each can be interrupted and rerun without data loss or duplicates.

``source`` points to JSON Lines files and ``topic`` to a topic. Each defaults to its archive table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.functions.dates import epoch_micros
from starsift.functions.json_documents import top_level_keys
from starsift.plans.ingest import load_lines, review_lines
from starsift.plans.scoring import backfill, merge_updates
from starsift.plans.streams import message_stream
from starsift.schema import REVIEW_COLUMNS, SCORE_COLUMNS
from starsift.sources.exports import export_documents, prepare_for_export
from starsift.sources.folders import Folder
from starsift.sources.store import ReviewStore, origin
from starsift.sources.tables import Tables
from starsift.streaming.consumer import Consumer


def catch_up_store(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    topic: str | None = None,
    model: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Load new files, consume pending messages, backfill missing scores, and return the stored reviews."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model)
    review_store = tables.started_store(store)
    load_lines(review_lines(tables, source), review_store)
    Consumer.of_store(review_store, scorer).run(message_stream(tables, topic))
    backfilled = backfill(review_store, scorer).select(
        "review_id", lit(True).alias("backfilled")
    )
    reviews = (
        review_store.read()
        .join(backfilled, "review_id", "left")
        .fillna({"backfilled": False})
    )
    return reviews.select(
        *origin(), "review_id", "asin", "review_text", *SCORE_COLUMNS, "backfilled"
    )


def compact_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compact a store's inserts and score updates into a single snapshot, and return its reviews.

    If ``store`` is omitted, compact the ``review_store`` table with the pending updates and archived files.
    """
    tables = Tables(spark, data_dir)
    review_store = tables.existing_store(store) if store else tables.started_store(None)
    if not store:
        merge_updates(tables.read("score_updates"), review_store)
        load_lines(tables.read("review_lines"), review_store)
    review_store.compact()
    recorded = epoch_micros(col("recorded_at")).alias("recorded_micros")
    return review_store.read().select(
        *origin(), "review_id", *REVIEW_COLUMNS, recorded, *SCORE_COLUMNS, "update_id"
    )


def export_whole_documents(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    topic: str | None = None,
    model: str | None = None,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest files and messages into a store, and export its reviews with all source fields, including unknown ones.

    Returns the documents read back from the export, alongside the values the export set in each.
    """
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model)
    review_store = ReviewStore(Folder.given_or_scratch(spark, store, "store"))
    load_lines(review_lines(tables, source), review_store)
    Consumer.of_store(review_store, scorer).run(message_stream(tables, topic))

    reviews = prepare_for_export(review_store.read(), *origin())
    exported = export_documents(
        reviews, Folder.given_or_scratch(spark, output, "documents")
    )
    return exported.join(reviews.drop("document"), "export_id").select(
        "origin",
        "origin_id",
        "export_id",
        "document",
        top_level_keys(col("document")).alias("field_names"),
        *SCORE_COLUMNS,
        "iso_timestamp",
    )
