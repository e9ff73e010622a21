"""Review ingestion and export jobs.

``source`` is the path to the raw input files. If omitted, a job reads from the corresponding archive table
in ``data_dir``: ``csv_files``, ``review_lines`` or ``log_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, every, size, when

from starsift.functions.json import field_count
from starsift.operators import merging
from starsift.operators.joins import join_lookup
from starsift.operators.preparation import LEMMAS, PROCESSED_TEXT
from starsift.plans.common import log, log_summary, save_table, load_training_lemmas
from starsift.schema import REVIEW_COLUMNS, SCORE_COLUMNS
from starsift.session import materialize, rebalance_scan
from starsift.sources import csv_files, json_lines, prediction_log
from starsift.sources.exports import export_json, prepare_for_export
from starsift.sources.folders import Folder
from starsift.sources.store import ReviewStore, origin
from starsift.sources.tables import Tables
from starsift.sources.topics import open_topic

# Smaller loads do not justify writing one file per month partition and task.
LARGE_LOAD_LINES = 1_000_000


def _load_csv_reviews(tables: Tables, source: str | None) -> DataFrame:
    if source:
        # Each file is read by a single task, so rebalance to parallelize text preprocessing.
        return csv_files.read_csv_files(tables.spark, source).hint("rebalance")
    return csv_files.parse_csv_texts(rebalance_scan(tables.read("csv_files")))


def review_lines(tables: Tables, source: str | None) -> DataFrame:
    """Read raw lines from the JSON Lines files at ``source``, falling back to the archive table."""
    return (
        json_lines.read_line_files(tables.spark, source)
        if source
        else tables.read("review_lines")
    )


def read_review_csv(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read CSV review files and write them as a typed table."""
    return save_table(
        _load_csv_reviews(Tables(spark, data_dir), source), output, "reviews"
    )


def csv_to_labelled_table(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Convert CSV review files into a labelled, cleaned and lemmatized training table."""
    tables = Tables(spark, data_dir)
    preprocessed_df = load_training_lemmas(
        tables, PROCESSED_TEXT, LEMMAS, reviews=_load_csv_reviews(tables, source)
    )
    columns = [
        "file_id",
        "reviewer_id",
        "asin",
        "sentiment",
        "processed_text",
        "lemmas",
    ]
    labelled_df = save_table(preprocessed_df.select(*columns), output, "labelled")
    empty_count = count_if(size("lemmas") == 0).alias("without_lemmas")
    log_summary(
        "Labelled",
        labelled_df.groupBy("sentiment").agg(count("*").alias("reviews"), empty_count),
    )
    return labelled_df


def read_review_lines(
    spark: SparkSession, data_dir: str, source: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse JSON Lines reviews into typed columns. Malformed lines are skipped, or fail the job if ``strict``."""
    lines_df = rebalance_scan(review_lines(Tables(spark, data_dir), source))
    return json_lines.decode_reviews(lines_df, "line_text", strict=strict)


def validate_line_files(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Validate JSON Lines files before loading, reporting invalid files, error positions and unscorable lines."""
    return json_lines.validate_files(review_lines(Tables(spark, data_dir), source))


def publish_review_lines(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish each valid JSON Lines record to ``topic`` and return the messages."""
    lines_df = review_lines(Tables(spark, data_dir), source)
    messages_df = open_topic(spark, topic).publish(lines_df)
    published_count = messages_df.count()
    log.info(
        "Published %d lines and skipped %d",
        published_count,
        lines_df.count() - published_count,
    )
    fields = ["reviewer_id", "asin", "review_text"]
    parsed_df = json_lines.with_review_fields(messages_df, "payload", fields)
    return parsed_df.select(
        "line_id", "payload", field_count(col("payload")).alias("field_count"), *fields
    )


def load_lines(
    lines_df: DataFrame, target: ReviewStore, keep_scores: bool = False
) -> None:
    """Insert reviews in a single write, skipping files that have malformed lines or were already loaded."""
    existing = target.start_load()
    fields = [*REVIEW_COLUMNS, *(SCORE_COLUMNS if keep_scores else ()), "given_id"]
    parsed_df = json_lines.with_review_fields(
        json_lines.filter_new_files(lines_df, existing), "line_text", fields
    )
    raw_document = json_lines.raw_document_if_lossy("line_text", fields)
    staged_df = materialize(
        parsed_df.select("source_file", "line_id", "is_good", *fields, raw_document)
    )

    files_df = materialize(
        staged_df.groupBy("source_file").agg(
            count("*").alias("lines"), every("is_good").alias("ok")
        )
    )
    line_counts = dict(files_df.groupBy("ok").sum("lines").collect())
    valid_count = line_counts.get(True, 0)
    rejected_count = line_counts.get(False, 0)
    inserted_count = 0
    if valid_count:
        invalid_files_df = files_df.where("NOT ok").select("source_file")
        valid_df = join_lookup(
            staged_df, invalid_files_df, "source_file", "left_anti", col("line_id")
        ).drop("is_good")
        with_ids_df = target.with_fresh_ids(
            valid_df.withColumn("review_id", col("given_id")), "line_id"
        )
        new_df = merging.filter_new_reviews(with_ids_df, existing)
        inserted_count = target.finish_load(
            new_df, is_large=valid_count > LARGE_LOAD_LINES
        ).count()
        target.fold()
    log.info(
        "Inserted %d lines, skipped %d, refused %d",
        inserted_count,
        valid_count - inserted_count,
        rejected_count,
    )


def bulk_load_store(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    store: str | None = None,
    keep_scores: bool = False,
) -> DataFrame:
    """Bulk load JSON Lines files into the store and return all stored reviews with their origin.

    A file with any malformed line is rejected entirely. Existing IDs and previously loaded files are skipped,
    so the job is safe to rerun after an interruption or when files are added to ``source``.
    Reviews are loaded unscored unless ``keep_scores`` is set, which preserves scores exported from another store.
    If two loads run concurrently, the one that finishes last fails without inserting any rows.
    """
    tables = Tables(spark, data_dir)
    target = tables.started_store(store)
    load_lines(review_lines(tables, source), target, keep_scores)
    return target.read().select(
        *origin(),
        when(col("line_id").isNotNull(), col("given_id"))
        .otherwise(col("review_id"))
        .alias("given_id"),
        "review_id",
        "reviewer_id",
        "asin",
        "review_text",
        "overall",
        "predicted_sentiment",
    )


def extend_prediction_log(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write a single log combining existing log entries with a prediction for each message that has text."""
    tables = Tables(spark, data_dir)
    scorer = tables.scorer(model)
    existing_logs_df = (
        prediction_log.read_log_files(spark, source)
        if source
        else tables.read("log_files")
    )
    archive_df = tables.read("review_messages")
    messages_df = rebalance_scan(
        archive_df.select("message_id", "payload").distinct(), like=archive_df
    )
    parsed_df = json_lines.with_review_fields(
        messages_df, "payload", ["reviewer_id", "asin", *scorer.text_columns]
    )

    output_log = prediction_log.PredictionLog(
        Folder.given_or_scratch(spark, output, "log")
    )
    new_entries_df = prediction_log.messages_to_entries(
        scorer.score(parsed_df.select("*", prediction_log.omitted_ids()))
    )
    output_log.extend(
        prediction_log.parse_log_entries(rebalance_scan(existing_logs_df)).unionByName(
            new_entries_df
        )
    )
    return output_log.read()


def export_store_json(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export all stored reviews as JSON with string IDs and ISO timestamps, and return the reloaded export."""
    reviews_df = prepare_for_export(Tables(spark, data_dir).stored_reviews(store))
    return export_json(reviews_df, Folder.given_or_scratch(spark, output, "export"))
