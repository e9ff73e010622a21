"""Explicit schema definitions. The library never uses schema inference."""

from __future__ import annotations

from typing import NamedTuple


class ReviewField(NamedTuple):
    column: str
    source_name: str
    sql_type: str


# The nine review fields in file order: column name, source name in JSON and CSV, and SQL type.
REVIEW_FIELDS = (
    ReviewField("reviewer_id", "reviewerID", "string"),
    ReviewField("asin", "asin", "string"),
    ReviewField("reviewer_name", "reviewerName", "string"),
    ReviewField("helpful", "helpful", "string"),
    ReviewField("review_text", "reviewText", "string"),
    ReviewField("overall", "overall", "double"),
    ReviewField("summary", "summary", "string"),
    ReviewField("unix_review_time", "unixReviewTime", "bigint"),
    ReviewField("review_time", "reviewTime", "string"),
)
SCORE_FIELDS = (
    ReviewField("predicted_sentiment", "predicted_sentiment", "string"),
    ReviewField("polarity", "polarity", "double"),
)

REVIEW_COLUMNS = tuple(field.column for field in REVIEW_FIELDS)
SCORE_COLUMNS = tuple(field.column for field in SCORE_FIELDS)

REVIEW_SCHEMA = ", ".join(f"{field.column} {field.sql_type}" for field in REVIEW_FIELDS)
SCORE_SCHEMA = ", ".join(f"{field.column} {field.sql_type}" for field in SCORE_FIELDS)

# Timestamps have no time zone and are interpreted as UTC.
TABLE_SCHEMAS = {
    "review_store": f"review_id bigint, {REVIEW_SCHEMA}, recorded_at timestamp_ntz, {SCORE_SCHEMA}",
    "training_reviews": f"row_id bigint, {REVIEW_SCHEMA}",
    "review_messages": "message_id bigint, received_at timestamp_ntz, payload string",
    "review_lines": "line_id bigint, file_id bigint, line_text string",
    "score_updates": f"update_id bigint, review_id bigint, {SCORE_SCHEMA}",
    "csv_files": "file_id bigint, file_text string",
    "log_files": "log_id bigint, file_text string",
    "annotated_reviews": "annotation_id bigint, words array<struct<token:string,word_class:string,lemma:string>>",
    "stop_words": "word string",
    "lemma_forms": "token string, lemma string",
    "polarity_words": "token string, score double",
    "dictionary_words": "word string, origin string",
    "serving_model": "bucket bigint, idf double, w_positive double, w_neutral double, w_negative double",
}
