"""CSV readers for reviews. Files have a header and nine fields per record, and quoted fields may span lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    transform,
    when,
)

from starsift.operators.ranking import with_row_number
from starsift.schema import REVIEW_COLUMNS, REVIEW_FIELDS, ReviewField

# Parse fields as strings and cast afterwards, so a malformed number does not affect the record's other fields.
RAW_SCHEMA = ", ".join(f"{name} string" for name in REVIEW_COLUMNS)
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "PERMISSIVE"}
NUMBER_PATTERNS = {
    "double": r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z",
    "bigint": r"\A[+-]?\d+\z",
}

# A record starts after any empty lines and ends at the next unquoted newline. An opening quote is only
# recognized at the start of a field.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,\n]*+'
RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"
QUOTED_FIELD_PATTERN = r'\A"((?:[^"]++|"")*+)(?:"[ \t]*+)?\z'


def _cast_field(text: Column, field: ReviewField) -> Column:
    pattern = NUMBER_PATTERNS.get(field.sql_type)
    return when(
        text.rlike(pattern) if pattern else text != "", text.try_cast(field.sql_type)
    ).alias(field.column)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from the CSV files at ``path``, with the source file path as ``file_id``."""
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema=RAW_SCHEMA, header=True, multiLine=True
    )
    typed_columns = [_cast_field(col(field.column), field) for field in REVIEW_FIELDS]
    return raw_df.select(col("_metadata.file_path").alias("file_id"), *typed_columns)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as a training table, assigning a sequential ``row_id`` in file order."""
    reviews = read_csv_files(spark, path).withColumn(
        "_read_order", monotonically_increasing_id()
    )
    return with_row_number(reviews, ["file_id", "_read_order"], "row_id").select(
        "row_id", *REVIEW_COLUMNS
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a quoted field. Fields with text after the closing quote are left unchanged."""
    unquoted = replace(
        regexp_extract(field, QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        field.startswith('"') & field.rlike(QUOTED_FIELD_PATTERN), unquoted
    ).otherwise(field)


def parse_csv_texts(files: DataFrame) -> DataFrame:
    """Parse reviews from whole files in ``file_text``. Missing and empty fields become null; extra ones are dropped.

    The task reading a file only splits it into records, which are rebalanced across partitions before parsing.
    ``from_csv`` cannot be used here: it treats U+FFFF as end of input and corrupts subsequent records.
    """
    exploded = posexplode(regexp_extract_all("file_text", lit(RECORD_PATTERN))).alias(
        "position", "record"
    )
    records = (
        files.select("file_id", exploded).where(col("position") > 0).hint("rebalance")
    )
    fields = regexp_extract_all(
        concat(lit(","), rtrim("record", lit("\r"))), lit(f",({FIELD_PATTERN})")
    )
    parsed = records.select(
        "file_id",
        transform(F.slice(fields, 1, len(REVIEW_FIELDS)), _unquote).alias("fields"),
    )
    typed_columns = [
        _cast_field(get("fields", index), field)
        for index, field in enumerate(REVIEW_FIELDS)
    ]
    return parsed.select("file_id", *typed_columns)
