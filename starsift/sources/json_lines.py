"""Parse reviews from JSON strings, either file lines or topic payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from starsift.functions.arrays import evaluated_once
from starsift.functions.json import parse_object, to_single_line, cast_variant
from starsift.functions.json_documents import normalize_for_parser
from starsift.operators.joins import join_lookup
from starsift.operators.ranking import with_row_number
from starsift.schema import REVIEW_COLUMNS, REVIEW_FIELDS, SCORE_FIELDS, ReviewField
from starsift.session import materialize, rebalance_scan

# Input files may supply a numeric review id, while exports write the id as a string.
ID_FIELDS = (
    ReviewField("given_id", "_id", "bigint"),
    ReviewField("export_id", "_id", "string"),
)
FIELDS = {field.column: field for field in (*REVIEW_FIELDS, *SCORE_FIELDS, *ID_FIELDS)}


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as ``line_id``, ``file_id`` and ``line_text``.

    ``file_id`` is the file path, and ``line_id`` is a sequential line number across all files. Large files are
    read in parallel.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered = with_row_number(lines, ["file_id", "block", "read_order"], "line_id")
    return numbered.select("line_id", "file_id", "line_text")


def filter_new_files(lines: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return the lines of files not yet recorded in ``ingested``, with a ``source_file`` column added.

    ``source_file`` is a fingerprint of the file's id and lines, so it is independent of other files, and a modified
    file is treated as new.
    """
    digest = F.sum(xxhash64("file_id", "line_text").cast("decimal(38, 0)"))
    files = lines.groupBy("file_id").agg(
        concat_ws(":", count("*"), digest).alias("source_file")
    )
    new_files = materialize(
        files.join(
            ingested.select("source_file").dropna().distinct(),
            "source_file",
            "left_anti",
        )
    )
    return rebalance_scan(
        join_lookup(lines, new_files, "file_id", "inner", col("line_id")), like=lines
    )


def with_review_fields(
    df: DataFrame, text_column: str, columns: Sequence[str] = REVIEW_COLUMNS
) -> DataFrame:
    """Parse ``text_column`` into the typed review ``columns``, keeping every row.

    ``is_good`` is true if the text is exactly one strict JSON object. Missing fields and fields of the wrong
    JSON type are null; ``json`` holds the untyped fields for callers that need to distinguish the two.
    """
    fields = [FIELDS[name] for name in columns]
    names = [field.source_name for field in fields]
    normalized = df.withColumn(
        "_readable", normalize_for_parser(col(text_column), names)
    )
    parsed = normalized.withColumn(
        "json", evaluated_once(parse_object(col("_readable"), names))
    ).drop("_readable")
    values = {
        field.column: cast_variant(col("json")[field.source_name], field.sql_type)
        for field in fields
    }
    return parsed.withColumns({"is_good": col("json").isNotNull(), **values})


def raw_document_if_lossy(text_column: str, columns: Sequence[str]) -> Column:
    """Return the raw JSON as ``document`` if parsing it into ``columns`` may lose data, otherwise null.

    Data is lost for unknown, null or mistyped fields, numbers beyond double precision, and unpaired surrogates.
    """
    text = col(text_column)
    parsed_count = sum(col(name).isNotNull().cast("int") for name in columns)
    is_exact = (
        coalesce(F.abs("overall") < 2**53, lit(True))
        & ~text.contains("\\ud")
        & ~text.contains("\\uD")
    )
    is_lossless = (size(json_object_keys(text)) == parsed_count) & is_exact
    return when(is_lossless, None).otherwise(to_single_line(text)).alias("document")


def decode_reviews(
    df: DataFrame,
    text_column: str,
    columns: Sequence[str] = REVIEW_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Replace ``text_column`` with the parsed ``columns``. Drop malformed rows, or fail the job if ``strict``."""
    is_valid = col("is_good")
    if strict:
        row_json = to_json(struct(*df.columns))
        is_valid = when(is_valid, True).otherwise(
            raise_error(concat(lit("Not a JSON object: "), row_json))
        )
    return (
        with_review_fields(df, text_column, columns)
        .where(is_valid)
        .drop(text_column, "json", "is_good")
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines, malformed lines and reviews without text, and locate its first malformed line."""
    is_malformed = ~col("is_good")
    is_missing_text = col("is_good") & (coalesce("review_text", lit("")) == "")
    file_stats = materialize(
        with_review_fields(rebalance_scan(lines), "line_text", ["review_text"])
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_malformed).alias("bad_lines"),
            F.min(when(is_malformed, col("line_id"))).alias("first_bad_id"),
            count_if(is_missing_text).alias("lines_without_text"),
        )
    )
    # Count the lines up to the first malformed one to get its line number without sorting a large file.
    invalid_files = file_stats.where(col("bad_lines") > 0).select(
        "file_id", "first_bad_id"
    )
    positions = (
        join_lookup(
            lines.select("file_id", "line_id"),
            invalid_files,
            "file_id",
            "inner",
            col("line_id"),
        )
        .where(col("line_id") <= col("first_bad_id"))
        .groupBy("file_id")
        .agg(count("*").alias("first_bad_line"))
    )
    loadable = (col("bad_lines") == 0).alias("loadable")
    return file_stats.join(positions, "file_id", "left").select(
        "file_id",
        "line_count",
        "bad_lines",
        "first_bad_line",
        "lines_without_text",
        loadable,
    )
