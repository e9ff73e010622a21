"""Read and write the JSON log of the consumer's predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode, struct, when, xxhash64

from starsift.functions.arrays import evaluated_once
from starsift.functions.display import NOT_AVAILABLE
from starsift.functions.json import parse_object_array, cast_variant
from starsift.functions.json_documents import normalize_array_for_parser
from starsift.schema import SCORE_FIELDS, TABLE_SCHEMAS
from starsift.sources.exports import read_json, write_json
from starsift.sources.folders import Folder
from starsift.sources.json_lines import FIELDS

ID_FIELDS = (FIELDS["reviewer_id"], FIELDS["asin"])
ENTRY_FIELDS = (*ID_FIELDS, FIELDS["review_text"], *SCORE_FIELDS)
ENTRY_KEY = ("origin", "origin_id", "entry_no")
ENTRY_SCHEMA = "origin string, origin_id bigint, entry_no int, " + ", ".join(
    f"{field.column} {field.sql_type}" for field in ENTRY_FIELDS
)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read whole log files as ``log_id`` and ``file_text``. The result is empty if ``path`` does not exist."""
    if not Folder(spark, path).exists():
        return spark.createDataFrame([], TABLE_SCHEMAS["log_files"])
    files = spark.read.option("ignoreCorruptFiles", True).text(path, wholetext=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("log_id"), col("value").alias("file_text")
    )


def parse_log_entries(files: DataFrame) -> DataFrame:
    """Explode each log file's JSON array into entries. A malformed file yields no rows.

    Files that may have been rejected only because of Spark's parser limits are normalized and parsed again.
    """
    text = col("file_text")
    names = [field.source_name for field in ENTRY_FIELDS]
    parsed = files.withColumn(
        "objects", evaluated_once(parse_object_array(text, names))
    )
    parsed = parsed.withColumn(
        "flattened", normalize_array_for_parser(when(col("objects").isNull(), text))
    )
    objects = coalesce("objects", parse_object_array(col("flattened"), names))
    return parsed.select(
        "log_id", posexplode(objects).alias("position", "entry")
    ).select(
        lit("log").alias("origin"),
        col("log_id").alias("origin_id"),
        (col("position") + 1).alias("entry_no"),
        *[
            cast_variant(col("entry")[field.source_name], field.sql_type).alias(
                field.column
            )
            for field in ENTRY_FIELDS
        ],
    )


def omitted_ids() -> Column:
    """Flag the id fields that are absent from a parsed message, as opposed to present with a non-string value."""
    missing_flags = [
        col("json")[field.source_name].isNull().alias(field.column)
        for field in ID_FIELDS
    ]
    return struct(*missing_flags).alias("omitted")


def messages_to_entries(scored: DataFrame) -> DataFrame:
    """Build a log entry for each scored message with text. Ids flagged by :func:`omitted_ids` are logged as N/A."""

    def fill_missing_id(name: str) -> Column:
        return (
            when(col("omitted")[name], NOT_AVAILABLE).otherwise(col(name)).alias(name)
        )

    return scored.where(col("review_text").isNotNull()).select(
        lit("message").alias("origin"),
        col("message_id").alias("origin_id"),
        lit(1).alias("entry_no"),
        *[
            fill_missing_id(field.column) if field in ID_FIELDS else field.column
            for field in ENTRY_FIELDS
        ],
    )


class PredictionLog:
    """An append-only prediction log in JSON Lines format."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def read(self) -> DataFrame:
        paths = [
            f"{self.folder.path}/{name}" for name in self.folder.names("entries-*")
        ]
        return read_json(self.folder.spark, paths, ENTRY_SCHEMA)

    def append(self, entries: DataFrame, label: str) -> None:
        """Append ``entries``, skipping the write if ``label`` has already been written."""
        self.folder.publish(f"entries-{label}", lambda path: write_json(entries, path))

    def extend(self, entries: DataFrame) -> None:
        """Append only the ``entries`` that are not already in the log."""
        batch_count = len(self.folder.names("entries-*"))
        if batch_count:
            entries = entries.join(
                self.read().select(*ENTRY_KEY), list(ENTRY_KEY), "left_anti"
            )
        self.append(entries, f"extension-{batch_count}")
