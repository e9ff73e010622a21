"""Review message topics, backed by a folder of Parquet files or by Kafka.

Both backends provide ``message_id``, ``received_at`` and ``payload`` to consumers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, shiftleft

from starsift.functions.dates import to_utc_timestamp_ntz
from starsift.functions.json import to_single_line
from starsift.operators.ranking import with_ids_after
from starsift.schema import TABLE_SCHEMAS
from starsift.session import rebalance_scan
from starsift.sources.folders import Folder
from starsift.sources.json_lines import filter_new_files, with_review_fields
from starsift.sources.tables import stream_parquet

KAFKA_SCHEME = "kafka://"
# A Kafka message id is the offset shifted left by this many bits, plus the partition number.
PARTITION_BITS = 16
MESSAGE_SCHEMA = TABLE_SCHEMAS["review_messages"]


def lines_to_messages(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``line_id`` and ``payload`` for each valid line. All JSON fields pass through unchanged."""
    valid_lines = with_review_fields(lines, "line_text", columns=[]).where("is_good")
    return valid_lines.select(
        "line_id", to_single_line(col("line_text")).alias("payload"), *extra_columns
    )


class FolderTopic:
    """A topic stored as Parquet files, with one subfolder per published batch."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        folder.create()

    def publish(self, lines: DataFrame) -> DataFrame:
        """Append a message for each valid line of the files not yet published, and read the messages back."""
        published = self.read(f"{MESSAGE_SCHEMA}, source_file string")
        ids = published.select("message_id").unionByName(
            lines.select("line_id"), allowMissingColumns=True
        )
        last_id, *line_range = (
            ids.agg(F.max("message_id"), F.min("line_id"), F.max("line_id"))
            .fillna(0)
            .first()
        )
        messages = lines_to_messages(filter_new_files(lines, published), "source_file")
        messages = with_ids_after(
            messages, last_id, "line_id", line_range, "message_id"
        )
        timestamped = messages.withColumn(
            "received_at", to_utc_timestamp_ntz(current_timestamp())
        )
        batch_path = self.folder.publish(
            f"lines-{uuid.uuid4().hex}", timestamped.write.parquet
        )
        return self.folder.spark.read.schema("line_id bigint, payload string").parquet(
            batch_path
        )

    def read(self, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        return (
            self.folder.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )

    def stream(self, whole_backlog: bool = False) -> DataFrame:
        return stream_parquet(self.folder, MESSAGE_SCHEMA, whole_backlog)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Ids derive from partition and offset, so they are stable across replays."""
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        to_utc_timestamp_ntz(col("timestamp")).alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, servers: str, name: str) -> None:
        self.spark = spark
        self.name = name
        self._connection = {"kafka.bootstrap.servers": servers}

    def publish(self, lines: DataFrame) -> DataFrame:
        """Send a message for each valid line with at-least-once delivery, and return the messages."""
        messages = lines_to_messages(rebalance_scan(lines))
        values = messages.select(col("payload").alias("value"))
        values.write.format("kafka").options(**self._connection, topic=self.name).save()
        return messages

    def stream(self, whole_backlog: bool = False) -> DataFrame:
        """Stream from the earliest offset. Offsets are ordered, so batches stay bounded even with ``whole_backlog``."""
        reader = self.spark.readStream.format("kafka")
        reader = reader.options(
            **self._connection, subscribe=self.name, startingOffsets="earliest"
        )
        reader = reader.option(
            "maxOffsetsPerTrigger",
            1_000_000 * self.spark.sparkContext.defaultParallelism,
        )
        return from_kafka_records(reader.load())


def open_topic(spark: SparkSession, location: str | None) -> FolderTopic | KafkaTopic:
    """The topic at ``kafka://servers/name`` or in a folder; a scratch folder if no location is given."""
    if location and location.startswith(KAFKA_SCHEME):
        servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
        if not (servers and name):
            raise ValueError(f"Expected {KAFKA_SCHEME}servers/name, got {location}")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(Folder.given_or_scratch(spark, location, "topic"))
