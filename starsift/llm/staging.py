"""Helpers for materializing intermediate tables and joining results back to documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from starsift.operators.joins import join_lookup
from starsift.session import changed_settings
from starsift.sources.folders import Folder

_STAGING_CONF = {
    # Shuffle files are not needed once the table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each batch sent to Python has several copies in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def staged(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and read it back.

    Unlike a checkpoint, the table is columnar and has a known size, so downstream steps read only the columns they
    need. It has the lifetime of ``folder``, or of the application if no folder is given.
    """
    spark = df.sparkSession
    path = ((folder or Folder.scratch(spark, "corpus")) / uuid.uuid4().hex).path
    with changed_settings(spark, _STAGING_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join only if it shuffles both sides. It would not shuffle an aggregate that is already
    partitioned by the join key, so the key is wrapped in a no-op expression that hides the partitioning.
    """
    return df.join(totals.withColumn(key, greatest(key, key)), key, how)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key(*content_cols: Column | str) -> Column:
    """Build a non-null key from ``doc_id`` and a hash of ``content_cols`` to distinguish documents sharing an id."""
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64(*content_cols)))


def filter_by_keys(
    documents: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Return documents whose ``key`` is (``left_semi``) or is not (``left_anti``) in the single column of ``keys``.

    Texts are shuffled only if the measured size of ``keys`` is too large to broadcast. All columns are preserved.
    """
    keyed_documents = documents.select(struct("*").alias("document"), key.alias("key"))
    salt_by = struct("document.doc_id", "document.text")
    return join_lookup(
        keyed_documents, keys.toDF("key").distinct(), "key", how, salt_by
    ).select("document.*")
