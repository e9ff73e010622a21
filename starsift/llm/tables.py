"""Readers for corpus input tables, each stored as a Parquet file or directory named after the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from starsift.session import rebalance_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if its file layout would leave cores idle."""
    return rebalance_scan(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the third of document ids held out from training for evaluation. Null ids are not held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
