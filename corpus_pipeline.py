"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns,
including any extra ones. Filtering decisions are keyed on both id and text, so null or duplicate ids do not affect
other rows. The first stage drops null and empty texts, and the second drops duplicate rows. Text is never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from starsift.llm.decontamination import drop_contaminated
from starsift.llm.jaccard_join import drop_near_duplicates
from starsift.llm.jobs import trusted_ids
from starsift.llm.perplexity import drop_low_quality
from starsift.llm.piece_model import PieceModel
from starsift.llm.secret_scan import redact_secrets
from starsift.llm.staging import staged
from starsift.llm.tables import read_table
from starsift.llm.tokenization import round_trip
from starsift.session import rebalance_scan


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with unusually high perplexity for their language."""
    return drop_low_quality(rebalance_scan(docs), trusted_ids(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(rebalance_scan(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(
        rebalance_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets with a placeholder and recompute ``n_chars``. Null text stays null."""
    return redact_secrets(rebalance_scan(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` with BOS and EOS, and flag whether the round trip is ``lossless``."""
    encoded_df = round_trip(rebalance_scan(docs), PieceModel.load())
    lossless = (col("decoded") == coalesce("text", lit(""))).alias("lossless")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        lossless,
    )


STAGES = [
    ("quality_classifier", keep_fluent),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to the shared staging directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
