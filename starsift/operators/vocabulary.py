"""Vocabulary statistics computed on raw (unhashed) terms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    inline_outer,
    lit,
    log,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType

from starsift.functions.labels import CLASSES
from starsift.operators.features import TermSpace
from starsift.operators.preparation import WORD_LIST, TextMeasure, PreparedBatch
from starsift.operators.ranking import top_n
from starsift.operators.word_batches import WordBatch

# A HyperLogLog sketch of 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def term_frequencies(*ngram_sizes: int) -> TextMeasure:
    """Return a measure of each text's distinct lemma n-grams (``terms``) and their counts (``uses``).

    With one row per text and term, a single aggregation gives term and document frequency without a global distinct.
    """

    def compute(batch: PreparedBatch) -> list[pa.Array]:
        terms = WordBatch.merged([batch.lemmas.runs(n) for n in ngram_sizes])
        indices, counts = terms.tallies(np.arange(len(terms.distinct)))
        return [
            pa.ListArray.from_arrays(
                indices.offsets, terms.distinct.take(indices.values)
            ),
            counts,
        ]

    return TextMeasure({"terms": WORD_LIST, "uses": ArrayType(IntegerType())}, compute)


def _explode_terms(term_counts: DataFrame, *keep_cols: str) -> DataFrame:
    return term_counts.select(
        *keep_cols, inline(arrays_zip("terms", "uses")).alias("term", "uses")
    )


def frequent_terms(df: DataFrame, min_reviews: int, size: int) -> DataFrame:
    """Return the ``size`` most frequent terms that occur in at least ``min_reviews`` reviews, indexed from 0.

    ``df`` must have the columns produced by :func:`term_frequencies`.
    """
    term_stats = (
        _explode_terms(df)
        .groupBy("term")
        .agg(F.sum("uses").alias("occurrences"), F.count("*").alias("doc_freq"))
    )
    top_terms = top_n(
        term_stats.where(col("doc_freq") >= min_reviews),
        [desc("occurrences"), "term"],
        size,
    )
    return top_terms.select(
        "term", (col("place") - 1).alias("term_index"), "occurrences", "doc_freq"
    )


def top_terms_by_class(df: DataFrame, num_reviews: int, count: int) -> DataFrame:
    """Return the top ``count`` terms per class by total TF-IDF.

    ``df`` must have the columns produced by :func:`term_frequencies`, and ``num_reviews`` is its row count.
    """
    class_counts = [
        F.sum(when(col("sentiment") == name, col("uses"))).alias(name)
        for name in CLASSES
    ]
    weighted = (
        _explode_terms(df, "sentiment")
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"), *class_counts)
        .unpivot(["term", "doc_freq"], list(CLASSES), "sentiment", "occurrences")
        .where(col("occurrences") > 0)
        .withColumn(
            "weight",
            col("occurrences") * log((num_reviews + 1) / (col("doc_freq") + 1)),
        )
    )
    # Spark applies the limit in each task before the shuffle, so no partition receives all of a class's terms.
    rank = row_number().over(
        Window.partitionBy("sentiment").orderBy(desc("weight"), "term")
    )
    return weighted.withColumn("place", rank).where(col("place") <= count)


def estimate_bucket_load(df: DataFrame, spaces: Sequence[TermSpace]) -> DataFrame:
    """Estimate the number of distinct terms per hash bucket with HyperLogLog.

    ``df`` must have an array column of terms for each space, named after that space.
    """
    exploded = df.select(inline(arrays_zip(*[space.name for space in spaces])))

    def summarize_space(space: TermSpace) -> Column:
        return struct(
            lit(space.name).alias("term_kind"),
            lit(space.buckets).alias("buckets"),
            F.count(space.name).alias("occurrences"),
            hll_sketch_estimate(hll_sketch_agg(space.name, SKETCH_BITS)).alias(
                "distinct_terms"
            ),
        )

    space_stats = exploded.agg(
        array(*map(summarize_space, spaces)).alias("spaces")
    ).select(inline_outer("spaces"))
    return space_stats.withColumn(
        "terms_per_bucket", col("distinct_terms") / col("buckets")
    )
