"""Interpolated modified Kneser-Ney estimation as aggregations over a table of n-gram counts.

    P(next | context) = weight(context, next) + backoff(context) * P(next | context without its first symbol)

The empty context backs off to the uniform distribution, and an unseen context backs off with weight 1.
(Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.)

Symbols are bytes. Each n-gram is encoded as a collision-free integer: a 1 followed by its bytes in base 256.
A context has at most 256 possible next bytes, so grouping by context produces no hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_if,
    element_at,
    inline,
    least,
    lit,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
)

from starsift.llm.staging import staged
from starsift.operators.joins import join_lookup
from starsift.sources.folders import Folder

MAX_ORDER = 7
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def _suffix(ngram: Column, length: int) -> Column:
    return ngram % 256**length + 256**length


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding symbols) for lower orders."""
    ngram = col("gram")
    extensions = [
        struct(
            lit(length).alias("length"),
            _suffix(ngram, length).alias("gram"),
            _suffix(ngram, length + 1),
        )
        for length in range(1, order)
    ]
    lower_order = (
        counts.select("lang", inline(array(*extensions)))
        .distinct()
        .groupBy("lang", "length", "gram")
        .count()
    )
    return lower_order.unionByName(counts.withColumn("length", lit(order)))


def _estimate_discounts(adjusted: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` for each ``level`` from the number of n-grams with counts 1 to 4."""
    count_freqs = {count: count_if(col("count") == count) for count in range(1, 5)}
    ratio = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])
    estimates = [
        count
        - (count + 1) * ratio * try_divide(count_freqs[count + 1], count_freqs[count])
        for count in (1, 2, 3)
    ]
    is_valid = (
        (count_freqs[4] > 0)
        & (estimates[0] > 0)
        & (estimates[1] > 0)
        & (estimates[2] > 0)
    )
    discounts = when(is_valid, array(*estimates)).otherwise(
        lit(list(FALLBACK_DISCOUNTS))
    )
    return adjusted.groupBy("level").agg(discounts.alias("discounts"))


def estimate(counts: DataFrame, order: int) -> DataFrame:
    """Estimate one model per language from the ``lang``, ``gram`` and ``count`` of the highest-order n-grams.

    The result has one row per ``lang`` and ``context``, with its ``backoff`` weight, the observed next bytes
    (``followers``) and their ``weights``.
    """
    with Folder.temporary(counts.sparkSession, "ngrams") as folder:
        adjusted = staged(_adjusted_counts(staged(counts, folder), order), folder)
        adjusted = adjusted.withColumn("level", concat_ws(":", "length", "lang"))
        ngrams = join_lookup(
            adjusted,
            staged(_estimate_discounts(adjusted), folder),
            "level",
            "inner",
            col("gram"),
        )

        discount = element_at("discounts", least("count", lit(3)).cast("int"))
        next_byte = (col("gram") % 256).cast("short").alias("byte")
        follower = struct(next_byte, (col("count") - discount).alias("rest"))
        contexts = ngrams.groupBy("lang", shiftright("gram", 8).alias("context")).agg(
            F.sum("count").alias("total"),
            F.sum(discount).alias("taken"),
            collect_list(follower).alias("seen"),
        )
        weights = transform(
            "seen", lambda entry: (entry["rest"] / col("total")).cast("float")
        ).alias("weights")
        backoff = (col("taken") / col("total")).cast("float").alias("backoff")
        return staged(
            contexts.select(
                "lang", "context", backoff, col("seen.byte").alias("followers"), weights
            )
        )
