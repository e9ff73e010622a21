"""Class balancing, splitting, sampling and shuffling. All are deterministic functions of a row's key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from starsift.functions.arrays import sequence_from_one
from starsift.functions.draws import (
    SEED,
    weighted_choice,
    poisson,
    random_bits,
    uniform,
)
from starsift.functions.labels import CLASSES, UNRATED, class_number
from starsift.operators.ranking import with_row_number, top_n

SPLITS = {"train": 0.8, "validation": 0.1, "test": 0.1}
# If a row's expected copy count exceeds this, its copies are generated in chunks across several tasks.
COPIES_PER_CHUNK = 10_000


def class_counts(labelled: DataFrame) -> DataFrame:
    """Count ``reviews`` per ``sentiment`` and assign a 0-based ``class_index`` by descending count."""
    counts = labelled.groupBy("sentiment").agg(count("*").alias("reviews"))
    ranked = top_n(counts, [desc("reviews"), "sentiment"], len((*CLASSES, UNRATED)))
    return ranked.select(
        "sentiment", "reviews", (col("place") - 1).alias("class_index")
    )


def class_sizes(labelled: DataFrame) -> dict[str, int]:
    """Return the row count of each class present, ordered by class index."""
    ranked = sorted(class_counts(labelled).collect(), key=lambda row: row.class_index)
    return {row.sentiment: row.reviews for row in ranked}


def class_index(sizes: Mapping[str, int]) -> Column:
    """Return the index of each row's ``sentiment`` in :func:`class_sizes`."""
    return class_number(col("sentiment"), list(sizes))


def _oversampling_ratios(sizes: Mapping[str, int]) -> dict[str, float]:
    """Return the sampling ratio each minority class needs to match the size of the majority class."""
    labels = sorted(
        (label for label in sizes if label != UNRATED),
        key=lambda label: (-sizes[label], label),
    )
    return {label: sizes[labels[0]] / sizes[label] for label in labels[1:]}


def with_copy_counts(
    labelled: DataFrame, sizes: Mapping[str, int], key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add ``copies``, the number of times each row occurs after class balancing.

    The majority class is unchanged and the others are sampled with replacement up to its size. Estimators use
    the count as a sample weight, so training never materializes the copies. Unrated rows get a count of 0.
    """
    minority_counts = [
        when(col("sentiment") == label, poisson(ratio, "balance", seed, col(key)))
        for label, ratio in _oversampling_ratios(sizes).items()
    ]
    return labelled.withColumn(
        "copies", coalesce(*minority_counts, (col("sentiment") != UNRATED).cast("int"))
    )


def oversample(
    labelled: DataFrame, sizes: Mapping[str, int], key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Return the balanced dataset with one full row per copy, numbered from 1 in ``copy_no``."""
    with_counts = with_copy_counts(labelled, sizes, key, seed)
    if max(_oversampling_ratios(sizes).values(), default=1) <= COPIES_PER_CHUNK:
        return with_counts.withColumn(
            "copy_no", explode(sequence_from_one(col("copies")))
        ).drop("copies")

    chunk_starts = sequence(lit(1), col("copies"), lit(COPIES_PER_CHUNK))
    chunks = with_counts.where(col("copies") > 0).withColumn(
        "_start", explode(chunk_starts)
    )
    repartitioned = chunks.repartition(
        labelled.sparkSession.sparkContext.defaultParallelism, key, "_start"
    )
    copy_numbers = sequence(
        "_start", least(col("_start") + (COPIES_PER_CHUNK - 1), "copies")
    )
    return repartitioned.withColumn("copy_no", explode(copy_numbers)).drop(
        "copies", "_start"
    )


def split_name(
    *key: Column, weights: Mapping[str, float] = SPLITS, seed: int = SEED
) -> Column:
    """Return the split assigned to the row or copy with this key. The split is not stratified."""
    return weighted_choice(uniform("split", seed, *key), weights)


def with_split(df: DataFrame, key: str = "row_id", seed: int = SEED) -> DataFrame:
    """Add ``split_name``: train, validation or test."""
    return df.withColumn("split_name", split_name(col(key), seed=seed))


def split(
    df: DataFrame,
    weights: Mapping[str, float] = SPLITS,
    key: str = "row_id",
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Return one DataFrame per split, with all columns. Every row belongs to exactly one split."""
    assigned_split = split_name(col(key), weights=weights, seed=seed)
    return {name: df.where(assigned_split == name) for name in weights}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_split_copy_counts(
    labelled: DataFrame, sizes: Mapping[str, int], key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add class-balanced counts: ``train_copies``, ``validation_copies``, ``test_copies`` and their sum, ``copies``.

    Randomly splitting a Poisson count gives an independent Poisson count per split (Poisson thinning), so these
    are sampled directly. The cost per row does not depend on its number of copies.
    """

    def split_copy_count(name: str, fraction: float) -> Column:
        minority_counts = [
            when(
                col("sentiment") == label,
                poisson(ratio * fraction, f"balance {name}", seed, col(key)),
            )
            for label, ratio in _oversampling_ratios(sizes).items()
        ]
        in_split = (col("sentiment") != UNRATED) & (
            split_name(col(key), seed=seed) == name
        )
        return coalesce(*minority_counts, in_split.cast("int"))

    split_counts = {
        f"{name}_copies": split_copy_count(name, fraction)
        for name, fraction in SPLITS.items()
    }
    return labelled.withColumns(split_counts).withColumn(
        "copies", sum(map(col, split_counts))
    )


def with_fold(
    df: DataFrame, num_folds: int, key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add a cross-validation ``fold``, from 1 to ``num_folds``."""
    return df.withColumn(
        "fold", (uniform("fold", seed, col(key)) * num_folds).cast("int") + 1
    )


def sample(
    df: DataFrame, fraction: float, key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Keep each row with probability ``fraction``."""
    return df.where(uniform("sample", seed, col(key)) < fraction)


def shuffle(df: DataFrame, key: str = "row_id", seed: int = SEED) -> DataFrame:
    """Add ``place``, the row's 1-based position in a random permutation of the whole table."""
    return with_row_number(df, [random_bits("shuffle", seed, col(key)), key])
