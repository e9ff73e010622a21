"""Test that class balancing, splitting, sampling and shuffling are unbiased and reproducible."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    spark_partition_id,
    variance,
)

from starsift.functions.draws import poisson
from starsift.operators import sampling
from starsift.plans import ingest
from starsift.plans import sampling as jobs
from starsift.sources.tables import Tables
from tests import corpus
from tests.support import assert_same_rows, collect_by_key, read_rows


def _is_within_sampling_tolerance(
    observed: int, num_rows: int, probability: float
) -> bool:
    return (
        abs(observed - num_rows * probability)
        <= 4 * math.sqrt(num_rows * probability * (1 - probability)) + 1
    )


@pytest.mark.parametrize("mean", [0.5, 1.0, 7.3, 400.0, 5_000.0])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    samples_df = spark.range(20_000).select(
        poisson(mean, "test", 1, col("id")).alias("times")
    )
    sample_mean, sample_variance = samples_df.agg(
        avg("times"), variance("times")
    ).first()
    assert sample_mean == pytest.approx(mean, abs=4 * math.sqrt(mean / 20_000))
    assert sample_variance == pytest.approx(mean, rel=0.06)


def test_oversampling_balances_classes(spark, corpus_dir, tmp_path):
    rated = {
        row["row_id"]: row for row in corpus.reviews() if row["sentiment"] != "Unknown"
    }
    result = collect_by_key(
        jobs.oversample_classes(spark, corpus_dir, output=str(tmp_path)), "row_id"
    )

    assert {key: row["sentiment"] for key, row in result.items()} == {
        key: rated[key]["sentiment"] for key in rated
    }
    copies = {
        name: [row["copies"] for row in result.values() if row["sentiment"] == name]
        for name in corpus.CLASSES
    }
    assert set(copies["Positive"]) == {1}
    majority_count = len(copies["Positive"])
    assert all(
        abs(sum(counts) - majority_count) < 4 * math.sqrt(majority_count)
        for counts in copies.values()
    )

    written = Counter(
        spark.read.parquet(f"{tmp_path}/version=1")
        .select("row_id", "review_text")
        .collect()
    )
    assert written == Counter(
        {(key, rated[key]["review_text"]): row["copies"] for key, row in result.items()}
    )


@pytest.mark.parametrize(
    "stars", [[], [None], [1.0, 1.0]], ids=["no rows", "none rated", "one class"]
)
def test_oversampling_handles_missing_classes(spark, tables, stars):
    tables.write(
        "training_reviews",
        [{"row_id": index, "overall": value} for index, value in enumerate(stars)],
    )
    assert [
        row.copies for row in jobs.oversample_classes(spark, tables.path).collect()
    ] == [1] * stars.count(1.0)


def test_minority_class_oversampling_is_distributed_across_tasks(spark):
    df = spark.createDataFrame([(1, "Negative")], "row_id long, sentiment string")
    copies_df = sampling.oversample(
        df, {"Positive": 100_000, "Negative": 1}
    ).withColumn("task", spark_partition_id())
    total, distinct, tasks = copies_df.agg(
        count("*"), count_distinct("copy_no"), count_distinct("task")
    ).first()
    assert total == distinct == pytest.approx(100_000, abs=1_500)
    assert tasks > 1


def test_split_counts_are_computed_without_materializing_copies(spark):
    df = spark.createDataFrame([(1, "Negative")], "row_id long, sentiment string")
    (row,) = sampling.with_split_copy_counts(
        df, {"Positive": 10**9, "Negative": 1}
    ).collect()
    assert row[2:] == pytest.approx((8e8, 1e8, 1e8, 1e9), rel=1e-3)


def test_split_is_unbiased_across_classes_and_id_ranges(spark, corpus_dir):
    rows = corpus.reviews()
    split_by_id = dict(jobs.split_reviews(spark, corpus_dir).collect())
    assert len(split_by_id) == len(rows)
    for group in (
        rows,
        rows[:200],
        rows[-200:],
        [row for row in rows if row["sentiment"] == "Negative"],
    ):
        sizes = Counter(split_by_id[row["row_id"]] for row in group)
        assert all(
            _is_within_sampling_tolerance(sizes[name], len(group), ratio)
            for name, ratio in sampling.SPLITS.items()
        )


def test_union_of_splits_equals_input(spark, corpus_dir):
    reviews_df = Tables(spark, corpus_dir).read("training_reviews")
    assert_same_rows(
        sampling.union_all(sampling.split(reviews_df).values()), reviews_df
    )


def test_shuffling_produces_random_permutation(spark, corpus_dir):
    positions = np.array(
        [row.place for row in sorted(jobs.shuffle_reviews(spark, corpus_dir).collect())]
    )
    assert sorted(positions) == list(range(1, len(corpus.reviews()) + 1))
    assert abs(np.corrcoef(positions, np.arange(len(positions)))[0, 1]) < 4 / math.sqrt(
        len(positions)
    )
    assert np.sum(np.abs(np.diff(positions)) == 1) < 10


def test_holdout_sample_drops_only_ratings_and_can_be_published(
    spark, awkward_dir, tmp_path
):
    source = {row["row_id"]: row for row in read_rows(awkward_dir, "training_reviews")}
    sample = collect_by_key(
        jobs.holdout_sample(spark, awkward_dir, output=str(tmp_path), fraction=0.6),
        "row_id",
    )

    assert _is_within_sampling_tolerance(len(sample), len(source), 0.6)
    assert all(
        row.items() <= source[key].items() and "overall" not in row
        for key, row in sample.items()
    )
    published = ingest.publish_review_lines(
        spark, awkward_dir, source=f"{tmp_path}/version=1"
    ).collect()
    assert Counter(row.review_text for row in published) == Counter(
        row["review_text"] for row in sample.values()
    )
    assert not any("overall" in json.loads(row.payload) for row in published)


@pytest.mark.parametrize(
    "job",
    [
        jobs.oversample_classes,
        jobs.split_reviews,
        jobs.shuffle_reviews,
        jobs.holdout_sample,
    ],
)
def test_sampling_depends_on_seed_not_row_order(spark, corpus_dir, tables, job):
    tables.write("training_reviews", reversed(corpus.reviews()))
    baseline = collect_by_key(job(spark, corpus_dir), "row_id")
    assert collect_by_key(job(spark, tables.path), "row_id") == baseline
    assert collect_by_key(job(spark, tables.path, seed=7), "row_id") != baseline
