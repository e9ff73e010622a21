"""Tests for similarity search against a brute-force pairwise baseline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from starsift.plans import neighbors as jobs
from starsift.plans.sampling import class_counts_and_index
from tests import corpus
from tests.brute_force import distances
from tests.support import collect_by_key, measure_scratch_bytes


def _compute_recall(
    neighbors: dict[int, list[int]], candidates: list[int], data_dir: str
) -> float:
    hits = expected_count = 0
    for query, neighbor_ids in neighbors.items():
        distance_by_id = distances(data_dir)[query]
        assert (
            set(neighbor_ids) <= set(candidates)
            and len(set(neighbor_ids)) == len(neighbor_ids) <= 5
        )
        assert neighbor_ids == sorted(
            neighbor_ids, key=lambda key: (round(distance_by_id[key], 6), key)
        )
        assert all(distance_by_id[key] < 100 for key in neighbor_ids)
        nearest_distances = sorted(
            distance_by_id[key] for key in candidates if distance_by_id[key] < 100
        )[:5]
        expected_count += len(nearest_distances)
        hits += sum(
            distance_by_id[key] <= nearest_distances[-1] + 1e-6 for key in neighbor_ids
        )
    return hits / expected_count


def test_heavily_duplicated_reviews_produce_each_pair_once(spark, tables):
    texts = ["great cable"] * 1_200 + ["bad strap"] * 2 + ["", ""]
    tables.write(
        "training_reviews",
        [{"row_id": key, "review_text": text} for key, text in enumerate(texts)],
    )
    pairs_df = jobs.similar_review_pairs(spark, tables.path)
    summary = pairs_df.agg(
        F.count("*"), count_distinct("row_id_a", "row_id_b"), F.max("distance")
    ).first()
    assert summary == (1_200 * 1_199 // 2 + 1,) * 2 + (0.0,)


def test_search_has_full_recall_on_long_and_repetitive_reviews(spark, tables):
    rng = random.Random(1)

    def generate_words(count: int) -> list[str]:
        return ["".join(rng.choices("bcdfgklmnp", k=7)) for _ in range(count)]

    # Synthetic text: groups of long near-duplicates, and queries that repeat a short phrase from five other reviews.
    reviews = [([], 5.0)] * 6
    for shared_words in (generate_words(40) for _ in range(25)):
        reviews += [
            (shared_words + generate_words(10), stars)
            for stars in (None, 5.0, 5.0, 3.0, 1.0, 1.0)
        ]
    for phrase in (generate_words(3) for _ in range(15)):
        reviews += [
            (phrase * 9, None),
            *((phrase + generate_words(20), 5.0) for _ in range(5)),
        ]
    rows = [
        {"row_id": key, "review_text": " ".join(text), "overall": n}
        for key, (text, n) in enumerate(reviews)
    ]
    tables.write("training_reviews", rows)

    neighbors = {row["row_id"]: [] for row in rows if not row["overall"]}
    for row in sorted(jobs.nearest_rated_reviews(spark, tables.path).collect()):
        neighbors[row.row_id].append(row.neighbor_id)
    assert (
        _compute_recall(
            neighbors, [row["row_id"] for row in rows if row["overall"]], tables.path
        )
        == 1
    )


def _generate_random_vectors(spark, num_rows: int, density: float, seed: int):
    """Return random term counts (some above one), weighted per bucket, as both a matrix and a DataFrame."""
    counts = np.random.default_rng(seed).poisson(
        density * np.linspace(1.8, 0.2, 200), (num_rows, 200)
    )
    matrix = counts * np.repeat([1.0, 2.0, 3.0, 4.0], 50)
    return matrix, spark.createDataFrame(
        list(enumerate(map(Vectors.dense, matrix))), ["row_id", "vector"]
    )


def test_rated_reviews_are_not_written_once_per_term(spark, tables, setting):
    setting("spark.sql.shuffle.partitions", "64")
    tables.write("training_reviews", corpus.generate_long_reviews(600, words=100))
    vector_bytes = 12 * 600 * 100
    assert (
        0
        < measure_scratch_bytes(
            spark, lambda: jobs.nearest_rated_reviews(spark, tables.path).collect()
        )
        < 8 * vector_bytes
    )


def test_duplicates_map_to_first_occurrence_in_skewed_data(spark, tables):
    texts = ["Great cable!", "", "bad strap"] * 5_000 + ["plain pedal"]
    tables.write(
        "training_reviews",
        [{"row_id": key, "review_text": text} for key, text in enumerate(texts)],
    )
    expected = [
        (key, key % 3, 5_000) if text else (key, key, 1)
        for key, text in enumerate([*texts[:-1], ""])
    ]
    assert sorted(jobs.first_review_copies(spark, tables.path).collect()) == expected


def test_knn_predicts_median_neighbor_class_for_validation_reviews(spark, corpus_dir):
    rows = collect_by_key(jobs.knn_holdout(spark, corpus_dir), "row_id")
    class_indices = dict(
        class_counts_and_index(spark, corpus_dir)
        .select("sentiment", "class_index")
        .collect()
    )
    neighbors = {
        key: row["neighbor_ids"]
        for key, row in rows.items()
        if row["split_name"] == "validation"
    }

    assert all(
        row["neighbor_ids"] is row["predicted"] is None
        for key, row in rows.items()
        if key not in neighbors
    )
    for key, neighbor_ids in neighbors.items():
        votes = sorted(
            (rows[neighbor_id]["sentiment"] for neighbor_id in neighbor_ids),
            key=class_indices.get,
        )
        assert rows[key]["predicted"] == (votes[len(votes) // 2] if votes else None)
    train_ids = [key for key, row in rows.items() if row["split_name"] == "train"]
    assert _compute_recall(neighbors, train_ids, corpus_dir) == 1


def test_knn_training_reviews_are_not_written_once_per_term(spark, tables, setting):
    setting("spark.sql.shuffle.partitions", "64")
    tables.write("training_reviews", corpus.generate_long_reviews(600, words=100))
    vector_bytes = 12 * 600 * 100
    assert (
        0
        < measure_scratch_bytes(
            spark, lambda: jobs.knn_holdout(spark, tables.path).collect()
        )
        < 8 * vector_bytes
    )


def test_knn_scratch_usage_is_below_total_vector_size(spark, tables):
    tables.write("training_reviews", corpus.generate_long_reviews(3_000, words=200))
    vector_bytes = 12 * 3_000 * 200
    assert (
        0
        < measure_scratch_bytes(
            spark, lambda: jobs.knn_holdout(spark, tables.path).collect()
        )
        < vector_bytes
    )


@pytest.mark.parametrize("job", [jobs.similar_review_pairs, jobs.nearest_rated_reviews])
def test_single_review_has_no_neighbors(spark, tables, job):
    tables.write("training_reviews", [{"row_id": 1, "review_text": "great cable"}])
    assert job(spark, tables.path).isEmpty()
