"""Test that jobs return the same results when tasks fail partway through and are retried."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from starsift.plans import features, ingest, reports, sampling, scoring
from starsift.sources.tables import Tables
from tests.support import assert_same_rows, fail_first_task_attempt, collect_rows

REVIEW_TABLES = ("training_reviews", "review_store", "review_lines")


@pytest.mark.parametrize(
    "job",
    [
        sampling.oversample_classes,
        sampling.shuffle_reviews,
        features.bigram_tfidf,
        ingest.bulk_load_store,
        scoring.apply_score_updates,
        reports.sort_reviews,
    ],
)
def test_results_are_deterministic_across_task_retries(
    spark, awkward_dir, monkeypatch, job
):
    expected = collect_rows(job(spark, awkward_dir))
    read = Tables.read

    def read_with_task_failures(tables: Tables, name: str) -> DataFrame:
        return (
            fail_first_task_attempt(read(tables, name))
            if name in REVIEW_TABLES
            else read(tables, name)
        )

    monkeypatch.setattr(Tables, "read", read_with_task_failures)

    assert_same_rows(job(spark, awkward_dir), expected)
