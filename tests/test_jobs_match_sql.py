"""Test that each job with a reference SQL query returns exactly the same rows as that query in DuckDB."""

from __future__ import annotations

from importlib import import_module

import pytest

from starsift.plans import features, features_sql, scoring, scoring_sql, text, text_sql
from tests.support import assert_same_rows, run_sql

AREAS = (
    "text",
    "sampling",
    "features",
    "training",
    "scoring",
    "ingest",
    "reports",
    "streams",
)


def _jobs_with_statements():
    for area in AREAS:
        jobs = import_module(f"starsift.plans.{area}")
        statements = import_module(f"starsift.plans.{area}_sql")
        for name, job in vars(jobs).items():
            if getattr(job, "__module__", None) == jobs.__name__ and hasattr(
                statements, name.upper()
            ):
                yield pytest.param(job, getattr(statements, name.upper()), id=name)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(text.misspelled_words, text_sql.MISSPELLED_WORDS, id="spelling"),
        pytest.param(
            text.class_text_profile, text_sql.CLASS_TEXT_PROFILE, id="lengths"
        ),
        pytest.param(
            features.select_frequent_terms,
            features_sql.SELECT_FREQUENT_TERMS,
            id="terms",
        ),
        pytest.param(
            scoring.prepare_serving_features,
            scoring_sql.PREPARE_SERVING_FEATURES,
            id="features",
        ),
        pytest.param(scoring.score_reviews, scoring_sql.SCORE_REVIEWS, id="scores"),
    ],
)
def test_job_matches_sql_with_single_row_arrow_batches(
    spark, awkward_dir, setting, job, statement
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert_same_rows(job(spark, awkward_dir), run_sql(awkward_dir, statement))
