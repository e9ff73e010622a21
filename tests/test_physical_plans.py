"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from starsift.plans import features, ingest, reports, scoring, text
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        ingest.read_review_lines,
        text.lemmatize_reviews,
        text.review_polarity,
        text.misspelled_words,
        features.hashed_bigram_counts,
        scoring.prepare_serving_features,
        scoring.check_saved_model,
    ],
)
def test_text_jobs_avoid_shuffles_and_row_at_a_time_udfs(spark, awkward_dir, job):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") <= 1


def test_each_line_is_parsed_once(spark, awkward_dir):
    assert (
        get_physical_plan(ingest.read_review_lines(spark, awkward_dir)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.top_products, {"asin"}),
        (reports.top_product_details, {"asin", "predicted_sentiment"}),
        (reports.prediction_metrics, {"overall", "predicted_sentiment"}),
        (
            reports.product_sentiment_shift,
            {"asin", "unix_review_time", "predicted_sentiment"},
        ),
    ],
)
def test_reports_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, awkward_dir, job, columns
):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert set(re.findall(r"(\w+):", plan.partition("ReadSchema:")[2])) == columns
    assert plan.count("Exchange") == 1 and "partial_" in plan.partition("Exchange")[2]


def test_time_filter_is_pushed_down_to_file_scan(spark, awkward_dir):
    plan = get_physical_plan(reports.product_sentiment_shift(spark, awkward_dir))
    assert "GreaterThan(unix_review_time" in plan.partition("PushedFilters")[2]


def test_top_products_are_broadcast_without_shuffling_reviews(spark, awkward_dir):
    plan = get_physical_plan(reports.top_product_reviews(spark, awkward_dir))
    reviews_plan, _, broadcast_plan = plan.partition("BroadcastExchange")
    assert (
        "Exchange" not in reviews_plan
        and "TakeOrderedAndProject(limit=3" in broadcast_plan
    )
