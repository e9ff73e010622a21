"""Test that approximate statistics stay within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from starsift.plans import features, reports
from tests.awkward import NAN


@pytest.fixture
def stored(tables) -> list[dict]:
    """Write and return store rows with more products than the sketch has counters, heavy hitters first."""
    rng = random.Random(2)
    products = (
        ["hot"] * 20_000
        + ["borderline"] * 500
        + ["light"] * 249
        + [f"p{n}" for n in range(29_251)]
    )
    rows = [
        {
            "review_id": key,
            "asin": product,
            "review_text": rng.choice(
                [None, "👍" * rng.randrange(300), "x" * rng.randrange(30)]
            ),
            "polarity": rng.choice([None, NAN, rng.uniform(-1, 1)]),
        }
        for key, product in enumerate([*products, *[None, ""] * 2_000])
    ]
    tables.write("review_store", rows)
    return rows


def test_approx_top_products_returns_only_heavy_hitters(spark, tables, stored):
    estimated_counts = dict(reports.approx_top_products(spark, tables.path).collect())
    assert estimated_counts == pytest.approx({"hot": 20_000, "borderline": 500}, abs=25)


def test_quantiles_are_within_rank_error_bound(spark, tables, stored):
    measures = {
        "reviews_per_product": list(
            Counter(row["asin"] for row in stored if row["asin"]).values()
        ),
        "text_length": [
            len(row["review_text"]) for row in stored if row["review_text"] is not None
        ],
        "polarity": [
            row["polarity"] for row in stored if row["polarity"] not in (None, NAN)
        ],
    }
    rows = reports.approx_volume_statistics(spark, tables.path).collect()
    assert len(rows) == 15
    for measure, percentile, count, estimate in rows:
        values = np.array(measures[measure])
        assert count == len(values) and estimate in values
        assert (
            np.mean(values < estimate) - 0.002
            <= percentile / 100
            <= np.mean(values <= estimate) + 0.002
        )


def test_empty_store_has_no_estimates(spark, tables):
    assert reports.approx_top_products(spark, tables.path).isEmpty()
    assert [
        row[2:]
        for row in reports.approx_volume_statistics(spark, tables.path).collect()
    ] == [(0, None)] * 15


@pytest.mark.parametrize("reviews", [0, 3, 4_000])
def test_approx_vocabulary_size_is_within_tolerance(spark, tables, reviews):
    rng = random.Random(6)
    texts = [
        ["".join(rng.choices("klmnopqr", k=5)) for _ in range(index % 20)]
        for index in range(reviews)
    ]
    tables.write(
        "training_reviews",
        [
            {"row_id": key, "review_text": " ".join(text)}
            for key, text in enumerate(texts)
        ],
    )
    terms = {
        "unigram": sum(texts, []),
        "bigram": [pair for text in texts for pair in pairwise(text)],
    }

    rows = features.approx_vocabulary_size(spark, tables.path).collect()

    assert [row[:2] for row in rows] == [("unigram", 10_000), ("bigram", 5_000)]
    for row in rows:
        assert row.occurrences == len(terms[row.term_kind])
        assert row.distinct_terms == pytest.approx(
            len(set(terms[row.term_kind])), rel=0.03
        )
        assert row.terms_per_bucket == row.distinct_terms / row.buckets
