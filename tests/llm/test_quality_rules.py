"""Tests for text quality signals and host blocking. All hosts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from starsift.llm.quality_rules import (
    BetaPrior,
    apply_quality_rules,
    domain_of,
    compute_text_signals,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    apply_column_function,
    collect_by_key,
    get_physical_plan,
    collect_rows,
)

GOOD, BAD = generate_text(80, seed=1), "too short"


def test_text_signals_match_reference(spark):
    multiline_text = "a b\n \n \na b\na b \n\na b\r\na b"
    texts = [
        *EDGE_CASE_TEXTS,
        multiline_text,
        "x y z q x y z",
        "a a a",
        "a a a a",
        "A b c a b c",
        "<b>#1 & 5$</b>",
        generate_text(80_000, 2),
    ]
    signals_df = compute_text_signals(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    assert "Python" not in get_physical_plan(
        signals_df
    ) and "Exchange" not in get_physical_plan(signals_df)
    for doc_id, row in collect_by_key(signals_df, "doc_id").items():
        assert row == {
            "doc_id": doc_id,
            "host": None,
            **brute_force.compute_quality_signals(texts[doc_id]),
        }


def test_urls_and_hostnames_normalize_to_same_host(spark):
    addresses = [
        "https://me@WWW.Shop.example:8080/a?b=c@d",
        "shop.example.",
        "shop.example/x",
        "",
        None,
    ]
    assert (
        apply_column_function(spark, domain_of, addresses)
        == ["shop.example"] * 3 + [None] * 2
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"]
)
def test_blocks_only_hosts_with_high_failure_rate_over_many_documents(
    spark, max_broadcast_bytes
):
    pages_by_host = {f"fine{n}.example": [GOOD] * 18 + [BAD] * 2 for n in range(20)}
    pages_by_host |= {
        "spam.example": [BAD] * 300 + [GOOD],
        "new.example": [BAD] * 3 + [GOOD],
        None: [None] * 50 + [GOOD],
    }
    rows = [
        {"text": text, "source": host}
        for host, texts in pages_by_host.items()
        for text in texts
    ]

    corpus_df = with_conflicting_columns(documents(spark, rows))
    results = collect_rows(
        apply_quality_rules(corpus_df, max_broadcast_bytes=max_broadcast_bytes)
    )

    assert len(results) == len(rows)
    assert {row["host"] for row in results if row["host_blocked"]} == {"spam.example"}
    assert all(
        row["kept"] == (row["n_words"] == 80 and row["host"] != "spam.example")
        for row in results
    )
    failure_rates = {row["host"]: row["host_failure_rate"] for row in results}
    assert (
        0.1
        < failure_rates["fine0.example"]
        < failure_rates["new.example"]
        < 0.6
        < failure_rates["spam.example"]
        < 300 / 301
    )


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 40, 5_000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    prior = BetaPrior.fit(
        spark.createDataFrame(host_stats, "host_documents long, host_failures long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)


def test_empty_corpus_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
