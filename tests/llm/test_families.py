"""Test that MinHash deduplication keeps one document per near-duplicate cluster."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col

from starsift.llm.families import deduplicate_by_minhash
from starsift.llm.staging import document_key
from starsift.sources.folders import Folder
from tests.llm.support import documents, perturb_text, generate_text


def test_keeps_one_document_per_cluster_and_ignores_partial_overlap(spark):
    rows = [
        (seed, f"{generate_text(60, seed)} {generate_text(30, 500)}", "unrelated")
        for seed in range(300)
    ] * 2
    rows += [
        (seed, perturb_text(generate_text(num_words, 501), 2, seed), str(num_words))
        for num_words in (60, 250)
        for seed in range(1_000)
    ]
    rows += [(seed, "two words", lang) for lang in ("aa", "bb") for seed in range(50)]
    columns = {"key": document_key("lang", "text"), "text": col("text").cast("binary")}

    with Folder.temporary(spark, "families") as folder:
        deduplicated = deduplicate_by_minhash(
            documents(spark, rows).withColumns(columns), folder
        ).collect()

    assert Counter(row.lang for row in deduplicated) == {
        "unrelated": 300,
        "60": 1,
        "250": 1,
        "aa": 1,
        "bb": 1,
    }
