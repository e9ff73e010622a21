"""Tests for the distributed Kneser-Ney model against a reference implementation, and for perplexity filtering."""

from __future__ import annotations

from collections import Counter

import pytest

from starsift.llm import perplexity
from starsift.llm.perplexity import (
    NgramModel,
    classify_quality,
    drop_low_quality,
    symbols,
)
from tests.llm.brute_force import KneserNey
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, get_physical_plan


@pytest.mark.parametrize("order", [2, 5, 7])
def test_perplexities_match_reference_across_block_boundaries(spark, order):
    trusted_texts = {
        "aa": [generate_text(60, seed) for seed in range(8)],
        "bb": [generate_text(300, 1, "bb"), ""],
        None: ["tiny text"],
    }
    texts = [
        *EDGE_CASE_TEXTS,
        trusted_texts["aa"][0],
        *(generate_text(50, 99, lang) for lang in ("aa", "bb", "cc")),
    ]
    rows = [(None, text, lang) for text in texts for lang in (*trusted_texts, "unseen")]
    model = NgramModel.train(
        documents(
            spark,
            [(0, text, lang) for lang in trusted_texts for text in trusted_texts[lang]],
        ),
        order,
    )

    corpus_df = documents(
        spark, [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)]
    )
    scored_df = model.perplexities(corpus_df, block_bytes=500)
    rows_by_id = collect_by_key(scored_df, "doc_id")

    reference_models = {
        lang: KneserNey([symbols(text.encode()) for text in trusted_texts[lang]], order)
        for lang in trusted_texts
    }
    for doc_id, (_, text, lang) in enumerate(rows):
        text_symbols = symbols((text or "").encode())
        expected = (
            reference_models[lang].perplexity(text_symbols)
            if text_symbols and lang in trusted_texts
            else None
        )
        assert rows_by_id[doc_id]["perplexity"] == (
            expected and pytest.approx(expected, rel=1e-5)
        )
    assert "ReusedExchange" in get_physical_plan(
        scored_df
    ), "The texts should be shuffled only once"


def test_duplicate_rows_do_not_inflate_block_size(spark, monkeypatch):
    original_score_block = perplexity._score_block

    def score_block_with_size_check(block, *args):
        assert block.num_rows <= 21
        return original_score_block(block, *args)

    monkeypatch.setattr(perplexity, "_score_block", score_block_with_size_check)
    rows = [(doc_id, generate_text(40, doc_id), "aa") for doc_id in range(20)]
    model = NgramModel.train(documents(spark, rows[1:]))

    scored_rows = model.perplexities(
        documents(spark, [*rows, *[(None, *rows[0][1:])] * 3_000])
    ).collect()

    assert Counter(row.doc_id for row in scored_rows) == {
        None: 3_000,
        **dict.fromkeys(range(20), 1),
    }
    (duplicate_perplexity,) = {
        row.perplexity for row in scored_rows if row.doc_id in (None, 0)
    }
    assert duplicate_perplexity > 1


@pytest.mark.parametrize("context", [b" the", b"zzzz", b"z th", b"\xfe" * 4])
def test_reference_model_probabilities_sum_to_one(context):
    model = KneserNey([symbols(generate_text(500, seed=1).encode())], order=5)
    assert sum(
        model.probability(context + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)


def test_drops_low_quality_rows_and_preserves_clean_rows(spark):
    clean_rows = [
        (seed, generate_text(120, seed, lang or "aa"), lang)
        for seed, lang in enumerate(["aa", "bb", None] * 60)
    ]
    clean_rows += [
        clean_rows[-1],
        (None, generate_text(100_000, 500), "aa"),
        (900, "### any text ###", "no trusted text"),
    ]
    words = generate_text(120, seed=600).split()
    low_quality_texts = [
        "$$$ ".join(words),
        " ".join(words).upper(),
        " ".join(words[:1] * 99),
        generate_text(120, 601, "cc"),
        None,
        " ",
    ]
    corpus_df = documents(
        spark,
        [
            *clean_rows,
            *(
                (doc_id, text, "aa")
                for doc_id in (None, 179)
                for text in low_quality_texts
            ),
        ],
    )
    trusted_ids_df = spark.createDataFrame(
        [(None,), (0,), *((doc_id,) for doc_id in range(90))], "doc_id long"
    )

    filtered_df = drop_low_quality(with_conflicting_columns(corpus_df), trusted_ids_df)

    assert_same_rows(
        filtered_df, with_conflicting_columns(documents(spark, clean_rows))
    )


def test_classification_is_stable_when_near_duplicates_dominate_a_language(spark):
    # All data is synthetic. Each set of near-duplicates is added to the same base texts under its own language label.
    texts = [
        *(generate_text(120, seed) for seed in range(100)),
        "$$$ ".join(generate_text(120, 600).split()),
    ]
    clean_texts, low_quality_texts = (
        [perturb_text(text, 2, seed) for seed in range(600)]
        for text in (generate_text(120, 700), texts[100])
    )
    near_duplicates = {
        "calm": [],
        "clean": [*enumerate(clean_texts, 1_000)],
        "junk": [*enumerate(low_quality_texts, 2_000)],
    }
    rows = [
        (*row, lang)
        for lang, duplicate_rows in near_duplicates.items()
        for row in [*enumerate(texts), *duplicate_rows]
    ]
    rows += [
        (*row, "one:book")
        for row in [
            (0, " ".join(texts[:60])),
            *enumerate(texts[60:], 60),
            *near_duplicates["junk"],
        ]
    ]
    trusted_ids_df = spark.range(60).union(spark.range(1_000, 1_240)).toDF("doc_id")

    results = {
        (row.lang, row.doc_id): row
        for row in classify_quality(documents(spark, rows), trusted_ids_df).collect()
    }

    assert len(results) == len(rows)
    for lang in (*near_duplicates, "one:book"):
        assert [results[lang, doc_id].kept for doc_id in range(60, 101)] == [
            True
        ] * 40 + [False]
        for metric in ("limit", "perplexity"):
            assert results[lang, 99][metric] == pytest.approx(
                results["calm", 99][metric], rel=0.02
            )
    assert not any(row.kept for row in results.values() if row.doc_id >= 2_000)
