"""Tests for compression-based language identification."""

from __future__ import annotations

import pytest
from starsift.llm.language_id import LanguageModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (seed, generate_text(150, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [
        (None, "no language", None),
        (None, None, "aa"),
        (None, "42", "no letters"),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(documents(spark, TRAINING_ROWS + invalid_rows)),
        dictionary_bytes=16 << 10,
    )


def test_identifies_short_long_and_uppercase_texts(spark, model):
    rows = [
        (None, generate_text(num_words, 1_000, lang), lang)
        for lang in SYLLABLES
        for num_words in (5, 60, 60, 100_000)
    ]
    rows.append((1, generate_text(60, 1_000, "cc").upper().replace(" ", "!! "), "cc"))
    predictions = model.identify(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert [(row.best_lang, row.language) for row in predictions] == [
        (lang, lang) for _, _, lang in rows
    ]
    assert all(0.5 < row.confidence <= 1 for row in predictions)


def test_low_confidence_and_non_alphabetic_texts_are_undetermined(spark, model):
    texts = [
        "Это совсем другой язык, которого модель никогда не видела",
        *EDGE_CASE_TEXTS,
    ]
    unseen_lang_row, *edge_case_rows = model.identify(
        documents(spark, enumerate(texts))
    ).collect()
    assert unseen_lang_row.best_lang in SYLLABLES and unseen_lang_row.language == "und"
    for row in edge_case_rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.best_lang in SYLLABLES
            if has_letter
            else (row.best_lang, row.confidence) == ("und", 0)
        )


def test_dictionaries_are_invariant_to_duplicates_and_partitioning(spark, model):
    duplicated_df = documents(
        spark, TRAINING_ROWS + TRAINING_ROWS[:1] * 200
    ).repartition(5)
    assert LanguageModel.fit(duplicated_df, dictionary_bytes=16 << 10) == model
    assert all(
        12 << 10 < len(content) <= 16 << 10 for content in model.dictionaries.values()
    )


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    empty_df = documents(spark, [])
    assert (
        LanguageModel.fit(empty_df)
        .identify(documents(spark, [(1, "text")]))
        .first()
        .best_lang
        == "und"
    )
    assert model.identify(empty_df).isEmpty()
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(documents(spark, TRAINING_ROWS), max_languages=2)
