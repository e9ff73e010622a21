"""Tests for context-aware lemmatization and polarity. The probe sentences and annotations are synthetic."""

from __future__ import annotations

import json
from statistics import correlation, fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.functions.english import clause_tokens
from starsift.operators.preparation import LEMMAS, TextPreprocessor
from starsift.operators.word_classes import Tagger
from starsift.plans import context, scoring, streams
from starsift.sources.tables import Tables
from tests import corpus
from tests.brute_force import actual_vs_predicted, macro_recall
from tests.support import (
    InputTablesFixture,
    apply_column_function,
    collect_by_key,
    read_rows,
)

# These texts are unrated, so they do not contribute to polarity training.
PROBE_TEXTS = [
    "We saw the stand",
    "My saw is plain",
    "We tried these batteries. I wasted the boxes",
    "I am building a stand",
    "My building is plain",
    "The cable is bad",
    "The cable is slightly bad",
    "The cable isn't bad",
    "No. The cable is bad",
    None,
    "42 !",
]
EXPECTED_ANNOTATIONS = [
    "we/FUNC saw/VERB/see stand/NOUN",
    "my/FUNC saw/NOUN plain/ADJ",
    "am/AUX/be building/VERB/build stand/NOUN",
    "my/FUNC building/NOUN plain/ADJ cable/NOUN bad/ADJ",
    "we/FUNC tried/VERB/try these/FUNC boxes/NOUN/box",
    "berries/NOUN/berry stories/NOUN/story ferries/NOUN/ferry tasted/VERB/taste pasted/VERB/paste basted/VERB/baste",
]


def _parse_annotation(text: str) -> list[dict]:
    parts = (word.split("/") for word in text.split())
    return [
        {"token": token, "word_class": pos_tag, "lemma": "".join(lemma) or token}
        for token, pos_tag, *lemma in parts
    ]


@pytest.fixture(scope="module")
def probed_dir(tmp_path_factory) -> str:
    tables = InputTablesFixture(tmp_path_factory.mktemp("probed") / "tables")
    probe_rows = [
        {"row_id": 10**6 + index, "review_text": text}
        for index, text in enumerate(PROBE_TEXTS)
    ]
    tables.write("training_reviews", [*corpus.reviews(), *probe_rows])
    incomplete_annotations = [
        None,
        [],
        [None, {"token": "saw"}, {"word_class": "NOUN", "lemma": "x"}],
    ]
    tables.write(
        "annotated_reviews",
        enumerate(
            [*map(_parse_annotation, EXPECTED_ANNOTATIONS), *incomplete_annotations]
        ),
    )
    return tables.path


def _get_values_by_probe(rows_by_id: dict, column: str) -> dict:
    return {
        text: rows_by_id[10**6 + index][column]
        for index, text in enumerate(PROBE_TEXTS)
    }


def test_tokenization_preserves_clause_boundaries_and_negations(spark):
    assert apply_column_function(
        spark,
        clause_tokens,
        ["I've 2 <b>well-made</b> amps, can't say it DOESN’T", None],
    ) == [
        ["i", "well-made", "amps", ".", "can", "not", "say", "it", "does", "not"],
        [],
    ]


def test_lemmas_depend_on_part_of_speech_in_context(spark, probed_dir):
    rows_by_id = collect_by_key(context.contextual_lemmas(spark, probed_dir), "row_id")

    assert len(rows_by_id) == len(corpus.reviews()) + len(PROBE_TEXTS)
    assert all(
        len(row["tokens"]) == len(row["word_classes"]) == len(row["lemmas"])
        for row in rows_by_id.values()
    )
    expected = {
        "We saw the stand": ["we", "see", "stand"],
        "My saw is plain": ["my", "saw", "plain"],
        "We tried these batteries. I wasted the boxes": [
            "we",
            "try",
            "these",
            "battery",
            "waste",
            "box",
        ],
        "I am building a stand": ["be", "build", "stand"],
        "My building is plain": ["my", "building", "plain"],
        "42 !": [],
    }
    assert {
        text: _get_values_by_probe(rows_by_id, "lemmas")[text] for text in expected
    } == expected


def test_holdout_lemmatization_accuracy_meets_threshold(spark, sample_dir):
    annotated_df = Tables(spark, sample_dir).read("annotated_reviews")
    is_held_out = F.hash("words.token") % 5 == 0
    preprocessor = TextPreprocessor(
        tagger=Tagger.learn(annotated_df.where(~is_held_out))
    )
    rows = preprocessor.add(
        annotated_df.where(is_held_out).dropna(), col("words.token"), LEMMAS
    ).collect()
    lemma_pairs = [
        (word.lemma, lemma)
        for row in rows
        for word, lemma in zip(row.words, row.lemmas)
        if word.lemma
    ]
    assert fmean(expected == actual for expected, actual in lemma_pairs) > 0.985


def test_polarity_handles_degree_modifiers_negation_and_unrated_reviews(
    spark, probed_dir
):
    rows_by_id = collect_by_key(
        context.contextual_polarity(spark, probed_dir), "row_id"
    )
    polarity = _get_values_by_probe(rows_by_id, "polarity")

    assert all(-1 <= row["polarity"] <= 1 for row in rows_by_id.values())
    assert (
        polarity["The cable is bad"]
        < polarity["The cable is slightly bad"]
        < 0
        < polarity["The cable isn't bad"]
    )
    assert [
        opinion["sense"]
        for opinion in _get_values_by_probe(rows_by_id, "opinions")[
            "No. The cable is bad"
        ]
    ] == ["bad/ADJ"]
    assert polarity[None] == polarity["42 !"] == 0
    unrated_reviews = [row for row in corpus.reviews() if row["sentiment"] == "Unknown"]
    for sentiment, sign in (("Positive", 1), ("Negative", -1)):
        class_polarities = [
            rows_by_id[row["row_id"]]["polarity"]
            for row in unrated_reviews
            if row.get("written_as") == sentiment
        ]
        assert fmean(sign * value > 0.25 for value in class_polarities) > 0.9


@pytest.mark.parametrize(
    "job", [context.contextual_lemmas, context.contextual_polarity]
)
def test_jobs_run_without_labeled_training_data(spark, tables, job):
    tables.write(
        "training_reviews",
        [{"row_id": 1, "review_text": ""}, {"row_id": 2, "review_text": "cables"}],
    )
    assert sorted(job(spark, tables.path).collect())[0][-1] == []


def test_saved_model_is_self_contained_for_batch_and_streaming_scoring(
    spark, sample_dir, tables, tmp_path
):
    model_path = str(tmp_path / "model")
    scores = collect_by_key(
        context.contextual_train_and_score(spark, sample_dir, model_path), "review_id"
    )

    scored_reviews = [
        row | scores[row["review_id"]] for row in read_rows(sample_dir, "review_store")
    ]
    assert macro_recall(actual_vs_predicted(scored_reviews)) > 0.58
    rated_reviews = [
        row
        for row in scored_reviews
        if row["review_text"] and 1 <= (row["overall"] or 0) <= 5
    ]
    assert (
        correlation(
            [row["polarity"] for row in rated_reviews],
            [row["overall"] for row in rated_reviews],
        )
        > 0.68
    )
    for text, expected in ((None, [None] * 4), ("", [[], "unknown", None, 0.0])):
        missing_text_scores = [
            scores[row["review_id"]]
            for row in scored_reviews
            if row["review_text"] == text
        ]
        assert missing_text_scores and all(
            list(row.values())[1:] == expected for row in missing_text_scores
        )

    # The word lists in these tables differ from those used for training.
    tables.write(
        "training_reviews",
        [{"row_id": row["review_id"], **row} for row in scored_reviews[:200]],
    )
    payloads = [
        json.dumps({"reviewText": row["review_text"], "summary": row["summary"]})
        for row in scored_reviews[:200]
    ]
    tables.write(
        "review_messages",
        [
            (row["review_id"], None, payload)
            for row, payload in zip(scored_reviews, payloads)
        ],
    )
    for job in (scoring.score_reviews, streams.consume_score_store):
        predictions_df = job(spark, tables.path, model=model_path)
        actual = {
            row[0]: (row.predicted_sentiment, row.polarity)
            for row in predictions_df.collect()
        }
        assert actual == {
            row["review_id"]: (row["predicted_sentiment"], row["polarity"])
            for row in scored_reviews[:200]
        }
