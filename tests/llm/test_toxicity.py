"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscated spellings are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest

from starsift.llm import deobfuscation, toxicity
from starsift.llm.deobfuscation import Deobfuscator
from starsift.llm.toxicity import ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

OBFUSCATED_SPELLINGS = {
    "idiot": [
        "1d10t",
        "!d!ot",
        "i d i o t",
        "i.d.i.o.t",
        "iiiidiooooot",
        "1 d 1 0 t",
        "id*ot",
        "iiddiioott",
    ],
    "loser": ["l0$3r", "10ser", "L-O-S-E-R", "looooserrr"],
    "stupid": ["$7up1d", "stuuuup1d", "s_t_u_p_i_d"],
    "worthless": ["w0rthle$$", "worthlesssss"],
}
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(1)
    insults = [
        rng.sample(list(OBFUSCATED_SPELLINGS), 2) if doc_id % 5 == 0 else []
        for doc_id in range(400)
    ]
    texts = [
        " ".join([generate_text(40, doc_id), *words])
        for doc_id, words in enumerate(insults)
    ]
    # Add many duplicates of one toxic text, with a benign word that appears nowhere else.
    rows = [
        *enumerate([*texts, *[f"{texts[0]} marmalade"] * 100, *EDGE_CASE_TEXTS]),
        (None, "idiot"),
    ]
    labels = [
        (doc_id, int(any(word in (text or "") for word in OBFUSCATED_SPELLINGS)))
        for doc_id, text in rows
    ]
    labels = spark.createDataFrame(
        [*labels, *labels[:9], (3, None), (10**6, 1)], LABELS_SCHEMA
    )
    return ToxicityModel.fit(with_conflicting_columns(documents(spark, rows)), labels)


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    deobfuscator = Deobfuscator(model.costs)
    for word, variants in OBFUSCATED_SPELLINGS.items():
        assert [
            deobfuscator.restore(f"The {variant}, ing") for variant in variants
        ] == [f"the {word}, ing"] * len(variants)
    plain_text = f"{generate_text(200, seed=999)}!!\n1984 + 3 = 1987, naïve | what?"
    assert deobfuscator.restore(plain_text) == plain_text


def test_detects_insults_with_doubled_letters_separators_and_split_words(spark, model):
    variants_by_word = {
        "idiot": [
            "iidiot",
            "i  d  i  o  t",
            "i - d - i - o - t",
            "id iot",
            "idio t",
            "id-iot",
            "1d i0t",
        ],
        "idiot.": ["i. d. i. o. t."],
        "loser": ["lloserr", "lo ser"],
        "stupid": ["stuupid", "stu pid", "st up id"],
        "worthless": ["wworthless", "wort hless"],
    }
    expected = {
        f"The {variant}, ing": f"the {word}, ing"
        for word, variants in variants_by_word.items()
        for variant in variants
    }

    rows = model.score(model.restore(documents(spark, enumerate(expected)))).collect()

    assert {row.text: row.restored for row in rows} == expected
    assert all(row.score >= 0.7 for row in rows)


def test_preserves_rare_but_valid_double_letters(spark, sample_dir):
    deobfuscator = Deobfuscator(
        deobfuscation.train_character_model(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        )
    )
    assert deobfuscator.restore("stuupid and worthless") == "stupid and worthless"


@pytest.mark.parametrize("observed", ["1d10t", "l 0 s", "$$1111", "a*6-6"])
def test_viterbi_finds_minimum_cost_path(model, observed):
    def compute_path_cost(path: tuple) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for symbol in map(
            deobfuscation._char_to_symbol,
            "".join(candidate for candidate, _ in path) + " ",
        ):
            cost_index = context * deobfuscation.NUM_SYMBOLS + symbol
            total = total + float(model.costs[cost_index])
            context = cost_index % deobfuscation.CONTEXTS if symbol else 0
        return total

    paths = list(
        product(*map(deobfuscation._substitution_candidates, observed, " " + observed))
    )
    decoded = Deobfuscator(model.costs).decode(observed)
    matching_paths = [
        path for path in paths if "".join(candidate for candidate, _ in path) == decoded
    ]
    assert min(map(compute_path_cost, matching_paths)) == pytest.approx(
        min(map(compute_path_cost, paths))
    )


def test_flags_single_obfuscated_insult_regardless_of_text_length(spark, model):
    toxic_texts = [
        f"{generate_text(50, seed=900)} {variant}"
        for variants in OBFUSCATED_SPELLINGS.values()
        for variant in variants
    ]
    toxic_texts.append(f"{generate_text(100_000, seed=901)} l0$3r")
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "marmalade",
        generate_text(100_000, seed=901),
        "a1" * 20_000,
    ]

    rows = model.score(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in toxic_texts + clean_texts])
        )
    ).collect()

    assert [row.score >= 0.7 for row in rows] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert all(0 <= row.score <= 1 for row in rows) and "idiot".startswith(rows[0].term)


def test_training_examples_keep_distinct_short_texts_and_drop_duplicates(spark, model):
    texts = [f"comment number {index}" for index in range(200)] * 2 + ["", None]
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    assert (
        toxicity._build_training_examples(
            documents(spark, enumerate(texts)), labels_df, model.costs, len(texts)
        ).count()
        == 201
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "one class"]
)
def test_model_trained_without_both_classes_flags_nothing(spark, labels):
    corpus_df = documents(spark, [(0, "idiot"), (1, None)] if labels else [])
    fitted_model = ToxicityModel.fit(
        corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert fitted_model.score(documents(spark, [(5, "1d10t")])).first().score == (
        0.25 if labels else 0.5
    )
    assert fitted_model.score(corpus_df).count() == len(labels)
