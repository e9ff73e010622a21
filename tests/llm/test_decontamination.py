"""Test that winnowing-based decontamination matches a brute-force n-gram comparison."""

from __future__ import annotations

import random

import pytest
from starsift.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows

BENCHMARK_ITEM = generate_text(30, seed=1)


def _create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    ("gram", "max_broadcast_bytes"), [(5, 1 << 20), (2, 0)], ids=["broadcast", "salted"]
)
def test_find_contamination_matches_brute_force(spark, gram, max_broadcast_bytes):
    # With a three-word vocabulary, hashes tie in most windows and most candidate matches are too short.
    rng = random.Random(1)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [
        *enumerate(map(random_text, [40, 25, 11, 10, 9, 7, 6])),
        (7, "One"),
        (8, "?"),
        (9, None),
        (7, "a " * 12),
    ]
    items += [
        (10, BENCHMARK_ITEM),
        (11, BENCHMARK_ITEM),
        (None, generate_text(12, seed=2)),
    ]
    boundary_texts = [
        " ".join(BENCHMARK_ITEM.split()[start : start + size])
        for start in (0, 3, 20)
        for size in (9, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        f"{generate_text(60_000, seed=3)} {BENCHMARK_ITEM.upper()}",
        generate_text(12, seed=2),
    ]
    texts += [random_text(rng.randrange(400)) for _ in range(150)]

    corpus = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = collect_by_key(
        find_contamination(
            corpus, _create_benchmark_df(spark, items), 10, gram, max_broadcast_bytes
        ),
        "doc_id",
    )

    for doc_id, (n_words, positions, item_ids) in enumerate(
        brute_force.find_ngram_overlaps(texts, items)
    ):
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["contaminated"]) == (
            n_words,
            len(positions),
            bool(positions),
        )
        assert row["item_ids"] == sorted(item_ids - {None})
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == sorted(positions)
        assert all(span["end"] not in positions for span in row["spans"])


def test_drop_contaminated_filters_per_row_with_null_or_duplicate_ids(spark):
    rows = [
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, "clean"),
        (1, "clean"),
        (2, None),
        (None, None),
    ]
    corpus = with_conflicting_columns(documents(spark, rows))
    decontaminated = drop_contaminated(
        corpus, _create_benchmark_df(spark, [(0, BENCHMARK_ITEM)])
    )
    assert_same_rows(
        decontaminated,
        [row for row in collect_rows(corpus) if row["text"] != BENCHMARK_ITEM],
    )


def test_find_contamination_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), _create_benchmark_df(spark, [(0, BENCHMARK_ITEM)])
    ).isEmpty()
    (row,) = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)] * 2), _create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.contaminated) == (30, False)
