"""Test that the partition-based similarity join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import jaccard_join
from starsift.llm.components import connected_components
from starsift.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    similar_pairs,
)
from starsift.llm.segments import Partitioning
from starsift.sources.folders import Folder
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key


def _generate_near_threshold_texts() -> list[str | None]:
    """Generate clusters with similarities on both sides of any threshold, plus texts with sub-threshold overlap."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "one  two\n"]
    for cluster_id in range(40):
        members = [
            generate_text(rng.choice([4, 9, 14, 30, 45, 70, 150]), seed=cluster_id)
        ]
        for _ in range(rng.choice([1, 3, 25])):
            members.append(
                perturb_text(
                    rng.choice(members), rng.randint(1, 3), rng.randrange(10**6)
                )
            )
        texts += members[rng.randrange(2) :]
    words = generate_text(200, seed=100).split()
    texts += [" ".join(words[:size]) for size in range(5, 200, 4)]
    texts += [
        f"{generate_text(60, seed=101)} {generate_text(rng.randrange(12), seed)}"
        for seed in range(200, 240)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "block"),
    [(3, "0.9", 1 << 18), (5, "0.8", 900), (1, "0.5", 2_000)],
)
def test_components_match_brute_force(spark, width, threshold, block):
    texts = dict(enumerate(_generate_near_threshold_texts()))
    corpus = with_conflicting_columns(documents(spark, texts.items()))

    actual = collect_by_key(
        find_near_duplicates(corpus, width, float(threshold), block), "doc_id"
    )

    expected = brute_force.jaccard_components(texts, width, threshold)
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected
    assert all(
        actual[doc_id]["n_shingles"] == len(brute_force.shingles(text, width))
        for doc_id, text in texts.items()
    )


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = _generate_near_threshold_texts()
    sets = [frozenset(brute_force.shingles(text, 2)) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs = combinations(
        sorted(doc_id for doc_id in set(canonical_ids) if sets[doc_id]), 2
    )
    scored = (
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in pairs
    )

    edges, rows = (
        df.collect()
        for df in similar_pairs(documents(spark, enumerate(texts)), 2, 0.75)
    )

    id_by_key = {row.key: row.doc_id for row in rows}
    assert sorted((row.doc_id, id_by_key[row.class_key]) for row in rows) == list(
        enumerate(canonical_ids)
    )
    actual = sorted(
        (*sorted([id_by_key[left], id_by_key[right]]), jaccard)
        for left, right, jaccard in edges
    )
    assert actual == [pair for pair in scored if pair[2] >= 0.75]


@given(
    st.integers(1, 3_000),
    st.integers(0, 300),
    st.integers(0, 300),
    st.sampled_from(["0.3", "0.8", "0.9", "1"]),
)
def test_similar_sets_share_a_band_with_enough_segments(
    overlap, left_only, right_only, threshold
):
    partitioning = Partitioning(Fraction(threshold))
    smaller, larger = (
        dict(partitioning.bands(overlap + exclusive))
        for exclusive in sorted([left_only, right_only])
    )
    assert all(
        distance < partitioning.segments[band] for band, distance in larger.items()
    )
    if Fraction(overlap, overlap + left_only + right_only) >= partitioning.threshold:
        assert left_only + right_only <= min(
            smaller[max(smaller)], larger[max(smaller)]
        )


def test_large_near_duplicate_cluster_is_connected_without_pairwise_comparison(
    spark, monkeypatch
):
    original = generate_text(400, seed=1)
    long_text = generate_text(60_000, seed=2)
    texts = [perturb_text(original, 2, seed) for seed in range(600)] + [original] * 300
    texts += [long_text, perturb_text(long_text, 99, seed=3)]
    monkeypatch.setattr(jaccard_join, "spanning_links", lambda *_: 1 / 0)
    actual = find_near_duplicates(documents(spark, enumerate(texts)))
    assert sorted(
        actual.groupBy("component_id", "component_size").count().collect()
    ) == [(0, 900, 900), (900, 2, 2)]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(200, seed) for seed in range(3))
    expected_rows = [
        (3, text_a),
        (None, text_b),
        (3, text_c),
        (4, None),
        (4, None),
        (5, ""),
        (None, None),
    ]
    duplicate_rows = [
        (3, text_a),
        (None, text_a),
        (9, perturb_text(text_a, 1, seed=1)),
        (None, text_b),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, [*duplicate_rows, *expected_rows]))
    )
    assert_same_rows(
        deduplicated, with_conflicting_columns(documents(spark, expected_rows))
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:350]),
    ]
    edges += [tuple(nodes[-2:])] * 2
    with Folder.temporary(spark, "test") as folder:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), folder
        ).collect()
    assert sorted(actual) == sorted(
        pair
        for pair in brute_force.components(nodes, edges).items()
        if pair[0] != pair[1]
    )
