"""A small synthetic training set with a known signal and some edge cases."""

from __future__ import annotations

import random

from tests.awkward import NAN, TEXTS

PHRASES = {
    5.0: [
        "I love the {}",
        "The {} is very great",
        "It is a good {}",
        "The {} is not bad",
        "We recommend these {}s",
    ],
    3.0: [
        "The {} is plain",
        "It is an average {}",
        "I tolerate the {}",
        "The {} is fairly ordinary",
    ],
    1.0: [
        "I hate the {}",
        "The {} is very bad",
        "The {} is not good",
        "My {} broke",
        "We returned these {}s",
    ],
}
FILLERS = ["I ordered the {}", "It came with a {}", "We keep the {} in a box"]
PRODUCT_NOUNS = ["cable", "strap", "pedal", "tuner", "stand", "pick"]
CLASSES = ("Positive", "Neutral", "Negative")
CLASS_BY_RATING = dict(zip(PHRASES, CLASSES))


def reviews(count: int = 900, seed: int = 1) -> list[dict]:
    """Generate mostly positive reviews, then duplicates and edge cases, each with a rating-derived ``sentiment``."""
    rng = random.Random(seed)
    rows = []
    for true_rating in rng.choices(list(PHRASES), weights=(6, 2, 2), k=count):
        sentences = rng.choices(PHRASES[true_rating], k=3) + rng.choices(
            FILLERS, k=rng.randrange(3)
        )
        text = ". ".join(
            sentence.format(rng.choice(PRODUCT_NOUNS)) for sentence in sentences
        )
        rating = rng.choice([None, NAN]) if rng.random() < 0.06 else true_rating
        rows.append(
            {
                "review_text": f"{text}.",
                "overall": rating,
                "written_as": CLASS_BY_RATING[true_rating],
            }
        )
    edge_cases = [
        {"review_text": text, "overall": (5.0, None, 1.0, 3.0)[i % 4]}
        for i, text in enumerate(TEXTS)
    ]
    return [
        {
            "row_id": 7 * i - 50,
            "sentiment": CLASS_BY_RATING.get(row["overall"], "Unknown"),
            **row,
        }
        for i, row in enumerate([*rows, *rows[:20], *edge_cases])
    ]


def generate_long_reviews(count: int, words: int) -> list[dict]:
    """Generate reviews of random words that each cover many hash buckets. A quarter have no rating."""
    rng = random.Random(1)
    texts = [
        " ".join("".join(rng.choices("bcdfgklmnp", k=4)) for _ in range(words))
        for _ in range(count)
    ]
    ratings = (*PHRASES, None)
    return [
        {"row_id": i, "review_text": text, "overall": ratings[i % 4]}
        for i, text in enumerate(texts)
    ]
