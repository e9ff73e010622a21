"""Minimal English grammar rules for the context-aware jobs. Everything else is learned from the reviews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from starsift.functions.text import DELETE_WORDS_WITH_DIGITS, lower_without_markup

# Token that replaces any clause-ending punctuation.
CLAUSE_BREAK = "."

NEGATIONS = "hardly neither never no nor not nothing without".split()

# Degree adverbs and the multiplier each applies to the next word.
INTENSIFIERS = {
    "absolutely": 1.5,
    "extremely": 1.5,
    "remarkably": 1.4,
    "really": 1.3,
    "so": 1.3,
    "too": 1.3,
    "truly": 1.3,
    "very": 1.3,
    "pretty": 1.1,
    "quite": 1.1,
    "fairly": 0.8,
    "rather": 0.8,
    "somewhat": 0.7,
    "slightly": 0.5,
}

# (pattern, replacement) pairs that normalize contractions, applied in order.
CONTRACTIONS = (
    (r"['’](?:d|ll|m|re|s|ve)\b", ""),
    (r"\bcan(?:not|['’]t)\b", "can not"),
    (r"\bwon['’]t\b", "will not"),
    (r"n['’]t\b", " not"),
)


def clause_tokens(text: Column) -> Column:
    """Tokenize ``text`` into lowercase words, expanding ``n't`` and delimiting clauses with :data:`CLAUSE_BREAK`."""
    cleaned = regexp_replace(
        lower_without_markup(coalesce(text, lit(""))), DELETE_WORDS_WITH_DIGITS, "$1"
    )
    expanded = cleaned
    for pattern, replacement in CONTRACTIONS:
        expanded = regexp_replace(expanded, pattern, replacement)
    has_contraction = (
        cleaned.contains("'") | cleaned.contains("’") | cleaned.contains("cannot")
    )
    normalized = regexp_replace(
        when(has_contraction, expanded).otherwise(cleaned),
        r"[.,;:!?()\n]+",
        f" {CLAUSE_BREAK} ",
    )
    return regexp_extract_all(
        normalized, lit(r"\p{L}[\p{L}\p{M}]*+(?:-\p{L}++)?+|\."), 0
    )
