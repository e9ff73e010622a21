"""Review text cleaning and tokenization."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    split,
    when,
)

MISSING_BODY = "Missing"

# Regex character class contents. Whitespace covers Unicode whitespace plus the four information separators.
# Performance-critical classes list each character explicitly, which Java compiles to a single table lookup.
WHITE_SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"
PUNCTUATION_AND_LINE_FEED = re.escape(string.punctuation) + r"\n"
PLAIN_LETTERS_AND_SPACE = string.ascii_lowercase + " "

LINK = rf"(?:https?://|www\.)[^{WHITE_SPACE}]+"
WORD_WITH_DIGIT = r"(?<![\p{L}\p{N}])[\p{L}\p{Nl}\p{No}]*+\p{Nd}[\p{L}\p{N}]*+"

# Each match is replaced with capture group 1, the text to keep. Capturing a whole run of such text is much faster
# than restarting the search at every character, and avoids O(n ** 2) time on unclosed brackets.
DELETE_BRACKETED = r"\[[^\]\n]*+\]|(\[[^\]\n]*+|[^\[]+)"
DELETE_TAGS = r"<[^>\n]*+>+|(<[^>\n]*+|[^<]+)"
DELETE_PUNCTUATION = rf"([^{PUNCTUATION_AND_LINE_FEED}]*)[{PUNCTUATION_AND_LINE_FEED}]*"
DELETE_WORDS_WITH_DIGITS = rf"( [{PLAIN_LETTERS_AND_SPACE}]*(?: |\z))|{WORD_WITH_DIGIT}"


def combined_text(body: Column, summary: Column, separator: str = "") -> Column:
    """Build the training text by concatenating the review body (or a placeholder if null) and summary."""
    return concat_ws(separator, coalesce(body, lit(MISSING_BODY)), summary)


def lower_without_markup(text: Column) -> Column:
    """Lowercase ``text`` and strip bracketed spans, URLs and tags, in that order."""
    lowered = lower(text)
    stripped = regexp_replace(lowered, DELETE_BRACKETED, "$1")
    stripped = regexp_replace(stripped, LINK, "")
    stripped = regexp_replace(stripped, DELETE_TAGS, "$1")
    # Most reviews have no markup, and a substring check is ten times cheaper than the three regexes.
    has_markup = (
        lowered.contains("www.")
        | lowered.contains("://")
        | lowered.contains("[")
        | lowered.contains("<")
    )
    return when(has_markup, stripped).otherwise(lowered)


def clean_text(text: Column) -> Column:
    """Lowercase ``text`` and remove markup, ASCII punctuation, line feeds and words containing digits.

    Removed text is not replaced with a space, so ``well-made`` becomes one word. Returns an empty string for
    null or blank input.
    """
    text_or_empty = when(text.rlike(f"[^{WHITE_SPACE}]"), text).otherwise("")
    stripped = regexp_replace(
        lower_without_markup(text_or_empty), DELETE_PUNCTUATION, "$1"
    )
    return regexp_replace(stripped, DELETE_WORDS_WITH_DIGITS, "$1")


def tokenize(text: Column) -> Column:
    """Lowercase ``text`` and split on each ASCII whitespace character. Empty text yields one empty token."""
    return split(lower(coalesce(text, lit(""))), r"\s")
