"""Restores words obfuscated by leetspeak, spacing or repetition, such as ``1d10t`` or ``l o s e r``.

Uses a noisy channel model. Each character in a suspect span has several weighted substitution candidates, which
form a lattice. The Viterbi algorithm finds the decoding that minimizes the channel cost plus the cost under a character
n-gram model of the corpus. Doubled letters and gaps between fragments are also common in normal text, so they are
corrected only when the model strongly favors it. Text with no sign of obfuscation is not corrected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.staging import text_or_empty
from starsift.llm.workers import text_slices
from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The model predicts a symbol from up to three preceding symbols in the same word. Symbol 0 is a word boundary, 1 to 26
# are a to z, and non-ASCII characters share the rest. This keeps the model size independent of the corpus.
ORDER, SYMBOL_BITS = 4, 5
NUM_SYMBOLS = 1 << SYMBOL_BITS
CELLS = NUM_SYMBOLS**ORDER
CONTEXTS = NUM_SYMBOLS ** (ORDER - 1)
_FIRST_SHARED_SYMBOL = 27

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
SEPARATORS = " .-_*"
# Channel costs in nats: a leetspeak character used as a letter, a leetspeak character used literally, a separator
# inserted inside a word, and a repeated character.
LEET_COST = 1.0
SIGN_COST = 5.0
SPACING_COST = 0.3
REPEAT_COST = 1.0
# Penalty for correcting a pattern that also occurs in normal text: a doubled letter or a gap between fragments.
CORRECTION_PENALTY = 6.0
WORD_CACHE_SIZE = 1 << 17

_LETTER = r"[^\W\d_]"
_SIGN = f"[{re.escape(''.join(LEETSPEAK))}]"
_TOKEN_CHAR = f"(?:{_LETTER}|{_SIGN})"
# Exclude emphasis markers and sentence-ending punctuation from tokens.
_TOKEN = re.compile(rf"(?![*|]|!!){_TOKEN_CHAR}+(?<![!*|])")
_OBFUSCATION = re.compile(
    rf"{_SIGN}{_LETTER}|{_LETTER}{_SIGN}|({_LETTER})\1\1|(?:({_LETTER})\2){{3}}"
)
_POSSIBLE_OBFUSCATION = re.compile(rf"{_SIGN}{_LETTER}|{_LETTER}{_SIGN}|({_LETTER})\1")
_TOKEN_BOUNDARY = r"(?![^\W_]|[@$])"
_SPACED = re.compile(
    rf"(?<![\w@$])[\w@$](?:[{re.escape(SEPARATORS)}]+[\w@$!]{_TOKEN_BOUNDARY}){{2,}}"
)
_GAP = re.compile(rf"(?<={_LETTER})[{re.escape(SEPARATORS)}]+(?={_LETTER})")


def _char_to_symbol(character: str) -> int:
    if character.isascii():
        return ord(character) - ord("a") + 1 if character.islower() else 0
    return _FIRST_SHARED_SYMBOL + ord(character) % (NUM_SYMBOLS - _FIRST_SHARED_SYMBOL)


def _symbol_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to model symbol."""
    table = (
        _FIRST_SHARED_SYMBOL
        + np.arange(0x110000) % (NUM_SYMBOLS - _FIRST_SHARED_SYMBOL)
    ).astype(np.uint8)
    table[:128] = [_char_to_symbol(chr(code_point)) for code_point in range(128)]
    return table


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = _symbol_table()
    counts = np.zeros(CELLS, np.int64)
    for texts in (chunk for batch in batches for chunk in text_slices(batch["text"])):
        joined = " ".join([" " * ORDER, *texts.to_pylist(), ""]).lower()
        symbols = table.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
        ngram_ids = symbols[ORDER:].astype(np.int32)
        in_word = True
        for lag in range(1, ORDER):
            previous = symbols[ORDER - lag : -lag] * in_word
            ngram_ids |= previous.astype(np.int32) << (SYMBOL_BITS * lag)
            in_word = previous > 0
        counts += np.bincount(ngram_ids, minlength=CELLS)
    ngram_ids = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"cell": ngram_ids, "count": counts[ngram_ids]})


def train_character_model(documents: DataFrame) -> np.ndarray:
    """Train a Witten-Bell smoothed character model on ``text`` and return costs in nats per context and symbol."""
    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        _count_ngrams, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count")).toArrow()
    counts = np.zeros(CELLS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()

    probabilities = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for length in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, *[NUM_SYMBOLS] * length).sum(axis=0)
        num_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probabilities = (ngram_counts + num_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    costs = -np.log(probabilities).astype(np.float32).ravel()
    # Consecutive word boundaries add no cost.
    costs[0] = 0
    return costs


def _substitution_candidates(
    character: str, before: str
) -> Iterator[tuple[str, float]]:
    """Yield each candidate replacement for an observed character with its channel cost."""
    yield character, SIGN_COST if character in LEETSPEAK else 0.0
    yield from ((letter, LEET_COST) for letter in LEETSPEAK.get(character, ""))
    if character in SEPARATORS:
        yield "", SPACING_COST
    elif character == before:
        yield "", REPEAT_COST


class _GapScorer:
    """Scores keeping versus removing each gap in one vectorized pass. Only the three symbols on either side matter."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = costs
        self._symbols = _symbol_table()
        trigrams = np.arange(CONTEXTS)
        self._unbroken = (trigrams >> SYMBOL_BITS) % NUM_SYMBOLS > 0
        self._contexts = np.where(self._unbroken, trigrams, trigrams % NUM_SYMBOLS)
        self._ending, self._starting = costs[trigrams << SYMBOL_BITS], self._following(
            0, trigrams
        )

    def _following(
        self, contexts: np.ndarray | int, prefixes: np.ndarray
    ) -> np.ndarray:
        """Return the cost of each fragment's first three symbols given its context, stopping at a word boundary."""
        packed = contexts * CONTEXTS + prefixes
        costs = self._costs
        first_cost = costs[packed >> 2 * SYMBOL_BITS]
        second_cost = costs[packed >> SYMBOL_BITS & CELLS - 1]
        return (
            first_cost
            + second_cost
            + costs[packed & CELLS - 1] * self._unbroken[prefixes]
        )

    def inside_words(self, text: str) -> list[int]:
        """Return start offsets of gaps where joining scores clearly better than splitting, and beats random symbols."""
        symbols = self._symbols.take(
            np.frombuffer(f"   {text}   ".encode("utf-32-le"), np.uint32)
        ).astype(np.int16)
        trigrams = (symbols[:-2] * NUM_SYMBOLS + symbols[1:-1]) * NUM_SYMBOLS + symbols[
            2:
        ]
        is_letter = symbols > 0
        boundaries = (is_letter[2:-1] != is_letter[3:]).nonzero()[0]
        ends = boundaries[1:-1:2]
        starts = boundaries[2::2]
        contexts = self._contexts.take(trigrams[ends])
        prefixes = trigrams[3:][starts].astype(np.int64)
        split_cost = self._ending[contexts] + self._starting[prefixes]
        joined_cost = self._following(contexts, prefixes)
        return ends[
            joined_cost
            < np.minimum(
                split_cost - (SPACING_COST + CORRECTION_PENALTY), math.log(CONTEXTS)
            )
        ].tolist()


class Deobfuscator:
    """Restores obfuscated text using the ``costs`` returned by :func:`train_character_model`."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = memoryview(costs)
        self._gaps = _GapScorer(costs)
        self._restore_token = lru_cache(WORD_CACHE_SIZE)(self._read_token)
        self._restore_word = lru_cache(WORD_CACHE_SIZE)(self._restore_tokens)
        self._arcs = lru_cache(WORD_CACHE_SIZE)(
            lambda *observed: [
                (text, text and _char_to_symbol(text), cost)
                for text, cost in _substitution_candidates(*observed)
            ]
        )

    def decode(self, observed: str) -> str:
        """Return the lowest-cost decoding of a text span."""
        return self._cheapest(observed)[0]

    def _cheapest(self, observed: str) -> tuple[str, float]:
        # Viterbi state: the best path ending in each context, stored as its cost and a linked list of replacements.
        paths, costs = {0: (0.0, None)}, self._costs
        for character, previous in zip(observed, " " + observed):
            next_paths = {}
            for replacement, symbol, channel_cost in self._arcs(character, previous):
                for context, (cost, path) in paths.items():
                    if replacement:
                        ngram_id = context << SYMBOL_BITS | symbol
                        context = ngram_id % CONTEXTS if symbol else 0
                        cost = cost + costs[ngram_id]
                    if cost + channel_cost < next_paths.get(context, (math.inf,))[0]:
                        next_paths[context] = (cost + channel_cost, (replacement, path))
            paths = next_paths

        best_context = min(
            paths, key=lambda state: paths[state][0] + costs[state << SYMBOL_BITS]
        )
        replacements, (cost, path) = [], paths[best_context]
        while path:
            replacement, path = path
            replacements.append(replacement)
        return (
            "".join(reversed(replacements)),
            cost + costs[best_context << SYMBOL_BITS],
        )

    def _cost_as_written(self, token: str) -> float:
        total, context = 0.0, 0
        for symbol in map(_char_to_symbol, token + " "):
            ngram_id = context << SYMBOL_BITS | symbol
            total = total + self._costs[ngram_id]
            context = ngram_id % CONTEXTS if symbol else 0
        return total

    def _read_token(self, token: str) -> str:
        decoded, cost = self._cheapest(token)
        if decoded == token or _OBFUSCATION.search(token):
            return decoded
        return (
            decoded
            if cost + CORRECTION_PENALTY < self._cost_as_written(token)
            else token
        )

    def _restore_tokens(self, word: str) -> str:
        if not _POSSIBLE_OBFUSCATION.search(word):
            return word
        return _TOKEN.sub(
            lambda match: (
                self._restore_token(match[0])
                if _POSSIBLE_OBFUSCATION.search(match[0])
                else match[0]
            ),
            word,
        )

    def _join_fragments(self, text: str) -> str:
        # Removing a gap gives adjacent gaps more context, so rescore until nothing changes.
        while gaps := [
            gap.span()
            for start in self._gaps.inside_words(text)
            if (gap := _GAP.match(text, start))
        ]:
            starts, ends = zip(*gaps)
            text = "".join(
                text[begin:end] for begin, end in zip((0, *ends), (*starts, None))
            )
        return text

    def restore(self, text: str) -> str:
        """Lowercase the text, then restore spaced-out letters, obfuscated words and split words, in that order."""
        joined = _SPACED.sub(
            lambda match: (
                self.decode(match[0]) if any(map(str.isalpha, match[0])) else match[0]
            ),
            text.lower(),
        )
        return self._join_fragments(
            " ".join(map(self._restore_word, joined.split(" ")))
        )
