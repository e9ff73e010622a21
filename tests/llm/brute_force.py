"""Pure Python reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(words: list[str], n: int) -> list[tuple[str, ...]]:
    return (
        [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
        if words
        else []
    )


def find_ngram_overlaps(
    texts: Iterable[str | None], items: Iterable[tuple], ngram_size: int = 10
) -> list[tuple[int, set, set]]:
    """Return the word count, matched word positions and matching benchmark item ids for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in runs(tokenize(text), min(ngram_size, len(tokenize(text)))):
            ngram_index[ngram].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for words in map(tokenize, texts):
        matches = [
            (start, ngram)
            for n in lengths
            for start, ngram in enumerate(runs(words, n))
            if ngram in ngram_index
        ]
        positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        results.append(
            (
                len(words),
                positions,
                {item for _, ngram in matches for item in ngram_index[ngram]},
            )
        )
    return results


def compute_quality_signals(text: str | None) -> dict[str, int]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(runs(words, 3))
    repeated = {
        start + offset
        for start, ngram in enumerate(runs(words, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def find_pii_spans(
    text: str | None, include_key_names: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if include_key_names else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_on_whitespace(_ascii_lower(text))
    return set(runs(words, min(width, len(words))))


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def jaccard_components(
    texts: Mapping[int, str | None], width: int, threshold: str
) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    num, denom = Fraction(threshold).as_integer_ratio()
    edges = (
        (left_id, right_id)
        for left_id, left in shingle_sets.items()
        for right_id, right in shingle_sets.items()
        if left_id < right_id
        and left
        and len(left & right) * (num + denom) >= (len(left) + len(right)) * num
    )
    return components(shingle_sets, edges)


class KneserNey:
    """Textbook byte-level language model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: Iterable[bytes], order: int) -> None:
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(counts.values())
            discounts = [0.0]
            if all(count_freqs[k] for k in (1, 2, 3, 4)):
                ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                discounts = [
                    k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length] = [
                0,
                *(discounts if min(discounts) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: bytes) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + text
        return [padded[start : start + self.order] for start in range(len(text))]

    def probability(self, ngram: bytes) -> float:
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        count, discounted_mass = counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text: bytes) -> float:
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))
            / len(text)
        )
