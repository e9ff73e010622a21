"""Left-to-right byte-pair encoding (BPE) that uses backtracking instead of applying merges to the full text.

Two pieces are compatible if applying BPE to their concatenation returns the same two pieces. A segmentation matches
the BPE result if and only if all adjacent pieces are compatible, so every prefix has exactly one such segmentation.
The encoder greedily takes the longest piece compatible with the previous one and backtracks when there is none.
A position it backtracks from cannot be a boundary in the final segmentation, so each position is tried only once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import ahocorasick

from starsift.llm.workers import BoundedCache
from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """BPE encoder equivalent to merging pairs by ``scores``, highest first, with ties going to the leftmost pair."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        # BPE starts from single characters, even out-of-vocabulary ones, and some vocabulary pieces are unreachable.
        pieces = {piece for piece in scores if self.merge(piece) == [piece]} | set(
            "".join(scores)
        )
        # The automaton reports end offsets, so match on reversed text to get start offsets. Each match carries a
        # linked list of all pieces starting at that offset, longest first.
        self._automaton = ahocorasick.Automaton()
        prefix_chains = {}
        for piece in sorted(pieces, key=len):
            prefix_node = next(
                filter(
                    None, (prefix_chains.get(piece[:-i]) for i in range(1, len(piece)))
                ),
                None,
            )
            prefix_chains[piece] = (piece, len(piece), prefix_node)
            self._automaton.add_word(piece[::-1], prefix_chains[piece])
        self._automaton.make_automaton()
        self._compatible = BoundedCache(
            lambda pair: self.merge("".join(pair)) == list(pair), 2 * PAIR_CACHE_SIZE
        )

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges directly, in quadratic time. Encoding only calls this on two pieces at a time."""
        get_score, neg_inf = self._scores.get, -math.inf
        parts = list(text)
        pair_scores = [
            get_score(left + right, neg_inf) for left, right in zip(parts, parts[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > neg_inf:
            index = pair_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del pair_scores[index]
            if index > 0:
                pair_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], neg_inf
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(parts[index] + parts[index + 1], neg_inf)
        return parts

    def split(self, text: str) -> list[str]:
        """Split ``text`` into the same pieces as :meth:`merge`, in linear time."""
        # The longest match at each position is reported first, so reverse the matches to make it overwrite the rest.
        longest_matches = dict(list(self._automaton.iter(text[::-1]))[::-1])
        compatible = self._compatible
        # Positions are expressed as the number of remaining characters.
        remaining = len(text)
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces, backtrack_stack = [], []
        while remaining:
            candidates = longest_matches.get(remaining - 1) or (
                text[-remaining],
                1,
                None,
            )
            while True:
                while candidates is None:
                    failed_bitset[remaining >> 3] |= 1 << (remaining & 7)
                    remaining = remaining + len(pieces.pop())
                    candidates = backtrack_stack.pop()
                piece, piece_length, candidates = candidates
                next_pos = remaining - piece_length
                if not failed_bitset[next_pos >> 3] >> (next_pos & 7) & 1 and (
                    not pieces or compatible[pieces[-1], piece]
                ):
                    break
            pieces.append(piece)
            backtrack_stack.append(candidates)
            remaining = next_pos
        return pieces
