"""Dictionary-encoded tokens for processing one Arrow batch of texts within a task.

Each distinct word occurs dozens of times in a batch of reviews. Words are therefore looked up, concatenated and
hashed once per batch, and all per-token operations are arithmetic on integer arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.session import pickle_module_by_value

pickle_module_by_value(__name__)

HASH_SEED = 42
# Hashing is vectorized for up to this many four-byte blocks per word. The rare longer words finish in a scalar loop.
MAX_VECTORIZED_BLOCKS = 32

# Unicode whitespace except the ASCII space, plus the four information separators.
OTHER_WHITE_SPACE = r"[^\P{Z} ]|[\t-\r\x1c-\x1f\x85]"


@dataclass(frozen=True)
class WordBatch:
    """Tokens in text order: ``owners`` holds each token's text index, and ``uses`` its index into ``distinct``.

    For example, the texts ``"so so good"``, ``""`` and ``"good"`` are encoded as ``distinct=["so", "good"]``,
    ``uses=[0, 0, 1, 1]`` and ``owners=[0, 0, 0, 2]``.
    """

    texts: int
    owners: np.ndarray
    uses: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Build a batch from token lists, or by splitting strings on Unicode whitespace and dropping empty tokens."""
        if texts.type in (pa.string(), pa.large_string()):
            tokens = cls.of(
                pc.split_pattern(
                    pc.replace_substring_regex(texts, OTHER_WHITE_SPACE, " "), " "
                )
            )
            return tokens.where(pc.not_equal(tokens.distinct, ""))
        encoded = texts.flatten().fill_null("").dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        text_ids = np.repeat(np.arange(len(texts)), texts.value_lengths().fill_null(0))
        return cls(
            len(texts), text_ids, encoded.indices.to_numpy().astype(np.int64), distinct
        )

    @classmethod
    def merged(cls, batches: list[WordBatch]) -> WordBatch:
        """Concatenate each text's tokens across ``batches``, in batch order."""
        offsets = np.cumsum([0, *(len(batch.distinct) for batch in batches)])
        text_ids = np.concatenate([batch.owners for batch in batches])
        word_ids = np.concatenate(
            [batch.uses + offset for batch, offset in zip(batches, offsets)]
        )
        distinct = pa.concat_arrays([batch.distinct for batch in batches])
        order = text_ids.argsort(kind="stable")
        return cls(
            batches[0].texts, text_ids[order], word_ids[order], distinct
        ).respelled(distinct)

    def per_use(self, word_values: pa.Array | np.ndarray) -> np.ndarray:
        """Expand values aligned with ``distinct`` to one value per token."""
        return np.asarray(word_values)[self.uses]

    def beside(
        self, word_values: pa.Array | np.ndarray, offset: int, fill_value: float
    ) -> np.ndarray:
        """Return the value of the word at ``offset`` from each token, or ``fill_value`` if outside the token's text."""
        positions = np.arange(len(self.uses)) + offset
        clipped = positions.clip(0, len(self.uses) - 1)
        values = np.asarray(word_values)[self.uses[clipped]]
        values[(clipped != positions) | (self.owners[clipped] != self.owners)] = (
            fill_value
        )
        return values

    def where(self, word_mask: pa.Array) -> WordBatch:
        """Filter tokens by a mask over the distinct words, leaving ``distinct`` unchanged."""
        indices = np.flatnonzero(self.per_use(word_mask))
        return replace(self, owners=self.owners[indices], uses=self.uses[indices])

    def respelled(self, replacements: pa.Array) -> WordBatch:
        """Replace each distinct word and deduplicate the resulting dictionary."""
        encoded = replacements.cast(pa.string()).dictionary_encode()
        return replace(
            self,
            uses=self.per_use(encoded.indices.cast(pa.int64())),
            distinct=encoded.dictionary,
        )

    def varied(
        self,
        variants: np.ndarray,
        build_terms: Callable[[np.ndarray, np.ndarray], pa.Array],
    ) -> WordBatch:
        """Re-encode tokens by (word index, variant) pair. ``build_terms`` maps the distinct pairs to strings."""
        pairs = pa.array(variants * len(self.distinct) + self.uses).dictionary_encode()
        variant, word_id = np.divmod(pairs.dictionary.to_numpy(), len(self.distinct))
        return replace(
            self,
            uses=pairs.indices.to_numpy().astype(np.int64),
            distinct=build_terms(word_id, variant),
        )

    def runs(self, length: int) -> WordBatch:
        """Return each text's n-grams of ``length`` tokens, joined by spaces."""
        start_text_ids = self.owners[: max(len(self.owners) - length + 1, 0)]
        starts = np.flatnonzero(start_text_ids == self.owners[length - 1 :])
        ngrams = replace(self, owners=self.owners[starts], uses=self.uses[starts])

        def extend_ngrams(ngram_ids: np.ndarray, word_ids: np.ndarray) -> pa.Array:
            return pc.binary_join_element_wise(
                ngrams.distinct.take(ngram_ids), self.distinct.take(word_ids), " "
            )

        for offset in range(1, length):
            ngrams = ngrams.varied(self.uses[starts + offset], extend_ngrams)
        return ngrams

    def hashed(self, num_buckets: int) -> np.ndarray:
        """Return the hash bucket of each distinct word, matching MLlib's ``HashingTF``."""
        return murmur3(self.distinct, HASH_SEED) % num_buckets

    def sums(self, token_values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``token_values`` per text from left to right, or count tokens if no values are given."""
        return np.bincount(self.owners, token_values, minlength=self.texts)

    def lists(self, token_values: pa.Array | np.ndarray | None = None) -> pa.Array:
        """Group ``token_values``, or the tokens themselves by default, into one list per text."""
        values = self.distinct.take(self.uses) if token_values is None else token_values
        return pa.ListArray.from_arrays(
            self.owners.searchsorted(np.arange(self.texts + 1)), values
        )

    def tallies(self, group_ids: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Given a group ID per distinct word, return each text's group IDs (ascending) and their token counts."""
        num_groups = int(group_ids.max(initial=0)) + 1
        keys, counts = np.unique(
            self.owners * num_groups + self.per_use(group_ids), return_counts=True
        )
        offsets = keys.searchsorted(np.arange(self.texts + 1) * num_groups)
        return pa.ListArray.from_arrays(
            offsets, keys % num_groups
        ), pa.ListArray.from_arrays(offsets, counts)


def murmur3(words: pa.Array, seed: int) -> np.ndarray:
    """Compute the signed 32-bit MurmurHash3 of each word's UTF-8 bytes. This differs from Spark SQL's ``hash``."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (32 - bits)

    # Zero-pad each word's last four-byte block, which is the only one that can be incomplete.
    lengths = pc.binary_length(words).to_numpy()
    padded = pc.binary_join_element_wise(
        words.cast(pa.binary()), pc.binary_repeat(b"\0", 4 - lengths % 4), b""
    )
    num_full_blocks = lengths // 4
    last_block = np.cumsum(num_full_blocks + 1) - 1
    first_block = last_block - num_full_blocks
    blocks = np.frombuffer(
        padded.buffers()[2], "<u4", count=(num_full_blocks + 1).sum()
    )
    blocks = rotate_left(blocks * 0xCC9E2D51, 15) * 0x1B873593

    state = np.full(len(words), seed, np.uint32)
    active = np.arange(len(words))
    for step in range(min(num_full_blocks.max(initial=0), MAX_VECTORIZED_BLOCKS)):
        active = active[num_full_blocks[active] > step]
        state[active] = (
            rotate_left(state[active] ^ blocks[first_block[active] + step], 13) * 5
            + 0xE6546B64
        )
    for word_id in np.flatnonzero(num_full_blocks > MAX_VECTORIZED_BLOCKS):
        word_state = int(state[word_id])
        for block in blocks[
            first_block[word_id] + MAX_VECTORIZED_BLOCKS : last_block[word_id]
        ].tolist():
            word_state = (
                rotate_left(word_state ^ block, 13) * 5 + 0xE6546B64
            ) & 0xFFFFFFFF
        state[word_id] = word_state
    state ^= blocks[last_block] ^ lengths.astype(np.uint32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor
    return state.view(np.int32)
