"""Tests comparing the backtracking encoder with standard BPE merging and the SentencePiece library."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from starsift.llm.backtracking import BacktrackingEncoder
from starsift.llm.piece_model import DEFAULT_MODEL, PieceModel
from starsift.llm.tokenization import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    ";\r",
    "<s>",
    "<0x41>",
    "the",
    "ing",
    "aa",
    "==",
    "....",
    "é",
    "梦",
    "🙂",
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def encoder(model) -> Encoder:
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model) -> Decoder:
    return Decoder(model)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)),
        add_bos=True,
        add_eos=True,
    )


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("aabbc"),
)
def test_backtracking_matches_bpe_merging_with_tied_scores_and_unreachable_pieces(
    scores, text
):
    tokenizer = BacktrackingEncoder(scores)
    assert tokenizer.split(text) == tokenizer.merge(text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encode_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode, texts)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 172, 198, 259, 28705])
        | st.integers(0, 300)
        | st.integers(0, 31_999)
    )
)
def test_decode_matches_sentencepiece(decoder, library, ids):
    assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_edge_case_documents_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, seed=1),
        "ab" * 50_000,
        " " * 5_000,
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*texts, *EDGE_CASE_TEXTS]])
    )
    rows = decode_documents(encode_documents(corpus_df, model), model).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_TEXTS)
    assert all(
        (row.ids, row.decoded) == (library.encode(row.text or ""), row.text or "")
        for row in rows
    )
    assert encode_documents(documents(spark, []), model).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, model):
    invalid_df = spark.createDataFrame(
        [(None,), ([1, None],), ([32_000],), ([-1],), ([],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_documents(invalid_df, model).collect()] == [
        None,
        None,
        None,
        None,
        "",
    ]


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "unigram.model").write_bytes(b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.load(str(tmp_path / "unigram.model"))
