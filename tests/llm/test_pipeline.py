"""End-to-end tests for the corpus pipeline. The texts and the credential are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from starsift.llm.piece_model import PieceModel
from starsift.llm.staging import staged
from starsift.llm.tokenization import decode_documents
from tests.llm.support import (
    DOCUMENTS,
    documents,
    perturb_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import fail_first_task_attempt

BENCHMARK_ITEM = generate_text(20, seed=500)


def _write_tables(data_dir, trusted_ids: range) -> str:
    ids = pa.array(trusted_ids, pa.int64())
    pq.write_table(
        pa.table({"doc_id": ids, "quality": pa.repeat(1, len(ids))}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    pq.write_table(DOCUMENTS.empty_table(), data_dir / "documents.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output_after_task_retries(spark, tmp_path):
    clean_texts = {doc_id: generate_text(200, doc_id) for doc_id in range(80)} | {
        None: generate_text(200, seed=80)
    }
    dirty_texts = {
        100: "$$$ ".join(generate_text(200, seed=100).upper().split()),
        101: None,
        102: clean_texts[70],
        103: perturb_text(clean_texts[71], 2, seed=1),
        104: f"{generate_text(100, seed=104)} {BENCHMARK_ITEM}",
        105: f"{generate_text(400, seed=105)} token=made-up-for-a-test",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [(*row, "aa") for row in (clean_texts | dirty_texts).items()])
    )
    data_dir = _write_tables(tmp_path, range(60))
    schema = docs_df.dtypes
    dropped_ids = []

    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        previous_df, docs_df = docs_df, staged(
            stage(spark, fail_first_task_attempt(docs_df), data_dir)
        )
        dropped_ids.append(
            {
                row.doc_id
                for row in previous_df.select("doc_id")
                .subtract(docs_df.select("doc_id"))
                .collect()
            }
        )

    assert dropped_ids == [{100, 101}, {102, 103}, {104}, set(), set()]
    decoded_texts = {
        row.doc_id: row.decoded
        for row in decode_documents(docs_df, PieceModel.load()).collect()
    }
    assert decoded_texts == clean_texts | {
        105: f"{generate_text(400, seed=105)} token=[REDACTED]"
    }
    assert all(row.n_chars == len(row.text) for row in previous_df.collect())
    assert docs_df.where("NOT lossless").isEmpty()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, _write_tables(tmp_path, range(0)))
    assert (
        encoded_df.columns
        == ["doc_id", "lang", "source", "n_tokens", "ids", "lossless"]
        and encoded_df.isEmpty()
    )
