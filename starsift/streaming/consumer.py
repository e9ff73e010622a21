"""Streaming consumer that stores and scores review messages and logs the predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from starsift.operators.scoring import Scorer
from starsift.schema import REVIEW_COLUMNS
from starsift.session import cached
from starsift.sources.folders import BatchTable, Folder
from starsift.sources.json_lines import raw_document_if_lossy, with_review_fields
from starsift.sources.prediction_log import (
    PredictionLog,
    messages_to_entries,
    omitted_ids,
)
from starsift.sources.store import ReviewStore
from starsift.streaming.repeats import deduplicate_stream
from starsift.streaming.runner import run_stream, count_started_runs, get_stream_id

QUARANTINE_SCHEMA = "message_id bigint, reason string, payload string"
BAD_JSON = "bad_json"
NO_TEXT = "no_text"
EMPTY_TEXT = "empty_text"


def _quarantine_reason() -> Column:
    """Return the reason a parsed message cannot be stored or scored, or null if it is valid."""
    text = col("review_text")
    return (
        when(~col("is_good"), BAD_JSON)
        .when(text.isNull(), NO_TEXT)
        .when(text == "", EMPTY_TEXT)
    )


class Consumer:
    """A consumer with its checkpoint, ``quarantine``, ``prediction_log`` and default ``store`` in one folder.

    Each review is stored with a new id and its message id before scoring, so a scoring failure loses no data.
    Writes are labeled by batch for idempotency: a restart skips completed writes and performs the rest.
    Without a scorer, reviews are only stored.
    """

    def __init__(
        self,
        folder: Folder,
        scorer: Scorer | None = None,
        store: ReviewStore | None = None,
    ) -> None:
        self.folder = folder
        self.scorer = scorer
        self.store = store or ReviewStore(folder / "store")
        self.quarantine = BatchTable(folder / "quarantine", QUARANTINE_SCHEMA)
        self.log = PredictionLog(folder / "prediction_log")

    @classmethod
    def of_store(cls, store: ReviewStore, scorer: Scorer | None = None) -> Consumer:
        """Create a consumer that checkpoints inside the store's folder, so no message is stored twice."""
        return cls(store.folder / "consumer", scorer, store)

    def run(self, messages: DataFrame, trigger_interval: str | None = None) -> None:
        """Consume the stream, resuming from the last checkpoint."""
        metadata = {
            "review_id": lit(None).cast("bigint"),
            "stored_in_run": lit(count_started_runs(self.folder) + 1),
        }
        parsed = with_review_fields(
            deduplicate_stream(messages.select("message_id", "payload")), "payload"
        )
        reason = col("reason")
        validated = parsed.withColumn("reason", _quarantine_reason()).select(
            "message_id",
            "reason",
            when(reason.isNotNull(), col("payload")).alias("payload"),
            *REVIEW_COLUMNS,
            raw_document_if_lossy("payload", REVIEW_COLUMNS),
            omitted_ids(),
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            label = f"{get_stream_id(self.folder)}:{batch_id}"
            with cached(batch):
                reviews = (
                    batch.where(~reason.eqNullSafe(BAD_JSON))
                    .drop("reason", "payload")
                    .withColumns(metadata)
                )
                stored = self.store.insert(
                    self.store.with_fresh_ids(reviews, "message_id"), label
                )
                self.quarantine.add(
                    batch.where(reason.isNotNull()).select(
                        "message_id", "reason", "payload"
                    ),
                    batch_id,
                )
            if self.scorer:
                scored = self.store.complete(
                    self.scorer.score(stored).drop("probability"), label
                )
                self.log.append(messages_to_entries(scored), f"batch-{batch_id}")
            self.store.fold()

        run_stream(validated, process_batch, self.folder, every=trigger_interval)
