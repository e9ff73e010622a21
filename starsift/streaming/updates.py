"""Apply a stream of score updates to the review store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators.merging import get_latest_updates
from starsift.sources.store import ReviewStore
from starsift.streaming.repeats import deduplicate_stream
from starsift.streaming.runner import run_stream


def apply_update_stream(
    updates: DataFrame, store: ReviewStore, every: str | None = None
) -> None:
    """Set each review's scores from its highest ``update_id``, regardless of arrival order.

    The latest update per review is kept in streaming state. Each batch writes only the reviews it
    affects, so its cost does not depend on the size of the store.
    """

    def merge_batch(latest_updates: DataFrame, batch_id: int) -> None:
        store.set_scores(latest_updates, f"updates:{batch_id}")
        store.fold()

    run_stream(
        get_latest_updates(deduplicate_stream(updates, "update_id")),
        merge_batch,
        store.folder,
        "update",
        every,
    )
