"""Stage the output of a batch transform for a stateful stream, in bounded slices ordered by message id."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from starsift.sources.folders import Folder
from starsift.sources.tables import stream_parquet
from starsift.streaming.runner import run_stream

MESSAGES_PER_CORE = 1_000_000


def _compute_slice_bounds(messages: DataFrame) -> list[int]:
    """Return the inclusive upper id bounds of roughly equal-sized slices, ascending and ending at the maximum id."""
    row_count, max_id = messages.agg(count("*"), F.max("message_id")).first()
    num_slices = math.ceil(
        row_count
        / (MESSAGES_PER_CORE * messages.sparkSession.sparkContext.defaultParallelism)
    )
    if num_slices < 2:
        return [max_id] * num_slices
    quantiles = [index / num_slices for index in range(1, num_slices)]
    return sorted(
        {*messages.agg(percentile_approx("message_id", quantiles)).first()[0], max_id}
    )


def run_staged(
    messages: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    process_staged: Callable[[DataFrame], object],
    folder: Folder,
    every: str | None = None,
) -> None:
    """Transform each slice of ``messages``, stage it as Parquet and stream it to ``process_staged``, one at a time.

    Slice names include their upper id bound, so a run interrupted in a long backlog resumes after the last staged
    slice. A run deletes each slice it wrote once the next has been processed.
    """
    staging_dir = folder / "slices"
    written_slices = []

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        staged_bounds = [
            int(name.partition("_")[2]) for name in staging_dir.names(f"{batch_id}_*")
        ]
        remaining = (
            batch.where(col("message_id") > max(staged_bounds))
            if staged_bounds
            else batch
        )
        # If all slices were staged before a restart, the last one may still be unprocessed.
        for end_id in _compute_slice_bounds(remaining) or staged_bounds[:1]:
            slice_df = transform(remaining.where(col("message_id") <= end_id))
            if end_id not in staged_bounds:
                written_slices.append(
                    Folder(
                        folder.spark,
                        staging_dir.publish(
                            f"{batch_id}_{end_id}", slice_df.write.parquet
                        ),
                    )
                )
            process_staged(
                stream_parquet(staging_dir, slice_df.schema, whole_backlog=True)
            )
            if len(written_slices) > 1:
                written_slices.pop(0).remove()
            remaining = batch.where(col("message_id") > end_id)

    run_stream(messages, stage_batch, folder, every=every)
