"""Run streaming queries with a ``foreachBatch`` sink, checkpointing progress and state across restarts."""

from __future__ import annotations

import json
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starsift.session import changed_settings
from starsift.sources.folders import Folder

BatchWriter = Callable[[DataFrame, int], None]

# Deduplication state holds every message id and outgrows the heap, so it is stored in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark settings are session-wide, so streams must start one at a time.
_START_LOCK = Lock()


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the streaming settings that the user has not set."""
    # The number of state partitions is fixed at a stream's first start, so it should match the cluster size.
    defaults = {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def get_stream_id(output: Folder) -> str:
    """Return the unique query id from the checkpoint in ``output``. It is stable across restarts."""
    return json.loads((output / "_progress/metadata").read_text())["id"]


def count_started_runs(output: Folder) -> int:
    """Return the number of times a stream has been started on ``output``."""
    return max((output / "_runs").numbers("run"), default=0)


def run_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    output: Folder,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Pass each micro-batch and its id to ``write_batch``, resuming from the checkpoint in ``output``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as
    ``2 seconds``. After a restart the last batch may be replayed with the same id, so ``write_batch`` must be
    idempotent.
    """
    checkpoint, previous_runs = output / "_progress", count_started_runs(output)
    if previous_runs and not checkpoint.exists():
        # Batch ids would restart from 0, and new batches would be skipped as already written.
        raise FileNotFoundError(
            f"The progress of earlier runs is missing from {checkpoint.path}"
        )
    checkpoint.create()
    (output / "_runs" / f"run={previous_runs + 1}").create()
    may_be_replay = previous_runs > 0

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            # Force evaluation: state only advances when the batch is computed, and writers skip replayed batches.
            batch.write.format("noop").mode("append").save()
            may_be_replay = False
        write_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK, changed_settings(
        stream.sparkSession, _stream_defaults(stream.sparkSession)
    ):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
