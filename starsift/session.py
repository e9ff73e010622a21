"""Spark session utilities and the shared directory for intermediate job results."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings only reduce runtime and disk usage; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Large scans have enough Parquet row groups for every core. Small scans are cheaper to shuffle than to check for skew.
LARGE_SCAN_BYTES_PER_CORE = 64 << 20
SMALL_SCAN_BYTES_PER_CORE = 1 << 20
MAX_IMBALANCE = 1.5
# Below this size, task startup overhead exceeds the text processing time.
MIN_TASK_BYTES = 64 << 10

_CHOOSING_FOLDER = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("starsift")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is accessible to all executors and survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. A local session may leave it unset, in
    which case a temporary directory is created and then removed when the process exits.
    """
    sc = spark.sparkContext
    with _CHOOSING_FOLDER:
        shared_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="starsift-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session ``settings`` within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each action for DataFrames created within the block."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffle files, such as those left by a completed MLlib fit.

    Spark only detects them after JVM garbage collection, which may otherwise not run for 30 minutes.
    """
    spark._jvm.System.gc()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors do not need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_evenly_split(scan: DataFrame, num_tasks: int) -> bool:
    """Return whether the largest partition is within ``MAX_IMBALANCE`` times an even split across ``num_tasks``."""
    partition_sizes = [
        row_count
        for _, row_count in scan.groupBy(spark_partition_id()).count().collect()
    ]
    return (
        max(partition_sizes, default=0) * num_tasks
        <= sum(partition_sizes) * MAX_IMBALANCE
    )


def rebalance_scan(frame: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan before expensive text processing, but only if it would otherwise leave cores idle.

    If ``frame`` is not itself a batch scan, pass its source scan as ``like``.
    """
    scan = frame if like is None else like
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    scan_bytes = int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_tasks = min(num_cores, scan_bytes // MIN_TASK_BYTES)
    if num_tasks < 2 or scan_bytes >= num_cores * LARGE_SCAN_BYTES_PER_CORE:
        return frame
    if scan_bytes >= num_cores * SMALL_SCAN_BYTES_PER_CORE and _is_evenly_split(
        scan, num_tasks
    ):
        return frame
    return frame.repartition(num_tasks)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run one independent Spark action per item in a thread pool to improve cluster utilization."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
