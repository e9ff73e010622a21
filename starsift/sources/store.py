"""The review store: Parquet folders of reviews and subsequent score changes, merged on read."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    month,
    struct,
    when,
    year,
)
from pyspark.sql.types import StructType

from starsift.functions.dates import utc_date
from starsift.operators.merging import SCORE_STATE_COLUMNS
from starsift.operators.ranking import with_row_number
from starsift.schema import SCORE_COLUMNS, SCORE_SCHEMA, TABLE_SCHEMAS
from starsift.sources.folders import Folder
from starsift.sources.manifest import Manifest, ManifestLog, Part

# Metadata stored with each review: its raw JSON if parsing was lossy, the update that set its scores, and
# its source file line or message.
UPDATE_TRAIL = "update_id bigint, updates_seen bigint"
ORIGIN_TRAIL = "source_file string, line_id bigint, given_id bigint, message_id bigint, stored_in_run int"
STORED_REVIEW = f"{TABLE_SCHEMAS['review_store']}, document string, {UPDATE_TRAIL}, {ORIGIN_TRAIL}, written_in bigint"
SCORE_CHANGE = f"review_id bigint, {SCORE_SCHEMA}, {UPDATE_TRAIL}, written_in bigint"

# Reviews are partitioned by month up to the end of 2099. Out-of-range and null timestamps go to partition 0.
MONTH = "review_month"
LAST_PARTITIONED_SECOND = 4_102_444_799
# A level with this many parts is compacted into one part at the next level, keeping the part count logarithmic.
PARTS_PER_FOLD = 8
# Replaced parts are retained this long so that in-flight reads can finish.
RETENTION_SECONDS = 3_600
# New ids are generated by offsetting the row keys, which avoids a sort but preserves gaps. Fall back to row numbers
# if that would exceed both limits: ids used per row, and share of the free id range.
MAX_IDS_PER_ROW, MAX_SHARE_OF_IDS = 1_000, 1e-6


def _partition_month(epoch_seconds: Column) -> Column:
    day = utc_date(epoch_seconds)
    return when(
        epoch_seconds.between(0, LAST_PARTITIONED_SECOND), year(day) * 100 + month(day)
    ).otherwise(0)


def _partition_overlaps(first: int, last: int) -> Column:
    """Build a partition filter for reviews between epoch seconds ``first`` and ``last``, inclusive."""
    clamped = [min(max(second, 0), LAST_PARTITIONED_SECOND) for second in (first, last)]
    in_range = col(MONTH).between(
        *[_partition_month(lit(second)) for second in clamped]
    )
    return in_range if clamped == [first, last] else in_range | (col(MONTH) == 0)


def origin() -> list[Column]:
    """Return ``origin`` and ``origin_id``: a review's source line or message, falling back to its own id."""
    origin_type = when(col("line_id").isNotNull(), "file").when(
        col("message_id").isNotNull(), "message"
    )
    origin_id = coalesce("line_id", "message_id", "review_id")
    return [
        origin_type.otherwise("store").alias("origin"),
        origin_id.alias("origin_id"),
    ]


class ReviewStore:
    """Reviews keyed by ``review_id``. Consumers, one load and one compaction may all write concurrently.

    Each write contains only the affected rows, regardless of store size, and returns them as stored. Streaming
    writes are labeled ``writer:batch`` for idempotency: a write that repeats its writer's last label is skipped.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._log = ManifestLog(folder / "_manifest")
        self._claimed: list[Part] | None = None
        self._loads_at_start: int | None = None
        # Maps each part written by this instance to the time it was first found to be obsolete.
        self._own: dict[str, float | None] = {}

    def exists(self) -> bool:
        return bool(self.parts())

    def parts(self) -> list[Part]:
        """Return the active parts. Other folders under ``parts`` are obsolete."""
        return self._log.latest().parts

    def read(self, period: tuple[int, int] | None = None) -> DataFrame:
        """Read a snapshot that is isolated from later writes. Partitions outside ``period`` may be pruned."""
        return self._content(self.parts(), period)

    def claim(self) -> DataFrame:
        """Pin and return the current snapshot for the next :meth:`replace`. Concurrent writes will be preserved."""

        def pin_parts(manifest: Manifest) -> Manifest:
            return replace(
                manifest, parts=[part._replace(level=None) for part in manifest.parts]
            )

        self._claimed = self._log.commit(pin_parts).parts
        return self._content(self._claimed)

    def replace(self, reviews: DataFrame) -> DataFrame:
        """Overwrite the pinned snapshot, or the whole store if none is pinned. Old data stays readable meanwhile."""
        old_parts, self._claimed = (
            self.parts() if self._claimed is None else self._claimed
        ), None
        snapshot = self._write(
            reviews.withColumn("written_in", lit(0).cast("bigint")), False, None
        )

        def swap_parts(manifest: Manifest) -> Manifest:
            if not set(old_parts) <= set(manifest.parts):
                raise RuntimeError(
                    f"Another job has rewritten the store at {self.folder.path}"
                )
            return replace(
                manifest.with_part(snapshot, old_parts), stored_ids_checked=False
            )

        self._log.commit(swap_parts)
        return self._read([snapshot], reviews.schema)

    def compact(self) -> None:
        """Compact all parts into a new snapshot, so reads scan fewer files and need no join."""
        self.replace(self.claim())

    def with_fresh_ids(self, reviews: DataFrame, key: str) -> DataFrame:
        """Fill null ``review_id`` values with unused ids, ordered by the unique integer column ``key``."""
        review_id = col("review_id")
        manifest = self._log.latest()
        ids = reviews.select("review_id", when(review_id.isNull(), col(key)).alias(key))
        if manifest.parts and not manifest.stored_ids_checked:
            ids = ids.unionByName(
                self.read().select("review_id"), allowMissingColumns=True
            )
        # If externally assigned ids fall in the free range, shrink it to the unused gap around its midpoint.
        is_below = review_id <= sum(manifest.free_ids) // 2
        gap_bounds = (
            F.max(when(is_below, review_id)),
            F.min(when(~is_below, review_id)),
        )
        lower, upper, row_count, min_key, max_key = ids.agg(
            *gap_bounds, count(key), F.min(key), F.max(key)
        ).first()
        max_span = max(
            row_count * MAX_IDS_PER_ROW,
            (manifest.free_ids[1] - manifest.free_ids[0]) * MAX_SHARE_OF_IDS,
        )
        is_dense = not row_count or max_key - min_key < max_span
        id_count = max_key - min_key + 1 if row_count and is_dense else row_count

        def reserve_ids(current: Manifest) -> Manifest:
            first, last = current.free_ids
            first = max(first, (lower or 0) + 1)
            last = min(last, upper - 1) if upper else last
            if first + id_count > last:
                raise RuntimeError(
                    f"The store at {self.folder.path} has run out of ids"
                )
            return replace(
                current, free_ids=(first + id_count, last), stored_ids_checked=True
            )

        start = self._log.commit(reserve_ids).free_ids[0] - id_count
        if is_dense:
            return reviews.withColumn(
                "review_id", coalesce(review_id, col(key) - (min_key or 0) + start)
            )
        numbered = with_row_number(
            reviews.where(review_id.isNull()), [key], "review_id"
        )
        return reviews.where(review_id.isNotNull()).unionByName(
            numbered.withColumn("review_id", review_id + start - 1)
        )

    def insert(self, reviews: DataFrame, label: str | None = None) -> DataFrame:
        """Append a batch of reviews with new ids, to be compacted later."""
        return self._append(reviews, False, label, 0)

    def start_load(self) -> DataFrame:
        """Return the current snapshot, used to identify new files and ids for the next :meth:`finish_load`."""
        manifest = self._log.latest()
        self._loads_at_start = manifest.loads
        return self._content(manifest.parts)

    def finish_load(self, reviews: DataFrame, is_large: bool = False) -> DataFrame:
        """Commit the loaded reviews. Small loads are compacted later, and large ones are partitioned immediately.

        Fails without adding rows if another load finished after this one started, as they may now be duplicates.
        """

        def add_part(manifest: Manifest, part: Part) -> Manifest:
            if manifest.loads != self._loads_at_start:
                raise RuntimeError(
                    f"Another load has changed the store at {self.folder.path}; run this one again"
                )
            return replace(manifest.with_part(part, []), loads=manifest.loads + 1)

        return self._append(reviews, False, None, None if is_large else 0, add_part)

    def complete(self, scored: DataFrame, label: str) -> DataFrame:
        """Replace the reviews inserted under ``label`` with their ``scored`` versions, avoiding a join on read."""
        raw_part = self._written(label)

        def swap_parts(manifest: Manifest, part: Part) -> Manifest:
            # If another job has already rewritten the raw part, register the new part as score changes only.
            return manifest.with_part(
                part._replace(holds_changes=raw_part not in manifest.parts), [raw_part]
            )

        return self._append(scored, False, f"scored-{label}", 0, swap_parts)

    def set_scores(self, scores: DataFrame, label: str | None = None) -> DataFrame:
        """Update review scores, given one row per review.

        A row is ignored if its review is not stored or already has the same or a higher ``update_id``.
        """
        return self._append(scores, True, label, 0 if label else None)

    def fold(self) -> None:
        """Incrementally compact parts from streams and small loads once a level reaches ``PARTS_PER_FOLD`` parts."""
        for holds_changes, schema in ((False, STORED_REVIEW), (True, SCORE_CHANGE)):
            level = 0
            while len(parts := self._of_level(holds_changes, level)) >= PARTS_PER_FOLD:
                level += 1
                compacted = self._write(
                    self._read(parts, schema).hint("rebalance"), holds_changes, level
                )
                self._log.commit(
                    lambda m: (
                        m.with_part(compacted, parts)
                        if set(parts) <= set(m.parts)
                        else m
                    )
                )
        self._remove_own_retired_parts()

    def _of_level(self, holds_changes: bool, level: int) -> list[Part]:
        return [
            part
            for part in self.parts()
            if (part.holds_changes, part.level) == (holds_changes, level)
        ]

    def _remove_own_retired_parts(self) -> None:
        manifest = self._log.latest()
        now = time.monotonic()
        in_use = {part.name for part in manifest.parts} | {
            part.name for _, part in manifest.last_writes.values()
        }
        for name in self._own.keys() - in_use:
            self._own[name] = self._own[name] or now
            if now - self._own[name] >= RETENTION_SECONDS:
                (self.folder / f"parts/{name}").remove()
                del self._own[name]

    def _written(self, label: str) -> Part | None:
        last_label, part = self._log.latest().last_writes.get(
            label.partition(":")[0], (None, None)
        )
        return part if last_label == label else None

    def _append(
        self,
        df: DataFrame,
        holds_changes: bool,
        label: str | None,
        level: int | None,
        add_part: Callable[
            [Manifest, Part], Manifest
        ] = lambda manifest, part: manifest.with_part(part, []),
    ) -> DataFrame:
        def record_write(manifest: Manifest) -> Manifest:
            last_write = {label.partition(":")[0]: (label, part)} if label else {}
            return replace(
                add_part(manifest, part), last_writes=manifest.last_writes | last_write
            )

        self._log.latest()
        if not (part := label and self._written(label)):
            versioned = df.withColumn(
                "written_in", lit(self._log.version + 1).cast("bigint")
            )
            part = self._write(versioned, holds_changes, level)
            self._log.commit(record_write)
        return self._read([part], df.schema)

    def _write(self, df: DataFrame, holds_changes: bool, level: int | None) -> Part:
        # Recent micro-batches are too small to be worth partitioning by month.
        part = Part(
            uuid.uuid4().hex,
            holds_changes,
            not holds_changes and level not in (0, 1),
            level,
        )
        writer = df.write
        if part.by_month:
            review_time = (
                col("unix_review_time") if "unix_review_time" in df.columns else lit(-1)
            )
            writer = df.withColumn(
                MONTH, _partition_month(review_time)
            ).write.partitionBy(MONTH)
        writer.parquet(self._path(part))
        self._own[part.name] = None
        return part

    def _path(self, part: Part) -> str:
        return f"{self.folder.path}/parts/{part.name}"

    def _read(
        self,
        parts: list[Part],
        schema: StructType | str,
        period: tuple[int, int] | None = None,
    ) -> DataFrame:
        def scan(*selected_parts: Part) -> DataFrame:
            df = self.folder.spark.read.schema(schema).parquet(
                *map(self._path, selected_parts)
            )
            return (
                df.where(_partition_overlaps(*period))
                if period and MONTH in df.columns
                else df
            ).drop(MONTH)

        scans = [scan(part) for part in parts if part.by_month]
        if len(scans) < len(parts) or not parts:
            scans.append(scan(*[part for part in parts if not part.by_month]))
        return reduce(DataFrame.union, scans)

    def _content(
        self, parts: list[Part], period: tuple[int, int] | None = None
    ) -> DataFrame:
        reviews = self._read(
            [part for part in parts if not part.holds_changes], STORED_REVIEW, period
        )
        if change_parts := [part for part in parts if part.holds_changes]:
            reviews = _apply_changes(
                reviews, _get_latest_changes(self._read(change_parts, SCORE_CHANGE))
            )
        return reviews.drop("written_in")


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``update_id`` for each review, breaking ties by the latest write."""
    latest = max_by(
        struct(*SCORE_STATE_COLUMNS, "written_in"), struct("update_id", "written_in")
    )
    return (
        changes.groupBy("review_id")
        .agg(latest.alias("winner"))
        .select("review_id", "winner.*")
    )


def _apply_changes(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one change per review. Replaying a review's current update only refreshes ``updates_seen``."""
    current_update_id = col("update_id")
    change = col("new")
    predates_change = col("written_in") < change["written_in"]
    is_newer = predates_change & (
        current_update_id.isNull() | (current_update_id < change["update_id"])
    )
    conditions = dict.fromkeys([*SCORE_COLUMNS, "update_id"], is_newer)
    conditions["updates_seen"] = is_newer | (
        predates_change & (current_update_id == change["update_id"])
    )
    change_structs = changes.select(
        "review_id", struct(*SCORE_STATE_COLUMNS, "written_in").alias("new")
    )
    merged = {
        name: when(condition, change[name]).otherwise(col(name))
        for name, condition in conditions.items()
    }
    return (
        reviews.join(change_structs, "review_id", "left")
        .withColumns(merged)
        .drop("new")
    )
