"""Write-once output directories on any Hadoop file system.

Each output is written to a hidden staging path and renamed on completion. Readers never see partial
output, interrupted jobs can safely be rerun, and existing data is never deleted or modified.
Each directory assumes a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from starsift.session import get_shared_dir

Writer = Callable[[str], object]


class Folder:
    """A file system path, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._handle().getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Folder:
        """Create a scratch directory under the shared directory. It is deleted when the Spark application exits."""
        folder = cls(
            spark, f"{get_shared_dir(spark)}/starsift-{purpose}-{uuid.uuid4().hex}"
        )
        folder.create()
        folder._fs.deleteOnExit(folder._handle())
        return folder

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator[Folder]:
        """Yield a temporary directory under the shared directory. It is deleted when the block exits."""
        folder = cls.scratch(spark, purpose)
        try:
            yield folder
        finally:
            folder.remove()

    @classmethod
    def given_or_scratch(
        cls, spark: SparkSession, path: str | None, purpose: str
    ) -> Folder:
        """Return the directory at ``path``, or a new scratch directory if no path is given."""
        return cls(spark, path) if path else cls.scratch(spark, purpose)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _handle(self) -> JavaObject:
        return self._path_class(self.path)

    def create(self) -> None:
        self._fs.mkdirs(self._handle())

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created."""
        self._fs.delete(self._handle(), True)

    def write_text(self, text: str) -> None:
        """Create a small text file at this path."""
        with closing(self._fs.create(self._handle(), False)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        with closing(self._fs.open(self._handle())) as file:
            return bytes(file.readAllBytes()).decode()

    def exists(self) -> bool:
        return self._fs.exists(self._handle())

    def is_file(self) -> bool:
        return self._fs.isFile(self._handle())

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        statuses = self._fs.globStatus(self._path_class(self._handle(), pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def publish(self, name: str, writer: Writer) -> str:
        """Create the entry ``name`` using ``writer(path)`` unless it already exists, and return its path."""
        target = self / name
        if not target.exists():
            staging = self / f"_draft-{uuid.uuid4().hex}"
            writer(staging.path)
            if target.exists() or not self._fs.rename(
                staging._handle(), target._handle()
            ):
                error_class = FileExistsError if target.exists() else OSError
                raise error_class(
                    f"Could not publish {target.path}; is another job writing there?"
                )
        return target.path

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``prefix=number``, in ascending order."""
        matches = (
            re.fullmatch(rf"{prefix}=(\d+)", name) for name in self.names(f"{prefix}=*")
        )
        return sorted(int(match[1]) for match in matches if match)


class VersionedOutput:
    """An output stored as full snapshots (``version=1``, ``version=2``, ...). The highest version is current."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._last_written = 0

    def current(self) -> str | None:
        """Return the path of the current version, or ``None`` if no version exists."""
        version = self._highest()
        return f"{self.folder.path}/version={version}" if version else None

    def replace(self, writer: Writer) -> str:
        """Write the next version and return its path. The previous version stays current until the write completes."""
        version = self._highest() + 1
        path = self.folder.publish(f"version={version}", writer)
        self._last_written = version
        return path

    def replace_table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet as the next version, and read it back."""
        return self.folder.spark.read.schema(df.schema).parquet(
            self.replace(df.write.parquet)
        )

    def read_table(self, schema: StructType | str) -> DataFrame:
        """Read the current version, or return an empty DataFrame if no version exists."""
        current_path = self.current()
        return self.folder.spark.read.schema(schema).parquet(
            *([current_path] if current_path else [])
        )

    def _highest(self) -> int:
        # Streams write a new version after every micro-batch, so avoid listing all earlier versions each time.
        if (
            self._last_written
            and not (self.folder / f"version={self._last_written + 1}").exists()
        ):
            return self._last_written
        return max(self.folder.numbers("version"), default=0)


class BatchTable:
    """An append-only table partitioned by batch ID. Writing an existing batch ID again is a no-op."""

    def __init__(self, folder: Folder, schema: StructType | str) -> None:
        self.folder = folder
        self._schema = schema

    def add(self, df: DataFrame, batch_id: int) -> None:
        self.folder.publish(f"batch={batch_id}", df.write.parquet)

    def read(self) -> DataFrame:
        """Read all rows, with their batch ID in the ``batch`` column."""
        reader = self.folder.spark.read.schema(self._schema)
        if not self.folder.exists():
            return reader.parquet().withColumn("batch", lit(0))
        df = reader.parquet(self.folder.path)
        return df if "batch" in df.columns else df.withColumn("batch", lit(0))

    def read_latest(self, *key_columns: str) -> DataFrame:
        """Return the row from the latest batch for each key, treating batches as upserts."""
        df = self.read()
        value_columns = [
            name for name in df.columns if name not in (*key_columns, "batch")
        ]
        return df.groupBy(*key_columns).agg(
            *[max_by(name, "batch").alias(name) for name in value_columns]
        )
