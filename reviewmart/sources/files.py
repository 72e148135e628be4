"""Path utilities for any file system that Spark supports, and all-or-nothing publishing of outputs."""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cached_property
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewmart.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

REPLACED_FOLDER = "_replaced"
SUCCESS_MARKER = "_SUCCESS"

_COMMITTED_PREFIX = "_committed-"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{},]")


class Location:
    """A file or directory path, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        if not str(path):
            raise ValueError("A path must not be empty")
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        child._system, child._path_class = self._system, self._path_class
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers match it literally."""
        return _GLOB_CHARACTER.sub(r"\\\g<0>", self.path)

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._system.makeQualified(self._handle).depth()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding hidden ones that start with "_" or "."."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return [name for name in self._all_names() if not name.startswith(("_", "."))]

    def written_at(self) -> datetime | None:
        """Return the modification time of this file or this directory's ``_SUCCESS`` marker; ``None`` if missing."""
        marker = self if self._system.isFile(self._handle) else self / SUCCESS_MARKER
        if not marker.exists():
            return None
        millis = self._system.getFileStatus(marker._handle).getModificationTime()
        return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=millis)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to a path that does not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self} to {target}")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path, using its stored schema by default."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.pattern
        )

    def write(self, df: DataFrame, *partition_by: str) -> None:
        """Write a Snappy-compressed Parquet table. Fails if the path already exists."""
        df.write.parquet(
            self.path, partitionBy=list(partition_by), compression="snappy"
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if the path already exists."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a new hidden subdirectory, and delete it with any remaining contents on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        if not self._system.mkdirs(staging_dir._handle):
            raise OSError(f"Could not create {staging_dir}")
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._handle, True)

    @contextmanager
    def publishing(self) -> Iterator["Location"]:
        """Yield a :meth:`staging` directory, and publish its non-hidden entries here if the block succeeds.

        A single rename commits all entries together. Every superseded entry then moves to ``_replaced``
        before any new one moves in, so outputs of different runs are never mixed. A job that stops
        before the commit changes nothing; after it, :meth:`finish_publishing` completes the moves.
        """
        self.finish_publishing()
        committed_dir = self / f"{_COMMITTED_PREFIX}{uuid.uuid4().hex}"
        with self.staging() as staging_dir:
            yield staging_dir
            staging_dir.move_to(committed_dir)
        self.finish_publishing()
        self._system.delete(committed_dir._handle, True)

    def finish_publishing(self) -> None:
        """Move committed outputs to their final paths, including those left by an interrupted job."""
        entries = self._all_names() if self.exists() else []
        for committed_dir in (
            self / name for name in entries if name.startswith(_COMMITTED_PREFIX)
        ):
            names = committed_dir.names()
            for name in names:
                self.retire(name)
            for name in names:
                (committed_dir / name).move_to(self / name)

    def retire(self, name: str) -> None:
        """Archive an entry of this directory, if it exists, under ``_replaced``. Nothing is deleted."""
        if (self / name).exists():
            (self / name).move_to(self / REPLACED_FOLDER / f"{name}-{uuid.uuid4().hex}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a single table through :meth:`publishing` and return the stored rows."""
        with self.publishing() as staging_dir:
            (staging_dir / name).write(df)
        return (self / name).read(df.schema)

    def _all_names(self) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )

    @cached_property
    def _path_class(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _handle(self) -> JavaObject:
        return self._path_class(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


def new_temp_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in the shared checkpoint directory, for output with no explicit destination."""
    temp_dir = (
        Location(spark, ensure_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    log.info("Writing to %s", temp_dir)
    return temp_dir
