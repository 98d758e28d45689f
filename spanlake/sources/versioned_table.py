"""A Parquet table with atomic, versioned writes."""

from collections.abc import Callable
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.filesystem import HadoopDirectory, escape_glob
from spanlake.core.frames import create_empty_df
from spanlake.session import temporary_settings

VERSION_COLUMN = "_version"
DIVERTED = "diverted"
COMPACT_EVERY = 16

# Spark falls back to sorting a partitioned write once a task has this many files open.
# With only two partition values, the limit is never reached.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class _CommittedWrite(NamedTuple):
    version: int
    replaces: bool
    name: str


class VersionedTable:
    """A table where each write goes to its own folder and is committed by a `_SUCCESS` marker.

    Readers therefore never see an interrupted write, and writing an existing version is a no-op.
    Using the batch or run number as the version makes a job idempotent. Files are never deleted or
    overwritten. Supports a single writer, such as a stream; use `commit_log` for multiple writers.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, folder)
        self._schema = f"{schema}, {VERSION_COLUMN} bigint"

    def last_version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return max((write.version for write in self._writes()), default=-1)

    def append(
        self, rows: DataFrame, version: int | None = None, divert_to: Self | None = None
    ) -> None:
        """Append rows as the given version, or as the next version by default.

        If `divert_to` is set, rows whose `DIVERTED` column is true are routed to that table instead. It must be on
        the same filesystem. The rows are computed once for both tables.
        """
        self._write(rows, version, "add", divert_to)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table contents with `rows`, as the given version or the next version by default."""
        self._write(rows, version, "all")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before version `before`."""
        return self.read_versioned(before).drop(VERSION_COLUMN)

    def read_versioned(self, before: int | None = None) -> DataFrame:
        """Like `read`, but include each row's version in `VERSION_COLUMN`."""
        live_writes = _live(
            [
                write
                for write in self._writes()
                if before is None or write.version < before
            ]
        )
        paths = [escape_glob(self._folder.child(write.name)) for write in live_writes]
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self._schema)
        )

    def compact_if_due(
        self, version: int, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the contents with `compact_fn(contents)` if enough appends have accumulated.

        Call after writing `version`. The compaction interval grows with the number of writes, which
        keeps write amplification bounded.
        """
        if (version + 1) % COMPACT_EVERY:
            return
        writes = self._writes()
        if 4 * len(_live(writes)) >= len(writes):
            self.replace(compact_fn(self.read()), version)

    def _writes(self, prefix: str = "") -> list[_CommittedWrite]:
        folder_names = self._folder.parents_of(f"{prefix}*/_SUCCESS")
        return sorted(
            _CommittedWrite(int(name.split(".")[0]), ".all." in name, name)
            for name in folder_names
        )

    def _write(
        self,
        rows: DataFrame,
        version: int | None,
        kind: str,
        divert_to: Self | None = None,
    ) -> None:
        version = self.last_version() + 1 if version is None else version
        prefix = f"{version:020d}.{kind}."
        pending_tables = [
            table
            for table in (divert_to, self)
            if table is not None and not table._writes(prefix)
        ]
        if not pending_tables:
            return
        folder_name = prefix + uuid4().hex
        versioned_df = (
            rows
            if VERSION_COLUMN in rows.columns
            else rows.withColumn(VERSION_COLUMN, F.lit(version).cast("long"))
        )
        writer = versioned_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", divert_to is None
        )
        if divert_to is None:
            writer.parquet(self._folder.child(folder_name))
            return
        with temporary_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.parquet(self._folder.child(folder_name), partitionBy=DIVERTED)
        diverted_partition = f"{folder_name}/{DIVERTED}=true"
        self._folder.make(diverted_partition)
        divert_to._folder.adopt(self._folder.child(diverted_partition), folder_name)
        for table in pending_tables:
            HadoopDirectory(self.spark, table._folder.child(folder_name)).create_once(
                "_SUCCESS", b""
            )


def _live(writes: list[_CommittedWrite]) -> list[_CommittedWrite]:
    """Return the latest full replacement, if any, and all subsequent appends."""
    start = max(
        (index for index, write in enumerate(writes) if write.replaces), default=0
    )
    return writes[start:]
