"""Spark data source that recursively lists the files in a directory, for batch and streaming reads.

Spark's built-in file sources are unsuitable for an archive: they skip empty files and names starting with `_` or `.`,
and hold the full listing on the driver. Here, second-level entries are hash-partitioned by path, and each task stats
and traverses only its own entries. The only work repeated across tasks is reading the names in the top two levels.
"""

import math
import os
import time
import zlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain, islice
from posixpath import join
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from spanlake.core.filesystem import HadoopDirectory, open_location

_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})
_SHARED_LEVELS = 2
# Tasks times threads is roughly the number of concurrent requests an object store can serve per prefix.
_MAX_TASKS, _THREADS = 64, 16
_BATCH_ENTRIES = 2000
_FORMAT_NAMES: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative `path` and `size` of every file under `folder`. Each action lists the files again."""
    return (
        spark.read.options(**_get_reader_options(spark, folder))
        .format(_get_format_name(spark))
        .load()
    )


def watch_files(
    spark: SparkSession, folder: str, overlap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return a stream of the files arriving under `folder`. Offsets are timestamps stored in the stream's checkpoint.

    Each micro-batch contains the files that arrived since the previous one, plus a lookback window of `overlap`. A file
    may become visible long after its timestamp: an upload is stamped with its start time, and moving a directory
    does not update its files' timestamps. Files are therefore emitted more than once unless `overlap` is zero.
    """
    options = _get_reader_options(spark, folder) | {
        "overlap": str(overlap // timedelta(microseconds=1) * 1000)
    }
    return spark.readStream.options(**options).format(_get_format_name(spark)).load()


class FileListing(DataSource):
    """File listing data source. Options are `root`, `tasks` and, for streaming, `overlap` in nanoseconds."""

    def schema(self) -> str:
        return "path string, size bigint"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options)


@dataclass
class _ListingPartition(InputPartition):
    """One task's partition of the files whose arrival time is in the interval (`after`, `until`]."""

    number: int
    after: float = -math.inf
    until: float = math.inf


class _FileEntry(NamedTuple):
    """A file, or a directory if `size` is None."""

    path: str
    size: int | None
    landed: int = 0


class _FileLister:
    def __init__(self, options: Mapping[str, str]):
        self._root = options["root"]
        self._tasks = int(options["tasks"])
        self._overlap = int(options.get("overlap", 0))

    def read(self, share: _ListingPartition) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_location(self._root)

        def is_in_partition(path: str) -> bool:
            return zlib.crc32(os.fsencode(path)) % self._tasks == share.number

        def iter_partition_entries(folder: str, levels: int) -> Iterator[_FileEntry]:
            for entry in _entries(
                filesystem, base_path, folder, is_in_partition if levels == 1 else bool
            ):
                if entry.size is None and levels > 1:
                    yield from iter_partition_entries(entry.path, levels - 1)
                elif is_in_partition(entry.path):
                    yield entry

        def list_recursively(entry: _FileEntry) -> list[dict]:
            if entry.size is None:
                return list(
                    chain.from_iterable(
                        map(
                            list_recursively,
                            _entries(filesystem, base_path, entry.path, bool),
                        )
                    )
                )
            return (
                [entry._asdict()] if share.after < entry.landed <= share.until else []
            )

        entries = iter_partition_entries("", _SHARED_LEVELS)
        with ThreadPoolExecutor(_THREADS) as pool:
            while batch := list(islice(entries, _BATCH_ENTRIES)):
                yield pa.RecordBatch.from_pylist(
                    list(chain.from_iterable(pool.map(list_recursively, batch))),
                    _SCHEMA,
                )


class _BatchReader(_FileLister, DataSourceReader):
    def partitions(self) -> list[_ListingPartition]:
        return list(map(_ListingPartition, range(self._tasks)))


class _StreamReader(_FileLister, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"until": None}

    def latestOffset(self) -> dict:
        return {"until": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[_ListingPartition]:
        lower_bound = (
            -math.inf if start["until"] is None else start["until"] - self._overlap
        )
        return [
            _ListingPartition(partition_id, lower_bound, end["until"])
            for partition_id in range(self._tasks)
        ]


def _get_format_name(spark: SparkSession) -> str:
    """Return the source's per-session format name. Spark rejects names registered by another session on this thread."""
    if spark not in _FORMAT_NAMES:
        source_cls = type(f"FileListing{uuid4().hex}", (FileListing,), {})
        spark.dataSource.register(source_cls)
        _FORMAT_NAMES[spark] = source_cls.name()
    return _FORMAT_NAMES[spark]


def _get_reader_options(spark: SparkSession, folder: str) -> dict[str, str]:
    root = HadoopDirectory(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"the folder {root.location} does not exist")
    return {
        "root": root.location,
        "tasks": str(min(_MAX_TASKS, spark.sparkContext.defaultParallelism)),
    }


def _entries(
    filesystem: FileSystem,
    base_path: str,
    folder: str,
    path_filter: Callable[[str], bool],
) -> Iterator[_FileEntry]:
    """Yield the directory entries that pass `path_filter`. On a mounted file system, the rest need no stat call."""
    if isinstance(filesystem, LocalFileSystem):
        with os.scandir(join(base_path, folder)) as dir_entries:
            for dir_entry in dir_entries:
                if path_filter(path := join(folder, dir_entry.name)) and (
                    entry := _to_file_entry(dir_entry, path)
                ):
                    yield entry
        return
    for info in filesystem.get_file_info(FileSelector(join(base_path, folder))):
        if path_filter(path := join(folder, info.base_name)):
            yield _FileEntry(
                path,
                None if info.type == FileType.Directory else info.size or 0,
                info.mtime_ns or 0,
            )


def _to_file_entry(found: os.DirEntry, path: str) -> _FileEntry | None:
    """Convert a directory entry, or return None if it no longer exists. Uses ctime, which a rename also updates."""
    try:
        return (
            _FileEntry(path, None)
            if found.is_dir()
            else _FileEntry(path, found.stat().st_size, found.stat().st_ctime_ns)
        )
    except FileNotFoundError:
        return None
