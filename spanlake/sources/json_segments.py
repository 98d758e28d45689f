"""Read JSON documents of any size in parallel by splitting them into small, self-contained JSON segments.

Spark reads a JSON array in a single task, and one project's file may account for much of an archive.
This module splits large files into byte ranges. The first pass counts the quotes, brackets and commas
in each range, and cumulative sums of those counts give the nesting depth and record index at the
start of every range. The second pass finds the first record boundary in each range and reads up to
the first boundary of the next range. Missing brackets are added to each segment, so a file is valid
if and only if all of its segments are. Parsing is left to Spark.

A file that fits in a single range is read in full and skips the first pass.
"""

import math
import time
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanlake.core.batches import map_in_arrow_with_memory_release
from spanlake.core.filesystem import open_location

RANGE_BYTES = 4 * 2**20
# JSON key that holds the remainder of a nested list when a record is split across segments.
LIST_CONTINUATION_MARKER = "<continued list>"

_BYTES_PER_TASK = 64 * 2**20
_FILES_PER_TASK = 2000
_BATCH_BYTES = 4 * 2**20
_SEARCH_BYTES = 2**16
_STEP_BYTES = 2**12
# Each record is stored as a single Spark value, so it cannot exceed Spark's value size limit.
_MAX_RECORD_BYTES = 2**31 - 2**24
# Backoff delay in seconds before each attempt to read a range.
_RETRY_WAITS = (0, 0.2, 1, 3)

# Files are split only at a comma between two objects, or between an object and the next key.
_SPLIT_NEIGHBOURS = {b"[]": b"}{", b"{}": b'}"'}

_QUOTE, _COMMA = b'",'
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int64) - np.isin(
    np.arange(256), list(b"]}")
)

_DEPTH_STATS_TYPE = pa.struct(
    {"rise": pa.int64(), "floor": pa.int64(), "floor_commas": pa.int64()}
)
_COUNTS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "cut_lists": pa.bool_(),
        "part": pa.int64(),
        "quotes": pa.int64(),
        "from_outside": _DEPTH_STATS_TYPE,
        "from_inside": _DEPTH_STATS_TYPE,
        "error": pa.string(),
    }
)
_SEGMENTS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "part": pa.int64(),
        "split": pa.bool_(),
        "first_pos": pa.int64(),
        "continues": pa.bool_(),
        "text": pa.binary(),
        "error": pa.string(),
    }
)


class FileSizeStats(NamedTuple):
    """Size statistics for a file listing, used to choose the task count and whether any file needs splitting."""

    files: int
    total_bytes: int
    largest: int

    @classmethod
    def of(cls, files: DataFrame) -> Self:
        (stats_row,) = files.agg(F.count("*"), F.sum("size"), F.max("size")).collect()
        return cls(*(value or 0 for value in stats_row))


def read_segments(
    files: DataFrame,
    root: str,
    size_stats: FileSizeStats,
    brackets: bytes = b"[]",
    range_bytes: int = RANGE_BYTES,
    keep_errors: bool = False,
) -> DataFrame:
    """Read `files` (path, size, cut_lists) under `root` as JSON segments.

    Returns the columns path, part, split (whether the file has multiple parts), first_pos (the index of
    the segment's first record), continues, text, error and digest. `text` is null if it is not valid UTF-8.
    Any change to a set of files changes the XOR of their digests; changing `range_bytes` may change it too.
    When `cut_lists` is set, a record may also be split inside a list of objects. The next segment then has
    `continues` set and starts with the rest of that record, with the list under `LIST_CONTINUATION_MARKER`.

    Failed reads are retried. Once the retries are exhausted the task fails, unless `keep_errors` is set,
    in which case a segment with `error` populated is returned and the caller must handle it.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    min_tasks = math.ceil(
        size_stats.total_bytes / _BYTES_PER_TASK + size_stats.files / _FILES_PER_TASK
    )
    num_tasks = max(
        1,
        min_tasks,
        min(parallelism, size_stats.files + size_stats.total_bytes // range_bytes),
    )
    files = files.select("path", "size", "cut_lists")
    ranges_df = files.where(F.col("size") <= range_bytes).withColumn(
        "part", F.lit(0).cast("long")
    )
    if size_stats.largest > range_bytes:
        count_ranges = partial(
            _map_ranges,
            root,
            keep_errors,
            partial(_count_range, range_bytes),
            _COUNTS_SCHEMA,
        )
        parts_df = (
            files.where(F.col("size") > range_bytes)
            .withColumn(
                "part", F.explode(F.expr(f"sequence(0L, (size - 1) div {range_bytes})"))
            )
            .repartition(num_tasks, "path", "part")
        )
        counts_df = map_in_arrow_with_memory_release(
            parts_df, count_ranges, from_arrow_schema(_COUNTS_SCHEMA)
        )
        ranges_df = ranges_df.unionByName(
            _with_running_counts(counts_df), allowMissingColumns=True
        )
    # Sort by reversed path to cluster files with the same name, so later scans can skip the others.
    ranges_df = ranges_df.repartition(num_tasks, "path", "part").sortWithinPartitions(
        F.reverse("path"), "part"
    )
    read_ranges = partial(
        _map_ranges,
        root,
        keep_errors,
        partial(_read_range, range_bytes, brackets),
        _SEGMENTS_SCHEMA,
    )
    segments_df = map_in_arrow_with_memory_release(
        ranges_df, read_ranges, from_arrow_schema(_SEGMENTS_SCHEMA)
    )
    text = F.try_validate_utf8(F.col("text").cast("string"))
    return segments_df.withColumns(
        {"digest": F.xxhash64("path", "part", "text"), "text": text}
    )


def _with_running_counts(counted: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy("path")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        counted.withColumn("end_quoted", F.sum("quotes").over(running_window) % 2)
        .withColumn("start_quoted", F.expr("(end_quoted + quotes) % 2"))
        .withColumn("tally", F.expr("if(start_quoted = 1, from_inside, from_outside)"))
        .withColumn("end_depth", F.sum("tally.rise").over(running_window))
        .withColumn("start_depth", F.expr("end_depth - tally.rise"))
        .withColumn(
            "boundaries",
            F.expr("if(start_depth + tally.floor = 1, tally.floor_commas, 0)"),
        )
        .withColumn(
            "start_pos", F.sum("boundaries").over(running_window) - F.col("boundaries")
        )
        .withColumn("error", F.max("error").over(running_window))
    )


def _map_ranges(
    root: str,
    keep_errors: bool,
    work: partial,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `work(file, byte_range)` to each range and merge the returned fields into its row."""
    filesystem, base_path = open_location(root)
    rows, buffered_bytes = [], 0
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        try:
            result = _with_retries(
                filesystem, f"{base_path}/{byte_range['path']}", work, byte_range
            )
        except (OSError, OverflowError) as error:
            if not keep_errors:
                raise
            result = {"error": str(error)}
        if result is not None:
            rows.append(byte_range | result)
            buffered_bytes += len(result.get("text", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _with_retries(
    filesystem: FileSystem, path: str, work: partial, byte_range: dict
) -> dict | None:
    for delay in _RETRY_WAITS:
        time.sleep(delay)
        try:
            with filesystem.open_input_file(path) as file:
                if file.size() != byte_range["size"]:
                    raise OSError(f"{path} has changed since it was listed")
                return work(file, byte_range)
        except OSError as error:
            last_error = error
    raise last_error


def _find_structural_chars(
    file: pa.NativeFile, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte values of the brackets, commas and unescaped quotes in `[start, end)`."""
    read_start = start
    while read_start and file.read_at(1, read_start - 1) == b"\\":
        read_start -= 1
    masked_bytes = (
        file.read_at(end - read_start, read_start)
        .replace(b"\\\\", b"..")
        .replace(b'\\"', b"..")
    )
    content = np.frombuffer(masked_bytes, np.uint8)[start - read_start :]
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[content])
    return offsets + start, content[offsets]


def _count_range(range_bytes: int, file: pa.NativeFile, byte_range: dict) -> dict:
    """Count a range's quotes and compute its depth statistics.

    It is not yet known whether the range starts outside or inside a string, so both cases are computed.
    """
    start = byte_range["part"] * range_bytes
    _, chars = _find_structural_chars(file, start, start + range_bytes)
    is_quote = chars == _QUOTE
    quote_parity = np.logical_xor.accumulate(is_quote)
    return {
        "quotes": is_quote.sum(),
        "from_outside": _tally(chars[~quote_parity]),
        "from_inside": _tally(chars[quote_parity]),
    }


def _tally(chars: np.ndarray) -> dict:
    """Return the net depth change, the minimum relative depth of any comma, and the comma count at that depth."""
    comma_depths = np.cumsum(_DEPTH_DELTA[chars])[chars == _COMMA]
    min_depth = comma_depths.min() if len(comma_depths) else 0
    return {
        "rise": _DEPTH_DELTA[chars].sum(),
        "floor": min_depth,
        "floor_commas": (comma_depths == min_depth).sum(),
    }


class _SplitPoint(NamedTuple):
    offset: int
    in_list: bool
    boundaries_passed: int


def _find_first_split_point(
    file: pa.NativeFile,
    around: bytes,
    cut_lists: bool,
    start: int,
    limit: int,
    quoted: int,
    depth: int,
) -> _SplitPoint | None:
    """Return the first comma in `[start, limit)` at which the file can be split, or None.

    Adjacent ranges must agree on split points, so whether a comma qualifies cannot depend on where the
    search started. Its neighbouring non-whitespace bytes are therefore read from the file at any distance.
    """
    boundaries_passed = 0
    for offset in range(start, limit, _SEARCH_BYTES):
        char_offsets, chars = _find_structural_chars(
            file, offset, offset + _SEARCH_BYTES
        )
        if not len(chars):
            continue
        in_string = np.logical_xor.accumulate(chars == _QUOTE) ^ bool(quoted)
        depths = depth + np.cumsum(np.where(in_string, 0, _DEPTH_DELTA[chars]))
        is_comma = (chars == _COMMA) & ~in_string
        is_boundary = is_comma & (depths == 1)
        is_candidate = is_boundary | (is_comma & (depths == 3) & cut_lists)
        is_candidate[1:] &= chars[:-1] == around[0]
        is_candidate[:-1] &= chars[1:] == around[1]
        for i in np.flatnonzero(is_candidate & (char_offsets < limit)):
            if _read_neighbour_bytes(file, int(char_offsets[i])) == around:
                return _SplitPoint(
                    int(char_offsets[i]),
                    not is_boundary[i],
                    boundaries_passed + is_boundary[: i + 1].sum(),
                )
        quoted = in_string[-1]
        depth = depths[-1]
        boundaries_passed = boundaries_passed + is_boundary.sum()
    return None


def _read_neighbour_bytes(file: pa.NativeFile, offset: int) -> bytes:
    """Return the nearest non-whitespace byte on each side of `offset`."""
    prev_blocks = (
        file.read_at(min(end, _STEP_BYTES), max(0, end - _STEP_BYTES))
        for end in range(offset, 0, -_STEP_BYTES)
    )
    next_blocks = (
        file.read_at(_STEP_BYTES, start)
        for start in range(offset + 1, file.size(), _STEP_BYTES)
    )
    before, after = (
        next(filter(None, (block.strip(b" \t\r\n") for block in blocks)), b"")
        for blocks in (prev_blocks, next_blocks)
    )
    return before[-1:] + after[:1]


def _read_range(
    range_bytes: int, brackets: bytes, file: pa.NativeFile, byte_range: dict
) -> dict | None:
    """Read the segment that starts in a range. Return None if the range falls within a single record."""
    size = byte_range["size"]
    start = byte_range["part"] * range_bytes
    segment = {"split": size > range_bytes, "first_pos": 0, "continues": False}
    if size <= range_bytes:
        return segment | {"text": file.read()}
    if byte_range["error"]:
        return segment

    end = start + range_bytes
    find_split = partial(
        _find_first_split_point,
        file,
        _SPLIT_NEIGHBOURS[brackets],
        byte_range["cut_lists"],
    )
    prefix = suffix = b""
    if start:
        start_split = find_split(
            start, min(end, size), byte_range["start_quoted"], byte_range["start_depth"]
        )
        if start_split is None:
            return None
        start = start_split.offset + 1
        prefix = (
            f'[{{"{LIST_CONTINUATION_MARKER}":['.encode()
            if start_split.in_list
            else brackets[:1]
        )
        segment |= {
            "first_pos": byte_range["start_pos"] + start_split.boundaries_passed,
            "continues": start_split.in_list,
        }
    end_split = find_split(
        end,
        min(end + _MAX_RECORD_BYTES, size),
        byte_range["end_quoted"],
        byte_range["end_depth"],
    )
    if end_split is not None:
        size = end_split.offset
        suffix = b"]}]" if end_split.in_list else brackets[1:]
    elif size > end + _MAX_RECORD_BYTES:
        raise OverflowError(
            f"{byte_range['path']} has a record at offset {end} that is too large for one value"
        )
    return segment | {"text": prefix + file.read_at(size - start, start) + suffix}
