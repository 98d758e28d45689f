"""Write JSON documents of any size to exact file names, which Spark's built-in writers do not support.

A document is passed as *chunks*: rows with a relative `path`, a `text` and sort columns. Adjacent chunks
are separated by a comma, except after an opening or before a closing bracket, and null text is skipped.
Chunks are range-partitioned, so a large document is sorted and serialized across many tasks and never
held in memory. Each file is written to a staging directory and then renamed, so readers see either the
old or the new version, and task retries are safe.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from posixpath import split
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spanlake.core.batches import (
    limit_arrow_batch_size,
    map_in_arrow_with_memory_release,
)
from spanlake.core.filesystem import HadoopDirectory, open_location
from spanlake.core.frames import create_single_row_df
from spanlake.core.ordering import repartition_by_sampled_range
from spanlake.functions import json_values as js
from spanlake.functions.binding import let
from spanlake.sources.fragments import (
    Fragment,
    joining_method,
    publish,
    publish_fragments,
)

_BUFFER_BYTES = 2**20
_FRAGMENTS_SCHEMA = (
    "path string, partition bigint, name string, size bigint, head binary, tail binary"
)


def wrap_with_delimiters(
    body: DataFrame,
    containers_df: DataFrame,
    opening: Column | str,
    closing: str,
    sort_column: str,
) -> DataFrame:
    """Add opening and closing delimiter chunks around the body of each container.

    `containers_df` has the columns shared by the body and its container, such as `path`. The added
    `sort_column` orders the opening delimiter (0), the body (0.5) and the closing delimiter (1).
    """
    delimiters = F.posexplode(F.array(F.lit(opening), F.lit(closing))).alias(
        sort_column, "text"
    )
    return containers_df.select("*", delimiters).unionByName(
        body.withColumn(sort_column, F.lit(0.5)), allowMissingColumns=True
    )


def write_arrays(
    records: DataFrame,
    paths_df: DataFrame,
    folder: str,
    order: Sequence[str],
    text: Column | None = None,
    count: int | None = None,
) -> None:
    """Write one JSON array per path in `paths_df`, containing the records with that path.

    Pass the record serialization expression as `text` to evaluate it once, after the shuffle.
    For wide records, pass the row `count`, if known, so they are read only once.
    """
    chunks_df = wrap_with_delimiters(records, paths_df, "[", "]", "_step")
    serialized = F.col("text") if text is None else F.coalesce("text", text)
    write_documents(chunks_df, folder, ["_step", *order], serialized, count)


def write_object(members_df: DataFrame, location: str, order: Sequence[str]) -> None:
    """Write a single JSON object from the chunks that make up its body."""
    folder, file_name = split(
        HadoopDirectory(members_df.sparkSession, location).location
    )
    chunks_df = wrap_with_delimiters(
        members_df, create_single_row_df(members_df.sparkSession), "{", "}", "_step"
    )
    write_documents(
        chunks_df.withColumn("path", F.lit(file_name)), folder, ["_step", *order]
    )


def write_keyed_object(
    rows: DataFrame, location: str, key: str, value_json: Column
) -> None:
    """Write a single JSON object with one member per row."""
    write_object(
        rows.select(key, js.serialize_member(F.col(key), value_json).alias("text")),
        location,
        [key],
    )


def write_documents(
    chunks_df: DataFrame,
    folder: str,
    order: Sequence[str],
    text: Column | None = None,
    count: int | None = None,
) -> None:
    """Sort the chunks and write them as documents. `path` and the `order` columns must uniquely identify a chunk."""
    sort_keys = ["path", *order]
    partitioned_df = (
        chunks_df.repartitionByRange(*sort_keys)
        if count is None
        else repartition_by_sampled_range(chunks_df, sort_keys, count)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
    write_files(
        sorted_df if text is None else sorted_df.withColumn("text", text), folder
    )


def write_files(chunks_df: DataFrame, folder: str) -> None:
    """Write pre-sorted chunks, such as one chunk per file. Large chunks are streamed through Python in blocks."""
    spark = chunks_df.sparkSession
    root = HadoopDirectory(spark, folder)
    method = joining_method(spark, root)
    filesystem, base_path = open_location(root.location)
    staging = f"{base_path}/.staging-{uuid4().hex}"
    filesystem.create_dir(staging)
    try:
        blocks_df = chunks_df.select(
            "path",
            F.posexplode(let(F.col("text").cast("binary"), _blocks)).alias(
                "block", "text"
            ),
        )
        # Each task returns at most two fragments, for its first and last files.
        with limit_arrow_batch_size(spark):
            boundary_fragments = sorted(
                map_in_arrow_with_memory_release(
                    blocks_df,
                    partial(_write_partition, root.location, staging),
                    _FRAGMENTS_SCHEMA,
                ).collect()
            )
        fragments_by_path = groupby(boundary_fragments, itemgetter("path"))
        publish_fragments(
            spark,
            root,
            {
                path: _build_fragments(list(fragment_rows))
                for path, fragment_rows in fragments_by_path
            },
            method,
        )
    finally:
        filesystem.delete_dir(staging)


def _blocks(raw: Column) -> Column:
    """Split a chunk's bytes into blocks of at most `_BUFFER_BYTES`. An empty or null chunk yields one block."""
    starts = F.sequence(F.lit(1), F.length(raw), F.lit(_BUFFER_BYTES))
    blocks = F.transform(
        starts, lambda start: F.substr(raw, start, F.lit(_BUFFER_BYTES))
    )
    return F.when(F.length(raw) > _BUFFER_BYTES, blocks).otherwise(F.array(raw))


def _separator(before: bytes, after: bytes) -> bytes:
    return (
        b""
        if before.endswith((b"[", b"{")) or after.startswith((b"]", b"}"))
        else b",\n"
    )


def _build_fragments(fragment_rows: list[Row]) -> list[Fragment]:
    separators = [
        b"",
        *(_separator(left.tail, right.head) for left, right in pairwise(fragment_rows)),
    ]
    return [
        Fragment(separator, row.name, row.size)
        for separator, row in zip(separators, fragment_rows)
    ]


def _write_partition(
    root: str, staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Publish files fully contained in this partition, and yield fragment metadata for those that may span partitions."""
    filesystem, base_path = open_location(root)
    columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch.drop_null().columns]
        for batch in batches
    )
    rows = (
        row
        for paths, block_indices, texts in columns
        for row in zip(paths, block_indices, texts)
    )
    boundary_fragments = []
    for path, group in groupby(rows, itemgetter(0)):
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} is not a path inside {root}")
        if len(boundary_fragments) == 2:
            complete_file = boundary_fragments.pop()
            publish(
                filesystem,
                complete_file["name"],
                f"{base_path}/{complete_file['path']}",
            )
        staged_path = f"{staging}/{uuid4().hex}"
        with filesystem.open_output_stream(
            staged_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as out:
            first_block = last_block = next(group)[2]
            out.write(first_block)
            for _, block_index, text in group:
                out.write(text if block_index else _separator(last_block, text) + text)
                last_block = text
            size = out.tell()
        partition_id = TaskContext.get().partitionId()
        boundary_fragments.append(
            {
                "path": path,
                "partition": partition_id,
                "name": staged_path,
                "size": size,
                "head": first_block[:1],
                "tail": last_block[-1:],
            }
        )
    if boundary_fragments:
        yield pa.RecordBatch.from_pylist(boundary_fragments)
