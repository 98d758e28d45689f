"""Merge fragments written by many tasks into one file, without copying all the data through a single task.

    mounted file system     tasks copy byte ranges to their offsets in the file
    HDFS                    the NameNode concatenates the fragments without moving any data
    S3, with boto3          tasks upload byte ranges as the parts of a multipart upload

Other stores only support sequential appends from a single task. This does not scale with file size, so it is
used only if the session sets `spark.spanlake.files.appendInOneTask` to true.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from importlib.util import find_spec
from posixpath import dirname
from typing import Any, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Row, SparkSession

from spanlake.core.filesystem import HadoopDirectory, open_location

IN_PLACE = "in place"
CONCATENATE = "concatenate"
MULTIPART = "multipart"
APPEND = "append"
APPEND_SETTING = "spark.spanlake.files.appendInOneTask"

_RANGE_BYTES = 16 * 2**20
_BUFFER_BYTES = 4 * 2**20
# S3 limit on the number of parts in a multipart upload.
_MAX_RANGES = 10_000
_MAX_THREADS = 16
_RANGES_SCHEMA = """target string, upload string, number bigint, offset bigint,
             sources array<struct<separator:binary,name:string,start:bigint,stop:bigint>>"""


class Fragment(NamedTuple):
    """A staged file of `size` bytes and the `separator` to write before it."""

    separator: bytes
    name: str
    size: int


def publish(filesystem: FileSystem, staged_path: str, destination: str) -> None:
    filesystem.create_dir(dirname(destination))
    filesystem.move(staged_path, destination)


def publish_fragments(
    spark: SparkSession,
    root: HadoopDirectory,
    files: dict[str, list[Fragment]],
    method: str,
) -> None:
    """Concatenate each file's fragments and publish it atomically at its relative path under `root`."""
    filesystem, base_path = open_location(root.location)
    staged_paths = {
        path: fragments[0].name
        for path, fragments in files.items()
        if len(fragments) == 1
    }
    split_files = {
        path: fragments for path, fragments in files.items() if len(fragments) > 1
    }
    if split_files and method == MULTIPART:
        _multipart_upload(
            spark,
            root.location,
            {
                f"{base_path}/{path}": fragments
                for path, fragments in split_files.items()
            },
        )
    elif method == CONCATENATE:
        staged_paths |= {
            path: _concatenate(root, filesystem, fragments)
            for path, fragments in split_files.items()
        }
    elif split_files:
        staged_paths |= {
            path: f"{dirname(fragments[0].name)}/{uuid4().hex}"
            for path, fragments in split_files.items()
        }
        ranges = [
            byte_range
            for path in split_files
            for byte_range in _split_into_ranges(
                staged_paths[path], split_files[path], whole=method == APPEND
            )
        ]
        _write_ranges(
            spark,
            root.location,
            ranges,
            _append_range if method == APPEND else _write_in_place,
        )
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        list(
            pool.map(
                lambda path: publish(
                    filesystem, staged_paths[path], f"{base_path}/{path}"
                ),
                staged_paths,
            )
        )


def joining_method(spark: SparkSession, root: HadoopDirectory) -> str:
    """Return this store's merge strategy. Raise `ValueError` if it needs single-task append and that is not enabled."""
    if root.location.startswith("file:"):
        return IN_PLACE
    if root.can_concatenate():
        return CONCATENATE
    if root.location.startswith("s3") and find_spec("boto3"):
        return MULTIPART
    if spark.conf.get(APPEND_SETTING, "false").lower() == "true":
        return APPEND
    hint = (
        "install spanlake[s3]"
        if root.location.startswith("s3")
        else "write to HDFS, S3 or a mounted file system"
    )
    raise ValueError(
        f"each file in {root.location} would be copied by one task; {hint}, or set {APPEND_SETTING}"
    )


def s3_client() -> Any:
    import boto3

    return boto3.client("s3")


def _concatenate(
    root: HadoopDirectory, filesystem: FileSystem, fragments: Sequence[Fragment]
) -> str:
    def write_bytes(path: str, content: bytes) -> str:
        with filesystem.open_output_stream(path) as out:
            out.write(content)
        return path

    source_paths = []
    for separator, name, _ in fragments:
        source_paths += (
            [write_bytes(f"{name}-separator", separator), name] if separator else [name]
        )
    merged_path = write_bytes(f"{fragments[0].name}-joined", b"")
    root.concatenate(merged_path, source_paths)
    return merged_path


def _multipart_upload(
    spark: SparkSession, root: str, files: dict[str, list[Fragment]]
) -> None:
    client, upload_ids = s3_client(), {}
    try:
        for target in files:
            upload_ids[target] = client.create_multipart_upload(
                **_parse_s3_path(target)
            )["UploadId"]
        ranges = [
            byte_range | {"upload": upload_ids[target]}
            for target in files
            for byte_range in _split_into_ranges(target, files[target])
        ]
        parts: dict[str, list[dict]] = {target: [] for target in files}
        for target, part_number, etag in sorted(
            _write_ranges(spark, root, ranges, _upload_part)
        ):
            parts[target].append({"PartNumber": part_number, "ETag": etag})
        for target in files:
            manifest = {"Parts": parts[target]}
            client.complete_multipart_upload(
                **_parse_s3_path(target),
                UploadId=upload_ids[target],
                MultipartUpload=manifest,
            )
            del upload_ids[target]
    finally:
        for target, upload_id in upload_ids.items():
            client.abort_multipart_upload(**_parse_s3_path(target), UploadId=upload_id)


def _parse_s3_path(target: str) -> dict[str, str]:
    bucket, _, key = target.partition("/")
    return {"Bucket": bucket, "Key": key}


def _split_into_ranges(
    target: str, fragments: Sequence[Fragment], whole: bool = False
) -> list[dict]:
    """Split the merged file into numbered byte ranges, each listing the fragment slices it contains."""
    total_size = sum(len(fragment.separator) + fragment.size for fragment in fragments)
    range_size = (
        total_size if whole else max(_RANGE_BYTES, -(-total_size // _MAX_RANGES))
    )
    ranges, offset, remaining = [], 0, 0
    for separator, name, size in fragments:
        start = 0
        while start < size or separator:
            if remaining <= 0:
                ranges.append(
                    {
                        "target": target,
                        "upload": "",
                        "number": len(ranges) + 1,
                        "offset": offset,
                    }
                )
                ranges[-1]["sources"], remaining = [], range_size
            stop = min(size, start + remaining)
            ranges[-1]["sources"].append(
                {"separator": separator, "name": name, "start": start, "stop": stop}
            )
            consumed = len(separator) + stop - start
            separator = b""
            start = stop
            offset = offset + consumed
            remaining = remaining - consumed
    return ranges


def _write_ranges(
    spark: SparkSession, root: str, ranges: list[dict], write: Callable[..., str]
) -> list[Row]:
    """Call `write(filesystem, range, blocks)` on the executors and return each range's target, number and result."""
    ranges_df = spark.createDataFrame(pa.Table.from_pylist(ranges), _RANGES_SCHEMA)
    return ranges_df.mapInArrow(
        partial(_copy_ranges, root, write),
        "target string, number bigint, receipt string",
    ).collect()


def _copy_ranges(
    root: str, write: Callable[..., str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = open_location(root)

    def read_blocks(sources: list[dict]) -> Iterator[bytes]:
        for source in sources:
            yield source["separator"]
            with filesystem.open_input_file(source["name"]) as fragment:
                for start in range(source["start"], source["stop"], _BUFFER_BYTES):
                    yield fragment.read_at(
                        min(_BUFFER_BYTES, source["stop"] - start), start
                    )

    for batch in batches:
        results = [
            write(filesystem, byte_range, read_blocks(byte_range["sources"]))
            for byte_range in batch.to_pylist()
        ]
        yield batch.select(["target", "number"]).append_column(
            "receipt", pa.array(results, pa.string())
        )


def _write_in_place(
    _filesystem: FileSystem, found: dict, blocks: Iterator[bytes]
) -> str:
    with open(os.open(found["target"], os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
        out.seek(found["offset"])
        out.writelines(blocks)
    return ""


def _append_range(filesystem: FileSystem, found: dict, blocks: Iterator[bytes]) -> str:
    with filesystem.open_output_stream(found["target"], compression=None) as out:
        out.writelines(blocks)
    return ""


def _upload_part(_filesystem: FileSystem, found: dict, blocks: Iterator[bytes]) -> str:
    part = {
        "UploadId": found["upload"],
        "PartNumber": found["number"],
        "Body": b"".join(blocks),
    }
    return s3_client().upload_part(**_parse_s3_path(found["target"]), **part)["ETag"]
