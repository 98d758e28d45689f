"""Write web pages as WARC files (ISO 28500) and scan their records, tolerating corrupt files.

By convention each record is a separate gzip member, so it can be located and validated independently.
"""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanlake.core.filesystem import HadoopDirectory, open_location
from spanlake.core.keyed import total
from spanlake.core.listing import list_files
from spanlake.core.scratch import checkpoint

_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)
_GZIP_FORMAT, _GZIP_MAGIC = 31, b"\x1f\x8b\x08"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_VERSION, _BLANK_LINE = b"WARC/", b"\r\n\r\n"
_STEP_BYTES, _BUFFER_BYTES = 2**13, 2**20
_BATCH_ROWS = 4096


def write_warc(
    pages_df: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 2**28
) -> int:
    """Write one `resource` record per (`page_id`, `url`, `html`) row to a new folder and return the record count.

    Each task writes its partition sorted by id and rolls over to a new file after `file_bytes`. File names and
    contents are deterministic, so task retries are idempotent. Each attempt writes to a unique hidden temporary
    file and renames it on completion, so a truncated file never appears under a WARC file name.

    Null HTML is written as an empty page and a null URL as `about:blank`. Rows are not deduplicated. Long pages
    and URLs are never truncated or split across records. Other columns are ignored; empty input writes no files.
    """
    output_dir = HadoopDirectory(pages_df.sparkSession, folder)
    if output_dir.size_of("."):
        raise FileExistsError(f"{folder} is not empty")
    output_dir.make(".")
    records_df = pages_df.selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS html",
    )
    write_partition = partial(
        _write_files,
        output_dir.location,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes,
    )
    return (
        records_df.sortWithinPartitions(records_df.columns)
        .mapInArrow(write_partition, "records long")
        .agg(total("records"))
        .first()[0]
    )


def scan_records(
    spark: SparkSession, folder: str, split_bytes: int = 2**25
) -> DataFrame:
    """List the `file`, `offset`, `length` and SHA-256 `digest` of every record in the `.warc.gz` files under a folder.

    `readable` records also have a `record_id` and `target_uri`. Each corrupt byte range up to the next valid record
    is reported as one unreadable entry, as is an empty file, so every stored byte is covered by a digest. Files are
    read in splits of `split_bytes`. Records of any size are streamed in small chunks, but headers are fully buffered.
    """
    root = HadoopDirectory(spark, folder).location
    files_df = checkpoint(
        list_files(spark, root).where(F.col("path").endswith(".warc.gz"))
    )
    split_offsets = F.sequence(
        F.lit(0).cast("long"),
        F.greatest(F.col("size") - 1, F.lit(0)),
        F.lit(split_bytes),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(files_df.agg(total("size")).first()[0] / split_bytes),
    )
    splits_df = files_df.select(
        "path", "size", F.explode(split_offsets).alias("start")
    ).repartition(num_partitions)
    return splits_df.mapInArrow(
        partial(_scan_splits, root, split_bytes), from_arrow_schema(_RECORDS_SCHEMA)
    )


def _record(page_id: int | None, url: str, html: bytes, date: str) -> bytes:
    uri = quote(url, _URI_SAFE_CHARS)
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{page_id} {uri} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "WARC/1.1\r\n" + "".join(
        f"{name}: {value}\r\n" for name, value in fields.items()
    )
    return zlib.compress(
        header.encode() + b"\r\n" + html + b"\r\n\r\n", 3, _GZIP_FORMAT
    )


def _write_files(
    root: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_location(root)
    records = (
        _record(*(cell.as_py() for cell in row), date)
        for batch in batches
        for row in zip(*batch.columns)
    )
    num_written = 0
    for file_index, first_record in enumerate(records):
        final_path = f"{base_path}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{base_path}/.{uuid4().hex}.open"
        file = filesystem.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES)
        try:
            with file:
                for record in chain([first_record], records):
                    file.write(record)
                    num_written += 1
                    if file.tell() >= file_bytes:
                        break
        except Exception:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, final_path)
    yield pa.record_batch({"records": [num_written]})


def _scan_splits(
    root: str, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_location(root)
    rows = []
    for split in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(
            filesystem.open_input_file(f"{base_path}/{split['path']}"), _BUFFER_BYTES
        ) as file:
            for entry in _entries(
                file, split["size"], split["start"], split["start"] + split_bytes
            ):
                rows.append({"file": split["path"], **entry})
                if len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows = []
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _entries(
    file: io.BufferedReader, size: int, start: int, stop: int
) -> Iterator[dict]:
    """Yield the records that start in a byte range, each followed by an entry for any unreadable bytes after it."""
    record = _find_next_record(file, start, min(stop, size) if start else size)
    if not start and (record is None or record["offset"]):
        yield _build_unreadable_record(file, 0, record["offset"] if record else size)
    while record and record["offset"] < stop:
        yield record
        record_end = record["offset"] + record["length"]
        record = _read_record_at(file, record_end) or _find_next_record(
            file, record_end + 1, size
        )
        next_offset = record["offset"] if record else size
        if next_offset > record_end:
            yield _build_unreadable_record(file, record_end, next_offset)


def _find_next_record(file: io.BufferedReader, start: int, stop: int) -> dict | None:
    for chunk_start in range(start, stop, _STEP_BYTES):
        file.seek(chunk_start)
        for magic_match in re.finditer(
            _GZIP_MAGIC,
            file.read(min(_STEP_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1),
        ):
            if record := _read_record_at(file, chunk_start + magic_match.start()):
                return record
    return None


def _read_record_at(file: io.BufferedReader, offset: int) -> dict | None:
    """Read the record at `offset`. Return None unless it is a complete gzip member with a valid checksum and WARC header."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    digest = hashlib.sha256()
    length = 0
    header_buffer, in_header = bytearray(), True
    file.seek(offset)
    while not decompressor.eof:
        compressed = file.read(_STEP_BYTES)
        if not compressed:
            return None
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            return None
        if in_header:
            search_start = max(0, len(header_buffer) - len(_BLANK_LINE))
            header_buffer += decompressed
            in_header = (
                _VERSION.startswith(header_buffer[: len(_VERSION)])
                and header_buffer.find(_BLANK_LINE, search_start) < 0
            )
        bytes_consumed = len(compressed) - len(decompressor.unused_data)
        digest.update(compressed[:bytes_consumed])
        length += bytes_consumed
    if not header_buffer.startswith(_VERSION):
        return None
    lines = (
        header_buffer.partition(_BLANK_LINE)[0].decode(errors="replace").split("\r\n")
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    identifiers = {
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
    }
    return {
        "offset": offset,
        "length": length,
        "digest": digest.digest(),
        "readable": True,
        **identifiers,
    }


def _build_unreadable_record(file: io.BufferedReader, start: int, stop: int) -> dict:
    digest = hashlib.sha256()
    file.seek(start)
    for chunk_start in range(start, stop, _BUFFER_BYTES):
        digest.update(file.read(min(_BUFFER_BYTES, stop - chunk_start)))
    return {
        "offset": start,
        "length": stop - start,
        "digest": digest.digest(),
        "readable": False,
    }
