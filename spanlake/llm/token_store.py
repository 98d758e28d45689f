"""Store a corpus as a single stream of token ids in compressed binary files that support random access.

A store is a directory of shard files plus a Parquet `manifest` that records their order. Each shard contains:

    patched frame-of-reference blocks (see `patched_blocks`)
    the block index
    the id and token count of each document, as two little-endian 64-bit integers
    a trailer with the block count, the document count and the 8-byte magic number `PFORIDS1`

Each task attempt writes to a unique file name, and the manifest is written last, listing only successful
attempts. A lost executor can leave an orphaned file but cannot corrupt the store.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.filesystem import HadoopDirectory, escape_glob, open_location
from spanlake.core.ordering import with_cumulative_offset
from spanlake.llm.arrays import (
    from_byte_buffer,
    split_by_size,
    list_lengths,
    lengths_to_offsets,
)
from spanlake.llm.corpus import select_unique_texts, workspace
from spanlake.llm.patched_blocks import (
    BLOCK_SIZE,
    INDEX_DTYPE,
    block_sizes,
    decode_blocks,
    encode_blocks,
)
from spanlake.llm.tokenizing import BroadcastEncoder, load_library_encoder

_MAGIC = b"PFORIDS1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
_TRAILER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
_SHARDS_SCHEMA = (
    "shard long, file string, first_doc_id long, last_doc_id long, n_tokens long"
)
_STEP_TOKENS = 1024 * BLOCK_SIZE


def write_token_store(
    docs_df: DataFrame,
    store_path: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 0.9,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new store in ascending `doc_id` order.

    `percentile` is the fraction of a block's token ids that must fit its bit width. One shard is written per
    shuffle partition. Writes are streamed, so a large shard does not need to fit in memory.

    A null or empty text is stored as `end_id` alone. Rows with a null `doc_id` cannot be ordered and are
    dropped. Rows with the same `doc_id` are deduplicated, keeping the text that sorts last. Other columns are
    ignored, and empty input produces a store with no shards.
    """
    spark = docs_df.sparkSession
    store = HadoopDirectory(spark, store_path)
    if store.size_of("manifest") is not None:
        raise FileExistsError(f"{store_path} already holds a token store")
    store.make("shards")
    write_fn = partial(
        _write_shard,
        store.location,
        load_library_encoder(spark, tokenizer_file),
        end_id,
        percentile,
    )
    with workspace(spark, "token-store") as scratch:
        sorted_df = (
            select_unique_texts(docs_df)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        shards_df = scratch.stage(sorted_df.mapInArrow(write_fn, _SHARDS_SCHEMA))
        manifest_df = with_cumulative_offset(
            shards_df, [], "shard", "n_tokens", block_bits=(12,)
        )
        manifest_df.withColumnRenamed("offset", "start").write.parquet(
            store.child("manifest")
        )


def read_token_store(
    spark: SparkSession, store_path: str, doc_ids: range | None = None
) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (stream offset), `n_tokens` and `ids` (little-endian uint32).

    If `doc_ids` is given, it must be a range with step 1, and only the blocks containing those documents are read.
    """
    store = HadoopDirectory(spark, store_path)
    shards_df = spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        escape_glob(store.child("manifest"))
    )
    if doc_ids is not None:
        clamped_bounds = {
            "first_doc_id": F.greatest("first_doc_id", F.lit(doc_ids.start)),
            "last_doc_id": F.least("last_doc_id", F.lit(doc_ids.stop - 1)),
        }
        shards_df = shards_df.withColumns(clamped_bounds).where(
            "first_doc_id <= last_doc_id"
        )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return shards_df.repartition(max(1, shards_df.count())).mapInArrow(
        partial(_read_shards, store.location), schema
    )


class Shard:
    """Random-access reader for the token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        position = file.size()

        def read_previous_section(dtype: np.dtype, count: int) -> np.ndarray:
            nonlocal position
            position -= dtype.itemsize * count
            return np.frombuffer(file.read_at(dtype.itemsize * count, position), dtype)

        (trailer,) = read_previous_section(_TRAILER_DTYPE, 1)
        if trailer["magic"] != _MAGIC:
            raise ValueError("not a complete token shard")
        self.documents = read_previous_section(_DOCUMENT_DTYPE, trailer["documents"])
        self._index = read_previous_section(INDEX_DTYPE, trailer["blocks"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the non-empty range [`start`, `stop`), relative to the start of the shard."""
        block_index = self._index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)]
        content = self._file.read_at(
            block_sizes(block_index).sum(), block_index["start"][0]
        )
        return decode_blocks(block_index, np.frombuffer(content, np.uint8))[
            start % BLOCK_SIZE :
        ][: stop - start]


def _write_shard(
    location: str,
    encoder: BroadcastEncoder,
    end_id: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    shard_path = f"shards/{shard_id:07d}-{uuid4().hex}.pfor"
    filesystem, base_path = open_location(location)
    index_parts = []
    document_parts = []
    pending_ids = np.zeros(0, np.int32)
    with filesystem.open_output_stream(f"{base_path}/{shard_path}") as file:

        def write_blocks(token_ids: np.ndarray) -> None:
            for start in range(0, len(token_ids), _STEP_TOKENS):
                block_index, content = encode_blocks(
                    token_ids[start : start + _STEP_TOKENS], percentile, file.tell()
                )
                index_parts.append(block_index.tobytes())
                file.write(content)

        for doc_ids, token_ids in encoder.encode(chain([first_batch], batches)):
            lengths = list_lengths(token_ids)
            document_parts.append(
                np.rec.fromarrays(
                    [doc_ids.to_numpy(), lengths + 1], dtype=_DOCUMENT_DTYPE
                )
            )
            pending_ids = np.concatenate(
                [
                    pending_ids,
                    np.insert(
                        token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id
                    ),
                ]
            )
            full_blocks, pending_ids = np.split(
                pending_ids, [len(pending_ids) // BLOCK_SIZE * BLOCK_SIZE]
            )
            write_blocks(full_blocks)
        write_blocks(pending_ids)
        index_bytes = b"".join(index_parts)
        documents = np.concatenate(document_parts)
        trailer = np.array(
            [(len(index_bytes) // INDEX_DTYPE.itemsize, len(documents), _MAGIC)],
            _TRAILER_DTYPE,
        )
        file.write(index_bytes + documents.tobytes() + trailer.tobytes())
    manifest_entry = {
        "shard": shard_id,
        "file": shard_path,
        "first_doc_id": documents["doc_id"][0],
        "last_doc_id": documents["doc_id"][-1],
        "n_tokens": documents["n_tokens"].sum(),
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_shards(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_location(location)
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(
            f"{base_path}/{manifest_entry['file']}"
        ) as file:
            shard = Shard(file)
            doc_ids, offsets = shard.documents["doc_id"], lengths_to_offsets(
                shard.documents["n_tokens"]
            )
            doc_start = doc_ids.searchsorted(manifest_entry["first_doc_id"])
            doc_stop = doc_ids.searchsorted(manifest_entry["last_doc_id"], "right")
            doc_ids, offsets = (
                doc_ids[doc_start:doc_stop],
                offsets[doc_start : doc_stop + 1],
            )
            for start, stop in split_by_size(offsets, _STEP_TOKENS):
                bounds = offsets[start : stop + 1]
                token_ids = from_byte_buffer(
                    shard.read(bounds[0], bounds[-1]).view(np.uint8),
                    4 * (bounds - bounds[0]),
                )
                span_columns = {
                    "start": manifest_entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
                yield pa.record_batch(
                    {"doc_id": doc_ids[start:stop], **span_columns, "ids": token_ids}
                )
