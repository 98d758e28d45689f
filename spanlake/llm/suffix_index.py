"""Incremental corpus index built from suffix arrays with the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is merge-scanned against every existing level to find
suffixes with the same head (fixed-length prefix). The array then becomes level 0, and two levels of equal rank
merge into one of the next rank, like carries in a binary counter. After `n` batches there are at most
log2(n) + 1 levels, and no suffix has been rewritten more than that many times.

The arrays are sparse: they hold only the suffixes that start at anchors (see `anchors`), sorted lexicographically
by head. This finds every long match with an index a fraction of the size of the text. The arrays are sharded by
a hash of the head, so each task processes one bounded shard of each level. A suffix that matches an indexed one
is recorded as a match but not stored again, so even a passage in a third of all documents is stored only once.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanlake.core.filesystem import HadoopDirectory, escape_glob
from spanlake.core.frames import create_empty_df
from spanlake.llm.anchors import AnchorSelector, merge_ranges
from spanlake.llm.arrays import from_byte_buffer, to_byte_buffer, lists

_REGION_TYPE = pa.struct({"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()})
# Each row holds either one shard's `suffixes` (from a level or a new batch) or a list of matched `regions`.
_PARTS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.string(),
        "suffixes": pa.binary(),
        "regions": pa.list_(_REGION_TYPE),
    }
)
_NEW = "new"
_LEVEL = "level"
_MERGING = "merging"
_MATCHES = "matches"
_REGIONS_PER_ROW = 4096


class SuffixIndex:
    """Suffix index stored in a shared `folder`. Reopening with the same arguments resumes after the last committed batch.

    Choose `shards` for the expected final corpus size: each task needs memory for a few times its shard's share of
    the text. Spark writes each batch to a separate directory, so an interrupted `add` leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        anchoring: AnchorSelector = AnchorSelector(),
    ):
        self.spark = spark
        self.shards = shards
        self.anchoring = anchoring
        self._folder = HadoopDirectory(
            spark,
            f"{folder}/window-{anchoring.window}-head-{anchoring.head}-shards-{shards}",
        )
        self._batches = sorted(self._folder.parents_of("batch-*/_SUCCESS"))

    def levels(self) -> dict[int, str]:
        """Return the directory of each level, keyed by rank. Rank `r` holds 2**r batches."""
        num_batches = len(self._batches)
        ranks = (
            rank for rank in range(num_batches.bit_length()) if num_batches >> rank & 1
        )
        return {
            rank: self._batches[(num_batches >> rank << rank) - 1] for rank in ranks
        }

    def add(self, texts_df: DataFrame) -> None:
        """Index a batch of documents. Each row must have a `doc_id` not yet in the index and a non-null `text`."""
        levels = self.levels()
        target_rank = min(set(range(len(levels) + 1)) - set(levels))
        sort_fn = partial(_sort_suffixes, self.anchoring, self.shards)
        parts_df = texts_df.select("doc_id", "text").mapInArrow(
            sort_fn, from_arrow_schema(_PARTS_SCHEMA)
        )
        for rank, batch_dir in levels.items():
            kind = _MERGING if rank < target_rank else _LEVEL
            parts_df = parts_df.union(
                self._read([batch_dir], _LEVEL).withColumn("kind", F.lit(kind))
            )
        sharded_df = parts_df.repartitionById(self.shards, "shard")
        scanned_df = sharded_df.mapInArrow(
            partial(_scan_shard, self.anchoring), parts_df.schema
        )
        batch_name = f"batch-{len(self._batches) + 1:09d}"
        attempt = next(
            n for n in range(2**31) if self._folder.size_of(f"{batch_name}-{n}") is None
        )
        scanned_df.write.parquet(
            self._folder.child(f"{batch_name}-{attempt}"), partitionBy="kind"
        )
        self._batches.append(f"{batch_name}-{attempt}")

    def matched_regions(self) -> DataFrame:
        """Return matched regions as `doc_id`, `start` and `end`. Every duplicated window starts in one of them."""
        return self._read(self._batches, _MATCHES).select(F.inline("regions"))

    def _read(self, batches: Sequence[str], kind: str) -> DataFrame:
        schema = from_arrow_schema(_PARTS_SCHEMA)
        partition_dirs = [f"{batch_dir}/kind={kind}" for batch_dir in batches]
        paths = [
            escape_glob(self._folder.child(name))
            for name in partition_dirs
            if self._folder.size_of(name) is not None
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema.toDDL())
        )


def _entry_dtype(anchoring: AnchorSelector) -> np.dtype:
    """Return the dtype of an index entry: a suffix and the number of `windows` it anchors, beginning at `start`."""
    return np.dtype(
        [
            ("head", f"S{anchoring.head}"),
            ("doc_id", "<i8"),
            ("start", "<u4"),
            ("windows", "<u2"),
        ]
    )


def _sort_and_deduplicate(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries sorted and deduplicated by head, and all entries whose head occurs more than once.

    The stable sort is a merge sort that detects sorted runs, so on concatenated suffix arrays it is a linear merge.
    """
    sorted_entries = entries.take(np.argsort(entries["head"], kind="stable"))
    is_duplicate = np.zeros(len(sorted_entries) + 1, bool)
    is_duplicate[1:-1] = sorted_entries["head"][1:] == sorted_entries["head"][:-1]
    return sorted_entries.compress(~is_duplicate[:-1]), sorted_entries.compress(
        is_duplicate[:-1] | is_duplicate[1:]
    )


def _merge_scan(
    new_entries: np.ndarray, level_entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join two suffix arrays on head. Return the unmatched new entries and the matched entries from both sides."""
    candidates = level_entries.take(
        level_entries["head"].searchsorted(new_entries["head"]), mode="clip"
    )
    is_match = candidates["head"] == new_entries["head"]
    return new_entries.compress(~is_match), np.concatenate(
        [new_entries.compress(is_match), candidates.compress(is_match)]
    )


def _sort_suffixes(
    anchoring: AnchorSelector, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's suffixes as sorted runs per shard, along with the matches found while sorting them."""
    hash_weights = np.random.default_rng(0).integers(
        2**32, size=anchoring.head, dtype=np.uint32
    )
    for batch in batches:
        content, offsets = to_byte_buffer(batch["text"])
        for groups in anchoring.groups(
            content, offsets[:-1], offsets[1:] - anchoring.window + 1
        ):
            entries = np.empty(len(groups), _entry_dtype(anchoring))
            entries["head"] = anchoring.heads(content, groups["anchor"])
            entries["doc_id"] = batch["doc_id"].to_numpy()[groups["region"]]
            entries["start"] = groups["start"] - offsets[groups["region"]]
            entries["windows"] = groups["end"] - groups["start"]
            entries, matched_entries = _sort_and_deduplicate(entries)
            hashes = np.einsum(
                "ij,j", entries["head"][:, None].view(np.uint8), hash_weights
            )
            shard_ids = hashes.astype(np.int64) * shards >> 32
            order = np.argsort(shard_ids, kind="stable")
            shard_bounds = np.flatnonzero(
                np.diff(shard_ids[order], prepend=-1, append=shards)
            )
            runs = from_byte_buffer(
                entries.take(order).view(np.uint8), shard_bounds * entries.itemsize
            )
            yield _build_suffix_batch(shard_ids[order[shard_bounds[:-1]]], _NEW, runs)
            yield _build_match_batch(shard_ids[len(shard_ids) // 2], matched_entries)


def _scan_shard(
    anchoring: AnchorSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one shard of the new suffix array, scan it against all levels, and merge in those marked `_MERGING`."""
    new_entries = np.zeros(0, _entry_dtype(anchoring))
    levels = []
    shard_id = 0
    for batch in batches:
        shard_id = batch["shard"][0].as_py()
        kinds = batch["kind"]
        yield batch.filter(pc.equal(kinds, _MATCHES))
        level_rows = batch.filter(pc.is_in(kinds, pa.array([_LEVEL, _MERGING])))
        levels += zip(
            level_rows["kind"].to_pylist(), level_rows["suffixes"].to_pylist()
        )
        # Merge runs incrementally so that duplicates of a head present in every run do not accumulate in memory.
        incoming_entries = to_byte_buffer(
            batch["suffixes"].filter(pc.equal(kinds, _NEW))
        )[0].view(new_entries.dtype)
        new_entries, matched_entries = _sort_and_deduplicate(
            np.concatenate([new_entries, incoming_entries])
        )
        yield _build_match_batch(shard_id, matched_entries)
    runs = []
    for kind, serialized in levels:
        level_entries = _deserialize_entries(serialized, new_entries.dtype)
        new_entries, matched_entries = _merge_scan(new_entries, level_entries)
        yield _build_match_batch(shard_id, matched_entries)
        if kind == _MERGING:
            runs.append(level_entries)
    merged_entries = (
        _sort_and_deduplicate(np.concatenate([*runs, new_entries]))[0]
        if runs
        else new_entries
    )
    if len(merged_entries):
        yield _build_suffix_batch(
            np.array([shard_id]), _LEVEL, pa.array([_serialize_entries(merged_entries)])
        )


def _build_suffix_batch(
    shards: np.ndarray, kind: str, suffixes: pa.Array
) -> pa.RecordBatch:
    kinds = pa.repeat(kind, len(shards))
    null_regions = pa.nulls(len(shards), pa.list_(_REGION_TYPE))
    return pa.record_batch(
        [shards.astype(np.int32), kinds, suffixes, null_regions], schema=_PARTS_SCHEMA
    )


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Serialize one shard of a level. The layout is columnar so that the sorted heads compress well."""
    return zstandard.compress(
        b"".join(entries[name].tobytes() for name in entries.dtype.names), 1
    )


def _deserialize_entries(serialized: bytes, entry_dtype: np.dtype) -> np.ndarray:
    content = zstandard.decompress(serialized)
    entries = np.empty(len(content) // entry_dtype.itemsize, entry_dtype)
    for name, (field_dtype, offset) in entry_dtype.fields.items():
        entries[name] = np.frombuffer(
            content, field_dtype, len(entries), offset * len(entries)
        )
    return entries


def _build_match_batch(shard_id: int, entries: np.ndarray) -> pa.RecordBatch:
    merged_ranges = merge_ranges(
        entries["doc_id"], entries["start"], entries["start"] + entries["windows"]
    )
    regions = pa.StructArray.from_arrays(merged_ranges, fields=list(_REGION_TYPE))
    rows = lists(
        np.append(np.arange(0, len(regions), _REGIONS_PER_ROW), len(regions)), regions
    )
    return pa.record_batch(
        [[shard_id] * len(rows), [_MATCHES] * len(rows), [None] * len(rows), rows],
        schema=_PARTS_SCHEMA,
    )
