"""Exact substring deduplication within and across documents, keeping the first occurrence (Lee et al., 2022).

`suffix_index` finds candidate regions with matching suffixes. Only those regions are re-read and compared
byte for byte to determine the extent of each match and which occurrence comes first.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table, total
from spanlake.core.scratch import ScratchDirectory, checkpoint
from spanlake.llm.anchors import AnchorSelector, merge_ranges
from spanlake.llm.arrays import (
    from_byte_buffer,
    matrix_to_binary,
    to_byte_buffer,
    list_lengths,
    lists,
    lengths_to_offsets,
    concat_ranges,
    duplicate_mask,
    split_batches_by_bytes,
    rebatch_by_group,
)
from spanlake.llm.corpus import select_unique_texts, workspace
from spanlake.llm.suffix_index import SuffixIndex

# Each row covers the windows starting in [start, end). `piece` is the text segment that contains them,
# and `lead` is the byte offset of the anchor within that segment.
_WINDOW_SCHEMA = "doc_id long, start long, end long"
_PIECE_SCHEMA = f"{_WINDOW_SCHEMA}, lead int, piece binary"
_SHARD_BYTES = 24 * 2**20
_BATCH_BYTES = 4 * 2**20
_PIECES_PER_BATCH = 2**15


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, batches: int = 4, group_pieces: int = 200_000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs earlier.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same one. Substrings are matched
    against the original input, may overlap, and never cross documents. Returns `doc_id`, its `n_bytes`, the maximal
    removed `spans` (start, end) and the `kept` bytes, which may contain partial UTF-8 characters. `batches` is the
    number of indexing batches; see `find_repeated_windows` for `group_pieces`. Neither affects the result.

    A null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Long texts are processed
    in bounded chunks. Rows with a null id cannot be ordered and are dropped. For duplicate ids, the text that
    sorts last is used. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_unique_texts(docs)
    anchoring = AnchorSelector(min_bytes, max(1, min(32, min_bytes // 3)))
    quantiles = F.percentile_approx(
        "doc_id", [batch / batches for batch in range(batches)]
    )
    total_bytes, batch_start_ids = texts.agg(
        total(F.octet_length("text")), quantiles
    ).first()
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _SHARD_BYTES)
    )
    with workspace(spark, "repeats") as scratch:
        with ScratchDirectory(spark, "suffix-index") as index_dir:
            index = SuffixIndex(spark, index_dir.path("levels"), n_shards, anchoring)
            for low, high in pairwise(
                [-(2**63), *sorted(set(batch_start_ids or []))[1:], 2**63]
            ):
                index.add(texts.where(F.col("doc_id").between(low, high - 1)))
            regions = scratch.stage(index.matched_regions())
        windows = checkpoint(
            _collect_ranges_per_document(
                find_repeated_windows(texts, regions, anchoring, scratch, group_pieces)
            )
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return texts.join(windows, "doc_id", "left").mapInArrow(
        partial(_remove_repeated_spans, min_bytes), schema
    )


def find_repeated_windows(
    texts: DataFrame,
    regions: DataFrame,
    anchoring: AnchorSelector,
    scratch: ScratchDirectory,
    group_pieces: int = 200_000,
) -> DataFrame:
    """Return `doc_id`, `start` and `end` for the windows in an index's `matched_regions` that also occur earlier.

    Identical windows share a head (the bytes at their anchor), so segments are partitioned by head and compared
    within one task. To avoid skew, a head with more than `group_pieces` segments is treated as a hot key: its
    windows are exploded and grouped by their own bytes instead.
    """
    texts_with_ranges = texts.join(_collect_ranges_per_document(regions), "doc_id")
    extracted = scratch.stage(
        texts_with_ranges.mapInArrow(
            partial(_extract_anchor_segments, anchoring), _PIECE_SCHEMA
        )
    )
    head_hash = F.xxhash64(F.substring("piece", F.col("lead") + 1, anchoring.head))
    segments = extracted.where("piece IS NOT NULL").withColumn("head", head_hash)
    hot_keys = scratch.stage(
        segments.groupBy("head").count().where(F.col("count") > group_pieces)
    )

    partitioned = segments.join(hot_keys, "head", "left_anti").repartition("head")
    sorted_segments = partitioned.sortWithinPartitions(
        "head", "doc_id", F.col("start") + F.col("lead")
    )
    duplicates = sorted_segments.mapInArrow(
        partial(_find_duplicate_windows, anchoring), _WINDOW_SCHEMA
    )

    hot_windows = (
        segments.join(hot_keys, "head", "left_semi")
        .withColumn("step", F.explode(F.expr("sequence(0, int(end - start) - 1)")))
        .withColumn("bytes", F.substring("piece", F.col("step") + 1, anchoring.window))
        .selectExpr(
            "struct(doc_id, start + step AS start, start + step + 1 AS end) AS place",
            "bytes",
        )
    )
    first_seen = hot_windows.groupBy("bytes").agg(F.min("place").alias("first"))
    hot_duplicates = (
        join_lookup_table(hot_windows, first_seen, ["bytes"], "inner")
        .where("place != first")
        .select("place.*")
    )
    return (
        extracted.where("piece IS NULL")
        .select("doc_id", "start", "end")
        .union(duplicates)
        .union(hot_duplicates)
    )


def _collect_ranges_per_document(windows: DataFrame) -> DataFrame:
    return (
        windows.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )


def _get_merged_ranges(
    batch: pa.RecordBatch, end_padding: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the batch's `ranges` by `end_padding`, merge them, and return their row indices, starts and ends."""
    start, end = (field.to_numpy() for field in batch["ranges"].flatten().flatten())
    return merge_ranges(
        np.repeat(np.arange(len(batch)), list_lengths(batch["ranges"])),
        start,
        end + end_padding,
    )


def _build_window_batch(
    doc_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        list(merge_ranges(doc_id, start, end)), names=["doc_id", "start", "end"]
    )


def _extract_anchor_segments(
    anchoring: AnchorSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text segment around each anchor in the regions. Duplicates within a batch get a null `piece`."""
    for batch in (
        batch.sort_by("doc_id")
        for batch in split_batches_by_bytes(batches, "text", 4 * _BATCH_BYTES)
    ):
        content, offsets = to_byte_buffer(batch["text"])
        rows, starts, ends = _get_merged_ranges(batch)
        anchor_groups = anchoring.groups(
            content, offsets[rows] + starts, offsets[rows] + ends
        )
        for groups in (
            part
            for arr in anchor_groups
            for part in np.array_split(arr, len(arr) // _PIECES_PER_BATCH + 1)
        ):
            sizes = groups["end"] - groups["start"] + anchoring.window - 1
            segments = from_byte_buffer(
                content[concat_ranges(groups["start"], sizes)],
                lengths_to_offsets(sizes),
            )
            row = rows[groups["region"]]
            is_duplicate = duplicate_mask(segments)
            start = groups["start"] - offsets[row]
            end = groups["end"] - offsets[row]
            doc_id = batch["doc_id"].to_numpy()[row]
            lead = (groups["anchor"] - groups["start"]).astype(np.int32)
            columns = {
                "doc_id": doc_id,
                "start": start,
                "end": end,
                "lead": lead,
                "piece": segments,
            }
            yield pa.record_batch(columns).filter(~is_duplicate)
            duplicates = _build_window_batch(
                doc_id[is_duplicate], start[is_duplicate], end[is_duplicate]
            )
            null_lead = pa.nulls(len(duplicates), pa.int32())
            null_piece = pa.nulls(len(duplicates), pa.binary())
            yield duplicates.append_column("lead", null_lead).append_column(
                "piece", null_piece
            )


def _find_duplicate_windows(
    anchoring: AnchorSelector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that duplicate one in an earlier segment. Input must be sorted by head, then by position."""
    for batch, group_offsets in rebatch_by_group(batches, ["head"]):
        doc_id, start, end, lead = (
            batch[name].to_numpy() for name in ("doc_id", "start", "end", "lead")
        )
        content, offsets = to_byte_buffer(batch["piece"])
        is_duplicate = duplicate_mask(batch["piece"])
        duplicates = [(doc_id[is_duplicate], start[is_duplicate], end[is_duplicate])]
        n_distinct = np.add.reduceat(
            ~is_duplicate, group_offsets[:-1], dtype=np.int64
        ).repeat(np.diff(group_offsets))
        candidates = np.flatnonzero(~is_duplicate & (n_distinct > 1))
        # Identical windows start at the same distance before their anchor.
        for distance in range(anchoring.window - anchoring.head + 1):
            step = lead[candidates] - distance
            in_bounds = (step >= 0) & (step < end[candidates] - start[candidates])
            row, step = candidates[in_bounds], step[in_bounds]
            is_repeat = duplicate_mask(
                matrix_to_binary(
                    sliding_window_view(content, anchoring.window)[offsets[row] + step]
                )
            )
            window_start = start[row[is_repeat]] + step[is_repeat]
            duplicates.append((doc_id[row[is_repeat]], window_start, window_start + 1))
        yield _build_window_batch(*map(np.concatenate, zip(*duplicates)))


def _remove_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        content, offsets = to_byte_buffer(batch["text"])
        row, start, end = _get_merged_ranges(batch, window - 1)
        span_offsets = row.searchsorted(np.arange(len(batch) + 1))
        boundaries = (offsets[row, None] + np.column_stack([start, end])).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(content))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": lists(
                    span_offsets,
                    pa.StructArray.from_arrays([start, end], ["start", "end"]),
                ),
                "kept": from_byte_buffer(
                    content[keep_mask],
                    offsets - lengths_to_offsets(end - start)[span_offsets],
                ),
            }
        )
