"""Pack documents into variable-length training sequences using best-fit decreasing bin packing.

Chunks are placed longest first, each in the open sequence with the smallest remaining capacity that
fits it. If none fits, a new sequence is opened at the length with the lowest cost per token, counting
the chunk and the shorter unplaced chunks available to fill it. Finally, each sequence is shrunk to
the cheapest length that fits its contents.

Best fit is sequential, so chunks are hash-partitioned into groups of bounded size that are packed
independently. Each group is a representative sample of the corpus, and only its last few sequences
are underfilled.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm.arrays import (
    from_byte_buffer,
    list_lengths,
    lists,
    lengths_to_offsets,
    concat_ranges,
)
from spanlake.llm.corpus import select_unique_texts, checkpoint_step
from spanlake.llm.tokenizing import BroadcastEncoder, count_tokens, load_library_encoder

_PLAN_SCHEMA = "doc_id long, doc_start long, n_tokens long, sequence_id long, sequence_length long, position long"
_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, doc_ids array<long>, doc_starts array<long>, starts array<long>,
                ids binary"""
_LONGEST_FIRST = [
    ("n_tokens", "descending"),
    ("doc_id", "ascending"),
    ("doc_start", "ascending"),
]
# Per-document overhead added to the text size when sizing groups.
_ROW_BYTES = 256


def training_cost(length: int) -> float:
    """Estimate the cost of one sequence in tokens: fixed overhead, a linear term and a quadratic attention term."""
    return 64 + length + length**2 / 65_536


COSTS = {length: training_cost(length) for length in (512, 1024, 2048, 4096, 8192)}


class Packing(NamedTuple):
    """Packing result: the `sequence` index and `position` of each chunk, and the `lengths` of the sequences."""

    sequence: list[int]
    position: list[int]
    lengths: list[int]


def pack_best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack chunks, sorted by descending size, into sequences whose allowed lengths are the keys of `costs`."""
    lengths, sizes_asc = sorted(costs), sizes[::-1]
    prefix_sums = [0, *accumulate(sizes_asc)]
    capacities: list[int] = []
    sequences_by_capacity: defaultdict[int, list[int]] = defaultdict(list)
    used_tokens: list[int] = []
    free_capacity = 0
    sequences, positions = [], []

    def cost_per_token(length: int, size: int, n_remaining: int) -> float:
        fill_tokens = (
            prefix_sums[min(bisect_right(sizes_asc, length - size), n_remaining)]
            - free_capacity
        )
        return costs[length] / min(length, size + max(0, fill_tokens))

    for n_placed, size in enumerate(sizes, 1):
        best_fit_idx = bisect_left(capacities, size)
        if best_fit_idx < len(capacities):
            capacity = capacities[best_fit_idx]
            sequence = sequences_by_capacity[capacity].pop()
            if not sequences_by_capacity[capacity]:
                del capacities[best_fit_idx]
        else:
            candidates = lengths[bisect_left(lengths, size) :]
            _, capacity = min(
                (cost_per_token(length, size, len(sizes) - n_placed), length)
                for length in candidates
            )
            sequence = len(used_tokens)
            used_tokens.append(0)
            free_capacity += capacity
        sequences.append(sequence)
        positions.append(used_tokens[sequence])
        used_tokens[sequence] += size
        free_capacity -= size
        if capacity > size:
            if not sequences_by_capacity[capacity - size]:
                insort(capacities, capacity - size)
            sequences_by_capacity[capacity - size].append(sequence)
    return Packing(
        sequences,
        positions,
        [min(lengths[bisect_left(lengths, n) :], key=costs.get) for n in used_tokens],
    )


def pack_lengths(
    lengths: DataFrame, costs: Mapping[int, float] = COSTS, group_pieces: int = 50_000
) -> DataFrame:
    """Build a packing plan from rows with a unique `doc_id` and its `n_tokens`.

    Returns one row per chunk: the `n_tokens` tokens starting at `doc_start` in the document are placed at
    `position` in sequence `sequence_id`, of length `sequence_length`. Only documents that exceed the maximum
    length are split, into full-length chunks and a remainder. Documents with a zero or null count are skipped.
    Ties are broken by id, so the plan does not depend on row order or partitioning.
    """
    max_length = max(costs)
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(max_length)
    )
    chunks = (
        lengths.where("n_tokens > 0")
        .select(
            F.col("doc_id").cast("long"),
            F.explode(chunk_starts).alias("doc_start"),
            "n_tokens",
        )
        .withColumn(
            "n_tokens",
            F.least(F.col("n_tokens") - F.col("doc_start"), F.lit(max_length)),
        )
    )
    n_groups = max(1, math.ceil(chunks.count() / group_pieces))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.drop_columns("group").sort_by(_LONGEST_FIRST)
        sequence, position, seq_lengths = map(
            np.array, pack_best_fit(group["n_tokens"].to_pylist(), costs)
        )
        sequence_id = sequence * n_groups + key[0].as_py()
        plan_columns = {
            "sequence_id": sequence_id,
            "sequence_length": seq_lengths[sequence],
            "position": position,
        }
        return pa.table(dict(zip(group.column_names, group.columns)) | plan_columns)

    bucketed = chunks.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "doc_start"), F.lit(n_groups))
    )
    return bucketed.groupBy("group").applyInArrow(pack_group, _PLAN_SCHEMA)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, costs: Mapping[int, float] = COSTS
) -> DataFrame:
    """Run `pack_lengths` on each document's full token count plus one end token, matching `token_store`.

    A null or empty text counts as just the end token. Rows with a null id are dropped because the plan cannot
    reference them. For duplicate ids, the text that sorts last is used. Other columns are ignored, and
    empty input returns an empty plan.
    """
    token_counts = count_tokens(select_unique_texts(docs), tokenizer_file)
    return pack_lengths(
        checkpoint_step(token_counts.withColumn("n_tokens", F.col("n_tokens") + 1)),
        costs,
    )


def build_training_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    pad_id: int,
    costs: Mapping[int, float] = COSTS,
    group_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Tokenize, pack and pad documents, encoding each text once and shuffling its token ids once.

    Each sequence stores its `ids` as little-endian uint32: `n_tokens` token ids followed by padding. For each chunk,
    `doc_ids` gives the source document, `doc_starts` the offset in that document and `starts` the offset in the
    sequence. Each group covers about `group_bytes` of text. Nulls and duplicate ids are handled as in
    `pack_documents`, and empty input returns no sequences.
    """
    texts = select_unique_texts(docs)
    n_groups = (
        texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    ) // group_bytes + 1
    tokenize = partial(
        _tokenize_and_split,
        load_library_encoder(docs.sparkSession, tokenizer_file),
        end_id,
        max(costs),
    )
    chunks = texts.mapInArrow(
        tokenize, "doc_id long, doc_start long, n_tokens long, ids binary"
    )

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        sequences = _build_sequence_table(group.sort_by(_LONGEST_FIRST), costs, pad_id)
        return sequences.add_column(
            0, "sequence_id", [np.arange(len(sequences)) * n_groups + key[0].as_py()]
        )

    bucketed = chunks.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "doc_start"), F.lit(n_groups))
    )
    return bucketed.groupBy("group").applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def fill_sequences(plan: DataFrame, tokens: DataFrame, pad_id: int) -> DataFrame:
    """Materialize a packing plan using the tokens from `token_store.read_token_store`.

    Returns one row per `sequence_id` with its `ids` as little-endian uint32, padded to the sequence length, and
    the `starts` of its chunks, which a trainer can use to mask attention across documents.
    """
    chunk_ids = F.substring(
        "ids", F.col("doc_start") * 4 + 1, F.col("n_tokens") * 4
    ).alias("ids")
    chunks = F.sort_array(F.collect_list(F.struct("position", chunk_ids))).alias(
        "pieces"
    )
    plan_with_tokens = plan.join(tokens.select("doc_id", "ids"), "doc_id")
    sequences = plan_with_tokens.groupBy("sequence_id", "sequence_length").agg(chunks)
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(
        concatenated, F.col("sequence_length") * 4, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id", F.col("pieces.position").alias("starts"), padded.alias("ids")
    )


def _tokenize_and_split(
    encoder: BroadcastEncoder,
    end_id: int,
    longest: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts and split them into chunks, storing `ids` in the smallest unsigned integer type that fits."""
    for doc_ids, ids in encoder.encode(batches):
        lengths = list_lengths(ids) + 1
        tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths - 1), end_id)
        tokens = tokens.astype(np.min_scalar_type(tokens.max()))
        n_chunks = -(-lengths // longest)
        doc_idx = np.repeat(np.arange(len(ids)), n_chunks)
        doc_start = concat_ranges(0, n_chunks) * longest
        offsets = np.append(
            lengths_to_offsets(lengths)[doc_idx] + doc_start, len(tokens)
        )
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "doc_start": doc_start,
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(
            columns
            | {
                "ids": from_byte_buffer(
                    tokens.view(np.uint8), offsets * tokens.itemsize
                )
            }
        )


def _build_sequence_table(
    chunks: pa.Table, costs: Mapping[int, float], pad_id: int
) -> pa.Table:
    sizes = chunks["n_tokens"].to_pylist()
    sequence, position, lengths = map(np.array, pack_best_fit(sizes, costs))
    offsets = lengths_to_offsets(lengths)
    ids = np.full(lengths.sum(), pad_id, "<u4")
    for start, size, chunk_bytes in zip(
        offsets[sequence] + position, sizes, chunks["ids"].to_pylist()
    ):
        ids[start : start + size] = np.frombuffer(
            chunk_bytes, f"u{len(chunk_bytes) // size}"
        )
    order = np.lexsort((position, sequence))
    list_offsets = lengths_to_offsets(np.bincount(sequence))
    columns = {
        "doc_ids": chunks["doc_id"].to_numpy(),
        "doc_starts": chunks["doc_start"].to_numpy(),
        "starts": position,
    }
    return pa.table(
        {"n_tokens": np.bincount(sequence, sizes).astype(np.int64)}
        | {name: lists(list_offsets, values[order]) for name, values in columns.items()}
        | {"ids": from_byte_buffer(ids.view(np.uint8), offsets * ids.itemsize)}
    )
