"""Conversions between Arrow and NumPy, and helpers for rebatching a task's input."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanlake.core.batches import iter_with_memory_release


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_size(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield `(start, stop)` item ranges totalling at most `max_size`. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return from_byte_buffer(
        np.ascontiguousarray(matrix).reshape(-1).view(np.uint8),
        np.arange(len(matrix) + 1) * row_bytes,
    )


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize binary values into matrix rows. Inverse of `matrix_to_binary`."""
    return to_byte_buffer(values)[0].view(dtype).reshape(len(values), -1)


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(values: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(values).fill_null(0).to_numpy()


def duplicate_mask(values: pa.Array) -> np.ndarray:
    """Return a boolean mask of the values that duplicate an earlier value."""
    codes = values.dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds a single row or at most `max_bytes` in the string or binary `column`."""
    for batch in iter_with_memory_release(batches):
        for start, stop in split_by_size(to_byte_buffer(batch[column])[1], max_bytes):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch input sorted by `keys` so that no group spans batches, and yield each batch with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        starts = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]
        pending = [batch[starts[-1] :]]
        if starts[-1]:
            yield batch[: starts[-1]], starts
    for batch in pending:
        yield batch, [0, len(batch)]
