"""Task-side helpers to convert between sparse cells and dense Arrow columns, and write them as Parquet."""

from collections.abc import Sequence
from posixpath import dirname
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem


def cells_to_columns(
    row_indices: np.ndarray,
    column_indices: np.ndarray,
    sources: Sequence[pa.Array],
    num_rows: int,
) -> list[pa.Array]:
    """Build dense, null-filled columns from sparse cells. The value of cell `i` is `sources[column_indices[i]][i]`.

    Cells with a negative column index are skipped.
    """
    sort_order = np.argsort(column_indices)
    columns = []
    for source, cell_indices in zip(
        sources,
        np.split(
            sort_order, column_indices[sort_order].searchsorted(np.arange(len(sources)))
        )[1:],
    ):
        take_indices = np.full(num_rows, -1)
        take_indices[row_indices[cell_indices]] = cell_indices
        columns.append(source.take(pa.array(take_indices, mask=take_indices < 0)))
    return columns


def columns_to_cells(
    table: pa.Table, data_types: Sequence[pa.DataType]
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return the row and column indices of all non-null cells, plus one array of values per data type."""
    row_indices = []
    chunks_by_type = [[] for _ in data_types]
    for column in table.columns:
        row_indices.append(
            pc.indices_nonzero(column.is_valid()).to_numpy().astype(np.int64)
        )
        for chunks, data_type in zip(chunks_by_type, data_types):
            chunks += (
                column.drop_null().chunks
                if column.type == data_type
                else [pa.nulls(len(row_indices[-1]), data_type)]
            )
    value_arrays = [
        pa.chunked_array(chunks, data_type).combine_chunks()
        for chunks, data_type in zip(chunks_by_type, data_types)
    ]
    counts = np.array([len(indices) for indices in row_indices], np.int64)
    return (
        np.concatenate([counts[:0], *row_indices]),
        np.repeat(np.arange(len(row_indices)), counts),
        value_arrays,
    )


def write_parquet_atomic(filesystem: FileSystem, table: pa.Table, path: str) -> None:
    """Write a Parquet file atomically. Readers ignore the hidden temp file, and a retried task overwrites the output."""
    temp_path = f"{dirname(path)}/.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=2**16) as out:
        pq.write_table(table, out, store_schema=bool(table.schema.metadata))
    filesystem.move(temp_path, path)
