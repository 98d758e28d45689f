"""A sparse wide table with one column per feedback name and field, stored only for projects that populate it.

    part-<task>-<n>.parquet     rows of a single project, with the shared columns and the wide columns they populate
    pool-<task>-<n>.parquet     the same for several small projects combined, if the table was written with `pooled`
    _manifest/files/            one entry per file and project, with its size and wide columns; written last

Spark writes one schema per job, so every project would carry the columns of all the others. Instead, each row holds
an array of its non-null `cells`, which tasks pivot into columns with Arrow. Neither writes nor `sparse` reads
collect column names to the driver, and both scale linearly with the number of non-null cells.

The files are plain Parquet, so other tools can read them with schema merging (`mergeSchema` in Spark).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from posixpath import basename
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from spanlake.core.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    map_in_arrow_with_memory_release,
)
from spanlake.core.filesystem import HadoopDirectory, escape_glob, open_location
from spanlake.core.frames import create_empty_df
from spanlake.core.scratch import TableDirectory
from spanlake.functions.text import normalize_name
from spanlake.sources.cell_grids import (
    columns_to_cells,
    cells_to_columns,
    write_parquet_atomic,
)
from spanlake.sources.json_segments import FileSizeStats

CELLS_COLUMN = "cells"
MANIFEST_SCHEMA = (
    "project string, file string, rows bigint, size bigint, columns array<string>"
)
TARGET_FILE_BYTES = 64 * 2**20

_CELLS_TYPE = "array<struct<column_name:string,text_value:string,number_value:double>>"
_MANIFEST_PATH = "_manifest/files"
# Matches the feedback name: the text between the first and last dots of a wide column name.
_FEEDBACK_NAME_PATTERN = r"(?s)(?<=\.).+(?=\.)"
_FIELD_ORDER = ("label", "score", "explanation", "notes")
# A file with more than `_FREE_CELLS` wide cells is split unless at least one in `_MAX_PADDING` is non-null.
_FREE_CELLS, _MAX_PADDING = 2**20, 16
_FILES_PER_TASK = 2000
# Pooled files amortize per-file overhead. They stay small because each project is null-padded with the others' columns.
_POOL = "pool"
_POOL_PROJECTS = 32
_POOL_BYTES = 2**19


@dataclass(frozen=True)
class WideTable:
    """A wide table stored under `root`. `files` is its manifest, and every file has the `shared` columns."""

    root: str
    shared: StructType
    files: DataFrame

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        folder: str,
        key: str = "span_id",
        summed: Sequence[str] = (),
        file_bytes: int = TARGET_FILE_BYTES,
        pooled: bool = False,
    ) -> Self:
        """Write rows keyed by `project` and `key` to a new folder, pivoting their `cells`, if any, into columns.

        The `summed` columns are not stored; their per-file totals go in the manifest. Adaptive query execution splits
        large projects across tasks, and no task buffers much more than `file_bytes` at a time. If `pooled`, small
        projects share files.
        """
        root = HadoopDirectory(rows.sparkSession, folder)
        if root.exists():
            raise FileExistsError(f"{root.location} exists already")
        shared_schema = StructType(
            [
                column
                for column in rows.schema
                if column.name not in (CELLS_COLUMN, *summed)
            ]
        )
        sorted_df = rows.hint("rebalance", "project").sortWithinPartitions(
            "project", key
        )
        write_fn = partial(_write_files, root.location, summed, file_bytes, pooled)
        manifest_df = map_in_arrow_with_memory_release(
            sorted_df,
            write_fn,
            ", ".join([MANIFEST_SCHEMA, *(f"{name} bigint" for name in summed)]),
        )
        with limit_arrow_batch_size(rows.sparkSession):
            return cls(
                root.location,
                shared_schema,
                TableDirectory(rows.sparkSession, root.location).stage(
                    manifest_df, _MANIFEST_PATH
                ),
            )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        shared: str = "project string, span_id string",
    ) -> Self:
        root = HadoopDirectory(spark, folder)
        manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
            escape_glob(root.child(_MANIFEST_PATH))
        )
        return cls(root.location, DataType.fromDDL(shared), manifest_df)

    def of(self, project: str | None) -> Self:
        """Filter the table to one project. None keeps all projects."""
        return (
            self
            if project is None
            else replace(self, files=self.files.where(F.col("project") == project))
        )

    def among(self, projects: DataFrame) -> Self:
        return replace(
            self,
            files=self.files.join(
                projects.select("project").distinct(), "project", "left_semi"
            ),
        )

    def only(self, names: Sequence[str] | None) -> Self:
        """Prune wide columns to the given feedback names, after normalizing them. Keeps all rows; None keeps all columns."""
        if names is None:
            return self
        normalized_names = F.transform(
            F.lit(list(names)).cast("array<string>"), lambda name: normalize_name(name)
        )
        selected_columns = F.filter(
            "columns",
            lambda column: F.array_contains(
                normalized_names, F.regexp_substr(column, F.lit(_FEEDBACK_NAME_PATTERN))
            ),
        )
        return replace(self, files=self.files.withColumn("columns", selected_columns))

    def read(self) -> DataFrame:
        """Read the rows with exactly the wide columns they populate, as listed in the manifest."""
        populated_columns = (
            self.files.select(F.explode("columns")).distinct().toArrow()[0].to_pylist()
        )
        wide_fields = (
            StructField(name, DoubleType() if _is_score_column(name) else StringType())
            for name in _sort_columns(populated_columns)
        )
        schema = StructType([*self.shared, *wide_fields])
        spark = self.files.sparkSession
        file_names = self.files.select("file").toArrow()[0].unique().to_pylist()

        def read_parquet(names: Sequence[str]) -> DataFrame:
            paths = [escape_glob(f"{self.root}/{name}") for name in names]
            return (
                spark.read.schema(schema).parquet(*paths)
                if paths
                else create_empty_df(spark, schema)
            )

        unpooled_df = read_parquet(
            [file for file in file_names if not _is_shared_file(file)]
        )
        pooled_files = list(filter(_is_shared_file, file_names))
        if not pooled_files:
            return unpooled_df
        manifest_df = self.files.selectExpr("project AS _project", "file AS _file")
        pooled_df = read_parquet(pooled_files).withColumn(
            "_path", F.col("_metadata.file_path")
        )
        join_condition = F.expr("project <=> _project AND endswith(_path, _file)")
        return unpooled_df.union(
            pooled_df.join(manifest_df, join_condition, "left_semi").drop("_path")
        )

    def sparse(self, *columns: str) -> DataFrame:
        """Read the given columns, by default all shared columns and `cells`.

        The manifest is processed on the executors, so it can be of any size.
        """
        column_types = {column.name: column.dataType for column in self.shared} | {
            CELLS_COLUMN: DataType.fromDDL(_CELLS_TYPE)
        }
        schema = StructType(
            [StructField(name, column_types[name]) for name in columns or column_types]
        ).toNullable()
        file_stats = FileSizeStats.of(self.files)
        parallelism = self.files.sparkSession.sparkContext.defaultParallelism
        min_partitions = math.ceil(
            file_stats.total_bytes / TARGET_FILE_BYTES
            + file_stats.files / _FILES_PER_TASK
        )
        num_partitions = max(1, min_partitions, min(parallelism, file_stats.files))
        manifest_df = self.files.select(
            "file", "project", "size", "columns"
        ).repartition(num_partitions, "file")
        return map_in_arrow_with_memory_release(
            manifest_df,
            partial(_read_files, self.root, to_arrow_schema(schema)),
            schema,
        )

    def cells(self) -> DataFrame:
        """Return one row per non-null wide cell: project, span_id, column_name, and `number_value` or `text_value`.

        Files with none of the wide columns are skipped.
        """
        pruned_table = replace(self, files=self.files.where(F.size("columns") > 0))
        return pruned_table.sparse("project", "span_id", CELLS_COLUMN).select(
            "project", "span_id", F.inline(CELLS_COLUMN)
        )


def _is_score_column(column: str) -> bool:
    return column.endswith(".score")


def _is_shared_file(file: str) -> bool:
    return basename(file).startswith(_POOL)


def _sort_columns(columns: Iterable[str]) -> list[str]:
    def sort_key(column: str) -> tuple:
        name, _, field = column.rpartition(".")
        return field == "notes", name, _FIELD_ORDER.index(field)

    return sorted(columns, key=sort_key)


def _write_files(
    root: str,
    summed: Sequence[str],
    file_bytes: int,
    pooled: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_location(root)
    filesystem.create_dir(base_path)
    manifest_types = {
        "project": pa.string(),
        "file": pa.string(),
        "rows": pa.int64(),
        "size": pa.int64(),
    }
    manifest_schema = pa.schema(
        manifest_types
        | {"columns": pa.list_(pa.string())}
        | dict.fromkeys(summed, pa.int64())
    )
    entries = []
    chunks = _chunk_by_project(batches, file_bytes)
    for table, wide_columns in (
        pivoted
        for chunk in (_coalesce_small_chunks(chunks) if pooled else chunks)
        for pivoted in _pivot_cells(chunk)
    ):
        is_pooled = table["project"][0] != table["project"][-1]
        file_name = f"{_POOL if is_pooled else 'part'}-{TaskContext.get().partitionId():05d}-{len(entries):05d}.parquet"
        write_parquet_atomic(
            filesystem, table.drop_columns(summed), f"{base_path}/{file_name}"
        )
        table_bytes = table.nbytes
        for project_rows, populated_columns in (
            _split_by_project(table, wide_columns)
            if is_pooled
            else [(table, wide_columns)]
        ):
            entry = {
                "project": project_rows["project"][0].as_py(),
                "file": file_name,
                "rows": len(project_rows),
                "columns": populated_columns,
            }
            sums = {name: pc.sum(project_rows[name]).as_py() for name in summed}
            entries.append(
                entry | {"size": table_bytes * len(project_rows) // len(table)} | sums
            )
    yield pa.RecordBatch.from_pylist(entries, manifest_schema)


def _chunk_by_project(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.Table]:
    """Group sorted rows into single-project chunks, starting a new chunk once `file_bytes` is reached."""

    def split_into_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = pc.run_end_encode(batch["project"]).run_ends.to_pylist()
        return (batch[start:stop] for start, stop in pairwise([0, *run_ends]))

    for _, project_runs in groupby(
        (run for batch in batches for run in split_into_runs(batch)),
        lambda run: run["project"][0],
    ):
        buffer, buffered_bytes = [], 0
        for run in project_runs:
            if buffered_bytes >= file_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(run)
            buffered_bytes += run.nbytes
        yield pa.Table.from_batches(buffer)


def _coalesce_small_chunks(chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate adjacent small chunks and pass large ones through unchanged."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        chunk_bytes = chunk.nbytes
        if buffer and (
            len(buffer) == _POOL_PROJECTS or buffered_bytes + chunk_bytes > _POOL_BYTES
        ):
            yield pa.concat_tables(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
        if chunk_bytes > _POOL_BYTES:
            yield chunk
        else:
            buffer.append(chunk)
            buffered_bytes += chunk_bytes
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _split_by_project(
    pooled_table: pa.Table, wide_columns: Sequence[str]
) -> Iterator[tuple[pa.Table, list[str]]]:
    """Yield each project's rows from a pooled table, with the wide columns they populate."""
    run_ends = pc.run_end_encode(
        pooled_table["project"].combine_chunks()
    ).run_ends.to_pylist()
    for project_rows in (
        pooled_table[start:stop] for start, stop in pairwise([0, *run_ends])
    ):
        yield project_rows, [
            name
            for name in wide_columns
            if project_rows[name].null_count < len(project_rows)
        ]


def _pivot_cells(rows: pa.Table) -> Iterator[tuple[pa.Table, list[str]]]:
    """Pivot cells into columns and yield (table, wide column names), splitting recursively if too sparse."""
    if CELLS_COLUMN not in rows.column_names:
        yield rows, []
        return
    cells = rows[CELLS_COLUMN].combine_chunks()
    row_indices, (column_names, text_values, number_values) = (
        pc.list_parent_indices(cells).to_numpy(),
        cells.flatten().flatten(),
    )
    wide_columns = _sort_columns(column_names.unique().to_pylist())
    column_indices = pc.index_in(
        column_names, pa.array(wide_columns, column_names.type)
    ).to_numpy()
    if len(rows) * len(wide_columns) > max(
        _FREE_CELLS, _MAX_PADDING * len(row_indices)
    ):
        frequency_ranks = np.argsort(
            np.argsort(-np.bincount(column_indices), kind="stable")
        )
        max_rank_per_row = np.full(len(rows), -1)
        np.maximum.at(max_rank_per_row, row_indices, frequency_ranks[column_indices])
        for split_indices in np.array_split(
            np.argsort(max_rank_per_row, kind="stable"), 2
        ):
            yield from _pivot_cells(rows.take(np.sort(split_indices)))
        return
    shared_table = rows.drop_columns(CELLS_COLUMN)
    wide_arrays = cells_to_columns(
        row_indices,
        column_indices,
        [
            number_values if _is_score_column(name) else text_values
            for name in wide_columns
        ],
        len(rows),
    )
    yield pa.table(
        [*shared_table.columns, *wide_arrays],
        names=[*shared_table.column_names, *wide_columns],
    ), wide_columns


def _read_files(
    root: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the rows referenced by the given manifest entries, in batches of about `BATCH_BYTES`."""
    (filesystem, base_path), output_columns, get_file_name = (
        open_location(root),
        schema.names,
        itemgetter("file"),
    )
    sorted_entries = (
        entry
        for batch in batches
        for entry in sorted(batch.to_pylist(), key=get_file_name)
    )
    for file_name, entries in (
        (file_name, list(entries))
        for file_name, entries in groupby(sorted_entries, get_file_name)
    ):
        wide_columns = (
            _sort_columns({column for entry in entries for column in entry["columns"]})
            if CELLS_COLUMN in output_columns
            else []
        )
        read_columns = [
            *(column for column in output_columns if column != CELLS_COLUMN),
            *wide_columns,
        ]
        if _is_shared_file(file_name) and "project" not in read_columns:
            read_columns.append("project")
        with filesystem.open_input_file(f"{base_path}/{file_name}") as source:
            parquet_file, total_bytes = pq.ParquetFile(source), sum(
                entry["size"] for entry in entries
            )
            rows_per_batch = math.ceil(
                parquet_file.metadata.num_rows / (total_bytes // BATCH_BYTES + 1)
            )
            for batch in parquet_file.iter_batches(
                rows_per_batch, columns=read_columns, use_threads=False
            ):
                table = pa.Table.from_batches(
                    [
                        (
                            _filter_to_manifest_projects(batch, entries)
                            if _is_shared_file(file_name)
                            else batch
                        )
                    ]
                )
                table = (
                    table.append_column(
                        CELLS_COLUMN, _collect_non_null_cells(table, wide_columns)
                    )
                    if CELLS_COLUMN in output_columns
                    else table
                )
                yield from table.select(output_columns).cast(schema).to_batches()


def _filter_to_manifest_projects(
    pooled_batch: pa.RecordBatch, entries: Sequence[dict]
) -> pa.RecordBatch:
    """Keep rows whose project has a manifest entry. Other projects in the file are superseded or were not requested."""
    return pooled_batch.filter(
        pc.is_in(
            pooled_batch["project"],
            pa.array([entry["project"] for entry in entries], pa.string()),
        )
    )


def _collect_non_null_cells(
    table: pa.Table, wide_columns: Sequence[str]
) -> pa.ListArray:
    row_indices, column_indices, values = columns_to_cells(
        table.select(wide_columns), [pa.string(), pa.float64()]
    )
    field_arrays = [pa.array(wide_columns, pa.string()).take(column_indices), *values]
    cells = pa.StructArray.from_arrays(
        field_arrays, ["column_name", "text_value", "number_value"]
    )
    offsets = np.append(
        0, np.cumsum(np.bincount(row_indices, minlength=len(table)))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, cells.take(row_indices.argsort(kind="stable"))
    )
