"""Store datasets or projects as plain Parquet tables, each with its own typed schema.

    tables/<hash of the owner name>/part-<n>.parquet
    manifest/      lists every file with its owner and row count; written last

Spark writes one schema per job, but every table has a different one. Tasks therefore write the files with Arrow,
each file holding a bounded partition of one table, so a single job handles any number of tables of any size.

Columns are named after their fields. If a name is empty, collides with the row number column or differs from another
only in case, a suffix (`~1`, `~2`, ...) is appended. The original name is always in the column metadata, under `field`.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from spanlake.core.batches import map_in_arrow_with_memory_release, release_arrow_memory
from spanlake.core.filesystem import HadoopDirectory, escape_glob, open_location
from spanlake.core.frames import create_empty_df
from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import ScratchDirectory
from spanlake.operators.examples import infer_column_types, explode_fields
from spanlake.operators.wide import WIDE_COLUMN_PATTERN
from spanlake.sources.cell_grids import (
    columns_to_cells,
    cells_to_columns,
    write_parquet_atomic,
)

TARGET_FILE_BYTES = 32 * 2**20

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
# SQL expressions that cast a cell's string value to each column type.
_VALUE_SQL_BY_TYPE = {
    "string": "value",
    "bigint": "try_cast(if(value_type = 'number', value, NULL) AS bigint)",
    "double": "try_cast(if(value_type = 'number', value, NULL) AS double)",
    "boolean": "if(value_type = 'boolean', value = 'true', NULL)",
    "timestamp": "timestamp_micros(bigint(if(value_type = 'timestamp', value, NULL)))",
}
# Spark reads column metadata from this key in the Parquet footer.
_SPARK_SCHEMA_METADATA_KEY = "org.apache.spark.sql.parquet.row.metadata"
# Task memory overhead per cell, null or not, excluding its text.
_CELL_BYTES = 16
# All cells of a file are sent to Python as one group. Each is a row with its text, its owner and field names, and
# `_CELL_ROW_BYTES` of overhead. The group can be many times larger than the file, so it has a separate size limit.
_CELL_ROW_BYTES, _GROUP_BYTES = 52, 16 * 2**20
_BATCH_CELLS = 2**15
_DIGEST_LENGTH = 32


class _TableLayout(NamedTuple):
    """Column names for the table `owner`, `row` number and `field`, plus the supported column `types`.

    Only fixed-type columns may have a name that matches the `reserved` pattern.
    """

    owner: str
    row: str
    field: str
    types: Mapping[str, pa.DataType]
    reserved: str = ""

    def cells(self) -> pa.Schema:
        key_types = {
            self.owner: pa.string(),
            self.row: pa.int64(),
            self.field: pa.string(),
            "column_type": pa.string(),
        }
        return pa.schema(
            key_types
            | {f"{name}_value": data_type for name, data_type in self.types.items()}
        )


class _TypedTables:
    """Base class for a collection of typed tables stored under `folder`."""

    _layout: _TableLayout

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, folder)
        self._manifest = f"{self._layout.owner} string, file string, rows bigint, fixed_types map<string,string>"

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(self._manifest).parquet(
            escape_glob(self._folder.child("manifest"))
        )

    def table(self, owner: str) -> DataFrame:
        """Read one owner's table, with its row numbers and only its own columns."""
        return self.spark.read.parquet(
            escape_glob(self._folder.child(_get_table_folder(owner)))
        )

    def cells(self) -> DataFrame:
        """Return the non-null cells of all tables, each with its original field name and `<column_type>_value`."""
        files_df = (
            self.manifest()
            .drop("fixed_types")
            .repartition(self.spark.sparkContext.defaultParallelism)
        )
        read_fn = partial(_read_cells, self._folder.location, self._layout)
        return map_in_arrow_with_memory_release(
            files_df, read_fn, from_arrow_schema(self._layout.cells())
        )

    def _write(self, cells_df: DataFrame, file_bytes: int) -> None:
        """Write cells (owner, row, field, value_type, value, fixed_type). A null field marks a row with no cells."""
        if self._folder.size_of("tables") is not None:
            raise FileExistsError(f"{self._folder.location} holds typed tables already")
        with ScratchDirectory(self.spark, "typed-tables") as scratch:
            cells_df = scratch.stage(
                cells_df.toDF(
                    "owner", "row", "field", "value_type", "value", "fixed_type"
                )
            )
            cell_count_sql = "count(DISTINCT row) * (count(DISTINCT field) + 1)"
            table_bytes_sql = f"coalesce(sum(octet_length(value)), 0) + {_CELL_BYTES} * {cell_count_sql}"
            group_bytes_sql = f"sum(octet_length(concat_ws('', owner, field, value)) + {_CELL_ROW_BYTES}L)"
            part_count_sql = f"greatest(({table_bytes_sql}) div {file_bytes}, {group_bytes_sql} div {_GROUP_BYTES}) + 1 AS parts"
            part_counts_df = scratch.stage(
                cells_df.groupBy("owner").agg(F.expr(part_count_sql))
            )
            columns_df = (
                infer_column_types(cells_df, "owner")
                .join(part_counts_df, "owner")
                .selectExpr(
                    "owner",
                    "explode(sequence(0, parts - 1)) AS part",
                    "field",
                    "column_type",
                    "is_fixed",
                )
            )
            cast_exprs = (
                f"{_VALUE_SQL_BY_TYPE[name]} AS {name}_value"
                for name in self._layout.types
            )
            values_df = cells_df.join(part_counts_df, "owner").selectExpr(
                "owner AS table",
                "pmod(xxhash64(row), parts) AS part",
                "row",
                "field AS name",
                *cast_exprs,
            )
            file_groups = columns_df.groupBy("owner", "part").cogroup(
                values_df.groupBy("table", "part")
            )
            manifest_df = file_groups.applyInArrow(
                _make_file_writer(self._folder.location, self._layout), self._manifest
            )
            manifest_df.write.parquet(self._folder.child("manifest"))


class TypedDatasets(_TypedTables):
    """One table per dataset, with one row per example, numbered by `ord`, and one column per flattened field."""

    _layout = _TableLayout("dataset_id", "ord", "field", _ARROW_TYPES)

    def write(
        self, flattened_df: DataFrame, file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Write flattened examples (ord, dataset_id, fields) to a new folder, in files of up to about `file_bytes`."""
        cells_df = explode_fields(flattened_df.select("dataset_id", "ord", "fields"))
        self._write(
            cells_df.withColumn("fixed_type", F.lit(None).cast("string")), file_bytes
        )


class TypedProjects(_TypedTables):
    """One table per project, with one row per span record, numbered by `pos`, and a column per key or feedback field.

    Feedback columns have the same name and type in every project. A span key that matches their naming pattern
    gets a `~1` suffix.
    """

    _layout = _TableLayout(
        "project",
        "pos",
        "column_name",
        _ARROW_TYPES | {"timestamp": pa.timestamp("us", "UTC")},
        WIDE_COLUMN_PATTERN,
    )

    def write(self, cells_df: DataFrame, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Write cells from `operators.project_tables` to a new folder, in files of up to about `file_bytes`."""
        self._write(
            cells_df.select(
                "project", "pos", "field", "value_type", "value", "fixed_type"
            ),
            file_bytes,
        )

    def feedback(self) -> DataFrame:
        """Return the feedback columns of all projects as one wide table, with each span record's `project` and `pos`."""
        fixed_types = (
            self.manifest().select(F.explode("fixed_types")).distinct().collect()
        )
        feedback_types = {
            name: _ARROW_TYPES[column_type]
            for name, column_type in sorted(fixed_types)
            if re.fullmatch(WIDE_COLUMN_PATTERN, name)
        }
        if self.manifest().isEmpty():
            return create_empty_df(self.spark, "project string, pos bigint")
        reader = self.spark.read.schema(
            from_arrow_schema(pa.schema({"pos": pa.int64()} | feedback_types))
        )
        feedback_df = reader.option("recursiveFileLookup", True).parquet(
            escape_glob(self._folder.child("tables"))
        )
        project_lookup_df = (
            self.manifest()
            .selectExpr("project", "split_part(file, '/', -2) AS folder")
            .distinct()
        )
        joined_df = join_lookup_table(
            feedback_df.selectExpr(
                "*", "split_part(_metadata.file_path, '/', -2) AS folder"
            ),
            project_lookup_df,
            ["folder"],
        )
        return joined_df.selectExpr("project", "* EXCEPT (project, folder)")


def _get_table_folder(owner: str) -> str:
    return f"tables/{hashlib.sha256(owner.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def _resolve_column_names(
    fields: Sequence[str], fixed_types: Mapping[str, str], layout: _TableLayout
) -> Iterator[str]:
    name_counts = Counter(name.casefold() for name in ("", layout.row, *fields))
    used_names = set(name_counts)
    for field in fields:
        name = field
        if field not in fixed_types and (
            name_counts[field.casefold()] > 1
            or re.fullmatch(layout.reserved, field.casefold())
        ):
            name = next(
                f"{field}~{suffix}"
                for suffix in count(1)
                if f"{field}~{suffix}".casefold() not in used_names
            )
            used_names.add(name.casefold())
        yield name


def _cells_to_arrow_table(
    field_types: Mapping[str, str],
    column_names: Iterator[str],
    cells: pa.Table,
    layout: _TableLayout,
) -> pa.Table:
    row_numbers, row_indices = np.unique(cells["row"].to_numpy(), return_inverse=True)
    column_indices = (
        pc.index_in(cells["name"], pa.array(list(field_types), pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    columns = cells_to_columns(
        row_indices,
        column_indices,
        [cells[f"{column_type}_value"] for column_type in field_types.values()],
        len(row_numbers),
    )
    arrow_fields = [pa.field(layout.row, pa.int64())]
    for name, (field, column_type) in zip(column_names, field_types.items()):
        arrow_fields.append(
            pa.field(
                name,
                layout.types[column_type],
                metadata={"field": field, "column_type": column_type},
            )
        )
    return pa.table(
        [row_numbers, *columns],
        pa.schema(
            arrow_fields,
            {_SPARK_SCHEMA_METADATA_KEY: _to_spark_schema(arrow_fields).json()},
        ),
    )


def _to_spark_schema(arrow_fields: Sequence[pa.Field]) -> StructType:
    schema = StructType()
    for field in arrow_fields:
        metadata = {
            key.decode(): value.decode()
            for key, value in (field.metadata or {}).items()
        }
        schema.add(field.name, from_arrow_type(field.type), metadata=metadata)
    return schema


def _make_file_writer(root: str, layout: _TableLayout) -> Callable[..., pa.Table]:
    manifest_types = {
        "file": pa.string(),
        "rows": pa.int64(),
        "fixed_types": pa.map_(pa.string(), pa.string()),
    }
    manifest_schema = pa.schema({layout.owner: pa.string()} | manifest_types)

    def write_file(
        key: tuple[pa.Scalar, ...], columns: pa.Table, cells: pa.Table
    ) -> pa.Table:
        filesystem, base_path = open_location(root)
        (owner, part), columns = (value.as_py() for value in key), columns.sort_by(
            "field"
        ).to_pylist()
        field_types = {column["field"]: column["column_type"] for column in columns}
        fixed_types = {
            column["field"]: column["column_type"]
            for column in columns
            if column["is_fixed"]
        }
        relative_path = f"{_get_table_folder(owner)}/part-{part}.parquet"
        filesystem.create_dir(f"{base_path}/{_get_table_folder(owner)}")
        with release_arrow_memory():
            table = _cells_to_arrow_table(
                field_types,
                _resolve_column_names(list(field_types), fixed_types, layout),
                cells.combine_chunks(),
                layout,
            )
            write_parquet_atomic(filesystem, table, f"{base_path}/{relative_path}")
        return pa.table(
            [[owner], [relative_path], [len(table)], [list(fixed_types.items())]],
            manifest_schema,
        )

    return write_file


def _read_cells(
    root: str, layout: _TableLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_location(root)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with pq.ParquetFile(
            f"{base_path}/{entry['file']}", filesystem=filesystem
        ) as parquet_file:
            table = parquet_file.read(use_threads=False)
        row_numbers = table[0].to_numpy()
        columns_per_batch = max(1, _BATCH_CELLS // len(table))
        for start in range(1, table.num_columns, columns_per_batch):
            column_slice = table.select(
                range(start, min(start + columns_per_batch, table.num_columns))
            )
            row_indices, column_indices, values = columns_to_cells(
                column_slice, list(layout.types.values())
            )
            metadata_arrays = (
                pa.array(
                    [field.metadata[key] for field in column_slice.schema], pa.string()
                ).take(column_indices)
                for key in (b"field", b"column_type")
            )
            owner_array = pa.repeat(entry[layout.owner], len(row_indices))
            yield pa.record_batch(
                [owner_array, row_numbers[row_indices], *metadata_arrays, *values],
                layout.cells(),
            )
