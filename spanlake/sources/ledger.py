"""Read and write the import ledger, a JSON document that tracks trace import status by project."""

from posixpath import split

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.filesystem import HadoopDirectory
from spanlake.core.frames import create_empty_df, create_single_row_df
from spanlake.core.scratch import TableDirectory
from spanlake.functions import json_values as js
from spanlake.functions.binding import with_columns_evaluated_once
from spanlake.schemas import TABLE_SCHEMAS
from spanlake.sources.json_documents import write_keyed_object
from spanlake.sources.json_segments import RANGE_BYTES, FileSizeStats, read_segments

IMPORTED = "imported"
SKIPPED = "skipped"
FAILED = "failed"

_LEDGER_FIELDS = (
    "status",
    "message",
    "trace_count",
    "evaluations_count",
    "human_annotations_count",
    "import_date",
)


def read_ledger(
    location: str, scratch: TableDirectory, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the ledger and stage a copy in `scratch`, so the file can be overwritten while the result is in use.

    Returns an empty DataFrame if the ledger is missing or malformed. Raises if it exists but cannot be
    read, because continuing would overwrite it.
    """
    return read_project_report(
        location, TABLE_SCHEMAS["import_ledger"], scratch, range_bytes
    )


def read_project_report(
    location: str, schema: str, scratch: TableDirectory, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read any JSON document keyed by project, with the same staging and error handling as `read_ledger`.

    `schema` must start with `project`, followed by string and bigint columns.
    """
    spark = scratch.spark
    empty_df = create_empty_df(scratch.spark, schema)
    folder, file_name = split(HadoopDirectory(spark, location).location)
    size = HadoopDirectory(spark, folder).size_of(file_name)
    if size is None:
        return empty_df
    file_df = create_single_row_df(
        spark,
        F.lit(file_name).alias("path"),
        F.expr(f"{size}L AS size"),
        F.expr("false AS cut_lists"),
    )
    segments_df = read_segments(
        file_df, folder, FileSizeStats(1, size, size), b"{}", range_bytes
    )
    entries_df = with_columns_evaluated_once(
        segments_df, parsed=js.parse_object(F.col("text"))
    ).select(
        F.isnull("parsed").alias("broken"),
        F.explode_outer("parsed").alias("project", "node"),
    )
    entry = F.col("entry")
    parsers = {"string": js.as_string, "bigint": js.as_integer}
    fields = (
        parsers[data_type](entry[name]).alias(name)
        for name, data_type in empty_df.dtypes[1:]
    )
    staged_df = scratch.stage(
        with_columns_evaluated_once(entries_df, entry=js.members(F.col("node"))).select(
            "broken", "project", *fields
        )
    )
    if not staged_df.where("broken").isEmpty():
        return empty_df
    return staged_df.where("project IS NOT NULL").select(*empty_df.columns)


def write_ledger(ledger_df: DataFrame, location: str) -> None:
    """Atomically overwrite the ledger file, omitting null counts."""
    entry = js.serialize_fields(
        F.col("project").alias("project_name"), *_LEDGER_FIELDS, keep_nulls=False
    )
    write_keyed_object(ledger_df, location, "project", entry)
