"""Parse segments of JSON array files into indexed records.

A file is *readable* if it is a valid JSON array of objects. Any corruption makes the whole file
unreadable, so a truncated export is never partially imported.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions import json_values as js
from spanlake.functions.binding import with_columns_evaluated_once
from spanlake.sources.json_segments import LIST_CONTINUATION_MARKER


def explode_segments(segments_df: DataFrame, tracked_keys: Sequence[str]) -> DataFrame:
    """Explode segments into one row per record. An empty or invalid segment yields one row with a null record.

    The node under the segment's `id_key` is copied to `record_id` so it can be read without loading the record.
    """

    def any_record_has_key(key: Column) -> Column:
        return F.exists("parsed", lambda record: F.map_contains_key(record, key))

    parsed_df = with_columns_evaluated_once(
        segments_df,
        parsed=js.parse_records(F.col("text")),
        keys=F.filter(
            F.lit(list(tracked_keys)).cast("array<string>"), any_record_has_key
        ),
    )
    records_df = parsed_df.selectExpr(
        "* EXCEPT (text, parsed)",
        "array_size(parsed) AS count",
        "posexplode_outer(parsed) AS (index, record)",
    )
    return records_df.selectExpr("* EXCEPT (id_key)", "record[id_key] AS record_id")


def summarize_files(df: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    """Aggregate each file's `records` count (null if unreadable), tracked `keys`, `digest` and any read `error`."""
    return (
        df.where("index IS NULL OR index = 0")
        .groupBy(*file_columns)
        .agg(
            F.expr(
                "if(count(count) = count(*), max(first_pos + count), NULL) AS records"
            ),
            F.expr("array_distinct(flatten(collect_set(keys))) AS keys"),
            F.expr("max(error) AS error"),
            F.expr("bool_or(split) AS split"),
            F.expr("bit_xor(digest) AS digest"),
        )
    )


@dataclass(frozen=True)
class ArrayScan:
    """The result of a file scan: `rows` from `explode_segments` and `files` from `summarize_files`.

    `file_columns` uniquely identify a file, `any_split` is true if any file has multiple segments, and
    `largest` is the size in bytes of the largest such file.
    """

    rows: DataFrame
    files: DataFrame
    file_columns: Sequence[str]
    any_split: bool
    largest: int = 0

    def with_errors(self, errors_df: DataFrame) -> Self:
        """Return a copy with the given files marked unreadable. `errors_df` has a subset of `file_columns` plus `error`."""
        join_keys = [name for name in errors_df.columns if name != "error"]
        files_df = self.files.join(
            errors_df.withColumnRenamed("error", "new_error"), join_keys, "left"
        )
        error_updates = {
            "error": F.coalesce("error", "new_error"),
            "records": F.expr("if(new_error IS NULL, records, NULL)"),
        }
        valid_df = self.rows.join(errors_df, join_keys, "left_anti")
        return replace(
            self,
            rows=valid_df,
            files=files_df.withColumns(error_updates).drop("new_error"),
        )

    def records(self) -> DataFrame:
        """Return each `record` in the readable files with its `pos`, `record_id` and its file's tracked `keys`.

        A record that was split inside a list spans multiple rows, each holding a subset of its keys.
        """
        return self._readable().select(
            *self.file_columns, "pos", "keys", "record", "record_id"
        )

    def list_elements(self, key: str) -> DataFrame:
        """Explode each record's list under `key` into `element` nodes indexed by `element_pos`."""
        record = F.col("record")
        chunks_df = self._readable().select(
            *self.file_columns,
            "pos",
            F.lit(0).cast("long").alias("offset"),
            record[key].alias("list")
        )
        if self.any_split:
            continuations_df = (
                self._readable()
                .where("continues AND index = 0")
                .join(self._list_offsets(key), ["path", "part"])
            )
            chunks_df = chunks_df.union(
                continuations_df.select(
                    *self.file_columns,
                    "pos",
                    "offset",
                    record[LIST_CONTINUATION_MARKER]
                )
            )
        elements_df = chunks_df.select(
            "*", F.posexplode(js.elements(F.col("list"))).alias("index", "element")
        )
        return elements_df.selectExpr(
            *self.file_columns, "pos", "offset + index AS element_pos", "element"
        )

    def _readable(self) -> DataFrame:
        records_df = self.rows.where("index IS NOT NULL").withColumn(
            "pos", F.expr("first_pos + index")
        )
        if not self.any_split:
            return records_df
        # Rows from unsplit files are already validated. Rows from a split file are valid only if all its segments are.
        valid_split_files_df = self.files.where(
            "split AND records IS NOT NULL"
        ).selectExpr("path", "keys AS file_keys")
        valid_df = records_df.join(valid_split_files_df, "path", "left").where(
            "NOT split OR file_keys IS NOT NULL"
        )
        return valid_df.withColumn("keys", F.coalesce("file_keys", "keys"))

    def _list_offsets(self, key: str) -> DataFrame:
        """Return the number of preceding elements for each segment that continues the list under `key`."""
        record = F.col("record")
        boundary_records_df = (
            self._readable()
            .where("split AND index IN (0, count - 1)")
            .select(
                "path",
                "pos",
                "part",
                F.nullif(
                    F.try_element_at(F.map_keys(record), F.lit(-1)),
                    F.lit(LIST_CONTINUATION_MARKER),
                ).alias("last_key"),
                F.array_size(js.elements(record[key])).alias("own"),
                F.array_size(js.elements(record[LIST_CONTINUATION_MARKER])).alias(
                    "continued"
                ),
            )
        )
        preceding_window = (
            Window.partitionBy("path", "pos")
            .orderBy("part")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            boundary_records_df.withColumn(
                "continues_key",
                F.last("last_key", ignorenulls=True).over(preceding_window) == key,
            )
            .withColumn(
                "offset",
                F.sum(F.expr("if(continues_key, continued, own)")).over(
                    preceding_window
                ),
            )
            .where("continues_key")
            .select("path", "part", "offset")
        )
