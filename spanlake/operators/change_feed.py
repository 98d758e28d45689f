"""Compute a value-level change feed between two versions of a target, to review a load or propagate it downstream.

A feed has one row for each key, `field` and `value` whose row count changed. `copies` is the net change: 1 for an
inserted value, -1 for a deleted one, and an update produces one of each. Applying the feed to the old values
therefore yields the new ones, even with duplicate or null ids. Null values are ignored, and a row that only moved
within its file is not a change. Values are stored as strings, and `value_type` distinguishes 1 from "1".

Only files that differ between the two versions are read. Their rows are first compared by digest, and only changed
rows are exploded into values. Both steps are sums, so partial aggregation reduces hot keys before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from spanlake.core.concurrency import run_concurrently
from spanlake.core.scratch import stage
from spanlake.functions import json_values as js
from spanlake.sources.target import (
    ANNOTATIONS,
    EXAMPLES,
    EXPERIMENTS,
    RUNS,
    SPANS,
    DatasetTarget,
    TraceTarget,
)
from spanlake.sources.wide_table import CELLS_COLUMN

_TRACE_KEY = ("entity", "project", "span_id")
_DATASET_KEY = ("entity", "dataset_name", "experiment_id", "example_id")


def get_trace_changes(target: TraceTarget, since: int) -> DataFrame:
    """Return the change feed for spans (including their attributes and evaluations) and loaded annotations.

    The feed is keyed by `entity` (spans or annotations), `project` and `span_id`. Timestamps are in UTC.
    """
    before, after = target.differences(since)
    return diff_values(
        *run_concurrently(
            target.spark,
            lambda: _read_trace_values(before),
            lambda: _read_trace_values(after),
        ),
        _TRACE_KEY,
    )


def get_dataset_changes(target: DatasetTarget, since: int) -> DataFrame:
    """Return the change feed for example fields, experiments and runs.

    The feed is keyed by `entity` (examples, experiments or runs), `dataset_name`, `experiment_id` and `example_id`.
    """
    before, after = target.differences(since)
    value_dfs = run_concurrently(
        target.spark,
        lambda: _read_dataset_values(before),
        lambda: _read_dataset_values(after),
    )
    return diff_values(*value_dfs, _DATASET_KEY)


def diff_values(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change feed between two DataFrames.

    Both must have the `keys` columns and `values`, an array of (field, value_type, value) structs.
    """
    signed_rows = before.withColumn("copies", F.lit(-1)).unionByName(
        after.withColumn("copies", F.lit(1))
    )
    non_null_values = F.sort_array(
        F.filter("values", lambda entry: entry["value"].isNotNull())
    )
    hashed_rows = signed_rows.withColumn("values", non_null_values).withColumn(
        "digest", js.hash_fields(*keys, "values")
    )
    changed_rows = hashed_rows.join(
        stage(_compute_net_counts(hashed_rows, ["digest"]).select("digest")),
        "digest",
        "left_semi",
    )
    return _compute_net_counts(
        changed_rows.select(*keys, "copies", F.inline("values")),
        [*keys, "field", "value_type", "value"],
    )


def _compute_net_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies")).where("copies != 0")


def _value_struct(
    field: Column | str, value_type: Column | str, value: Column
) -> Column:
    struct_fields = {
        "field": F.lit(field),
        "value_type": F.lit(value_type),
        "value": value.cast("string"),
    }
    return F.struct(*(column.alias(name) for name, column in struct_fields.items()))


def _scalar_values(df: DataFrame, *excluded_columns: str) -> Column:
    """Build an array of value structs from the DataFrame's string, long and timestamp columns."""
    type_names = {StringType(): "string", LongType(): "number", TimestampType(): "time"}
    values = []
    for column in df.drop(*excluded_columns).schema:
        if value_type := type_names.get(column.dataType):
            value = (
                _format_utc(column.name) if value_type == "time" else F.col(column.name)
            )
            values.append(_value_struct(column.name, value_type, value))
    return F.array(*values)


def _format_utc(column_name: str) -> Column:
    """Convert a timestamp to UTC using its epoch offset, since DST can make session-local times ambiguous."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(column_name), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def _json_values(map_column: str) -> Column:
    def to_value_struct(entry: Column) -> Column:
        return _value_struct(
            entry["key"], entry["value"]["value_type"], entry["value"]["value"]
        )

    return F.coalesce(
        F.transform(F.map_entries(map_column), to_value_struct), F.array()
    )


def _wide_values() -> Column:
    def to_value_struct(cell: Column) -> Column:
        name = cell["column_name"]
        number = cell["number_value"]
        text_struct = _value_struct(name, "string", cell["text_value"])
        return F.when(number.isNull(), text_struct).otherwise(
            _value_struct(name, "number", number)
        )

    return F.transform(CELLS_COLUMN, to_value_struct)


def _read_trace_values(target: TraceTarget) -> DataFrame:
    spans = target.table(SPANS).sparse()
    annotations = target.table(ANNOTATIONS).sparse()
    span_values = F.concat(
        _scalar_values(spans, *_TRACE_KEY, "pos"),
        _json_values("attributes"),
        _wide_values(),
    )
    spans = spans.withColumn("values", span_values)
    annotations = annotations.withColumn("values", _wide_values())
    return _union_entities({SPANS: spans, ANNOTATIONS: annotations}, _TRACE_KEY)


def _read_dataset_values(target: DatasetTarget) -> DataFrame:
    entity_dfs = {
        EXAMPLES: target.examples().withColumn("values", _json_values("fields"))
    }
    for entity, df in {EXPERIMENTS: target.experiments(), RUNS: target.runs()}.items():
        entity_dfs[entity] = df.withColumn(
            "values", _scalar_values(df, *_DATASET_KEY, "target_id", "pos")
        )
    return _union_entities(entity_dfs, _DATASET_KEY)


def _union_entities(entity_dfs: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    combined, *remaining_dfs = (
        df.withColumn("entity", F.lit(entity)) for entity, df in entity_dfs.items()
    )
    for df in remaining_dfs:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.select(*keys, "values")
