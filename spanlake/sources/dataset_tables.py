"""Conform the four tables of the dataset pipeline to their declared schemas.

Every table requires `ord` and `dataset_id`, and runs also require `experiment_key`. Other columns in `spanlake.schemas`
are optional and default to null. IDs of any type are cast to string. A column declared as a JSON string may instead be
natively typed, in which case it is serialized as described in `spanlake.functions.native_values`.

Every extra (undeclared) column becomes a key in its row's record, even when null. It never overwrites an existing key
or one reserved by the archive format: on collision, it is prefixed with `attributes.` until it is unique.

This takes a single projection per table, and a table that already matches its schema passes through unchanged.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from spanlake.core.concurrency import run_concurrently
from spanlake.functions import json_values as js
from spanlake.functions.binding import let
from spanlake.functions.examples import SECTIONS
from spanlake.functions.native_values import to_json_compatible
from spanlake.schemas import TABLE_SCHEMAS
from spanlake.sources.archive_records import EXTRA_FIELDS, RUNS_KEY
from spanlake.sources.source_records import ATTRIBUTE_PREFIX, resolve_key_collision
from spanlake.sources.tables import SourceTables


class DatasetTables(NamedTuple):
    datasets: DataFrame
    examples: DataFrame
    experiments: DataFrame
    task_runs: DataFrame

    @classmethod
    def read(cls, source: SourceTables, spread: Sequence[str] = ()) -> Self:
        """Read the tables with all their columns. Tables named in `spread` are partitioned for expensive per-row work."""
        readers = (
            partial(source.spread, whole=True) if name in spread else source.whole
            for name in cls._fields
        )
        return cls(*run_concurrently(source.spark, *map(partial, readers, cls._fields)))

    def declared(self) -> Self:
        return self._make(
            conform(df)
            for conform, df in zip(
                (
                    conform_datasets,
                    conform_examples,
                    conform_experiments,
                    conform_task_runs,
                ),
                self,
            )
        )


def conform_datasets(datasets: DataFrame) -> DataFrame:
    """Select the declared columns and serialize any extra columns as JSON object members in `EXTRA_FIELDS`."""
    renamed_df, declared, extras = _split_declared_and_extra(
        datasets, "datasets", reserved=["id"]
    )
    return _select_aliased(
        renamed_df, declared | {EXTRA_FIELDS: _render_json_members(extras)}
    )


def conform_examples(examples: DataFrame) -> DataFrame:
    """Conform examples like `conform_datasets`. A null natively typed section becomes JSON null, as in flattening."""
    renamed_df, declared, extras = _split_declared_and_extra(
        examples, "examples", SECTIONS, reserved=["id"]
    )
    return _select_aliased(
        renamed_df, declared | {EXTRA_FIELDS: _render_json_members(extras)}
    )


def conform_experiments(experiments: DataFrame) -> DataFrame:
    """Select the declared columns and merge extra columns into `detail`, creating it if it is missing."""
    return _merge_extras_into_record(
        experiments, "experiments", "detail", reserved=[RUNS_KEY]
    )


def conform_task_runs(task_runs: DataFrame) -> DataFrame:
    """Select the declared columns and merge extra columns into `run`, so flat tables with one column per key work too."""
    return _merge_extras_into_record(task_runs, "task_runs", "run")


def _merge_extras_into_record(
    df: DataFrame, table_name: str, record_column: str, reserved: Sequence[str] = ()
) -> DataFrame:
    """Merge extra columns into the JSON `record_column`, leaving null, malformed and non-object records unchanged."""
    renamed_df, declared, extras = _split_declared_and_extra(
        df, table_name, [record_column], reserved
    )
    if record_column not in renamed_df.columns:
        return _select_aliased(
            renamed_df,
            declared
            | {
                record_column: js.build_object_json(
                    F.array(_render_json_members(extras))
                )
            },
        )
    is_string = isinstance(renamed_df.schema[record_column].dataType, StringType)
    record_json = (
        declared[record_column]
        if is_string
        else F.when(F.isnotnull(record_column), declared[record_column])
    )
    return _select_aliased(
        renamed_df,
        declared
        | {
            record_column: (
                let(record_json, partial(_extend_json_object, extras))
                if extras
                else record_json
            )
        },
    )


def _split_declared_and_extra(
    df: DataFrame,
    table_name: str,
    json_columns: Sequence[str] = (),
    reserved: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, Column], dict[str, Column]]:
    """Return `df` with collision-free column names, the declared column expressions, and the JSON for each extra key."""
    schema = DataType.fromDDL(TABLE_SCHEMAS[table_name])
    unmatched_names = {name: name for name in schema.names}
    renamed_df = df.toDF(
        *(
            unmatched_names.pop(name, f"further_{index}")
            for index, name in enumerate(df.columns)
        )
    )
    declared = {field.name: F.lit(None).cast(field.dataType) for field in schema}
    extras = {}
    for key, field in zip(df.columns, renamed_df.schema):
        value = F.col(field.name)
        if field.name not in declared:
            while key in extras or key in declared or key in reserved:
                key = ATTRIBUTE_PREFIX + key
            extras[key] = js.serialize_value(to_json_compatible(value, field.dataType))
        elif key in json_columns and not isinstance(field.dataType, StringType):
            declared[key] = js.serialize_value(
                to_json_compatible(value, field.dataType)
            )
        else:
            declared[key] = _cast_to_declared_type(field, schema[key].dataType)
    return renamed_df, declared, extras


def _cast_to_declared_type(field: StructField, target_type: DataType) -> Column:
    """Cast a column to its declared type. For timestamps, treat TIMESTAMP_NTZ as UTC and leave other types unchanged."""
    value = F.col(field.name)
    if not isinstance(target_type, TimestampType):
        return value.cast(target_type)
    is_ntz = isinstance(field.dataType, TimestampNTZType)
    return (
        F.concat(value.cast("string"), F.lit("Z")).cast(target_type)
        if is_ntz
        else value
    )


def _select_aliased(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.select(*(value.alias(name) for name, value in columns.items()))


def _render_json_members(
    further: Mapping[str, Column], keys: Column | None = None
) -> Column:
    """Serialize extra fields as a JSON object body without braces, or null if empty. `keys` overrides their names."""
    if not further:
        return F.lit(None).cast("string")
    keys = F.lit(list(further)) if keys is None else keys
    return F.array_join(
        F.zip_with(keys, F.array(*further.values()), js.serialize_member), ","
    )


def _extend_json_object(further: Mapping[str, Column], text: Column) -> Column:
    extra_keys = F.lit(list(further))

    def merge_extras(existing_keys: Column) -> Column:
        def append_unique_key(acc: Column, key: Column) -> Column:
            prefixed_key = resolve_key_collision(
                key, F.concat(existing_keys, extra_keys, acc)
            )
            return F.array_append(
                acc,
                F.when(F.array_contains(existing_keys, key), prefixed_key).otherwise(
                    key
                ),
            )

        resolved_keys = F.aggregate(
            extra_keys, F.array().cast("array<string>"), append_unique_key
        )
        merged_json = js.build_object_json(
            F.array(js.object_body(text), _render_json_members(further, resolved_keys))
        )
        return F.when(existing_keys.isNull(), text).otherwise(merged_json)

    return let(F.map_keys(js.parse_object(text)), merge_extras)
