"""Flatten dataset examples, infer their flattened schemas and detect field name collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spanlake.functions import examples as flattening
from spanlake.functions import json_values as js
from spanlake.functions.native_values import Member


def _writes() -> Column:
    sections = {name: js.parse(F.col(name)) for name in flattening.SECTIONS}
    return flattening.field_writes(F.col("example_id"), sections)


def flatten(examples_df: DataFrame, strings_are_json: bool = True) -> DataFrame:
    """Return one row per example with its flattened `fields`. Does not require a shuffle.

    Section columns are optional and may have any type. String columns are parsed as JSON unless
    `strings_are_json` is False.
    """
    section_fields = (
        examples_df.schema[name]
        for name in flattening.SECTIONS
        if name in examples_df.columns
    )
    sections = [
        Member(field.name, F.col(field.name), field.dataType)
        for field in section_fields
    ]
    json_sections = tuple(
        name
        for name, _, data_type in sections
        if strings_are_json and isinstance(data_type, StringType)
    )
    if json_sections == flattening.SECTIONS:
        fields = flattening.flat_fields(_writes())
    else:
        fields = flattening.native_fields(
            F.col("example_id").cast("string"), sections, json_sections
        )
    return examples_df.select("ord", "dataset_id", "example_id", fields.alias("fields"))


def explode_fields(flattened_df: DataFrame) -> DataFrame:
    """Explode flattened examples into one row per field. An example with no fields yields one row with null field columns."""
    exploded_df = flattened_df.select(
        "*", F.explode_outer("fields").alias("field", "cell")
    )
    return exploded_df.select("*", "cell.*").drop("fields", "cell")


def infer_column_types(cells_df: DataFrame, *keys: str) -> DataFrame:
    """Infer each field's `column_type` from the output of `explode_fields`.

    The type is boolean, bigint or double if all non-null values match that type, and string otherwise.
    A `fixed_type` on any cell overrides the inferred type and sets `is_fixed`.
    """

    def all_values_match(condition: str) -> str:
        return f"bool_and({condition}) FILTER (WHERE value IS NOT NULL)"

    is_boolean = "value_type = 'boolean'"
    is_number = "value_type = 'number'"
    is_integer = f"{is_number} AND value NOT RLIKE '[.eE]' AND try_cast(value AS bigint) IS NOT NULL"
    column_type = f"""CASE WHEN {all_values_match(is_boolean)} THEN 'boolean' WHEN {all_values_match(is_integer)} THEN 'bigint'
                           WHEN {all_values_match(is_number)} THEN 'double' ELSE 'string' END"""
    return (
        cells_df.where("field IS NOT NULL")
        .groupBy(*keys, "field")
        .agg(
            F.expr(f"coalesce(max(fixed_type), {column_type}) AS column_type"),
            F.expr("count(fixed_type) > 0 AS is_fixed"),
        )
    )


def profile_types(values_df: DataFrame, *keys: str) -> DataFrame:
    """Profile the JSON `node` column per key: total count (`present`), non-null count (`filled`) and `value_types`."""
    type_counts_df = values_df.groupBy(
        *keys, js.type_of(F.col("node")).alias("type")
    ).count()
    return type_counts_df.groupBy(*keys).agg(
        F.expr("sum(count) AS present"),
        F.expr("sum(if(type = 'null', 0, count)) AS filled"),
        F.expr(
            "nullif(array_join(sort_array(collect_list(nullif(type, 'null'))), ','), '') AS value_types"
        ),
    )


def infer_flattened_schemas(examples_df: DataFrame) -> DataFrame:
    """Return each dataset's flattened columns and their types, flagging names that differ only in case."""
    values_df = examples_df.select(
        "dataset_id", F.inline(flattening.last_write_per_field(_writes()))
    )
    case_variant_count = F.count("*").over(
        Window.partitionBy("dataset_id", F.lower("field"))
    )
    return profile_types(values_df, "dataset_id", "field").withColumn(
        "case_clash", case_variant_count > 1
    )


def find_flatten_collisions(examples_df: DataFrame) -> DataFrame:
    """Find fields written more than once within an example, with the retained and overwritten source paths."""
    writes_df = examples_df.select(
        "ord", "dataset_id", F.inline(flattening.colliding_writes(_writes()))
    )
    paths_df = writes_df.groupBy("ord", "dataset_id", "field").agg(
        F.count("*").alias("writes"),
        F.expr("sort_array(collect_list(struct(seq, path))).path AS paths"),
    )
    return paths_df.selectExpr(
        "* EXCEPT (paths)",
        "element_at(paths, -1) AS kept_path",
        "slice(paths, 1, size(paths) - 1) AS lost_paths",
    )
