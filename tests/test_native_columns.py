"""Test exporting arbitrary schemas and flattening nested sections with native Spark column types."""

import pytest
from pyspark.sql import functions as F

from spanlake.functions.native_values import to_json_text
from spanlake.operators.examples import explode_fields, flatten
from spanlake.plans.trace_export import export_traces
from tests.support import brute_force
from tests.support.plain_json import load
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_rows,
)

# Maps a SQL expression of each data type to its expected JSON representation.
SQL_TO_JSON_CASES = {
    "true": "true",
    "7Y": "7",
    "1.50": "1.50",
    "0.1F": "0.1",
    "double('NaN')": "null",
    "'é\"'": '"é\\""',
    "X'00ff'": '"AP8="',
    "NULL": "null",
    "DATE'1970-01-02'": "86400000",
    "timestamp_micros(-1)": "-1",
    "TIMESTAMP_NTZ'2024-03-10 02:30:01.9999'": "1710037801999",
    "array(double('-inf'), 2D, NULL)": "[null,2.0,null]",
    "array(named_struct('a.`b', timestamp_millis(5), 'K', 1, 'k', NULL), NULL)": '[{"a.`b":5,"K":1,"k":null},null]',
    "array(map(DATE'2024-01-01', array(timestamp_millis(6))))": '[{"2024-01-01":[6]}]',
}


def export_and_read_project(spark, folder, span_columns, feedback_columns):
    tables = (
        spark.sql(f"SELECT 'p' AS project, id AS ord, {columns} FROM range(3)")
        for columns in (span_columns, feedback_columns)
    )
    report = export_traces(
        make_dataframe(spark, "projects", [{}]), *tables, folder, folder
    ).first()
    return report, {
        file.stem: load(file.read_text()) for file in (folder / "projects/p").iterdir()
    }


def test_export_supports_all_types_and_resolves_trace_column_by_name(spark, tmp_path):
    typed_columns = ", ".join(
        f"{value} AS `Value {i}`" for i, value in enumerate(SQL_TO_JSON_CASES)
    )
    span_columns = f"7 AS span_id, nullif(id, 0) AS `Origin.Trace_ID`, 'x' AS other_trace_id, {typed_columns}"
    report, files = export_and_read_project(
        spark, tmp_path, span_columns, f"'7' AS `context.span_id`, {typed_columns}"
    )
    expected = {"context.span_id": "7"} | {
        f"Value {i}": load(text) for i, text in enumerate(SQL_TO_JSON_CASES.values())
    }
    assert files["evaluations"] == [expected] * 3
    assert files["traces"][0] == expected | {
        "Origin.Trace_ID": None,
        "other_trace_id": "x",
    }
    assert tuple(report) == ("p", "exported", 3, 2, 3, 0)


def test_export_preserves_columns_with_colliding_names(spark, tmp_path):
    names = [
        "span_id",
        "context.span_id",
        "name",
        "Name",
        "path",
        "text",
        "_hash",
        "status",
        "unparsed",
        "own",
        "own",
    ]
    columns = ", ".join(f"'v{i}' AS `{name}`" for i, name in enumerate(names))
    report, files = export_and_read_project(
        spark,
        tmp_path,
        f"{columns}, named_struct('own', 'v11') AS attributes",
        "'x' AS label",
    )
    expected_keys = [
        "context.span_id",
        "attributes.context.span_id",
        *names[2:8],
        "attributes.unparsed",
        "own",
    ]
    expected_keys += ["attributes.own", "attributes.attributes.own"]
    assert files == {
        "traces": [{key: f"v{i}" for i, key in enumerate(expected_keys)}] * 3
    }
    assert report.trace_count == 0


def test_prefixed_attributes_do_not_collide_with_each_other(spark, tmp_path):
    attributes = "named_struct('name', 'v2', 'attributes.name', 'v3') AS attributes"
    _, files = export_and_read_project(
        spark,
        tmp_path,
        f"'v0' AS name, 'v1' AS `attributes.name`, {attributes}",
        "'x' AS label",
    )
    assert files["traces"][0] == {
        "attributes." * count + "name": f"v{count}" for count in range(4)
    }


def test_all_types_flatten_to_the_same_cell_as_their_json(spark):
    fields = ", ".join(f"{value} AS v{i}" for i, value in enumerate(SQL_TO_JSON_CASES))
    examples_df = spark.sql(
        f"SELECT 0 AS ord, 'd' AS dataset_id, '' AS example_id, struct({fields}) AS input"
    )
    expected = [
        (f"v{i}", *brute_force.to_typed_cell(load(text)).values())
        for i, text in enumerate(SQL_TO_JSON_CASES.values())
    ]
    assert_same_rows(
        explode_fields(flatten(examples_df)).select("field", "value_type", "value"),
        expected,
    )


@pytest.fixture(scope="module")
def nested(spark):
    """Return nested examples where `ord` is a bitmask selecting which fields are null."""

    def null_if_bit_set(bit, value):
        return f"if(getbit(id, {bit}) = 1, NULL, {value})"

    inner_struct = null_if_bit_set(
        0,
        f"named_struct('k', {null_if_bit_set(1, 'id')}, 'K', 'upper', 'created_at', struct('skipped' AS k))",
    )
    outer_struct = f"named_struct('k', 0.5D, 'inner', {inner_struct}, 'list', array({inner_struct}), 'empty', struct())"
    struct_map = null_if_bit_set(
        2,
        f"map('x', {null_if_bit_set(3, 'struct(2 AS k, 3 AS deep)')}, 'updated_at', struct(4 AS k, 5 AS deep))",
    )
    return spark.range(128).selectExpr(
        "id AS ord",
        "'d' AS dataset_id",
        "'own' AS example_id",
        f"{null_if_bit_set(4, outer_struct)} AS input",
        f"{null_if_bit_set(5, f'struct({struct_map} AS keyed)')} AS output",
        f"""{null_if_bit_set(6, "named_struct('id', '{}', 'a.b', true)")} AS metadata""",
    )


def test_structs_flatten_like_json_without_parsing_or_shuffling(nested):
    sections = brute_force.SECTIONS
    json_df = nested.withColumns(
        {
            name: to_json_text(F.col(name), nested.schema[name].dataType)
            for name in sections
        }
    )
    json_df = json_df.fillna("null")
    expected = [
        (row.ord, "d", "own", field, *brute_force.to_typed_cell(value).values())
        for row in json_df.collect()
        for field, value in brute_force.flat(brute_force.example_record(row)).items()
    ]
    mixed_df = nested.drop("output").join(json_df.select("ord", "output"), "ord")
    for df in (nested, json_df, mixed_df):
        assert_same_rows(explode_fields(flatten(df)), expected)
    assert "from_json" not in get_physical_plan(
        flatten(nested)
    ) and "Exchange" not in get_physical_plan(flatten(nested))


def test_flattens_string_variant_and_deeply_nested_struct_sections(spark):
    deep_struct = F.lit(1)
    for _ in range(60):
        deep_struct = F.struct(deep_struct.alias("leaf"))
    variant_column = """parse_json('{"a": {"b": [1]}}') AS metadata"""
    examples_df = spark.sql(
        f"""SELECT 0 AS ord, 'd' AS dataset_id, 7 AS example_id, '{{"k": 1}}' AS output, {variant_column}"""
    )
    fields_df = explode_fields(
        flatten(examples_df.withColumn("input", deep_struct), strings_are_json=False)
    ).select("field", "value")
    assert dict(collect_rows(fields_df)) == {
        "id": "7",
        "leaf": "1",
        "output": '{"k": 1}',
        "b": "[1]",
    }
