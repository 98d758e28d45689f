"""Tests for writing datasets and projects as typed tables."""

import json
from datetime import UTC, datetime

import pytest

from spanlake import cli
from spanlake.operators.examples import flatten
from spanlake.sources.typed_tables import TypedDatasets, TypedProjects
from tests.support.records import make_feedback_record, span
from tests.support.tables import assert_same_rows, make_dataframe, write_archive

EDGE_CASE_FIELDS = {
    "Key": 1,
    "key": "007",
    "key~1": True,
    "ord": 0.5,
    "": [1],
    "a.`b`": None,
}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    inputs = [
        ("odd", EDGE_CASE_FIELDS),
        ("odd", {}),
        ("a/b", {"Key": "text"}),
        ("bare", {}),
    ]
    inputs += [("wide", {f"f{i}": i for i in range(1200)})]
    inputs += [
        ("large", {"n": i, "rare": 2**63} if i == 7 else {"n": i}) for i in range(2000)
    ]
    examples_df = make_dataframe(
        spark,
        "examples",
        [{"dataset_id": name, "input": json.dumps(value)} for name, value in inputs],
    )
    tables = TypedDatasets(spark, tmp_path_factory.mktemp("typed"))
    tables.write(flatten(examples_df), file_bytes=40_000)
    return tables


def test_each_field_gets_typed_column_with_original_name_in_metadata(written):
    df = written.table("odd")
    assert [
        (column.name, column.metadata.get("field"), column.dataType.simpleString())
        for column in df.schema
    ] == [
        ("ord", None, "bigint"),
        ("~1", "", "string"),
        ("Key~2", "Key", "bigint"),
        ("a.`b`", "a.`b`", "string"),
        ("key~3", "key", "string"),
        ("key~1", "key~1", "boolean"),
        ("ord~1", "ord", "double"),
    ]
    assert_same_rows(df, [(0, "[1]", 1, None, "007", True, 0.5), (1, *[None] * 6)])


def test_dataset_schemas_are_independent(written):
    assert written.table("a/b").dtypes == [("ord", "bigint"), ("Key", "string")]
    assert_same_rows(written.table("bare"), [(3,)])
    assert len(written.table("wide").columns) == 1201


def test_large_dataset_is_split_into_files_with_same_schema(written):
    assert written.manifest().where("dataset_id = 'large'").count() == 3
    expected = [(i, 2.0**63 if i == 7 else None) for i in range(2000)]
    assert_same_rows(written.table("large").drop("ord"), expected)


@pytest.fixture(scope="module")
def projects(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("projects")
    span_fields = {
        "Name": 1,
        "pos": True,
        "never": None,
        "start_time": "1970-01-01T00:00:01",
        "eval.a.`b`.score": 9,
    }
    files = {
        "projects/p/traces.json": [
            span("a", **span_fields),
            span("b", **span_fields | {"start_time": "soon"}),
            span(None),
        ],
        "projects/p/evaluations.json": [
            make_feedback_record("a", "A.`b`", "LLM", score=1),
            make_feedback_record("gone", "n", "LLM", "x"),
        ],
        "projects/q/traces.json": [
            span(7, status_code="OK", **{"eval.a.`b`.score": "text"})
        ]
        * 2,
        "projects/q/annotations.json": [
            make_feedback_record("7", "n", "HUMAN", "007", explanation="why")
        ],
        "projects/skipped/traces.json": [{"name": "lacks its ids"}],
    }
    write_archive(base_dir / "archive", files)
    assert (
        cli.main(
            [
                "tabulate-projects",
                f"--archive={base_dir / 'archive'}",
                f"--output={base_dir / 'typed'}",
            ]
        )
        == 0
    )
    return TypedProjects(spark, base_dir / "typed")


def test_project_schema_has_own_span_fields_and_populated_feedback_fields(projects):
    df = projects.table("p")
    assert [
        (column.name, column.metadata.get("field"), column.dataType.simpleString())
        for column in df.schema
    ] == [
        ("pos", None, "bigint"),
        ("Name~1", "Name", "bigint"),
        ("context.span_id", "context.span_id", "string"),
        ("context.trace_id", "context.trace_id", "string"),
        ("eval.a.`b`.score", "eval.a.`b`.score", "double"),
        ("name~2", "name", "string"),
        ("never", "never", "string"),
        ("pos~1", "pos", "boolean"),
        ("start_time", "start_time", "timestamp"),
        ("status", "status", "string"),
    ]
    expected_start_time = datetime(1970, 1, 1, second=1, tzinfo=UTC)
    assert_same_rows(
        df.select("pos", "start_time"), [(0, expected_start_time), (1, None), (2, None)]
    )
    assert_same_rows(
        projects.table("q").select("`context.span_id`", "status"), [(7, "OK")] * 2
    )


def test_reads_feedback_of_all_projects_as_one_wide_table(projects):
    wide_df = projects.feedback()
    assert wide_df.columns == [
        "project",
        "pos",
        "annotation.n.label",
        "annotation.notes",
        "eval.a.`b`.score",
    ]
    project_p_rows = [
        ("p", pos, None, None, score) for pos, score in enumerate([1.0, 9.0, None])
    ]
    assert_same_rows(
        wide_df,
        [*project_p_rows, ("q", 0, "007", "why", None), ("q", 1, "007", "why", None)],
    )


def test_small_cells_with_long_names_are_partitioned_by_in_memory_size(spark, tmp_path):
    cells_df = spark.range(200_000).selectExpr(
        "repeat('p', 100) AS project",
        "id div 10 AS pos",
        "repeat('f', 200) || id % 10 AS field",
        "'number' AS value_type",
        "string(id) AS value",
        "string(NULL) AS fixed_type",
    )
    tables = TypedProjects(spark, tmp_path)
    tables.write(cells_df)
    assert max(file.rows for file in tables.manifest().collect()) < 5000
    match_count_expr = (
        "count_if(bigint_value = 10 * pos + bigint(right(column_name, 1)))"
    )
    assert_same_rows(
        tables.cells().selectExpr(
            "count(*)", "count(DISTINCT bigint_value)", match_count_expr
        ),
        [(200_000,) * 3],
    )
