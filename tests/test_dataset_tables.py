"""Tests for exporting and migrating dataset tables with natively typed, missing and extra columns."""

import pytest

from spanlake import cli
from spanlake.operators.dataset_audit import audit_datasets
from spanlake.operators.examples import explode_fields, flatten
from spanlake.plans.dataset_export import export_datasets
from spanlake.queries import migration
from spanlake.sources import dataset_tables
from spanlake.sources.dataset_tables import DatasetTables
from spanlake.sources.tables import SourceTables
from spanlake.sources.target import DatasetTarget
from tests.support.plain_json import load
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_rows,
)
from tests.test_native_columns import SQL_TO_JSON_CASES

NATIVE_TABLE_QUERIES = {
    "datasets": "SELECT 7 AS dataset_id, 0 AS ord, 'typed' AS name, array('a') AS tags",
    "examples": """
        SELECT id AS ord, 7 AS dataset_id, id + 10 AS example_id, 'test' AS split,
               if(id = 0, NULL, struct(struct(id / 2 AS ratio) AS inner, array(id) AS list)) AS input, id > 1 AS output
        FROM range(3)""",
    "experiments": "SELECT 5 AS ord, 7 AS dataset_id, 99 AS listed_id, 'flat' AS name",
    "task_runs": """
        SELECT id AS ord, 7 AS dataset_id, 5 AS experiment_key, id * 100 AS latency_ms,
               struct(string(id + 10) AS dataset_example_id, nullif(id, 0) AS output) AS run
        FROM range(3)""",
}


def export_and_read_datasets(spark, folder, **query_overrides):
    export_datasets(
        *map(spark.sql, (NATIVE_TABLE_QUERIES | query_overrides).values()),
        folder,
        folder,
    )
    return {
        file.stem.rpartition("_")[2]: load(file.read_text())
        for file in (folder / "datasets").iterdir()
    }


def make_source_tables(spark, folder, **query_overrides):
    for name, query in (NATIVE_TABLE_QUERIES | query_overrides).items():
        spark.sql(query).write.parquet(f"{folder}/{name}.parquet")
    make_dataframe(spark, "target_datasets", []).write.parquet(
        f"{folder}/target_datasets.parquet"
    )
    return SourceTables(spark, folder)


def test_extra_columns_of_every_type_are_exported_for_all_tables(spark, tmp_path):
    typed_columns = ", ".join(
        f"{value} AS `Value.{i}`" for i, value in enumerate(SQL_TO_JSON_CASES)
    )
    files = export_and_read_datasets(
        spark,
        tmp_path,
        **{
            name: f"SELECT *, {typed_columns} FROM ({query})"
            for name, query in NATIVE_TABLE_QUERIES.items()
        },
    )
    extra_fields = {
        f"Value.{i}": load(text) for i, text in enumerate(SQL_TO_JSON_CASES.values())
    }
    (dataset,), (experiment,) = files["datasets"], files["experiments"]
    assert (
        dataset
        == {
            "id": "7",
            "name": "typed",
            "description": None,
            "created_at": None,
            "tags": ["a"],
        }
        | extra_fields
    )
    assert (
        files["examples"][0]
        == {"id": "10", "input": None, "output": False, "split": "test"} | extra_fields
    )
    assert (
        experiment.pop("task_runs")[1]
        == load('{"dataset_example_id":"11","output":1,"latency_ms":100}')
        | extra_fields
    )
    assert experiment == {"id": "99", "name": "flat"} | extra_fields


def test_name_collisions_do_not_overwrite_keys_or_drop_columns(spark, tmp_path):
    names = [
        "id",
        "path",
        "text",
        "further",
        "further_0",
        "Dataset_ID",
        "own",
        "own",
        "example_id",
        "example_id",
    ]
    columns = ", ".join(f"'v{i}' AS `{name}`" for i, name in enumerate(names))
    timestamp_column = "TIMESTAMP_NTZ'2024-03-10 02:30:01.000009' AS updated_at"
    examples_query = f"SELECT 0 AS ord, 7 AS dataset_id, {timestamp_column}, {columns}"
    experiments_query = (
        f"SELECT *, 'own' AS task_runs FROM ({NATIVE_TABLE_QUERIES['experiments']})"
    )
    files = export_and_read_datasets(
        spark, tmp_path, examples=examples_query, experiments=experiments_query
    )
    keys = [
        "attributes.id",
        *names[1:7],
        "attributes.own",
        "id",
        "attributes.example_id",
    ]
    values = {key: f"v{i}" for i, key in enumerate(keys)}
    assert files["examples"] == [values | {"updated_at": "2024-03-10T02:30:01.000009Z"}]
    assert [
        (len(record["task_runs"]), record["attributes.task_runs"])
        for record in files["experiments"]
    ] == [(3, "own")]


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        (" { } ", '{"k":"x","attributes.k":null}'),
        ('{"n": 1.50}', '{"n": 1.50,"k":"x","attributes.k":null}'),
        ('{"k":1}', '{"k":1,"attributes.attributes.k":"x","attributes.k":null}'),
        (
            '{"k":1,"attributes.k":2}',
            '{"k":1,"attributes.k":2,"attributes.attributes.k":"x","attributes.attributes.attributes.k":null}',
        ),
        ("[1]", "[1]"),
        ('{"cut', '{"cut'),
        (None, None),
    ],
)
def test_extra_columns_are_merged_only_into_json_objects(spark, run, expected):
    runs_df = make_dataframe(spark, "task_runs", [{"run": run}]).selectExpr(
        "*", "'x' AS k", "int(NULL) AS `attributes.k`"
    )
    assert dataset_tables.conform_task_runs(runs_df).first().run == expected


def test_null_detail_struct_is_treated_as_failed_fetch(spark):
    experiments_df = spark.sql(
        "SELECT id AS ord, 'd' AS dataset_id, if(id = 0, NULL, struct(id)) AS detail FROM range(2)"
    )
    assert collect_rows(
        dataset_tables.conform_experiments(experiments_df).select("detail")
    ) == [(None,), ('{"id":1}',)]


def test_tables_matching_declared_schema_skip_json_conversion(spark, tables):
    source = SourceTables(spark, tables.folder)
    for name, df in DatasetTables.read(source).declared()._asdict().items():
        assert_same_rows(df.select(source[name].columns), source[name])
        assert "_json" not in get_physical_plan(df).partition("FileScan")[0]


def test_native_tables_migrate_intact_and_audit_detects_dropped_column(spark, tmp_path):
    audit_df = migration.audit_dataset_migration(
        spark, make_source_tables(spark, tmp_path / "source").folder, tmp_path
    )
    expected_outcomes = [
        ("example", "intact", 3),
        ("experiment", "intact", 1),
        ("run", "intact", 2),
        ("run", "rejected", 1),
    ]
    assert_same_rows(audit_df.drop("dataset_id"), expected_outcomes)

    target = DatasetTarget(spark, tmp_path / "target")
    columns = ("example_id", "field", "value_type", "value")
    native_df = flatten(spark.sql(NATIVE_TABLE_QUERIES["examples"])).selectExpr(
        "string(example_id)", "fields"
    )
    assert_same_rows(
        explode_fields(target.examples()).select(*columns),
        explode_fields(native_df).select(*columns),
    )
    expected_runs = [
        ("11", "1", '{"latency_ms":100}'),
        ("12", "2", '{"latency_ms":200}'),
    ]
    assert_same_rows(
        target.runs().select("example_id", "output", "extras"), expected_runs
    )

    wider_source = make_source_tables(
        spark,
        tmp_path / "wider",
        task_runs=f"SELECT *, 1 AS cost FROM ({NATIVE_TABLE_QUERIES['task_runs']})",
    )
    assert_same_rows(
        audit_datasets(wider_source, target).where("fate = 'differs'"),
        [("7", "run", "differs", 2)],
    )
    assert (
        cli.main(
            [
                "tabulate",
                "--source",
                f"{tmp_path}/source",
                "--output",
                f"{tmp_path}/typed",
            ]
        )
        == 0
    )
