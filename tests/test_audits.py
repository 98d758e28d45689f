"""Tests that post-migration audits detect missing or modified data, using synthetic corruption."""

import json
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spanlake import cli
from spanlake.operators.dataset_audit import audit_datasets
from spanlake.operators.examples import explode_fields
from spanlake.queries import migration
from spanlake.sources.tables import SourceTables
from spanlake.sources.target import DatasetTarget
from spanlake.sources.wide_table import WideTable
from tests.support.tables import assert_same_rows, write_tables

LONG_KEY = "k" * 60_000


def rewrite_table_rows(table_dir, get_updates):
    """Rewrite a target table's files. `get_updates` returns a row's new column values, or None to drop the row."""
    for file in table_dir.rglob("*.parquet"):
        arrow_table = pq.ParquetFile(file).read()
        rows = [
            row | get_updates(row)
            for row in arrow_table.to_pylist()
            if get_updates(row) is not None
        ]
        pq.write_table(pa.Table.from_pylist(rows, arrow_table.schema), file)
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def migrated(spark, tmp_path_factory):
    """Migrate and audit a dataset with a deeply nested example and a very long key, and return the base directory."""
    folder = tmp_path_factory.mktemp("audit")
    inputs = [
        '{"top":1,"b":' + '{"k":' * 2000 + "1.50" + "}" * 2001,
        json.dumps({LONG_KEY: "é"}),
        "1",
        "2",
    ]
    runs = [
        "cut off",
        "{}",
        *(json.dumps({"dataset_example_id": "e0", "output": text}) for text in "ab"),
    ]
    write_tables(
        folder / "source",
        datasets=[{"dataset_id": "d"}],
        examples=[
            {"dataset_id": "d", "example_id": f"e{i}", "input": text}
            for i, text in enumerate(inputs)
        ],
        experiments=[
            {
                "dataset_id": "d",
                "listed_id": "x",
                "detail": json.dumps({"name": "base", LONG_KEY: 1}),
            }
        ],
        task_runs=[
            {"dataset_id": "d", "experiment_key": 0, "run": run} for run in runs
        ],
    )
    audit_df = migration.audit_dataset_migration(spark, folder / "source", folder).drop(
        "dataset_id"
    )
    expected = [
        ("example", "intact", 4),
        ("experiment", "intact", 1),
        ("run", "intact", 2),
        ("run", "rejected", 2),
    ]
    assert_same_rows(audit_df, expected)
    return folder


def test_deeply_nested_examples_and_long_keys_are_flattened_and_migrated(
    spark, migrated
):
    fields_df = explode_fields(
        DatasetTarget(spark, migrated / "target").examples()
    ).where("pos < 2 AND field != 'id'")
    assert_same_rows(
        fields_df.select("pos", "field", "value"),
        [(0, "top", "1"), (0, "k", "1.50"), (1, LONG_KEY, "é")],
    )


def test_audit_detects_missing_modified_and_reordered_rows(spark, migrated, tmp_path):
    target_dir = shutil.copytree(migrated / "target", tmp_path / "target")
    rewrite_table_rows(
        target_dir / "examples",
        lambda row: [None, {}, {"pos": 3}, {"pos": 2}][row["pos"]],
    )
    rewrite_table_rows(target_dir / "runs", lambda row: {"output": "a"})
    audit_df = audit_datasets(
        SourceTables(spark, migrated / "source"), DatasetTarget(spark, target_dir)
    )
    assert_same_rows(
        audit_df.where("fate = 'differs'").select("entity", "source_rows"),
        [("example", 3), ("run", 1)],
    )
    assert (
        cli.main(["audit", f"--source={migrated / 'source'}", f"--target={target_dir}"])
        == 1
    )


def test_verification_reads_only_compared_columns(spark, tmp_path, monkeypatch):
    original_sparse = WideTable.sparse
    columns_read = set()

    def spy_sparse(table, *columns):
        columns_read.update(columns)
        return original_sparse(table, *columns)

    attributes = (
        '{"name": 1, "attributes.name": 2, "attributes.names": 3, "seen_at": 4}'
    )
    write_tables(
        tmp_path / "source",
        projects=[{"project": "p"}],
        spans=[{"project": "p", "attributes": attributes}],
    )
    monkeypatch.setattr(WideTable, "sparse", spy_sparse)
    assert_same_rows(
        migration.verify_migration(spark, tmp_path / "source").select("verdict"),
        [("intact",)],
    )
    assert "attributes" in columns_read and not columns_read & {"pos", "times"}
