"""Tests for dataset refresh and restore, checked against a clean import of the same archive."""

import json
import shutil
from types import SimpleNamespace

import pytest

from spanlake import cli
from spanlake.core.listing import list_files
from spanlake.plans.dataset_import import import_datasets
from spanlake.plans.dataset_refresh import refresh_datasets, restore_datasets
from spanlake.sources import manifest
from spanlake.sources.archive import FolderArchive
from spanlake.sources.commit_log import CommitLog
from spanlake.sources.target import EXAMPLES, DatasetTarget
from tests.support.records import to_non_null_dicts
from tests.support.rivals import inject_concurrent_job
from tests.support.tables import assert_same_rows, write_archive

TASK_RUN = {"dataset_example_id": "e", "output": "x"}
COMMON_DATASET_IDS = ("same", "edited", "tried", "emptied", "overtaken", "foreign")


def make_dataset_files(names_by_id, **examples):
    """Build the files of a flat archive. Each dataset gets one example unless overridden in `examples`."""
    files = {
        f"datasets/dataset_{key}_examples.json": examples.get(
            key, [{"id": "e", "input": key}]
        )
        for key in names_by_id
    }
    return files | {
        "datasets/datasets.json": [
            {"id": key, "name": name} for key, name in names_by_id.items()
        ]
    }


OLD_ARCHIVE = make_dataset_files(
    dict.fromkeys([*COMMON_DATASET_IDS, "gone"]) | {"renamed": "old name"}
)
OLD_ARCHIVE["datasets/dataset_same_experiments.json"] = [{"task_runs": [TASK_RUN]}]
NEW_ARCHIVE = OLD_ARCHIVE | make_dataset_files(
    {"first": "overtaken"}
    | dict.fromkeys([*COMMON_DATASET_IDS, "added"])
    | {"renamed": "new name"},
    edited=[{"id": "e", "input": 1}, {"id": "f"}],
    emptied=[],
)
NEW_ARCHIVE["datasets/dataset_tried_experiments.json"] = [
    {"name": "late", "task_runs": [TASK_RUN, TASK_RUN]}
]


def run(job, target, folder, files, missing_path=None):
    entries_df = list_files(target.spark, write_archive(folder, files))
    entries_df = (
        entries_df.union(target.spark.sql(f"SELECT '{missing_path}', 10L"))
        if missing_path
        else entries_df
    )
    with FolderArchive(target.spark, folder, entries=entries_df) as archive:
        return job(archive, target, folder.parent)


def register(target, name):
    """Register an externally owned dataset in the target catalog."""
    target.publish(
        target.spark.sql(f"SELECT '{name}' AS name, 'theirs' AS target_id"),
        target.next_version(),
    )
    return target


def contents(target):
    tables = (
        target.catalogue().drop("created_at"),
        target.examples(),
        target.experiments(),
        target.runs(),
    )
    return [sorted(map(str, to_non_null_dicts(table))) for table in tables]


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Build a target with an external dataset at version 0, the old archive at version 1 and the new at version 2."""
    folder = tmp_path_factory.mktemp("refreshed")
    parsed_paths = set()
    original_scan = FolderArchive.scan
    target = register(DatasetTarget(spark, folder / "target"), "foreign")
    run(import_datasets, target, folder / "older", OLD_ARCHIVE)

    def spy_scan(archive, files, **options):
        parsed_paths.update(row.path for row in files.collect())
        return original_scan(archive, files, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FolderArchive, "scan", spy_scan)
        report_df = run(refresh_datasets, target, folder / "archive", NEW_ARCHIVE)
    return SimpleNamespace(
        folder=folder, target=target, report=report_df, parsed=parsed_paths
    )


@pytest.fixture
def target(spark, refreshed, tmp_path):
    """Return a copy of the refreshed target that a test can safely modify."""
    return DatasetTarget(
        spark, shutil.copytree(refreshed.folder / "target", tmp_path / "target")
    )


def test_refresh_matches_clean_import(spark, refreshed, tmp_path):
    actions = {"same": "unchanged"} | dict.fromkeys(
        ["edited", "tried", "overtaken"], "replaced"
    )
    actions |= dict.fromkeys(["added", "new name"], "new") | dict.fromkeys(
        ["emptied", "gone", "old name"], "withdrawn"
    )
    assert_same_rows(
        refreshed.report.select("dataset_name", "action"), list(actions.items())
    )
    results = json.loads(
        (refreshed.folder / "dataset_refresh_results.json").read_bytes()
    )
    assert {name: entry["action"] for name, entry in results.items()} == actions

    clean_target = register(DatasetTarget(spark, tmp_path / "clean"), "foreign")
    run(import_datasets, clean_target, tmp_path / "archive", NEW_ARCHIVE)
    assert contents(refreshed.target) == contents(clean_target)


def test_unchanged_dataset_is_not_parsed_or_rewritten(refreshed, target, tmp_path):
    assert {
        path for path in refreshed.parsed if "_edited_" in path or "_same_" in path
    } == {"datasets/dataset_edited_examples.json"}
    assert "same" not in {row.dataset_name for row in target.changes(1).collect()}
    paths_before = set((tmp_path / "target").rglob("*"))
    path_args = (
        f"--archive={refreshed.folder}/archive",
        f"--target={tmp_path}/target",
        f"--results={tmp_path}",
    )
    assert cli.main(["refresh-datasets", *path_args]) == 0
    assert set((tmp_path / "target").rglob("*")) == paths_before


def test_read_error_does_not_delete_target_data(target, tmp_path):
    report_df = run(
        refresh_datasets,
        target,
        tmp_path / "archive",
        NEW_ARCHIVE,
        "datasets/dataset_edited_experiments.json",
    )
    (failed,) = report_df.where("action != 'unchanged'").collect()
    assert (failed.dataset_name, failed.action) == (
        "edited",
        "failed",
    ) and "edited_experiments" in failed.error
    with pytest.raises(Exception, match="datasets.json"):
        run(
            refresh_datasets,
            target,
            tmp_path / "bare",
            {"other": ""},
            "datasets/datasets.json",
        )
    assert target.version() == 2


def test_refresh_retries_on_conflict_and_skips_name_taken_by_concurrent_job(
    target, tmp_path, monkeypatch
):
    inject_concurrent_job(
        monkeypatch, CommitLog, "commit", lambda: register(target, "contested")
    )
    report_df = run(
        refresh_datasets,
        target,
        tmp_path / "archive",
        make_dataset_files({"contested": None}),
    )
    assert {row.action for row in report_df.collect()} == {
        "withdrawn"
    } and target.examples().isEmpty()
    assert_same_rows(
        target.catalogue().select("name", "target_id"),
        [("foreign", "theirs"), ("contested", "theirs")],
    )


def test_restore_rolls_back_refresh_without_copying_rows(target, tmp_path):
    paths_before = set(tmp_path.glob("target/examples/*/*"))
    restored_df = restore_datasets(target, 1, ["tried", "same", "unknown"])
    assert_same_rows(restored_df, [("tried", "replaced", 1, 1, 0, 1, 0, 2)])
    assert (
        cli.main(["restore-datasets", f"--target={tmp_path}/target", "--version=1"])
        == 0
    )
    assert (
        contents(target) == contents(target.at(1))
        and set(tmp_path.glob("target/examples/*/*")) == paths_before
    )
    assert restore_datasets(target, 1).isEmpty() and target.version() == 4


def test_restore_skips_name_taken_by_another_owner(target):
    restored_df = restore_datasets(register(target, "gone"), 1, ["gone", "emptied"])
    assert_same_rows(restored_df.select("dataset_name"), [("emptied",)])


def test_superseded_files_are_not_read_after_repeated_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest, "MAX_MANIFEST_PARTS", 4)
    target = DatasetTarget(spark, tmp_path / "target")
    for version, names in enumerate(["'kept', 'busy'", *["'busy'"] * 9]):
        examples_df = spark.sql(
            f"SELECT explode(array({names})) AS target_id, '{version}' AS example_id"
        )
        target.publish(
            examples_df.selectExpr("target_id AS name", "target_id"),
            version,
            [target.write(EXAMPLES, examples_df)],
        )
    assert_same_rows(
        target.examples().select("dataset_name", "example_id"),
        [("kept", "0"), ("busy", "9")],
    )
    input_file_counts = [
        sum("/examples/" in file for file in target.examples(name).inputFiles())
        for name in (None, "busy", "x")
    ]
    assert input_file_counts == [2, 1, 0]

    assert (
        cli.main(
            [
                "list-unused",
                f"--target={tmp_path}/target",
                f"--output={tmp_path}/unused",
            ]
        )
        == 0
    )
    unused_paths = [
        f"{tmp_path}/target/{row.path}"
        for row in spark.read.parquet(f"{tmp_path}/unused").collect()
    ]
    assert len(unused_paths) == 8
    assert_same_rows(
        spark.read.parquet(*unused_paths).select("example_id"),
        [(str(version),) for version in range(1, 9)],
    )
