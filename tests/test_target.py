"""Tests for target commits: project overwrites, refreshes, concurrent runs and the data loss report."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from spanlake import cli
from spanlake.core import filesystem
from spanlake.core.filesystem import HadoopDirectory
from spanlake.operators.wide import ANNOTATION, with_cells
from spanlake.plans import dataset_import, trace_import
from spanlake.plans.trace_import import import_traces, refresh_traces, restore_traces
from spanlake.queries import sql_for
from spanlake.sources import manifest
from spanlake.sources.archive import FolderArchive
from spanlake.sources.commit_log import CommitLog, ConcurrentCommitError
from spanlake.sources.target import (
    ANNOTATIONS,
    HELD_ANNOTATIONS,
    SPANS,
    DatasetTarget,
    TraceTarget,
)
from tests.support import brute_force
from tests.support.records import to_non_null_dicts, make_feedback_record, span
from tests.support.rivals import inject_concurrent_job
from tests.support.tables import assert_same_rows, write_archive


def load(target, project, span_id):
    spans_df = target.spark.sql(
        f"SELECT '{project}' AS project, 0L AS pos, '{span_id}' AS span_id"
    )
    target.publish(spans_df.select("project"), [target.write(SPANS, spans_df)])


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    log_dir = HadoopDirectory(spark, tmp_path / "log")
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(
                lambda writer_id: log_dir.create_once("0", bytes([writer_id])),
                range(32),
            )
        )
    assert created.count(True) == 1
    assert [file.read_bytes() for file in (tmp_path / "log").iterdir()] == [
        bytes([created.index(True)])
    ]


def test_conditional_write_rejects_existing_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filesystem, "_CONDITIONAL_STORES", {"file"})
    log = CommitLog(spark, tmp_path / "log")
    log.commit(log.last_version() + 1, ["a", "b"])
    with pytest.raises(ConcurrentCommitError):
        log.commit(0, ["c"])
    assert (log.last_version(), log.folders()) == (0, ["a", "b"])


def test_reads_skip_superseded_files_after_repeated_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "MAX_MANIFEST_PARTS", 4)
    target = TraceTarget(spark, tmp_path)
    load(target, "other", "kept")
    for i in range(10):
        load(target, "p", i)
    assert (
        len(list(tmp_path.glob("spans/*/*.parquet"))) == 11
        and len(target.spans().inputFiles()) == 2
    )
    assert_same_rows(
        target.spans().select("project", "span_id"), [("other", "kept"), ("p", "9")]
    )
    unused_paths = [str(tmp_path / row.path) for row in target.unused_files().collect()]
    assert_same_rows(
        spark.read.parquet(*unused_paths).select("span_id"),
        [(str(i),) for i in range(9)],
    )
    assert len(CommitLog(spark, tmp_path / "trace_commits").folders()) == 3


def test_small_projects_share_annotation_files_and_are_overwritten_independently(
    spark, tmp_path
):
    target = TraceTarget(spark, tmp_path)

    def publish_annotations(num_projects, label):
        values_expr = f"map('n', named_struct('label', '{label}', 'score', double(NULL))) AS values"
        df = spark.range(num_projects).selectExpr(
            "string(id) AS project", "'s' AS span_id", values_expr
        )
        files = [
            target.write(HELD_ANNOTATIONS, df),
            target.write(ANNOTATIONS, with_cells(df, ANNOTATION)),
        ]
        target.publish(df.select("project"), files)

    def assert_labels(updated_projects):
        expected = [
            (str(project), "new" if project in updated_projects else "old")
            for project in range(100)
        ]
        assert_same_rows(target.annotations().drop("span_id"), expected)
        assert_same_rows(
            target.table(ANNOTATIONS).cells().select("project", "text_value"), expected
        )
        assert_same_rows(
            target.held_annotations().select("project", "values.n.label"), expected
        )

    publish_annotations(100, "old")
    assert len(list(tmp_path.glob("*annotations/*/*.parquet"))) < 25
    publish_annotations(10, "new")
    assert_labels(updated_projects=range(10))
    assert target.unused_files().isEmpty()
    restore_traces(target, 0, tmp_path / "results", ["0"])
    assert_labels(updated_projects=range(1, 10))


def test_load_retries_and_amend_fails_on_commit_conflict(spark, tmp_path, monkeypatch):
    target = TraceTarget(spark, tmp_path)
    inject_concurrent_job(
        monkeypatch, CommitLog, "commit", lambda: load(target, "rival", "r")
    )
    load(target, "p", "a")
    with pytest.raises(ConcurrentCommitError):
        target.amend(SPANS, spark.sql("SELECT 'p' AS project, 1L AS pos"), seen=0)
    assert_same_rows(
        target.spans().select("project", "span_id"), [("rival", "r"), ("p", "a")]
    )


def test_ledger_matches_target_after_concurrent_imports(spark, tmp_path, monkeypatch):
    def run_import(archive_name, files):
        with FolderArchive(
            spark, write_archive(tmp_path / archive_name, files)
        ) as archive:
            import_traces(archive, TraceTarget(spark, tmp_path / "target"), tmp_path)

    concurrent_files = {
        "projects/both/traces.json": [span("x"), span("y")],
        "projects/rival/traces.json": [span("r")],
    }
    inject_concurrent_job(
        monkeypatch,
        trace_import,
        "write_ledger",
        lambda: run_import("rival", concurrent_files),
    )
    run_import(
        "slow",
        {
            "projects/both/traces.json": [span("a")],
            "projects/slow/traces.json": [span("s")],
        },
    )

    ledger = json.loads((tmp_path / "trace_import_results.json").read_bytes())
    counts = [(project, entry["trace_count"]) for project, entry in ledger.items()]
    assert counts == [("both", 2), ("rival", 1), ("slow", 1)]
    assert_same_rows(
        TraceTarget(spark, tmp_path / "target").spans().groupBy("project").count(),
        counts,
    )


def test_concurrent_dataset_imports_create_each_dataset_once(
    spark, tmp_path, monkeypatch
):
    target = DatasetTarget(spark, tmp_path / "target")

    def run_import(name, *dataset_ids):
        files = {
            f"datasets/dataset_{dataset_id}_examples.json": [{"id": name}]
            for dataset_id in dataset_ids
        }
        files["datasets/datasets.json"] = [
            {"id": dataset_id} for dataset_id in dataset_ids
        ]
        with FolderArchive(spark, write_archive(tmp_path / name, files)) as archive:
            return dataset_import.import_datasets(archive, target, tmp_path).select(
                "dataset_name", "status"
            )

    inject_concurrent_job(
        monkeypatch, CommitLog, "commit", lambda: run_import("rival", "both")
    )
    assert_same_rows(
        run_import("slow", "both", "own"),
        [("both", "already_exists"), ("own", "created")],
    )
    assert_same_rows(
        target.examples().select("dataset_name", "example_id"),
        [("both", "rival"), ("own", "slow")],
    )


def test_refresh_matches_full_import_and_rewrites_only_changed_projects(
    spark, tmp_path
):
    old_files = {
        f"projects/{name}/traces.json": [span("a")]
        for name in ("same", "edited", "bared", "broken", "gone")
    }
    old_files["projects/bared/annotations.json"] = [
        make_feedback_record(span_id, "n", "HUMAN", "x") for span_id in ("a", "pending")
    ]
    new_files = {
        f"projects/{name}/traces.json": [span("a")]
        for name in ("same", "bared", "mended", "new")
    }
    new_files |= {
        "projects/edited/traces.json": [span("b")],
        "projects/broken/traces.json": "[",
    }
    write_archive(tmp_path / "older", old_files | {"projects/mended/traces.json": ""})
    write_archive(
        tmp_path / "archive", new_files | {"projects/same/project_metadata.json": {}}
    )
    target = TraceTarget(spark, tmp_path / "target")
    results_dir = tmp_path / "results"

    def snapshot_unchanged_project():
        ledger_entries = json.loads(
            (results_dir / "trace_import_results.json").read_bytes()
        )
        return ledger_entries["same"], target.spans("same").inputFiles()

    with FolderArchive(spark, tmp_path / "older") as archive:
        import_traces(archive, target, results_dir)
    before = snapshot_unchanged_project()
    with FolderArchive(spark, tmp_path / "archive") as archive:
        ledger_df = refresh_traces(archive, target, results_dir)
    actions = {
        "same": "unchanged",
        "edited": "replaced",
        "bared": "replaced",
        "mended": "retried",
        "new": "new",
    }
    expected = [(*entry, "imported") for entry in actions.items()]
    expected += [(name, "replaced", "skipped") for name in ("broken", "gone")]
    assert_same_rows(ledger_df.select("project", "action", "status"), expected)
    assert_same_rows(
        target.spans().select("project", "span_id"),
        [(name, "ab"[name == "edited"]) for name in actions],
    )
    assert target.annotations().isEmpty() and target.held_annotations().isEmpty()
    assert snapshot_unchanged_project() == before

    target_paths = set((tmp_path / "target").rglob("*"))
    assert (
        cli.main(
            [
                "refresh",
                *(
                    f"--{name}={tmp_path / name}"
                    for name in ("archive", "target", "results")
                ),
            ]
        )
        == 0
    )
    assert set((tmp_path / "target").rglob("*")) == target_paths


def test_next_refresh_recovers_ledger_of_interrupted_refresh(
    spark, tmp_path, monkeypatch
):
    def run_job(job, archive_name, **files):
        files = {
            f"projects/{project}/traces.json": records
            for project, records in files.items()
        }
        with FolderArchive(
            spark, write_archive(tmp_path / archive_name, files), range_bytes=100
        ) as archive:
            return job(archive, TraceTarget(spark, tmp_path / "target"), tmp_path)

    run_job(import_traces, "older", grown=[span("a")], gone=[span("a")])
    with monkeypatch.context() as patch:
        patch.setattr(trace_import, "write_ledger", lambda *_args: None)
        run_job(refresh_traces, "newer", grown=[span("a")] * 3)
    ledger_df = run_job(refresh_traces, "newer").select(
        "project", "status", "trace_count"
    )
    assert_same_rows(ledger_df, [("grown", "imported", 3), ("gone", "skipped", 0)])


def test_digest_of_split_file_detects_single_byte_change(spark, tmp_path):
    def compute_digest(span_id):
        write_archive(
            tmp_path,
            {
                "projects/p/traces.json": [span("a")] * 9
                + [span(span_id)]
                + [span("a")] * 9
            },
        )
        with FolderArchive(spark, tmp_path, range_bytes=200) as archive:
            assert (
                archive.scan(archive.files).files.first().digest
                == archive.digests(archive.files).first().digest
            )
            return archive.digests(archive.files).first().digest

    assert compute_digest("a") != compute_digest("b")


def test_data_loss_is_logged_and_report_persists_across_reruns(spark, tmp_path, caplog):
    evaluations = [
        make_feedback_record("a", "n", "HUMAN", "x"),
        make_feedback_record("unknown", "n", "LLM", score="high"),
        make_feedback_record(None, "", "LLM", "x"),
        make_feedback_record("a", "", "LLM", "x"),
        make_feedback_record("a", "n", None, score=[1]),
        make_feedback_record("a", "n", "LLM", "kept", "1e3"),
    ]
    files = {
        "projects/p/traces.json": [
            span("a", **{"x.documents": "[", "y.documents": 7, "z.documents": None})
        ]
        * 2,
        "projects/p/evaluations.json": evaluations,
        "projects/p/annotations.json": "[{",
    }
    target = TraceTarget(spark, tmp_path / "target")
    for _ in range(2):
        with FolderArchive(
            spark, write_archive(tmp_path / "archive", files)
        ) as archive:
            import_traces(archive, target, tmp_path)
    outcome_counts = {
        "wrong_file": 1,
        "no_span": 2,
        "no_name": 1,
        "no_value": 1,
        "usable": 1,
    }
    counts = {
        "feedback_records": 6,
        "unreadable_files": 1,
        **outcome_counts,
        "bad_scores": 3,
        "lost_documents": 4,
    }
    assert json.loads((tmp_path / "trace_import_losses.json").read_bytes()) == {
        "p": {"project_name": "p", **counts}
    }
    assert "3 of 6 feedback records lose a score" in caplog.text
    assert [row["eval.n.label"] for row in to_non_null_dicts(target.spans())] == [
        "kept"
    ] * 2


def test_loss_report_sql_matches_brute_force_reference(sample):
    assert_same_rows(
        sample.sql(sql_for("audit_trace_import")),
        list(brute_force.audit_trace_import(sample)),
    )


def test_restore_rolls_back_refresh_without_copying_rows(spark, tmp_path, monkeypatch):
    old_files = {
        f"projects/{name}/traces.json": [span("a")]
        for name in ("same", "edited", "gone")
    }
    old_files["projects/gone/annotations.json"] = [
        make_feedback_record(span_id, "n", "HUMAN", "x") for span_id in ("a", "held")
    ]
    old_files["projects/edited/evaluations.json"] = [
        make_feedback_record("a", "n", "LLM", "y")
    ]
    new_files = {
        f"projects/{name}/traces.json": [span("a")] for name in ("same", "new")
    }
    new_files["projects/edited/traces.json"] = [span("b"), span("c")]
    target = TraceTarget(spark, tmp_path / "target")
    results_dir = tmp_path / "results"

    def snapshot_state():
        tables = target.spans(), target.annotations(), target.held_annotations()
        reports = (
            json.loads((results_dir / f"trace_import_{name}.json").read_bytes())
            for name in ("results", "losses")
        )
        return [
            sorted(map(str, to_non_null_dicts(table))) for table in tables
        ], *reports

    def raise_os_error(*_args):
        raise OSError("made-up failure for the test")

    with FolderArchive(spark, write_archive(tmp_path / "older", old_files)) as archive:
        import_traces(archive, target, results_dir)
    before = snapshot_state()
    with FolderArchive(spark, write_archive(tmp_path / "newer", new_files)) as archive:
        refresh_traces(archive, target, results_dir)
    changes = [
        ("edited", "replaced", 1, 2, 0, 0),
        ("gone", "withdrawn", 1, 0, 1, 0),
        ("new", "added", 0, 1, 0, 0),
    ]
    assert_same_rows(target.changes(0), changes)

    span_files = set(tmp_path.glob("target/spans/*/*"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(trace_import, "write_ledger", raise_os_error)
        restore_traces(target, 0, results_dir)
    assert (
        cli.main(
            [
                "restore",
                "--target",
                f"{tmp_path}/target",
                "--results",
                str(results_dir),
                "--version",
                "0",
            ]
        )
        == 0
    )
    rows, ledger, losses = snapshot_state()
    assert ledger.pop("new")["status"] == "skipped" and (rows, ledger, losses) == before
    assert (
        target.version() == 2
        and target.changes(0).isEmpty()
        and set(tmp_path.glob("target/spans/*/*")) == span_files
    )

    with FolderArchive(spark, tmp_path / "newer") as archive:
        refresh_traces(archive, target, results_dir)
    assert_same_rows(target.changes(2), changes)


def test_restores_individual_projects_unless_files_were_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest, "MAX_MANIFEST_PARTS", 2)
    target = TraceTarget(spark, tmp_path / "target")
    for span_id in ("old", "new"):
        for project in ("p", "q"):
            load(target, project, span_id)
    assert_same_rows(
        target.at(1).spans().select("project", "span_id"), [("p", "old"), ("q", "old")]
    )
    assert_same_rows(
        restore_traces(target, 1, tmp_path, ["p", "unknown"]),
        [("p", "replaced", 1, 1, 0, 0)],
    )

    (
        tmp_path / "target" / target.at(1).table(SPANS).of("q").files.first().file
    ).unlink()
    with pytest.raises(FileNotFoundError):
        restore_traces(target, 1, tmp_path)
    with pytest.raises(ValueError):
        restore_traces(target, 5, tmp_path)
    assert_same_rows(
        target.spans().select("project", "span_id"), [("p", "old"), ("q", "new")]
    )

    target.amend(ANNOTATIONS, spark.sql("SELECT 'q' AS project, 'new' AS span_id"))
    assert_same_rows(target.changes(4), [("q", "amended", 1, 1, 0, 1)])
    assert cli.main(["changes", "--target", f"{tmp_path}/target"]) == 0


def test_restore_fails_on_concurrent_load(spark, tmp_path, monkeypatch):
    target = TraceTarget(spark, tmp_path / "target")
    for span_id in ("first", "second"):
        load(target, "p", span_id)
    inject_concurrent_job(
        monkeypatch, CommitLog, "commit", lambda: load(target, "p", "rival")
    )
    with pytest.raises(ConcurrentCommitError):
        restore_traces(target, 0, tmp_path)
    assert_same_rows(target.spans().select("span_id"), [("rival",)])
