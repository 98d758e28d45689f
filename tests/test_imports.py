"""Tests for the import jobs on small hand-written archives, covering target contents and failure recovery."""

import json
from datetime import UTC, datetime

import pytest

from spanlake import cli
from spanlake.core.listing import list_files
from spanlake.operators import feedback
from spanlake.operators.examples import explode_fields
from spanlake.operators.wide import drop_empty_columns
from spanlake.plans import flows, trace_import
from spanlake.plans.dataset_import import import_datasets
from spanlake.plans.trace_import import import_traces, load_held_annotations
from spanlake.sources import json_segments
from spanlake.sources.archive import FolderArchive
from spanlake.sources.target import SPANS, DatasetTarget, TraceTarget
from tests.support import brute_force
from tests.support.records import to_non_null_dicts, make_feedback_record, span
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    write_archive,
    write_tables,
)


@pytest.fixture(autouse=True)
def no_waiting(monkeypatch):
    monkeypatch.setattr(json_segments, "_RETRY_WAITS", (0, 0))


def raise_os_error(*_arguments):
    raise OSError("made-up failure for the test")


def run_trace_import(spark, base_dir, entries=None):
    with FolderArchive(spark, base_dir / "archive", entries=entries) as archive:
        import_traces(archive, TraceTarget(spark, base_dir / "target"), base_dir)
    return json.loads((base_dir / "trace_import_results.json").read_bytes())


def run_dataset_import(spark, base_dir, entries=None):
    with FolderArchive(spark, base_dir / "archive", entries=entries) as archive:
        import_datasets(archive, DatasetTarget(spark, base_dir / "target"), base_dir)
    return json.loads(
        (base_dir / "dataset_experiment_import_results.json").read_bytes()
    )


def test_import_casts_types_repairs_attributes_and_pivots_feedback(spark, tmp_path):
    attributes = {
        "a.documents": '{"id": 1}',
        "a.parameters": {"t": 0.50},
        "seen_at": "2024-01-02",
        "n": None,
    }
    typed_fields = {
        "status_code": "OK",
        "start_time": 1704067200000,
        "end_time": "later",
        "prompt_tokens": 7.0,
    }
    files = {
        "projects/p/traces.json": [span("007", **typed_fields, **attributes)],
        "projects/p/evaluations.json": [
            make_feedback_record("007", "QA Check", "LLM", "good", 0.9, "first"),
            make_feedback_record("007", "qa-check", None, score="0"),
        ],
        "projects/p/annotations.json": [
            make_feedback_record("007", "Rating", "HUMAN", "up", explanation="a"),
            make_feedback_record("gone", "Rating", "HUMAN", score=1),
        ],
    }
    write_archive(tmp_path / "archive", files)
    entry = run_trace_import(spark, tmp_path)["p"]
    assert (
        abs(
            datetime.fromisoformat(entry.pop("import_date")) - datetime.now(UTC)
        ).total_seconds()
        < 600
    )
    counts = {"trace_count": 1, "evaluations_count": 1, "human_annotations_count": 1}
    assert entry == {
        "project_name": "p",
        "status": "imported",
        "message": "Imported 1 traces",
        **counts,
    }

    target = TraceTarget(spark, tmp_path / "target")
    key = {"project": "p", "span_id": "007"}
    expected = {
        **key,
        **{
            "pos": 0,
            "trace_id": "t",
            "name": "chat",
            "status_code": "OK",
            "status": "OK",
            "prompt_tokens": 7,
        },
        "start_time": datetime(2024, 1, 1, tzinfo=UTC),
        "times": {"seen_at": datetime(2024, 1, 2, tzinfo=UTC)},
        "attributes": {
            "end_time": {"value_type": "string", "value": "later"},
            "a.documents": {"value_type": "array", "value": '[{"id":1}]'},
            "a.parameters": {"value_type": "string", "value": '{"t":0.5}'},
            "seen_at": {"value_type": "string", "value": "2024-01-02"},
            "n": {"value_type": "null", "value": None},
        },
        **{
            "eval.qa_check.label": "good",
            "eval.qa_check.score": 0.0,
            "eval.qa_check.explanation": "first",
        },
    }
    assert to_non_null_dicts(target.spans()) == [expected]
    assert set(drop_empty_columns(target.spans()).columns) == expected.keys()
    assert to_non_null_dicts(target.annotations()) == [
        key | {"annotation.rating.label": "up", "annotation.notes": "a"}
    ]
    assert to_non_null_dicts(target.pending_annotations()) == [
        {
            "project": "p",
            "span_id": "gone",
            "values": {"rating": {"label": None, "score": 1.0}},
        }
    ]


def test_long_notes_are_preserved_and_oversized_notes_fail_their_project(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feedback, "MAX_CELL_BYTES", 600_000)
    notes_by_project = {
        "long": [str(i) for i in range(70_000)],
        "impossible": ["x" * 400_000] * 2,
    }
    for project, texts in notes_by_project.items():
        annotations = [
            make_feedback_record("hot", "n", "HUMAN", "x", explanation=text)
            for text in texts
        ]
        files = {"traces.json": [span("hot")], "annotations.json": annotations}
        write_archive(tmp_path / "archive/projects" / project, files)
    ledger = run_trace_import(spark, tmp_path)
    assert (ledger["long"]["status"], ledger["impossible"]["status"]) == (
        "imported",
        "failed",
    )
    assert "notes of span hot" in ledger["impossible"]["message"]
    notes_df = (
        TraceTarget(spark, tmp_path / "target")
        .annotations()
        .select("project", "`annotation.notes`")
    )
    assert_same_rows(notes_df, [("long", " | ".join(notes_by_project["long"]))])


def test_pending_annotations_load_once_when_span_exists_within_age_limit(
    spark, tmp_path
):
    as_of = datetime(2024, 2, 1, tzinfo=UTC)
    cutoff_ms = 1704067200000
    start_times = {"edge": cutoff_ms, "old": cutoff_ms - 1, "unknown": "soon"}
    files = {
        "projects/p/traces.json": [
            span(name, start_time=ts)
            for name, ts in [("edge", 0), *start_times.items()]
        ],
        "projects/p/annotations.json": [
            make_feedback_record(name, name, "HUMAN", "x")
            for name in (*start_times, "late")
        ],
    }
    write_archive(tmp_path / "archive", files)
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("target", "results", "archive")
    ]
    assert cli.main(["import", *path_args, "--flows=traces", "--as-of=2024-02-01"]) == 0
    target = TraceTarget(spark, tmp_path / "target")
    assert_same_rows(target.annotations().select("span_id"), [("edge",), ("unknown",)])

    def read_report():
        return json.loads(
            (tmp_path / "results/annotation_load_results.json").read_bytes()
        )["p"]

    paths_before = set((tmp_path / "target").rglob("*"))
    load_held_annotations(target, tmp_path / "results", as_of)
    assert read_report() == {
        "project_name": "p",
        "loaded": 0,
        "pending": 1,
        "expired": 1,
    }
    assert set((tmp_path / "target").rglob("*")) == paths_before

    target.amend(
        SPANS, spark.sql("SELECT 'p' AS project, 4L AS pos, 'late' AS span_id")
    )
    for _ in range(2):
        assert cli.main(["load-annotations", *path_args[:2]]) == 0
    assert read_report() == {
        "project_name": "p",
        "loaded": 2,
        "pending": 0,
        "expired": 0,
    }
    names = sorted([*start_times, "late"])
    expected = [
        {"span_id": name, "project": "p", f"annotation.{name}.label": "x"}
        for name in names
    ]
    assert to_non_null_dicts(target.annotations().orderBy("span_id")) == expected
    assert target.pending_annotations().isEmpty()


def test_single_project_read_prunes_input_files(spark, tmp_path):
    write_archive(
        tmp_path / "archive",
        {f"projects/{name}/traces.json": [span(name)] for name in "abcdefgé"},
    )
    run_trace_import(spark, tmp_path)
    target = TraceTarget(spark, tmp_path / "target")
    assert_same_rows(target.spans("é").select("span_id"), [("é",)])
    project_files, all_files = (
        [file for file in target.spans(name).inputFiles() if "/spans/" in file]
        for name in ("é", None)
    )
    assert len(project_files) == 1 and len(all_files) > 4


def test_splitting_files_into_byte_ranges_does_not_change_import(
    spark, awkward, awkward_archive, tmp_path
):
    target = TraceTarget(spark, tmp_path)
    ledger_df = make_dataframe(spark, "import_ledger", map(vars, awkward.import_ledger))
    with FolderArchive(spark, awkward_archive, range_bytes=211) as archive:
        trace_import.load_projects(archive, target, ledger_df)
        dataset_target = DatasetTarget(spark, tmp_path)
        dataset_target.publish(
            make_dataframe(
                spark, "target_datasets", map(vars, awkward.target_datasets)
            ),
            0,
        )
        report = import_datasets(archive, dataset_target, tmp_path)
    spans_df = target.spans().select(
        "project",
        "pos",
        "span_id",
        "trace_id",
        "name",
        "status",
        "start_time",
        "end_time",
    )
    assert_same_rows(spans_df, list(brute_force.import_traces_restart(awkward)))
    assert_same_rows(report, list(brute_force.import_datasets(awkward)))


def test_unreadable_project_fails_in_isolation_and_retry_skips_imported_projects(
    spark, tmp_path
):
    archive = write_archive(
        tmp_path / "archive",
        {f"projects/{name}/traces.json": [span(name)] for name in "pq"},
    )
    missing_file_df = spark.sql("SELECT 'projects/q/evaluations.json', 10L")
    first_ledger = run_trace_import(
        spark, tmp_path, list_files(spark, archive).union(missing_file_df)
    )
    assert (first_ledger["p"]["status"], first_ledger["q"]["status"]) == (
        "imported",
        "failed",
    )
    assert first_ledger["q"]["message"].startswith("Error: ")
    target = TraceTarget(spark, tmp_path / "target")
    assert_same_rows(target.spans().select("span_id"), [("p",)])

    write_archive(
        archive,
        {
            "projects/q/evaluations.json": [
                make_feedback_record("q", "Tone", "LLM", "calm")
            ],
            "projects/p/traces.json": "cut off",
        },
    )
    second_ledger = run_trace_import(spark, tmp_path)
    assert (second_ledger["p"], second_ledger["q"]["status"]) == (
        first_ledger["p"],
        "imported",
    )
    assert_same_rows(
        target.spans().select("span_id", "`eval.tone.label`"),
        [("p", None), ("q", "calm")],
    )


def test_rerun_after_crash_overwrites_entire_project(spark, tmp_path, monkeypatch):
    files = {
        "projects/p/traces.json": [span("a"), span("b")],
        "projects/p/annotations.json": [make_feedback_record("a", "n", "HUMAN", "x")],
    }
    write_archive(tmp_path / "archive", files)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(trace_import, "write_ledger", raise_os_error)
        run_trace_import(spark, tmp_path)

    write_archive(
        tmp_path / "archive",
        {"projects/p/traces.json": [span("a")], "projects/p/annotations.json": []},
    )
    run_trace_import(spark, tmp_path)
    paths_before = set((tmp_path / "target").rglob("*"))
    run_trace_import(spark, tmp_path)
    assert set((tmp_path / "target").rglob("*")) == paths_before
    target = TraceTarget(spark, tmp_path / "target")
    assert_same_rows(target.spans().select("span_id"), [("a",)])
    assert target.annotations().isEmpty()


def test_datasets_are_visible_only_after_publish_and_imported_exactly_once(
    spark, tmp_path, monkeypatch
):
    runs = [
        {"dataset_example_id": "e9", "output": "x"},
        {"dataset_example_id": "e1", "output": " hi ", "error": None},
    ]
    files = {
        "datasets/f/datasets.json": [{"id": "d", "name": "golden"}, {"id": "lost"}],
        "datasets/f/dataset_d_examples.json": [
            {"id": "e1", "input": {"n": 1, "x": 1, "ok": True}},
            {"input": {"n": 2, "x": 0.5}},
        ],
        "datasets/f/dataset_d_experiments.json": [
            {"name": "base", "task_runs": runs},
            {"name": "base", "task_runs": runs},
            {},
        ],
        "datasets/g/dataset_d_examples.json": [{"id": "e1"}],
    }
    write_archive(tmp_path / "archive", files)
    target = DatasetTarget(spark, tmp_path / "target")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(DatasetTarget, "publish", raise_os_error)
        run_dataset_import(spark, tmp_path)
    assert (
        target.catalogue().isEmpty()
        and target.examples().isEmpty()
        and target.runs().isEmpty()
    )

    report = run_dataset_import(spark, tmp_path)
    created_entry, failed_entry = report["datasets"]
    assert (
        report["datasets_created"],
        report["datasets_errors"],
        report["total_experiments_existing"],
    ) == (1, 1, 1)
    assert report["folder_errors"] == [
        {"folder": "g", "error": "Datasets file not found"}
    ]
    assert (
        failed_entry["dataset_name"],
        failed_entry["error"],
        failed_entry["experiments"],
    ) == ("lost", "Examples file not found", [])
    assert [
        (experiment["name"], experiment["status"], experiment.get("error"))
        for experiment in created_entry["experiments"]
    ] == [
        ("base", "created", None),
        ("base", "already_exists", None),
        ("Unnamed Experiment", "error", "No task runs found"),
    ]

    assert (
        run_dataset_import(spark, tmp_path)["datasets"][0]["status"] == "already_exists"
    )
    ids = created_entry["target_id"], created_entry["experiments"][0]["experiment_id"]
    assert_same_rows(
        target.catalogue().select("target_id", "name"), [(ids[0], "golden")]
    )
    assert_same_rows(target.experiments(), [(*ids, "base", 1, "golden")])
    assert_same_rows(
        target.runs(), [(*ids, 1, "e1", "hi", '{"error":"null"}', "golden")]
    )
    expected_fields = [
        (0, "id", "e1"),
        (0, "n", "1"),
        (0, "ok", "true"),
        (0, "x", "1"),
        (1, "n", "2"),
        (1, "x", "0.5"),
    ]
    assert_same_rows(
        explode_fields(target.examples()).select("pos", "field", "value"),
        expected_fields,
    )


def test_dataset_with_unreadable_file_is_not_published_and_loads_fully_on_rerun(
    spark, tmp_path
):
    files = {
        "datasets/f/datasets.json": [
            {"id": "d", "name": "golden"},
            {"id": "rival", "name": "golden"},
            {"id": "other"},
        ],
        **{
            f"datasets/f/dataset_{name}_examples.json": [{"id": "e1"}]
            for name in ("d", "rival", "other")
        },
        "datasets/dataset_flat_examples.json": [{"id": "e1"}],
    }
    archive = write_archive(tmp_path / "archive", files)
    missing_file_df = spark.sql("SELECT 'datasets/f/dataset_d_experiments.json', 10L")
    report = run_dataset_import(
        spark, tmp_path, list_files(spark, archive).union(missing_file_df)
    )
    assert [dataset["status"] for dataset in report["datasets"]] == [
        "error",
        "already_exists",
        "created",
    ]
    assert "dataset_d_experiments.json" in report["datasets"][0]["error"]
    assert report["folder_errors"] == [
        {"folder": "", "error": "Datasets file not found"}
    ]
    target = DatasetTarget(spark, tmp_path / "target")
    assert_same_rows(target.catalogue().select("name"), [("other",)])

    experiments = [{"task_runs": [{"dataset_example_id": "e1", "output": "x"}]}]
    new_files = {
        "datasets/f/dataset_d_experiments.json": experiments,
        "datasets/datasets.json": [{"id": "flat"}],
    }
    write_archive(archive, new_files)
    outcomes = run_dataset_import(spark, tmp_path)["datasets"]
    created_ids = [
        outcome["dataset_id"] for outcome in outcomes if outcome["status"] == "created"
    ]
    assert created_ids == ["flat", "d"]
    assert_same_rows(target.runs().select("dataset_name", "output"), [("golden", "x")])


def test_crashed_flow_does_not_block_other_flow_or_report_stale_results(
    spark, tmp_path, monkeypatch
):
    write_archive(
        tmp_path,
        {
            "archive/projects/p/traces.json": [],
            "trace_import_results.json": {"old": {"status": "imported"}},
        },
    )
    archive = FolderArchive(spark, tmp_path / "archive")
    monkeypatch.setattr(flows, "import_datasets", raise_os_error)
    results = flows.import_all(archive, tmp_path / "target", tmp_path)
    assert results.failed == (flows.DATASET_FLOW,)
    assert_same_rows(
        results.totals.select("flow", "succeeded").distinct(),
        [(flows.TRACE_FLOW, True)],
    )

    monkeypatch.setattr(trace_import, "load_projects", raise_os_error)
    results = flows.import_all(
        archive, tmp_path / "target", tmp_path, [flows.TRACE_FLOW]
    )
    assert results.failed == (flows.TRACE_FLOW,) and results.totals.isEmpty()
    with pytest.raises(flows.FlowError):
        results.raise_if_crashed()


@pytest.mark.parametrize("chosen", [[], ["spans"]])
def test_rejects_empty_or_unknown_flow_selection(spark, tmp_path, chosen):
    with pytest.raises(ValueError, match="choose one or more"):
        flows.import_all(FolderArchive(spark, tmp_path), tmp_path, tmp_path, chosen)


def test_cli_migrates_and_exits_nonzero_when_a_flow_imports_nothing(
    spark, tmp_path, capsys
):
    write_tables(
        tmp_path / "source", projects=[{"project": "p"}], spans=[{"span_id": "a"}]
    )

    def run_cli(command, *folders, options=()):
        return cli.main(
            [
                command,
                *(f"--{folder}={tmp_path / folder}" for folder in folders),
                *options,
            ]
        )

    assert run_cli("validate", "archive") == 1
    assert (
        run_cli("export", "source", "archive", "results", options=["--flows", "traces"])
        == 0
    )
    assert run_cli("validate", "archive") == 0
    assert run_cli("verify", "source", "target") == 1
    assert run_cli("import", "archive", "target", "results") == 1
    capsys.readouterr()
    assert run_cli("plan", "archive", "target", "results") == 0
    assert "skip" in capsys.readouterr().out
    assert run_cli("verify", "source", "target") == 0
    write_tables(
        tmp_path / "source", spans=[{"span_id": "a", "attributes": '{"k": 1}'}]
    )
    assert run_cli("verify", "source", "target") == 1
