"""Tests for the export jobs' output files, read back with a plain JSON parser."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from spanlake.core.keyed import filter_matching_keys
from spanlake.operators import experiments, runs
from spanlake.plans import flows
from spanlake.plans.dataset_export import write_experiment_payloads
from spanlake.plans.trace_export import export_traces
from spanlake.schemas import EXPERIMENT_KEY, SPAN_TEXT_KEYS
from spanlake.sources.tables import SourceTables
from tests.support import brute_force
from tests.support.brute_force import group_by
from tests.support.plain_json import INVALID, Number, load
from tests.support.tables import assert_same_rows, read_files, make_dataframe


@pytest.fixture(scope="module")
def exported(spark, awkward, tmp_path_factory):
    """Run a full export and return the parsed content of each output file, keyed by path."""
    output_dir = tmp_path_factory.mktemp("export")
    assert not flows.export_all(
        SourceTables(spark, awkward.folder), output_dir, output_dir / "results"
    ).failed
    return {path: load(text) for path, text in read_files(output_dir).items()}


def number(value):
    if isinstance(value, datetime):
        value = (value - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)
    return None if value is None else Number(str(value))


def filter_by_suffix(files, suffix):
    return {path: content for path, content in files.items() if path.endswith(suffix)}


def test_every_file_is_valid_json(exported):
    assert INVALID not in exported.values()


def test_span_export_preserves_all_columns_and_attributes(exported, awkward):
    def build_record(span):
        columns = {key: getattr(span, name) for name, key in SPAN_TEXT_KEYS.items()}
        columns |= {
            name: number(getattr(span, name))
            for name in ("start_time", "end_time", "prompt_tokens", "completion_tokens")
        }
        attributes = load(span.attributes)
        if not isinstance(attributes, dict):
            return (
                columns
                if span.attributes is None
                else columns | {"unparsed": span.attributes}
            )
        reserved = {*columns, "status"}
        return columns | {
            f"attributes.{key}" if key in reserved else key: value
            for key, value in attributes.items()
        }

    files = group_by(
        brute_force.get_exported_spans(awkward),
        lambda span: f"projects/{span.project}/traces.json",
    )
    assert filter_by_suffix(exported, "traces.json") == {
        path: list(map(build_record, spans)) for path, spans in files.items()
    }


@pytest.mark.parametrize(
    ("name", "human"), [("evaluations.json", False), ("annotations.json", True)]
)
def test_feedback_is_split_by_annotator_kind_in_source_order(
    exported, awkward, name, human
):
    def extract_fields(row):
        score = brute_force.finite_or_none(row.score)
        return (
            row.span_id,
            row.annotation_name,
            row.annotator_kind,
            row.label,
            score,
            row.explanation,
        )

    rows = [
        row
        for row in brute_force.get_exported_feedback(awkward)
        if (row.annotator_kind == "HUMAN") == human
    ]
    expected = {
        path: list(map(extract_fields, file_rows))
        for path, file_rows in group_by(
            rows, lambda row: f"projects/{row.project}/{name}"
        ).items()
    }
    files = filter_by_suffix(exported, name)
    assert {
        path: list(map(brute_force.extract_feedback_fields, records))
        for path, records in files.items()
    } == expected


def test_project_metadata_is_written_when_present(exported, awkward):
    def parse_metadata(text):
        return {"unparsed": text} if load(text) is INVALID else load(text)

    expected = {
        f"projects/{row.project}/project_metadata.json": parse_metadata(row.metadata)
        for row in awkward.projects
        if row.metadata is not None and brute_force.is_valid_folder_name(row.project)
    }
    assert filter_by_suffix(exported, "project_metadata.json") == expected


def test_dataset_files_preserve_row_order(exported, awkward):
    def build_experiment_record(row, detail):
        if not isinstance(detail, dict):
            return {"id": row.listed_id, "data": detail}
        task_runs = (
            load(run.run)
            for run in awkward.task_runs
            if (run.dataset_id, run.experiment_key) == (row.dataset_id, row.ord)
        )
        return (
            {"id": row.listed_id}
            | detail
            | {"task_runs": [run for run in task_runs if run is not INVALID]}
        )

    sorted_datasets = sorted(
        awkward.datasets, key=lambda row: (row.ord, row.dataset_id)
    )
    assert [
        (dataset["id"], dataset["name"])
        for dataset in exported["datasets/datasets.json"]
    ] == [(row.dataset_id, row.name) for row in sorted_datasets]
    dataset_ids = [
        row.dataset_id for row in sorted_datasets if "/" not in row.dataset_id
    ]
    assert len(
        [path for path in exported if path.startswith("datasets/")]
    ) == 1 + 2 * len(dataset_ids)
    for dataset_id in dataset_ids:
        examples = [
            {"id": None} | record | {"updated_at": None}
            for record in exported[f"datasets/dataset_{dataset_id}_examples.json"]
        ]
        assert examples == [
            brute_force.example_record(row) | {"updated_at": None}
            for row in awkward.examples
            if row.dataset_id == dataset_id
        ]
        expected = [
            build_experiment_record(row, detail)
            for row, detail in brute_force.get_fetched_experiments(awkward)
            if row.dataset_id == dataset_id
        ]
        assert exported[f"datasets/dataset_{dataset_id}_experiments.json"] == expected


def test_report_counts_match_written_records(exported, awkward):
    projects = exported["results/trace_export_results.json"]
    assert projects.keys() == {row.project for row in awkward.projects}
    for project, entry in projects.items():
        assert ("error" in entry) == (entry["status"] == "error")
        for count_key, name in (
            ("span_count", "traces"),
            ("evaluation_count", "evaluations"),
            ("annotation_count", "annotations"),
        ):
            assert entry[count_key] == number(
                len(exported.get(f"projects/{project}/{name}.json", []))
            )

    report = exported["results/dataset_experiment_export_results.json"]
    assert (
        report["datasets"]
        == number(len(report["datasets_processed"]))
        == number(len(awkward.datasets))
    )
    for kind in ("examples", "experiments"):
        assert report[f"total_{kind}"] == number(
            sum(map(len, filter_by_suffix(exported, f"_{kind}.json").values()))
        )
        for entry in report["datasets_processed"]:
            assert entry[f"{kind}_count"] == number(
                len(
                    exported.get(
                        f"datasets/dataset_{entry['dataset_id']}_{kind}.json", []
                    )
                )
            )


@pytest.fixture
def two_projects(spark):
    projects = make_dataframe(
        spark, "projects", [{"project": "p"}, {"project": "q"}, {"project": "x" * 300}]
    )
    spans = make_dataframe(
        spark,
        "spans",
        [
            {"project": project, "span_id": span_id, "trace_id": "t"}
            for project in "pq"
            for span_id in "abc"
        ],
    )
    return (
        projects,
        spans,
        make_dataframe(spark, "feedback", [{"span_id": "a"}, {"span_id": "c"}]),
    )


def test_span_cap_applies_to_selected_projects_and_is_reported(two_projects, tmp_path):
    report = export_traces(
        *two_projects,
        tmp_path / "archive",
        tmp_path,
        ["p", "x" * 300, "unlisted"],
        span_cap=2,
    )
    assert_same_rows(
        report, [("p", "exported", 2, 1, 1, 0, 1), ("x" * 300, "error", 0, 0, 0, 0, 0)]
    )
    assert read_files(tmp_path / "archive").keys() == {
        "projects/p/traces.json",
        "projects/p/evaluations.json",
    }


def test_empty_project_list_exports_nothing_and_overwrites_report(
    two_projects, tmp_path
):
    (tmp_path / "trace_export_results.json").write_text(json.dumps({"old": {}}))
    assert export_traces(*two_projects, tmp_path, tmp_path, project_names=[]).isEmpty()
    assert read_files(tmp_path) == {"trace_export_results.json": "{}"}


def test_export_can_be_rerun_but_fails_on_stale_feedback_files(two_projects, tmp_path):
    projects, spans, feedback = two_projects
    for _ in range(2):
        export_traces(projects, spans, feedback, tmp_path, tmp_path)
    files_before = read_files(tmp_path)
    with pytest.raises(FileExistsError, match="projects/p/evaluations.json"):
        export_traces(projects, spans, feedback.limit(0), tmp_path, tmp_path)
    assert read_files(tmp_path) == files_before


def test_attribute_keys_do_not_collide_with_columns_or_each_other(
    spark, two_projects, tmp_path
):
    projects, _, feedback = two_projects
    attributes = {"name": "one", "attributes.name": "two", "unparsed": "three"}
    spans = make_dataframe(
        spark, "spans", [{"name": "own", "attributes": json.dumps(attributes)}]
    )
    export_traces(projects, spans, feedback, tmp_path, tmp_path)
    (members,) = json.loads(
        (tmp_path / "projects/p/traces.json").read_bytes(), object_pairs_hook=list
    )
    assert [member for member in members if member[1]] == [
        ("name", "own"),
        ("attributes.attributes.name", "one"),
        ("attributes.name", "two"),
        ("attributes.unparsed", "three"),
    ]


def test_experiment_payloads_include_runs_with_metadata(spark, awkward, tmp_path):
    source = SourceTables(spark, awkward.folder)
    experiments_df = experiments.parse_fetched_experiments(source["experiments"]).where(
        "NOT wrapped"
    )
    runs_df = filter_matching_keys(
        runs.convert_runs(source["task_runs"], source["examples"]),
        experiments_df,
        EXPERIMENT_KEY,
    )
    write_experiment_payloads(
        filter_matching_keys(experiments_df, runs_df, EXPERIMENT_KEY), runs_df, tmp_path
    )

    runs_by_experiment = brute_force.group_runs_by_experiment(awkward)
    expected = {}
    for key, dataset_id, name, _, nested_runs in brute_force.nest_experiment_runs(
        awkward
    ):
        payload_runs = [
            fields | brute_force.get_run_metadata(run)
            for fields, run in zip(
                nested_runs, runs_by_experiment[dataset_id, key][1].values()
            )
        ]
        expected[f"{key}.json"] = {
            "name": name,
            "dataset_id": dataset_id,
            "experiment_runs": payload_runs,
        }
    assert {path: load(text) for path, text in read_files(tmp_path).items()} == expected
