"""Tests for the change feed between versions, checked against hand-computed cases and reference counts."""

import random
from collections import Counter

from spanlake import cli
from spanlake.operators.change_feed import diff_values, get_trace_changes
from spanlake.plans.dataset_refresh import refresh_datasets
from spanlake.plans.trace_import import refresh_traces
from spanlake.sources.archive import FolderArchive
from spanlake.sources.target import SPANS, DatasetTarget, TraceTarget
from tests.support.records import make_feedback_record, span
from tests.support.tables import assert_same_rows, write_archive


def load_archives_sequentially(job, target, folder, *archives):
    for i, files in enumerate(archives):
        with FolderArchive(
            target.spark, write_archive(folder / f"archive-{i}", files)
        ) as archive:
            job(archive, target, folder)
    return target


def test_diff_values_matches_multiset_difference(spark):
    rng = random.Random(1)
    choices = [None, "", "1", "é"]

    def generate_rows(count):
        def generate_values():
            return [
                (field, rng.choice("st"), rng.choice(choices))
                for field in rng.sample("abc", rng.randrange(4))
            ]

        return [
            (rng.choice(choices), rng.choice(choices), generate_values())
            for _ in range(count)
        ]

    common_rows = generate_rows(300)
    snapshots = (
        common_rows + generate_rows(100),
        common_rows + generate_rows(100) + [("hot", None, [("a", "s", "1")])] * 500,
    )
    before, after = (
        Counter((*row[:2], *entry) for row in rows for entry in row[2])
        for rows in snapshots
    )
    after.subtract(before)
    schema = "x string, y string, values array<struct<field:string,value_type:string,value:string>>"
    changes_df = diff_values(
        *(spark.createDataFrame(rows, schema) for rows in snapshots), ["x", "y"]
    )
    assert_same_rows(
        changes_df,
        [
            (*key, delta)
            for key, delta in after.items()
            if delta and key[-1] is not None
        ],
    )


def test_trace_change_feed_reads_only_changed_projects(spark, tmp_path):
    # Both instants map to the same local time in the test session's time zone.
    times = "2024-11-03 03:45:00", "2024-11-03 04:45:00"
    old_files = {
        "projects/same/traces.json": [span("a")],
        "projects/p/traces.json": [
            span("moved", x=1, y=2),
            span("edited", n=1, start_time=f"{times[0]}Z"),
            span(None),
        ],
        "projects/p/evaluations.json": [
            make_feedback_record("edited", "n", "LLM", "good", 0.5)
        ],
    }
    new_files = old_files | {
        "projects/p/traces.json": [
            span("edited", n="1", start_time=f"{times[1]}Z"),
            span("moved", y=2, x=1),
        ],
        "projects/p/evaluations.json": [
            make_feedback_record("edited", "n", "LLM", "good", 0.25)
        ],
        "projects/p/annotations.json": [
            make_feedback_record("moved", "n", "HUMAN", "up")
        ],
    }
    target = load_archives_sequentially(
        refresh_traces,
        TraceTarget(spark, tmp_path / "target"),
        tmp_path,
        old_files,
        new_files,
    )
    # Deliberately corrupt the unchanged project's file so that any attempt to read it fails.
    (
        tmp_path / "target" / target.table(SPANS).of("same").files.first().file
    ).write_bytes(b"")
    edits = [("n", "number", "1", -1), ("n", "string", "1", 1)]
    edits += [("start_time", "time", times[0], -1), ("start_time", "time", times[1], 1)]
    edits += [
        ("eval.n.score", "number", "0.5", -1),
        ("eval.n.score", "number", "0.25", 1),
    ]
    expected = [("spans", "p", "edited", *edit) for edit in edits]
    expected += [
        ("spans", "p", None, key, "string", text, -1)
        for key, text in [("trace_id", "t"), ("name", "chat")]
    ]
    expected += [("annotations", "p", "moved", "annotation.n.label", "string", "up", 1)]
    assert_same_rows(get_trace_changes(target, 0), expected)
    assert get_trace_changes(target, 1).isEmpty()


def test_dataset_change_feed_excludes_unchanged_datasets(spark, tmp_path):
    old_files = {
        f"datasets/dataset_{name}_examples.json": [
            {"id": "e", "input": {"q": "old", "n": 1}}
        ]
        for name in "ab"
    }
    old_files["datasets/datasets.json"] = [{"id": "a"}, {"id": "b"}]
    runs = [{"dataset_example_id": "e", "output": "x", "ms": 3}] * 2
    new_files = old_files | {
        "datasets/dataset_a_examples.json": [
            {"id": "e", "input": {"q": "new", "n": 1}}
        ],
        "datasets/dataset_a_experiments.json": [{"name": "trial", "task_runs": runs}],
    }
    load_archives_sequentially(
        refresh_datasets,
        DatasetTarget(spark, tmp_path / "target"),
        tmp_path,
        old_files,
        new_files,
    )
    path_args = f"--target={tmp_path}/target", f"--output={tmp_path}/feed"
    assert cli.main(["changes", "--flow=datasets-experiments", *path_args]) == 0
    expected = [
        ("examples", "a", "e", "q", "old", -1),
        ("examples", "a", "e", "q", "new", 1),
        ("experiments", "a", None, "name", "trial", 1),
        ("experiments", "a", None, "runs_count", "2", 1),
        ("runs", "a", "e", "output", "x", 2),
        ("runs", "a", "e", "extras", '{"ms":3}', 2),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/feed").drop("experiment_id", "value_type"),
        expected,
    )
