"""Test that streaming results are independent of batch boundaries, arrival order, crashes and compaction."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spanlake.queries import sql_for, streams
from spanlake.schemas import TABLE_SCHEMAS
from spanlake.sources import versioned_table
from spanlake.sources.tables import SourceTables
from spanlake.streaming.archive import ArchiveWatcher
from spanlake.streaming.experiments import ExperimentProgress
from spanlake.streaming.feedback import AnnotationReleaser, LatestEvaluations
from spanlake.streaming.replay import ReplaySource
from spanlake.streaming.spans import (
    ConversationSessionizer,
    HourlySpanCounts,
    SpanLoader,
)
from tests.support import brute_force
from tests.support.plain_json import load_object
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    write_archive,
)

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def crash_once_after_writing(job, failing_batch_id):
    """Make the job fail once between writing a batch and committing its checkpoint, so the batch is replayed."""
    original_absorb = job.absorb
    pending_errors = [OSError("made-up failure for the test")]

    def absorb_and_fail_once(batch, batch_id):
        original_absorb(batch, batch_id)
        if batch_id == failing_batch_id and pending_errors:
            raise pending_errors.pop()

    job.absorb = absorb_and_fail_once


@pytest.fixture
def rough_ride(spark, awkward, tmp_path, monkeypatch):
    """Return a function that streams tables through a job in four micro-batches, with a crash and frequent compaction."""
    monkeypatch.setattr(versioned_table, "COMPACT_EVERY", 2)

    def run(job, *table_names):
        sources = [
            ReplaySource(
                SourceTables(spark, awkward.folder)[name], tmp_path / f"feed-{name}", 4
            )
            for name in table_names
        ]
        for source in sources:
            for batch_index in range(4):
                source.deliver(batch_index)
        crash_once_after_writing(job, 1)
        with pytest.raises(StreamingQueryException, match="made-up"):
            job.start(*(source.stream() for source in sources)).awaitTermination()
        restarted_query = job.start(*(source.stream() for source in sources))
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
            3,
        ]
        return job.result()

    return run


@pytest.mark.parametrize(
    ("job", "inputs", "query"),
    [
        (HourlySpanCounts, ["spans"], "stream_hourly_span_counts"),
        (ConversationSessionizer, ["spans"], "stream_conversation_sessions"),
        (LatestEvaluations, ["feedback"], "stream_latest_evaluations"),
        (
            AnnotationReleaser,
            ["feedback", "target_spans"],
            "stream_release_annotations",
        ),
    ],
)
def test_results_match_reference_sql_after_crash_recovery(
    spark, awkward, tmp_path, rough_ride, job, inputs, query
):
    assert_same_rows(
        rough_ride(job(spark, tmp_path), *inputs), awkward.sql(sql_for(query))
    )


def test_spans_are_repaired_and_null_key_rows_quarantined_exactly_once(
    spark, awkward, tmp_path, rough_ride
):
    job = SpanLoader(spark, tmp_path)
    attributes_by_ord = dict(
        collect_rows(rough_ride(job, "spans").select("ord", "attributes"))
    )
    latest_spans = {
        (span.project, span.span_id): span
        for span in awkward.spans
        if span.span_id is not None
    }.values()
    expected = {
        span.ord: brute_force.repair_attributes(load_object(span.attributes))
        for span in latest_spans
    }
    assert {
        ordinal: load_object(text) for ordinal, text in attributes_by_ord.items()
    } == expected
    assert_same_rows(
        job.quarantine.read(), awkward.sql("FROM spans WHERE span_id IS NULL")
    )


def test_span_batch_is_read_once_and_null_key_rows_are_quarantined_unchanged(
    spark, tmp_path
):
    job = SpanLoader(spark, tmp_path / "odd [job]")
    input_dir = tmp_path / "inbox"
    raw_attributes = '{"a.parameters": {}}'
    null_key_rows = [{"ord": 5, "attributes": raw_attributes}] * 2 + [
        {"ord": None, "name": "n"},
        {"ord": 6, "project": None},
    ]
    keyed_rows = [
        {"ord": ordinal, "span_id": "a", "attributes": raw_attributes}
        for ordinal in (1, 2, 2)
    ] + [{"span_id": "", "project": None}]
    input_dir.mkdir()
    for step, rows in enumerate(
        [keyed_rows + null_key_rows, keyed_rows[:1], null_key_rows[:1], []]
    ):
        pq.write_table(make_arrow_table("spans", rows), input_dir / f"{step}.parquet")
        query = job.start(
            spark.readStream.schema(TABLE_SCHEMAS["spans"]).parquet(str(input_dir))
        )
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )
    loaded_df = job.result().select("project", "span_id", "ord", "attributes")
    assert_same_rows(
        loaded_df, [("p", "a", 2, '{"a.parameters":"{}"}'), (None, "", 3, None)]
    )
    assert_same_rows(
        job.quarantine.read(),
        make_arrow_table("spans", null_key_rows + null_key_rows[:1]),
    )


def test_attributes_column_is_stored_but_pruned_from_load_report(
    spark, awkward, tmp_path
):
    report_df = streams.stream_load_spans(spark, awkward.folder, tmp_path)
    assert "attributes#" not in get_physical_plan(report_df)
    stored_df = SpanLoader(spark, tmp_path).result()
    assert not stored_df.where("attributes IS NOT NULL").isEmpty()
    assert_same_rows(report_df, stored_df.select(*report_df.columns))


def test_each_run_is_stored_once_as_valid_or_rejected(
    spark, awkward, tmp_path, rough_ride
):
    job = ExperimentProgress(
        spark, tmp_path, SourceTables(spark, awkward.folder)["examples"]
    )
    assert_same_rows(
        rough_ride(job, "task_runs"),
        list(brute_force.stream_experiment_progress(awkward)),
    )
    assert_same_rows(
        job.valid_runs.read().select("ord"),
        [row[:1] for row in brute_force.convert_task_runs(awkward)],
    )
    assert_same_rows(
        job.rejected_runs.read().select("ord"),
        [row[:1] for row in brute_force.rejected_task_runs(awkward)],
    )


def test_late_arriving_request_merges_two_session_windows(spark, tmp_path):
    job = ConversationSessionizer(spark, tmp_path / "job")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batch(*minutes):
        rows = [
            {
                "span_id": str(minute),
                "session_id": "s",
                "start_time": NOON + timedelta(minutes=minute),
            }
            for minute in minutes
        ]
        pq.write_table(
            make_arrow_table("spans", rows), input_dir / f"{minutes[0]}.parquet"
        )
        job.start(
            spark.readStream.schema(TABLE_SCHEMAS["spans"]).parquet(str(input_dir))
        ).awaitTermination()
        return job.result().select("requests")

    assert_same_rows(run_batch(0, 60), [(1,), (1,)])
    assert_same_rows(run_batch(30, 60), [(3,)])


def test_annotation_is_released_once_regardless_of_arrival_order(spark, tmp_path):
    job = AnnotationReleaser(spark, tmp_path / "job")
    input_dirs = [tmp_path / "feedback", tmp_path / "target_spans"]

    def run_batch(step, annotated, indexed):
        annotations = [{"ord": step, "span_id": annotated, "annotator_kind": "HUMAN"}]
        for input_dir, rows in zip(
            input_dirs, (annotations, [{"span_id": indexed, "indexed_at": NOON}])
        ):
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(input_dir.name, rows), input_dir / f"{step}.parquet"
            )
        input_streams = (
            spark.readStream.schema(TABLE_SCHEMAS[input_dir.name]).parquet(
                str(input_dir)
            )
            for input_dir in input_dirs
        )
        job.start(*input_streams).awaitTermination()
        return job.result().select("span_id", "state")

    assert_same_rows(run_batch(0, annotated="a", indexed="b"), [("a", "held")])
    assert_same_rows(
        run_batch(1, annotated="b", indexed="a"), [("a", "released"), ("b", "released")]
    )
    assert_same_rows(
        run_batch(2, annotated="c", indexed="a"),
        [("a", "released"), ("b", "released"), ("c", "held")],
    )


def test_incoming_annotations_are_joined_once_with_duplicate_null_or_empty_keys(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = AnnotationReleaser(spark, tmp_path / "job")
    input_dirs = [tmp_path / "feedback", tmp_path / "target_spans"]
    original_append = versioned_table.VersionedTable.append
    join_counts = []

    def append_and_count_joins(table, df, *args, **kwargs):
        join_counts.append(get_physical_plan(df).count("SortMergeJoin"))
        original_append(table, df, *args, **kwargs)

    def run_batch(step, annotations, spans):
        for input_dir, rows in zip(
            input_dirs,
            ([row | {"annotator_kind": "HUMAN"} for row in annotations], spans),
        ):
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(input_dir.name, rows), input_dir / f"{step}.parquet"
            )
        job.start(
            *(
                spark.readStream.schema(TABLE_SCHEMAS[path.name]).parquet(str(path))
                for path in input_dirs
            )
        ).awaitTermination()
        return job.result().select("ord", "state")

    monkeypatch.setattr(
        versioned_table.VersionedTable, "append", append_and_count_joins
    )
    duplicate_rows = [{"ord": 1, "span_id": "a"}, {"ord": 2, "span_id": ""}] * 2
    null_key_rows = [{"ord": 3, "span_id": "a", "project": None}, {"ord": 4}]
    spans = [
        {"span_id": "a", "project": project, "indexed_at": NOON}
        for project in ("p", "p", None)
    ]
    unchanged_states = [(1, "released"), (1, "released"), (3, "held")]
    assert_same_rows(
        run_batch(0, duplicate_rows + null_key_rows, [*spans, {"span_id": ""}]),
        unchanged_states + [(2, "held")] * 2,
    )
    assert sum(join_counts) == 2
    assert_same_rows(
        run_batch(1, [], [{"span_id": "", "indexed_at": NOON}]),
        unchanged_states + [(2, "released")] * 2,
    )


def test_annotation_writes_for_skewed_span_key_are_distributed_across_tasks(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    job = AnnotationReleaser(spark, tmp_path / "job")
    input_dirs = [tmp_path / "feedback", tmp_path / "target_spans"]
    for step, indexed_span_id in enumerate(["other", "hot"]):
        annotations = [
            {"ord": 4000 * step + i, "span_id": "hot", "annotator_kind": "HUMAN"}
            for i in range(4000)
        ]
        for input_dir, rows in zip(
            input_dirs,
            (annotations, [{"span_id": indexed_span_id, "indexed_at": NOON}]),
        ):
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(input_dir.name, rows), input_dir / f"{step}.parquet"
            )
        job.start(
            *(
                spark.readStream.schema(TABLE_SCHEMAS[path.name]).parquet(str(path))
                for path in input_dirs
            )
        ).awaitTermination()
    assert_same_rows(
        job.result().select("ord", "state"),
        [(ordinal, "released") for ordinal in range(8000)],
    )
    for table, rows in (("parked", 4000), ("released", 8000)):
        rows_per_task = [
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "job" / table).rglob("*.parquet")
        ]
        assert sum(rows_per_task) == rows and max(rows_per_task) < rows / 3


def test_archive_watcher_imports_each_project_exactly_once(spark, tmp_path):
    record = {"context.span_id": "s", "context.trace_id": "t", "name": "n"}
    archive = write_archive(
        tmp_path / "archive",
        {
            "projects/_a b+%20é/traces.json": [record, record],
            "projects/bad/traces.json": "[",
        },
    )
    job = ArchiveWatcher(spark, tmp_path / "job", archive)
    crash_once_after_writing(job, 0)
    with pytest.raises(StreamingQueryException, match="made-up"):
        job.start().awaitTermination()
    write_archive(
        archive,
        {
            "projects/k=v/traces.json": [record],
            "projects/k=v/backup/traces.json": [record],
        },
    )
    job.start().awaitTermination()
    write_archive(archive, {"projects/empty/traces.json": ""})
    for _ in range(2):
        job.start().awaitTermination()
    expected = [
        ("_a b+%20é", "imported", 2),
        ("bad", "skipped", 0),
        ("k=v", "imported", 1),
        ("empty", "skipped", 0),
    ]
    assert_same_rows(job.result().select("project", "status", "span_count"), expected)
    assert_same_rows(
        job.target.spans().select("project", "pos"),
        [("_a b+%20é", 0), ("_a b+%20é", 1), ("k=v", 0)],
    )
