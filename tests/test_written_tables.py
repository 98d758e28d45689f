"""Tests for the side-output tables that queries write, read back from their output directories."""

import pytest

from spanlake.queries import archive, datasets, feedback, spans, sql_for
from tests.support import brute_force
from tests.support.plain_json import load, load_object
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Return a function that runs a query and returns its result followed by the named output tables."""

    def run_query(query, *table_names):
        result_df = query(spark, awkward.folder, tmp_path)
        return result_df, *(
            spark.read.parquet(f"{tmp_path}/{name}") for name in table_names
        )

    return run_query


def test_problem_files_are_listed(run, awkward):
    _, problem_files_df = run(archive.validate_archive, "problem_files")
    assert_same_rows(
        problem_files_df,
        [row for row in brute_force.validate_archive(awkward) if row[2] != "ok"],
    )


def test_unusable_responses_are_reported(run, awkward):
    def classify_problem(row):
        items = load_object(row.body).get("data")
        items = (
            brute_force.as_object(items).get("examples")
            if row.resource == "examples"
            else items
        )
        return (
            "failed"
            if row.http_status != 200
            else None if isinstance(items, list) else "malformed"
        )

    _, report_df = run(archive.unwrap_listings, "unusable_responses")
    expected = {
        (row.response_id, classify_problem(row))
        for row in awkward.api_responses
        if row.resource != "feedback"
    }
    assert_same_rows(
        report_df.select("response_id", "problem"), [row for row in expected if row[1]]
    )


def test_retained_spans_are_written_for_each_cap(run, awkward):
    _, capped_df = run(spans.cap_spans, "spans")
    expected_sql = f"""FROM (SELECT *, unnest({list(spans.SPAN_CAPS)}) AS cap FROM spans)
                   QUALIFY row_number() OVER (PARTITION BY cap, project ORDER BY ord) <= cap"""
    assert_same_rows(capped_df, awkward.sql(expected_sql))


def test_deduplicated_spans_are_written(run, awkward):
    _, deduplicated_df = run(spans.collapse_repeated_spans, "spans")
    expected_sql = "FROM spans QUALIFY span_id IS NULL OR ord = max(ord) OVER (PARTITION BY project, span_id)"
    assert_same_rows(deduplicated_df, awkward.sql(expected_sql))


def test_sampled_traces_are_written_with_their_feedback(run, awkward):
    report_df, sampled_spans_df, sampled_feedback_df = run(
        spans.sample_trial_traces, "spans.parquet", "feedback.parquet"
    )
    sampled_trace_keys = set(
        collect_rows(report_df.where("sampled").select("project", "trace_id"))
    )
    expected = [
        span
        for span in awkward.spans
        if (span.project, span.trace_id) in sampled_trace_keys
    ]
    span_keys = {
        (span.project, span.span_id) for span in expected if span.span_id is not None
    }
    assert_same_rows(
        sampled_spans_df, [tuple(vars(span).values()) for span in expected]
    )
    assert_same_rows(
        sampled_feedback_df.select("ord"),
        [
            (row.ord,)
            for row in awkward.feedback
            if (row.project, row.span_id) in span_keys
        ],
    )


@pytest.mark.parametrize(
    ("query", "suffix"),
    [
        (spans.repair_span_documents, ".documents"),
        (spans.repair_span_parameters, ".parameters"),
    ],
)
def test_repaired_spans_are_written_with_other_fields_unchanged(
    run, awkward, query, suffix
):
    _, repaired_df = run(query, "spans")
    assert_same_rows(
        repaired_df.drop("attributes"),
        awkward.sql("SELECT * EXCLUDE (attributes) FROM spans"),
    )
    attributes_by_ord = dict(collect_rows(repaired_df.select("ord", "attributes")))
    for span in awkward.spans:
        attributes_to_repair = {
            key: value
            for key, value in load_object(span.attributes).items()
            if key.endswith(suffix)
        }
        if attributes_to_repair:
            assert load(attributes_by_ord[span.ord]) == load(
                span.attributes
            ) | brute_force.repair_attributes(attributes_to_repair)
        else:
            assert attributes_by_ord[span.ord] == span.attributes


def test_feedback_is_partitioned_by_destination_with_all_columns(run, awkward):
    destinations_df, annotations_df = run(
        feedback.split_feedback, "feedback/destination=annotations"
    )
    assert set(annotations_df.columns) == set(vars(awkward.feedback[0]))
    assert_same_rows(
        annotations_df.select("ord"),
        destinations_df.where("destination = 'annotations'").select("ord"),
    )


def test_rejected_runs_are_quarantined_with_their_raw_text(run, awkward):
    _, quarantine_df = run(datasets.rejected_task_runs, "quarantine")
    raw_run_by_ord = {row.ord: row.run for row in awkward.task_runs}
    assert_same_rows(
        quarantine_df,
        [
            (*row, raw_run_by_ord[row[0]])
            for row in brute_force.rejected_task_runs(awkward)
        ],
    )
