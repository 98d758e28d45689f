"""Tests for the span tables that operators produce alongside their reports, and for tree traversal edge cases."""

import math
import random

import pytest

from spanlake.operators import responses, trees
from spanlake.operators.attributes import repair_spans
from spanlake.operators.spans import limit_per_project, deduplicate_spans, sample_traces
from spanlake.plans.upserts import SpanStore
from spanlake.queries import spans as span_queries
from spanlake.queries import sql_for
from spanlake.sources.tables import SourceTables
from tests.support import brute_force
from tests.support.plain_json import load
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    write_tables,
)


@pytest.fixture
def source(spark, awkward):
    return SourceTables(spark, awkward.folder)


def test_deduplicate_keeps_latest_record_and_all_null_key_rows(source, awkward):
    expected_sql = "FROM spans QUALIFY span_id IS NULL OR ord = max(ord) OVER (PARTITION BY project, span_id)"
    assert_same_rows(
        deduplicate_spans(source["spans"]).spans, awkward.sql(expected_sql)
    )


def test_limit_per_project_keeps_rows_with_lowest_ord(source, awkward):
    expected_sql = """FROM (SELECT unnest([1, 5, 150]) AS cap, * FROM spans)
                  QUALIFY row_number() OVER (PARTITION BY cap, project ORDER BY ord) <= cap"""
    assert_same_rows(
        limit_per_project(source["spans"], [1, 5, 150]).spans, awkward.sql(expected_sql)
    )


def test_repair_changes_only_targeted_attributes_and_is_idempotent(source, awkward):
    repaired_df = repair_spans(source["spans"]).checkpoint()
    assert_same_rows(repaired_df.drop("attributes"), source["spans"].drop("attributes"))
    attributes_by_ord = dict(collect_rows(repaired_df.select("ord", "attributes")))
    for span in awkward.spans:
        if isinstance(load(span.attributes), dict):
            assert load(attributes_by_ord[span.ord]) == brute_force.repair_attributes(
                load(span.attributes)
            )
        else:
            assert attributes_by_ord[span.ord] == span.attributes
    assert_same_rows(repair_spans(repaired_df), repaired_df)


def test_upsert_is_idempotent(spark, source, tmp_path):
    store = SpanStore(spark, tmp_path)
    store.spans.replace(source["target_spans"])
    store.upsert(source["spans"])
    first_upsert_df = store.read()
    store.upsert(source["spans"])
    assert_same_rows(
        store.read(),
        first_upsert_df.replace(["inserted", "updated"], "unchanged", "action"),
    )
    assert_same_rows(store.quarantine.read(), source["spans"].where("span_id IS NULL"))


def test_upsert_writes_only_incoming_spans_until_compaction(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr("spanlake.sources.versioned_table.COMPACT_EVERY", 3)
    store = SpanStore(spark, tmp_path)
    existing_df = source["target_spans"]
    store.spans.replace(existing_df)
    span = {"ord": 1, "project": "a new project", "span_id": "a"}
    store.upsert(make_dataframe(spark, "spans", [span | {"status_code": "UNSET"}]))
    assert store.spans.read().count() == existing_df.count() + 1

    store.upsert(make_dataframe(spark, "spans", [span | {"status_code": "OK"}]))
    assert (
        store.spans.read().count()
        == existing_df.select("project", "span_id").distinct().count() + 1
    )
    assert_same_rows(
        store.read().where("action != 'kept'").select("status_code", "action"),
        [("OK", "updated")],
    )


def test_failed_and_malformed_listings_are_reported(spark):
    api_responses = [
        (200, '{"data": []}'),
        (500, '{"data": []}'),
        (None, None),
        (200, '{"data": ['),
        (200, '{"data": {}}'),
    ]
    rows = [
        {"response_id": i, "resource": "projects", "http_status": status, "body": body}
        for i, (status, body) in enumerate(api_responses)
    ]
    problems_df = responses.find_unusable_listings(
        make_dataframe(spark, "api_responses", rows * 2)
    ).select("response_id", "problem")
    assert_same_rows(
        problems_df, [(1, "failed"), (2, "failed"), (3, "malformed"), (4, "malformed")]
    )


def test_trial_sample_reports_every_trace_and_samples_expected_fraction(spark, tables):
    report_df = span_queries.sample_trial_traces(spark, tables.folder).checkpoint()
    expected_sql = """SELECT project, trace_id, count(DISTINCT spans.ord), count(DISTINCT feedback.ord)
                  FROM spans LEFT JOIN feedback USING (project, span_id) WHERE trace_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows(report_df.drop("sampled"), tables.sql(expected_sql))
    for traces in brute_force.group_by(
        collect_rows(report_df), lambda row: row[0]
    ).values():
        sampled_count = sum(row[-1] for row in traces)
        assert sampled_count >= 1 and abs(
            sampled_count - 0.05 * len(traces)
        ) <= 2 + math.sqrt(len(traces))


def test_sample_contains_complete_traces_and_feedback_regardless_of_row_order(
    source, awkward
):
    sample = sample_traces(source["spans"], source["feedback"], 0.3)
    assert_same_rows(
        sample_traces(
            source["spans"].orderBy("name").repartition(5), source["feedback"], 0.3
        ).report,
        sample.report,
    )
    sampled_trace_keys = set(
        collect_rows(sample.report.where("sampled").select("project", "trace_id"))
    )
    expected_spans = [
        span
        for span in awkward.spans
        if (span.project, span.trace_id) in sampled_trace_keys
    ]
    span_keys = {
        (span.project, span.span_id)
        for span in expected_spans
        if span.span_id is not None
    }
    assert_same_rows(
        sample.spans.select("ord"), [(span.ord,) for span in expected_spans]
    )
    assert_same_rows(
        sample.feedback.select("ord"),
        [
            (row.ord,)
            for row in awkward.feedback
            if (row.project, row.span_id) in span_keys
        ],
    )


def test_traverse_ancestors_handles_chain_of_thousands_of_spans(spark):
    num_spans = 3000
    edges_df = spark.range(num_spans).selectExpr(
        "'p' AS project",
        "string(id) AS span_id",
        "string(nullif(id - 1, -1)) AS parent_id",
        "id AS weight",
    )
    result_df = trees.traverse_ancestors(edges_df, ["weight"]).select(
        "span_id", "state", "top", "depth", "height", "weight"
    )
    assert_same_rows(
        result_df,
        [
            (str(i), "rooted", "0", i, num_spans - 1 - i, sum(range(i, num_spans)))
            for i in range(num_spans)
        ],
    )


@pytest.mark.parametrize(
    "name", ["span_tree_depths", "subtree_token_rollup", "trace_critical_path"]
)
def test_tree_queries_handle_deep_forests_with_missing_parents_and_cycles(
    spark, tmp_path, awkward, name
):
    rng = random.Random(5)
    parent_overrides = {0: None, 100: "missing", 200: "200", 300: "337", 400: None}
    parent_ids = {
        i: parent_overrides.get(i, str(max(i - i % 100, i - rng.randint(1, 3))))
        for i in range(500)
    }
    rows = [
        vars(rng.choice(awkward.spans))
        | {"ord": i, "project": "p", "span_id": str(i), "parent_id": parent_ids[i]}
        for i in parent_ids
    ]
    forest = write_tables(tmp_path, spans=rows)
    assert_same_rows(
        getattr(span_queries, name)(spark, forest.folder), forest.sql(sql_for(name))
    )
