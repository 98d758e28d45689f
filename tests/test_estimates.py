"""Tests that approximate queries stay within their documented error bounds."""

import math

from spanlake.operators import traces
from spanlake.queries import spans as queries
from tests.support.tables import assert_same_rows, collect_rows


def assert_estimates_close(actual, exact, first_estimate_index):
    """Assert that columns before `first_estimate_index` match exactly and the rest are within max(2, 5%)."""
    actual, exact = sorted(collect_rows(actual)), sorted(collect_rows(exact))
    assert [row[:first_estimate_index] for row in actual] == [
        row[:first_estimate_index] for row in exact
    ]
    for actual_row, exact_row in zip(actual, exact):
        for estimate, count in zip(
            actual_row[first_estimate_index:],
            exact_row[first_estimate_index:],
            strict=True,
        ):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_trace_counts(spark, tables):
    exact_sql = """SELECT if(grouping(project), 'all', 'project'), coalesce(project, ''), count(*),
                   count(DISTINCT trace_id), count(DISTINCT span_id)
               FROM spans GROUP BY ROLLUP (project)"""
    assert_estimates_close(
        queries.approx_trace_counts(spark, tables.folder), tables.sql(exact_sql), 3
    )


def test_annotatable_traces(spark, tables):
    exact_sql = """WITH dated AS (SELECT project, trace_id, make_timestamp(epoch_us(start_time))::DATE AS day FROM spans
                              WHERE trace_id IS NOT NULL AND start_time IS NOT NULL)
               SELECT d.project, d.day, count(*), count(DISTINCT trace_id)
               FROM (SELECT DISTINCT project, day FROM dated) d
               JOIN dated r ON r.project = d.project AND r.day BETWEEN d.day - 30 AND d.day GROUP BY ALL"""
    assert_estimates_close(
        queries.approx_annotatable_traces(spark, tables.folder),
        tables.sql(exact_sql),
        3,
    )


def test_latency_percentiles(spark, tables):
    exact_sql = """SELECT project, coalesce(span_kind, 'UNKNOWN'),
                   list_sort(list(epoch_us(end_time) - epoch_us(start_time)))
               FROM (FROM spans WHERE span_id IS NOT NULL QUALIFY ord = max(ord) OVER (PARTITION BY project, span_id))
               WHERE end_time >= start_time GROUP BY ALL"""
    durations = {
        (project, kind): values
        for project, kind, values in collect_rows(tables.sql(exact_sql))
    }
    for project, kind, count, *estimates, max_duration in collect_rows(
        queries.approx_latency_percentiles(spark, tables.folder)
    ):
        sorted_durations = durations.pop((project, kind))
        assert (count, max_duration) == (
            len(sorted_durations),
            sorted_durations[-1],
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count) + 1
            assert (
                sorted_durations[max(low, 1) - 1]
                <= estimate
                <= sorted_durations[min(high, count) - 1]
            )
    assert not durations


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    columns = (
        "'p' AS project",
        "string(id div 2) AS trace_id",
        "string(id) AS span_id",
        "timestamp_seconds(id % 3 * 86400) AS start_time",
    )
    spans_df = spark.range(240_000).selectExpr(*columns)
    duplicated_df = spans_df.union(spans_df).repartition(3)
    counts_df = traces.approx_trace_counts(spans_df).drop("row_count")
    assert_estimates_close(
        counts_df,
        spark.sql(
            "VALUES ('all', '', 120000, 240000), ('project', 'p', 120000, 240000)"
        ),
        2,
    )
    assert_same_rows(
        traces.approx_trace_counts(duplicated_df).drop("row_count"), counts_df
    )
    rolling_df = traces.approx_rolling_trace_counts(spans_df, 2).selectExpr(
        "unix_date(day)", "approx_traces"
    )
    assert_estimates_close(
        rolling_df, spark.sql("VALUES (0, 80000), (1, 120000), (2, 120000)"), 1
    )
    assert_same_rows(
        traces.approx_rolling_trace_counts(duplicated_df, 2).selectExpr(
            "unix_date(day)", "approx_traces"
        ),
        rolling_df,
    )
