"""Reconcile source spans with the spans previously loaded into the target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table
from spanlake.functions import json_values as js
from spanlake.functions.binding import with_columns_evaluated_once
from spanlake.operators.spans import get_latest_spans
from spanlake.schemas import SPAN_KEY

# Columns compared to detect changes between two versions of a span.
_VERSION = "struct(end_time, status_code)"


def reconcile(spans: DataFrame, target_spans: DataFrame) -> DataFrame:
    """Count, per project, the spans that match, are stale, are missing from the target or exist only in the target."""
    source_versions = spans.groupBy(*SPAN_KEY).agg(
        F.expr(f"max_by({_VERSION}, ord) AS wanted"), F.count("*").alias("source_rows")
    )
    target_versions = target_spans.groupBy(
        *SPAN_KEY, F.expr(f"{_VERSION} AS held")
    ).agg(F.count("*").alias("target_rows"))
    target_status = (
        join_lookup_table(target_versions, source_versions, SPAN_KEY)
        .groupBy(*SPAN_KEY)
        .agg(
            F.expr("bool_or(held = wanted) AS is_current"),
            F.expr("sum(target_rows) - 1 AS surplus"),
        )
    )
    combined = target_status.unionByName(
        source_versions.drop("wanted"), allowMissingColumns=True
    )
    project_counts = combined.groupBy("project").agg(
        F.expr("count_if(is_current) AS matched"),
        F.expr("count_if(NOT is_current) AS stale"),
        F.expr(
            "count_if(source_rows > 0 AND span_id IS NOT NULL) - count(is_current) AS missing"
        ),
        F.expr("count(surplus) - count(is_current) AS extra"),
        F.expr("sum(if(span_id IS NULL, source_rows, 0)) AS unkeyed_rows"),
        F.expr("coalesce(sum(surplus), 0) AS surplus_rows"),
    )
    return project_counts.withColumn("complete", F.expr("missing = 0 AND stale = 0"))


def find_partially_loaded_traces(
    spans: DataFrame, target_spans: DataFrame
) -> DataFrame:
    """Find traces with only some of their spans in the target, and count the resulting broken parent links."""
    target_keys = (
        target_spans.select(*SPAN_KEY).distinct().withColumn("loaded", F.lit(True))
    )
    latest_spans = get_latest_spans(spans, "trace_id", "parent_id").join(
        target_keys, SPAN_KEY, "left"
    )
    missing_parents = latest_spans.where("loaded IS NULL").selectExpr(
        "project", "span_id AS parent_id", "true AS parent_missing"
    )
    traces = (
        join_lookup_table(
            latest_spans.where("trace_id IS NOT NULL"),
            missing_parents,
            ["parent_id", "project"],
        )
        .groupBy("project", "trace_id")
        .agg(
            F.expr("count(*) AS span_count"),
            F.expr("count(loaded) AS loaded_spans"),
            F.expr("count_if(loaded AND parent_missing) AS broken_links"),
            F.expr("bool_or(loaded IS NULL AND parent_id IS NULL) AS root_missing"),
        )
    )
    return traces.where("loaded_spans > 0 AND loaded_spans < span_count")


def get_span_changes(spans: DataFrame, target_spans: DataFrame) -> DataFrame:
    """Return each span's latest version as a target row with its upsert `action`. Assumes a deduplicated target."""
    source = get_latest_spans(spans.selectExpr("*", f"{_VERSION} AS wanted"), "wanted")
    target = target_spans.selectExpr(*SPAN_KEY, "indexed_at", f"{_VERSION} AS held")
    return source.join(target, SPAN_KEY, "left").selectExpr(
        *SPAN_KEY,
        "wanted.*",
        "indexed_at",
        "CASE WHEN held IS NULL THEN 'inserted' WHEN held = wanted THEN 'unchanged' ELSE 'updated' END AS action",
    )


def get_example_lineage(
    examples: DataFrame, spans: DataFrame, target_spans: DataFrame
) -> DataFrame:
    """Count span-derived examples per dataset and project, and how many have their span in the source or target."""
    origin = F.col("origin")
    example_links = (
        with_columns_evaluated_once(examples, origin=js.parse_object(F.col("metadata")))
        .select(
            "dataset_id", *(js.as_string(origin[name]).alias(name) for name in SPAN_KEY)
        )
        .dropna()
        .groupBy(*SPAN_KEY, "dataset_id")
        .agg(F.count("*").alias("examples"))
    )
    span_presence = (
        spans.selectExpr(*SPAN_KEY, "true AS is_source")
        .union(target_spans.selectExpr(*SPAN_KEY, "false"))
        .groupBy(*SPAN_KEY)
        .agg(
            F.expr("bool_or(is_source) AS sourced"),
            F.expr("bool_or(NOT is_source) AS loaded"),
        )
    )
    return (
        join_lookup_table(example_links, span_presence, SPAN_KEY)
        .groupBy("dataset_id", "project")
        .agg(
            F.expr("sum(examples) AS linked_examples"),
            F.expr("count(*) AS distinct_spans"),
            F.expr("sum(if(sourced, examples, 0)) AS in_source"),
            F.expr("sum(if(loaded, examples, 0)) AS in_target"),
            F.expr("count_if(sourced AND NOT loaded) AS to_load"),
        )
    )
