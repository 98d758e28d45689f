"""Span selection operators: project filtering, deduplication, row limits and trace sampling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import (
    filter_matching_keys,
    get_latest_per_key,
    join_lookup_table,
    total,
)
from spanlake.core.ordering import get_values_at_ranks
from spanlake.core.scratch import stage
from spanlake.functions import json_values as js
from spanlake.schemas import SPAN_KEY, TRACE_KEY


def is_error() -> Column:
    return F.col("status_code").eqNullSafe("ERROR")


def token_count() -> Column:
    """Return prompt plus completion tokens, treating null counts as 0."""
    return F.expr("coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)")


def select_projects(df: DataFrame, project_names: Sequence[str] | None) -> DataFrame:
    """Filter to the given projects. `None` selects all projects and an empty list selects none."""
    return (
        df
        if project_names is None
        else df.where(F.col("project").isin(list(project_names)))
    )


def get_latest_spans(spans: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest record for each span, excluding rows with a null span id."""
    return get_latest_per_key(spans.where("span_id IS NOT NULL"), SPAN_KEY, columns)


@dataclass(frozen=True)
class Selection:
    """The span rows selected by an operator and a report describing the selection."""

    spans: DataFrame
    report: DataFrame


def deduplicate_spans(spans: DataFrame) -> Selection:
    """Keep the latest record for each span and all rows with a null span id, and report the duplicates.

    Versions are compared by content hash to avoid sorting or shuffling wide rows.
    """
    content_hash = js.hash_fields(
        *(name for name in spans.columns if name not in ("ord", *SPAN_KEY))
    )
    versions = (
        spans.where("span_id IS NOT NULL")
        .groupBy(*SPAN_KEY, "end_time", "status_code", content_hash)
        .agg(
            F.count("*").alias("copies"),
            F.min("ord").alias("first_ord"),
            F.max("ord").alias("last_ord"),
        )
    )
    span_stats = versions.groupBy(*SPAN_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_ord").alias("first_ord"),
        F.max("last_ord").alias("kept_ord"),
        F.max_by("end_time", "last_ord").alias("end_time"),
        F.max_by("status_code", "last_ord").alias("status_code"),
    )
    duplicates = stage(
        span_stats.where("copies > 1").selectExpr("project", "* EXCEPT (project)")
    )
    joined = join_lookup_table(
        spans, duplicates.select(*SPAN_KEY, "kept_ord"), SPAN_KEY
    )
    return Selection(
        joined.where("kept_ord IS NULL OR ord = kept_ord").select(*spans.columns),
        duplicates,
    )


def limit_per_project(spans: DataFrame, limits: Sequence[int]) -> Selection:
    """For each limit N, keep the first N rows per project and report the kept and dropped row counts."""
    if not limits or min(limits) < 1:
        raise ValueError("give at least one cap, each of them positive")
    cutoffs = (
        get_values_at_ranks(spans, ["project"], "ord", sorted(set(limits)))
        .groupBy("project")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rank", "ord"))).alias("cutoffs")
        )
        .transform(stage)
    )
    flagged_spans = (
        join_lookup_table(spans, cutoffs, ["project"])
        .withColumn("cap", F.explode(F.lit(sorted(set(limits))).cast("array<bigint>")))
        .withColumn("is_kept", F.expr("coalesce(ord <= cutoffs[cap], true)"))
    )
    trace_stats = flagged_spans.groupBy(*TRACE_KEY, "cap").agg(
        F.count_if("is_kept").alias("kept"),
        F.expr("count_if(NOT is_kept) AS dropped"),
        F.expr("max(ord) FILTER (WHERE is_kept) AS last_ord"),
    )
    report = trace_stats.groupBy("cap", "project").agg(
        F.sum("kept").alias("kept"),
        F.sum("dropped").alias("dropped"),
        F.max("last_ord").alias("last_ord"),
        F.expr("sum(dropped) > 0 AS truncated"),
        F.expr(
            "count_if(trace_id IS NOT NULL AND kept > 0 AND dropped > 0) AS split_traces"
        ),
    )
    return Selection(
        flagged_spans.where("is_kept").select("cap", *spans.columns), report
    )


@dataclass(frozen=True)
class TraceSample(Selection):
    """The spans and feedback of the sampled traces, with one report row per input trace."""

    feedback: DataFrame


def sample_traces(
    spans: DataFrame, feedback: DataFrame, fraction: float, seed: int = 0
) -> TraceSample:
    """Sample approximately `fraction` of each project's traces, keeping whole traces and at least one per project.

    Sampling depends only on a hash of the trace key, so it is deterministic and independent of
    trace size, time, status and feedback.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    trace_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *TRACE_KEY), 1)
    traced_spans = spans.where("trace_id IS NOT NULL")
    threshold = F.greatest(F.min(trace_hash), F.lit(int(fraction * 2**63) - 1)).alias(
        "bar"
    )
    thresholds = traced_spans.groupBy("project").agg(threshold).transform(stage)

    def with_sampled_flag(df: DataFrame) -> DataFrame:
        return join_lookup_table(df, thresholds, ["project"]).withColumn(
            "sampled", trace_hash <= F.col("bar")
        )

    span_counts = traced_spans.groupBy(*SPAN_KEY, "trace_id").agg(
        F.count("*").alias("span_rows")
    )
    feedback_counts = feedback.groupBy(*SPAN_KEY).agg(
        F.count("*").alias("feedback_rows")
    )
    trace_stats = (
        join_lookup_table(span_counts, feedback_counts, SPAN_KEY)
        .groupBy(*TRACE_KEY)
        .agg(
            F.sum("span_rows").alias("span_rows"),
            total("feedback_rows").alias("feedback_rows"),
        )
    )
    sampled_spans = (
        with_sampled_flag(traced_spans).where("sampled").select(*spans.columns)
    )
    return TraceSample(
        spans=sampled_spans,
        report=with_sampled_flag(trace_stats).select(
            "project", "trace_id", "span_rows", "feedback_rows", "sampled"
        ),
        feedback=filter_matching_keys(feedback, sampled_spans, SPAN_KEY).select(
            *feedback.columns
        ),
    )
