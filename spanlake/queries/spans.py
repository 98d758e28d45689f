"""Queries that prepare, repair, validate and analyse spans."""

from pyspark.sql import DataFrame, SparkSession

from spanlake.core.concurrency import run_concurrently
from spanlake.core.scratch import resolve_output_dir
from spanlake.functions.repair import DOCUMENTS_SUFFIX, PARAMETERS_SUFFIX
from spanlake.operators import attributes, reconciliation, traces, trees
from spanlake.operators.annotation_release import MAX_AGE
from spanlake.operators.spans import limit_per_project, deduplicate_spans, sample_traces
from spanlake.plans.upserts import SpanStore
from spanlake.sources.tables import SourceTables

# Per-project span limits for a full export from a server that caps its responses, and for a trial export.
SPAN_CAPS = (100_000, 100)
TRIAL_SAMPLE_FRACTION = 0.05
TOP_DOCUMENTS = 10


def cap_spans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each project's first spans up to each cap and return a report of what was truncated."""
    capped = limit_per_project(SourceTables(spark, data_dir)["spans"], SPAN_CAPS)
    capped.spans.write.partitionBy("cap").parquet(
        resolve_output_dir(spark, output, "cap-spans").path("spans")
    )
    return capped.report


def collapse_repeated_spans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated spans and return a report of the spans that had duplicates."""
    deduplicated = deduplicate_spans(SourceTables(spark, data_dir)["spans"])
    deduplicated.spans.write.parquet(
        resolve_output_dir(spark, output, "collapse-spans").path("spans")
    )
    return deduplicated.report


def sample_trial_traces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deterministic sample of whole traces and their feedback, and report whether each trace was sampled."""
    source = SourceTables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "trial-sample")
    sample = sample_traces(source["spans"], source["feedback"], TRIAL_SAMPLE_FRACTION)
    run_concurrently(
        spark,
        lambda: sample.spans.write.parquet(output_dir.path("spans.parquet")),
        lambda: sample.feedback.write.parquet(output_dir.path("feedback.parquet")),
    )
    return sample.report


def repair_span_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the spans with each `.documents` attribute normalised to a list, and return the repaired values."""
    spans = SourceTables(spark, data_dir).spread("spans")
    resolve_output_dir(spark, output, "repair-documents").stage(
        attributes.repair_spans(spans, [DOCUMENTS_SUFFIX]), "spans"
    )
    return attributes.get_repaired_documents(spans)


def repair_span_parameters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the spans with each `.parameters` attribute normalised to valid JSON, and return the repaired values."""
    spans = SourceTables(spark, data_dir).spread("spans")
    resolve_output_dir(spark, output, "repair-parameters").stage(
        attributes.repair_spans(spans, [PARAMETERS_SUFFIX]), "spans"
    )
    return attributes.get_repaired_parameters(spans)


def span_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types, sizes and observed time range of each project's attributes."""
    return attributes.profile_attributes(SourceTables(spark, data_dir).spread("spans"))


def top_retrieved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently retrieved documents for each project."""
    return attributes.get_top_documents(
        SourceTables(spark, data_dir).spread("spans"), TOP_DOCUMENTS
    )


def upsert_spans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert source spans into a partially loaded target and return its spans with the action taken on each."""
    source = SourceTables(spark, data_dir)
    store = SpanStore(
        spark, resolve_output_dir(spark, output, "upsert-spans").path("target")
    )
    store.spans.replace(source["target_spans"])
    store.upsert(source["spans"])
    return store.read().select(
        "project", "span_id", "end_time", "status_code", "action"
    )


def reconcile_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile target spans against source spans for each project."""
    source = SourceTables(spark, data_dir)
    return reconciliation.reconcile(source["spans"], source["target_spans"])


def partly_loaded_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traces that were only partially loaded into the target."""
    source = SourceTables(spark, data_dir)
    return reconciliation.find_partially_loaded_traces(
        source["spans"], source["target_spans"]
    )


def broken_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traces with structural or timing defects."""
    return traces.find_broken_traces(SourceTables(spark, data_dir)["spans"])


def trace_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spans and their feedback into one summary row per trace."""
    source = SourceTables(spark, data_dir)
    return traces.summarize_traces(source["spans"], source["feedback"])


def daily_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model calls, errors and tokens by project, day and model."""
    return traces.compute_daily_token_usage(SourceTables(spark, data_dir)["spans"])


def approx_trace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trace and span counts, per project and overall, to size a migration."""
    return traces.approx_trace_counts(SourceTables(spark, data_dir)["spans"])


def approx_annotatable_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of traces within the annotation age limit, per project and day."""
    return traces.approx_rolling_trace_counts(
        SourceTables(spark, data_dir)["spans"], MAX_AGE.days
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per project and span kind."""
    return traces.compute_latency_percentiles(SourceTables(spark, data_dir)["spans"])


def span_tree_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's root and depth, flagging missing parents and cycles."""
    return trees.compute_span_depths(SourceTables(spark, data_dir)["spans"])


def subtree_token_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up span, token and error counts over each span and its descendants."""
    return trees.compute_subtree_totals(SourceTables(spark, data_dir)["spans"])


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each root's critical path: the chain of last-finishing spans that determined request latency."""
    return trees.find_critical_paths(SourceTables(spark, data_dir)["spans"])
