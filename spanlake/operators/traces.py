"""Aggregate spans into trace summaries, daily metrics and latency percentiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table, total
from spanlake.functions.feedback import is_human
from spanlake.functions.times import duration_us, utc_date, utc_day_number
from spanlake.operators.spans import get_latest_spans, is_error, token_count
from spanlake.schemas import SPAN_KEY, TRACE_KEY

# Theta sketches keep the 2**14 smallest hashes. Counts are exact below that, with a 0.8% standard error above it.
SKETCH_BITS = 14


def summarize_traces(spans: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return one row per trace with its span, error, token and feedback counts, time range and root span name."""
    enriched_spans = spans.withColumns(
        {
            "failed": is_error(),
            "tokens": token_count(),
            "root_ord": F.expr("if(parent_id IS NULL, ord, NULL)"),
        }
    )
    latest_spans = get_latest_spans(
        enriched_spans,
        "trace_id",
        "name",
        "start_time",
        "end_time",
        "failed",
        "tokens",
        "root_ord",
    )
    feedback_flags = feedback.groupBy(*SPAN_KEY).agg(
        F.bool_or(~is_human()).alias("evaluated"),
        F.bool_or(is_human()).alias("annotated"),
    )
    summaries = (
        latest_spans.where("trace_id IS NOT NULL")
        .join(feedback_flags, SPAN_KEY, "left")
        .groupBy(*TRACE_KEY)
        .agg(
            F.count("*").alias("span_count"),
            F.count_if("failed").alias("error_spans"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("tokens").alias("total_tokens"),
            F.min_by("name", "root_ord").alias("root_name"),
            F.count_if("evaluated").alias("evaluated_spans"),
            F.count_if("annotated").alias("annotated_spans"),
        )
    )
    return summaries.selectExpr("project", "* EXCEPT (project)")


def find_broken_traces(spans: DataFrame) -> DataFrame:
    """Return traces that do not have exactly one root, or that have orphaned spans or invalid timestamps."""
    latest_spans = get_latest_spans(
        spans, "trace_id", "parent_id", "start_time", "end_time"
    )
    parents = latest_spans.selectExpr(
        "project",
        "span_id AS parent_id",
        "true AS has_parent",
        "start_time AS parent_start",
        "end_time AS parent_end",
    )
    joined = join_lookup_table(
        latest_spans.where("trace_id IS NOT NULL"), parents, ["parent_id", "project"]
    )
    trace_stats = joined.groupBy("project", "trace_id").agg(
        F.expr("count(*) AS span_count"),
        F.expr("count_if(parent_id IS NULL) AS roots"),
        F.expr("count_if(parent_id IS NOT NULL AND has_parent IS NULL) AS orphans"),
        F.expr("count_if(start_time IS NULL OR end_time IS NULL) AS untimed"),
        F.expr("count_if(end_time < start_time) AS reversed"),
        F.expr(
            "count_if(start_time < parent_start OR end_time > parent_end) AS outside_parent"
        ),
    )
    return trace_stats.where(
        "roots != 1 OR orphans + untimed + reversed + outside_parent > 0"
    )


def compute_daily_token_usage(spans: DataFrame) -> DataFrame:
    """Aggregate LLM calls, errors and tokens by project, UTC day and model, with each model's daily token share."""
    columns = (
        "span_kind",
        "start_time",
        "model",
        "status_code",
        "prompt_tokens",
        "completion_tokens",
    )
    usage = (
        get_latest_spans(spans, *columns)
        .where("span_kind = 'LLM' AND start_time IS NOT NULL")
        .groupBy(
            "project",
            utc_date(F.col("start_time")).alias("day"),
            F.expr("coalesce(model, 'unknown') AS model"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_error()).alias("errors"),
            total("prompt_tokens").alias("prompt_tokens"),
            total("completion_tokens").alias("completion_tokens"),
            F.expr(
                "count_if(prompt_tokens IS NULL AND completion_tokens IS NULL) AS unmetered_calls"
            ),
        )
    )
    daily_tokens = F.sum(token_count()).over(Window.partitionBy("project", "day"))
    return usage.withColumn("token_share", F.try_divide(token_count(), daily_tokens))


def compute_latency_percentiles(spans: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute p50, p95, p99 and max duration per project and span kind, with a relative rank error of 1/`accuracy`."""
    durations = get_latest_spans(
        spans.withColumn("duration", duration_us()), "span_kind", "duration"
    ).where("duration >= 0")
    latency_stats = durations.groupBy(
        "project", F.expr("coalesce(span_kind, 'UNKNOWN') AS span_kind")
    ).agg(
        F.count("*").alias("span_count"),
        F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.max("duration").alias("max_us"),
    )
    return latency_stats.selectExpr(
        "project",
        "span_kind",
        "span_count",
        "q[0] AS p50_us",
        "q[1] AS p95_us",
        "q[2] AS p99_us",
        "max_us",
    )


def _distinct_sketch(column_name: str) -> Column:
    # Hash the id first because sketches ignore empty strings, which are valid ids.
    return F.theta_sketch_agg(
        F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name)), SKETCH_BITS
    )


def approx_trace_counts(spans: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct trace and span counts, per project and overall.

    The overall row merges the per-project sketches, so the spans are read only once.
    """
    project_sketches = spans.groupBy("project").agg(
        F.count("*").alias("row_count"),
        _distinct_sketch("trace_id").alias("traces"),
        _distinct_sketch("span_id").alias("spans"),
    )
    overall_sketches = project_sketches.agg(
        F.lit("all").alias("scope"),
        F.lit("").alias("project"),
        total("row_count").alias("row_count"),
        *(
            F.theta_union_agg(name, SKETCH_BITS).alias(name)
            for name in ("traces", "spans")
        ),
    )
    return overall_sketches.unionByName(
        project_sketches.withColumn("scope", F.lit("project"))
    ).select(
        "scope",
        "project",
        "row_count",
        F.theta_sketch_estimate("traces").alias("approx_traces"),
        F.theta_sketch_estimate("spans").alias("approx_spans"),
    )


def approx_rolling_trace_counts(spans: DataFrame, window_days: int) -> DataFrame:
    """Return row and approximate trace counts over the trailing `window_days` days, per project and active UTC day."""
    daily_sketches = (
        spans.where("trace_id IS NOT NULL AND start_time IS NOT NULL")
        .groupBy("project", utc_day_number(F.col("start_time")).alias("day_number"))
        .agg(
            F.count("*").alias("day_rows"), _distinct_sketch("trace_id").alias("traces")
        )
    )
    window = (
        Window.partitionBy("project")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "project",
        F.date_from_unix_date("day_number").alias("day"),
        F.sum("day_rows").over(window).alias("window_rows"),
        F.theta_sketch_estimate(
            F.theta_union_agg("traces", SKETCH_BITS).over(window)
        ).alias("approx_traces"),
    )
