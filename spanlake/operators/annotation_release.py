"""Determine when a human annotation can be loaded into the target.

The target accepts an annotation only after it has indexed the span, and only while the span is
younger than `MAX_AGE`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.feedback import is_human
from spanlake.functions.times import timestamp_literal, to_micros, utc_date
from spanlake.operators.spans import get_latest_spans
from spanlake.schemas import SPAN_KEY

MAX_AGE = timedelta(days=31)
LOADED = "loaded"
PENDING = "pending"
EXPIRED = "expired"
FAILED = "failed"


def annotation_deadline() -> Column:
    """Return the latest timestamp at which a span's annotations are accepted, or null if it has no start time."""
    return F.timestamp_micros(F.unix_micros("start_time") + to_micros(MAX_AGE))


def get_span_readiness(spans: DataFrame, target_spans: DataFrame) -> DataFrame:
    """Return the latest `start_time` and earliest `indexed_at` for each span in either the source or the target."""
    all_spans = spans.select(*SPAN_KEY, "ord", "start_time").unionByName(
        target_spans.select(*SPAN_KEY, "indexed_at"), allowMissingColumns=True
    )
    return (
        all_spans.where("span_id IS NOT NULL")
        .groupBy(*SPAN_KEY)
        .agg(
            F.max_by("start_time", "ord").alias("start_time"),
            F.min("indexed_at").alias("indexed_at"),
        )
    )


def release_outcome(as_of: datetime, ready_outcome: str) -> Column:
    """Return `expired` if past the deadline, `ready_outcome` if the span is indexed, and `pending` otherwise.

    Expects the columns produced by `get_span_readiness`.
    """
    now = timestamp_literal(as_of)
    return (
        F.when(annotation_deadline() < now, EXPIRED)
        .when(F.col("indexed_at") <= now, ready_outcome)
        .otherwise(PENDING)
    )


def pending_outcome(as_of: datetime | None) -> Column:
    """Derive the outcome from the target's `has_span` and `start_time`. Nothing expires if `as_of` is None."""
    is_expired = (
        annotation_deadline() < timestamp_literal(as_of) if as_of else F.lit(False)
    )
    return (
        F.when(F.isnull("has_span"), PENDING)
        .when(is_expired, EXPIRED)
        .otherwise(LOADED)
    )


def count_outcomes(
    df: DataFrame, outcomes: Sequence[str] = (LOADED, PENDING, EXPIRED)
) -> DataFrame:
    """Count the rows with each `outcome` per project."""
    return df.groupBy("project").agg(
        *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes)
    )


def forecast_expiry(
    feedback: DataFrame, spans: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the annotated spans that expire on each upcoming UTC day per project, with a running total."""
    annotation_counts = (
        feedback.where(is_human())
        .groupBy(*SPAN_KEY)
        .agg(F.count("*").alias("annotations"))
    )
    daily_counts = (
        get_latest_spans(spans, "start_time")
        .where(annotation_deadline() >= timestamp_literal(as_of))
        .join(annotation_counts, SPAN_KEY)
        .groupBy("project", utc_date(annotation_deadline()).alias("expiry_date"))
        .agg(
            F.count("*").alias("expiring_spans"),
            F.sum("annotations").alias("expiring_annotations"),
        )
    )
    cumulative_window = Window.partitionBy("project").orderBy("expiry_date")
    return daily_counts.withColumn(
        "cumulative_spans", F.sum("expiring_spans").over(cumulative_window)
    )
