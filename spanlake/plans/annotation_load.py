"""Load human annotations once the target is ready for them, and retry pending ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import checkpoint, stage
from spanlake.functions.feedback import is_human
from spanlake.functions.times import timestamp_literal, to_micros
from spanlake.operators.annotation_release import (
    EXPIRED,
    FAILED,
    LOADED,
    PENDING,
    count_outcomes,
    release_outcome,
)
from spanlake.operators.feedback import (
    group_annotations_by_span,
    clean_annotations,
    find_oversized_notes,
)
from spanlake.operators.wide import ANNOTATION, with_cells
from spanlake.schemas import SPAN_KEY, TABLE_SCHEMAS
from spanlake.sources.versioned_table import VersionedTable
from spanlake.sources.wide_table import WideTable


def load_feedback(
    feedback: DataFrame, readiness: DataFrame, as_of: datetime, folder: str
) -> DataFrame:
    """Run `load_annotations` on human feedback rows. Spans with oversized notes fail without blocking other spans."""
    failed_spans = stage(find_oversized_notes(feedback))
    cleaned = clean_annotations(
        group_annotations_by_span(feedback.join(failed_spans, SPAN_KEY, "left_anti"))
    )
    return load_annotations(
        cleaned.unionByName(failed_spans, allowMissingColumns=True),
        readiness,
        as_of,
        folder,
    )


def load_annotations(
    annotations: DataFrame, readiness: DataFrame, as_of: datetime, folder: str
) -> DataFrame:
    """Classify cleaned per-span annotations as loaded, pending or expired, and return the outcome per span.

    `readiness` comes from `get_span_readiness`. Writes three tables under the new `folder`: the wide
    `annotations`, a per-project `report`, and `pending`, which can be passed unchanged to a later call.
    Spans with null `values` are reported as failed.
    """
    outcome = F.when(F.isnull("values"), FAILED).otherwise(
        release_outcome(as_of, LOADED)
    )
    classified = checkpoint(
        annotations.join(readiness, SPAN_KEY, "left").withColumn("outcome", outcome)
    )

    def filter_by_outcome(outcome_value: str) -> DataFrame:
        return classified.where(F.col("outcome") == outcome_value).select(
            "project", "span_id", "values", "notes"
        )

    run_concurrently(
        annotations.sparkSession,
        lambda: WideTable.write(
            with_cells(filter_by_outcome(LOADED), ANNOTATION), f"{folder}/annotations"
        ),
        lambda: filter_by_outcome(PENDING).write.parquet(f"{folder}/pending"),
        lambda: count_outcomes(
            classified, (LOADED, PENDING, EXPIRED, FAILED)
        ).write.parquet(f"{folder}/report"),
    )
    name_count_sql = "bigint(array_size(map_keys(values))) AS annotation_names"
    return classified.selectExpr(
        "project", "span_id", name_count_sql, "start_time", "outcome"
    )


class AnnotationQueue:
    """Retry queue for human feedback rows bound for the target. Each row is released or expired exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{TABLE_SCHEMAS['feedback']}, attempts bigint, outcome string, settled_at timestamp_ltz"
        self.spark = spark
        self.released = VersionedTable(spark, f"{folder}/released", schema)
        self.expired = VersionedTable(spark, f"{folder}/expired", schema)
        self.pending = VersionedTable(spark, f"{folder}/pending", schema)

    def run(self, feedback: DataFrame, readiness: DataFrame, as_of: datetime) -> None:
        """Process pending and new rows as of the given time.

        A run is identified by its `as_of`. Repeating a completed run is a no-op, and an interrupted
        run must be retried before a later one can start.
        """
        version = to_micros(as_of)
        completed_version = self.pending.last_version()
        if version <= completed_version:
            return
        started_version = max(self.released.last_version(), self.expired.last_version())
        if started_version not in (completed_version, version):
            raise RuntimeError(
                f"the run as of epoch microsecond {started_version} was interrupted; repeat it first"
            )

        is_eligible = (
            is_human()
            & F.col("span_id").isNotNull()
            & F.coalesce(F.col("created_at") <= timestamp_literal(as_of), F.lit(True))
        )
        pending_rows = self.pending.read(before=version)
        seen_rows = pending_rows.union(self.released.read(before=version)).union(
            self.expired.read(before=version)
        )
        new_rows = feedback.where(is_eligible).join(seen_rows, "ord", "left_anti")
        processed_rows = (
            join_lookup_table(
                pending_rows.unionByName(new_rows, allowMissingColumns=True),
                readiness,
                SPAN_KEY,
            )
            .withColumn("attempts", F.expr("coalesce(attempts, 0) + 1"))
            .withColumn("outcome", release_outcome(as_of, "released"))
            .withColumn(
                "settled_at",
                F.when(F.col("outcome") != "pending", timestamp_literal(as_of)),
            )
            .select(*pending_rows.columns)
            .transform(checkpoint)
        )
        run_concurrently(
            self.spark,
            lambda: self.released.append(
                processed_rows.where("outcome = 'released'"), version
            ),
            lambda: self.expired.append(
                processed_rows.where("outcome = 'expired'"), version
            ),
        )
        self.pending.replace(processed_rows.where("outcome = 'pending'"), version)

    def rows(self) -> DataFrame:
        """Return all rows processed so far, with their `outcome`, `attempts` and `settled_at` columns."""
        return (
            self.released.read().union(self.expired.read()).union(self.pending.read())
        )
