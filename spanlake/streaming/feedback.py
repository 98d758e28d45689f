"""Streaming jobs that process feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.keyed import MATCHED, salted_filter_join
from spanlake.functions.feedback import is_human
from spanlake.operators.feedback import (
    EVALUATION_FIELDS,
    EVALUATION_STATE_SCHEMA,
    to_evaluation_states,
    merge_evaluation_states,
)
from spanlake.schemas import SPAN_KEY, TABLE_SCHEMAS
from spanlake.sources.versioned_table import DIVERTED, VersionedTable
from spanlake.streaming.job import StreamJob, with_batch_time


class LatestEvaluations(StreamJob):
    """Maintains each span's latest machine evaluations, with an update count for each."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._states = VersionedTable(
            spark, f"{folder}/evaluations", f"{EVALUATION_STATE_SCHEMA}, updates bigint"
        )

    def prepare(self, feedback_df: DataFrame) -> DataFrame:
        return to_evaluation_states(feedback_df).withColumn("updates", F.lit(1))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._states.append(self._fold(batch_df), batch_id)
        self._states.compact_if_due(batch_id, self._fold)

    def result(self) -> DataFrame:
        states_df = self._fold(self._states.read()).withColumn(
            "last_ord", F.greatest("label_ord", "score_ord")
        )
        return states_df.select(
            "project", "span_id", "name", *EVALUATION_FIELDS, "updates", "last_ord"
        )

    @staticmethod
    def _fold(states_df: DataFrame) -> DataFrame:
        return merge_evaluation_states(states_df, F.sum("updates").alias("updates"))


class AnnotationReleaser(StreamJob):
    """Buffers human annotations until the target reports their span as indexed, then releases each exactly once.

    Reads two streams, feedback and target spans, whose rows may arrive in either order. The state
    store tracks when each span was first indexed. An early annotation is buffered and then released
    in the batch that first sees its span indexed. A stream-stream join would give the same result
    but send all of a hot span's annotations to one task. Salting spreads them across all tasks.
    """

    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.released = VersionedTable(
            spark, f"{folder}/released", TABLE_SCHEMAS["feedback"]
        )
        self._parked = VersionedTable(
            spark, f"{folder}/parked", TABLE_SCHEMAS["feedback"]
        )

    def prepare(self, feedback_df: DataFrame, target_spans_df: DataFrame) -> DataFrame:
        annotations_df = feedback_df.where(is_human() & F.col("span_id").isNotNull())
        # Each annotation triggers a no-op update of its span's state, so that state is emitted in the same batch.
        noop_events_df = annotations_df.selectExpr(*SPAN_KEY, "false AS indexed")
        events_df = noop_events_df.union(
            target_spans_df.where("indexed_at IS NOT NULL").selectExpr(
                *SPAN_KEY, "true"
            )
        )
        index_times_df = (
            with_batch_time(events_df)
            .groupBy(*SPAN_KEY)
            .agg(
                F.expr("min(if(indexed, batch_time, NULL)) AS first_time"),
                F.expr("max(if(indexed, batch_time, NULL)) AS last_time"),
            )
        )
        # Timestamps are only compared for equality, so it is safe if the clock moves backwards after a restart.
        span_states_df = with_batch_time(index_times_df).selectExpr(
            *SPAN_KEY,
            "first_time IS NOT NULL AS indexed",
            "first_time = batch_time AND last_time = batch_time AS newly_indexed",
        )
        return annotations_df.unionByName(span_states_df, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        annotations_df = batch_df.where("indexed IS NULL").drop(
            "indexed", "newly_indexed"
        )
        indexed_df, newly_indexed_df = (
            batch_df.where(flag).select(*SPAN_KEY)
            for flag in ("indexed", "newly_indexed")
        )
        flagged_df = salted_filter_join(
            annotations_df, indexed_df, SPAN_KEY, "left", "ord"
        )
        if not newly_indexed_df.isEmpty():
            releasable_df = salted_filter_join(
                self._parked.read(before=batch_id),
                newly_indexed_df,
                SPAN_KEY,
                "left_semi",
                "ord",
            )
            flagged_df = flagged_df.unionByName(
                releasable_df.withColumn(MATCHED, F.lit(True))
            )
        routed_df = flagged_df.withColumn(DIVERTED, F.isnull(MATCHED)).drop(MATCHED)
        self.released.append(routed_df, batch_id, divert_to=self._parked)
        self._parked.compact_if_due(batch_id, self._still_held)

    def result(self) -> DataFrame:
        columns = ("ord", "project", "span_id", "annotation_name")
        released_df = self.released.read().selectExpr(*columns, "'released' AS state")
        return released_df.union(
            self._still_held(self._parked.read()).selectExpr(*columns, "'held'")
        )

    def _still_held(self, buffered_df: DataFrame) -> DataFrame:
        return buffered_df.join(self.released.read(), "ord", "left_anti")
