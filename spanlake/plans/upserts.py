"""Idempotent upserts into stored tables. Reapplying the same input leaves the data values unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.keyed import get_latest_per_key
from spanlake.operators.feedback import (
    EVALUATION_FIELDS,
    EVALUATION_STATE_SCHEMA,
    get_evaluation_changes,
    merge_evaluation_states,
)
from spanlake.operators.reconciliation import get_span_changes
from spanlake.schemas import SPAN_KEY, TABLE_SCHEMAS
from spanlake.sources.versioned_table import VERSION_COLUMN, VersionedTable


class SpanStore:
    """Versioned store of target spans, with a quarantine table for source rows that have a null span ID.

    An upsert writes only the input spans. Superseded versions are deduplicated on read and during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.spans = VersionedTable(
            spark, f"{folder}/spans", f"{TABLE_SCHEMAS['target_spans']}, action string"
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", TABLE_SCHEMAS["spans"]
        )

    def upsert(self, spans: DataFrame) -> None:
        """Insert new spans and update outdated ones, using the last source record for each span."""
        version = self.spans.last_version() + 1
        changes = get_span_changes(spans, self.read())
        null_key_rows = spans.where("span_id IS NULL").join(
            self.quarantine.read(), "ord", "left_anti"
        )
        run_concurrently(
            self.spark,
            lambda: self.spans.append(changes, version),
            lambda: self.quarantine.append(null_key_rows),
        )
        self.spans.compact_if_due(version, lambda _df: self.read())

    def read(self) -> DataFrame:
        """Return the latest row per span, with the last upsert's `action` (`kept` if the span was not in its input)."""
        value_cols = ["indexed_at", "end_time", "status_code"]
        latest_spans = get_latest_per_key(
            self.spans.read_versioned(),
            SPAN_KEY,
            [VERSION_COLUMN, *value_cols, "action"],
            F.struct(VERSION_COLUMN, *value_cols),
        )
        last_action = F.when(
            F.col(VERSION_COLUMN) == self.spans.last_version(), F.col("action")
        )
        return latest_spans.select(
            *SPAN_KEY,
            *value_cols,
            F.coalesce(last_action, F.lit("kept")).alias("action"),
        )


class EvaluationStore:
    """Versioned store of each span's current evaluations. A merge writes only the affected keys."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark, folder, f"{EVALUATION_STATE_SCHEMA}, action string"
        )

    def merge(self, feedback: DataFrame) -> None:
        """Merge a batch of feedback. Each field takes the value with the highest `ord`, regardless of batch order."""
        version = self._table.last_version() + 1
        self._table.append(
            get_evaluation_changes(
                merge_evaluation_states(self._table.read()), feedback
            ),
            version,
        )
        self._table.compact_if_due(version, lambda _df: self._folded())

    def read(self) -> DataFrame:
        """Return one row per span and evaluation name, with the `action` taken by the last merge."""
        return self._folded().select(
            "project", "span_id", "name", *EVALUATION_FIELDS, "action"
        )

    def _folded(self) -> DataFrame:
        last_action = F.max(
            F.when(F.col(VERSION_COLUMN) == self._table.last_version(), F.col("action"))
        )
        action = F.coalesce(last_action, F.lit("unchanged")).alias("action")
        return merge_evaluation_states(self._table.read_versioned(), action)
