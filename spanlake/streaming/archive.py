"""Import each project's spans as its traces file lands in an archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.keyed import get_latest_per_key
from spanlake.core.listing import watch_files
from spanlake.core.scratch import ScratchDirectory
from spanlake.functions import json_values as js
from spanlake.operators.outcomes import get_project_outcomes
from spanlake.schemas import SPAN_TEXT_KEYS
from spanlake.sources import archive_records
from spanlake.sources.archive import TRACES, FolderArchive, with_path_metadata
from spanlake.sources.json_arrays import ArrayScan
from spanlake.sources.ledger import FAILED, IMPORTED
from spanlake.sources.target import SPANS, TraceTarget
from spanlake.sources.versioned_table import VERSION_COLUMN, VersionedTable
from spanlake.streaming.job import StreamJob

_OUTCOME_COLUMNS = ("status", "message", "span_count", "distinct_traces")


class ArchiveImporter(StreamJob):
    """Imports spans from a stream of file notifications, each with the file's archive `path` and `size`.

    A project's outcome is recorded only after its spans are written and published. A repeated
    notification, for example after a failed import or a batch replay, replaces that project's data.
    """

    def __init__(self, spark: SparkSession, folder: str, archive_folder: str):
        super().__init__(spark, folder)
        self._archive_folder = archive_folder
        self.target = TraceTarget(spark, f"{folder}/target")
        schema = "project string, status string, message string, span_count bigint, distinct_traces bigint"
        self._outcomes = VersionedTable(spark, f"{folder}/outcomes", schema)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with FolderArchive(
            self.spark, self._archive_folder, entries=batch_df
        ) as archive:
            scan = archive.scan(
                archive.files_of(TRACES),
                archive_records.TRACKED_SPAN_KEYS,
                keep_errors=True,
            )
            outcomes_df, span_files = run_concurrently(
                self.spark,
                lambda: archive.scratch.stage(_outcomes(scan)),
                lambda: self.target.write(SPANS, archive_records.read_spans(scan)),
            )
            self.target.publish(
                outcomes_df.where(F.col("status") == IMPORTED), [span_files]
            )
            self._outcomes.append(outcomes_df)

    def result(self) -> DataFrame:
        return get_latest_per_key(
            self._outcomes.read_versioned(),
            ["project"],
            _OUTCOME_COLUMNS,
            VERSION_COLUMN,
        )


class ArchiveWatcher(ArchiveImporter):
    """Discovers new archive files itself, so it is started without an input stream. Files must appear atomically.

    Each batch imports the files reported by `watch_files` whose project has no outcome yet or has only failed.
    """

    def prepare(self) -> DataFrame:
        return with_path_metadata(watch_files(self.spark, self._archive_folder)).where(
            F.col("kind") == TRACES
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        completed_df = self._outcomes.read().where(F.col("status") != FAILED)
        with ScratchDirectory(self.spark, "arrivals") as scratch:
            pending_files_df = scratch.stage(
                batch_df.join(completed_df, "project", "left_anti").select(
                    "path", "size"
                )
            )
            if not pending_files_df.isEmpty():
                super().absorb(pending_files_df, batch_id)


def _outcomes(scan: ArrayScan) -> DataFrame:
    trace_id = js.as_text(F.col("record")[SPAN_TEXT_KEYS["trace_id"]])
    trace_counts_df = (
        scan.records()
        .groupBy("project")
        .agg(F.count_distinct(trace_id).alias("traces"))
    )
    return (
        get_project_outcomes(scan)
        .join(trace_counts_df, "project", "left")
        .selectExpr(
            "project",
            "status",
            "message",
            "trace_count AS span_count",
            f"if(status = '{IMPORTED}', traces, 0) AS distinct_traces",
        )
    )
