"""Queries that replay the source tables through a streaming job, in several batches and with a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.scratch import resolve_output_dir
from spanlake.sources.archive import TRACES, PackedArchive, unpack
from spanlake.sources.tables import SourceTables
from spanlake.streaming.archive import ArchiveWatcher
from spanlake.streaming.experiments import ExperimentProgress
from spanlake.streaming.feedback import AnnotationReleaser, LatestEvaluations
from spanlake.streaming.replay import replay
from spanlake.streaming.spans import (
    ConversationSessionizer,
    HourlySpanCounts,
    SpanLoader,
)

NUM_REPLAY_BATCHES = 3


def _get_job_folder(spark: SparkSession, output: str | None) -> str:
    return resolve_output_dir(spark, output, "stream").location


def stream_load_spans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load spans from a stream and return the latest version of each."""
    loader = SpanLoader(spark, _get_job_folder(spark, output))
    replay(loader, SourceTables(spark, data_dir)["spans"])
    return loader.result(
        "project",
        "span_id",
        "ord",
        "trace_id",
        "parent_id",
        "name",
        "start_time",
        "end_time",
        "status",
    )


def stream_hourly_span_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor traffic, errors and tokens per project and hour."""
    spans_df = SourceTables(spark, data_dir)["spans"].drop("attributes")
    return replay(HourlySpanCounts(spark, _get_job_folder(spark, output)), spans_df)


def stream_conversation_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group requests into conversation sessions using a 30-minute inactivity gap."""
    spans_df = SourceTables(spark, data_dir)["spans"].drop("attributes")
    return replay(
        ConversationSessionizer(spark, _get_job_folder(spark, output)), spans_df
    )


def stream_latest_evaluations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest machine evaluations for each span."""
    return replay(
        LatestEvaluations(spark, _get_job_folder(spark, output)),
        SourceTables(spark, data_dir)["feedback"],
    )


def stream_release_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Buffer annotations until their span is indexed, and return whether each is released or still held."""
    source = SourceTables(spark, data_dir)
    return replay(
        AnnotationReleaser(spark, _get_job_folder(spark, output)),
        source["feedback"],
        source["target_spans"],
    )


def stream_experiment_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate task runs as they arrive and return the progress of each experiment."""
    source = SourceTables(spark, data_dir)
    return replay(
        ExperimentProgress(spark, _get_job_folder(spark, output), source["examples"]),
        source["task_runs"],
    )


def stream_import_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import each project's spans as archive files arrive in batches, and return the outcome of each traces file."""
    job_dir = resolve_output_dir(spark, output, "stream")
    files = PackedArchive(
        SourceTables(spark, data_dir).spread("archive_files")
    ).files_of(TRACES)
    watcher = ArchiveWatcher(spark, job_dir.location, job_dir.path("archive"))
    for batch in range(NUM_REPLAY_BATCHES):
        unpack(
            files.where(F.pmod(F.xxhash64("path"), F.lit(NUM_REPLAY_BATCHES)) == batch),
            job_dir.path("archive"),
        )
        watcher.start().awaitTermination()
    return watcher.result()
