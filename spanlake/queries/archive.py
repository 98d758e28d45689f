"""Queries over archives and raw API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.scratch import TableDirectory, resolve_output_dir
from spanlake.operators import archive_audit, outcomes, responses
from spanlake.operators.project_tables import build_project_cells
from spanlake.plans.trace_import import read_projects
from spanlake.sources import archive_records
from spanlake.sources.archive import (
    ANNOTATIONS,
    CATALOGUE,
    EVALUATIONS,
    EXAMPLES,
    EXPERIMENTS,
    METADATA,
    OTHER_KIND,
    TRACES,
    FolderArchive,
    PackedArchive,
    unpack,
)
from spanlake.sources.tables import SourceTables
from spanlake.sources.typed_tables import TypedProjects


def _open_packed_archive(spark: SparkSession, data_dir: str) -> PackedArchive:
    """Open the packed archive as a collection of exports, each with its dataset files in a separate directory."""
    return PackedArchive(
        SourceTables(spark, data_dir).spread("archive_files"), flat_datasets=False
    )


def _unpack_archive(
    output_dir: TableDirectory, data_dir: str, *kinds: str
) -> FolderArchive:
    unpack(
        _open_packed_archive(output_dir.spark, data_dir).files_of(*kinds),
        output_dir.path("archive"),
    )
    return FolderArchive(output_dir.spark, output_dir.path("archive"))


def scan_projects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the archive and list the projects that have a traces file (even an empty one), with their file sizes."""
    output_dir = resolve_output_dir(spark, output, "scan-projects")
    with _unpack_archive(
        output_dir, data_dir, TRACES, EVALUATIONS, ANNOTATIONS, METADATA, OTHER_KIND
    ) as archive:
        return output_dir.stage(
            archive_audit.list_importable_projects(archive), "projects"
        )


def plan_trace_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the trace import and report whether each archived project would be imported, retried or skipped."""
    source = SourceTables(spark, data_dir)
    return archive_audit.plan_trace_import(
        PackedArchive(source["archive_files"]), source["import_ledger"]
    )


def admit_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the dataset import and report whether each dataset in the archive's catalogue would be created."""
    source = SourceTables(spark, data_dir)
    archive = PackedArchive(source.spread("archive_files"))
    return outcomes.get_dataset_outcomes(
        archive.scan(archive.files_of(CATALOGUE, EXAMPLES)), source["target_datasets"]
    )


def validate_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation result for each archive file, and write a report of the files an import would skip."""
    output_dir = resolve_output_dir(spark, output, "validate-archive")
    archive = PackedArchive(SourceTables(spark, data_dir).spread("archive_files"))
    validation_results = output_dir.stage(archive_audit.validate(archive), "verdicts")
    validation_results.where(F.col("verdict") != "ok").write.parquet(
        output_dir.path("problem_files")
    )
    return validation_results


def archive_span_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the span schema of each archived project, distinguishing missing columns from null ones."""
    return archive_audit.profile_span_columns(_open_packed_archive(spark, data_dir))


def scan_spans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all importable traces files into one typed, cleaned table and return it with attributes as an array."""
    output_dir = resolve_output_dir(spark, output, "scan-spans")
    with _unpack_archive(output_dir, data_dir, TRACES) as archive:
        scan = archive.scan(archive.files, archive_records.TRACKED_SPAN_KEYS)
        spans = output_dir.stage(archive_records.read_spans(scan), "spans")
    return spans.withColumn("attributes", F.map_entries("attributes")).drop(
        "times", "lost_documents"
    )


def write_typed_projects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one table per importable project, with its own span and feedback columns, and return the populated cells."""
    output_dir = resolve_output_dir(spark, output, "typed-projects")
    tables = TypedProjects(spark, output_dir.path("projects"))
    with _unpack_archive(
        output_dir, data_dir, TRACES, EVALUATIONS, ANNOTATIONS
    ) as archive:
        tables.write(build_project_cells(read_projects(archive, keep_errors=False)))
    return tables.cells()


def scan_archive_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all evaluation and annotation files into one typed table, preserving record order."""
    output_dir = resolve_output_dir(spark, output, "scan-feedback")
    with _unpack_archive(output_dir, data_dir, EVALUATIONS, ANNOTATIONS) as archive:
        return output_dir.stage(
            archive_records.read_feedback(archive.scan(archive.files)), "feedback"
        )


def scan_archive_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read all example files into one table."""
    output_dir = resolve_output_dir(spark, output, "scan-examples")
    with _unpack_archive(output_dir, data_dir, CATALOGUE, EXAMPLES) as archive:
        return output_dir.stage(
            archive_audit.read_archived_examples(archive), "examples"
        )


def scan_archive_task_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the runs of all archived experiments into one table."""
    output_dir = resolve_output_dir(spark, output, "scan-runs")
    with _unpack_archive(output_dir, data_dir, EXPERIMENTS) as archive:
        return output_dir.stage(archive_audit.read_archived_runs(archive), "runs")


def unwrap_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode raw listing responses into one row per item, and write a report of failed and malformed responses."""
    raw_responses = SourceTables(spark, data_dir)["api_responses"]
    resolve_output_dir(spark, output, "unwrap-listings").stage(
        responses.find_unusable_listings(raw_responses), "unusable_responses"
    )
    return responses.explode_listing_items(raw_responses)


def union_feedback_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each project's raw feedback batches into one ordered table with a single span key."""
    return responses.union_feedback_batches(
        SourceTables(spark, data_dir)["api_responses"]
    )
