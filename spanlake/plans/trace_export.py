"""Export projects, with their spans and feedback, to an archive."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.filesystem import HadoopDirectory
from spanlake.core.keyed import filter_matching_keys, total
from spanlake.core.listing import list_files
from spanlake.core.scratch import ScratchDirectory, checkpoint
from spanlake.functions.feedback import is_human
from spanlake.operators.datasets import ERROR
from spanlake.operators.feedback import filter_feedback_by_spans
from spanlake.operators.outcomes import EXPORTED
from spanlake.operators.spans import limit_per_project, select_projects
from spanlake.sources import archive_records, source_records
from spanlake.sources.archive import (
    ANNOTATIONS,
    EVALUATIONS,
    METADATA,
    OTHER_KIND,
    TRACES,
    with_path_metadata,
    is_valid_file_name,
    project_path,
)
from spanlake.sources.json_documents import write_arrays, write_files
from spanlake.sources.reports import TRACE_EXPORT_REPORT, write_project_report

_COUNT_COLUMN_BY_KIND = {
    TRACES: "span_count",
    EVALUATIONS: "evaluation_count",
    ANNOTATIONS: "annotation_count",
}


def export_traces(
    projects: DataFrame,
    spans: DataFrame,
    feedback: DataFrame,
    archive_folder: str,
    results_folder: str,
    project_names: Sequence[str] | None = None,
    span_cap: int | None = None,
) -> DataFrame:
    """Write each project's archive files and the export report, and return the report.

    Spans and feedback are written with all their input columns (see `source_records`). Traces are counted by
    `trace_id`, falling back to the first column whose name contains those words; if there is none, the count is 0.

    `project_names` filters the export; an empty list exports nothing. If `span_cap` is set, each project is
    limited to its first `span_cap` rows and the report includes a `dropped_spans` column. A project whose name
    is not a valid directory name is reported as an error.

    Files are overwritten but never deleted. If an earlier export left a stale file that this one would not overwrite,
    such as annotations that have since been removed, nothing is written and `FileExistsError` is raised.
    """
    spark = projects.sparkSession
    is_exportable = is_valid_file_name(
        F.col("project"), HadoopDirectory(spark, archive_folder).max_name_bytes()
    )
    selected_projects = select_projects(projects, project_names)
    exportable_projects = selected_projects.where(is_exportable)
    span_records = source_records.build_span_records(spans)
    feedback_records = source_records.build_feedback_records(feedback)
    spans = filter_matching_keys(
        select_projects(span_records.rows, project_names),
        exportable_projects,
        ["project"],
    )
    dropped_counts = None
    if span_cap is not None:
        capped = limit_per_project(spans, [span_cap])
        spans, dropped_counts = capped.spans, capped.report.selectExpr(
            "project", "dropped AS dropped_spans"
        )
    metadata = exportable_projects.where("metadata IS NOT NULL").select(
        project_path(METADATA), archive_records.metadata_document().alias("text")
    )
    serialized_feedback = filter_feedback_by_spans(
        select_projects(feedback_records.rows, project_names), spans
    ).select(
        "project",
        "ord",
        "annotator_kind",
        source_records.feedback_record(feedback_records).alias("text"),
    )

    with ScratchDirectory(spark, "export") as scratch:
        count_exprs = F.count("*").alias("span_count"), F.count_distinct(
            "trace_id"
        ).alias("trace_count")
        staged_feedback, span_counts = run_concurrently(
            spark,
            lambda: scratch.stage(serialized_feedback),
            lambda: checkpoint(spans.groupBy("project").agg(*count_exprs)),
        )
        statuses = selected_projects.select(
            "project", F.when(is_exportable, EXPORTED).otherwise(ERROR).alias("status")
        )
        report = _build_report(statuses, span_counts, staged_feedback)
        report = checkpoint(
            report
            if dropped_counts is None
            else report.join(dropped_counts, "project", "left").fillna(0)
        )
        _check_no_stale_files(report, metadata.select("path"), archive_folder)
        run_concurrently(
            spark,
            lambda: _write_spans(
                spans, source_records.span_record(span_records), report, archive_folder
            ),
            lambda: _write_feedback(staged_feedback, report, archive_folder),
            lambda: write_files(metadata, archive_folder),
        )
    error_message = F.when(
        F.col("status") == ERROR, "Project name cannot be used as a folder name"
    )
    write_project_report(
        report.withColumn("error", error_message),
        f"{results_folder}/{TRACE_EXPORT_REPORT}",
    )
    return report


def _build_report(
    statuses: DataFrame, span_counts: DataFrame, feedback: DataFrame
) -> DataFrame:
    feedback_counts = feedback.groupBy("project").agg(
        F.count_if(~is_human()).alias("evaluation_count"),
        F.count_if(is_human()).alias("annotation_count"),
    )
    return (
        statuses.join(span_counts, "project", "left")
        .join(feedback_counts, "project", "left")
        .fillna(0)
    )


def _write_spans(
    spans: DataFrame, record_col: Column, report: DataFrame, archive_folder: str
) -> None:
    records = spans.select("*", project_path(TRACES))
    span_count = report.agg(total("span_count")).first()[0]
    write_arrays(
        records,
        _get_output_paths(report, TRACES),
        archive_folder,
        ["ord"],
        record_col,
        span_count,
    )


def _write_feedback(
    feedback: DataFrame, report: DataFrame, archive_folder: str
) -> None:
    records = feedback.select(
        "*", project_path(F.when(is_human(), ANNOTATIONS).otherwise(EVALUATIONS))
    )
    write_arrays(
        records,
        _get_output_paths(report, EVALUATIONS, ANNOTATIONS),
        archive_folder,
        ["ord"],
    )


def _get_output_paths(report: DataFrame, *kinds: str) -> DataFrame:
    """Return the output paths for the given file kinds. Only files with at least one record are written."""
    path_dfs = (
        report.where(F.col(_COUNT_COLUMN_BY_KIND[kind]) > 0).select(project_path(kind))
        for kind in kinds
    )
    return reduce(DataFrame.union, path_dfs)


def _check_no_stale_files(
    report: DataFrame, metadata_paths: DataFrame, archive_folder: str
) -> None:
    spark = report.sparkSession
    if not HadoopDirectory(spark, f"{archive_folder}/projects").exists():
        return
    files = with_path_metadata(list_files(spark, archive_folder))
    existing_files = files.where(F.col("kind") != OTHER_KIND).join(
        report, "project", "left_semi"
    )
    stale_file = existing_files.join(
        _get_output_paths(report, *_COUNT_COLUMN_BY_KIND).union(metadata_paths),
        "path",
        "left_anti",
    ).first()
    if stale_file:
        raise FileExistsError(
            f"{archive_folder} holds {stale_file.path}, which is out of date; export into a new folder"
        )
