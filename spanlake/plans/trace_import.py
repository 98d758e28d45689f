"""Resumable import, refresh and restore of archived projects, and deferred loading of held annotations.

Spans and annotations are written first, then the projects are published, then the loss report is written, and the
ledger is written last. An interrupted run is safe to retry: projects that the ledger does not mark as imported
are reloaded, overwriting any data previously loaded for them. Concurrent runs are supported.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.keyed import get_latest_per_key, join_lookup_table
from spanlake.core.scratch import ScratchDirectory, checkpoint
from spanlake.functions import json_values as js
from spanlake.functions.times import parse_time
from spanlake.operators import feedback
from spanlake.operators.annotation_release import (
    LOADED,
    pending_outcome,
    count_outcomes,
)
from spanlake.operators.import_losses import count_feedback_losses, count_project_losses
from spanlake.operators.outcomes import (
    UNCHANGED,
    build_ledger_entries,
    upsert_ledger,
    get_pending_projects,
    get_project_outcomes,
    plan_refresh_actions,
)
from spanlake.operators.spans import select_projects
from spanlake.operators.wide import ANNOTATION, EVAL, with_cells
from spanlake.schemas import SPAN_KEY
from spanlake.sources import archive_records
from spanlake.sources import target as tables
from spanlake.sources.archive import ANNOTATIONS, EVALUATIONS, TRACES, FolderArchive
from spanlake.sources.json_arrays import ArrayScan
from spanlake.sources.ledger import IMPORTED, SKIPPED, read_ledger, write_ledger
from spanlake.sources.reports import (
    ANNOTATION_REPORT,
    LEDGER_FILE,
    write_loss_report,
    write_project_report,
)
from spanlake.sources.target import TraceTarget

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnnotationPolicy:
    """Controls which annotations an import holds back, in addition to those with no matching span.

    `hold_all` holds every annotation, for targets that must index the spans first. `as_of` holds annotations on
    spans that started more than 31 days before that timestamp.
    """

    hold_all: bool = False
    as_of: datetime | None = None


def import_traces(
    archive: FolderArchive,
    target: TraceTarget,
    results_folder: str,
    policy: AnnotationPolicy = AnnotationPolicy(),
) -> DataFrame:
    """Load the projects that are pending according to the ledger in `results_folder`, and return the updated ledger.

    A loss report written alongside the ledger counts the data dropped from each project in the target.
    """
    seen = target.version()
    previous_ledger = _read_previous_ledger(archive, target, results_folder)
    new_entries = load_projects(archive, target, previous_ledger, policy)
    return _record(
        upsert_ledger(previous_ledger, new_entries), target, seen, results_folder
    )


def refresh_traces(
    archive: FolderArchive,
    target: TraceTarget,
    results_folder: str,
    policy: AnnotationPolicy = AnnotationPolicy(),
) -> DataFrame:
    """Incrementally sync the target with a newer archive, producing the same result as a clean import.

    Like `import_traces`, but an imported project is reloaded if the digest of its files has changed since its last
    load. If it no longer has a usable traces file, it is removed from the target and marked `skipped`, so always
    pass the full archive. Returns the updated ledger, with each project's `action` from `plan_refresh_actions`.
    """
    seen = target.version()
    previous_ledger = _read_previous_ledger(archive, target, results_folder)
    actions = checkpoint(
        plan_refresh_actions(archive, previous_ledger, target.projects())
    )
    changed_projects = actions.where(F.col("action") != UNCHANGED).select("project")
    new_entries = _load_projects(
        archive, target, changed_projects, policy, withdraw=True
    )
    return _record(
        upsert_ledger(previous_ledger, new_entries), target, seen, results_folder
    ).join(actions, "project", "left")


def restore_traces(
    target: TraceTarget,
    version: int,
    results_folder: str,
    project_names: Sequence[str] | None = None,
) -> DataFrame:
    """Roll back all projects, or the named ones, to an earlier version of the target and update the ledger.

    The restore is a single new commit that references the earlier files, so it reads no span data and can itself be
    rolled back. Projects added after `version` are removed and marked `skipped`, so the next import reloads them.
    An interrupted restore is safe to retry. Returns the `TraceTarget.changes` that were reverted.
    """
    seen = target.version()
    reverted_changes = checkpoint(
        select_projects(target.at(seen).changes(version), project_names)
    )
    if not reverted_changes.isEmpty():
        restored_projects = (
            target.at(version).projects().join(reverted_changes, "project", "left_semi")
        )
        removed_projects = reverted_changes.join(
            restored_projects, "project", "left_anti"
        ).select(
            "project",
            F.lit(SKIPPED).alias("status"),
            F.lit(f"Withdrawn by restoring version {version}").alias("message"),
            F.lit(0).alias("trace_count"),
            F.lit(datetime.now(UTC).isoformat(timespec="microseconds")).alias(
                "import_date"
            ),
        )
        target.restore(
            version,
            restored_projects.unionByName(removed_projects, allowMissingColumns=True),
            seen,
        )
    with ScratchDirectory(target.spark, "restore") as scratch:
        _record(
            read_ledger(f"{results_folder}/{LEDGER_FILE}", scratch),
            target,
            version,
            results_folder,
        )
    return reverted_changes


def load_projects(
    archive: FolderArchive,
    target: TraceTarget,
    ledger: DataFrame,
    policy: AnnotationPolicy = AnnotationPolicy(),
) -> DataFrame:
    """Load and publish the pending projects. Returns their ledger entries without writing the ledger."""
    return _load_projects(
        archive, target, get_pending_projects(archive, ledger), policy, withdraw=False
    )


def load_held_annotations(
    target: TraceTarget, results_folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Load held annotations whose span exists in the target and, if `as_of` is set, has not expired.

    The load is atomic and idempotent: it makes a single commit and skips spans whose annotations are already loaded.
    If another job modifies the target concurrently, nothing is loaded and `ConcurrentCommitError` is raised.
    Only the files of projects with held annotations are read. Returns all held annotations, one row per span, with
    their `outcome`, and writes a report of outcome counts per project.
    """
    seen = target.version()
    held = checkpoint(target.held_annotations())
    spans, already_loaded = run_concurrently(
        target.spark,
        lambda: target.table(tables.SPANS)
        .among(held)
        .sparse(*SPAN_KEY, "pos", "start_time"),
        lambda: target.table(tables.ANNOTATIONS)
        .among(held)
        .sparse(*SPAN_KEY)
        .withColumn("done", F.lit(True)),
    )
    classified = _with_annotation_outcome(
        held, join_lookup_table(spans, held, SPAN_KEY, "left_semi"), as_of
    ).join(already_loaded, SPAN_KEY, "left")
    classified = checkpoint(
        classified.withColumn(
            "outcome", F.when(F.col("done"), LOADED).otherwise(F.col("outcome"))
        )
    )
    to_load = classified.where((F.col("outcome") == LOADED) & F.isnull("done")).select(
        *held.columns
    )
    if not to_load.isEmpty():
        target.amend(tables.ANNOTATIONS, with_cells(to_load, ANNOTATION), seen)
    write_project_report(
        count_outcomes(classified), f"{results_folder}/{ANNOTATION_REPORT}"
    )
    return classified.drop("done")


def read_projects(
    archive: FolderArchive, projects: DataFrame | None = None, keep_errors: bool = True
) -> ArrayScan:
    """Read the span and feedback files of the given projects, or of all projects by default.

    With `keep_errors`, a read error fails only the affected project; otherwise it fails the entire scan.
    """
    files = archive.files_of(TRACES, EVALUATIONS, ANNOTATIONS)
    files = files if projects is None else files.join(projects, "project", "left_semi")
    return _fail_oversized_notes(
        archive.scan(files, archive_records.TRACKED_SPAN_KEYS, keep_errors)
    )


def _read_previous_ledger(
    archive: FolderArchive, target: TraceTarget, results_folder: str
) -> DataFrame:
    """Read the existing ledger and reconcile it with the target.

    A refresh may have stopped before writing the ledger, so the target is the source of truth for imported projects.
    """
    ledger_path = f"{results_folder}/{LEDGER_FILE}"
    ledger, _ = run_concurrently(
        archive.spark,
        lambda: read_ledger(ledger_path, archive.scratch),
        lambda: archive.files,
    )
    target_entries = target.projects().where("import_date IS NOT NULL")
    return upsert_ledger(
        ledger,
        target_entries.join(
            ledger.where(F.col("status") == IMPORTED), "project", "left_semi"
        ),
    )


def _record(
    ledger: DataFrame, target: TraceTarget, seen: int, results_folder: str
) -> DataFrame:
    """Write the loss report and then the ledger, retrying until both reflect the target's current version.

    Projects published after version `seen`, by this run or a concurrent one, are upserted from the target.
    """
    while True:
        version, projects = target.version(), target.projects()
        merged_ledger, _ = run_concurrently(
            target.spark,
            lambda: checkpoint(
                upsert_ledger(ledger, projects.where(F.col("version") > seen))
            ),
            lambda: write_loss_report(
                projects.where(F.col("status") == IMPORTED), results_folder
            ),
        )
        write_ledger(merged_ledger, f"{results_folder}/{LEDGER_FILE}")
        if target.version() == version:
            return merged_ledger


def _load_projects(
    archive: FolderArchive,
    target: TraceTarget,
    projects: DataFrame,
    policy: AnnotationPolicy,
    withdraw: bool,
) -> DataFrame:
    """Load the given projects and return their ledger entries. With `withdraw`, remove skipped ones from the target."""
    started_at = datetime.now(UTC)
    scan = read_projects(archive, projects)
    outcomes = checkpoint(get_project_outcomes(scan, projects if withdraw else None))
    status = F.col("status")
    if outcomes.where(status == IMPORTED).isEmpty():
        empty_feedback, files = outcomes.limit(0), []
        records = build_ledger_entries(
            outcomes, empty_feedback, empty_feedback, started_at
        )
    else:
        result = _write_projects(scan, target, policy, archive.scratch)
        entries = build_ledger_entries(
            outcomes, result.evaluations, result.annotations, started_at
        )
        files = result.files
        records = checkpoint(entries.join(result.losses, "project", "left"))

    changed_projects = records.where(status == IMPORTED)
    if withdraw:
        existing_projects = target.projects().where(status == IMPORTED)
        changed_projects = changed_projects.unionByName(
            records.where(status == SKIPPED).join(
                existing_projects, "project", "left_semi"
            )
        )
    if files or withdraw and not changed_projects.isEmpty():
        target.publish(changed_projects, files)
    return records


def _fail_oversized_notes(scan: ArrayScan) -> ArrayScan:
    """Mark annotation files as failed if any span's notes exceed the cell size limit.

    The check is skipped when no file is large enough to exceed the limit.
    """
    if scan.largest <= feedback.MAX_CELL_BYTES:
        return scan
    spans = feedback.find_oversized_notes(
        archive_records.filter_feedback_by_kind(
            archive_records.read_feedback(scan), ANNOTATIONS
        )
    )
    error = F.format_string(
        "the notes of span %s are larger than a cell can be", F.min("span_id")
    ).alias("error")
    return scan.with_errors(
        checkpoint(
            spans.groupBy("project", F.lit(ANNOTATIONS).alias("kind")).agg(error)
        )
    )


@dataclass(frozen=True)
class _WriteResult:
    """The new files for each table, the loaded feedback (one row per span), and the loss counts per project."""

    files: list[DataFrame]
    evaluations: DataFrame
    annotations: DataFrame
    losses: DataFrame


def _write_projects(
    scan: ArrayScan,
    target: TraceTarget,
    policy: AnnotationPolicy,
    scratch: ScratchDirectory,
) -> _WriteResult:
    """Write annotations, and spans joined with their evaluations. Each record is parsed once and counted in that pass."""
    spark = scratch.spark
    span_keys = _read_archived_span_keys(scan, policy)
    spans, typed_feedback = run_concurrently(
        spark,
        lambda: archive_records.read_spans(scan),
        lambda: _stage_typed_feedback(scan, scratch),
    )

    def write_spans() -> tuple[DataFrame, DataFrame]:
        evaluations_by_span = feedback.group_evaluations_by_span(
            archive_records.filter_feedback_by_kind(typed_feedback, EVALUATIONS)
        )
        evaluations = scratch.stage(with_cells(evaluations_by_span, EVAL))
        return evaluations, target.write(
            tables.SPANS,
            join_lookup_table(spans, evaluations, SPAN_KEY),
            ["lost_documents"],
        )

    def write_annotations() -> tuple[DataFrame, list[DataFrame]]:
        annotations_by_span = feedback.group_annotations_by_span(
            archive_records.filter_feedback_by_kind(typed_feedback, ANNOTATIONS)
        )
        cleaned = feedback.clean_annotations(annotations_by_span)
        if policy.hold_all:
            return cleaned.limit(0), [target.write(tables.HELD_ANNOTATIONS, cleaned)]
        classified = scratch.stage(
            _with_annotation_outcome(cleaned, span_keys, policy.as_of)
        )
        is_loaded = F.col("outcome") == LOADED
        return classified.where(is_loaded), run_concurrently(
            spark,
            lambda: target.write(
                tables.ANNOTATIONS, with_cells(classified.where(is_loaded), ANNOTATION)
            ),
            lambda: target.write(tables.HELD_ANNOTATIONS, classified.where(~is_loaded)),
        )

    (evaluations, span_files), (annotations, annotation_files), feedback_losses = (
        run_concurrently(
            spark,
            write_spans,
            write_annotations,
            lambda: scratch.stage(count_feedback_losses(typed_feedback, span_keys)),
        )
    )
    losses = count_project_losses(
        scan, feedback_losses, span_files.select("project", "lost_documents")
    )
    return _WriteResult(
        [span_files, *annotation_files], evaluations, annotations, losses
    )


def _stage_typed_feedback(scan: ArrayScan, scratch: ScratchDirectory) -> DataFrame:
    """Stage the typed feedback and log a warning about unparsable scores before the long-running writes start."""
    observation = Observation()
    count_exprs = F.count("*").alias("records"), F.count_if("bad_score").alias("bad")
    typed_feedback = scratch.stage(
        archive_records.read_feedback(scan).observe(observation, *count_exprs)
    )
    if observation.get["bad"]:
        logger.warning(
            "%(bad)d of %(records)d feedback records lose a score that is not a number",
            observation.get,
        )
    return typed_feedback


def _read_archived_span_keys(scan: ArrayScan, policy: AnnotationPolicy) -> DataFrame:
    """Return the keys of the archived spans. Record bodies are read only if the policy needs their start time."""
    start_time = (
        parse_time(F.col("record")["start_time"])
        if policy.as_of
        else F.lit(None).cast("timestamp_ltz")
    )
    records = scan.records().where(F.col("kind") == TRACES)
    return records.select(
        "project",
        js.as_text(F.col("record_id")).alias("span_id"),
        "pos",
        start_time.alias("start_time"),
    )


def _with_annotation_outcome(
    annotations: DataFrame, spans: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Add an `outcome` column to per-span annotations, based on the last record of each span."""
    deduped_spans = (
        get_latest_per_key(spans, SPAN_KEY, ["start_time"], "pos")
        if as_of
        else spans.select(*SPAN_KEY).distinct()
    )
    joined = annotations.join(
        deduped_spans.withColumn("has_span", F.lit(True)), SPAN_KEY, "left"
    )
    return joined.select(*annotations.columns, pending_outcome(as_of).alias("outcome"))
