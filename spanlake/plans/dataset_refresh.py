"""Refresh imported datasets from a newer archive, or restore them to an earlier version.

An import skips dataset names that already exist in the target, so it never loads examples and experiments added to the
archive later. A refresh loads them. Each job here makes a single commit, so it is safe to interrupt and rerun, and
neither modifies datasets that were created in the target by other means.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.scratch import checkpoint
from spanlake.operators.datasets import (
    CREATED,
    ERROR,
    compute_dataset_digests,
    dataset_name,
)
from spanlake.operators.outcomes import (
    NO_EXAMPLES,
    NO_EXAMPLES_FILE,
    UNCHANGED,
    get_dataset_outcomes,
)
from spanlake.plans.dataset_import import with_target_ids, write_datasets
from spanlake.schemas import DATASET_FILE_KEY
from spanlake.sources.archive import CATALOGUE, EXAMPLES, EXPERIMENTS, FolderArchive
from spanlake.sources.archive_records import read_catalogues
from spanlake.sources.commit_log import ConcurrentCommitError
from spanlake.sources.json_arrays import ArrayScan
from spanlake.sources.ledger import FAILED
from spanlake.sources.reports import write_dataset_refresh_report
from spanlake.sources.target import DatasetTarget

NEW = "new"
REPLACED = "replaced"
WITHDRAWN = "withdrawn"

_DATASET_SOURCE_KEY = ["dataset_name", *DATASET_FILE_KEY]
_ACTION_SQL = f"""CASE
    WHEN status IS NULL THEN '{WITHDRAWN}'
    WHEN status = '{ERROR}' THEN '{FAILED}'
    WHEN is_intact THEN '{UNCHANGED}'
    WHEN is_imported THEN '{REPLACED}'
    ELSE '{NEW}' END"""

logger = logging.getLogger(__name__)


def refresh_datasets(
    archive: FolderArchive, target: DatasetTarget, results_folder: str
) -> DataFrame:
    """Incrementally sync the imported datasets to match a clean import of a complete, newer archive.

    Reports and returns one row per `dataset_name`, with its `folder` and `dataset_id` in the archive and an `action`:

    new         the name did not exist in the target
    replaced    its files have changed, or the name now belongs to another catalogue record
    unchanged   its files match the digest recorded by the last load; they are read but not parsed
    withdrawn   the archive no longer has a dataset of that name with examples
    failed      one of its files could not be read (see `error`); the target keeps its existing data

    Any catalogue can affect which record gets a name, so a catalogue read error fails the job before it changes anything.
    If another job commits first, this one restarts.
    """
    while True:
        try:
            report = _apply_refresh(archive, target)
            break
        except ConcurrentCommitError:
            logger.warning("Another job has changed the catalogue; starting over")
    write_dataset_refresh_report(report, results_folder)
    return report


def restore_datasets(
    target: DatasetTarget, version: int, dataset_names: Sequence[str] | None = None
) -> DataFrame:
    """Roll back all imported datasets, or only the named ones, to an earlier version of the target.

    The rollback is a single new commit that references the earlier files, so it reads no examples and can itself be undone.
    Datasets first imported after `version` are withdrawn, freeing their names. Returns the reverted `DatasetTarget.changes`.
    """
    current_version = target.version()
    snapshot = target.at(current_version)
    changes = snapshot.changes(version).join(
        snapshot.datasets().where("digest IS NULL"), "dataset_name", "left_anti"
    )
    reverted_changes = checkpoint(
        changes
        if dataset_names is None
        else changes.where(F.col("dataset_name").isin(list(dataset_names)))
    )
    if not reverted_changes.isEmpty():
        previous_entries = reverted_changes.select("dataset_name").join(
            target.at(version).datasets(), "dataset_name", "left"
        )
        target.restore(
            version,
            previous_entries.withColumn("withdrawn", F.isnull("version")),
            current_version,
        )
    return reverted_changes


def _apply_refresh(archive: FolderArchive, target: DatasetTarget) -> DataFrame:
    version = target.next_version()
    scratch = archive.scratch
    existing, _ = run_concurrently(
        archive.spark, lambda: scratch.stage(target.datasets()), lambda: archive.files
    )
    imported = existing.where("digest IS NOT NULL")
    external = existing.where("digest IS NULL")
    catalogue_scan, unchanged = run_concurrently(
        archive.spark,
        lambda: archive.scan(archive.files_of(CATALOGUE)),
        lambda: _find_unchanged_datasets(archive, imported),
    )
    scan, file_summaries = _scan_changed_files(archive, catalogue_scan, unchanged)
    outcomes = get_dataset_outcomes(
        replace(catalogue_scan, files=file_summaries),
        external.withColumnRenamed("dataset_name", "name"),
    )
    actions = scratch.stage(
        _with_actions(with_target_ids(outcomes), imported, unchanged)
    )

    written = write_datasets(
        scan, actions.where(F.col("action").isin(NEW, REPLACED)), target, scratch
    )
    withdrawn = actions.where(F.col("action") == WITHDRAWN).selectExpr(
        "dataset_name AS name", "true AS withdrawn"
    )
    if written.files or not withdrawn.isEmpty():
        target.publish(
            written.entries.unionByName(withdrawn, allowMissingColumns=True),
            version,
            written.files,
        )
    return checkpoint(
        actions.select("dataset_name", "action", "folder", "dataset_id", "error")
    )


def _find_unchanged_datasets(archive: FolderArchive, imported: DataFrame) -> DataFrame:
    """Return the imported datasets whose archive files still match the digest recorded at load time."""
    files = archive.files_of(EXAMPLES, EXPERIMENTS).join(
        imported, DATASET_FILE_KEY, "left_semi"
    )
    current_digests = compute_dataset_digests(archive.digests(files))
    return archive.scratch.stage(
        imported.join(current_digests, [*DATASET_FILE_KEY, "digest"], "left_semi")
    )


def _scan_changed_files(
    archive: FolderArchive, catalogue_scan: ArrayScan, unchanged: DataFrame
) -> tuple[ArrayScan, DataFrame]:
    """Parse the files that may need loading. Return the scan and the summaries of all files, parsed or not.

    Unchanged files are skipped unless a catalogue lists them under a name they were not loaded with.
    """
    unmatched_records = (
        read_catalogues(catalogue_scan)
        .select("*", dataset_name())
        .join(unchanged, _DATASET_SOURCE_KEY, "left_anti")
    )
    skipped_datasets = archive.scratch.stage(
        unchanged.join(unmatched_records, DATASET_FILE_KEY, "left_anti")
    )
    files_to_scan = archive.files_of(EXAMPLES, EXPERIMENTS).join(
        skipped_datasets, DATASET_FILE_KEY, "left_anti"
    )
    scan = archive.scan(files_to_scan, keep_errors=True)
    skipped_summaries = skipped_datasets.selectExpr(
        *DATASET_FILE_KEY, f"'{EXAMPLES}' AS kind", "examples_count AS records"
    )
    return scan, catalogue_scan.files.unionByName(scan.files).unionByName(
        skipped_summaries, allowMissingColumns=True
    )


def _with_actions(
    outcomes: DataFrame, imported: DataFrame, unchanged: DataFrame
) -> DataFrame:
    """Return one row with an `action` for each name assigned to a catalogue record or used by an imported dataset."""
    is_read_error = (F.col("status") == ERROR) & ~F.col("error").isin(
        NO_EXAMPLES, NO_EXAMPLES_FILE
    )
    return (
        outcomes.where((F.col("status") == CREATED) | is_read_error)
        .join(
            unchanged.selectExpr(*_DATASET_SOURCE_KEY, "true AS is_intact"),
            _DATASET_SOURCE_KEY,
            "left",
        )
        .join(
            imported.selectExpr("dataset_name", "true AS is_imported"),
            "dataset_name",
            "full",
        )
        .withColumn("action", F.expr(_ACTION_SQL))
    )
