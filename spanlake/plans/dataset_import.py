"""Resumable import of archived datasets and experiments into the target.

Examples, experiments and runs are written first and the catalogue is committed last. New datasets are not
visible until then, so an interrupted import never leaves a partial dataset that blocks its name.
A dataset with an unreadable file is likewise not created: it is reported as an error and the next run loads it in full.
If another import commits first, this one restarts, since the names it found available may now be taken.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.frames import create_empty_df
from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import ScratchDirectory, checkpoint
from spanlake.functions import examples as flattening
from spanlake.functions import json_values as js
from spanlake.operators.datasets import CREATED, compute_dataset_digests
from spanlake.operators.experiments import assign_experiment_status
from spanlake.operators.outcomes import (
    summarize_dataset_import,
    get_dataset_outcomes,
    folder_errors,
    status_counts,
)
from spanlake.operators.runs import count_valid_runs, flag_valid_runs, with_run_fields
from spanlake.schemas import DATASET_FILE_KEY
from spanlake.sources import archive_records
from spanlake.sources import target as tables
from spanlake.sources.archive import CATALOGUE, EXAMPLES, EXPERIMENTS, FolderArchive
from spanlake.sources.commit_log import ConcurrentCommitError
from spanlake.sources.json_arrays import ArrayScan
from spanlake.sources.reports import write_dataset_import_report
from spanlake.sources.target import DatasetTarget

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WrittenDatasets:
    """Unpublished catalogue `entries` and data `files`, plus the outcome of each experiment."""

    entries: DataFrame
    files: Sequence[DataFrame]
    experiments: DataFrame


@dataclass(frozen=True)
class DatasetLoad:
    """The outcomes of all `datasets`, and the `written` data to be published as `version`."""

    version: int
    written: WrittenDatasets
    datasets: DataFrame
    folder_errors: DataFrame


def import_datasets(
    archive: FolderArchive, target: DatasetTarget, results_folder: str
) -> DataFrame:
    """Create the datasets whose names are available, write the report, and return one row per catalogue record."""
    load_result = _load_and_publish(archive, target)
    created_datasets = load_result.datasets.where(_is_created()).select(
        "target_id", "folder", "pos"
    )
    experiment_counts = load_result.written.experiments.groupBy("target_id").agg(
        *status_counts("experiments")
    )
    report = checkpoint(
        join_lookup_table(
            load_result.datasets, experiment_counts, ["target_id"]
        ).fillna(0)
    )
    experiments = load_result.written.experiments.join(
        created_datasets, "target_id"
    ).drop("target_id")
    write_dataset_import_report(
        report,
        experiments,
        load_result.folder_errors,
        summarize_dataset_import(report),
        results_folder,
    )
    return report.drop("target_id", "examples_count")


def load_datasets(archive: FolderArchive, target: DatasetTarget) -> DatasetLoad:
    """Determine each dataset's outcome and write the rows of new datasets, without publishing them."""
    scan = archive.scan(
        archive.files_of(CATALOGUE, EXAMPLES, EXPERIMENTS), keep_errors=True
    )
    version = target.next_version()
    datasets = archive.scratch.stage(
        with_target_ids(get_dataset_outcomes(scan, target.catalogue()))
    )
    written, failed_folders = run_concurrently(
        archive.spark,
        lambda: write_datasets(
            scan, datasets.where(_is_created()), target, archive.scratch
        ),
        lambda: checkpoint(folder_errors(archive, scan)),
    )
    return DatasetLoad(version, written, datasets, failed_folders)


def with_target_ids(outcomes: DataFrame) -> DataFrame:
    """Assign a `target_id` to each created dataset in the output of `get_dataset_outcomes`."""
    return outcomes.withColumn(
        "target_id", F.when(_is_created(), _deterministic_id("ds-", "dataset_name"))
    )


def write_datasets(
    scan: ArrayScan,
    datasets: DataFrame,
    target: DatasetTarget,
    scratch: ScratchDirectory,
) -> WrittenDatasets:
    """Write the scanned examples, experiments and runs for the given `with_target_ids` rows, without publishing them."""
    entries = join_lookup_table(
        datasets, compute_dataset_digests(scan.files), DATASET_FILE_KEY
    ).withColumns({"name": F.col("dataset_name"), "created_at": F.current_timestamp()})
    entries = entries.select(
        "name", "target_id", "created_at", *DATASET_FILE_KEY, "examples_count", "digest"
    )
    target_ids = datasets.select(*DATASET_FILE_KEY, "target_id")
    if target_ids.isEmpty():
        empty_experiments = create_empty_df(
            scratch.spark, "target_id string, experiment_pos bigint, status string"
        )
        return WrittenDatasets(entries.limit(0), [], empty_experiments)

    examples = (
        scan.records()
        .where(F.col("kind") == EXAMPLES)
        .join(target_ids, DATASET_FILE_KEY)
    )
    example_files, (experiments, experiment_files) = run_concurrently(
        scratch.spark,
        lambda: target.write(tables.EXAMPLES, _flatten_examples(examples)),
        lambda: _write_experiments(
            *_read_experiments(scan, target_ids, examples, scratch), target
        ),
    )
    return WrittenDatasets(entries, [example_files, *experiment_files], experiments)


def _load_and_publish(archive: FolderArchive, target: DatasetTarget) -> DatasetLoad:
    while (load_result := load_datasets(archive, target)).written.files:
        try:
            target.publish(
                load_result.written.entries,
                load_result.version,
                load_result.written.files,
            )
            break
        except ConcurrentCommitError:
            logger.warning("Another import has changed the catalogue; starting over")
    return load_result


def _is_created() -> Column:
    return F.col("status") == CREATED


def _deterministic_id(prefix: str, *columns: str) -> Column:
    """Build an id from a hash of the given columns, so reruns assign the same id."""
    return F.concat(
        F.lit(prefix), F.substring(F.sha2(F.concat_ws("/", *columns), 256), 1, 32)
    )


def _flatten_examples(examples: DataFrame) -> DataFrame:
    record = F.col("record")
    field_writes = flattening.field_writes(
        F.col("example_id"), {name: record[name] for name in flattening.SECTIONS}
    )
    examples_with_id = examples.withColumn("example_id", js.as_text(record["id"]))
    return examples_with_id.select(
        "target_id",
        "pos",
        "example_id",
        flattening.flat_fields(field_writes).alias("fields"),
    )


def _read_experiments(
    scan: ArrayScan,
    target_ids: DataFrame,
    examples: DataFrame,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, DataFrame]:
    """Return the new datasets' experiments with their outcomes, and their converted runs.

    Both use the target id as `dataset_id`, because two catalogue records may share the same files.
    """

    def rekey_by_target_id(df: DataFrame) -> DataFrame:
        renames = {"target_id": "dataset_id", "experiment_pos": "experiment_key"}
        return (
            join_lookup_table(df, target_ids, DATASET_FILE_KEY, "inner")
            .drop(*DATASET_FILE_KEY)
            .withColumnsRenamed(renames)
        )

    example_id = js.as_string(F.col("record_id")).alias("example_id")
    example_keys = examples.select(F.col("target_id").alias("dataset_id"), example_id)
    parsed_runs = with_run_fields(
        rekey_by_target_id(archive_records.read_runs(scan)), js.members(F.col("node"))
    )
    runs = scratch.stage(flag_valid_runs(parsed_runs.drop("node"), example_keys))
    experiments = assign_experiment_status(
        rekey_by_target_id(archive_records.read_experiments(scan)),
        count_valid_runs(runs),
    )
    return scratch.stage(experiments), runs


def _write_experiments(
    experiments: DataFrame, runs: DataFrame, target: DatasetTarget
) -> tuple[DataFrame, list[DataFrame]]:
    """Write the created experiments and their valid runs. Return each experiment's outcome and the new files."""
    key_renames = {"experiment_key": "experiment_pos", "dataset_id": "target_id"}
    outcomes = experiments.withColumnsRenamed(key_renames).select(
        *key_renames.values(),
        F.col("experiment_name").alias("name"),
        "status",
        "error",
        F.when(
            _is_created(), _deterministic_id("ex-", "target_id", "experiment_name")
        ).alias("experiment_id"),
        F.when(_is_created(), F.col("valid_runs")).alias("runs_count"),
    )
    created_experiments = outcomes.where(_is_created())
    experiment_rows = created_experiments.select(
        "target_id", "experiment_id", "name", "runs_count"
    )
    valid_runs = join_lookup_table(
        runs.where("valid").withColumnsRenamed(key_renames),
        created_experiments,
        list(key_renames.values()),
        "inner",
    )
    run_rows = valid_runs.selectExpr(
        "target_id", "experiment_id", "run_pos AS pos", "example_id", "output", "extras"
    )
    return outcomes, run_concurrently(
        runs.sparkSession,
        lambda: target.write(tables.EXPERIMENTS, experiment_rows),
        lambda: target.write(tables.RUNS, run_rows),
    )
