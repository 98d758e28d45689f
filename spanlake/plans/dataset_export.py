"""Export datasets, with their examples, experiments and runs, to an archive or as load payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.filesystem import HadoopDirectory
from spanlake.core.frames import create_single_row_df
from spanlake.core.keyed import filter_matching_keys
from spanlake.core.scratch import checkpoint, stage
from spanlake.functions import json_values as js
from spanlake.operators.datasets import ERROR, count_per_dataset, dataset_name
from spanlake.operators.experiments import parse_fetched_experiments
from spanlake.operators.outcomes import SUCCESS, summarize_dataset_export
from spanlake.operators.runs import run_payload
from spanlake.schemas import EXPERIMENT_KEY
from spanlake.sources import archive_records
from spanlake.sources.archive import (
    EXAMPLES,
    EXPERIMENTS,
    FLAT_CATALOGUE_PATH,
    dataset_file_name,
    dataset_path,
    is_valid_file_name,
)
from spanlake.sources.archive_records import RUNS_KEY
from spanlake.sources.dataset_tables import DatasetTables
from spanlake.sources.json_documents import (
    wrap_with_delimiters,
    write_arrays,
    write_documents,
)
from spanlake.sources.reports import write_dataset_export_report


def export_datasets(
    datasets: DataFrame,
    examples: DataFrame,
    experiments: DataFrame,
    task_runs: DataFrame,
    archive_folder: str,
    results_folder: str,
) -> DataFrame:
    """Write the catalogue, each dataset's examples and experiments files, and the export report. Return the report.

    The input tables may have any schema, as described in `spanlake.sources.dataset_tables`. A dataset whose id is
    not valid in a file name stays in the catalogue but is reported as an error.
    """
    datasets, examples, experiments, task_runs = DatasetTables(
        datasets, examples, experiments, task_runs
    ).declared()
    max_name_bytes = HadoopDirectory(
        datasets.sparkSession, archive_folder
    ).max_name_bytes()
    is_exportable = is_valid_file_name(dataset_file_name(EXPERIMENTS), max_name_bytes)
    exportable_datasets = datasets.where(is_exportable)
    examples = filter_matching_keys(examples, exportable_datasets, ["dataset_id"])
    experiments = stage(
        filter_matching_keys(
            parse_fetched_experiments(experiments), exportable_datasets, ["dataset_id"]
        )
    )
    report = (
        datasets.select(
            "ord",
            "dataset_id",
            dataset_name(),
            F.when(is_exportable, SUCCESS).otherwise(ERROR).alias("status"),
        )
        .join(count_per_dataset(examples, "examples_count"), "dataset_id", "left")
        .join(count_per_dataset(experiments, "experiments_count"), "dataset_id", "left")
        .fillna(0)
    )
    report, *_ = run_concurrently(
        datasets.sparkSession,
        lambda: checkpoint(report),
        lambda: _write_catalogue(datasets, archive_folder),
        lambda: _write_examples(examples, exportable_datasets, archive_folder),
        lambda: _write_experiments(
            experiments, task_runs, exportable_datasets, archive_folder
        ),
    )
    totals = summarize_dataset_export(report).selectExpr(
        "datasets", "examples AS total_examples", "experiments AS total_experiments"
    )
    error_message = F.when(
        F.col("status") == ERROR, "Dataset id cannot be used in a file name"
    )
    write_dataset_export_report(
        report.withColumn("error", error_message), totals, results_folder
    )
    return report.drop("ord")


def write_experiment_payloads(
    experiments: DataFrame, converted_runs: DataFrame, folder: str
) -> None:
    """Write one `<experiment_key>.json` file per experiment, containing its name, dataset id and ordered runs."""
    path = F.expr("experiment_key || '.json' AS path")
    header_fields = js.serialize_fields_body(
        F.col("experiment_name").alias("name"), "dataset_id"
    )
    headers = experiments.select(
        path,
        F.concat(F.lit("{"), header_fields, F.lit(',"experiment_runs":[')).alias(
            "opening"
        ),
    )
    fragments = wrap_with_delimiters(
        converted_runs.select("*", path), headers, F.col("opening"), "]}", "step"
    )
    write_documents(
        fragments, folder, ["step", "ord"], F.coalesce("text", run_payload())
    )


def _write_catalogue(datasets: DataFrame, folder: str) -> None:
    path = F.lit(FLAT_CATALOGUE_PATH).alias("path")
    paths = create_single_row_df(datasets.sparkSession, path)
    write_arrays(
        datasets.select("*", path),
        paths,
        folder,
        ["ord", "dataset_id"],
        archive_records.dataset_record(),
    )


def _write_examples(examples: DataFrame, datasets: DataFrame, folder: str) -> None:
    path = dataset_path(EXAMPLES)
    write_arrays(
        examples.select("*", path),
        datasets.select(path),
        folder,
        ["ord"],
        archive_records.example_record(),
    )


def _write_experiments(
    experiments: DataFrame, task_runs: DataFrame, datasets: DataFrame, folder: str
) -> None:
    """Write experiments with each run as a separate JSON fragment, so no experiment is assembled in memory."""
    path = dataset_path(EXPERIMENTS)
    header_fields = F.array_join(
        js.serialize_members(F.col("record"), without=[RUNS_KEY]), ","
    )
    header_suffix = F.when(F.col("wrapped"), "}").otherwise(f',"{RUNS_KEY}":[')
    headers = experiments.select(
        path,
        "experiment_key",
        "wrapped",
        F.concat(F.lit("{"), header_fields, header_suffix).alias("opening"),
    )

    runs = filter_matching_keys(
        task_runs, experiments.where("NOT wrapped"), EXPERIMENT_KEY
    )
    run_fragments = runs.select(path, "experiment_key", "ord", "run")
    nested_fragments = wrap_with_delimiters(
        run_fragments, headers.where("NOT wrapped"), F.col("opening"), "]}", "step"
    )
    fragments = nested_fragments.unionByName(
        headers.where("wrapped").withColumnRenamed("opening", "text"),
        allowMissingColumns=True,
    )
    valid_run = F.when(js.is_valid(F.col("run")), F.col("run"))
    write_arrays(
        fragments,
        datasets.select(path),
        folder,
        ["experiment_key", "step", "ord"],
        valid_run,
    )
