"""Read and write the JSON reports that export and import jobs store in a results folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.frames import create_single_row_df
from spanlake.core.scratch import TableDirectory
from spanlake.functions import json_values as js
from spanlake.schemas import LOSS_COUNT_COLUMNS
from spanlake.sources.json_documents import (
    wrap_with_delimiters,
    write_keyed_object,
    write_object,
)
from spanlake.sources.ledger import read_project_report

TRACE_EXPORT_REPORT = "trace_export_results.json"
LEDGER_FILE = "trace_import_results.json"
LOSS_REPORT = "trace_import_losses.json"
ANNOTATION_REPORT = "annotation_load_results.json"
DATASET_EXPORT_REPORT = "dataset_experiment_export_results.json"
DATASET_IMPORT_REPORT = "dataset_experiment_import_results.json"
DATASET_REFRESH_REPORT = "dataset_refresh_results.json"


def _row_to_json(df: DataFrame, *excluded_columns: str) -> Column:
    return js.serialize_fields(
        *(name for name in df.columns if name not in excluded_columns), keep_nulls=False
    )


def _open_json_array(json_object: Column, key: str) -> Column:
    """Return the body of a JSON object, followed by `key` and the opening bracket of its array."""
    return F.concat(js.object_body(json_object), F.lit(f',"{key}":['))


def write_project_report(report_df: DataFrame, location: str) -> None:
    """Write a report with one entry per project, keyed by project name."""
    entries_df = report_df.withColumn("project_name", F.col("project"))
    write_keyed_object(
        entries_df, location, "project", _row_to_json(entries_df, "project")
    )


def write_loss_report(projects_df: DataFrame, results_folder: str) -> None:
    write_project_report(
        projects_df.select("project", *LOSS_COUNT_COLUMNS),
        f"{results_folder}/{LOSS_REPORT}",
    )


def read_loss_report(results_folder: str, scratch: TableDirectory) -> DataFrame:
    """Read the `LOSS_COUNT_COLUMNS` of each imported project, staging the result in `scratch`."""
    schema = ", ".join(
        ["project string", *(f"{name} bigint" for name in LOSS_COUNT_COLUMNS)]
    )
    return read_project_report(f"{results_folder}/{LOSS_REPORT}", schema, scratch)


def write_dataset_refresh_report(report_df: DataFrame, results_folder: str) -> None:
    """Write a report with one entry per dataset, keyed by dataset name."""
    write_keyed_object(
        report_df,
        f"{results_folder}/{DATASET_REFRESH_REPORT}",
        "dataset_name",
        _row_to_json(report_df),
    )


def write_dataset_export_report(
    report_df: DataFrame, totals_df: DataFrame, results_folder: str
) -> None:
    """Write the single row of `totals_df`, followed by one entry per dataset ordered by `ord`."""
    entries_df = report_df.select(
        "ord", "dataset_id", _row_to_json(report_df, "ord").alias("text")
    )
    fragments_df = wrap_with_delimiters(
        entries_df,
        totals_df,
        _open_json_array(_row_to_json(totals_df), "datasets_processed"),
        "]",
        "list_step",
    )
    write_object(
        fragments_df,
        f"{results_folder}/{DATASET_EXPORT_REPORT}",
        ["list_step", "ord", "dataset_id"],
    )


def write_dataset_import_report(
    datasets_df: DataFrame,
    experiments_df: DataFrame,
    folder_errors_df: DataFrame,
    totals_df: DataFrame,
    results_folder: str,
) -> None:
    """Write the single row of `totals_df`, each dataset with its experiment results, and the folder errors.

    `datasets_df` is keyed by (folder, pos) and `experiments_df` by (folder, pos, experiment_pos).
    """
    experiment_keys = ("folder", "pos", "experiment_pos")
    results_df = experiments_df.select(
        *experiment_keys, _row_to_json(experiments_df, *experiment_keys).alias("text")
    )
    dataset_prefix = F.concat(
        F.lit("{"), _open_json_array(_row_to_json(datasets_df), "experiments")
    ).alias("opening")
    entries_df = wrap_with_delimiters(
        results_df,
        datasets_df.select("folder", "pos", dataset_prefix),
        F.col("opening"),
        "]}",
        "dataset_step",
    )
    dataset_section_df = wrap_with_delimiters(
        entries_df,
        totals_df,
        _open_json_array(_row_to_json(totals_df), "datasets"),
        "]",
        "list_step",
    )

    errors_df = folder_errors_df.select(
        "folder", _row_to_json(folder_errors_df).alias("text")
    )
    error_section_df = wrap_with_delimiters(
        errors_df,
        create_single_row_df(totals_df.sparkSession),
        '"folder_errors":[',
        "]",
        "list_step",
    )

    fragments_df = dataset_section_df.unionByName(
        error_section_df.withColumn("section", F.lit(1)), allowMissingColumns=True
    )
    sort_columns = [
        "section",
        "list_step",
        "folder",
        "pos",
        "dataset_step",
        "experiment_pos",
    ]
    write_object(
        fragments_df, f"{results_folder}/{DATASET_IMPORT_REPORT}", sort_columns
    )
