"""Report export and import outcomes per project, per dataset and in total."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table, total
from spanlake.operators.datasets import (
    ALREADY_EXISTS,
    CREATED,
    ERROR,
    resolve_name_conflicts,
    dataset_name,
)
from spanlake.schemas import DATASET_FILE_KEY, REQUIRED_SPAN_KEYS
from spanlake.sources.archive import (
    ANNOTATIONS,
    CATALOGUE,
    EVALUATIONS,
    EXAMPLES,
    TRACES,
    Archive,
    FolderArchive,
)
from spanlake.sources.archive_records import has_required_keys, read_catalogues
from spanlake.sources.json_arrays import ArrayScan
from spanlake.sources.ledger import FAILED, IMPORTED, SKIPPED

EXPORTED = "exported"
SUCCESS = "success"
UNCHANGED = "unchanged"
_STATUS_COUNT_SUFFIXES = {
    CREATED: "created",
    ALREADY_EXISTS: "existing",
    ERROR: "errors",
}

# Error messages for folders and datasets that are not imported.
NO_CATALOGUE = "Datasets file not found"
BAD_CATALOGUE = "Datasets file is not a JSON array of objects"
NO_EXAMPLES_FILE = "Examples file not found"
NO_EXAMPLES = "No examples in dataset"
NAME_TAKEN = "Dataset name already exists (experiments skipped - need dataset_id)"


def get_pending_projects(archive: Archive, ledger: DataFrame) -> DataFrame:
    """Return the projects with a traces file that are not imported yet. Skipped and failed projects are retried."""
    imported = ledger.where(F.col("status") == IMPORTED)
    return (
        archive.files_of(TRACES)
        .select("project")
        .join(imported, "project", "left_anti")
    )


def plan_refresh_actions(
    archive: FolderArchive, ledger: DataFrame, loaded_projects: DataFrame
) -> DataFrame:
    """Determine the refresh action for each project that has a traces file or is already loaded in the target.

    The `action` is `new` if there is no ledger row, `retried` if the ledger status is not imported, `replaced` if
    the digest of the project's files differs from the one stored in the target, and otherwise `unchanged`.
    """
    is_imported = F.col("status") == IMPORTED
    stored_digests = loaded_projects.where(is_imported).select(
        "project", F.col("digest").alias("recorded")
    )
    files = archive.files_of(TRACES, EVALUATIONS, ANNOTATIONS).join(
        stored_digests, "project", "left_semi"
    )
    current_digests = (
        archive.digests(files)
        .groupBy("project")
        .agg(F.bit_xor("digest").alias("digest"))
    )
    action = (
        F.when(F.isnull("status"), "new")
        .when(~is_imported, "retried")
        .when(F.col("digest") == F.col("recorded"), UNCHANGED)
        .otherwise("replaced")
    )
    projects = (
        archive.files_of(TRACES)
        .select("project")
        .join(stored_digests, "project", "full")
    )
    project_states = projects.join(ledger, "project", "left").join(
        current_digests, "project", "left"
    )
    return project_states.select("project", action.alias("action"))


def get_project_outcomes(
    scan: ArrayScan, expected_projects: DataFrame | None = None
) -> DataFrame:
    """Return each scanned project's `status`, `message`, span record count (`trace_count`) and file `digest`.

    A project fails if any of its files could not be read. It is skipped if its traces file is missing,
    malformed, empty or lacks a required key. Projects in `expected_projects` get a row even if they have no files.
    """
    files = (
        scan.files
        if expected_projects is None
        else scan.files.unionByName(expected_projects, allowMissingColumns=True)
    )
    loadable_span_count = F.when(
        (F.col("kind") == TRACES) & has_required_keys(REQUIRED_SPAN_KEYS),
        F.col("records"),
    )
    projects = files.groupBy("project").agg(
        F.max(loadable_span_count).alias("spans"),
        F.max("error").alias("error"),
        F.bit_xor("digest").alias("digest"),
    )
    return projects.selectExpr(
        "project",
        f"if(error IS NOT NULL, '{FAILED}', if(spans IS NULL, '{SKIPPED}', '{IMPORTED}')) AS status",
        "coalesce('Error: ' || error, 'Imported ' || spans || ' traces', 'No traces found') AS message",
        "if(error IS NULL, coalesce(spans, 0), 0) AS trace_count",
        "digest",
    )


def build_ledger_entries(
    outcomes: DataFrame,
    evaluations: DataFrame,
    annotations: DataFrame,
    import_time: datetime,
) -> DataFrame:
    """Build ledger rows from project outcomes and the loaded per-span feedback. Zero feedback counts are null."""
    entries = outcomes
    for column_name, per_span in (
        ("evaluations_count", evaluations),
        ("human_annotations_count", annotations),
    ):
        entries_with_count = entries.join(
            per_span.groupBy("project").count(), "project", "left"
        )
        entries = entries_with_count.selectExpr(
            "* EXCEPT (count)",
            f"if(status = '{IMPORTED}', count, NULL) AS {column_name}",
        )
    return entries.withColumn(
        "import_date", F.lit(import_time.isoformat(timespec="microseconds"))
    )


def upsert_ledger(ledger: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Upsert `new_entries` by project, replacing matching ledger rows entirely and keeping all others."""
    return ledger.join(new_entries, "project", "left_anti").unionByName(
        new_entries.select(*ledger.columns)
    )


def get_dataset_outcomes(scan: ArrayScan, target_catalogue: DataFrame) -> DataFrame:
    """Return the `status` and `error` of each scanned catalogue record, checked against the target's catalogue.

    A dataset with an unreadable file is an error. Its name is still reserved so that later records cannot use it,
    which makes a rerun produce the same result as an import that never failed.
    """
    is_examples = F.col("kind") == EXAMPLES
    file_stats = (
        scan.files.where(F.col("kind") != CATALOGUE)
        .groupBy(*DATASET_FILE_KEY)
        .agg(
            F.max(F.when(is_examples, F.col("records"))).alias("records"),
            F.max(F.when(is_examples, F.nvl2("error", F.lit(1), "records"))).alias(
                "examples_count"
            ),
            F.bool_or(is_examples).alias("found"),
            F.max("error").alias("read_error"),
        )
    )
    candidates = join_lookup_table(
        read_catalogues(scan).select("*", dataset_name()), file_stats, DATASET_FILE_KEY
    )
    status = F.col("status")
    error = (
        F.when(
            status == ERROR,
            F.when(F.col("found"), NO_EXAMPLES).otherwise(NO_EXAMPLES_FILE),
        )
        .when(status == ALREADY_EXISTS, NAME_TAKEN)
        .otherwise(F.col("read_error"))
    )
    return resolve_name_conflicts(
        candidates, ["folder", "pos"], target_catalogue
    ).select(
        "folder",
        "pos",
        "dataset_id",
        "dataset_name",
        F.when((status == CREATED) & F.isnotnull("read_error"), ERROR)
        .otherwise(status)
        .alias("status"),
        error.alias("error"),
        F.col("records").alias("examples_count"),
    )


def folder_errors(archive: Archive, scan: ArrayScan) -> DataFrame:
    """Return the dataset folders whose catalogue is missing or unreadable, each with its `error`."""
    catalogues = scan.files.where(F.col("kind") == CATALOGUE)
    catalogue_errors = catalogues.select(
        "folder", "records", F.coalesce("error", F.lit(BAD_CATALOGUE)).alias("fault")
    )
    folders = (
        archive.files.select("folder")
        .dropna()
        .distinct()
        .join(catalogue_errors, "folder", "left")
    )
    return folders.where("records IS NULL").select(
        "folder", F.coalesce("fault", F.lit(NO_CATALOGUE)).alias("error")
    )


def summarize_trace_export(report: DataFrame) -> DataFrame:
    return report.agg(
        F.count_if(F.col("status") == EXPORTED).alias("projects"),
        total("trace_count").alias("traces"),
        total("annotation_count").alias("annotations"),
        total("evaluation_count").alias("evaluations"),
        F.expr("count(*) > 0 AS succeeded"),
    )


def summarize_dataset_export(report: DataFrame) -> DataFrame:
    return report.agg(
        F.count("*").alias("datasets"),
        total("examples_count").alias("examples"),
        total("experiments_count").alias("experiments"),
        F.lit(True).alias("succeeded"),
    )


def summarize_trace_import(ledger: DataFrame) -> DataFrame:
    """Count projects across the whole ledger. The import succeeded if any project is imported or skipped."""
    success_count = F.count_if(F.col("status").isin(IMPORTED, SKIPPED))
    return ledger.agg(
        F.count("*").alias("projects_processed"),
        F.count_if(F.col("status") == IMPORTED).alias("projects_imported"),
        success_count.alias("projects_successful"),
        (success_count > 0).alias("succeeded"),
    )


def status_counts(prefix: str) -> list[Column]:
    """Return aggregate expressions for `<prefix>_created`, `<prefix>_existing` and `<prefix>_errors`."""
    return [
        F.count_if(F.col("status") == status).alias(f"{prefix}_{suffix}")
        for status, suffix in _STATUS_COUNT_SUFFIXES.items()
    ]


def summarize_dataset_import(report: DataFrame) -> DataFrame:
    """Count datasets and experiments by status. The import succeeded if any dataset was created or already existed."""
    return report.agg(
        F.count("*").alias("total_datasets"),
        *status_counts("datasets"),
        *(
            total(f"experiments_{suffix}").alias(f"total_experiments_{suffix}")
            for suffix in _STATUS_COUNT_SUFFIXES.values()
        ),
        (F.count_if(F.col("status") != ERROR) > 0).alias("succeeded"),
    )
