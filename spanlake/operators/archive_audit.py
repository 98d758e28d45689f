"""Inspect an archive without importing it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import flag_matches, join_lookup_table
from spanlake.functions import json_values as js
from spanlake.functions.binding import with_columns_evaluated_once
from spanlake.operators.examples import profile_types
from spanlake.schemas import (
    DATASET_FILE_KEY,
    REQUIRED_FEEDBACK_KEYS,
    REQUIRED_SPAN_KEYS,
    SPAN_TEXT_KEYS,
)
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
    Archive,
)
from spanlake.sources.ledger import IMPORTED


def validate(archive: Archive) -> DataFrame:
    """Return a `verdict` per file: `ok`, the reason an import would skip it, or `unreadable` if the read failed."""
    kind = F.col("kind")
    scan = archive.inspect(REQUIRED_SPAN_KEYS)
    is_missing_key = F.when(
        kind == TRACES, ~archive_records.has_required_keys(REQUIRED_SPAN_KEYS)
    ).when(
        kind.isin(EVALUATIONS, ANNOTATIONS),
        ~archive_records.has_required_keys(REQUIRED_FEEDBACK_KEYS),
    )
    verdict = (
        F.when(kind == OTHER_KIND, "ignored")
        .when(F.isnotnull("error"), "unreadable")
        .when(F.col("is_json"), "ok")
        .when(F.isnull("records"), "malformed")
        .when(F.col("records") == 0, "empty")
        .when(is_missing_key, "missing_column")
        .when(kind.isin(EXAMPLES, EXPERIMENTS) & ~F.col("catalogued"), "uncatalogued")
        .otherwise("ok")
    )
    files = flag_matches(
        scan.files,
        archive_records.read_catalogues(scan),
        DATASET_FILE_KEY,
        "catalogued",
    )
    return files.select(
        "path",
        "kind",
        verdict.alias("verdict"),
        "records",
        F.col("size").alias("size_bytes"),
    )


def profile_span_columns(archive: Archive) -> DataFrame:
    """Profile each project's span schema: how often each key is present and non-null, and the repair it needs."""
    records = archive.scan(archive.files_of(TRACES)).records()
    values = records.select("project", F.explode("record").alias("column_name", "node"))
    repair = F.regexp_substr("column_name", F.lit(r"(?<=\.)(?:documents|parameters)\z"))
    return profile_types(values, "project", "column_name").withColumn("repair", repair)


def list_importable_projects(archive: Archive) -> DataFrame:
    """List the projects that have a traces file, with their bytes per file kind and count of unrecognised files.

    Uses only the file listing.
    """
    kind = F.col("kind")
    kinds = (TRACES, EVALUATIONS, ANNOTATIONS)
    size_aggs = (
        F.max(F.when(kind == name, F.col("size"))).alias(f"{name}_bytes")
        for name in kinds
    )
    projects = archive.files.groupBy("project").agg(
        *size_aggs, F.count_if(kind == OTHER_KIND).alias("stray_files")
    )
    return projects.where("traces_bytes IS NOT NULL")


def extract_record_excerpts(
    archive: Archive, span_keys: Sequence[str], feedback_keys: Sequence[str]
) -> DataFrame:
    """Return the position, span id and a JSON `excerpt` of the given keys for each span and feedback record."""
    record = F.col("record")
    keys = F.when(F.col("kind") == TRACES, F.lit(span_keys)).otherwise(
        F.lit(feedback_keys)
    )
    selected_members = F.map_filter(
        record, lambda key, _node: F.array_contains(keys, key)
    )
    records = archive.scan(archive.files_of(TRACES, EVALUATIONS, ANNOTATIONS)).records()
    return records.select(
        "project",
        F.col("kind").alias("source_file"),
        "pos",
        js.as_text(record[SPAN_TEXT_KEYS["span_id"]]).alias("span_id"),
        js.build_object_json(js.serialize_members(selected_members)).alias("excerpt"),
    )


def plan_trace_import(archive: Archive, ledger: DataFrame) -> DataFrame:
    """Return each project folder's size and metadata, and the `action` an import would take for it."""
    folders = (
        archive.files.where("project IS NOT NULL")
        .groupBy("project")
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("total_bytes"),
            F.bool_or(F.col("kind") == TRACES).alias("traced"),
        )
    )
    metadata = archive.contents(archive.files_of(METADATA)).selectExpr(
        "project", "content AS metadata"
    )
    action = f"""CASE WHEN NOT traced THEN 'ignore' WHEN status = '{IMPORTED}' THEN 'skip'
                      WHEN status IS NOT NULL THEN 'retry' ELSE 'import' END AS action"""
    return (
        folders.join(metadata, "project", "left")
        .join(ledger, "project", "left")
        .selectExpr(
            "project",
            "files",
            "total_bytes",
            "metadata",
            "status AS ledger_status",
            action,
        )
    )


def read_archived_examples(archive: Archive) -> DataFrame:
    """Read all archived examples, flagging whether their dataset is listed in their folder's catalogue."""
    scan = archive.scan(archive.files_of(CATALOGUE, EXAMPLES))
    examples = archive_records.read_examples(scan)
    flagged = flag_matches(
        examples, archive_records.read_catalogues(scan), DATASET_FILE_KEY, "catalogued"
    )
    return flagged.select(*examples.columns, "catalogued")


def read_archived_runs(archive: Archive) -> DataFrame:
    """Read all archived task runs. An experiment with no runs gets one placeholder row with `run_pos` -1."""
    join_keys = ["folder", "dataset_id", "experiment_pos"]
    scan = archive.scan(archive.files_of(EXPERIMENTS))
    experiments = archive_records.read_experiments(scan)
    runs = archive_records.read_runs(scan)
    run = F.col("node")
    enriched_runs = with_columns_evaluated_once(
        join_lookup_table(runs, experiments, join_keys),
        example=js.members(run)["dataset_example_id"],
    ).select(
        *join_keys,
        "run_pos",
        "experiment_name",
        js.as_string(F.col("example")).alias("example_id"),
        js.compact(run).alias("run"),
    )
    empty_experiments = experiments.join(
        runs.where("run_pos = 0"), join_keys, "left_anti"
    ).withColumn("run_pos", F.lit(-1))
    return enriched_runs.unionByName(empty_experiments, allowMissingColumns=True)
