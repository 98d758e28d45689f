"""Reconcile every source example, experiment and run against the target after a dataset migration.

The expected target rows are derived from the source tables alone, without the archive or the
import's own report. Rows are compared by position and digest, so only digests are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.keyed import flag_matches, join_lookup_table
from spanlake.core.ordering import with_cumulative_offset
from spanlake.core.scratch import ScratchDirectory, checkpoint
from spanlake.functions import json_values as js
from spanlake.functions.binding import with_columns_evaluated_once
from spanlake.operators.datasets import (
    ALREADY_EXISTS,
    ERROR,
    resolve_name_conflicts,
    count_per_dataset,
    dataset_name,
)
from spanlake.operators.examples import flatten
from spanlake.operators.experiments import (
    parse_fetched_experiments,
    assign_experiment_status,
)
from spanlake.operators.runs import count_valid_runs, flag_valid_runs, with_run_fields
from spanlake.schemas import EXPERIMENT_KEY
from spanlake.sources.dataset_tables import DatasetTables
from spanlake.sources.tables import SourceTables
from spanlake.sources.target import DatasetTarget

DIFFERS = "differs"
_ROW_OUTCOME_SQL = f"""CASE
    WHEN dataset_status IS NULL THEN 'dataset_not_exported'
    WHEN dataset_status = '{ERROR}' THEN 'dataset_empty'
    WHEN dataset_status = '{ALREADY_EXISTS}' THEN 'dataset_exists'
    WHEN entity != 'example' AND status IS NULL THEN 'experiment_not_exported'
    WHEN status = '{ERROR}' OR NOT valid THEN 'rejected'
    WHEN status = '{ALREADY_EXISTS}' THEN 'experiment_exists'
    WHEN found THEN 'intact'
    ELSE '{DIFFERS}' END AS fate"""


def audit_datasets(source: SourceTables, target: DatasetTarget) -> DataFrame:
    """Count `source_rows` per `dataset_id`, `entity` (example, experiment or run) and migration outcome (`fate`).

    A row expected in the target is `intact` if it is present at its source-order position with the expected content,
    and `differs` if it is missing or modified. Any other outcome is the reason the row was excluded from migration.
    The source's `target_datasets` table lists the datasets that existed in the target before the migration.
    """
    tables = DatasetTables.read(source, spread=("examples", "task_runs")).declared()
    with ScratchDirectory(source.spark, "dataset-audit") as scratch:
        datasets, examples, (experiments, runs) = run_concurrently(
            source.spark,
            lambda: scratch.stage(
                _get_dataset_statuses(tables, source["target_datasets"])
            ),
            lambda: _get_expected_examples(tables, scratch),
            lambda: _get_expected_experiments(tables, scratch),
        )
        expected = _with_identity_digest(
            join_lookup_table(
                _union_entities(examples, experiments, runs), datasets, ["dataset_id"]
            )
        )
        reconciled = flag_matches(
            expected,
            _with_identity_digest(_read_target_rows(target)),
            ["identity"],
            "found",
        )
        return checkpoint(
            reconciled.groupBy("dataset_id", "entity", F.expr(_ROW_OUTCOME_SQL)).agg(
                F.count("*").alias("source_rows")
            )
        )


def _union_entities(
    examples: DataFrame, experiments: DataFrame, runs: DataFrame
) -> DataFrame:
    combined = examples.withColumn("entity", F.lit("example"))
    for entity, df in (("experiment", experiments), ("run", runs)):
        combined = combined.unionByName(
            df.withColumn("entity", F.lit(entity)), allowMissingColumns=True
        )
    return combined


def _with_identity_digest(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "identity",
        js.hash_fields("entity", "dataset_name", "experiment_name", "pos", "content"),
    )


def _example_digest() -> Column:
    return js.hash_fields(F.sort_array(F.map_entries("fields")).alias("fields")).alias(
        "content"
    )


def _run_digest() -> Column:
    return js.hash_fields("example_id", "output", "extras").alias("content")


def _get_dataset_statuses(
    tables: DatasetTables, existing_datasets: DataFrame
) -> DataFrame:
    exported = tables.datasets.where(~F.col("dataset_id").contains("/")).select(
        "dataset_id", "ord", dataset_name()
    )
    candidates = exported.join(
        count_per_dataset(tables.examples, "examples_count"), "dataset_id", "left"
    )
    resolved = resolve_name_conflicts(
        candidates, ["ord", "dataset_id"], existing_datasets
    )
    return resolved.selectExpr("dataset_id", "dataset_name", "status AS dataset_status")


def _get_expected_examples(
    tables: DatasetTables, scratch: ScratchDirectory
) -> DataFrame:
    digests = flatten(tables.examples).select("ord", "dataset_id", _example_digest())
    indexed_examples = with_cumulative_offset(
        scratch.stage(digests).withColumn("written", F.lit(1)),
        ["dataset_id"],
        "ord",
        "written",
    )
    return indexed_examples.selectExpr("dataset_id", "offset AS pos", "content")


def _get_expected_experiments(
    tables: DatasetTables, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return all experiments and all runs, with the experiment name and status. Run positions count invalid runs."""
    run_nodes = with_columns_evaluated_once(
        tables.task_runs, node=js.parse(F.col("run"))
    )
    parsed_runs = with_run_fields(run_nodes, js.members(F.col("node"))).withColumn(
        "written", F.expr("int(node IS NOT NULL)")
    )
    flagged_runs = flag_valid_runs(parsed_runs.drop("run", "node"), tables.examples)
    runs = scratch.stage(
        flagged_runs.select("ord", *EXPERIMENT_KEY, "written", "valid", _run_digest())
    )

    fetched_experiments = scratch.stage(
        parse_fetched_experiments(tables.experiments).drop("record")
    )
    run_counts = count_valid_runs(runs).join(
        fetched_experiments.where("NOT wrapped"), EXPERIMENT_KEY, "left_semi"
    )
    statuses = scratch.stage(
        assign_experiment_status(fetched_experiments, run_counts).select(
            *EXPERIMENT_KEY, "experiment_name", "status"
        )
    )
    all_experiments = tables.experiments.selectExpr(
        "ord AS experiment_key", "dataset_id"
    )
    indexed_runs = with_cumulative_offset(
        runs, EXPERIMENT_KEY, "ord", "written"
    ).withColumnRenamed("offset", "pos")
    return all_experiments.join(statuses, EXPERIMENT_KEY, "left"), join_lookup_table(
        indexed_runs.drop("ord", "written"), statuses, EXPERIMENT_KEY
    )


def _read_target_rows(target: DatasetTarget) -> DataFrame:
    experiments = target.experiments().selectExpr(
        "experiment_id", "dataset_name", "name AS experiment_name"
    )
    runs = target.runs().select("experiment_id", "dataset_name", "pos", _run_digest())
    examples = target.examples().select("dataset_name", "pos", _example_digest())
    return _union_entities(
        examples, experiments, runs.join(experiments, ["experiment_id", "dataset_name"])
    )
