"""Top-level migration entry points: full export and full import.

Each runs up to two independent flows, datasets first. A failure in one flow does not stop the other.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.frames import create_empty_df
from spanlake.core.scratch import checkpoint
from spanlake.operators import outcomes
from spanlake.plans.dataset_export import export_datasets
from spanlake.plans.dataset_import import import_datasets
from spanlake.plans.trace_export import export_traces
from spanlake.plans.trace_import import AnnotationPolicy, import_traces
from spanlake.sources.archive import FolderArchive
from spanlake.sources.dataset_tables import DatasetTables
from spanlake.sources.tables import SourceTables
from spanlake.sources.target import DatasetTarget, TraceTarget

DATASET_FLOW = "datasets-experiments"
TRACE_FLOW = "traces"
FLOWS = (DATASET_FLOW, TRACE_FLOW)

logger = logging.getLogger(__name__)


class FlowError(RuntimeError):
    """Raised when a selected flow fails."""


@dataclass(frozen=True)
class FlowResults:
    """Metrics and failures from a migration run.

    `totals` has the columns flow, metric, value and succeeded for the flows that ran to completion.
    `failed` lists the flows that raised an exception or reported no success, and `crashes` holds the exceptions.
    A flow that raised has no totals, so results from an earlier run cannot be mistaken for current ones.
    """

    totals: DataFrame
    failed: tuple[str, ...]
    crashes: dict[str, Exception]

    def raise_if_crashed(self) -> None:
        for error in self.crashes.values():
            raise FlowError(f"crashed: {', '.join(self.crashes)}") from error


def export_all(
    source: SourceTables,
    archive_folder: str,
    results_folder: str,
    flows: Sequence[str] = FLOWS,
    project_names: Sequence[str] | None = None,
    span_cap: int | None = None,
) -> FlowResults:
    """Export the selected flows to a single archive."""

    def run_dataset_export() -> DataFrame:
        tables = DatasetTables.read(source)
        return outcomes.summarize_dataset_export(
            export_datasets(*tables, archive_folder, results_folder)
        )

    def run_trace_export() -> DataFrame:
        tables = (source["projects"], source.whole("spans"), source.whole("feedback"))
        report = export_traces(
            *tables, archive_folder, results_folder, project_names, span_cap
        )
        return outcomes.summarize_trace_export(report)

    return _run_flows(
        source.spark,
        flows,
        {DATASET_FLOW: run_dataset_export, TRACE_FLOW: run_trace_export},
    )


def import_all(
    archive: FolderArchive,
    target_folder: str,
    results_folder: str,
    flows: Sequence[str] = FLOWS,
    policy: AnnotationPolicy = AnnotationPolicy(),
) -> FlowResults:
    """Import the selected flows from a single archive."""

    def run_dataset_import() -> DataFrame:
        target = DatasetTarget(archive.spark, target_folder)
        return outcomes.summarize_dataset_import(
            import_datasets(archive, target, results_folder)
        )

    def run_trace_import() -> DataFrame:
        target = TraceTarget(archive.spark, target_folder)
        return outcomes.summarize_trace_import(
            import_traces(archive, target, results_folder, policy)
        )

    return _run_flows(
        archive.spark,
        flows,
        {DATASET_FLOW: run_dataset_import, TRACE_FLOW: run_trace_import},
    )


def _run_flows(
    spark: SparkSession, chosen: Sequence[str], jobs: dict[str, Callable[[], DataFrame]]
) -> FlowResults:
    if not chosen or not set(chosen) <= set(jobs):
        raise ValueError(f"choose one or more of the flows {', '.join(jobs)}")
    metric_dfs, errors = [], {}
    for flow in (flow for flow in jobs if flow in chosen):
        try:
            metrics = jobs[flow]().unpivot("succeeded", None, "metric", "value")
            metric_dfs.append(metrics.withColumn("flow", F.lit(flow)))
        except Exception as error:
            logger.exception("The %s flow crashed", flow)
            errors[flow] = error
    empty_df = create_empty_df(
        spark, "flow string, metric string, value bigint, succeeded boolean"
    )
    totals = checkpoint(reduce(DataFrame.unionByName, metric_dfs, empty_df))
    unsuccessful_flows = {row.flow for row in totals.collect() if not row.succeeded}
    return FlowResults(
        totals,
        tuple(flow for flow in jobs if flow in errors or flow in unsuccessful_flows),
        errors,
    )
