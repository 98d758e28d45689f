"""Command-line interface for the migration jobs. Run `python -m spanlake --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.filesystem import HadoopDirectory
from spanlake.core.scratch import checkpoint
from spanlake.operators import archive_audit, change_feed, dataset_audit, verification
from spanlake.operators.annotation_release import count_outcomes
from spanlake.operators.examples import flatten
from spanlake.operators.outcomes import get_dataset_outcomes
from spanlake.operators.project_tables import build_project_cells
from spanlake.plans import flows
from spanlake.plans.dataset_refresh import refresh_datasets, restore_datasets
from spanlake.plans.trace_import import (
    AnnotationPolicy,
    load_held_annotations,
    read_projects,
    refresh_traces,
    restore_traces,
)
from spanlake.session import build_session
from spanlake.sources import dataset_tables
from spanlake.sources.archive import CATALOGUE, EXAMPLES, FolderArchive
from spanlake.sources.ledger import FAILED, read_ledger
from spanlake.sources.reports import LEDGER_FILE
from spanlake.sources.tables import SourceTables
from spanlake.sources.target import DatasetTarget, TraceTarget
from spanlake.sources.typed_tables import TypedDatasets, TypedProjects

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a flow or a check failed."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if not HadoopDirectory(spark, getattr(options, options.reads)).exists():
        logger.error(
            "The %s folder %s does not exist",
            options.reads,
            getattr(options, options.reads),
        )
        return 1
    return options.run(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spanlake",
        description="Move LLM traces and datasets through a JSON archive.",
    )
    subparsers = parser.add_subparsers(required=True)
    dir_help = {
        "source": "folder of source tables",
        "archive": "folder of the JSON archive",
        "target": "folder of the target tables",
        "results": "folder of the reports and the ledger",
        "output": "new folder for the tables",
    }

    def add_command(
        name: str, handler: Callable, *required_dirs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, reads=required_dirs[0])
        for dir_option in required_dirs:
            subparser.add_argument(
                f"--{dir_option}", required=True, help=dir_help[dir_option]
            )
        return subparser

    export_parser = add_command("export", _export, "source", "archive", "results")
    export_parser.add_argument(
        "--projects", nargs="*", metavar="NAME", help="export only these projects"
    )
    export_parser.add_argument(
        "--span-cap",
        type=int,
        metavar="N",
        help="export only each project's first N spans",
    )
    import_parser = add_command("import", _import, "archive", "target", "results")
    refresh_parser = add_command("refresh", _refresh, "archive", "target", "results")
    for load_parser in (import_parser, refresh_parser):
        load_parser.add_argument(
            "--hold-annotations",
            action="store_true",
            help="leave annotations to load-annotations",
        )
    for flow_parser in (export_parser, import_parser):
        flow_parser.add_argument(
            "--flows",
            nargs="+",
            choices=flows.FLOWS,
            default=flows.FLOWS,
            help="default: both",
        )
    for annotation_parser in (
        import_parser,
        refresh_parser,
        add_command("load-annotations", _load_annotations, "target", "results"),
    ):
        annotation_parser.add_argument(
            "--as-of",
            type=_parse_utc_time,
            metavar="TIME",
            help="pass over annotations on spans over 31 days old by then",
        )
    add_command("refresh-datasets", _refresh_datasets, "archive", "target", "results")
    restore_parsers = {
        "projects": add_command("restore", _restore, "target", "results"),
        "datasets": add_command("restore-datasets", _restore_datasets, "target"),
    }
    for entity_type, restore_parser in restore_parsers.items():
        restore_parser.add_argument(
            "--version",
            type=int,
            required=True,
            metavar="N",
            help="the version to go back to",
        )
        restore_parser.add_argument(
            f"--{entity_type}",
            nargs="*",
            metavar="NAME",
            help=f"restore only these {entity_type}",
        )
    changes_parser = add_command("changes", _show_changes, "target")
    changes_parser.add_argument(
        "--flow",
        choices=flows.FLOWS,
        default=flows.TRACE_FLOW,
        help="default: %(default)s",
    )
    changes_parser.add_argument(
        "--since", type=int, metavar="N", help="default: the version before the last"
    )
    changes_parser.add_argument(
        "--output", help="new folder for the table of all values that came or went"
    )
    add_command("validate", _validate, "archive").add_argument(
        "--output", help="new folder for the list of problem files"
    )
    add_command("plan", _plan, "archive", "target", "results")
    add_command("verify", _verify, "source", "target")
    add_command("audit", _audit, "source", "target")
    add_command("list-unused", _list_unused, "target", "output")
    add_command("tabulate", _export_dataset_tables, "source", "output")
    add_command("tabulate-projects", _export_project_tables, "archive", "output")
    return parser


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _export(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the source tables to an archive."""
    source = SourceTables(spark, options.source)
    return _report_results(
        flows.export_all(
            source,
            options.archive,
            options.results,
            options.flows,
            options.projects,
            options.span_cap,
        )
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load an archive into the target, going on from where earlier runs stopped."""
    policy = AnnotationPolicy(options.hold_annotations, options.as_of)
    with FolderArchive(spark, options.archive) as archive:
        return _report_results(
            flows.import_all(
                archive, options.target, options.results, options.flows, policy
            )
        )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Bring the target's traces up to date with a whole, newer archive, replacing the projects whose files changed."""
    policy = AnnotationPolicy(options.hold_annotations, options.as_of)
    with FolderArchive(spark, options.archive) as archive:
        ledger_df = refresh_traces(
            archive, TraceTarget(spark, options.target), options.results, policy
        )
    attempted_df = ledger_df.where("action IS NOT NULL")
    attempted_df.groupBy("action", "status").agg(
        F.count("*").alias("projects")
    ).orderBy("action", "status").show()
    return int(not attempted_df.where(F.col("status") == FAILED).isEmpty())


def _refresh_datasets(spark: SparkSession, options: argparse.Namespace) -> int:
    """Bring the imported datasets up to date with a whole, newer archive, replacing those whose files changed."""
    with FolderArchive(spark, options.archive) as archive:
        report_df = refresh_datasets(
            archive, DatasetTarget(spark, options.target), options.results
        )
    report_df.groupBy("action").agg(F.count("*").alias("datasets")).orderBy(
        "action"
    ).show()
    return int(not report_df.where(F.col("action") == FAILED).isEmpty())


def _show_changes(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the projects or datasets that have changed in the target since an earlier version."""
    if options.flow == flows.TRACE_FLOW:
        target = TraceTarget(spark, options.target)
        get_changes = change_feed.get_trace_changes
    else:
        target = DatasetTarget(spark, options.target)
        get_changes = change_feed.get_dataset_changes
    since_version = (
        max(0, target.version() - 1) if options.since is None else options.since
    )
    changes_df = target.changes(since_version).withColumn(
        "since_version", F.lit(since_version)
    )
    changes_df.orderBy(target.layout.owner).show(100, truncate=False)
    if options.output:
        get_changes(target, since_version).write.parquet(options.output)
    return 0


def _restore_datasets(spark: SparkSession, options: argparse.Namespace) -> int:
    """Take the imported datasets back to an earlier version, without copying any."""
    reverted_df = restore_datasets(
        DatasetTarget(spark, options.target), options.version, options.datasets
    )
    reverted_df.groupBy(F.col("change").alias("undone")).agg(
        F.count("*").alias("datasets")
    ).orderBy("undone").show()
    return 0


def _restore(spark: SparkSession, options: argparse.Namespace) -> int:
    """Take the target's traces back to an earlier version, without copying any."""
    reverted_df = restore_traces(
        TraceTarget(spark, options.target),
        options.version,
        options.results,
        options.projects,
    )
    reverted_df.groupBy(F.col("change").alias("undone")).agg(
        F.count("*").alias("projects")
    ).orderBy("undone").show()
    return 0


def _load_annotations(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the annotations that imports held back and whose spans the target now has."""
    annotations_df = load_held_annotations(
        TraceTarget(spark, options.target), options.results, options.as_of
    )
    count_outcomes(annotations_df).orderBy("project").show(100, truncate=False)
    return 0


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Count the archive's files by kind and verdict."""
    with FolderArchive(spark, options.archive) as archive:
        validation_df = archive.scratch.stage(archive_audit.validate(archive))
        validation_df.groupBy("kind", "verdict").count().orderBy(
            "kind", "verdict"
        ).show(100, truncate=False)
        if options.output:
            validation_df.where("verdict != 'ok'").write.parquet(options.output)
        return int(
            not validation_df.where(
                "verdict IN ('unreadable', 'malformed', 'missing_column')"
            ).isEmpty()
        )


def _plan(spark: SparkSession, options: argparse.Namespace) -> int:
    """Count the projects and datasets that an import would load or pass over."""
    with FolderArchive(spark, options.archive) as archive:
        ledger_df = read_ledger(f"{options.results}/{LEDGER_FILE}", archive.scratch)
        projects_by_action = archive_audit.plan_trace_import(
            archive, ledger_df
        ).groupBy("action")
        projects_by_action.agg(
            F.count("*").alias("projects"), F.sum("total_bytes").alias("bytes")
        ).show(truncate=False)
        scan = archive.scan(archive.files_of(CATALOGUE, EXAMPLES), keep_errors=True)
        datasets_df = get_dataset_outcomes(
            scan, DatasetTarget(spark, options.target).catalogue()
        )
        datasets_df.groupBy("status", "error").agg(F.count("*").alias("datasets")).show(
            truncate=False
        )
    return 0


def _verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compare all spans and their feedback in the source and the target, and show the projects that differ."""
    source = SourceTables(spark, options.source)
    target = TraceTarget(spark, options.target)
    comparison_df = checkpoint(verification.compare_contents(source, target))
    comparison_df.where(F.col("verdict") == verification.EXCLUDED).select(
        "project", "verdict"
    ).show(100, truncate=False)
    return _report_mismatches(
        comparison_df.where(F.col("verdict") == verification.DIFFERS)
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Count the source's examples, experiments and runs by what became of them, and show the datasets that differ."""
    audit_df = dataset_audit.audit_datasets(
        SourceTables(spark, options.source), DatasetTarget(spark, options.target)
    )
    audit_df.groupBy("entity", "fate").agg(F.sum("source_rows").alias("rows")).orderBy(
        "entity", "fate"
    ).show(100, False)
    return _report_mismatches(audit_df.where(F.col("fate") == dataset_audit.DIFFERS))


def _list_unused(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the list of the data files that no read of the target opens, for your retention rules."""
    trace_target = TraceTarget(spark, options.target)
    dataset_target = DatasetTarget(spark, options.target)
    trace_target.unused_files().union(dataset_target.unused_files()).write.parquet(
        options.output
    )
    return 0


def _export_dataset_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write every dataset of the source as a Parquet table with one typed column per field."""
    examples_df = dataset_tables.conform_examples(
        SourceTables(spark, options.source).spread("examples", whole=True)
    )
    TypedDatasets(spark, options.output).write(flatten(examples_df))
    return 0


def _export_project_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write every project of an archive as a Parquet table with its own span and feedback columns."""
    with FolderArchive(spark, options.archive) as archive:
        TypedProjects(spark, options.output).write(
            build_project_cells(read_projects(archive, keep_errors=False))
        )
    return 0


def _report_mismatches(mismatches_df: DataFrame) -> int:
    mismatches_df.orderBy(F.desc("source_rows")).show(100, truncate=False)
    return int(not mismatches_df.isEmpty())


def _report_results(results: flows.FlowResults) -> int:
    results.totals.show(truncate=False)
    if results.failed:
        logger.error("Failed: %s", ", ".join(results.failed))
    return int(bool(results.failed))
