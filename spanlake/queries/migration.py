"""End-to-end export, import and migration queries, each run against a new archive and target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import resolve_output_dir
from spanlake.operators.annotation_release import LOADED
from spanlake.operators.dataset_audit import DIFFERS, audit_datasets
from spanlake.operators.datasets import CREATED
from spanlake.operators.verification import compare_contents
from spanlake.operators.wide import ANNOTATION, filled_name_count, explode_span_cells
from spanlake.plans import (
    dataset_export,
    dataset_import,
    flows,
    trace_export,
    trace_import,
)
from spanlake.queries.dates import AS_OF
from spanlake.schemas import SPAN_KEY
from spanlake.sources.archive import FolderArchive, unpack
from spanlake.sources.dataset_tables import DatasetTables
from spanlake.sources.ledger import write_ledger
from spanlake.sources.reports import LEDGER_FILE, read_loss_report
from spanlake.sources.tables import SourceTables
from spanlake.sources.target import ANNOTATIONS, SPANS, DatasetTarget, TraceTarget
from spanlake.sources.wide_table import CELLS_COLUMN


class _MigrationContext:
    """Holds the source tables and new directories for the archive, results and target."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str | None, job_name: str
    ):
        self.spark = spark
        self.source = SourceTables(spark, data_dir)
        self.folder = resolve_output_dir(spark, output, job_name)
        self.archive, self.results, self.target = map(
            self.folder.path, ("archive", "results", "target")
        )

    def export_traces(self) -> DataFrame:
        tables = (
            self.source["projects"],
            self.source.whole("spans"),
            self.source.whole("feedback"),
        )
        return trace_export.export_traces(*tables, self.archive, self.results)

    def export_datasets(self) -> DataFrame:
        return dataset_export.export_datasets(
            *DatasetTables.read(self.source), self.archive, self.results
        )

    def migrate_traces(self) -> TraceTarget:
        self.export_traces()
        target = TraceTarget(self.spark, self.target)
        with FolderArchive(self.spark, self.archive) as archive:
            trace_import.import_traces(archive, target, self.results)
        return target

    def migrate_datasets(self) -> tuple[DatasetTarget, DataFrame]:
        """Export and import all datasets, returning the target and the import report."""
        target = DatasetTarget(self.spark, self.target)
        run_concurrently(
            self.spark,
            self.export_datasets,
            lambda: target.publish(self.source["target_datasets"], 0),
        )
        with FolderArchive(self.spark, self.archive) as archive:
            return target, dataset_import.import_datasets(archive, target, self.results)

    def restore(self, *selected_flows: str) -> FolderArchive:
        """Unpack the archive files for the selected flows and write their initial ledger or catalogue."""
        packed_df = self.source.spread("archive_files")
        tasks = []
        if flows.TRACE_FLOW in selected_flows:
            tasks.append(
                lambda: unpack(
                    packed_df.where(F.col("path").startswith("projects/")), self.archive
                )
            )
            tasks.append(
                lambda: write_ledger(
                    self.source["import_ledger"], f"{self.results}/{LEDGER_FILE}"
                )
            )
        if flows.DATASET_FLOW in selected_flows:
            tasks.append(
                lambda: unpack(
                    packed_df.where(F.col("path").startswith("datasets/")), self.archive
                )
            )
            tasks.append(
                lambda: DatasetTarget(self.spark, self.target).publish(
                    self.source["target_datasets"], 0
                )
            )
        run_concurrently(self.spark, *tasks)
        return FolderArchive(self.spark, self.archive)


def export_traces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every project's spans and feedback to a JSON archive and return one report row per project."""
    return _MigrationContext(spark, data_dir, output, "export-traces").export_traces()


def export_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export datasets, examples, experiments and runs to a JSON archive and return one report row per dataset."""
    return _MigrationContext(
        spark, data_dir, output, "export-datasets"
    ).export_datasets()


def export_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export datasets and then traces to one archive, and return the totals and status of each flow."""
    migration = _MigrationContext(spark, data_dir, output, "export-all")
    results = flows.export_all(migration.source, migration.archive, migration.results)
    results.raise_if_crashed()
    return results.totals


def import_traces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the archived projects still pending according to the ledger, and return the updated ledger."""
    migration = _MigrationContext(spark, data_dir, output, "import-traces")
    with migration.restore(flows.TRACE_FLOW) as archive:
        return trace_import.import_traces(
            archive, TraceTarget(spark, migration.target), migration.results
        )


def audit_trace_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the pending archived projects and return the per-project data loss report written by the import."""
    migration = _MigrationContext(spark, data_dir, output, "audit-trace-import")
    with migration.restore(flows.TRACE_FLOW) as archive:
        trace_import.import_traces(
            archive, TraceTarget(spark, migration.target), migration.results
        )
    return read_loss_report(migration.results, migration.folder)


def load_spans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the pending archived projects and return the evaluation cells stored with each span record."""
    migration = _MigrationContext(spark, data_dir, output, "load-spans")
    target = TraceTarget(spark, migration.target)
    with migration.restore(flows.TRACE_FLOW) as archive:
        trace_import.import_traces(archive, target, migration.results)
    spans_df = target.table(SPANS).sparse("project", "pos", "span_id", CELLS_COLUMN)
    return spans_df.select("project", "pos", "span_id", F.inline_outer(CELLS_COLUMN))


def import_traces_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a trace import interrupted before the ledger write, rerun it twice and return the target spans."""
    migration = _MigrationContext(spark, data_dir, output, "import-traces-restart")
    target = TraceTarget(spark, migration.target)
    with migration.restore(flows.TRACE_FLOW) as archive:
        trace_import.load_projects(archive, target, migration.source["import_ledger"])
        for _ in range(2):
            trace_import.import_traces(archive, target, migration.results)
    columns = (
        "project",
        "pos",
        "span_id",
        "trace_id",
        "name",
        "status",
        "start_time",
        "end_time",
    )
    return target.table(SPANS).sparse(*columns)


def import_held_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import traces with all annotations deferred, load those twice and return each annotation cell's outcome."""
    migration = _MigrationContext(spark, data_dir, output, "import-held-annotations")
    target = TraceTarget(spark, migration.target)
    with migration.restore(flows.TRACE_FLOW) as archive:
        trace_import.import_traces(
            archive,
            target,
            migration.results,
            trace_import.AnnotationPolicy(hold_all=True),
        )
    for _ in range(2):
        held_df = trace_import.load_held_annotations(target, migration.results, AS_OF)
    loaded_df = target.table(ANNOTATIONS).cells().withColumn("outcome", F.lit(LOADED))
    return loaded_df.unionByName(
        explode_span_cells(held_df.where(F.col("outcome") != LOADED), ANNOTATION)
    )


def import_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the archived datasets that have no name conflict and return the outcome of each catalogue record."""
    migration = _MigrationContext(spark, data_dir, output, "import-datasets")
    with migration.restore(flows.DATASET_FLOW) as archive:
        return dataset_import.import_datasets(
            archive, DatasetTarget(spark, migration.target), migration.results
        )


def import_datasets_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a dataset import interrupted before the catalogue write, rerun it twice and return target examples."""
    migration = _MigrationContext(spark, data_dir, output, "import-datasets-restart")
    target = DatasetTarget(spark, migration.target)
    with migration.restore(flows.DATASET_FLOW) as archive:
        dataset_import.load_datasets(archive, target)
        for _ in range(2):
            dataset_import.import_datasets(archive, target, migration.results)
    return target.examples().selectExpr(
        "dataset_name", "pos", "example_id", "bigint(size(fields)) AS field_count"
    )


def load_experiments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the archived datasets and return the converted runs stored in the target for each experiment."""
    migration = _MigrationContext(spark, data_dir, output, "load-experiments")
    target = DatasetTarget(spark, migration.target)
    with migration.restore(flows.DATASET_FLOW) as archive:
        dataset_import.import_datasets(archive, target, migration.results)
    experiment_names_df = target.experiments().selectExpr(
        "experiment_id", "name AS experiment_name"
    )
    runs_df = target.runs().join(experiment_names_df, "experiment_id")
    return runs_df.select(
        "dataset_name", "experiment_name", "pos", "example_id", "output", "extras"
    )


def import_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import datasets and then traces from one archive, and return the totals and status of each flow."""
    migration = _MigrationContext(spark, data_dir, output, "import-all")
    with migration.restore(*flows.FLOWS) as archive:
        results = flows.import_all(archive, migration.target, migration.results)
    results.raise_if_crashed()
    return results.totals


def migrate_traces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate all traces through an archive to an empty target and return its spans with feedback counts."""
    target = _MigrationContext(
        spark, data_dir, output, "migrate-traces"
    ).migrate_traces()
    columns = (
        "project",
        "pos",
        "span_id",
        "trace_id",
        "parent_id",
        "name",
        "status",
        "start_time",
    )
    spans_df, annotations_df = run_concurrently(
        spark,
        lambda: target.table(SPANS).sparse(*columns, CELLS_COLUMN),
        lambda: target.table(ANNOTATIONS).sparse(*SPAN_KEY, CELLS_COLUMN),
    )
    evaluation_counts_df = spans_df.select(
        *columns, filled_name_count().alias("evaluation_names")
    )
    annotation_counts_df = annotations_df.select(
        *SPAN_KEY, filled_name_count().alias("annotation_names")
    )
    counts_df = join_lookup_table(
        evaluation_counts_df, annotation_counts_df, SPAN_KEY
    ).fillna(0, ["annotation_names"])
    return counts_df.select(*columns, "evaluation_names", "annotation_names")


def verify_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate all traces, compare every source and target span row and feedback cell, and report per project."""
    migration = _MigrationContext(spark, data_dir, output, "verify-migration")
    return compare_contents(migration.source, migration.migrate_traces())


def migrate_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate all datasets through an archive to a pre-populated target and return row counts per new dataset."""
    target, report_df = _MigrationContext(
        spark, data_dir, output, "migrate-datasets"
    ).migrate_datasets()
    counts_df = report_df.where(F.col("status") == CREATED)
    tables_by_count_column = {
        "examples_count": target.examples(),
        "experiments_count": target.experiments(),
        "runs_count": target.runs(),
    }
    for name, df in tables_by_count_column.items():
        counts_df = counts_df.join(
            df.groupBy("dataset_name").agg(F.count("*").alias(name)),
            "dataset_name",
            "left",
        )
    return counts_df.select(
        "dataset_id", "dataset_name", *tables_by_count_column
    ).fillna(0)


def audit_dataset_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate all datasets and count their source rows by outcome. Raise `FlowError` if any was lost or altered."""
    migration = _MigrationContext(spark, data_dir, output, "audit-dataset-migration")
    target, _ = migration.migrate_datasets()
    audit_df = audit_datasets(migration.source, target)
    if mismatch := audit_df.where(F.col("fate") == DIFFERS).first():
        raise flows.FlowError(
            f"{mismatch.source_rows} {mismatch.entity} rows of dataset {mismatch.dataset_id} differ"
        )
    return audit_df
