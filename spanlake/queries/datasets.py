"""Queries over datasets, examples, experiments and task runs."""

from pyspark.sql import DataFrame, SparkSession

from spanlake.core.keyed import filter_matching_keys
from spanlake.core.scratch import resolve_output_dir
from spanlake.operators import datasets, examples, experiments, reconciliation, runs
from spanlake.plans.dataset_export import write_experiment_payloads
from spanlake.schemas import EXPERIMENT_KEY
from spanlake.sources.tables import SourceTables
from spanlake.sources.typed_tables import TypedDatasets


def flatten_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each example as one flattened row, and return one row per field."""
    flattened = examples.flatten(SourceTables(spark, data_dir).spread("examples"))
    return examples.explode_fields(
        resolve_output_dir(spark, output, "flatten-examples").stage(
            flattened, "examples"
        )
    )


def write_typed_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one table per dataset, with a typed column per flattened field, and return the populated cells."""
    tables = TypedDatasets(
        spark, resolve_output_dir(spark, output, "typed-datasets").location
    )
    tables.write(examples.flatten(SourceTables(spark, data_dir).spread("examples")))
    return tables.cells()


def flattened_example_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's flattened schema, flagging mixed types and column names that differ only by case."""
    return examples.infer_flattened_schemas(
        SourceTables(spark, data_dir).spread("examples")
    )


def flatten_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the example values that are overwritten by key collisions during flattening."""
    return examples.find_flatten_collisions(
        SourceTables(spark, data_dir).spread("examples")
    )


def example_span_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source projects of each dataset's examples, and the span references that would dangle in the target."""
    source = SourceTables(spark, data_dir)
    return reconciliation.get_example_lineage(
        source["examples"], source["spans"], source["target_spans"]
    )


def plan_dataset_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a dataset migration and report which datasets would be created and why the others are blocked."""
    source = SourceTables(spark, data_dir)
    return datasets.plan_import(
        source["datasets"],
        source["examples"],
        source["experiments"],
        source["target_datasets"],
    )


def normalize_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize experiment listings and details to a common schema."""
    return experiments.normalize(SourceTables(spark, data_dir)["experiments"])


def convert_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid task runs to the target schema."""
    source = SourceTables(spark, data_dir)
    return runs.convert_runs(source.spread("task_runs"), source["examples"])


def rejected_task_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the runs that an import would drop, and return the rejection reason for each."""
    source = SourceTables(spark, data_dir)
    rejected = runs.rejected_runs(source.spread("task_runs"), source["examples"])
    return (
        resolve_output_dir(spark, output, "rejected-runs")
        .stage(rejected, "quarantine")
        .drop("run")
    )


def nest_experiment_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one load payload per experiment, and return each experiment with its valid runs nested in order."""
    source = SourceTables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "experiment-payloads")
    fetched_experiments = experiments.parse_fetched_experiments(
        source["experiments"]
    ).where("NOT wrapped")
    experiment_names = output_dir.stage(
        fetched_experiments.select(*EXPERIMENT_KEY, "experiment_name"), "experiments"
    )
    converted_runs = runs.convert_runs(source.spread("task_runs"), source["examples"])
    loadable_runs = output_dir.stage(
        filter_matching_keys(converted_runs, experiment_names, EXPERIMENT_KEY), "runs"
    )
    write_experiment_payloads(
        filter_matching_keys(experiment_names, loadable_runs, EXPERIMENT_KEY),
        loadable_runs,
        output_dir.path("payloads"),
    )
    return experiment_names.join(experiments.nest_runs(loadable_runs), EXPERIMENT_KEY)


def experiment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected import status of each source experiment."""
    source = SourceTables(spark, data_dir)
    return experiments.get_experiment_outcomes(
        source["experiments"], source.spread("task_runs"), source["examples"]
    )


def experiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's coverage and accuracy against the expected outputs."""
    source = SourceTables(spark, data_dir)
    return experiments.compute_accuracy(source.spread("task_runs"), source["examples"])


def experiment_output_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's per-example outputs with those of the previous experiment."""
    source = SourceTables(spark, data_dir)
    return experiments.compare_consecutive_outputs(
        source.spread("task_runs"), source["examples"]
    )


def experiment_token_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token usage of each experiment's runs."""
    source = SourceTables(spark, data_dir)
    return experiments.compute_token_cost(source.spread("task_runs"), source["spans"])
