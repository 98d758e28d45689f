"""Normalise experiments, determine their import status, and score and compare them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import (
    flag_matches,
    filter_matching_keys,
    get_latest_per_key,
    join_lookup_table,
    total,
)
from spanlake.core.ordering import BLOCK_BITS, with_previous_value
from spanlake.core.scratch import checkpoint, stage
from spanlake.functions import json_values as js
from spanlake.functions import runs as run_fields
from spanlake.functions.binding import let, with_columns_evaluated_once
from spanlake.functions.text import empty_to_null, normalize_for_comparison
from spanlake.operators.datasets import (
    ALREADY_EXISTS,
    CREATED,
    ERROR,
    count_per_dataset,
)
from spanlake.operators.runs import get_example_join_keys, parse_runs
from spanlake.operators.spans import token_count
from spanlake.schemas import EXAMPLE_KEY, EXPERIMENT_KEY

# Error messages for experiments that cannot be loaded.
NO_RUNS = "No task runs found"
NO_VALID_RUNS = "No valid task runs after conversion"


def parse_fetched_experiments(experiments: DataFrame) -> DataFrame:
    """Parse each experiment's `detail` into a `record`, dropping those with no listed id or no parseable detail.

    A missing `id` key is filled from `listed_id`. A non-object detail is nested under `data` and flagged as `wrapped`.
    """
    node, members = F.col("node"), F.col("found")
    id_map = F.create_map(F.lit("id"), js.string_node(F.col("listed_id")))
    record = (
        F.when(
            members.isNull(), F.map_concat(id_map, F.create_map(F.lit("data"), node))
        )
        .when(F.map_contains_key(members, "id"), members)
        .otherwise(js.members(js.add_member(node, "id", id_map["id"])))
    )
    parsed = with_columns_evaluated_once(
        experiments.where("listed_id != ''"), node=js.parse(F.col("detail"))
    ).where(node.isNotNull())
    return with_columns_evaluated_once(parsed, found=js.members(node)).select(
        F.col("ord").alias("experiment_key"),
        "dataset_id",
        run_fields.experiment_name(members).alias("experiment_name"),
        members.isNull().alias("wrapped"),
        record.alias("record"),
    )


def normalize(experiments: DataFrame) -> DataFrame:
    """Return normalised experiment records as JSON strings, each with its id and name."""
    record = F.col("record")
    return parse_fetched_experiments(experiments).select(
        F.col("experiment_key").alias("ord"),
        "dataset_id",
        js.as_string(record["id"]).alias("id"),
        "experiment_name",
        "wrapped",
        js.build_object_json(js.serialize_members(record)).alias("record"),
    )


def count_runs(task_runs: DataFrame, examples: DataFrame) -> DataFrame:
    """Count `total_runs` and `valid_runs` for each experiment that has runs."""
    per_example = (
        parse_runs(task_runs)
        .groupBy(*EXAMPLE_KEY, "experiment_key")
        .agg(F.count("*").alias("runs"), F.count("outcome").alias("answered"))
    )
    return (
        flag_matches(per_example, get_example_join_keys(examples), EXAMPLE_KEY, "known")
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            F.sum("runs").alias("total_runs"),
            F.expr("sum(if(known, answered, 0)) AS valid_runs"),
        )
    )


def assign_experiment_status(
    experiments: DataFrame, run_counts: DataFrame
) -> DataFrame:
    """Add run counts, `status` and `error`. Only the first loadable experiment per dataset and name is created."""
    name_keys = ["experiment_name", "dataset_id"]
    experiments_with_counts = stage(
        experiments.join(run_counts, EXPERIMENT_KEY, "left").fillna(
            0, ["total_runs", "valid_runs"]
        )
    )
    first_per_name = (
        experiments_with_counts.where("valid_runs > 0")
        .groupBy(*name_keys)
        .agg(F.min("experiment_key").alias("first_key"))
    )
    error = F.when(F.col("total_runs") == 0, NO_RUNS).when(
        F.col("valid_runs") == 0, NO_VALID_RUNS
    )
    is_first = F.col("experiment_key") == F.col("first_key")
    status = (
        F.when(error.isNotNull(), ERROR)
        .when(is_first, CREATED)
        .otherwise(ALREADY_EXISTS)
    )
    return (
        join_lookup_table(experiments_with_counts, first_per_name, name_keys)
        .withColumns({"status": status, "error": error})
        .drop("first_key")
    )


def get_experiment_outcomes(
    experiments: DataFrame, task_runs: DataFrame, examples: DataFrame
) -> DataFrame:
    """Return the status, error and run counts each source experiment would have if its dataset were imported."""
    fetched_experiments = parse_fetched_experiments(experiments).drop("record")
    run_counts = count_runs(task_runs, examples).join(
        fetched_experiments.where("NOT wrapped"), EXPERIMENT_KEY, "left_semi"
    )
    return assign_experiment_status(fetched_experiments, run_counts).select(
        *EXPERIMENT_KEY,
        "experiment_name",
        "total_runs",
        "valid_runs",
        "status",
        "error"
    )


def nest_runs(converted_runs: DataFrame) -> DataFrame:
    """Collect the example id and output of each experiment's runs into an array, in source order.

    The array is a single value, so it must fit in one task's memory. Payload files have no such limit.
    """

    def collect_sorted(order_by: str, item: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct(order_by, item.alias("item"))))[
            "item"
        ]

    blocks = converted_runs.groupBy(
        *EXPERIMENT_KEY, F.shiftright("ord", BLOCK_BITS[0]).alias("block")
    ).agg(
        F.count("*").alias("runs"),
        collect_sorted("ord", F.struct("example_id", "output")).alias("items"),
    )
    return blocks.groupBy(*EXPERIMENT_KEY).agg(
        F.sum("runs").alias("runs_count"),
        F.flatten(collect_sorted("block", F.col("items"))).alias("experiment_runs"),
    )


def compute_accuracy(task_runs: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute each experiment's example coverage and the fraction of graded outputs that match the expected answer."""
    answer = let(
        js.parse(F.col("output")),
        lambda node: js.as_string(F.coalesce(js.members(node)["answer"], node)),
    )
    examples_with_answers = with_columns_evaluated_once(
        examples.where("example_id != ''"), expected=normalize_for_comparison(answer)
    )
    expected_answers = get_latest_per_key(
        examples_with_answers, EXAMPLE_KEY, ["expected"]
    )
    actual_answers = (
        parse_runs(task_runs)
        .where("example_id IS NOT NULL AND outcome IS NOT NULL")
        .select(
            *EXAMPLE_KEY,
            "experiment_key",
            normalize_for_comparison(js.as_string(F.col("outcome"))).alias("given")
        )
    )
    per_example = (
        join_lookup_table(actual_answers, expected_answers, EXAMPLE_KEY, "inner")
        .groupBy(*EXAMPLE_KEY, "experiment_key")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("count(expected) AS graded"),
            F.expr("count_if(given = expected) AS correct"),
        )
    )
    per_experiment = per_example.groupBy(*EXPERIMENT_KEY).agg(
        F.count("*").alias("covered"),
        F.sum("runs").alias("valid_runs"),
        F.sum("graded").alias("graded_runs"),
        F.sum("correct").alias("correct_runs"),
    )
    example_counts = count_per_dataset(
        get_example_join_keys(examples).distinct(), "examples"
    )
    return join_lookup_table(per_experiment, example_counts, ["dataset_id"]).selectExpr(
        "dataset_id",
        "experiment_key",
        "valid_runs",
        "covered / examples AS coverage",
        "graded_runs",
        "correct_runs",
        "try_divide(correct_runs, graded_runs) AS accuracy",
    )


def compare_consecutive_outputs(task_runs: DataFrame, examples: DataFrame) -> DataFrame:
    """Compare each experiment's outputs with those of the previous experiment on the same dataset."""
    keys = [*EXAMPLE_KEY, "experiment_key"]
    runs_with_output = parse_runs(task_runs).where(
        "example_id IS NOT NULL AND outcome IS NOT NULL"
    )
    output = run_fields.output_text(F.col("outcome")).alias("output")
    latest_outputs = get_latest_per_key(runs_with_output, keys, ["outcome"]).select(
        *keys, output
    )
    outputs = filter_matching_keys(
        latest_outputs, get_example_join_keys(examples), EXAMPLE_KEY
    ).transform(checkpoint)

    output_counts = outputs.groupBy(*EXPERIMENT_KEY).agg(F.count("*").alias("size"))
    previous_counts = output_counts.toDF("previous_key", "dataset_id", "previous_size")
    experiment_pairs = with_previous_value(
        output_counts, ["dataset_id"], "experiment_key", "previous_key"
    )
    experiment_pairs = experiment_pairs.join(
        previous_counts, ["previous_key", "dataset_id"]
    )
    current_outputs = join_lookup_table(
        outputs, experiment_pairs, EXPERIMENT_KEY, "inner"
    )
    previous_outputs = outputs.withColumnsRenamed(
        {"experiment_key": "previous_key", "output": "previous_output"}
    )
    output_pairs = current_outputs.join(
        previous_outputs, [*EXAMPLE_KEY, "previous_key"], "left"
    )
    return output_pairs.groupBy("dataset_id", "experiment_key", "previous_key").agg(
        F.expr("count_if(output = previous_output) AS same"),
        F.expr("count_if(output != previous_output) AS changed"),
        F.expr("count_if(previous_output IS NULL) AS added"),
        F.expr("max(previous_size) - count(previous_output) AS dropped"),
    )


def compute_token_cost(task_runs: DataFrame, spans: DataFrame) -> DataFrame:
    """Count the spans and tokens in the traces produced by each experiment's runs.

    Runs do not reference a project, so traces are joined on `trace_id` alone.
    """
    runs_with_trace_id = with_columns_evaluated_once(
        task_runs, cited=js.parse_object(F.col("run"))["trace_id"]
    )
    trace_run_counts = runs_with_trace_id.groupBy(
        empty_to_null(js.as_string(F.col("cited"))).alias("trace_id"), *EXPERIMENT_KEY
    ).count()
    valid_spans = spans.where("trace_id != '' AND span_id IS NOT NULL").withColumn(
        "tokens", token_count()
    )
    trace_totals = (
        get_latest_per_key(valid_spans, ["span_id", "trace_id"], ["tokens"])
        .groupBy("trace_id")
        .agg(F.count("*").alias("spans"), F.sum("tokens").alias("tokens"))
    )
    return (
        join_lookup_table(trace_run_counts, trace_totals, ["trace_id"])
        .groupBy("dataset_id", "experiment_key")
        .agg(
            F.sum("count").alias("total_runs"),
            F.count("trace_id").alias("cited_traces"),
            F.count("spans").alias("found_traces"),
            total("spans").alias("span_count"),
            total("tokens").alias("total_tokens"),
        )
    )
