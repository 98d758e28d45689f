"""Validate task runs against their dataset's examples and convert them to the target format.

A run is valid when it references an example in its own dataset and has a usable outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import flag_matches, filter_matching_keys
from spanlake.functions import json_values as js
from spanlake.functions import runs as run_fields
from spanlake.functions.binding import with_columns_evaluated_once
from spanlake.schemas import EXAMPLE_KEY, EXPERIMENT_KEY


def get_example_join_keys(examples: DataFrame) -> DataFrame:
    """Return the join keys used to match runs to examples, including duplicates."""
    return examples.where("example_id != ''").select(*EXAMPLE_KEY)


def with_run_fields(runs: DataFrame, record: Column) -> DataFrame:
    """Add the run's parsed `record`, the `example_id` it references and its `outcome` node."""
    parsed = with_columns_evaluated_once(
        runs, record=record, outcome=run_fields.extract_outcome(F.col("record"))
    )
    return parsed.withColumn("example_id", run_fields.example_id(F.col("record")))


def parse_runs(task_runs: DataFrame) -> DataFrame:
    """Parse the JSON text in the `run` column and apply `with_run_fields`."""
    return with_run_fields(task_runs, js.parse_object(F.col("run")))


def with_output(parsed_runs: DataFrame) -> DataFrame:
    """Replace `record` and `outcome` with the target's `output` and `extras` columns."""
    target_columns = {
        "output": run_fields.output_text(F.col("outcome")),
        "extras": run_fields.extract_extra_fields(F.col("record")),
    }
    return parsed_runs.withColumns(target_columns).drop("record", "outcome")


def convert_runs(task_runs: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the valid runs, each with its example id, output text and extra fields."""
    complete_runs = parse_runs(task_runs).where(
        "example_id IS NOT NULL AND outcome IS NOT NULL"
    )
    valid_runs = filter_matching_keys(
        with_output(complete_runs), get_example_join_keys(examples), EXAMPLE_KEY
    )
    return valid_runs.select(
        "ord", "dataset_id", "experiment_key", "example_id", "output", "extras"
    )


def flag_valid_runs(parsed_runs: DataFrame, examples: DataFrame) -> DataFrame:
    """Convert every run and add a boolean `valid` column."""
    flagged = flag_matches(
        with_output(parsed_runs), get_example_join_keys(examples), EXAMPLE_KEY, "valid"
    )
    return flagged.withColumn("valid", F.expr("valid AND output IS NOT NULL"))


def count_valid_runs(flagged_runs: DataFrame) -> DataFrame:
    """Count `total_runs` and `valid_runs` per experiment from the output of `flag_valid_runs`."""
    count_exprs = F.count("*").alias("total_runs"), F.count_if("valid").alias(
        "valid_runs"
    )
    return flagged_runs.groupBy(*EXPERIMENT_KEY).agg(*count_exprs)


def run_payload() -> Column:
    """Serialize a converted run as the JSON object sent in a load request."""
    required_fields_json = js.serialize_fields_body("example_id", "output")
    return js.build_object_json(
        F.array(required_fields_json, js.object_body(F.col("extras")))
    )


def rejected_runs(task_runs: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the runs an import drops, with the reason, any example id found under another key, and the raw text."""
    parsed = parse_runs(task_runs).select(
        *task_runs.columns,
        F.expr("record IS NULL AS malformed"),
        F.expr("example_id IS NOT NULL AS named"),
        F.expr("outcome IS NOT NULL AS answered"),
        # An example id under the standard key is also the first candidate, so one lookup covers both cases.
        run_fields.candidate_example_id(F.col("record")).alias("example_id"),
    )
    classified = flag_matches(
        parsed, get_example_join_keys(examples), EXAMPLE_KEY, "known"
    ).selectExpr(
        "ord",
        "dataset_id",
        "experiment_key",
        """CASE WHEN malformed THEN 'malformed' WHEN NOT named THEN 'no_example_id'
                WHEN NOT known THEN 'unknown_example' WHEN NOT answered THEN 'no_output' END AS reason""",
        "example_id AS candidate_id",
        "NOT named AND known AND answered AS relinkable",
        "run",
    )
    return classified.where("reason IS NOT NULL")
