"""Streaming validation of task runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import stage
from spanlake.operators.datasets import count_per_dataset
from spanlake.operators.runs import get_example_join_keys, parse_runs
from spanlake.schemas import EXAMPLE_KEY, EXPERIMENT_KEY, TABLE_SCHEMAS
from spanlake.sources.versioned_table import VersionedTable
from spanlake.streaming.job import StreamJob


class ExperimentProgress(StreamJob):
    """Routes incoming runs to the valid or rejected table and tracks the remaining examples per experiment."""

    def __init__(self, spark: SparkSession, folder: str, examples: DataFrame):
        super().__init__(spark, folder)
        example_keys_df = (
            get_example_join_keys(examples).distinct().withColumn("valid", F.lit(True))
        )
        self._examples = stage(example_keys_df)
        self.valid_runs = VersionedTable(
            spark,
            f"{folder}/valid_runs",
            f"{TABLE_SCHEMAS['task_runs']}, example_id string",
        )
        self.rejected_runs = VersionedTable(
            spark, f"{folder}/rejected_runs", TABLE_SCHEMAS["task_runs"]
        )
        # Run counts per experiment and example. Rejected runs are counted under a null `example_id`.
        self._tally = VersionedTable(
            spark,
            f"{folder}/tally",
            "example_id string, experiment_key bigint, dataset_id string, runs bigint",
        )

    def prepare(self, task_runs_df: DataFrame) -> DataFrame:
        return parse_runs(task_runs_df).selectExpr(
            *task_runs_df.columns, "if(outcome IS NULL, NULL, example_id) AS example_id"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = (
            join_lookup_table(batch_df, self._examples, EXAMPLE_KEY)
            .fillna(False, ["valid"])
            .persist()
        )
        run_counts_df = validated_df.selectExpr(
            *EXPERIMENT_KEY, "if(valid, example_id, NULL) AS example_id", "1 AS runs"
        )
        try:
            run_concurrently(
                self.spark,
                lambda: self.valid_runs.append(
                    validated_df.where("valid").drop("valid"), batch_id
                ),
                lambda: self.rejected_runs.append(
                    validated_df.where("NOT valid").drop("valid", "example_id"),
                    batch_id,
                ),
                lambda: self._tally.append(self._fold(run_counts_df), batch_id),
            )
        finally:
            validated_df.unpersist()
        self._tally.compact_if_due(batch_id, self._fold)

    def result(self) -> DataFrame:
        progress_df = (
            self._fold(self._tally.read())
            .groupBy("dataset_id", "experiment_key")
            .agg(
                F.expr("sum(if(example_id IS NULL, 0, runs)) AS valid_runs"),
                F.expr("sum(if(example_id IS NULL, runs, 0)) AS rejected_runs"),
                F.expr("count(example_id) AS covered_examples"),
            )
        )
        example_counts_df = count_per_dataset(self._examples, "examples")
        remaining_sql = "coalesce(examples, 0) - covered_examples AS remaining_examples"
        return join_lookup_table(
            progress_df, example_counts_df, ["dataset_id"]
        ).selectExpr("* EXCEPT (examples)", remaining_sql)

    @staticmethod
    def _fold(run_counts_df: DataFrame) -> DataFrame:
        return run_counts_df.groupBy("example_id", *EXPERIMENT_KEY).agg(
            F.sum("runs").alias("runs")
        )
