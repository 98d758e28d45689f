"""Queries that fit statistical and machine learning models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from spanlake.core.scratch import checkpoint, resolve_output_dir
from spanlake.models import calibration, error_causes, latency, verdicts
from spanlake.queries.dates import CUTOVER
from spanlake.sources.tables import SourceTables


def predict_human_verdict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a human verdict model, and return its predicted probability for each machine-scored span."""
    source = SourceTables(spark, data_dir)
    scored_df = checkpoint(
        verdicts.get_scored_spans(source["spans"], source["feedback"], CUTOVER)
    )
    model_path = resolve_output_dir(spark, output, "verdict-model").path("model")
    verdicts.fit(scored_df).save(model_path)
    return verdicts.predict(PipelineModel.load(model_path), scored_df)


def calibrate_judge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic calibration curve per project from judge correctness score to human agreement probability."""
    return calibration.calibrate(
        calibration.aggregate_score_points(SourceTables(spark, data_dir)["feedback"])
    )


def fit_model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed overhead and per-token latency of each language model."""
    return latency.fit_latency(SourceTables(spark, data_dir)["spans"])


def cluster_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster span and task run error messages to identify recurring causes."""
    source = SourceTables(spark, data_dir)
    return error_causes.cluster_errors(
        error_causes.extract_error_messages(source["spans"], source.spread("task_runs"))
    )
