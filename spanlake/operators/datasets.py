"""Determine which datasets can be created in a target that requires unique names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table
from spanlake.functions.text import empty_to_null
from spanlake.schemas import DATASET_FILE_KEY

CREATED = "created"
ALREADY_EXISTS = "already_exists"
ERROR = "error"


def dataset_name() -> Column:
    """Return the dataset's name, falling back to its id if the name is null or empty."""
    return F.coalesce(empty_to_null(F.col("name")), F.col("dataset_id")).alias(
        "dataset_name"
    )


def count_per_dataset(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("dataset_id").agg(F.count("*").alias(count_column))


def compute_dataset_digests(files: DataFrame) -> DataFrame:
    """Combine the digests of each archived dataset's example and experiment files into a single `digest`."""
    return (
        files.where("dataset_id IS NOT NULL")
        .groupBy(*DATASET_FILE_KEY)
        .agg(F.bit_xor("digest").alias("digest"))
    )


def resolve_name_conflicts(
    candidates: DataFrame, order_by: Sequence[str], catalogue: DataFrame
) -> DataFrame:
    """Add a `status` to each candidate and, on a name conflict, the conflicting dataset's id as `blocked_by`.

    A dataset without examples is an error and does not reserve its name. Among the rest, the first
    by `order_by` gets the name, unless it already exists in the target's catalogue.
    """
    sort_key = F.struct(*order_by, F.col("dataset_id").alias("claimant"))
    has_examples = F.coalesce(F.col("examples_count"), F.lit(0)) > 0
    first_per_name = (
        candidates.where(has_examples)
        .groupBy("dataset_name")
        .agg(F.min(sort_key).alias("first"))
    )
    name_owners = first_per_name.join(
        catalogue.selectExpr("name AS dataset_name", "target_id AS holder"),
        "dataset_name",
        "left",
    )
    can_create = F.col("holder").isNull() & (sort_key == F.col("first"))
    status = (
        F.when(~has_examples, ERROR).when(can_create, CREATED).otherwise(ALREADY_EXISTS)
    )
    blocked_by = F.when(
        F.col("status") == ALREADY_EXISTS, F.coalesce("holder", "first.claimant")
    )
    resolved = join_lookup_table(candidates, name_owners, ["dataset_name"]).withColumn(
        "status", status
    )
    return resolved.withColumn("blocked_by", blocked_by).drop("holder", "first")


def plan_import(
    datasets: DataFrame,
    examples: DataFrame,
    experiments: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Return the planned migration outcome for each source dataset, without writing anything."""
    candidates = (
        datasets.select("dataset_id", "ord", dataset_name())
        .join(count_per_dataset(examples, "examples_count"), "dataset_id", "left")
        .fillna(0, ["examples_count"])
    )
    resolved = resolve_name_conflicts(candidates, ["ord", "dataset_id"], catalogue)
    return resolved.join(
        count_per_dataset(experiments, "experiments"), "dataset_id", "left"
    ).selectExpr(
        "dataset_id",
        "dataset_name",
        "examples_count",
        "status",
        "blocked_by",
        f"if(status = '{CREATED}', 0, coalesce(experiments, 0)) AS skipped_experiments",
    )
