"""Calibrate judge scores to the probability of a positive human verdict, using isotonic regression per project.

The pool adjacent violators algorithm (PAVA) merges adjacent scores whose positive rates do not increase. Merge order
does not matter, so range partitions are pooled in parallel first and only the resulting blocks go to a single task.
Few blocks remain: their rates are distinct fractions, so n pairs give at most about n**(2/3) blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.keyed import join_lookup_table
from spanlake.core.scratch import checkpoint
from spanlake.operators.judging import human_verdict, judge_score
from spanlake.schemas import SPAN_KEY

MAX_POINTS_PER_TASK = 100_000

_POOLED_SCHEMA = "project string, score double, pairs bigint, positives bigint, block double, calibrated double"


def aggregate_score_points(feedback_df: DataFrame) -> DataFrame:
    """Count the human-labelled spans (`pairs`) and those labelled correct (`positives`) per project and judge score."""
    labelled_df = (
        feedback_df.groupBy(*SPAN_KEY).agg(judge_score(), human_verdict()).dropna()
    )
    return labelled_df.groupBy("project", "score").agg(
        F.count("*").alias("pairs"), F.sum("verdict").alias("positives")
    )


def calibrate(points: DataFrame, max_points: int = MAX_POINTS_PER_TASK) -> DataFrame:
    """Add a `calibrated` probability column to the output of `aggregate_score_points`."""
    return _calibrate(
        checkpoint(points.select("project", "score", "pairs", "positives")),
        max_points,
        float("inf"),
    )


def _calibrate(
    points: DataFrame, max_points: int, prev_max_group_size: float
) -> DataFrame:
    max_group_size = (
        points.groupBy("project").count().agg(F.max("count")).first()[0] or 0
    )
    if max_group_size <= max_points or 2 * max_group_size > prev_max_group_size:
        return (
            points.groupBy("project")
            .applyInArrow(_pool_project, _POOLED_SCHEMA)
            .drop("block")
        )

    partitioned_df = points.repartitionByRange("project", "score").sortWithinPartitions(
        "project", "score"
    )
    pooled_df = checkpoint(
        partitioned_df.mapInArrow(_pool_batches, _POOLED_SCHEMA).drop("calibrated")
    )
    blocks_df = pooled_df.groupBy("project", F.col("block").alias("score")).agg(
        F.sum("pairs").alias("pairs"), F.sum("positives").alias("positives")
    )
    curve_df = _calibrate(checkpoint(blocks_df), max_points, max_group_size).selectExpr(
        "project", "score AS block", "calibrated"
    )
    return join_lookup_table(pooled_df, curve_df, ["project", "block"]).drop("block")


def _pool_project(points: pa.Table) -> pa.Table:
    return _pool_adjacent_violators(points.sort_by("score"))


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_pool_adjacent_violators, batches)


class _Block(NamedTuple):
    project: str
    score: float
    pairs: int
    positives: int
    points: int = 1


def _pool_adjacent_violators(
    points: pa.Table | pa.RecordBatch,
) -> pa.Table | pa.RecordBatch:
    """Run PAVA on sorted points, appending the minimum score and positive rate of each point's block."""
    blocks: list[_Block] = []
    for point in zip(*(column.to_pylist() for column in points.columns)):
        block = _Block(*point)
        while blocks and _violates_monotonicity(blocks[-1], block):
            previous = blocks.pop()
            block = previous._replace(
                pairs=previous.pairs + block.pairs,
                positives=previous.positives + block.positives,
                points=previous.points + block.points,
            )
        blocks.append(block)
    block_per_point = [block for block in blocks for _ in range(block.points)]
    min_scores = pa.array([block.score for block in block_per_point], pa.float64())
    positive_rates = pa.array(
        [block.positives / block.pairs for block in block_per_point], pa.float64()
    )
    return points.append_column("block", min_scores).append_column(
        "calibrated", positive_rates
    )


def _violates_monotonicity(lower: _Block, upper: _Block) -> bool:
    return (
        lower.project == upper.project
        and lower.positives * upper.pairs >= upper.positives * lower.pairs
    )
