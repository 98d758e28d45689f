"""Helpers for creating empty and constant DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so that it can prune the plans built on it."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns."""
    return spark.range(1, numPartitions=1).select(*columns)
