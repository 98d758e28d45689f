"""Read the source tables from a folder of Parquet data."""

from pyspark.sql import DataFrame, SparkSession

from spanlake.core.filesystem import HadoopDirectory, escape_glob
from spanlake.schemas import TABLE_SCHEMAS

# Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20


class SourceTables:
    """Reader for tables stored as `<folder>/<name>.parquet`. Applies the schema in `spanlake.schemas`, if any."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{escape_glob(self.folder)}/{name}.parquet")

    def whole(self, name: str) -> DataFrame:
        """Read a table with the merged schema of all its files, keeping the stored column types."""
        return self.spark.read.parquet(
            f"{escape_glob(self.folder)}/{name}.parquet", mergeSchema=True
        )

    def spread(self, name: str, whole: bool = False) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it if it is too small to use the cores."""
        df = self.whole(name) if whole else self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        if len(df.inputFiles()) >= parallelism:
            return df
        estimated_splits = (
            HadoopDirectory(self.spark, self.folder).size_of(f"{name}.parquet")
            / _MIN_SPLIT_BYTES
        )
        return df.repartition(parallelism) if estimated_splits < parallelism / 2 else df
