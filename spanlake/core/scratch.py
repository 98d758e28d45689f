"""Scratch directories in the cluster's shared checkpoint storage."""

import logging
import tempfile
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from spanlake.core.filesystem import escape_glob

logger = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a single-machine session may go without the setting, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="spanlake-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet. Use instead of `checkpoint` before joining it to a much larger one.

    A checkpoint inherits the size estimate of its source plan, so Spark would shuffle the
    large side before discovering that this side is small enough to broadcast.
    """
    scratch_dir = ScratchDirectory(rows.sparkSession, "staged")
    scratch_dir.remove_with_application()
    return scratch_dir.stage(rows)


class TableDirectory:
    """A directory for the tables that a job writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def stage(
        self, rows: DataFrame, name: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Write rows as Parquet and read them back. The result has a known size and supports column pruning."""
        table_path = self.path(name or uuid4().hex)
        rows.write.parquet(table_path, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(table_path))


class ScratchDirectory(TableDirectory):
    """A new, empty directory. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        filesystem, hadoop_path = self._in_hadoop()
        filesystem.delete(hadoop_path, True)

    def remove_with_application(self) -> None:
        """Delete the directory when the application exits. Use for tables that a returned DataFrame still reads."""
        filesystem, hadoop_path = self._in_hadoop()
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)

    def _in_hadoop(self) -> tuple[JavaObject, JavaObject]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self.location
        )
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def resolve_output_dir(
    spark: SparkSession, output: str | None, job_name: str
) -> TableDirectory:
    """Return the `output` directory, or a new one in shared storage if it is None, and log its location."""
    output_dir = (
        ScratchDirectory(spark, job_name)
        if output is None
        else TableDirectory(spark, output)
    )
    logger.info("Writing the output of %s to %s", job_name, output_dir.location)
    return output_dir
