"""Backfill a streaming job from stored tables, simulating a restart partway through."""

from collections import Counter
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.core.concurrency import run_concurrently
from spanlake.core.filesystem import HadoopDirectory, escape_glob
from spanlake.core.scratch import ScratchDirectory
from spanlake.streaming.job import StreamJob


class ReplaySource:
    """A file source that stages a table as partitions ("waves") and moves them to an input directory one at a time.

    Rows are hash-partitioned on the first column, so later waves include late, out-of-order data.
    """

    def __init__(self, rows: DataFrame, folder: str, num_waves: int):
        self._rows = rows
        self._folder = HadoopDirectory(rows.sparkSession, folder)
        wave = F.pmod(F.xxhash64(rows.columns[0]), F.lit(num_waves))
        rows.withColumn("wave", wave).write.partitionBy("wave").parquet(
            self._folder.child("waiting")
        )
        self._files = Counter(self._folder.parents_of("waiting/wave=*/*.parquet"))
        self._folder.make("inbox")

    def deliver(self, wave: int) -> None:
        if self._files[f"wave={wave}"]:
            self._folder.rename(f"waiting/wave={wave}", f"inbox/{wave}")

    def stream(self) -> DataFrame:
        """Read the input directory as a stream, with roughly one wave per micro-batch."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema).option(
            "recursiveFileLookup", True
        )
        reader = reader.option(
            "maxFilesPerTrigger", max(self._files.values(), default=1)
        )
        return reader.parquet(escape_glob(self._folder.child("inbox")))


def replay(job: StreamJob, *tables: DataFrame, num_waves: int = 3) -> DataFrame:
    """Stream the tables through a new job and return its result.

    The query stops after the first half of the waves. A second query resumes from its checkpoint.
    """
    # State partitions cannot be coalesced, and each costs a commit per batch, so one per core is enough.
    num_partitions = job.spark.sparkContext.defaultParallelism if job.stateful else None
    midpoint = (num_waves + 1) // 2
    with ScratchDirectory(job.spark, "replay") as scratch:
        factories = (
            partial(ReplaySource, table, scratch.path(str(i)), num_waves)
            for i, table in enumerate(tables)
        )
        sources = run_concurrently(job.spark, *factories)
        for waves in (range(midpoint), range(midpoint, num_waves)):
            for source, wave in product(sources, waves):
                source.deliver(wave)
            job.start(
                *(source.stream() for source in sources), partitions=num_partitions
            ).awaitTermination()
    return job.result()
