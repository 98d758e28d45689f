"""Base class and shared helpers for streaming jobs.

The jobs never drop late data, so they do not use watermarks. Each micro-batch is aggregated and appended
to a `VersionedTable` under its batch id, so replays are idempotent and no batch rewrites a result
table. The appended rows are merged on read. The merge functions are associative, so results do not
depend on batch boundaries or arrival order.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake.session import temporary_settings

# Without a watermark, state is never evicted, so it must be stored off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder. A restart resumes from the checkpoint."""

    # Whether `prepare` keeps state in Spark's state store.
    stateful = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the single input stream unchanged."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of `prepare`. May be called again for the same batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(
        self,
        *streams: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running if given a `trigger_interval` such as "1 minute".

        `partitions` overrides the session's shuffle partitions. The value used on the first start
        is fixed for the lifetime of the checkpoint.
        """
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with temporary_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.stateful:
            self.absorb(batch_df, batch_id)
            return
        # State is committed when the batch is evaluated, so materialize it once even if every write is skipped.
        batch_df.persist().count()
        try:
            self.absorb(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add a `batch_time` column that is constant within a micro-batch and stable across replays."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def deduplicate_stream(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the micro-batch where it first appears.

    Like `dropDuplicates`, but uses partial aggregation to combine duplicates of a hot key before the shuffle.
    """
    flagged_df = (
        with_batch_time(stream_df)
        .groupBy(*columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    return flagged_df.where("is_new").drop("is_new")
