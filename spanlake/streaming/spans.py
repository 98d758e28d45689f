"""Streaming jobs over spans."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.core.keyed import get_latest_per_key
from spanlake.functions.times import duration_us, to_micros, period_number, utc_hour
from spanlake.operators.attributes import repair_spans
from spanlake.operators.spans import get_latest_spans, is_error, token_count
from spanlake.schemas import SPAN_KEY, TABLE_SCHEMAS
from spanlake.sources.versioned_table import DIVERTED, VersionedTable
from spanlake.streaming.job import StreamJob, deduplicate_stream

_HOURLY_COUNTS_SCHEMA = """
    project string, hour_start timestamp_ltz, deliveries bigint, errors bigint, total_tokens bigint,
    longest_us bigint"""
_SLOTS_SCHEMA = """
    session_id string, project string, slot bigint, first_start timestamp_ltz, last_start timestamp_ltz,
    requests bigint"""


class SpanLoader(StreamJob):
    """Repairs and stores the latest record for each span, and quarantines rows with a null span ID."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._spans = VersionedTable(spark, f"{folder}/spans", TABLE_SCHEMAS["spans"])
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", TABLE_SCHEMAS["spans"]
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        null_id = F.isnull("span_id")
        value_cols = [name for name in batch.columns if name not in SPAN_KEY]
        # Give each null-ID row a surrogate key so it survives deduplication and one pass can write both tables.
        keyed = batch.withColumn(
            "stray", F.when(null_id, F.monotonically_increasing_id())
        )
        deduplicated = get_latest_per_key(
            keyed, [*SPAN_KEY, "stray"], value_cols, F.coalesce("stray", "ord")
        )
        repaired = repair_spans(
            deduplicated.withColumn("delivered", F.col("attributes"))
        )
        routed = repaired.withColumns(
            {
                "attributes": F.nvl2("span_id", "attributes", "delivered"),
                DIVERTED: null_id,
            }
        )
        self._spans.append(
            routed.select(*batch.columns, DIVERTED), batch_id, divert_to=self.quarantine
        )
        self._spans.compact_if_due(batch_id, self._fold)

    def result(self, *columns: str) -> DataFrame:
        """Return the latest spans, optionally limited to `columns`. Spark cannot prune columns after deduplication."""
        stored = self._spans.read()
        required_cols = {*SPAN_KEY, "ord", "status_code", *(columns or stored.columns)}
        latest = self._fold(
            stored.select(*(name for name in stored.columns if name in required_cols))
        )
        return latest.withColumn("status", F.col("status_code")).select(
            *(columns or ["*"])
        )

    @staticmethod
    def _fold(spans: DataFrame) -> DataFrame:
        return get_latest_spans(
            spans, *(name for name in spans.columns if name not in SPAN_KEY)
        )


class HourlySpanCounts(StreamJob):
    """Aggregates deliveries, errors, tokens and max duration per project and UTC hour, ignoring exact duplicates."""

    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = VersionedTable(spark, f"{folder}/hours", _HOURLY_COUNTS_SCHEMA)

    def prepare(self, spans: DataFrame) -> DataFrame:
        finished = spans.dropna(subset=["span_id", "start_time", "end_time"])
        return deduplicate_stream(
            finished,
            *SPAN_KEY,
            "start_time",
            "end_time",
            "status_code",
            "prompt_tokens",
            "completion_tokens",
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        span_metrics = batch.select(
            "project",
            utc_hour(F.col("start_time")).alias("hour_start"),
            F.lit(1).alias("deliveries"),
            is_error().cast("int").alias("errors"),
            token_count().alias("total_tokens"),
            duration_us().alias("longest_us"),
        )
        self._hours.append(self._fold(span_metrics), batch_id)
        self._hours.compact_if_due(batch_id, self._fold)

    def result(self) -> DataFrame:
        return self._fold(self._hours.read())

    @staticmethod
    def _fold(counts: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("deliveries", "errors", "total_tokens")
        )
        return counts.groupBy("project", "hour_start").agg(
            *sums, F.max("longest_us").alias("longest_us")
        )


class ConversationSessionizer(StreamJob):
    """Groups each session's requests into session windows that close after more than `gap` of inactivity.

    Requests are pre-aggregated into time slots of length `gap`, since a slot never spans two windows.
    This reduces a session of any size to a few dozen rows per day before the slots are merged, and a
    late request can still merge two windows. Do not change `gap` when resuming from a checkpoint.
    """

    stateful = True

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._slots = VersionedTable(spark, f"{folder}/slots", _SLOTS_SCHEMA)
        self._gap = gap

    def prepare(self, spans: DataFrame) -> DataFrame:
        requests = spans.where("parent_id IS NULL").dropna(
            subset=["session_id", "span_id", "start_time"]
        )
        return deduplicate_stream(requests, *SPAN_KEY, "session_id", "start_time")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        start = F.col("start_time")
        slot_cols = {
            "slot": period_number(start, self._gap),
            "first_start": start,
            "last_start": start,
            "requests": F.lit(1),
        }
        self._slots.append(self._fold(batch.withColumns(slot_cols)), batch_id)
        self._slots.compact_if_due(batch_id, self._fold)

    def result(self) -> DataFrame:
        window_spec = Window.partitionBy("session_id", "project").orderBy("slot")
        idle_us = duration_us(F.lag("last_start").over(window_spec), "first_start")
        slots = self._fold(self._slots.read()).withColumn(
            "begins", idle_us > to_micros(self._gap)
        )
        session_windows = self._fold(
            slots.withColumn("burst", F.count_if("begins").over(window_spec)), "burst"
        )
        return session_windows.select(
            "project", "session_id", "first_start", "last_start", "requests"
        )

    @staticmethod
    def _fold(requests: DataFrame, group_col: str = "slot") -> DataFrame:
        return requests.groupBy("session_id", "project", group_col).agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("requests").alias("requests"),
        )
