"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanlake.functions import json_values as js
from spanlake.functions.binding import let
from spanlake.functions.text import empty_to_null

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_TIME = r"\A(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
_FULL_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d)\z"


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    duration = value - _EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def period_number(timestamp: Column, period: timedelta) -> Column:
    """Return the number of periods since the epoch, rounded down. Timestamps before the epoch give negative numbers."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_day_number(timestamp: Column) -> Column:
    return period_number(timestamp, timedelta(days=1)).cast("int")


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(timestamp))


def utc_hour(timestamp: Column) -> Column:
    hour = timedelta(hours=1)
    return F.timestamp_micros(period_number(timestamp, hour) * to_micros(hour))


def duration_us(
    start: Column | str = "start_time", end: Column | str = "end_time"
) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def is_time_key(key: Column) -> Column:
    """Check whether an archive key follows a naming convention for timestamps."""
    is_known_name = key.isin("date", "datetime", "modified") | key.startswith(
        "timestamp"
    )
    return is_known_name | key.endswith("_time") | key.endswith("_at")


def parse_time(node: Column) -> Column:
    """Parse a JSON node of epoch milliseconds or ISO 8601 text as a timestamp. Return null for anything else.

    Text without a time zone is treated as UTC. Numbers outside the years 1 to 9999 yield null.
    """
    min_micros, max_micros = (
        to_micros(limit.replace(tzinfo=UTC)) for limit in (datetime.min, datetime.max)
    )
    from_number = let(
        F.floor(js.as_number_text(node).try_cast("decimal(21,6)") * 1000).cast("long"),
        lambda epoch_micros: F.when(
            epoch_micros.between(min_micros, max_micros),
            F.timestamp_micros(epoch_micros),
        ),
    )
    text = js.as_string(node)
    fallback = F.coalesce(from_number, let(text, _parse_iso))
    return F.when(text.rlike(_FULL_ISO_TIME), text.try_cast("timestamp_ltz")).otherwise(
        fallback
    )


def _parse_iso(text: Column) -> Column:
    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            empty_to_null(F.regexp_extract(text, _ISO_TIME, group)), F.lit(default)
        )

    full_iso = F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    return F.when(text.rlike(_ISO_TIME), full_iso.try_cast("timestamp_ltz"))
