"""UTC time expressions. They operate on absolute instants, so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_DATE_AND_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_ISO_WITH_ZONE = _ISO_DATE_AND_TIME + r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_ISO_WITHOUT_ZONE = _ISO_DATE_AND_TIME + r"\z"

# Options that make Spark's JSON and CSV writers format timestamps like 2026-03-01T09:30:00.000000+00:00.
ISO_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def seconds_to_micros(seconds: float) -> int:
    return round(seconds * MICROS_PER_SECOND)


def seconds_to_interval(seconds: float) -> Column:
    """Return a fixed-length interval that can be added to a timestamp."""
    return F.expr(f"INTERVAL {seconds_to_micros(seconds)} MICROSECONDS")


def add_seconds(time: Column | str, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds_to_micros(seconds))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no zone. Other formats and invalid values return null."""
    zoned = F.when(text.rlike(_ISO_WITH_ZONE), text).when(
        text.rlike(_ISO_WITHOUT_ZONE), F.concat(text, F.lit("Z"))
    )
    return zoned.try_cast("timestamp")


def format_iso_timestamp(time: Column) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC."""
    return F.to_csv(F.struct(time), ISO_TIME_OPTIONS)


def align_down(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))


def period_start(time: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned window of length ``seconds`` that contains ``time``."""
    return F.timestamp_seconds(align_down(F.unix_seconds(time), seconds))


def period_end(time: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned window of length ``seconds`` that contains ``time``."""
    return F.timestamp_seconds(align_down(F.unix_seconds(time), seconds) + seconds)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(time: Column | str) -> Column:
    return (
        F.pmod(F.unix_seconds(time), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def wall_clock_millis() -> Column:
    """Return the executor's clock time for each row, unlike ``current_timestamp``, which is fixed per batch."""
    return F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast(
        "bigint"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
