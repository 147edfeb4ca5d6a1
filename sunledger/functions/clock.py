"""Calendar arithmetic on instants. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Africa/Johannesburg"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def micros_to_datetime(micros: int) -> datetime:
    """The UTC datetime of a count of microseconds since the epoch."""
    return EPOCH + timedelta(microseconds=micros)


def period_start(seconds: int, time: Column | str = "time") -> Column:
    """The last multiple of `seconds` since the epoch at or before `time`."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def period_ceiling(seconds: int, time: Column | str = "time") -> Column:
    """The first multiple of `seconds` since the epoch at or after `time`."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def add_seconds(time: Column | str, seconds: int) -> Column:
    """`time` moved by elapsed seconds, whatever daylight saving does in between."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from `start` to `end`, truncated."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_SECOND))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from `start` to `end`, with their fraction."""
    return micros_between(start, end) / (HOUR * MICROS_PER_SECOND)


def local_day(zone: str, time: Column | str = "time") -> Column:
    """The calendar date of `time` in `zone`."""
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(zone, time) / DAY).cast("int")
    )


def local_minute_of_day(zone: str, time: Column | str = "time") -> Column:
    """The minute of the local day, from 0 to 1439."""
    return (F.pmod(_local_epoch_seconds(zone, time), F.lit(DAY)) / MINUTE).cast("int")


def local_hour(zone: str, time: Column | str = "time") -> Column:
    """The hour of the local day, from 0 to 23."""
    return (F.pmod(_local_epoch_seconds(zone, time), F.lit(DAY)) / HOUR).cast("int")


def local_period_start(seconds: int, zone: str, time: Column | str = "time") -> Column:
    """The start of the period that holds `time`, when periods are counted from local midnight."""
    return F.to_utc_timestamp(
        period_start(seconds, F.from_utc_timestamp(time, zone)), zone
    )


def local_to_utc(zone: str, day: Column | str, hour: Column | int = 0) -> Column:
    """The instant at which an hour of the date `day` begins in `zone`; midnight by default."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(day).cast("long") * DAY + hour * HOUR), zone
    )


def parse_local_time(text: Column, zone: str) -> Column:
    """ISO text as an instant. Text without an offset is local time; anything invalid is null."""
    to_minute, seconds, offset = (
        F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    defaulted = F.regexp_replace(seconds, "^$", ":00"), F.regexp_replace(
        offset, "^$", f" {zone}"
    )
    return F.concat(to_minute, *defaulted).try_cast("timestamp")


def _local_epoch_seconds(zone: str, time: Column | str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(time, zone))
