"""Time range filters on literals, which enable Parquet predicate pushdown and date partition pruning."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import (
    DAY,
    DEFAULT_ZONE,
    micros_to_datetime,
    period_start,
)

# The partition column of stored time series: the local date of `time`.
STORED_DAY = "stored_day"

# Dates in these two time zones bound a timestamp's partition date, whichever zone the table uses.
_MIN_OFFSET_TZ = timezone(timedelta(hours=-12))
_MAX_OFFSET_TZ = timezone(timedelta(hours=14))


class TimeRange(NamedTuple):
    """The earliest and latest timestamps in a set of rows."""

    first: datetime
    last: datetime


def get_time_range(rows: DataFrame) -> TimeRange | None:
    """Return the range of the `time` column, or None if there are no rows."""
    first, last = rows.selectExpr(
        "unix_micros(min(time))", "unix_micros(max(time))"
    ).first()
    return (
        None
        if first is None
        else TimeRange(micros_to_datetime(first), micros_to_datetime(last))
    )


def daily_spans(rows: DataFrame) -> list[TimeRange]:
    """Return the range of `time` per UTC day, so that one late record cannot widen a range by months."""
    micros = F.unix_micros("time")
    daily_bounds_df = (
        rows.dropna(subset="time")
        .groupBy(period_start(DAY))
        .agg(F.min(micros), F.max(micros))
    )
    return sorted(
        TimeRange(micros_to_datetime(first), micros_to_datetime(last))
        for _, first, last in daily_bounds_df.collect()
    )


def get_partition_date_bounds(
    first: datetime | None, last: datetime | None
) -> tuple[date, date]:
    """Return the earliest and latest partition dates for timestamps from `first` to `last`, in any time zone."""
    return (
        date.min if first is None else first.astimezone(_MIN_OFFSET_TZ).date(),
        date.max if last is None else last.astimezone(_MAX_OFFSET_TZ).date(),
    )


def filter_time_range(
    rows: DataFrame, first: datetime | None = None, last: datetime | None = None
) -> DataFrame:
    """Filter to rows with `time` between `first` and `last`. Both bounds are inclusive and optional."""
    is_date_partitioned = STORED_DAY in rows.columns
    first_day, last_day = get_partition_date_bounds(first, last)
    if first is not None:
        rows = rows.filter(F.col("time") >= F.lit(first))
        if is_date_partitioned:
            rows = rows.filter(F.col(STORED_DAY) >= first_day)
    if last is not None:
        rows = rows.filter(F.col("time") <= F.lit(last))
        if is_date_partitioned:
            rows = rows.filter(F.col(STORED_DAY) <= last_day)
    return rows


@dataclass(frozen=True)
class ReportTime:
    """A report's as-of timestamp and the time zone used for its calendar boundaries."""

    now: datetime
    zone: str = DEFAULT_ZONE

    @property
    def today(self) -> date:
        """The local date of `now`."""
        return self.now.astimezone(ZoneInfo(self.zone)).date()

    def local(self, day: date, hour: int = 0) -> datetime:
        """Convert a local date and hour to a UTC timestamp."""
        return datetime.combine(day, time(hour), ZoneInfo(self.zone)).astimezone(
            timezone.utc
        )

    @property
    def month_start(self) -> datetime:
        """The start of the current local month, in UTC."""
        return self.local(self.today.replace(day=1))

    def just_after(self, duration: timedelta) -> datetime:
        """Return the earliest timestamp strictly after `now - duration`."""
        return self.now.astimezone(timezone.utc) - duration + timedelta.resolution

    def trailing(self, rows: DataFrame, duration: timedelta) -> DataFrame:
        """Filter to the trailing window from `now - duration` (exclusive) to `now` (inclusive)."""
        return filter_time_range(rows, self.just_after(duration), self.now)

    def day_so_far(self, rows: DataFrame, from_hour: int = 0) -> DataFrame:
        """Filter to rows from today's local `from_hour` up to `now`."""
        return filter_time_range(rows, self.local(self.today, from_hour), self.now)

    def month_so_far(self, rows: DataFrame) -> DataFrame:
        """Filter to rows from the start of the local month up to `now`."""
        return filter_time_range(rows, self.month_start, self.now)
