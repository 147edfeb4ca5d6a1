"""Backfill readings from a single-site legacy store and audit the imported data."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import micros_to_datetime
from sunledger.functions.rounding import coalesce_zero
from sunledger.operators.latest import get_max_row_per_key
from sunledger.operators.periods import TimeRange, filter_time_range
from sunledger.sources import schemas
from sunledger.sources.table import Table

log = logging.getLogger(__name__)

_POLL_KEY = [*schemas.INVERTER_KEY, "time"]


class VerificationError(RuntimeError):
    """Raised when written data fails verification against its source."""


class PollStats(NamedTuple):
    """The distinct poll count and the time range of those polls."""

    polls: int
    span: TimeRange | None


def reading_hash() -> Column:
    """Return a 64-bit row hash, used to distinguish readings of the same poll without shuffling full rows.

    `xxhash64` skips nulls, so each column is hashed together with an is-null flag.
    """
    return F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in schemas.READINGS.names)})"
    )


def convert_legacy_readings(
    legacy_readings: DataFrame, site_name: str, vendor: str = schemas.MODBUS_VENDOR
) -> DataFrame:
    """Convert legacy rows to the readings table schema."""
    site_cols = {"site_name": F.lit(site_name), "source_type": F.lit(vendor)}
    return legacy_readings.withColumns(site_cols).selectExpr(*schemas.READINGS.names)


def backfill(
    source: DataFrame, target: Table, site_name: str, vendor: str
) -> PollStats:
    """Append the deduplicated legacy polls missing from `target` and return the source's verified poll stats.

    The append is atomic and skips existing polls, so the job is idempotent and safe to rerun if interrupted.
    """
    if vendor not in schemas.VENDORS:
        raise ValueError(f"The vendor must be one of {schemas.VENDORS}, not {vendor!r}")
    schemas.require_columns(source.schema, schemas.LEGACY_READINGS, "legacy readings")
    readings = convert_legacy_readings(source, site_name, vendor)
    expected = _compute_poll_stats(readings)
    if not expected.polls:
        log.warning("The legacy store of %s is empty; nothing to import", site_name)
        return expected

    def read_stored_poll_keys() -> DataFrame:
        return (
            filter_time_range(target.read(), *expected.span)
            .filter(F.col("site_name") == site_name)
            .select(*_POLL_KEY)
            .distinct()
        )

    target.ensure(schemas.READINGS)
    deduplicated = get_max_row_per_key(
        readings, _POLL_KEY, schemas.drop_fields(schemas.READINGS, *_POLL_KEY).names
    )
    target.append(
        deduplicated.join(read_stored_poll_keys(), _POLL_KEY, "left_anti").selectExpr(
            *schemas.READINGS.names
        )
    )
    actual = _compute_poll_stats(
        read_stored_poll_keys().intersect(readings.select(*_POLL_KEY))
    )
    if actual != expected:
        raise VerificationError(
            f"The legacy store of {site_name} has {expected}, but {actual} is stored"
        )
    log.info(
        "All %d legacy polls of %s are stored, from %s to %s",
        actual.polls,
        site_name,
        *actual.span,
    )
    return actual


def build_import_audit(
    readings: DataFrame, legacy_readings: DataFrame, legacy_site: str
) -> DataFrame:
    """Report each site's row count, time range, exact duplicates, conflicting polls and missing legacy polls."""
    stored_counts = (
        readings.groupBy(*_POLL_KEY, reading_hash())
        .agg(F.count("*").alias("stored_rows"))
        .select(*_POLL_KEY, "stored_rows", F.lit(1).alias("variants"))
    )
    legacy_polls = convert_legacy_readings(legacy_readings, legacy_site).select(
        *_POLL_KEY, F.lit(1).alias("legacy_rows")
    )
    variants = F.col("variants")
    stored_time = F.when(variants > 0, F.col("time"))
    return (
        stored_counts.unionByName(legacy_polls, allowMissingColumns=True)
        .groupBy(*_POLL_KEY)
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("stored_rows", "variants", "legacy_rows")
            )
        )
        .groupBy("site_name")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.min(stored_time).alias("earliest"),
            F.max(stored_time).alias("latest"),
            F.sum(F.col("stored_rows") - variants).alias("repeated_rows"),
            F.count_if(variants > 1).alias("conflicts"),
            F.sum("legacy_rows").alias("legacy_rows"),
            F.count_if(variants == 0).alias("legacy_missing"),
        )
    )


def _compute_poll_stats(df: DataFrame) -> PollStats:
    polls = df.select(*_POLL_KEY).distinct()
    count, first, last = polls.selectExpr(
        "count(*)", "unix_micros(min(time))", "unix_micros(max(time))"
    ).first()
    return PollStats(
        count,
        (
            TimeRange(micros_to_datetime(first), micros_to_datetime(last))
            if count
            else None
        ),
    )
