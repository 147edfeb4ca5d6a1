"""The two base aggregations behind most reports: power per period and energy per day.

Power is averaged per inverter and then summed per site, so an inverter that is polled twice is not
double-counted. Energy comes from cumulative daily counters, so it is their latest or maximum value
and never a sum over time. The inverters of a site each meter their own panels, but may all meter the
same grid connection: solar counters are summed across inverters, load and import counters are not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.functions.clock import MINUTE, local_day, local_hour, period_start
from sunledger.functions.rounding import mean, coalesce_zero
from sunledger.operators.latest import (
    get_latest_row_per_key,
    latest_non_null,
    sorted_aggregate,
)
from sunledger.sources.schemas import INVERTER_KEY

SITE_DAY_KEY = ["site_name", "local_day"]
INVERTER_DAY_KEY = [*INVERTER_KEY, "local_day"]
USAGE_COUNTERS = ["daily_load_energy", "daily_grid_import", "daily_pv_energy"]

# Label for a rolled-up dimension in a subtotal row.
ALL = "ALL"


def with_local_day(df: DataFrame, zone: str) -> DataFrame:
    """Add `local_day`, the date of `time` in `zone`."""
    return df.withColumn("local_day", local_day(zone))


def aggregate_inverter_means(
    readings: DataFrame, metrics: Mapping[str, Column], period_s: int = MINUTE
) -> DataFrame:
    """Average each metric per inverter and period with readings. `time` is the start of the period."""
    return readings.groupBy(*INVERTER_KEY, period_start(period_s).alias("time")).agg(
        *(mean(metric).alias(name) for name, metric in metrics.items())
    )


def aggregate_inverter_sums(
    readings: DataFrame, metrics: Mapping[str, Column], period_s: int = MINUTE
) -> DataFrame:
    """Like `aggregate_inverter_means`, but return mergeable partial aggregates `<name>_sum` and `<name>_n`."""
    return readings.groupBy(*INVERTER_KEY, period_start(period_s).alias("time")).agg(
        *sum_and_count_aggs(metrics)
    )


def sum_and_count_aggs(metrics: Mapping[str, Column]) -> list[Column]:
    """Return the sum and count expressions used by `aggregate_inverter_sums`."""
    sums = [
        F.sum(metric.cast("double")).alias(f"{name}_sum")
        for name, metric in metrics.items()
    ]
    return sums + [
        F.count(metric).alias(f"{name}_n") for name, metric in metrics.items()
    ]


def site_aggs(added: Sequence[str], pooled: Sequence[str] = ()) -> list[Column]:
    """Return site aggregates over `aggregate_inverter_sums`: sums of means (`added`) and overall means (`pooled`)."""
    return [
        *(
            F.sum(F.try_divide(f"{name}_sum", f"{name}_n")).alias(name)
            for name in added
        ),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name)
            for name in pooled
        ),
    ]


def build_site_series(
    readings: DataFrame,
    added: Mapping[str, Column],
    pooled: Mapping[str, Column] | None = None,
    period_s: int = MINUTE,
) -> DataFrame:
    """Return one row per site and period with readings. Nulls are ignored; an all-null metric stays null.

    Args:
        added: Metrics such as power, aggregated as the sum of the per-inverter means.
        pooled: Metrics such as voltage, aggregated as the mean of all samples.
    """
    pooled = pooled or {}
    sums = aggregate_inverter_sums(readings, {**added, **pooled}, period_s)
    return sums.groupBy("site_name", "time").agg(*site_aggs(list(added), list(pooled)))


def aggregate_inverter_days(readings: DataFrame, zone: str) -> DataFrame:
    """Return the latest valid solar counter and maximum valid import counter per inverter and local day."""
    return sorted_aggregate(
        with_local_day(readings, zone),
        INVERTER_DAY_KEY,
        latest_non_null(measures.clean_pv_counter()).alias("pv_kwh"),
        F.max(measures.clean_import_counter()).alias("grid_kwh"),
    )


def aggregate_site_days(inverter_days: DataFrame) -> DataFrame:
    """Roll up daily inverter totals by site. A metric that is null for every inverter stays null."""
    return inverter_days.groupBy(*SITE_DAY_KEY).agg(
        F.sum("pv_kwh").alias("pv_kwh"), F.max("grid_kwh").alias("grid_kwh")
    )


def site_day_totals(readings: DataFrame, zone: str) -> DataFrame:
    """Return `pv_kwh` and `grid_kwh` for each site and local day with readings."""
    return aggregate_site_days(aggregate_inverter_days(readings, zone))


def get_end_of_day_counters(
    readings: DataFrame, zone: str, columns: Sequence[str]
) -> DataFrame:
    """Return `time` and `columns` of the latest reading with a solar counter per inverter and local day."""
    pv_readings = with_local_day(
        readings.filter(F.col("daily_pv_energy").isNotNull()), zone
    )
    return get_latest_row_per_key(pv_readings, INVERTER_DAY_KEY, columns)


def site_day_usage(readings: DataFrame, zone: str) -> DataFrame:
    """Return unrounded `load_kwh`, `grid_kwh` and `pv_kwh` per site and local day, to compare load with import.

    All three come from each inverter's latest reading with a valid load counter after the daily counter
    reset. Load is taken from an inverter with grid import if there is one, so that load and import
    are measured at the same point.
    """
    latest = get_latest_row_per_key(
        with_local_day(readings.filter(has_valid_usage_counter(zone)), zone),
        INVERTER_DAY_KEY,
        USAGE_COUNTERS,
    )
    return latest.groupBy(*SITE_DAY_KEY).agg(*usage_aggs())


def deciding_readings(readings: DataFrame, zone: str) -> DataFrame:
    """Reduce each inverter and local day to the counters of at most three representative readings.

    `site_day_totals` and `site_day_usage` return the same results for this subset as for `readings`.
    """
    counters = F.struct("time", *USAGE_COUNTERS)
    representative_counters = F.array(
        F.max(F.when(has_valid_usage_counter(zone), counters)),
        F.max_by(
            counters,
            F.when(measures.has_pv_counter(), F.struct("time", "daily_pv_energy")),
        ),
        F.max_by(counters, measures.clean_import_counter()),
    )
    inverter_days = (
        with_local_day(readings, zone)
        .groupBy(*INVERTER_DAY_KEY)
        .agg(representative_counters.alias("deciding"))
    )
    return inverter_days.select(
        *INVERTER_KEY, F.inline(F.array_distinct(F.array_compact("deciding")))
    )


def has_valid_usage_counter(zone: str) -> Column:
    """Return whether a reading has a valid load counter and was taken after the daily counter reset window."""
    return measures.has_valid_load_counter() & (
        local_hour(zone) >= measures.COUNTER_SETTLED_HOUR
    )


def usage_aggs() -> list[Column]:
    """Return the aggregates that `site_day_usage` applies to the `USAGE_COUNTERS` of a site's inverters."""
    load_at_meter = F.when(F.col("daily_grid_import") > 0, F.col("daily_load_energy"))
    return [
        F.coalesce(F.max(load_at_meter), F.max("daily_load_energy")).alias("load_kwh"),
        coalesce_zero(F.max("daily_grid_import")).alias("grid_kwh"),
        coalesce_zero(F.sum("daily_pv_energy")).alias("pv_kwh"),
    ]


def round_kwh(kwh: Column | str) -> Column:
    """Round energy half to even to one decimal place, as used for reporting and pricing."""
    return F.bround(kwh, 1).cast("decimal(15,1)")
