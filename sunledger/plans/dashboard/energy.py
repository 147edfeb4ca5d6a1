"""Energy reports for recent days and the current month."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.rounding import coalesce_zero
from sunledger.functions.tariffs import Tariffs, round_money
from sunledger.operators.periods import ReportTime
from sunledger.plans.registry.roster import left_join_enabled_sites
from sunledger.plans.rollups import get_end_of_day_counters, round_kwh, site_day_totals

# Listed in table column order, which is the tie-break order for rows with the same timestamp.
_CHARTED_COUNTERS = [
    "daily_pv_energy",
    "daily_battery_charge",
    "daily_battery_discharge",
    "daily_grid_import",
    "daily_load_energy",
]


def daily_energy(
    readings: DataFrame, report_time: ReportTime, days: int = 14
) -> DataFrame:
    """Compute solar yield, load, import, charge and discharge per site and local day from end-of-day counters.

    The lookback is `days` times 24 hours, so it usually spans `days + 1` calendar dates.
    """
    end_of_day = get_end_of_day_counters(
        report_time.trailing(readings, timedelta(days=days)),
        report_time.zone,
        _CHARTED_COUNTERS,
    )
    aggs = {
        "pv": F.sum("daily_pv_energy"),
        "load": F.max("daily_load_energy"),
        "grid": F.max("daily_grid_import"),
        "chg": F.sum("daily_battery_charge"),
        "dis": F.sum("daily_battery_discharge"),
    }
    return end_of_day.groupBy(
        "site_name", F.col("local_day").cast("string").alias("day")
    ).agg(*(expr.cast("decimal(19,2)").alias(name) for name, expr in aggs.items()))


def recent_days(
    daily_totals: DataFrame, report_time: ReportTime, num_days: int = 7
) -> DataFrame:
    """Return each site's latest `num_days` rows of `daily_energy`, numbered oldest first, with today flagged."""
    site_window = Window.partitionBy("site_name")
    return (
        daily_totals.withColumn(
            "age", F.row_number().over(site_window.orderBy(F.desc("day")))
        )
        .filter(F.col("age") <= num_days)
        .select(
            "site_name",
            "day",
            F.row_number().over(site_window.orderBy("day")).alias("position"),
            *(
                coalesce_zero(name).alias(name)
                for name in ("pv", "load", "grid", "chg", "dis")
            ),
            (F.col("day") == report_time.today.isoformat()).alias("in_progress"),
        )
    )


def monthly_report(
    readings: DataFrame, sites: DataFrame, report_time: ReportTime, tariffs: Tariffs
) -> DataFrame:
    """Compute month-to-date solar yield and grid import per enabled site, priced under both tariffs.

    All generation is valued at the import price, whether it was consumed or exported.
    """
    totals = (
        site_day_totals(report_time.month_so_far(readings), report_time.zone)
        .groupBy("site_name")
        .agg(F.sum("pv_kwh").alias("pv_kwh"), F.sum("grid_kwh").alias("grid_kwh"))
    )
    pv_kwh = round_kwh(coalesce_zero("pv_kwh"))
    grid_kwh = round_kwh(coalesce_zero("grid_kwh"))
    return left_join_enabled_sites(sites, totals).select(
        "site_name",
        pv_kwh.alias("month_pv_kwh"),
        grid_kwh.alias("month_grid_kwh"),
        round_money(tariffs.flat.cost(pv_kwh)).alias("pv_value_flat"),
        round_money(tariffs.flat.cost(grid_kwh)).alias("grid_cost_flat"),
        round_money(tariffs.block.cost(pv_kwh)).alias("pv_value_block"),
        round_money(tariffs.block.cost(grid_kwh)).alias("grid_cost_block"),
    )
