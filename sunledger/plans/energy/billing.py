"""Energy costs and savings per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.functions.rounding import coalesce_zero
from sunledger.functions.tariffs import Tariffs, round_money, compute_savings
from sunledger.plans.rollups import (
    SITE_DAY_KEY,
    round_kwh,
    site_day_usage,
    with_local_day,
)


def daily_savings(readings: DataFrame, zone: str, tariffs: Tariffs) -> DataFrame:
    """Compute solar savings per site and day under both tariffs. Tariff blocks reset daily."""
    load_kwh = F.col("load_kwh")
    grid_kwh = F.col("grid_kwh")
    return _get_rounded_usage(readings, zone).withColumns(
        {
            "savings_flat": round_money(
                compute_savings(tariffs.flat, load_kwh, grid_kwh)
            ),
            "savings_block": round_money(
                compute_savings(tariffs.block, load_kwh, grid_kwh)
            ),
        }
    )


def month_to_date_bill(readings: DataFrame, zone: str, tariffs: Tariffs) -> DataFrame:
    """Compute the month-to-date grid bill per site and day.

    Daily cost is the increase in the rounded cumulative bill, so daily costs sum exactly to the monthly total.
    """
    month_window = Window.partitionBy("site_name", "month_start").orderBy("local_day")
    month_kwh = F.col("month_kwh")
    return (
        with_local_day(readings, zone)
        .groupBy(*SITE_DAY_KEY)
        .agg(
            coalesce_zero(F.max(measures.clean_import_counter()))
            .cast("decimal(15,2)")
            .alias("grid_kwh")
        )
        .withColumn("month_start", F.trunc("local_day", "month"))
        .withColumn(
            "month_kwh", F.sum("grid_kwh").over(month_window).cast("decimal(15,2)")
        )
        .withColumn("month_cost", round_money(tariffs.block.cost(month_kwh)))
        .select(
            *SITE_DAY_KEY,
            "grid_kwh",
            "month_kwh",
            tariffs.block.block(month_kwh).alias("block"),
            round_money(
                F.col("month_cost")
                - coalesce_zero(F.lag("month_cost").over(month_window))
            ).alias("day_cost"),
            "month_cost",
            round_money(tariffs.flat.cost(month_kwh)).alias("flat_cost"),
        )
    )


def tariff_comparison(bills: DataFrame) -> DataFrame:
    """Compare both tariffs per site and month from `month_to_date_bill`, showing which is `cheaper` and by how much."""
    flat_cost = F.col("flat_cost")
    block_cost = F.col("block_cost")
    cumulative_cols = {
        "grid_kwh": "month_kwh",
        "flat_cost": "flat_cost",
        "block_cost": "month_cost",
    }
    return (
        bills.groupBy("site_name", F.trunc("local_day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("days"),
            *(
                F.max_by(col, "local_day").alias(name)
                for name, col in cumulative_cols.items()
            ),
        )
        .withColumn(
            "cheaper",
            F.when(flat_cost < block_cost, "flat").when(
                block_cost < flat_cost, "block"
            ),
        )
        .withColumn("difference", round_money(F.abs(flat_cost - block_cost)))
    )


def self_sufficiency_ranking(readings: DataFrame, zone: str) -> DataFrame:
    """Rank sites by monthly self-sufficiency, with the change in rank from the previous month.

    There are only 101 possible scores, so ranks are derived from site counts per score to avoid a global sort.
    """
    site_months = (
        _get_rounded_usage(readings, zone)
        .groupBy("site_name", F.trunc("local_day", "month").alias("month_start"))
        .agg(
            *(
                F.sum(name).cast("decimal(19,1)").alias(name)
                for name in ("load_kwh", "grid_kwh")
            )
        )
        .filter(F.col("load_kwh") > 0)
        .withColumn(
            "self_suff", measures.self_sufficiency(F.col("load_kwh"), F.col("grid_kwh"))
        )
    )
    score_keys = ["month_start", "self_suff"]
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("self_suff"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    score_ranks = (
        site_months.groupBy(*score_keys)
        .count()
        .select(*score_keys, rank.alias("place"))
    )
    site_window = Window.partitionBy("site_name").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(site_window) == F.add_months(
        "month_start", -1
    )
    rank_gain = F.when(
        is_consecutive_month, F.lag("place").over(site_window) - F.col("place")
    )
    return site_months.join(score_ranks, score_keys).select(
        *site_months.columns, "place", rank_gain.alias("places_gained")
    )


def _get_rounded_usage(readings: DataFrame, zone: str) -> DataFrame:
    usage = site_day_usage(readings, zone)
    return usage.select(
        *SITE_DAY_KEY,
        *(round_kwh(name).alias(name) for name in ("load_kwh", "grid_kwh")),
    )
