"""Dashboard request log analysis: site resolution, pattern matching and replay of expected responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.functions.clock import period_start, add_seconds, whole_seconds_between
from sunledger.functions.grading import LOOKBACK_S, is_stale
from sunledger.functions.rounding import from_hundredths, to_hundredths, coalesce_zero
from sunledger.operators.latest import deduplicate_by_time
from sunledger.operators.patterns import aggregate_by_pattern
from sunledger.plans.dashboard.live import display_level, display_watts
from sunledger.plans.registry.roster import filter_enabled_sites
from sunledger.sources.schemas import INVERTER_KEY

FLOW_ROUTE = "/api/flow"

_SLOT_KEYS = ["site_key", "slot"]
_ADDITIVE_COLUMNS = ["inverters", "solar_w", "load_w", "soc_sum", "soc_n"]


def resolve_requested_site(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Resolve each request to an enabled site by case-insensitive name, falling back to the default site."""
    enabled_sites = filter_enabled_sites(sites)
    first_site = F.min(F.struct("display_name", "site_name"))["site_name"]
    site_lookup = enabled_sites.groupBy(F.lower("site_name").alias("site_key")).agg(
        first_site.alias("named_site")
    )
    return (
        requests.withColumn("site_key", F.lower(F.nullif("site_param", F.lit(""))))
        .join(site_lookup, "site_key", "left")
        .select(
            "request_id",
            F.coalesce("named_site", enabled_sites.select(first_site).scalar()).alias(
                "site_name"
            ),
            F.col("named_site").isNotNull().alias("matched"),
        )
    )


def site_pattern_match(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the sites and readings that each requested name matches as a case-insensitive pattern."""
    request_counts = (
        requests.dropna(subset="site_param")
        .groupBy("site_param")
        .agg(F.count("*").alias("requests"))
    )
    reading_counts = readings.groupBy("site_name").agg(F.count("*").alias("readings"))
    totals = aggregate_by_pattern(
        patterns=request_counts.select(
            F.lower("site_param").alias("pattern")
        ).distinct(),
        texts=reading_counts.withColumn("text", F.lower("site_name")),
        totals={
            "sites_matched": (F.sum, F.lit(1)),
            "readings": (F.sum, F.col("readings")),
            "first_site": (F.min, F.col("site_name")),
        },
    )
    return request_counts.join(
        totals, F.lower("site_param") == F.col("pattern"), "left"
    ).select(
        "site_param",
        "requests",
        coalesce_zero("sites_matched").alias("sites_matched"),
        coalesce_zero("readings").alias("readings"),
        "first_site",
    )


def request_replay(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconstruct the expected live flow response for each flow request as of its timestamp.

    A busy site has many requests and many readings, so this avoids a many-to-many join. Each reading is
    added to its site's running totals at its timestamp and subtracted when it is superseded or expires,
    and requests look up those totals. Work is partitioned into time slots of `LOOKBACK_S` seconds, and
    only slots that contain requests are processed.
    """
    flow_requests = requests.filter(
        (F.col("route") == FLOW_ROUTE) & (F.col("site_param") != "")
    ).select(
        "request_id",
        "time",
        F.lower("site_param").alias("site_key"),
        period_start(LOOKBACK_S).alias("slot"),
    )
    events = (
        _compute_total_deltas(readings, flow_requests.select(*_SLOT_KEYS).distinct())
        .unionByName(
            flow_requests.select(*_SLOT_KEYS, "time", F.lit(True).alias("is_asked")),
            allowMissingColumns=True,
        )
        .groupBy(*_SLOT_KEYS, "time")
        .agg(
            *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
            F.max("polled_at").alias("polled_at"),
            F.max("is_asked").alias("is_asked"),
        )
    )
    running_window = (
        Window.partitionBy(*_SLOT_KEYS)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(name).over(running_window) for name in _ADDITIVE_COLUMNS
    }
    totals = events.withColumns(
        {**running_sums, "polled_at": F.max("polled_at").over(running_window)}
    ).filter("is_asked")
    age_s = F.when(F.col("inverters") > 0, whole_seconds_between("polled_at", "time"))
    return flow_requests.join(totals, [*_SLOT_KEYS, "time"]).select(
        "request_id",
        coalesce_zero("inverters").alias("inverters"),
        display_watts(from_hundredths("solar_w")).alias("solar_w"),
        display_watts(from_hundredths("load_w")).alias("load_w"),
        display_level(F.try_divide(from_hundredths("soc_sum"), "soc_n"), 1).alias(
            "soc"
        ),
        age_s.alias("age_s"),
        is_stale(age_s).alias("stale"),
    )


def _compute_total_deltas(readings: DataFrame, slots: DataFrame) -> DataFrame:
    """Emit signed delta rows that add and remove each reading in the `slots` that its validity interval overlaps."""
    reading_slot = period_start(LOOKBACK_S)
    candidates = (
        readings.withColumn("site_key", F.lower("site_name"))
        .withColumn(
            "slot",
            F.explode(F.array(reading_slot, add_seconds(reading_slot, LOOKBACK_S))),
        )
        .join(slots, _SLOT_KEYS, "left_semi")
    )
    deduped = deduplicate_by_time(
        candidates,
        [*_SLOT_KEYS, *INVERTER_KEY],
        ["pv1_power", "pv2_power", "battery_soc", "load_power"],
    )
    next_reading_time = F.lead("time").over(
        Window.partitionBy(*_SLOT_KEYS, *INVERTER_KEY).orderBy("time")
    )
    slot_start = F.col("slot")
    valid_until = F.col("until")
    soc = F.col("battery_soc")
    add_event = F.struct(
        F.lit(1).alias("sign"), F.greatest("time", slot_start).alias("at")
    )
    remove_event = F.struct(F.lit(-1).alias("sign"), valid_until.alias("at"))
    pv_scaled, load_scaled, soc_scaled = (
        to_hundredths(value)
        for value in (measures.pv_power(), F.col("load_power"), soc)
    )
    deltas = [F.lit(1), pv_scaled, load_scaled, soc_scaled, soc.isNotNull().cast("int")]
    return (
        deduped.withColumn(
            "until", F.least(next_reading_time, add_seconds("time", LOOKBACK_S))
        )
        .filter(valid_until > slot_start)
        .select("*", F.inline(F.array(add_event, remove_event)))
        .filter(F.col("at") < add_seconds(slot_start, LOOKBACK_S))
        .select(
            *_SLOT_KEYS,
            F.col("time").alias("polled_at"),
            F.col("at").alias("time"),
            *(
                (F.col("sign") * delta).alias(name)
                for name, delta in zip(_ADDITIVE_COLUMNS, deltas)
            ),
        )
    )
