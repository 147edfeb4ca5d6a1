"""Threshold rules that map metrics to dashboard states, status colours and advice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Power thresholds in watts.
IDLE_W = 15
ACTIVE_W = 50
MEDIUM_FLOW_W = 600
FAST_FLOW_W = 2500

# State of charge in percent: green above the first threshold, red at or below the second.
GREEN_SOC_THRESHOLD = 60
RED_SOC_THRESHOLD = 25

# Local hours at which night starts (inclusive) and ends (exclusive).
DUSK_HOUR = 18
DAWN_HOUR = 6

# Data older than this many whole seconds is stale.
STALE_AFTER_S = 300

# An inverter counts as reporting for this many seconds after its latest reading.
LOOKBACK_S = 600

# Maps (period, severity) to (badge, message).
_ADVICE_MESSAGES = {
    ("night", "green"): ("Ample reserve", "The battery should last until morning."),
    ("night", "amber"): (
        "Fair reserve",
        "Leave big appliances for tomorrow if you can.",
    ),
    ("night", "red"): (
        "Little reserve",
        "The battery may run out tonight; keep to essentials.",
    ),
    ("morning", "green"): (
        "Go ahead",
        "There is charge to spare until the sun takes over.",
    ),
    ("morning", "amber"): (
        "Go easy",
        "Hold big appliances until the panels produce more.",
    ),
    ("morning", "red"): (
        "Hold back",
        "Little charge and little sun yet; keep to essentials.",
    ),
    ("day", "green"): ("Go ahead", "Now is a good time for big appliances."),
    ("day", "amber"): ("Go easy", "Run one appliance at a time."),
    ("day", "red"): ("Hold back", "Sun and charge are both low; keep to essentials."),
}


def is_stale(age_s: Column) -> Column:
    """Return whether the age exceeds the staleness threshold. A null age (no data) is not stale."""
    return F.coalesce(age_s > STALE_AFTER_S, F.lit(False))


def grid_state(watts: Column) -> Column:
    """Classify grid power as importing, exporting or idle."""
    return _flow_direction(watts, positive="importing", negative="exporting")


def battery_state(watts: Column) -> Column:
    """Classify battery power as discharging, charging or idle."""
    return _flow_direction(watts, positive="discharging", negative="charging")


def flow_speed(watts: Column) -> Column:
    """Bucket a power flow by magnitude, ignoring its direction."""
    magnitude = F.abs(watts)
    return (
        F.when(magnitude < IDLE_W, "idle")
        .when(magnitude < MEDIUM_FLOW_W, "slow")
        .when(magnitude < FAST_FLOW_W, "medium")
        .otherwise("fast")
    )


def is_active(watts: Column) -> Column:
    """Return whether PV or load power is above the standby threshold."""
    return watts > ACTIVE_W


def soc_band(soc: Column) -> Column:
    """Map a state of charge to a status colour."""
    return _status_colour(
        green=soc > GREEN_SOC_THRESHOLD, amber=soc > RED_SOC_THRESHOLD
    )


def self_sufficiency_band(percent: Column) -> Column:
    """Map a self-sufficiency percentage to a status colour."""
    return _status_colour(green=percent > 80, amber=percent > 50)


def cloud_band(cloud_cover: Column) -> Column:
    """Bucket cloud cover as low, medium or high. Null is treated as low."""
    return (
        F.when(cloud_cover >= 70, "high")
        .when(cloud_cover >= 30, "medium")
        .otherwise("low")
    )


def advice_period(hour: Column, solar_w: Column) -> Column:
    """Classify the advice period as night, morning or day. Morning applies only while solar power is low."""
    return (
        F.when((hour >= DUSK_HOUR) | (hour < DAWN_HOUR), "night")
        .when((hour < 10) & (solar_w < 500), "morning")
        .otherwise("day")
    )


def advice_severity(period: Column, soc: Column, solar_w: Column) -> Column:
    """Return the severity of the appliance usage advice. Solar power offsets a low battery only in the day period."""
    day_severity = _status_colour(
        green=(soc > 80) | (solar_w > 3000), amber=(soc > 40) | (solar_w > 1000)
    )
    return (
        F.when(period == "night", _status_colour(green=soc > 70, amber=soc > 40))
        .when(period == "morning", _status_colour(green=soc > 60, amber=soc > 30))
        .otherwise(day_severity)
    )


def advice_message(period: Column, severity: Column) -> Column:
    """Return a struct of the `badge` and `message` to display for a period and severity."""
    cases = [
        F.when(
            (period == period_key) & (severity == severity_key),
            F.struct(F.lit(badge).alias("badge"), F.lit(message).alias("message")),
        )
        for (period_key, severity_key), (badge, message) in _ADVICE_MESSAGES.items()
    ]
    return F.coalesce(*cases)


def _flow_direction(watts: Column, positive: str, negative: str) -> Column:
    return (
        F.when(watts > IDLE_W, positive)
        .when(watts < -IDLE_W, negative)
        .otherwise("idle")
    )


def _status_colour(green: Column, amber: Column) -> Column:
    return F.when(green, "green").when(amber, "amber").otherwise("red")
