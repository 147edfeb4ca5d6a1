"""Anomaly detection that flags inverter days for inspection.

Each day is described by a few features that are independent of installation size. Their joint
distribution is estimated across the fleet, and a day's score is its Mahalanobis distance from it. This
flags, for example, a battery voltage inconsistent with its state of charge, even if neither is unusual alone.
"""

from __future__ import annotations

import math
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions import measures
from sunledger.functions.grading import is_active
from sunledger.functions.rounding import round_float_noise, mean, coalesce_zero
from sunledger.operators.ranking import with_global_row_number
from sunledger.plans.energy.weather_context import (
    has_fresh_weather,
    is_daylight_sample,
    readings_with_weather,
)
from sunledger.plans.models.solar import is_unconstrained
from sunledger.plans.rollups import INVERTER_DAY_KEY, with_local_day
from sunledger.session import checkpoint_to_shared_folder
from sunledger.sources.schemas import INVERTER_KEY

# Maps each feature to the minimum scale used to standardise it. Without this floor, a nearly
# constant feature would turn negligible deviations into high anomaly scores.
FEATURES = {
    "yield_change": 0.05,
    "string_share_change": 0.02,
    "power_imbalance": 0.05,
    "inverter_heat": 1.0,
    "battery_heat": 1.0,
    "battery_volts_change": 0.004,
    "battery_charge_change": 2.0,
    "mains_volts": 2.0,
}

# A single bad reading says nothing about the hardware, but would outweigh every real fault. These values are invalid
# for any inverter size: saturated 16-bit words after register scaling, and all-nines placeholders.
_SENTINELS = ("65535", "6553.5", "655.35", "32767", "-32768", "9999.9", "999.9")
# Other values are outliers if they exceed this multiple of the inverter's typical peak for the column group.
_OUTLIER_FACTORS = {
    ("pv1_power", "pv2_power", "battery_power", "grid_power", "load_power"): 8,
    ("battery_voltage",): 2,
    ("grid_voltage",): 2,
}
# Exclusive bounds for a valid sensor measurement. None of them depends on installation size.
_VALID_RANGES = {
    "pv1_power": (-1, math.inf),
    "pv2_power": (-1, math.inf),
    "battery_voltage": (0, math.inf),
    "battery_power": (-math.inf, math.inf),
    "battery_soc": (0, 101),
    "battery_temp": (0, measures.MAX_ELECTRONICS_TEMP_C),
    "grid_voltage": (measures.OUTAGE_THRESHOLD_V, math.inf),
    "grid_power": (-math.inf, math.inf),
    "load_power": (0, math.inf),
    "inverter_temp": (0, measures.MAX_ELECTRONICS_TEMP_C),
}

# Minimum solar radiation at which yield is evaluated, in W/m^2.
_BRIGHT_RADIATION = 100
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Z-scores are clipped to this magnitude when estimating correlations, so faulty days do not skew the baseline.
_Z_SCORE_CLIP = 3
# Variance floor for standardised features. It shrinks the correlations of low-variance features towards zero.
_MIN_VARIANCE = 0.25
# Shrinkage towards the identity matrix, which keeps the correlation matrix invertible.
_SHRINKAGE = 0.1


def build_inverter_day_features(
    readings: DataFrame, weather: DataFrame, zone: str
) -> DataFrame:
    """Return the `readings` count and the `FEATURES` per inverter and local day. Unmeasured features are null."""
    pv, load, volts, soc = (
        F.col(name) for name in ("pv_w", "load_power", "battery_voltage", "battery_soc")
    )
    is_yield_sample = (
        is_daylight_sample()
        & (F.col("solar_rad") >= _BRIGHT_RADIATION)
        & is_unconstrained()
    )
    has_two_strings = is_active(pv) & F.col("pv2_power").isNotNull()
    supply = pv + coalesce_zero("battery_power") + F.col("grid_power")
    # An inverter without a grid meter reports exactly 0 grid power, so its power flows cannot balance.
    is_metered = (supply - load).isNotNull() & (F.col("grid_power") != 0)
    has_battery = volts.isNotNull() & soc.isNotNull()
    ambient_temp = F.when(has_fresh_weather(), F.col("temp_c"))

    def ratio_of_means(
        condition: Column, numerator: Column, denominator: Column
    ) -> Column:
        return F.try_divide(
            mean(F.when(condition, numerator)), mean(F.when(condition, denominator))
        )

    def inverter_median(name: str) -> Column:
        return F.median(name).over(Window.partitionBy(*INVERTER_KEY))

    return (
        with_local_day(
            readings_with_weather(
                _mask_invalid_values(readings), weather, also=list(_VALID_RANGES)
            ),
            zone,
        )
        .groupBy(*INVERTER_DAY_KEY)
        .agg(
            F.count("*").alias("readings"),
            ratio_of_means(is_yield_sample, pv, F.col("solar_rad")).alias("yield"),
            ratio_of_means(has_two_strings, F.col("pv2_power"), pv).alias(
                "string_share"
            ),
            ratio_of_means(is_metered, supply - load, F.greatest(supply, load)).alias(
                "power_imbalance"
            ),
            mean(F.col("inverter_temp") - ambient_temp).alias("inverter_heat"),
            mean(F.col("battery_temp") - ambient_temp).alias("battery_heat"),
            mean(F.when(has_battery, volts)).alias("battery_volts"),
            mean(F.when(has_battery, soc)).alias("battery_charge"),
            mean(F.col("grid_voltage")).alias("mains_volts"),
        )
        .withColumns(
            {
                "yield_change": F.try_divide("yield", inverter_median("yield")) - 1,
                "string_share_change": F.col("string_share")
                - inverter_median("string_share"),
                "battery_volts_change": F.col("battery_volts")
                / inverter_median("battery_volts")
                - 1,
                "battery_charge_change": F.col("battery_charge")
                - inverter_median("battery_charge"),
            }
        )
        .select(
            *INVERTER_DAY_KEY,
            "readings",
            *(round_float_noise(F.col(name)).alias(name) for name in FEATURES),
        )
    )


def inverter_anomaly_scores(
    readings: DataFrame, weather: DataFrame, zone: str
) -> DataFrame:
    """Return each inverter day with its anomaly `score`, `rank` (most anomalous first) and `main_cause`.

    `main_cause` is the feature that contributes most to the score, and `deviation` is its robust z-score
    relative to the fleet median. Missing features are treated as normal.
    """
    z_scores = _standardise_features(
        checkpoint_to_shared_folder(
            build_inverter_day_features(readings, weather, zone)
        )
    )
    precision = np.linalg.inv(
        (1 - _SHRINKAGE) * _compute_correlation_matrix(z_scores)
        + _SHRINKAGE * np.eye(len(FEATURES))
    )
    terms = []
    for name, weights in zip(FEATURES, precision):
        weighted_sum = " + ".join(
            f"{weight:.6f}D * {other}" for weight, other in zip(weights, FEATURES)
        )
        terms.append(
            f"struct({name} * ({weighted_sum}) AS part, '{name}' AS trait, {name} AS deviation)"
        )
    scored = z_scores.withColumn(
        "terms", F.expr(f"array({', '.join(terms)})")
    ).selectExpr(
        *INVERTER_DAY_KEY,
        "readings",
        "round(sqrt(greatest(aggregate(terms, 0D, (sum, term) -> sum + term.part), 0)), 4) AS score",
        "if(array_max(terms).part > 0, array_max(terms).trait, NULL) AS main_cause",
        "round(array_max(terms).deviation, 2) AS deviation",
    )
    return with_global_row_number(
        scored.withColumn("calm", -F.col("score")), ["calm", *INVERTER_DAY_KEY], "rank"
    ).drop("calm")


def _mask_invalid_values(readings: DataFrame) -> DataFrame:
    """Replace sentinels, out-of-range values and per-inverter outliers with null."""

    def mask_invalid(value: Column, low: float, high: float) -> Column:
        return F.when(
            (value > low) & (value < high) & ~value.isin(*map(Decimal, _SENTINELS)),
            value,
        )

    def typical_peak(names: tuple[str, ...]) -> Column:
        # Log-scale buckets (four per doubling) keep cardinality low, so an exact percentile is cheap.
        magnitude = F.array_max(
            F.array(*(F.abs(name).cast("double") for name in names))
        )
        return F.pow(
            2,
            F.percentile(F.when(magnitude > 0, F.ceil(4 * F.log2(magnitude))), 0.9) / 4,
        )

    masked = readings.withColumns(
        {
            name: mask_invalid(F.col(name), *bounds)
            for name, bounds in _VALID_RANGES.items()
        }
    )
    limits = [
        (factor * typical_peak(names)).alias(f"{names[0]}_limit")
        for names, factor in _OUTLIER_FACTORS.items()
    ]
    inlier_cols = {
        name: F.when(F.abs(name) <= coalesce_zero(f"{names[0]}_limit"), F.col(name))
        for names in _OUTLIER_FACTORS
        for name in names
    }
    return masked.join(
        checkpoint_to_shared_folder(masked.groupBy(*INVERTER_KEY).agg(*limits)),
        INVERTER_KEY,
        "left",
    ).withColumns(inlier_cols)


def _standardise_features(inverter_days: DataFrame) -> DataFrame:
    """Convert features to robust z-scores using the fleet median and IQR. High yield is not a fault and is capped at 0.

    Quartiles are computed on values quantised to 1/20 of the feature's minimum scale. This keeps them
    deterministic, and Spark only has to count the distinct quantised values.
    """
    quantised = [
        F.rint(F.col(name) * (20 / min_scale)) * (min_scale / 20)
        for name, min_scale in FEATURES.items()
    ]
    quartiles = inverter_days.select(
        *(F.percentile(feature, [0.25, 0.5, 0.75]) for feature in quantised)
    ).first()
    z_scores = {}
    for (name, min_scale), feature_quartiles in zip(FEATURES.items(), quartiles):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        z_scores[name] = coalesce_zero(
            (F.col(name) - median) / max((q3 - q1) / _NORMAL_IQR, min_scale)
        )
    z_scores["yield_change"] = F.least(z_scores["yield_change"], F.lit(0.0))
    return inverter_days.withColumns(z_scores)


def _compute_correlation_matrix(z_scores: DataFrame) -> np.ndarray:
    """Compute the correlation matrix of the clipped, standardised features."""
    clipped = [
        f"greatest(least({name}, {_Z_SCORE_CLIP}), -{_Z_SCORE_CLIP})"
        for name in FEATURES
    ]
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    moments = z_scores.selectExpr(
        *(f"coalesce(covar_pop({clipped[i]}, {clipped[j]}), 0)" for i, j in pairs)
    ).first()
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    for (i, j), moment in zip(pairs, moments):
        covariance[i, j] = covariance[j, i] = moment
    scale = np.sqrt(np.maximum(covariance.diagonal(), _MIN_VARIANCE))
    correlation = covariance / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1.0)
    return correlation
