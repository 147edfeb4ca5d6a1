"""Weather-based PV output models per inverter, and estimates of curtailment caused by a full battery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR, hours_between
from sunledger.functions.grading import is_active
from sunledger.functions.measures import MAX_BRIDGED_GAP_S
from sunledger.functions.rounding import coalesce_zero
from sunledger.operators.latest import deduplicate_by_time
from sunledger.operators.least_squares import fit_ols_per_key
from sunledger.plans.energy.weather_context import (
    is_daylight_sample,
    readings_with_weather,
)
from sunledger.plans.rollups import INVERTER_DAY_KEY, SITE_DAY_KEY, with_local_day
from sunledger.session import checkpoint_to_shared_folder
from sunledger.sources.schemas import INVERTER_KEY

MIN_SAMPLES = 10

# Panels are rated at this temperature and lose a fraction of their output per degree above it.
_RATED_TEMP_C = 25

# State-of-charge thresholds at which charging starts to taper and at which the battery counts as full.
_TAPER_SOC, _FULL_SOC = 95, 99

# Lower bound on the fraction of PV power that remains after inverter conversion losses.
_BATTERY_EFFICIENCY = 0.9


def fit_pv_weather_model(with_weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression per inverter of PV power on radiation and radiation times excess temperature."""
    samples = with_weather.filter(_is_model_sample())
    models = fit_ols_per_key(samples, INVERTER_KEY, F.col("pv_w"), _features())
    return models.filter(F.col("samples") >= MIN_SAMPLES).withColumnRenamed(
        "rmse", "rmse_w"
    )


def is_unconstrained() -> Column:
    """Return whether PV output is unconstrained: the battery is below the taper threshold or the inverter is exporting."""
    return (F.col("battery_soc") < _TAPER_SOC) | is_active(-F.col("grid_power"))


def curtailed_energy_estimate(
    readings: DataFrame, weather: DataFrame, zone: str
) -> DataFrame:
    """Estimate the curtailed solar energy per site and local day.

    Each inverter's potential output is modelled from its unconstrained readings. While its battery
    is full and the grid is idle, the shortfall against that potential is integrated over time.
    Shortfalls stay signed until they are summed per day, so that noise in the weather data cancels out.

    Returns:
        `produced_kwh` and `curtailed_kwh`; `curtailed_share`, the curtailed fraction of their sum; `full_hours`,
        the maximum daylight hours that any one inverter was curtailed; and `unmodelled_inverters`, the number of
        curtailed inverters excluded from the estimate because they have too little history for a model.
    """
    flow_cols = ["battery_soc", "battery_power", "grid_power", "load_power"]
    value_cols = ["pv_w", *flow_cols, "weather_time", "temp_c", "solar_rad"]
    with_weather = readings_with_weather(
        readings.dropna(subset="pv1_power"), weather, also=flow_cols
    )
    samples = checkpoint_to_shared_folder(
        with_weather.select(*INVERTER_KEY, "time", *value_cols)
    )
    # The model is linear, so its terms can be integrated first and multiplied by the coefficients once per day.
    terms = {"hours": F.lit(1), "wh": F.col("pv_w"), **_features()}
    potential_wh = F.expr(
        " + ".join(
            [
                "intercept * full_hours",
                *(f"{slope} * full_{slope}" for slope in _features()),
            ]
        )
    )
    is_curtailed = _is_model_sample() & _is_curtailed()
    hours, pv_w = F.col("hours"), F.col("pv_w")
    inverter_days = (
        with_local_day(deduplicate_by_time(samples, INVERTER_KEY, value_cols), zone)
        .withColumn("hours", _sample_weight_hours())
        .groupBy(*INVERTER_DAY_KEY)
        .agg(
            (F.sum(pv_w * hours) / 1000).alias("produced_kwh"),
            *(
                coalesce_zero(F.sum(F.when(is_curtailed, value * hours))).alias(
                    f"full_{name}"
                )
                for name, value in terms.items()
            ),
        )
        .join(
            fit_pv_weather_model(samples.filter(is_unconstrained())),
            INVERTER_KEY,
            "left",
        )
        .withColumn("shortfall_kwh", (potential_wh - F.col("full_wh")) / 1000)
    )
    produced = F.sum("produced_kwh")
    curtailed = F.sum(F.greatest("shortfall_kwh", F.lit(0.0)))
    return inverter_days.groupBy(*SITE_DAY_KEY).agg(
        F.round(produced, 3).alias("produced_kwh"),
        F.round(curtailed, 3).alias("curtailed_kwh"),
        F.round(F.try_divide(curtailed, produced + curtailed), 4).alias(
            "curtailed_share"
        ),
        F.round(F.max("full_hours"), 3).alias("full_hours"),
        F.count_if((F.col("full_hours") > 0) & F.col("shortfall_kwh").isNull()).alias(
            "unmodelled_inverters"
        ),
    )


def _features() -> dict[str, Column]:
    radiation = F.col("solar_rad")
    return {
        "rad_slope": radiation,
        "heat_slope": radiation * (F.col("temp_c") - _RATED_TEMP_C),
    }


def _is_model_sample() -> Column:
    return is_daylight_sample() & F.col("temp_c").isNotNull()


def _is_curtailed() -> Column:
    """Return whether the battery is full, nothing is exported, and PV alone supplies the load.

    For an inverter without a grid meter, export is inferred when production clearly exceeds the load.
    """
    grid = coalesce_zero("grid_power")
    battery = coalesce_zero("battery_power")
    pv = F.col("pv_w")
    surplus = coalesce_zero(pv * _BATTERY_EFFICIENCY + battery - F.col("load_power"))
    return (F.col("battery_soc") >= _FULL_SOC) & ~is_active(
        F.greatest(F.abs(grid), battery, surplus)
    )


def _sample_weight_hours() -> Column:
    """Return a sample's trapezoidal-rule weight in hours: half of each adjacent gap of at most `MAX_BRIDGED_GAP_S`."""
    day_window = Window.partitionBy(*INVERTER_DAY_KEY).orderBy("time")
    gaps = hours_between(F.lag("time").over(day_window), "time"), hours_between(
        "time", F.lead("time").over(day_window)
    )
    gap_before, gap_after = (
        F.when(gap <= MAX_BRIDGED_GAP_S / HOUR, gap).otherwise(0.0) for gap in gaps
    )
    return (gap_before + gap_after) / 2
