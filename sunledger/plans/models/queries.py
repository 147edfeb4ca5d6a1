"""Entry points that run the models on a folder of fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.energy.weather_context import readings_with_weather
from sunledger.plans.models import anomalies, consumption, reserve, solar
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.fleet import Fleet


def pv_weather_model(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each inverter's expected PV power as a function of radiation and temperature."""
    fleet = Fleet(spark, folder, settings)
    return solar.fit_pv_weather_model(
        readings_with_weather(fleet.readings, fleet.weather)
    )


def curtailed_energy_estimate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the solar energy curtailed per site and day while the battery is full and the site cannot export."""
    fleet = Fleet(spark, folder, settings)
    return solar.curtailed_energy_estimate(fleet.readings, fleet.weather, settings.zone)


def load_profile_clusters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group sites into four clusters by daily load profile."""
    return consumption.load_profile_clusters(
        Fleet(spark, folder, settings).readings, settings.zone
    )


def load_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's forecast and actual hourly load for three holdout days."""
    fleet = Fleet(spark, folder, settings)
    return consumption.load_forecast(fleet.readings, fleet.report_time)


def load_outlook(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each site's hourly load for the three days after today."""
    fleet = Fleet(spark, folder, settings)
    return consumption.load_outlook(fleet.readings, fleet.report_time)


def overnight_reserve_risk(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the predicted low-battery probability and the actual outcome for four holdout nights."""
    fleet = Fleet(spark, folder, settings)
    return reserve.overnight_reserve_risk(fleet.readings, fleet.report_time)


def inverter_anomaly_scores(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all inverter days by a multivariate anomaly score over power, voltage and temperature."""
    fleet = Fleet(spark, folder, settings)
    return anomalies.inverter_anomaly_scores(
        fleet.readings, fleet.weather, settings.zone
    )
