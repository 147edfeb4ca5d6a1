"""Access to the stored tables of a deployment."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.sources import schemas
from sunledger.sources.table import DatedTable, Table


class Store:
    """The site registry, readings, weather and quarantine tables under one root folder.

    The root can be passed to any query as its data folder.
    """

    def __init__(
        self, spark: SparkSession, root: str, zone: str = DEFAULT_ZONE
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.zone = zone
        self.sites = Table(spark, f"{self.root}/sites")
        self.readings = DatedTable(
            spark, f"{self.root}/solar_readings", zone, [*schemas.INVERTER_KEY, "time"]
        )
        self.weather = DatedTable(
            spark, f"{self.root}/weather_readings", zone, ["site_name", "time"]
        )
        self.quarantine = DatedTable(spark, f"{self.root}/quarantine", zone)

    def table(self, name: str) -> Table | DatedTable:
        """Return the site registry, readings or weather table by name."""
        return {
            "sites": self.sites,
            "solar_readings": self.readings,
            "weather_readings": self.weather,
        }[name]

    def ensure_tables(self) -> None:
        """Create the site registry, readings and weather tables if needed, and add any missing columns."""
        self.sites.ensure(schemas.SITES)
        self.readings.ensure(schemas.READINGS)
        self.weather.ensure(schemas.WEATHER)
