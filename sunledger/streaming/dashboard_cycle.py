"""End-to-end pipeline cycles: ingest landed data, then publish the dashboard from the current store."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.reduction import IncrementalReduction
from sunledger.plans.dashboard import advice, energy, live, overview, weather
from sunledger.plans.rollups import deciding_readings
from sunledger.session import checkpoint_to_shared_folder
from sunledger.settings import DEFAULTS, Settings
from sunledger.sources.fleet import Fleet
from sunledger.sources.table import Batch, Table
from sunledger.streaming.collector import Collector, CollectorSettings


class DashboardCycles:
    """Runs numbered cycles and appends each cycle's report to the table at `target_path`.

    The first cycle reads the month's energy counters and all weather data. Later cycles read only newly stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        collector_settings: CollectorSettings,
        target_path: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        self._spark, self._settings = spark, settings
        self._collector = replace(collector_settings, cycle_s=None)
        self._reports = Table(spark, target_path, partition_by="cycle")
        self._counters = IncrementalReduction(
            partial(deciding_readings, zone=settings.zone)
        )
        self._weather = IncrementalReduction(_get_latest_weather)

    def run(self, cycle: int | None = None) -> None:
        """Run the given cycle, defaulting to the next one. Rerunning a published cycle is a no-op."""
        last_published = self._reports.version().batches.get("cycle", 0)
        cycle = last_published + 1 if cycle is None else cycle
        if cycle > last_published:
            Collector(self._spark, self._collector).run()
            self._reports.append(
                self._figures().select(F.lit(cycle).alias("cycle"), "*"),
                Batch("cycle", cycle),
            )

    def read(self) -> DataFrame:
        """Return one row per published cycle and enabled site."""
        return self._reports.read()

    def _figures(self) -> DataFrame:
        fleet = Fleet(self._spark, self._collector.store, self._settings)
        sites = Fleet(self._spark, self._collector.registry, self._settings).sites
        report_time = fleet.report_time
        tariffs = self._settings.tariffs
        flow = checkpoint_to_shared_folder(
            live.live_flow(fleet.todays_readings, sites, report_time)
        )
        # The report time is fixed or the latest stored time, so only a new month changes which stored rows qualify.
        counters = self._counters.of(
            report_time.month_so_far(fleet.months_readings),
            scope=report_time.month_start,
        )
        latest_weather = self._weather.of(fleet.weather).withColumnRenamed(
            "time", "last_updated"
        )
        return overview.headline_figures(
            flow=flow.withColumn("as_of", F.lit(report_time.now)),
            today=live.today_energy(counters, sites, report_time, tariffs.flat),
            month=energy.monthly_report(counters, sites, report_time, tariffs),
            weather=latest_weather,
            status=advice.live_status(flow, latest_weather, report_time),
            tariff=self._settings.chosen_tariff,
        )


def _get_latest_weather(rows: DataFrame) -> DataFrame:
    return weather.newest_observations(rows).withColumnRenamed("last_updated", "time")
