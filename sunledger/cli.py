"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sunledger.catalog import QUERIES
from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.functions.tariffs import DEFAULT_TARIFFS, FlatTariff
from sunledger.operators.periods import filter_time_range
from sunledger.plans.dashboard.queries import (
    EXPORTABLE_REPORTS,
    FRONT_PAGE_REPORTS,
    publish_reports,
)
from sunledger.plans.ingest import loader, recovery, weather
from sunledger.plans.ingest.temperature_history import TemperatureHistory
from sunledger.plans.registry import upkeep
from sunledger.plans.upkeep import adoption
from sunledger.plans.upkeep.backfill import backfill
from sunledger.plans.upkeep.daily_rollup import DailyRollup
from sunledger.plans.upkeep.rewrite import compact_readings
from sunledger.session import build_session, checkpoint_to_shared_folder
from sunledger.settings import TARIFF_NAMES, Settings
from sunledger.sources import schemas
from sunledger.sources.fleet import Fleet, read_table, read_site_readings
from sunledger.sources.jdbc import Database
from sunledger.sources.store import Store
from sunledger.sources.table import load_table
from sunledger.streaming.alerts import LowBatteryAlerts, StaleAlerts
from sunledger.streaming.collector import Collector, CollectorSettings
from sunledger.streaming.dashboard_cycle import DashboardCycles
from sunledger.streaming.energy_totals import EnergyTotals
from sunledger.streaming.live import InverterState, LiveFlow
from sunledger.streaming.minute_series import ClosedMinutes, MinuteSeries
from sunledger.streaming.reloading import RELOAD_INTERVAL_S
from sunledger.streaming.runner import read_landing_stream, supervise_queries
from sunledger.streaming.weather_join import WeatherJoin

Arguments = argparse.Namespace
AddCommand = Callable[..., argparse.ArgumentParser]

# Streaming jobs that consume readings: name -> (job factory, default trigger interval in seconds).
_STREAM_CONSUMERS = {
    "inverter-state": (lambda spark, args: InverterState(spark, args.out), 10),
    "live-flow": (
        lambda spark, args: LiveFlow(
            spark, args.out, lambda: read_table(spark, args.data, "sites")
        ),
        10,
    ),
    "minute-series": (lambda spark, args: MinuteSeries(spark, args.out, args.zone), 60),
    "closed-minutes": (
        lambda spark, args: ClosedMinutes(spark, args.out, args.zone),
        60,
    ),
    "energy-totals": (
        lambda spark, args: EnergyTotals(spark, args.out, args.zone),
        900,
    ),
    "stale-alerts": (lambda spark, args: StaleAlerts(spark, args.out), 60),
    "low-battery-alerts": (lambda spark, args: LowBatteryAlerts(spark, args.out), 60),
    "weather-join": (lambda spark, args: WeatherJoin(spark, args.out, args.zone), 600),
}

_FOLDER_HELP = {
    "data": "folder of input tables, or a store",
    "store": "root folder of the store",
    "landing": "folder of the landed feeds",
    "feed": "folder in which typed rows appear, such as the collector's --outbox",
    "table": "folder of one stored table",
    "out": "folder for the output",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sunledger").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
    else:
        args.run(spark or build_session(), args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a query and show its first rows, or write the full result to a new Parquet folder."""
    _write_or_show(QUERIES[args.name](spark, args.data, _settings(args)), args)


def _run_lookup(spark: SparkSession, args: Arguments) -> None:
    """Look up stored readings by site and time range."""
    _write_or_show(
        read_site_readings(spark, args.store, args.sites, args.after, args.until), args
    )


def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Publish dashboard reports as JSON and print their output paths."""
    print(
        json.dumps(
            publish_reports(spark, args.data, args.reports, args.out, _settings(args)),
            indent=2,
        )
    )


def _run_setup(spark: SparkSession, args: Arguments) -> None:
    """Create any missing store tables and register the sites added by a change log."""
    upkeep.initialize_store(
        _store(spark, args),
        read_table(spark, args.data, "site_changes") if args.data else None,
    )


def _run_adopt(spark: SparkSession, args: Arguments) -> None:
    """Bootstrap an empty store table from Parquet or from a database."""
    adoption.bootstrap_table(
        _store(spark, args), args.table, _read_source(spark, args, args.table)
    )


def _run_merge_registry(spark: SparkSession, args: Arguments) -> None:
    """Apply a change log to the stored registry."""
    upkeep.merge_changes(
        _store(spark, args), read_table(spark, args.data, "site_changes")
    )


def _run_migrate(spark: SparkSession, args: Arguments) -> None:
    """Migrate a store that predates weather support."""
    upkeep.migrate_to_weather(
        _store(spark, args), read_table(spark, args.data, "site_changes")
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest the backlog of landed feeds in one batch."""
    store = _store(spark, args)
    registry = Fleet(spark, args.data)
    for feed in loader.FEEDS:
        if feed.name in args.feeds:
            files = read_table(spark, args.landing, feed.landed_table).inputFiles()
            loader.ingest(
                store,
                feed,
                loader.read_landed_records(store, feed, files),
                loader.ValidationRules.of(feed, registry),
            )


def _run_retry(spark: SparkSession, args: Arguments) -> None:
    """Reprocess quarantined records and store those that now match the registry."""
    store = _store(spark, args)
    registry = Fleet(spark, args.data)
    for feed in loader.FEEDS:
        recovery.retry_unregistered(
            store, feed, loader.ValidationRules.of(feed, registry)
        )


def _run_temperatures(spark: SparkSession, args: Arguments) -> None:
    """Merge the daily histories from landed cloud polls into a stored temperature series."""
    TemperatureHistory(spark, args.out, args.zone).merge(
        read_table(spark, args.landing, "cloud_polls")
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Import one site's legacy readings from Parquet or from a database."""
    backfill(
        _read_source(spark, args, "legacy_readings"),
        _store(spark, args).readings,
        args.site,
        args.vendor,
    )


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the stored readings for each date and drop exact duplicates."""
    compact_readings(_store(spark, args), args.days).orderBy("local_day").show(
        truncate=False
    )


def _run_tidy(spark: SparkSession, args: Arguments) -> None:
    """Compact a table's small files and print the paths it no longer references."""
    table = load_table(spark, args.table)
    table.compact()
    print(*table.retired_paths(), sep="\n")


def _run_rollup(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored daily rollup."""
    DailyRollup(spark, args.out, args.zone).refresh(
        filter_time_range(Fleet(spark, args.data).readings, args.since)
    )


def _run_collect(spark: SparkSession, args: Arguments) -> None:
    """Ingest the landed feeds continuously, until interrupted."""
    settings = CollectorSettings(
        landing=args.landing,
        registry=args.data,
        store=args.store,
        outbox=args.outbox,
        cycle_s=None if args.once else args.cycle,
        reload_s=args.reload,
        weather_interval_s=args.weather_interval,
        zone=args.zone,
    )
    with _stop_on_signal() as stop_event:
        Collector(spark, settings).run(stop_event)


def _run_cycle(spark: SparkSession, args: Arguments) -> None:
    """Ingest newly landed data, then publish dashboard metrics for every site."""
    collector_settings = CollectorSettings(
        args.landing, args.data, args.store, zone=args.zone
    )
    DashboardCycles(spark, collector_settings, args.out, _settings(args)).run(
        args.number
    )


def _run_follow(spark: SparkSession, args: Arguments) -> None:
    """Update a live table or alerts from a stream of readings, until interrupted."""
    job_factory, default_interval_s = _STREAM_CONSUMERS[args.job]
    job = job_factory(spark, args)
    table_names = (
        ["weather_readings", "solar_readings"]
        if isinstance(job, WeatherJoin)
        else ["solar_readings"]
    )
    streams = [
        read_landing_stream(spark, f"{args.feed}/{name}", schemas.SCHEMAS_BY_NAME[name])
        for name in table_names
    ]
    with _stop_on_signal() as stop_event:
        supervise_queries(
            [
                job.start(
                    *streams,
                    every_s=None if args.once else args.cycle or default_interval_s,
                )
            ],
            stop_event,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunledger", description="Solar fleet telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_FOLDER_HELP[option]
            )
        subparser.add_argument(
            "--zone", default=DEFAULT_ZONE, help="time zone of local days"
        )
        return subparser

    for add_command_group in (
        _add_report_commands,
        _add_store_commands,
        _add_service_commands,
    ):
        add_command_group(add_command)
    return parser


def _add_report_commands(command: AddCommand) -> None:
    query = command("query", _run_query, "data")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--out", help=_FOLDER_HELP["out"])
    export = command("export", _run_export, "data", "out")
    export.add_argument(
        "--reports", nargs="+", choices=EXPORTABLE_REPORTS, default=FRONT_PAGE_REPORTS
    )
    cycle = command("cycle", _run_cycle, "landing", "data", "store", "out")
    cycle.add_argument(
        "--number", type=int, help="the cycle to run; by default the next"
    )
    for subparser in (query, export, cycle):
        subparser.add_argument(
            "--as-of",
            type=_parse_timestamp,
            help="report time; by default that of the newest reading",
        )
        subparser.add_argument(
            "--sites", help="only sites whose name is like this pattern, in any case"
        )
        subparser.add_argument(
            "--flat-rate",
            type=Decimal,
            default=DEFAULT_TARIFFS.flat.rate,
            help="price per kWh",
        )
        subparser.add_argument(
            "--tariff",
            choices=TARIFF_NAMES,
            help="the tariff that prices the savings on display",
        )
        subparser.add_argument("--legacy-site", help="the site of the legacy readings")

    lookup = command("lookup", _run_lookup, "store")
    lookup.add_argument(
        "--sites",
        required=True,
        help="the sites whose name is like this pattern, in any case",
    )
    lookup.add_argument(
        "--after",
        required=True,
        type=_parse_timestamp,
        help="start of the period, not included",
    )
    lookup.add_argument(
        "--until",
        required=True,
        type=_parse_timestamp,
        help="end of the period, included",
    )
    lookup.add_argument("--out", help=_FOLDER_HELP["out"])


def _add_store_commands(command: AddCommand) -> None:
    command("setup", _run_setup, "store").add_argument(
        "--data", help="folder with the table site_changes"
    )
    command("merge-registry", _run_merge_registry, "store", "data")
    command("migrate", _run_migrate, "store", "data")

    adopt = command("adopt", _run_adopt, "store")
    adopt.add_argument("table", choices=["sites", "solar_readings", "weather_readings"])
    backfill_parser = command("backfill", _run_backfill, "store")
    backfill_parser.add_argument(
        "--site", required=True, help="the site that the readings belong to"
    )
    backfill_parser.add_argument("--vendor", required=True, choices=schemas.VENDORS)
    for subparser in (adopt, backfill_parser):
        subparser.add_argument(
            "--source", required=True, help="a folder of tables, or a jdbc: URL"
        )
        subparser.add_argument(
            "--db-table", help="the table's name in the database, if it differs"
        )
        subparser.add_argument(
            "--db-properties", type=Path, help="JSON file of connection properties"
        )

    feed_names = [feed.name for feed in loader.FEEDS]
    ingest = command("ingest", _ingest, "landing", "data", "store")
    ingest.add_argument("--feeds", nargs="+", choices=feed_names, default=feed_names)
    command("retry", _run_retry, "data", "store")
    command("temperatures", _run_temperatures, "landing", "out")
    command("compact", _run_compact, "store").add_argument(
        "--days", nargs="+", type=date.fromisoformat
    )
    command("tidy", _run_tidy, "table")
    command("rollup", _run_rollup, "data", "out").add_argument(
        "--since", type=_parse_timestamp, help="skip earlier readings"
    )


def _add_service_commands(command: AddCommand) -> None:
    collect = command("collect", _run_collect, "landing", "data", "store")
    collect.add_argument(
        "--outbox", help="folder that also gets all accepted rows, for `follow`"
    )
    collect.add_argument(
        "--cycle",
        type=int,
        default=CollectorSettings.cycle_s,
        help="seconds between batches",
    )
    collect.add_argument(
        "--reload",
        type=int,
        default=RELOAD_INTERVAL_S,
        help="seconds between registry reloads",
    )
    collect.add_argument(
        "--weather-interval",
        type=int,
        default=weather.MIN_FETCH_INTERVAL_S,
        help="seconds per weather row",
    )
    follow = command("follow", _run_follow, "feed", "data", "out")
    follow.add_argument("job", choices=_STREAM_CONSUMERS)
    follow.add_argument("--cycle", type=int, help="seconds between batches")
    for subparser in (collect, follow):
        subparser.add_argument(
            "--once", action="store_true", help="work off the backlog and stop"
        )


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        raise argparse.ArgumentTypeError("give an offset, as in 2025-03-10T11:45+02:00")
    return parsed


def _settings(args: Arguments) -> Settings:
    tariffs = replace(DEFAULT_TARIFFS, flat=FlatTariff(args.flat_rate))
    overrides = {
        name: getattr(args, name)
        for name in ("as_of", "zone", "sites", "tariff", "legacy_site")
    }
    return Settings(tariffs=tariffs, **overrides)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=False)


def _store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, args.zone)


def _read_source(spark: SparkSession, args: Arguments, table_name: str) -> DataFrame:
    if not args.source.startswith("jdbc:"):
        return read_table(spark, args.source, table_name, strict=True)
    properties = (
        json.loads(args.db_properties.read_text()) if args.db_properties else {}
    )
    # Checkpoint for a consistent snapshot: imports scan the source several times, and a live database can change.
    return checkpoint_to_shared_folder(
        Database(args.source, properties).read(spark, table_name, args.db_table)
    )


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
