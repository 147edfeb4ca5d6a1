"""End-to-end tests of the deployment lifecycle through the CLI."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from sunledger.catalog import QUERIES
from sunledger.cli import main
from sunledger.sources.store import Store
from sunledger.sources.table import Table
from sunledger.streaming.live import InverterState
from tests.support import (
    write_landing_file,
    reading,
    site,
    utc,
    collect_sorted_values,
    write_tables,
)

START = utc("2025-03-10 10:00")


def make_poll(poll_id, load_power):
    registers = [{"address": 178, "raw": load_power}]
    return {
        "poll_id": poll_id,
        "time": START + timedelta(minutes=poll_id),
        "dongle_serial": 1,
        "registers": registers,
    }


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_end_to_end_from_setup_to_dashboard_export(spark, tmp_path, capsys):
    def run_cli(command):
        main(command.replace("@", f"{tmp_path}/").split(), spark)

    location_change = {
        "change_id": 1,
        "changed_at": START,
        "kind": "locate",
        "site_name": "Home",
        "latitude": 0,
        "longitude": 0,
    }
    legacy_reading = reading("2025-03-01 10:00", load_power=100)
    write_tables(
        tmp_path / "old",
        sites=[site()],
        site_changes=[location_change],
        legacy_readings=[legacy_reading],
    )
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir / "modbus_polls" / "nested", "modbus_polls", [make_poll(1, 200)]
    )
    write_landing_file(landing_dir, "cloud_polls", [])
    write_landing_file(
        landing_dir,
        "weather_fetches",
        [
            {
                "fetch_id": 1,
                "time": START,
                "site_name": "Home",
                "status": 200,
                "body": "{}",
            }
        ],
    )

    run_cli("setup --store @store")
    run_cli("adopt sites --source @old --store @store")
    run_cli("merge-registry --data @old --store @store")
    run_cli("backfill --source @old --site Home --vendor deye --store @store")
    run_cli("ingest --feeds modbus --landing @landing --data @store --store @store")
    write_landing_file(landing_dir, "modbus_polls", [make_poll(2, 300)])
    run_cli(
        "collect --once --landing @landing --data @store --store @store --outbox @outbox"
    )
    run_cli("follow inverter-state --once --feed @outbox --data @store --out @state")
    run_cli("tidy --table @store/solar_readings")
    assert capsys.readouterr().out.count("stored_day=2025-03-10") == 2
    run_cli("compact --store @store --days 2025-03-10")
    run_cli("rollup --data @store --out @rollup --since 2025-03-10T00:00+02:00")
    run_cli("query latest_weather --data @store --out @weather")
    capsys.readouterr()
    run_cli(
        "export --reports live_flow --data @store --out @export --as-of 2025-03-10T12:01:30+02:00"
    )

    (export_file,) = Path(json.loads(capsys.readouterr().out)["live_flow"]).glob(
        "*.json"
    )
    flow = json.loads(export_file.read_text())
    assert (flow["load_w"], flow["age_s"]) == (200, 30)
    assert collect_sorted_values(
        Store(spark, tmp_path / "store").readings.read(), "load_power"
    ) == [100, 200, 300]
    assert collect_sorted_values(
        InverterState(spark, f"{tmp_path}/state").read(), "load_power"
    ) == [300]
    assert collect_sorted_values(
        Table(spark, f"{tmp_path}/rollup/inverter_days").read(), "polls"
    ) == [2]
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/weather"), "description"
    ) == ["Unknown"]
    with pytest.raises(FileExistsError, match="already holds rows"):
        run_cli("adopt sites --source @old --store @store")
