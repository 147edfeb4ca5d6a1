"""Tests for streaming jobs under out-of-order data, redelivery, failures and restarts. Input records are synthetic."""

import threading
import time
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from sunledger.operators.periods import STORED_DAY
from sunledger.plans.ingest import loader
from sunledger.sources import schemas
from sunledger.sources.fleet import read_table
from sunledger.sources.table import Table
from sunledger.sql_specs import load_sql_spec
from sunledger.streaming import queries, replay
from sunledger.streaming.alerts import LowBatteryAlerts, StaleAlerts
from sunledger.streaming.cadence import PollSampler, WeatherThrottle
from sunledger.streaming.collector import Collector, CollectorSettings
from sunledger.streaming.energy_totals import EnergyTotals
from sunledger.streaming.live import InverterState, LiveFlow
from sunledger.streaming.minute_series import ClosedMinutes, MinuteSeries
from sunledger.streaming.registry_join import RegistryJoin
from sunledger.streaming.runner import (
    for_each_batch,
    read_landing_stream,
    supervise_queries,
)
from sunledger.streaming.weather_join import WeatherJoin
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    failing_publish,
    make_df,
    write_landing_file,
    read_rows,
    reading,
    site,
    utc,
    collect_sorted_values,
    write_tables,
)

START = utc("2025-03-10 10:00")


def after(seconds):
    return START + timedelta(seconds=seconds)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes one landing batch per named table and runs a job until all are processed."""

    def run(job, **batches):
        for name, rows in batches.items():
            write_landing_file(tmp_path / "landing", name, rows)
        streams = [
            read_landing_stream(
                spark, f"{tmp_path}/landing/{name}", schemas.SCHEMAS_BY_NAME[name]
            )
            for name in batches
        ]
        supervise_queries([job.start(*streams)])

    return run


@pytest.mark.parametrize(
    ("result", "build", "last_table"),
    [
        (
            "stream_inverter_state",
            lambda spark, folder, _: InverterState(spark, folder),
            "inverters",
        ),
        ("stream_live_flow", LiveFlow, "live_flow"),
        (
            "stream_minute_series",
            lambda spark, folder, _: MinuteSeries(spark, folder),
            "site_minutes",
        ),
        (
            "stream_energy_totals",
            lambda spark, folder, _: EnergyTotals(spark, folder),
            "site_months",
        ),
    ],
)
def test_result_is_unaffected_by_out_of_order_batches_and_failure(
    spark, fleet, fleet_db, feed, tmp_path, result, build, last_table
):
    def create_job():
        return build(
            spark, f"{tmp_path}/job", lambda: read_table(spark, fleet, "sites")
        )

    rows = read_rows(fleet, "solar_readings")
    Random(1).shuffle(rows)
    feed(create_job(), solar_readings=rows[::2])
    with failing_publish(last_table):
        feed(create_job(), solar_readings=rows[1::2])
    feed(create_job(), solar_readings=[])
    assert_matches_sql(create_job().read(), fleet_db, load_sql_spec(result))


def test_weather_join_handles_either_stream_arriving_first(
    spark, fleet, fleet_db, feed, tmp_path
):
    weather = read_rows(fleet, "weather_readings")
    readings = read_rows(fleet, "solar_readings")
    job = WeatherJoin(spark, f"{tmp_path}/job")
    feed(job, weather_readings=weather[::2], solar_readings=[])
    feed(job, weather_readings=[], solar_readings=readings)
    job.series.settle()
    feed(job, weather_readings=weather[1::2], solar_readings=[])
    assert_matches_sql(job.read(), fleet_db, load_sql_spec("stream_weather_join"))


@pytest.mark.parametrize("stopped_at", ["observations", "events"])
def test_weather_join_counts_each_reading_once_across_window_boundaries_and_failures(
    spark, feed, tmp_path, stopped_at
):
    def make_pv_readings(*pairs):
        return [reading(after(seconds), pv1_power=watts) for seconds, watts in pairs]

    observations = [
        {"time": after(seconds), "site_name": "Home", "solar_rad": rad}
        for seconds, rad in [(-1, 5), (-1, 7), (0, None)]
    ]
    job = WeatherJoin(spark, f"{tmp_path}/job")
    feed(
        job,
        weather_readings=observations,
        solar_readings=make_pv_readings((-2, 999), (-1, -10), (898, 40)),
    )
    with failing_publish(stopped_at):
        feed(
            job,
            weather_readings=observations[:1],
            solar_readings=make_pv_readings((0, None), (899, 20), (900, 999)),
        )
    feed(job, weather_readings=[], solar_readings=[])
    actual = collect_sorted_values(
        job.read(), "time", "solar_rad", "readings", "mean_pv_w"
    )
    assert actual == [(after(-1), 7, 3, 15), (START, None, 3, 30)]


def test_weather_join_shuffles_batch_once_and_updates_only_changed_rows(
    spark, feed, tmp_path, capsys
):
    job = WeatherJoin(spark, f"{tmp_path}/job")
    original_revise, revisions = job.series.revise, []

    def spy_revise(df, batch):
        df.explain("formatted")
        revisions.append(collect_sorted_values(df, "time", "readings"))
        original_revise(df, batch)

    observations = [
        {"time": after(seconds), "site_name": "Home"} for seconds in (-800, 0, 800)
    ]
    feed(job, weather_readings=observations, solar_readings=[])
    job.series.revise = spy_revise
    feed(job, weather_readings=[], solar_readings=[reading(after(400), pv1_power=1)])
    assert revisions == [[(START, 1)]]
    assert capsys.readouterr().out.partition("Union")[0].count("Exchange") == 1


def test_closed_minutes_emits_only_windows_behind_watermark(
    spark, fleet, fleet_db, feed, tmp_path
):
    rows = sorted(read_rows(fleet, "solar_readings"), key=lambda row: row["time"])
    job = ClosedMinutes(spark, f"{tmp_path}/job")
    feed(job, solar_readings=rows[:3000])
    feed(job, solar_readings=rows[3000:])
    assert_matches_sql(job.read(), fleet_db, load_sql_spec("stream_closed_minutes"))


def test_late_row_is_included_only_while_its_window_is_open(spark, feed, tmp_path):
    job = ClosedMinutes(spark, f"{tmp_path}/job")
    for batch in (
        [(0, 100), (3300, 100), (3600, 100)],
        [(10, 900), (3310, 300)],
        [(7200, 100)],
    ):
        feed(
            job,
            solar_readings=[
                reading(after(seconds), load_power=load) for seconds, load in batch
            ],
        )
    assert collect_sorted_values(job.read(), "time", "load_w") == [
        (START, 100),
        (after(3300), 200),
        (after(3600), 100),
    ]


def test_inactive_day_is_compacted_to_latest_revisions(spark, feed, tmp_path):
    job = MinuteSeries(spark, f"{tmp_path}/job")
    for seconds, load in ((0, 100), (10, 300), (86_400, 50)):
        feed(job, solar_readings=[reading(after(seconds), load_power=load)])
    stored_df = Table(spark, f"{tmp_path}/job/site_minutes").read()
    assert collect_sorted_values(stored_df, "time", "load_w") == [
        (START, 200),
        (after(86_400), 50),
    ]


def test_replay_does_not_modify_session_config(spark, conf, tmp_path):
    conf("spark.sql.shuffle.partitions", "200")
    job = LowBatteryAlerts(spark, f"{tmp_path}/job")
    conf_values = []
    original_start = job.start
    job.start = lambda stream: conf_values.append(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) or original_start(stream)
    readings_df = make_df(spark, [reading(START, battery_soc=5)], schemas.READINGS)
    assert (
        collect_sorted_values(replay.replay_job(job, readings_df), "points"),
        set(conf_values),
    ) == ([1], {"200"})
    assert (
        len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


def test_stale_alert_opens_on_timeout_and_closes_on_recovery(spark, feed, tmp_path):
    job = StaleAlerts(spark, f"{tmp_path}/job")

    def feed_and_get_alerts(*polls):
        feed(
            job,
            solar_readings=[reading(after(seconds), name) for name, seconds in polls],
        )
        return collect_sorted_values(
            job.read(), "site_name", "last_seen", "recovered_at", "silent_s"
        )

    assert feed_and_get_alerts(("Quiet", 0), ("Busy", 0), ("Busy", 300.9)) == []
    assert feed_and_get_alerts(("Busy", 301), ("Quiet", -900)) == [
        ("Quiet", START, None, 301)
    ]
    assert feed_and_get_alerts(("Quiet", 0), ("Quiet", 500)) == [
        ("Quiet", START, after(500), 500)
    ]


def test_low_battery_alert_handles_same_timestamp_across_batches(spark, feed, tmp_path):
    job = LowBatteryAlerts(spark, f"{tmp_path}/job")

    def feed_and_get_alerts(*points):
        feed(
            job,
            solar_readings=[
                reading(after(seconds), battery_soc=soc) for seconds, soc in points
            ],
        )
        return collect_sorted_values(
            job.read(), "opened_at", "closed_at", "lowest_soc", "points"
        )

    assert feed_and_get_alerts((0, 0)) == [(START, None, 0, 1)]
    assert feed_and_get_alerts((0, 40), (60, 25), (120, 10)) == [
        (after(60), None, 10, 2)
    ]
    closed_alerts = [(after(60), after(180), 25, 2)]
    assert feed_and_get_alerts((120, 60), (180, 60.1)) == closed_alerts
    assert feed_and_get_alerts((180, 99), (60, 1)) == closed_alerts


def test_weather_throttle_handles_restarts_redelivery_and_late_fetches(
    spark, feed, tmp_path
):
    def make_fetches(*offsets):
        base_row = {"site_name": "Home", "body": "{}"}
        return [
            {
                **base_row,
                "fetch_id": offset,
                "time": after(offset),
                "status": 500 if offset == 900 else 200,
            }
            for offset in offsets
        ]

    for batch in (
        make_fetches(0, 600, 900),
        make_fetches(0, 960, 1800, 960, 30),
        make_fetches(1860, -899, -900),
    ):
        job = WeatherThrottle(spark, f"{tmp_path}/job")
        feed(job, weather_fetches=batch)
    assert dict(collect_sorted_values(job.read(), "fetch_id", "decision")) == {
        **dict.fromkeys([-900, 0, 960, 1860], "accepted"),
        **dict.fromkeys([-899, 30, 600, 1800], "too_soon"),
        900: "failed",
    }
    assert job.read().count() == 9


def test_replayed_throttle_matches_brute_force(spark, fleet):
    expected = brute_force.throttle_decisions(read_rows(fleet, "weather_fetches"))
    assert_same_rows(queries.stream_weather_throttle(spark, fleet), expected)


def test_poll_sampler_counts_late_polls_and_ignores_duplicates(spark, feed, tmp_path):
    job = PollSampler(spark, f"{tmp_path}/job")
    for poll_ids in (range(1, 8), range(5, 13), range(-4, 2)):
        device = {"site_name": "Home", "inverter_sn": "S1"}
        feed(
            job,
            cloud_polls=[
                {**device, "poll_id": n, "time": after(60 * n)} for n in poll_ids
            ],
        )
    assert collect_sorted_values(job.read(), "poll_id", "poll_number") == [
        (-1, 16),
        (1, 1),
        (6, 6),
        (11, 11),
    ]


def test_registry_join_picks_up_changes_and_tolerates_corrupt_registry(
    spark, feed, tmp_path
):
    registry_dir, now = tmp_path / "registry", [0]
    write_tables(registry_dir, sites=[site()], site_changes=[])
    job = RegistryJoin(
        spark, f"{tmp_path}/job", str(registry_dir), clock=lambda: now[0]
    )

    def feed_polls(*offsets):
        now[0] = max(offsets)
        feed(
            job,
            modbus_polls=[
                {"poll_id": offset, "time": after(offset), "dongle_serial": 1}
                for offset in offsets
            ],
        )

    feed_polls(0)
    change = {
        "change_id": 1,
        "changed_at": after(10),
        "kind": "serial",
        "site_name": "Home",
        "inverter_index": 0,
    }
    write_tables(registry_dir, site_changes=[{**change, "inverter_sn": "S2"}])
    feed_polls(0, 299, 300)
    (registry_dir / "sites.parquet").write_text("deliberately corrupted for the test")
    feed_polls(600)
    assert collect_sorted_values(job.read(), "poll_id", "inverter_sn") == [
        (0, "S1"),
        (299, "S1"),
        (300, "S2"),
        (600, "S2"),
    ]


def test_collector_output_matches_brute_force(spark, fleet, outcome, tmp_path):
    landing_dir = tmp_path / "landing"
    outbox_dir = tmp_path / "outbox"
    settings = CollectorSettings(
        str(landing_dir), fleet, f"{tmp_path}/store", str(outbox_dir), cycle_s=None
    )
    rows_by_source = {
        source: brute_force.deduplicate_and_sort(
            read_rows(fleet, source.landed_table), source.id_column
        )
        for source in loader.FEEDS
    }

    for source, rows in rows_by_source.items():
        write_landing_file(landing_dir, source.landed_table, rows[:150] + rows[:5])
    with failing_publish("solar_readings"):
        Collector(spark, settings).run()
    for source, rows in rows_by_source.items():
        write_landing_file(landing_dir, source.landed_table, rows[100:])
    collector = Collector(spark, settings)
    collector.run()

    for source in loader.FEEDS:
        assert_same_rows(
            source.stored_rows(collector.store).select(*source.stored_schema.names),
            outcome.stored[source.name],
        )
    assert_same_rows(
        collector.store.quarantine.read().drop("raw", STORED_DAY), outcome.refused
    )
    forwarded_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{outbox_dir}/solar_readings"
    )
    assert_same_rows(forwarded_df, outcome.stored["modbus"] + outcome.stored["cloud"])


def test_replayed_collector_summary_covers_all_stored_rows(spark, fleet, outcome):
    groups = {}
    for row in sum(outcome.stored.values(), []):
        key = (
            row.get("source_type", "weather"),
            row["site_name"],
            row["time"].astimezone(brute_force.LOCAL_TZ).date(),
        )
        groups.setdefault(key, []).append(row)
    expected = []
    for key, rows in groups.items():
        loads = [row["load_power"] for row in rows if row.get("load_power") is not None]
        summary = {
            "stored": len(rows),
            "first_time": rows[0]["time"],
            "last_time": rows[-1]["time"],
            "failed_polls": sum(row.get("poll_success") is False for row in rows),
            "with_temp": sum(
                row.get("inverter_temp", row.get("temp_c")) is not None for row in rows
            ),
            "load_sum": sum(loads) if loads else None,
        }
        expected.append(dict(zip(("feed", "site_name", "local_day"), key)) | summary)
    assert_same_rows(queries.collector_service(spark, fleet), expected)


def test_running_collector_reloads_registry_and_stops_on_request(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    registry_dir = tmp_path / "registry"
    now = [0]
    for source in loader.FEEDS:
        (landing_dir / source.landed_table).mkdir(parents=True)
    settings = CollectorSettings(
        str(landing_dir), str(registry_dir), f"{tmp_path}/store", cycle_s=1
    )
    collector = Collector(spark, settings, clock=lambda: now[0])
    active_queries = collector.start()
    stop_event = threading.Event()
    try:
        for now[0], name in ((0, "First"), (299, "Second"), (300, "Third")):
            write_tables(registry_dir, sites=[site(name)])
            write_landing_file(
                landing_dir,
                "modbus_polls",
                [{"poll_id": now[0], "time": after(now[0]), "dongle_serial": 1}],
            )
            active_queries[0].processAllAvailable()
    finally:
        stop_event.set()
        supervise_queries(active_queries, stop_event)
    assert not spark.streams.active
    stored_rows = collect_sorted_values(
        collector.store.readings.read(), "poll_id", "site_name"
    )
    assert stored_rows == [(0, "First"), (299, "First"), (300, "Third")]


def test_graceful_shutdown_waits_for_running_batch(spark, tmp_path):
    stop_event = threading.Event()
    processed_counts = []

    def process_batch(batch_df, batch):
        stop_event.set()
        time.sleep(2)
        processed_counts.append(batch_df.count())

    write_landing_file(tmp_path, "solar_readings", [reading(START)])
    stream = read_landing_stream(spark, f"{tmp_path}/solar_readings", schemas.READINGS)
    query = for_each_batch(stream, process_batch, f"{tmp_path}/job", every_s=60)
    supervise_queries([query], stop_event)
    assert (processed_counts, query.lastProgress["batchId"], query.isActive) == (
        [1],
        0,
        False,
    )


def test_replay_splits_hot_key_in_time_order_and_removes_temp_files(spark, monkeypatch):
    monkeypatch.setattr(replay, "_BATCH_ROWS_PER_KEY", 100)
    input_df = spark.range(700).selectExpr(
        "timestamp_seconds(id * 3 % 700) AS time", "'Busy' AS site_name"
    )
    landing_dirs, snapshots = [], []

    def create_starter(landing_dir, _size):
        landing_dirs.append(Path(landing_dir))

        def start():
            landed_df = spark.read.option("recursiveFileLookup", True).parquet(
                f"{landing_dir}/rows"
            )
            snapshots.append(
                collect_sorted_values(
                    landed_df.selectExpr("unix_seconds(time) AS second"), "second"
                )
            )
            return []

        return start

    replay.replay({"rows": input_df}, create_starter, state_key=["site_name"])
    assert [len(seconds) for seconds in snapshots] == pytest.approx(
        list(range(100, 701, 100)), abs=2
    )
    assert (
        all(seconds == list(range(len(seconds))) for seconds in snapshots)
        and len(snapshots[-1]) == 700
    )
    assert not landing_dirs[0].parent.exists() and landing_dirs[0].parents[1].exists()
