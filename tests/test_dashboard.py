"""Tests for dashboard reports, using one morning of data that is small enough to verify by hand."""

import json
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest

from sunledger.plans.dashboard import queries
from sunledger.settings import Settings
from sunledger.sources.fleet import Fleet
from tests.support import reading, site, utc, collect_sorted_values, write_tables

NOON_SETTINGS = Settings(as_of=utc("2024-01-15 10:00"))

COLUMNS = [
    *(
        "pv1_power",
        "pv2_power",
        "battery_power",
        "grid_power",
        "load_power",
        "battery_soc",
    ),
    *("daily_pv_energy", "daily_load_energy", "daily_grid_import"),
]
POLLS = [
    ("2024-01-14 21:59:00", "A", 0, 0, 300, 0, 300, 60, 20, 18, 4),
    ("2024-01-14 22:30:00", "A", 0, 0, 0, 6000, 6000, 58, 0, 0.4, 0.3),
    ("2024-01-15 09:58:10", "A", 1000, 500, -400, 100, 1200, 80, 10, 7.9, 3),
    ("2024-01-15 09:58:40", "A", 1200, None, -600, -200, 400, 81, 10.1, 8, 3),
    ("2024-01-15 09:58:20", "B", 800, 700, -500, 0, 1000, 78, 9, 12, 0),
    ("2024-01-15 09:59:00", "B", None, 900, -100, 0, 800.5, None, 9.1, 6553.5, 0),
    ("2024-01-15 10:00:01", "A", 9000, 0, 0, 9000, 9000, 1, 99, 99, 99),
]


@pytest.fixture(scope="module")
def morning(tmp_path_factory):
    night_weather = {
        "time": utc("2024-01-14 22:15"),
        "site_name": "Home",
        "sunrise": utc("2024-01-15 03:40"),
    }
    return write_tables(
        tmp_path_factory.mktemp("morning"),
        sites=[site("Home"), site("Silent")],
        solar_readings=[
            reading(time, "Home", name, **dict(zip(COLUMNS, values)))
            for time, name, *values in POLLS
        ],
        weather_readings=[
            {**night_weather, "weather_code": 56},
            {**night_weather, "time": utc("2024-01-15 11:00"), "weather_code": 2},
        ],
    )


def test_live_flow_uses_entire_latest_row_per_inverter(spark, morning):
    columns = [
        "site_name",
        "solar_w",
        "batt_w",
        "grid_w",
        "load_w",
        "soc",
        "age_s",
        "stale",
        "has_data",
    ]
    assert collect_sorted_values(
        queries.live_flow(spark, morning, NOON_SETTINGS), *columns
    ) == [
        ("Home", 1200, -700, -200, 1201, 81, 60, False, True),
        ("Silent", 0, 0, 0, 0, 0, None, False, False),
    ]


def test_today_energy_uses_importing_inverter_load_and_rounds_half_to_even(
    spark, morning
):
    columns = [
        "site_name",
        "load_kwh",
        "grid_kwh",
        "pv_kwh",
        "self_suff",
        "savings",
        "has_data",
    ]
    assert collect_sorted_values(
        queries.today_energy(spark, morning, NOON_SETTINGS), *columns
    ) == [
        ("Home", 8, 3, Decimal("19.1"), 62, 22.5, True),
        ("Silent", 1, 0, 0, 100, 4.5, False),
    ]


def test_pv_chart_combined_series_sums_inverter_means(spark, morning):
    assert set(
        collect_sorted_values(
            queries.pv_chart(spark, morning, NOON_SETTINGS), "time", "combined_w"
        )
    ) == {
        (utc("2024-01-14 22:30"), 0),
        (utc("2024-01-15 09:58"), 2850),
        (utc("2024-01-15 09:59"), None),
    }


def test_peaks_skip_first_hour_and_clamp_before_averaging(spark, morning):
    peaks_df = queries.today_peaks(spark, morning, NOON_SETTINGS)
    assert collect_sorted_values(peaks_df, "peak_pv", "peak_load", "peak_grid") == [
        (0, 0, 0),
        (2850, 1800, 50),
    ]


def test_site_overview_ignores_rows_after_report_time(spark, morning):
    overview_df = queries.site_overview(
        spark, morning, Settings(as_of=NOON_SETTINGS.as_of, sites="h_M%")
    )
    columns = ["site_name", "month_pv_kwh", "month_grid_kwh", "description"]
    assert collect_sorted_values(overview_df, *columns) == [
        ("Home", Decimal("39.2"), 7, "Code 56")
    ]


def test_day_boundaries_use_configured_time_zone(spark, morning):
    assert collect_sorted_values(
        queries.daily_energy(spark, morning, NOON_SETTINGS), "day", "grid"
    )[0] == ("2024-01-14", 4)
    utc_df = queries.daily_energy(
        spark, morning, Settings(as_of=NOON_SETTINGS.as_of, zone="UTC")
    )
    assert collect_sorted_values(utc_df, "day", "grid")[0] == (
        "2024-01-14",
        Decimal("0.3"),
    )


def test_live_status_counts_down_to_sunrise_from_report_time(spark, morning):
    columns = [
        "site_name",
        "period",
        "severity",
        "grid_state",
        "battery_speed",
        "hours_left",
        "minutes_left",
    ]
    night_df = queries.live_status(
        spark, morning, Settings(as_of=utc("2024-01-14 22:31"))
    )
    assert collect_sorted_values(night_df, *columns) == [
        ("Home", "night", "amber", "importing", "idle", 5, 9)
    ]
    noon_df = queries.live_status(spark, morning, NOON_SETTINGS)
    assert collect_sorted_values(noon_df, *columns) == [
        ("Home", "day", "green", "exporting", "medium", None, None)
    ]


def test_report_time_must_be_timezone_aware():
    with pytest.raises(ValueError, match="time zone"):
        Settings(as_of=datetime(2024, 1, 15))


def test_export_overwrites_previous_export(spark, morning, tmp_path):
    def export_and_read(settings):
        queries.publish_reports(
            spark, morning, ["latest_weather"], str(tmp_path), settings
        )
        files = (tmp_path / "latest_weather").rglob("*.json")
        return [
            json.loads(line)
            for file in files
            for line in file.read_text(encoding="utf-8").splitlines()
        ]

    assert [row["description"] for row in export_and_read(NOON_SETTINGS)] == ["Code 56"]
    (row,) = export_and_read(Settings())
    assert (row["emoji"], row["last_updated"], row["temp_c"]) == (
        "🌥️",
        "2024-01-15 11:00:00+00:00",
        None,
    )


def test_export_does_not_overwrite_unrelated_directory(spark, morning, tmp_path):
    (tmp_path / "live_flow").mkdir()
    with pytest.raises(FileExistsError, match="not an earlier export"):
        queries.publish_reports(
            spark, morning, ["site_list", "live_flow"], str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["live_flow"]


def test_exported_reports_share_one_report_time(spark, morning, tmp_path):
    with mock.patch.object(
        Fleet, "_newest_time", return_value=NOON_SETTINGS.as_of
    ) as mock_newest_time:
        queries.publish_reports(
            spark, morning, ["live_flow", "daily_energy"], str(tmp_path)
        )
    assert mock_newest_time.call_count == 1


def test_savings_label_uses_configured_tariff(spark, morning):
    label_dfs = [
        queries.report_labels(
            spark, morning, Settings(NOON_SETTINGS.as_of, tariff=name)
        )
        for name in ("flat", "block")
    ]
    assert [
        collect_sorted_values(df.filter("site_name = 'Home'"), "savings")
        for df in label_dfs
    ] == [["R22.50"], ["R17.13"]]


def test_site_overview_keeps_live_readings_across_month_boundary(spark, tmp_path):
    previous_month_values = {
        "load_power": 300,
        "daily_pv_energy": 20,
        "daily_load_energy": 9,
    }
    rows = [
        reading("2024-01-31 21:58", inverter=name, **previous_month_values)
        for name in "AB"
    ]
    rows.append(reading("2024-01-31 22:03", load_power=50))
    data_dir = write_tables(
        tmp_path, sites=[site()], solar_readings=rows, weather_readings=[]
    )
    overview_df = queries.site_overview(spark, data_dir)
    assert collect_sorted_values(
        overview_df, "load_w", "month_pv_kwh", "load_kwh", "peak_load"
    ) == [(350, 0, 1, 0)]


def test_unknown_report_is_rejected_before_any_write(spark, morning, tmp_path):
    with pytest.raises(ValueError, match="Unknown reports"):
        queries.publish_reports(
            spark, morning, ["live_flow", "horoscope"], str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
