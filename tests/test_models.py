"""Model tests: holdout accuracy, data leakage, and synthetic cases with known results."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunledger.functions.clock import DEFAULT_ZONE
from sunledger.plans.models import consumption, queries, reserve, solar
from sunledger.sources import schemas
from sunledger.sources.fleet import Fleet
from sunledger.sql_specs import load_sql_spec
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    reading,
    collect_rows,
    utc,
    collect_sorted_values,
    write_tables,
)

MIDNIGHT = utc("2025-02-28 22:00")


def test_pv_model_matches_least_squares_fit(spark, fleet, fleet_db):
    sql = f"""
        SELECT site_name, inverter_name, [1, solar_rad, solar_rad * (temp_c - 25), pv_w]::DOUBLE[]
        FROM ({load_sql_spec("readings_with_weather")})
        WHERE time <= weather_time + INTERVAL 1 HOUR AND solar_rad > 0 AND pv_w NOTNULL AND temp_c NOTNULL
    """
    samples = defaultdict(list)
    for *inverter, values in fleet_db.sql(sql).fetchall():
        samples[tuple(inverter)].append(values)
    fits = {
        (row["site_name"], row["inverter_name"]): row
        for row in collect_rows(queries.pv_weather_model(spark, fleet))
    }
    assert fits.keys() == {
        inverter for inverter, rows in samples.items() if len(rows) >= 10
    }
    for inverter, fit in fits.items():
        features, power = np.hsplit(np.array(samples[inverter]), [3])
        coefficients, _, rank, _ = np.linalg.lstsq(features, power)
        expected = (
            [
                *coefficients.ravel(),
                np.sqrt(np.mean((features @ coefficients - power) ** 2)),
            ]
            if rank == 3
            else [None] * 4
        )
        assert fit["samples"] == len(power)
        assert [
            fit[name] for name in ("intercept", "rad_slope", "heat_slope", "rmse_w")
        ] == pytest.approx(expected)


def test_pv_model_coefficients_are_null_at_constant_temperature(spark):
    rows = [
        {
            "inverter_name": name,
            "solar_rad": 100 + n,
            "temp_c": temp,
            "pv_w": 7 + 3 * (100 + n),
        }
        for n in range(10)
        for name, temp in (("steady", 31.7), ("varied", 20 + n % 3))
    ]
    schema = "inverter_name string, solar_rad decimal(8,2), temp_c decimal(5,1), pv_w decimal(10,2)"
    samples_df = make_df(spark, rows, schema)
    timestamped_df = samples_df.withColumns(
        {
            "site_name": F.lit("Home"),
            "time": F.lit(MIDNIGHT),
            "weather_time": F.lit(MIDNIGHT),
        }
    )
    fits = collect_sorted_values(
        solar.fit_pv_weather_model(timestamped_df),
        "inverter_name",
        "intercept",
        "rad_slope",
        "heat_slope",
        "rmse_w",
    )
    assert fits == [("steady", None, None, None, None), ("varied", 7, 3, 0, 0)]


@pytest.mark.parametrize("folder", ["sample", "fleet"])
def test_load_clusters_are_converged_compact_and_deterministic(spark, request, folder):
    rows = collect_rows(
        queries.load_profile_clusters(spark, request.getfixturevalue(folder))
    )
    profiles = np.array([row["profile"] for row in rows])
    clusters = np.array([row["cluster"] for row in rows])

    def compute_inertia(labels):
        return sum(
            ((profiles[labels == n] - profiles[labels == n].mean(axis=0)) ** 2).sum()
            for n in set(labels)
        )

    assert set(clusters) == {0, 1, 2, 3}
    assert profiles.mean(axis=1) == pytest.approx(1)
    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[clusters == n].mean(axis=0), axis=1)
            for n in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == clusters).all()
    assert [row["distance"] for row in rows] == pytest.approx(
        distances.min(axis=0), abs=1e-9
    )
    assert (
        compute_inertia(clusters)
        <= compute_inertia(profiles.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)) + 1e-9
    )
    assert_same_rows(
        queries.load_profile_clusters(spark, request.getfixturevalue(folder)), rows
    )


def test_load_clustering_is_scale_invariant(spark):
    loads = {
        "Small": (100, 300),
        "Large": (1000, 3000),
        "Other": (500, 100),
        "Spiked": (65535, 0),
    }
    rows = [
        reading(MIDNIGHT + timedelta(hours=hour), name, load_power=watts)
        for name, hourly_loads in loads.items()
        for hour, watts in enumerate(hourly_loads)
    ]
    result = consumption.load_profile_clusters(
        make_df(spark, rows, schemas.READINGS), DEFAULT_ZONE
    )
    large, other, small = collect_sorted_values(
        result, "site_name", "cluster", "profile"
    )
    assert large[1:] == small[1:] and small[2] == [0.5, 1.5] + [1] * 22
    assert other[1] != small[1]


def test_load_forecast_beats_baseline_without_data_leakage(spark, sample):
    fleet = Fleet(spark, sample)
    report_time = fleet.report_time
    result = consumption.load_forecast(fleet.readings, report_time).toArrow()
    actual, baseline, forecast = (
        result[name].to_numpy() for name in ("actual_w", "baseline_w", "forecast_w")
    )
    assert len(actual) >= 500 and (forecast >= 0).all()
    assert np.abs(forecast - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()

    is_holdout = F.col("time") >= F.lit(
        report_time.local(report_time.today - timedelta(days=3))
    )
    load = F.col("load_power")
    perturbed_df = fleet.readings.withColumn(
        "load_power", F.when(is_holdout & (load < 65535), 1).otherwise(load)
    )
    assert_same_rows(
        consumption.load_forecast(perturbed_df, report_time).drop("actual_w"),
        result.drop_columns("actual_w"),
    )


def test_load_outlook_repeats_typical_day_and_ignores_outlier(spark, tmp_path):
    rows = [
        reading(
            MIDNIGHT + timedelta(days=day, hours=19),
            load_power=9000 if day == 5 else 700,
        )
        for day in range(10)
    ]
    outlook_df = queries.load_outlook(
        spark, write_tables(tmp_path, solar_readings=rows)
    )
    evenings = [MIDNIGHT + timedelta(days=day, hours=19) for day in (10, 11, 12)]
    assert collect_sorted_values(outlook_df, "hour_start", "forecast_w") == [
        (evening, 700) for evening in evenings
    ]


def test_reserve_risk_beats_base_rate_without_data_leakage(spark, sample):
    fleet = Fleet(spark, sample)
    report_time = fleet.report_time
    first_holdout_night = report_time.today - timedelta(days=4)
    training_df = reserve.build_night_samples(fleet.readings, report_time.zone).filter(
        F.col("night_of") < first_holdout_night
    )
    base_rate = np.mean(collect_sorted_values(training_df, "ran_low"))
    result = reserve.overnight_reserve_risk(fleet.readings, report_time)
    ran_low, risk = np.array(collect_sorted_values(result, "ran_low", "risk")).T
    assert len(risk) >= 50 and ((0 <= risk) & (risk <= 1)).all()
    assert np.mean((risk - ran_low) ** 2) <= 0.8 * np.mean((base_rate - ran_low) ** 2)

    soc = F.col("battery_soc")
    is_after_cutoff = (
        F.col("time") >= F.lit(report_time.local(first_holdout_night, 18))
    ) & soc.isNotNull()
    perturbed_df = fleet.readings.withColumn(
        "battery_soc", F.when(is_after_cutoff, 1).otherwise(soc)
    )
    perturbed_result = reserve.overnight_reserve_risk(perturbed_df, report_time)
    assert_same_rows(
        *(
            df.filter(F.col("night_of") == first_holdout_night).drop("ran_low")
            for df in (perturbed_result, result)
        )
    )


def test_reserve_risk_defaults_to_half_without_training_data(spark, tmp_path):
    soc_by_hour = {15.99: 1, 16: 80, 17.5: 70, 18: 60, 29.99: 25, 30: 0}
    rows = [
        reading(MIDNIGHT + timedelta(hours=hour), battery_soc=soc)
        for hour, soc in soc_by_hour.items()
    ]
    result = queries.overnight_reserve_risk(
        spark, write_tables(tmp_path, solar_readings=rows)
    )
    assert collect_sorted_values(
        result, "night_of", "evening_soc", "ran_low", "risk"
    ) == [(date(2025, 3, 1), 75, True, 0.5)]


def make_sunny_weather(site_name, days):
    """Yield hourly (weather row, PV power) pairs for panels that produce 4 W per W/m²."""
    for hour in range(24 * days):
        radiation = round(max(0, 900 * math.sin((hour % 24 - 6) / 12 * math.pi)))
        time = MIDNIGHT + timedelta(hours=hour)
        yield {
            "time": time,
            "site_name": site_name,
            "solar_rad": radiation,
            "temp_c": 18 + hour % 7,
        }, 4 * radiation


def test_curtailment_estimate_matches_known_curtailed_energy(spark, tmp_path):
    weather, rows, curtailed_kwh = [], [], 0
    for name in ("Exporter", "Islander"):
        for observation, potential_w in make_sunny_weather(name, 4):
            is_battery_full = observation["time"].hour in range(10, 16)
            is_exporting = is_battery_full and name == "Exporter"
            generated_w = (
                min(potential_w, 500)
                if is_battery_full and not is_exporting
                else potential_w
            )
            curtailed_kwh += (potential_w - generated_w) / 1000
            state = {
                "battery_soc": 100 if is_battery_full else 50,
                "grid_power": -200 if is_exporting else 0,
            }
            weather.append(observation)
            rows += [
                reading(observation["time"], name, pv1_power=generated_w, **state)
            ] * 2
    data_dir = write_tables(tmp_path, solar_readings=rows, weather_readings=weather)
    result = queries.curtailed_energy_estimate(spark, data_dir)
    totals = dict(result.groupBy("site_name").sum("curtailed_kwh").collect())
    assert totals == {"Exporter": 0, "Islander": pytest.approx(curtailed_kwh)}


@pytest.mark.parametrize("size", [1, 50])
def test_anomaly_scores_rank_injected_faults_above_glitches_and_report_cause(
    spark, tmp_path, size
):
    rng, weather, rows = Random(1), [], []
    for name in map(str, range(8)):
        scale = size if name == "1" else 1
        for observation, potential_w in make_sunny_weather(name, 10):
            site_day = name, (observation["time"] - MIDNIGHT).days
            soc = 40 + 5 * site_day[1]
            pv = (
                potential_w
                * rng.uniform(0.97, 1.03)
                * (0.4 if site_day == ("1", 3) else 1)
            )
            values = {
                "pv1_power": round(pv) * scale,
                "load_power": 800 * scale,
                "grid_power": 0,
                "battery_power": (800 - round(pv)) * scale,
                "battery_soc": soc,
                "battery_voltage": 50
                + (125 - soc if site_day == ("3", 0) else soc) / 25,
                "inverter_temp": observation["temp_c"]
                + rng.randrange(10, 14)
                + (25 if site_day == ("2", 5) else 0),
            }
            weather.append(observation)
            rows.append(reading(observation["time"], name, **values))
    rows[-1] |= {"battery_voltage": 6553.5, "load_power": 65535}
    rows[-20] |= {"battery_voltage": 480, "pv1_power": 54_321}
    data_dir = write_tables(tmp_path, solar_readings=rows, weather_readings=weather)
    result = queries.inverter_anomaly_scores(spark, data_dir)
    ranked = collect_sorted_values(
        result, "rank", "site_name", "local_day", "main_cause"
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 81))
    assert ranked[:2] == [
        (1, "2", date(2025, 3, 6), "inverter_heat"),
        (2, "1", date(2025, 3, 4), "yield_change"),
    ]
    assert ranked[2][1:3] == ("3", date(2025, 3, 1)) and ranked[2][3].startswith(
        "battery_"
    )


@pytest.mark.parametrize(
    ("name", "estimate", "cases"),
    [
        ("load_forecast", "forecast_w", "forecast_cases"),
        ("overnight_reserve_risk", "risk", "reserve_cases"),
        ("inverter_anomaly_scores", "score", None),
        ("curtailed_energy_estimate", "curtailed_kwh", None),
    ],
)
def test_edge_case_input_gives_finite_estimates_for_expected_rows(
    spark, fleet, fleet_db, name, estimate, cases
):
    result = getattr(queries, name)(spark, fleet).toArrow()
    assert result.num_rows and all(
        0 <= value < math.inf for value in result[estimate].to_pylist()
    )
    if cases:
        assert_matches_sql(
            result.drop_columns(estimate), fleet_db, load_sql_spec(cases)
        )


def test_load_profiles_match_sql_spec(spark, fleet, fleet_db):
    hourly_load = F.posexplode("profile").alias("hour", "relative_load")
    profiles_df = queries.load_profile_clusters(spark, fleet).select(
        "site_name", hourly_load
    )
    assert_matches_sql(profiles_df, fleet_db, load_sql_spec("load_profiles"))


def test_reserve_risk_trains_on_full_history(spark, tmp_path):
    rows = []
    for site_id, night in product(range(12), [*range(6), 200]):
        night_start = MIDNIGHT + timedelta(days=night, hours=18)
        rows.append(
            reading(night_start - timedelta(hours=1), str(site_id), battery_soc=70)
        )
        rows.append(
            reading(
                night_start + timedelta(hours=9),
                str(site_id),
                battery_soc=10 if site_id % 2 else 50,
            )
        )
    risks = collect_rows(
        queries.overnight_reserve_risk(
            spark, write_tables(tmp_path, solar_readings=rows)
        )
    )
    assert len(risks) == 12 and all(
        abs(row["risk"] - row["ran_low"]) < 0.2 for row in risks
    )
