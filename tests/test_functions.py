"""Boundary and edge-case tests for column functions."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sunledger.functions import clock, grading, labels, loose_json, rounding
from sunledger.functions.tariffs import (
    DEFAULT_TARIFFS,
    BlockTariff,
    round_money,
    compute_savings,
)
from sunledger.operators.periods import ReportTime
from tests.support import collect_rows, utc

ZONE = clock.DEFAULT_ZONE


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on each literal in a list."""

    def apply(column_fn, inputs):
        columns = [
            column_fn(F.lit(value)).alias(f"c{n}") for n, value in enumerate(inputs)
        ]
        return list(collect_rows(spark.range(1).select(*columns))[0].values())

    return apply


def test_block_tariff(evaluate):
    tariff = DEFAULT_TARIFFS.block
    costs = evaluate(tariff.cost, [-5, 0, 100, 250, 400, 650, 1000, None])
    assert costs == [
        *map(
            Decimal,
            ["0", "0", "342.585", "943.989", "1545.393", "2637.40425", "4285.56125"],
        ),
        None,
    ]
    assert evaluate(tariff.block, [0, 100, 100.01, 400, 650, 650.01]) == [
        1,
        1,
        2,
        2,
        3,
        4,
    ]


def test_savings_under_flat_and_block_tariffs(evaluate):
    for tariff, expected in (
        (DEFAULT_TARIFFS.flat, "67.50"),
        (DEFAULT_TARIFFS.block, "51.39"),
    ):
        assert evaluate(
            lambda load: round_money(compute_savings(tariff, load, F.lit(5))), [20, 4]
        ) == [Decimal(expected), 0]


@pytest.mark.parametrize(("limits", "rates"), [((100,), 1), ((100, 50), 3), ((0,), 2)])
def test_invalid_block_tariff_is_rejected(limits, rates):
    with pytest.raises(ValueError):
        BlockTariff(limits, (Decimal(1),) * rates)


def test_ties_round_away_from_zero_despite_floating_point_error(evaluate):
    values = [0.5, -0.5, 2.4999999999999996, -1.4999999999999998, 2.499, 0.0]
    assert evaluate(rounding.whole, values) == [1, -1, 3, -2, 2, 0]
    assert evaluate(rounding.one_place, [0.35, -79.65]) == [
        Decimal("0.4"),
        Decimal("-79.7"),
    ]


def test_parse_local_time_returns_timestamp_or_null(evaluate):
    texts = [
        "2024-01-15T05:30",
        "2024-01-15T05:30+02:00",
        "2024-01-15T03:30:00Z",
        "2024-01-15",
        "2024-01-15T24:00",
        "",
    ]
    parsed = evaluate(lambda text: clock.parse_local_time(text, ZONE), texts)
    assert parsed == [utc("2024-01-15 03:30")] * 3 + [None] * 3


def test_local_days_begin_at_local_midnight(evaluate):
    midnight = utc("2025-02-28 22:00")
    days = evaluate(
        lambda time: clock.local_day(ZONE, time),
        [midnight - timedelta.resolution, midnight],
    )
    assert days == [date(2025, 2, 28), date(2025, 3, 1)]


def test_handles_daylight_saving_transition(evaluate):
    report_time = ReportTime(utc("2025-03-30 12:00"), "Europe/Berlin")
    assert report_time.local(report_time.today + timedelta(days=1)) - report_time.local(
        report_time.today
    ) == timedelta(hours=23)
    times = [utc("2025-03-30 00:59"), utc("2025-03-30 01:00")]
    assert evaluate(lambda time: clock.local_hour(report_time.zone, time), times) == [
        1,
        3,
    ]


def test_to_number_parses_only_finite_decimal_strings(evaluate):
    assert evaluate(loose_json.to_number, [" 54.4 ", "-.5", "1e3", "+5."]) == [
        54.4,
        -0.5,
        1000,
        5,
    ]
    assert set(
        evaluate(
            loose_json.to_number,
            ["", "--", "NaN", "inf", "1e999", "0x1p3", "1.5d", "true"],
        )
    ) == {None}


def test_label_formatting(evaluate):
    watts = [0, -640, 999, 1000, 1250, -12349]
    assert evaluate(labels.power_label, watts) == [
        "0 W",
        "640 W",
        "999 W",
        "1.0 kW",
        "1.3 kW",
        "12.3 kW",
    ]
    assert evaluate(labels.battery_temp_label, [Decimal("5.0"), Decimal("5.1")]) == [
        "—",
        "5.1°C",
    ]
    times = [utc("2025-01-31 08:05"), utc("2025-01-31 08:05:07.25")]
    assert evaluate(labels.utc_text, times) == [
        "2025-01-31 08:05:00+00:00",
        "2025-01-31 08:05:07.250000+00:00",
    ]


def test_advice_severity_depends_on_hour_and_solar_power(evaluate):
    def get_severity(case):
        return grading.advice_severity(
            grading.advice_period(case[0], case[2]), case[1], case[2]
        )

    hour_soc_solar = [
        [18, 70, 0],
        [6, 61, 499],
        [6, 61, 500],
        [12, 10, 3001],
        [5, 40, 5000],
    ]
    assert evaluate(get_severity, hour_soc_solar) == [
        "amber",
        "green",
        "amber",
        "green",
        "red",
    ]


def test_flow_at_idle_threshold_has_speed_but_no_direction(evaluate):
    assert evaluate(grading.grid_state, [-16, -15, 15, 16]) == [
        "exporting",
        "idle",
        "idle",
        "importing",
    ]
    assert evaluate(grading.flow_speed, [14, -15, 600, -2500]) == [
        "idle",
        "slow",
        "medium",
        "fast",
    ]


def test_json_body_that_closes_wrapper_array_parses_as_null(spark):
    bodies_df = spark.createDataFrame(
        [('{"data":{}},"end of body"] junk',)], "body string"
    )
    assert (
        loose_json.parse_json_objects(bodies_df, {"document": F.col("body")})
        .first()
        .document
        is None
    )
