"""Tests for physical plan properties that only matter at scale, and for behaviour on empty input."""

import re
from datetime import timedelta

import pytest

from sunledger.catalog import QUERIES
from sunledger.plans.health.battery import battery_sessions
from sunledger.plans.health.sensors import frozen_readings
from sunledger.plans.ingest.cloud_payloads import payload_field_drift
from sunledger.settings import Settings
from sunledger.sources import schemas
from sunledger.sources.fleet import read_table
from sunledger.sources.store import Store
from tests.support import make_df, reading, site, utc, write_tables

WRITE_QUERIES = {"dashboard_export"}
REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[-2] in ("dashboard", "energy", "health")
    and name not in WRITE_QUERIES
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("nothing"), **dict.fromkeys(schemas.SCHEMAS_BY_NAME, [])
    )


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    spark, fleet, plan_of, side_by_side, name
):
    report_df = side_by_side(lambda query: QUERIES[query](spark, fleet))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(report_df)
    )


def test_chart_prunes_columns_and_pushes_down_time_filter(spark, fleet, plan_of):
    plan = plan_of(QUERIES["battery_chart"](spark, fleet))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(time", plan)
    (columns,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", columns) == [
        "time",
        "site_name",
        "inverter_name",
        "battery_power",
        "battery_soc",
    ]


def test_report_on_store_prunes_date_partitions(spark, tmp_path, plan_of):
    store = Store(spark, tmp_path)
    store.sites.append(make_df(spark, [site()], schemas.SITES))
    store.readings.append(
        make_df(
            spark,
            [reading(utc("2025-03-01") + timedelta(n)) for n in range(9)],
            schemas.READINGS,
        )
    )
    report_df = QUERIES["live_flow"](spark, store.root)
    plan = plan_of(report_df)
    assert re.search(r"PartitionFilters: .*stored_day#\d+ >= 2025-03-08", plan)
    assert set(re.findall("stored_day=(.*?)/", str(report_df.inputFiles()))) == {
        "2025-03-08",
        "2025-03-09",
    }


def test_site_pattern_is_pushed_down_as_literal_names(spark, sample, plan_of):
    plan = plan_of(
        QUERIES["battery_chart"](spark, sample, Settings(sites="qUILL%works"))
    )
    assert re.search(
        r"PushedFilters: .*(EqualTo|In)\(site_name, ?\[?Quillfield Works", plan
    )


def test_site_overview_scans_readings_twice_and_registry_once(spark, fleet, plan_of):
    plan = plan_of(QUERIES["site_overview"](spark, fleet))
    assert (plan.count("/solar_readings.parquet]"), plan.count("/sites.parquet]")) == (
        2,
        1,
    )


@pytest.mark.parametrize("report", [frozen_readings, battery_sessions])
@pytest.mark.parametrize("size", [5_000_000, 20_000_000])
def test_sessionisation_partition_count_scales_with_input_size(
    spark, plan_of, report, size
):
    measures = [
        "battery_voltage",
        "battery_power",
        "battery_soc",
        "grid_voltage",
        "load_power",
    ]
    readings_df = spark.range(size).selectExpr(
        "timestamp_seconds(id) AS time",
        "string(id % 1000) AS site_name",
        "string(id % 3) AS inverter_name",
        *(f"id % 50 + 1 AS {name}" for name in measures),
    )
    partition_counts = [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*, (\d+)\)", plan_of(report(readings_df))
        )
    ]
    assert size / min(partition_counts) <= 250_000
    assert len(partition_counts) == 2


def test_field_drift_does_not_shuffle_raw_responses(spark, fleet, plan_of):
    plan = plan_of(payload_field_drift(read_table(spark, fleet, "cloud_polls")))
    assert not re.search(r"Exchange\nInput .*(responses?|body)#", plan)


@pytest.mark.parametrize(
    ("name", "documents"),
    [("cloud_normalise", 5), ("cloud_history_temperatures", 3), ("weather_decode", 1)],
)
def test_each_json_document_is_parsed_once(spark, fleet, plan_of, name, documents):
    assert plan_of(QUERIES[name](spark, fleet)).count("parseJson") == documents


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_empty_result(spark, nothing, side_by_side, name):
    assert side_by_side(lambda query: QUERIES[query](spark, nothing).collect()) == []
