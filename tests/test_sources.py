"""Tests for input readers and the transactional guarantees of stored tables."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from types import SimpleNamespace

import pytest

from sunledger.session import get_shared_folder
from sunledger.sources import jdbc, lookups, schemas
from sunledger.sources.fleet import read_table
from sunledger.sources.site_filter import filter_by_site_pattern
from sunledger.sources.table import Batch, ConcurrentRewriteError, Table, load_table
from tests.support import (
    assert_same_rows,
    failing_publish,
    make_df,
    read_rows,
    collect_sorted_values,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "things", partition_by="part")


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, [{"n": n, "part": part} for part, n in pairs], "n int, part string"
    )


def content(table):
    return collect_sorted_values(table.read(), "part", "n")


def test_partition_overwrite_does_not_affect_other_partitions_or_open_readers(
    table, rows
):
    table.append(rows(("a", 1), ("b", 2), (None, 3)))
    snapshot_df = table.read()
    folders = table.version().folders_of(["b", None])
    table.replace(rows(("a", 4)), ["a"])
    assert content(table) == [(None, 3), ("a", 4), ("b", 2)]
    assert collect_sorted_values(snapshot_df, "n") == [1, 2, 3]
    assert table.version().folders_of(["b", None]) == folders
    assert [path.rpartition("/")[2] for path in table.retired_paths()] == [
        "part=a",
        "0000000001.json",
    ]


def test_table_remains_usable_after_retired_paths_are_removed(
    spark, table, rows, tmp_path
):
    for n in range(3):
        table.replace(rows(("a", n)))
    retired_paths = set(table.retired_paths())

    def ignore_retired(folder, names):
        return [name for name in names if f"{folder}/{name}" in retired_paths]

    vacuumed_table = load_table(
        spark, shutil.copytree(table.path, tmp_path / "expired", ignore=ignore_retired)
    )
    vacuumed_table.append(rows(("b", 3)))
    assert (vacuumed_table.version().number, content(vacuumed_table)) == (
        4,
        [("a", 2), ("b", 3)],
    )


def test_uncommitted_write_is_not_visible(table, rows):
    table.append(rows(("a", 1)))
    with failing_publish("things"):
        table.replace(rows(("a", 2)))
    assert content(table) == [("a", 1)]


def test_batch_append_is_idempotent_per_writer(table, rows):
    for batch in (
        Batch("one", 0),
        Batch("one", 0),
        Batch("two", 0),
        Batch("one", 1),
        Batch("one", 0),
    ):
        table.append(rows((batch.writer, batch.number)), batch)
    assert content(table) == [("one", 0), ("one", 1), ("two", 0)]


def test_upsert_replaces_rows_by_key(table, rows):
    table.upsert(rows(("a", 1), ("b", 2)), ["part"])
    table.upsert(rows(("b", 3), ("c", 4)), ["part"])
    assert content(table) == [("a", 1), ("b", 3), ("c", 4)]


def test_concurrent_appends_all_commit_and_compact_to_one_folder(spark, table, rows):
    def append(n):
        Table(spark, table.path, partition_by="part").append(rows(("a", n)))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(11)))
    assert table.version().number == 11
    table.compact()
    assert len(table.live_folders()) == 1
    assert collect_sorted_values(table.read(), "n") == list(range(11))


def test_rewrite_preserves_concurrent_appends_and_rejects_conflicting_rewrite(
    table, rows
):
    table.append(rows(("a", 1)))
    base_version = table.version()
    table.append(rows(("a", 2)))
    table.replace(rows(("a", 10)), based_on=base_version)
    with pytest.raises(ConcurrentRewriteError):
        table.replace(rows(("a", 100)), based_on=base_version)
    assert collect_sorted_values(table.read(), "n") == [2, 10]


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("a", 2)).selectExpr("*", "'new' AS note"))
    with pytest.raises(schemas.SchemaMismatchError, match="n is int"):
        table.append(rows(("a", 3)).selectExpr("string(n) AS n", "part"))
    assert collect_sorted_values(table.read(), "n", "note") == [(1, None), (2, "new")]


def test_strict_read_reports_missing_and_mistyped_columns(spark, fleet, tmp_path):
    old_schema_df = read_table(spark, fleet, "solar_readings").drop("ct_power")
    old_schema_df.write.parquet(f"{tmp_path}/older/solar_readings")
    old_schema_df.withColumn(
        "dc_temp", old_schema_df.dc_temp.cast("double")
    ).write.parquet(f"{tmp_path}/other/solar_readings")
    assert set(
        collect_sorted_values(
            read_table(spark, f"{tmp_path}/older", "solar_readings"), "ct_power"
        )
    ) == {None}
    with pytest.raises(
        schemas.SchemaMismatchError, match="dc_temp is double.*ct_power is missing"
    ):
        read_table(spark, f"{tmp_path}/other", "solar_readings", strict=True)


def test_missing_register_map_falls_back_to_built_in(spark, sample, tmp_path):
    assert_same_rows(
        read_table(spark, str(tmp_path), "register_map"),
        read_rows(sample, "register_map"),
    )


def test_input_folder_can_override_weather_code_descriptions(spark, sample, tmp_path):
    built_in_df, custom_df = (
        read_table(spark, str(folder), "weather_codes") for folder in (tmp_path, sample)
    )
    assert collect_sorted_values(built_in_df, "weather_code") == collect_sorted_values(
        custom_df, "weather_code"
    )
    assert_same_rows(custom_df, read_rows(sample, "weather_codes"))


def test_short_weather_descriptions_differ_only_for_hail(spark):
    diff_df = lookups.weather_codes(spark, short=True).exceptAll(
        lookups.weather_codes(spark)
    )
    assert collect_sorted_values(diff_df, "weather_code") == [96, 99]


def test_registry_round_trips_through_jdbc_format(spark, fleet):
    sites_df = read_table(spark, fleet, "sites")
    jdbc_df = jdbc.to_database(sites_df, schemas.SITES).selectExpr(
        "*", "'left behind' AS notes"
    )
    assert dict(jdbc_df.dtypes)["inverters"] == "string"
    assert_same_rows(jdbc.from_database(jdbc_df, schemas.SITES), sites_df)


def test_database_rows_need_only_required_columns(spark):
    jdbc_df = spark.sql(
        "SELECT timestamp_seconds(0) AS TIME, 'Home' AS SITE_NAME, 21.25D AS TEMP_C"
    )
    assert collect_sorted_values(
        jdbc.from_database(jdbc_df, schemas.WEATHER), "temp_c", "is_day"
    ) == [(Decimal("21.3"), None)]
    with pytest.raises(schemas.SchemaMismatchError, match="site_name"):
        jdbc.from_database(jdbc_df.drop("SITE_NAME"), schemas.WEATHER)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_small_folders_are_merged_by_generation(table, rows):
    for n in range(7):
        table.append(rows(("a", n)))
        table.merge_small(fan_in=2)
    assert [folder[len("write=")] for folder in table.version().folders] == [
        "w",
        "x",
        "y",
    ]
    assert collect_sorted_values(table.read(), "n") == list(range(7))


def test_reloaded_table_is_compacted_in_stored_sort_order(spark, rows, tmp_path):
    table = Table(spark, tmp_path / "sorted", partition_by="part", sort_by=["n"])
    for numbers in ((5, 1), (4, 2), (3, 0)):
        table.append(rows(*(("a", n) for n in numbers)))
    load_table(spark, table.path).compact()
    assert [row.n for row in table.read().collect()] == list(range(6))


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("KILN", ["Kiln", "kiln", "\N{KELVIN SIGN}iln"]),
        ("%É", ["Café"]),
        ("a_b", ["a b", "a_b"]),
        ("\\a\\_b", ["a_b"]),
        ("kiln\\", []),
        ("", []),
    ],
)
def test_filter_by_site_pattern(spark, pattern, expected):
    names = ["Kiln", "kiln", "\N{KELVIN SIGN}iln", "Kiln ", "Café", "a_b", "a b", None]
    sites_df = spark.createDataFrame([(name,) for name in names], "site_name string")
    assert (
        collect_sorted_values(filter_by_site_pattern(sites_df, pattern), "site_name")
        == expected
    )
