"""Tests that every query with a SQL spec returns the same result as that spec."""

import pytest

from sunledger.catalog import QUERIES
from sunledger.sql_specs import has_spec, load_sql_spec
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", list(filter(has_spec, QUERIES)))
def test_query_matches_sql_spec(spark, fleet, fleet_db, side_by_side, name):
    result = side_by_side(
        lambda query_name: QUERIES[query_name](spark, fleet).toArrow()
    )
    assert result.num_rows > 0
    assert_matches_sql(result, fleet_db, load_sql_spec(name))


def test_advice_matches_sql_spec_with_one_message_per_case(spark, fleet, fleet_db):
    advice = QUERIES["power_advice"](spark, fleet).toArrow()
    assert_matches_sql(
        advice.drop_columns("message"), fleet_db, load_sql_spec("advice_severity")
    )
    cases = {
        (row["period"], row["severity"], row["message"]) for row in advice.to_pylist()
    }
    assert len(cases) == len({message for *_, message in cases}) == 9


def test_assert_matches_sql_detects_value_mismatch(spark, fleet, fleet_db):
    off_by_one_sql = f"SELECT * REPLACE (position + (position = 2)::INT AS position) FROM ({load_sql_spec('site_list')})"
    with pytest.raises(AssertionError):
        assert_matches_sql(QUERIES["site_list"](spark, fleet), fleet_db, off_by_one_sql)
