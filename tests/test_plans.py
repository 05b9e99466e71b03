"""Tests that each plan returns the same result as its reference SQL query."""

import pytest

from headwire.plans import all_plans
from headwire.plans.sql import has_query
from tests.support import assert_matches_sql, data_dir, settings, write_tables

PLANS = all_plans()
PLANS_WITH_SQL_DEFINITION = [name for name in PLANS if has_query(name)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL_DEFINITION)
def test_matches_sql_on_recorded_data(spark, name):
    folder = data_dir("sf0.01")
    assert_matches_sql(PLANS[name](spark, folder), name, folder)


@pytest.mark.parametrize("name", PLANS_WITH_SQL_DEFINITION)
def test_matches_sql_on_edge_cases_with_hot_keys_in_non_utc_time_zone(
    spark, awkward_dir, as_if_huge, name
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_matches_sql(PLANS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", PLANS)
def test_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    assert PLANS[name](spark, write_tables(tmp_path)).collect() == []
