"""Every query with SQL of its own returns exactly what that SQL returns, at sf0.01 and on odd rows,
whatever the SQL session's time zone."""

import pytest

from fleetlens import jobs
from fleetlens.query_sql import query_sql

from conftest import data_dir
from oracle import assert_same, duck

SQL = query_sql()


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.fixture(scope="module")
def odd_con():
    return duck(data_dir("odd"))


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_its_sql(spark, con, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert_same(df, con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_its_sql_on_odd_rows(spark, odd_con, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    assert_same(df, odd_con, SQL[name])


@pytest.fixture(scope="module")
def far_zone_con():
    c = duck(data_dir("sf0.01"))
    c.execute("SET TimeZone='Pacific/Kiritimati'")
    return c


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_sql_does_not_depend_on_the_session_zone(spark, far_zone_con, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    assert_same(df, far_zone_con, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_sql_runs(con, name):
    assert con.execute(f"SELECT count(*) FROM ({SQL[name]})").fetchone()[0] >= 0
