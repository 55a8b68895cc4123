"""Every named query against its expected-result SQL over the landed tables."""

import os

import pytest

from compare import diff, duckdb_over
from pegwatch.plans import queries as Q
from pegwatch.plans.oracle import oracle_queries

SQL = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, base, name):
    con = duckdb_over(base)
    df = getattr(Q, name)(spark, base)
    assert diff(df, con, SQL[name]) is None
