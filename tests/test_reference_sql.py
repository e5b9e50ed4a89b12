"""Spark operators against the DuckDB reference SQL over the stored tables."""

import os

import pytest

from finpanel.operators.reference_sql import available, reference_sql
from finpanel.plans import catalog
from tests.conftest import assert_same_rows, data_root, duck_for

KEYS = {
    "statements_to_leaderboard": ["rank"],
}


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, tables_dir, name):
    expected = duck_for(tables_dir).execute(reference_sql(name)).fetchdf()
    got = catalog.JOBS[name](spark, tables_dir)
    assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-9, key=KEYS.get(name))


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The same on the small copy of the tables with nulls, repeated rows and keys."""
    odd = os.path.join(data_root(), "odd")
    expected = duck_for(odd).execute(reference_sql(name)).fetchdf()
    got = catalog.JOBS[name](spark, odd)
    assert_same_rows(got, expected, rel=1e-9, abs_tol=1e-9, key=KEYS.get(name))
