"""Each standard run equals its reference SQL, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from gantry.plans import standard
from gantry.plans.reference_sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same(getattr(standard, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_odd_rows(spark, odd, name):
    assert_same(getattr(standard, name)(spark, odd), odd, SQL[name])
