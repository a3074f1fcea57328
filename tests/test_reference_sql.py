"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from basinlens.plans import jobs
from basinlens.plans.reference_sql import reference_sql
from tests.compare import diff, duckdb_rows

NAMES = sorted(reference_sql())
ODD = ["build_wells", "build_facilities", "build_operators", "build_facility_emissions",
       "geocode_facilities", "cumulative_revenue", "shut_in_wells",
       "operator_daily_oil_rate", "well_monthly_components"]


def _check(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    cols, expected = duckdb_rows(root, reference_sql()[name])
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert diff(got, expected) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
