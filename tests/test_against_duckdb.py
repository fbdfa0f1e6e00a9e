"""Every job with an exact definition equals DuckDB's independent computation."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows
from tripmart.plans import jobs
from tripmart.plans.oracle import oracle_queries

STATEMENTS = oracle_queries()


def _check(spark, tables_dir: str, name: str) -> None:
    df = getattr(jobs, name)(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(tables_dir, STATEMENTS[name])
    assert df.columns == cols
    problem = diff(rows, expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_sf001(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)


# Reports with a stated row order: the column whose sequence the order fixes.
ORDERED = {
    "demand_by_hour": "pickup_hour",
    "daily_demand": "pickup_date",
    "hour_demand_rank": "demand_rank",
    "rejection_breakdown": "records",
    "borough_rollup": "trips",
    "top_zones_by_volume": "trip_count",
    "top_zones_by_revenue": "total_revenue",
    "payment_summary": "trip_count",
    "weekday_weekend_demand": "day_type",
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_row_order(spark, small_dir, name):
    """Reports with a stated order come back in that order."""
    df = getattr(jobs, name)(spark, small_dir)
    column = ORDERED[name]
    got = [r[column] for r in df.collect()]
    cols, expected = duckdb_rows(small_dir, STATEMENTS[name])
    assert got == [r[cols.index(column)] for r in expected]
