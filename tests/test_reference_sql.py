"""Every job with reference SQL returns exactly what the SQL states.

The SQL is an independent statement of each job's result, run by DuckDB
over the same raw extracts. Reports with a defined order must also match
row by row.
"""

from __future__ import annotations

import duckdb
import pytest

from martkit.plans import jobs, oracle
from martkit.sources.schemas import RAW

ORDERED = {
    "available_catalog", "customer_spend", "monthly_revenue", "rental_utilization", "category_sales",
    "sales_rollup", "rental_seasonality", "breed_revenue", "breed_revenue_corrected", "customer_ltv",
    "customer_ltv_corrected", "category_share", "revenue_running_total", "distinct_buyers_rollup",
}


@pytest.fixture(scope="module")
def con(sample_dir):
    c = duckdb.connect()
    oracle.register_views(c, sample_dir, list(RAW))
    return c


def _norm(row) -> tuple:
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", oracle.names())
def test_job_matches_reference_sql(spark, sample_dir, con, name):
    got = [_norm(r) for r in getattr(jobs, name)(spark, sample_dir).collect()]
    expected = [_norm(r) for r in con.sql(oracle.reference_sql(name)).fetchall()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    if name in ORDERED:
        assert got == expected
