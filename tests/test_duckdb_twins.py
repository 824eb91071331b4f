"""Each query against its DuckDB twin, over the shipped tables."""

from __future__ import annotations

import pytest
from twins import diff, duckdb_rows, same_rows

from tallystack.operators import duckdb_twins as T
from tallystack.plans import jobs

TWINNED = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(T)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)

# A fast subset for the smallest tables; the dirtiest tables get every query.
QUICK = ["clean_customers", "clean_orders", "monthly_trends", "regional_revenue", "repeat_customers",
         "top_customers_30d", "customer_segmentation", "validation_summary"]


def check(spark, data_dir, name):
    got = getattr(jobs, name)(spark, data_dir).collect()
    _, expected = duckdb_rows(data_dir, getattr(T, name.upper() + "_SQL"))
    assert same_rows(got, expected), diff(got, expected)


@pytest.mark.parametrize("name", TWINNED)
def test_odd_tables(spark, odd, name):
    check(spark, odd, name)


@pytest.mark.parametrize("name", QUICK)
def test_smallest_tables(spark, sf001, name):
    check(spark, sf001, name)


def test_sorted_kpis_come_sorted(spark, sf001):
    months = [r["month"] for r in jobs.monthly_trends(spark, sf001).collect()]
    assert months == sorted(months)
    revenue = [r["regional_revenue"] for r in jobs.regional_revenue(spark, sf001).collect()]
    assert revenue == sorted(revenue, reverse=True)
    spend = [r["recent_spend"] for r in jobs.top_customers_30d(spark, sf001).collect()]
    assert spend == sorted(spend, reverse=True)
