"""Exact quantiles, identity clusters and the forecast against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from helpers import customers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystack.functions.quantiles import exact_quantiles
from tallystack.operators import forecast, identity


@pytest.mark.parametrize("cap", [5, 200_000])
def test_exact_quantiles_match_numpy(spark, cap):
    rnd = random.Random(7)
    values = [Decimal(rnd.randint(0, 5000)) / 100 for _ in range(3000)] + [Decimal("12.34")] * 400
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,4)")
    got = exact_quantiles(df, "v", [0.2, 0.5, 0.8], cap=cap)
    want = np.quantile(np.array([float(v) for v in values]), [0.2, 0.5, 0.8])
    assert got == pytest.approx(list(want), rel=1e-12)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=40))
def test_exact_quantiles_small_inputs(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v int")
    got = exact_quantiles(df, "v", [0.0, 0.2, 0.5, 0.8, 1.0], cap=3)
    assert got == pytest.approx(list(np.quantile(np.array(xs, dtype=float), [0.0, 0.2, 0.5, 0.8, 1.0])))


def union_find_clusters(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for cid, phone in edges:
        find(cid)
        if phone in by_phone:
            a, b = find(cid), find(by_phone[phone])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_phone[phone] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_clusters_follow_chains(spark):
    raw = customers(spark, [
        ("A", "n", "111", "x"), ("B", "n", "1-1-1", "x"), ("B", "n", "222", "x"), ("C", "n", "222", "x"),
        ("D", "n", "333", "x"), ("E", "n", "n/a", "x"), (" A ", "n", "444", "x"), ("F", "n", None, "x"),
    ])
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"], r["phone_count"])
           for r in identity.phone_identity_clusters(raw).collect()}
    assert got == {"A": ("A", 3, 2), "B": ("A", 3, 2), "C": ("A", 3, 1), "D": ("D", 1, 1)}


def test_clusters_match_union_find_on_tables(spark, odd):
    from tallystack.plans import jobs

    raw = spark.read.parquet(f"{odd}/customer_rows.parquet")
    edges = [(r["customer_id"], r["phone"]) for r in identity.phone_edges(raw).collect()]
    want = union_find_clusters(edges)
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.phone_identity_clusters(spark, odd).collect()}
    assert got == want


def test_forecast_recovers_a_linear_series(spark):
    months = [f"2024-{m:02d}" for m in range(1, 13)]
    monthly = spark.createDataFrame(
        [(m, 1, Decimal(1000 + 50 * i)) for i, m in enumerate(months)], "month string, total_orders long, total_revenue decimal(28,4)"
    )
    got = forecast.monthly_revenue_forecast(monthly, horizon=2, as_of=None).collect()
    assert [r["month"] for r in got] == ["2025-01", "2025-02"]
    assert [r["forecast_revenue"] for r in got] == pytest.approx([1600.0, 1650.0])
    assert got[0]["lower"] == pytest.approx(got[0]["upper"])


def test_forecast_held_out_error_is_small_on_a_trend(spark):
    rnd = random.Random(3)
    months = [f"{2023 + i // 12}-{i % 12 + 1:02d}" for i in range(24)]
    monthly = spark.createDataFrame(
        [(m, 1, Decimal(10000 + 300 * i + rnd.randint(-200, 200))) for i, m in enumerate(months)],
        "month string, total_orders long, total_revenue decimal(28,4)",
    )
    scored = forecast.backtest(monthly, holdout=3, as_of=None).collect()
    assert len(scored) == 3
    assert max(r["abs_pct_error"] for r in scored) < 0.05


def test_forecast_ignores_an_outlier_month(spark):
    months = [f"2024-{m:02d}" for m in range(1, 13)]
    values = [1000 + 50 * i for i in range(12)]
    values[6] = 100000  # one month keyed in the wrong unit
    monthly = spark.createDataFrame(
        [(m, 1, Decimal(v)) for m, v in zip(months, values)], "month string, total_orders long, total_revenue decimal(28,4)"
    )
    robust = forecast.monthly_revenue_forecast(monthly, horizon=1, as_of=None).first()["forecast_revenue"]
    plain = forecast.monthly_revenue_forecast(monthly, horizon=1, as_of=None, clip=None).first()["forecast_revenue"]
    assert abs(robust - 1600) < 300
    assert abs(plain - 1600) > abs(robust - 1600)


def test_a_long_chain_is_one_cluster(spark):
    rows = [(f"C{i:03d}", "n", str(1000 + phone), "x") for i in range(500) for phone in (i, i + 1)]
    got = identity.phone_identity_clusters(customers(spark, rows)).collect()
    assert len(got) == 500
    assert {(r["cluster_id"], r["cluster_size"]) for r in got} == {("C000", 500)}
