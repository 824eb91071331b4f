"""Lifetime value and product affinity against plain counts, with purchases made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystack.operators import affinity, lifetime_value
from tallystack.plans import jobs
from tallystack.plans.inputs import Inputs
from tallystack.settings import utc_instant

LINES = "mobile_number string, order_id string, order_date_time timestamp, total_amount decimal(18,4)"
CUTOFF = "2025-06-01 00:00:00"


def ranking(scores: np.ndarray, outcomes: np.ndarray) -> float:
    """Of all pairs with different outcomes, the share in the right order; equal scores count half."""
    right = total = 0.0
    for score, outcome in zip(scores, outcomes):
        lower = outcomes < outcome
        total += lower.sum()
        right += (scores[lower] < score).sum() + 0.5 * (scores[lower] == score).sum()
    return right / total


@pytest.mark.parametrize("cutoff", [None, "2025-02-01 00:00:00", "2024-06-01 00:00:00"])
def test_predictions_rank_as_well_as_past_spend(spark, sf01, cutoff):
    got = jobs.customer_lifetime_value(spark, sf01, cutoff=cutoff).toPandas()
    start = cutoff or "2025-08-09 00:00:00"
    lines = Inputs(spark, sf01).order_lines("order_date_time", "total_amount")
    past = lines.where(F.col("order_date_time") < utc_instant(start)).groupBy("mobile_number").agg(F.sum("total_amount").cast("double").alias("spent"))
    both = got.merge(past.toPandas(), on="mobile_number")
    assert len(both) == len(got) == past.count()
    assert (got.predicted_value >= 0).all() and np.isfinite(got.predicted_value).all()
    actual = both.actual_value.astype(float).to_numpy()
    assert ranking(both.predicted_value.to_numpy(), actual) >= ranking(both.spent.to_numpy(), actual) - 0.02


def purchases(seed: int, phones: int):
    """Order lines, and per phone what its pace and order size make likely for 90 days."""
    rng = random.Random(seed)
    rows, likely = [], {}
    for phone in range(phones):
        pace, size = rng.choice([5, 20, 80]), rng.choice([10, 1000])
        likely[str(phone)] = 90 / pace * 2 * size
        day = rng.uniform(0, pace)
        while day < 700:
            when = datetime(2024, 1, 1) + timedelta(days=day)
            rows += [(str(phone), f"O{len(rows)}", when, size + rng.randint(0, 5))] * rng.randint(1, 3)
            day += rng.expovariate(1 / pace)
    return rows, likely


def frame(spark, rows):
    return spark.createDataFrame([(phone, order, when, Decimal(amount)) for phone, order, when, amount in rows], LINES)


def test_values_follow_pace_and_order_size(spark):
    rows, likely = purchases(1, 300)
    got = {r[0]: r for r in lifetime_value.lifetime_value(frame(spark, rows), utc_instant(CUTOFF)).collect()}
    cutoff, end = datetime(2025, 6, 1), datetime(2025, 8, 30)
    want = Counter()
    for phone, _, when, amount in rows:
        want[phone] += amount if cutoff <= when <= end else 0
    assert {p: float(r["actual_value"]) for p, r in got.items()} == {p: float(want[p]) for p in got}
    predicted, actual = sum(r["predicted_value"] for r in got.values()), sum(want[p] for p in got)
    assert predicted == pytest.approx(actual, rel=0.15)
    scores, outcomes = np.array([r["predicted_value"] for r in got.values()]), np.array([want[p] for p in got])
    assert ranking(scores, outcomes) > ranking(np.array([likely[p] for p in got]), outcomes) - 0.02


def test_later_lines_change_no_prediction(spark):
    rows, _ = purchases(2, 120)
    whole = lifetime_value.lifetime_value(frame(spark, rows), utc_instant(CUTOFF)).collect()
    past = lifetime_value.lifetime_value(frame(spark, [r for r in rows if r[2] < datetime(2025, 6, 1)]), utc_instant(CUTOFF)).collect()
    assert {r[0]: pytest.approx(r[1]) for r in whole} == {r[0]: r[1] for r in past}
    assert all(r["actual_value"] == 0 for r in past)


def test_few_or_no_phones(spark):
    one = [("", "O1", datetime(2025, 5, 2), 7), ("x", "O2", datetime(2025, 7, 1), 7)]
    got = lifetime_value.lifetime_value(frame(spark, one), utc_instant(CUTOFF)).collect()
    assert [tuple(map(float, r[1:])) for r in got] == [(7.0, 0.0)]
    assert lifetime_value.lifetime_value(frame(spark, []), utc_instant(CUTOFF)).count() == 0


def plain_affinity(rows):
    orders: dict[str, set] = {}
    for order, sku in rows:
        if order and sku:
            orders.setdefault(order, set()).add(sku)
    pairs = Counter(p for skus in orders.values() for p in combinations(sorted(skus), 2))
    sold = Counter(s for skus in orders.values() for s in skus)
    return {(a, b): (n, pytest.approx(n * len(orders) / (sold[a] * sold[b]))) for (a, b), n in pairs.items()}


@pytest.mark.parametrize("block", [1, 7, 100])
def test_affinity_equals_a_plain_count(spark, block):
    rng = random.Random(block)
    rows = [(f"O{rng.randint(1, 60)}", f"s{rng.randint(1, 25)}") for _ in range(400)]
    rows += [("big", f"S{i}") for i in range(120)] + [("O1", None), (None, "s1"), ("", "s1"), ("O1", ""), ("O1", "S1"), ("O1", "s1")]
    got = affinity.product_affinity(spark.createDataFrame(rows + rows[:50], "order_id string, sku_id string"), block).collect()
    assert {(r["sku_a"], r["sku_b"]): (r["orders_together"], r["lift"]) for r in got} == plain_affinity(rows)
    assert len(got) == len(plain_affinity(rows))


def test_affinity_of_the_tables(spark, odd):
    rows = Inputs(spark, odd).order_lines("order_id", "sku_id").select("order_id", "sku_id").collect()
    got = jobs.product_affinity(spark, odd).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == plain_affinity(map(tuple, rows))


def test_a_large_order_is_made_by_many_groups(spark):
    big = spark.range(5000).select(F.lit("O1").alias("order_id"), F.format_string("p%05d", "id").alias("sku_id"))
    pairs = affinity._pairs(affinity.baskets(big).checkpoint(), affinity.BLOCK_PRODUCTS)
    shares = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 5000 * 4999 // 2
    assert max(shares) < 0.2 * sum(shares)
