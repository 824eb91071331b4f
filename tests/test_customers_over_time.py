"""Versions, people, cohorts and arrival lags against plain loops over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timezone
from decimal import Decimal

import pytest
from helpers import customers

from tallystack.operators import clean, history, identity
from tallystack.plans import jobs
from tallystack.plans.inputs import Inputs

SIZES = ["sf001", "odd"]


@pytest.fixture(params=SIZES)
def folder(request):
    return request.getfixturevalue(request.param)


def plain_versions(rows):
    found, last = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: (r["source_file"], r["line_number"])):
        values = (r["customer_name"], r["mobile_number"], r["region"])
        if last.get(r["customer_id"], ()) != values:
            found[r["customer_id"]].append((*values, r["source_file"]))
        last[r["customer_id"]] = values
    return {
        (key, i): (*version, versions[i][3] if i < len(versions) else None)
        for key, versions in found.items()
        for i, version in enumerate(versions, 1)
    }


def test_versions_equal_a_plain_loop(spark, folder):
    raw = Inputs(spark, folder).raw_customers
    got = jobs.customer_scd_history(spark, folder).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == plain_versions(clean.cleaned_customer_rows(raw).collect())
    assert len(got) == len({(r[0], r[1]) for r in got})
    first = {tuple(r[c] for c in clean.CLEAN_CUSTOMER_COLUMNS) for r in got if r["version"] == 1}
    assert first == {tuple(r) for r in clean.clean_customers(raw).collect()}


def test_a_return_to_old_values_is_a_version(spark):
    # Made-up rows: null names, two changes in one extract, and a repeated delivery.
    raw = customers(spark, [
        ("A", None, "1", "west", "f1", 1), ("A", None, "1", " WEST", "f1", 2), ("A", "x", "1", "west", "f1", 3),
        ("A", None, "1", "west", "f2", 1), ("A", None, "1", "west", "f2", 1), ("A", None, "1", "west", "f3", 9),
        ("A", None, "2", "west", "f4", 1), ("B", "b", None, "west", "f1", 7),
    ])
    got = sorted(history.customer_versions(raw).collect())
    assert [(r["version"], r["customer_name"], r["mobile_number"], r["valid_from"], r["valid_to"]) for r in got] == [
        (1, None, "1", "f1", "f1"), (2, "X", "1", "f1", "f2"), (3, None, "1", "f2", "f4"), (4, None, "2", "f4", None),
    ]
    assert history.customer_versions(raw.limit(0)).count() == 0


def test_people_equal_a_plain_count(spark, folder):
    i = Inputs(spark, folder)
    edges = identity.phone_edges(i.raw_customers).where("customer_id != ''").collect()
    person = {}
    for customer, _ in edges:
        person[customer] = customer
    moved = True
    while moved:
        least = {}
        for customer, phone in edges:
            least[phone] = min(least.get(phone, person[customer]), person[customer])
        now = dict(person)
        for customer, phone in edges:
            now[customer] = min(now[customer], least[phone])
        moved, person = now != person, now
    owner = {phone: person[customer] for customer, phone in edges}
    lines = defaultdict(list)
    for r in i.clean_orders.collect():
        if r["mobile_number"] in owner:
            lines[owner[r["mobile_number"]]].append(r)
    names = {r["customer_id"]: (r["customer_name"], r["region"]) for r in i.clean_customers.collect()}
    want = {}
    for p in set(person.values()):
        own = lines[p]
        times = [r["order_date_time"] for r in own]
        want[p] = (
            *names[p], sum(q == p for q in person.values()), sum(q == p for q in owner.values()),
            len({r["order_id"] for r in own}), sum((r["total_amount"] for r in own), Decimal(0)), min(times, default=None), max(times, default=None),
        )
    assert {r[0]: tuple(r[1:]) for r in jobs.customer_360(spark, folder).collect()} == want


def test_cohorts_equal_a_plain_count(spark, folder):
    orders, first = defaultdict(set), {}
    for r in Inputs(spark, folder).clean_orders.collect():
        phone, when = r["mobile_number"], r["order_date_time"]
        orders[phone].add(r["order_id"])
        first[phone] = min(first.get(phone, when), when)
    started = Counter(when.astimezone(timezone.utc).strftime("%Y-%m") for when in first.values())
    again = Counter(first[p].astimezone(timezone.utc).strftime("%Y-%m") for p in first if len(orders[p]) > 1)
    got = {r[0]: tuple(r[1:]) for r in jobs.repeat_rate_by_cohort(spark, folder).collect()}
    assert got == {m: (n, again[m], again[m] / n) for m, n in started.items()}


def test_arrival_lags_equal_a_plain_count(spark, folder):
    i = Inputs(spark, folder)
    lines = i.order_lines("order_date_time", "file_modified_at").selectExpr(
        "date_format(file_modified_at, 'yyyy-MM')", "unix_micros(cast(file_modified_at as timestamp))", "unix_micros(order_date_time)"
    ).collect()
    want = Counter((month, math.floor((arrived - ordered) // 86_400_000_000)) for month, arrived, ordered in lines)
    got = jobs.late_arrival_profile(spark, folder).collect()
    assert {(r[0], r[1]): r[2] for r in got} == want
    assert sum(r["lines"] for r in got) == i.clean_orders.count()
    for month in {r[0] for r in got}:
        total = done = sum(n for (m, _), n in want.items() if m == month)
        for r in sorted((r for r in got if r[0] == month), key=lambda r: -r["lag_days"]):
            assert r["share_within"] == pytest.approx(done / total)
            done -= r["lines"]
