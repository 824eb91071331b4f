"""The star schema and phone matches against plain loops over the same rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallystack.operators import history, phone_matches
from tallystack.plans import jobs, warehouse
from tallystack.plans.inputs import Inputs
from tallystack.plans.store import RunStore


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def slips(a: str, b: str) -> int | None:
    """0 for equal texts, 1 for one changed, missing or added character, else None."""
    if a == b:
        return 0
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    short, long = sorted([a, b], key=len)
    return 1 if any(long[:i] + long[i + 1 :] == short for i in range(len(long))) else None


def plain_form(phone: str) -> str:
    if len(phone) == 11 and phone[0] == "0":
        return phone[1:]
    return phone[2:] if len(phone) == 12 and phone[:2] == "91" else phone


def test_phone_matches_equal_all_comparisons(spark):
    # Made-up phones of few different digits, so that many are alike.
    rng = random.Random(3)
    phones = lambda n, low: ["".join(rng.choices("0912", k=rng.randint(low, 12))) for _ in range(n)]
    base = phones(60, 1) + phones(60, 9)
    held = {*base, "9876543210", "5", ""}
    used = [p[:i] + rng.choice(["", "1", "00"]) + p[i + 1 :] for p in base for i in [rng.randrange(len(p))]]
    used += ["0" + p for p in base] + ["91" + p for p in base] + ["919876543210", "09876543211", "7", "", "9876543210"]
    used += used[:40]
    lines = spark.createDataFrame([(p, 2) for p in used], "mobile_number string, n int").withColumn("total_amount", F.col("n").cast("decimal(18,4)"))
    customers = spark.createDataFrame([(p,) for p in [*held, *held]], "mobile_number string")
    counts = Counter(used)
    want = {
        (order, customer, errors, counts[order], 2 * counts[order])
        for order in counts if order and order not in held
        for customer in held if customer
        for errors in [slips(plain_form(order), plain_form(customer))] if errors is not None
    }
    got = [tuple(r) for r in phone_matches.unmatched_phone_matches(lines, customers).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {r[2] for r in got} == {0, 1}


def test_phone_matches_of_the_tables(spark, folder):
    i = Inputs(spark, folder)
    held = {r[0] for r in i.clean_customers.select("mobile_number").distinct().collect()} - {""}
    lost = {r[0] for r in i.clean_orders.select("mobile_number").distinct().collect()} - held - {""}
    want = {(a, b, n) for a in lost for b in held for n in [slips(plain_form(a), plain_form(b))] if n is not None} if len(lost) * len(held) < 10**6 else None
    got = {tuple(r)[:3] for r in jobs.unmatched_phone_matches(spark, folder).collect()}
    assert want is None or got == want
    assert {a for a, _, _ in got} <= lost


def test_each_row_belongs_to_the_version_valid_then(spark, folder):
    raw = Inputs(spark, folder).raw_customers
    versions = {(r["customer_id"], r["version"]): r for r in history.customer_versions(raw).collect()}
    rows = history.row_versions(raw).collect()
    for r in rows:
        version = versions[r["customer_id"], r["version"]]
        assert version["mobile_number"] == r["mobile_number"]
        assert version["valid_from"] <= r["source_file"] and (version["valid_to"] is None or r["source_file"] <= version["valid_to"])
    assert {(r["customer_id"], r["version"]) for r in rows} == set(versions)


def test_star_lines_point_to_the_customer_known_then(spark, folder, scratch_dir):
    i = Inputs(spark, folder)
    got = jobs.warehouse_star_build(spark, folder, root=scratch_dir, run_id="star").collect()
    by_phone = defaultdict(list)
    for r in history.row_versions(i.raw_customers).collect():
        by_phone[r["mobile_number"]].append((r["file_modified_at"], r["source_file"], r["line_number"], r["customer_id"], r["version"]))
    for phone in by_phone:
        by_phone[phone].sort()

    def holder(line):
        rows = by_phone.get(line["mobile_number"], []) if line["mobile_number"] else []
        known = [r for r in rows if r[0] <= line["order_date_time"]]
        return (known[-1] if known else rows[0])[3:] if rows else (None, None)

    lines = i.clean_orders.collect()
    want = Counter((r["source_file"], r["record_index"], r["order_id"], r["order_date_time"].date(), r["sku_id"], *holder(r), r["sku_count"], r["total_amount"]) for r in lines)
    assert Counter(tuple(r) for r in got) == want
    store = RunStore(spark, scratch_dir, "star")
    days = store.read(warehouse.LAYER, "calendar")
    dates = {r["order_date"] for r in got}
    assert days.count() == ((max(dates) - min(dates)).days + 1 if dates else 0)
    products = store.read(warehouse.LAYER, "products")
    assert {r[0] for r in products.collect()} == {r["sku_id"] for r in got} - {None}


def test_missing_and_repeated_keys_are_counted(spark):
    facts = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "sku_id string")
    products = spark.createDataFrame([("a",), ("b",), ("b",)], "sku_id string")
    assert warehouse.broken_keys(facts, products, {"sku_id": "sku_id"}) == 2
