"""A small sample of five customers and three orders (seven lines), end to end.

The expected values are worked out by hand from the rules.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallystack.operators import clean, enrich, kpis, metrics, quality, reports, sql_kpis

# Customers and orders made up for the test.
CUSTOMERS = [
    ("K-1", "Lena Vogt", "5550000001", "West"),
    ("K-2", "Omar Diaz", "5550000002", "North"),
    ("K-3", "Ines Roy", "5550000003", "South"),
    ("K-4", "Paul Kim", "5550000004", "East"),
    ("K-5", "Mia Holm", "5550000005", "Harbour"),
]
ORDERS = [
    ("A1", "5550000001", "2025-10-06T08:05:00", "6000", [("P1", 2), ("P2", 1)]),
    ("A2", "5550000001", "2025-11-03T13:30:00", "7000", [("P1", 1), ("P3", 2)]),
    ("A3", "5550000002", "2025-09-12T19:00:00", "9000", [("P2", 4), ("P3", 1), ("P4", 1)]),
]
AS_OF = "2025-11-07 00:00:00"


@pytest.fixture(scope="module")
def sample(spark):
    cust = spark.createDataFrame(
        [(*c, "customers.csv", i + 1) for i, c in enumerate(CUSTOMERS)],
        "customer_id string, customer_name string, mobile_number string, region string, source_file string, line_number long",
    )
    lines = []
    for oid, phone, ts, total, skus in ORDERS:
        for sku, n in skus:
            lines.append((oid, phone, ts, sku, str(n), total, "orders.xml", len(lines)))
    orders = spark.createDataFrame(
        lines,
        "order_id string, mobile_number string, order_date_time string, sku_id string, sku_count string, "
        "total_amount string, source_file string, record_index long",
    )
    cc = clean.clean_customers(cust)
    co = clean.clean_orders(orders, AS_OF)
    sc = enrich.enrich_customers(cc)
    so = enrich.enrich_orders(co, sc)
    return {"raw_c": cust, "raw_o": orders, "cc": cc, "co": co, "sc": sc, "so": so}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_keeps_everything(sample):
    stats = {r["dataset"]: r for r in clean.cleaning_stats(sample["raw_c"], sample["raw_o"], AS_OF).collect()}
    assert (stats["customers"]["initial_records"], stats["customers"]["final_records"]) == (5, 5)
    assert (stats["orders"]["initial_records"], stats["orders"]["final_records"]) == (7, 7)
    mia = sample["sc"].where("customer_id = 'K-5'").first()
    assert (mia["region"], mia["region_group"]) == ("Unknown", "Other")


def test_kpis_by_hand(sample):
    so, cc = sample["so"], sample["cc"]
    assert rows(kpis.repeat_customers(so, cc)) == [("Lena Vogt", 2)]
    assert rows(kpis.monthly_trends(so)) == [
        ("2025-09", 1, Decimal("27000.0000")),
        ("2025-10", 1, Decimal("12000.0000")),
        ("2025-11", 1, Decimal("14000.0000")),
    ]
    assert rows(kpis.regional_revenue(so)) == [("North", Decimal("27000.0000")), ("West", Decimal("26000.0000"))]
    assert rows(kpis.top_customers_30d(so, cc)) == [("Lena Vogt", Decimal("26000.0000"))]
    k = kpis.all_kpis(so, cc)
    summary = reports.executive_summary(k["monthly_trends"], k["repeat_customers"], k["regional_revenue"]).first()
    assert (summary["total_revenue"], summary["total_orders"], summary["repeat_customers"], summary["regions_covered"]) == (
        Decimal("53000.0000"), 3, 1, 2)


def test_report_lines_text(sample):
    so, cc = sample["so"], sample["cc"]
    k = kpis.all_kpis(so, cc)
    summary = reports.executive_summary(k["monthly_trends"], k["repeat_customers"], k["regional_revenue"])
    text = [r["line"] for r in reports.ordered_report(reports.report_lines(summary, k)).collect()]
    assert "₹53,000 revenue" in text
    assert "2 orders  Lena Vogt" in text
    assert text.index("2025-09  ₹27,000  1 orders") < text.index("2025-11  ₹14,000  1 orders")
    assert text.index("₹27,000  North") < text.index("₹26,000  West")
    assert "₹26,000  Lena Vogt" in text


def test_calendar_and_labels(sample):
    got = {
        r["order_id"]: (r["order_day_of_week"], r["order_week"], r["time_of_day"], r["order_size_category"])
        for r in sample["so"].collect()
    }
    assert got["A1"] == ("Monday", 41, "Morning", "VIP")
    assert got["A2"] == ("Monday", 45, "Afternoon", "VIP")
    assert got["A3"] == ("Friday", 37, "Evening", "VIP")


def test_validation_all_pass(sample):
    checks = quality.validate_customers(sample["cc"]).unionByName(quality.validate_orders(sample["co"], AS_OF))
    summary = {r["dataset"]: r for r in quality.validation_summary(checks).collect()}
    assert (summary["customers"]["status"], summary["customers"]["checks_passed"], summary["customers"]["total_checks"]) == (
        "PASS", 7, 7)
    assert (summary["orders"]["status"], summary["orders"]["checks_passed"], summary["orders"]["total_checks"]) == (
        "PASS", 8, 8)


def test_lifetime_and_segments(sample):
    life = {r["mobile_number"]: r for r in metrics.customer_lifetime(sample["so"]).collect()}
    a, n = life["5550000001"], life["5550000002"]
    assert (a["total_spent"], a["avg_order_value"], a["order_count"], a["customer_lifetime_days"]) == (
        Decimal("26000.0000"), 6500.0, 4, 28)
    assert (n["total_spent"], n["avg_order_value"], n["order_count"], n["customer_lifetime_days"]) == (
        Decimal("27000.0000"), 9000.0, 3, 0)
    seg = {r["mobile_number"]: r["segment"] for r in metrics.customer_segmentation(
        metrics.customer_lifetime(sample["so"]), sample["cc"]).collect()}
    assert seg == {"5550000002": "VIP", "5550000001": "New"}


def test_products_and_seasons(sample):
    so = sample["so"]
    prods = metrics.product_analysis(so).collect()
    assert len(prods) == 4
    top = prods[0]
    assert (top["sku_id"], top["orders_count"], top["total_units_sold"], top["total_revenue"], top["avg_revenue_per_unit"]) == (
        "P3", 2, Decimal("3.0000"), Decimal("16000.0000"), 16000 / 3)
    assert rows(metrics.seasonal_month(so)) == [
        (9, 3, Decimal("27000.0000")), (10, 2, Decimal("12000.0000")), (11, 2, Decimal("14000.0000"))]
    assert rows(metrics.seasonal_weekday(so)) == [
        ("Friday", 3, Decimal("27000.0000")), ("Monday", 4, Decimal("26000.0000"))]
    assert rows(metrics.seasonal_hour(so)) == [
        (8, 2, Decimal("12000.0000")), (13, 2, Decimal("14000.0000")), (19, 3, Decimal("27000.0000"))]


def test_order_grain_revenue(sample):
    total = sum(r["total_revenue"] for r in kpis.revenue_order_grain(sample["co"]).collect())
    assert total == Decimal("22000.0000")


def test_sql_kpis_equal_frame_kpis_on_sample(spark, sample):
    tables = {"silver_customers": sample["sc"], "silver_orders": sample["so"]}
    got = sql_kpis.sql_kpis(spark, AS_OF, tables)
    assert rows(got["sql_repeat_customers"]) == [("Lena Vogt", 2)]
    assert rows(got["sql_regional_revenue"]) == [("North", Decimal("27000.0000")), ("West", Decimal("26000.0000"))]
    assert rows(got["sql_top_customers_30d"]) == [("Lena Vogt", Decimal("14000.0000"))]
    late = sql_kpis.sql_kpis(spark, "2025-12-04 00:00:00", tables)
    assert rows(late["sql_top_customers_30d"]) == []
