"""The decisions on awkward rows: duplicates, shared phones, ties, bounds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import customers, orders

from tallystack.operators import clean, enrich, kpis, metrics, quality, reports, sql_kpis

AS_OF = "2025-11-07 00:00:00"


def silver(spark, cust_rows, order_rows):
    cc = clean.clean_customers(customers(spark, cust_rows))
    co = clean.clean_orders(orders(spark, order_rows), AS_OF)
    sc = enrich.enrich_customers(cc)
    return cc, co, sc, enrich.enrich_orders(co, sc)


def test_first_row_in_file_order_wins(spark):
    raw = customers(spark, [
        (" C1 ", "later", "1111111111", "East", "customers_20250201.csv", 1),
        ("C1", "first", "2222222222", "West", "customers_20250101.csv", 7),
        ("C1", "first", "2222222222", "West", "customers_20250101.csv", 7),
        ("", "blank id", "3333333333", "North", "customers_20250101.csv", 1),
        ("C2", "no phone", None, "North", "customers_20250101.csv", 2),
        (None, "no id", "4444444444", "North", "customers_20250101.csv", 3),
    ])
    got = {r["customer_id"]: (r["customer_name"], r["mobile_number"]) for r in clean.clean_customers(raw).collect()}
    assert got == {"C1": ("First", "2222222222"), "": ("Blank Id", "3333333333")}


def test_order_rejects_and_bounds(spark):
    raw = orders(spark, [
        ("A", "1", "2025-11-07 00:00:00", "S", "1", "10"),
        ("B", "1", "2025-11-07 00:00:01", "S", "1", "10"),
        ("C", "1", "2025-10-01 00:00:00", "S", "abc", "10"),
        ("D", "1", "2025-10-01 00:00:00", "S", "1", "0"),
        ("E", "1", "2025-02-30 00:00:00", "S", "1", "10"),
        (None, "1", "2025-10-01 00:00:00", "S", "1", "10"),
        ("F", "1", "2025-10-01 00:00:00", None, "2.5", "1e3"),
        ("F", "1", "2025-10-01 00:00:00", None, "2.5", "1e3"),
    ])
    kept = clean.clean_orders(raw, AS_OF).collect()
    assert sorted(r["order_id"] for r in kept) == ["A", "F", "F"]
    assert [r["sku_id"] for r in kept if r["order_id"] == "F"] == [None, None]
    reasons = {r["record_index"]: r["reason"] for r in clean.order_line_rejects(raw, AS_OF).collect()}
    assert reasons == {1: "future", 2: "bad_count", 3: "bad_amount", 4: "bad_time", 5: "missing_key"}


def test_shared_phone_repeats_lines(spark):
    cc, co, sc, so = silver(
        spark,
        [("C1", "a", "5555555555", "West"), ("C2", "b", "5555555555", "West")],
        [("O1", "5555555555", "2025-10-01 10:00:00", "S", "1", "100")],
    )
    assert so.count() == 2
    assert kpis.regional_revenue(so).collect()[0]["regional_revenue"] == Decimal("200.0000")
    got = sql_kpis.sql_kpis(spark, AS_OF, {"silver_customers": sc, "silver_orders": so})["sql_regional_revenue"].collect()
    assert got[0]["regional_revenue"] == Decimal("400.0000")


def test_orphan_line(spark):
    cc, co, sc, so = silver(
        spark,
        [("C1", "a", "5555555555", "West")],
        [("O1", "9999999999", "2025-10-01 10:00:00", "S", "1", "100"),
         ("O2", "5555555555", "2025-10-02 10:00:00", "S", "1", "50")],
    )
    assert sum(r["total_revenue"] for r in kpis.monthly_trends(so).collect()) == Decimal("150.0000")
    assert [r["region"] for r in kpis.regional_revenue(so).collect()] == ["West"]
    top = kpis.top_customers_30d(so, cc).collect()
    assert (top[0]["customer_name"], top[0]["recent_spend"]) == (None, Decimal("100.0000"))


def test_trailing_window_boundary(spark):
    raw_c = customers(spark, [("C1", "a", "1000000001", "West")])
    raw_o = orders(spark, [("O1", "1000000001", "2025-10-31 12:00:00", "S", "1", "10"),
                           ("O2", "1000000002", "2025-10-01 12:00:00", "S", "1", "10"),
                           ("O3", "1000000003", "2025-10-01 11:59:59", "S", "1", "10")])
    cc = clean.clean_customers(raw_c)
    so = enrich.enrich_orders(clean.clean_orders(raw_o, AS_OF), enrich.enrich_customers(cc))
    phones = {r["mobile_number"] for r in kpis.top_phones(so).collect()}
    assert phones == {"1000000001", "1000000002"}


def test_top_ten_ties_go_to_smaller_phones(spark):
    raw_o = orders(spark, [(f"O{i}", f"10000000{i:02d}", "2025-10-01 10:00:00", "S", "1", "10") for i in range(11)])
    so = enrich.enrich_orders(clean.clean_orders(raw_o, AS_OF), None)
    phones = sorted(r["mobile_number"] for r in kpis.top_phones(so).collect())
    assert phones == [f"10000000{i:02d}" for i in range(10)]


def test_lifetime_counts_whole_days(spark):
    raw_o = orders(spark, [("O1", "1", "2025-10-01 23:00:00", "S", "1", "10"),
                           ("O2", "1", "2025-10-02 01:00:00", "S", "1", "10")])
    so = enrich.enrich_orders(clean.clean_orders(raw_o, AS_OF), None)
    assert metrics.customer_lifetime(so).first()["customer_lifetime_days"] == 0


def test_single_phone_is_vip(spark):
    raw_o = orders(spark, [("O1", "1", "2025-10-01 23:00:00", "S", "1", "10")])
    so = enrich.enrich_orders(clean.clean_orders(raw_o, AS_OF), None)
    seg = metrics.customer_segmentation(metrics.customer_lifetime(so), clean.clean_customers(customers(spark, [])))
    assert [r["segment"] for r in seg.collect()] == ["VIP"]


def test_labels_and_calendar(spark):
    raw_o = orders(spark, [
        ("O1", "1", "2024-12-30 00:00:00", "S", "1", "99.99"),
        ("O2", "1", "2025-01-01 06:00:00", "S", "1", "100"),
        ("O3", "1", "2025-01-01 12:00:00", "S", "1", "500"),
        ("O4", "1", "2025-01-01 18:00:00", "S", "1", "1000"),
        ("O5", "1", "2025-01-01 05:59:59", "S", "1", "1000"),
    ])
    so = enrich.enrich_orders(clean.clean_orders(raw_o, AS_OF), None)
    got = {r["order_id"]: r for r in so.collect()}
    assert [got[k]["order_size_category"] for k in ["O1", "O2", "O3", "O4"]] == ["Small", "Medium", "Large", "VIP"]
    assert [got[k]["time_of_day"] for k in ["O1", "O2", "O3", "O4", "O5"]] == [
        "Night", "Morning", "Afternoon", "Evening", "Night"]
    assert (got["O1"]["order_year"], got["O1"]["order_week"]) == (2024, 1)
    assert got["O1"]["order_date"] == dt.date(2024, 12, 30)


def test_price_consistency_warns_without_failing(spark):
    raw_o = orders(spark, [("O1", "1234567890", "2025-10-01 10:00:00", "S", "1", "10000"),
                           ("O2", "1234567890", "2025-10-01 10:00:00", "S", "1", "10000.01")])
    co = clean.clean_orders(raw_o, AS_OF)
    checks = {r["check"]: r for r in quality.validate_orders(co, AS_OF).collect()}
    assert (checks["price_consistency"]["status"], checks["price_consistency"]["violation_count"]) == ("WARN", 1)
    summary = {r["dataset"]: r for r in quality.validation_summary(quality.validate_orders(co, AS_OF)).collect()}
    assert (summary["orders"]["status"], summary["orders"]["checks_passed"]) == ("PASS", 7)


def test_phone_format_and_uniqueness_checks(spark):
    cc = clean.clean_customers(customers(spark, [
        ("C1", "a", "912-345-6781", "West"), ("C2", "b", "+91 9123456781", "West"), ("C3", "c", "n/a", "West")]))
    checks = {r["check"]: r for r in quality.validate_customers(cc).collect()}
    assert checks["mobile_format"]["violation_count"] == 2
    assert checks["customer_id_uniqueness"]["status"] == "PASS"


def test_no_order_lines_gives_empty_kpis_and_zero_summary(spark):
    cc = clean.clean_customers(customers(spark, [("C1", "a", "1", "West")]))
    so = enrich.enrich_orders(clean.clean_orders(orders(spark, []), AS_OF), enrich.enrich_customers(cc))
    k = kpis.all_kpis(so, cc)
    assert all(df.count() == 0 for df in k.values())
    assert k["monthly_trends"].columns == ["month", "total_orders", "total_revenue"]
    s = reports.executive_summary(k["monthly_trends"], k["repeat_customers"], k["regional_revenue"]).first()
    assert (s["total_revenue"], s["total_orders"], s["repeat_customers"], s["regions_covered"]) == (Decimal("0"), 0, 0, 0)
    lines = [r["line"] for r in reports.report_lines(
        reports.executive_summary(k["monthly_trends"], k["repeat_customers"], k["regional_revenue"]), k).collect()]
    assert "nobody yet" in lines and "no orders" in lines


def test_region_joined_when_lines_lack_it(spark):
    cc = clean.clean_customers(customers(spark, [("C1", "a", "5555555555", "West")]))
    lines = clean.clean_orders(orders(spark, [("O1", "5555555555", "2025-10-01 10:00:00", "S", "1", "100"),
                                              ("O2", "1", "2025-10-01 10:00:00", "S", "1", "7")]), AS_OF)
    got = [tuple(r) for r in kpis.regional_revenue(lines, cc).collect()]
    assert got == [("West", Decimal("100.0000"))]


def test_extract_quality_adds_up(spark, sf001):
    from tallystack.plans import jobs

    rows = jobs.extract_quality(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/order_records.parquet").count()
    assert sum(r["lines_in"] for r in rows) == raw
    assert sum(r["lines_kept"] for r in rows) == jobs.clean_orders(spark, sf001).count()
    for r in rows:
        assert r["lines_in"] == r["lines_kept"] + sum(r[k] for k in clean.REJECT_REASONS)


def test_forecast_backtest_on_tables(spark, sf001):
    from tallystack.plans import jobs

    scored = jobs.forecast_backtest(spark, sf001).collect()
    assert len(scored) == 3
    assert all(r["abs_pct_error"] >= 0 for r in scored)


def test_rejects_and_kept_lines_cover_the_input(spark, odd):
    from tallystack.plans import jobs

    raw = spark.read.parquet(f"{odd}/order_records.parquet").count()
    assert jobs.clean_orders(spark, odd).count() + jobs.order_line_rejects(spark, odd).count() == raw
