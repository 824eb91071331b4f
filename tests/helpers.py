"""Builders for small raw tables used by the tests."""

from __future__ import annotations

CUSTOMER_SCHEMA = (
    "customer_id string, customer_name string, mobile_number string, region string, source_file string, line_number long"
)
ORDER_SCHEMA = (
    "order_id string, mobile_number string, order_date_time string, sku_id string, sku_count string, "
    "total_amount string, source_file string, record_index long"
)


def customers(spark, rows, source_file="customers_20250101.csv"):
    """rows: (id, name, phone, region) or (id, name, phone, region, source_file, line_number)."""
    full = []
    for i, r in enumerate(rows):
        full.append(tuple(r) if len(r) == 6 else (*r, source_file, i + 1))
    return spark.createDataFrame(full, CUSTOMER_SCHEMA)


def orders(spark, rows, source_file="orders_20250101.xml"):
    """rows: (order_id, phone, time, sku, count, total)."""
    return spark.createDataFrame([(*r, source_file, i) for i, r in enumerate(rows)], ORDER_SCHEMA)
