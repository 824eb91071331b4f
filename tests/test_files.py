"""Round trips through extract files written by the test."""

from __future__ import annotations

import os

import pytest

from tallystack.sources.files import MissingColumnsError, read_customer_csv, read_order_xml


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_customer_csv_round_trip(spark, scratch_dir):
    write(f"{scratch_dir}/c/customers_1.csv",
          'customer_id,customer_name,mobile_number,region, Tier \nC1,"Smith, Jr.",,NA,Gold\nC2,null, 1 ,West,\n')
    rows = read_customer_csv(spark, f"{scratch_dir}/c").orderBy("line_number").collect()
    assert [(r["customer_id"], r["customer_name"], r["mobile_number"], r["region"], r["line_number"]) for r in rows] == [
        ("C1", "Smith, Jr.", "", "NA", 1), ("C2", "null", " 1 ", "West", 2)]
    assert "tier" in rows[0].asDict()


def test_customer_csv_needs_region(spark, scratch_dir):
    write(f"{scratch_dir}/c2/customers_1.csv", "customer_id,customer_name,mobile_number,Region\nC1,a,1,West\n")
    with pytest.raises(MissingColumnsError):
        read_customer_csv(spark, f"{scratch_dir}/c2")


def test_order_xml_round_trip(spark, scratch_dir):
    write(f"{scratch_dir}/o/orders_1.xml", """<orders><order id="1"><order_id>O1</order_id><mobile_number>1</mobile_number>
<order_date_time>2025-01-01T00:00:00</order_date_time><sku_id>A</sku_id><sku_count>1</sku_count><total_amount>5</total_amount>
</order><order><order_id></order_id><mobile_number>2</mobile_number></order></orders>""")
    rows = read_order_xml(spark, f"{scratch_dir}/o").orderBy("record_index").collect()
    assert [(r["order_id"], r["mobile_number"], r["record_index"]) for r in rows] == [("O1", "1", 0), (None, "2", 1)]


def test_broken_xml_fails_the_load(spark, scratch_dir):
    write(f"{scratch_dir}/b/orders_1.xml", "<orders><order><order_id>O1</order_id></order><order><order_id>O2</sku_id></order></orders>")
    with pytest.raises(Exception):
        read_order_xml(spark, f"{scratch_dir}/b").collect()
