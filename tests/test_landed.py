"""Parsing of landed CSV and XML extracts, including broken files made up for the test."""

from __future__ import annotations

import csv
import io
import os
import uuid
from collections import Counter
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from helpers import CUSTOMER_SCHEMA, ORDER_SCHEMA

from tallystack.operators import clean, enrich, kpis
from tallystack.plans import layers
from tallystack.plans.store import RunStore
from tallystack.sources import landed

GOOD_CSV = 'customer_id,customer_name,mobile_number,region\r\nC1,"Smith, Jr.", 912 ,NA\r\nC2,"say ""hi""",,null\r\n\r\nC2,"say ""hi""",,null\r\n'
SWAPPED_CSV = "region,mobile_number,customer_name,customer_id, Tier \nWest,1,Ann,C9,Gold\n"
BAD_HEADER_CSV = "customer_id,customer_name,mobile_number,Region\nC3,x,1,West\n"
GOOD_XML = """<?xml version="1.0"?>
<orders>
  <!-- a comment <order> -->
  <order status="new"><order_id> O1 </order_id><mobile_number>1</mobile_number><order_date_time>2025-01-01T00:00:00</order_date_time>
    <sku_id>A</sku_id><sku_id>B</sku_id><sku_count>1</sku_count><total_amount>5 &amp; 6</total_amount><channel>web</channel></order>
  <order><order_id/><mobile_number>2</mobile_number><order_date_time>x</order_date_time><sku_count>1</sku_count>
    <total_amount>1</total_amount></order>
</orders>
"""
CUT_XML = "<orders><order><order_id>O1</order_id><mobile_number>1</mobile_number></order><order><order_id>O2</order_id>"
MISMATCHED_XML = "<orders><order><order_id>O1</order_id></order><order><order_id>O2</sku_id></order></orders>"


def landed_df(spark):
    import datetime as dt

    rows = [
        ("in/c1.csv", "customers_csv", GOOD_CSV),
        ("in/c2.csv", "customers_csv", SWAPPED_CSV),
        ("in/c3.csv", "customers_csv", BAD_HEADER_CSV),
        ("in/o1.xml", "orders_xml", GOOD_XML),
        ("in/o2.xml", "orders_xml", CUT_XML),
        ("in/o3.xml", "orders_xml", MISMATCHED_XML),
    ]
    return spark.createDataFrame(
        [(n, k, dt.datetime(2025, 1, 1), b) for n, k, b in rows],
        "file_name string, file_kind string, landed_at timestamp, body string",
    )


def test_csv_values_kept_as_written(spark):
    got = [tuple(r) for r in landed.csv_scan(landed_df(spark)).orderBy("file_name", "line_number").collect()]
    assert got == [
        ("in/c1.csv", 1, "C1", "Smith, Jr.", " 912 ", "NA"),
        ("in/c1.csv", 2, "C2", 'say "hi"', "", "null"),
        ("in/c1.csv", 3, "C2", 'say "hi"', "", "null"),
        ("in/c2.csv", 1, "C9", "Ann", "1", "West"),
    ]


def test_xml_records_and_broken_files(spark):
    got = [tuple(r) for r in landed.xml_scan(landed_df(spark)).orderBy("file_name", "record_index").collect()]
    assert got == [
        ("in/o1.xml", 0, " O1 ", "1", "2025-01-01T00:00:00", "B", "1", "5 & 6"),
        ("in/o1.xml", 1, None, "2", "x", None, "1", "1"),
    ]


def test_required_columns_and_outcomes(spark):
    req = {r["file_name"]: (r["missing_columns"], r["passed"]) for r in landed.required_columns(landed_df(spark)).collect()}
    assert req["in/c1.csv"] == ([], True)
    assert req["in/c2.csv"] == ([], True)
    assert req["in/c3.csv"] == (["region"], False)
    assert req["in/o1.xml"] == ([], True)
    assert req["in/o2.xml"] == (None, False)
    assert req["in/o3.xml"] == (None, False)
    out = {r["file_name"]: (r["status"], r["records"]) for r in landed.file_outcomes(landed_df(spark)).collect()}
    assert out == {
        "in/c1.csv": ("loaded", 3), "in/c2.csv": ("loaded", 1), "in/c3.csv": ("rejected", 0),
        "in/o1.xml": ("loaded", 2), "in/o2.xml": ("rejected", 0), "in/o3.xml": ("rejected", 0),
    }


def test_shipped_landed_files(spark, sf01):
    from tallystack.plans import jobs

    outcomes = jobs.bronze_ingest(spark, sf01).collect()
    assert {r["file_kind"] for r in outcomes} == {"customers_csv", "orders_xml"}
    loaded = {r["file_name"]: r["records"] for r in outcomes if r["status"] == "loaded"}
    assert sum(loaded.values()) == jobs.csv_scan(spark, sf01).count() + jobs.xml_scan(spark, sf01).count()


def test_csv_scan_agrees_with_the_csv_module(spark, tmp_path):
    long = "x" * 100_000
    made_up = [["", "Ann, B.", "1", "West"], ["C2", long, "", ""], ["C3", 'a "b"', " 2 ", "NA"], ["", "", "", "x"]]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([["customer_id", "customer_name", "mobile_number", "region"], *made_up])
    df = spark.createDataFrame([("in/a.csv", "customers_csv", text.getvalue())], "file_name string, file_kind string, body string")
    got = [list(r)[2:] for r in landed.csv_scan(df).orderBy("line_number").collect()]
    assert got == made_up


def test_shipped_csv_files_agree_with_the_csv_module(spark):
    files = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/landed_files.parquet").where("file_kind = 'customers_csv'")
    names = ["customer_id", "customer_name", "mobile_number", "region"]
    want = []
    for file in files.collect():
        header, *rows = csv.reader(io.StringIO(file["body"].replace("\r\n", "\n")))
        if set(names) <= set(header):
            want += [(file["file_name"], *(row[header.index(c)] if header.index(c) < len(row) else "" for c in names)) for row in rows if row]
    got = [(r["file_name"], *(r[c] for c in names)) for r in landed.csv_scan(files).collect()]
    assert sorted(got) == sorted(want)


def test_xml_attribute_may_hold_a_bracket(spark):
    body = '<orders><order note="a>b"><order_id>O1</order_id></order></orders>'
    df = spark.createDataFrame([("in/a.xml", "orders_xml", body), ("in/b.xml", "orders_xml", body[:-9])], "file_name string, file_kind string, body string")
    assert [(r["file_name"], r["order_id"]) for r in landed.xml_scan(df).collect()] == [("in/a.xml", "O1")]


def test_nested_and_quoted_tags_are_not_columns(spark):
    # Made up for the test: sku_id stands only inside another element and inside quoted text.
    other = "".join(f"<{c}>1</{c}>" for c in ["order_id", "mobile_number", "order_date_time", "sku_count", "total_amount"])
    bodies = {
        "nested": f"<orders><order>{other}<item><sku_id>A</sku_id></item></order></orders>",
        "quoted": f"<orders><order>{other}<note><![CDATA[<sku_id>A</sku_id>]]></note></order></orders>",
        "two roots": f"<orders><order>{other}</order></orders><orders/>",
        "words after": f"<orders><order>{other}</order></orders> end",
        "other order": f"<orders><order>{other}</order><order><sku_id>A</sku_id></order></orders>",
    }
    df = spark.createDataFrame([(n, "orders_xml", b) for n, b in bodies.items()], "file_name string, file_kind string, body string")
    got = {r["file_name"]: r["missing_columns"] for r in landed.required_columns(df).collect()}
    assert got == {"nested": ["sku_id"], "quoted": ["sku_id"], "two roots": None, "words after": None, "other order": []}


def test_empty_inbox(spark):
    none = spark.createDataFrame([], "file_name string, file_kind string, body string")
    for scan in (landed.csv_scan, landed.xml_scan, landed.file_checks):
        assert scan(none).count() == 0


def parsed_files(root: str) -> list[tuple[str, str, list[str], list[dict]]]:
    """(name, kind, columns, records) of the landed files that hold all required columns, by Python's own parsers."""
    found = []
    for file in pq.read_table(f"{root}/landed_files.parquet").to_pylist():
        if file["file_kind"] == "customers_csv":
            columns, *rows = csv.reader(io.StringIO(file["body"].replace("\r\n", "\n")))
            records = [dict(zip(columns, [*row, *[""] * len(columns)])) for row in rows if row]
        else:
            try:
                orders = ElementTree.fromstring(file["body"].encode()).findall("order")
            except ElementTree.ParseError:
                continue
            records = [{child.tag: child.text or None for child in order} for order in orders]
            columns = sorted({tag for record in records for tag in record})
        if set(landed.REQUIRED[file["file_kind"]]) <= set(columns):
            found.append((file["file_name"], file["file_kind"], columns, records))
    return found


def as_tables(spark, files):
    rows = {kind: [] for kind in landed.REQUIRED}
    for name, kind, _, records in files:
        start = 1 if kind == "customers_csv" else 0
        rows[kind] += [(*(r.get(c) for c in landed.REQUIRED[kind]), name, i) for i, r in enumerate(records, start)]
    return spark.createDataFrame(rows["customers_csv"], CUSTOMER_SCHEMA), spark.createDataFrame(rows["orders_xml"], ORDER_SCHEMA)


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_landed_files_run_equals_kpis_of_parsed_tables(spark, size):
    from tallystack.plans import jobs

    root = f"{os.environ['TEST_DATA_DIR']}/{size}"
    raw_customers, raw_orders = as_tables(spark, parsed_files(root))
    customers = clean.clean_customers(raw_customers)
    want = kpis.all_kpis(enrich.enrich_orders(clean.clean_orders(raw_orders), customers), customers)
    got = jobs.landed_files_run(spark, root, run_id=f"landed-{uuid.uuid4().hex}").collect()
    assert {r["kpi"] for r in got} == {name for name, df in want.items() if df.count()}
    for name, df in want.items():
        figures = [tuple(v for v in (r["label"], r["orders"], r["amount"]) if v is not None) for r in got if r["kpi"] == name]
        assert Counter(figures) == Counter(tuple(v for v in r if v is not None) for r in df.collect())


def test_extra_columns(spark):
    from tallystack.plans import jobs

    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    want = {}
    for name, kind, columns, records in parsed_files(root):
        extras = {c.strip().lower(): c for c in columns if c not in landed.REQUIRED[kind]}
        extras = {k: extras[k] for k in sorted(extras) if k not in landed.REQUIRED[kind]}
        for i, record in enumerate(records, 1 if kind == "customers_csv" else 0):
            want[name, i] = (list(extras), [record.get(c) for c in extras.values()])
    got = jobs.silver_extra_columns(spark, root).collect()
    assert any(r["extra_names"] for r in got)
    assert all((r["extra_names"], r["extra_values"]) == want[r["file_name"], r["position"]] for r in got)


def test_extra_columns_that_clash(spark):
    header = "customer_id,customer_name,mobile_number,region, Tier ,tier,Region,_load,Name_Length"
    df = spark.createDataFrame([("a.csv", "customers_csv", f"{header}\n1,2,3,4,5,6,7,8,9")], "file_name string, file_kind string, body string")
    records = landed.csv_records(df).withColumnRenamed("file_name", "source_file")
    assert records.first()["extra_names"] == ["name_length"] and records.first()["extra_values"] == ["9"]
    silver = clean.with_extra_columns(enrich.enrich_customers(clean.clean_customers(records)), clean.extra_column_names(records))
    assert silver.first()["name_length"] == 1 and silver.first()["name_length_source"] == "9"


def test_stored_silver_tables_hold_extra_columns(spark, scratch_dir):
    store = RunStore(spark, scratch_dir, "extras")
    layers.run_landed_layers(layers.LayerRun(store), landed_df(spark))
    customers = {r["customer_id"]: r["tier"] for r in store.read("silver", "customers").collect()}
    assert customers == {"C1": None, "C2": None, "C9": "Gold"}
    assert "channel" in store.read("silver", "orders").columns
    assert {r["file_name"] for r in store.read("bronze", "quarantine").collect()} == {"in/c3.csv", "in/o2.xml", "in/o3.xml"}
    assert store.committed("gold").info["kpi_count"] == 4
