"""Stored runs: layers committed by manifests, resume after a stop, SQL tables."""

from __future__ import annotations

import os

import pytest
from helpers import customers, orders

from tallystack.plans import layers
from tallystack.plans.store import RunStore, new_attempt_id
from tallystack.operators import clean

AS_OF = "2025-11-07 00:00:00"


def raw(spark):
    c = customers(spark, [("C1", "ann", "1234567890", "west"), ("C2", "bo", "1234567891", "EAST"),
                          ("C3", "cy", "1234567890", "North")])
    o = orders(spark, [("O1", "1234567890", "2025-10-01 10:00:00", "S1", "1", "100"),
                       ("O1", "1234567890", "2025-10-01 10:00:00", "S2", "2", "100"),
                       ("O2", "1234567891", "2025-10-20 10:00:00", "S1", "1", "70"),
                       ("O3", "1234567891", "2025-11-01 10:00:00", "S1", "x", "70")])
    return c, o


def counts(df):
    return {(r["layer"], r["dataset"]): r["records"] for r in df.collect()}


def test_full_run_and_resume_match(spark, scratch_dir):
    c, o = raw(spark)
    whole = RunStore(spark, scratch_dir, "whole")
    layers.run_layers(layers.LayerRun(whole, AS_OF), c, o)
    expected = counts(layers.run_report(whole))
    assert expected[("bronze", "orders")] == 4
    assert expected[("silver", "orders")] == 5
    assert expected[("gold", "regional_revenue")] == 3

    stopped = RunStore(spark, scratch_dir, "stopped")
    run = layers.LayerRun(stopped, AS_OF)
    layers.run_layers(run, c, o, stop_after="bronze")
    assert stopped.committed("silver") is None
    stopped.write(clean.clean_customers(c), "silver", "customers", new_attempt_id())
    assert stopped.committed("silver") is None
    bronze_attempt = stopped.committed("bronze").attempt
    layers.run_layers(run, c, o)
    assert stopped.committed("bronze").attempt == bronze_attempt
    assert counts(layers.run_report(stopped)) == expected
    for name in ["monthly_trends", "regional_revenue", "top_customers_30d"]:
        a = sorted(tuple(r) for r in whole.read("gold", name).collect())
        b = sorted(tuple(r) for r in stopped.read("gold", name).collect())
        assert a == b

    gold_attempt = stopped.committed("gold").attempt
    layers.run_layers(run, c, o)
    assert stopped.committed("gold").attempt == gold_attempt


def test_silver_layer_keeps_no_table_in_memory(spark, scratch_dir, monkeypatch):
    c, o = raw(spark)
    monkeypatch.setattr(type(o), "persist", lambda *args: pytest.fail("a whole table is kept in memory"))
    store = RunStore(spark, scratch_dir, "lean")
    layers.run_layers(layers.LayerRun(store, AS_OF), c, o, stop_after="silver")
    report = {r["dataset"]: (r["initial_records"], r["final_records"], r["records_removed"]) for r in layers.silver_report(store).collect()}
    assert report == {"customers": (3, 3, 0), "orders": (4, 3, 1)}


def test_reconciliation_and_sql_tables(spark, scratch_dir):
    c, o = raw(spark)
    # A session view left by an ad-hoc query must not shadow the stored tables.
    spark.createDataFrame([], "mobile_number string").createOrReplaceTempView("silver_orders")
    store = RunStore(spark, scratch_dir, "sql")
    layers.run_layers(layers.LayerRun(store, AS_OF, with_metrics=False), c, o)
    rec = {r["kpi"]: r for r in layers.sql_kpi_report(store).collect()}
    assert set(rec) == {"repeat_customers", "monthly_trends", "regional_revenue", "top_customers_30d"}
    assert rec["monthly_trends"]["status"] == "CONSISTENT"
    assert spark.table("silver_orders").count() == store.read("silver", "orders").count()
    assert os.path.isdir(scratch_dir)


def test_bronze_rerun_replaces_output(spark, scratch_dir):
    from test_landed import landed_df

    store = RunStore(spark, scratch_dir, "bronze-twice")
    run = layers.LayerRun(store, AS_OF)
    first, report = layers.bronze_from_landed(run, landed_df(spark))
    again, _ = layers.bronze_from_landed(run, landed_df(spark))
    assert again.attempt != first.attempt
    assert store.read("bronze", "customers").count() == first.datasets["customers"] == 4
    assert store.read("bronze", "orders").count() == 2
    assert {r["file_name"] for r in store.read("bronze", "quarantine").collect()} == {"in/c3.csv", "in/o2.xml", "in/o3.xml"}
    assert {r["status"] for r in report.collect()} == {"loaded", "rejected"}
