"""Bronze, silver and gold as stored layers, and the runs that chain them.

Each layer reads the stored output of the previous one, so it can be run
alone from stored input, and a stopped run resumes from the last layer that
completed.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.operators import clean, enrich, kpis, metrics, quality, reports, sql_kpis
from tallystack.plans.store import LAYERS, Committed, RunStore, new_attempt_id
from tallystack.settings import DEFAULT_AS_OF, ensure_utc
from tallystack.sources import landed

RAW_CUSTOMER_COLUMNS = 4
RAW_ORDER_COLUMNS = 6

METRIC_DATASETS = ["customer_segmentation", "product_analysis", "seasonal_month", "seasonal_weekday", "seasonal_hour"]
SQL_TABLES = {"customers": sql_kpis.SILVER_CUSTOMERS, "orders": sql_kpis.SILVER_ORDERS}


@dataclass
class LayerRun:
    store: RunStore
    as_of: str = DEFAULT_AS_OF
    with_metrics: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.store.spark


# --- bronze ----------------------------------------------------------------


def with_lineage(df: DataFrame, source_col: str) -> DataFrame:
    """Adds the load time and the source file name."""
    return df.withColumns({"_ingested_at": F.current_timestamp(), "_source_file": F.col(source_col)})


def bronze_from_records(run: LayerRun, customer_rows: DataFrame, order_records: DataFrame) -> Committed:
    """Store already parsed records as the bronze layer, every value as text."""
    attempt = new_attempt_id()
    started = time.time()
    counts = {
        "customers": run.store.write(with_lineage(customer_rows, "source_file"), "bronze", "customers", attempt),
        "orders": run.store.write(
            with_lineage(order_records, "source_file").withColumn("_record_index", F.col("record_index")),
            "bronze",
            "orders",
            attempt,
        ),
    }
    return run.store.commit("bronze", attempt, counts, {"seconds": time.time() - started, "row_counts": counts})


def bronze_from_landed(run: LayerRun, landed_files: DataFrame) -> tuple[Committed, DataFrame]:
    """Parse landed files, check their columns, and store bronze tables and a quarantine list.

    Returns the commit and the per-file outcome table (read back from the store).
    """
    attempt = new_attempt_id()
    started = time.time()
    customers = landed.csv_records(landed_files).withColumnRenamed("file_name", "source_file")
    orders = landed.xml_records(landed_files).where("complete").drop("complete").withColumnRenamed("file_name", "source_file")
    counts = run.store.write_many(
        {
            "file_report": landed.file_outcomes(landed_files),
            "customers": with_lineage(customers, "source_file"),
            "orders": with_lineage(orders, "source_file").withColumn("_record_index", F.col("record_index")),
        },
        "bronze",
        attempt,
    )
    report = run.spark.read.parquet(run.store.dataset_path("bronze", "file_report", attempt))
    counts["quarantine"] = run.store.write(report.where(F.col("status") == "rejected"), "bronze", "quarantine", attempt)
    done = run.store.commit("bronze", attempt, counts, {"seconds": time.time() - started, "row_counts": counts})
    return done, report


# --- silver ----------------------------------------------------------------


def silver_layer(run: LayerRun) -> Committed:
    """Clean, check and enrich the stored bronze tables into the silver layer.

    Stores the two silver tables plus cleaning statistics, one row per
    check, the validation summary and enrichment statistics. Checks never
    change the rows. Source columns beyond the required ones become columns
    of the silver tables under their cleaned names.
    """
    store = run.store
    attempt = new_attempt_id()
    started = time.time()
    raw_c = store.read("bronze", "customers")
    raw_o = store.read("bronze", "orders")
    extras_c, extras_o = clean.extra_column_names(raw_c), clean.extra_column_names(raw_o)
    silver_c = clean.with_extra_columns(enrich.enrich_customers(clean.clean_customers(raw_c)), extras_c)
    counts = {"customers": store.write(silver_c, "silver", "customers", attempt)}
    stored_customers = store.spark.read.parquet(store.dataset_path("silver", "customers", attempt))
    # Order lines are cleaned once for the checks and once for the silver table: keeping all of them in between
    # costs more than cleaning the few checked columns again, and more memory than a cluster may have.
    checked_o = clean.clean_orders(raw_o, run.as_of, [*quality.ORDER_REQUIRED, "sku_count"])
    silver_o = enrich.enrich_orders(clean.clean_orders(raw_o, run.as_of), stored_customers)
    counts.update(
        store.write_many(
            {
                "checks": quality.validate_customers(stored_customers).unionByName(quality.validate_orders(checked_o, run.as_of)),
                "orders": clean.with_extra_columns(silver_o, extras_o),
            },
            "silver",
            attempt,
        )
    )
    stored_checks = store.spark.read.parquet(store.dataset_path("silver", "checks", attempt))
    counts.update(
        store.write_many(
            {
                "cleaning_stats": clean.cleaning_stats_from(raw_c, raw_o, stored_checks),
                "validation_summary": quality.validation_summary(stored_checks),
            },
            "silver",
            attempt,
        )
    )
    stats = [
        (name, before, after)
        for name, (before, after) in enrich.enrichment_stats(RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS).items()
    ]
    counts["enrichment_stats"] = store.write(
        store.spark.createDataFrame(stats, "dataset string, columns_before int, columns_after int"),
        "silver",
        "enrichment_stats",
        attempt,
    )
    return store.commit("silver", attempt, counts, {"seconds": time.time() - started, "as_of": run.as_of})


def silver_report(store: RunStore) -> DataFrame:
    """One row per dataset: records in, kept, removed, validation status, column counts."""
    cs = store.read("silver", "cleaning_stats")
    vs = store.read("silver", "validation_summary").select("dataset", F.col("status").alias("validation_status"))
    es = store.read("silver", "enrichment_stats")
    return cs.join(vs, "dataset").join(es, "dataset").select(
        "dataset", "initial_records", "final_records", "records_removed", "validation_status",
        "columns_before", "columns_after",
    )


# --- gold ------------------------------------------------------------------


def register_sql_tables(store: RunStore) -> None:
    """Expose the stored silver tables as the SQL tables ``silver_customers`` and ``silver_orders``.

    The SQL tables are external catalog tables over the committed silver
    Parquet, so nothing is copied; an earlier table of the same name is
    replaced (only its catalog entry; files are never removed).
    """
    silver = store.committed("silver")
    for dataset, table in SQL_TABLES.items():
        spark = store.spark
        # A session view of the same name would shadow the table in SQL.
        spark.catalog.dropTempView(table)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=store.dataset_path("silver", dataset, silver.attempt), source="parquet")


def gold_layer(run: LayerRun, with_sql: bool = True) -> Committed:
    """KPIs, optional metrics, report datasets, and the SQL KPIs with their reconciliation."""
    store = run.store
    silver_c = store.read("silver", "customers")
    silver_o = store.read("silver", "orders")
    attempt = new_attempt_id()
    started = time.time()
    frame_kpis = kpis.all_kpis(silver_o, silver_c)
    extra = metrics.all_metrics(silver_o, silver_c) if run.with_metrics else {}
    counts: dict[str, int] = store.write_many({**frame_kpis, **extra}, "gold", attempt)
    stored = {name: store.spark.read.parquet(store.dataset_path("gold", name, attempt)) for name in frame_kpis}
    summary = reports.executive_summary(stored["monthly_trends"], stored["repeat_customers"], stored["regional_revenue"])
    top_named = kpis.top_customers_30d(silver_o, silver_c, keep_keys=True)
    side = {
        "executive_summary": summary,
        "report_lines": reports.report_lines(summary, stored),
        "report_json": reports.report_json(summary, stored),
        "dashboard_series": reports.dashboard_series(stored["monthly_trends"], stored["regional_revenue"], top_named),
        "top_customer_region_share": reports.top_customer_region_share(top_named),
    }
    side_counts = store.write_many(side, "gold", attempt)
    sql_counts: dict[str, int] = {}
    if with_sql:
        register_sql_tables(store)
        results = sql_kpis.sql_kpis(store.spark, run.as_of)
        sql_counts.update(store.write_many(results, "gold", attempt))
        stored_sql = {name: store.spark.read.parquet(store.dataset_path("gold", name, attempt)) for name in results}
        sql_counts["kpi_reconciliation"] = store.write(
            sql_kpis.reconcile_kpis(stored_sql, stored), "gold", "kpi_reconciliation", attempt
        )
    all_counts = {**counts, **side_counts, **sql_counts}
    info = {
        "seconds": time.time() - started,
        "as_of": run.as_of,
        "kpi_count": len(frame_kpis),
        "metric_count": len(counts) - len(frame_kpis),
        "artifact_count": len(side_counts),
        "gold_datasets": sorted(counts),
        "sql_datasets": sorted(k for k in sql_counts if k.startswith("sql_")),
    }
    return store.commit("gold", attempt, all_counts, info)


def gold_report(store: RunStore) -> DataFrame:
    """One row per gold dataset: its row count and whether it has data."""
    done = store.committed("gold")
    rows = [(name, done.datasets[name]) for name in done.info["gold_datasets"]]
    df = store.spark.createDataFrame(rows, "dataset string, records_count bigint")
    return df.withColumn("data_available", F.col("records_count") > 0)


# --- whole runs ------------------------------------------------------------


def run_layers(
    run: LayerRun, customer_rows: DataFrame, order_records: DataFrame, stop_after: str | None = None
) -> dict[str, Committed]:
    """All layers from parsed records; see ``_run_from``."""
    return _run_from(run, lambda: bronze_from_records(run, customer_rows, order_records), stop_after)


def run_landed_layers(run: LayerRun, landed_files: DataFrame, stop_after: str | None = None) -> dict[str, Committed]:
    """All layers from the texts of landed files; see ``_run_from``. Rejected files are listed and never stop the run."""
    return _run_from(run, lambda: bronze_from_landed(run, landed_files)[0], stop_after)


def _run_from(run: LayerRun, load_bronze: Callable[[], Committed], stop_after: str | None) -> dict[str, Committed]:
    """Run bronze, silver and gold in order, skipping layers already committed.

    A layer whose commit is missing is redone from the start, and every
    later layer with it, from the stored output of the layer before. A
    silver or gold layer made for another ``as_of`` is redone too. With
    ``stop_after`` the run ends after that layer.
    """
    ensure_utc(run.spark)
    store = run.store
    done: dict[str, Committed] = {}
    redo = False
    resumed = False
    for layer in LAYERS:
        found = None if redo else store.committed(layer)
        if found is not None and found.info.get("as_of", run.as_of) == run.as_of:
            done[layer] = found
            resumed = True
        else:
            redo = True
            if layer == "bronze":
                done[layer] = load_bronze()
            elif layer == "silver":
                done[layer] = silver_layer(run)
            else:
                done[layer] = gold_layer(run)
        if stop_after == layer:
            break
    if "gold" in done and resumed and redo:
        store.commit(
            "run",
            new_attempt_id(),
            {layer: sum(c.datasets.values()) for layer, c in done.items()},
            {"resumed": True, "layers": {k: v.attempt for k, v in done.items()}},
        )
    elif "gold" in done and redo:
        store.commit(
            "run",
            new_attempt_id(),
            {layer: sum(c.datasets.values()) for layer, c in done.items()},
            {"resumed": False, "layers": {k: v.attempt for k, v in done.items()}},
        )
    return done


def run_report(store: RunStore) -> DataFrame:
    """``(layer, dataset, records)`` for the main datasets of a finished run."""
    rows = []
    bronze = store.committed("bronze")
    silver = store.committed("silver")
    gold = store.committed("gold")
    for name in ["customers", "orders"]:
        rows.append(("bronze", name, bronze.datasets[name]))
    for name in ["customers", "orders"]:
        rows.append(("silver", name, silver.datasets[name]))
    for name in gold.info["gold_datasets"] + gold.info["sql_datasets"]:
        rows.append(("gold", name, gold.datasets[name]))
    return store.spark.createDataFrame(rows, "layer string, dataset string, records bigint")


def kpi_rows(store: RunStore) -> DataFrame:
    """The four stored KPIs as one table of (kpi, label, orders, amount), null where a KPI has no such figure."""
    none = F.lit(None)
    shapes = {
        "repeat_customers": ("customer_name", F.col("number_of_orders"), none),
        "monthly_trends": ("month", F.col("total_orders"), F.col("total_revenue")),
        "regional_revenue": ("region", none, F.col("regional_revenue")),
        "top_customers_30d": ("customer_name", none, F.col("recent_spend")),
    }
    parts = [
        store.read("gold", kpi).select(
            F.lit(kpi).alias("kpi"), F.col(label).alias("label"), orders.cast("bigint").alias("orders"), amount.cast("decimal(28,4)").alias("amount")
        )
        for kpi, (label, orders, amount) in shapes.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def sql_kpi_report(store: RunStore) -> DataFrame:
    return store.read("gold", "kpi_reconciliation")
