"""Merging arriving customer extracts into the silver customer table.

The stored table is a log of per-micro-batch deltas. A delta holds, for
each customer id of the batch, its first row in file order, but only when
the id is new or the row comes earlier in file order than the stored one.
Reading takes the earliest stored row per id, so the result equals a full
rebuild whatever the arrival order, and replaying an extract adds nothing
new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.operators import clean
from tallystack.streaming.arrivals import RAW_CUSTOMER_SCHEMA, BatchLog, read_arrivals, run_until_caught_up

POSITION = ["source_file", "line_number"]


def current_customers(log: BatchLog) -> DataFrame | None:
    """The earliest stored row per customer id, with its file position."""
    stored = log.read()
    if stored is None:
        return None
    return clean.first_in_file_order(
        stored, "customer_id", POSITION, ["customer_name", "mobile_number", "region"]
    )


def upsert_customers(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 16
) -> DataFrame:
    """Merge customer extracts one micro-batch at a time; return the stored table."""
    log = BatchLog(spark, f"{out_dir}/customer_deltas")

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = clean.clean_customers(batch, keep_position=True)
        stored = current_customers(log)
        if stored is not None:
            best = stored.select(
                "customer_id", F.struct(*[F.col(c) for c in POSITION]).alias("_stored_at")
            )
            incoming = (
                incoming.join(best, "customer_id", "left")
                .where(F.col("_stored_at").isNull() | (F.struct(*[F.col(c) for c in POSITION]) < F.col("_stored_at")))
                .drop("_stored_at")
            )
        files = [r["source_file"] for r in batch.select("source_file").distinct().collect()]
        log.append(incoming, batch_id, {"extracts": sorted(files)})

    arrivals = read_arrivals(spark, landing_dir, RAW_CUSTOMER_SCHEMA, files_per_batch)
    writer = arrivals.writeStream.foreachBatch(merge).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/customers"
    )
    run_until_caught_up(writer)
    table = current_customers(log)
    if table is None:
        return spark.createDataFrame([], "customer_id string, customer_name string, mobile_number string, region string")
    return table.select(*clean.CLEAN_CUSTOMER_COLUMNS)


def applied_extracts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Which extracts each committed micro-batch applied."""
    commits = BatchLog(spark, f"{out_dir}/customer_deltas").commits()
    if commits is None:
        return None
    return commits.select("batch", F.from_json("info", "extracts array<string>")["extracts"].alias("extracts"))
