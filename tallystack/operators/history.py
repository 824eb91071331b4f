"""Versions of each customer over the extracts that carried its id.

A row starts a version when its values differ from those of the id's row before it. Rows are compared within one extract
first; between extracts only the last row of each and the number of its versions are compared and summed, so the rows of an
id that every extract repeats are spread over as many groups as there are extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystack.operators.clean import cleaned_customer_rows

TRACKED = ["customer_name", "mobile_number", "region"]


def _compared_rows(raw: DataFrame) -> DataFrame:
    """Every cleaned customer row with its tracked values as ``now`` and whether it ``starts`` a version."""
    within = Window.partitionBy("customer_id", "source_file").orderBy("line_number")
    across = Window.partitionBy("customer_id").orderBy("source_file")
    cleaned = cleaned_customer_rows(raw)
    times = [c for c in ("file_modified_at",) if c in cleaned.columns]
    rows = cleaned.select("customer_id", "source_file", "line_number", *times, F.struct(*TRACKED).alias("now"))
    last = rows.groupBy("customer_id", "source_file").agg(F.max_by("now", "line_number").alias("last"))
    last = last.select("customer_id", "source_file", F.lag("last").over(across).alias("earlier"))
    before = F.coalesce(F.lag("now").over(within), "earlier")
    compared = rows.join(last, ["customer_id", "source_file"]).withColumn("before", before)
    return compared.withColumn("starts", F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before"))).drop("earlier", "before")


def customer_versions(raw: DataFrame) -> DataFrame:
    """(customer_id, version, the three tracked values, valid_from, valid_to) for every version of every id.

    Versions count from 1 in file order. ``valid_to`` is the extract in which the next version starts, null for the
    latest. A repeated row starts none; a return to earlier values does.
    """
    within = Window.partitionBy("customer_id", "source_file").orderBy("line_number")
    across = Window.partitionBy("customer_id").orderBy("source_file")
    starts = _compared_rows(raw).where("starts").checkpoint()

    counts = starts.groupBy("customer_id", "source_file").agg(F.count(F.lit(1)).alias("versions"))
    earlier = F.coalesce(F.sum("versions").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("customer_id", "source_file", earlier.alias("earlier"), F.lead("source_file").over(across).alias("next_file"))
    return starts.join(counts, ["customer_id", "source_file"]).select(
        "customer_id",
        (F.col("earlier") + F.row_number().over(within)).alias("version"),
        *[F.col(f"now.{c}").alias(c) for c in TRACKED],
        F.col("source_file").alias("valid_from"),
        F.coalesce(F.lead("source_file").over(within), "next_file").alias("valid_to"),
    )


def row_versions(raw: DataFrame) -> DataFrame:
    """(customer_id, version, mobile_number, source_file, line_number, file_modified_at): the version each row belongs to."""
    within = Window.partitionBy("customer_id", "source_file").orderBy("line_number")
    across = Window.partitionBy("customer_id").orderBy("source_file")
    rows = _compared_rows(raw).checkpoint()
    counts = rows.groupBy("customer_id", "source_file").agg(F.count_if("starts").alias("versions"))
    earlier = F.coalesce(F.sum("versions").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("customer_id", "source_file", earlier.alias("earlier"))
    # The frame takes in all copies of a row, so that each counts the start that one of them holds.
    version = F.col("earlier") + F.count_if("starts").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(counts, ["customer_id", "source_file"]).select(
        "customer_id", version.alias("version"), F.col("now.mobile_number").alias("mobile_number"), "source_file", "line_number", "file_modified_at"
    )
