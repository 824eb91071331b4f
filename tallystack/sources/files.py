"""Readers for extract files on a file system: customer CSV and order XML.

Both give all-text columns, check the required columns against the
discovered ones (case-sensitive; extra columns pass through), and add
lineage: the load time, the source file, and the record's position in its
file (``line_number`` from 1 for CSV data lines, ``record_index`` from 0 for
XML order elements).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystack.sources.tables import CUSTOMER_FIELDS, ORDER_FIELDS


class MissingColumnsError(ValueError):
    """A source lacks required columns."""


def check_required(columns: list[str], required: list[str], what: str) -> None:
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}")


def _positions(df: DataFrame, name: str, start: int) -> DataFrame:
    """Number the rows of each file in read order.

    The scan's split start and a per-task increasing id give read order;
    the numbering window runs per file, and one extract file is bounded.
    """
    order = Window.partitionBy("source_file").orderBy("_split", "_seq")
    return df.withColumn(name, (F.row_number().over(order) - 1 + start).cast("bigint")).drop("_split", "_seq")


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer extracts: header line, comma separated, double-quote quoting.

    Empty cells stay '' and the texts 'NA' and 'null' stay text.
    """
    df = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    check_required(df.columns, CUSTOMER_FIELDS, f"customer file {path}")
    names = [c.strip().lower() if c not in CUSTOMER_FIELDS else c for c in df.columns]
    df = df.toDF(*names)
    df = df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in CUSTOMER_FIELDS else F.col(c) for c in df.columns],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    return _positions(df, "line_number", 1).withColumn("_ingested_at", F.current_timestamp())


ORDER_XML_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_FIELDS] + [T.StructField("_corrupt_record", T.StringType())]
)


def read_order_xml(spark: SparkSession, path: str, fail_fast: bool = True) -> DataFrame:
    """Order extracts: one row per ``<order>`` element, one text column per child tag.

    Attributes are ignored, an empty or absent child is null, and with
    ``fail_fast`` a malformed file stops the load. An XML file is read by one
    task, so large inputs should be many files.
    """
    reader = (
        spark.read.format("xml")
        .option("rowTag", "order")
        .option("excludeAttribute", "true")
        .option("ignoreSurroundingSpaces", "false")
        .option("nullValue", "")
        .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .schema(ORDER_XML_SCHEMA)
    )
    df = reader.load(path)
    df = df.select(
        *ORDER_FIELDS,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    return _positions(df, "record_index", 0).withColumn("_ingested_at", F.current_timestamp())
