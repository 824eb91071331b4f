"""Parsing of landed extract files held as text: customer CSV and order XML.

Each ``landed_files`` row carries one whole file in ``body``. Spark's own CSV
and XML parsers read it (``from_csv``, ``from_xml``). A CSV file is read by its
own header, so files of one folder may order their columns differently; an XML
file is parsed inside one task.

Columns beyond the required ones travel with their record in two lists of equal
length, ``extra_names`` and ``extra_values``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystack.functions.text import strip_ws
from tallystack.sources.tables import CUSTOMER_FIELDS, EXTRA_FIELDS, ORDER_FIELDS

CSV_KIND = "customers_csv"
XML_KIND = "orders_xml"

REQUIRED = {CSV_KIND: CUSTOMER_FIELDS, XML_KIND: ORDER_FIELDS}

_LINE_BREAK = r"\r?\n"
_CSV_OPTIONS = {"escape": '"', "nullValue": "\u0000", "emptyValue": ""}
_HEADER_END = "\u0001"

# The text of a file is put under one more element, so that whatever follows its root is parsed and checked too.
_XML_SCHEMA = "orders ARRAY<STRUCT<order: ARRAY<MAP<STRING, STRING>>>>, _VALUE STRING, _corrupt_record STRING"
_XML_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_XML_PROLOG = r"^\s*(?:<\?xml[^>]*\?>)?\s*(?:<!DOCTYPE[^>\[]*>)?"


def _missing(discovered: Column, required: list[str]) -> Column:
    """Required names absent from ``discovered``, sorted ascending."""
    return F.array_sort(F.array_except(F.array(*[F.lit(c) for c in required]), discovered))


def extra_columns(discovered: Column, required: list[str]) -> Column:
    """(name, source) of the columns beyond the required ones, by name.

    Names starting with ``_`` are bookkeeping and left out. The others are
    stripped and lower-cased; those that then equal a required column or one
    another are left out too, since it would not be clear which is meant.
    """
    others = F.filter(discovered, lambda c: ~c.isin(required) & ~c.startswith("_") & (c != ""))
    named = F.transform(others, lambda c: F.struct(F.lower(strip_ws(c)).alias("name"), c.alias("source")))
    alone = F.filter(
        named, lambda c: ~c["name"].isin(required) & (F.size(F.filter(named, lambda o: o["name"] == c["name"])) == 1)
    )
    return F.array_sort(alone)


def _csv_width(files: DataFrame) -> int:
    """An upper bound of the number of columns of any file, from the commas in its header."""
    first = F.substring_index("body", "\n", 1)
    widest = files.agg(F.max(F.length(first) - F.length(F.replace(first, F.lit(","))))).first()[0]
    return (widest or 0) + 1


def _csv_files(landed: DataFrame) -> tuple[DataFrame, int]:
    """(file_name, file_kind, header, data) of the CSV files, and how many columns their lines are parsed into."""
    files = landed.where(F.col("file_kind") == CSV_KIND)
    width = _csv_width(files)
    lines = F.split("body", _LINE_BREAK)
    # The mark behind the last name tells it from the columns that the widest file has and this one lacks.
    names = _csv_values(F.concat(F.element_at(lines, 1), F.lit(f",{_HEADER_END}")), width + 1)
    parts = files.select("file_name", "file_kind", names.alias("names"), F.filter(lines, lambda line: line != "").alias("data"))
    header = F.slice("names", 1, F.greatest(F.array_position("names", _HEADER_END).cast("int") - 1, F.lit(0)))
    return parts.select("file_name", "file_kind", header.alias("header"), "data"), width


def _csv_values(line: Column, width: int) -> Column:
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, _CSV_OPTIONS)
    return F.transform(F.array(*[parsed[f"c{i}"] for i in range(width)]), lambda v: F.coalesce(v, F.lit("")))


def csv_records(landed: DataFrame) -> DataFrame:
    """One all-text record per non-empty data line of every customer CSV file, with its extra columns.

    Values are matched to columns by header name; surrounding spaces, '',
    'NA' and 'null' stay text. A file whose header lacks a required column
    gives no rows.
    """
    files, width = _csv_files(landed)
    loaded = files.where(F.size(_missing(F.col("header"), CUSTOMER_FIELDS)) == 0)
    loaded = loaded.withColumn("extra", extra_columns(F.col("header"), CUSTOMER_FIELDS))
    rows = loaded.select("file_name", "header", "extra", F.posexplode("data").alias("line_number", "line")).where("line_number > 0")
    values = rows.withColumn("values", _csv_values(F.col("line"), width))

    def value(name: Column) -> Column:
        return F.get("values", F.array_position("header", name).cast("int") - 1)

    return values.select(
        "file_name",
        F.col("line_number").cast("bigint").alias("line_number"),
        *[value(F.lit(c)).alias(c) for c in CUSTOMER_FIELDS],
        F.col("extra.name").alias("extra_names"),
        F.transform("extra", lambda c: value(c["source"])).alias("extra_values"),
    )


def csv_scan(landed: DataFrame) -> DataFrame:
    """The records of ``csv_records`` without their extra columns."""
    return csv_records(landed).drop(*EXTRA_FIELDS)


def _xml_files(landed: DataFrame) -> DataFrame:
    """(file_name, file_kind, orders, tags) of the XML files; ``orders`` is null where the text is not well-formed.

    An order is a map from the tags directly under it to their texts; ``tags`` are those of all orders of a file.
    """
    inner = F.regexp_replace("body", _XML_PROLOG, "")
    parsed = F.from_xml(F.concat(F.lit("<file>"), inner, F.lit("</file>")), _XML_SCHEMA, _XML_OPTIONS)
    files = landed.where(F.col("file_kind") == XML_KIND).select("file_name", "file_kind", parsed.alias("parsed"))
    one_root = (F.size("parsed.orders") == 1) & (F.coalesce(F.btrim("parsed._VALUE"), F.lit("")) == "")
    orders = F.coalesce(F.get("parsed.orders", F.lit(0))["order"], F.array().cast("array<map<string,string>>"))
    files = files.select(
        "file_name", "file_kind", F.when(F.col("parsed._corrupt_record").isNull() & one_root, orders).alias("orders")
    )
    tags = F.array_distinct(F.flatten(F.transform("orders", lambda o: F.coalesce(F.map_keys(o), F.array().cast("array<string>")))))
    return files.withColumn("tags", tags)


def xml_records(landed: DataFrame) -> DataFrame:
    """One all-text record per ``<order>`` element of every well-formed order XML file, with its extra columns.

    Children give the six columns; an empty or absent child is null, a
    repeated child keeps its last value, attributes are ignored. A file that
    is not well-formed gives no rows.
    """
    files = _xml_files(landed).withColumn("extra", extra_columns(F.col("tags"), ORDER_FIELDS))
    rows = files.select("file_name", "tags", "extra", F.posexplode("orders").alias("record_index", "order"))
    return rows.select(
        "file_name",
        F.col("record_index").cast("bigint").alias("record_index"),
        *[F.try_element_at("order", F.lit(c)).alias(c) for c in ORDER_FIELDS],
        F.col("extra.name").alias("extra_names"),
        F.transform("extra", lambda c: F.try_element_at("order", c["source"])).alias("extra_values"),
        (F.size(_missing(F.col("tags"), ORDER_FIELDS)) == 0).alias("complete"),
    )


def xml_scan(landed: DataFrame) -> DataFrame:
    """The records of ``xml_records`` without their extra columns."""
    return xml_records(landed).drop(*EXTRA_FIELDS, "complete")


def file_checks(landed: DataFrame) -> DataFrame:
    """Per landed file: missing required columns, whether it passes, and its record count.

    ``missing_columns`` is null for an XML file that is not well-formed.
    """
    csv = _csv_files(landed)[0].select(
        "file_name",
        "file_kind",
        _missing(F.col("header"), CUSTOMER_FIELDS).alias("missing_columns"),
        F.greatest(F.size("data") - 1, F.lit(0)).cast("bigint").alias("records"),
    )
    xml = _xml_files(landed).select(
        "file_name",
        "file_kind",
        _missing(F.col("tags"), ORDER_FIELDS).alias("missing_columns"),
        F.coalesce(F.size("orders"), F.lit(0)).cast("bigint").alias("records"),
    )
    out = csv.unionByName(xml)
    return out.withColumn("passed", F.coalesce(F.size("missing_columns") == 0, F.lit(False)))


def required_columns(landed: DataFrame) -> DataFrame:
    """Each landed file's missing required columns and whether it passes."""
    return file_checks(landed).select("file_name", "file_kind", "missing_columns", "passed")


def file_outcomes(landed: DataFrame) -> DataFrame:
    """``loaded`` with its record count, or ``rejected`` with 0, per landed file."""
    checks = file_checks(landed)
    return checks.select(
        "file_name",
        "file_kind",
        F.when(F.col("passed"), "loaded").otherwise("rejected").alias("status"),
        F.when(F.col("passed"), F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("records"),
    )
