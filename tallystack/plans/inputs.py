"""Lazy access to the raw tables and the frames derived from them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallystack.operators import clean, enrich
from tallystack.settings import DEFAULT_AS_OF, ensure_hashed_joins, ensure_utc
from tallystack.sources import tables


@dataclass
class Inputs:
    """Raw customer rows and order records of one data folder, and their silver forms.

    Every property is a lazy DataFrame; nothing runs until a result is asked
    for. With ``materialize`` the cleaned customers and the KPIs' order lines are
    checkpointed (written once to the shared checkpoint folder) on first
    use, for jobs that feed several results from them: each result then
    reads the stored rows instead of parsing the raw text again.
    """

    spark: SparkSession
    data_dir: str
    as_of: str = DEFAULT_AS_OF
    materialize: bool = False
    _memo: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    def _get(self, key, make, keep: bool = False):
        if key not in self._memo:
            df = make()
            self._memo[key] = df.checkpoint(eager=True) if keep and self.materialize else df
        return self._memo[key]

    @property
    def raw_customers(self) -> DataFrame:
        return self._get("raw_customers", lambda: tables.customer_rows(self.spark, self.data_dir))

    @property
    def raw_orders(self) -> DataFrame:
        return self._get("raw_orders", lambda: tables.order_records(self.spark, self.data_dir))

    @property
    def landed(self) -> DataFrame:
        return self._get("landed", lambda: tables.landed_files(self.spark, self.data_dir))

    @property
    def clean_customers(self) -> DataFrame:
        return self._get("clean_customers", lambda: clean.clean_customers(self.raw_customers), keep=True)

    @property
    def clean_orders(self) -> DataFrame:
        return self._get("clean_orders", lambda: clean.clean_orders(self.raw_orders, self.as_of))

    def order_lines(self, *columns: str) -> DataFrame:
        """Cleaned order lines with their phone and the named columns, scanning nothing that neither needs."""
        read = list(dict.fromkeys(["order_id", "mobile_number", "order_date_time", "sku_count", "total_amount", *columns]))
        raw = tables.read_table(self.spark, self.data_dir, "order_records").select(*read)
        raw = tables.spread(raw, ["order_id", "order_date_time"])
        return clean.clean_orders(raw, self.as_of, ["mobile_number", *columns])

    def silver_lines(self, *columns: str) -> DataFrame:
        """The lines of ``order_lines``, once for each customer who holds the phone, with the customer's region."""
        ensure_hashed_joins(self.spark)
        return self.order_lines(*columns).join(self.clean_customers.select("mobile_number", "region"), "mobile_number", "left")

    def counted_lines(self, *columns: str) -> DataFrame:
        """The lines of ``order_lines``, once each, with an amount that counts for every customer who holds the phone."""
        return enrich.amounts_for_holders(self.order_lines(*columns, "total_amount"), enrich.shared_phones(self.clean_customers))

    @property
    def silver_customers(self) -> DataFrame:
        return self._get("silver_customers", lambda: enrich.enrich_customers(self.clean_customers))

    @property
    def silver_orders(self) -> DataFrame:
        columns = ["order_id", "order_date_time", "sku_id", "sku_count", "total_amount"]
        return self._get("silver_orders", lambda: enrich.enrich_orders(self.order_lines(*columns), self.silver_customers))

    @property
    def kpi_lines(self) -> DataFrame:
        """The columns of the silver order table that the four KPIs read."""
        return self._get("kpi_lines", lambda: self.silver_lines("order_id", "order_date_time", "total_amount"), keep=True)
