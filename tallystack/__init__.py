"""tallystack: customer and order analytics on Spark.

Raw customer extracts (CSV) and order-line extracts (XML) move through three
layers: bronze keeps every value as text with lineage, silver cleans, checks
and enriches the records, and gold computes the business KPIs, extra metrics
and report datasets. Every step is a function from DataFrames to DataFrames,
so Catalyst plans the whole flow and the work runs on the executors.
"""

from tallystack.settings import DEFAULT_AS_OF, RunSettings

__all__ = ["DEFAULT_AS_OF", "RunSettings"]
