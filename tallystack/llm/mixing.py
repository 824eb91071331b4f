"""Mix the sources of a corpus to target weights by Poisson replication.

A source's rate is how often each of its documents must occur on average for the source to reach its share of the
characters. Every document draws its own number of copies from a Poisson distribution with that rate: a number between
0 and 1 hashed from its id is looked up in the cumulative distribution. No document needs to know of any other, so a
source may be of any size, and the same seed always gives the same mix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.sources.tables import read_table

SEED = 17
BROADCAST_SOURCES = 10_000


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """The smallest count whose probability shows in a hashed number, and P(X <= k) from it on, up to the largest such count."""
    if rate <= 0:
        return 0, np.ones(1)
    spread = 12 * math.sqrt(rate) + 20
    least = max(0, math.floor(rate - spread))
    counts = np.arange(least + 1, math.ceil(rate + spread) + 1)
    first = least * math.log(rate) - rate - math.lgamma(least + 1)
    return least, np.cumsum(np.exp(np.cumsum(np.concatenate([[first], math.log(rate) - np.log(counts)]))))


def _poisson_tables(rates: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([poisson_table(rate) for rate in rates], columns=["least", "sums"])


def source_rates(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(source, rate, least, sums) for each source, so that the mix is about as long as the corpus.

    ``weights`` are relative shares of the characters; sources that it lacks get none. Without it all sources weigh the same.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("size"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        weight = F.coalesce(F.get(F.array(*[F.lit(float(w)) for w in weights.values()]), F.array_position(F.array(*map(F.lit, weights)), F.col("source")).cast("int") - 1), F.lit(0.0))
    weighed = sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)).checkpoint()
    total, weight_sum = weighed.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.when(F.col("size") > 0, F.col("weight") / (weight_sum or 1.0) * (total or 0) / F.col("size")).otherwise(1.0)
    table = F.pandas_udf(_poisson_tables, "least int, sums array<double>")
    return weighed.select("source", rate.alias("rate")).withColumn("table", table("rate")).select("source", "rate", "table.*")


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """The documents' columns and ``copy`` (from 1), one row for each copy, in a global random order.

    ``documents`` has a unique ``doc_id``, ``text`` and ``source``. Documents of a null source form a source of their
    own, and a source without any text keeps each document once. A column ``copy`` of the input is replaced.
    """
    rates = source_rates(documents, weights).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = documents.drop("copy").select(F.struct("*").alias("row"))
    drawn = F.shiftrightunsigned(F.xxhash64("row.doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.col("least") + F.size(F.filter("sums", lambda p: p <= drawn))
    wanted = rows.join(rates, F.col("row.source").eqNullSafe(F.col("source"))).select("row", copies.alias("copies")).where("copies > 0")
    copied = wanted.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    keyed = copied.withColumn("order", F.xxhash64("row.doc_id", "copy", F.lit(seed + 1)))
    return keyed.repartition("order").sortWithinPartitions("order").select("row.*", "copy")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that every source has the same share of the characters."""
    return mix_sources(read_table(spark, data_dir, "documents"))
