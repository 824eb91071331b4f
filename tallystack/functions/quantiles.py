"""Exact quantiles without gathering the data in one task.

Spark's exact ``percentile`` keeps every distinct value of the input in the
final task. Here the values at the needed ranks are found by narrowing a
bracket around each rank with ``percentile_approx`` (whose rank error is
bounded) and counting how many values fall below and inside it, until the
bracket holds at most ``cap`` values (or ``cap / 2`` distinct ones, when
ties are many); only those are ranked exactly, as value counts. Each
narrowing step shrinks the bracket by roughly ``accuracy / 4``, so a billion
values need one or two steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CAP = 200_000
DEFAULT_ACCURACY = 10_000


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation as NumPy's default quantile method computes it."""
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def values_at_ranks(
    df: DataFrame, col: str, ranks: Sequence[int], cap: int = DEFAULT_CAP, accuracy: int = DEFAULT_ACCURACY
) -> dict[int, object]:
    """The value at each 0-based rank of ``col`` sorted ascending (nulls excluded)."""
    v = F.col(col)
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    lo: dict[int, object] = {r: None for r in ranks}
    hi: dict[int, object] = {r: None for r in ranks}
    found: dict[int, object] = {}

    def bracket(r: int):
        cond = F.lit(True)
        if lo[r] is not None:
            cond = cond & (F.col("v") >= F.lit(lo[r]))
        if hi[r] is not None:
            cond = cond & (F.col("v") <= F.lit(hi[r]))
        return cond

    def below(r: int):
        return F.col("v") < F.lit(lo[r]) if lo[r] is not None else F.lit(False)

    pending = sorted(set(ranks))
    while pending:
        aggs = []
        for i, r in enumerate(pending):
            aggs += [
                F.count_if(below(r)).alias(f"b{i}"),
                F.count_if(bracket(r)).alias(f"m{i}"),
                F.approx_count_distinct(F.when(bracket(r), F.col("v")), 0.01).alias(f"d{i}"),
            ]
        counts = values.agg(*aggs).first()
        small, large = [], []
        for i, r in enumerate(pending):
            b, m, d = counts[f"b{i}"], counts[f"m{i}"], counts[f"d{i}"]
            # Few values, or few distinct values (ties), can be ranked exactly.
            (small if m <= cap or d <= cap // 2 else large).append((r, b, m))
        if small:
            parts = None
            for i, (r, b, _m) in enumerate(small):
                part = (
                    values.where(bracket(r))
                    .groupBy("v")
                    .agg(F.count(F.lit(1)).alias("n"))
                    .select("v", "n", F.lit(i).alias("g"), F.lit(r - b).alias("want"))
                )
                parts = part if parts is None else parts.unionByName(part)
            upto = F.sum("n").over(Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
            ranked = parts.withColumn("upto", upto)
            hit = ranked.where((F.col("upto") > F.col("want")) & (F.col("upto") - F.col("n") <= F.col("want")))
            for row in hit.select("g", "v").collect():
                found[small[row["g"]][0]] = row["v"]
        next_pending = []
        for r, b, m in large:
            inside = values.where(bracket(r))
            frac = (r - b + 0.5) / m
            delta = 4.0 / accuracy
            probs = [max(0.0, frac - delta), min(1.0, frac + delta)]
            a, z = inside.agg(F.percentile_approx("v", probs, accuracy).alias("q")).first()["q"]
            lo[r], hi[r] = a, z
            next_pending.append(r)
        pending = next_pending
    return found


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], cap: int = DEFAULT_CAP) -> list[float | None]:
    """Exact linear-interpolated quantiles of ``col`` (NumPy's default method).

    For fraction q over n sorted values the result interpolates at 0-based
    position q*(n-1). Returns floats, or None for an empty input.
    """
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    positions = []
    for q in probs:
        pos = q * (n - 1)
        lo = math.floor(pos)
        positions.append((lo, min(lo + 1, n - 1), pos - lo))
    wanted = sorted({p for lo, hi, _ in positions for p in (lo, hi)})
    at = values_at_ranks(df, col, wanted, cap=cap)
    return [_lerp(float(at[lo]), float(at[hi]), t) for lo, hi, t in positions]
