"""Bucket labels and lookups used by enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four sales regions; anything else is cleaned to UNKNOWN_REGION.
SALES_REGIONS = ["North", "South", "East", "West"]
UNKNOWN_REGION = "Unknown"

# Region to region group.
REGION_GROUPS = {
    "North": "Northern",
    "South": "Southern",
    "East": "Eastern",
    "West": "Western",
    "Unknown": "Other",
}

# Order total bands, closed on the left: [0,100) [100,500) [500,1000) [1000,inf).
ORDER_SIZE_EDGES = [0, 100, 500, 1000]
ORDER_SIZE_LABELS = ["Small", "Medium", "Large", "VIP"]

# UTC hour bands, closed on the left: [0,6) [6,12) [12,18) [18,24).
DAYPART_EDGES = [0, 6, 12, 18]
DAYPART_LABELS = ["Night", "Morning", "Afternoon", "Evening"]


def interval_label(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by left-closed intervals [edges[i], edges[i+1]); the last is open-ended.

    Values below the first edge, and null, give null.
    """
    expr = None
    for i, (lo, label) in enumerate(zip(edges, labels)):
        cond = c >= F.lit(lo)
        if i + 1 < len(edges):
            cond = cond & (c < F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def lookup(c: Column, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive dictionary lookup; unmapped values and null give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)
