"""Offered products against a plain ranking of all products for each phone."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tallystack.plans import jobs
from tallystack.plans.inputs import Inputs
from tallystack.settings import utc_instant

LINES = "mobile_number string, sku_id string, order_date_time timestamp"
EARLY, CUTOFF = datetime(2025, 1, 1), "2025-06-01 00:00:00"


def plain_groups(baskets: dict[str, set[str]]) -> dict[str, str]:
    """A name for the group of each product; products of one basket share it."""
    group = {sku: sku for skus in baskets.values() for sku in skus}
    for skus in baskets.values():
        names = {group[sku] for sku in skus}
        for sku in [s for s, name in group.items() if name in names] if len(names) > 1 else []:
            group[sku] = min(names)
    return group


def check(got, baskets: dict[str, set[str]]) -> None:
    """Every phone's products are new to it, and none that it lacks is in its own group or better known than one it got."""
    buyers, group = Counter(sku for skus in baskets.values() for sku in skus), plain_groups(baskets)
    offered = defaultdict(dict)
    for phone, rank, sku in got:
        assert rank not in offered[phone]
        offered[phone][rank] = sku
    assert set(offered) == {phone for phone, skus in baskets.items() if len(skus) < len(buyers)}
    for phone, ranks in offered.items():
        own = group[next(iter(baskets[phone]))]
        standing = lambda sku: (group[sku] != own, -buyers[sku])
        skus = [ranks[i] for i in range(1, len(ranks) + 1)]
        assert len(set(skus)) == len(skus) and not set(skus) & baskets[phone]
        assert [standing(s) for s in skus] == sorted(standing(s) for s in buyers if s not in baskets[phone])[:10]


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_offers_of_the_tables(spark, request, size):
    folder = request.getfixturevalue(size)
    lines = Inputs(spark, folder).order_lines("order_date_time", "sku_id")
    baskets = defaultdict(set)
    for phone, sku in lines.where((F.col("order_date_time") < utc_instant(CUTOFF)) & (F.col("sku_id") != "")).select("mobile_number", "sku_id").collect():
        if phone:
            baskets[phone].add(sku)
    check([tuple(r) for r in jobs.product_recommendations(spark, folder, cutoff=CUTOFF).collect()], baskets)
