"""Pairs of neighbouring documents, and the fingerprint digest against a plain version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallystack.llm import fingerprints
from tallystack.llm.neighbours import map_with_next


@pytest.fixture
def joined():
    def join(texts: list[str], following: list[str]) -> list[pa.Array]:
        return [pa.array([f"{a}|{b}" for a, b in zip(texts, following)], pa.string())]

    return join


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_every_document_meets_the_next(spark, joined, count):
    ids = [7 * i - 500 for i in range(count)]
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else f"t{i}", "x") for i in ids], "doc_id long, text string, pair string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = map_with_next(rows, joined, "pair string").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    text = {i: "" if i % 5 == 0 else f"t{i}" for i in ids}
    assert sorted(map(tuple, got)) == [(i, f"{text[i]}|{text[j]}") for i, j in zip(ids, [*ids[1:], *ids[:1]])]


def test_repeated_and_missing_ids(spark, joined):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "n"), (2, "b")], "doc_id long, text string")
    got = map_with_next(rows.select("doc_id", "text", F.lit(1).alias("edge")), joined, "pair string").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "a|a"), (1, "a|b"), (2, "b|n"), (None, "n|a")]


def plain_fingerprint(text: str) -> tuple[int, list[int]]:
    data = text.encode()
    a, b, c = fingerprints._TABLES
    counts = Counter(int(a[x] ^ b[y] ^ c[z]) for x, y, z in zip(data, data[1:], data[2:]))
    ordered = sorted(counts.get(i, 0) for i in range(256))
    cuts = [ordered[63], ordered[127], ordered[191]]
    return min(255, round(8 * np.log2(1 + len(data)))), [sum(counts.get(i, 0) > cut for cut in cuts) for i in range(256)]


def test_digest_equals_a_plain_count():
    rng = random.Random(2)
    texts = ["", "ab", "é", "abc", "word " * 50] + ["".join(rng.choices("abcdefgh é", k=n)) for n in (10, 300, 5000)]
    prints = fingerprints.fingerprint_texts(pa.array(texts))
    plain = [plain_fingerprint(t) for t in texts]
    for row, (length, quartiles) in zip(prints, plain):
        assert row[0] == length
        assert [(byte >> s) & 3 for byte in row[1:].tolist() for s in (6, 4, 2, 0)] == quartiles
    for i, (length, quartiles) in enumerate(plain):
        for j, (other_length, others) in enumerate(plain):
            differ = sum([0, 1, 2, 6][abs(x - y)] for x, y in zip(quartiles, others)) + min(abs(length - other_length), 32)
            assert fingerprints.likeness_of(prints[i : i + 1], prints[j : j + 1])[0] == pytest.approx(1 - min(differ, 544) / 544)
