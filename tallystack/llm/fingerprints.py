"""Fixed-size document fingerprints that stay alike when a text is edited.

Every three neighbouring bytes are hashed into one of 256 buckets. The fingerprint says for each bucket in which
quartile of the document's own bucket counts it lies, and how long the text is, so it depends neither on where a
passage stands nor on the absolute counts. Two fingerprints are compared by a difference score with an upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystack.llm.words import chunks, text_view

BUCKETS = 256
LENGTH_STEPS = 8  # steps of the length code for each doubling
MOST_LENGTH_DIFFERENCE = 32
#: Opposite quartiles weigh double.
QUARTILE_DIFFERENCE = np.array([0, 1, 2, 6])
BOUND = 2 * BUCKETS + MOST_LENGTH_DIFFERENCE

_random = np.random.default_rng(5)
_TABLES = [_random.permutation(256).astype(np.uint8) for _ in range(3)]


def fingerprint_texts(column: pa.Array) -> np.ndarray:
    """One row of bytes for each text: its length code, then four bucket quartiles to a byte."""
    data, offsets = text_view(column)
    sizes = np.diff(offsets)
    counts = np.zeros(len(sizes) * BUCKETS, np.int64)
    if len(data) > 2:
        buckets = _TABLES[0][data[:-2]] ^ _TABLES[1][data[1:-1]] ^ _TABLES[2][data[2:]]
        places = np.repeat(np.arange(0, len(sizes) * BUCKETS, BUCKETS), sizes)[:-2]
        inside = places == np.repeat(np.arange(0, len(sizes) * BUCKETS, BUCKETS), sizes)[2:]
        counts = np.bincount((places + buckets)[inside], minlength=len(counts))
    counts = counts.reshape(-1, BUCKETS)
    ordered = np.sort(counts, axis=1)
    quartiles = sum((counts > ordered[:, i * BUCKETS // 4 - 1, None]).astype(np.uint8) for i in (1, 2, 3))
    packed = (quartiles[:, 0::4] << 6) | (quartiles[:, 1::4] << 4) | (quartiles[:, 2::4] << 2) | quartiles[:, 3::4]
    lengths = np.round(LENGTH_STEPS * np.log2(1 + sizes)).clip(0, 255).astype(np.uint8)
    return np.concatenate([lengths[:, None], packed], axis=1)


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints in lower-case hexadecimal; ``columns`` maps text to fingerprint names.

    A null text counts as empty, and texts of under three bytes differ only by length. Equal texts have equal
    fingerprints. The other columns are kept.
    """
    kept = [c for c in texts.columns if c not in columns]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, next(iter(columns))):
            prints = [in_hexadecimal(fingerprint_texts(chunk.column(c))) for c in columns]
            yield pa.record_batch([*(chunk.column(c) for c in kept), *prints], names=[*kept, *columns.values()])

    schema = texts.select(*kept, *[F.lit("").alias(name) for name in columns.values()]).schema
    return texts.select(*kept, *columns).mapInArrow(compute, schema)


def in_hexadecimal(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def likeness_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How alike the rows of two tables of fingerprints are: 1 for equal ones, 0 at the bound of the difference score."""
    a, b = (np.stack([(rows[:, 1:] >> s) & 3 for s in (6, 4, 2, 0)], axis=2).reshape(len(rows), BUCKETS).astype(int) for rows in (left, right))
    differ = QUARTILE_DIFFERENCE[np.abs(a - b)].sum(axis=1)
    differ = differ + np.minimum(np.abs(left[:, 0].astype(int) - right[:, 0]), MOST_LENGTH_DIFFERENCE)
    return 1 - np.minimum(differ, BOUND) / BOUND


def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    both = (left.notna() & right.notna()).to_numpy()
    result = np.full(len(left), np.nan)
    if both.any():
        sides = (np.frombuffer(bytes.fromhex("".join(side[both])), np.uint8).reshape(both.sum(), -1) for side in (left, right))
        result[both] = likeness_of(*sides)
    return pd.Series(result).astype(object).where(both, None)


def likeness(left: str, right: str) -> Column:
    """``likeness_of`` two fingerprint columns in hexadecimal; null if either is."""
    return F.pandas_udf(_likeness, "double")(F.col(left), F.col(right))
