"""Byte, word and shingle views of Arrow text columns, hashed for a whole batch at once with numpy.

A word is a run of ASCII letters, digits and non-ASCII bytes; ASCII case is folded. A shingle is a run of
consecutive words; a text with fewer words than a shingle needs has one shingle of all its words, and a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 21

_random = np.random.default_rng(20240229)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)
IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_WORD_STEPS = _random.integers(1, 2**63, SHINGLE_WORDS * 8, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets into them; nulls count as empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = text_view(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE_BASE)):
            steps = np.full(max(size, CHUNK_BYTES), base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:size], _powers["down"]


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word; a word never crosses from one text to the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = IS_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of non-empty byte runs, equal for runs that differ only in ASCII case."""
    up, down = _power_tables(len(data))
    total = np.cumsum(BYTE_CODES[data] * up)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mixed((total[ends - 1] - before) * down[starts])


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every shingle, in text order."""
    starts, ends = word_runs(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = run_hashes(data, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(text, minlength=len(offsets) - 1)
    full = max(0, len(words) - size + 1)
    hashes = np.zeros(full, np.uint64)
    for i in range(size):
        hashes += words[i : i + full] * _WORD_STEPS[i]
    whole = text[:full] == text[size - 1 :] if full else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.cumsum(counts) - counts
        rest = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            has = counts[short] > i
            rest[has] += words[first[short[has]] + i] * _WORD_STEPS[i]
        texts = np.concatenate([text[:full][whole], short])
        order = np.argsort(texts, kind="stable")
        return texts[order], mixed(np.concatenate([hashes[whole], rest]))[order]
    return text[:full][whole], mixed(hashes[whole])
