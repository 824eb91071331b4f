"""Remove long byte strings that occur more than once in a corpus, by a distributed merge sort of text suffixes.

Sorting a suffix for every byte is not needed: each window of ``length`` bytes is represented by the anchor in it, the
``GRAM``-byte string with the smallest hash. Equal windows have their anchors at the same place, so a repeated window
shows as two anchors that agree on enough bytes to the right and to the left.

1. Find the anchors, and keep those whose gram occurs more than once.
2. Each task sorts the suffixes that start at its anchors and front-codes them: of each suffix only the bytes that the
   one before lacks are sent. Equal suffixes with equal left contexts are sent once.
3. Ranges of suffixes are merged with a loser tree that knows the common prefix of every suffix with the last one put
   out. It compares two suffixes only from where their known prefixes end, and yields the common prefixes of neighbours.
4. These, and the same for the left contexts, tell which windows around an anchor repeat.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.llm.words import chunks, mixed, text_view
from tallystack.sources.tables import read_table

LENGTH = 400
GRAM = 64
RUN_BYTES = 12_000_000
RANGE_SUFFIXES = 20_000
SHARES = 1000

_random = np.random.default_rng(11)
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEPS = _random.integers(1, 2**63, GRAM.bit_length(), dtype=np.uint64) | np.uint64(1)
_PLACE = np.uint64((1 << 31) - 1)

RUNS = "part int, shared array<int>, tails array<binary>, lefts array<binary>, copies array<int>, doc_ids array<long>, places array<int>"


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions of the anchors of all windows of ``length`` bytes within a text, and their gram hashes."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, span = _CODES[data], 1
    while span < GRAM:
        grams = grams[:-span] * _STEPS[span.bit_length()] + grams[span:]
        span *= 2
    grams = mixed(grams)
    least, width, span = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    whole = np.ones(len(data), bool)
    for start, end in zip(offsets[:-1], offsets[1:]):
        whole[max(start, end - length + 1) : end] = False
    places = (least & _PLACE)[whole[: len(least)]].astype(np.int64)
    if len(places):
        places = places[np.concatenate([[True], places[1:] != places[:-1]])]
    return places, grams[places].astype(np.int64)


def _heads(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The first eight bytes of each suffix as a number that sorts like them."""
    value = np.zeros(len(places), np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | data[places + i]
    return (value ^ np.uint64(1 << 63)).astype(np.int64)


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, place, head) of the anchors whose gram occurs at more than one place.

    The anchors of a very frequent gram are dealt over many tasks.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            data, offsets = text_view(chunk.column("text"))
            places, grams = anchors(data, offsets, length)
            row = np.searchsorted(offsets, places, "right") - 1
            ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)[row]
            yield pa.record_batch(
                [ids, (places - offsets[row]).astype(np.int32), grams, _heads(data, places)], names=["doc_id", "place", "gram", "head"]
            )

    found = texts.where("doc_id is not null").mapInArrow(find, "doc_id long, place int, gram long, head long")
    often = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    share = max(1, math.ceil((often.agg(F.sum("n")).first()[0] or 0) / SHARES))
    dealt = often.select("gram", F.ceil(F.col("n") / share).cast("int").alias("shares"))
    busy = dealt.where("shares > 1")  # at most SHARES grams, since each holds more than one share of all anchors
    salt = F.pmod(F.xxhash64("doc_id", "place"), F.coalesce("shares", F.lit(1))).cast("int")
    salted = found.join(F.broadcast(busy), "gram", "left").withColumn("salt", salt)
    known = dealt.select("gram", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("salt"))
    return salted.join(known, ["gram", "salt"], "left_semi").select("doc_id", "place", "head")


def common_prefix(a: bytes, b: bytes, start: int) -> int:
    """Length of the common prefix of two strings that are known to agree on ``start`` bytes."""
    end = min(len(a), len(b))
    while start < end:
        n = min(64, end - start)
        if differ := int.from_bytes(a[start : start + n], "big") ^ int.from_bytes(b[start : start + n], "big"):
            return start + n - (differ.bit_length() + 7) // 8
        start += n
    return end


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted, front-coded runs; yields (run, index in it, common prefix with the one yielded before).

    A run lists for each string its common prefix with the string before and the bytes after that prefix. Every
    string waiting in the tree carries its common prefix with the string that last beat it, so of two strings the
    one with the longer known prefix is smaller, and only equal ones are compared, from that length on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [tails[0] if tails else None for _, tails in runs] + [None] * (size - len(runs))
    shared, at, losers = [0] * size, [0] * size, [0] * size

    def beats(a: int, b: int) -> bool:
        """Whether run a's string comes before run b's; the loser's known prefix is brought up to date."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return y is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        n = common_prefix(x, y, shared[a])
        first = x[n : n + 1] < y[n : n + 1] or (x[n : n + 1] == y[n : n + 1] and a < b)
        shared[b if first else a] = n
        return first

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    run = winners[1] if size > 1 else 0
    while (last := heads[run]) is not None:
        yield run, at[run], shared[run]
        at[run] += 1
        known, tails = runs[run]
        if at[run] < len(tails):
            shared[run] = known[at[run]]
            heads[run] = last[: shared[run]] + tails[at[run]]
        else:
            heads[run] = None
        node = (run + size) // 2
        while node:
            if not beats(run, losers[node]):
                run, losers[node] = losers[node], run
            node //= 2


def repeated_reach(shared: np.ndarray, rights: np.ndarray, lefts: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in order, how far the first and the last repeated window around each anchor start before it.

    ``shared`` holds common prefixes with the suffix before, ``rights`` the suffix lengths, ``lefts`` the reversed
    contexts and ``copies`` how often each occurs. A window that starts x bytes before its anchor repeats if
    another suffix has the same x bytes to the left and length - x to the right. No repeat gives -1 for both.
    """
    n = len(rights)
    order = sorted(range(n), key=lefts.__getitem__)
    left_shared, rank = np.zeros(n, np.int64), np.empty(n, np.int64)
    for i in range(1, n):
        left_shared[i] = common_prefix(lefts[order[i - 1]], lefts[order[i]], 0)
    rank[order] = np.arange(n)
    left_sizes = np.fromiter(map(len, lefts), np.int64, n)
    furthest, nearest = np.full(n, -1), np.full(n, -1)
    for x in range(length - GRAM + 1):
        usable = np.flatnonzero((rights >= length - x) & (left_sizes >= x))
        keys = np.cumsum(shared < length - x)[usable] * (n + 1) + np.cumsum(left_shared < x)[rank[usable]]
        by_key = np.argsort(keys, kind="stable")
        same = keys[by_key][1:] == keys[by_key][:-1]
        twice = copies[usable] > 1
        twice[by_key[1:][same]] = True
        twice[by_key[:-1][same]] = True
        found = usable[twice]
        furthest[found] = x
        nearest[found[nearest[found] < 0]] = x
    return furthest, nearest


def _sorted_runs(contexts: dict[tuple[bytes, bytes], list[tuple[int, int]]], splits: list[int]) -> Iterator[pa.RecordBatch]:
    """One front-coded run for each range that has suffixes."""
    parts: dict[int, list] = {}
    for right, left in sorted(contexts):
        head = int.from_bytes(right[:8], "big") - (1 << 63)
        shared, tails, lefts, copies, ids, places, last = parts.setdefault(bisect_right(splits, head), [[], [], [], [], [], [], [b""]])
        n = common_prefix(last[0], right, 0)
        last[0] = right
        members = contexts[right, left]
        shared.append(n)
        tails.append(right[n:])
        lefts.append(left)
        copies.append(len(members))
        ids.extend(doc_id for doc_id, _ in members)
        places.extend(place for _, place in members)
    for part, columns in parts.items():
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int32()]
        arrays = [pa.array([x], pa.list_(kind)) for x, kind in zip(columns, kinds)]
        yield pa.record_batch([pa.array([part], pa.int32()), *arrays], names=["part", "shared", "tails", "lefts", "copies", "doc_ids", "places"])


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, spans): for each text with repeats, byte spans that cover every repeated string of ``length`` bytes."""
    places = repeated_anchors(texts, length).checkpoint()
    ranges = max(1, places.count() // RANGE_SUFFIXES)
    steps = [i / ranges for i in range(1, ranges)]
    splits = sorted(set(places.agg(F.percentile_approx("head", steps, 10 * ranges)).first()[0])) if steps else []
    by_text = places.groupBy("doc_id").agg(F.sort_array(F.collect_list("place")).alias("places"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
        held = 0
        for chunk in chunks(batches, "text"):
            data, offsets = text_view(chunk.column("text"))
            for i, (doc_id, found) in enumerate(zip(chunk.column("doc_id").to_pylist(), chunk.column("places").to_pylist())):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                for place in found:
                    left = text[max(0, place + GRAM - length) : place][::-1]
                    members = contexts.setdefault((text[place : place + length], left), [])
                    held += 24 if members else 2 * length
                    members.append((doc_id, place))
                if held > RUN_BYTES:
                    yield from _sorted_runs(contexts, splits)
                    contexts, held = {}, 0
        yield from _sorted_runs(contexts, splits)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        order = list(merge_runs([(row["shared"], row["tails"]) for row in rows]))
        shared = np.array([n for _, _, n in order])
        rights = np.array([rows[r]["shared"][i] + len(rows[r]["tails"][i]) for r, i, _ in order])
        copies = np.array([rows[r]["copies"][i] for r, i, _ in order])
        furthest, nearest = repeated_reach(shared, rights, [rows[r]["lefts"][i] for r, i, _ in order], copies, length)
        firsts = [np.cumsum([0, *row["copies"]]) for row in rows]
        ids, starts, ends = [], [], []
        for (r, i, _), far, near in zip(order, furthest.tolist(), nearest.tolist()):
            if far >= 0:
                for k in range(firsts[r][i], firsts[r][i + 1]):
                    place = rows[r]["places"][k]
                    ids.append(rows[r]["doc_ids"][k])
                    starts.append(place - far)
                    ends.append(place - near + length)
        return pa.table([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["doc_id", "start", "end"])

    sent = texts.join(by_text, "doc_id").select("doc_id", "text", "places").mapInArrow(runs, RUNS)
    found = sent.groupBy("part").applyInArrow(merge, "doc_id long, start int, end int")
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text without the strings of ``length`` bytes that start at two places or more.

    ``documents`` has a unique integer ``doc_id`` and ``text`` (null: empty); other columns are ignored. ``spans`` are
    the maximal removed byte ranges, end exclusive; ``kept`` is the rest, which may cut a character. A repeat may lie
    in the same document and overlap itself, but never runs from one document into another. A repeated row counts as
    a second document; a row without an id is kept whole and compared with none.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            data, offsets = text_view(chunk.column("text"))
            removed, kept = [], []
            for i, found in enumerate(chunk.column("spans").to_pylist()):
                text, merged, at, parts = data[offsets[i] : offsets[i + 1]].tobytes(), [], 0, []
                for span in found or []:
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                for span in merged:
                    parts.append(text[at : span["start"]])
                    at = span["end"]
                removed.append(merged)
                kept.append(b"".join([*parts, text[at:]]))
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            sizes = pa.array(np.diff(offsets), pa.int64())
            yield pa.record_batch([chunk.column("doc_id"), sizes, spans, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    return texts.join(repeated_spans(texts, length), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeats of 400 bytes takes from each document, a digest of what it keeps, and the kept text.

    Where a character was cut, the kept text has a replacement character; the digest is of the bytes.
    """
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )
