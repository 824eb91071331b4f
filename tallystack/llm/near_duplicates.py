"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

1. Count in how many documents each shingle occurs. Counts are kept per hash bucket in a table of fixed size, so
   all documents count and the table can be broadcast at any corpus size; shingles that share a bucket share a
   count.
2. Draw consistent weighted samples (Ioffe's improved scheme) of each document's shingles, weighted by term
   frequency times inverse document frequency. Two documents agree on a sample with a probability equal to
   their weighted Jaccard similarity.
3. Bands of ``ROWS`` samples are bucket keys. Equal texts enter a bucket once. Every two texts of a bucket are compared
   by their exact weighted Jaccard similarity. Large buckets are cut into blocks, and each two blocks meet in a cell of
   their own, so the work of one bucket is spread over many tasks.
4. A cell returns its texts with the number of texts they are like and the smallest one they are linked to, not its
   pairs. These links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.llm.words import CHUNK_BYTES, chunks, mixed, shingles, text_view
from tallystack.operators.components import connected_components
from tallystack.sources.tables import read_table

SIMILARITY = 0.8
BANDS, ROWS = 8, 3  # a pair at similarity 0.8 shares a bucket with probability 0.997
BLOCK_TEXTS = 1024
BLOCK_COLUMNS = 4096
BUCKETS = 1 << 18

_random = np.random.default_rng(7)
_STEPS = _random.integers(1, 2**63, BANDS * ROWS + 8, dtype=np.uint64) | np.uint64(1)
_GAMMA = _random.gamma(2.0, 1.0, 1 << 16)
_LOG_GAMMA = np.log(_random.gamma(2.0, 1.0, 1 << 16))
_UNIFORM = _random.random(1 << 16)
_LOW = np.uint64(0xFFFF)


def shingle_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, 48-bit shingle hash, occurrences), each shingle of a text once, sorted by both."""
    text, hashes = shingles(*text_view(column))
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    return (keys[first] >> np.uint64(48)).astype(np.int64), keys[first] & np.uint64(0xFFFFFFFFFFFF), counts


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """Weight of each hash bucket: log(1 + documents / documents with a shingle in it)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for chunk in chunks(batches, "text"):
            found += np.bincount(_buckets(shingle_counts(chunk.column(0))[1]), minlength=BUCKETS)
            rows += chunk.num_rows
        used = np.flatnonzero(found)
        yield pa.record_batch([np.append(used, -1), np.append(found[used], rows)], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # BUCKETS + 1 rows at most
    buckets, n = table["bucket"].to_numpy(), table["n"].to_numpy()
    frequency = np.ones(BUCKETS)
    frequency[buckets[buckets >= 0]] = n[buckets >= 0]
    return np.log1p(n[buckets < 0].sum() / frequency)


def band_keys(column: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the texts that have words, and their BANDS bucket keys."""
    text, hashes, counts = shingle_counts(column)
    if not len(text):
        return np.zeros(0, np.int64), np.zeros((0, BANDS), np.int64)
    log_weight = np.log(counts * idf[_buckets(hashes)])
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    keys = np.zeros((len(first), BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        draw = mixed(hashes * _STEPS[k])
        r, c, b = _GAMMA[draw >> np.uint64(48)], _LOG_GAMMA[(draw >> np.uint64(32)) & _LOW], _UNIFORM[(draw >> np.uint64(16)) & _LOW]
        t = np.floor(log_weight / r + b)
        rank = ((c - r * (t - b + 1) + 256) * (1 << 23)).clip(0, 2**32 - 1).astype(np.uint64)
        sample = (draw ^ (t.astype(np.int64).astype(np.uint64) * _STEPS[-1])) & np.uint64(0xFFFFFFFF)
        keys[:, k // ROWS] += np.minimum.reduceat((rank << np.uint64(32)) | sample, first) * _STEPS[k % ROWS]
    return text[first], mixed(keys).astype(np.int64)


def weighted_jaccard(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Similarity of each text on the left (rows) to each on the right: sum of the smaller shingle weights over sum of the larger ones.

    The n-th occurrence of a shingle in a text counts as a shingle of its own, so that the smaller weights of two texts
    add up to a product of 0/1 vectors.
    """
    texts, keys, weights = [], [], []
    for side in (left, right):
        text, hashes, counts = shingle_counts(side)
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        texts.append(np.repeat(text, counts))
        keys.append(mixed(np.repeat(hashes, counts) + nth.astype(np.uint64) * _STEPS[-1]))
        weights.append(np.repeat(idf[_buckets(hashes)], counts))
    total = np.add.outer(*[np.bincount(t, w, minlength=len(side)) for t, w, side in zip(texts, weights, (left, right))])
    shared = np.intersect1d(*keys)
    least = np.zeros(total.shape)
    if len(shared):
        places = [np.searchsorted(shared, k).clip(max=len(shared) - 1) for k in keys]
        known = [shared[p] == k for p, k in zip(places, keys)]
        for start in range(0, len(shared), BLOCK_COLUMNS):
            width = min(BLOCK_COLUMNS, len(shared) - start)
            sides = [np.zeros((n, width)) for n in total.shape]
            for i, (matrix, value) in enumerate(zip(sides, (weights[0], np.ones(len(keys[1]))))):
                here = known[i] & (places[i] >= start) & (places[i] < start + width)
                matrix[texts[i][here], places[i][here] - start] = value[here]
            least += sides[0] @ sides[1].T
    return least / np.maximum(total - least, 1e-12)


def _cells(signed: DataFrame) -> DataFrame:
    """(doc_id, bands, band, key, low, high, block): texts to compare, those of block ``low`` with those of block ``high``.

    Rows of one (band, key, low, high) are a cell. Of buckets that hold the same texts only that of the first band is kept.
    """
    postings = signed.select("doc_id", "size", "bands", F.posexplode("bands").alias("band", "key"))
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"members{i}") for i in range(2)]
    buckets = postings.groupBy("band", "key").agg(F.count(F.lit(1)).alias("texts"), F.sum("size").alias("bytes"), *members).where("texts > 1")
    buckets = buckets.groupBy("texts", "bytes", "members0", "members1").agg(F.min(F.struct("band", "key")).alias("bucket"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("bytes") / CHUNK_BYTES)).cast("int")
    dealt = postings.drop("size").join(buckets.select("bucket.*", blocks.alias("blocks")), ["band", "key"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("doc_id", "bands", "band", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")


def _linked(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each id on the left and on the right is linked to, directly or through others."""
    a, b = np.nonzero(near)
    low, high = left.copy(), right.copy()
    while True:
        before = low.copy(), high.copy()
        np.minimum.at(high, b, low[a])
        np.minimum.at(low, a, high[b])
        if (low == before[0]).all() and (high == before[1]).all():
            return low, high


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id, links): one row per document, ``group_id`` the smallest doc_id of its group.

    ``documents`` has a unique integer ``doc_id`` and ``text``; other columns are ignored. ``links`` counts the
    different texts that share a bucket with the document's and are as similar as asked. Documents of equal text always share a group; a null text counts as empty, and texts
    without words match only equal ones. A document like no other is its own group.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    idf = inverse_document_frequency(texts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            rows, keys = band_keys(chunk.column("text"), idf)
            lengths = np.zeros(chunk.num_rows + 1, np.int32)
            lengths[rows + 1] = BANDS
            bands = pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), keys.ravel())
            sizes = np.diff(text_view(chunk.column("text"))[1])
            yield pa.record_batch([chunk.column("doc_id"), chunk.column("digest"), sizes, bands], names=["doc_id", "digest", "size", "bands"])

    signed = texts.withColumn("digest", F.unhex(F.md5("text"))).mapInArrow(sign, "doc_id long, digest binary, size long, bands array<long>")
    signed = signed.checkpoint()
    firsts = signed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.min_by(F.struct("bands", "size"), "doc_id").alias("signature"))
    cells = _cells(firsts.select(F.col("first").alias("doc_id"), "signature.*")).checkpoint()

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        band, _, low, high = (k.as_py() for k in key)
        block, ids = table["block"].to_numpy(), table["doc_id"].to_numpy()
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        text = table["text"].combine_chunks()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        near = weighted_jaccard(text.take(pa.array(left)), text.take(pa.array(right)), idf) >= similarity
        for earlier in range(band):  # a pair counts in the first bucket that it shares
            near &= bands[left, earlier][:, None] != bands[right, earlier]
        if low == high:
            near = np.triu(near, 1)
        found = [*zip((left, right), _linked(near, ids[left], ids[right]), (near.sum(1), near.sum(0)))]
        rows, roots, links = (np.concatenate(x) for x in zip(*found))
        some = links > 0
        return pa.table([ids[rows[some]], roots[some], links[some]], names=["doc_id", "root", "links"])

    sides = texts.join(cells, "doc_id").groupBy("band", "key", "low", "high")
    links = sides.applyInArrow(compare, "doc_id long, root long, links long").checkpoint()
    groups = connected_components(links, "doc_id", "root")
    degree = links.groupBy(F.col("doc_id").alias("node")).agg(F.sum("links").alias("links"))
    distinct = (
        firsts.select("digest", "first")
        .join(groups, F.col("first") == F.col("node"), "left").drop("node")
        .join(degree, F.col("first") == F.col("node"), "left")
        .select("digest", F.coalesce("component", "first").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    return signed.select("doc_id", "digest").join(distinct, "digest").select("doc_id", "group_id", "links")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
