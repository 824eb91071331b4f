"""Token counts, clusters and infilling against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystack.llm import clusters, infilling, token_counts
from tallystack.llm.packing import default_tokenizer

# Fragments made up for the test; they meet at all kinds of borders between words.
FRAGMENTS = ["'s", "'S", "'re", "'ll", "'l", "'", "", " ", "  ", "\n", "\t", "\xa0", "a", "don't", "!!", "123", "é", "漢字", "😀", "٣", "\x1c", "<|endoftext|>", "<|endof", "text|>", "<P>", "xx"]
SCHEMA = "doc_id long, text string, n_tokens string, piece string, form string"


def odd_texts(count: int) -> list[str | None]:
    rng = random.Random(4)
    return [None, "", *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 15))) for _ in range(count))]


@pytest.fixture(scope="module")
def odd_rows(spark):
    texts = odd_texts(300)
    rows = [*enumerate(texts), (5, texts[5]), (5, "another text of the same id"), (None, "no id")]
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in rows], SCHEMA)


def library_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_equal_the_library():
    rng = random.Random(5)
    long = ["".join(rng.choices("abcdeé", k=n)) for n in (399, 400, 401, 9000)] + ["a" * n for n in (2, 3, 399, 1001)] + ["aab" * 700]
    texts = odd_texts(5000) + long
    got = token_counts.count_batch(pa.array(texts), token_counts.vocabulary(default_tokenizer()))
    assert got.tolist() == library_counts(texts)


def test_words_are_forgotten_when_too_many(monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 50)
    vocab = token_counts.Vocabulary(default_tokenizer())
    texts = odd_texts(200)
    for part in (texts[:100], texts[100:], texts[:100]):
        assert token_counts.count_batch(pa.array(part), vocab).tolist() == library_counts(part)
        assert len(vocab._words) <= 300


def test_count_tokens_of_rows(odd_rows):
    got = token_counts.count_tokens(odd_rows, default_tokenizer())
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
    rows = odd_rows.select("doc_id", "text").collect()
    want = [(r[0], len((r[1] or "").encode()), n) for r, n in zip(rows, library_counts([r[1] for r in rows]))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(odd_rows.limit(0), default_tokenizer()).count() == 0


def test_document_token_counts(spark, odd):
    got = {r["doc_id"]: r for r in token_counts.document_token_counts(spark, odd).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    want = dict(zip(texts, library_counts(list(texts.values()))))
    assert {i: r["n_tokens"] for i, r in got.items()} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 512) for r in got.values())


def plain_clusters(rows: list[tuple[int, list[int]]], count: int, rounds: int, seed: int):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        chosen = [nearest(v)[1] for _, v in rows]
        for j in range(len(centroids)):
            members = [v for (_, v), c in zip(rows, chosen) if c == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize("count,rounds", [(7, 4), (1, 1), (500, 2)])
def test_clusters_equal_a_plain_version(spark, count, rounds):
    rng = np.random.default_rng(6)
    vectors = [*rng.integers(-40, 40, (150, 5)).tolist(), *[[3, -3, 3, -3, 3]] * 40, [100_000_000] * 5]
    rows = list(enumerate(vectors)) + [(3, vectors[3]), (3, vectors[4])]
    state, centroids = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<int>"), count, rounds, 9)
    want, final = plain_clusters(rows, count, rounds, 9)
    assert sorted(map(tuple, state.collect())) == want
    assert centroids.tolist() == final


def test_clusters_of_no_vectors(spark):
    state, centroids = clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, vector array<int>"))
    assert state.count() == 0 and len(centroids) == 0
    assert state.columns == ["vec_id", "cluster", "distance"]


def test_scaled_vectors_keep_whole_finite_ones(spark):
    inf, nan = float("inf"), float("nan")
    values = [[0.5, -0.001], [1.0, None], [1.0, inf], [nan, 1.0], [1.0], None, []]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "vec_id long, embedding array<float>, vector string")
    assert [tuple(r) for r in clusters.scaled_vectors(rows, "embedding", 2).collect()] == [(0, [128, -1])]
    large = spark.createDataFrame([(1, [1e9, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        clusters.scaled_vectors(large, "embedding", 2).collect()


def test_embedding_clusters(spark, odd):
    kept = clusters.scaled_vectors(spark.read.parquet(f"{odd}/embeddings.parquet"), "embedding")
    want, final = plain_clusters([tuple(r) for r in kept.collect()], 40, 5, 2)
    got = clusters.embedding_clusters(spark, odd).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == want
    assert {r["inertia"] for r in got} == {sum(d for _, _, d in want)}
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, final[r["cluster"]])).encode()).hexdigest()


UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_infilling(doc_id: int | None, text: str | None, rate: int):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = UNITS.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("chunk,rate", [(4096, 50), (2, 100)])
def test_infilling_equals_a_plain_version(odd_rows, monkeypatch, chunk, rate):
    monkeypatch.setattr(infilling, "CHUNK_WORDS", chunk)
    rows = odd_rows.select("doc_id", "text").collect()
    want = [(plain_infilling(*r, rate), r[1]) for r in rows]
    pieces = infilling.infilling_pieces(odd_rows, rate=rate)
    assert sorted((tuple(r) for r in infilling.infilled_texts(pieces).collect()), key=str) == sorted((w for w, _ in want), key=str)
    digests = infilling.text_digests(infilling.output_parts(pieces)).collect()
    assert sorted((tuple(r) for r in digests), key=str) == sorted(((*w[:5], sha(w[5]), sha(t)) for w, t in want), key=str)
    assert infilling.infilled_texts(infilling.infilling_pieces(odd_rows.limit(0))).count() == 0


def test_infilled_documents(spark, odd):
    got = {r["doc_id"]: tuple(r) for r in infilling.infilled_documents(spark, odd).collect()}
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", F.col("text")).collect()
    assert len(got) == len(texts)
    for r in texts:
        *facts, output = plain_infilling(r["doc_id"], r["text"], 50)
        assert got[r["doc_id"]] == (*facts, sha(output), sha(r["text"]))


def test_restoring_shuffles_once(odd_rows):
    plan = infilling.text_digests(infilling.output_parts(infilling.infilling_pieces(odd_rows)))._jdf.queryExecution().toString()
    assert plan.split("== Physical Plan ==")[1].count("Exchange") == 1
