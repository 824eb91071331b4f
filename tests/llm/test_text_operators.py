"""The text operators against plain versions of what they compute, on small documents made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystack.llm import fingerprints, licences, mixing, near_duplicates, nearest, packing, preferences, quality, repeats, secrets

SCHEMA = "doc_id long, text string, source string, row string, spans string, copy string, digest string, patterns string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuvwz", k=rng.randint(2, 9))) for _ in range(words)) + "."


LONG = prose(1, 30_000)
PASSAGE = prose(2, 120)
# Made-up documents: null and empty texts, exact and near copies, a shared passage, a long text, characters of four bytes.
TEXTS = [
    None, "", "", " \n\n ", "word", "word", prose(3, 200), prose(3, 200), prose(3, 200).replace("a", "o", 3), LONG,
    prose(4, 50) + PASSAGE + prose(5, 60), "😀é" * 30 + PASSAGE, "ab " * 400, prose(6, 100),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "web", "x", "x", "x", "x", "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    groups = {i: i for i in range(len(TEXTS))} | {1: 0, 2: 0, 5: 4, 7: 6, 8: 6}
    assert got == groups
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_many_edited_copies_of_one_text(spark, monkeypatch):
    words = prose(20, 600).split()

    def edited(seed):
        changed = random.Random(seed).sample(range(0, 600, 10), 3)
        return " ".join(f"{w}{seed}" if i in changed else w for i, w in enumerate(words))

    # The copies are like the original, but not like each other.
    texts = [" ".join(words) if i == 57 else edited(i) for i in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(near_duplicates.near_duplicate_groups(rows).collect())
    assert {r["group_id"] for r in whole} == {0}
    assert [r["links"] for r in whole] == [149 if i == 57 else 1 for i in range(150)]
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    assert sorted(near_duplicates.near_duplicate_groups(rows).collect()) == whole


def test_samples_agree_as_often_as_texts_are_alike():
    import pyarrow as pa

    words = prose(7, 400).split()
    other = words[:350] + prose(8, 50).split()
    idf = np.ones(near_duplicates.BUCKETS)
    texts = pa.array([" ".join(words), " ".join(other)])
    alike = near_duplicates.weighted_jaccard(texts[:1], texts[1:], idf)[0]
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (words, [x.strip(".") for x in other])]
    assert alike == pytest.approx(len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1]), abs=0.02)


def repeated_bytes(texts: list[str | None], length: int) -> dict[int, bytes]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    kept = {}
    for k, text in enumerate(data):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept[k] = bytes(c for c, g in zip(text, gone) if not g)
    return kept


@pytest.mark.parametrize("length", [100, 400])
def test_repeats(spark, docs, empty, length):
    texts = [t for t in TEXTS if t != LONG]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(rows, length).collect()}
    assert got == repeated_bytes(texts, length)
    assert repeats.remove_repeats(docs).count() == len(TEXTS)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_text_of_documents(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    want = dict(zip(texts, repeated_bytes(list(texts.values()), 400).values()))
    got = {r["doc_id"]: r for r in repeats.repeated_text(spark, odd).collect()}
    assert {i: r["kept_sha256"] for i, r in got.items()} == {i: hashlib.sha256(b).hexdigest() for i, b in want.items()}
    assert all(r["kept_text"] == want[i].decode(errors="replace") for i, r in got.items())
    assert all(r["n_bytes"] - r["n_removed"] == len(want[i]) for i, r in got.items())


def test_merging_front_coded_runs():
    rng = random.Random(9)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 40))) for _ in range(7)]

    def coded(run):
        shared = [repeats.common_prefix(a, b, 0) for a, b in zip([b"", *run], run)]
        return shared, [x[n:] for x, n in zip(run, shared)]

    order = list(repeats.merge_runs([coded(run) for run in runs]))
    merged = [runs[r][i] for r, i, _ in order]
    assert merged == sorted(x for run in runs for x in run)
    assert [n for _, _, n in order] == [len(os.path.commonprefix([a, b])) for a, b in zip([b"", *merged], merged)]


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    rows = packing.pack_documents(docs, path, size=256, most_open=4).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(r["ids"]) == 1024 for r in pieces[1:])
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(r["ids"]) // 4))
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(empty, path).count() == 0


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # the third closes sequence 1, with 3 free
    assert bins.place(3) == (0, 6) and bins.place(2) == (2, 8)


def test_fingerprints(docs, empty):
    rows = docs.select("doc_id", "text", F.concat(F.col("text"), F.lit(" more words")).alias("edited"))
    prints = fingerprints.with_fingerprints(rows, {"text": "a", "edited": "b"})
    got = {r["doc_id"]: r for r in prints.withColumn("near", fingerprints.likeness("a", "b")).collect()}
    assert got[6]["a"] == got[7]["a"] and got[0]["a"] == got[1]["a"] and got[6]["a"] != got[13]["a"]
    assert got[9]["near"] > 0.95 and all(0 <= r["near"] <= 1 for r in got.values())
    assert fingerprints.with_fingerprints(empty.select("doc_id", "text"), {"text": "a"}).count() == 0


@pytest.fixture(scope="module")
def ratios(spark):
    sentence = (
        "Every morning the keeper of the lighthouse climbed the narrow staircase, polished the great lens and wrote down "
        "which vessels had passed during the night, where they were heading and whether their captains had answered his signal."
    )
    ordinary = spark.range(300).select(F.col("id").alias("doc_id"), F.lit(f"{sentence} {sentence.title()} " * 20).alias("text"))
    return secrets.train_ratios(secrets.labelled_samples(ordinary))


def test_secrets(spark, docs, empty, ratios):
    # Credentials made up for the test.
    key = "q7Zr1Xk9Tb4Wm2Lp8Vd3Ns6H"
    texts = ['é😀 api_key = "abcd1234ef"; token: short', "id AKIA" + "Z9" * 8, "f" * 31 + " " + "0a" * 16, f"use {key} here", "ordinary interestingly"]
    rows = spark.createDataFrame([*enumerate(texts), (9, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in secrets.find_secrets(rows, ratios).collect()}
    spans = {i: [(s["start"], s["end"], s["kind"]) for s in r["patterns"]] for i, r in found.items()}
    assert spans == {0: [(3, 24, 0)], 1: [(3, 23, 1)], 2: [(32, 64, 2)], 3: [], 4: [], 9: []}
    assert [(s["start"], s["end"]) for s in found[3]["random"]] == [(4, 4 + len(key))] and not found[4]["random"]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(rows, ratios).collect()}
    assert masked[3] == "use [secret] here" and masked[9] is None and masked[0] == 'é😀 [secret]"; token: short'
    assert secrets.mask_secrets(docs, ratios).columns == docs.columns
    assert secrets.find_secrets(empty, ratios).count() == 0


def test_secrets_behind_names_and_known_keys(spark, ratios):
    # Credentials made up for the test.
    key, known = "q7Zr1Xk9Tb4Wm2Lp8Vd3Ns6H", "AKIA" + "Z9" * 8
    texts = [f"authorization={key}", f"see /home/keeper/lighthouse/{key}/narrow", f"{known}/{key}{key[:16]} end", "keeper=lighthouse/staircase/narrow/morning"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(rows, ratios).collect()}
    assert masked == {0: "[secret]", 1: "see [secret]", 2: "[secret][secret] end", 3: texts[3]}
    found = {r["doc_id"]: r for r in secrets.find_secrets(rows, ratios).collect()}
    assert [(s["start"], s["end"]) for s in found[2]["random"]] == [(len(known), len(known) + 41)]


def test_mixing(spark, docs, empty):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 == 0, "a").when(F.col("id") % 10 < 4, "b").alias("source"))
    mixed = {r["source"]: r["count"] for r in mixing.mix_sources(rows).groupBy("source").count().collect()}
    assert all(n == pytest.approx(2000, rel=0.12) for n in mixed.values()) and set(mixed) == {"a", "b", None}
    weighted = {r["source"]: r["count"] for r in mixing.mix_sources(rows, {"a": 3, "b": 1}).groupBy("source").count().collect()}
    assert weighted["a"] == pytest.approx(4500, rel=0.1) and weighted["b"] == pytest.approx(1500, rel=0.12) and None not in weighted
    assert mixing.mix_sources(docs).columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    assert mixing.mix_sources(empty).count() == 0


def test_licences(spark, docs, empty):
    gpl = licences.NOTICES["GPL-3.0"]
    texts = ["released under the mit licence", f"{prose(1, 40)} {gpl.upper()} {prose(2, 9)}", "Released under the MIT License.", None, licences.NOTICES["BSD (terms)"].replace("met", "kept")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(x["name"], x["word"]) for x in r["licences"]] for r in licences.find_licences(rows).collect()}
    assert got == {0: [], 1: [("GPL-3.0", 40)], 2: [("MIT", 0)], 3: [], 4: [("BSD (terms)", 0)]}
    assert licences.find_licences(docs).count() == len(TEXTS) and licences.find_licences(empty).count() == 0


def test_nearest(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (700, 6)).tolist() + [[1, 2, 3, 4, 5, 6]] * 150 + [[], [5]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    got = [tuple(r) for r in nearest.highest_products(rows, rows.where("vec_id % 40 = 0"), 5).collect()]
    full = np.array([v + [0] * (6 - len(v)) for v in vectors])
    want = []
    for q in range(0, len(full), 40):
        best = sorted((-int(full[q] @ full[i]), i) for i in range(len(full)) if i != q)[:5]
        want += [(q, rank, i, -minus) for rank, (minus, i) in enumerate(best, 1)]
    assert sorted(got) == want
    assert nearest.highest_products(rows.limit(0), rows.limit(0), 5).count() == 0


def test_quality_on_held_out_documents(spark, docs, empty):
    def row(i):
        words = prose(i, 60).split()
        bad = i % 3 == 0
        return i, "\n".join(" ".join(f"{w}###" if bad else w for w in words[k : k + 12]) for k in range(0, 60, 12)), int(not bad)

    rows = spark.createDataFrame([row(i) for i in range(600)], "doc_id long, text string, quality int")
    model = quality.train(rows.where("doc_id < 300"))
    scored = quality.score_documents(rows, model).join(rows, "doc_id").where("doc_id >= 300").collect()
    assert all((r["score"] >= quality.THRESHOLD) == bool(r["quality"]) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in quality.score_documents(docs, model).collect())
    alone = quality.train(rows.where("doc_id < 0"))
    assert quality.score_documents(docs, alone).where("score < 0.7").count() == 0
    assert quality.score_documents(empty, model).count() == 0


def test_preferences(spark):
    # Chat turns made up for the test.
    ask, good, bad = ("user", "Why?"), ("assistant", "Because."), ("assistant", None)
    pairs = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, [good], [good, ask, good]), (4, None, [ask]), (5, [good], [bad, ask])]
    turns = "array<struct<role:string,text:string>>"
    got = {r["pair_id"]: r for r in preferences.format_preferences(spark.createDataFrame(pairs, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    assert set(got) == {1, 5}
    one = got[1]
    assert (one["shared_turns"], one["prompt"], one["chosen"]) == (1, "<|user|>\nWhy?\n<|end|>\n", "<|assistant|>\nBecause.\n<|end|>\n")
    learned = [one["chosen"][s["start"] : s["end"]] for s in one["chosen_spans"]]
    assert learned == ["Because.\n<|end|>\n"] and re.fullmatch(r"<\|assistant\|>\n\n<\|end\|>\n", one["rejected"])


def test_only_sampled_texts_are_read_for_training(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit(1).alias("quality"))
    labels = rows.select("doc_id", F.when(F.col("doc_id") < 40, F.col("doc_id") % 2).alias("quality"), F.lit("x").alias("text"))
    sample = quality.labelled_sample(rows, labels, 10)
    got = sample.collect()
    assert len(got) == 10 and all(r["text"] == f"text {r['doc_id']}" and r["quality"] == r["doc_id"] % 2 for r in got)
    assert "SortMergeJoin" not in sample._jdf.queryExecution().toString()


def test_scores_keep_all_columns(docs):
    model = quality.train(docs.limit(0).select("doc_id", "text", F.lit(1).alias("quality")))
    scored = quality.with_scores(docs, model, "copy")
    assert scored.columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    assert sorted(r["doc_id"] for r in scored.collect()) == list(range(len(TEXTS)))


def plain_poisson(rate: float, drawn: float) -> int:
    count, chance = 0, np.exp(-rate)
    total = chance
    while total <= drawn and chance > 0:
        count += 1
        chance *= rate / count
        total += chance
    return count


def test_poisson_counts_equal_a_plain_inversion():
    rng = random.Random(1)
    for rate in (0.01, 0.7, 3.0, 40.0, 600.0):
        least, sums = mixing.poisson_table(rate)
        for drawn in (rng.random() for _ in range(200)):
            assert least + int((sums <= drawn).sum()) == plain_poisson(rate, drawn)
    least, sums = mixing.poisson_table(1e6)
    assert least > 900_000 and len(sums) < 50_000 and sums[-1] == pytest.approx(1, abs=1e-6)


def test_a_tiny_source_beside_a_large_one(spark):
    rows = spark.createDataFrame([(1, "x", "tiny"), (2, "y" * 1_000_000, "large")], "doc_id long, text string, source string")
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(rows).groupBy("source").count().collect()}
    assert counts["tiny"] == pytest.approx(500_000, rel=0.02)


def test_formatting_time_grows_with_the_turns():
    # Turns made up for the test.
    turns = [("user" if i % 2 else "assistant", f"turn {i}") for i in range(20_000)]
    shared, prompt, chosen, spans, rejected, _ = preferences.format_pair(turns, [*turns[:-2], ("assistant", "other")])
    assert shared == 19_998 and prompt.count("<|end|>") == shared
    assert chosen[spans[0]["start"] : spans[0]["end"]] == "turn 19998\n<|end|>\n" and "other" in rejected
