"""The stages of the corpus pipeline, alone on odd rows and together on the small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallystack.llm.near_duplicates import near_duplicate_groups
from tallystack.llm.packing import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, copy int"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of and river stone walked under morning light house carried letters".split()) + rng.choice(["", "", ","]) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows(spark):
    # Made up for the test: a missing and a repeated id, null and empty texts, a copy, a credential, and clashing columns.
    texts = [(1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(3)), (None, prose(4)), (5, None), (6, ""), (7, "password=abcdefgh12 " + prose(7)), (8, prose(8) * 40)]
    return spark.createDataFrame([(i, t, "en", None if i == 3 else "web", None, 0.1, 7) for i, t in texts], SCHEMA)


def test_stages_keep_columns_and_handle_odd_rows(spark, rows, sf001):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, rows, sf001).columns == rows.columns, name
        assert stage(spark, rows.limit(0), sf001).count() == 0, name
    distinct = sorted((r["doc_id"] for r in corpus_pipeline.keep_distinct(spark, rows, sf001).collect()), key=str)
    assert distinct == [1, 3, 5, 7, 8, None]
    good = corpus_pipeline.keep_good(spark, rows, sf001).collect()
    assert None in [r["doc_id"] for r in good] and [r["doc_id"] for r in good].count(3) == 2
    hidden = {r["doc_id"]: r for r in corpus_pipeline.hide_secrets(spark, rows, sf001).collect()}
    assert hidden[7]["text"].startswith("[secret] ") and hidden[7]["n_chars"] == len(hidden[7]["text"]) and hidden[5]["text"] is None
    assert corpus_pipeline.pack(spark, rows, sf001).select("doc_id").distinct().count() == 8


def test_the_whole_pipeline(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    whole = {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["start"])):
        whole.setdefault((r["doc_id"], r["start"]), r["ids"])
    found = {}
    for (doc_id, _), ids in whole.items():
        found[doc_id] = found.get(doc_id, b"") + ids
    same = sum(np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(texts[i], add_special_tokens=False).ids + [0] for i, ids in found.items())
    assert 0.8 * len(found) < same <= len(found) < len(texts)
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(spark.read.parquet(f"{sf001}/documents.parquet")).collect()}
    assert len({groups[i] for i in found}) >= 0.95 * len(found)
