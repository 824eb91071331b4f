"""Licence notices that were edited, embedded or renumbered, against a plain count of shared word runs."""

from __future__ import annotations

import random
import re

from tallystack.llm import licences


def shingles(text: str) -> list[tuple[str, ...]]:
    words = re.findall(r"\w+", text.lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def test_a_changed_word_hides_no_notice(spark):
    # Every word of the grant replaced in turn by twenty made-up ones, with made-up words around it.
    words = licences.NOTICES["MIT (grant)"].split()
    texts = []
    for place in range(len(words)):
        for i in range(20):
            changed = [*words[:place], f"changed{i}", *words[place + 1 :]]
            texts.append(" ".join([f"before{k}" for k in range(i)] + changed + ["after"] * 9))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [x["name"] for x in r["licences"]] for r in licences.find_licences(rows).collect()}
    notice = set(shingles(licences.NOTICES["MIT (grant)"]))
    wanted = [i for i, text in enumerate(texts) if len(notice & set(shingles(text))) >= 0.8 * len(notice)]
    assert len(wanted) > 500 and all("MIT (grant)" in got[i] for i in wanted)
    assert not any(got[i] for i in set(range(len(texts))) - set(wanted))


def test_each_notice_is_found_in_its_own_text(spark):
    rng = random.Random(3)
    filler = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    names = list(licences.NOTICES)
    texts = [" ".join([*filler[:i], licences.NOTICES[name].upper(), *filler[i:]]) for i, name in enumerate(names)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licences.find_licences(rows).collect():
        found = {x["name"]: (x["share"], x["word"]) for x in r["licences"]}
        assert found[names[r["doc_id"]]] == (1.0, r["doc_id"])
        versions = [n for n in found if n.endswith("PL-2.0 (header)") or n.endswith("PL-3.0 (header)")]
        assert len(versions) <= 1
