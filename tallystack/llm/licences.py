"""Find licence notices in text by MinHash over windows of words.

For each notice, every text is cut into overlapping windows of the notice's length. A window is retrieved when one of its
MinHash bands equals the notice's. Then the shingles that the windows around it really share with the notice are counted,
at every start. Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.sources.tables import read_table


def _read_notices() -> dict[str, str]:
    text = files(__package__).joinpath("licence_notices.txt").read_text(encoding="utf-8")
    blocks = (block.partition("\n") for block in ("\n" + text).split("\n== ")[1:])
    return {name: " ".join(notice.split()) for name, _, notice in blocks}


NOTICES = _read_notices()
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Each hash gives two bands of one row, its smallest and its largest value. A window that has 0.8 of a notice, and as
#: many other shingles as that leaves room for, has a Jaccard similarity of 2/3 with it: 8 bands find it at 0.9998.
HASH_STEPS = (0, 0x5DEECE66D1234567, 0x2545F4914F6CDD1D, 0x1B873593CC9E2D51)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingle_hashes(words: str) -> Column:
    """Hashes of all runs of SHINGLE_WORDS entries of a column of words; the column must exist, so that it is made once."""
    runs = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    hashes = F.transform(runs, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(F.size(words) >= SHINGLE_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))


def _rehashed(hash_: Column, step: int) -> Column:
    return F.xxhash64(hash_.bitwiseXOR(F.lit(step))) if step else hash_


def _templates(spark: SparkSession, notices: dict[str, str]) -> tuple[Column, list[int]]:
    """The notices as one array column, and the shingles of which a text must have one for a band to be equal.

    ``lows`` and ``highs`` are a notice's bands, by hash; ``telling`` the shingles that give their values.
    """
    listed = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(text).alias("text")) for name, text in notices.items()])
    rows = spark.range(1).select(F.inline(listed)).select("name", _words(F.col("text")).alias("words"))
    hashed = rows.select("name", _shingle_hashes("words").alias("shingles"))
    ranked = [F.array_sort(F.transform("shingles", lambda h: F.struct(_rehashed(h, step).alias("value"), h.alias("shingle")))) for step in HASH_STEPS]
    templates, all_telling = [], set()
    for name, shingles, orders in hashed.select("name", "shingles", F.array(*ranked)).collect():
        if not shingles:
            raise ValueError(f"a notice with fewer than {SHINGLE_WORDS} words: {name}")
        telling = {order[i]["shingle"] for order in orders for i in (0, -1)}
        all_telling |= telling
        values = {"shingles": sorted(set(shingles)), "telling": sorted(telling), "lows": [o[0]["value"] for o in orders], "highs": [o[-1]["value"] for o in orders]}
        templates.append(F.struct(F.lit(name).alias("name"), F.lit(len(shingles)).alias("size"), *[F.lit(v).alias(k) for k, v in values.items()]))
    return F.array(*templates), sorted(all_telling)


def _best_window(notice: Column) -> Column:
    """(missing, name, size, start) of the window with the most of the notice's shingles, if one around it is retrieved."""
    size = notice["size"]
    last = F.greatest(F.size("h0") - size, F.lit(0))

    def around(place: Column) -> Column:
        first = F.least(F.greatest(place - size + 1, F.lit(0)), last)
        return F.sequence(first, F.greatest(first, F.least(place, last)))

    def retrieved(start: Column) -> Column:
        equal = F.lit(False)
        for i in range(len(HASH_STEPS)):
            window = F.slice(f"h{i}", start + 1, size)
            equal = equal | (F.array_min(window) == notice["lows"][i]) | (F.array_max(window) == notice["highs"][i])
        return equal

    def share(start: Column) -> Column:
        part = F.size(F.array_intersect(F.slice("h0", start + 1, size), notice["shingles"])) / F.size(notice["shingles"])
        return F.struct((-part).alias("missing"), start.alias("start"))

    places = F.filter(F.sequence(F.lit(0), F.size("h0") - 1), lambda i: F.array_contains(notice["telling"], F.get("h0", i)))
    starts = F.array_distinct(F.flatten(F.transform(places, around)))
    best = F.when(F.exists(starts, retrieved), F.array_min(F.transform(starts, share)))
    return F.struct(best["missing"].alias("missing"), notice["name"].alias("name"), size.alias("size"), best["start"].alias("start"))


def _closest(found: Column) -> Column:
    """Without notices that a like one, of nearly the same length and at the same place, matches better."""

    def beaten(one: Column) -> Column:
        def beats(other: Column) -> Column:
            room = one["size"] / 4
            same = (F.abs(other["size"] - one["size"]) <= room) & (F.abs(other["start"] - one["start"]) <= room)
            return same & (other["missing"] < one["missing"])

        return F.exists(found, beats)

    return F.filter(found, lambda one: ~beaten(one))


def find_licences(documents: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, licences): for each document the notices found, as (name, share of its shingles, first word).

    Each notice needs SHINGLE_WORDS words. Of several places of one notice that with the highest share counts, then the
    first; of notices that differ in a few words, such as a version, the one that fits best. A null or short text has no
    licences, repeated rows give a row each, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    templates, telling = _templates(documents.sparkSession, notices)
    hashed = documents.select("doc_id", _words(F.coalesce("text", F.lit(""))).alias("words")).select("doc_id", _shingle_hashes("words").alias("all"))
    # A window can equal a notice in a band only if it holds the very shingle that gives the notice's value, so only
    # texts with such shingles, and windows around them, need be looked at.
    hashed = hashed.select("doc_id", F.when(F.arrays_overlap("all", F.lit(telling)), F.col("all")).alias("h0"))
    hashed = hashed.select("doc_id", "h0", *[F.transform("h0", lambda h: _rehashed(h, step)).alias(f"h{i}") for i, step in enumerate(HASH_STEPS) if i])
    near = F.filter(templates, lambda notice: F.arrays_overlap(notice["telling"], "h0"))
    found = F.filter(F.transform(near, _best_window), lambda best: best["missing"] <= -containment)
    listed = hashed.select("doc_id", F.when(F.col("h0").isNotNull(), found).alias("found"))
    shown = F.transform(_closest(F.col("found")), lambda best: F.struct(best["name"].alias("name"), (-best["missing"]).alias("share"), best["start"].alias("word")))
    return listed.select("doc_id", F.coalesce(shown, F.array().cast("array<struct<name:string,share:double,word:int>>")).alias("licences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return find_licences(read_table(spark, data_dir, "documents"))
