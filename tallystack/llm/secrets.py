"""Find credentials in text: fixed patterns, and strings that look random to a pair of character models.

Two first-order Markov models, one of random strings and one of ordinary words, are trained from labelled samples. A long
run of key characters is taken for a secret when some stretch of it, long enough for a key, has transitions that are
likelier among random strings; so a name or path in front of a key doesn't hide it. Everything is a column expression, so
texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.sources.tables import read_table

#: Kind, pattern, group whose length counts, and its least length, in the order that spans of one start are listed in.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
RANDOM = ("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
STATES = len(ALPHABET) + 1  # any other character is state 0
#: Other characters, small letters, capitals, digits and marks.
KINDS = np.array([0] + [1] * 26 + [2] * 26 + [3] * 10 + [4] * 5)
PRIOR_SHARE = 0.3
LEAST_RATIO = 1.0  # mean log-likelihood ratio of a transition in a stretch as long as the shortest key, or longer
SAMPLE_DOCUMENTS = 500
SAMPLE_STRINGS = 10_000

_SPANS = "array<struct<start:int,end:int,kind:int>>"


def _matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans of all matches, left to right without overlap, whose ``group`` has ``least`` characters or more.

    The gaps between matches and the matches themselves, added up in turn, give the positions in code points.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("key"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(F.length(part["key"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(empty)


def _state(character: Column) -> Column:
    return F.instr(F.lit(ALPHABET), character)


def _likelihoods(counts: np.ndarray) -> np.ndarray:
    """Transition probabilities from counts, mixed with how often the characters' kinds follow each other.

    So a pair of letters that the samples lack is judged like other pairs of, say, a small letter and a capital.
    """
    members = np.eye(KINDS.max() + 1)[KINDS]
    between = members.T @ counts @ members + 1
    prior = (between / between.sum(axis=1, keepdims=True) / members.sum(axis=0))[KINDS][:, KINDS]
    return (1 - PRIOR_SHARE) * (counts + prior) / (counts.sum(axis=1, keepdims=True) + 1) + PRIOR_SHARE * prior


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character transitions, random over ordinary, from rows of (value string, is_secret boolean).

    The result has STATES * STATES entries. Null labels and values without transitions are ignored.
    """
    states = F.transform(F.split("value", ""), _state)
    steps = F.zip_with(F.slice(states, 1, F.size(states) - 1), F.slice(states, 2, F.size(states) - 1), lambda a, b: a * STATES + b)
    pairs = samples.where((F.length("value") > 1) & F.col("is_secret").isNotNull()).select("is_secret", F.explode(steps).alias("step"))
    counts = np.zeros((2, STATES * STATES))
    for secret, step, count in pairs.groupBy("is_secret", "step").count().collect():
        counts[int(secret), step] = count
    ordinary, random = (_likelihoods(table.reshape(STATES, STATES)) for table in counts)
    return np.log(random / ordinary).ravel().tolist()


def _has_random_stretch(value: Column, ratios: Column) -> Column:
    """Whether any stretch of a string, of as many characters as a random key has at least, reaches LEAST_RATIO on average.

    With LEAST_RATIO taken from every ratio, that is a stretch whose sum is not negative. The best one that ends at a
    transition is the last ``steps`` transitions, and the best sum that ends just before them if that is positive.
    """
    steps = RANDOM[3] - 1
    states, n = F.transform(F.split(value, ""), _state), F.length(value) - 1
    gains = F.zip_with(F.slice(states, 1, n), F.slice(states, 2, n), lambda a, b: F.get(ratios, a * STATES + b) - LEAST_RATIO)
    left = F.slice(F.concat(F.array_repeat(F.lit(0.0), steps), gains), 1, n)

    def step(state: Column, gain: Column) -> Column:
        last = state["last"] + gain["new"] - gain["left"]
        before = F.greatest(state["before"], F.lit(0.0)) + gain["left"]
        found = state["found"] | ((state["at"] >= steps) & (last + F.greatest(before, F.lit(0.0)) >= 0))
        return F.struct((state["at"] + 1).alias("at"), last.alias("last"), before.alias("before"), found.alias("found"))

    start = F.struct(F.lit(1).alias("at"), F.lit(0.0).alias("last"), F.lit(0.0).alias("before"), F.lit(False).alias("found"))
    return F.aggregate(F.arrays_zip(gains.alias("new"), left.alias("left")), start, step)["found"]


def _rest(run: Column) -> Column:
    """What the spans in ``patterns`` leave of a run, as spans of the run's kind."""

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), run["kind"].alias("kind"))

    def step(state: Column, known: Column) -> Column:
        return F.struct(F.greatest(state["at"], known["end"]).alias("at"), F.array_append(state["spans"], span(state["at"], known["start"])).alias("spans"))

    inside = F.filter("patterns", lambda p: (p["start"] < run["end"]) & (run["start"] < p["end"]))
    start = F.struct(run["start"].alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(inside, start, step, lambda state: F.array_append(state["spans"], span(state["at"], run["end"])))


def _with_spans(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """(row, text, patterns, random): each document as a struct, its text and the spans found in it."""
    text = F.coalesce("text", F.lit(""))
    fixed = F.array_sort(F.concat(*[_matches(text, i, *rule[1:]) for i, rule in enumerate(PATTERNS)]))
    runs = documents.select(F.struct("*").alias("row"), text.alias("text"), fixed.alias("patterns"), _matches(text, len(PATTERNS), *RANDOM[1:]).alias("runs"))
    table = F.lit(ratios)

    def looks_random(rest: Column) -> Column:
        value = F.substring(F.col("text"), rest["start"] + 1, rest["end"] - rest["start"])
        return F.when(rest["end"] - rest["start"] >= RANDOM[3], _has_random_stretch(value, table)).otherwise(False)

    rests = runs.withColumn("runs", F.flatten(F.transform("runs", _rest)))
    return rests.select("row", "text", "patterns", F.filter("runs", looks_random).alias("random"))


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """(doc_id, patterns, random): spans of the fixed patterns, and spans that only the character models find.

    Spans are (start, end, kind) in code points, end exclusive; kinds are numbered as in ``PATTERNS``, random ones
    come last. A null text counts as empty; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _with_spans(documents, ratios).select("row.doc_id", "patterns", "random")


def mask_secrets(documents: DataFrame, ratios: list[float], mark: str = "[secret]") -> DataFrame:
    """The documents, all columns kept, with ``mark`` in their texts in place of every secret.

    Spans that overlap give one mark for the first and none for what the others add; spans that only touch give one each.
    A null text stays null.
    """

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        shown = F.when(span["start"] >= state["at"], F.lit(mark)).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], before, shown).alias("text"))

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    spans = F.array_sort(F.concat("patterns", "random"))
    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, finish)
    text = F.when(F.size(spans) > 0, masked).otherwise(F.col("row.text"))
    return _with_spans(documents, ratios).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def labelled_samples(documents: DataFrame) -> DataFrame:
    """(value, is_secret): ordinary strings and random ones for the two models.

    Ordinary ones are words of at most SAMPLE_DOCUMENTS documents, the identifiers and paths that programmers make of such
    words, and numbers, UUIDs, gene sequences and rows of one mark. Random ones are keys of mixed letters and digits. What is not taken from
    documents is made from hashes, SAMPLE_STRINGS of each kind. The documents are picked by their ids before any text is read.
    """
    picked = documents.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    some = documents.select("doc_id", "text").join(F.broadcast(picked.distinct()), "doc_id")
    words = some.select(F.regexp_extract_all("text", F.lit(r"\p{L}{4,}"), F.lit(0)).alias("words"))
    named = words.select("words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - 3, F.lit(1)), F.lit(4))).alias("at"))
    few = named.select(F.slice("words", F.col("at"), F.lit(4)).alias("few"))
    made = few.select(F.explode(F.array(F.array_join(F.transform("few", F.initcap), ""), *[F.array_join("few", mark) for mark in "/_-"])).alias("value"))

    digest = F.sha2(F.col("id").cast("string"), 256)
    key = F.base64(F.unhex(digest))
    blocks = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    ruler = F.repeat(F.substring(F.lit("=-_/+"), (F.col("id") % 5 + 1).cast("int"), F.lit(1)), F.lit(30))
    ordinary = [F.regexp_replace(digest, "[a-f]", ""), F.concat_ws("-", *blocks), F.translate(digest, "0123456789abcdef", "ACGT" * 4), ruler]
    numbers = documents.sparkSession.range(SAMPLE_STRINGS)
    kinds = {False: ordinary, True: [key, F.upper(key)]}
    parts = [words.select(F.explode("words").alias("value")), made]
    labelled = [part.withColumn("is_secret", F.lit(False)) for part in parts]
    labelled += [numbers.select(F.explode(F.array(*values)).alias("value"), F.lit(secret).alias("is_secret")) for secret, values in kinds.items()]
    return reduce(DataFrame.unionByName, labelled)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(rule[0]) for rule in [*PATTERNS, RANDOM]])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each fixed kind in every document, and where all of them are."""
    documents = read_table(spark, data_dir, "documents")
    found = find_secrets(documents, train_ratios(labelled_samples(documents)))

    def number(kind: int) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[number(i).alias(f"n_{rule[0]}") for i, rule in enumerate(PATTERNS)],
        F.sha2(_listed(F.col("patterns")), 256).alias("base_sha256"), _listed(F.concat("patterns", "random")).alias("spans"),
    )
