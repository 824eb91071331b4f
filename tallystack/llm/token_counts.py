"""Exact token counts of a byte-level BPE vocabulary, for whole batches of text at once.

The library that made the vocabulary merges the symbols of one word after another. Here the different words of a batch
lie in one ragged numpy array, and each step merges, in every word at once, all places of the pair that the word would
merge next. Only the number of symbols left is needed, so no ids are kept.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystack.llm.packing import default_tokenizer
from tallystack.llm.words import chunks, mixed, text_view
from tallystack.sources.tables import read_table

TOKEN_LIMIT = 512
LONG_WORD = 400
KNOWN_WORDS = 1 << 20
COUNTS = "doc_id long, n_bytes long, n_tokens long"

OTHER, LETTER, NUMBER, SPACE, SPECIAL, UNKNOWN = range(6)
#: Endings that are split from their word when an apostrophe starts them.
ENDINGS = ["s", "t", "m", "d", "re", "ve", "ll"]

_random = np.random.default_rng(17)
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


class Vocabulary:
    """Merge ranks, special strings and character kinds of a byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        splitter = parts["pre_tokenizer"] or {}
        if parts["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or parts["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.specials = [token["content"].encode() for token in parts["added_tokens"]]
        ids = parts["model"]["vocab"]
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.byte_ids = np.array([ids[letters[b]] for b in range(256)])
        merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        self.pairs = np.array([(ids[a], ids[b]) for a, b in merges]).reshape(-1, 2)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        made = np.full(max(ids.values()) + 1, -1)
        made[self.merged] = np.arange(len(merges))
        if (made[self.pairs].max(axis=1) >= np.arange(len(merges))).any() or len(set(self.merged.tolist())) < len(merges):
            raise ValueError(f"{path} merges symbols before it makes them, or makes one twice")
        self._size = np.int64(len(made))
        keys = self.pairs[:, 0] * self._size + self.pairs[:, 1]
        self._order = np.argsort(keys)
        self._keys = np.append(keys[self._order], np.iinfo(np.int64).max)
        self.none = len(merges)
        self._order = np.append(self._order, self.none)
        self._words, self._counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def kind_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, space or other for each code point, as the tokenizer's own splitter sees it."""
        for point in np.unique(points[self.kinds[points] == UNKNOWN]).tolist():
            joins = [len(self._split(first + chr(point))) == 1 for first in "!a1"]
            self.kinds[point] = joins.index(True) if any(joins) else SPACE
        return self.kinds[points]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, or ``none``."""
        keys = left * self._size + right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._order[at], self.none)

    def recall(self, words: np.ndarray) -> np.ndarray:
        """Token counts of words met before, by the sorted hashes of their bytes; 0 for new ones."""
        if not len(self._words):
            return np.zeros(len(words), np.int64)
        at = np.searchsorted(self._words, words).clip(max=len(self._words) - 1)
        return np.where(self._words[at] == words, self._counts[at], 0)

    def remember(self, words: np.ndarray, counts: np.ndarray) -> None:
        """Keep the counts of new words; when ``KNOWN_WORDS`` are exceeded, only these."""
        if len(self._words) + len(words) > KNOWN_WORDS:
            self._words, self._counts = words, counts
        else:
            at = np.searchsorted(self._words, words)
            self._words, self._counts = np.insert(self._words, at, words), np.insert(self._counts, at, counts)


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def special_spans(data: bytes, offsets: np.ndarray, specials: list[bytes]) -> list[tuple[int, int]]:
    """Byte spans of the special strings inside single texts, leftmost first, the longest where several start."""
    found = []
    for special in specials:
        at = data.find(special)
        while at >= 0:
            found.append((at, at + len(special)))
            at = data.find(special, at + 1)
    spans, last = [], 0
    for start, end in sorted(found, key=lambda s: (s[0], -s[1])):
        if start >= last and np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, end - 1, "right"):
            spans.append((start, end))
            last = end
    return spans


def word_starts(data: np.ndarray, offsets: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word that is merged on its own, and whether it is a special string instead.

    A word is a run of letters, of numbers or of other characters with one blank before it, an apostrophe with a short
    ending, or white space. Of several spaces before a word, the last stands alone unless the word takes it.
    """
    text = data.tobytes()
    points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
    places = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = vocab.kind_of(points).copy()
    cut = np.zeros(len(points) + 1, bool)
    cut[np.searchsorted(places, offsets)] = True
    for start, end in special_spans(text, offsets, vocab.specials):
        first, last = np.searchsorted(places, (start, end))
        kinds[first:last] = SPECIAL
        cut[[first, last]] = True
    begins = cut[:-1].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]

    last_space = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~cut[1:-1])
    begins[last_space] = True
    begins[last_space[points[last_space] == ord(" ")] + 1] = False

    quotes = np.flatnonzero((points == ord("'")) & begins & (kinds != SPECIAL))
    room = np.append(points, [0, 0])
    for ending in ENDINGS:
        here = quotes
        for i, letter in enumerate(ending, 1):
            here = here[(room[here + i] == ord(letter)) & ~cut[here + i]]
        begins[here + 1] = False
        after = here + 1 + len(ending)
        begins[after[after < len(points)]] = True
    starts = np.flatnonzero(begins)
    return places[starts], kinds[starts] == SPECIAL


def merged_sizes(symbols: np.ndarray, sizes: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """How many symbols each word keeps; ``symbols`` holds the byte symbols of all words, ``sizes`` their numbers."""
    left = sizes.copy()
    word = np.repeat(np.arange(len(sizes)), sizes)
    while len(symbols) > 1:
        ranks = np.append(vocab.ranks(symbols[:-1], symbols[1:]), vocab.none)
        ranks[:-1][word[1:] != word[:-1]] = vocab.none
        firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.minimum.reduceat(ranks, firsts)
        runs = np.diff(np.append(firsts, len(word)))
        merge = (ranks == np.repeat(lowest, runs)) & (ranks < vocab.none)
        at = _apart(np.flatnonzero(merge), 1)
        np.subtract.at(left, word[at], 1)
        symbols[at] = vocab.merged[ranks[at]]
        keep = np.repeat(lowest < vocab.none, runs)
        keep[at + 1] = False
        symbols, word = symbols[keep], word[keep]
    return left


def _apart(places: np.ndarray, step: int | np.ndarray) -> np.ndarray:
    """Of places that each overlap the next, every second one, from the first on."""
    if len(places) < 2:
        return places
    new = np.append(True, places[1:] != (places + step)[:-1])
    index = np.arange(len(places))
    return places[(index - np.maximum.accumulate(np.where(new, index, 0))) % 2 == 0]


def merged_size_of_long_word(symbols: np.ndarray, vocab: Vocabulary) -> int:
    """As ``merged_sizes`` for one word, touching at each step only the pairs to merge: a linked list and a rank queue."""
    size = left = len(symbols)
    symbols = np.append(symbols, -1)
    after = np.append(np.arange(1, size + 1), size)
    before = np.append(np.arange(-1, size - 1), size)
    before[0] = size
    waiting: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def enlist(places: np.ndarray) -> None:
        ranks = vocab.ranks(symbols[places], symbols[after[places]])
        ranks[(symbols[places] < 0) | (symbols[after[places]] < 0)] = vocab.none
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for group, rank in zip(np.split(places, cuts), ranks[np.append(0, cuts)].tolist()):
            if rank < vocab.none:
                if rank not in waiting:
                    heapq.heappush(queue, rank)
                waiting.setdefault(rank, []).append(group)

    enlist(np.arange(size))
    while queue:
        rank = heapq.heappop(queue)
        at = np.unique(np.concatenate(waiting.pop(rank)))
        first, second = vocab.pairs[rank]
        at = at[(symbols[at] == first) & (symbols[after[at]] == second)]
        if first == second and len(at) > 1:
            at = at[np.isin(at, _linked_apart(at, after))]
        if not len(at):
            continue
        gone = after[at]
        symbols[at], symbols[gone] = vocab.merged[rank], -1
        after[at] = after[gone]
        before[after[at]] = at
        left -= len(at)
        enlist(np.unique(np.concatenate([before[at], at])))
    return left


def _linked_apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    new = np.append(True, after[places[:-1]] != places[1:])
    index = np.arange(len(places))
    return places[(index - np.maximum.accumulate(np.where(new, index, 0))) % 2 == 0]


def _word_keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words' bytes."""
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(_CODES[data] + place * np.uint64(0x9E3779B97F4A7C15)), starts))


def count_batch(column: pa.Array, vocab: Vocabulary) -> np.ndarray:
    """Number of tokens of each text."""
    data, offsets = text_view(column)
    if not len(data):
        return np.zeros(len(column), np.int64)
    starts, special = word_starts(data, offsets, vocab)
    sizes = np.diff(np.append(starts, len(data)))
    keys = _word_keys(data, starts, sizes)
    keys[special] = 0
    keys, examples, word = np.unique(keys, return_index=True, return_inverse=True)
    counts = vocab.recall(keys)
    new = counts == 0
    counts[special[examples]] = 1
    plain = new & ~special[examples]
    short = np.flatnonzero(plain & (sizes[examples] <= LONG_WORD))
    if len(short):
        first, length = starts[examples[short]], sizes[examples[short]]
        inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        counts[short] = merged_sizes(vocab.byte_ids[data[np.repeat(first, length) + inside]], length, vocab)
    for i in np.flatnonzero(plain & (sizes[examples] > LONG_WORD)).tolist():
        first = starts[examples[i]]
        counts[i] = merged_size_of_long_word(vocab.byte_ids[data[first : first + sizes[examples[i]]]], vocab)
    vocab.remember(keys[new], counts[new])
    total = np.concatenate([[0], np.cumsum(counts[word])])
    ends = np.searchsorted(starts, offsets)
    return total[ends[1:]] - total[ends[:-1]]


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens): UTF-8 bytes and tokens of each whole text, as the ``tokenizers`` library counts them.

    No begin or end tokens are added; a special string inside a text is one token. A null text counts as empty and has
    no tokens. Repeated rows each give a row, and columns other than ``doc_id`` and ``text`` are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(tokenizer_path)
        for chunk in chunks(batches, "text"):
            texts = chunk.column("text")
            sizes = np.diff(text_view(texts)[1])
            yield pa.record_batch([chunk.column("doc_id"), pa.array(sizes), pa.array(count_batch(texts, vocab))], names=["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, COUNTS)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
