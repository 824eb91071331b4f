"""Pack tokenized documents into fixed-size training sequences by bounded-space best fit.

A partition keeps at most ``OPEN_SEQUENCES`` sequences open. A bit set holds which amounts of free space they have, so
the tightest one that takes a piece is found with two shifts. When too many are open, the fullest one is closed. Each
piece gets its place at once, so memory does not grow with the partition and no text is shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystack.llm.words import chunks
from tallystack.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
END_ID = 0
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, ids binary, sequence_id long, offset long"


class Encoder:
    """Token ids of a byte-level BPE file, as the ``tokenizers`` library gives them, computed by the faster ``tiktoken``."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._plain = Tokenizer.from_file(path)

    def __call__(self, text: str) -> list[int]:
        try:
            return self._fast.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # runs of white space too long for its pattern engine
            return self._plain.encode(text, add_special_tokens=False).ids


class OpenSequences:
    """The open sequences of one partition, by free space."""

    def __init__(self, size: int, most: int, first_id: int) -> None:
        self.size, self.most, self.next_id = size, most, first_id
        self._spaces, self._count = 0, 0
        self._ids: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """(sequence id, offset) for a piece of 1 to ``size`` tokens."""
        if fitting := self._spaces >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next_id
            self.next_id += 1
        if left := free - length:
            if self._count == self.most:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            self._ids[left].append(sequence)
            self._spaces |= 1 << left
            self._count += 1
        return sequence, self.size - free

    def _take(self, free: int) -> int:
        sequence = self._ids[free].pop()
        self._count -= 1
        if not self._ids[free]:
            self._spaces ^= 1 << free
        return sequence


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences of at most ``size`` tokens.

    A document is its ids followed by ``END_ID``; a null text counts as empty, so each document has a piece. Only
    documents longer than a sequence are cut: the first piece takes what is left over, the others fill a sequence
    each. ``ids`` holds little-endian unsigned 32-bit ids, ``start`` how many ids of the document come before them.
    Sequences have no gaps. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_path)
        sequences = OpenSequences(size, most_open, TaskContext.get().partitionId() << 40)
        for chunk in chunks(batches, "text"):
            encoded = [np.array([*encode(text or ""), END_ID], "<u4") for text in chunk.column("text").to_pylist()]
            ids = chunk.column("doc_id").to_pylist()
            rows = []
            for i in sorted(range(len(ids)), key=lambda i: -(len(encoded[i]) % size)):
                start, end, piece = 0, len(encoded[i]) % size or size, 0
                while start < len(encoded[i]):
                    rows.append((ids[i], piece, start, encoded[i][start:end].tobytes(), *sequences.place(end - start)))
                    start, end, piece = end, end + size, piece + 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "ids", "sequence_id", "offset"]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer())
    length = F.octet_length("ids").cast("long") / 4
    return pieces.select("doc_id", "piece", "start", length.cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
