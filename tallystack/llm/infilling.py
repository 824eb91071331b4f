"""Rearrange documents so that a model learns to fill in their middle, and put them back in order.

A text is cut into prefix, middle and suffix at two places between words, chosen by the hash of its id. Marks name the
parts, and the middle goes to the end. Texts travel as chunks of words with their place in the output: one shuffle by
document, sorted by place, lets each task write a document from start to end without holding it. Sorting the same
partitions again, by the place that marks and form tell, gives the original text back without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.sources.tables import read_table

SEED = 42
CHUNK_WORDS = 4096
ROWS_BYTES = 1 << 21
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The parts of each form in output order, by their marks.
FORMS = {"psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}
READING_ORDER = [PREFIX, MIDDLE, SUFFIX]

KEY = ["doc_id", "text_key"]
PIECES = "doc_id long, text_key binary, place int, n long, form string, prefix_chars long, middle_chars long, piece binary"
PARTS = "doc_id long, text_key binary, part int, place int, copies int, n long, form string, prefix_chars long, middle_chars long, piece binary"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_ends(text: bytes) -> np.ndarray:
    """Where each word ends, with the white space before it; white space after the last word is one more."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(text)) if len(text) and space[-1] else ends


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def arrange(doc_id: int | None, text: bytes, seed: int, rate: int, suffix_first: int) -> tuple[int, str, int | None, int | None, list[bytes]]:
    """(words, form, characters of prefix and middle, output in chunks) of one text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    ends = np.append(0, word_ends(text))
    n = len(ends) - 1
    marked = any(mark in text for mark in READING_ORDER)
    if not text or marked or chosen % 100 >= rate:
        return n, "plain", None, None, _cut(text, ends, 0, n) or [b""]
    form = "spm" if order % 100 < suffix_first else "psm"
    start, stop = sorted((first % (n + 1), second % (n + 1)))
    spans = {PREFIX: (0, start), MIDDLE: (start, stop), SUFFIX: (stop, n)}
    pieces = []
    for mark in FORMS[form]:
        head, *rest = _cut(text, ends, *spans[mark]) or [b""]
        pieces += [mark + head, *rest]
    return n, form, _characters(text[: ends[start]]), _characters(text[ends[start] : ends[stop]]), pieces


def _cut(text: bytes, ends: np.ndarray, start: int, stop: int) -> list[bytes]:
    places = [*range(start, stop, CHUNK_WORDS), stop]
    return [text[ends[a] : ends[b]] for a, b in zip(places, places[1:]) if a < b]


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = ROWS_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows, with a piece of text last, in batches of about ``size`` bytes."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += 200 + len(row[-1] or b"")
        if total >= size:
            yield _batch(held, schema)
            held, total = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values, kind.type) for values, kind in zip(zip(*rows), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch], step: int = 256) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, step).columns))


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def infilling_pieces(documents: DataFrame, seed: int = SEED, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """The rearranged texts as ``PIECES``, each document in one partition and sorted by ``place``.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of those with the suffix in front; which
    ones depends on ``seed`` and ``doc_id`` alone. Empty texts, null ones (which count as empty) and texts that hold a
    mark stay as they are. Different texts with one id are kept apart by ``text_key``; equal rows give each piece again.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    schema = _arrow(PIECES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for doc_id, text in _rows(batches, 64):
                data = (text or "").encode()
                *facts, output = arrange(doc_id, data, seed, rate, suffix_first)
                key = hashlib.blake2b(data, digest_size=12).digest()
                for place, piece in enumerate(output):
                    yield doc_id, key, place, *facts, piece

        return _batches(pieces(), schema)

    pieces = documents.select("doc_id", "text").mapInArrow(cut, PIECES)
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "place")


def _once(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int]]:
    """Each piece of a sorted document once, with the number of equal rows that gave it."""
    for _, same in groupby(rows, key=lambda r: r[2]):
        first, copies = next(same), 1
        for _ in same:
            copies += 1
        yield first, copies


def infilled_texts(pieces: DataFrame) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, text): the whole outputs, for training."""
    facts = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"
    schema = _arrow(facts)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            for _, rows in groupby(_rows(batches), key=lambda r: r[:2]):
                parts = list(_once(rows))
                (doc_id, _, _, *about, _), copies = parts[0]
                text = b"".join(row[-1] for row, _ in parts).decode()
                for _ in range(copies):
                    yield doc_id, *about, text

        return _batches(texts(), schema)

    return pieces.mapInArrow(join, facts)


def output_parts(pieces: DataFrame) -> DataFrame:
    """Read sorted outputs and give each piece its place in the original text, as ``PARTS`` sorted by it.

    Only the output and its form are used: a mark starts each part and says which it is. After its pieces, a document
    has one row more, whose ``piece`` is the digest of the output.
    """
    schema = _arrow(PARTS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for key, rows in groupby(_rows(batches), key=lambda r: r[:2]):
                digest, part = hashlib.sha256(), 0
                for (_, _, place, n, form, prefix, middle, piece), copies in _once(rows):
                    digest.update(piece)
                    if form != "plain" and piece[:3] in READING_ORDER:
                        part, piece = READING_ORDER.index(piece[:3]), piece[3:]
                    yield *key, part, place, copies, n, form, prefix, middle, piece
                yield *key, len(READING_ORDER), 0, copies, n, form, prefix, middle, digest.digest()

        return _batches(parts(), schema)

    return pieces.mapInArrow(read, PARTS).sortWithinPartitions(*KEY, "part", "place")


def text_digests(parts: DataFrame) -> DataFrame:
    """Digests of each output and of the text restored from it, as ``DIGESTS``; equal documents give a row each."""
    schema = _arrow(DIGESTS)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            digest = hashlib.sha256()
            for doc_id, _, part, _, copies, n, form, prefix, middle, piece in _rows(batches):
                if part < len(READING_ORDER):
                    digest.update(piece)
                    continue
                for _ in range(copies):
                    yield doc_id, n, form, prefix, middle, piece.hex(), digest.hexdigest()
                digest = hashlib.sha256()

        return _batches(digests(), schema)

    return parts.mapInArrow(restore, DIGESTS)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of its output and of the text restored from the output."""
    return text_digests(output_parts(infilling_pieces(read_table(spark, data_dir, "documents"))))
