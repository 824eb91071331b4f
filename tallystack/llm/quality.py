"""Document quality from a linear-chain conditional random field over lines.

Every line gets a probability of being good from its own features, those of the lines before and after it, and the
labels of its neighbours; a document's quality is the mean of these marginals, weighted by line length, mapped to a
probability by a logistic curve. Only documents are labelled, so training starts with each line taking its document's
label and then lets the lines of bad documents that look good change sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystack.llm.words import chunks, run_hashes, text_view, word_runs
from tallystack.sources.tables import read_table

TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.7
TRAINING_STEPS = 150

_bytes = np.arange(256)
_CLASSES = {
    "upper": (_bytes >= 65) & (_bytes <= 90),
    "digit": (_bytes >= 48) & (_bytes <= 57),
    "pause": np.isin(_bytes, np.frombuffer(b".,;:'\"-?()", np.uint8)),
    "symbol": np.isin(_bytes, np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)),
}
FEATURES = len(_CLASSES) + 6


@dataclass(frozen=True)
class LineModel:
    """Emission weights (own, previous and next line's features, then bias), transitions and the document curve."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float
    shift: float


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, length in bytes, features) of each line; a text of no bytes has one empty line."""
    data, offsets = text_view(column)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks[~np.isin(breaks, offsets)]]))
    ends = np.append(starts[1:], len(data))
    text = np.searchsorted(offsets[:-1], starts, "right") - 1
    empty = np.flatnonzero(np.diff(offsets) == 0)
    text[np.isin(starts, offsets[empty]) & (starts == ends)] = empty
    size = np.maximum(ends - starts, 1).astype(float)

    def per_line(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[ends] - total[starts]

    first, last = word_runs(data, offsets)
    line = np.searchsorted(starts, first, "right") - 1
    words = np.bincount(line, minlength=len(starts)).astype(float)
    hashes = run_hashes(data, first, last) if len(first) else np.zeros(0, np.uint64)
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])]) if len(first) else np.zeros(0, bool)
    pairs = np.sort((line.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.concatenate([[True], pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, bool)
    distinct = np.bincount((pairs[new] >> np.uint64(40)).astype(np.int64), minlength=len(starts))
    filled = np.flatnonzero(ends > starts)
    lines = run_hashes(data, starts[filled], ends[filled]) if len(filled) else np.zeros(0, np.uint64)
    _, group, n = np.unique(np.stack([text[filled].astype(np.uint64), lines]), axis=1, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(starts))
    repeated[filled] = n[group.ravel()] > 1
    some = np.maximum(words, 1)
    columns = [per_line(flags[data]) / size * 4 for flags in _CLASSES.values()]
    columns += [np.bincount(line, again, minlength=len(starts)) / some, distinct / some, words / size * 4]
    columns += [repeated, np.log1p(size) / 5, (size < 20).astype(float)]
    return text, size, np.stack(columns, axis=1)


def _with_neighbours(text: np.ndarray, features: np.ndarray) -> np.ndarray:
    before, after = np.zeros_like(features), np.zeros_like(features)
    same = (text[1:] == text[:-1])[:, None]
    before[1:], after[:-1] = features[:-1] * same, features[1:] * same
    return np.concatenate([features, before, after, np.ones((len(text), 1))], axis=1)


def _pass(scores: np.ndarray, table: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, step: int) -> np.ndarray:
    """Log-odds messages along all chains at once; ``step`` is 1 from the first line on, -1 from the last back."""
    odds = scores.copy()
    order = np.argsort(-sizes, kind="stable")
    at, left = (firsts if step > 0 else firsts + sizes - 1)[order], sizes[order]
    for k in range(1, int(sizes.max(initial=0))):
        live = int(np.searchsorted(-left, -k, "left"))
        previous = odds[at[:live] + step * (k - 1)]
        good = np.logaddexp(table[0, 1], previous + table[1, 1])
        odds[at[:live] + step * k] += good - np.logaddexp(table[0, 0], previous + table[1, 0])
    return odds


def marginals(text: np.ndarray, scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair of neighbouring labels."""
    _, firsts, sizes = np.unique(text, return_index=True, return_counts=True)
    forward = _pass(scores, transitions, firsts, sizes, 1)
    backward = _pass(scores, transitions.T, firsts, sizes, -1)
    near = np.flatnonzero(text[1:] == text[:-1])
    joint = np.zeros((len(near), 2, 2)) + transitions
    joint[:, 1, :] += forward[near, None]
    joint[:, :, 1] += backward[near + 1, None]
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True, initial=-np.inf)) if len(near) else joint
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(-(forward + backward - scores).clip(-50, 50))), joint.sum(axis=0)


def _fit_lines(text: np.ndarray, inputs: np.ndarray, good: np.ndarray, weights: np.ndarray, transitions: np.ndarray) -> None:
    """Maximise the conditional likelihood of the line labels by Adam steps, in place."""
    near = text[1:] == text[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[:-1][near].astype(int), good[1:][near].astype(int)), 1)
    values = [weights, transitions]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, TRAINING_STEPS + 1):
        likely, pairs = marginals(text, inputs @ weights, transitions)
        slopes = [inputs.T @ (good - likely) / len(text) - 1e-4 * weights, (seen - pairs) / len(text) - 1e-4 * transitions]
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def _quality(text: np.ndarray, size: np.ndarray, likely: np.ndarray, texts: int) -> np.ndarray:
    return np.bincount(text, likely * size, minlength=texts) / np.maximum(np.bincount(text, size, minlength=texts), 1)


def labelled_sample(documents: DataFrame, labels: DataFrame, count: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(doc_id, text, quality) of the documents that at most ``count`` labels of 0 or 1 belong to, picked by the hash of doc_id.

    The labels are picked first and sent to the documents, so no other text moves.
    """
    picked = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def train(sample: DataFrame) -> LineModel:
    """Fit the field on all rows of (doc_id, text, quality 0 or 1); their texts must fit the driver.

    Other labels are ignored. Labels of one kind, or none at all, give a model with the same score for every text:
    high without bad documents, low without good ones.
    """
    rows = sample.where("quality in (0, 1)").select("doc_id", "text", "quality").toArrow().sort_by("doc_id")
    wanted = rows["quality"].to_numpy().astype(float)
    if len(set(wanted)) < 2:
        odds = np.log((wanted.sum() + 1) / max(len(wanted) - wanted.sum(), 1e-20))
        return LineModel(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), 0.0, float(odds))
    parts, seen = [], 0
    for chunk in chunks(rows.to_batches(), "text"):
        text, size, features = line_features(chunk.column("text"))
        parts.append((text + seen, size, features))
        seen += chunk.num_rows
    text, size, features = (np.concatenate(part) for part in zip(*parts))
    inputs = _with_neighbours(text, features)
    weights, transitions = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    good = wanted[text]
    for _ in range(2):
        _fit_lines(text, inputs, good, weights, transitions)
        likely, _ = marginals(text, inputs @ weights, transitions)
        good = np.maximum(wanted[text], likely > 0.5)
    mean = _quality(text, size, likely, len(wanted))
    slope, shift = 1.0, 0.0
    for _ in range(100):  # Newton steps of a ridge-penalised logistic fit on the logit of the mean
        x = _logit(mean)
        p = 1 / (1 + np.exp(-(slope * x + shift)))
        grad = np.array([((wanted - p) * x).sum() - 0.1 * (slope - 1), (wanted - p).sum() - 0.1 * shift])
        v = p * (1 - p)
        hess = np.array([[(v * x * x).sum() + 0.1, (v * x).sum()], [(v * x).sum(), v.sum() + 0.1]])
        move = np.linalg.solve(hess, grad).clip(-1, 1)
        slope, shift = slope + move[0], shift + move[1]
    return LineModel(weights, transitions, float(slope), float(shift))


def _logit(p: np.ndarray) -> np.ndarray:
    p = p.clip(1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _scored(documents: DataFrame, model: LineModel, kept: list[str], column: str) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            text, size, features = line_features(chunk.column("text"))
            likely, _ = marginals(text, _with_neighbours(text, features) @ model.weights, model.transitions)
            logit = model.slope * _logit(_quality(text, size, likely, chunk.num_rows)) + model.shift
            scores = 1 / (1 + np.exp(-logit.clip(-50, 50)))
            yield pa.record_batch([*(chunk.column(c) for c in kept), pa.array(scores)], names=[*kept, column])

    return documents.mapInArrow(score, documents.select(*kept, F.lit(0.0).alias(column)).schema)


def with_scores(documents: DataFrame, model: LineModel, column: str = "score") -> DataFrame:
    """The documents, all columns kept, with the probability that each is good as a last column; one of its name is replaced.

    Only ``text`` is used, whole. A null text counts as empty; empty texts get the score of one empty line, and equal
    texts get equal scores.
    """
    documents = documents.drop(column)
    return _scored(documents, model, documents.columns, column)


def score_documents(documents: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score) of every row; see ``with_scores``."""
    return _scored(documents.select("doc_id", "text"), model, ["doc_id"], "score")


def held_out() -> Column:
    """Whether a document is kept out of training: a quarter of all ids, by their checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> LineModel:
    """The field trained on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out())
    return train(labelled_sample(read_table(spark, data_dir, "documents"), labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, and call those with a score of ``THRESHOLD`` or more good."""
    scored = score_documents(read_table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
