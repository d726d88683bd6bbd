"""Text quality by a factorisation machine.

Each text becomes a vector: the shares of its words in hashed buckets, some
statistics of its structure (case, symbols, repetition, lines), and its length.
The model adds to a linear score the interactions of all pairs of entries,
whose weights are products of short vectors, so that the pairs need not be
visited: their sum is half of (square of the sum less sum of the squares).

The model is fitted to at most `SAMPLE` labelled texts; scoring covers every
text. Neither language, source nor id of a document is an input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.llm.tables import read, small
from saleboard.llm.words import ALPHANUMERIC, NOT_SPACE, U64, pieces, shingles, split

BUCKETS, RANK = 512, 8
#: Labelled texts that the model is fitted to, at most.
SAMPLE = 10_000
STATISTICS = 16

_upper, _lower, _digit, _space = (np.array([test(b) for b in range(256)]) for test in (
    lambda b: 65 <= b <= 90, lambda b: 97 <= b <= 122, lambda b: 48 <= b <= 57, lambda b: b == 32 or 9 <= b <= 13))
_symbol = ~ALPHANUMERIC & ~_space


def _repeated(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """The share of each text's entries that repeat an earlier one."""
    distinct = np.unique((text.astype(U64) << U64(48)) | (hashes >> U64(16)))
    total = np.bincount(text, minlength=texts)
    return 1 - np.bincount((distinct >> U64(48)).astype(np.int64), minlength=texts) / np.maximum(total, 1)


def features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; an empty or null text has zeros but
    for its length."""
    words, tokens = split(texts), split(texts, NOT_SPACE)
    n = words.texts

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[words.data])])
        return np.diff(sums[words.offsets]) / np.maximum(np.diff(words.offsets), 1)

    counts, pieces_of = words.counts(), tokens.counts()
    buckets = np.bincount(words.text * BUCKETS + (words.hash % U64(BUCKETS)).astype(np.int64), minlength=n * BUCKETS).reshape(n, BUCKETS)
    lines = np.diff(np.concatenate([[0], np.cumsum(words.data == 10)])[words.offsets]) + 1
    length = np.bincount(tokens.text, tokens.end - tokens.start, minlength=n) / np.maximum(pieces_of, 1)
    closed = ~ALPHANUMERIC[words.data[tokens.end - 1]] if len(tokens.end) else np.zeros(0, bool)
    symbols_only = np.maximum(pieces_of - counts, 0) / np.maximum(pieces_of, 1)
    double = np.zeros(len(words.data), bool)
    double[1:] = _symbol[words.data[1:]] & _symbol[words.data[:-1]]
    doubles = np.diff(np.concatenate([[0], np.cumsum(double)])[words.offsets]) / np.maximum(np.diff(words.offsets), 1)
    same_next = np.zeros(len(words.hash), bool)
    same_next[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    statistics = np.stack(
        [
            np.log1p(counts) / 8,
            share(_upper),
            share(_lower),
            share(_digit),
            share(_space),
            np.sqrt(share(_symbol)),
            share(ALPHANUMERIC),
            np.sqrt(doubles),
            _repeated(words.text, words.hash, n),
            _repeated(*shingles(words, 3), n),
            np.minimum(length / 16, 2),
            np.bincount(tokens.text, closed, minlength=n) / np.maximum(pieces_of, 1),
            symbols_only,
            np.log1p(pieces_of / lines) / 6,
            np.bincount(words.text, same_next, minlength=n) / np.maximum(counts, 1),
            counts == 0,
        ],
        axis=1,
    )
    return np.concatenate([np.sqrt(buckets / np.maximum(counts, 1)[:, None]), statistics], axis=1).astype(np.float32)


class Model(NamedTuple):
    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        return 1 / (1 + np.exp(-np.clip(self.raw((x - self.mean) / self.scale)[0], -30, 30)))

    def raw(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = x @ self.factors
        pairs = (sums**2 - (x**2) @ (self.factors**2)).sum(axis=1) / 2
        return self.bias + x @ self.linear + pairs, sums


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, batch: int = 256, decay: float = 1e-3, seed: int = 3) -> Model:
    """A factorisation machine for labels 0 and 1, fitted by Adam steps on the
    logistic loss. With one label only, every score is near it."""
    random = np.random.default_rng(seed)
    mean, scale = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 0.1, np.float32)
    if len(y):
        mean[-STATISTICS:], scale[-STATISTICS:] = x[:, -STATISTICS:].mean(axis=0), x[:, -STATISTICS:].std(axis=0) + 0.05
    x = (x - mean) / scale
    share = (y.sum() + 1) / (len(y) + 2)
    parts = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]), random.normal(0, 0.01, (x.shape[1], RANK))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(y))
        for rows in (order[k : k + batch] for k in range(0, len(y), batch)):
            part = x[rows]
            model = Model(parts[0][0], parts[1], parts[2], mean, scale)
            raw, sums = model.raw(part)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[rows]) / len(rows)
            slopes = [
                np.array([error.sum()]),
                part.T @ error + decay * parts[1],
                part.T @ (error[:, None] * sums) - ((part**2).T @ error)[:, None] * parts[2] + decay * parts[2],
            ]
            step += 1
            for p, g, (m, v) in zip(parts, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model(float(parts[0][0]), parts[1].astype(np.float32), parts[2].astype(np.float32), mean, scale)


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rows = [x.tobytes() for x in features(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "x"])


def fit_documents(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit to rows (doc_id, text, label). Of more than `sample` rows as many
    are taken, chosen by their hashed ids; rows without a label are left out.
    Without any row, every text scores a half."""
    chosen = labelled.where("label in (0, 1)").select("doc_id", "label", "text")
    total = chosen.count()
    # A share of the hashed ids a little above the need, so that only few texts are sorted.
    part = min(1.0, 1.2 * sample / max(total, 1) + 100 / max(total, 1))
    chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= F.lit(int(part * (1 << 20))))
    found = chosen.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(_vectors, "label int, x binary").limit(sample).toArrow()
    x = np.frombuffer(b"".join(found.column("x").to_pylist()), np.float32).reshape(len(found), BUCKETS + STATISTICS)
    return fit(x, found.column("label").to_numpy().astype(np.float64))


def _scored(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rest = [c for c in batch.schema.names if c != "text"]
        scores = model.scores(features(batch.column("text"))).astype(np.float64)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(scores)], [*rest, "score"])


def score(rows: DataFrame, model: Model) -> DataFrame:
    """The rows with `score`, the probability of good quality, in place of
    `text`."""
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "text")
    return rows.mapInArrow(lambda x: _scored(x, model), f"{kept}score double")


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """Every third document, by the checksum of its id, is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, text, label) of the labelled documents that are for learning.
    Of repeated labels the larger counts."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~is_held_out())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    return documents.select("doc_id", "text").join(small(known), "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_documents(labelled_documents(documents, read(spark, folder, "labels"), "quality"))
    scored = score(documents.withColumn("held_out", is_held_out()), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _good(batches: Iterable[pa.RecordBatch], model: Model, least: float) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        yield batch.filter(pa.array(model.scores(features(batch.column("text"))) >= least))


def of_good_quality(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least `least`, with all columns."""
    model = fit_documents(labelled_documents(documents, labels, "quality"))
    return documents.mapInArrow(lambda x: _good(x, model, least), documents.schema)
