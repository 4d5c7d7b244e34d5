"""Sparse logistic regression over hashed text features, trained with FTRL-Proximal.

A text is a vector of hashed features whose squares add up to one: each
feature's value is the square root of its share of all features of the text.
Training reads a bounded number of labelled texts in one task; scoring is a
sparse dot product per text in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.text import lists, over_slices, per_text

BITS = 20
TRAINING_ROWS = 12_000


class Features(NamedTuple):
    """Sparse vectors of several texts; text i owns first[i]:first[i + 1]."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


class Model(NamedTuple):
    """Weights by feature; the last one is the bias."""

    weights: np.ndarray

    def scores(self, texts: Features) -> np.ndarray:
        """Probability of label 1 for each text."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[texts.index] * texts.value, dtype=np.float64)])
        return sigmoid(np.diff(sums[texts.first]) + float(self.weights[-1]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def hashed(parts: list[tuple[np.ndarray, np.ndarray]]) -> Features:
    """Vectors from several (feature hashes, offsets by text) pairs."""
    texts = len(parts[0][1]) - 1
    keys = np.concatenate([
        (np.repeat(np.arange(texts), np.diff(first)).astype(np.int64) << BITS) | (h >> np.uint64(64 - BITS)).astype(np.int64)
        for h, first in parts])
    keys, count = np.unique(keys, return_counts=True)
    first = np.searchsorted(keys, np.arange(texts + 1) << BITS)
    total = np.add.reduceat(np.append(count, 0), first[:-1]) if texts else np.zeros(0)
    value = np.sqrt(count / np.repeat(total, np.diff(first)))
    return Features((keys & ((1 << BITS) - 1)).astype(np.int32), value.astype(np.float32), first)


def train(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 5,
          alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.0) -> Model:
    """Follow the regularised leader, one text at a time; labels may be probabilities."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for _ in range(epochs):
        for (index, value), y in zip(vectors, labels):
            zi, ni = z[index], n[index]
            root = np.sqrt(ni)
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2), 0)
            g = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - y) * value
            more = ni + g * g
            z[index] = zi + g - (np.sqrt(more) - root) / alpha * w
            n[index] = more
    w = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)
    return Model(w.astype(np.float32))


def bounded(labelled: DataFrame, key: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` rows of a table, chosen by the hash of ``key``; all of them if there are fewer."""
    total = labelled.count()
    return labelled if total <= rows else labelled.filter(F.pmod(F.xxhash64(key), F.lit(total)) < rows)


def fit(texts: DataFrame, features: Callable[[pa.Array], Features], **options: float) -> Model:
    """Train on the columns ``key``, ``text`` and ``label`` (0 to 1) of a bounded table.

    Features are computed where the texts are; one task then sees the vectors,
    ordered by ``key`` so that the model does not depend on how rows arrive.
    Without any rows the model is all zeros.
    """
    def vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = features(batch.column("text"))
        return per_text(batch, key=batch.column("key"), label=batch.column("label"),
                        index=lists(found.index, found.first), value=lists(found.value, found.first))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for b in batches:
            index, value = b.column("index"), b.column("value")
            rows += [(k, y, np.append(index[i].values.to_numpy(), np.int32(1 << BITS)),
                      np.append(value[i].values.to_numpy(), np.float32(1)))
                     for i, (k, y) in enumerate(zip(b.column("key").to_pylist(), b.column("label").to_pylist()))]
        rows.sort(key=lambda r: r[0])
        weights = train([r[2:] for r in rows], np.array([r[1] for r in rows]), **options).weights
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array([used.astype(np.int32).tobytes()]), pa.array([weights[used].tobytes()])],
                                         names=["used", "weight"])

    row = (texts.select("key", "text", "label")
           .mapInArrow(over_slices(vectors), "key long, label double, index array<int>, value array<float>")
           .repartition(1).mapInArrow(learn, "used binary, weight binary").first())
    weights = np.zeros((1 << BITS) + 1, np.float32)
    if row is not None:
        weights[np.frombuffer(row["used"], np.int32)] = np.frombuffer(row["weight"], np.float32)
    return Model(weights)


def scored(texts: DataFrame, model: Model, features: Callable[[pa.Array], Features]) -> DataFrame:
    """The columns ``doc_id`` and ``score`` of every text."""
    shared = texts.sparkSession.sparkContext.broadcast(model.weights)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return per_text(batch, doc_id=batch.column("doc_id"),
                        score=Model(shared.value).scores(features(batch.column("text"))))

    return texts.select("doc_id", "text").mapInArrow(over_slices(run), "doc_id long, score double")


def kept(docs: DataFrame, model: Model, features: Callable[[pa.Array], Features], least: float) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` scores ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(Model(shared.value).scores(features(batch.column("text"))) >= least))

    return docs.mapInArrow(over_slices(run), docs.schema)


def remainder(doc_id: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: which fold a document is in."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts
