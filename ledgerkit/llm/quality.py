"""Quality classifier: logistic regression over hashed word n-grams.

Words count as they are written and by their shape (which kinds of characters
they hold, whether they repeat the word before), alone and in pairs, so that
texts of unseen words can be judged too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.linear import TRAINING_ROWS, Features, Model, bounded, fit, hashed, kept, scored
from ledgerkit.llm.text import buffers, mix, words


def shapes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number for each word that tells which kinds of bytes it holds."""
    kind = np.full(256, 32, np.uint8)
    kind[128:] = 8
    for marks, value in ((range(97, 123), 1), (range(65, 91), 2), (range(48, 58), 4), (b".,;:'", 16)):
        kind[list(marks)] = value
    if not len(start):
        return np.zeros(0, np.uint64)
    edges = np.stack([start, end], 1).ravel()
    return np.bitwise_or.reduceat(np.append(kind[data], 0), edges)[::2].astype(np.uint64)


def quality_features(texts: pa.Array) -> Features:
    """Words, word pairs, shapes and shape pairs of every text."""
    found = words(texts, fold=False)
    data, _ = buffers(texts)
    first_word = np.zeros(len(found.hash) + 1, bool)
    first_word[found.first] = True
    same = np.zeros(len(found.hash), np.uint64)
    same[1:] = (found.hash[1:] == found.hash[:-1]) & ~first_word[1:-1]
    shape = mix(shapes(data, found.start, found.end) + same * np.uint64(64) + np.uint64(1 << 20))
    pairs = ~first_word[1:-1]
    first = np.concatenate([[0], np.cumsum(pairs)])[np.maximum(found.first - 1, 0)]
    return hashed([
        (mix(found.hash), found.first), (shape, found.first),
        *((mix(h[:-1] * np.uint64(3) + h[1:])[pairs], first) for h in (found.hash, shape))])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn ``labels.quality`` (0 or 1; other values are left out) from at most about ``rows`` labelled texts."""
    labelled = bounded(labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                       .select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id", rows)
    joined = docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id")
    return fit(joined.withColumnRenamed("doc_id", "key"), quality_features)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; NULL text counts as empty."""
    return scored(docs, model, quality_features)


def keep_quality(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""
    return kept(docs, model, quality_features, least)
