"""Quality rules: document statistics, fixed limits, and boosted trees over the statistics.

A text must have ten words, and at most a fifth of its words may lie in a
passage of five words that the text holds twice. Texts within these limits are
judged by gradient-boosted trees, which learn from labelled texts. Symbols,
repeated lines and repeated passages can only ever lower a text's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.boosted_trees import Trees, train
from ledgerkit.llm.linear import TRAINING_ROWS, bounded
from ledgerkit.llm.text import buffers, inverses, mix, over_slices, per_text, pieces, prefix_sums, shingles, span_hash, words

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Features of the trees, and whether the score may only fall (-1) as they grow.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1, "upper": 0, "digits": 0,
            "punctuation": 0, "exclamations": 0, "line_words": 0, "other_letters": 0}


def by_text(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many marks lie in each first[i]:first[i + 1]."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[first])


def byte_table(members: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def repeats(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of values that the same text holds earlier, and of those that it holds again anywhere."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    key = mix(values ^ mix(text + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, again = np.zeros((2, len(values)), bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return later, again


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and which lines are each text's own."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    end = np.append(start[1:], len(data) + 1) - 1
    end[first[1:] - 1] = offsets[1:]
    return start, end, first


def line_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(start), np.uint64)
    for a, b in pieces(start, end):
        part = data[start[a] : end[b - 1]]
        hashes[a:b] = span_hash(prefix_sums(part), start[a:b] - start[a], end[a:b] - start[a], inverses(len(part) + 1))
    return hashes


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The columns of ``STATISTICS`` and those of ``FEATURES``, one row a text."""
    data, offsets = buffers(texts)
    found = words(texts, fold=False)
    n_words = np.diff(found.first)
    characters = by_text((data & 0xC0) != 0x80, offsets)
    count = lambda members: by_text(byte_table(members)[data], offsets)
    word_chars = characters - count((32, *range(9, 14)))
    symbols = count(SYMBOLS)

    start, end, first = lines(data, offsets)
    filled = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    own = np.concatenate([[0], np.cumsum(filled)])[first]
    dup_lines = by_text(repeats(line_hashes(data, start[filled], end[filled]), own)[0], own)

    window, window_first = shingles(found, WINDOW)
    again = np.flatnonzero(repeats(window, window_first)[1])
    text = np.searchsorted(window_first, again, "right") - 1
    at = again - window_first[text] + found.first[text]
    covered = np.zeros(len(found.start) + WINDOW + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    repeat_words = by_text(np.cumsum(covered)[: len(found.start)] > 0, found.first)

    letters = np.maximum(1, word_chars)
    features = [np.log1p(n_words), word_chars / np.maximum(1, n_words), symbols / letters, dup_lines / np.maximum(1, np.diff(own)),
                repeat_words / np.maximum(1, n_words), count(range(65, 91)) / letters, count(range(48, 58)) / letters,
                count(b".,;:?") / letters, count(b"!") / letters, n_words / np.maximum(1, np.diff(own)),
                1 - by_text(data < 128, offsets) / np.maximum(1, characters)]
    return np.column_stack([n_words, word_chars, symbols, dup_lines, repeat_words]), np.column_stack(features)


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Learn ``labels.quality`` (0 or 1; other values are left out) from at most about ``rows`` labelled texts.

    Statistics are taken where the texts are; one task sees a few numbers a
    text, ordered so that the trees do not depend on how rows arrive.
    """
    labelled = bounded(labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                       .select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id", rows)

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = statistics(batch.column("text"))[1]
        return per_text(batch, doc_id=batch.column("doc_id"), label=batch.column("label"),
                        features=pa.array(list(features), pa.list_(pa.float64())))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sorted((i, y, x) for b in batches for i, y, x in zip(*(c.to_pylist() for c in b.columns)))
        found = train(np.array([r[2] for r in seen]).reshape(-1, len(FEATURES)), np.array([r[1] for r in seen]),
                      np.array(list(FEATURES.values())))
        yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in found[:3]] + [pa.array([found.base])],
                                         names=["feature", "threshold", "value", "base"])

    row = (docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id")
           .mapInArrow(over_slices(measure), "doc_id long, label double, features array<double>")
           .repartition(1).mapInArrow(learn, "feature binary, threshold binary, value binary, base double").first())
    if row is None:
        return train(np.zeros((0, len(FEATURES))), np.zeros(0), np.array(list(FEATURES.values())))
    value = np.frombuffer(row["value"])
    trees = len(value) - len(row["feature"]) // 8
    return Trees(np.frombuffer(row["feature"], np.int64).reshape(trees, -1),
                 np.frombuffer(row["threshold"]).reshape(trees, -1), value.reshape(trees, -1), row["base"])


def judge_quality(docs: DataFrame, model: Trees, least: float = 0.5, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Statistics and verdict of every row: ``doc_id``, ``STATISTICS``, ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` marks texts with under ``least_words`` words or over
    ``most_repeated`` percent of words in repeated passages; they are not kept,
    others are if they score ``least`` or more. NULL text counts as empty, and
    an empty text fails. Repeated rows are judged alike; other columns are ignored.
    """
    parts = tuple(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        numbers, features = statistics(batch.column("text"))
        failed = (numbers[:, 0] < least_words) | (100 * numbers[:, 4] > most_repeated * numbers[:, 0])
        score = Trees(*parts).scores(features)
        return per_text(batch, doc_id=batch.column("doc_id"), **dict(zip(STATISTICS, numbers.T.copy())), base_failed=failed,
                        score=score, kept=~failed & (score >= least))

    return docs.select("doc_id", "text").mapInArrow(over_slices(run), "doc_id long, " + "".join(f"{s} long, " for s in STATISTICS)
                                                    + "base_failed boolean, score double, kept boolean")
