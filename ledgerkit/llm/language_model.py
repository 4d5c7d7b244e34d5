"""Scores of texts under two language models learned from a corpus.

The main model predicts bytes by context-tree weighting. Each byte is eight
binary decisions; every context of up to five bytes has a Krichevsky-Trofimov
estimate for each decision, and contexts of all depths are mixed by how well
each has described the corpus. The counts of all byte sequences stay in a Spark
table that grows with the corpus. Its partitions hold whole branches of the
tree: every sequence is weighed there, and only the contexts of no byte and of
one meet on the driver. The plain model scores words by their own counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.text import buffers, lowered, mix, over_slices, slices, word_spans, words
from ledgerkit.session import cut_lineage

DEPTH = 5
END = 10
# Byte sequences and words that make up at least one in so many (as powers of two) are looked up where the text is, others by a join.
FREQUENT_SEQUENCE, FREQUENT_WORD = 23, 18
# Sequences that a task weighs at a time.
BLOCK = 1 << 19


def byte_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text as case-folded words, a space after each, and an end byte; ``DEPTH`` end bytes lead in."""
    data, offsets = buffers(texts)
    data = np.append(lowered()[data], np.uint8(32))
    start, end = word_spans(data[:-1], offsets)
    word = np.searchsorted(start, offsets)
    size = end - start + 1
    total = np.concatenate([[0], np.cumsum(size)])
    first = total[word] + (DEPTH + 1) * np.arange(len(word))
    out = np.full(first[-1], END, np.uint8)
    at = total[:-1] + (DEPTH + 1) * np.repeat(np.arange(len(texts)), np.diff(word)) + DEPTH
    steps = np.arange(total[-1]) - np.repeat(total[:-1], size)
    out[np.repeat(at, size) + steps] = data[np.repeat(start, size) + steps]
    out[at + size - 1] = 32
    return out, first


def grams(sequence: np.ndarray) -> np.ndarray:
    """Every byte after the first ``DEPTH`` with those before it, nearest first, and itself last, as one number."""
    size = max(len(sequence) - DEPTH, 0)
    out = np.zeros(size, np.int64)
    for back in [*range(1, DEPTH + 1), 0]:
        out = out << 8 | sequence[DEPTH - back : DEPTH - back + size]
    return out


def own(first: np.ndarray) -> np.ndarray:
    """Positions in ``grams`` that predict a byte of a text rather than a lead-in."""
    inside = np.ones(max(int(first[-1]) - DEPTH, 0), bool)
    for k in range(DEPTH):
        at = first[1:-1] + k - DEPTH
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return np.flatnonzero(inside)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of 0.5 and more (Stirling's series after a shift by 4)."""
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(x * (x + 1) * (x + 2) * (x + 3))


class Level(NamedTuple):
    """One binary decision (of the eight of a byte) in all contexts of one length.

    ``node`` is the decision's place for each sequence; ``zero`` and ``one``
    count its outcomes there.
    """

    node: np.ndarray
    zero: np.ndarray
    one: np.ndarray

    def estimate(self) -> np.ndarray:
        """Log probability of all outcomes under the Krichevsky-Trofimov estimate."""
        return log_gamma(self.zero + 0.5) + log_gamma(self.one + 0.5) - log_gamma(self.zero + self.one + 1) - np.log(np.pi)

    def ones(self) -> np.ndarray:
        return (self.one + 0.5) / (self.zero + self.one + 1)


def levels(number: np.ndarray, count: np.ndarray, least: int) -> Iterator[list[Level]]:
    """For each of the eight decisions, its counts in the contexts of ``least`` to ``DEPTH`` bytes."""
    pairs = []
    for depth in range(least, DEPTH + 1):
        pair, at = np.unique(number >> 8 * (DEPTH - depth + 1) << 8 | number & 255, return_inverse=True)
        pairs.append((pair, at, np.bincount(at, count, len(pair))))
    for bit in range(8):
        found = []
        for pair, at, held in pairs:
            prefix = pair >> 8 - bit
            node = np.concatenate([[0], np.cumsum(prefix[1:] != prefix[:-1])])
            one = pair >> 7 - bit & 1
            ones = np.bincount(node, held * one)
            found.append(Level(node[at], np.bincount(node, held) - ones, ones))
        yield found


def weighted(found: list[Level]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Log probability of all outcomes in the shortest contexts, mixed with that in longer ones, and each shorter context's own share."""
    whole, shares = found[-1].estimate(), []
    for short, long in zip(found[-2::-1], found[:0:-1]):
        parent = np.zeros(len(long.one), np.int64)
        parent[long.node] = short.node
        own = np.log(0.5) + short.estimate()
        whole = np.logaddexp(own, np.log(0.5) + np.bincount(parent, whole, len(short.one)))
        shares.append(np.exp(own - whole))
    return whole, shares[::-1]


def mixed(own: np.ndarray, share: np.ndarray, longer: np.ndarray, known: np.ndarray) -> np.ndarray:
    """A context's prediction together with that of the next longer one, if that has been seen."""
    return np.where(known, share * own + (1 - share) * longer, own)


class Top(NamedTuple):
    """Predictions of the contexts of no byte and of one, by last byte and decision, as parts of a sum.

    ``alone`` holds without a longer context; otherwise ``part`` is added to
    ``rest`` times what the longer contexts predict.
    """

    alone: np.ndarray
    part: np.ndarray
    rest: np.ndarray


def place(number: np.ndarray, bit: int) -> np.ndarray:
    """Last byte and decision of each sequence as one number below 2**16."""
    return (number >> 8 * DEPTH << 8) + (1 << bit) - 1 + ((number & 255) >> 8 - bit)


def top_of_tree(zero: np.ndarray, one: np.ndarray, below: np.ndarray) -> Top:
    """Weigh the two shortest contexts, given the log probabilities ``below`` them."""
    last = Level(np.arange(1 << 16), zero, one)
    none = Level(np.arange(1 << 16) & 255, *(x.reshape(256, 256).sum(0) for x in (zero, one)))
    estimate = np.log(0.5) + last.estimate()
    whole = np.logaddexp(estimate, np.log(0.5) + below)
    share = np.exp(estimate - whole)
    estimate = np.log(0.5) + none.estimate()
    share_none = np.exp(estimate - np.logaddexp(estimate, np.log(0.5) + whole.reshape(256, 256).sum(0)))[none.node]
    own = none.ones()[none.node]
    return Top(mixed(own, share_none, last.ones(), zero + one > 0),
               share_none * own + (1 - share_none) * share * last.ones(), (1 - share_none) * (1 - share))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted sequences and their counts, about ``BLOCK`` at a time; those that share the last two bytes of context stay together."""
    number, count, waiting, size, limit = np.zeros(0, np.int64), np.zeros(0), [], 0, BLOCK
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= limit:
            number, count = joined(number, count, waiting)
            cut = np.searchsorted(number, number[-1] >> 8 * (DEPTH - 1) << 8 * (DEPTH - 1))
            if cut:
                yield number[:cut], count[:cut]
            number, count, waiting = number[cut:].copy(), count[cut:].copy(), []
            size, limit = len(number), max(BLOCK, 2 * len(number))
    number, count = joined(number, count, waiting)
    if len(number):
        yield number, count


def joined(number: np.ndarray, count: np.ndarray, batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([number, *(b.column("number").to_numpy() for b in batches)]),
            np.concatenate([count, *(b.column("n").to_numpy() for b in batches)]))


def counted(docs: DataFrame, numbers, others: bool = False) -> DataFrame:
    """Each of ``numbers(texts)`` and how often it occurs where ``learn`` holds, in parts that are still to be summed.

    With ``others``, numbers of the other texts are listed too and count as 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=8 << 20):
            for learn in (True, False) if others else (True,):
                rows = batch.filter(pc.equal(batch.column("learn"), learn))
                parts = [numbers(b.column("text")).astype(np.int64) for b in slices(iter([rows]))]
                found, n = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n * learn)], names=["number", "n"])

    return docs.select("text", "learn").mapInArrow(run, "number long, n long")


def count_sequences(docs: DataFrame) -> DataFrame:
    """``number`` and ``n`` of all byte sequences of ``docs`` (``text``, ``learn``), by branch of the tree and in order."""
    def numbers(texts: pa.Array) -> np.ndarray:
        sequence, first = byte_sequences(texts)
        return grams(sequence)[own(first)]

    # Counts are summed where their branch lies, so they are shuffled once.
    branch = F.shiftright("number", 8 * (DEPTH - 1)).alias("branch")
    return (counted(docs, numbers, others=True).select(branch, "number", "n").repartition("branch")
            .groupBy("branch", "number").agg(F.sum("n").alias("n")).select("number", "n").sortWithinPartitions("number"))


def weigh_sequences(seen: DataFrame) -> DataFrame:
    """Log10 probability (``log``) of the last byte of every sequence after the others, for the result of ``count_sequences``."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, 1 << 16))
        for number, count in blocks(batches):
            for bit, found in enumerate(levels(number, count, 2)):
                short = found[0]
                at = np.zeros(len(short.one), np.int64)
                at[short.node] = place(number, bit)
                for row, values in zip(total, (short.zero, short.one, weighted(found)[0])):
                    row += np.bincount(at, values, 1 << 16)
        used = np.flatnonzero(total[0] + total[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *total[:, used])], names=["place", "zero", "one", "below"])

    rows = (seen.mapInArrow(sums, "place long, zero double, one double, below double")
            .groupBy("place").agg(*(F.sum(x).alias(x) for x in ("zero", "one", "below"))).toPandas())
    total = np.zeros((3, 1 << 16))
    total[:, rows["place"].to_numpy(np.int64)] = rows[["zero", "one", "below"]].to_numpy(float).T
    sent = seen.sparkSession.sparkContext.broadcast(tuple(top_of_tree(*total)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, part, rest = sent.value
        for number, count in blocks(batches):
            log = np.zeros(len(number))
            for bit, found in enumerate(levels(number, count, 2)):
                _, shares = weighted(found)
                one = found[-1].ones()[found[-1].node]
                for short, share, long in zip(found[-2::-1], shares[::-1], found[:0:-1]):
                    one = mixed(short.ones()[short.node], share[short.node], one, (long.zero + long.one > 0)[long.node])
                at, short = place(number, bit), found[0]
                one = np.where((short.zero + short.one > 0)[short.node], part[at] + rest[at] * one, alone[at])
                log += np.log10(np.where(number >> 7 - bit & 1, one, 1 - one))
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(count.astype(np.int64)), pa.array(log)], names=["number", "n", "log"])

    return seen.mapInArrow(predict, "number long, n long, log double")


def frequent(table: DataFrame, total: int, bits: int, value: str) -> tuple[np.ndarray, np.ndarray]:
    """``number`` and ``value`` of the at most 2**``bits`` rows that make up the largest shares of ``total``, closed by an entry for none."""
    rows = table.filter((F.col("n") > 0) & (F.col("n") >= total / (1 << bits))).select("number", value).toPandas().sort_values("number")
    return np.append(rows["number"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(rows[value].to_numpy(), 0)


def look_up(numbers: np.ndarray, known: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each number (0 if it is not known), and which are known."""
    order = np.argsort(numbers)  # neighbours are found much faster one after another
    at = np.zeros(len(numbers), np.int64)
    at[order] = np.searchsorted(known, numbers[order])
    hit = known[at] == numbers
    return np.where(hit, value[at], 0), hit


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) under models learned from the rows where ``learn`` holds.

    ``n_tokens`` words and one end per text, ``n_known`` of them seen in
    training, ``train_tokens`` seen there in all; ``base_score`` is the log10
    probability by word counts with one added to each, ``score`` that of the
    context tree. NULL texts are empty and consist of their end. Repeated rows
    have a result each. Without training texts all bytes are equally likely.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"), F.xxhash64("text").alias("text_hash"))
    sequences = cut_lineage(weigh_sequences(cut_lineage(count_sequences(docs))))
    vocabulary = cut_lineage(counted(docs, lambda texts: np.concatenate(
        [words(texts).hash, np.zeros(len(texts), np.uint64)]).view(np.int64)).groupBy("number").agg(F.sum("n").alias("n")))
    size = vocabulary.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    total, distinct = size["n"] or 0, size["v"]
    sent = docs.sparkSession.sparkContext.broadcast((
        frequent(sequences, sequences.agg(F.sum("n")).first()[0] or 0, FREQUENT_SEQUENCE, "log"), frequent(vocabulary, total, FREQUENT_WORD, "n")))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, size = batch.column("text"), batch.num_rows
        sequence, first = byte_sequences(texts)
        at = own(first)
        gram = grams(sequence)[at]
        gram_text = np.searchsorted(first, at + DEPTH, "right") - 1
        log, gram_known = look_up(gram, *sent.value[0])
        found = words(texts)
        text = np.concatenate([np.repeat(np.arange(size), np.diff(found.first)), np.arange(size)])
        hashes = np.concatenate([found.hash, np.zeros(size, np.uint64)]).view(np.int64)
        count, word_known = look_up(hashes, *sent.value[1])
        row = np.concatenate([np.arange(size), text[~word_known], gram_text[~gram_known]])
        kind = np.repeat([0, 1, 2], [size, (~word_known).sum(), (~gram_known).sum()])
        ids = batch.column("text_hash").to_numpy()
        own_row = lambda values: pa.array(np.concatenate([values, np.zeros(len(row) - size, values.dtype)]))
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(row)), pa.array(ids[row]), pa.array(kind),
            # A text's own row meets no entry; its number only spreads such rows.
            pa.array(np.concatenate([mix(ids.view(np.uint64) + np.arange(size, dtype=np.uint64)).view(np.int64), hashes[~word_known], gram[~gram_known]])),
            own_row(np.bincount(text, minlength=size)), own_row(np.bincount(text, word_known, size).astype(np.int64)),
            own_row(np.bincount(text, np.log10(count + 1.0), size)), own_row(np.bincount(gram_text, log, size))],
            names=["doc_id", "text_hash", "kind", "number", "tokens", "known", "logs", "score"])

    parts = docs.select("doc_id", "text", "text_hash").mapInArrow(over_slices(score), (
        "doc_id long, text_hash long, kind long, number long, tokens long, known long, logs double, score double"))
    entries = vocabulary.select(F.lit(1).cast("long").alias("kind"), "number", "n", F.lit(0.0).alias("log")).union(
        sequences.select(F.lit(2).cast("long"), "number", F.lit(0).cast("long"), "log"))
    # Equal rows are summed together, so each has an equal part of the sums.
    copies = F.count_if(F.col("kind") == 0)
    share = lambda value: value / F.col("copies")
    sums = parts.join(entries, ["kind", "number"], "left").groupBy("doc_id", "text_hash").agg(
        copies.alias("copies"), F.sum("tokens").alias("tokens"), (F.sum("known") + F.count_if(F.col("n") > 0)).alias("known"),
        (F.sum("logs") + F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0))).alias("logs"),
        (F.sum("score") + F.sum(F.coalesce("log", F.lit(0.0)))).alias("score"))
    n_tokens = share(F.col("tokens")).cast("long")
    return sums.select(
        "doc_id", n_tokens.alias("n_tokens"), share(F.col("known")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (share(F.col("logs")) - n_tokens * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), share(F.col("score")).alias("score"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy")
