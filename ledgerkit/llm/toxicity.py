"""Toxicity by weak supervision.

1. Terms (words and word beginnings) that lean towards toxic texts are mined
   from labelled texts and dealt into lexicons.
2. Each lexicon and a few patterns vote on every training text; a generative
   model, fitted by expectation-maximisation to the counts of vote patterns,
   estimates how reliable each voter is and how much voters repeat each other.
   The human label, where there is one, is one more voter.
3. A linear classifier over the terms learns the model's posterior labels; it
   alone scores texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.linear import BITS, TRAINING_ROWS, Features, Model, bounded, fit, scored
from ledgerkit.llm.text import lists, mix, over_slices, per_text, word_starts

PREFIXES = (6, 8, 10)
LEXICONS = 8
MAX_TERMS = 20_000
# Bits of a vote pattern after the lexicons: two words, four words, no word, labelled clean, labelled toxic.
TWO, FOUR, NONE, CLEAN, TOXIC = range(LEXICONS, LEXICONS + 5)
VOTERS = LEXICONS + 5


class Found(NamedTuple):
    """Distinct terms by text (positions in the term list, offsets by text), distinct words that
    match any term, and all words of each text."""

    term: np.ndarray
    first: np.ndarray
    matched: np.ndarray
    words: np.ndarray


def all_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, word hash and term hash of every term, and the number of words in each text."""
    found, starts = word_starts(texts, PREFIXES)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    parts = [(text, found.hash, found.hash)]
    for start in starts:
        longer = np.flatnonzero(start)
        parts.append((text[longer], found.hash[longer], start[longer]))
    return *(np.concatenate(p) for p in zip(*parts)), np.diff(found.first)


def find_terms(texts: pa.Array, terms: np.ndarray) -> Found:
    """Which of the sorted ``terms`` occur in which text."""
    text, word, hashes, words = all_terms(texts)
    first_bits = np.zeros(1 << 16, bool)
    first_bits[terms >> np.uint64(48)] = True
    likely = np.flatnonzero(first_bits[hashes >> np.uint64(48)])
    text, word, hashes = text[likely], word[likely], hashes[likely]
    at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
    hit = terms[at] == hashes if len(terms) else np.zeros(0, bool)
    pairs = np.unique(text[hit] * MAX_TERMS + at[hit])
    matched = np.unique(np.stack([text[hit].astype(np.uint64), word[hit]]), axis=1)[0].astype(np.int64)
    return Found(pairs % MAX_TERMS, np.searchsorted(pairs, np.arange(len(texts) + 1) * MAX_TERMS),
                 np.bincount(matched, minlength=len(texts)), words)


def mine_terms(labelled: DataFrame, least: float = 20.0) -> np.ndarray:
    """Terms that toxic texts hold more often than chance allows, sorted by hash.

    The strength of a term is its log-likelihood ratio; the ``MAX_TERMS``
    strongest above ``least`` are kept.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, _, hashes, _ = all_terms(batch.column("text"))
        label = batch.column("label").to_numpy(zero_copy_only=False)
        order = np.lexsort((text, hashes))
        text, hashes = text[order], hashes[order]
        once = np.ones(len(text), bool)
        once[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        text, hashes = text[once], hashes[once]
        terms, at = np.unique(hashes, return_inverse=True)
        toxic = np.bincount(at, label[text], len(terms))
        return per_text(batch, term=terms.view(np.int64), toxic=toxic, texts=np.bincount(at, minlength=len(terms)))

    total = labelled.agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).first()
    if not total["toxic"] or total["toxic"] == total["texts"]:
        return np.zeros(0, np.uint64)
    rate = total["toxic"] / total["texts"]
    clean = F.col("texts") - F.col("toxic")
    strength = 2 * (F.col("toxic") * F.log(F.col("toxic") / (F.col("texts") * rate))
                    + F.when(clean > 0, clean * F.log(clean / (F.col("texts") * (1 - rate)))).otherwise(0))
    rows = (labelled.select("text", "label").mapInArrow(over_slices(count), "term long, toxic double, texts long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
            .filter(F.col("toxic") > F.col("texts") * rate).withColumn("strength", strength).filter(F.col("strength") > least)
            .orderBy(F.desc("strength"), "term").limit(MAX_TERMS).select("term").toPandas())
    return np.sort(rows["term"].to_numpy(np.int64).view(np.uint64))


def votes(found: Found) -> np.ndarray:
    """The vote pattern of each text, one bit a voter."""
    texts = len(found.first) - 1
    pattern = np.zeros(texts, np.int64)
    text = np.repeat(np.arange(texts), np.diff(found.first))
    np.bitwise_or.at(pattern, text, np.int64(1) << (found.term % LEXICONS))
    return pattern | (found.matched >= 2) << TWO | (found.matched >= 4) << FOUR | (found.matched == 0) << NONE


def fit_label_model(patterns: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of label 1 for each vote pattern.

    Every voter fires with a probability of its own under either label. Voters
    that fire together more often than the label explains share their weight.
    """
    fired = (patterns[:, None] >> np.arange(VOTERS) & 1).astype(float)
    posterior = np.where(fired[:, TOXIC] > 0, 0.95, np.where(
        (fired[:, CLEAN] > 0) | (fired[:, NONE] > 0), 0.02, np.where(fired[:, TWO] > 0, 0.7, 0.2)))
    total = count.sum()
    for _ in range(rounds):
        share, weight = [], np.ones(VOTERS)
        together = np.zeros((VOTERS, VOTERS))
        for p in (posterior, 1 - posterior):
            mass = (p * count).sum()
            rate = (p * count @ fired + 0.5) / (mass + 1)
            off = fired - rate
            together += (off * (p * count)[:, None]).T @ off / np.sqrt(np.outer(rate * (1 - rate), rate * (1 - rate))) / total
            share.append(rate)
        np.fill_diagonal(together, 0)
        weight /= 1 + np.maximum(together, 0).sum(0)
        toxic, clean = share
        prior = np.clip((posterior * count).sum() / total, 1e-4, 1 - 1e-4)
        odds = np.log(prior / (1 - prior)) + (weight * (
            fired * np.log(toxic / clean) + (1 - fired) * np.log((1 - toxic) / (1 - clean)))).sum(1)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


class Toxicity(NamedTuple):
    """A trained classifier: its terms and their weights."""

    terms: np.ndarray
    model: Model

    def features(self):
        """The feature function that the classifier's scores need."""
        terms = self.terms

        def run(texts: pa.Array) -> Features:
            found = find_terms(texts, terms)
            size = np.log2(found.words + 1).astype(np.uint64)
            first = found.first + 2 * np.arange(len(found.first))
            index = np.zeros(first[-1], np.int32)
            own = np.ones(len(index), bool)
            own[first[:-1]] = own[first[:-1] + 1] = False
            index[own] = mix(found.term.astype(np.uint64) + np.uint64(1000)) >> np.uint64(64 - BITS)
            index[first[:-1]] = mix(size) >> np.uint64(64 - BITS)
            index[first[:-1] + 1] = mix(np.minimum(found.matched, 6).astype(np.uint64) + np.uint64(100)) >> np.uint64(64 - BITS)
            return Features(index, np.ones(len(index), np.float32), first)
        return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Toxicity:
    """Train on ``docs``, of which ``labels.toxic`` (0 or 1, else left out) marks some.

    Terms and the classifier come from at most about ``rows`` labelled texts;
    the label model sees the votes on every row of ``docs``.
    """
    marked = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("double").alias("label")))
    texts = docs.select("doc_id", "text")
    sample = texts.join(F.broadcast(bounded(marked, "doc_id", rows)), "doc_id")
    terms = mine_terms(sample)

    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        return per_text(batch, doc_id=batch.column("doc_id"), pattern=votes(find_terms(batch.column("text"), terms)))

    seen = (texts.mapInArrow(over_slices(vote), "doc_id long, pattern long")
            .join(marked, "doc_id", "left")
            .groupBy(F.col("pattern") + F.when(F.col("label") == 0, 1 << CLEAN).when(F.col("label") == 1, 1 << TOXIC)
                     .otherwise(0)).count().toPandas().sort_values(by="count", kind="stable"))
    patterns, count = seen.iloc[:, 0].to_numpy(np.int64), seen["count"].to_numpy(float)
    posterior = dict(zip(patterns.tolist(), fit_label_model(patterns, count).tolist())) if len(seen) else {}

    def soften(batch: pa.RecordBatch) -> pa.RecordBatch:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        pattern = votes(find_terms(batch.column("text"), terms)) | np.where(label > 0, 1 << TOXIC, 1 << CLEAN)
        return per_text(batch, key=batch.column("doc_id"), text=batch.column("text"),
                        label=np.array([posterior[p] for p in pattern.tolist()], float))

    empty = Toxicity(terms, Model(np.zeros(0, np.float32)))
    model = fit(sample.mapInArrow(over_slices(soften), "key long, text string, label double"), empty.features(), alpha=0.5)
    return Toxicity(terms, model)


def score_toxicity(docs: DataFrame, trained: Toxicity) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row; NULL text counts as empty."""
    return scored(docs, trained.model, trained.features())
