"""Benchmark passages in documents, found with spaced seeds.

A seed hashes five of the words under a fixed mask and ignores the words in
between, so a copy still hits where some of its words were replaced. Documents
and benchmark items meet on equal seed hashes; around each hit the two are laid
side by side, and the pair counts if enough of the item's words are the same.
Words are runs of letters and digits, whatever their case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.filters import hash_bitmap, may_contain
from ledgerkit.llm.text import Words, lists, mix, per_text, separators, slices, words
from ledgerkit.session import cut_lineage

# Word positions that each mask compares; its gaps match any word.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7), (0, 1, 4, 7, 8))
SIMILARITY = 0.8


def seeds(found: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash and word position of every seed under every mask that fits into its text."""
    last = np.repeat(found.first[1:], np.diff(found.first))
    for number, mask in enumerate(MASKS, 1):
        at = np.flatnonzero(np.arange(len(last)) + mask[-1] < last)
        hashes = np.full(len(at), number, np.uint64)
        for k in mask:
            hashes = mix(hashes) + found.hash[at + k]
        yield mix(hashes), at


def seeded(texts: DataFrame, key: str, bitmap=None) -> DataFrame:
    """Rows with any seed (any in ``bitmap``, if given): their word hashes and their seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(pc.utf8_lower(batch.column("text")), between=separators())
            hashes, at = (np.concatenate(x) for x in zip(*seeds(found)))
            if bitmap is not None:
                likely = may_contain(bitmap.value, hashes)
                hashes, at = hashes[likely], at[likely]
            order = np.argsort(at, kind="stable")
            hashes, at = hashes[order], at[order]
            first = np.searchsorted(at, found.first)
            position = at - np.repeat(found.first[:-1], np.diff(first))
            out = per_text(batch, key=batch.column(key), words=lists(found.hash.view(np.int64), found.first),
                           seed=lists(hashes.view(np.int64), first), at=lists(position, first))
            yield out.filter(pa.array(np.diff(first) > 0))

    return texts.select(key, "text").mapInArrow(
        run, "key long, words array<long>, seed array<long>, at array<long>")


def find_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item, one row for each such pair.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. ``start`` is the word of the document at which the best alignment
    of the item begins, ``matched`` how many of its ``item_words`` words are
    the same there. Items of fewer than five words hold no seed and are never
    found; neither is anything in NULL or empty texts.
    """
    items = cut_lineage(seeded(benchmark, "item_id"))
    hits = cut_lineage(seeded(docs, "doc_id", hash_bitmap(items.select(F.explode("seed").alias("seed")), "seed")))
    side = lambda rows, name: rows.select(F.col("key").alias(name), F.explode(F.arrays_zip("seed", "at")).alias("s")).select(
        name, F.col("s.seed").alias("seed"), F.col("s.at").alias(f"{name}_at"))
    pairs = (side(hits, "doc_id").join(side(items, "item_id"), "seed")
             .select("doc_id", "item_id", (F.col("doc_id_at") - F.col("item_id_at")).alias("start")).distinct())
    aligned = (pairs.join(items.select(F.col("key").alias("item_id"), F.col("words").alias("item")), "item_id")
               .join(hits.select(F.col("key").alias("doc_id"), "words"), "doc_id"))
    before = F.greatest(-F.col("start"), F.lit(0)).cast("int")
    same = F.size(F.filter(F.zip_with(
        F.slice("item", before + 1, F.size("item")),
        F.slice("words", F.greatest(F.col("start"), F.lit(0)).cast("int") + 1, F.size("item") - before),
        lambda a, b: a == b), lambda equal: equal))
    return (aligned.select("doc_id", "item_id", "start", same.alias("matched"), F.size("item").alias("item_words"))
            .filter(F.col("matched") >= similarity * F.col("item_words"))
            .groupBy("doc_id", "item_id", "item_words")
            .agg(F.max(F.struct("matched", -F.col("start"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.matched", "item_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    found = find_overlaps(docs, benchmark, similarity).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
