"""Long passages that occur more than once in a corpus, byte for byte.

A byte goes if some run of ``LENGTH`` bytes that covers it also starts anywhere
else. Runs are compared by 64-bit hashes. To compare few of them, each run is
first represented by the least hash of the shorter runs inside it: equal runs
have equal representatives, so a run whose representative occurs once in the
corpus is unique. Exact copies of whole texts are compared only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.filters import hash_bitmap, may_contain
from ledgerkit.llm.text import buffers, inverses, mix, per_text, prefix_sums, slices
from ledgerkit.session import cut_lineage

LENGTH = 400
ANCHOR = 320
BITMAP_BITS = 27
PART_BYTES = 2 << 20
# Of runs whose representative occurs more than HOT times, longer runs are the
# representatives, so that their comparison is spread over more tasks.
HOT, LONG_ANCHOR = 10_000, 384


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least (or greatest) value of every ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.full(-len(values) % width, values[-1])]).reshape(-1, width)
    ahead = pick.accumulate(padded, axis=1).ravel()
    behind = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n], ahead[width - 1 : width - 1 + n])


def window_hashes(data: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each width, the hash of every run of so many bytes."""
    sums, inverse = prefix_sums(data), inverses(len(data) + 1)
    return [mix((sums[w:] - sums[:-w]) * inverse[: len(sums) - w]) for w in widths]


def anchors(data: np.ndarray) -> np.ndarray:
    """Hashes of all short runs that represent a run of ``LENGTH`` bytes around them, once a place."""
    (short,) = window_hashes(data, ANCHOR)
    width = LENGTH - ANCHOR + 1
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.concatenate([edge, sliding(short, width, np.minimum), edge])
    return short[short == sliding(chosen, width, np.maximum)]


def group_of(representative: np.ndarray, bits: int) -> np.ndarray:
    """In which of 2**bits groups the runs of each representative are compared.

    Representatives are least hashes and so mostly small; mixed again, they fill all groups alike.
    """
    return (mix(representative) >> np.uint64(64 - bits)).astype(np.int64)


def suspects(data: np.ndarray, repeated: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of a text whose representative may occur elsewhere, in packets of neighbours with one representative.

    Returns all their hashes, and for each packet its first hash, the start of
    its first run and its representative.
    """
    short, long = window_hashes(data, ANCHOR, LENGTH)
    representative = sliding(short, LENGTH - ANCHOR + 1, np.minimum)
    at = np.flatnonzero(may_contain(repeated, representative))
    hashes, representative = long[at], representative[at]
    common = may_contain(hot, representative)
    if common.any():
        longer = sliding(window_hashes(data, LONG_ANCHOR)[0], LENGTH - LONG_ANCHOR + 1, np.minimum)
        representative = np.where(common, longer[at], representative)
    new = np.ones(len(at), bool)
    new[1:] = (representative[1:] != representative[:-1]) | (np.diff(at) > 1)
    first = np.flatnonzero(new)
    return hashes, first, at[first], representative[first]


def each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Small batches with the bytes of their texts."""
    for batch in slices(batches, limit=1 << 20):
        data, offsets = buffers(batch.column("text"))
        yield batch, [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (starts and ends of the removed runs) and ``kept`` (the other bytes).

    Every row of ``docs`` (``doc_id``, ``text``) is judged on the input as it
    is, its own repetitions included. NULL texts are empty and keep nothing.
    Repeated rows are copies of each other and have a result each.
    """
    # Rows that are equal in both columns share a ``row`` and, being copies, a result.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in each_text(batches):
            found = [anchors(d) for d in parts if len(d) >= LENGTH]
            if found:
                found, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["anchor", "n"])

    repeated = (texts.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1"))
    repeated = cut_lineage(repeated)
    bitmap, hot = hash_bitmap(repeated, "anchor", BITMAP_BITS), hash_bitmap(repeated.filter(F.col("n") > HOT), "anchor")

    # Of texts that are equal as a whole, one stands for all; only texts that may have copies are moved.
    named = texts.filter(F.octet_length("text") >= LENGTH).withColumn("name", F.xxhash64("text"))
    copies = cut_lineage(named.groupBy("name").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1"))
    copied = hash_bitmap(copies, "name")

    def may_be_copy(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(may_contain(copied.value, batch.column("name").to_numpy().view(np.uint64)))

    def copies_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(may_be_copy(batch))

    maybe = named.mapInArrow(copies_only, named.schema).join(copies, "name", "left")
    chosen = maybe.filter("first is null or first = doc_id").select("row", "text")
    whole = maybe.filter("copies > 1").select("row", F.lit(True).alias("whole")).distinct()

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, int(size // PART_BYTES).bit_length())

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in each_text(batches):
            found = []
            for row, data in zip(batch.column("row").to_pylist(), parts):
                hashes, first, start, key = suspects(data, bitmap.value, hot.value)
                if len(first):
                    edges = np.append(first, len(hashes)).astype(np.int32) * np.int32(8)
                    packets = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(hashes)])
                    found.append(pa.record_batch({"part": group_of(key, bits), "row": np.full(len(first), row), "start": start, "hashes": packets}))
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    def emit_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return emit(batch.filter(pc.invert(may_be_copy(batch))) for batch in batches)

    def match(group: pa.Table) -> pa.Table:
        hashes = np.concatenate([buffers(own)[0] for own in group.column("hashes").chunks]).view(np.uint64)
        order = np.argsort(hashes)
        same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
        again = np.zeros(len(hashes), bool)
        again[order[same]] = again[order[same + 1]] = True
        del hashes, order, same
        first = np.concatenate([[0], np.cumsum(pc.binary_length(group.column("hashes")).to_numpy() // 8)])
        hit = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(again)])[first]))
        flags = [np.packbits(again[a:b]).tobytes() for a, b in zip(first[hit], first[hit + 1])]
        found = group.select(["row", "start"]).take(pa.array(hit))
        return found.append_column("flags", pa.array(flags, pa.binary()))

    packets = "part long, row long, start long, hashes binary"
    flags = (named.select("name", "row", "text").mapInArrow(emit_others, packets).union(chosen.mapInArrow(emit, packets)).groupBy("part")
             .applyInArrow(match, "row long, start long, flags binary")
             .groupBy("row").agg(F.collect_list(F.struct("start", "flags")).alias("flags")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in each_text(batches):
            removed, kept = [], []
            for data, found, is_copy in zip(parts, batch.column("flags").to_pylist(), batch.column("whole").to_pylist()):
                depth = np.zeros(len(data) + 1, np.int32)
                if is_copy:
                    depth[0] += 1
                elif found:
                    for packet in found:
                        mine = packet["start"] + np.flatnonzero(np.unpackbits(np.frombuffer(packet["flags"], np.uint8)))
                        depth[mine] += 1
                        depth[mine + LENGTH] -= 1
                gone = np.cumsum(depth[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                removed.append(edges)
                kept.append(data[~gone].tobytes())
            yield per_text(batch, doc_id=batch.column("doc_id"), n_bytes=np.array([len(d) for d in parts], np.int64),
                           removed=pa.array(removed, pa.list_(pa.int64())), kept=pa.array(kept, pa.binary()))

    return (texts.join(flags, "row", "left").join(whole, "row", "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, removed array<long>, kept binary"))
