"""Texts as flat NumPy arrays: words, word hashes and shingles of many texts at once.

Tasks receive Arrow batches whose string columns already are one byte buffer
with offsets, so words are found and hashed without creating Python strings.
Words are runs of bytes other than space and \\x09-\\x0D; A-Z may be folded.
Hashes are 64 bits wide; equal words always have equal hashes.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of several texts, in order; text i owns first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def worker_cache() -> dict:
    """A dictionary that lives as long as the Python worker, across its tasks."""
    return sys.modules.setdefault("_corpus_worker_cache", types.ModuleType("_corpus_worker_cache")).__dict__


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), modulo 2**64."""
    known = worker_cache().get(("powers", base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 4 * SLICE_BYTES:
            worker_cache()["powers", base] = known
    return known[:n]


def whitespace() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[32, *range(9, 14)]] = True
    return table


def separators() -> np.ndarray:
    """White space, control characters and ASCII punctuation."""
    table = np.zeros(256, bool)
    table[:128] = True
    table[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
    return table


def lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; see ``span_hash``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray,
              inverse: np.ndarray) -> np.ndarray:
    """Hash of each span's bytes, wherever the span lies."""
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def inverses(n: int) -> np.ndarray:
    return powers(_BASE_INVERSE, n)


def words(texts: pa.Array, fold: bool = True, between: np.ndarray | None = None) -> Words:
    """Words of every text with their hashes; ``between`` marks the bytes that part words."""
    found, _ = word_starts(texts, (), fold, between)
    return found


def word_starts(texts: pa.Array, sizes: tuple[int, ...], fold: bool = True,
                between: np.ndarray | None = None) -> tuple[Words, list[np.ndarray]]:
    """Words of every text, and per size the hashes of the words' first so many bytes (0 if not longer)."""
    data, offsets = buffers(texts)
    start, end = word_spans(data, offsets, between)
    if fold:
        data = lowered()[data]
    hashes = np.zeros((len(sizes) + 1, len(start)), np.uint64)
    for a, b in pieces(start, end):
        base = start[a]
        part = data[base : end[b - 1]]
        sums, inverse, s, e = prefix_sums(part), inverses(len(part) + 1), start[a:b] - base, end[a:b] - base
        hashes[0, a:b] = span_hash(sums, s, e, inverse)
        for k, size in enumerate(sizes, 1):
            longer = np.flatnonzero(e - s > size)
            hashes[k, a + longer] = ~span_hash(sums, s[longer], s[longer] + size, inverse)
    return Words(start, end, hashes[0], np.searchsorted(start, offsets)), list(hashes[1:])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; no word crosses from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~(whitespace() if between is None else between)[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = ends[cuts] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def pieces(start: np.ndarray, end: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of words that span about ``limit`` bytes each, so that a long text needs little memory."""
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + limit, "right")))
        yield a, b
        a = b


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and the offsets of each text's own.

    A text with fewer words has its whole word sequence as its one shingle,
    a text without words has none.
    """
    count = np.diff(found.first)
    own = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], own)
    padded = np.concatenate([found.hash, np.zeros(n, np.uint64)])
    hashes = np.zeros(len(found.hash), np.uint64)
    for k in range(n):
        hashes = mix(hashes + np.uint64(k + 1)) + padded[k : k + len(hashes)]
    hashes = hashes[at]
    # Texts with fewer words: what follows them belongs to the next text.
    few = np.flatnonzero(np.repeat(count < n, own))
    start, last = at[few], np.repeat(found.first[1:], own)[few]
    part = np.zeros(len(few), np.uint64)
    for k in range(n):
        part = mix(part + np.uint64(k + 1)) + np.where(start + k < last, padded[start + k], np.uint64(0))
    hashes[few] = part
    return mix(hashes), first


def per_text(batch: pa.RecordBatch, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch of the given columns, one row a text."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def over_slices(function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text"
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function`` for ``mapInArrow``, called for a few MB of text at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            yield function(part)
    return run
