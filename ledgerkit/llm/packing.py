"""Packing documents into fixed-size training sequences with minimum bin slack.

Whole windows are cut from long documents first. The remainders are packed by
their lengths alone: for each window, a bitset subset-sum over the multiset of
remaining lengths finds the choice that comes closest to its capacity, and
backtracking tells how many documents of each length it takes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerkit.llm.text import slices
from ledgerkit.llm.tokens import encoder

WINDOW = 2048
# Remainders wait in a pool of this many tokens, so that the choice is wide and memory is bounded.
POOL_TOKENS = 4 << 20


class Piece(NamedTuple):
    """A run of one document's ids."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray


def closest_fill(capacity: int, available: dict[int, int]) -> dict[int, int]:
    """How many items of each length to take so that their sum comes closest to ``capacity`` from below.

    Bit s of the set is on if some choice sums up to s. Counts are split into
    powers of two; the search ends as soon as the capacity itself is reached.
    """
    mask, sums, steps = (1 << capacity + 1) - 1, 1, []
    for length in sorted(available, reverse=True):
        left, share = min(available[length], capacity // length), 1
        while left and not sums >> capacity & 1:
            share = min(share, left)
            steps.append((length, share, sums))
            sums |= sums << length * share & mask
            left, share = left - share, share * 2
    total, taken = sums.bit_length() - 1, defaultdict(int)
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += share
            total -= length * share
    return dict(taken)


class Packer:
    """Remainders waiting by length; ``pack`` turns them into full sequences."""

    def __init__(self, window: int):
        self.window, self.waiting, self.tokens = window, defaultdict(list), 0

    def add(self, piece: Piece) -> None:
        self.waiting[len(piece.ids)].append(piece)
        self.tokens += len(piece.ids)

    def take(self, length: int) -> Piece:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def split(self, piece: Piece, size: int) -> Piece:
        """Cut ``size`` ids off the front; the rest waits again."""
        if size < len(piece.ids):
            self.add(piece._replace(start=piece.start + size, ids=piece.ids[size:]))
        return piece._replace(ids=piece.ids[:size])

    def pack(self, until: int) -> Iterator[list[Piece]]:
        """Full sequences, until at most ``until`` tokens (or less than a window) wait."""
        while self.tokens > until and self.tokens >= self.window:
            longest = max(self.waiting)
            counts = {n: len(p) for n, p in self.waiting.items()}
            counts[longest] -= 1
            taken = closest_fill(self.window - longest, {n: c for n, c in counts.items() if c})
            taken[longest] = taken.get(longest, 0) + 1
            for _ in range(min(len(self.waiting[n]) // c for n, c in taken.items())):
                sequence = [self.take(n) for n, c in taken.items() for _ in range(c)]
                slack = self.window - sum(len(p.ids) for p in sequence)
                while slack and self.waiting:
                    sequence.append(self.split(self.take(max(self.waiting)), slack))
                    slack = self.window - sum(len(p.ids) for p in sequence)
                yield sequence
                if any(len(self.waiting.get(n, ())) < c for n, c in taken.items()):
                    break

    def rest(self) -> Iterator[list[Piece]]:
        """What is left, in sequences whose lengths are powers of two and so need no padding."""
        while self.tokens:
            room, sequence = 1 << self.tokens.bit_length() - 1, []
            while room:
                sequence.append(self.split(self.take(max(self.waiting)), room))
                room -= len(sequence[-1].ids)
            yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 1,
                   pool: int = POOL_TOKENS) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of ``window`` tokens.

    A document's ids are those of the tokenizer file, then ``end_id``; NULL
    text counts as empty. One row a piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers.
    Each task packs its own partition: all sequences are full, but for a few
    at its end, whose lengths are powers of two. An empty table has no pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, packer = encoder(tokenizer), Packer(window)
        number = TaskContext.get().partitionId() << 33

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            columns = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    values = (p.doc_id, p.start, len(p.ids), p.doc_tokens, number, offset, p.ids.tobytes())
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += len(p.ids)
                number += 1
                if len(columns[0]) >= 2000:
                    yield batch_of(columns)
                    columns = [[] for _ in range(7)]
            if columns[0]:
                yield batch_of(columns)

        def batch_of(columns: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in slices(batches, limit=2 << 20):
            ids, first = known.encode(batch.column("text"))
            whole = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first.tolist(), first[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id))
                full = len(own) // window * window
                whole += [[Piece(doc_id, s, len(own), own[s : s + window])] for s in range(0, full, window)]
                if full < len(own):
                    packer.add(Piece(doc_id, full, len(own), own[full:].copy()))
            yield from rows(whole)
            if packer.tokens >= pool:
                yield from rows(packer.pack(pool // 8))
        yield from rows(packer.pack(0))
        yield from rows(packer.rest())

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
