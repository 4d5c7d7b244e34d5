"""Token ids of many texts at once.

Most words of a corpus occur again and again, so each worker encodes a
distinct word once and looks it up afterwards. Words made of plain Latin
letters, single digits and runs of punctuation are looked up on their own;
anything the tokenizer could treat specially (apostrophes, markers such as
``<|...|>``, other scripts, combining marks) is encoded together with all that
it touches up to the next white space. The tokenizer must split at white
space and ignore case, as CLIP-style vocabularies do.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerkit.llm.text import buffers, inverses, lowered, pieces, prefix_sums, span_hash, whitespace, word_spans, worker_cache

MAX_UNITS = 3_000_000
_LETTER, _PUNCTUATION, _DIGIT, _OTHER = 1, 2, 3, 4


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of each (case-folded) byte; white space is 0."""
    table = np.full(256, _OTHER, np.uint8)
    table[33:127] = _PUNCTUATION
    table[97:123] = _LETTER
    table[48:58] = _DIGIT
    table[[ord("'"), ord("<")]] = _OTHER
    table[whitespace()] = 0
    found = table[data]
    # U+00DF to U+00FF but for U+00F7: small letters, two bytes each.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] >= 0x9F) & (data[lead + 1] != 0xB7)]
    found[lead] = found[lead + 1] = _LETTER
    return found


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that the tokenizer encodes independently of what surrounds them."""
    kind = byte_classes(data)
    start, end = word_spans(data, offsets)
    special = np.concatenate([[0], np.cumsum(kind == _OTHER)])
    special = special[end] > special[start]
    depth = np.zeros(len(data) + 1, np.int8)
    depth[start[special]] += 1
    depth[end[special]] -= 1
    kind[np.cumsum(depth[:-1], dtype=np.int8) > 0] = _OTHER
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    begins[start] = True
    begins[end] = True
    edges = np.flatnonzero(begins)
    inside = np.append(kind, 0)[edges] > 0
    return edges[inside], np.append(edges, len(data))[1:][inside[: len(edges)]]


class Encoder:
    """A tokenizer file with the units encoded so far: sorted hashes, and their ids end to end."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode units and keep their ids."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids), np.uint32)])
        self.ids[self.used : self.used + len(flat)] = flat
        at = self.used + np.cumsum(size, dtype=np.int64) - size
        self.used += len(flat)
        order = np.argsort(hashes)
        place = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, place, hashes[order])
        self.at = np.insert(self.at, place, at[order])
        self.size = np.insert(self.size, place, size[order])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets between them."""
        data, offsets = buffers(texts)
        data = lowered()[data]
        start, end = units(data, offsets)
        hashes = np.zeros(len(start), np.uint64)
        for a, b in pieces(start, end):
            part = data[start[a] : end[b - 1]]
            hashes[a:b] = span_hash(prefix_sums(part), start[a:b] - start[a], end[a:b] - start[a], inverses(len(part) + 1))
        code, distinct = pd.factorize(hashes)
        if len(self.hashes) + len(distinct) > MAX_UNITS:
            self.forget()
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[place] != distinct
        new |= place == len(self.hashes)
        if new.any():
            first = np.zeros(len(distinct), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            raw = data.tobytes()
            self.learn(distinct[new], [raw[start[i] : end[i]].decode() for i in first[new].tolist()])
            place = np.searchsorted(self.hashes, distinct)
        size, at = self.size[place][code], self.at[place][code]
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self.ids[np.repeat(at - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, offsets)]


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    cache = worker_cache()
    if ("encoder", path) not in cache:
        cache["encoder", path] = Encoder(path)
    return cache["encoder", path]
