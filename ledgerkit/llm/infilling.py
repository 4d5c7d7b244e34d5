"""Fill-in-the-middle transformation of texts, cut between words.

Texts are read as 64-bit words of eight UTF-8 bytes. Arithmetic on a word marks
the bytes that end a unit, so that units are counted with one population count
a word; a cut is found by searching the running counts for its word and then
selecting the mark inside that word. A unit is a run of white space (space and
\\x09-\\x0D) with the run of other characters after it, or the white space at
the end of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.text import buffers, over_slices, per_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def bytewise(value: int) -> np.uint64:
    """A 64-bit word whose eight bytes all hold ``value``."""
    return np.uint64(value * 0x0101010101010101)


class Marks:
    """Marked bytes of a buffer: the highest bit of each marked byte is on, all other bits are off."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.append(words, np.uint64(0))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each byte position."""
        word, bits = at >> 3, (at & 7).astype(np.uint64) * np.uint64(8)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bits) - np.uint64(1)))

    def select(self, number: np.ndarray) -> np.ndarray:
        """The position of each marked byte, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        wanted = (number - self.before[word]).astype(np.uint64) * bytewise(1)
        # Byte b of the product counts the marks in bytes 0 to b.
        counts = (self.words[word] >> np.uint64(7)) * bytewise(1)
        reached = ((counts | bytewise(0x80)) - wanted) & bytewise(0x80)
        return word * 8 + 8 - np.bitwise_count(reached)


def white_bytes(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a space or \\x09-\\x0D."""
    low = words & bytewise(0x7F)
    other = (low ^ bytewise(0x20)) + bytewise(0x7F)
    control = (low + bytewise(0x80 - 9)) & ~(low + bytewise(0x80 - 14))
    return (~other | control) & ~words & bytewise(0x80)


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[Marks, Marks]:
    """Marks of the bytes that end a unit, and of those that continue a character."""
    padded = np.full(-(-len(data) // 8) * 8, 0x20, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    white = white_bytes(words)
    following = (white >> np.uint64(8)) | (np.append(white[1:], bytewise(0x80))[: len(white)] << np.uint64(56))
    ends = ~white & following & bytewise(0x80)
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends.view(np.uint8)[last] |= 0x80
    return Marks(ends), Marks(words & ~(words << np.uint64(1)) & bytewise(0x80))


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Move the middle of about ``rate`` percent of the texts to their end.

    Returns for every row ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (NULL for form "plain") and ``output``. Both cuts and the
    form depend on ``seed`` and ``doc_id`` only. "psm" gives prefix, suffix and
    middle, "spm" (``suffix_first`` percent of the texts changed) suffix, prefix
    and middle, each part after its marker. Texts without characters or with a
    marker of their own stay as they are. NULL text counts as empty and a NULL
    ``doc_id`` as an empty one; repeated rows get equal results; other columns
    are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring("digest", at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column("text"), "")
        data, offsets = buffers(texts)
        units, inner = unit_ends(data, offsets)
        draw = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
        before, begin = units.rank(offsets), offsets[:-1]
        n = np.diff(before)
        taken = np.sort(draw[:, :2] % (n + 1)[:, None], axis=1)
        cut = np.where(taken > 0, units.select(np.maximum(before[:-1, None] + taken, 1)) + 1, begin[:, None])
        own = pc.match_substring_regex(texts, MARKERS).to_numpy(zero_copy_only=False)
        plain = own | (n == 0) | (draw[:, 2] % 100 >= rate)
        form = np.where(plain, "plain", np.where(draw[:, 3] % 100 < suffix_first, "spm", "psm"))
        cut[plain] = begin[plain, None]
        edges = np.column_stack([begin, cut])
        chars = np.diff(edges - inner.rank(edges), axis=1)
        whole, output = data.tobytes(), []
        for kind, (a, b, c), d in zip(form.tolist(), edges.tolist(), offsets[1:].tolist()):
            if kind == "plain":
                output.append(whole[a:d])
                continue
            prefix, suffix = PREFIX.encode() + whole[a:b], SUFFIX.encode() + whole[c:d]
            first, second = (prefix, suffix) if kind == "psm" else (suffix, prefix)
            output.append(b"".join([first, second, MIDDLE.encode(), whole[b:c]]))
        return per_text(batch, doc_id=batch.column("doc_id"), n=n, form=pa.array(form.tolist(), pa.string()),
                        prefix_chars=pa.array(chars[:, 0], mask=plain), middle_chars=pa.array(chars[:, 1], mask=plain),
                        output=pa.array(output, pa.binary()).cast(pa.string()))

    return (docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", "text", draws.alias("draws"))
            .mapInArrow(over_slices(run), "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"))


def restored(output: str, form: str) -> Column:
    """The text that ``fill_in_middle`` turned into the column ``output`` of the given ``form``."""
    parts = F.split(output, MARKERS)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))
