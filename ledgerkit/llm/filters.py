"""A fixed-size bitmap of hashes, to drop rows before a shuffle.

The bitmap's size is a parameter and does not depend on the data, so it can be
sent to every task. It never misses a hash that was put in; the few others
that pass are sorted out by the exact join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def hash_bitmap(hashes: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """A bitmap of 2**bits bits, two of them on for each hash, at every task's hand."""
    slot = F.col("slot")
    places = F.array(*(F.shiftrightunsigned(h, 64 - bits) + 1 for h in (F.col(column), F.shiftleft(F.col(column), bits))))
    chunks = (hashes.filter(F.col(column).isNotNull()).select(F.explode(places).alias("slot"))
              .groupBy(F.bitmap_bucket_number(slot).alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")).collect())
    bitmap = np.zeros((max(1, (1 << bits) // 32768), 4096), np.uint8)
    for row in chunks:
        bitmap[row["chunk"] - 1] = np.frombuffer(row["bitmap"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap.ravel())


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been put in."""
    bits = np.uint64(len(bitmap).bit_length() + 2)

    def on(h: np.ndarray) -> np.ndarray:
        slot = h >> (np.uint64(64) - bits)
        return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    found = on(hashes)
    found[found] = on(hashes[found] << bits)
    return found
