"""Clustering of vectors around centroids, with exact distances from bit planes.

Vectors of 64 whole-number components are kept as bit planes: one 64-bit word
holds one binary digit of all 64 components. The bits that two planes share,
counted and weighted by both digits' values, add up to the exact inner product,
so distances are exact and no rounding decides between two centroids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.mutate import write_new_table
from ledgerkit.session import output_dir

WIDTH = 64
# Larger components would not leave room for squared distances in 64 bits.
LARGEST = 1 << 27
CHUNK = 1024


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Binary digits of non-negative vectors, lowest first: one word a digit."""
    digits = values[:, None, :] >> np.arange(planes)[:, None] & 1
    return np.packbits(digits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The vectors that ``to_planes`` packed."""
    digits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", digits, 1 << np.arange(planes.shape[1]), dtype=np.int64)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all vectors of ``a`` with all of ``b``, both as planes."""
    sums = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        row = np.zeros((len(a), len(b)), np.int64)
        for j in range(b.shape[1]):
            row += np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64) << j
        sums += row << i
    return sums


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one on ties, and the squared distance."""
    own = (from_planes(planes) ** 2).sum(1)
    far = own[:, None] - 2 * inner_products(planes, to_planes(centroids, planes.shape[1])) + (centroids**2).sum(1)
    best = far.argmin(1)
    return best, far[np.arange(len(far)), best]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Small batches with their planes."""
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK):
            part = batch.slice(at, CHUNK)
            yield part, part.column("planes").flatten().to_numpy().view(np.uint64).reshape(part.num_rows, -1)


def tally(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: a task's members, squared distances and component sums by cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), WIDTH + 2), np.int64)
        for _, planes in chunks(batches):
            best, far = nearest(planes, centroids)
            np.add.at(totals, best, np.column_stack([np.ones_like(far), far, from_planes(planes)]))
        cluster, column = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(column, pa.int32()), pa.array(totals[cluster, column])],
            names=["cluster", "column", "total"])
    return run


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2
                    ) -> tuple[DataFrame, DataFrame]:
    """Group vectors around ``k`` centroids; returns the members and the clusters.

    Components x count as floor(``scale`` * x). Centroids start as the ``k``
    vectors with the smallest SHA-256 of ``seed:vec_id``; every round assigns
    all vectors to their nearest centroid and moves each centroid to the floor
    of its members' mean. Centroids without members stay.

    Members have ``vec_id``, ``cluster`` and ``distance`` (squared); clusters
    have ``cluster``, ``size``, ``inertia`` and ``centroid``. Vectors take part
    if they have 64 components, all finite and below 2**27 after scaling; with
    fewer than ``k`` of them each starts a cluster, with none both results are
    empty. Repeated rows are members each; other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST)
    whole = (vectors.filter((F.size("embedding") == WIDTH) & F.forall("embedding", usable))
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("whole")))
    least, most = whole.agg(F.min(F.array_min("whole")), F.max(F.array_max("whole"))).first()
    least, planes = least or 0, max(1, ((most or 0) - (least or 0)).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("whole").flatten().to_numpy().reshape(-1, WIDTH)
            words = np.concatenate([to_planes(values[at : at + CHUNK] - least, planes)
                                    for at in range(0, max(1, len(values)), CHUNK)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.FixedSizeListArray.from_arrays(pa.array(words.view(np.int64).ravel()), planes)
                 .cast(pa.list_(pa.int64()))], names=["vec_id", "planes"])

    packed = write_new_table(whole.mapInArrow(pack, "vec_id long, planes array<long>"), output_dir(spark, "vector_planes"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "planes").limit(k).collect()
    centroids = from_planes(np.array([r["planes"] for r in first], np.int64).reshape(-1, planes).view(np.uint64))

    def totals() -> np.ndarray:
        """Members, inertia and component sums of every cluster: at most k * 66 numbers."""
        found = np.zeros((len(centroids), WIDTH + 2), np.int64)
        rows = (packed.mapInArrow(tally(centroids), "cluster int, column int, total long")
                .groupBy("cluster", "column").agg(F.sum("total")))
        for cluster, column, total in rows.collect() if len(centroids) else []:
            found[cluster, column] = total
        return found

    for _ in range(rounds):
        found = totals()
        centroids = np.where(found[:, :1] > 0, found[:, 2:] // np.maximum(found[:, :1], 1), centroids)
    found = totals()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in chunks(batches):
            best, far = nearest(words, centroids)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(best, pa.int32()), pa.array(far)],
                                             names=["vec_id", "cluster", "distance"])

    clusters = [(i, int(found[i, 0]), int(found[i, 1]), (c + least).tolist()) for i, c in enumerate(centroids)]
    return (packed.mapInArrow(members, "vec_id long, cluster int, distance long"),
            spark.createDataFrame(clusters, "cluster int, size long, inertia long, centroid array<long>"))
