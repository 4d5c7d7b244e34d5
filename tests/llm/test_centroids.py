"""Clustering on bit planes against plain integer arithmetic over all pairs."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ledgerkit.llm import centroids, queries


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def clustered(rows: list[tuple], k: int, rounds: int = 5) -> tuple[list[tuple], np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the last centroids."""
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: (sha(f"2:{r[0]}"), r[1]))
    x = np.array([v for _, v in rows], np.int64).reshape(-1, 64)
    c = x[:k].copy()
    assign = lambda: ((x[:, None, :] - c) ** 2).sum(2)
    for _ in range(rounds if len(x) else 0):
        best = assign().argmin(1)
        for j in set(best.tolist()):
            c[j] = x[best == j].sum(0) // (best == j).sum()
    far = assign() if len(x) else np.zeros((0, 1), int)
    return [(i, int(d.argmin()), int(d.min())) for (i, _), d in zip(rows, far)], c


def test_planes_keep_values_and_products():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 28, (70, 64)), rng.integers(0, 1 << 28, (5, 64))
    pa, pb = centroids.to_planes(a, 28), centroids.to_planes(b, 28)
    assert (centroids.from_planes(pa) == a).all() and (centroids.inner_products(pa, pb) == a @ b.T).all()


@pytest.mark.parametrize("rows", [0, 3, 300])
def test_clusters_equal_plain_arithmetic(spark, rows):
    """Made-up vectors: groups, ties, repeated rows, and rows that take no part."""
    rng = np.random.default_rng(rows)
    vectors = [(i, [float(x) for x in rng.normal(i % 7, 0.3, 64).round(1)]) for i in range(rows)]
    vectors += vectors[:20] + [(i + 1000, [float(i % 2)] * 64) for i in range(min(rows, 30))]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [None] + [1.0] * 63), (2004, [math.nan] * 64), (2005, [-math.inf] * 64)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<float>, cluster string")
    vectors = [(r.vec_id, r.embedding) for r in table.collect()]
    members, clusters = centroids.cluster_vectors(table.repartition(5), k=12)
    expected, last = clustered(vectors, 12)
    assert sorted(map(tuple, members.collect())) == sorted(expected)
    found = {r.cluster: r for r in clusters.collect()}
    assert [found[j].centroid for j in range(len(found))] == last.tolist()
    assert all(found[j].inertia == sum(d for _, c, d in expected if c == j) for j in found)
    assert sum(r.size for r in found.values()) == len(expected)


def test_cluster_figures_of_all_vectors(spark, odd_dir):
    rows = [(r.vec_id, r.embedding) for r in queries.table(spark, odd_dir, "embeddings").collect()]
    expected, last = clustered(rows, 40)
    inertia = lambda j=None: sum(d for _, c, d in expected if j in (None, c))
    digest = [sha(",".join(map(str, c))) for c in last.tolist()]
    assert sorted(map(tuple, queries.vector_clusters(spark, odd_dir).collect())) == sorted(
        (i, c, d, inertia(c), inertia(), digest[c]) for i, c, d in expected)
