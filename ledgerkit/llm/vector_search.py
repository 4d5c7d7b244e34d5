"""Exact search for the vectors with the highest inner products, with two cover trees.

Queries and candidates are both arranged in trees whose nodes cover their
vectors with a ball. Walking down both trees together, a pair of nodes is left
out when even the best inner product that its two balls allow is below the
worst k-th score that any query of the group has so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64
# Queries that one pass over the candidates answers; they are sent to every task.
QUERY_BLOCK = 20_000
CANDIDATE_BLOCK = 50_000


class Node(NamedTuple):
    """A ball around the vectors first:last of the tree's order."""

    center: np.ndarray
    radius: float
    first: int
    last: int
    children: list


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, Node]:
    """An order of the vectors and the tree over it; each level covers with balls of half the radius."""
    order: list[np.ndarray] = []

    def build(members: np.ndarray, center: np.ndarray, radius: float, first: int) -> Node:
        far = np.sqrt(((vectors[members] - center) ** 2).sum(1))
        reach = float(far.max(initial=0))
        if len(members) <= LEAF or reach == 0:
            order.append(members)
            return Node(center, reach, first, first + len(members), [])
        children, at, radius = [], first, min(radius, reach) / 2
        while len(members):
            pivot = vectors[members[0]]
            near = ((vectors[members] - pivot) ** 2).sum(1) <= radius * radius
            # Vectors far from all others would make a ball each; they share one instead.
            if near.sum() < LEAF // 4:
                near = np.arange(len(members)) < LEAF
                pivot = vectors[members[near]].mean(0)
            child = build(members[near], pivot, radius, at)
            children.append(child)
            at, members = child.last, members[~near]
        return Node(center, reach, first, at, children)

    root = build(np.arange(len(vectors)), vectors.mean(0) if len(vectors) else np.zeros(0), np.inf, 0)
    return np.concatenate(order), root


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``k`` candidates of each query; places without any hold -inf.

    A candidate with the query's own id does not count; ties go to the smaller id.
    """
    q_order, q_root = cover_tree(queries)
    v_order, v_root = cover_tree(vectors)
    q, v, qi, vi = queries[q_order], vectors[v_order], query_ids[q_order], ids[v_order]
    best = np.full((len(q), k), -np.inf)
    found = np.full((len(q), k), np.iinfo(np.int64).max)

    def bound(a: Node, b: Node) -> float:
        return float(a.center @ b.center + np.linalg.norm(a.center) * b.radius
                     + np.linalg.norm(b.center) * a.radius + a.radius * b.radius) * (1 + 1e-9) + 1e-3

    waiting, number = [(-bound(q_root, v_root), 0, q_root, v_root)], 0
    while waiting:
        most, _, a, b = heapq.heappop(waiting)
        if -most < best[a.first : a.last, -1].min():
            continue
        if not a.children and not b.children:
            mine = slice(a.first, a.last)
            scores = q[mine] @ v[b.first : b.last].T
            scores[qi[mine, None] == vi[None, b.first : b.last]] = -np.inf
            scores = np.concatenate([best[mine], scores], 1)
            names = np.concatenate([found[mine], np.broadcast_to(vi[b.first : b.last], (a.last - a.first, b.last - b.first))], 1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[mine], found[mine] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
            continue
        for x in a.children or [a]:
            for y in b.children or [b]:
                number += 1
                heapq.heappush(waiting, (-bound(x, y), number, x, y))
    back = np.argsort(q_order)
    return best[back], found[back]


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Both tables have ``vec_id`` and ``embedding``, arrays of one length, whose
    components x count as floor(``scale`` * x), so scores are exact integers.
    Vectors that are NULL or hold NULL or non-finite components take no part.
    Queries are answered in blocks of bounded size, each with one pass over the
    candidates; a task keeps only the best ``k`` per query.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = lambda rows: rows.filter(F.col("embedding").isNotNull() & ~odd & (F.size("embedding") > 0)).select(
        "vec_id", whole.alias("embedding"))
    wanted = clean(queries)
    blocks = max(1, -(-wanted.count() // QUERY_BLOCK))

    def answer(block: int) -> DataFrame:
        rows = wanted.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        width = len(rows["embedding"].iloc[0]) if len(rows) else 0
        sent = vectors.sparkSession.sparkContext.broadcast(
            (rows["vec_id"].to_numpy(np.int64), np.array(rows["embedding"].tolist(), float).reshape(len(rows), width)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, matrix = sent.value
            for batch in batches:
                for at in range(0, batch.num_rows if len(query_ids) else 0, CANDIDATE_BLOCK):
                    part = batch.slice(at, CANDIDATE_BLOCK)
                    flat = part.column("embedding").flatten().to_numpy().reshape(part.num_rows, -1)
                    score, name = search(matrix, query_ids, flat, part.column("vec_id").to_numpy(), k)
                    real = np.isfinite(score)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(query_ids, k).reshape(score.shape)[real]), pa.array(name[real]),
                         pa.array(score[real].astype(np.int64))], names=["query_id", "vec_id", "score"])

        return clean(vectors).mapInArrow(run, "query_id long, vec_id long, score long")

    found = answer(0)
    for block in range(1, blocks):
        found = found.union(answer(block))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
