"""Greedy city routes over a road-distance table.

The walk from an origin hops to the nearest unvisited city until no city is
left. It depends only on the origin, so one walk per origin serves every
destination: a destination's route is the walk's beginning up to it. Visited
cities are marked by number, and each city's neighbours are sorted once, so a
hop looks for the first unmarked neighbour.

Walks are spread over tasks. Up to ``MATRIX_CITIES`` cities every task gets the
sorted neighbours of all (12 bytes a pair, 12 MB at most) and walks to the end
by itself; beyond that all walks take their next hop together, in one join
with the neighbours' table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.mutate import write_new_table
from ledgerkit.operators.relational import global_rank
from ledgerkit.session import cut_lineage, output_dir, ship_by_value

# Island cities left out of road routes.
EXCLUDED_CITIES = ("Illa de Cabrit", "Illa Roja de Mar")
MATRIX_CITIES = 1000
# Hops between checkpoints, so that plans stay short.
HOPS_PER_CHECKPOINT = 12
WALKS = "origin string, path array<string>, totals array<double>"


def greedy_routes(distances: DataFrame, excluded: Sequence[str] = EXCLUDED_CITIES,
                  matrix_cities: int = MATRIX_CITIES) -> DataFrame:
    """Nearest-unvisited-city walk for every ordered pair of cities (excluded
    cities removed as origins, destinations and stops). Ties go to the
    smallest name by code point; origin = destination gives ``[origin]``, 0.
    Pairs without a distance cannot be travelled, and a city that a walk
    never reaches has no row for its origin."""
    edges = distances.filter(~F.col("src").isin(*excluded) & ~F.col("dst").isin(*excluded)).select(
        "src", "dst", F.col("dist").cast("double").alias("dist"))
    small = distances.count() <= matrix_cities**2
    walks = _walks_by_matrix(edges) if small else _walks_by_joins(edges)
    return walks.select("origin", "path", "totals", F.posexplode("path").alias("n_hops", "destination")).select(
        "origin", "destination", F.slice("path", F.lit(1), F.col("n_hops") + 1).alias("path"), "n_hops",
        F.get("totals", F.col("n_hops")).alias("distance"))


def _walks_by_matrix(edges: DataFrame) -> DataFrame:
    """One walk per city; tasks walk alone, with all sorted neighbours at hand."""
    spark, pairs = edges.sparkSession, edges.toArrow()
    names = pc.unique(pa.chunked_array(pairs["src"].chunks + pairs["dst"].chunks, pa.string())).sort()
    src, dst = (pc.index_in(pairs[c], names).to_numpy() for c in ("src", "dst"))
    dist = pairs["dist"].to_numpy()
    order = np.lexsort((dst, dist, src))
    order = order[~np.isnan(dist[order])]
    first = np.searchsorted(src[order], np.arange(len(names) + 1))
    sent = spark.sparkContext.broadcast((names.to_pylist(), first, dst[order].astype(np.int32), dist[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, *neighbours = sent.value
        for batch in batches:
            for origin in batch.column("id").to_pylist():
                path, totals = walk(origin, *neighbours)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[origin]]), pa.array([[names[c] for c in path]]), pa.array([totals])],
                    names=["origin", "path", "totals"])

    return spark.range(len(names)).mapInArrow(run, WALKS)


def walk(origin: int, first: np.ndarray, near: np.ndarray, dist: np.ndarray) -> tuple[list[int], list[float]]:
    """Cities in the order of a walk, and the distance travelled up to each.

    City c's neighbours are ``near[first[c]:first[c + 1]]``, nearest first.
    """
    visited = np.zeros(len(first) - 1, bool)
    path, totals = [origin], [0.0]
    while True:
        visited[path[-1]] = True
        own = slice(first[path[-1]], first[path[-1] + 1])
        free = ~visited[near[own]]
        if not free.any():
            return path, totals
        at = own.start + int(free.argmax())
        path.append(int(near[at]))
        totals.append(totals[-1] + float(dist[at]))


def _walks_by_joins(edges: DataFrame) -> DataFrame:
    """One walk per city; all walks take their next hop in one join."""
    cities = global_rank(edges.select(F.explode(F.array("src", "dst")).alias("city")).distinct(), [F.col("city")], "number")
    folder = output_dir(edges.sparkSession, "city_neighbours")
    cities = write_new_table(cities.select("city", (F.col("number") - 1).alias("number")), f"{folder}/cities")
    near = write_new_table(
        edges.filter(F.col("dist").isNotNull()).join(cities, F.col("dst") == F.col("city"))
        .groupBy(F.col("src").alias("city"))
        .agg(F.array_sort(F.collect_list(F.struct("dist", "number", "dst"))).alias("near")), f"{folder}/near")
    n = cities.count()
    # One bit a city, 64 to a number.
    visited = F.array_repeat(F.lit(0).cast("bigint"), -(-n // 64))
    walks = cities.select(F.col("city").alias("origin"), F.array("city").alias("path"), F.array(F.lit(0.0)).alias("totals"),
                          _mark(visited, F.col("number")).alias("visited"))
    for hop in range(1, n):
        walks = _next_hop(walks, near)
        if hop % HOPS_PER_CHECKPOINT == 0:
            walks = cut_lineage(walks)
    return walks


def _mark(visited: Column, number: Column) -> Column:
    """The bitmap with one more city's bit on."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (number % 64).cast("int"))
    return F.transform(visited, lambda word, i: F.when(i == F.floor(number / 64), word.bitwiseOR(bit)).otherwise(word))


def _marked(visited: Column, number: Column) -> Column:
    """Whether a city's bit is on."""
    return F.getbit(F.get(visited, F.floor(number / 64).cast("int")), number % 64) == 1


def _next_hop(walks: DataFrame, near: DataFrame) -> DataFrame:
    """Every walk extended by its nearest unvisited city, or unchanged where none can be reached."""
    free = F.filter("near", lambda n: ~_marked(F.col("visited"), n["number"]))
    stepped = (walks.join(near, F.element_at("path", -1) == F.col("city"), "left")
               .withColumn("next", F.get(free, F.lit(0))).withColumn("go", F.col("next").isNotNull()))
    longer = lambda column, value: F.when(F.col("go"), F.concat(column, F.array(value))).otherwise(F.col(column)).alias(column)
    return stepped.select(
        "origin", longer("path", F.col("next.dst")), longer("totals", F.element_at("totals", -1) + F.col("next.dist")),
        F.when(F.col("go"), _mark(F.col("visited"), F.col("next.number"))).otherwise(F.col("visited")).alias("visited"))


ship_by_value(__name__)


GREEDY_ROUTES_SQL = f"""WITH RECURSIVE
e AS (SELECT src, dst, dist FROM city_distances
      WHERE src NOT IN {tuple(EXCLUDED_CITIES)} AND dst NOT IN {tuple(EXCLUDED_CITIES)}),
cities AS (SELECT src AS c FROM e UNION SELECT dst FROM e),
walk(origin, cur, path, total, k) AS (
  SELECT c, c, [c], CAST(0 AS DOUBLE), 0 FROM cities
  UNION ALL
  SELECT w.origin, nx.dst, list_append(w.path, nx.dst), w.total + nx.dist, w.k + 1
  FROM walk w, LATERAL (SELECT dst, dist FROM e WHERE e.src = w.cur AND NOT list_contains(w.path, e.dst)
                        ORDER BY dist, dst LIMIT 1) nx)
SELECT origin, cur AS destination, path, CAST(k AS INTEGER) AS n_hops, CAST(total AS DOUBLE) AS distance FROM walk"""
