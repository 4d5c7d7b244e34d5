"""Tables kept in hash partitions of a key, changed a few partitions at a time.

A table folder holds ``rows``, one sub-folder per write with its files by
partition, and ``commits``, which list for every version of the table the
writes that make up each partition. A change writes its files first and then
its commit, one small file: readers see the old version or the new one, and a
job that dies in between leaves the table as it was. Partitions that a change
does not touch keep their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "commit int, part int, write string"


class KeyedTable:
    """A Parquet table at ``path`` with hash partitions of the column ``key``.

    ``schema`` lists the columns. ``parts`` is fixed for the life of a table;
    choose it so that a partition has some hundred MB. Rows with a NULL key
    share a partition. One change at a time: of two that start from the same
    version, the second to commit fails and can be run again.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, parts: int = 64) -> None:
        self.spark, self.path, self.key, self.schema, self.parts = spark, path.rstrip("/"), key, schema, parts
        self.columns = spark.createDataFrame([], schema).columns

    def part(self) -> Column:
        """The partition of a row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Partitions that hold the keys of some rows."""
        return {r.part for r in rows.select(self.part().alias("part")).distinct().collect()}

    def version(self) -> tuple[int, list[tuple[int, str]]]:
        """Number of the last commit (0 before the first) and its (partition, write) pairs."""
        try:
            commits = self.spark.read.schema(COMMIT).parquet(f"{self.path}/commits")
            last = commits.agg(F.max("commit")).first()[0] or 0
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, []
        return last, [(r.part, r.write) for r in commits.filter((F.col("commit") == last) & (F.col("part") >= 0)).collect()]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """All rows, or those of the partitions that hold the given rows' keys."""
        parts = None if keys is None else self.parts_of(keys)
        return self._rows([pair for pair in self.version()[1] if parts is None or pair[0] in parts])

    def append(self, rows: DataFrame) -> None:
        """Add rows; no file is rewritten."""
        last, pairs = self.version()
        self._commit(last, pairs, rows)

    def merge(self, rows: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the partitions that hold the given rows' keys by ``change(their rows, rows)``.

        ``change`` keeps the keys it is given, so its rows belong to the same partitions.
        """
        parts, (last, pairs) = self.parts_of(rows), self.version()
        touched = self._rows([pair for pair in pairs if pair[0] in parts])
        self._commit(last, [pair for pair in pairs if pair[0] not in parts], change(touched, rows))

    def merge_by_part(self, rows: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the partitions that hold the given rows' keys by ``change`` of their rows and the given ones.

        ``change`` gets both together, dealt by the column ``part``, which it
        keeps. If it groups and sorts by ``part`` first, all rows move and are
        sorted only once on their way into the table.
        """
        parts, (last, pairs) = self.parts_of(rows), self.version()
        touched = self._rows([pair for pair in pairs if pair[0] in parts])
        both = touched.unionByName(rows.select(*self.columns)).withColumn("part", self.part()).repartition("part")
        self._write(last, [pair for pair in pairs if pair[0] not in parts], change(both).select(*self.columns, "part"))

    def _rows(self, pairs: list[tuple[int, str]]) -> DataFrame:
        if not pairs:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/rows/write={write}/part={part}" for part, write in pairs]
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.columns)

    def _commit(self, last: int, kept: list[tuple[int, str]], rows: DataFrame) -> None:
        # Small partitions share a task, large ones are split over several.
        self._write(last, kept, rows.select(*self.columns, self.part().alias("part")).hint("rebalance", "part"))

    def _write(self, last: int, kept: list[tuple[int, str]], rows: DataFrame) -> None:
        write = uuid.uuid4().hex
        folder = f"{self.path}/rows/write={write}"
        rows.write.partitionBy("part").parquet(folder)
        new = self.spark.read.schema("part int").parquet(folder).distinct().collect()
        pairs = [*kept, *((r.part, write) for r in new)] or [(-1, "")]
        (self.spark.createDataFrame(pairs, "part int, write string").coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.path}/commits/commit={last + 1}"))
