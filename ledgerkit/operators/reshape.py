"""Reshaping: wide to long, pivot grids with margins, cross-tabulations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, id_vars: Sequence[str], value_vars: Sequence[str],
         var_name: str = "variable", value_name: str = "value", value_type: str = "double") -> DataFrame:
    """Wide to long; NULL values are kept. Value columns are first cast to one
    type, since a Spark column has a single type."""
    cast = df.select(*id_vars, *[F.col(c).cast(value_type).alias(c) for c in value_vars])
    return cast.unpivot(list(id_vars), list(value_vars), var_name, value_name)


def mean_with_margins(df: DataFrame, row: str, col: str, value: str | Column,
                      margin: str = "All", name: str = "avg") -> DataFrame:
    """Long-form pivot of the mean of ``value`` by ``row`` x ``col`` with margins.

    Margins are means over the underlying rows (not over cells): ``cube``
    computes every level in one pass and ``grouping`` labels the margins.
    Rows with a NULL key are dropped first.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull()).select(row, col, v.alias("_v"))
    cubed = base.cube(row, col).agg(F.avg("_v").alias(name), F.grouping(row).alias("_gr"),
                                    F.grouping(col).alias("_gc"))
    return cubed.select(
        F.when(F.col("_gr") == 1, F.lit(margin)).otherwise(F.col(row)).alias(row),
        F.when(F.col("_gc") == 1, F.lit(margin)).otherwise(F.col(col)).alias(col),
        name)


def crosstab_counts(df: DataFrame, a: str, b: str, a_values: Sequence, b_values: Sequence) -> DataFrame:
    """Counts for every combination of the given values of ``a`` and ``b``,
    zero-filled; rows with a NULL in either are left out."""
    # Restricted to the listed values, the counts hold at most
    # len(a_values) * len(b_values) rows, so they may be broadcast.
    counts = (df.filter(F.col(a).isin(*a_values) & F.col(b).isin(*b_values))
              .groupBy(a, b).agg(F.count(F.lit(1)).alias("n")))
    grid = df.sparkSession.createDataFrame(
        [(x, y) for x in a_values for y in b_values], df.select(a, b).schema)
    return (grid.join(F.broadcast(counts), [a, b], "left")
            .select(a, b, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
