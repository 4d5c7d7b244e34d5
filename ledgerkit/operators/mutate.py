"""Table mutations as functions from one snapshot to the next.

Parquet tables have no UPDATE, DELETE or key constraints, so each mutation
returns a new DataFrame, and ``write_new_table`` stores it as a new table
version at a new path; the previous version stays readable until its owner
retires it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F




def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """``UPDATE df SET c = e WHERE predicate``: other rows and columns unchanged.

    A NULL predicate leaves the row unchanged, as in SQL.
    """
    hit = F.coalesce(predicate, F.lit(False))
    out = df
    for name, value in assignments.items():
        expr = value if isinstance(value, Column) else F.lit(value)
        out = out.withColumn(name, F.when(hit, expr.cast(df.schema[name].dataType))
                             .otherwise(F.col(name)))
    return out


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM df WHERE predicate``; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def delete_keys(df: DataFrame, keys: DataFrame, on: str, ignore_case: bool = False) -> DataFrame:
    """Remove every row whose ``on`` value is listed in ``keys`` (one column).

    All copies of a listed key go; unknown keys are ignored.
    """
    listed = keys.select(F.col(keys.columns[0]).alias("_k"))
    if ignore_case:
        listed = listed.select(F.lower("_k").alias("_k"))
        probe = df.withColumn("_k", F.lower(on))
    else:
        probe = df.withColumn("_k", F.col(on))
    return probe.join(listed.distinct(), "_k", "left_anti").drop("_k")


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows given a subset of columns; missing columns are NULL."""
    aligned = rows.select(*[F.col(c).cast(df.schema[c].dataType) for c in rows.columns])
    return df.unionByName(aligned, allowMissingColumns=True).select(*df.columns)


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add a nullable column of ``dtype``."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*names)


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table version at ``path`` (which must not exist)
    and return it read back.

    ``df`` may be computed from the previous version: that one is only read,
    and the result no longer depends on it.
    """
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
