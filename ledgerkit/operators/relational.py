"""Relational building blocks: ranking, top-k, key differences, lookups.

Ranking windows without a partition run in a single task, so they are only
applied to aggregated tables whose size is bounded by a key's distinct values
(countries, reasons, job titles), never to fact rows. ``top_k`` plans as
``TakeOrderedAndProject``: each partition keeps its best k and only those are
merged, so there is no global sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank",
              partition: Sequence[str] = ()) -> DataFrame:
    """1-based position by ``order``; equal values get different positions."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, optionally numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    return rank_rows(best, order, name) if name else best


def key_difference(left: DataFrame, right: DataFrame, key: str,
                   right_key: str | None = None) -> DataFrame:
    """Distinct non-NULL keys of ``left`` missing from ``right``."""
    rk = right_key or key
    keys = left.select(key).filter(F.col(key).isNotNull()).distinct()
    return keys.join(right.select(F.col(rk).alias(key)).distinct(), key, "left_anti")


def rule_table(spark: SparkSession, rows: Mapping[object, Mapping[str, object]] | Sequence[tuple],
               schema: str) -> DataFrame:
    """A small literal table (a lookup of codes to attributes).

    ``rows`` is either a sequence of tuples matching ``schema`` or a mapping
    from code to a mapping of attribute values (in schema order after the key).
    """
    if isinstance(rows, Mapping):
        rows = [(key, *attrs.values()) for key, attrs in rows.items()]
    return spark.createDataFrame(list(rows), schema)


def lookup(df: DataFrame, rules: DataFrame, left_on: str | Column, right_on: str,
           on_missing: str = "null") -> DataFrame:
    """Attach the attributes of a small rule table by code.

    The rule table is a literal of fixed size, so it is broadcast. A missing
    code gives NULL attributes, or raises with ``on_missing='error'``.
    """
    key = F.col(left_on) if isinstance(left_on, str) else left_on
    r = rules.withColumnRenamed(right_on, "_rule_key").withColumn("_rule_hit", F.lit(True))
    out = df.join(F.broadcast(r), key == F.col("_rule_key"), "left")
    if on_missing == "error":
        # A filter predicate is always evaluated (a dropped column would be
        # pruned away), so every row with an unknown code raises.
        out = out.filter(F.when(F.col("_rule_hit").isNull(), F.raise_error(
            F.concat(F.lit("unknown code: "), key.cast("string")))).otherwise(F.lit(True)))
    return out.drop("_rule_key", "_rule_hit")


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, without a single-task window.

    Rows are range-partitioned on ``order`` (partition i holds only keys
    before those of partition i+1) and sorted within each partition;
    ``monotonically_increasing_id`` then encodes (partition, position in
    partition) in the same pass. That numbering is materialised with a
    reliable checkpoint, so the per-partition counts and the rows come from
    the same partitions even if tasks are retried. The offsets table has one
    row per partition and is broadcast. ``order`` should end with a unique
    key so that positions are reproducible.
    """
    from ledgerkit.session import cut_lineage

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    numbered = cut_lineage(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
          .withColumn("_pid", F.shiftright(mid, 33))
          .withColumn("_lr", mid.bitwiseAND(F.lit((1 << 33) - 1)) + 1))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_pid")
                    .withColumn(name, F.col("_lr") + F.col("_off"))
                    .drop("_pid", "_lr", "_off"))
