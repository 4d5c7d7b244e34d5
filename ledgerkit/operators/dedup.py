"""Keep one row per key: latest, earliest, or flagged first event.

All of these are a ``row_number`` window filtered to 1. Spark plans that as a
shuffle on the key with a partial ``WindowGroupLimit`` before the exchange, so
repeated copies of a hot key are cut down map-side before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(ts: str, descending: bool, tie_breakers: Sequence[str | Column]) -> list[Column]:
    first = F.col(ts).desc_nulls_last() if descending else F.col(ts).asc_nulls_last()
    rest = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in tie_breakers]
    return [first, *rest]


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str,
                   tie_breakers: Sequence[str | Column] = ()) -> DataFrame:
    """The row with the greatest ``ts`` for every key (NULL ``ts`` loses)."""
    w = Window.partitionBy(*keys).orderBy(*_order(ts, True, tie_breakers))
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str,
                     tie_breakers: Sequence[str | Column] = ()) -> DataFrame:
    """The row with the smallest ``ts`` for every key (NULL ``ts`` loses)."""
    w = Window.partitionBy(*keys).orderBy(*_order(ts, False, tie_breakers))
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def flag_first_event(df: DataFrame, key: str, ts: str, tie_breaker: str,
                     name: str = "is_first") -> DataFrame:
    """Add a boolean that is true on exactly one row per key: its earliest."""
    w = Window.partitionBy(key).orderBy(F.col(ts).asc_nulls_last(), F.col(tie_breaker))
    return df.withColumn(name, F.row_number().over(w) == 1)


def count_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Surplus rows over whole rows or a key (NULLs compare equal): one row ``n_surplus``."""
    cols = list(cols or df.columns)
    return (df.groupBy(*cols).count()
              .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint")
                   .alias("n_surplus")))


def list_duplicates(df: DataFrame, key: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Every row whose key occurs more than once, with the key's row count.

    Uses an aggregate joined back rather than an unpartitioned window, so a
    hot key is counted with map-side partial aggregation.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)
    return df.join(counts, list(key), "inner")
