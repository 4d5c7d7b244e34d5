"""Key audits: what a primary or foreign key constraint would reject."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """NULL or repeated values of ``key``.

    One row per offending key value: ``table_name, key_value`` (as text),
    ``n_rows`` and ``n_versions`` (distinct whole rows, so exact copies count
    once). All NULL-key rows form one row with a NULL ``key_value``.

    Two passes keep the shuffle narrow: rows are counted per key from the key
    column alone, and whole rows are compared only for the offending keys.
    """
    counts = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
                .filter(F.col(key).isNull() | (F.col("n_rows") > 1)))
    offending = df.join(counts.select(key).filter(F.col(key).isNotNull()), key, "left_semi") \
                  .unionByName(df.filter(F.col(key).isNull()))
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    versions = (offending.groupBy(key).agg(F.count_distinct(whole_row).alias("n_versions"))
                .select(F.col(key).alias("_vkey"), "n_versions"))
    return (counts.join(versions, F.col(key).eqNullSafe(F.col("_vkey")))
                  .select(F.lit(table_name).alias("table_name"),
                          F.col(key).cast("string").alias("key_value"), "n_rows", "n_versions"))


def audit_foreign_key(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parents = parent.select(F.col(parent_key).alias(child_key))
    return (child.select(*carry, child_key).filter(F.col(child_key).isNotNull())
                 .join(parents, child_key, "left_anti"))
