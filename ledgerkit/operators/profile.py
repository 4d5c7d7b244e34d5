"""Table profiling: per-column summaries, NULL counts, row completeness and
value distributions.

Everything is computed from one long (unpivoted) view of the table with
partially aggregated shuffles: a per-(column, value) frequency table gives
distinct counts, top values and exact quantiles; per-column moments come
from a grouped aggregate. The number of groups is the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.operators import stats

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType,
                 T.ByteType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def other_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value double)`` with one row per input row and column."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")


def long_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value string)``; booleans become 'true'/'false'."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")


def _frequencies(long: DataFrame) -> DataFrame:
    return (long.filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def _top_values(long: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent text values per column (ties to the smaller text)."""
    return _frequencies(long).withColumn("_rank", F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value")))).filter(F.col("_rank") <= k)


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, non-NULL count; distinct count and top value for
    text and booleans; mean, std, min, quartiles and max for numbers."""
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields)],
        "column_name string, data_type string, _pos int")
    nums, texts = numeric_columns(df), other_columns(df)
    parts = []
    if nums:
        parts.append(stats.describe(long_numeric(df, nums), ["column_name"], "value").select(
            "column_name", F.col("n").alias("n_non_null"), F.lit(None).cast("bigint").alias("n_distinct"),
            F.lit(None).cast("string").alias("top_value"), F.lit(None).cast("bigint").alias("top_freq"),
            "mean", "std", "min", "q25", "q50", "q75", "max"))
    if texts:
        long = long_text(df, texts)
        counts = long.groupBy("column_name").agg(F.count("value").alias("n_non_null"))
        # The most frequent value, ties to the smaller text, is a minimum that tasks merge before the shuffle.
        per_col = (_frequencies(long).groupBy("column_name")
                   .agg(F.count(F.lit(1)).alias("n_distinct"), F.min(F.struct(-F.col("n"), "value")).alias("top"))
                   .select("column_name", "n_distinct", F.col("top.value").alias("top_value"),
                           (-F.col("top.col1")).alias("top_freq")))
        nulls = [F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")]
        parts.append(counts.join(per_col, "column_name", "left").select(
            "column_name", "n_non_null", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
            "top_value", "top_freq", *nulls))
    body = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (types.join(body, "column_name", "left").orderBy("_pos")
            .select("column_name", "data_type", "n_non_null", "n_distinct", "top_value", "top_freq",
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percent per column, from a single one-row aggregate."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = one.unpivot(["_rows"], cols, "column_name", "n_null")
    return (long.select("column_name", F.col("n_null").cast("bigint"),
                        F.try_divide(F.lit(100.0) * F.col("n_null"), F.col("_rows")).alias("pct_null"))
            .orderBy(F.desc("n_null"), "column_name"))


def row_null_score(df: DataFrame, data_cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Per row: how many of ``data_cols`` are NULL, and that as a percent."""
    n = sum((F.col(c).isNull().cast("int") for c in data_cols), F.lit(0))
    return df.select(*keep, n.cast("int").alias("n_null"),
                     (F.lit(100.0) * n / F.lit(len(data_cols))).alias("pct_null"))


def profile_distributions(df: DataFrame, exclude: Sequence[str] = (), bins: int = 10,
                          top: int = 10) -> DataFrame:
    """Histogram of every numeric column and the ``top`` values of the others:
    ``(column_name, bucket, n)``; numeric buckets are bin numbers as text."""
    nums, texts = numeric_columns(df, exclude), other_columns(df, exclude)
    parts = []
    if nums:
        # One group per column: a small, fixed number of groups.
        h = stats.histogram(long_numeric(df, nums), "value", bins, groups=["column_name"],
                            bounded_groups=True)
        parts.append(h.select("column_name", F.col("bin").cast("string").alias("bucket"), "n"))
    if texts:
        t = _top_values(long_text(df, texts), top)
        parts.append(t.select("column_name", F.col("value").alias("bucket"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
