"""Small reusable operators built from native Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.operators import stats


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first (ties by value)."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
              .orderBy(F.desc(name), col))


def arg_extreme(df: DataFrame, key: str, value: str, seq: str, groups: Sequence[str] = (),
                largest: bool = True) -> DataFrame:
    """Key and value of the largest (or smallest) value per group; the
    earliest ``seq`` wins ties. One aggregate, merged map-side."""
    v = F.col(value) if largest else -F.col(value)
    best = F.max(F.struct(v.alias("_v"), (-F.col(seq)).alias("_s"), F.col(key).alias("_k"),
                          F.col(value).alias("_value")))
    return df.groupBy(*groups).agg(best.alias("_b")).select(
        *groups, F.col("_b._k").alias(key), F.col("_b._value").alias(value))


def cumulative_share(totals: DataFrame, value: str, key: str, name: str = "cum_pct",
                     digits: int = 2) -> DataFrame:
    """Percent of the total accumulated in descending ``value`` order (ties by
    ``key``), rounded after accumulating. Meant for aggregated tables: the
    window has no partition."""
    order = [F.desc_nulls_last(value), F.asc(key)]
    running = F.sum(value).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum(value).over(Window.partitionBy())
    return totals.withColumn(name, F.round(F.try_divide(F.lit(100) * running, total), digits).cast("double"))


def sort_by_category(df: DataFrame, col: str, labels: Sequence[str], *then: Column | str) -> DataFrame:
    """Order rows by the position of ``col`` in ``labels`` (unknown labels last)."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(col))
    return df.orderBy(F.when(pos == 0, F.lit(None)).otherwise(pos).asc_nulls_last(), *then)


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, N)`` rows, the same for a seed whatever the partitioning."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), key).limit(n)


def head(df: DataFrame, n: int, order_col: str) -> DataFrame:
    """The first ``n`` rows in source order, given an explicit order column."""
    return df.orderBy(order_col).limit(n)


def first_n_valid(df: DataFrame, valid: Column, order: Sequence[str], n: int,
                  groups: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` valid rows (per group) in ``order``; invalid rows take no slot."""
    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return (df.filter(F.coalesce(valid, F.lit(False))).withColumn("_slot", F.row_number().over(w))
              .filter(F.col("_slot") <= n).drop("_slot"))


def bin_fixed(x: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the left-closed bin ``[edges[i], edges[i+1])``; out of range is NULL."""
    c = F.col(x) if isinstance(x, str) else x
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c >= lo) & (c < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def bin_quantile(df: DataFrame, x: str, labels: Sequence[str], name: str) -> DataFrame:
    """Label rows by equal-frequency bins cut at exact interpolated quantiles:
    right-closed, the minimum in the first bin, equal values in one bin."""
    k = len(labels)
    probs = {f"_e{i}": i / k for i in range(1, k)}
    edges = stats.exact_quantiles(df.filter(F.col(x).isNotNull()), [], x, probs)
    cuts = [edges.select(f"_e{i}").scalar() for i in range(1, k)]
    label = None
    for cut, lab in zip(cuts, labels[:-1]):
        label = F.when(F.col(x) <= cut, F.lit(lab)) if label is None else label.when(F.col(x) <= cut, F.lit(lab))
    label = label.when(F.col(x).isNotNull(), F.lit(labels[-1])) if label is not None else F.lit(labels[0])
    return df.withColumn(name, label)


def union_roles(df: DataFrame, keep: Sequence[str], roles: Sequence[Mapping[str, Column]]) -> DataFrame:
    """One output row per input row and role, in one scan: each role maps
    output column names to expressions over the input row."""
    structs = [F.struct(*[expr.alias(name) for name, expr in role.items()]) for role in roles]
    return df.select(*keep, F.inline(F.array(*structs)))


def require_fields(df: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (complete, missing any of ``fields``)."""
    complete = F.lit(True)
    for f in fields:
        complete = complete & F.col(f).isNotNull()
    return df.filter(complete), df.filter(~complete)


def validate_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failed rule (rules are ``(name, ok)``; NULL fails), NULL if all pass."""
    out = None
    for name, ok in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        out = F.when(bad, F.lit(name)) if out is None else out.when(bad, F.lit(name))
    return out


def check_consistency(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of every rule that holds (a NULL rule does not hold)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in rules]))


def group_transform(df: DataFrame, keys: Sequence[str], value: str, name: str, fn: str = "mean") -> DataFrame:
    """Attach a group statistic (``mean`` or exact ``median``) to every row.

    Aggregated and joined back (not a window), so a large group is combined
    map-side; NULL keys get NULL.
    """
    rows = df
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    if fn == "mean":
        agg = rows.groupBy(*keys).agg(F.avg(value).alias(name))
    elif fn == "median":
        agg = stats.exact_median(rows, list(keys), value, name)
    else:
        raise ValueError(f"unknown statistic {fn}")
    return df.join(agg, list(keys), "left")


def impute_constant(c: str | Column, value, dtype: str) -> Column:
    """NULL replaced by a constant, then cast."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(value)).cast(dtype)


def audit_unmatched(df: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Rows per non-NULL ``key`` value that has no match in ``dim``, most frequent first."""
    unmatched = (df.filter(F.col(key).isNotNull())
                   .join(dim.select(F.col(dim_key).alias(key)), key, "left_anti"))
    return value_counts(unmatched, key, "n_rows")
