"""Distribution statistics: exact quantiles, describe, box plots, histograms,
kernel densities.

Exact quantiles are computed from a value-frequency table rather than by
collecting each group's values: ``groupBy(group, value).count()`` is a
partially aggregated shuffle, and running counts over the (much smaller)
frequency table locate the order statistics. The running counts are split
into value buckets per group, so a group holding a third of all rows costs
one row per distinct value, spread over many tasks. Quantiles use linear interpolation at position ``p * (n - 1)``
(0-based), the rule of pandas and of SQL ``quantile_cont``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_frequencies(df: DataFrame, groups: Sequence[str], value: str | Column,
                      name: str = "v") -> DataFrame:
    """``groups + [name, c]``: count of each distinct non-NULL value per group."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*groups, v.cast("double").alias(name))
              .filter(F.col(name).isNotNull())
              .groupBy(*groups, name).agg(F.count(F.lit(1)).alias("c")))


BUCKETS_PER_DOUBLING = 64


def value_bucket(v: Column, per_doubling: int = BUCKETS_PER_DOUBLING) -> Column:
    """A bucket number that never decreases as ``v`` grows: ``per_doubling``
    buckets per doubling of ``1 + |v|``, negative values below zero. Any
    double falls in one of a bounded number of buckets (about
    ``2 * 1024 * per_doubling``), and heavy tails spread over many of them."""
    up = F.floor(F.lit(float(per_doubling)) * F.log2(F.lit(1.0) + F.abs(v)))
    return F.when(v >= 0, up).otherwise(F.lit(-1) - up).cast("long")


def _ranked(freq: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    """Add ``lo``/``hi``: the 0-based row positions [lo, hi) each value covers,
    and ``n``, the group's row count.

    Values are cut into monotone buckets (``value_bucket``), so a value's
    position is the count of its group's earlier buckets (a small table per
    group) plus the running count within its bucket. The running count is a
    window per (group, bucket), so no task holds all distinct values of a
    large group.
    """
    g = list(groups)
    if not g:
        freq, g = freq.withColumn("_g0", F.lit(0)), ["_g0"]
    with_b = freq.withColumn("_b", value_bucket(F.col(name)))
    sizes = with_b.groupBy(*g, "_b").agg(F.sum("c").alias("_bc"))
    offsets = sizes.select(
        *g, "_b",
        F.coalesce(F.sum("_bc").over(Window.partitionBy(*g).orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(*g)).alias("n"))
    within = Window.partitionBy(*g, "_b").orderBy(name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (with_b.join(offsets, [*g, "_b"])
              .withColumn("hi", F.col("_off") + F.sum("c").over(within))
              .withColumn("lo", F.col("hi") - F.col("c"))
              .drop("_b", "_off"))
    return ranked.drop("_g0") if "_g0" in ranked.columns else ranked


def _at(pos: Column, name: str) -> Column:
    """The value covering 0-based position ``pos`` (NULL on other rows)."""
    return F.when((F.col("lo") <= pos) & (pos < F.col("hi")), F.col(name))


def quantiles_from_frequencies(freq: DataFrame, groups: Sequence[str],
                               probs: Mapping[str, float], name: str = "v") -> DataFrame:
    """``groups + n + one column per prob`` from a frequency table."""
    ranked = _ranked(freq, groups, name)
    aggs = [F.max("n").alias("n")]
    for label, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        k = F.floor(pos)
        k1 = F.least(k + 1, F.col("n") - 1)
        aggs += [F.max(_at(k, name)).alias(f"_{label}_a"),
                 F.max(_at(k1, name)).alias(f"_{label}_b"),
                 F.max(pos - k).alias(f"_{label}_f")]
    out = ranked.groupBy(*groups).agg(*aggs)
    for label in probs:
        a, b, f = F.col(f"_{label}_a"), F.col(f"_{label}_b"), F.col(f"_{label}_f")
        out = out.withColumn(label, F.when(f == 0, a).otherwise(a + (b - a) * f))
    return out.drop(*[f"_{lab}_{s}" for lab in probs for s in "abf"])


def class_starts(df: DataFrame, value: str | Column, classes: int) -> Column:
    """Where classes 2 to ``classes`` of non-NULL ``value`` start, as an array to compare rows with.

    A value belongs to class 1 + floor(classes * w / n), with w the number of
    rows with smaller values among n, so equal values share a class. Classes
    that no value reaches are NULL."""
    ranked = _ranked(value_frequencies(df, [], value), [], "v")
    starts = [F.min(F.when(F.lit(classes) * F.col("lo") >= F.lit(k) * F.col("n"), F.col("v"))) for k in range(1, classes)]
    return ranked.agg(F.array(*starts)).scalar()


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str | Column,
                    probs: Mapping[str, float]) -> DataFrame:
    """Exact interpolated quantiles of non-NULL ``value`` per group, plus ``n``."""
    freq = value_frequencies(df, groups, value)
    return quantiles_from_frequencies(freq, groups, probs)


def exact_median(df: DataFrame, groups: Sequence[str], value: str | Column,
                 name: str = "median") -> DataFrame:
    """Middle value, or the mean of the two middle values, per group."""
    return exact_quantiles(df, groups, value, {name: 0.5}).drop("n")


def describe(df: DataFrame, groups: Sequence[str], value: str | Column) -> DataFrame:
    """``n, mean, std (sample), min, q25, q50, q75, max`` of non-NULL values per group."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    base = df.select(*groups, v.alias("_v"))
    moments = base.groupBy(*groups).agg(
        F.count("_v").alias("n"), F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"), F.min("_v").alias("min"), F.max("_v").alias("max"))
    qs = exact_quantiles(base, groups, "_v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    if groups:
        out = moments.join(qs, list(groups), "left")
    else:
        # Both sides hold one row: attach the quantiles as scalar subqueries.
        out = moments.select("*", *[qs.select(q).scalar().alias(q) for q in ("q25", "q50", "q75")])
    return out.select(*groups, "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def box_stats(df: DataFrame, groups: Sequence[str], value: str | Column,
              whisker: float = 1.5, bounded_groups: bool = False) -> DataFrame:
    """Box-plot numbers per group: ``n, mean, q1, median, q3, whisker_low,
    whisker_high, n_outliers``.

    Whiskers are the most extreme values within ``whisker * IQR`` of the box;
    outliers are the values beyond them, i.e. beyond the fences, so whiskers
    and outliers come from one aggregate over the frequency table joined to
    the per-group fences. ``bounded_groups`` declares a small group count
    (such as hour x flag), which allows broadcasting the fences.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    freq = value_frequencies(df.select(*groups, v.alias("_v")), groups, "_v")
    qs = quantiles_from_frequencies(freq, groups, QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*groups, "n", "q1", "median", "q3",
                       (F.col("q1") - whisker * iqr).alias("_lf"), (F.col("q3") + whisker * iqr).alias("_hf"))
    joined = freq.join(F.broadcast(fences) if bounded_groups else fences, list(groups), "inner")
    inside = (F.col("v") >= F.col("_lf")) & (F.col("v") <= F.col("_hf"))
    return (joined.groupBy(*groups, "n", "q1", "median", "q3")
            .agg((F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mean"),
                 F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
                 F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
                 F.sum(F.when(~inside, F.col("c")).otherwise(0)).cast("bigint").alias("n_outliers"))
            .select(*groups, "n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high",
                    "n_outliers"))


def equal_width_bins(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin of ``x`` in [lo, hi]; the maximum falls in the last
    bin and a zero-width range puts everything in bin 1."""
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))


def histogram(df: DataFrame, value: str | Column, bins: int = 20,
              groups: Sequence[str] = (), bounded_groups: bool = False) -> DataFrame:
    """Equal-width histogram per group: ``bin, bin_lo, bin_hi, n`` for non-empty bins.

    Without groups the range comes from two scalar subqueries. With groups the
    per-group ranges are joined back; ``bounded_groups`` declares that the
    number of groups is small by construction, which allows broadcasting them.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    base = df.select(*groups, v.alias("_x")).filter(F.col("_x").isNotNull())
    if groups:
        rng = base.groupBy(*groups).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
        joined = base.join(F.broadcast(rng) if bounded_groups else rng, list(groups))
    else:
        joined = base.select("_x", base.agg(F.min("_x")).scalar().alias("_lo"),
                             base.agg(F.max("_x")).scalar().alias("_hi"))
    binned = joined.withColumn("bin", equal_width_bins(F.col("_x"), F.col("_lo"), F.col("_hi"), bins))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (binned.groupBy(*groups, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("n"))
                  .select(*groups, F.col("bin").cast("int"),
                          (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                          (F.col("_lo") + F.col("bin") * width).alias("bin_hi"),
                          "n"))


def kernel_density(df: DataFrame, groups: Sequence[str], value: str | Column,
                   points: int = 100) -> DataFrame:
    """Gaussian kernel density per group (at least one group column) on
    ``points`` evenly spaced values from
    the group's minimum to maximum, Scott's bandwidth ``s * n^(-1/5)``.

    Rows: ``groups + point, x, density, q1, median, q3``. Groups with fewer than
    two values or zero spread are left out. The sum runs over the frequency
    table, so each distinct value is weighed once with its count.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    base = df.select(*groups, v.alias("_v")).filter(F.col("_v").isNotNull())
    stats = (base.groupBy(*groups)
                 .agg(F.count("_v").alias("_n"), F.stddev_samp("_v").alias("_s"),
                      F.min("_v").alias("_min"), F.max("_v").alias("_max"))
                 .filter(F.col("_n") >= 2)
                 .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
                 .filter(F.col("_h") > 0))
    freq = value_frequencies(base, groups, "_v")
    step = (F.col("_max") - F.col("_min")) / F.lit(max(points - 1, 1))
    grid = (stats.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
                 .withColumn("x", F.when(F.col("point") == points, F.col("_max"))
                             .otherwise(F.col("_min") + (F.col("point") - 1) * step)))
    norm = 1.0 / math.sqrt(2 * math.pi)
    z = (F.col("x") - F.col("v")) / F.col("_h")
    # The grid holds ``points`` rows per group, a bound fixed by the caller.
    dens = (freq.join(F.broadcast(grid), list(groups))
                .groupBy(*groups, "point", "x", "_n", "_h")
                .agg(F.sum(F.col("c") * F.exp(-(z * z) / 2)).alias("_k"))
                .withColumn("density", F.col("_k") * norm / (F.col("_h") * F.col("_n"))))
    qs = quantiles_from_frequencies(freq, groups, QUARTILES).drop("n")
    return dens.join(qs, list(groups)).select(
        *groups, F.col("point").cast("int"), "x", "density", "q1", "median", "q3")
