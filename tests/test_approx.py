"""Sketch-based queries against exact answers, within the stated bounds:
distinct counts within 5% for 95% of keys and always within max(10%, 3);
quantiles are values of the group whose rank r satisfies
|r - q*n| <= 0.01*n + 1."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from ledgerkit import jobs
from ledgerkit.plans import sales
from ledgerkit.sources.tables import Tables


def _check_counts(approx: dict, exact: dict):
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) for k in exact]
    within5 = sum(e <= 0.05 * exact[k] for e, k in zip(errors, exact))
    assert within5 >= 0.95 * len(exact)
    assert all(e <= max(0.10 * exact[k], 3) for e, k in zip(errors, exact))


def _check_rank(values_sorted: list[float], q: float, got: float):
    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, got) + 1      # smallest rank holding this value
    hi = bisect.bisect_right(values_sorted, got)         # largest rank holding it
    assert lo <= hi, "not a value of the group"
    best = min(abs(r - q * n) for r in (lo, hi, min(max(round(q * n), lo), hi)))
    assert best <= 0.01 * n + 1


@pytest.fixture(scope="module")
def current(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.1").current_payments(
        "user_id", "product_ids", "business_id", "card_id", "timestamp", "amount")


def test_buyers_per_product(spark, data_root, current):
    approx = {r.product_id: r.approx_buyers for r in jobs.approx_buyers_per_product(spark, f"{data_root}/sf0.1").collect()}
    products = spark.read.parquet(f"{data_root}/sf0.1/products.parquet").select(F.col("id").alias("product_id"))
    bridge = sales.product_bridge(current.filter(F.col("user_id").isNotNull()), ["user_id"])
    exact = {r.product_id: r.n for r in bridge.join(products, "product_id", "left_semi").groupBy("product_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    _check_counts(approx, exact)


def test_cards_per_merchant(spark, data_root, current):
    approx = {r.business_id: r.approx_cards
              for r in jobs.approx_merchant_distinct_cards(spark, f"{data_root}/sf0.1").collect()}
    exact = {r.business_id: r.n for r in current.filter(F.col("card_id").isNotNull()).groupBy("business_id")
             .agg(F.count_distinct("card_id").alias("n")).collect()}
    _check_counts(approx, exact)


def test_hourly_quantiles(spark, data_root, current):
    got = {r.hour: r for r in jobs.approx_hourly_quantiles(spark, f"{data_root}/sf0.1").collect()}
    rows = current.filter(F.col("amount").isNotNull() & F.col("timestamp").isNotNull()) \
                  .select(F.hour("timestamp").alias("h"), F.col("amount").cast("double").alias("v")).toPandas()
    for h, g in rows.groupby("h"):
        vals = sorted(g.v)
        assert got[h].n == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            _check_rank(vals, q, getattr(got[h], name))


def test_salary_terciles(spark, data_root):
    from ledgerkit.plans import workforce as wf
    d = f"{data_root}/sf0.1"
    got = {r.grup_professional: r for r in jobs.approx_salary_quantiles(spark, d).collect()}
    emp = wf.with_salary(wf.survey_dedup(spark.read.parquet(f"{d}/staff_survey.parquet")))
    rows = emp.filter("salary is not null and grup_professional is not null") \
              .select("grup_professional", F.col("salary").cast("double").alias("v")).toPandas()
    for g, part in rows.groupby("grup_professional"):
        vals = sorted(part.v)
        assert got[g].n == len(vals)
        _check_rank(vals, 1 / 3, got[g].t1)
        _check_rank(vals, 2 / 3, got[g].t2)
