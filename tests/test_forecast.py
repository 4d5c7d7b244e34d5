"""The demand forecast against last year's sales, and on small made-up histories."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerkit import jobs
from ledgerkit.plans.forecast import product_demand_forecast
from ledgerkit.plans.sales import product_bridge
from ledgerkit.sources.tables import Tables


def test_forecast_beats_repeating_last_year(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    sold = product_bridge(Tables(spark, folder).current_payments("product_ids", "timestamp"), ["timestamp"])
    units = {(r.product_id, r.month): r["count"] for r in sold.groupBy(
        "product_id", F.trunc("timestamp", "month").alias("month")).count().collect()}
    rows = jobs.product_demand_forecast(spark, folder).collect()
    actual = [units.get((r.product_id, r.month), 0) for r in rows]
    before = [units.get((r.product_id, r.month.replace(year=r.month.year - 1)), 0) for r in rows]
    assert sum(actual) >= 500 and len(rows) == 3 * len({r.product_id for r in rows})
    assert sum(abs(r.units - a) for r, a in zip(rows, actual)) <= 0.9 * sum(abs(b - a) for b, a in zip(before, actual))


def test_levels_and_seasons_of_small_histories(spark):
    """Product 1 sells twice each December and once in other months for two years, 2 once last month, 3 only later."""
    months = [dt.datetime(2022 + m // 12, m % 12 + 1, 5) for m in range(24)]
    rows = [(1, t) for t in months for _ in range(2 if t.month == 12 else 1)]
    rows += [(3, dt.datetime(2024, 1, 1)), (9, months[0]), (None, months[0]), (1, None)]
    sold = spark.createDataFrame(rows, "product_id long, timestamp timestamp_ntz")
    products = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    found = {r.month: r.units for r in product_demand_forecast(sold.filter("product_id = 1"), products, "2024-01-01", 13).collect()}
    level = 26 / 24
    assert found[dt.date(2024, 12, 1)] == pytest.approx(level * 2 * 12 / 13)
    assert found[dt.date(2024, 1, 1)] == found[dt.date(2025, 1, 1)] == pytest.approx(level * 12 / 13)
    assert {r.product_id for r in product_demand_forecast(sold, products, "2024-01-01").collect()} == {1}
    new = spark.createDataFrame([(2, months[-1])], "product_id long, timestamp timestamp_ntz")
    assert [r.units for r in product_demand_forecast(new, products, "2024-01-01", 2).collect()] == [1.0, 1.0]
    assert product_demand_forecast(sold.limit(0), products).isEmpty()
