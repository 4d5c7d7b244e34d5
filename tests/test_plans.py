"""Physical plans: scans read only the needed columns, deduplication limits
copies before its shuffle, top-k avoids a global sort, pushed filters reach
Parquet, and no Python runs in the JVM-only jobs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerkit import jobs


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def payment_scan_columns(text: str) -> list[set[str]]:
    found = []
    for block in re.findall(r"Scan parquet.*?payments\.parquet.*?ReadSchema: struct<([^>]*)>", text, re.S):
        found.append({part.split(":")[0] for part in block.split(",")})
    return found


def test_monthly_scan_reads_three_columns(spark, sf001):
    text = plan(jobs.monthly_activity(spark, sf001))
    assert payment_scan_columns(text) == [{"id", "timestamp", "loaded_at"}]
    assert "WindowGroupLimit" in text


def test_top_customers_uses_take_ordered(spark, sf001):
    text = plan(jobs.top_customers(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_sales_in_band_pushes_filters(spark, sf001):
    text = plan(jobs.sales_in_band(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(amount,350", text)


def test_aggregate_before_merchant_join(spark, sf001):
    lines = plan(jobs.country_concentration(spark, sf001), "simple").splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    per_merchant = next(i for i, line in enumerate(lines) if "HashAggregate(keys=[business_id" in line)
    assert per_merchant > join          # printed deeper: the aggregate feeds the join


@pytest.mark.parametrize("name", [
    "decline_reason_counts", "country_decline_rates", "merchant_category_revenue", "region_monthly_revenue",
    "card_type_activity", "new_users_by_month", "seasonality", "top_products", "product_acquisition",
    "hourly_amount_profile", "amount_density_profile", "salary_increment", "league_table",
    "rank_candidates", "api_records_export", "survey_profile"])
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text
