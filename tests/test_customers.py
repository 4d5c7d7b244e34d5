"""Payment history, customer and merchant reports against their DuckDB
statements, on the regular tables and on the copy with NULLs and repeats."""

from __future__ import annotations

import pytest

from ledgerkit import jobs
from ledgerkit.functions.text import matches_pattern
from ledgerkit.plans import customers, history
from ledgerkit.plans import workforce as wf
from tests.oracle import assert_same_rows

CASES = {
    "payment_history": history.PAYMENT_HISTORY_SQL,
    "revenue_restatement": history.REVENUE_RESTATEMENT_SQL,
    "user_rfm_scores": customers.USER_RFM_SCORES_SQL,
    "merchant_monthly_cohorts": customers.MERCHANT_MONTHLY_COHORTS_SQL,
    "merchant_name_search": customers.MERCHANT_NAME_SEARCH_SQL,
    "product_pairs": customers.PRODUCT_PAIRS_SQL,
    "impossible_travel": customers.IMPOSSIBLE_TRAVEL_SQL,
    "salary_band_ratios": wf.SALARY_BAND_RATIOS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), CASES[name], sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


@pytest.mark.parametrize("pattern, found", [
    ("a%", ["A%b", "axb", "a\nb"]), ("a_B", ["A%b", "axb", "a\nb"]), (r"a\%b", ["A%b"]), (r"\A.b", []), ("", [""])])
def test_pattern_covers_the_whole_text(spark, pattern, found):
    rows = spark.createDataFrame([("A%b",), ("axb",), ("a\nb",), ("",), (None,), (" ab",)], "name string")
    assert sorted(r.name for r in rows.filter(matches_pattern("name", pattern)).collect()) == sorted(found)
