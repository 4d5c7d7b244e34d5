"""Payments and sales queries against their DuckDB statements, on the
regular tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ledgerkit import jobs
from ledgerkit.plans import payments as pay
from ledgerkit.plans import sales
from tests.oracle import assert_same_rows

CASES = {
    "decline_reason_counts": pay.DECLINE_REASON_COUNTS_SQL,
    "cardholder_region_counts": pay.CARDHOLDER_REGION_COUNTS_SQL,
    "country_decline_rates": pay.COUNTRY_DECLINE_RATES_SQL,
    "selling_countries": pay.SELLING_COUNTRIES_SQL,
    "best_average_seller": pay.BEST_AVERAGE_SELLER_SQL,
    "transactions_by_country": pay.TRANSACTIONS_BY_COUNTRY_SQL,
    "above_average_sellers": pay.ABOVE_AVERAGE_SELLERS_SQL,
    "inactive_sellers": pay.INACTIVE_SELLERS_SQL,
    "heavy_users": pay.HEAVY_USERS_SQL,
    "average_by_account": pay.AVERAGE_BY_ACCOUNT_SQL,
    "top_sales_days": pay.TOP_SALES_DAYS_SQL,
    "sales_in_band": pay.SALES_IN_BAND_SQL,
    "seller_volume_class": pay.SELLER_VOLUME_CLASS_SQL,
    "marketing_view": pay.MARKETING_VIEW_SQL,
    "merchant_category_revenue": pay.MERCHANT_CATEGORY_REVENUE_SQL,
    "region_monthly_revenue": pay.REGION_MONTHLY_REVENUE_SQL,
    "card_type_activity": pay.CARD_TYPE_ACTIVITY_SQL,
    "amount_histogram": pay.AMOUNT_HISTOGRAM_SQL,
    "new_users_by_month": pay.NEW_USERS_BY_MONTH_SQL,
    "monthly_activity": sales.MONTHLY_ACTIVITY_SQL,
    "top_customers": sales.TOP_CUSTOMERS_SQL,
    "weekday_activity": sales.WEEKDAY_ACTIVITY_SQL,
    "country_concentration": sales.COUNTRY_CONCENTRATION_SQL,
    "seasonality": sales.SEASONALITY_SQL,
    "top_products": sales.TOP_PRODUCTS_SQL,
    "product_acquisition": sales.PRODUCT_ACQUISITION_SQL,
    "product_typology": sales.PRODUCT_TYPOLOGY_SQL,
    "expired_card_usage": pay.EXPIRED_CARD_USAGE_SQL,
    "hourly_amount_profile": sales.HOURLY_AMOUNT_PROFILE_SQL,
    "product_variability": sales.PRODUCT_VARIABILITY_SQL,
    "amount_density_profile": sales.AMOUNT_DENSITY_PROFILE_SQL,
    "user_recency": sales.USER_RECENCY_SQL,
    "hour_band_activity": sales.HOUR_BAND_ACTIVITY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), CASES[name], sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


def test_bridge_matches_sql(spark, odd_dir):
    assert_same_rows(jobs.payment_product_bridge(spark, odd_dir), sales.PAYMENT_PRODUCT_BRIDGE_SQL, odd_dir)


def _current_pandas(data_dir, cols):
    """Latest delivery per id; ties on loaded_at go to the smallest projected
    columns (by column name, NULLs first), as in the library."""
    import pandas as pd
    p = pd.read_parquet(f"{data_dir}/payments.parquet")
    ties = sorted(set(cols) - {"id", "loaded_at"})
    p = p.sort_values(["id", "loaded_at", *ties], ascending=[True, False] + [True] * len(ties),
                      na_position="first")
    return p.groupby("id").head(1)


def test_hourly_profile_matches_pandas(spark, odd_dir):
    import math
    got = {(r.hour, r.declined): r for r in jobs.hourly_amount_profile(spark, odd_dir).collect()}
    p = _current_pandas(odd_dir, ["timestamp", "amount", "declined"]).dropna(
        subset=["amount", "declined", "timestamp"])
    p = p.assign(hour=p.timestamp.dt.hour)
    assert len(got) == p.groupby(["hour", "declined"]).ngroups
    for (h, d), g in p.groupby(["hour", "declined"]):
        x = g.amount.astype(float)
        q1, med, q3 = x.quantile(.25), x.quantile(.5), x.quantile(.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        wl, wh = x[x >= lo].min(), x[x <= hi].max()
        r = got[(h, d)]
        assert r.n == len(x) and r.n_outliers == int(((x < wl) | (x > wh)).sum())
        for a, b in [(r.mean, x.mean()), (r.q1, q1), (r.median, med), (r.q3, q3),
                     (r.whisker_low, wl), (r.whisker_high, wh)]:
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_density_matches_numpy(spark, sf001):
    import math

    import numpy as np
    got = {(r.declined, r.point): r for r in jobs.amount_density_profile(spark, sf001).collect()}
    p = _current_pandas(sf001, ["amount", "declined"]).dropna(subset=["amount", "declined"])
    for d, g in p.groupby("declined"):
        x = g.amount.astype(float).to_numpy()
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min(), x.max(), 100)
        for i in (0, 17, 50, 99):
            want = np.mean(np.exp(-(((grid[i] - x) / h) ** 2) / 2) / (h * math.sqrt(2 * math.pi)))
            r = got[(d, i + 1)]
            assert math.isclose(r.x, grid[i], rel_tol=1e-9) and math.isclose(r.density, want, rel_tol=1e-9)
            assert math.isclose(r.median, float(np.quantile(x, .5)), rel_tol=1e-12)


def test_product_variability_matches_pandas(spark, sf001):
    import math

    import pandas as pd
    top = {r.product_id: r.revenue for r in jobs.top_products(spark, sf001).collect()}
    got = {r.product_id: r for r in jobs.product_variability(spark, sf001).collect()}
    assert set(got) == set(top)
    p = _current_pandas(sf001, ["product_ids", "timestamp"]).dropna(subset=["product_ids", "timestamp"])
    prices = pd.read_parquet(f"{sf001}/products.parquet")
    price = {r.id: float(str(r.price).replace("$", "").replace(",", "").strip()) for r in prices.itertuples()
             if r.price is not None}
    rows = [(int(x.strip()), ts.to_period("M")) for ids, ts in zip(p.product_ids, p.timestamp)
            for x in ids.split(",") if x.strip().lstrip("+-").isdigit()]
    b = pd.DataFrame(rows, columns=["pid", "month"])
    for pid, r in got.items():
        monthly = b[b.pid == pid].groupby("month").size() * price[pid]
        assert r.n_months == len(monthly)
        for a, w in [(r.min, monthly.min()), (r.q1, monthly.quantile(.25)), (r.median, monthly.median()),
                     (r.q3, monthly.quantile(.75)), (r.max, monthly.max())]:
            assert math.isclose(a, w, rel_tol=1e-9)


def test_payment_sample_is_exact_and_stable(spark, odd_dir):
    from ledgerkit.plans import payments as pay
    from ledgerkit.sources.tables import current_payments
    raw = spark.read.parquet(f"{odd_dir}/payments.parquet")
    a = pay.payment_sample(raw, 200, seed=3)
    b = pay.payment_sample(raw.repartition(17), 200, seed=3)
    ids_a = sorted(r.id for r in a.select("id").collect())
    assert len(ids_a) == len(set(ids_a)) == 200
    assert ids_a == sorted(r.id for r in b.select("id").collect())
    assert a.columns == raw.columns
    current = current_payments(raw).join(a.select("id"), "id", "left_semi")
    assert a.exceptAll(current.select(*raw.columns)).count() == 0
    assert pay.payment_sample(raw, 10 ** 9).count() == raw.select("id").distinct().count()
    assert sorted(r.id for r in pay.payment_sample(raw, 200, seed=4).collect()) != ids_a
