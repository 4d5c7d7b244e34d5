"""Whole jobs on a tiny star schema built here, with the boundary and odd
cases the analyses must get right. Every name, id and card number is made
up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerkit import jobs
from ledgerkit.sources import schemas

T0 = dt.datetime(2021, 3, 1, 10, 0, 0)


def _pay(pid, card, merchant, ts, amount, user, declined=False, products="1", reason=None,
         loaded=None):
    return (pid, card, merchant, ts, None if amount is None else Decimal(amount), declined, products, user,
            1.0, 2.0, None, None, None, "online", None, "mobile", False, reason, 1.0,
            loaded or ts + dt.timedelta(minutes=5))


@pytest.fixture(scope="module")
def star_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("star")
    payments = []
    # u1: 81 payments with merchant m-hot (one above the threshold of 80); u2: exactly 80.
    for i in range(81):
        payments.append(_pay(f"a{i:03d}", "C1", "m-hot", T0 + dt.timedelta(hours=i), "10.00", 1))
    for i in range(80):
        payments.append(_pay(f"b{i:03d}", "C2", "m-two", T0 + dt.timedelta(hours=i), "20.00", 2))
    # Band edges: 350 and 400 are out, 350.01 and 399.99 are in (on a listed day).
    day = dt.datetime(2018, 7, 20, 12)
    payments += [_pay("e1", "C3", "m-two", day, "350.00", 3), _pay("e2", "C3", "m-two", day, "400.00", 3),
                 _pay("e3", "C3", "m-two", day, "350.01", 3), _pay("e4", "C3", "m-two", day, "399.99", 3)]
    # A correction: the later delivery wins for current payments; the copy counts once.
    payments += [_pay("k1", "C3", "m-nul", T0, "5.00", 3, loaded=T0),
                 _pay("k1", "C3", "m-nul", T0, "7.00", 3, declined=True, reason=" Insufficient Funds",
                      loaded=T0 + dt.timedelta(days=3)),
                 _pay("k1", "C3", "m-nul", T0, "7.00", 3, declined=True, reason=" Insufficient Funds",
                      loaded=T0 + dt.timedelta(days=3))]
    # Orphans and odd product lists.
    payments += [_pay("o1", "C-x", "m-x", T0, "1.00", 99, products="1, 1,abc, 7")]
    payments += [_pay("d1", "C2", "m-two", T0, "3.00", 3, declined=True, reason="insufficient_funds")]
    spark.createDataFrame(payments, schemas.PAYMENTS).write.parquet(str(root / "payments.parquet"))
    merchants = [("m-hot", "Same Name", "1", "e", "Germany", "w", "books", "1", "1"),
                 ("m-two", "Same Name", "2", "e", "germany", "w", "books", "1", "1"),
                 ("m-nul", "Other", "3", "e", None, "w", None, "1", "1"),
                 ("m-idle", "Idle", "4", "e", "Spain", "w", "home", "1", "1")]
    spark.createDataFrame(merchants, schemas.MERCHANTS).write.parquet(str(root / "merchants.parquet"))
    holders = [(1, "Ann", "A", None, None, None, "US", "X", None, None, None, None, None, "american_users.csv"),
               (1, "Ann", "B", None, None, None, "US", "X", None, None, None, None, None, "european_users.csv"),
               (2, "Bo", "C", None, None, None, "FR", "Y", None, None, None, None, None, "european_users.csv"),
               (3, "Cy", "D", None, None, None, "FR", "Y", None, None, None, None, None, "european_users.csv")]
    spark.createDataFrame(holders, schemas.CARDHOLDERS).write.parquet(str(root / "cardholders.parquet"))
    cards = [("C1", 1, "IBAN1", "1", "1", "1", "t", "t", "01/31/21", "credit", "N"),
             ("C2", 2, "IBAN2", "2", "2", "2", "t", "t", " 12/31/30 ", "debit", "N"),
             ("C3", 3, None, "3", "3", "3", "t", "t", "02/30/21", "debit", "N")]
    spark.createDataFrame(cards, schemas.CARDS).write.parquet(str(root / "cards.parquet"))
    products = [(1, "P1", "$1,000.50", "red", 1.0, "w"), (7, "P7", None, "red", 1.0, "w")]
    spark.createDataFrame(products, schemas.PRODUCTS).write.parquet(str(root / "products.parquet"))
    return str(root)


def test_heavy_users_threshold_is_strict(spark, star_dir):
    assert [(r.id, r.surname) for r in jobs.heavy_users(spark, star_dir).collect()] == [(1, "A")]


def test_regions_first_file_wins(spark, star_dir):
    got = {r.region: (r.n_users, r.n_in_both) for r in jobs.cardholder_region_counts(spark, star_dir).collect()}
    assert got == {"American": (1, 1), "European": (2, 0)}


def test_band_is_strict(spark, star_dir):
    got = sorted(r.id for r in jobs.sales_in_band(spark, star_dir).collect())
    assert got == ["e3", "e4"]


def test_volume_label_at_threshold(spark, star_dir):
    from ledgerkit.plans import payments as pay
    from ledgerkit.sources.tables import Tables
    t = Tables(spark, star_dir)
    got = {r.company_id: (r.n_payments, r.label)
           for r in pay.seller_volume_class(t.current_payments("business_id"), t.merchants(), 85).collect()}
    assert got["m-two"] == (85, "Igual o més de 85") and got["m-hot"] == (81, "Menys de 85")
    assert "m-idle" not in got


def test_correction_and_reason_normalised(spark, star_dir):
    got = {r.reason: r.n for r in jobs.decline_reason_counts(spark, star_dir).collect()}
    assert got == {"insufficient_funds": 2}


def test_namesakes_merge_for_best_average_only(spark, star_dir):
    best = jobs.best_average_seller(spark, star_dir).collect()
    # (81 * 10 + 80 * 20 + 350 + 400 + 350.01 + 399.99 + 3) / 166 = 23.572...
    assert [(r.company_name, r.avg_amount) for r in best] == [("Same Name", Decimal("23.57"))]
    view = {r.company_id for r in jobs.marketing_view(spark, star_dir).collect()}
    assert view == {"m-hot", "m-two", "m-nul"}


def test_country_filters_ignore_case_and_nulls(spark, star_dir):
    ids = {r.id for r in jobs.transactions_by_country(spark, star_dir).collect()}
    assert len(ids) == 81 + 80 + 4 + 1
    countries = [(r.country, r.n_countries) for r in jobs.selling_countries(spark, star_dir).collect()]
    assert countries == [(None, 2), ("Germany", 2), ("germany", 2)]
    conc = jobs.country_concentration(spark, star_dir).collect()
    assert conc[-1].cum_pct == 100.0 and {r.country for r in conc} == {"Germany", "germany"}


def test_inactive_and_orphans(spark, star_dir):
    assert [r.company_id for r in jobs.inactive_sellers(spark, star_dir).collect()] == ["m-idle"]
    got = sorted((r.id, r.fk_column, r.fk_value) for r in jobs.payment_orphan_audit(spark, star_dir).collect())
    assert got == [("o1", "business_id", "m-x"), ("o1", "card_id", "C-x"), ("o1", "product_ids", "abc"),
                   ("o1", "user_id", "99")]


def test_expiry_parsing_and_usage(spark, star_dir):
    cards = {r.id: r.new_date for r in jobs.card_expiry_update(spark, star_dir).collect()}
    assert cards == {"C1": dt.date(2021, 1, 31), "C2": dt.date(2030, 12, 31), "C3": None}
    used = {r.card_id for r in jobs.expired_card_usage(spark, star_dir).collect()}
    assert used == {"C1"}


def test_key_audit_counts_copies_once(spark, star_dir):
    got = [(r.table_name, r.key_value, r.n_rows, r.n_versions)
           for r in jobs.payment_key_audit(spark, star_dir).collect()]
    assert sorted(got) == [("cardholders", "1", 2, 2), ("payments", "k1", 3, 2)]


def test_products_and_typology(spark, star_dir):
    top = {r.product_id: (r.revenue, r.rank) for r in jobs.top_products(spark, star_dir).collect()}
    assert top[1][0] == Decimal("1000.50") * (81 + 80 + 4 + 1 + 1 + 2) and top[7] == (None, 2)
    acq = {r.product_id: r for r in jobs.product_acquisition(spark, star_dir).collect()}
    assert acq[7].buyers == 1 and acq[7].new_users == 1 and acq[7].pct_new == 100.0
    typ = {r.product_id: r.typology for r in jobs.product_typology(spark, star_dir).collect()}
    assert typ == {1: "Captador", 7: "Estancat"}
