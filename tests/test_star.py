"""Star-schema load, upsert, audits and mutations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerkit import jobs
from ledgerkit.plans import payments as pay
from ledgerkit.functions import dates
from ledgerkit.plans import star
from ledgerkit.sources.tables import PAYMENT_COLUMNS
from tests.oracle import assert_same_rows

@pytest.mark.parametrize("name,sql", [
    ("payment_key_audit", star.PAYMENT_KEY_AUDIT_SQL),
    ("payment_orphan_audit", star.PAYMENT_ORPHAN_AUDIT_SQL),
    ("payment_delete_ids", star.PAYMENT_DELETE_IDS_SQL),
    ("card_iban_correction", star.CARD_IBAN_CORRECTION_SQL),
    ("card_expiry_update", pay.CARD_EXPIRY_UPDATE_SQL),
    ("ingest_payment_star", star.INGEST_PAYMENT_STAR_SQL),
    ("payments_upsert", star.PAYMENTS_UPSERT_SQL),
    ("payments_guarded_append", star.PAYMENTS_GUARDED_APPEND_SQL),
])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", [
    ("payment_key_audit", star.PAYMENT_KEY_AUDIT_SQL),
    ("payment_orphan_audit", star.PAYMENT_ORPHAN_AUDIT_SQL),
    ("payment_delete_ids", star.PAYMENT_DELETE_IDS_SQL),
    ("card_expiry_update", pay.CARD_EXPIRY_UPDATE_SQL),
    ("ingest_payment_star", star.INGEST_PAYMENT_STAR_SQL),
    ("payments_upsert", star.PAYMENTS_UPSERT_SQL),
    ("payments_guarded_append", star.PAYMENTS_GUARDED_APPEND_SQL),
])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def _delivery(pid, loaded, amount, declined=False):
    return (pid, "CcU-1", "b-1", dt.datetime(2020, 1, 1, 10), amount, declined, "1, 2", 7, 0.0, 0.0,
            None, None, None, "online", None, "mobile", False, None, 1.0, loaded)


def _frame(spark, rows):
    from decimal import Decimal
    schema = ("id string, card_id string, business_id string, timestamp timestamp_ntz, "
              "amount decimal(18,2), declined boolean, product_ids string, user_id bigint, lat double, "
              "longitude double, discount_amount decimal(18,2), tax_amount decimal(18,2), "
              "shipping_amount decimal(18,2), channel string, campaign_id string, device_type string, "
              "is_international boolean, decline_reason string, distance_km double, loaded_at timestamp_ntz")
    fixed = [tuple(Decimal(str(v)) if i == 4 and v is not None else v for i, v in enumerate(r)) for r in rows]
    return spark.createDataFrame(fixed, schema)


def test_upsert_in_batches_equals_one_merge(spark, tmp_path):
    t = [dt.datetime(2020, 1, 1, h) for h in range(1, 7)]
    rows = [_delivery("a", t[0], 10), _delivery("b", t[1], 20), _delivery("a", t[2], 11, True),
            _delivery("c", t[3], 30), _delivery("b", t[4], 21), _delivery("b", t[4], 21),
            _delivery("a", t[5], 12)]
    deliveries = _frame(spark, rows)
    once = star.merge_latest(deliveries.limit(0), deliveries)
    table = jobs.payment_table(spark, str(tmp_path / "current"))
    for lo, hi in [(0, 3), (3, 5), (5, 7)]:
        jobs.upsert_payments(table, _frame(spark, rows[lo:hi]))
    again = jobs.upsert_payments(table, deliveries)
    got = sorted(tuple(r) for r in again.select("id", "amount", "declined").collect())
    exp = sorted(tuple(r) for r in once.select("id", "amount", "declined").collect())
    assert got == exp
    assert [(r.id, float(r.amount)) for r in sorted(again.collect(), key=lambda r: r.id)] == [
        ("a", 12.0), ("b", 21.0), ("c", 30.0)]


def test_upsert_moves_and_sorts_the_rows_of_a_partition_once(spark):
    t = dt.datetime(2020, 1, 1)
    dealt = _frame(spark, [_delivery("a", t, 10), _delivery("b", t, 20)]).withColumn("part", F.lit(1) + F.length("id")).repartition("part")
    plan = star.merge_latest_by_part(dealt)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "hashpartitioning(part" in plan
    assert [line.split("[")[1][:4] for line in plan.splitlines() if "Sort [" in line] == ["part"]


def test_load_keeps_first_delivery_and_reports_skips(spark):
    t = [dt.datetime(2020, 1, 1, h) for h in range(1, 4)]
    deliveries = _frame(spark, [_delivery("a", t[0], 10), _delivery("a", t[1], 99),
                                _delivery("a", t[1], 99), _delivery("b", t[2], 5)])
    empty = spark.createDataFrame([], "id long, source_file string, name string")
    load = star.load_star(deliveries, empty, empty, empty)
    assert sorted((r.id, float(r.amount)) for r in load.fact.collect()) == [("a", 10.0), ("b", 5.0)]
    assert load.skipped.count() == 2
    assert load.fact.columns == PAYMENT_COLUMNS


def test_delete_ids_ignores_case_and_unknown_ids(spark):
    t = dt.datetime(2020, 1, 1)
    deliveries = _frame(spark, [_delivery("Ab", t, 1), _delivery("ab", t, 2), _delivery("Ab", t, 1),
                                _delivery("x", t, 3), _delivery("x", t, 3)])
    left = star.payment_delete_ids(deliveries, ["AB", "nope"])
    assert sorted((r.id, float(r.amount)) for r in left.collect()) == [("x", 3.0), ("x", 3.0)]


def test_iban_correction_touches_one_row(spark, sf001):
    cards = spark.read.parquet(f"{sf001}/cards.parquet")
    fixed = star.card_iban_correction(cards, "CcU-1010", "XX")
    changed = fixed.exceptAll(cards)
    assert [r.id for r in changed.collect()] == ["CcU-1010"]
    assert fixed.count() == cards.count()
    assert star.card_iban_correction(cards, "missing", "XX").exceptAll(cards).count() == 0


def test_short_dates(spark):
    df = spark.createDataFrame([(" 01/14/26 ",), ("12/25/20\t",), ("02/30/21",), ("13/01/21",),
                                ("12/01/70",), ("5/3/2023",), (None,)], "expiring_date string")
    got = [r.d for r in df.select(dates.parse_short_date("expiring_date").alias("d")).collect()]
    assert got == [dt.date(2026, 1, 14), None, None, None, dt.date(1970, 12, 1), None, None]


def test_key_audit_counts_versions(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")],
                               "id long, v string")
    from ledgerkit.operators.audit import audit_primary_key
    got = sorted((r.key_value or "", r.n_rows, r.n_versions)
                 for r in audit_primary_key(df, "id", "t").collect())
    assert got == [("", 2, 2), ("1", 3, 2)]
