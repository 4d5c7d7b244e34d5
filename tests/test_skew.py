"""Hot keys: one merchant, one user and one repeated payment id each hold
about a third of the rows. Results must equal the DuckDB statements, and
the plans must combine the hot keys map-side before shuffling. The rows are
made up for the test."""

from __future__ import annotations

import datetime as dt
import pytest

from ledgerkit import jobs
from ledgerkit.plans import payments as pay
from ledgerkit.plans import sales
from tests.oracle import assert_same_rows
from tests.test_plans import plan

N = 3000


@pytest.fixture(scope="module")
def skewed_dir(spark, sf001, tmp_path_factory):
    from pyspark.sql import functions as F
    root = tmp_path_factory.mktemp("skewed")
    i = F.col("id_n")
    base = spark.range(N).withColumnRenamed("id", "id_n")
    hot_merchant = F.when(i % 3 == 0, F.lit("b-2000")).otherwise(F.concat(F.lit("b-"), (2001 + i % 39).cast("string")))
    hot_user = F.when(i % 3 == 1, F.lit(7)).otherwise(i % 500).cast("bigint")
    # A third of the rows are repeated deliveries of one payment id.
    pid = F.when(i % 3 == 2, F.lit("HOT-ID")).otherwise(F.concat(F.lit("P"), i.cast("string")))
    ts = (F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), i % 24, i % 60))
    payments = base.select(
        pid.alias("id"), F.concat(F.lit("CcU-"), (1000 + i % 50).cast("string")).alias("card_id"),
        hot_merchant.alias("business_id"),
        (ts + F.make_ym_interval(F.lit(0), (i % 30).cast("int"))).alias("timestamp"),
        ((i % 997) + F.lit(0.25)).cast("decimal(18,2)").alias("amount"), (i % 11 == 0).alias("declined"),
        F.lit("1, 2").alias("product_ids"), hot_user.alias("user_id"), F.lit(1.0).alias("lat"),
        F.lit(2.0).alias("longitude"), F.lit(None).cast("decimal(18,2)").alias("discount_amount"),
        F.lit(None).cast("decimal(18,2)").alias("tax_amount"), F.lit(None).cast("decimal(18,2)").alias("shipping_amount"),
        F.lit("online").alias("channel"), F.lit(None).cast("string").alias("campaign_id"),
        F.lit("mobile").alias("device_type"), F.lit(False).alias("is_international"),
        F.when(i % 11 == 0, F.lit("expired_card")).alias("decline_reason"), F.lit(1.0).alias("distance_km"),
        (ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), i.cast("decimal(18,6)"))).alias("loaded_at"))
    payments.write.parquet(str(root / "payments.parquet"))
    for table in ("merchants", "cardholders", "cards", "products"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(str(root / f"{table}.parquet"))
    return str(root)


@pytest.mark.parametrize("name,sql", [
    ("country_concentration", sales.COUNTRY_CONCENTRATION_SQL),
    ("heavy_users", pay.HEAVY_USERS_SQL),
    ("new_users_by_month", pay.NEW_USERS_BY_MONTH_SQL),
    ("top_customers", sales.TOP_CUSTOMERS_SQL),
    ("hourly_amount_profile", sales.HOURLY_AMOUNT_PROFILE_SQL),
    ("seller_volume_class", pay.SELLER_VOLUME_CLASS_SQL),
    ("average_by_account", pay.AVERAGE_BY_ACCOUNT_SQL),
    ("decline_reason_counts", pay.DECLINE_REASON_COUNTS_SQL),
])
def test_hot_keys_give_exact_results(spark, skewed_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, skewed_dir), sql, skewed_dir)


def test_hot_keys_are_combined_before_the_shuffle(spark, skewed_dir):
    text = plan(jobs.country_concentration(spark, skewed_dir), "simple")
    # the repeated id is cut down before its shuffle ...
    assert "WindowGroupLimit" in text and "Partial" in text
    # ... and the hot merchant is summed map-side before the merchant shuffle.
    assert "partial_sum" in text
