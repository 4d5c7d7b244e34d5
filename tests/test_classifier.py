"""Decline model: held-out quality on payments from 2023 on."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerkit.plans import classifier
from ledgerkit.sources.tables import Tables


def test_held_out_quality(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    current = t.current_payments(*classifier.PAYMENT_COLUMNS)
    scores, auc = classifier.decline_classifier(current, t.merchants(), t.cards(), str(tmp_path / "model"))
    held = current.filter(F.col("declined").isNotNull() & (F.col("timestamp") >= "2023-01-01"))
    assert scores.count() == held.count()
    assert auc >= 0.68
    rate = held.agg(F.avg(F.col("declined").cast("double"))).first()[0]
    mean_p = scores.agg(F.avg("p_declined")).first()[0]
    assert abs(mean_p - rate) <= 0.25 * rate
    assert scores.filter((F.col("p_declined") < 0) | (F.col("p_declined") > 1)).count() == 0
    assert (tmp_path / "model" / "metadata").exists()


def test_payments_are_scored_after_an_observed_query(spark, tmp_path):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    current = spark.range(400).selectExpr(
        "cast(id AS string) AS id", "'c' AS card_id", "'b' AS business_id", "cast(id % 50 AS decimal(18,2)) AS amount",
        "if(id % 4 = 0, timestamp_ntz'2023-06-01 10:00:00', timestamp_ntz'2022-06-01 10:00:00') AS timestamp",
        "id % 50 > 40 AS declined", "'online' AS channel", "'phone' AS device_type", "false AS is_international",
        "1D AS distance_km", "0.00 AS discount_amount", "0.00 AS tax_amount", "0.00 AS shipping_amount",
        "cast(null AS string) AS campaign_id")
    merchants = spark.createDataFrame([("b", "food")], "company_id string, merchant_category string")
    cards = spark.createDataFrame([("c", "debit")], "id string, card_type string")
    scores, auc = classifier.decline_classifier(current, merchants, cards, str(tmp_path / "model"))
    assert scores.count() == 100 and auc > 0.9
