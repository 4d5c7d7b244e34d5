"""Declared schemas of the star-schema tables and a helper to create them.

Types are fixed at ingestion: money is ``decimal(18,2)``, times are
``timestamp_ntz``, flags are booleans; text stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYMENTS = (
    "id string, card_id string, business_id string, timestamp timestamp_ntz, amount decimal(18,2), "
    "declined boolean, product_ids string, user_id bigint, lat double, longitude double, "
    "discount_amount decimal(18,2), tax_amount decimal(18,2), shipping_amount decimal(18,2), "
    "channel string, campaign_id string, device_type string, is_international boolean, "
    "decline_reason string, distance_km double, loaded_at timestamp_ntz")
CARDHOLDERS = (
    "id bigint, name string, surname string, phone string, email string, birth_date string, "
    "country string, city string, postal_code string, adress string, signup_date string, "
    "user_segment string, income_band string, source_file string")
CARDS = (
    "id string, user_id bigint, iban string, pan string, pin string, cvv string, track1 string, "
    "track2 string, expiring_date string, card_type string, card_renewal_flag string")
MERCHANTS = (
    "company_id string, company_name string, phone string, email string, country string, "
    "website string, merchant_category string, merchant_price string, merchant_price_position string")
PRODUCTS = "id bigint, product_name string, price string, colour string, weight double, warehouse_id string"

STAR_TABLES = {"payments": PAYMENTS, "cardholders": CARDHOLDERS, "cards": CARDS,
               "merchants": MERCHANTS, "products": PRODUCTS}


def create_table(spark: SparkSession, path: str, schema: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create an empty Parquet table with ``schema`` at ``path`` (which must
    not exist yet) and return it."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)
