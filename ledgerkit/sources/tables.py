"""Typed access to the Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table (payments, cardholders,
cards, merchants, products, staff_survey, city_context, city_distances,
landing_lines, applicants, cart_clients, policy_requests). Readers are lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators.dedup import latest_per_key

PAYMENT_COLUMNS = [
    "id", "card_id", "business_id", "timestamp", "amount", "declined", "product_ids",
    "user_id", "lat", "longitude", "discount_amount", "tax_amount", "shipping_amount",
    "channel", "campaign_id", "device_type", "is_international", "decline_reason",
    "distance_km", "loaded_at",
]

SURVEY_DATA_COLUMNS = [
    "nom", "cognoms", "dni", "pais_origen", "ciutat", "dia_naixement", "mes_naixement",
    "any_naixement", "genere", "salari_mensual", "fills", "no_fills", "nombre_fills",
    "grup_professional", "carrec", "te_cotxe", "km_anuals", "consum_l_100km",
    "temperatura_ciutat",
]


class Tables:
    """Lazy readers over one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def payments(self) -> DataFrame:
        return self.read("payments")

    def current_payments(self, *columns: str) -> DataFrame:
        """Latest delivery of every payment id (the 'current' fact table).

        Passing the columns a query needs keeps the scan narrow; the result
        then holds ``id`` plus those columns.
        """
        return current_payments(self.payments(), list(columns) or None)

    def cardholders(self) -> DataFrame:
        return self.read("cardholders")

    def cards(self) -> DataFrame:
        return self.read("cards")

    def merchants(self) -> DataFrame:
        return self.read("merchants")

    def products(self) -> DataFrame:
        return self.read("products")

    def staff_survey(self) -> DataFrame:
        return self.read("staff_survey")

    def city_context(self) -> DataFrame:
        return self.read("city_context")

    def city_distances(self) -> DataFrame:
        return self.read("city_distances")

    def landing_lines(self) -> DataFrame:
        return self.read("landing_lines")

    def applicants(self) -> DataFrame:
        return self.read("applicants")

    def cart_clients(self) -> DataFrame:
        return self.read("cart_clients")

    def policy_requests(self) -> DataFrame:
        return self.read("policy_requests")


def current_payments(payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest delivery of each payment id, by ``loaded_at``.

    Later deliveries correct earlier ones; exact copies collapse to one row.
    Rows sharing the latest ``loaded_at`` are ordered by the kept columns
    (by column name, ascending, NULLs first) so the choice is deterministic
    whatever the partitioning, while the scan still reads only those columns.
    """
    keep = columns if columns is not None else [c for c in payments.columns if c != "id"]
    keep = [c for c in keep if c != "id"]
    cols = ["id", *keep] if "loaded_at" in keep else ["id", *keep, "loaded_at"]
    latest = latest_per_key(payments.select(*cols), ["id"], "loaded_at",
                            tie_breakers=sorted(c for c in keep if c != "loaded_at"))
    return latest.select("id", *keep)


def current_payments_matching(payments: DataFrame, matches, columns: list[str]) -> DataFrame:
    """Current payments kept by ``matches``, without deduplicating the whole
    fact table.

    ``matches`` is a Column predicate or a function from a payments frame to
    its matching rows (a filter or a semi-join). A current row is one of the
    deliveries, so only ids with some delivery that matches can qualify. Those
    ids come from a scan where a predicate is pushed to Parquet; the
    deduplication shuffle then carries only their deliveries, and the test is
    applied again to the current rows. ``columns`` must include every column
    the test reads.
    """
    keep = matches if callable(matches) else (lambda df: df.filter(matches))
    candidates = keep(payments).select("id").distinct()
    scoped = payments.join(candidates, "id", "left_semi")
    return keep(current_payments(scoped, columns))
