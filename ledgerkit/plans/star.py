"""Loading and maintaining the payments star schema.

* ``load_star``: typed tables from the raw deliveries, keeping the first
  delivery of each payment id as a key-enforcing bulk load does.
* ``merge_latest``: upsert deliveries into the current fact table.
* key and orphan audits, card expiry parsing, an IBAN correction, and
  deletion by id list.

Writes go to folders passed by the caller. The first/latest delivery is a
``row_number`` over the payment id, so a hot id is cut down map-side by the
partial window limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.tokens import split_list
from ledgerkit.operators.audit import audit_foreign_key, audit_primary_key
from ledgerkit.operators.mutate import delete_keys, update_where
from ledgerkit.plans.payments import cardholder_dimension, current_payments_cte
from ledgerkit.sources.schemas import PAYMENTS as PAYMENTS_SCHEMA


def _delivery_rank(payments: DataFrame, latest: bool, within: Sequence[str] = ()) -> DataFrame:
    """Number the deliveries of every id, first = kept (earliest or latest
    ``loaded_at``; remaining ties by the whole row, so copies are interchangeable).

    All rows of an id have the same values in the columns ``within``."""
    ts = F.col("loaded_at").desc_nulls_last() if latest else F.col("loaded_at").asc_nulls_last()
    rest = [F.col(c).asc_nulls_first() for c in sorted(payments.columns) if c not in ("id", "loaded_at", *within)]
    return payments.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*within, "id").orderBy(ts, *rest)))


# DuckDB: the fact table of a key-enforcing load (first delivery per id) and
# the current table after merging every delivery (latest delivery per id);
# remaining ties by the whole row, column names in order, NULLs first.
_ROW_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in sorted(
    f.split()[0] for f in PAYMENTS_SCHEMA.split(", ")) if c not in ("id", "loaded_at"))
FIRST_DELIVERY_SQL = f"""SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, {_ROW_TIES}) AS _rn FROM payments)
WHERE _rn = 1"""
INGEST_PAYMENT_STAR_SQL = FIRST_DELIVERY_SQL
PAYMENTS_UPSERT_SQL = f"""SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, {_ROW_TIES}) AS _rn FROM payments)
WHERE _rn = 1"""


def first_deliveries(payments: DataFrame) -> DataFrame:
    """One row per id: the delivery with the earliest ``loaded_at``."""
    return _delivery_rank(payments, latest=False).filter(F.col("_rn") == 1).drop("_rn")


def merge_latest(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert: new ids are inserted, and an id's row is replaced by a delivery
    with a later ``loaded_at``. Re-running with the same deliveries, or
    applying them in ``loaded_at`` order in several batches, gives the same table."""
    return _delivery_rank(current.unionByName(deliveries), latest=True).filter(F.col("_rn") == 1).drop("_rn")


def merge_latest_by_part(rows: DataFrame) -> DataFrame:
    """The rows that ``merge_latest`` keeps, of rows dealt by the column ``part``, which stay where they are."""
    return _delivery_rank(rows, latest=True, within=["part"]).filter(F.col("_rn") == 1).drop("_rn")


@dataclass
class StarLoad:
    """The tables of one bulk load. ``deliveries`` holds every input row with
    ``load_status`` 'loaded' (the fact rows) or 'skipped' (repeated keys)."""

    deliveries: DataFrame
    cardholders: DataFrame
    cards: DataFrame
    merchants: DataFrame

    @property
    def fact(self) -> DataFrame:
        return self.deliveries.filter(F.col("load_status") == "loaded").drop("load_status")

    @property
    def skipped(self) -> DataFrame:
        return self.deliveries.filter(F.col("load_status") == "skipped").drop("load_status")


def load_star(payments: DataFrame, cardholders: DataFrame, cards: DataFrame,
              merchants: DataFrame) -> StarLoad:
    """Typed star-schema tables from raw inputs.

    The fact table keeps the earliest delivery of every payment id, as a
    primary-key load rejects later rows with a loaded key. Cardholders get a
    ``region`` from their source file, one row per id with the American file's
    row preferred. Cards and merchants load as they are.
    """
    ranked = _delivery_rank(payments, latest=False)
    deliveries = ranked.withColumn(
        "load_status", F.when(F.col("_rn") == 1, "loaded").otherwise("skipped")).drop("_rn")
    return StarLoad(deliveries=deliveries, cardholders=cardholder_dimension(cardholders),
                    cards=cards, merchants=merchants)


def write_star(load: StarLoad, root: str) -> dict[str, str]:
    """Write the load under ``root``: the deliveries once, partitioned by
    ``load_status`` (so the fact table is ``load_status=loaded``), and the
    dimension tables. Returns the table paths."""
    paths = {name: f"{root}/{name}" for name in ("payments", "cardholders", "cards", "merchants")}
    load.deliveries.write.mode("errorifexists").partitionBy("load_status").parquet(paths["payments"])
    load.cardholders.write.mode("errorifexists").parquet(paths["cardholders"])
    load.cards.write.mode("errorifexists").parquet(paths["cards"])
    load.merchants.write.mode("errorifexists").parquet(paths["merchants"])
    return paths


def payment_key_audit(payments: DataFrame, cardholders: DataFrame, cards: DataFrame,
                      merchants: DataFrame, products: DataFrame) -> DataFrame:
    """NULL or repeated primary keys across the star tables."""
    return (audit_primary_key(payments, "id", "payments")
            .unionByName(audit_primary_key(cardholders, "id", "cardholders"))
            .unionByName(audit_primary_key(cards, "id", "cards"))
            .unionByName(audit_primary_key(merchants, "company_id", "merchants"))
            .unionByName(audit_primary_key(products, "id", "products")))


PAYMENT_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n_rows,
       count(DISTINCT {t}) AS n_versions
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
    for t, k in [("payments", "id"), ("cardholders", "id"), ("cards", "id"),
                 ("merchants", "company_id"), ("products", "id")])


def payment_orphan_audit(current: DataFrame, cards: DataFrame, merchants: DataFrame,
                         cardholders: DataFrame, products: DataFrame) -> DataFrame:
    """Payment references with no parent row: cards, merchants, users, and each
    listed product (a non-integer piece is always an orphan, reported as text)."""
    def orphans(col: str, parent: DataFrame, parent_key: str) -> DataFrame:
        return (audit_foreign_key(current, col, parent, parent_key, carry=["id"])
                .select("id", F.lit(col).alias("fk_column"), F.col(col).cast("string").alias("fk_value")))

    pieces = (current.filter(F.col("product_ids").isNotNull())
              .select("id", F.explode(F.array_distinct(split_list("product_ids"))).alias("piece"))
              .withColumn("product_id", F.col("piece").try_cast("bigint"))
              .withColumn("fk_value", F.coalesce(F.col("product_id").cast("string"), F.col("piece")))
              .select("id", "product_id", "fk_value").distinct())
    product_orphans = (pieces.join(products.select(F.col("id").alias("product_id")), "product_id",
                                   "left_anti")
                       .select("id", F.lit("product_ids").alias("fk_column"), "fk_value"))
    return (orphans("card_id", cards, "id")
            .unionByName(orphans("business_id", merchants, "company_id"))
            .unionByName(orphans("user_id", cardholders, "id"))
            .unionByName(product_orphans))


def card_iban_correction(cards: DataFrame, card_id: str = "CcU-1010",
                         new_iban: str = "DE00123456781234567890") -> DataFrame:
    """Set the IBAN of one card; every other row is unchanged."""
    return update_where(cards, F.col("id") == card_id, {"iban": new_iban})


def payment_delete_ids(payments: DataFrame, ids: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Delete every delivery of the listed ids, ignoring letter case.

    Without a list, the ids whose first character is 'A' are deleted.
    """
    if ids is None:
        ids = payments.filter(F.col("id").startswith("A")).select("id")
    elif not isinstance(ids, DataFrame):
        ids = payments.sparkSession.createDataFrame([(i,) for i in ids], "id string")
    return delete_keys(payments, ids, "id", ignore_case=True)


PAYMENT_DELETE_IDS_SQL = """SELECT * FROM payments
WHERE lower(id) NOT IN (SELECT lower(id) FROM payments WHERE starts_with(id, 'A'))"""

CARD_IBAN_CORRECTION_SQL = """SELECT * REPLACE (CASE WHEN id = 'CcU-1010' THEN 'DE00123456781234567890'
                                  ELSE iban END AS iban) FROM cards"""

PAYMENT_ORPHAN_AUDIT_SQL = f"""WITH {current_payments_cte("card_id", "business_id", "user_id", "product_ids")},
pieces AS (SELECT DISTINCT id, trim(unnest(string_split(product_ids, ',')), ' ') AS piece
           FROM current_payments WHERE product_ids IS NOT NULL)
SELECT id, 'card_id' AS fk_column, card_id AS fk_value FROM current_payments
  WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM cards)
UNION ALL
SELECT id, 'business_id', business_id FROM current_payments
  WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT company_id FROM merchants)
UNION ALL
SELECT id, 'user_id', CAST(user_id AS VARCHAR) FROM current_payments
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM cardholders)
UNION ALL
SELECT DISTINCT id, 'product_ids', coalesce(CAST(TRY_CAST(piece AS BIGINT) AS VARCHAR), piece) FROM pieces
  WHERE TRY_CAST(piece AS BIGINT) IS NULL OR TRY_CAST(piece AS BIGINT) NOT IN (SELECT id FROM products)"""


def guarded_append(fact: DataFrame, batch: DataFrame, cards: DataFrame, merchants: DataFrame,
                   cardholders: DataFrame) -> DataFrame:
    """Apply a batch of deliveries to a loaded fact table as a key- and
    reference-enforcing insert would.

    Each delivery of the batch gets a ``status``: 'duplicate_key' when its id
    is already in the fact table or an earlier delivery of the batch has it;
    otherwise 'orphan_card', 'orphan_merchant' or 'orphan_user' (checked in
    that order) when a non-NULL reference has no parent; else 'inserted'.
    Returns ``id, loaded_at, status`` per delivery.
    """
    ranked = _delivery_rank(batch, latest=False)
    loaded = fact.select("id").distinct().withColumn("_loaded", F.lit(True))
    refs = [("card_id", cards.select(F.col("id").alias("card_id")), "orphan_card"),
            ("business_id", merchants.select(F.col("company_id").alias("business_id")), "orphan_merchant"),
            ("user_id", cardholders.select(F.col("id").alias("user_id")), "orphan_user")]
    out = ranked.join(loaded, "id", "left")
    status = F.when(F.col("_loaded") | (F.col("_rn") > 1), F.lit("duplicate_key"))
    for col, parent, label in refs:
        known = parent.distinct().withColumn(f"_has_{col}", F.lit(True))
        out = out.join(known, col, "left")
        status = status.when(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull(), F.lit(label))
    return out.select("id", "loaded_at", status.otherwise(F.lit("inserted")).alias("status"))


APPEND_CUTOFF = "2024-01-01 00:00:00"

PAYMENTS_GUARDED_APPEND_SQL = f"""WITH batch AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS rn FROM payments
  WHERE loaded_at >= TIMESTAMP '{APPEND_CUTOFF}'),
loaded AS (SELECT DISTINCT id FROM payments WHERE loaded_at < TIMESTAMP '{APPEND_CUTOFF}')
SELECT id, loaded_at,
  CASE WHEN id IN (SELECT id FROM loaded) OR rn > 1 THEN 'duplicate_key'
       WHEN card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM cards) THEN 'orphan_card'
       WHEN business_id IS NOT NULL AND business_id NOT IN (SELECT company_id FROM merchants) THEN 'orphan_merchant'
       WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM cardholders) THEN 'orphan_user'
       ELSE 'inserted' END AS status
FROM batch"""
