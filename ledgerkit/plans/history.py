"""What each payment delivery said, how long it held, and what was restated since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerkit.functions.dates import month_start
from ledgerkit.plans.payments import MONEY_SUM, current_payments_cte
from ledgerkit.sources.tables import PAYMENT_COLUMNS


def by_arrival() -> WindowSpec:
    return Window.partitionBy("id").orderBy("loaded_at")


def deliveries(payments: DataFrame) -> DataFrame:
    """One row per id and ``loaded_at``; exact copies count once, and of differing
    rows the one with the least values by column name stays."""
    rest = sorted(c for c in payments.columns if c not in ("id", "loaded_at"))
    kept = payments.groupBy("id", "loaded_at").agg(F.min(F.struct(*rest)).alias("row"))
    return kept.select("id", "loaded_at", "row.*")


def payment_history(payments: DataFrame) -> DataFrame:
    """Every delivery with its ``version``, the time it was replaced (``valid_to``)
    and the names of the columns it ``changed``."""
    compared = sorted(c for c in payments.columns if c not in ("id", "loaded_at"))
    rows = (deliveries(payments).withColumn("version", F.row_number().over(by_arrival()))
            .withColumn("valid_to", F.lead("loaded_at").over(by_arrival()))
            .withColumn("_before", F.lag(F.struct(*compared)).over(by_arrival())))

    def change(c: str) -> Column:
        return F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c))

    return rows.select(*payments.columns, "version", "valid_to",
                       F.array_compact(F.array(*map(change, compared))).alias("changed"))


_COMPARED = sorted(c for c in PAYMENT_COLUMNS if c not in ("id", "loaded_at"))
PAYMENT_HISTORY_SQL = f"""WITH d AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, loaded_at ORDER BY {", ".join(f"{c} NULLS FIRST" for c in _COMPARED)}) AS _rn
  FROM payments) WHERE _rn = 1)
SELECT {", ".join(PAYMENT_COLUMNS)}, CAST(row_number() OVER w AS INTEGER) AS version, lead(loaded_at) OVER w AS valid_to,
  list_filter([{", ".join(f"CASE WHEN row_number() OVER w > 1 AND {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COMPARED)}],
              lambda x: x IS NOT NULL) AS changed
FROM d WINDOW w AS (PARTITION BY id ORDER BY loaded_at)"""


def revenue_restatement(payments: DataFrame) -> DataFrame:
    """Payments and revenue per month as known when the month closed and as known now.

    A delivery counts at the close of its own month if it had arrived by then
    and was not yet replaced, so one pass over the versions gives both views."""
    replaced = F.lead("loaded_at").over(by_arrival())
    close = F.add_months("month", 1).cast("timestamp_ntz")
    rows = (deliveries(payments.select("id", "loaded_at", "timestamp", "amount"))
            .select("timestamp", "amount", "loaded_at", replaced.alias("valid_to"))
            .filter(F.col("timestamp").isNotNull()).withColumn("month", month_start("timestamp"))
            .withColumn("now", F.col("valid_to").isNull())
            .withColumn("at_close", (F.col("loaded_at") < close) & (F.col("now") | (F.col("valid_to") >= close)))
            .filter(F.col("now") | F.col("at_close")))

    def revenue(seen: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(seen), F.col("amount"))), F.lit(0)).cast(MONEY_SUM)

    views = rows.groupBy("month").agg(
        F.count_if("at_close").alias("payments_at_close"), F.count_if("now").alias("payments_now"),
        revenue("at_close").alias("revenue_at_close"), revenue("now").alias("revenue_now"))
    return views.withColumn("restated", (F.col("revenue_now") - F.col("revenue_at_close")).cast(MONEY_SUM))


REVENUE_RESTATEMENT_SQL = f"""WITH {current_payments_cte("timestamp", "amount")},
months AS (SELECT DISTINCT date_trunc('month', timestamp) AS m FROM payments WHERE timestamp IS NOT NULL),
closed AS (SELECT m, amount FROM (
  SELECT m, timestamp, amount, row_number() OVER (PARTITION BY m, id ORDER BY loaded_at DESC, amount NULLS FIRST,
         timestamp NULLS FIRST) AS _rn
  FROM months JOIN payments ON loaded_at < m + INTERVAL 1 MONTH) WHERE _rn = 1 AND date_trunc('month', timestamp) = m),
a AS (SELECT m, count(*) AS n, coalesce(sum(amount), 0) AS s FROM closed GROUP BY m),
b AS (SELECT date_trunc('month', timestamp) AS m, count(*) AS n, coalesce(sum(amount), 0) AS s
      FROM current_payments WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT CAST(m AS DATE) AS month, coalesce(a.n, 0) AS payments_at_close, coalesce(b.n, 0) AS payments_now,
       CAST(coalesce(a.s, 0) AS DECIMAL(28,2)) AS revenue_at_close, CAST(coalesce(b.s, 0) AS DECIMAL(28,2)) AS revenue_now,
       CAST(coalesce(b.s, 0) - coalesce(a.s, 0) AS DECIMAL(28,2)) AS restated
FROM a FULL JOIN b USING (m)"""
