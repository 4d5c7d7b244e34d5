"""Reporting queries over the card-payments star schema.

Every query reads *current* payments (the latest delivery per id, see
``ledgerkit.sources.tables.current_payments``) unless stated otherwise.

Scale notes. The fact table is skewed: one merchant can carry a large share
of all rows, and so can a user. Queries therefore aggregate the fact rows by
their own foreign key first (a partially aggregated, skew-proof shuffle) and
only then join the small aggregate to a dimension; Catalyst does not push
aggregates below joins by itself. Dimension joins are left to AQE, which
broadcasts a side only when its measured size is under the broadcast
threshold and otherwise keeps a sort-merge join with skew splitting.

Each query has a DuckDB twin (``*_SQL``) over the same tables, used by the
tests as an independent statement of the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import month_start, parse_short_date
from ledgerkit.functions.money import mean_half_up
from ledgerkit.functions.text import normalize_label
from ledgerkit.operators import stats
from ledgerkit.operators.relational import rank_rows, top_k

MONEY_SUM = "decimal(28,2)"
MONEY = "decimal(18,2)"
AMERICAN_FILE = "american_users.csv"
EUROPEAN_FILE = "european_users.csv"
REGION_FILES = {AMERICAN_FILE: "American", EUROPEAN_FILE: "European"}

def current_payments_cte(*columns: str) -> str:
    """DuckDB: current payments, the latest delivery of every id; ties on
    ``loaded_at`` go to the smallest values of ``columns`` by column name."""
    ties = "".join(f", {c} ASC NULLS FIRST" for c in sorted(set(columns) - {"id", "loaded_at"}))
    return f"""current_payments AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC{ties}) AS _rn
    FROM payments) WHERE _rn = 1)"""


# DuckDB: one row per cardholder id with its region (American wins).
CARDHOLDER_REGIONS_CTE = """regions AS (
  SELECT id,
         CASE WHEN bool_or(source_file = 'american_users.csv') THEN 'American' ELSE 'European' END AS region,
         bool_or(source_file = 'american_users.csv') AND bool_or(source_file = 'european_users.csv') AS in_both
  FROM cardholders
  WHERE source_file IN ('american_users.csv', 'european_users.csv')
  GROUP BY id)"""


def _sql_mean_half_up(c: str) -> str:
    """DuckDB: exact mean of a money column rounded half up to cents, in
    integer arithmetic (DuckDB divides decimals as doubles)."""
    cents = f"CAST(sum({c}) * 100 AS HUGEINT)"
    n = f"count({c})"
    return (f"CAST(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) AS DECIMAL(18,0)) * 0.01")


def _sum_money(c: str | Column) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def _ts_day_range(day: dt.date) -> Column:
    """``timestamp`` within one calendar day, as a range Parquet can skip on."""
    lo = F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")
    hi = F.lit((day + dt.timedelta(days=1)).isoformat() + " 00:00:00").cast("timestamp_ntz")
    return (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)


# --------------------------------------------------------------------------
# Dimensions


def cardholder_regions(cardholders: DataFrame) -> DataFrame:
    """One row per cardholder id: ``region`` and ``in_both``.

    The American file is loaded first, so an id present in both files is
    American; ``in_both`` marks such ids.
    """
    src = F.col("source_file")
    return (cardholders.filter(src.isin(AMERICAN_FILE, EUROPEAN_FILE))
            .groupBy("id")
            .agg(F.bool_or(src == AMERICAN_FILE).alias("_am"),
                 F.bool_or(src == EUROPEAN_FILE).alias("_eu"))
            .select("id",
                    F.when(F.col("_am"), "American").otherwise("European").alias("region"),
                    (F.col("_am") & F.col("_eu")).alias("in_both")))


def cardholder_dimension(cardholders: DataFrame) -> DataFrame:
    """One row per cardholder id, the American file's row preferred, with ``region``."""
    src = F.col("source_file")
    ranked = cardholders.filter(src.isin(AMERICAN_FILE, EUROPEAN_FILE)).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("id").orderBy(
            (src == AMERICAN_FILE).desc(), *[F.col(c).asc_nulls_last()
                                             for c in cardholders.columns if c != "id"])))
    return (ranked.filter(F.col("_rn") == 1).drop("_rn")
                  .withColumn("region", F.when(src == AMERICAN_FILE, "American")
                              .otherwise("European")))


def cardholder_region_counts(cardholders: DataFrame) -> DataFrame:
    """Distinct cardholders per region, and how many of them are in both files."""
    return (cardholder_regions(cardholders).groupBy("region")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.count_if(F.col("in_both") & (F.col("region") == "American")).alias("n_in_both")))


CARDHOLDER_REGION_COUNTS_SQL = f"""WITH {CARDHOLDER_REGIONS_CTE}
SELECT region, count(*) AS n_users,
       count(*) FILTER (WHERE in_both AND region = 'American') AS n_in_both
FROM regions GROUP BY region"""


# --------------------------------------------------------------------------
# Declines


def decline_reason_counts(current: DataFrame) -> DataFrame:
    """Frequency of each normalised decline reason among declined payments."""
    reasons = (current.filter(F.col("declined"))
               .select(normalize_label("decline_reason").alias("reason"))
               .filter(F.col("reason").isNotNull())
               .groupBy("reason").agg(F.count(F.lit(1)).alias("n")))
    return rank_rows(reasons, [F.desc("n"), F.asc("reason")])


DECLINE_REASON_COUNTS_SQL = f"""WITH {current_payments_cte("declined", "decline_reason")},
r AS (SELECT replace(lower(trim(decline_reason, ' ')), ' ', '_') AS reason
      FROM current_payments WHERE declined AND decline_reason IS NOT NULL)
SELECT reason, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, reason) AS INTEGER) AS rank
FROM r GROUP BY reason"""


def country_decline_rates(current: DataFrame, merchants: DataFrame) -> DataFrame:
    """Share of declined payments per seller country, highest first."""
    per_merchant = (current.filter(F.col("declined").isNotNull())
                    .groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if("declined").alias("d")))
    per_country = (per_merchant
                   .join(merchants.select(F.col("company_id").alias("business_id"), "country"),
                         "business_id")
                   .filter(F.col("country").isNotNull())
                   .groupBy("country")
                   .agg(F.sum("n").cast("bigint").alias("n_payments"),
                        F.sum("d").cast("bigint").alias("n_declined"))
                   .withColumn("decline_rate", F.col("n_declined") / F.col("n_payments")))
    return rank_rows(per_country, [F.desc("decline_rate"), F.asc("country")])


COUNTRY_DECLINE_RATES_SQL = f"""WITH {current_payments_cte("business_id", "declined")},
c AS (SELECT m.country, count(*) AS n_payments, count(*) FILTER (WHERE p.declined) AS n_declined
      FROM current_payments p JOIN merchants m ON p.business_id = m.company_id
      WHERE p.declined IS NOT NULL AND m.country IS NOT NULL GROUP BY m.country)
SELECT country, n_payments, n_declined, n_declined / n_payments AS decline_rate,
       CAST(row_number() OVER (ORDER BY n_declined / n_payments DESC, country) AS INTEGER) AS rank
FROM c"""


# --------------------------------------------------------------------------
# Merchants


def _merchant_totals(current: DataFrame) -> DataFrame:
    """Per business_id: payment count, amount sum and non-NULL amount count."""
    return current.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.count("amount").alias("k"))


def selling_countries(current: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct countries of merchants with a payment, with their number."""
    sellers = current.select(F.col("business_id").alias("company_id")).distinct()
    countries = merchants.join(sellers, "company_id", "left_semi").select("country").distinct()
    n = countries.agg(F.count_distinct("country")).scalar()
    return countries.select("country", n.alias("n_countries")).orderBy(F.asc_nulls_first("country"))


SELLING_COUNTRIES_SQL = f"""WITH {current_payments_cte("business_id")},
c AS (SELECT DISTINCT country FROM merchants
      WHERE company_id IN (SELECT business_id FROM current_payments))
SELECT country, (SELECT count(DISTINCT country) FROM c) AS n_countries FROM c ORDER BY country"""


def best_average_seller(current: DataFrame, merchants: DataFrame) -> DataFrame:
    """The merchant name (namesakes merged) with the highest mean amount, 2 places."""
    by_name = (_merchant_totals(current)
               .join(merchants.select(F.col("company_id").alias("business_id"), "company_name"),
                     "business_id")
               .groupBy("company_name")
               .agg(F.sum("s").alias("s"), F.sum("k").alias("k"))
               .filter(F.col("k") > 0)
               .select("company_name",
                       mean_half_up(F.col("s"), F.col("k")).alias("avg_amount")))
    return top_k(by_name, [F.desc("avg_amount"), F.asc_nulls_last("company_name")], 1, name=None)


BEST_AVERAGE_SELLER_SQL = f"""WITH {current_payments_cte("business_id", "amount")}
SELECT m.company_name, CAST({_sql_mean_half_up("p.amount")} AS DECIMAL(18,2)) AS avg_amount
FROM current_payments p JOIN merchants m ON p.business_id = m.company_id
GROUP BY m.company_name HAVING count(p.amount) > 0
ORDER BY avg_amount DESC, m.company_name NULLS LAST LIMIT 1"""


def transactions_by_country(current: DataFrame, merchants: DataFrame,
                            country: str = "Germany") -> DataFrame:
    """Ids of payments with merchants of one country (case-insensitive)."""
    sellers = merchants.filter(F.lower("country") == country.lower()).select(
        F.col("company_id").alias("business_id"))
    return current.join(sellers, "business_id", "left_semi").select("id")


TRANSACTIONS_BY_COUNTRY_SQL = f"""WITH {current_payments_cte("business_id")}
SELECT id FROM current_payments
WHERE business_id IN (SELECT company_id FROM merchants WHERE lower(country) = 'germany')"""


def above_average_sellers(current: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants with at least one payment above the overall mean amount."""
    overall = current.agg(F.struct(F.sum("amount").alias("s"), F.count("amount").alias("k"))).scalar()
    sellers = (current.filter(F.col("amount") * overall["k"] > overall["s"])
               .select(F.col("business_id").alias("company_id")).distinct())
    return merchants.join(sellers, "company_id", "left_semi").select("company_id", "company_name")


ABOVE_AVERAGE_SELLERS_SQL = f"""WITH {current_payments_cte("business_id", "amount")}
SELECT company_id, company_name FROM merchants m
WHERE EXISTS (SELECT 1 FROM current_payments p WHERE p.business_id = m.company_id
              AND p.amount > (SELECT avg(amount) FROM current_payments))"""


def inactive_sellers(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants that never appear in any payment delivery."""
    # Distinct ids first: map-side combined, so a merchant with a huge share
    # of payments ships one row per task into the anti-join.
    sellers = payments.select(F.col("business_id").alias("company_id")).distinct()
    return merchants.join(sellers, "company_id", "left_anti").select("company_id", "company_name")


INACTIVE_SELLERS_SQL = """SELECT company_id, company_name FROM merchants m
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.business_id = m.company_id)"""


def seller_volume_class(current: DataFrame, merchants: DataFrame,
                        threshold: int = 400) -> DataFrame:
    """Payments per merchant, labelled at ``threshold`` payments."""
    counts = (current.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_payments"))
              .withColumnRenamed("business_id", "company_id")
              .join(merchants.select("company_id"), "company_id", "left_semi"))
    label = F.when(F.col("n_payments") >= threshold, F.lit(f"Igual o més de {threshold}")) \
             .otherwise(F.lit(f"Menys de {threshold}"))
    return counts.select("company_id", "n_payments", label.alias("label")) \
                 .orderBy(F.desc("n_payments"), "company_id")


SELLER_VOLUME_CLASS_SQL = f"""WITH {current_payments_cte("business_id")}
SELECT m.company_id, count(*) AS n_payments,
       CASE WHEN count(*) >= 400 THEN 'Igual o més de 400' ELSE 'Menys de 400' END AS label
FROM current_payments p JOIN merchants m ON p.business_id = m.company_id
GROUP BY m.company_id ORDER BY n_payments DESC"""


def marketing_view(current: DataFrame, merchants: DataFrame,
                   view_name: str | None = "marketing") -> DataFrame:
    """Contact details and unrounded mean amount of each selling merchant,
    highest mean first, registered as a temporary view when ``view_name`` is set."""
    totals = _merchant_totals(current).withColumnRenamed("business_id", "company_id")
    out = (merchants.select("company_id", "company_name", "phone", "country")
           .join(totals, "company_id")
           .select("company_id", "company_name", "phone", "country",
                   (F.col("s").cast("double") / F.col("k")).alias("avg_amount"))
           .orderBy(F.desc_nulls_last("avg_amount"), "company_id"))
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


MARKETING_VIEW_SQL = f"""WITH {current_payments_cte("business_id", "amount")}
SELECT m.company_id, m.company_name, m.phone, m.country, avg(p.amount)::DOUBLE AS avg_amount
FROM current_payments p JOIN merchants m ON p.business_id = m.company_id
GROUP BY ALL ORDER BY avg_amount DESC NULLS LAST"""


def average_by_account(payments: DataFrame, merchants: DataFrame, cards: DataFrame,
                       company_name: str | Column | None = None,
                       anchor_company_id: str = "b-2000") -> DataFrame:
    """Mean amount per card IBAN for the merchants of one name (case-insensitive).

    By default the name is that of merchant ``anchor_company_id``, looked up
    as a scalar subquery. Only deliveries of the matching merchants enter the
    deduplication (see ``current_payments_matching``).
    """
    from ledgerkit.sources.tables import current_payments_matching

    if company_name is None:
        company_name = merchants.filter(F.col("company_id") == anchor_company_id) \
                                .select("company_name").scalar()
    name = company_name if isinstance(company_name, Column) else F.lit(company_name)
    chosen = merchants.filter(F.lower("company_name") == F.lower(name)) \
                      .select("company_id", "company_name")
    ids = chosen.select(F.col("company_id").alias("business_id"))
    current = current_payments_matching(
        payments, lambda df: df.join(ids, "business_id", "left_semi"),
        ["business_id", "card_id", "amount"])
    per_card = current.groupBy("business_id", "card_id").agg(
        F.sum("amount").alias("s"), F.count("amount").alias("k"))
    per_iban = (per_card.join(cards.select(F.col("id").alias("card_id"), "iban"), "card_id")
                .groupBy("business_id", "iban").agg(F.sum("s").alias("s"), F.sum("k").alias("k")))
    return (per_iban.join(chosen.withColumnRenamed("company_id", "business_id"), "business_id")
            .select(F.col("business_id").alias("company_id"), "company_name", "iban",
                    mean_half_up(F.col("s"), F.col("k")).alias("avg_amount"))
            .orderBy(F.desc_nulls_last("avg_amount"), "company_id", "iban"))


AVERAGE_BY_ACCOUNT_SQL = f"""WITH {current_payments_cte("business_id", "card_id", "amount")},
chosen AS (SELECT company_id, company_name FROM merchants
           WHERE lower(company_name) = lower((SELECT company_name FROM merchants WHERE company_id = 'b-2000')))
SELECT m.company_id, m.company_name, c.iban,
       CASE WHEN count(p.amount) > 0 THEN CAST({_sql_mean_half_up("p.amount")} AS DECIMAL(18,2)) END AS avg_amount
FROM current_payments p JOIN chosen m ON p.business_id = m.company_id JOIN cards c ON p.card_id = c.id
GROUP BY ALL ORDER BY avg_amount DESC NULLS LAST"""


# --------------------------------------------------------------------------
# Days, bands and users


def top_sales_days(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` days with the largest total amount, ties to the earlier day."""
    days = (current.filter(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.round(_sum_money("amount"), 2).cast(MONEY_SUM).alias("total")))
    return top_k(days, [F.desc_nulls_last("total"), F.asc("day")], k, name=None)


TOP_SALES_DAYS_SQL = f"""WITH {current_payments_cte("timestamp", "amount")}
SELECT CAST(timestamp AS DATE) AS day, CAST(round(sum(amount), 2) AS DECIMAL(28,2)) AS total
FROM current_payments WHERE timestamp IS NOT NULL GROUP BY day
ORDER BY total DESC NULLS LAST, day LIMIT 5"""

SALES_BAND_DAYS = (dt.date(2015, 4, 19), dt.date(2018, 7, 20), dt.date(2024, 3, 13))


def sales_in_band(payments: DataFrame, merchants: DataFrame, low: float = 350, high: float = 400,
                  days: Sequence[dt.date] = SALES_BAND_DAYS) -> DataFrame:
    """Payments with ``low < amount < high`` on the given days, with merchant
    contact details, largest first.

    The day and amount predicates are pushed to the Parquet scan and only the
    deliveries of matching ids are deduplicated.
    """
    from ledgerkit.sources.tables import current_payments_matching

    on_days = F.lit(False)
    for day in days:
        on_days = on_days | _ts_day_range(day)
    predicate = (F.col("amount") > F.lit(low)) & (F.col("amount") < F.lit(high)) & on_days
    current = current_payments_matching(payments, predicate,
                                        ["business_id", "timestamp", "amount"])
    return (current.join(merchants.select(F.col("company_id").alias("business_id"),
                                          "company_name", "phone", "country"), "business_id")
            .select("id", "company_name", "phone", "country",
                    F.to_date("timestamp").alias("day"), "amount")
            .orderBy(F.desc("amount"), "id"))


SALES_IN_BAND_SQL = f"""WITH {current_payments_cte("business_id", "timestamp", "amount")}
SELECT p.id, m.company_name, m.phone, m.country, CAST(p.timestamp AS DATE) AS day, p.amount
FROM current_payments p JOIN merchants m ON p.business_id = m.company_id
WHERE p.amount > 350 AND p.amount < 400
  AND CAST(p.timestamp AS DATE) IN (DATE '2015-04-19', DATE '2018-07-20', DATE '2024-03-13')
ORDER BY p.amount DESC"""


def heavy_users(current: DataFrame, cardholders: DataFrame, threshold: int = 80) -> DataFrame:
    """Cardholders with more than ``threshold`` current payments."""
    heavy = (current.filter(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > threshold).select(F.col("user_id").alias("id")))
    return cardholder_dimension(cardholders).join(heavy, "id").select("id", "name", "surname")


HEAVY_USERS_SQL = f"""WITH {current_payments_cte("user_id")},
heavy AS (SELECT user_id FROM current_payments GROUP BY user_id HAVING count(*) > 80),
ch AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY (source_file = 'american_users.csv') DESC,
              name NULLS LAST, surname NULLS LAST) AS rn
       FROM cardholders WHERE source_file IN ('american_users.csv', 'european_users.csv'))
SELECT id, name, surname FROM ch WHERE rn = 1 AND id IN (SELECT user_id FROM heavy)"""


# --------------------------------------------------------------------------
# Mix reports


def merchant_category_revenue(current: DataFrame, merchants: DataFrame) -> DataFrame:
    """Revenue and payment count per merchant category and year, with the
    category's share of the year's revenue. Payments without a timestamp
    have no year and are left out, as in the other calendar reports."""
    per_merchant = (current.filter(F.col("timestamp").isNotNull())
                    .groupBy("business_id", F.year("timestamp").alias("year"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    per_cat = (per_merchant
               .join(merchants.select(F.col("company_id").alias("business_id"), "merchant_category"),
                     "business_id")
               .groupBy("merchant_category", "year")
               .agg(F.sum("n").cast("bigint").alias("n_payments"), _sum_money("s").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(total != 0, F.lit(100.0) * F.col("revenue").cast("double") / total.cast("double"))
    return per_cat.withColumn("share_pct", share).select(
        "merchant_category", F.col("year").cast("int"), "n_payments", "revenue", "share_pct")


MERCHANT_CATEGORY_REVENUE_SQL = f"""WITH {current_payments_cte("business_id", "timestamp", "amount")},
c AS (SELECT m.merchant_category, CAST(year(p.timestamp) AS INTEGER) AS year, count(*) AS n_payments,
             CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
      FROM current_payments p JOIN merchants m ON p.business_id = m.company_id
      WHERE p.timestamp IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
          THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE) END
          AS share_pct
FROM c"""


def region_monthly_revenue(current: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Monthly revenue and payment count by cardholder region."""
    per_user = (current.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy("user_id", month_start("timestamp").alias("month"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    regions = cardholder_regions(cardholders).select(F.col("id").alias("user_id"), "region")
    return (per_user.join(regions, "user_id")
            .groupBy("region", "month")
            .agg(F.sum("n").cast("bigint").alias("n_payments"), _sum_money("s").alias("revenue")))


REGION_MONTHLY_REVENUE_SQL = f"""WITH {current_payments_cte("user_id", "timestamp", "amount")}, {CARDHOLDER_REGIONS_CTE}
SELECT r.region, CAST(date_trunc('month', p.timestamp) AS DATE) AS month, count(*) AS n_payments,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
FROM current_payments p JOIN regions r ON p.user_id = r.id
WHERE p.timestamp IS NOT NULL GROUP BY ALL"""


def card_type_activity(current: DataFrame, cards: DataFrame) -> DataFrame:
    """Payments, revenue and decline rate per card type and channel."""
    per_card = current.groupBy("card_id", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
        F.count_if("declined").alias("d"), F.count("declined").alias("k"))
    return (per_card.join(cards.select(F.col("id").alias("card_id"), "card_type"), "card_id")
            .groupBy("card_type", "channel")
            .agg(F.sum("n").cast("bigint").alias("n_payments"), _sum_money("s").alias("revenue"),
                 F.sum("d").cast("bigint").alias("n_declined"), F.sum("k").alias("_k"))
            .withColumn("decline_rate", F.when(F.col("_k") > 0, F.col("n_declined") / F.col("_k")))
            .drop("_k"))


CARD_TYPE_ACTIVITY_SQL = f"""WITH {current_payments_cte("card_id", "channel", "amount", "declined")}
SELECT c.card_type, p.channel, count(*) AS n_payments, CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE p.declined) AS n_declined,
       CASE WHEN count(p.declined) > 0 THEN count(*) FILTER (WHERE p.declined) / count(p.declined) END
         AS decline_rate
FROM current_payments p JOIN cards c ON p.card_id = c.id GROUP BY ALL"""


def card_expiry_dates(cards: DataFrame) -> DataFrame:
    """Cards with ``new_date``, the parsed ``mm/dd/yy`` expiry, and without the card number."""
    return cards.drop("pan").withColumn("new_date", parse_short_date("expiring_date"))


CARD_EXPIRY_UPDATE_SQL = """SELECT * EXCLUDE (pan),
  CASE WHEN regexp_full_match(trim(expiring_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{2}')
       THEN CAST(try_strptime(substr(trim(expiring_date, ' '), 1, 6)
                 || CASE WHEN CAST(substr(trim(expiring_date, ' '), 7, 2) AS INTEGER) < 70 THEN '20' ELSE '19' END
                 || substr(trim(expiring_date, ' '), 7, 2), '%m/%d/%Y') AS DATE) END AS new_date
FROM cards"""


def expired_card_usage(current: DataFrame, cards: DataFrame) -> DataFrame:
    """Payments made with a card after its expiry date."""
    expiry = (card_expiry_dates(cards.select("id", "expiring_date"))
              .filter(F.col("new_date").isNotNull())
              .select(F.col("id").alias("card_id"), "new_date"))
    return (current.withColumn("day", F.to_date("timestamp"))
            .join(expiry, "card_id")
            .filter(F.col("day") > F.col("new_date"))
            .select("id", "card_id", "day", "new_date", "declined",
                    F.datediff("day", "new_date").alias("days_after")))


# --------------------------------------------------------------------------
# Samples and distributions


def payment_sample(payments: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, N)`` current payments, reproducible for a seed.

    Ids are ranked by a seeded 64-bit hash, which does not depend on
    partitioning. Only the id column is read to choose them (distinct ids,
    then a top-n that keeps ``n`` ids per partition before merging); the
    full rows are then deduplicated for the chosen ids alone.
    """
    from ledgerkit.sources.tables import current_payments_matching

    key = F.xxhash64(F.lit(seed), F.col("id"))
    chosen = payments.select("id").distinct().orderBy(key, "id").limit(n)
    cols = [c for c in payments.columns if c != "id"]
    return current_payments_matching(payments, lambda df: df.join(chosen, "id", "left_semi"), cols)


def amount_histogram(current: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of non-NULL amounts."""
    return stats.histogram(current, F.col("amount"), bins)


AMOUNT_HISTOGRAM_SQL = f"""WITH {current_payments_cte("amount")},
a AS (SELECT CAST(amount AS DOUBLE) AS x FROM current_payments WHERE amount IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM a),
b AS (SELECT CASE WHEN hi = lo THEN 1
                  ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20)) AS INTEGER) + 1, 20) END AS bin, lo, hi
      FROM a, r)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 20) AS bin_lo, lo + bin * ((hi - lo) / 20) AS bin_hi, count(*) AS n
FROM b GROUP BY bin, lo, hi"""


def new_users_by_month(current: DataFrame) -> DataFrame:
    """Per month: users paying at all, users paying for the first time, payments.

    A user's first month is the month of their earliest timestamp, so it comes
    from a ``min`` aggregate (map-side combined, immune to a hot user) rather
    than a per-user window.
    """
    rows = current.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    active = (rows.groupBy(month_start("timestamp").alias("month"), "user_id")
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("month")
              .agg(F.count(F.lit(1)).alias("active_users"), F.sum("n").cast("bigint").alias("n_payments")))
    first = (rows.groupBy("user_id").agg(F.min("timestamp").alias("first_ts"))
             .groupBy(month_start("first_ts").alias("month"))
             .agg(F.count(F.lit(1)).alias("new_users")))
    return (active.join(first, "month", "left")
            .select("month", "active_users",
                    F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"), "n_payments"))


NEW_USERS_BY_MONTH_SQL = f"""WITH {current_payments_cte("user_id", "timestamp")},
p AS (SELECT user_id, timestamp,
             row_number() OVER (PARTITION BY user_id ORDER BY timestamp, id) AS rn
      FROM current_payments WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE rn = 1) AS new_users, count(*) AS n_payments
FROM p GROUP BY month"""


EXPIRED_CARD_USAGE_SQL = f"""WITH {current_payments_cte("card_id", "timestamp", "declined")},
c AS (SELECT id, new_date FROM ({CARD_EXPIRY_UPDATE_SQL}) WHERE new_date IS NOT NULL)
SELECT p.id, p.card_id, CAST(p.timestamp AS DATE) AS day, c.new_date, p.declined,
       CAST(datediff('day', c.new_date, CAST(p.timestamp AS DATE)) AS INTEGER) AS days_after
FROM current_payments p JOIN c ON p.card_id = c.id WHERE CAST(p.timestamp AS DATE) > c.new_date"""
