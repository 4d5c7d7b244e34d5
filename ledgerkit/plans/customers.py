"""Who buys what, where and how often: customer scores, merchant cohorts,
merchant search, products bought together and implausible card use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import month_start
from ledgerkit.functions.text import matches_pattern
from ledgerkit.operators.stats import class_starts
from ledgerkit.plans.payments import MONEY_SUM, current_payments_cte
from ledgerkit.plans.sales import product_bridge
from ledgerkit.session import cut_lineage

EARTH_RADIUS_KM = 6371
MAX_KMH = 900
NAME_PATTERN = "% l__"


def user_rfm_scores(current: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 (best) of every cardholder
    with payments; users with equal values share a score."""
    as_of = current.agg(F.to_date(F.max("timestamp"))).scalar()
    users = cut_lineage(
        current.filter(F.col("timestamp").isNotNull())
        .join(cardholders.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .groupBy("user_id").agg(
            F.datediff(as_of, F.to_date(F.max("timestamp"))).alias("recency_days"),
            F.count(F.lit(1)).alias("n_payments"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount")))

    def score(value: Column) -> Column:
        starts = class_starts(users, value, 5)
        reached = (F.coalesce((F.get(starts, F.lit(k)) <= value.cast("double")).cast("int"), F.lit(0)) for k in range(4))
        return sum(reached, F.lit(1))

    return users.select("*", score(-F.col("recency_days")).alias("r_score"),
                        score(F.col("n_payments")).alias("f_score"), score(F.col("total_amount")).alias("m_score"))


USER_RFM_SCORES_SQL = f"""WITH {current_payments_cte("user_id", "timestamp", "amount")},
u AS (SELECT user_id, CAST(datediff('day', CAST(max(timestamp) AS DATE),
               (SELECT CAST(max(timestamp) AS DATE) FROM current_payments)) AS INTEGER) AS recency_days,
             count(*) AS n_payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
      FROM current_payments WHERE timestamp IS NOT NULL AND user_id IN (SELECT id FROM cardholders) GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY n_payments) - 1) // count(*) OVER () AS INTEGER) AS f_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INTEGER) AS m_score FROM u"""


def merchant_monthly_cohorts(current: DataFrame, merchants: DataFrame) -> DataFrame:
    """New buyers per merchant and month, and the share that paid again within three months.

    A buyer's two earliest payments with the merchant decide it."""
    order = Window.partitionBy("company_id", "user_id").orderBy("timestamp", "id")
    firsts = (current.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
              .withColumnRenamed("business_id", "company_id").join(merchants.select("company_id"), "company_id", "left_semi")
              .withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= 2)
              .groupBy("company_id", "user_id")
              .agg(F.min("timestamp").alias("first"), F.max(F.when(F.col("_rn") == 2, F.col("timestamp"))).alias("second")))
    returned = F.count_if(F.col("second") <= F.col("first") + F.expr("INTERVAL 3 MONTHS"))
    return (firsts.groupBy("company_id", month_start("first").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_buyers"), returned.alias("returned_buyers"))
            .withColumn("retention_pct", F.lit(100.0) * F.col("returned_buyers") / F.col("new_buyers")))


MERCHANT_MONTHLY_COHORTS_SQL = f"""WITH {current_payments_cte("user_id", "business_id", "timestamp")},
p AS (SELECT id, business_id AS company_id, user_id, timestamp,
             min(timestamp) OVER (PARTITION BY business_id, user_id) AS first,
             row_number() OVER (PARTITION BY business_id, user_id ORDER BY timestamp, id) AS rn
      FROM current_payments WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
        AND business_id IN (SELECT company_id FROM merchants)),
u AS (SELECT company_id, user_id, first, bool_or(rn > 1 AND timestamp <= first + INTERVAL 3 MONTH) AS back
      FROM p GROUP BY ALL)
SELECT company_id, CAST(date_trunc('month', first) AS DATE) AS month, count(*) AS new_buyers,
       count(*) FILTER (WHERE back) AS returned_buyers, 100.0 * count(*) FILTER (WHERE back) / count(*) AS retention_pct
FROM u GROUP BY ALL"""


def merchant_name_search(current: DataFrame, merchants: DataFrame, pattern: str = NAME_PATTERN) -> DataFrame:
    """Merchants whose whole name matches ``pattern`` (``%``, ``_``, backslash to
    escape; letter case ignored), with their payments and revenue."""
    found = merchants.filter(matches_pattern("company_name", pattern)).select("company_id", "company_name")
    totals = current.groupBy(F.col("business_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    return found.join(totals, "company_id", "left").select(
        "company_id", "company_name", F.coalesce("n", F.lit(0)).alias("n_payments"),
        F.coalesce("total", F.lit(0)).cast(MONEY_SUM).alias("revenue"))


MERCHANT_NAME_SEARCH_SQL = f"""WITH {current_payments_cte("business_id", "amount")}
SELECT company_id, company_name, count(p.id) AS n_payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue
FROM merchants LEFT JOIN current_payments p ON business_id = company_id
WHERE company_name ILIKE '{NAME_PATTERN}' GROUP BY ALL"""


def product_pairs(current: DataFrame, products: DataFrame) -> DataFrame:
    """How often two known products share a payment, and how much more often than by chance.

    Payments with the same product list are counted together before pairs are formed."""
    lists = current.filter(F.col("product_ids").isNotNull()).groupBy("product_ids").agg(F.count(F.lit(1)).alias("n"))
    baskets = cut_lineage(
        product_bridge(lists.withColumn("id", F.col("product_ids")), ["n"])
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .groupBy("id", "n").agg(F.array_sort(F.collect_set("product_id")).alias("basket")))
    single = baskets.select("n", F.explode("basket").alias("product")).groupBy("product").agg(F.sum("n").alias("n"))
    pair = F.flatten(F.transform("basket", lambda a, i: F.transform(
        F.slice("basket", i + 2, F.size("basket")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    pairs = baskets.select("n", F.inline(pair)).groupBy("product_a", "product_b").agg(F.sum("n").alias("n_both"))
    every = baskets.agg(F.sum("n")).scalar()
    return (pairs.join(single.toDF("product_a", "n_a"), "product_a").join(single.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "n_both", "n_a", "n_b",
                    (F.col("n_both").cast("double") * every / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


PRODUCT_PAIRS_SQL = f"""WITH {current_payments_cte("product_ids")},
b AS (SELECT DISTINCT id, product FROM (
  SELECT id, TRY_CAST(trim(unnest(string_split(product_ids, ',')), ' ') AS BIGINT) AS product FROM current_payments)
  WHERE product IN (SELECT id FROM products)),
s AS (SELECT product, count(*) AS n FROM b GROUP BY product),
p AS (SELECT a.product AS product_a, c.product AS product_b, count(*) AS n_both
      FROM b a JOIN b c ON a.id = c.id AND a.product < c.product GROUP BY ALL)
SELECT product_a, product_b, n_both, x.n AS n_a, y.n AS n_b,
       CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT id) FROM b) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN s x ON x.product = product_a JOIN s y ON y.product = product_b"""


def impossible_travel(current: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Consecutive payments of one card too far apart for the time between them."""
    located = current.filter(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull()
                             & F.col("lat").between(-90, 90) & F.col("longitude").between(-180, 180))
    before = F.lag(F.struct("id", "timestamp", "lat", "longitude")).over(
        Window.partitionBy("card_id").orderBy("timestamp", "id"))
    pairs = located.withColumn("before", before).filter(F.col("before").isNotNull())
    north, east = F.radians(F.col("lat") - F.col("before.lat")), F.radians(F.col("longitude") - F.col("before.longitude"))
    chord = (F.pow(F.sin(north / 2), 2)
             + F.cos(F.radians("lat")) * F.cos(F.radians("before.lat")) * F.pow(F.sin(east / 2), 2))
    micros = F.timestamp_diff("MICROSECOND", F.col("before.timestamp"), F.col("timestamp"))
    return (pairs.select("id", F.col("before.id").alias("previous_id"), "card_id",
                         (2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).alias("km"),
                         (micros / F.lit(3.6e9)).alias("hours"))
            .filter(F.col("km") > max_kmh * F.col("hours")))


IMPOSSIBLE_TRAVEL_SQL = f"""WITH {current_payments_cte("card_id", "timestamp", "lat", "longitude")},
p AS (SELECT id, card_id, timestamp, lat, longitude, lag(id) OVER w AS previous_id, lag(timestamp) OVER w AS t0,
             lag(lat) OVER w AS lat0, lag(longitude) OVER w AS lon0
      FROM current_payments WHERE card_id IS NOT NULL AND timestamp IS NOT NULL
        AND lat BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      WINDOW w AS (PARTITION BY card_id ORDER BY timestamp, id)),
d AS (SELECT id, previous_id, card_id, 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin(radians(lat - lat0) / 2), 2)
             + cos(radians(lat)) * cos(radians(lat0)) * pow(sin(radians(longitude - lon0) / 2), 2)))) AS km,
             date_diff('microsecond', t0, timestamp) / 3.6e9 AS hours FROM p WHERE previous_id IS NOT NULL)
SELECT * FROM d WHERE km > {MAX_KMH} * hours"""
