"""Sales analytics over current payments: calendar activity, customer and
country concentration, seasonality, product revenue and acquisition, and
amount distributions.

The product queries work on a bridge of (payment, product) rows produced by
one ``posexplode`` that carries every payment column the analysis needs, so
no payment-to-bridge join is required. Quantiles and densities use the
frequency-table operators of ``ledgerkit.operators.stats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import month_start
from ledgerkit.functions.money import mean_half_up, parse_price, ratio_half_up
from ledgerkit.functions.tokens import split_list
from ledgerkit.operators import stats
from ledgerkit.operators.relational import rank_rows, top_k
from ledgerkit.plans.payments import MONEY_SUM, current_payments_cte

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def monthly_activity(current: DataFrame) -> DataFrame:
    """Payments per calendar month, in time order; empty months are absent."""
    return (current.filter(F.col("timestamp").isNotNull())
            .groupBy(month_start("timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_payments"))
            .orderBy("month"))


MONTHLY_ACTIVITY_SQL = f"""WITH {current_payments_cte("timestamp")}
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS n_payments
FROM current_payments WHERE timestamp IS NOT NULL GROUP BY month ORDER BY month"""


def top_customers(current: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` users with the highest total amount, ties to the smaller id."""
    totals = (current.filter(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount")))
    return top_k(totals, [F.desc("total_amount"), F.asc("user_id")], k)


TOP_CUSTOMERS_SQL = f"""WITH {current_payments_cte("user_id", "amount")}
SELECT user_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(row_number() OVER (ORDER BY coalesce(sum(amount), 0) DESC, user_id) AS INTEGER) AS rank
FROM current_payments WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY rank LIMIT 15"""


def hourly_amount_profile(current: DataFrame) -> DataFrame:
    """Box-plot statistics of amounts by hour of day and declined flag."""
    rows = (current.filter(F.col("amount").isNotNull() & F.col("declined").isNotNull()
                           & F.col("timestamp").isNotNull())
            .select(F.hour("timestamp").alias("hour"), "declined", "amount"))
    # hour x declined has at most 48 groups, so the fences may be broadcast.
    return stats.box_stats(rows, ["hour", "declined"], "amount", bounded_groups=True)


def weekday_activity(current: DataFrame) -> DataFrame:
    """Payments per day of the week, Monday first."""
    return (current.filter(F.col("timestamp").isNotNull())
            .groupBy((F.weekday("timestamp") + 1).alias("weekday_no"))
            .agg(F.count(F.lit(1)).alias("n_payments"))
            .select(F.col("weekday_no").cast("int"),
                    F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday_no"))
                    .alias("weekday"), "n_payments")
            .orderBy("weekday_no"))


WEEKDAY_ACTIVITY_SQL = f"""WITH {current_payments_cte("timestamp")}
SELECT CAST(isodow(timestamp) AS INTEGER) AS weekday_no, dayname(timestamp) AS weekday, count(*) AS n_payments
FROM current_payments WHERE timestamp IS NOT NULL GROUP BY ALL ORDER BY weekday_no"""


def country_concentration(current: DataFrame, merchants: DataFrame) -> DataFrame:
    """Revenue per seller country, ranked, with cumulative percent of the total.

    The running sum is exact (decimal) and rounded only after accumulating.
    The ranking window has no partition; it runs over the per-country table.
    """
    per_merchant = current.groupBy("business_id").agg(F.sum("amount").alias("s"))
    per_country = (per_merchant
                   .join(merchants.select(F.col("company_id").alias("business_id"), "country"),
                         "business_id")
                   .filter(F.col("country").isNotNull())
                   .groupBy("country").agg(F.sum("s").cast(MONEY_SUM).alias("revenue")))
    ranked = rank_rows(per_country, [F.desc_nulls_last("revenue"), F.asc("country")])
    running = F.sum("revenue").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("revenue").over(Window.partitionBy())
    return ranked.select("country", "revenue", "rank",
                         ratio_half_up((running * 10_000).cast("decimal(34,0)"), (total * 100).cast("decimal(30,0)")).cast("double").alias("cum_pct"))


COUNTRY_CONCENTRATION_SQL = f"""WITH {current_payments_cte("business_id", "amount")},
c AS (SELECT m.country, CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
      FROM current_payments p JOIN merchants m ON p.business_id = m.company_id
      WHERE m.country IS NOT NULL GROUP BY m.country),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, country) AS INTEGER) AS rank FROM c)
SELECT country, revenue, rank,
       CAST(round(100 * sum(revenue) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  / sum(revenue) OVER (), 2) AS DOUBLE) AS cum_pct
FROM r"""


def seasonality(current: DataFrame) -> DataFrame:
    """Revenue by year (rows) and calendar month (columns ``m01``..``m12``).

    A cell is NULL when the year-month has no payment and 0.00 when its
    payments all have NULL amounts. The month values are given to ``pivot``
    so no extra job is needed to discover them.
    """
    months = list(range(1, 13))
    rows = current.filter(F.col("timestamp").isNotNull()).select(
        F.year("timestamp").cast("int").alias("year"),
        F.month("timestamp").alias("month_no"), "amount")
    grid = (rows.groupBy("year").pivot("month_no", months)
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM)))
    return grid.select("year", *[F.col(str(m)).cast(MONEY_SUM).alias(f"m{m:02d}") for m in months])


SEASONALITY_SQL = f"""WITH {current_payments_cte("timestamp", "amount")},
c AS (SELECT CAST(year(timestamp) AS INTEGER) AS year, month(timestamp) AS m,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS s
      FROM current_payments WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT year, {", ".join(f"max(s) FILTER (WHERE m = {m}) AS m{m:02d}" for m in range(1, 13))}
FROM c GROUP BY year"""


# --------------------------------------------------------------------------
# Products


def product_bridge(current: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per payment id and listed product: ``id, position, product_id``
    plus the ``carry`` columns of the payment.

    Pieces are split on commas and trimmed; a piece that is not an integer
    gives a NULL ``product_id``. NULL lists give no rows.
    """
    return (current.filter(F.col("product_ids").isNotNull())
            .select("id", *carry, F.posexplode(split_list("product_ids")).alias("_pos", "_piece"))
            .select("id", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_piece").try_cast("bigint").alias("product_id"), *carry))


PAYMENT_PRODUCT_BRIDGE_SQL = f"""WITH {current_payments_cte("product_ids")}
SELECT id, CAST(generate_subscripts(string_split(product_ids, ','), 1) AS INTEGER) AS position,
       TRY_CAST(trim(unnest(string_split(product_ids, ',')), ' ') AS BIGINT) AS product_id
FROM current_payments WHERE product_ids IS NOT NULL"""


def _priced_products(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), "product_name",
                           parse_price("price").alias("list_price"))


def top_products(bridge: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` products with the highest revenue at list price per occurrence.

    Occurrences are counted per product first, so the join to the product
    table carries one row per product instead of one per bridge row.
    """
    counts = (bridge.filter(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    revenue = (counts.join(_priced_products(products), "product_id")
               .select("product_id", "product_name",
                       (F.col("list_price") * F.col("n")).cast(MONEY_SUM).alias("revenue")))
    return top_k(revenue, [F.desc_nulls_last("revenue"), F.asc("product_id")], k)


TOP_PRODUCTS_SQL = f"""WITH {current_payments_cte("product_ids")},
b AS (SELECT TRY_CAST(trim(unnest(string_split(product_ids, ',')), ' ') AS BIGINT) AS product_id
      FROM current_payments WHERE product_ids IS NOT NULL),
r AS (SELECT p.id AS product_id, p.product_name,
             CAST(sum(TRY_CAST(trim(replace(replace(p.price, '$', ''), ',', ''), ' ') AS DECIMAL(18,2)))
                  AS DECIMAL(28,2)) AS revenue
      FROM b JOIN products p ON b.product_id = p.id GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
FROM r ORDER BY rank LIMIT 15"""


def product_variability(bridge: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Spread of monthly list-price revenue for the top ``k`` products.

    ``bridge`` must carry the payment ``timestamp``.
    """
    top = top_products(bridge, products, k).select("product_id")
    monthly = (bridge.join(top, "product_id", "left_semi")
               .filter(F.col("timestamp").isNotNull())
               .groupBy("product_id", month_start("timestamp").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"))
               .join(_priced_products(products).select("product_id", "list_price"), "product_id")
               .select("product_id", (F.col("list_price") * F.col("n")).cast("double").alias("rev")))
    spread = monthly.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_months"), F.min("rev").alias("min"), F.max("rev").alias("max"))
    qs = stats.exact_quantiles(monthly, ["product_id"], "rev", stats.QUARTILES).drop("n")
    return spread.join(qs, "product_id", "left").select(
        "product_id", "n_months", "min", "q1", "median", "q3", "max")


def _first_payment_ids(current: DataFrame) -> DataFrame:
    """Id of every user's first payment: earliest timestamp (NULL last), then smallest id.

    A ``min`` over a struct is an aggregate with partial (map-side) merging,
    so a user with a huge share of payments still costs one row per task.
    """
    first = F.min(F.struct(F.col("timestamp").isNull().alias("k0"),
                           F.col("timestamp").alias("k1"), F.col("id").alias("k2")))
    return (current.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(first.alias("_f"))
            .select(F.col("_f.k2").alias("id"), F.lit(True).alias("is_first")))


def product_acquisition(current: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: revenue from payments listing it (full basket amount per
    bridge row), sample std of monthly revenue, distinct buyers, users whose
    first payment listed it, and those as percent of buyers.

    ``current`` needs ``id, user_id, timestamp, amount, product_ids``.
    """
    bridge = (product_bridge(current, ["user_id", "timestamp", "amount"])
              .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    flagged = bridge.join(_first_payment_ids(current), "id", "left")
    # One row per product and buyer first: two distinct counts at once would copy every row.
    per_buyer = flagged.groupBy("product_id", "user_id").agg(
        F.sum("amount").alias("amount"), F.coalesce(F.bool_or("is_first"), F.lit(False)).alias("is_first"))
    totals = per_buyer.groupBy("product_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
        F.count("user_id").alias("buyers"),
        F.count_if(F.col("is_first") & F.col("user_id").isNotNull()).alias("new_users"))
    monthly = (bridge.filter(F.col("timestamp").isNotNull())
               .groupBy("product_id", month_start("timestamp").alias("month"))
               .agg(F.sum("amount").alias("s"))
               .groupBy("product_id")
               .agg(F.stddev_samp(F.col("s").cast("double")).alias("variability")))
    pct = F.round(F.try_divide(F.lit(100) * F.col("new_users"), F.col("buyers")).cast("decimal(38,10)"), 2)
    return (totals.join(monthly, "product_id", "left")
            .select("product_id", "revenue", "variability", "buyers", "new_users",
                    pct.cast("double").alias("pct_new")))


PRODUCT_ACQUISITION_SQL = f"""WITH {current_payments_cte("user_id", "timestamp", "amount", "product_ids")},
firsts AS (SELECT id FROM (SELECT id, row_number() OVER (PARTITION BY user_id ORDER BY timestamp NULLS LAST, id) AS rn
                           FROM current_payments WHERE user_id IS NOT NULL) WHERE rn = 1),
b AS (SELECT id, user_id, timestamp, amount,
             TRY_CAST(trim(unnest(string_split(product_ids, ',')), ' ') AS BIGINT) AS product_id
      FROM current_payments WHERE product_ids IS NOT NULL),
bk AS (SELECT b.*, b.id IN (SELECT id FROM firsts) AS is_first FROM b WHERE product_id IN (SELECT id FROM products)),
t AS (SELECT product_id, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT user_id) AS buyers,
             count(DISTINCT user_id) FILTER (WHERE is_first) AS new_users FROM bk GROUP BY product_id),
m AS (SELECT product_id, stddev_samp(s) AS variability FROM (
        SELECT product_id, date_trunc('month', timestamp) AS mo, CAST(sum(amount) AS DOUBLE) AS s
        FROM bk WHERE timestamp IS NOT NULL GROUP BY ALL) GROUP BY product_id)
SELECT t.product_id, revenue, variability, buyers, new_users,
       CAST(round(CAST(100 * new_users AS DECIMAL(38,10)) / nullif(buyers, 0), 2) AS DOUBLE) AS pct_new
FROM t LEFT JOIN m USING (product_id)"""


def product_typology(acquisition: DataFrame) -> DataFrame:
    """Quadrant label per product against the mean revenue and mean new users
    (each rounded to 2 places); high means strictly above."""
    rev_mean = acquisition.agg(mean_half_up(F.sum("revenue"), F.count("revenue"))).scalar()
    new_mean = acquisition.agg(F.round(F.avg(F.coalesce("new_users", F.lit(0))), 2)).scalar()
    hi_rev = F.coalesce(F.col("revenue") > rev_mean, F.lit(False))
    hi_new = F.coalesce(F.col("new_users"), F.lit(0)) > new_mean
    label = (F.when(hi_rev & hi_new, "Captador").when(hi_rev, "Recurrent")
             .when(hi_new, "Emergent").otherwise("Estancat"))
    return acquisition.select("product_id", "revenue", "new_users", label.alias("typology"))


PRODUCT_TYPOLOGY_SQL = f"""WITH a AS ({PRODUCT_ACQUISITION_SQL}),
th AS (SELECT round(avg(revenue), 2) AS r, round(avg(coalesce(new_users, 0)), 2) AS u FROM a)
SELECT product_id, revenue, new_users,
       CASE WHEN coalesce(revenue > r, false) AND new_users > u THEN 'Captador'
            WHEN coalesce(revenue > r, false) THEN 'Recurrent'
            WHEN new_users > u THEN 'Emergent' ELSE 'Estancat' END AS typology
FROM a, th"""


def amount_density_profile(current: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian density of amounts on a fixed grid per declined flag, with quartiles."""
    rows = current.filter(F.col("amount").isNotNull() & F.col("declined").isNotNull())
    return stats.kernel_density(rows, ["declined"], "amount", points)


def approx_buyers_per_product(current: DataFrame, products: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per product (HyperLogLog++, relative sd ``rsd``).

    The product set is exact; only the distinct counts are estimated, with
    sketches merged map-side so memory per product stays fixed.
    """
    bridge = (product_bridge(current.filter(F.col("user_id").isNotNull()), ["user_id"])
              .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    return bridge.groupBy("product_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_buyers"))


def approx_hourly_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per hour (GK sketches)."""
    rows = current.filter(F.col("amount").isNotNull() & F.col("timestamp").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(F.col("hour").cast("int"), "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_merchant_distinct_cards(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact payment count and approximate distinct cards per merchant id."""
    return (current.filter(F.col("card_id").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.approx_count_distinct("card_id", rsd).cast("double").alias("approx_cards")))


HOURLY_AMOUNT_PROFILE_SQL = f"""WITH {current_payments_cte("timestamp", "amount", "declined")},
r AS (SELECT CAST(hour(timestamp) AS INTEGER) AS hour, declined, CAST(amount AS DOUBLE) AS v FROM current_payments
      WHERE amount IS NOT NULL AND declined IS NOT NULL AND timestamp IS NOT NULL),
q AS (SELECT hour, declined, count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM r GROUP BY ALL),
w AS (SELECT q.hour, q.declined, min(r.v) FILTER (WHERE r.v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(r.v) FILTER (WHERE r.v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN r USING (hour, declined) GROUP BY ALL),
o AS (SELECT r.hour, r.declined, count(*) FILTER (WHERE r.v < w.whisker_low OR r.v > w.whisker_high) AS n_outliers
      FROM r JOIN w USING (hour, declined) GROUP BY ALL)
SELECT hour, declined, n, mean, q1, median, q3, whisker_low, whisker_high, n_outliers
FROM q JOIN w USING (hour, declined) JOIN o USING (hour, declined)"""

PRODUCT_VARIABILITY_SQL = f"""WITH {current_payments_cte("product_ids", "timestamp")},
b AS (SELECT timestamp, TRY_CAST(trim(unnest(string_split(product_ids, ',')), ' ') AS BIGINT) AS product_id
      FROM current_payments WHERE product_ids IS NOT NULL),
price AS (SELECT id AS product_id, TRY_CAST(trim(replace(replace(price, '$', ''), ',', ''), ' ') AS DECIMAL(18,2)) AS p
          FROM products),
top AS (SELECT product_id FROM (SELECT b.product_id, sum(price.p) AS rev FROM b JOIN price USING (product_id) GROUP BY 1)
        ORDER BY rev DESC NULLS LAST, product_id LIMIT 15),
m AS (SELECT b.product_id, date_trunc('month', b.timestamp) AS mo, CAST(count(*) * max(price.p) AS DOUBLE) AS rev
      FROM b JOIN price USING (product_id)
      WHERE b.product_id IN (SELECT product_id FROM top) AND b.timestamp IS NOT NULL GROUP BY 1, 2)
SELECT product_id, count(*) AS n_months, min(rev) AS min, quantile_cont(rev, 0.25) AS q1,
       quantile_cont(rev, 0.5) AS median, quantile_cont(rev, 0.75) AS q3, max(rev) AS max
FROM m GROUP BY product_id"""

AMOUNT_DENSITY_PROFILE_SQL = f"""WITH {current_payments_cte("amount", "declined")},
r AS (SELECT declined, CAST(amount AS DOUBLE) AS v FROM current_payments WHERE amount IS NOT NULL AND declined IS NOT NULL),
s AS (SELECT declined, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM r GROUP BY declined HAVING count(*) >= 2),
g AS (SELECT declined, n, h, q1, median, q3, p AS point,
             CASE WHEN p = 100 THEN hi ELSE lo + (p - 1) * ((hi - lo) / 99) END AS x
      FROM s, range(1, 101) t(p) WHERE h > 0)
SELECT g.declined, CAST(point AS INTEGER) AS point, x,
       sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (sqrt(2 * pi()) * h * n) AS density, q1, median, q3
FROM g JOIN r USING (declined) GROUP BY g.declined, point, x, h, n, q1, median, q3"""


# --------------------------------------------------------------------------
# User recency and hour bands

LAPSE_DAYS = 180
# Hour bands of the day: label, first hour, first hour of the next band.
HOUR_BANDS = [("00-05", 0, 6), ("06-11", 6, 12), ("12-17", 12, 18), ("18-23", 18, 24)]


def user_recency(current: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Per user: last payment, days from it to the latest payment in the data,
    number and total of payments, and whether the user has lapsed (no payment
    in the last ``lapse_days`` days). Declined payments count as activity."""
    rows = current.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    as_of = rows.agg(F.max("timestamp")).scalar()
    per_user = rows.groupBy("user_id").agg(
        F.max("timestamp").alias("last_payment"), F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"))
    days = F.datediff(F.to_date(as_of), F.to_date("last_payment"))
    return per_user.select("user_id", "last_payment", days.alias("days_since_last"), "n_payments",
                           "total_amount", (days > lapse_days).alias("lapsed"))


USER_RECENCY_SQL = f"""WITH {current_payments_cte("user_id", "timestamp", "amount")},
r AS (SELECT * FROM current_payments WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
a AS (SELECT CAST(max(timestamp) AS DATE) AS as_of FROM r),
u AS (SELECT user_id, max(timestamp) AS last_payment, count(*) AS n_payments,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount FROM r GROUP BY user_id)
SELECT user_id, last_payment, CAST(datediff('day', CAST(last_payment AS DATE), as_of) AS INTEGER) AS days_since_last,
       n_payments, total_amount, datediff('day', CAST(last_payment AS DATE), as_of) > {LAPSE_DAYS} AS lapsed
FROM u, a"""


def hour_band_activity(current: DataFrame) -> DataFrame:
    """Payments and revenue per year and hour band (a year x band table in long
    form, zero-filled for bands without payments in a year that has some)."""
    from ledgerkit.operators.common import bin_fixed

    edges = [lo for _, lo, _ in HOUR_BANDS] + [HOUR_BANDS[-1][2]]
    labels = [label for label, _, _ in HOUR_BANDS]
    rows = current.filter(F.col("timestamp").isNotNull())
    counts = rows.groupBy(F.year("timestamp").cast("int").alias("year"),
                          bin_fixed(F.hour("timestamp"), edges, labels).alias("hour_band")).agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount").cast(MONEY_SUM).alias("revenue"))
    # Every band of every year present: one small row per (year, band).
    grid = (counts.select("year").distinct()
            .select("year", F.explode(F.array(*[F.lit(x) for x in labels])).alias("hour_band")))
    return (grid.join(counts, ["year", "hour_band"], "left")
            .select("year", "hour_band", F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue")))


HOUR_BAND_ACTIVITY_SQL = f"""WITH {current_payments_cte("timestamp", "amount")},
c AS (SELECT CAST(year(timestamp) AS INTEGER) AS year,
             CASE {" ".join(f"WHEN hour(timestamp) >= {lo} AND hour(timestamp) < {hi} THEN '{b}'" for b, lo, hi in HOUR_BANDS)} END
               AS hour_band,
             count(*) AS n_payments, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
      FROM current_payments WHERE timestamp IS NOT NULL GROUP BY ALL),
g AS (SELECT y.year, b.hour_band FROM (SELECT DISTINCT year FROM c) y,
             (VALUES {", ".join(f"('{b}')" for b, _, _ in HOUR_BANDS)}) b(hour_band))
SELECT g.year, g.hour_band, coalesce(c.n_payments, 0) AS n_payments,
       CAST(coalesce(c.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM g LEFT JOIN c USING (year, hour_band)"""
