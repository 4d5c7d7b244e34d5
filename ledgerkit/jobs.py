"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of ``<table>.parquet`` files. Each job reads only
the tables and columns it needs and returns a lazy DataFrame; nothing is
collected. Jobs that also write tables (ingestion, upserts, exports) write
under the session's shared folder (see ``ledgerkit.session.shared_dir``) and
return the written result read back.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.operators.mutate import write_new_table
from ledgerkit.plans import payments as pay
from ledgerkit.plans import sales, star
from ledgerkit.plans import classifier, customers, forecast, history, landing, league, routes, scoring
from ledgerkit.plans import workforce as wf
from ledgerkit.session import output_dir
from ledgerkit.sources import files, schemas
from ledgerkit.sources.keyed_tables import KeyedTable
from ledgerkit.sources.tables import PAYMENT_COLUMNS, Tables

log = logging.getLogger(__name__)

# --------------------------------------------------------------------------
# Payments reporting


def decline_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.decline_reason_counts(Tables(spark, data_dir).current_payments("declined", "decline_reason"))


def cardholder_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.cardholder_region_counts(Tables(spark, data_dir).cardholders())


def country_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.country_decline_rates(t.current_payments("business_id", "declined"), t.merchants())


def selling_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.selling_countries(t.current_payments("business_id"), t.merchants())


def best_average_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.best_average_seller(t.current_payments("business_id", "amount"), t.merchants())


def transactions_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.transactions_by_country(t.current_payments("business_id"), t.merchants())


def above_average_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.above_average_sellers(t.current_payments("business_id", "amount"), t.merchants())


def inactive_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.inactive_sellers(t.payments(), t.merchants())


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.heavy_users(t.current_payments("user_id"), t.cardholders())


def average_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.average_by_account(t.payments(), t.merchants(), t.cards())


def top_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.top_sales_days(Tables(spark, data_dir).current_payments("timestamp", "amount"))


def sales_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.sales_in_band(t.payments(), t.merchants())


def seller_volume_class(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.seller_volume_class(t.current_payments("business_id"), t.merchants())


def marketing_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.marketing_view(t.current_payments("business_id", "amount"), t.merchants())


def merchant_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.merchant_category_revenue(
        t.current_payments("business_id", "timestamp", "amount"), t.merchants())


def region_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.region_monthly_revenue(
        t.current_payments("user_id", "timestamp", "amount"), t.cardholders())


def card_type_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.card_type_activity(
        t.current_payments("card_id", "channel", "amount", "declined"), t.cards())


def expired_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pay.expired_card_usage(t.current_payments("card_id", "timestamp", "declined"), t.cards())


def payment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.payment_sample(Tables(spark, data_dir).payments())


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.amount_histogram(Tables(spark, data_dir).current_payments("amount"))


def new_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.new_users_by_month(Tables(spark, data_dir).current_payments("user_id", "timestamp"))


# --------------------------------------------------------------------------
# Sales analytics


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_activity(Tables(spark, data_dir).current_payments("timestamp"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_customers(Tables(spark, data_dir).current_payments("user_id", "amount"))


def hourly_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.hourly_amount_profile(
        Tables(spark, data_dir).current_payments("timestamp", "amount", "declined"))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_activity(Tables(spark, data_dir).current_payments("timestamp"))


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.country_concentration(t.current_payments("business_id", "amount"), t.merchants())


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seasonality(Tables(spark, data_dir).current_payments("timestamp", "amount"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.top_products(sales.product_bridge(t.current_payments("product_ids")), t.products())


def product_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    bridge = sales.product_bridge(t.current_payments("product_ids", "timestamp"), ["timestamp"])
    return sales.product_variability(bridge, t.products())


def product_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    current = t.current_payments("user_id", "timestamp", "amount", "product_ids")
    return sales.product_acquisition(current, t.products())


def product_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_typology(product_acquisition(spark, data_dir))


def amount_density_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.amount_density_profile(Tables(spark, data_dir).current_payments("amount", "declined"))


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.approx_buyers_per_product(t.current_payments("user_id", "product_ids"), t.products())


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_hourly_quantiles(Tables(spark, data_dir).current_payments("timestamp", "amount"))


def approx_merchant_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_merchant_distinct_cards(
        Tables(spark, data_dir).current_payments("business_id", "card_id"))


# --------------------------------------------------------------------------
# Star schema load and maintenance


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_payment_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the star schema; returns the loaded fact table.

    Also written: every delivery with its load status (the skipped rows are
    the repeated-key report), the dimension tables, and the orphan report.
    """
    t = Tables(spark, data_dir)
    load = star.load_star(t.payments(), t.cardholders(), t.cards(), t.merchants())
    root = output_dir(spark, "payment_star")
    paths = star.write_star(load, root)
    fact = spark.read.parquet(paths["payments"]).filter(F.col("load_status") == "loaded") \
                .drop("load_status")
    orphans = star.payment_orphan_audit(fact, t.cards(), t.merchants(), t.cardholders(), t.products())
    orphans.write.mode("errorifexists").parquet(f"{root}/orphan_report")
    return fact.select(*PAYMENT_COLUMNS)


def load_star_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from the delimited files in ``folder``; returns the loaded payments.

    ``payments.csv`` is separated by semicolons; ``cards.csv``, ``merchants.csv``
    and ``cardholders/<region file>.csv`` by commas. Fields are typed by position.
    Also written: the dimension tables, payments skipped as repeated keys, and
    ``rejected``, the lines with a field that cannot be read, with file and reason.
    """
    root, read, rejected = output_dir(spark, "star_from_files"), {}, []
    for name, sep in (("payments", ";"), ("cards", ","), ("merchants", ","), ("cardholders", ",")):
        schema = T.StructType.fromDDL(schemas.STAR_TABLES[name])
        if name == "cardholders":
            schema = T.StructType([f for f in schema.fields if f.name != "source_file"])
            lines = files.load_csv_tagged(
                spark, f"{folder}/cardholders/*", T.StructType([*schema.fields, T.StructField(files.CORRUPT, T.StringType())]),
                pay.REGION_FILES, "region", multi_line=True).withColumn("_file", F.col("source_file"))
        else:
            lines = files.load_csv_typed(spark, f"{folder}/{name}.csv", schema, sep, multi_line=True).withColumn(
                "_file", files.file_name())
        staged = _write_and_read(lines, f"{root}/staged/{name}")
        bad = F.col(files.CORRUPT).isNotNull()
        read[name] = staged.filter(~bad).drop(files.CORRUPT, "_file")
        rejected.append(staged.filter(bad).select(
            F.lit(name).alias("table"), F.col("_file").alias("file"), files.unreadable_fields(schema, sep).alias("unreadable"),
            F.col(files.CORRUPT).alias("line")))
    reduce(DataFrame.unionByName, rejected).write.mode("errorifexists").parquet(f"{root}/rejected")
    paths = star.write_star(star.load_star(**read), root)
    return spark.read.parquet(paths["payments"]).filter(F.col("load_status") == "loaded").select(*PAYMENT_COLUMNS)


def payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries before a cut-off as the current fact table, then merge the later ones into it."""
    table, deliveries = payment_table(spark, output_dir(spark, "payments_current")), Tables(spark, data_dir).payments()
    late = F.col("loaded_at") >= F.lit(star.APPEND_CUTOFF).cast("timestamp_ntz")
    upsert_payments(table, deliveries.filter(~late))
    return upsert_payments(table, deliveries.filter(late))


def payment_table(spark: SparkSession, path: str) -> KeyedTable:
    """The payments fact table at ``path``, in as many partitions of the id as a shuffle has."""
    return KeyedTable(spark, path, "id", schemas.PAYMENTS, int(spark.conf.get("spark.sql.shuffle.partitions")))


def upsert_payments(table: KeyedTable, deliveries: DataFrame) -> DataFrame:
    """Merge ``deliveries`` by id into a table of current payments and return the table.

    Only partitions that hold one of the ids are read and written. Applying
    the same deliveries again, or the deliveries in ``loaded_at`` order in
    several batches, gives the same table."""
    table.merge_by_part(deliveries, star.merge_latest_by_part)
    return table.read()


def payment_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return star.payment_key_audit(t.payments(), t.cardholders(), t.cards(), t.merchants(), t.products())


def payment_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    current = t.current_payments("card_id", "business_id", "user_id", "product_ids")
    return star.payment_orphan_audit(current, t.cards(), t.merchants(), t.cardholders(), t.products())


def card_expiry_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards without the card number and with the parsed expiry, written as a table."""
    cards = pay.card_expiry_dates(Tables(spark, data_dir).cards())
    return _write_and_read(cards, output_dir(spark, "cards_with_expiry"))


def card_iban_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = star.card_iban_correction(Tables(spark, data_dir).cards())
    return _write_and_read(cards, output_dir(spark, "cards_corrected"))


def payment_delete_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = star.payment_delete_ids(Tables(spark, data_dir).payments())
    return _write_and_read(kept, output_dir(spark, "payments_after_delete"))


def payment_product_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment-product bridge, written as a table."""
    bridge = sales.product_bridge(Tables(spark, data_dir).current_payments("product_ids"))
    return _write_and_read(bridge, output_dir(spark, "payment_product_bridge"))


# --------------------------------------------------------------------------
# Employee survey


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).staff_survey()


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.survey_dedup(_survey(spark, data_dir))


def survey_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.survey_profile(_survey(spark, data_dir))


def survey_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.survey_null_profile(_survey(spark, data_dir))


def survey_row_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.survey_row_completeness(_survey(spark, data_dir))


def survey_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.survey_distributions(_survey(spark, data_dir))


def survey_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.survey_duplicate_ids(_survey(spark, data_dir))


def survey_consistency_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.survey_consistency_flags(_survey(spark, data_dir))


def city_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.city_match_audit(_employees(spark, data_dir), Tables(spark, data_dir).city_context())


def children_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.children_crosstab(_survey(spark, data_dir))


def job_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.job_title_counts(_survey(spark, data_dir))


def survey_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _employees(spark, data_dir)


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.parse_salaries(_survey(spark, data_dir))


def repair_survey_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.repair_survey_text(_survey(spark, data_dir))


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned employee table, written and read back."""
    t = Tables(spark, data_dir)
    clean = wf.clean_employees(t.staff_survey(), t.city_context())
    return _write_and_read(clean, output_dir(spark, "clean_employees"))


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.salary_summary(_employees(spark, data_dir))


def salary_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.salary_matrix(_employees(spark, data_dir))


def salary_policy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy as (section, band, rate). A missing, repeated or unreadable
    policy file gives no rows; the problem is logged and written as a report."""
    lines = Tables(spark, data_dir).landing_lines()
    errors = wf.policy_errors(lines)
    problems = [r.error for r in errors.collect()]   # at most one row
    if problems:
        log.error("salary policy: %s", "; ".join(problems))
        errors.write.mode("errorifexists").json(f"{output_dir(spark, 'salary_policy')}/errors")
    return wf.salary_policy_rates(lines)


def salary_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rates = wf.salary_policy_rates(t.landing_lines())
    return wf.salary_increment(_employees(spark, data_dir), t.city_context(), rates)


def long_form_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.long_form_stats(_employees(spark, data_dir))


def derived_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.derived_indices(_employees(spark, data_dir), Tables(spark, data_dir).city_context())


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary per professional group; detail and summary CSV folders are written."""
    employees = _employees(spark, data_dir)
    root = output_dir(spark, "group_report")
    summary = _write_and_read(wf.group_summary(employees), f"{root}/table")
    wf.write_group_report(employees, summary, root)
    return summary


def impute_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.impute_city_temperature(_employees(spark, data_dir))


def impute_salary_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.impute_salary_median(_employees(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return wf.approx_salary_quantiles(_employees(spark, data_dir))


# --------------------------------------------------------------------------
# Scoring, ranking, routes and the landing zone


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rank_candidates(Tables(spark, data_dir).applicants())


def cart_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.cart_risk(Tables(spark, data_dir).cart_clients())


def triage_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.triage_patients(Tables(spark, data_dir).landing_lines())


def price_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.price_policies(Tables(spark, data_dir).policy_requests())


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return league.league_table(Tables(spark, data_dir).landing_lines())


def greedy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.greedy_routes(Tables(spark, data_dir).city_distances())


def access_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.access_code_audit(Tables(spark, data_dir).landing_lines())


def api_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.api_fetch_audit(Tables(spark, data_dir).landing_lines())


def api_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the recorded fetches, exported as CSV (with a failed-fetch
    report beside them) and returned as they are."""
    lines = Tables(spark, data_dir).landing_lines()
    root = output_dir(spark, "api_export")
    records = _write_and_read(landing.api_records(lines), f"{root}/table")
    landing.export_records(records, landing.failed_fetches(lines), root)
    return records


# --------------------------------------------------------------------------
# Decline model


def decline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decline probabilities of payments from 2023 on, from a model trained on
    earlier payments; the model and the ROC AUC report are written."""
    t = Tables(spark, data_dir)
    root = output_dir(spark, "decline_model")
    scores, auc = classifier.decline_classifier(
        t.current_payments(*classifier.PAYMENT_COLUMNS), t.merchants(), t.cards(), f"{root}/model")
    spark.createDataFrame([(float(auc),)], "area_under_roc double").write.mode("errorifexists").json(f"{root}/report")
    return _write_and_read(scores, f"{root}/scores")


def payments_guarded_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries landed from the cut-off on, applied to the table loaded before
    it with key and reference checks; the inserted rows are appended to the
    fact table, whose files stay, and every delivery's status is returned."""
    t = Tables(spark, data_dir)
    root, deliveries = output_dir(spark, "guarded_append"), t.payments()
    early = F.col("loaded_at") < F.lit(star.APPEND_CUTOFF).cast("timestamp_ntz")
    table = payment_table(spark, f"{root}/payments")
    table.append(star.first_deliveries(deliveries.filter(early)))
    batch = deliveries.filter(~early)
    written = _write_and_read(star.guarded_append(table.read(keys=batch), batch, t.cards(), t.merchants(), t.cardholders()),
                              f"{root}/status")
    table.append(star.first_deliveries(batch).join(
        written.filter(F.col("status") == "inserted").select("id"), "id", "left_semi"))
    return written


def user_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.user_recency(Tables(spark, data_dir).current_payments("user_id", "timestamp", "amount"))


def hour_band_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.hour_band_activity(Tables(spark, data_dir).current_payments("timestamp", "amount"))


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version history of every payment, written as a table."""
    return write_new_table(history.payment_history(Tables(spark, data_dir).payments().select(*PAYMENT_COLUMNS)),
                           output_dir(spark, "payment_history"))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revenue_restatement(Tables(spark, data_dir).payments())


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.user_rfm_scores(t.current_payments("user_id", "timestamp", "amount"), t.cardholders())


def merchant_monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.merchant_monthly_cohorts(t.current_payments("user_id", "business_id", "timestamp"), t.merchants())


def merchant_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.merchant_name_search(t.current_payments("business_id", "amount"), t.merchants())


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers.product_pairs(t.current_payments("product_ids"), t.products())


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units that each product should sell in the last quarter of 2024, from the payments before it."""
    t = Tables(spark, data_dir)
    sold = sales.product_bridge(t.current_payments("product_ids", "timestamp"), ["timestamp"])
    return forecast.product_demand_forecast(sold, t.products())


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.impossible_travel(
        Tables(spark, data_dir).current_payments("card_id", "timestamp", "lat", "longitude"))


def salary_band_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wf.salary_band_ratios(_employees(spark, data_dir), t.city_context(), wf.salary_policy_rates(t.landing_lines()))
