"""Employee survey: profiling, validation, cleaning, imputation, salary
statistics and the salary-increment policy.

The survey arrives as rows of xlsx workbooks (``workbook``, ``row_index``
identify a row). "Employee rows" are the survey with junk rows removed and
repeated records of one person collapsed (``survey_dedup``); most analyses
start from them. Salaries are free text, parsed by
``ledgerkit.functions.money.parse_salary``.

Group statistics (means, exact medians, terciles) are aggregates joined
back, not windows over whole groups, so a group holding a large share of
the rows is combined map-side; medians and terciles use the frequency-table
quantiles of ``ledgerkit.operators.stats``.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import age_years, date_from_parts
from ledgerkit.functions.encoding import repair_mojibake
from ledgerkit.functions.money import MONEY, parse_salary
from ledgerkit.operators import profile, reshape, stats
from ledgerkit.operators.common import check_consistency
from ledgerkit.operators.relational import global_rank
from ledgerkit.sources.files import write_csv, write_csv_by_group
from ledgerkit.sources.landing import documents
from ledgerkit.sources.tables import SURVEY_DATA_COLUMNS

KEYS = ["workbook", "row_index"]
TEXT_COLUMNS = ["nom", "cognoms", "pais_origen", "ciutat", "carrec"]
JUNK_NAME = "???"
AS_OF = dt.date(2025, 1, 1)
POLICY_FILE = "config/politica_salarial.json"

# Survey gender labels and the canonical code each stands for: D (dona),
# H (home), A and NC kept; anything else is unknown.
GENDER_CODES = {"D": "D", "Dona": "D", "F": "D", "H": "H", "Home": "H", "M": "H", "A": "A", "NC": "NC"}

# Age bands of the salary policy: label, lower bound (inclusive), upper bound (exclusive).
AGE_BANDS = [("18-29", 18, 30), ("30-44", 30, 45), ("45-59", 45, 60), ("60+", 60, 150)]

# Spellings of job titles found in the survey (compared without case or
# accents) and the title each stands for.
JOB_TITLE_ALIASES = {
    "cap d'equip": "Cap d'equip", "cap equip": "Cap d'equip", "team lead": "Cap d'equip",
    "director": "Director", "directora": "Director", "dir.": "Director",
    "comercial": "Comercial", "sales": "Comercial", "com.": "Comercial",
    "administratiu": "Administratiu", "administrativa": "Administratiu",
    "administrative": "Administratiu", "admin.": "Administratiu",
    "tecnic": "Tècnic", "technician": "Tècnic", "tec.": "Tècnic",
}


# --------------------------------------------------------------------------
# Column helpers


def recode_gender(c: str | Column) -> Column:
    """Canonical gender code of a trimmed label, NULL when unknown."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    out = None
    for label, code in GENDER_CODES.items():
        out = (F.when(col == label, F.lit(code)) if out is None
               else out.when(col == label, F.lit(code)))
    return out


def _fold_chars() -> tuple[str, str]:
    """Accented Latin-1 letters and their unaccented base letters."""
    src, dst = [], []
    for code in range(0xC0, 0x100):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _PLAIN = _fold_chars()


def fold_key(c: str | Column) -> Column:
    """Comparison key: lower case, accents removed, spaces collapsed and trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.translate(F.lower(col), _ACCENTED, _PLAIN), r"\s+", " "))


def recode_by_key(c: str | Column, aliases: Mapping[str, str]) -> Column:
    """Replace a value by its alias target when its folded key is listed;
    other values pass through unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    items = []
    for key, target in aliases.items():
        items += [F.lit(key), F.lit(target)]
    return F.coalesce(F.try_element_at(F.create_map(*items), fold_key(col)), col)


def birth_date() -> Column:
    """Birth date from the day, month and year columns; NULL when impossible."""
    return date_from_parts("any_naixement", "mes_naixement", "dia_naixement")


def age_band(age: Column) -> Column:
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) & (age < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


# --------------------------------------------------------------------------
# Raw survey profiling and validation


def survey_profile(survey: DataFrame) -> DataFrame:
    return profile.profile_table(survey)


def survey_null_profile(survey: DataFrame) -> DataFrame:
    return profile.null_profile(survey)


def survey_row_completeness(survey: DataFrame) -> DataFrame:
    return profile.row_null_score(survey, SURVEY_DATA_COLUMNS, KEYS)


def survey_distributions(survey: DataFrame) -> DataFrame:
    return profile.profile_distributions(survey, exclude=KEYS, bins=10, top=10)


def survey_duplicate_ids(survey: DataFrame) -> DataFrame:
    """Rows whose national id occurs more than once, with how the copies differ."""
    rows = survey.filter(F.col("dni").isNotNull())
    counts = rows.groupBy("dni").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    # Whole rows are compared only for the repeated ids.
    repeated = rows.join(counts.select("dni"), "dni", "left_semi")
    per_id = counts.join(repeated.groupBy("dni").agg(
        F.count_distinct(F.struct(*SURVEY_DATA_COLUMNS)).alias("n_versions"),
        F.count_distinct(F.struct("nom", "cognoms")).alias("n_people")), "dni")
    surplus = per_id.agg(F.sum(F.col("n_rows") - 1).cast("bigint")).scalar()
    return (rows.select(*KEYS, "dni").join(per_id, "dni")
            .select(*KEYS, "dni", "n_rows", "n_versions", "n_people",
                    surplus.alias("n_surplus_total")))


CONSISTENCY_RULES = [
    ("children_flags", lambda: F.col("fills").isNotNull() & F.col("no_fills").isNotNull()
     & (F.col("fills") == F.col("no_fills"))),
    ("km_without_car", lambda: (F.col("te_cotxe") == F.lit(False)) & F.col("km_anuals").isNotNull()),
    ("consumption_without_car", lambda: (F.col("te_cotxe") == F.lit(False))
     & F.col("consum_l_100km").isNotNull()),
    ("consumption_without_km", lambda: F.col("consum_l_100km").isNotNull() & F.col("km_anuals").isNull()),
]


def survey_consistency_flags(survey: DataFrame) -> DataFrame:
    """Rows whose children or car fields contradict each other, with the rules broken."""
    flags = check_consistency([(name, rule()) for name, rule in CONSISTENCY_RULES])
    return survey.select(*KEYS, flags.alias("flags")).filter(F.size("flags") > 0)


def children_crosstab(survey: DataFrame) -> DataFrame:
    return reshape.crosstab_counts(survey, "fills", "no_fills", [True, False], [True, False])


def job_title_counts(survey: DataFrame) -> DataFrame:
    """Frequency of each exact job-title spelling, most frequent first."""
    counts = (survey.filter(F.col("carrec").isNotNull())
              .groupBy("carrec").agg(F.count(F.lit(1)).alias("n")))
    return global_rank(counts, [F.desc("n"), F.asc("carrec")]).select(
        "carrec", "n", F.col("rank").cast("int").alias("rank")).orderBy("rank")


# --------------------------------------------------------------------------
# Employee rows and parsed fields


def survey_dedup(survey: DataFrame) -> DataFrame:
    """Employee rows: junk rows removed, one person's repeated records
    collapsed to the latest (greatest workbook, then row_index)."""
    kept = survey.filter(F.col("dni").isNotNull()
                         & F.coalesce(F.col("nom") != JUNK_NAME, F.lit(True)))
    w = Window.partitionBy("dni", "nom", "cognoms").orderBy(F.desc("workbook"), F.desc("row_index"))
    return kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_salary(df: DataFrame) -> DataFrame:
    return df.withColumn("salary", parse_salary("salari_mensual"))


def parse_salaries(survey: DataFrame) -> DataFrame:
    return survey.select(*KEYS, "salari_mensual", parse_salary("salari_mensual").alias("salary"))


def repair_survey_text(survey: DataFrame) -> DataFrame:
    return survey.select(*KEYS, *[repair_mojibake(c).alias(c) for c in TEXT_COLUMNS])


def city_match_audit(employees: DataFrame, city_context: DataFrame) -> DataFrame:
    """Survey cities missing from the context table, and context cities no employee has."""
    used = (employees.filter(F.col("ciutat").isNotNull())
            .groupBy("ciutat").agg(F.count(F.lit(1)).alias("n_rows")))
    known = city_context.select("ciutat")
    unmatched = used.join(known, "ciutat", "left_anti").withColumn("in_context_only", F.lit(False))
    unused = (known.join(used, "ciutat", "left_anti")
              .select("ciutat", F.lit(0).cast("bigint").alias("n_rows"),
                      F.lit(True).alias("in_context_only")))
    return unmatched.unionByName(unused)


# --------------------------------------------------------------------------
# Salary statistics


def _gendered(employees: DataFrame) -> DataFrame:
    return with_salary(employees).withColumn("genere", recode_gender("genere")) \
                                 .filter(F.col("genere").isNotNull())


def salary_summary(employees: DataFrame) -> DataFrame:
    """Mean, median, minimum and maximum salary by gender, highest mean first."""
    rows = _gendered(employees)
    salary = F.col("salary").cast("double")
    base = rows.groupBy("genere").agg(
        F.count(F.lit(1)).alias("n_employees"), F.count("salary").alias("n_salaries"),
        F.try_divide(F.sum("salary").cast("double"), F.count("salary")).alias("avg_salary"),
        F.min(salary).alias("min_salary"), F.max(salary).alias("max_salary"))
    med = stats.exact_median(rows, ["genere"], "salary", "median_salary")
    return (base.join(med, "genere", "left")
            .select("genere", "n_employees", "n_salaries", "avg_salary", "median_salary",
                    "min_salary", "max_salary")
            .orderBy(F.desc_nulls_last("avg_salary"), "genere"))


def salary_matrix(employees: DataFrame) -> DataFrame:
    """Mean salary by gender x country of origin in long form, with 'All' margins."""
    rows = _gendered(employees).filter(F.col("salary").isNotNull())
    return reshape.mean_with_margins(rows, "genere", "pais_origen", F.col("salary").cast("double"),
                                     name="avg_salary")


def approx_salary_quantiles(employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate salary terciles per professional group (GK sketches), exact counts."""
    rows = with_salary(employees).filter(F.col("salary").isNotNull()
                                         & F.col("grup_professional").isNotNull())
    q = F.percentile_approx(F.col("salary").cast("double"), [1 / 3, 2 / 3], accuracy)
    return (rows.groupBy("grup_professional").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("grup_professional", "n", F.col("_q")[0].alias("t1"), F.col("_q")[1].alias("t2")))


def long_form_stats(employees: DataFrame) -> DataFrame:
    """Describe salary, mileage, consumption, temperature and children after melting."""
    variables = ["salary", "km_anuals", "consum_l_100km", "temperatura_ciutat", "nombre_fills"]
    long = reshape.melt(with_salary(employees), KEYS, variables)
    return stats.describe(long, ["variable"], "value")


def derived_indices(employees: DataFrame, city_context: DataFrame) -> DataFrame:
    """Salary per household member, mileage per degree, salary against the city's cost index."""
    # The context table is fixed reference data with one row per city.
    cities = city_context.select("ciutat", "cost_vida_index")
    rows = with_salary(employees).join(cities, "ciutat", "left")
    salary = F.col("salary").cast("double")
    members = (F.coalesce(F.col("nombre_fills"), F.lit(0)) + 1).cast("double")
    return rows.select(*KEYS,
                       F.try_divide(salary, members).alias("salary_per_member"),
                       F.try_divide(F.col("km_anuals"), F.col("temperatura_ciutat")).alias("km_per_degree"),
                       F.try_divide(salary, F.col("cost_vida_index")).alias("salary_to_cost"))


# --------------------------------------------------------------------------
# Imputation


def impute_group_mean(df: DataFrame, keys: list[str], value: str, out: str,
                      when: Column | None = None, digits: int | None = None) -> DataFrame:
    """Fill NULL ``value`` with the mean over rows sharing ``keys`` (NULL keys
    never match), optionally only where ``when`` holds and rounded to
    ``digits``. Adds ``out`` and ``imputed``."""
    rows = df.filter(F.col(value).isNotNull())
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    means = rows.groupBy(*keys).agg(F.avg(value).alias("_mean"))
    if digits is not None:
        means = means.withColumn("_mean", F.round("_mean", digits))
    joined = df.join(means, keys, "left")
    fill = F.col("_mean") if when is None else F.when(when, F.col("_mean"))
    return (joined.withColumn(out, F.coalesce(F.col(value), fill))
                  .withColumn("imputed", F.col(value).isNull() & F.col(out).isNotNull())
                  .drop("_mean"))


def impute_city_temperature(employees: DataFrame) -> DataFrame:
    filled = impute_group_mean(employees, ["ciutat"], "temperatura_ciutat", "temperature")
    return filled.select(*KEYS, "ciutat", "temperature", "imputed")


def impute_group_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Fill NULL ``value`` with the group's exact median rounded to a whole
    number (halves to even); NULL keys and groups without values stay NULL."""
    rows = df.filter(F.col(value).isNotNull())
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    med = stats.exact_median(rows, keys, value, "_median")
    joined = df.join(med, keys, "left")
    fill = F.bround(F.col("_median"), 0)
    return (joined.withColumn(out, F.coalesce(F.col(value).cast(MONEY), fill.cast(MONEY)))
                  .withColumn("imputed", F.col(value).isNull() & F.col(out).isNotNull())
                  .drop("_median"))


def impute_salary_median(employees: DataFrame) -> DataFrame:
    filled = impute_group_median(with_salary(employees), ["grup_professional", "carrec"],
                                 "salary", "salary_filled")
    return filled.select(*KEYS, "salary_filled", "imputed")


# --------------------------------------------------------------------------
# Salary policy


def salary_policy_rates(lines: DataFrame, file_name: str = POLICY_FILE) -> DataFrame:
    """The policy document as ``(section, band, rate)``.

    The file's lines are joined in order and parsed as one JSON object of
    sections mapping bands to numbers. A file landed more than once (repeated
    line numbers) gives no rows; ``policy_errors`` reports why.
    """
    docs = documents(lines.filter(F.col("file_name") == file_name))
    parsed = (docs.filter(F.col("n_lines") == F.col("n_distinct_lines"))
              .select(F.explode(F.from_json("text", "map<string, map<string, double>>"))
                      .alias("section", "bands")))
    return parsed.select("section", F.explode("bands").alias("band", "rate"))


def policy_errors(lines: DataFrame, file_name: str = POLICY_FILE) -> DataFrame:
    """One row describing the problem when the policy file is absent, landed
    more than once, or not a JSON object; no rows when it is usable."""
    docs = documents(lines.filter(F.col("file_name") == file_name))
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    bad = docs.filter((F.col("n_lines") != F.col("n_distinct_lines"))
                      | F.from_json("text", "map<string, map<string, double>>").isNull())
    n_bad = bad.agg(F.count(F.lit(1))).scalar()
    msg = (F.when(n_docs == 0, F.lit(f"{file_name} is absent"))
            .when(n_bad > 0, F.lit(f"{file_name} is repeated or not a JSON object of sections")))
    return lines.sparkSession.range(1).select(msg.alias("error")).filter(F.col("error").isNotNull())


def salary_increment(employees: DataFrame, city_context: DataFrame, rates: DataFrame,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Four policy rates per employee (group, children, age band, cost-of-living
    tercile) and their total; a missing band or rate makes the total NULL.

    The rates are a small configuration table, looked up through one map
    built as a scalar subquery. The cost terciles are exact quantiles over
    employee rows with a known city cost.
    """
    sep = "\u0001"
    lookup = rates.agg(F.map_from_entries(F.collect_list(
        F.struct(F.concat_ws(sep, "section", "band"), "rate")))).scalar()

    def rate(section: str, band: Column) -> Column:
        return F.try_element_at(lookup, F.concat(F.lit(section + sep), band))

    cities = city_context.select("ciutat", F.col("cost_vida_index").alias("cost"))
    rows = employees.join(cities, "ciutat", "left")
    terciles = stats.exact_quantiles(rows.filter(F.col("cost").isNotNull()), [], "cost",
                                     {"t1": 1 / 3, "t2": 2 / 3})
    t1, t2 = terciles.select("t1").scalar(), terciles.select("t2").scalar()
    age = age_years(birth_date(), as_of)
    children = F.when(F.coalesce(F.col("nombre_fills"), F.lit(0)) > 0, F.lit("has_children")) \
                .otherwise(F.lit("no_children"))
    cost_band = (F.when(F.col("cost") <= t1, F.lit("low")).when(F.col("cost") <= t2, F.lit("medium"))
                  .when(F.col("cost").isNotNull(), F.lit("high")))
    out = (rows.withColumn("age", age).withColumn("age_band", age_band(F.col("age")))
               .withColumn("cost_band", cost_band)
               .withColumn("incr_group", rate("base_increment_by_group", F.col("grup_professional")))
               .withColumn("incr_children", rate("children_adjustment", children))
               .withColumn("incr_age", rate("age_adjustment", F.col("age_band")))
               .withColumn("incr_cost", rate("cost_of_living_adjustment", F.col("cost_band"))))
    total = F.col("incr_group") + F.col("incr_children") + F.col("incr_age") + F.col("incr_cost")
    return out.select(*KEYS, "age", "age_band", "cost_band", "incr_group", "incr_children",
                      "incr_age", "incr_cost", total.alias("total"))


def salary_band_ratios(employees: DataFrame, city_context: DataFrame, rates: DataFrame) -> DataFrame:
    """Salary against the group's median and the cost of living, and the salary
    after the policy's increments; ``missing_parts`` names the increments without a rate."""
    parts = ["incr_group", "incr_children", "incr_age", "incr_cost"]
    increments = salary_increment(employees, city_context, rates).select(*KEYS, *parts, "total")
    rows = with_salary(employees).select(*KEYS, "grup_professional", "ciutat", "salary")
    medians = stats.exact_median(rows.filter(F.col("grup_professional").isNotNull()), ["grup_professional"],
                                 "salary", "group_median")
    salary = F.col("salary").cast("double")
    return (rows.join(medians, "grup_professional", "left")
            .join(city_context.select("ciutat", "cost_vida_index"), "ciutat", "left").join(increments, KEYS, "left")
            .select(*KEYS, "grup_professional", "salary", "group_median",
                    F.try_divide(salary, F.col("group_median")).alias("group_ratio"),
                    F.try_divide(salary, F.col("cost_vida_index")).alias("cost_ratio"),
                    (salary * (1 + F.col("total"))).alias("adjusted_salary"),
                    F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in parts))).alias("missing_parts")))


# --------------------------------------------------------------------------
# Group report


def employee_ages(employees: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return employees.withColumn("age", age_years(birth_date(), as_of))


def group_summary(employees: DataFrame) -> DataFrame:
    """Head count, mean salary (2 places) and median age per professional group."""
    rows = employee_ages(with_salary(employees)).filter(F.col("grup_professional").isNotNull())
    base = rows.groupBy("grup_professional").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.round(F.try_divide(F.sum("salary"), F.count("salary")), 2).cast("decimal(18,2)").alias("avg_salary"))
    med = stats.exact_median(rows, ["grup_professional"], "age", "median_age")
    return base.join(med, "grup_professional", "left").select(
        "grup_professional", "n_employees", "avg_salary", "median_age")


def write_group_report(employees: DataFrame, summary: DataFrame, root: str,
                       key: str = "grup_professional") -> dict[str, str]:
    """Per-group detail CSV folders and the summary CSV under ``root``.

    The key stays in the detail files; rows with a NULL key land in Spark's
    default partition folder.
    """
    paths = {"detail": f"{root}/detail", "summary": f"{root}/summary"}
    write_csv_by_group(employees, key, paths["detail"], "group_folder")
    write_csv(summary.coalesce(1), paths["summary"])
    return paths


# --------------------------------------------------------------------------
# Full cleaning


def canonical_cities(df: DataFrame, city_context: DataFrame) -> DataFrame:
    """Replace a city spelled differently from the context table (case,
    accents, repeated spaces) by the context's spelling when exactly one
    context city has the same folded key."""
    keys = (city_context.select("ciutat", fold_key("ciutat").alias("_ck"))
            .groupBy("_ck").agg(F.count(F.lit(1)).alias("_n"), F.min("ciutat").alias("_canon"))
            .filter(F.col("_n") == 1).select("_ck", "_canon"))
    joined = df.withColumn("_ck", fold_key("ciutat")).join(keys, "_ck", "left")
    return joined.withColumn("ciutat", F.coalesce("_canon", "ciutat")).drop("_ck", "_canon")


def clean_employees(survey: DataFrame, city_context: DataFrame,
                    job_titles: Mapping[str, str] = JOB_TITLE_ALIASES) -> DataFrame:
    """The cleaned employee table, in order: repair mis-decoded text, recode
    gender, job titles and city spellings, drop junk and collapse repeated
    records, parse salary, fill mileage of car owners with consumption but no
    mileage (city mean, 2 places), take missing children as 0, fill
    temperature (city mean) and salary (median of group and title, whole
    euros). ``imputed_*`` columns mark filled values."""
    repaired = survey.select(*[repair_mojibake(c).alias(c) if c in TEXT_COLUMNS else F.col(c)
                               for c in survey.columns])
    recoded = (repaired.withColumn("genere", recode_gender("genere"))
               .withColumn("carrec", recode_by_key("carrec", job_titles)))
    recoded = canonical_cities(recoded, city_context)
    rows = with_salary(survey_dedup(recoded))
    # Each gap is filled from other rows of the same column, so all statistics come from the same rows.
    by_city = rows.filter(F.col("ciutat").isNotNull()).groupBy("ciutat").agg(
        F.round(F.avg("km_anuals"), 2).alias("_km"), F.avg("temperatura_ciutat").alias("_t"))
    role = ["grup_professional", "carrec"]
    medians = stats.exact_median(rows.dropna(subset=role), role, "salary", "_s")
    km_gap = F.col("consum_l_100km").isNotNull() & F.coalesce(F.col("te_cotxe"), F.lit(True))
    fills = {"km_anuals": ("imputed_km", F.when(km_gap, F.col("_km"))),
             "temperatura_ciutat": ("imputed_temperature", F.col("_t")),
             "salary": ("imputed_salary", F.bround("_s", 0).cast(MONEY))}
    rows = rows.join(by_city, "ciutat", "left").join(medians, role, "left").withColumns(
        {flag: F.col(c).isNull() & fill.isNotNull() for c, (flag, fill) in fills.items()}).withColumns(
        {c: F.coalesce(F.col(c), fill) for c, (_, fill) in fills.items()}
        | {"nombre_fills": F.coalesce(F.col("nombre_fills"), F.lit(0))})
    return rows.select(*KEYS, "nom", "cognoms", "dni", "pais_origen", "ciutat",
                       birth_date().alias("birth_date"), "genere", "salary", "fills", "no_fills",
                       "nombre_fills", "grup_professional", "carrec", "te_cotxe", "km_anuals",
                       "consum_l_100km", "temperatura_ciutat", "imputed_km", "imputed_temperature",
                       "imputed_salary")


# --------------------------------------------------------------------------
# DuckDB statements of the survey queries, used by the tests.

SURVEY_COLUMNS = KEYS + SURVEY_DATA_COLUMNS

EMPLOYEES_CTE = """employees AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dni, nom, cognoms ORDER BY workbook DESC, row_index DESC) AS _rn
  FROM staff_survey WHERE dni IS NOT NULL AND coalesce(nom <> '???', true)) WHERE _rn = 1)"""


def _sql_salary(c: str = "salari_mensual") -> str:
    t = f"trim({c}, ' ')"
    stripped = f"regexp_replace({t}, 'euros', '', 'gi')"
    for needle in ["€", "â‚¬", " ", ".", ","]:
        stripped = f"replace({stripped}, '{needle}', '')"
    return (f"CASE WHEN lower({t}) = 'n/d' THEN NULL "
            f"WHEN lower({t}) = 'mil vuit-cents' THEN 1800.00 "
            f"WHEN lower({t}) = 'dos mil' THEN 2000.00 WHEN lower({t}) = 'tres mil' THEN 3000.00 "
            f"WHEN regexp_full_match({stripped}, '[0-9]{{1,9}}') THEN CAST({stripped} AS DECIMAL(18,2)) END")


def _sql_gender(c: str = "genere") -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in GENDER_CODES.items())
    return f"CASE trim({c}, ' ') {whens} END"


SQL_AGE = ("CASE WHEN try(make_date(any_naixement, mes_naixement, dia_naixement)) <= DATE '2025-01-01' "
           "THEN CAST(floor(datediff('day', try(make_date(any_naixement, mes_naixement, dia_naixement)), "
           "DATE '2025-01-01') / 365) AS INTEGER) END")

SURVEY_NULL_PROFILE_SQL = f"""SELECT column_name, n_null, 100.0 * n_null / _rows AS pct_null FROM (
  SELECT count(*) AS _rows, {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in SURVEY_COLUMNS)}
  FROM staff_survey) UNPIVOT (n_null FOR column_name IN ({", ".join(SURVEY_COLUMNS)}))"""

SURVEY_ROW_COMPLETENESS_SQL = f"""SELECT workbook, row_index,
  CAST({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in SURVEY_DATA_COLUMNS)} AS INTEGER) AS n_null,
  100.0 * ({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in SURVEY_DATA_COLUMNS)}) / 19 AS pct_null
FROM staff_survey"""

SURVEY_DUPLICATE_IDS_SQL = f"""WITH per AS (
  SELECT dni, count(*) AS n_rows, count(DISTINCT row({", ".join(SURVEY_DATA_COLUMNS)})) AS n_versions,
         count(DISTINCT row(nom, cognoms)) AS n_people
  FROM staff_survey WHERE dni IS NOT NULL GROUP BY dni HAVING count(*) > 1)
SELECT s.workbook, s.row_index, s.dni, n_rows, n_versions, n_people,
       CAST((SELECT sum(n_rows - 1) FROM per) AS BIGINT) AS n_surplus_total
FROM staff_survey s JOIN per USING (dni)"""

SURVEY_CONSISTENCY_FLAGS_SQL = """SELECT * FROM (SELECT workbook, row_index, list_filter([
    CASE WHEN fills IS NOT NULL AND no_fills IS NOT NULL AND fills = no_fills THEN 'children_flags' END,
    CASE WHEN te_cotxe = false AND km_anuals IS NOT NULL THEN 'km_without_car' END,
    CASE WHEN te_cotxe = false AND consum_l_100km IS NOT NULL THEN 'consumption_without_car' END,
    CASE WHEN consum_l_100km IS NOT NULL AND km_anuals IS NULL THEN 'consumption_without_km' END],
  lambda x: x IS NOT NULL) AS flags FROM staff_survey) WHERE len(flags) > 0"""

CITY_MATCH_AUDIT_SQL = f"""WITH {EMPLOYEES_CTE}
SELECT ciutat, count(*) AS n_rows, false AS in_context_only FROM employees
WHERE ciutat IS NOT NULL AND ciutat NOT IN (SELECT ciutat FROM city_context) GROUP BY ciutat
UNION ALL
SELECT ciutat, 0, true FROM city_context
WHERE ciutat NOT IN (SELECT ciutat FROM employees WHERE ciutat IS NOT NULL)"""

CHILDREN_CROSSTAB_SQL = """SELECT f.fills, n.no_fills, count(s.workbook) AS n
FROM (VALUES (true), (false)) f(fills) CROSS JOIN (VALUES (true), (false)) n(no_fills)
LEFT JOIN staff_survey s ON s.fills = f.fills AND s.no_fills = n.no_fills GROUP BY ALL"""

JOB_TITLE_COUNTS_SQL = """SELECT carrec, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, carrec) AS INTEGER) AS rank
FROM staff_survey WHERE carrec IS NOT NULL GROUP BY carrec ORDER BY rank"""

SURVEY_DEDUP_SQL = f"WITH {EMPLOYEES_CTE} SELECT * FROM employees"

PARSE_SALARIES_SQL = f"SELECT workbook, row_index, salari_mensual, {_sql_salary()} AS salary FROM staff_survey"

SALARY_SUMMARY_SQL = f"""WITH {EMPLOYEES_CTE},
g AS (SELECT {_sql_gender()} AS genere, CAST({_sql_salary()} AS DOUBLE) AS salary FROM employees)
SELECT genere, count(*) AS n_employees, count(salary) AS n_salaries,
       CASE WHEN count(salary) > 0 THEN sum(salary) / count(salary) END AS avg_salary,
       median(salary) AS median_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM g WHERE genere IS NOT NULL GROUP BY genere"""

SALARY_MATRIX_SQL = f"""WITH {EMPLOYEES_CTE},
g AS (SELECT {_sql_gender()} AS genere, pais_origen, CAST({_sql_salary()} AS DOUBLE) AS salary FROM employees)
SELECT CASE WHEN grouping(genere) = 1 THEN 'All' ELSE genere END AS genere,
       CASE WHEN grouping(pais_origen) = 1 THEN 'All' ELSE pais_origen END AS pais_origen,
       avg(salary) AS avg_salary
FROM g WHERE genere IS NOT NULL AND pais_origen IS NOT NULL AND salary IS NOT NULL
GROUP BY CUBE (genere, pais_origen)"""

POLICY_RATES_CTE = """rates AS (
  SELECT e.key AS section, b.key AS band, b.value AS rate
  FROM (SELECT CAST(string_agg(line, chr(10) ORDER BY line_no)::JSON AS MAP(VARCHAR, MAP(VARCHAR, DOUBLE))) AS m
        FROM landing_lines WHERE file_name = 'config/politica_salarial.json') d,
       unnest(map_entries(d.m)) AS t(e), unnest(map_entries(e.value)) AS u(b))"""

SALARY_POLICY_RATES_SQL = f"WITH {POLICY_RATES_CTE} SELECT section, band, rate FROM rates"

LONG_FORM_STATS_SQL = f"""WITH {EMPLOYEES_CTE},
w AS (SELECT CAST({_sql_salary()} AS DOUBLE) AS salary, km_anuals, consum_l_100km, temperatura_ciutat,
             CAST(nombre_fills AS DOUBLE) AS nombre_fills FROM employees),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS
      (value FOR variable IN (salary, km_anuals, consum_l_100km, temperatura_ciutat, nombre_fills)))
SELECT variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM l GROUP BY variable"""

DERIVED_INDICES_SQL = f"""WITH {EMPLOYEES_CTE}
SELECT e.workbook, e.row_index,
  CASE WHEN coalesce(nombre_fills, 0) + 1 <> 0 THEN CAST({_sql_salary()} AS DOUBLE) / (coalesce(nombre_fills, 0) + 1) END
    AS salary_per_member,
  CASE WHEN temperatura_ciutat <> 0 THEN km_anuals / temperatura_ciutat END AS km_per_degree,
  CASE WHEN c.cost_vida_index <> 0 THEN CAST({_sql_salary()} AS DOUBLE) / c.cost_vida_index END AS salary_to_cost
FROM employees e LEFT JOIN city_context c USING (ciutat)"""

GROUP_SUMMARY_SQL = f"""WITH {EMPLOYEES_CTE},
g AS (SELECT grup_professional, {_sql_salary()} AS salary, {SQL_AGE} AS age FROM employees)
SELECT grup_professional, count(*) AS n_employees,
  CASE WHEN count(salary) > 0 THEN CAST(CAST(sign(sum(salary) * 100) * ((2 * abs(CAST(sum(salary) * 100 AS HUGEINT))
    + count(salary)) // (2 * count(salary))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_salary,
  median(CAST(age AS DOUBLE)) AS median_age
FROM g WHERE grup_professional IS NOT NULL GROUP BY grup_professional"""

IMPUTE_CITY_TEMPERATURE_SQL = f"""WITH {EMPLOYEES_CTE},
m AS (SELECT ciutat, avg(temperatura_ciutat) AS mean FROM employees
      WHERE ciutat IS NOT NULL AND temperatura_ciutat IS NOT NULL GROUP BY ciutat)
SELECT workbook, row_index, ciutat, coalesce(temperatura_ciutat, m.mean) AS temperature,
       temperatura_ciutat IS NULL AND m.mean IS NOT NULL AS imputed
FROM employees LEFT JOIN m USING (ciutat)"""

IMPUTE_SALARY_MEDIAN_SQL = f"""WITH {EMPLOYEES_CTE},
s AS (SELECT workbook, row_index, grup_professional, carrec, {_sql_salary()} AS salary FROM employees),
m AS (SELECT grup_professional, carrec, round_even(median(CAST(salary AS DOUBLE)), 0) AS med FROM s
      WHERE salary IS NOT NULL AND grup_professional IS NOT NULL AND carrec IS NOT NULL GROUP BY ALL)
SELECT workbook, row_index, CAST(coalesce(salary, m.med) AS DECIMAL(18,2)) AS salary_filled,
       salary IS NULL AND m.med IS NOT NULL AS imputed
FROM s LEFT JOIN m USING (grup_professional, carrec)"""

SALARY_INCREMENT_SQL = f"""WITH {EMPLOYEES_CTE}, {POLICY_RATES_CTE},
e AS (SELECT e.workbook, e.row_index, e.grup_professional, coalesce(e.nombre_fills, 0) AS nf,
             c.cost_vida_index AS cost, {SQL_AGE} AS age
      FROM employees e LEFT JOIN city_context c USING (ciutat)),
t AS (SELECT quantile_cont(cost, 1/3) AS t1, quantile_cont(cost, 2/3) AS t2 FROM e WHERE cost IS NOT NULL),
b AS (SELECT e.*,
        CASE WHEN age >= 18 AND age < 30 THEN '18-29' WHEN age >= 30 AND age < 45 THEN '30-44'
             WHEN age >= 45 AND age < 60 THEN '45-59' WHEN age >= 60 AND age < 150 THEN '60+' END AS age_band,
        CASE WHEN cost <= t1 THEN 'low' WHEN cost <= t2 THEN 'medium' WHEN cost IS NOT NULL THEN 'high' END
          AS cost_band,
        CASE WHEN nf > 0 THEN 'has_children' ELSE 'no_children' END AS ch
      FROM e, t),
r AS (SELECT b.*,
        (SELECT rate FROM rates WHERE section = 'base_increment_by_group' AND band = b.grup_professional) AS incr_group,
        (SELECT rate FROM rates WHERE section = 'children_adjustment' AND band = b.ch) AS incr_children,
        (SELECT rate FROM rates WHERE section = 'age_adjustment' AND band = b.age_band) AS incr_age,
        (SELECT rate FROM rates WHERE section = 'cost_of_living_adjustment' AND band = b.cost_band) AS incr_cost
      FROM b)
SELECT workbook, row_index, age, age_band, cost_band, incr_group, incr_children, incr_age, incr_cost,
       incr_group + incr_children + incr_age + incr_cost AS total
FROM r"""

_NUMERIC_SURVEY = ["dia_naixement", "mes_naixement", "any_naixement", "nombre_fills", "km_anuals",
                   "consum_l_100km", "temperatura_ciutat"]
_TEXT_SURVEY = [c for c in SURVEY_DATA_COLUMNS if c not in _NUMERIC_SURVEY]

SURVEY_DISTRIBUTIONS_SQL = f"""WITH
n AS (SELECT * FROM (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC_SURVEY)} FROM staff_survey)
      UNPIVOT (value FOR column_name IN ({", ".join(_NUMERIC_SURVEY)}))),
r AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM n GROUP BY 1),
h AS (SELECT column_name, CASE WHEN hi = lo THEN 1
                               ELSE least(CAST(floor((value - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END AS b
      FROM n JOIN r USING (column_name)),
t AS (SELECT * FROM (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _TEXT_SURVEY)} FROM staff_survey)
      UNPIVOT (value FOR column_name IN ({", ".join(_TEXT_SURVEY)}))),
tf AS (SELECT column_name, value, count(*) AS n,
              row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rk
       FROM t GROUP BY 1, 2)
SELECT column_name, CAST(b AS VARCHAR) AS bucket, count(*) AS n FROM h GROUP BY 1, 2
UNION ALL SELECT column_name, value, n FROM tf WHERE rk <= 10"""

# Spark simple type names of the survey columns, in table order.
SURVEY_TYPES = {"workbook": "string", "row_index": "bigint", "nom": "string", "cognoms": "string",
                "dni": "string", "pais_origen": "string", "ciutat": "string", "dia_naixement": "int",
                "mes_naixement": "int", "any_naixement": "int", "genere": "string", "salari_mensual": "string",
                "fills": "boolean", "no_fills": "boolean", "nombre_fills": "int", "grup_professional": "string",
                "carrec": "string", "te_cotxe": "boolean", "km_anuals": "double", "consum_l_100km": "double",
                "temperatura_ciutat": "double"}
_PROFILE_NUM = [c for c, t in SURVEY_TYPES.items() if t in ("int", "bigint", "double")]
_PROFILE_TXT = [c for c, t in SURVEY_TYPES.items() if t not in ("int", "bigint", "double")]

SURVEY_PROFILE_SQL = f"""WITH
t(column_name, data_type, pos) AS (VALUES {", ".join(f"('{c}', '{t}', {i})" for i, (c, t) in enumerate(SURVEY_TYPES.items()))}),
num AS (SELECT * FROM (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _PROFILE_NUM)} FROM staff_survey)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_PROFILE_NUM)}))),
ns AS (SELECT column_name, count(value) AS n_non_null, avg(value) AS mean, stddev_samp(value) AS std,
              min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
              quantile_cont(value, 0.75) AS q75, max(value) AS max FROM num GROUP BY 1),
txt AS (SELECT * FROM (SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _PROFILE_TXT)} FROM staff_survey)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_PROFILE_TXT)}))),
tc AS (SELECT column_name, count(value) AS n_non_null FROM txt GROUP BY 1),
tf AS (SELECT column_name, value, count(*) AS n,
              row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rk
       FROM txt WHERE value IS NOT NULL GROUP BY 1, 2),
td AS (SELECT column_name, count(*) AS n_distinct, max(value) FILTER (WHERE rk = 1) AS top_value,
              max(n) FILTER (WHERE rk = 1) AS top_freq FROM tf GROUP BY 1)
SELECT t.column_name, t.data_type, coalesce(ns.n_non_null, tc.n_non_null) AS n_non_null,
       CASE WHEN tc.column_name IS NOT NULL THEN coalesce(td.n_distinct, 0) END AS n_distinct,
       td.top_value, td.top_freq, ns.mean, ns.std, ns.min, ns.q25, ns.q50, ns.q75, ns.max
FROM t LEFT JOIN ns USING (column_name) LEFT JOIN tc USING (column_name) LEFT JOIN td USING (column_name)
ORDER BY t.pos"""

SALARY_BAND_RATIOS_SQL = f"""WITH {EMPLOYEES_CTE}, i AS ({SALARY_INCREMENT_SQL}),
e AS (SELECT workbook, row_index, grup_professional, ciutat, {_sql_salary()} AS salary FROM employees),
m AS (SELECT grup_professional, median(CAST(salary AS DOUBLE)) AS group_median FROM e
      WHERE grup_professional IS NOT NULL GROUP BY ALL)
SELECT e.workbook, e.row_index, e.grup_professional, salary, group_median,
  CAST(salary AS DOUBLE) / nullif(group_median, 0) AS group_ratio,
  CAST(salary AS DOUBLE) / nullif(cost_vida_index, 0) AS cost_ratio, CAST(salary AS DOUBLE) * (1 + total) AS adjusted_salary,
  list_filter([CASE WHEN incr_group IS NULL THEN 'incr_group' END, CASE WHEN incr_children IS NULL THEN 'incr_children' END,
               CASE WHEN incr_age IS NULL THEN 'incr_age' END, CASE WHEN incr_cost IS NULL THEN 'incr_cost' END],
              lambda x: x IS NOT NULL) AS missing_parts
FROM e LEFT JOIN m USING (grup_professional) LEFT JOIN city_context USING (ciutat) JOIN i USING (workbook, row_index)"""
