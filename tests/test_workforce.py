"""Survey queries against their DuckDB statements, plus direct checks of
text repair, salary parsing and profiling on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerkit import jobs
from ledgerkit.plans import workforce as wf
from tests.oracle import assert_same_rows

CASES = {
    "survey_null_profile": wf.SURVEY_NULL_PROFILE_SQL,
    "survey_row_completeness": wf.SURVEY_ROW_COMPLETENESS_SQL,
    "survey_duplicate_ids": wf.SURVEY_DUPLICATE_IDS_SQL,
    "survey_consistency_flags": wf.SURVEY_CONSISTENCY_FLAGS_SQL,
    "city_match_audit": wf.CITY_MATCH_AUDIT_SQL,
    "children_crosstab": wf.CHILDREN_CROSSTAB_SQL,
    "job_title_counts": wf.JOB_TITLE_COUNTS_SQL,
    "survey_dedup": wf.SURVEY_DEDUP_SQL,
    "parse_salaries": wf.PARSE_SALARIES_SQL,
    "salary_summary": wf.SALARY_SUMMARY_SQL,
    "salary_matrix": wf.SALARY_MATRIX_SQL,
    "salary_policy_rates": wf.SALARY_POLICY_RATES_SQL,
    "long_form_stats": wf.LONG_FORM_STATS_SQL,
    "derived_indices": wf.DERIVED_INDICES_SQL,
    "group_summary": wf.GROUP_SUMMARY_SQL,
    "impute_city_temperature": wf.IMPUTE_CITY_TEMPERATURE_SQL,
    "impute_salary_median": wf.IMPUTE_SALARY_MEDIAN_SQL,
    "salary_increment": wf.SALARY_INCREMENT_SQL,
    "survey_distributions": wf.SURVEY_DISTRIBUTIONS_SQL,
    "survey_profile": wf.SURVEY_PROFILE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), CASES[name], sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


def _py_repair(s):
    """Reference rule in plain Python: one byte per character (Windows-1252,
    or the Latin-1 byte for U+0080-U+00FF), then strict UTF-8 decoding."""
    if s is None:
        return None
    out = bytearray()
    for ch in s:
        try:
            out += ch.encode("cp1252")
        except UnicodeEncodeError:
            if ord(ch) < 256:
                out.append(ord(ch))
            else:
                return s
    try:
        fixed = out.decode("utf-8")
    except UnicodeDecodeError:
        return s
    return fixed if fixed != s else s


def test_repair_matches_python_rule(spark, data_root):
    survey = spark.read.parquet(f"{data_root}/sf0.1/staff_survey.parquet")
    # Made-up values for the test: mis-decoded, clean, and not repairable.
    extra = spark.createDataFrame(
        [("MuÃ±oz",), ("Ã‰lise",), ("Muñoz",), ("PerÃº",), ("2.150 â‚¬",), ("Ã",), ("plain",), (None,),
         ("ÃˆCNIC",), ("日本",)], "nom string")
    from ledgerkit.functions.encoding import repair_mojibake
    values = survey.select("nom")
    for c in ("cognoms", "ciutat", "carrec", "pais_origen"):
        values = values.unionByName(survey.select(F.col(c).alias("nom")))
    values = values.unionByName(extra).distinct()
    got = values.select("nom", repair_mojibake("nom").alias("fixed")).toPandas()
    expected = got["nom"].map(_py_repair)
    bad = got[(got["fixed"] != expected) & ~(got["fixed"].isna() & expected.isna())]
    assert bad.empty, bad.head(10)
    assert dict(zip(got["nom"], got["fixed"]))["MuÃ±oz"] == "Muñoz"
    assert dict(zip(got["nom"], got["fixed"]))["Ã‰lise"] == "Élise"
    again = values.select(repair_mojibake(repair_mojibake("nom")).alias("a"), repair_mojibake("nom").alias("b"))
    assert again.filter("a <> b").count() == 0


def test_salary_parsing_examples(spark):
    from ledgerkit.functions.money import parse_salary
    # Made-up salary texts covering each rule.
    rows = [("2.150 €", 2150), ("2.150 â‚¬", 2150), ("2,150", 2150), ("2150 euros", 2150), (" 2150 ", 2150),
            ("n/d", None), ("N/D", None), ("molts", None), ("mil vuit-cents", 1800), ("DOS MIL", 2000),
            ("tres mil", 3000), ("2150 EUROS", 2150), ("1234567890", None), ("", None), (None, None),
            ("-200", None)]
    df = spark.createDataFrame(rows, "s string, want int")
    got = df.select("want", parse_salary("s").alias("got")).collect()
    assert [(r.want, None if r.got is None else int(r.got)) for r in got] == [(w, w) for _, w in rows]


def test_profile_matches_pandas(spark, sf001):
    import math
    survey = spark.read.parquet(f"{sf001}/staff_survey.parquet")
    got = {r.column_name: r for r in jobs.survey_profile(spark, sf001).collect()}
    pdf = survey.toPandas()
    numeric = {"row_index", "dia_naixement", "mes_naixement", "any_naixement", "nombre_fills",
               "km_anuals", "consum_l_100km", "temperatura_ciutat"}
    assert set(got) == set(pdf.columns)
    for col in pdf.columns:
        s = pdf[col].dropna()
        r = got[col]
        assert r.n_non_null == len(s)
        if col in numeric:
            s = s.astype(float)
            for name, want in [("mean", s.mean()), ("std", s.std()), ("min", s.min()), ("max", s.max()),
                               ("q25", s.quantile(0.25)), ("q50", s.quantile(0.5)), ("q75", s.quantile(0.75))]:
                assert math.isclose(getattr(r, name), want, rel_tol=1e-9, abs_tol=1e-9), (col, name)
            assert r.n_distinct is None
        else:
            text = s.map(lambda v: ("true" if v else "false") if isinstance(v, bool) else str(v))
            counts = text.value_counts()
            top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            assert (r.n_distinct, r.top_value, r.top_freq) == (len(counts), top[0], top[1]), col


def test_distributions_match_brute_force(spark, odd_dir):
    import numpy as np
    survey = spark.read.parquet(f"{odd_dir}/staff_survey.parquet")
    got = {(r.column_name, r.bucket): r.n for r in jobs.survey_distributions(spark, odd_dir).collect()}
    pdf = survey.toPandas().drop(columns=["workbook", "row_index"])
    want = {}
    for col in pdf.columns:
        s = pdf[col].dropna()
        if col in {"dia_naixement", "mes_naixement", "any_naixement", "nombre_fills", "km_anuals",
                   "consum_l_100km", "temperatura_ciutat"}:
            x = s.astype(float).to_numpy()
            lo, hi = x.min(), x.max()
            if hi == lo:
                b = np.ones(len(x), dtype=int)
            else:
                b = np.minimum(np.floor((x - lo) / ((hi - lo) / 10)).astype(int) + 1, 10)
            for k, n in zip(*np.unique(b, return_counts=True)):
                want[(col, str(k))] = int(n)
        else:
            text = s.map(lambda v: ("true" if v else "false") if isinstance(v, bool) else str(v))
            for v, n in sorted(text.value_counts().items(), key=lambda kv: (-kv[1], kv[0]))[:10]:
                want[(col, v)] = int(n)
    assert got == want


def test_clean_employees_invariants(spark, odd_dir):
    clean = jobs.clean_employees(spark, odd_dir)
    employees = jobs.survey_dedup(spark, odd_dir)
    assert clean.count() <= employees.count()
    assert clean.filter(F.col("nombre_fills").isNull()).count() == 0
    assert clean.filter(F.col("genere").isNotNull() & ~F.col("genere").isin("D", "H", "A", "NC")).count() == 0
    # A filled value is only ever added where the input was missing.
    assert clean.filter(F.col("imputed_salary") & F.col("salary").isNull()).count() == 0
    titles = {r.carrec for r in clean.select("carrec").distinct().collect()}
    assert titles <= {"Cap d'equip", "Director", "Comercial", "Administratiu", "Tècnic", None}


def test_policy_errors_for_missing_and_repeated_files(spark):
    # Made-up policy lines for the test.
    ok = spark.createDataFrame([("config/politica_salarial.json", 1, '{"a": {"x": 1}}')],
                               "file_name string, line_no long, line string")
    twice = ok.unionByName(ok)
    none = ok.filter("false")
    assert wf.policy_errors(ok).count() == 0 and wf.salary_policy_rates(ok).count() == 1
    assert wf.policy_errors(twice).count() == 1 and wf.salary_policy_rates(twice).count() == 0
    assert [r.error for r in wf.policy_errors(none).collect()] == ["config/politica_salarial.json is absent"]
    assert wf.salary_policy_rates(none).count() == 0
