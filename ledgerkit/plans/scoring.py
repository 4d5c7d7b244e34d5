"""Rule-based scoring and ranking jobs: job applications, shopping-cart
abandonment risk, emergency triage and insurance pricing.

Each rule table is a small literal (a handful of codes) attached by a
broadcast lookup. Rankings over all rows use ``global_rank`` (range
partitioning plus per-partition offsets), never a single-task window;
rankings within a group use a window partitioned by the group, and the
"first ten valid per call" rule uses a filtered ``row_number`` so Spark
keeps only the best rows per group before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.text import strip
from ledgerkit.functions.tokens import normalize_tokens, weighted_token_sum, weights_map
from ledgerkit.operators.common import validate_rules
from ledgerkit.operators.dedup import latest_per_key
from ledgerkit.operators.relational import global_rank, lookup, rule_table
from ledgerkit.sources.landing import in_folder

# --------------------------------------------------------------------------
# Job applications

QUOTA = 10
LEVEL_FIELDS = ["catala", "excel", "titulacio"]
# Score tiers: minimum score and label, highest first.
TIERS = [(12, "Prioritat alta"), (8, "Candidat/da adequat/da")]
LOW_TIER = "No prioritat"


def rank_candidates(applicants: DataFrame, quota: int = QUOTA) -> DataFrame:
    """Validate applications, admit the first ``quota`` valid ones of each call
    by arrival, score and tier the valid ones, and rank the admitted.

    Validation stops at the first failure: experience must be >= 0, then each
    level must be in 0..3; NULL fails. Arrival order is ``rebut_at`` then
    ``sol_id``.
    """
    reason = validate_rules([("experiencia", F.col("experiencia") >= 0)]
                            + [(c, F.col(c).between(0, 3)) for c in LEVEL_FIELDS])
    score = (F.lit(1.5) * F.col("experiencia") + F.col("catala") + F.col("excel")
             + F.col("titulacio")).cast("double")
    tier = F.when(score >= TIERS[0][0], F.lit(TIERS[0][1]))
    for threshold, label in TIERS[1:]:
        tier = tier.when(score >= threshold, F.lit(label))
    tier = tier.otherwise(F.lit(LOW_TIER))

    rows = applicants.withColumn("reason", reason)
    valid = rows.filter(F.col("reason").isNull())
    arrival = Window.partitionBy("convocatoria").orderBy("rebut_at", "sol_id")
    # row_number filtered to <= quota: Spark inserts a partial group limit
    # before the shuffle, so a call with many applications ships few rows.
    admitted = (valid.withColumn("_slot", F.row_number().over(arrival))
                .filter(F.col("_slot") <= quota)
                .select("sol_id", "convocatoria", "rebut_at", score.alias("_score")))
    positions = admitted.withColumn("position", F.row_number().over(
        Window.partitionBy("convocatoria").orderBy(F.desc("_score"), "rebut_at", "sol_id"))) \
        .select("sol_id", "position", F.lit(True).alias("_admitted"))
    out = rows.join(positions, "sol_id", "left")
    status = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("_admitted"), F.lit("admitted")).otherwise(F.lit("over_quota")))
    is_valid = F.col("reason").isNull()
    return out.select("sol_id", "convocatoria", status.alias("status"), "reason",
                      F.when(is_valid, score).alias("score"), F.when(is_valid, tier).alias("tier"),
                      F.col("position").cast("int"))


RANK_CANDIDATES_SQL = """WITH v AS (
  SELECT *, CASE WHEN NOT coalesce(experiencia >= 0, false) THEN 'experiencia'
                 WHEN NOT coalesce(catala BETWEEN 0 AND 3, false) THEN 'catala'
                 WHEN NOT coalesce(excel BETWEEN 0 AND 3, false) THEN 'excel'
                 WHEN NOT coalesce(titulacio BETWEEN 0 AND 3, false) THEN 'titulacio' END AS reason,
            CAST(1.5 * experiencia + catala + excel + titulacio AS DOUBLE) AS score
  FROM applicants),
s AS (SELECT sol_id, row_number() OVER (PARTITION BY convocatoria ORDER BY rebut_at, sol_id) AS slot
      FROM v WHERE reason IS NULL),
a AS (SELECT v.sol_id, row_number() OVER (PARTITION BY v.convocatoria ORDER BY v.score DESC, v.rebut_at, v.sol_id)
             AS position
      FROM v JOIN s USING (sol_id) WHERE s.slot <= 10)
SELECT v.sol_id, v.convocatoria,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN a.sol_id IS NOT NULL THEN 'admitted' ELSE 'over_quota' END
         AS status,
       reason,
       CASE WHEN reason IS NULL THEN score END AS score,
       CASE WHEN reason IS NOT NULL THEN NULL WHEN score >= 12 THEN 'Prioritat alta'
            WHEN score >= 8 THEN 'Candidat/da adequat/da' ELSE 'No prioritat' END AS tier,
       CAST(a.position AS INTEGER) AS position
FROM v LEFT JOIN a USING (sol_id)"""


# --------------------------------------------------------------------------
# Shopping carts

# Behaviour codes: segment label and abandonment factor.
CART_BEHAVIOUR = {
    0: ("Navega però no afegeix productes", 0.10),
    1: ("Afegeix productes però no checkout", 0.25),
    2: ("Arriba al checkout però no paga", 0.50),
    3: ("Cistella abandonada <24h", 0.75),
    4: ("Cistella abandonada >24h", 0.90),
}
# Age groups and their risk factor.
CART_AGE_FACTORS = {"18-25": 1.20, "26-40": 1.00, "41-60": 0.85, "60+": 0.70}


def cart_risk(clients: DataFrame) -> DataFrame:
    """Segment and abandonment risk of each client's latest capture, ranked by risk."""
    spark = clients.sparkSession
    latest = latest_per_key(clients, ["id_client"], "captured_at",
                            tie_breakers=[F.col("codi_comportament").desc_nulls_last()])
    behaviour = rule_table(spark, [(k, v[0], v[1]) for k, v in CART_BEHAVIOUR.items()],
                           "code int, segment string, code_factor double")
    ages = rule_table(spark, list(CART_AGE_FACTORS.items()), "age_group string, age_factor double")
    scored = lookup(lookup(latest, behaviour, "codi_comportament", "code"),
                    ages, F.trim("grup_edat"), "age_group")
    risk = F.col("code_factor") * F.col("age_factor")
    out = scored.select("id_client", "nom", "segment", risk.alias("risk"))
    return global_rank(out, [F.desc_nulls_last("risk"), F.asc("id_client")]).withColumn(
        "rank", F.col("rank").cast("int"))


CART_RISK_SQL = f"""WITH latest AS (SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_client ORDER BY captured_at DESC, codi_comportament DESC NULLS LAST)
           AS _rn FROM cart_clients) WHERE _rn = 1),
b(code, segment, code_factor) AS (VALUES {", ".join(f"({k}, '{v[0]}', {v[1]}::DOUBLE)" for k, v in CART_BEHAVIOUR.items())}),
g(age_group, age_factor) AS (VALUES {", ".join(f"('{k}', {v}::DOUBLE)" for k, v in CART_AGE_FACTORS.items())}),
s AS (SELECT l.id_client, l.nom, b.segment, b.code_factor * g.age_factor AS risk
      FROM latest l LEFT JOIN b ON l.codi_comportament = b.code LEFT JOIN g ON trim(l.grup_edat, ' ') = g.age_group)
SELECT *, CAST(row_number() OVER (ORDER BY risk DESC NULLS LAST, id_client) AS INTEGER) AS rank FROM s"""


# --------------------------------------------------------------------------
# Emergency triage

# Symptom weights of the triage rule; any other symptom weighs 0.
SYMPTOM_WEIGHTS = {"dificultad_respirar": 5, "dolor_pecho": 4, "fiebre_alta": 3,
                   "tos": 1, "fatiga": 1, "dolor_cabeza": 1}


def triage_patients(lines: DataFrame, folder: str = "triatge") -> DataFrame:
    """Parse ``name|age|symptoms`` lines, normalise symptoms, score and rank.

    Lines empty after trimming are skipped. A line without exactly three
    fields, or with a non-integer age, is kept with status 'malformed'.
    """
    rows = in_folder(lines, folder).filter(strip("line") != "")
    fields = F.split("line", r"\|")
    age_text = strip(F.get(fields, 1))
    ok = (F.size(fields) == 3) & age_text.rlike(r"^[+-]?[0-9]+$") & age_text.try_cast("int").isNotNull()
    symptoms = normalize_tokens(F.get(fields, 2))
    parsed = rows.select(
        "file_name", "line_no",
        F.when(ok, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
        F.when(ok, strip(F.get(fields, 0))).alias("name"),
        F.when(ok, age_text.try_cast("int")).alias("age"),
        F.when(ok, symptoms).alias("symptoms"))
    parsed = parsed.withColumn(
        "risk", F.when(F.col("status") == "ok",
                       weighted_token_sum("symptoms", weights_map(SYMPTOM_WEIGHTS)).cast("int")))
    ranked = global_rank(parsed.filter(F.col("status") == "ok"),
                         [F.desc("risk"), F.asc("file_name"), F.asc("line_no")])
    malformed = parsed.filter(F.col("status") != "ok").withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(malformed)


# --------------------------------------------------------------------------
# Insurance pricing

# Risk codes: category, base price and fraud probability.
POLICY_CODES = {
    0: ("Baix risc", 120, 0.01),
    1: ("Risc mitjà", 200, 0.05),
    2: ("Risc alt", 350, 0.15),
    3: ("Risc crític", 500, 0.30),
}


def price_policies(requests: DataFrame) -> DataFrame:
    """Category, base price, fraud probability and age-adjusted price per
    request, positioned by fraud then price (both descending), NULLs last."""
    codes = rule_table(requests.sparkSession, [(k, *v) for k, v in POLICY_CODES.items()],
                       "code int, categoria string, preu_base int, frau double")
    priced = lookup(requests, codes, "codi", "code")
    # base * (1 + age/100) == base * (100 + age) / 100, exact in decimals.
    final = F.round(F.col("preu_base").cast("decimal(18,2)") * (F.lit(100) + F.col("edat"))
                    / F.lit(100), 2).cast("decimal(18,2)")
    out = priced.select("request_id", "nom", "categoria", "preu_base", "frau", final.alias("preu_final"))
    return global_rank(out, [F.desc_nulls_last("frau"), F.desc_nulls_last("preu_final"),
                             F.asc("request_id")], "position").withColumn(
        "position", F.col("position").cast("int"))


PRICE_POLICIES_SQL = f"""WITH c(code, categoria, preu_base, frau) AS (
  VALUES {", ".join(f"({k}, '{v[0]}', {v[1]}, {v[2]})" for k, v in POLICY_CODES.items())}),
p AS (SELECT r.request_id, r.nom, c.categoria, CAST(c.preu_base AS INTEGER) AS preu_base, CAST(c.frau AS DOUBLE) AS frau,
             CAST(round(CAST(c.preu_base AS DECIMAL(18,2)) * (100 + r.edat) / 100, 2) AS DECIMAL(18,2)) AS preu_final
      FROM policy_requests r LEFT JOIN c ON r.codi = c.code)
SELECT *, CAST(row_number() OVER (ORDER BY frau DESC NULLS LAST, preu_final DESC NULLS LAST, request_id)
               AS INTEGER) AS position FROM p"""


_WS = "' ' || chr(9) || chr(13) || chr(10)"
TRIAGE_PATIENTS_SQL = f"""WITH l AS (
  SELECT file_name, line_no, string_split(line, '|') AS f FROM landing_lines
  WHERE starts_with(file_name, 'triatge/') AND trim(line, {_WS}) <> ''),
p AS (SELECT *, len(f) = 3 AND regexp_full_match(trim(f[2], {_WS}), '[+-]?[0-9]+')
                AND TRY_CAST(trim(f[2], {_WS}) AS INTEGER) IS NOT NULL AS ok FROM l),
q AS (SELECT file_name, line_no, CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
             CASE WHEN ok THEN trim(f[1], {_WS}) END AS name,
             CASE WHEN ok THEN CAST(trim(f[2], {_WS}) AS INTEGER) END AS age,
             CASE WHEN ok THEN list_transform(string_split(lower(f[3]), ','),
                                              lambda t: replace(trim(t, ' '), ' ', '_')) END AS symptoms
      FROM p),
r AS (SELECT *, CAST(list_sum(list_transform(symptoms, lambda t: CASE t
          {" ".join(f"WHEN '{k}' THEN {v}" for k, v in SYMPTOM_WEIGHTS.items())} ELSE 0 END)) AS INTEGER) AS risk
      FROM q)
SELECT *, CASE WHEN status = 'ok' THEN row_number() OVER (
            PARTITION BY status = 'ok' ORDER BY risk DESC, file_name, line_no) END AS rank
FROM r"""
