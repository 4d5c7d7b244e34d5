"""Jobs over the landing zone: access-code policy checks and recorded REST fetches.

Recorded fetches are JSON lines ``{url, params, status, fetched_at, body}``.
Each line is parsed once with an explicit schema; the body is kept as JSON
text and parsed again only where records are needed, so HTML error bodies
never fail a job: they simply carry no records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.policy import policy_failures
from ledgerkit.sources.files import write_csv
from ledgerkit.sources.landing import in_folder

FETCH_SCHEMA = ("url string, params struct<resource_id: string, `limit`: int, `offset`: int>, "
                "status int, fetched_at string, body string")
BODY_SCHEMA = "success boolean, result struct<records: array<string>>"
# Fields of the traffic-accident records served by the recorded resource.
RECORD_SCHEMA = ("_id bigint, Numero_expedient string, Nom_districte string, Descripcio_dia_setmana string, "
                 "Hora_dia int, Numero_vehicles int, Numero_victimes int, Descripcio_causa string")
RECORD_FIELDS = ["Numero_expedient", "Nom_districte", "Descripcio_dia_setmana", "Hora_dia",
                 "Numero_vehicles", "Numero_victimes", "Descripcio_causa"]


def access_code_audit(lines: DataFrame, min_length: int = 10, folder: str = "codis") -> DataFrame:
    """Each issued code (the line as stored) with its failed policy checks."""
    rows = in_folder(lines, folder)
    failures = policy_failures("line", min_length)
    return rows.select("file_name", "line_no", F.col("line").alias("code"), failures.alias("failures")) \
               .withColumn("valid", F.size("failures") == 0)


def fetches(lines: DataFrame, folder: str = "api") -> DataFrame:
    """Recorded fetches: ``file_name, line_no, resource_id, offset, status,
    fetched_at, success, records`` (records as JSON texts, NULL without a body)."""
    doc = F.from_json("line", FETCH_SCHEMA)
    parsed = in_folder(lines, folder).select("file_name", "line_no", doc.alias("f"))
    body = F.from_json(F.col("f.body"), BODY_SCHEMA)
    return parsed.select(
        "file_name", "line_no", F.col("f.params.resource_id").alias("resource_id"),
        F.col("f.params.offset").alias("offset"), F.col("f.status").alias("status"),
        F.col("f.fetched_at").try_cast("timestamp_ntz").alias("fetched_at"),
        body["success"].alias("success"), body["result"]["records"].alias("records"))


def api_fetch_audit(lines: DataFrame) -> DataFrame:
    """Per resource and HTTP status: fetches, records received and distinct offsets."""
    return fetches(lines).groupBy("resource_id", "status").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.sum(F.coalesce(F.size("records"), F.lit(0))).cast("bigint").alias("n_records"),
        F.count_distinct("offset").alias("n_offsets"))


def failed_fetches(lines: DataFrame) -> DataFrame:
    """Fetches that did not return records: status other than 200 or an unsuccessful body."""
    f = fetches(lines)
    return f.filter(~F.coalesce((F.col("status") == 200) & F.col("success"), F.lit(False))) \
            .select("file_name", "line_no", "resource_id", "offset", "status", "fetched_at")


def _latest_records(ok: DataFrame, tie_breakers: list[str]) -> DataFrame:
    """Explode successful fetches into records; keep each (resource, _id) from
    its latest fetch."""
    recs = ok.select("resource_id", "fetched_at", *tie_breakers, F.explode("records").alias("_r")) \
             .withColumn("_rec", F.from_json("_r", RECORD_SCHEMA))
    latest = Window.partitionBy("resource_id", "record_id").orderBy(
        F.desc_nulls_last("fetched_at"), *[F.desc(c) for c in tie_breakers])
    return (recs.select("resource_id", F.col("_rec._id").alias("record_id"), "fetched_at", *tie_breakers,
                        *[F.col(f"_rec.{c}").alias(c) for c in RECORD_FIELDS])
            .withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1)
            .select("resource_id", "record_id", *RECORD_FIELDS))


def api_records(lines: DataFrame) -> DataFrame:
    """One row per resource and record id from successful fetches; a record
    fetched more than once comes from the latest fetch."""
    ok = fetches(lines).filter((F.col("status") == 200) & F.coalesce(F.col("success"), F.lit(False)))
    return _latest_records(ok, ["file_name", "line_no"])


def records_from_pages(pages: DataFrame) -> DataFrame:
    """Records from pages read with the ``rest_pages`` data source."""
    body = F.from_json("body", BODY_SCHEMA)
    parsed = pages.select("resource_id", "offset", "status",
                          F.col("fetched_at").try_cast("timestamp_ntz").alias("fetched_at"),
                          body["success"].alias("success"), body["result"]["records"].alias("records"))
    ok = parsed.filter((F.col("status") == 200) & F.coalesce(F.col("success"), F.lit(False)))
    return _latest_records(ok, ["offset"])


def export_records(records: DataFrame, failures: DataFrame, root: str) -> dict[str, str]:
    """Write the records as one headered CSV folder and the failed fetches beside it."""
    paths = {"records": f"{root}/records", "failed_fetches": f"{root}/failed_fetches"}
    write_csv(records, paths["records"])
    write_csv(failures, paths["failed_fetches"])
    return paths


API_FETCH_AUDIT_SQL = """SELECT json_extract_string(line, '$.params.resource_id') AS resource_id,
       CAST(json_extract(line, '$.status') AS INTEGER) AS status, count(*) AS n_fetches,
       CAST(sum(coalesce(json_array_length(json_extract(line, '$.body.result.records')), 0)) AS BIGINT) AS n_records,
       count(DISTINCT CAST(json_extract(line, '$.params.offset') AS INTEGER)) AS n_offsets
FROM landing_lines WHERE starts_with(file_name, 'api/') GROUP BY ALL"""

API_RECORDS_EXPORT_SQL = """WITH f AS (
  SELECT file_name, line_no, json_extract_string(line, '$.params.resource_id') AS resource_id,
         CAST(json_extract_string(line, '$.fetched_at') AS TIMESTAMP) AS fetched_at,
         unnest(CAST(json_extract(line, '$.body.result.records') AS JSON[])) AS r
  FROM landing_lines
  WHERE starts_with(file_name, 'api/') AND CAST(json_extract(line, '$.status') AS INTEGER) = 200
    AND coalesce(CAST(json_extract(line, '$.body.success') AS BOOLEAN), false)),
x AS (SELECT resource_id, CAST(json_extract(r, '$._id') AS BIGINT) AS record_id,
             json_extract_string(r, '$.Numero_expedient') AS Numero_expedient,
             json_extract_string(r, '$.Nom_districte') AS Nom_districte,
             json_extract_string(r, '$.Descripcio_dia_setmana') AS Descripcio_dia_setmana,
             CAST(json_extract(r, '$.Hora_dia') AS INTEGER) AS Hora_dia,
             CAST(json_extract(r, '$.Numero_vehicles') AS INTEGER) AS Numero_vehicles,
             CAST(json_extract(r, '$.Numero_victimes') AS INTEGER) AS Numero_victimes,
             json_extract_string(r, '$.Descripcio_causa') AS Descripcio_causa,
             row_number() OVER (PARTITION BY resource_id, CAST(json_extract(r, '$._id') AS BIGINT)
                                ORDER BY fetched_at DESC NULLS LAST, file_name DESC, line_no DESC) AS rn
      FROM f)
SELECT * EXCLUDE (rn) FROM x WHERE rn = 1"""


ACCESS_CODE_AUDIT_SQL = r"""WITH c AS (
  SELECT file_name, line_no, line AS code,
         CASE WHEN length(line) < 10 THEN ['length'] ELSE list_filter([
           CASE WHEN NOT regexp_matches(line, '\p{Lu}') THEN 'upper' END,
           CASE WHEN NOT regexp_matches(line, '\p{Ll}') THEN 'lower' END,
           CASE WHEN NOT regexp_matches(line, '\p{Nd}') THEN 'digit' END,
           CASE WHEN NOT regexp_matches(line, '[^\p{Lu}\p{Ll}\p{Nd}]') THEN 'symbol' END],
           lambda x: x IS NOT NULL) END AS failures
  FROM landing_lines WHERE starts_with(file_name, 'codis/'))
SELECT *, len(failures) = 0 AS valid FROM c"""
