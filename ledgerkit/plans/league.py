"""League standings from match-result lines (``home<TAB>h-a<TAB>away``).

Each file is one league. Every match becomes two team rows in one scan
(``inline`` over a two-element array of roles), then a grouped aggregate
per league and team; ranking windows are partitioned by league.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.sources.landing import in_folder

# Points for a win, a draw and a loss.
WIN, DRAW, LOSS = 3, 1, 0
SCORE_PATTERN = r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$"


def _clean(c):
    """Trim spaces and carriage returns."""
    return F.btrim(c, F.lit(" \r"))


def parse_matches(lines: DataFrame, folder: str = "lliga") -> DataFrame:
    """Valid match lines as ``file_name, line_no, home, away, hg, ag``; other lines are skipped."""
    fields = F.split("line", "\t")
    score = _clean(F.get(fields, 1))
    return (in_folder(lines, folder)
            .filter((F.size(fields) == 3) & score.rlike(SCORE_PATTERN))
            .select("file_name", "line_no",
                    _clean(F.get(fields, 0)).alias("home"), _clean(F.get(fields, 2)).alias("away"),
                    F.regexp_extract(score, SCORE_PATTERN, 1).cast("bigint").alias("hg"),
                    F.regexp_extract(score, SCORE_PATTERN, 2).cast("bigint").alias("ag")))


def league_table(lines: DataFrame, folder: str = "lliga") -> DataFrame:
    """Played, won, drawn, lost, goals, points, position, top scorer and most
    conceded per league file and team. Ties in position and in the two flags
    go to the team that appeared first (line, home before away)."""
    m = parse_matches(lines, folder)
    roles = F.array(
        F.struct(F.col("home").alias("team"), F.col("hg").alias("gf"), F.col("ag").alias("ga"),
                 (F.col("line_no") * 2).alias("seen")),
        F.struct(F.col("away").alias("team"), F.col("ag").alias("gf"), F.col("hg").alias("ga"),
                 (F.col("line_no") * 2 + 1).alias("seen")))
    per_team = m.select("file_name", F.inline(roles))
    table = per_team.groupBy("file_name", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
        F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against"),
        F.min("seen").alias("_first"))
    table = table.withColumn("points", F.col("wins") * WIN + F.col("draws") * DRAW + F.col("losses") * LOSS)
    league = Window.partitionBy("file_name")
    return (table
            .withColumn("position", F.row_number().over(league.orderBy(F.desc("points"), "_first")))
            .withColumn("top_scorer", F.row_number().over(league.orderBy(F.desc("goals_for"), "_first")) == 1)
            .withColumn("most_conceded",
                        F.row_number().over(league.orderBy(F.desc("goals_against"), "_first")) == 1)
            .select("file_name", "team", "played", "wins", "draws", "losses", "goals_for",
                    "goals_against", F.col("points").cast("bigint"), F.col("position").cast("int"),
                    "top_scorer", "most_conceded"))


LEAGUE_TABLE_SQL = r"""WITH m AS (
  SELECT file_name, line_no, trim(split_part(line, chr(9), 1), ' ' || chr(13)) AS home,
         trim(split_part(line, chr(9), 3), ' ' || chr(13)) AS away,
         CAST(regexp_extract(trim(split_part(line, chr(9), 2), ' ' || chr(13)), '^\s*([0-9]+)\s*-\s*([0-9]+)\s*$', 1) AS BIGINT) AS hg,
         CAST(regexp_extract(trim(split_part(line, chr(9), 2), ' ' || chr(13)), '^\s*([0-9]+)\s*-\s*([0-9]+)\s*$', 2) AS BIGINT) AS ag
  FROM landing_lines
  WHERE starts_with(file_name, 'lliga/') AND len(string_split(line, chr(9))) = 3
    AND regexp_full_match(trim(split_part(line, chr(9), 2), ' ' || chr(13)), '\s*[0-9]+\s*-\s*[0-9]+\s*')),
t AS (SELECT file_name, home AS team, hg AS gf, ag AS ga, line_no * 2 AS seen FROM m
      UNION ALL SELECT file_name, away, ag, hg, line_no * 2 + 1 FROM m),
a AS (SELECT file_name, team, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS wins,
             count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
             sum(gf) AS goals_for, sum(ga) AS goals_against, min(seen) AS first_seen
      FROM t GROUP BY ALL)
SELECT file_name, team, played, wins, draws, losses, CAST(goals_for AS BIGINT) AS goals_for,
       CAST(goals_against AS BIGINT) AS goals_against, 3 * wins + draws AS points,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY 3 * wins + draws DESC, first_seen) AS INTEGER) AS position,
       row_number() OVER (PARTITION BY file_name ORDER BY goals_for DESC, first_seen) = 1 AS top_scorer,
       row_number() OVER (PARTITION BY file_name ORDER BY goals_against DESC, first_seen) = 1 AS most_conceded
FROM a"""
