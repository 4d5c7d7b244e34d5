"""Scoring, ranking, routes and landing-zone jobs."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pytest

from ledgerkit import jobs
from ledgerkit.plans import landing, league, routes, scoring
from tests.oracle import assert_same_rows

CASES = {
    "rank_candidates": scoring.RANK_CANDIDATES_SQL,
    "cart_risk": scoring.CART_RISK_SQL,
    "price_policies": scoring.PRICE_POLICIES_SQL,
    "triage_patients": scoring.TRIAGE_PATIENTS_SQL,
    "league_table": league.LEAGUE_TABLE_SQL,
    "api_fetch_audit": landing.API_FETCH_AUDIT_SQL,
    "api_records_export": landing.API_RECORDS_EXPORT_SQL,
    "access_code_audit": landing.ACCESS_CODE_AUDIT_SQL,
    "greedy_routes": routes.GREEDY_ROUTES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), CASES[name], sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


def _walk(names, dist, origin):
    path, total, seen = [origin], 0.0, {origin}
    out = {origin: ([origin], 0.0)}
    cur = origin
    while len(seen) < len(names):
        best = min((c for c in names if c not in seen), key=lambda c: (dist[(cur, c)], c))
        total += dist[(cur, best)]
        path = path + [best]
        seen.add(best)
        out[best] = (path, total)
        cur = best
    return out


def test_routes_match_brute_force(spark, sf001):
    edges = pd.read_parquet(f"{sf001}/city_distances.parquet")
    excluded = {"Illa de Cabrit", "Illa Roja de Mar"}
    edges = edges[~edges.src.isin(excluded) & ~edges.dst.isin(excluded)]
    names = sorted(set(edges.src) | set(edges.dst))
    dist = {(r.src, r.dst): r.dist for r in edges.itertuples()}
    got = {(r.origin, r.destination): (list(r.path), r.n_hops, r.distance)
           for r in jobs.greedy_routes(spark, sf001).collect()}
    assert len(got) == len(names) ** 2
    for o in names:
        for d, (path, total) in _walk(names, dist, o).items():
            assert got[(o, d)] == (path, len(path) - 1, total)


def _policy(code, min_length=10):
    if len(code) < min_length:
        return ["length"]
    cats = [unicodedata.category(ch) for ch in code]
    fails = []
    if "Lu" not in cats:
        fails.append("upper")
    if "Ll" not in cats:
        fails.append("lower")
    if "Nd" not in cats:
        fails.append("digit")
    if all(c in ("Lu", "Ll", "Nd") for c in cats):
        fails.append("symbol")
    return fails


def test_access_codes_match_python_rule(spark, odd_dir):
    got = jobs.access_code_audit(spark, odd_dir).collect()
    lines = pd.read_parquet(f"{odd_dir}/landing_lines.parquet")
    assert len(got) == int(lines.file_name.str.startswith("codis/").sum())
    for r in got:
        assert list(r.failures) == _policy(r.code), r.code
        assert r.valid == (len(r.failures) == 0)


def test_access_codes_edge_cases(spark):
    # Made-up codes for the test: short, accented, space as the only symbol.
    df = spark.createDataFrame([("codis/a.txt", 1, "Abcdefghi1"), ("codis/a.txt", 2, "ñandúABC12 "),
                                ("codis/a.txt", 3, ""), ("codis/a.txt", 4, "ABCDEFGHIJ"),
                                ("other/x.txt", 1, "ignored")], "file_name string, line_no long, line string")
    got = {r.line_no: list(r.failures) for r in landing.access_code_audit(df).collect()}
    assert got == {1: ["symbol"], 2: [], 3: ["length"], 4: ["lower", "digit", "symbol"]}


def test_candidates_quota_and_tiers(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    rows = [(i, "C1", t + dt.timedelta(seconds=i // 2), "n", "p", 4, 3, 3, 3) for i in range(1, 13)]
    rows += [(100, "C1", t, "n", "p", -1, 3, 3, 3), (101, "C1", t, "n", "p", 2, 7, 3, 3),
             (102, "C1", t, "n", "p", 2, 3, 3, None), (103, "C2", t, "n", "p", 0, 0, 0, 0),
             (104, "C2", t, "n", "p", 2, 2, 2, 2)]
    df = spark.createDataFrame(rows, "sol_id long, convocatoria string, rebut_at timestamp_ntz, nom string, "
                                     "telefon string, experiencia int, catala int, excel int, titulacio int")
    got = {r.sol_id: r for r in scoring.rank_candidates(df).collect()}
    assert [got[i].reason for i in (100, 101, 102)] == ["experiencia", "catala", "titulacio"]
    assert sum(r.status == "admitted" for r in got.values() if r.convocatoria == "C1") == 10
    assert got[11].status == "over_quota" and got[12].status == "over_quota"
    assert got[1].tier == "Prioritat alta" and got[1].score == 15.0
    assert got[104].tier == "Candidat/da adequat/da" and got[103].tier == "No prioritat"
    assert got[104].position == 1 and got[103].position == 2


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_league_skips_dirty_lines_and_breaks_ties_by_appearance(spark):
    # Made-up match lines, dirty on purpose.
    lines = _lines(spark, [("lliga/a.tsv", 1, "A\t2 - 1\tB\r"), ("lliga/a.tsv", 2, "C \t1-1\t A"),
                           ("lliga/a.tsv", 3, "B\t\tC"), ("lliga/a.tsv", 4, "B\t0-1\tC"),
                           ("lliga/a.tsv", 5, "   "), ("lliga/b.tsv", 1, "X\t0-0\tY"),
                           ("other/c.tsv", 1, "P\t9-0\tQ")])
    got = {(r.file_name, r.team): r for r in league.league_table(lines).collect()}
    a, b, c = got[("lliga/a.tsv", "A")], got[("lliga/a.tsv", "B")], got[("lliga/a.tsv", "C")]
    assert (a.played, a.points, a.goals_for, a.goals_against) == (2, 4, 3, 2)
    assert (c.points, b.points) == (4, 0)
    assert (a.position, c.position, b.position) == (1, 2, 3)        # A appeared before C
    assert a.top_scorer and not c.top_scorer and b.most_conceded
    assert got[("lliga/b.tsv", "X")].position == 1 and ("other/c.tsv", "P") not in got


def test_triage_malformed_and_weights(spark):
    # Made-up triage records for the test.
    lines = _lines(spark, [("triatge/t.txt", 1, "Ann | 40 | Fiebre Alta, tos ,TOS, mareo"),
                           ("triatge/t.txt", 2, "Bo|x|tos"), ("triatge/t.txt", 3, "Cy|30"),
                           ("triatge/t.txt", 4, "  "), ("triatge/t.txt", 5, "Di|7|dificultad  respirar,dolor_pecho"),
                           ("triatge/t.txt", 6, "Ed|50|a|b")])
    got = {r.line_no: r for r in scoring.triage_patients(lines).collect()}
    assert set(got) == {1, 2, 3, 5, 6}
    assert (got[1].name, got[1].age, list(got[1].symptoms), got[1].risk) == (
        "Ann", 40, ["fiebre_alta", "tos", "tos", "mareo"], 5)
    assert got[5].risk == 4 and list(got[5].symptoms) == ["dificultad__respirar", "dolor_pecho"]
    assert [got[i].status for i in (2, 3, 6)] == ["malformed"] * 3
    assert got[2].rank is None and got[1].rank == 1 and got[5].rank == 2


def test_price_policies_nulls_last(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "a", 30, 3, t), (2, "b", None, 3, t), (3, "c", 10, 9, t), (4, "d", 0, 0, t),
                                (5, "e", 130, 3, t)],
                               "request_id long, nom string, edat int, codi int, requested_at timestamp_ntz")
    got = {r.request_id: r for r in scoring.price_policies(df).collect()}
    assert str(got[1].preu_final) == "650.00" and got[2].preu_final is None and str(got[5].preu_final) == "1150.00"
    assert got[3].categoria is None and got[3].frau is None
    assert [r.request_id for r in sorted(got.values(), key=lambda r: r.position)] == [5, 1, 2, 4, 3]


def test_cart_latest_capture_ties_to_larger_code(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "a", 20, "18-25", 1, t), (1, "a", 20, " 18-25 ", 3, t),
                                (1, "a", 20, "18-25", 4, t - dt.timedelta(days=1)), (2, "b", 70, "60+", None, t),
                                (3, "c", 30, "99", 2, t)],
                               "id_client long, nom string, edat int, grup_edat string, codi_comportament int, "
                               "captured_at timestamp_ntz")
    got = {r.id_client: r for r in scoring.cart_risk(df).collect()}
    assert got[1].segment == "Cistella abandonada <24h" and abs(got[1].risk - 0.9) < 1e-9
    assert got[2].risk is None and got[2].segment is None and got[3].risk is None
    assert got[1].rank == 1 and {got[2].rank, got[3].rank} == {2, 3}
