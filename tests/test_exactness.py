"""Results worked out by hand for cases that are easy to get slightly wrong."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit import jobs
from ledgerkit.functions.dates import parse_short_date
from ledgerkit.functions.encoding import repair_mojibake
from ledgerkit.functions.money import mean_half_up, parse_salary, ratio_half_up
from ledgerkit.operators.profile import null_profile
from ledgerkit.sources import rest
from ledgerkit.sources.landing import read_text_lines


def test_means_are_rounded_once(spark):
    rows = spark.createDataFrame([(Decimal("20101.00"), 20001), (Decimal("-1.01"), 2), (Decimal("5.00"), 0)],
                                 "s decimal(28,2), k long")
    means = [r[0] for r in rows.select(mean_half_up(F.col("s"), F.col("k"))).collect()]
    assert means == [Decimal("1.00"), Decimal("-0.51"), None]


def test_share_of_nothing_is_null(spark):
    row = spark.range(1).select(ratio_half_up(F.lit(5).cast("decimal(30,0)"), F.lit(0).cast("decimal(30,0)"))).first()
    assert row[0] is None


def test_names_outside_windows_1252_stay(spark):
    names = ["Łukasz", "漢字", "JosÃ©", None]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(repair_mojibake("n"))
    assert [r[0] for r in rows.collect()] == ["Łukasz", "漢字", "José", None]


def test_a_final_newline_is_not_part_of_a_date_or_salary(spark):
    row = spark.createDataFrame([("12/31/25\n", "2150\n")], "d string, s string").select(
        parse_short_date("d"), parse_salary("s")).first()
    assert tuple(row) == (None, None)


def test_null_profile_of_an_empty_table(spark):
    rows = null_profile(spark.createDataFrame([], "a int, b string")).collect()
    assert [(r["n_null"], r["pct_null"]) for r in rows] == [(0, None), (0, None)]


def test_final_newline_adds_no_line(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a\nb\n")
    assert [r["line"] for r in read_text_lines(spark, str(tmp_path)).orderBy("line_no").collect()] == ["a", "b"]


def test_appended_table_has_unique_ids(spark, odd_dir):
    jobs.payments_guarded_append(spark, odd_dir)
    folder = jobs.output_dir(spark, "guarded_append", fresh=False)
    written = spark.read.parquet(f"{folder}/*/payments/rows/*/*")
    repeated = written.groupBy(F.col("_metadata.file_path").substr(1, len(folder) + 30), "id").count().filter("count > 1")
    assert repeated.isEmpty()


def test_first_page_is_retried_and_its_size_is_the_step(monkeypatch):
    # Made-up server replies: one failure, then a page of 50 although 100 were asked for.
    replies = iter([(504, "busy"), (200, json.dumps({"result": {"total": 120, "records": [{}] * 50}}))])
    monkeypatch.setattr(rest, "fetch_page", lambda options, offset: next(replies))
    assert [p.offset for p in rest.RestPagesReader({"url": "x"}).partitions()] == [0, 50, 100]
    monkeypatch.setattr(rest, "fetch_page", lambda options, offset: (504, "busy"))
    with pytest.raises(RuntimeError):
        rest.RestPagesReader({"url": "x"}).partitions()


def test_a_given_total_does_not_change_the_step(monkeypatch):
    # Made-up server reply: a page of 100 although 500 were asked for.
    monkeypatch.setattr(rest, "fetch_page", lambda options, offset: (200, json.dumps({"result": {"total": 9, "records": [{}] * 100}})))
    assert [p.offset for p in rest.RestPagesReader({"url": "x", "limit": "500", "total": "250"}).partitions()] == [0, 100, 200]
