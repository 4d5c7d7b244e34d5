"""The command-line entry: listing jobs and running one into a new folder."""

from __future__ import annotations

from ledgerkit.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "country_concentration" in names and "clean_employees" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job_into_a_new_folder(spark, sf001, tmp_path, capsys):
    out = tmp_path / "result"
    assert main(["monthly_activity", sf001, "--output", str(out), "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(str(out))
    assert back.columns == ["month", "n_payments"] and back.count() > 100
    assert "wrote" in capsys.readouterr().out
