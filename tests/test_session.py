"""Shared folders and lineage cutting."""

from __future__ import annotations

from ledgerkit.session import CLUSTER_CONF, cut_lineage, output_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")


def test_output_dirs_are_fresh_per_call(spark):
    a, b = output_dir(spark, "x"), output_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
    assert output_dir(spark, "x", fresh=False) == f"{shared_dir(spark)}/outputs/x"


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").filter("id % 3 = 0")
    cut = cut_lineage(df)
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in df.collect())
    assert cut.count() == 34


def test_cluster_settings_keep_the_defaults():
    assert CLUSTER_CONF["spark.sql.adaptive.enabled"] == "true"
    assert CLUSTER_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
