"""Reusable operators on small rows built here, against pandas or plain Python."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from ledgerkit.operators import common, dedup, reshape, stats


def test_exact_quantiles_match_pandas(spark):
    values = [5.0, 1.0, 1.0, 2.0, 8.0, 8.0, 8.0, None, 3.5, 13.0, -4.0]
    groups = ["a", "a", "b", "a", "b", "b", "a", "a", "b", "b", "a"]
    df = spark.createDataFrame(list(zip(groups, values)), "g string, v double")
    got = {r.g: r for r in stats.exact_quantiles(df, ["g"], "v", {"q1": .25, "m": .5, "q3": .75}).collect()}
    pdf = pd.DataFrame({"g": groups, "v": values})
    for g, s in pdf.groupby("g")["v"]:
        s = s.dropna()
        assert got[g].n == len(s)
        for name, p in [("q1", .25), ("m", .5), ("q3", .75)]:
            assert math.isclose(getattr(got[g], name), s.quantile(p))


def test_box_stats_whiskers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([("x", float(v)) for v in vals], "g string, v double")
    r = stats.box_stats(df, ["g"], "v").collect()[0]
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (1.0, 8.0, 1)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (5.0,), (9.999,), (None,)], "x double")
    got = sorted((r.bin, r.n) for r in stats.histogram(df, "x", 2).collect())
    assert got == [(1, 1), (2, 3)]
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [(r.bin, r.n) for r in stats.histogram(same, "x", 5).collect()] == [(1, 2)]


def test_kernel_density_integrates_to_one(spark):
    rows = [("a", float(v)) for v in [1, 2, 2, 3, 7, 9, 10]]
    dens = stats.kernel_density(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", 400)
    pts = sorted((r.x, r.density) for r in dens.collect())
    area = sum((x2 - x1) * (d1 + d2) / 2 for (x1, d1), (x2, d2) in zip(pts, pts[1:]))
    assert 0.6 < area < 1.0          # mass inside [min, max] only
    assert len(pts) == 400


def test_value_counts_and_arg_extreme(spark):
    df = spark.createDataFrame([("t1", 3, 1), ("t2", 5, 2), ("t3", 5, 3), ("t1", 1, 4), (None, 9, 5)],
                               "team string, goals int, seq int")
    assert [tuple(r) for r in common.value_counts(df, "team").collect()] == [("t1", 2), ("t2", 1), ("t3", 1)]
    best = common.arg_extreme(df.filter("team is not null"), "team", "goals", "seq").collect()[0]
    worst = common.arg_extreme(df, "team", "goals", "seq", largest=False).collect()[0]
    assert (best.team, best.goals) == ("t2", 5) and (worst.team, worst.goals) == ("t1", 1)


def test_cumulative_share_ends_at_100(spark):
    df = spark.createDataFrame([("a", 50.0), ("b", 30.0), ("c", 20.0), ("d", 30.0)], "k string, v double")
    got = [(r.k, r.cum_pct) for r in common.cumulative_share(df, "v", "k").orderBy("cum_pct").collect()]
    assert got == [("a", 38.46), ("b", 61.54), ("d", 84.62), ("c", 100.0)]


def test_bin_quantile_matches_pandas_qcut(spark):
    # 11 values: no tercile edge falls exactly on a value, where pandas'
    # float positions (3.0000000000000004) would move it up a bin.
    vals = [1.0, 3.0, 5.0, 6.0, 9.0, 11.0, 12.0, 20.0, 21.0, 40.0, 41.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = {r.x: r.band for r in common.bin_quantile(df, "x", ["low", "medium", "high"], "band").collect()}
    want = pd.qcut(pd.Series(vals), 3, labels=["low", "medium", "high"])
    assert [got[v] for v in vals] == list(want) and got[None] is None


def test_sort_sample_union_validate(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(["Sunday", "Monday", "Friday", "Funday"])],
                               "i int, day string")
    order = [r.day for r in common.sort_by_category(df, "day", ["Monday", "Friday", "Sunday"]).collect()]
    assert order == ["Monday", "Friday", "Sunday", "Funday"]
    big = spark.range(1000).withColumn("id", F.col("id").cast("string"))
    a = {r.id for r in common.sample_n(big, 10, "id", seed=7).collect()}
    b = {r.id for r in common.sample_n(big.repartition(13), 10, "id", seed=7).collect()}
    assert a == b and len(a) == 10
    matches = spark.createDataFrame([("A", 2, 1, "B")], "home string, hg int, ag int, away string")
    roles = [{"team": F.col("home"), "gf": F.col("hg")}, {"team": F.col("away"), "gf": F.col("ag")}]
    assert sorted(tuple(r) for r in common.union_roles(matches, [], roles).collect()) == [("A", 2), ("B", 1)]
    chk = spark.createDataFrame([(5, 1), (-1, 2), (None, 1), (2, 9)], "e int, l int")
    reason = common.validate_rules([("e", F.col("e") >= 0), ("l", F.col("l").between(0, 3))])
    assert [r.r for r in chk.select(reason.alias("r")).collect()] == [None, "e", "e", "l"]


def test_dedup_helpers(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d")],
                               "k int, v string")
    assert dedup.count_duplicates(df).collect()[0].n_surplus == 2
    assert dedup.count_duplicates(df, ["k"]).collect()[0].n_surplus == 3
    assert sorted(r.v for r in dedup.list_duplicates(df, ["k"]).collect()) == ["a", "a", "b"]


def test_margins_are_means_of_rows(spark):
    df = spark.createDataFrame([("D", "X", 10.0), ("D", "X", 20.0), ("D", "Y", 60.0), ("H", "X", 30.0),
                                (None, "X", 99.0)], "g string, c string, v double")
    got = {(r.g, r.c): r.avg for r in reshape.mean_with_margins(df, "g", "c", "v").collect()}
    pdf = pd.DataFrame({"g": ["D", "D", "D", "H"], "c": ["X", "X", "Y", "X"], "v": [10.0, 20.0, 60.0, 30.0]})
    want = pd.pivot_table(pdf, values="v", index="g", columns="c", aggfunc="mean", margins=True,
                          margins_name="All")
    for (g, c), v in got.items():
        assert math.isclose(v, want.loc[g, c])
    assert len(got) == 3 + 2 + 2 + 1


def test_mutations(spark):
    from ledgerkit.operators import mutate
    df = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None)], "id int, s string, x double")
    upd = mutate.update_where(df, F.col("x") > 1.5, {"s": "big", "x": F.col("x") * 2})
    assert sorted(tuple(r) for r in upd.collect()) == [(1, "a", 1.0), (2, "big", 4.0), (3, "c", None)]
    kept = mutate.delete_where(df, F.col("s") == "a")          # NULL predicate keeps the row
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    more = mutate.insert_rows(df, spark.createDataFrame([(9,)], "id long"))
    assert more.columns == df.columns and more.filter("id = 9 and s is null and x is null").count() == 1
    wider = mutate.add_column(df, "new_date", "date")
    assert dict(wider.dtypes)["new_date"] == "date"
    assert mutate.drop_columns(wider, ["x", "new_date"]).columns == ["id", "s"]


def test_first_event_and_earliest(spark):
    df = spark.createDataFrame([("u", 3, "b"), ("u", 1, "z"), ("u", 1, "a"), ("v", None, "q"), ("v", 2, "r")],
                               "k string, t int, id string")
    first = {(r.k, r.id) for r in dedup.flag_first_event(df, "k", "t", "id").filter("is_first").collect()}
    assert first == {("u", "a"), ("v", "r")}
    early = {(r.k, r.id) for r in dedup.earliest_per_key(df, ["k"], "t", ["id"]).collect()}
    assert early == first


def test_key_difference_and_unmatched(spark):
    from ledgerkit.operators.relational import key_difference
    a = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "c string")
    b = spark.createDataFrame([("y",), ("z",)], "c string")
    assert [r.c for r in key_difference(a, b, "c").collect()] == ["x"]
    assert [r.c for r in key_difference(b, a, "c").collect()] == ["z"]
    assert [tuple(r) for r in common.audit_unmatched(a, "c", b, "c").collect()] == [("x", 1)]


def test_required_fields_first_valid_transform(spark):
    df = spark.createDataFrame([("g", 1, 10.0), ("g", 2, None), ("g", 3, 30.0), ("h", 4, 5.0), (None, 5, 7.0)],
                               "grp string, seq int, v double")
    complete, missing = common.require_fields(df, ["grp", "v"])
    assert complete.count() == 3 and sorted(r.seq for r in missing.collect()) == [2, 5]
    first = common.first_n_valid(df, F.col("v") > 6, ["seq"], 1, groups=["grp"])
    assert sorted([(r.grp, r.seq) for r in first.collect()], key=str) == sorted([("g", 1), (None, 5)], key=str)
    means = {r.seq: r.m for r in common.group_transform(df, ["grp"], "v", "m").collect()}
    assert means[2] == 20.0 and means[4] == 5.0 and means[5] is None
    medians = {r.seq: r.m for r in common.group_transform(df, ["grp"], "v", "m", fn="median").collect()}
    assert medians[1] == 20.0
    filled = [r.x for r in df.select(common.impute_constant("v", 0, "int").alias("x")).orderBy("seq").collect()]
    assert filled == [10, 0, 30, 5, 7]
    flags = df.select(common.check_consistency([("big", F.col("v") > 8), ("g", F.col("grp") == "g")]).alias("f"))
    assert [list(r.f) for r in flags.orderBy(F.col("f").cast("string")).collect()][:2] == [[], []]


def test_text_helpers(spark):
    from ledgerkit.functions.text import normalize_label, remove_all, strip
    df = spark.createDataFrame([(" Insufficient  Funds \t",), (None,)], "s string")
    r = df.select(normalize_label("s").alias("a"), remove_all("s", "Funds", " ").alias("b"),
                  strip("s").alias("c")).collect()
    assert (r[0].a, r[0].b, r[0].c) == ("insufficient__funds_\t", "Insufficient\t", "Insufficient  Funds")
    assert (r[1].a, r[1].b, r[1].c) == (None, None, None)


def test_quantiles_with_many_distinct_values(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    hot = rng.lognormal(3, 2, 15000)                  # heavy tail: most values in the low buckets
    cold = np.round(rng.normal(50, 5, 5000), 1)       # many ties
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in stats.exact_quantiles(df, ["g"], "v", {"a": .01, "b": .5, "c": .999}).collect()}
    for name, vals in [("hot", hot), ("cold", cold), ("one", np.array([4.0]))]:
        assert got[name].n == len(vals)
        for label, p in [("a", .01), ("b", .5), ("c", .999)]:
            assert math.isclose(getattr(got[name], label), float(np.quantile(vals, p)), rel_tol=1e-12)
    overall = stats.exact_quantiles(df, [], "v", {"m": .5}).collect()[0].m
    assert math.isclose(overall, float(np.quantile(np.concatenate([hot, cold, [4.0]]), .5)), rel_tol=1e-12)


def test_routes_and_strict_lookup(spark):
    import pytest
    from pyspark.errors import PySparkException

    from ledgerkit.operators.relational import lookup, rule_table
    from ledgerkit.plans.routes import greedy_routes
    # Made-up cities for the test.
    names = ["A", "B", "C", "D"]
    dist = spark.createDataFrame([(a, b, float(abs(i - j))) for i, a in enumerate(names)
                                  for j, b in enumerate(names)], "src string, dst string, dist double")
    reached = {r.destination: (r.path, r.distance) for r in greedy_routes(dist, excluded=()).collect() if r.origin == "B"}
    assert reached["D"] == (["B", "A", "C", "D"], 4.0) and reached["B"] == (["B"], 0.0)
    assert greedy_routes(dist, excluded=("D",)).count() == 9
    rules = rule_table(spark, {1: {"label": "one"}, 2: {"label": "two"}}, "code int, label string")
    rows = spark.createDataFrame([(1,), (3,)], "c int")
    assert sorted((r.c, r.label) for r in lookup(rows, rules, "c", "code").collect()) == [(1, "one"), (3, None)]
    with pytest.raises(PySparkException):
        lookup(rows, rules, "c", "code", on_missing="error").collect()


def test_both_ways_to_walk_give_the_same_routes(spark):
    """Made-up distances with ties, missing pairs, and an island."""
    import random

    from ledgerkit.plans.routes import greedy_routes
    draw = random.Random(5)
    names = [f"city {i:02d}" for i in range(14)]
    pairs = [(a, b, None if draw.random() < 0.1 else float(draw.randint(1, 9))) for a in names for b in names]
    pairs = [(a, b, None if "city 07" in (a, b) else d) for a, b, d in pairs]
    dist = spark.createDataFrame(pairs, "src string, dst string, dist double")

    def walked(origin):
        path, total = [origin], 0.0
        while True:
            free = [(d, b) for a, b, d in pairs if a == path[-1] and b not in path and d is not None]
            if not free:
                return path, total
            total, path = total + min(free)[0], [*path, min(free)[1]]

    found = [{(r.origin, r.destination): (list(r.path), r.n_hops, r.distance) for r in greedy_routes(dist, (), cities).collect()}
             for cities in (1000, 3)]
    assert found[0] == found[1]
    for origin in names:
        path, total = walked(origin)
        assert found[0][origin, path[-1]] == (path, len(path) - 1, total)
        assert sum(o == origin for o, _ in found[0]) == len(path)


def test_visited_cities_beyond_one_number_of_bits(spark):
    from ledgerkit.plans.routes import _mark, _marked
    numbers = [0, 63, 64, 127, 130]
    visited = F.array_repeat(F.lit(0).cast("bigint"), 3)
    for number in numbers:
        visited = _mark(visited, F.lit(number).cast("bigint"))
    found = spark.range(192).filter(_marked(visited, F.col("id"))).collect()
    assert [r.id for r in found] == numbers
