"""Document statistics against a plain version, the trees' constraints, and accuracy on texts held out from training."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerkit.llm import boosted_trees, quality_rules, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str | None) -> tuple:
    """The five statistics and whether the fixed limits fail."""
    words = WORD.findall(text or "")
    lines, seen, repeated_lines = (text or "").split("\n"), set(), 0
    for line in lines:
        repeated_lines += bool(WORD.search(line)) and line in seen
        seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    n = len(words)
    return (n, sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), repeated_lines, len(covered),
            n < 10 or 100 * len(covered) > 20 * n)


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: NULL, empty, blank, repeated lines and passages, wide characters, one very long."""
    long = " ".join(str(i * i % 9973) for i in range(60_000))
    rows = [None, "", " \n\n ", "\n", "one", "a b c d", "a b c d e", "a b c d e a b c d e", "x\nx\nx\n\n\n", "x \nx\nX\n", "é# ñ|ñ <漢字>\r\né# ñ|ñ <漢字>",
            "a a a a a a a", "1 2 3 4 5 6 7 8 9 10 2 3 4 5 6 11 12 13", long, long + "\n" + long, "end\n", "end", "end"]
    return spark.createDataFrame([(i, t, "?") for i, t in enumerate(rows)] + [(3, "\n", "?")], "doc_id long, text string, score string")


def test_statistics_equal_the_plain_version(spark, texts):
    model = quality_rules.fit_rules(texts, spark.createDataFrame([], "doc_id long, quality int"))
    found = quality_rules.judge_quality(texts.repartition(2), model).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted((r.doc_id, *measured(r.text)) for r in texts.collect())
    assert all(r.kept == (not r.base_failed) and r.score == 0.5 for r in found)
    assert quality_rules.judge_quality(texts.limit(0), model).isEmpty()


def test_constrained_features_never_turn_the_score_around():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 3))
    chance = 1 / (1 + np.exp(2 * x[:, 0] - x[:, 1] - x[:, 2] ** 2 + 1))
    y = (rng.random(6000) < chance).astype(float)
    grid = np.linspace(-3, 3, 200)

    def turns(model: boosted_trees.Trees) -> int:
        """Steps against the wanted direction along two features."""
        wrong = 0
        for row in x[:40]:
            for feature, direction in ((0, -1), (1, 1)):
                moved = np.tile(row, (200, 1))
                moved[:, feature] = grid
                wrong += (np.diff(model.scores(moved)) * direction < -1e-12).sum()
        return wrong

    model = boosted_trees.train(x[:4000], y[:4000], np.array([-1, 1, 0]))
    assert turns(model) == 0 < turns(boosted_trees.train(x[:4000], y[:4000], np.zeros(3)))
    right = lambda p: ((p[4000:] >= 0.5) == y[4000:]).mean()
    assert right(model.scores(x)) > right(chance) - 0.03


def test_held_out_texts_are_judged_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (queries.table(spark, folder, name) for name in ("documents", "labels"))
    model = quality_rules.fit_rules(docs, labels.filter("doc_id % 3 <> 0"))
    judged = quality_rules.judge_quality(docs, model).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    right = judged.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).collect()
    assert {q for q, _ in right} == {0, 1} and all(share > 0.95 for _, share in right), right


def test_verdicts_of_all_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in queries.table(spark, odd_dir, "documents").collect()}
    found = queries.rule_verdicts(spark, odd_dir).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == {i: measured(t) for i, t in texts.items()}
    assert all(r.kept == (not r.base_failed and r.score >= 0.5) for r in found)
