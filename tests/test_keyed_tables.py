"""Tables in hash partitions: what a change rewrites, and what readers see of changes that fail."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerkit.sources.keyed_tables import KeyedTable

SCHEMA = "id long, value string"


def files(root: Path) -> set[str]:
    return {str(p) for p in root.rglob("part-*.parquet") if "/rows/" in str(p)}


def replace(current, rows):
    return current.join(rows, "id", "left_anti").unionByName(rows)


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", SCHEMA, parts=50)
    table.append(spark.range(5000).select("id", F.lit("old").alias("value")))
    return table


def in_use(table) -> set[str]:
    return {r.path for r in table.read().select(F.col("_metadata.file_path").alias("path")).distinct().collect()}


def test_a_merge_rewrites_only_the_partitions_of_its_keys(spark, table):
    before = in_use(table)
    batch = spark.createDataFrame([(i, "new") for i in range(9)] + [(9999, "new")], SCHEMA)
    touched = table.parts_of(batch)
    table.merge(batch, replace)
    kept = before & in_use(table)
    assert len(kept) == len(before) - len(touched) >= 40
    assert {r.id for r in table.read().filter("value = 'new'").collect()} == {*range(9), 9999}
    assert table.read().count() == table.read().select("id").distinct().count() == 5001
    assert {r.id for r in table.read(keys=batch).collect()} >= {*range(9), 9999} and table.read(keys=batch).count() < 1500


def test_an_append_keeps_every_file(spark, table):
    before = in_use(table)
    table.append(spark.createDataFrame([(None, "no key"), (7000, None)], SCHEMA))
    assert before < in_use(table) and table.read().count() == 5002
    assert {r.value for r in table.read(keys=spark.createDataFrame([(None,)], "id long")).filter("id IS NULL").collect()} == {"no key"}


def test_a_change_that_fails_leaves_the_table_as_it_was(spark, table):
    def broken(current, rows):
        return replace(current, rows).withColumn("value", F.raise_error(F.lit("made up to fail")))

    batch = spark.createDataFrame([(1, "new")], SCHEMA)
    version = table.version()
    with pytest.raises(Exception, match="made up to fail"):
        table.merge(batch, broken)
    assert table.version() == version and table.read().filter("value <> 'old'").isEmpty()
    table.merge(batch, replace)
    assert [r.id for r in table.read().filter("value <> 'old'").collect()] == [1]


def test_a_table_can_be_empty(spark, table, tmp_path):
    assert KeyedTable(spark, str(tmp_path / "none"), "id", SCHEMA).read().isEmpty()
    table.merge(table.read(), lambda current, rows: current.limit(0))
    assert table.read().isEmpty() and table.read().columns == ["id", "value"]
    table.append(spark.createDataFrame([(1, "x")], SCHEMA))
    assert table.read().count() == 1
