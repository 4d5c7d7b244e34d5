"""Streaming ingestion: per-batch idempotence, first-delivery rule, late
rows, alerts, and stop/restart from the checkpoint. Rows are built here."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerkit.streaming import payments as stream

SCHEMA = ("id string, card_id string, business_id string, timestamp timestamp_ntz, amount decimal(18,2), "
          "declined boolean, product_ids string, user_id bigint, lat double, longitude double, "
          "discount_amount decimal(18,2), tax_amount decimal(18,2), shipping_amount decimal(18,2), "
          "channel string, campaign_id string, device_type string, is_international boolean, "
          "decline_reason string, distance_km double, loaded_at timestamp_ntz")


def _row(pid, user, ts, loaded, amount, merchant="b-1"):
    return (pid, "CcU-1", merchant, ts, None if amount is None else Decimal(amount), False, "1", user,
            0.0, 0.0, None, None, None, "online", None, "mobile", False, None, 1.0, loaded)


def _deliveries():
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(6):  # user 7 pays six times; the third payment crosses threshold 2
        rows.append(_row(f"p{i}", 7, t0 + dt.timedelta(days=i), t0 + dt.timedelta(days=i, hours=1), "10.00"))
    rows.append(_row("p0", 7, t0, t0 + dt.timedelta(days=9), "99.00"))      # later correction: ignored
    rows.append(_row("p1", 7, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=1, hours=1), "10.00"))  # copy
    rows.append(_row("late", 8, dt.datetime(2020, 5, 5), t0 + dt.timedelta(days=10), None))  # very late
    rows.append(_row("x", None, t0, t0 + dt.timedelta(days=3), "5.00", "b-2"))
    return rows


def _stream(spark, rows, n, folder, run=True):
    """The tables of a stream that takes the rows in ``n`` micro-batches."""
    rows = sorted(rows, key=lambda r: (r[-1], r[0]))
    size = -(-len(rows) // n)
    for i in range(0, len(rows), size):
        path = f"{folder}/landing/part-{i:03d}.parquet"
        spark.createDataFrame(rows[i:i + size], SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
    source = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1) \
                  .option("recursiveFileLookup", True).parquet(f"{folder}/landing")
    if run:
        stream.start_payment_stream(source, f"{folder}/tables", f"{folder}/checkpoint", threshold=2).awaitTermination()
    return source, f"{folder}/tables"


def _snapshot(spark, root):
    return (sorted(tuple(r) for r in stream.ingested_payments(spark, root).select("id", "amount").collect()),
            sorted(tuple(r) for r in stream.monthly_activity(spark, root).collect()),
            sorted(tuple(r) for r in stream.merchant_daily_totals(spark, root).collect()),
            sorted(tuple(r) for r in stream.heavy_user_alerts(spark, root).collect()))


def test_batches_apply_once_and_rerun_safely(spark, tmp_path):
    _, root = _stream(spark, _deliveries(), 4, str(tmp_path))
    first = _snapshot(spark, root)
    for batch_id in (1, 3):                                    # batches re-executed after a failure
        rows = spark.read.parquet(f"{root}/fact").filter(F.col("batch_id") == batch_id).drop("batch_id").collect()
        stream.process_batch(spark.createDataFrame(rows, SCHEMA), batch_id, root, threshold=2)
    assert _snapshot(spark, root) == first
    fact, monthly, daily, alerts = first
    assert [r[0] for r in fact] == ["late", "p0", "p1", "p2", "p3", "p4", "p5", "x"]
    assert dict(fact)["p0"] == Decimal("10.00")
    assert (dt.date(2020, 5, 1), 1) in monthly
    assert ("b-1", dt.date(2020, 5, 5), 1, Decimal("0.00")) in daily
    assert alerts == [(7, 6, dt.datetime(2024, 1, 3, 1))]


def test_same_result_for_any_batch_size(spark, tmp_path):
    results = [_snapshot(spark, _stream(spark, _deliveries(), n, str(tmp_path / f"t{n}"))[1]) for n in (1, 3, 7)]
    assert results[0] == results[1] == results[2]


def test_stop_and_restart_from_checkpoint(spark, tmp_path):
    source, root = _stream(spark, _deliveries(), 5, str(tmp_path), run=False)
    ckpt = str(tmp_path / "checkpoint")
    q = stream.start_payment_stream(source, root, ckpt, threshold=2)
    while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    q.stop()                                                   # stop part-way
    stream.start_payment_stream(source, root, ckpt, threshold=2).awaitTermination()
    expected = _stream(spark, _deliveries(), 1, str(tmp_path / "expected"))[1]
    assert _snapshot(spark, root) == _snapshot(spark, expected)
    assert stream.ingested_payments(spark, root).groupBy("id").count().filter(F.col("count") > 1).count() == 0


def test_user_counts_read_few_batches_however_many_came_before(spark, tmp_path):
    """Made-up payments: one a batch, all of one user; the seventh crosses the threshold."""
    root, t0 = str(tmp_path / "tables"), dt.datetime(2024, 1, 1)
    for i in range(9):
        t = t0 + dt.timedelta(days=i)
        stream.process_batch(spark.createDataFrame([_row(f"p{i}", 7, t, t, "1.00")], SCHEMA), i, root, threshold=6, every=3)
    for i in range(1, 9):
        counts = stream.user_counts(spark, root, i, every=3)
        assert [tuple(r) for r in counts.collect()] == [(7, i)]
        assert len({f.split("batch_id=")[0] + f.split("batch_id=")[1][:1] for f in counts.inputFiles()}) <= 3
    assert [r.crossed_at for r in stream.heavy_user_alerts(spark, root).collect()] == [t0 + dt.timedelta(days=6)]


def test_the_earliest_delivery_of_a_batch_wins(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [_row("a", 1, t, t + dt.timedelta(hours=h), amount) for h, amount in ((3, "3"), (1, "2"), (1, None), (2, "1"))]
    rows += [_row("b", 1, t, None, "1"), _row("b", 1, t, t, "9")]
    kept = spark.createDataFrame(rows, SCHEMA).repartition("id").mapInArrow(stream.earliest_deliveries, SCHEMA).collect()
    assert sorted((r.id, r.amount) for r in kept) == [("a", None), ("b", Decimal("9.00"))]
