"""Continuous ingestion of payment deliveries with Structured Streaming.

``start_payment_stream`` runs a streaming query over any stream of payment
deliveries arriving in ``loaded_at`` order:

1. each micro-batch keeps the earliest delivery of every id within itself;
2. ids seen in earlier micro-batches are dropped by a keyed state store that
   the stream keeps on disk (RocksDB) and checkpoints by its changes;
3. ``process_batch`` writes the new fact rows, the batch's deltas (payments per
   month, count and total per merchant and day, payments per user: one
   ``GROUPING SETS`` aggregate, so one pass and one write), and alerts for
   users whose running count crosses a threshold in this batch.

Every output table is partitioned by ``batch_id`` and written with dynamic
partition overwrite, so re-running a batch after a failure replaces only
that batch's own partitions instead of adding to them; the checkpoint then resumes after the last
committed batch. Nothing is dropped for lateness: late payments simply add
to the deltas of the batch that brought them, and readers sum the deltas.

Scale notes: a micro-batch reads no earlier fact rows. A user's count before a
batch comes from the last snapshot of all users' counts, written every
``SNAPSHOT_EVERY`` batches, and the deltas since, so its cost does not grow
with the number of batches behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.functions.dates import month_start
from ledgerkit.session import ship_by_value

ALERT_THRESHOLD = 80
SNAPSHOT_EVERY = 50
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Schemas of the maintained tables (``fact`` has the payment columns plus batch_id).
# ``deltas`` holds one grouping set per ``kind``: 'month' (month), 'merchant_day'
# (business_id, day) and 'user' (user_id), each with a count and an amount total.
SCHEMAS = {
    "deltas": ("kind string, month date, business_id string, day date, user_id bigint, n bigint, "
               "total decimal(28,2), batch_id bigint"),
    "alerts": "user_id bigint, crossed_at timestamp_ntz, batch_id bigint",
    "user_counts": "user_id bigint, n bigint, batch_id bigint",
}


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _read_table(spark: SparkSession, root: str, table: str, schema: str | None = None) -> DataFrame | None:
    """A maintained table, or None before its first batch is written."""
    reader = spark.read.schema(schema or SCHEMAS[table])
    try:
        return reader.parquet(_path(root, table))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def _read_batches(spark: SparkSession, root: str, table: str, batches: range) -> DataFrame:
    """Rows of ``table`` written by some batches; only their folders are opened."""
    numbers = ",".join(map(str, batches))
    try:
        return (spark.read.schema(SCHEMAS[table]).option("basePath", _path(root, table))
                .parquet(f"{_path(root, table)}/batch_id={{{numbers}}}"))
    except AnalysisException as exc:
        if not numbers or "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], SCHEMAS[table])
        raise


def _write_batch(df: DataFrame, root: str, table: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(_path(root, table)))


def earliest_deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the earliest delivery of each id in a task (remaining
    ties by the other columns in name order, NULLs first)."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([*(kept.to_batches() if kept else []), batch])
        ties = sorted(c for c in rows.column_names if c not in ("id", "loaded_at"))
        keyed = rows.append_column("_undated", pc.is_null(rows["loaded_at"]).cast(pa.int8()))
        order = pc.sort_indices(keyed, [(c, "ascending") for c in ("id", "_undated", "loaded_at", *ties)], null_placement="at_start")
        rows = rows.take(order)
        ids = rows["id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        kept = rows.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[: len(ids)]))
    if kept is not None:
        yield from kept.to_batches()


def new_payments(deliveries: DataFrame) -> DataFrame:
    """The first delivery of every id of a stream; later ones are dropped, however late they come."""
    return (deliveries.repartition("id").mapInArrow(earliest_deliveries, deliveries.schema)
            .dropDuplicates(["id"]))


def user_counts(spark: SparkSession, root: str, batch_id: int, every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Payments of every user in the batches before ``batch_id``, from the last snapshot and the deltas since."""
    snapshot = batch_id - batch_id % every
    since = _read_batches(spark, root, "deltas", range(snapshot, batch_id)).filter(F.col("kind") == "user")
    return (_read_batches(spark, root, "user_counts", range(snapshot, snapshot + 1)).select("user_id", "n")
            .unionByName(since.select("user_id", "n")).groupBy("user_id").agg(F.sum("n").alias("n")))


def process_batch(new: DataFrame, batch_id: int, root: str, threshold: int = ALERT_THRESHOLD,
                  every: int = SNAPSHOT_EVERY) -> None:
    """Apply one micro-batch of new payments to the tables under ``root``."""
    spark = new.sparkSession
    new = new.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
    try:
        _write_batch(new, root, "fact")
        _write_batch(batch_deltas(new), root, "deltas")
        if batch_id and batch_id % every == 0:
            before = user_counts(spark, root, batch_id - 1, every).unionByName(
                _read_batches(spark, root, "deltas", range(batch_id - 1, batch_id)).filter(F.col("kind") == "user")
                .select("user_id", "n")).groupBy("user_id").agg(F.sum("n").alias("n"))
            _write_batch(before.withColumn("batch_id", F.lit(batch_id).cast("bigint")), root, "user_counts")
        users = new.filter(F.col("user_id").isNotNull())
        prior = (user_counts(spark, root, batch_id, every).join(users.select("user_id").distinct(), "user_id", "left_semi")
                 .withColumnRenamed("n", "_prior"))
        # Only a user's first threshold + 1 rows of the batch can be the one
        # that crosses; the literal limit lets Spark keep at most that many
        # rows per user before shuffling.
        first_rows = (users.withColumn("_rn", F.row_number().over(
                          Window.partitionBy("user_id").orderBy("loaded_at", "id")))
                      .filter(F.col("_rn") <= threshold + 1))
        alerts = (first_rows.join(prior, "user_id", "left")
                  .filter(F.coalesce("_prior", F.lit(0)) + F.col("_rn") == threshold + 1)
                  .select("user_id", F.col("loaded_at").alias("crossed_at"), "batch_id"))
        _write_batch(alerts, root, "alerts")
    finally:
        new.unpersist()


def batch_deltas(new: DataFrame) -> DataFrame:
    """Per-batch counts and totals by month, by merchant and day, and by user,
    as one ``GROUPING SETS`` aggregate. Groups that stem from a NULL time or
    user are dropped; a NULL merchant id is kept as its own group."""
    keyed = new.select("batch_id", month_start("timestamp").alias("month"), "business_id",
                       F.to_date("timestamp").alias("day"), "user_id", "amount")
    sets = [["batch_id", "month"], ["batch_id", "business_id", "day"], ["batch_id", "user_id"]]
    agg = keyed.groupingSets(sets, "batch_id", "month", "business_id", "day", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.grouping("month").alias("_gm"), F.grouping("day").alias("_gd"), F.grouping("user_id").alias("_gu"))
    kind = (F.when(F.col("_gm") == 0, F.lit("month")).when(F.col("_gd") == 0, F.lit("merchant_day"))
             .otherwise(F.lit("user")))
    out = agg.withColumn("kind", kind)
    keep = (((F.col("kind") == "month") & F.col("month").isNotNull())
            | ((F.col("kind") == "merchant_day") & F.col("day").isNotNull())
            | ((F.col("kind") == "user") & F.col("user_id").isNotNull()))
    return out.filter(keep).select("kind", "month", "business_id", "day", "user_id", "n", "total", "batch_id")


def start_payment_stream(deliveries: DataFrame, root: str, checkpoint: str,
                         threshold: int = ALERT_THRESHOLD, available_now: bool = True,
                         query_name: str | None = None) -> StreamingQuery:
    """Start the ingestion query over the streaming DataFrame ``deliveries``.

    ``checkpoint`` keeps the stream's progress; restarting with the same
    checkpoint resumes after the last committed micro-batch.
    """
    spark = deliveries.sparkSession
    writer = (new_payments(deliveries).writeStream
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root, threshold))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A query keeps the settings it starts with; other queries keep theirs.
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# --------------------------------------------------------------------------
# Readers of the maintained results


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    df = _read_table(spark, root, table)
    return df if df is not None else spark.createDataFrame([], SCHEMAS[table])


def ingested_payments(spark: SparkSession, root: str) -> DataFrame:
    """The fact table: the first delivery of every id, all columns unchanged."""
    return spark.read.parquet(_path(root, "fact")).drop("batch_id")


def _deltas(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return _read(spark, root, "deltas").filter(F.col("kind") == kind)


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return (_deltas(spark, root, "month").groupBy("month")
            .agg(F.sum("n").cast("bigint").alias("n_payments")))


def merchant_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return (_deltas(spark, root, "merchant_day").groupBy("business_id", "day")
            .agg(F.sum("n").cast("bigint").alias("n_payments"),
                 F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("total")))


def heavy_user_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerted users with their final payment count and the crossing time."""
    counts = _deltas(spark, root, "user").groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_payments"))
    alerts = _read(spark, root, "alerts").select("user_id", "crossed_at")
    return alerts.join(counts, "user_id").select("user_id", "n_payments", "crossed_at")


ship_by_value(__name__)
