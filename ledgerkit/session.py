"""Spark session defaults and shared storage locations.

The library never hard-codes a cluster layout. ``build_session`` is a
convenience for scripts and tests; on a cluster the session comes from
``spark-submit`` and only the shared locations below are looked up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe expressions are written explicitly,
# AQE re-plans joins from runtime sizes (broadcast only below the threshold)
# and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage for one job; remove them once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Settings for a large cluster (hundreds of executors, tens of TB per job).
# Shuffles start wide and AQE coalesces them to ~256 MB partitions, so a
# stage neither spills from oversized partitions nor drowns in tiny tasks;
# skewed partitions above 5x the median (and 512 MB) are split; broadcasts
# stay under a measured 64 MB.
CLUSTER_CONF = {
    **DEFAULT_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerkit",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_by_value(module_name: str) -> None:
    """Send a module's code to Python workers inside the pickled tasks.

    Operators that run Python on executors (``mapInPandas``, Python data
    sources) keep their worker-side code in one self-contained module; with
    this, executors need not have the package installed or on their path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``. A local
    session may leave it out and then uses its warehouse folder; on a cluster
    that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir() if hasattr(
            spark.sparkContext, "getCheckpointDir") else None
    if not path and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_ledgerkit"
        spark.sparkContext.setCheckpointDir(path + "/_rdd_checkpoints")
    return path.rstrip("/")


def output_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the shared folder for one job's written tables.

    With ``fresh`` each call gets its own sub-folder, so repeated runs never
    overwrite a table another run may still be reading.
    """
    base = f"{shared_dir(spark)}/outputs/{name}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
