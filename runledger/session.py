"""Spark session settings the jobs are written for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# splitting and partition coalescing, and no speculative duplicates of tasks
# that have side effects (file copies, uploads, tool runs).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.speculation": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Settings for large inputs (tens of terabytes on hundreds of executors):
# many shuffle partitions that adaptive execution coalesces to about 256 MB
# each, input splits of 256 MB, skewed partitions split once they exceed five
# times the median and 256 MB, and a broadcast limit that keeps broadcast
# tables well inside executor memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(
    master: str | None = None, app_name: str = "runledger", cluster: bool = False, **conf
) -> SparkSession:
    """Return a session with the recommended settings plus ``conf`` overrides.

    ``cluster`` adds ``CLUSTER_CONF`` for large inputs.  Keys use Spark's
    names; pass them as a dict (``**{"spark.sql.shuffle.partitions": "64"}``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, applied to the context.

    Jobs cut lineage with reliable checkpoints there; the folder is never
    chosen by the library itself.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (set by the cluster); jobs use
    it for intermediate tables that cut lineage.  It is never machine-local.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/runledger-{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back.

    Cuts lineage so that later steps reuse the rows instead of computing them
    again, also after an executor is lost, and gives the planner their true
    size.  Use it for results that several later steps read.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
