"""Continuous readiness: per-process stage state kept from a stream of events.

A streaming aggregation keeps, for each process and stage, the earliest start,
the latest finish and the latest error (by time, then arrival).  None of them
depends on arrival order or on replays, so late and repeated events are
harmless.  A process is reported only once its seed event has arrived; its
readiness is derived anew whenever an event for it arrives.  State lives in the
state store (RocksDB when configured) and survives a restart from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runledger.functions import states
from runledger.operators.stages import next_stage
from runledger.schemas import FETCH, STAGES
from runledger.streaming.batches import write_once


def readiness_updates(events: DataFrame) -> DataFrame:
    """Streaming DataFrame of (process_id, ready_for, seen) updates from a stream of events.

    ``seen`` is the time of the process's latest event.
    """
    kind, folds = F.lower("kind"), []
    for stage in STAGES:
        of = lambda name: (F.col("stage_name") == stage) & (kind == name)
        folds += [
            F.min(F.when(of("start"), F.col("ts"))).alias(f"{stage}_start"),
            F.max(F.when(of("finish"), F.col("ts"))).alias(f"{stage}_end"),
            F.max(F.when(of("error"), F.struct("ts", "seq", "error")))["error"].alias(f"{stage}_error"),
        ]
    state = events.groupBy("process_id").agg(F.bool_or(kind == "seed").alias("seeded"), F.max("ts").alias("seen"), *folds)
    flags = [
        state_of(stage).alias(f"{stage}_{state_of.__name__}")
        for stage in STAGES
        for state_of in (states.pending, states.touched, states.finished, states.succeeded)
    ]
    return state.filter("seeded").select("process_id", "seen", (~states.touched(FETCH)).alias("fetch_unstarted"), *flags).select(
        "process_id", next_stage().alias("ready_for"), "seen"
    )


def start_continuous_readiness(
    spark: SparkSession,
    events_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over event files in ``events_dir`` (columns of stage_events plus ``seq``)."""
    schema = "process_id string, stage_name string, kind string, ts timestamp, error string, seq bigint"
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(events_dir)
    out = output_dir.rstrip("/")

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("batch", F.lit(batch_id)), f"{out}/batch={batch_id}")

    writer = (
        readiness_updates(events).writeStream.outputMode("update").foreachBatch(emit)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_readiness(spark: SparkSession, output_dir: str) -> DataFrame:
    """Latest reported readiness of every seeded process."""
    rows = spark.read.parquet(output_dir)
    return rows.groupBy("process_id").agg(F.max_by("ready_for", "batch").alias("ready_for"))
