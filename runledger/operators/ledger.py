"""Bulk updates of the ledger and attribute tables.

Each update returns the table's next contents as a lazy DataFrame: new values
are reduced to one row per process first, then left-joined, so a process with
many receipts or files never multiplies ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import states
from runledger.schemas import ARCHIVE, RESULT_SLOTS


def first_records(ledger: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each process's row with the smallest report id; a row without one counts if there is no other."""
    order = F.struct(F.col("process_report_id").isNull(), "process_report_id")
    return ledger.groupBy("process_id").agg(F.min_by(F.struct(*columns), order).alias("first")).select("process_id", "first.*")


def record_accessions(ledger: DataFrame, parsed_receipts: DataFrame) -> DataFrame:
    """Store analysis and submission accessions from receipts, each independently."""
    new = parsed_receipts.groupBy("process_id").agg(
        F.max(F.nullif("analysis_id", F.lit(""))).alias("_analysis"),
        F.max(F.nullif("submission_id", F.lit(""))).alias("_submission"),
    )
    return ledger.join(new, "process_id", "left").select(
        "process_report_id",
        "process_id",
        F.coalesce("_analysis", "analysis_id").alias("analysis_id"),
        F.coalesce("_submission", "submission_id").alias("submission_id"),
    )


def archived_processes(stages: DataFrame) -> DataFrame:
    """Processes whose archival stage succeeded."""
    return stages.filter((F.col("stage_name") == ARCHIVE) & states.succeeded()).select("process_id")


def close_processes(ledger: DataFrame, stages: DataFrame, now) -> DataFrame:
    """Set the end time of archived processes that have none."""
    done = archived_processes(stages).withColumn("_archived", F.lit(True))
    close = F.coalesce(F.col("_archived"), F.lit(False)) & F.col("process_report_end_time").isNull()
    return ledger.join(done, "process_id", "left").select(
        "process_report_id",
        "process_id",
        F.when(close, F.lit(now).cast("timestamp")).otherwise(F.col("process_report_end_time")).alias(
            "process_report_end_time"
        ),
    )


def record_artifacts(attrs: DataFrame, artifacts: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Write result paths and checksums into existing attribute rows.

    ``artifacts`` has (process_id, attribute_key, attribute_value) for the
    result slots.  Only keys the process already has are updated; empty new
    values and processes listed in ``failed`` are skipped.
    """
    new = artifacts.filter(F.col("attribute_value").isNotNull() & (F.col("attribute_value") != ""))
    if failed is not None:
        new = new.join(failed.select("process_id"), "process_id", "left_anti")
    new = new.groupBy("process_id", "attribute_key").agg(F.max("attribute_value").alias("_new"))
    return attrs.join(new, ["process_id", "attribute_key"], "left").select(
        "process_id", "attribute_key", F.coalesce("_new", "attribute_value").alias("attribute_value")
    )


def result_values(files: DataFrame) -> DataFrame:
    """Attribute rows that record published files: (process_id, slot, path, md5).

    Slot 0 is the bundle; 1 to 4 are the summaries in the pipeline's order, and
    any further one has no attribute to go to.  Files without a checksum are
    left out.
    """
    name = F.get(F.array(*map(F.lit, RESULT_SLOTS)), F.col("slot"))
    pairs = F.array(
        F.struct(name.alias("k"), F.col("path").alias("v")),
        F.struct(F.concat(name, F.lit("_md5")).alias("k"), F.col("md5").alias("v")),
    )
    return files.filter(F.col("md5").isNotNull() & (F.col("slot") < len(RESULT_SLOTS))).select("process_id", F.explode(pairs).alias("p")).select(
        "process_id", F.col("p.k").alias("attribute_key"), F.col("p.v").alias("attribute_value")
    )


# ---- reference SQL (DuckDB) -----------------------------------------------

def close_processes_sql(now_text: str) -> str:
    return f"""
SELECT process_report_id, process_id,
       CASE WHEN process_report_end_time IS NULL AND process_id IN (
              SELECT process_id FROM process_stages WHERE stage_name = 'process_archival'
              AND stage_start IS NOT NULL AND stage_end IS NOT NULL AND stage_error IS NULL)
            THEN TIMESTAMPTZ '{now_text}+00' ELSE process_report_end_time END AS process_report_end_time
FROM ledger
"""
