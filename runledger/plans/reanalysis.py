"""Analysing finished runs again, for example after a tool upgrade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.operators.attributes import attribute_values
from runledger.operators.selection import process_id_column
from runledger.operators.stages import seed_stages
from runledger.operators.tools import resolve_analysis_tools
from runledger.plans.selection_pass import open_processes
from runledger.schemas import RESULT_KEYS

COLUMNS = [
    "process_id", "selection_id", "datahub", "study_accession", "run_accession", "sample_accession", "pipeline_name",
    "replaces_process_id", "replaces_analysis_id", "process_report_start_time",
]


def renewed_processes(
    ledger: DataFrame, rules: DataFrame, pipelines: DataFrame, attrs: DataFrame, now, pipeline: str | None = None
) -> DataFrame:
    """One new process per analysed run, sample and pipeline, linked to the latest analysis it replaces.

    ``pipeline`` limits this to one pipeline, named in any case.  Processes
    whose pipeline is unknown are left out.
    """
    known = resolve_analysis_tools(ledger, rules, pipelines).filter("error IS NULL").select("process_id", "pipeline_name")
    if pipeline is not None:
        known = known.filter(F.lower("pipeline_name") == pipeline.lower())
    samples = attribute_values(attrs, "sample_accession").withColumnRenamed("value", "sample_accession")
    replaced = F.struct(
        "selection_id", "datahub", "study_accession", F.col("process_id").alias("replaces_process_id"),
        F.col("analysis_id").alias("replaces_analysis_id"),
    )
    latest = (
        ledger.filter("analysis_id IS NOT NULL AND run_accession IS NOT NULL")
        .join(known, "process_id")
        .join(samples, "process_id", "left")
        .groupBy("run_accession", "sample_accession", "pipeline_name")
        .agg(F.max_by(replaced, F.struct("process_report_start_time", "process_report_id")).alias("r"))
        .select("run_accession", "sample_accession", "pipeline_name", "r.*")
    )
    order = Window.partitionBy("selection_id", "run_accession").orderBy(F.col("sample_accession").asc_nulls_first(), "replaces_process_id")
    return (
        latest.withColumn("_ordinal", F.row_number().over(order))
        .withColumn("process_id", process_id_column(now))
        .withColumn("process_report_start_time", F.lit(now).cast("timestamp"))
        .select(*COLUMNS)
    )


def copied_attributes(attrs: DataFrame, processes: DataFrame) -> DataFrame:
    """The replaced processes' attributes for the new ones, with empty result slots."""
    ids = processes.select(F.col("process_id").alias("_new"), F.col("replaces_process_id").alias("process_id"))
    value = F.when(F.col("attribute_key").isin(RESULT_KEYS), F.lit("")).otherwise(F.col("attribute_value"))
    return attrs.join(ids, "process_id").select(F.col("_new").alias("process_id"), "attribute_key", value.alias("attribute_value"))


def run_reanalysis(
    spark: SparkSession, ledger, rules, pipelines, attrs, now, out_dir: str, pipeline: str | None = None
) -> dict[str, str]:
    """Open the new processes and write their tables under ``out_dir``; return the paths.

    ``process_attrs`` and ``process_stages`` hold the new processes' rows,
    ``ledger`` its whole next contents.  The ledger is written last, so a failed
    run can be repeated with the same ``now`` and a new folder.
    """
    out = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("processes", "process_attrs", "process_stages", "ledger")}
    renewed_processes(ledger, rules, pipelines, attrs, now, pipeline).write.parquet(out["processes"])
    processes = spark.read.parquet(out["processes"])
    copied_attributes(attrs, processes).write.parquet(out["process_attrs"])
    seed_stages(processes, now).write.parquet(out["process_stages"])
    open_processes(ledger, processes).write.parquet(out["ledger"])
    return out


# ---- reference SQL (DuckDB) -----------------------------------------------

def reanalysis_sql(resolve_tools_sql: str, now_text: str) -> str:
    return f"""
WITH c AS (
  SELECT l.*, t.pipeline_name, (SELECT max(a.attribute_value) FROM process_attrs a
         WHERE a.process_id = l.process_id AND a.attribute_key = 'sample_accession') AS sample_accession
  FROM ledger l JOIN ({resolve_tools_sql}) t ON t.process_id = l.process_id AND t.error IS NULL
  WHERE l.analysis_id IS NOT NULL AND l.run_accession IS NOT NULL
),
r AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY run_accession, sample_accession, pipeline_name
      ORDER BY process_report_start_time DESC NULLS LAST, process_report_id DESC) = 1)
SELECT run_accession || '-' || strftime(TIMESTAMP '{now_text}', '%d%m%Y%H%M%S') || 's' || selection_id || 'n' ||
       row_number() OVER (PARTITION BY selection_id, run_accession ORDER BY sample_accession NULLS FIRST, process_id) AS process_id,
       selection_id, datahub, study_accession, run_accession, sample_accession, pipeline_name,
       process_id AS replaces_process_id, analysis_id AS replaces_analysis_id,
       TIMESTAMPTZ '{now_text}+00' AS process_report_start_time
FROM r
"""
