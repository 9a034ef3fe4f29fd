"""One complete record per process: status, stages, attributes and files together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import states
from runledger.functions.text import non_empty
from runledger.operators.ledger import first_records
from runledger.schemas import STAGES

SCHEMA = (
    "process_id string, datahub string, run_accession string, pipeline_name string, analysis_id string, "
    "submission_id string, current_stage string, state string, "
    "stages array<struct<stage_name:string,stage_start:timestamp,stage_end:timestamp,stage_error:string>>, "
    "attributes array<struct<key:string,value:string>>, files array<struct<rel_path:string,size:bigint>>"
)
# Keeps microseconds, which JSON timestamps lose by default.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def process_dossiers(
    ledger: DataFrame, rules: DataFrame, stages: DataFrame, attrs: DataFrame, result_files: DataFrame
) -> DataFrame:
    """One record per process of ``ledger``, with lists of its stages, attributes and files.

    ``current_stage`` is the first stage that has not succeeded, NULL when all
    have; ``state`` is that stage's, or 'missing' without a row for it.  Each
    table is reduced to one row per process before it is joined.
    """
    processes = first_records(ledger, "datahub", "run_accession", "selection_id", "analysis_id", "submission_id")
    place = F.array_position(F.array(*map(F.lit, STAGES)), F.col("stage_name")).alias("place")
    row = F.struct(place, "stage_name", "stage_start", "stage_end", "stage_error", states.state_name().alias("state"))
    staged = stages.filter(F.col("stage_name").isin(STAGES)).groupBy("process_id").agg(F.sort_array(F.collect_list(row)).alias("_stages"))
    described = (
        attrs.filter(non_empty("process_id") & F.col("attribute_key").isNotNull())
        .groupBy("process_id", F.col("attribute_key").alias("key"))
        .agg(F.max("attribute_value").alias("value"))
        .groupBy("process_id")
        .agg(F.sort_array(F.collect_list(F.struct("key", "value"))).alias("attributes"))
    )
    files = result_files.groupBy("process_id").agg(F.sort_array(F.collect_list(F.struct("rel_path", "size"))).alias("files"))

    succeeded = F.transform(F.filter("_stages", lambda s: s["state"] == "succeeded"), lambda s: s["stage_name"])
    waiting = F.array_except(F.array(*map(F.lit, STAGES)), F.coalesce(succeeded, F.array().cast("array<string>")))
    state = F.get(F.filter("_stages", lambda s: s["stage_name"] == F.col("current_stage")), F.lit(0))["state"]
    kept = F.transform("_stages", lambda s: F.struct(*[s[c].alias(c) for c in ("stage_name", "stage_start", "stage_end", "stage_error")]))
    records = (
        processes.join(rules.select("selection_id", "pipeline_name"), "selection_id", "left")
        .join(staged, "process_id", "left").join(described, "process_id", "left").join(files, "process_id", "left")
        .withColumn("current_stage", F.get(waiting, F.lit(0)))
        .withColumn("state", F.when(F.col("current_stage").isNull(), "succeeded").otherwise(F.coalesce(state, F.lit("missing"))))
        .withColumn("stages", kept)
    )
    lists = [F.coalesce(c, F.array().cast(records.schema[c].dataType)).alias(c) for c in ("stages", "attributes", "files")]
    return records.select(
        "process_id", "datahub", "run_accession", "pipeline_name", "analysis_id", "submission_id", "current_stage", "state", *lists
    )


def write_dossiers(dossiers: DataFrame, path: str) -> DataFrame:
    """Write the records to the new folder ``path`` as JSON lines, and return them as read back."""
    dossiers.write.options(**JSON_OPTIONS).json(path)
    return dossiers.sparkSession.read.schema(SCHEMA).options(**JSON_OPTIONS).json(path)
