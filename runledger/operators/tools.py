"""Pipelines as data: resolving a process's pipeline, its arguments and settings.

The pipeline table has one row per analysis tool; Spark broadcasts it after
checking its size against the broadcast threshold.  Every per-process value
is a column expression over the process's attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.text import file_name_of, sequencer_of
from runledger.operators.attributes import attribute_table

DEFAULT_WORKDIR = "/data/processes"


def resolve_analysis_tools(ledger: DataFrame, rules: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Each process's pipeline definition and version, matched by name ignoring case.

    Unknown rules and unknown pipelines become an error value on the row
    rather than a failure of the job.
    """
    processes = ledger.groupBy("process_id").agg(F.max("selection_id").alias("selection_id"))
    rule_pipelines = rules.groupBy("selection_id").agg(F.max("pipeline_name").alias("requested"))
    known = pipelines.select(
        F.lower("pipeline_name").alias("_key"), F.col("pipeline_name").alias("_name"), F.col("version").alias("_version")
    )
    j = (
        processes.join(rule_pipelines.withColumn("_rule", F.lit(True)), "selection_id", "left")
        .join(known, F.lower(F.col("requested")) == F.col("_key"), "left")
    )
    error = F.when(F.col("_rule").isNull(), "unknown rule").when(F.col("_name").isNull(), "unknown pipeline")
    return j.select(
        "process_id",
        "requested",
        F.when(error.isNull(), F.col("_name")).alias("pipeline_name"),
        F.when(error.isNull(), F.col("_version")).alias("version"),
        error.alias("error"),
    )


def process_context(resolved: DataFrame, attrs: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Known-pipeline processes with their pipeline definition and placeholder values.

    Adds ``base`` (run accession, plus ``_1`` for a pair) and ``name``
    (process id and sample accession) used by file names and arguments.
    """
    keys = ["run_accession", "sample_accession", "pair", "fastq1", "fastq2", "instrument_platform", "fastq_files"]
    values = attribute_table(attrs, keys)
    ctx = resolved.filter(F.col("error").isNull()).select("process_id", "pipeline_name", "version")
    ctx = ctx.join(values, "process_id", "left").join(pipelines.drop("version"), "pipeline_name")
    base = F.concat(F.col("run_accession"), F.when(F.col("pair") == "True", F.lit("_1")).otherwise(F.lit("")))
    name = F.concat(F.col("process_id"), F.lit("_"), F.col("sample_accession"))
    return ctx.withColumn("base", base).withColumn("name", name)


def fill(text: Column, values: dict[str, Column]) -> Column:
    """Replace ``{key}`` placeholders in ``text``; unknown placeholders stay."""
    for key, value in values.items():
        text = F.replace(text, F.lit("{" + key + "}"), F.coalesce(value, F.lit("")))
    return text


def tool_arguments(ready: DataFrame, context: DataFrame, workdir: str = DEFAULT_WORKDIR) -> DataFrame:
    """The argument list of each ready process from its pipeline's template and read layout."""
    wdir = F.concat(F.lit(workdir.rstrip("/") + "/"), F.col("process_id"))
    values = {
        "wdir": wdir,
        "fq1": F.concat(wdir, F.lit("/"), file_name_of("fastq1")),
        "fq2": F.concat(wdir, F.lit("/"), file_name_of("fastq2")),
        "sequencer": F.coalesce(sequencer_of("instrument_platform"), F.lit("")),
        "name": F.col("name"),
        "base": F.col("base"),
        "settings": F.concat(wdir, F.lit("/settings.yaml")),
    }
    template = F.when(F.col("pair") == "True", F.col("args_paired")).otherwise(F.col("args_single"))
    return context.join(ready.select("process_id"), "process_id", "left_semi").select(
        "process_id", "pipeline_name", F.transform(template, lambda a: fill(a, values)).alias("args")
    )


# Default tool settings as (section, key, value); values may use placeholders.
DEFAULT_SETTINGS = [
    ("paths", "input_dir", "{wdir}"),
    ("paths", "output_dir", "{wdir}/results"),
    ("reads", "layout", "{layout}"),
    ("reads", "first", "{fq1}"),
    ("reads", "second", "{fq2}"),
    ("run", "processors", "20"),
    ("run", "os", "unix"),
]


def tool_settings(context: DataFrame, workdir: str = DEFAULT_WORKDIR, defaults=DEFAULT_SETTINGS) -> DataFrame:
    """One YAML settings document per process: defaults overlaid with its folders and layout."""
    wdir = F.concat(F.lit(workdir.rstrip("/") + "/"), F.col("process_id"))
    values = {
        "wdir": wdir,
        "layout": F.when(F.col("pair") == "True", F.lit("paired")).otherwise(F.lit("single")),
        "fq1": F.concat(wdir, F.lit("/"), file_name_of("fastq1")),
        "fq2": F.when(F.col("pair") == "True", F.concat(wdir, F.lit("/"), file_name_of("fastq2"))).otherwise(
            F.lit("")
        ),
    }
    lines = []
    section = None
    for sec, key, value in defaults:
        if sec != section:
            lines.append(F.lit(f"{sec}:\n"))
            section = sec
        text = fill(F.lit(value), values)
        for special in ("\\", '"'):
            text = F.replace(text, F.lit(special), F.lit("\\" + special))
        quoted = F.concat(F.lit('"'), text, F.lit('"'))
        lines.append(F.concat(F.lit(f"  {key}: "), quoted, F.lit("\n")))
    return context.select("process_id", "pipeline_name", F.concat(*lines).alias("settings"))


# ---- reference SQL (DuckDB) -----------------------------------------------
RESOLVE_ANALYSIS_TOOLS_SQL = """
WITH p AS (SELECT process_id, max(selection_id) AS selection_id FROM ledger GROUP BY 1),
r AS (SELECT selection_id, max(pipeline_name) AS requested FROM selections GROUP BY 1)
SELECT p.process_id, r.requested,
       CASE WHEN r.selection_id IS NOT NULL THEN k.pipeline_name END AS pipeline_name,
       CASE WHEN r.selection_id IS NOT NULL AND k.pipeline_name IS NOT NULL THEN k.version END AS version,
       CASE WHEN r.selection_id IS NULL THEN 'unknown rule'
            WHEN k.pipeline_name IS NULL THEN 'unknown pipeline' END AS error
FROM p LEFT JOIN r ON r.selection_id = p.selection_id
LEFT JOIN pipelines k ON lower(k.pipeline_name) = lower(r.requested)
"""

# Per-process attribute values used by file names and arguments.
PROCESS_VALUES_SQL = """
SELECT process_id,
       max(attribute_value) FILTER (WHERE attribute_key = 'run_accession') AS run_accession,
       max(attribute_value) FILTER (WHERE attribute_key = 'sample_accession') AS sample_accession,
       max(attribute_value) FILTER (WHERE attribute_key = 'pair') AS pair,
       max(attribute_value) FILTER (WHERE attribute_key = 'fastq1') AS fastq1,
       max(attribute_value) FILTER (WHERE attribute_key = 'fastq2') AS fastq2,
       max(attribute_value) FILTER (WHERE attribute_key = 'instrument_platform') AS instrument_platform
FROM process_attrs WHERE process_id <> '' GROUP BY process_id
"""


def process_context_sql(ready_sql: str) -> str:
    """Known-pipeline processes among ``ready_sql`` with pipeline spec, ``name`` and ``base``."""
    return f"""
SELECT r.process_id, r.pipeline_name, p.args_single, p.args_paired, p.members, p.summaries, p.drop_empty,
       a.pair, a.fastq1, a.fastq2, a.instrument_platform,
       r.process_id || '_' || a.sample_accession AS name,
       a.run_accession || CASE WHEN a.pair = 'True' THEN '_1' ELSE '' END AS base
FROM ({RESOLVE_ANALYSIS_TOOLS_SQL}) r
JOIN pipelines p ON p.pipeline_name = r.pipeline_name
LEFT JOIN ({PROCESS_VALUES_SQL}) a ON a.process_id = r.process_id
WHERE r.error IS NULL AND r.process_id IN (SELECT process_id FROM ({ready_sql}))
"""


def tool_arguments_sql(ready_sql: str, workdir: str = DEFAULT_WORKDIR) -> str:
    wdir = f"'{workdir.rstrip('/')}/' || process_id"
    values = [
        ("wdir", wdir),
        ("fq1", f"{wdir} || '/' || regexp_extract(fastq1, '[^/]*$', 0)"),
        ("fq2", f"{wdir} || '/' || regexp_extract(fastq2, '[^/]*$', 0)"),
        ("sequencer", "CASE WHEN lower(instrument_platform) LIKE '%illumina%' THEN 'Illumina' "
                      "WHEN lower(instrument_platform) LIKE '%454%' THEN 'LS454' "
                      "WHEN lower(instrument_platform) LIKE '%solid%' THEN 'ABI SOLiD' "
                      "WHEN lower(instrument_platform) LIKE '%torrent%' THEN 'Ion Torrent' ELSE '' END"),
        ("name", "name"),
        ("base", "base"),
        ("settings", f"{wdir} || '/settings.yaml'"),
    ]
    expr = "x"
    for key, value in values:
        expr = f"replace({expr}, '{{{key}}}', coalesce({value}, ''))"
    return f"""
SELECT process_id, pipeline_name,
       list_transform(CASE WHEN pair = 'True' THEN args_paired ELSE args_single END, lambda x: {expr}) AS args
FROM ({process_context_sql(ready_sql)})
"""
