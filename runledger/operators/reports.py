"""Reports and lookups over the ledger, rules, attributes and stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import states
from runledger.functions.text import strip, utc_clock
from runledger.schemas import ARCHIVE, EXECUTE, FETCH, REPORT
from runledger.operators.attributes import attribute_table, attribute_values
from runledger.operators.ledger import first_records
from runledger.operators import stages as stage_ops

# Reference SQL (DuckDB) for the processing report, written join-first and
# grouped once, independent of the pre-aggregating plan below.
PROCESSING_REPORT_SQL = """
SELECT s.datahub AS datahub, s.pipeline_name AS PipelineName, l.study_accession AS studyAccession,
       CAST(count(*) AS BIGINT) AS RunProcessed,
       CAST(count(*) FILTER (WHERE a.attribute_value = 'True') AS BIGINT) AS DoubleEnd,
       CAST(count(*) FILTER (WHERE a.attribute_value = 'False') AS BIGINT) AS SingleEnd,
       CAST(count(l.analysis_id) AS BIGINT) AS AnalysisSubmitted,
       CAST(count(l.submission_id) AS BIGINT) AS runSubmitted
FROM ledger l
JOIN process_attrs a ON a.process_id = l.process_id AND a.attribute_key = 'pair'
JOIN selections s ON s.selection_id = l.selection_id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""


def processing_report(ledger: DataFrame, attrs: DataFrame, rules: DataFrame) -> DataFrame:
    """Processes, read layouts and submissions per (rule hub, pipeline, ledger study).

    Semantics are those of an inner join of ledger rows to ``pair`` attribute
    rows and then to rules, counted per group.  The plan aggregates before each
    join instead: pair rows are reduced to three counts per process, ledger rows
    to sums per (rule, study), and only then joined to the (small) rule table.
    No join ever sees a hot key with raw rows, so a hub holding a third of all
    processes cannot overload one task.
    """
    pairs = (
        attrs.filter((F.col("attribute_key") == "pair") & F.col("process_id").isNotNull())
        .groupBy("process_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("attribute_value") == "True").alias("t"),
            F.count_if(F.col("attribute_value") == "False").alias("f"),
        )
    )
    per_rule = (
        ledger.select("process_id", "selection_id", "study_accession", "analysis_id", "submission_id")
        .join(pairs, "process_id")
        .groupBy("selection_id", "study_accession")
        .agg(
            F.sum("n").alias("RunProcessed"),
            F.sum("t").alias("DoubleEnd"),
            F.sum("f").alias("SingleEnd"),
            F.sum(F.when(F.col("analysis_id").isNotNull(), F.col("n")).otherwise(0)).alias("AnalysisSubmitted"),
            F.sum(F.when(F.col("submission_id").isNotNull(), F.col("n")).otherwise(0)).alias("runSubmitted"),
        )
    )
    measures = ["RunProcessed", "DoubleEnd", "SingleEnd", "AnalysisSubmitted", "runSubmitted"]
    return (
        per_rule.join(rules.select("selection_id", "datahub", F.col("pipeline_name").alias("PipelineName")), "selection_id")
        .groupBy("datahub", "PipelineName", F.col("study_accession").alias("studyAccession"))
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        .orderBy("datahub", "PipelineName", "studyAccession")
    )


LISTING_COLUMNS = [
    "process_report_id",
    "study_accession",
    "datahub",
    "run_accession",
    "analysis_id",
    "submission_id",
    "pipeline_name",
]


def _rule_pipelines(rules: DataFrame) -> DataFrame:
    # One pipeline per rule id; a repeated id keeps its greatest name.
    return rules.groupBy("selection_id").agg(F.max("pipeline_name").alias("pipeline_name"))


def process_listing(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Every ledger row with its rule's pipeline name (NULL for an unknown rule)."""
    return ledger.join(_rule_pipelines(rules), "selection_id", "left").select(*LISTING_COLUMNS)


def run_info(ledger: DataFrame, rules: DataFrame, run_accession) -> DataFrame:
    """Every process of one run (or of each run in a DataFrame of ``run_accession``)."""
    if isinstance(run_accession, DataFrame):
        rows = ledger.join(run_accession.select("run_accession"), "run_accession", "left_semi")
    else:
        rows = ledger.filter(F.col("run_accession") == F.lit(run_accession))
    return rows.join(_rule_pipelines(rules), "selection_id", "left").select(
        "process_report_id", "run_accession", "study_accession", "analysis_id", "submission_id",
        "datahub", "pipeline_name",
    )


def analysed_runs(ledger: DataFrame, rules: DataFrame, attrs: DataFrame, study=None, hub=None) -> DataFrame:
    """Analysed processes of one study or one hub, with pipeline and sample accession.

    ``study`` or ``hub`` is a value, or a DataFrame with a ``study_accession``
    or ``datahub`` column to look up many at once.
    """
    if (study is None) == (hub is None):
        raise ValueError("give exactly one of study or hub")
    column, value = ("study_accession", study) if study is not None else ("datahub", hub)
    rows = ledger.filter(F.col("analysis_id").isNotNull())
    if isinstance(value, DataFrame):
        rows = rows.join(value.select(column), column, "left_semi")
    else:
        rows = rows.filter(F.col(column) == F.lit(value))
    samples = attribute_values(attrs, "sample_accession").withColumnRenamed("value", "sample_accession")
    return (
        rows.join(_rule_pipelines(rules), "selection_id", "left")
        .join(samples, "process_id", "left")
        .select(*LISTING_COLUMNS, "sample_accession")
    )


# Catalog column -> attribute key.
CATALOG_ATTRIBUTES = {
    "scientific_name": "scientific_name",
    "taxonomic_id": "tax_id",
    "provider_name": "provider_center_name",
    "pipeline_name": "pipeline_name",
    "secondary_acc": "secondary_sample_acc",
    "biosample_id": "sample_accession",
}
CATALOG_COLUMNS = [
    "process_report_id", "process_id", "analysis_id", "submission_id", "study_accession",
    "run_accession", "datahub", *CATALOG_ATTRIBUTES,
]


def _catalog(ledger_rows: DataFrame, attrs: DataFrame) -> DataFrame:
    keys = list(dict.fromkeys(CATALOG_ATTRIBUTES.values()))
    wide = attribute_table(attrs.join(ledger_rows.select("process_id"), "process_id", "left_semi"), keys)
    wide = wide.select("process_id", *[F.col(k).alias(c) for c, k in CATALOG_ATTRIBUTES.items()])
    return ledger_rows.join(wide, "process_id", "left").select(*CATALOG_COLUMNS)


def analysis_catalog(ledger: DataFrame, attrs: DataFrame) -> DataFrame:
    """Ledger rows of analysed processes with organism, taxon, provider, pipeline and sample ids.

    All six attributes come from one pass over the attribute table, each looked
    up independently, so a missing one blanks only its own column.
    """
    analysed = ledger.filter(F.col("analysis_id").isNotNull()).select("process_id")
    rows = ledger.join(analysed, "process_id", "left_semi")
    return _catalog(rows, attrs)


def first_analyses(ledger: DataFrame, attrs: DataFrame, n: int = 5) -> DataFrame:
    """The catalog for the ``n`` smallest analysed process ids.

    The top-n is taken on distinct process ids before any join (a bounded
    ``n``-row result), then all ledger rows of those processes are catalogued.
    """
    firsts = (
        ledger.filter(F.col("analysis_id").isNotNull()).select("process_id").distinct()
        .orderBy("process_id").limit(n)
    )
    rows = ledger.join(F.broadcast(firsts), "process_id", "left_semi")
    return _catalog(rows, attrs)


def submitted_analyses(ledger: DataFrame) -> DataFrame:
    """Ledger rows started with an analysis id, or holding a submission id."""
    cond = (F.col("process_report_start_time").isNotNull() & F.col("analysis_id").isNotNull()) | F.col(
        "submission_id"
    ).isNotNull()
    return ledger.filter(cond).select("selection_id", "study_accession", "analysis_id", "submission_id")


def stage_durations(stages: DataFrame) -> DataFrame:
    """Seconds from start to end of every finished stage row, and whether it succeeded."""
    return stages.filter(states.finished()).select(
        "process_id",
        "stage_name",
        "stage_start",
        "stage_end",
        (F.unix_micros("stage_end") - F.unix_micros("stage_start")).cast("double").__truediv__(1e6).alias(
            "duration_seconds"
        ),
        F.col("stage_error").isNull().alias("succeeded"),
    )


def stage_throughput_daily(stages: DataFrame) -> DataFrame:
    """Per stage and UTC day of the end: finished, succeeded, failed, mean seconds."""
    return (
        stage_durations(stages)
        .groupBy("stage_name", F.to_date(utc_clock(F.col("stage_end"))).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("finished"),
            F.count_if(F.col("succeeded")).alias("succeeded"),
            F.count_if(~F.col("succeeded")).alias("failed"),
            F.avg("duration_seconds").alias("mean_seconds"),
        )
    )


def hub_status_summary(stages: DataFrame, ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Stage rows per (hub, pipeline, stage), counted as pending, running, succeeded, failed.

    The ledger is first reduced to one hub per process and the rules to one
    pipeline per id; stage rows then meet them one to one and are counted per
    group with map-side partial aggregation.
    """
    states_by_row = stages.select("process_id", "selection_id", "stage_name", states.state_name().alias("state"))
    hubs = ledger.groupBy("process_id").agg(F.max("datahub").alias("datahub"))
    names = ("pending", "running", "succeeded", "failed")
    return (
        states_by_row.join(hubs, "process_id", "left")
        .join(_rule_pipelines(rules), "selection_id", "left")
        .groupBy("datahub", "pipeline_name", "stage_name")
        .agg(*[F.count_if(F.col("state") == n).alias(n) for n in names])
    )


def rule_yield(rules: DataFrame, ledger: DataFrame, stages: DataFrame) -> DataFrame:
    """Per rule: processes opened, analysed, submitted and closed, and failed stage rows.

    Every rule gets a row, zeros included.  Ledger rows are reduced to one
    row per (rule, process) and stage errors to one count per rule before the
    (small) rule table is joined.
    """
    per_process = ledger.groupBy("selection_id", "process_id").agg(
        F.bool_or(F.col("analysis_id").isNotNull()).alias("_a"),
        F.bool_or(F.col("submission_id").isNotNull()).alias("_s"),
        F.bool_or(F.col("process_report_end_time").isNotNull()).alias("_c"),
    )
    per_rule = per_process.groupBy("selection_id").agg(
        F.count(F.lit(1)).alias("processes"),
        F.count_if("_a").alias("analysed"),
        F.count_if("_s").alias("submitted"),
        F.count_if("_c").alias("closed"),
    )
    failed = stages.filter(states.failed()).groupBy("selection_id").agg(F.count(F.lit(1)).alias("failed_stages"))
    measures = ["processes", "analysed", "submitted", "closed", "failed_stages"]
    return (
        rules.select("selection_id", "datahub", "pipeline_name")
        .join(per_rule, "selection_id", "left")
        .join(failed, "selection_id", "left")
        .select("selection_id", "datahub", "pipeline_name",
                *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])
    )


def stage_backlog(stages: DataFrame, ledger: DataFrame, now) -> DataFrame:
    """Per stage: processes ready for it, and since when the oldest has waited.

    A process waits for the fetch since it was opened (earliest ledger start)
    and for each later stage since the previous stage ended.  Readiness comes
    from one aggregation per process; only the per-stage result is small.
    """
    ready = stage_ops.readiness(stages, keep_flags=True)
    opened = ledger.groupBy("process_id").agg(F.min("process_report_start_time").alias("_opened"))
    since = (
        F.when(F.col("ready_for") == FETCH, F.col("_opened"))
        .when(F.col("ready_for") == EXECUTE, F.col(f"{FETCH}_end_time"))
        .when(F.col("ready_for") == REPORT, F.col(f"{EXECUTE}_end_time"))
        .when(F.col("ready_for") == ARCHIVE, F.col(f"{REPORT}_end_time"))
    )
    now_col = F.lit(now).cast("timestamp")
    return (
        ready.filter(F.col("ready_for").isNotNull())
        .join(opened, "process_id", "left")
        .select("ready_for", since.alias("since"))
        .groupBy(F.col("ready_for").alias("stage_name"))
        .agg(F.count(F.lit(1)).alias("waiting"), F.min("since").alias("oldest_since"))
        .withColumn(
            "oldest_age_days",
            (F.unix_micros(now_col) - F.unix_micros("oldest_since")).cast("double") / F.lit(86400e6),
        )
    )


def stale_processes(stages: DataFrame, now, days: float = 7) -> DataFrame:
    """Stages started before ``now - days`` that have neither finished nor failed."""
    now_col = F.lit(now).cast("timestamp")
    age = (F.unix_micros(now_col) - F.unix_micros("stage_start")).cast("double") / F.lit(86400e6)
    latest_start = F.timestamp_micros(F.unix_micros(now_col) - F.lit(round(days * 86_400_000_000)))
    return stages.filter(
        (F.col("stage_start") < latest_start) & F.col("stage_end").isNull() & F.col("stage_error").isNull()
    ).select("process_id", "stage_name", "stage_start", age.alias("age_days"))


def process_timeline(ledger: DataFrame) -> DataFrame:
    """Start and end of each process and the seconds between them."""
    per = ledger.groupBy("process_id").agg(
        F.max("datahub").alias("datahub"),
        F.min("process_report_start_time").alias("started"),
        F.max("process_report_end_time").alias("ended"),
    )
    return per.withColumn(
        "total_seconds", (F.unix_micros("ended") - F.unix_micros("started")).cast("double") / F.lit(1e6)
    )


def error_catalog(stages: DataFrame) -> DataFrame:
    """Stage errors grouped by stage and first line, with row and process counts."""
    first = strip(F.substring_index(strip("stage_error"), "\n", 1))
    return (
        stages.filter(states.failed())
        .groupBy("stage_name", first.alias("first_line"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("process_id").alias("processes"))
    )


def ledger_anomalies(ledger: DataFrame, rules: DataFrame, stages: DataFrame) -> DataFrame:
    """Ledger rows with an unknown rule, a repeated process, a submission without
    analysis, or no stage rows; one row per row and problem."""
    known_rules = rules.select("selection_id").withColumn("_rule", F.lit(True))
    with_stages = stages.select("process_id").distinct().withColumn("_staged", F.lit(True))
    repeats = ledger.groupBy("process_id").agg(F.count(F.lit(1)).alias("_n"))
    flagged = (
        ledger.select("process_report_id", "process_id", "selection_id", "analysis_id", "submission_id")
        .join(known_rules, "selection_id", "left")
        .join(repeats, "process_id", "left")
        .join(with_stages, "process_id", "left")
    )
    problems = F.array(
        F.when(F.col("_rule").isNull(), F.lit("unknown_rule")),
        F.when(F.col("_n") > 1, F.lit("repeated_process")),
        F.when(F.col("submission_id").isNotNull() & F.col("analysis_id").isNull(), F.lit("submission_without_analysis")),
        F.when(F.col("_staged").isNull(), F.lit("no_stages")),
    )
    return flagged.select(
        "process_report_id", "process_id", F.explode(F.array_compact(problems)).alias("problem")
    )


def stage_retry_history(interventions: DataFrame) -> DataFrame:
    """How often operators reset or waived each stage of each process, and when.

    A replayed row counts once; actions of other kinds are left out.
    """
    action = F.lower("action")
    actions = (
        interventions.select("process_id", "stage_name", action.alias("action"), "acted_at")
        .filter(F.col("action").isin("reset", "waive"))
        .distinct()
    )
    return actions.groupBy("process_id", "stage_name").agg(
        F.count_if(F.col("action") == "reset").alias("resets"),
        F.count_if(F.col("action") == "waive").alias("waivers"),
        F.min("acted_at").alias("first_action"),
        F.max("acted_at").alias("last_action"),
    )


def accession_audit(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Accessions that ledger and parsed ``receipts`` don't agree on, or that several processes claim.

    Problems are 'unrecorded' (only a receipt names it), 'no_receipt' (only the
    ledger does) and 'shared' (another process claims it as well).
    """
    kinds = F.explode(F.array(
        F.struct(F.lit("analysis").alias("kind"), F.col("analysis_id").alias("accession")),
        F.struct(F.lit("submission").alias("kind"), F.col("submission_id").alias("accession")),
    ))
    claims = (
        ledger.select("process_id", kinds.alias("c"), F.lit(True).alias("recorded"))
        .unionByName(receipts.select("process_id", kinds.alias("c"), F.lit(False).alias("recorded")))
        .select("process_id", "c.kind", "c.accession", "recorded")
        .filter(F.col("accession") != "")
        .groupBy("process_id", "kind", "accession")
        .agg(F.bool_or("recorded").alias("in_ledger"), F.bool_or(~F.col("recorded")).alias("in_receipt"))
    )
    holders = claims.groupBy("kind", "accession").agg(F.count(F.lit(1)).alias("holders"))
    problems = F.array_compact(F.array(
        F.when(~F.col("in_ledger"), F.lit("unrecorded")),
        F.when(~F.col("in_receipt"), F.lit("no_receipt")),
        F.when(F.col("holders") > 1, F.lit("shared")),
    ))
    return claims.join(holders, ["kind", "accession"]).select(
        "process_id", "kind", "accession", F.explode(problems).alias("problem")
    )


def compute_usage(resources: DataFrame, exit_codes: DataFrame, ledger: DataFrame, resolved: DataFrame) -> DataFrame:
    """Jobs, failures, processor and wall hours and memory per hub, pipeline and stage.

    Jobs are summed per process first, so a hub with many jobs never meets a
    join as single jobs.  Unknown hubs and pipelines are groups of their own.
    """
    job = ["process_id", "stage_name", "job_id"]
    sums = {"jobs": F.sum, "failed": F.sum, "cpu": F.sum, "wall": F.sum, "peak_memory_mb": F.max, "requested_memory_mb": F.max}
    per_process = (
        resources.join(exit_codes.select(*job, "exit_code"), job, "left")
        .groupBy("process_id", "stage_name")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.coalesce(F.col("exit_code") != 0, F.lit(False))).alias("failed"),
            F.sum("cpu_seconds").alias("cpu"), F.sum("wall_seconds").alias("wall"),
            F.max("max_memory_mb").alias("peak_memory_mb"), F.max("requested_memory_mb").alias("requested_memory_mb"),
        )
    )
    hubs = first_records(ledger, "datahub").select("process_id", "datahub")
    total = (
        per_process.join(hubs, "process_id", "left")
        .join(resolved.select("process_id", "pipeline_name"), "process_id", "left")
        .groupBy("datahub", "pipeline_name", "stage_name")
        .agg(*[f(c).alias(c) for c, f in sums.items()])
    )
    return total.select(
        "datahub", "pipeline_name", "stage_name", "jobs", "failed",
        (F.col("cpu") / 3600).cast("double").alias("cpu_hours"), (F.col("wall") / 3600).cast("double").alias("wall_hours"),
        F.col("peak_memory_mb").cast("bigint").alias("peak_memory_mb"), F.col("requested_memory_mb").cast("double").alias("requested_memory_mb"),
    )


STAGE_RETRY_HISTORY_SQL = """
SELECT process_id, stage_name, count(DISTINCT acted_at) FILTER (WHERE lower(action) = 'reset') AS resets,
       count(DISTINCT acted_at) FILTER (WHERE lower(action) = 'waive') AS waivers,
       min(acted_at) AS first_action, max(acted_at) AS last_action
FROM stage_interventions WHERE lower(action) IN ('reset', 'waive') GROUP BY ALL
"""


# ---- reference SQL (DuckDB) -----------------------------------------------
PROCESS_LISTING_SQL = """
SELECT l.process_report_id, l.study_accession, l.datahub, l.run_accession, l.analysis_id, l.submission_id,
       (SELECT max(s.pipeline_name) FROM selections s WHERE s.selection_id = l.selection_id) AS pipeline_name
FROM ledger l
"""

RUN_INFO_SQL = """
SELECT l.process_report_id, l.run_accession, l.study_accession, l.analysis_id, l.submission_id, l.datahub,
       (SELECT max(s.pipeline_name) FROM selections s WHERE s.selection_id = l.selection_id) AS pipeline_name
FROM ledger l WHERE l.run_accession = (SELECT min(run_accession) FROM ledger)
"""

ANALYSED_RUNS_SQL = """
SELECT l.process_report_id, l.study_accession, l.datahub, l.run_accession, l.analysis_id, l.submission_id,
       (SELECT max(s.pipeline_name) FROM selections s WHERE s.selection_id = l.selection_id) AS pipeline_name,
       (SELECT max(a.attribute_value) FROM process_attrs a
        WHERE a.process_id = l.process_id AND a.attribute_key = 'sample_accession') AS sample_accession
FROM ledger l
WHERE l.analysis_id IS NOT NULL
  AND l.study_accession = (SELECT min(study_accession) FROM ledger WHERE analysis_id IS NOT NULL)
"""


def _catalog_sql(where: str) -> str:
    def attr(key: str) -> str:
        return (
            f"(SELECT max(a.attribute_value) FROM process_attrs a WHERE a.process_id = l.process_id "
            f"AND a.attribute_key = '{key}' AND a.process_id <> '')"
        )

    cols = ", ".join(f"{attr(k)} AS {c}" for c, k in CATALOG_ATTRIBUTES.items())
    return f"""
SELECT l.process_report_id, l.process_id, l.analysis_id, l.submission_id, l.study_accession,
       l.run_accession, l.datahub, {cols}
FROM ledger l WHERE {where}
"""


ANALYSIS_CATALOG_SQL = _catalog_sql(
    "l.process_id IN (SELECT process_id FROM ledger WHERE analysis_id IS NOT NULL)"
)
FIRST_ANALYSES_SQL = _catalog_sql(
    "l.process_id IN (SELECT DISTINCT process_id FROM ledger WHERE analysis_id IS NOT NULL "
    "ORDER BY process_id LIMIT 5)"
)

SUBMITTED_ANALYSES_SQL = """
SELECT selection_id, study_accession, analysis_id, submission_id FROM ledger
WHERE (process_report_start_time IS NOT NULL AND analysis_id IS NOT NULL) OR submission_id IS NOT NULL
"""

STAGE_DURATIONS_SQL = """
SELECT process_id, stage_name, stage_start, stage_end,
       CAST(epoch_us(stage_end) - epoch_us(stage_start) AS DOUBLE) / 1e6 AS duration_seconds,
       stage_error IS NULL AS succeeded
FROM process_stages WHERE stage_start IS NOT NULL AND stage_end IS NOT NULL
"""

STAGE_THROUGHPUT_DAILY_SQL = f"""
SELECT stage_name, CAST(stage_end AS DATE) AS day, CAST(count(*) AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE succeeded) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE NOT succeeded) AS BIGINT) AS failed,
       avg(duration_seconds) AS mean_seconds
FROM ({STAGE_DURATIONS_SQL}) GROUP BY 1, 2
"""

HUB_STATUS_SUMMARY_SQL = """
WITH s AS (
  SELECT t.stage_name,
         (SELECT max(l.datahub) FROM ledger l WHERE l.process_id = t.process_id) AS datahub,
         (SELECT max(r.pipeline_name) FROM selections r WHERE r.selection_id = t.selection_id) AS pipeline_name,
         CASE WHEN t.stage_error IS NOT NULL THEN 'failed'
              WHEN t.stage_start IS NOT NULL AND t.stage_end IS NOT NULL THEN 'succeeded'
              WHEN t.stage_start IS NULL AND t.stage_end IS NULL THEN 'pending'
              ELSE 'running' END AS state
  FROM process_stages t
)
SELECT datahub, pipeline_name, stage_name,
       CAST(count(*) FILTER (WHERE state = 'pending') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE state = 'running') AS BIGINT) AS running,
       CAST(count(*) FILTER (WHERE state = 'succeeded') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE state = 'failed') AS BIGINT) AS failed
FROM s GROUP BY 1, 2, 3
"""


def stale_processes_sql(now_text: str, days: float = 7) -> str:
    age = f"(CAST(epoch_us(TIMESTAMPTZ '{now_text}+00') - epoch_us(stage_start) AS DOUBLE) / 86400e6)"
    return f"""
SELECT process_id, stage_name, stage_start, {age} AS age_days FROM process_stages
WHERE stage_start IS NOT NULL AND stage_end IS NULL AND stage_error IS NULL AND {age} > {float(days)}
"""


PROCESS_TIMELINE_SQL = """
SELECT process_id, max(datahub) AS datahub, min(process_report_start_time) AS started,
       max(process_report_end_time) AS ended,
       CAST(epoch_us(max(process_report_end_time)) - epoch_us(min(process_report_start_time)) AS DOUBLE) / 1e6
         AS total_seconds
FROM ledger GROUP BY process_id
"""

_WS = "' ' || chr(9) || chr(13) || chr(10)"
ERROR_CATALOG_SQL = f"""
SELECT stage_name, trim(split_part(trim(stage_error, {_WS}), chr(10), 1), {_WS}) AS first_line,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT process_id) AS BIGINT) AS processes
FROM process_stages WHERE stage_error IS NOT NULL GROUP BY 1, 2
"""

LEDGER_ANOMALIES_SQL = """
SELECT process_report_id, process_id, 'unknown_rule' AS problem FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM selections s WHERE s.selection_id = l.selection_id)
UNION ALL
SELECT process_report_id, process_id, 'repeated_process' FROM ledger l
WHERE (SELECT count(*) FROM ledger m WHERE m.process_id = l.process_id) > 1
UNION ALL
SELECT process_report_id, process_id, 'submission_without_analysis' FROM ledger
WHERE submission_id IS NOT NULL AND analysis_id IS NULL
UNION ALL
SELECT process_report_id, process_id, 'no_stages' FROM ledger l
WHERE NOT EXISTS (SELECT 1 FROM process_stages t WHERE t.process_id = l.process_id)
"""


RULE_YIELD_SQL = """
SELECT s.selection_id, s.datahub, s.pipeline_name,
       CAST((SELECT count(DISTINCT l.process_id) FROM ledger l WHERE l.selection_id = s.selection_id) AS BIGINT) AS processes,
       CAST((SELECT count(DISTINCT l.process_id) FROM ledger l WHERE l.selection_id = s.selection_id
             AND l.analysis_id IS NOT NULL) AS BIGINT) AS analysed,
       CAST((SELECT count(DISTINCT l.process_id) FROM ledger l WHERE l.selection_id = s.selection_id
             AND l.submission_id IS NOT NULL) AS BIGINT) AS submitted,
       CAST((SELECT count(DISTINCT l.process_id) FROM ledger l WHERE l.selection_id = s.selection_id
             AND l.process_report_end_time IS NOT NULL) AS BIGINT) AS closed,
       CAST((SELECT count(*) FROM process_stages t WHERE t.selection_id = s.selection_id
             AND t.stage_error IS NOT NULL) AS BIGINT) AS failed_stages
FROM selections s
"""


def stage_backlog_sql(ready_sqls: dict[str, str], now_text: str) -> str:
    """``ready_sqls`` maps each stage to the SQL of the processes ready for it."""
    previous = {"core_executor": "data_provider", "analysis_reporter": "core_executor",
                "process_archival": "analysis_reporter"}
    parts = []
    for stage, sql in ready_sqls.items():
        if stage == "data_provider":
            since = "(SELECT min(l.process_report_start_time) FROM ledger l WHERE l.process_id = r.process_id)"
        else:
            since = (f"(SELECT max(t.stage_end) FROM process_stages t WHERE t.process_id = r.process_id "
                     f"AND t.stage_name = '{previous[stage]}')")
        parts.append(f"SELECT DISTINCT '{stage}' AS stage_name, r.process_id, {since} AS since FROM ({sql}) r")
    union = " UNION ALL ".join(parts)
    return f"""
SELECT stage_name, CAST(count(*) AS BIGINT) AS waiting, min(since) AS oldest_since,
       CAST(epoch_us(TIMESTAMPTZ '{now_text}+00') - epoch_us(min(since)) AS DOUBLE) / 86400e6 AS oldest_age_days
FROM ({union}) GROUP BY stage_name
"""
