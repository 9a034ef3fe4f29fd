"""One selection pass: feed -> matches -> new processes -> ledger, attributes, stages.

The pass reads each hub's latest export, validates it, matches the pending
rules, skips runs already processed and opens one process per remaining
match.  Its outputs are the next contents of the workflow tables; each is
written to a new location, the ledger last, so that a failed pass can be
repeated with the same pass time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.text import strip, strip_prefixes
from runledger.operators import selection as sel
from runledger.operators.attributes import unpivot_attributes
from runledger.operators.runs import read_layout
from runledger.operators.stages import seed_stages
from runledger.schemas import ATTRIBUTE_KEYS, FEED_COLUMNS, FEED_KEYS, FEED_TO_ATTRIBUTE, LAYOUT_KEYS, RULE_KEYS
from runledger.sources import feeds

PROCESS_COLUMNS = [
    "process_id", "selection_id", "datahub", "study_accession", "run_accession", "sample_accession",
    "pipeline_name", "public", "webin", "process_report_start_time",
]


def hub_feed(feed_lines: DataFrame, accounts: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Accepted rows of the latest export of every hub account except the placeholder."""
    hubs = accounts.filter(
        (F.col("account_type") == "datahub") & (F.col("account_id") != sel.PLACEHOLDER_HUB)
    ).select(F.col("account_id").alias("datahub"))
    return feeds.current_feed(feed_lines, headers).join(hubs, "datahub", "left_semi")


def new_process_rows(feed_lines, rules, ledger, accounts, now, headers=None) -> DataFrame:
    """New processes with their rule values and all twelve raw feed values (``_feed_*``)."""
    pending = sel.pending_rules(rules)
    matches = sel.match_rules(pending, hub_feed(feed_lines, accounts, headers), carry=FEED_COLUMNS)
    fresh = sel.new_matches(matches, sel.processed_runs(ledger, rules), pending)
    ids = sel.assign_process_ids(fresh, now)
    rule_values = pending.select("selection_id", "pipeline_name", "public", "webin")
    return ids.join(rule_values, "selection_id").withColumn(
        "process_report_start_time", F.lit(now).cast("timestamp")
    )


def selection_job(feed_lines, rules, ledger, accounts, now, headers=None) -> DataFrame:
    """The processes one selection pass opens, one row per surviving match."""
    return new_process_rows(feed_lines, rules, ledger, accounts, now, headers).select(*PROCESS_COLUMNS)


def open_processes(ledger: DataFrame, processes: DataFrame) -> DataFrame:
    """The ledger's next contents: old rows unchanged plus one row per new process."""
    return ledger.unionByName(ledger_rows(processes))


def ledger_rows(processes: DataFrame) -> DataFrame:
    """One new ledger row per process: its study (the run's), hub, run, rule and start."""
    return processes.select(
        "study_accession",
        "datahub",
        "run_accession",
        "process_id",
        "selection_id",
        F.lit(None).cast("string").alias("analysis_id"),
        "process_report_start_time",
        F.lit(None).cast("timestamp").alias("process_report_end_time"),
        F.lit(None).cast("bigint").alias("process_report_id"),
        F.lit(None).cast("string").alias("submission_id"),
    )


def process_attributes(processes: DataFrame) -> DataFrame:
    """The 32 attribute rows of each new process (``processes`` from new_process_rows)."""
    feed_values = {
        FEED_TO_ATTRIBUTE.get(c, c): strip(F.col("_feed_" + c)) for c in FEED_COLUMNS if c not in ("fastq_ftp", "fastq_md5")
    }
    files = strip_prefixes(strip(F.col("_feed_fastq_ftp")))
    layout = read_layout(strip_prefixes(F.col("_feed_fastq_ftp")), F.col("_feed_fastq_md5"))
    wide = processes.select(
        "process_id",
        F.col("selection_id").cast("string").alias("selection_id"),
        "datahub",
        "pipeline_name",
        "public",
        F.col("webin").alias("analyst_webin"),
        *[v.alias(k) for k, v in feed_values.items()],
        files.alias("fastq_files"),
        *[layout[k].alias(k) for k in ("fastq1", "fastq2", "fastq1_md5", "fastq2_md5")],
        F.when(layout["pair"], "True").otherwise("False").alias("pair"),
    )
    return unpivot_attributes(wide)


def rule_updates(rules, accounts, failures: DataFrame, processes: DataFrame, now) -> DataFrame:
    """The rules' next start, end and error after the pass.

    A failed rule keeps start and end and gets its error; another pending rule
    of an active hub is started now, and ended now if it opened a process.
    """
    hubs = sel.active_hubs(accounts, rules).withColumnRenamed("account_id", "datahub")
    evaluated = (
        sel.pending_rules(rules).join(hubs, "datahub", "left_semi").select("selection_id").distinct()
        .withColumn("_evaluated", F.lit(True))
    )
    failed = failures.select("selection_id", F.col("error").alias("_error")).dropDuplicates(["selection_id"])
    opened = processes.select("selection_id").distinct().withColumn("_opened", F.lit(True))
    now_ts = F.lit(now).cast("timestamp")
    j = rules.join(evaluated, "selection_id", "left").join(failed, "selection_id", "left").join(
        opened, "selection_id", "left"
    )
    is_failed = F.col("_error").isNotNull()
    started = F.coalesce(F.col("_evaluated"), F.lit(False)) & ~is_failed
    return j.select(
        "selection_id",
        F.when(started, now_ts).otherwise(F.col("selection_to_attribute_start")).alias("selection_to_attribute_start"),
        F.when(started & F.coalesce(F.col("_opened"), F.lit(False)), now_ts)
        .otherwise(F.col("selection_to_attribute_end"))
        .alias("selection_to_attribute_end"),
        F.when(is_failed, F.col("_error")).otherwise(F.col("selection_to_attribute_error")).alias(
            "selection_to_attribute_error"
        ),
    )


def feed_failures(feed_lines, rules, accounts, headers=None) -> DataFrame:
    """Pending rules of active hubs whose latest export is missing, unusable or empty."""
    headers = feeds.export_headers(feed_lines) if headers is None else headers
    latest = feeds.latest_exports(feed_lines, headers)
    accepted = (
        feeds.parse_feed(feed_lines, headers.join(latest.select("path"), "path", "left_semi"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("accepted"))
    )
    return sel.feed_failures(rules, accounts, latest, accepted)


def apply_rule_events(feed_lines, rules, ledger, accounts, now) -> DataFrame:
    """Rule start, end and error after one selection pass at ``now``."""
    headers = feeds.export_headers(feed_lines)
    processes = selection_job(feed_lines, rules, ledger, accounts, now, headers)
    return rule_updates(rules, accounts, feed_failures(feed_lines, rules, accounts, headers), processes, now)


def run_selection_pass(
    spark: SparkSession, feed_lines, rules, ledger, accounts, now, out_dir: str
) -> dict[str, str]:
    """Run one pass and write its outputs under ``out_dir``; return their paths.

    The new processes are saved first and every other output is derived from
    that saved table, so the matching runs once.  Rejected feed lines go to a
    quarantine table, rule errors to the next rules, and the ledger is written
    last: if anything fails before it, rerunning with the same ``now`` gives the
    same process ids.
    """
    out = {
        name: f"{out_dir.rstrip('/')}/{name}"
        for name in ("processes", "rejected_feed_rows", "rules", "process_attrs", "process_stages", "ledger")
    }
    headers = feeds.export_headers(feed_lines)
    new_process_rows(feed_lines, rules, ledger, accounts, now, headers).write.mode("errorifexists").parquet(out["processes"])
    processes = spark.read.parquet(out["processes"])
    feeds.rejected_feed_rows(feed_lines, headers).write.mode("errorifexists").parquet(out["rejected_feed_rows"])
    failures = feed_failures(feed_lines, rules, accounts, headers)
    updates = rule_updates(rules, accounts, failures, processes, now)
    next_rules = rules.drop(
        "selection_to_attribute_start", "selection_to_attribute_end", "selection_to_attribute_error"
    ).join(updates, "selection_id", "left").select(*rules.columns)
    next_rules.write.mode("errorifexists").parquet(out["rules"])
    process_attributes(processes).write.mode("errorifexists").parquet(out["process_attrs"])
    seed_stages(processes, now).write.mode("errorifexists").parquet(out["process_stages"])
    open_processes(ledger, processes.select(*PROCESS_COLUMNS)).write.mode("errorifexists").parquet(out["ledger"])
    return out


# ---- reference SQL (DuckDB) -----------------------------------------------

def open_processes_sql(selection_job_sql: str) -> str:
    return f"""
SELECT * FROM ledger
UNION ALL
SELECT study_accession, datahub, run_accession, process_id, selection_id, NULL, process_report_start_time,
       NULL, NULL, NULL
FROM ({selection_job_sql})
"""


def seed_stages_sql(selection_job_sql: str, now_text: str) -> str:
    return f"""
SELECT p.process_id, t.stage_name, p.selection_id, TIMESTAMP '{now_text}' AS audit_time,
       CAST(NULL AS TIMESTAMPTZ) AS stage_start, CAST(NULL AS TIMESTAMPTZ) AS stage_end,
       CAST(NULL AS VARCHAR) AS stage_error
FROM ({selection_job_sql}) p,
     (VALUES ('data_provider'), ('core_executor'), ('analysis_reporter'), ('process_archival')) t(stage_name)
"""


def _hub_feed_sql(current_feed_sql: str) -> str:
    return (
        f"SELECT * FROM ({current_feed_sql}) WHERE datahub IN "
        "(SELECT account_id FROM accounts WHERE account_type = 'datahub' AND account_id <> 'dcc_fake')"
    )


def unpivot_attributes_sql(current_feed_sql: str, now_text: str) -> str:
    """The 32 attribute rows of every new process, from its rule, feed row and read layout."""
    hub_feed = _hub_feed_sql(current_feed_sql)
    sqls = sel.matching_sql(hub_feed, now_text)
    ws = "' ' || chr(9) || chr(13) || chr(10)"
    files = "replace(replace({x}, 'ftp.seqarchive.example/vol1/', ''), 'ftp.hub-private.example/vol1/', '')"
    feed_keys = {
        "tax_id": "tax_id", "scientific_name": "scientific_name", "sample_accession": "sample_accession",
        "secondary_sample_acc": "secondary_sample_accession", "experiment_accession": "experiment_accession",
        "study_accession": "study_accession", "secondary_study_acc": "secondary_study_accession",
        "run_accession": "run_accession", "provider_center_name": "center_name",
        "instrument_platform": "instrument_platform",
    }
    feed_values = ", ".join(f"trim(f.{c}, {ws}) AS {k}" for k, c in feed_keys.items())
    unpivot = " UNION ALL ".join(
        f"SELECT process_id, '{k}' AS attribute_key, coalesce(CAST({k} AS VARCHAR), '') AS attribute_value FROM w"
        if k in RULE_KEYS + FEED_KEYS + LAYOUT_KEYS else
        f"SELECT process_id, '{k}', '' FROM w"
        for k in ATTRIBUTE_KEYS
    )
    return f"""
WITH f AS ({hub_feed}),
m AS ({sqls['new_matches']}),
i AS ({sqls['assign_process_ids']}),
p AS (
  SELECT i.process_id, m.selection_id, s.datahub, s.pipeline_name, s.public, s.webin, f.*
  EXCLUDE (datahub, path, line_no)
  FROM m JOIN i ON i.selection_id = m.selection_id AND i.path = m.path AND i.line_no = m.line_no
  JOIN selections s ON s.selection_id = m.selection_id
  JOIN f ON f.path = m.path AND f.line_no = m.line_no
),
k AS (
  SELECT p.*, {files.format(x='fastq_ftp')} AS files, contains({files.format(x='fastq_ftp')}, ';') AS is_pair,
         list_filter(
           list_transform(generate_series(1, len(string_split({files.format(x='fastq_ftp')}, ';'))), lambda j:
                          {{'p': string_split({files.format(x='fastq_ftp')}, ';')[j], 'm': string_split(fastq_md5, ';')[j]}}),
           lambda x: contains(x.p, '_')) AS kept
  FROM p
),
w AS (
  SELECT process_id, CAST(selection_id AS VARCHAR) AS selection_id, datahub, pipeline_name, public,
         webin AS analyst_webin, {feed_values.replace('f.', '')},
         {files.format(x=f'trim(fastq_ftp, {ws})')} AS fastq_files,
         CASE WHEN NOT is_pair THEN files WHEN len(kept) >= 2 THEN kept[1].p END AS fastq1,
         CASE WHEN NOT is_pair THEN '' WHEN len(kept) >= 2 THEN kept[2].p END AS fastq2,
         CASE WHEN NOT is_pair THEN fastq_md5 WHEN len(kept) >= 2 THEN kept[1].m END AS fastq1_md5,
         CASE WHEN NOT is_pair THEN '' WHEN len(kept) >= 2 THEN kept[2].m END AS fastq2_md5,
         CASE WHEN is_pair THEN 'True' ELSE 'False' END AS pair
  FROM k
)
{unpivot}
"""


def apply_rule_events_sql(current_feed_sql: str, now_text: str, failures_sql: str, pending_sql: str,
                          active_sql: str) -> str:
    """Rule start, end and error after one pass."""
    processes = sel.selection_job_sql(current_feed_sql, now_text)
    now = f"TIMESTAMPTZ '{now_text}+00'"
    return f"""
WITH fail AS ({failures_sql}),
ev AS (SELECT p.selection_id FROM ({pending_sql}) p JOIN ({active_sql}) a ON a.account_id = p.datahub),
op AS (SELECT DISTINCT selection_id FROM ({processes}))
SELECT s.selection_id,
       CASE WHEN fail.selection_id IS NULL AND s.selection_id IN (SELECT selection_id FROM ev) THEN {now}
            ELSE s.selection_to_attribute_start END AS selection_to_attribute_start,
       CASE WHEN fail.selection_id IS NULL AND s.selection_id IN (SELECT selection_id FROM ev)
                 AND s.selection_id IN (SELECT selection_id FROM op) THEN {now}
            ELSE s.selection_to_attribute_end END AS selection_to_attribute_end,
       coalesce(fail.error, s.selection_to_attribute_error) AS selection_to_attribute_error
FROM selections s LEFT JOIN fail ON fail.selection_id = s.selection_id
"""
