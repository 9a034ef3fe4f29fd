"""What the rules cover: runs that no rule picks up, and rules that pick the same runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.text import strip
from runledger.operators import selection
from runledger.session import saved
from runledger.sources import feeds

RUN = ["datahub", "run_accession"]


def overlapping_rules(matches: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of rules that would run the same pipeline on the same runs: selection_id, other_selection_id, runs.

    ``matches`` are the next pass's.  Most runs are matched by one of few sets
    of rules, so runs are counted per set before sets are taken apart to pairs.
    """
    pipelines = rules.select("selection_id", F.lower("pipeline_name").alias("_pipeline"))
    sets = (
        matches.join(pipelines, "selection_id")
        .groupBy("run_accession", "sample_accession", "_pipeline")
        .agg(F.sort_array(F.collect_set("selection_id")).alias("_rules"))
        .filter(F.size("_rules") > 1)
        .groupBy("_rules")
        .agg(F.count(F.lit(1)).alias("_runs"))
    )
    first = sets.select("_rules", "_runs", F.posexplode("_rules").alias("_at", "selection_id"))
    others = F.slice("_rules", F.col("_at") + 2, F.size("_rules"))
    pairs = first.select("selection_id", F.explode(others).alias("other_selection_id"), "_runs")
    return pairs.groupBy("selection_id", "other_selection_id").agg(F.sum("_runs").alias("runs"))


def uncovered_runs(feed_lines: DataFrame, rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """Runs of the current exports without a process that the next pass won't open one for either.

    One row per hub and run, with its ``samples``, when an export of the hub
    ``first_listed`` it, and ``idle_rules``, the number of rules that would
    match it if they were pending.
    """
    headers = feeds.export_headers(feed_lines)
    feed = feeds.current_feed(feed_lines, headers)
    feed = feed.select("path", "line_no", "datahub", *feeds.stripped_accessions(feed))
    processed = ledger.select(strip("run_accession").alias("run_accession"))
    matched = selection.match_rules(selection.pending_rules(rules), feed).select(*RUN)
    rows = saved(
        feed.filter(F.col("run_accession") != "").join(processed, "run_accession", "left_anti").join(matched, RUN, "left_anti"),
        "uncovered-runs",
    )
    idle = selection.match_rules(rules, rows).select("selection_id", *RUN).distinct().groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("idle_rules")
    )
    listed = (
        feeds.parse_feed(feed_lines, headers)
        .select("datahub", strip("run_accession").alias("run_accession"), "fetched_at")
        .join(rows.select(*RUN), RUN, "left_semi")
        .groupBy(*RUN)
        .agg(F.min("fetched_at").alias("first_listed"))
    )
    samples = rows.groupBy(*RUN).agg(F.count_distinct("sample_accession").alias("samples"))
    return samples.join(listed, RUN, "left").join(idle, RUN, "left").select(
        *RUN, "samples", "first_listed", F.coalesce("idle_rules", F.lit(0)).cast("bigint").alias("idle_rules")
    )


# ---- reference SQL (DuckDB) -----------------------------------------------

def overlapping_rules_sql(new_matches_sql: str) -> str:
    return f"""
WITH m AS (SELECT DISTINCT m.selection_id, m.run_accession, m.sample_accession, lower(s.pipeline_name) AS pipeline
           FROM ({new_matches_sql}) m JOIN selections s ON s.selection_id = m.selection_id)
SELECT a.selection_id, b.selection_id AS other_selection_id, count(*) AS runs
FROM m a JOIN m b ON a.run_accession = b.run_accession AND a.sample_accession = b.sample_accession
                 AND a.pipeline = b.pipeline AND a.selection_id < b.selection_id
GROUP BY a.selection_id, b.selection_id
"""


def uncovered_runs_sql(current_feed_sql: str, match_rules_sql: str, read_run_feed_sql: str, headers_sql: str) -> str:
    ws = "' ' || chr(9) || chr(13) || chr(10)"
    return f"""
WITH f AS (SELECT DISTINCT datahub, trim(study_accession, {ws}) AS study, trim(run_accession, {ws}) AS run,
                  trim(sample_accession, {ws}) AS sample FROM ({current_feed_sql})),
m AS (SELECT DISTINCT datahub, run_accession AS run FROM ({match_rules_sql})),
u AS (
  SELECT f.* FROM f ANTI JOIN m ON m.datahub = f.datahub AND m.run = f.run
  WHERE f.run <> '' AND f.run NOT IN (SELECT trim(run_accession, {ws}) FROM ledger WHERE run_accession IS NOT NULL)
),
l AS (SELECT r.datahub, trim(r.run_accession, {ws}) AS run, min(h.fetched_at) AS first_listed
      FROM ({read_run_feed_sql}) r JOIN ({headers_sql}) h ON h.path = r.path GROUP BY ALL),
i AS (
  SELECT u.datahub, u.run, count(DISTINCT s.selection_id) AS n FROM u JOIN selections s ON s.datahub = u.datahub
  WHERE lower(s.process_type) = 'datahub'
     OR (lower(s.process_type) = 'study' AND trim(s.study_accession, {ws}) = u.study)
     OR (lower(s.process_type) = 'run' AND trim(s.run_accession, {ws}) = u.run)
  GROUP BY ALL
)
SELECT u.datahub, u.run AS run_accession, count(DISTINCT u.sample) AS samples,
       any_value(l.first_listed) AS first_listed, coalesce(any_value(i.n), 0) AS idle_rules
FROM u LEFT JOIN l ON l.datahub = u.datahub AND l.run = u.run LEFT JOIN i ON i.datahub = u.datahub AND i.run = u.run
GROUP BY u.datahub, u.run
"""
