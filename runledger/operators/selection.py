"""Rule selection: which rules run, which runs they match, which are new.

A rule applies one pipeline to a whole hub, a study or a single run.  Each
scope is one equi-join between the current feed and the rules of that scope
(an ``OR`` join would test every rule of a hub against every run), and the
three results are a bag union.  Rules are independent: one rule's matches
never depend on another's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.text import strip, utc_text
from runledger.sources.feeds import stripped_accessions

PLACEHOLDER_HUB = "dcc_fake"
MATCH_COLUMNS = ["selection_id", "path", "line_no", "datahub", "study_accession", "run_accession", "sample_accession"]


def _scope(rules: DataFrame, scope: str) -> DataFrame:
    return rules.filter(F.lower("process_type") == scope)


def _is_continuous() -> Column:
    return F.coalesce(F.lower("continuity") == "yes", F.lit(False))


def pending_rules(rules: DataFrame) -> DataFrame:
    """Rules the next pass evaluates: ``public`` exactly 'NO', never started, and
    not a one-off rule (continuity 'no', any case) that has already ended."""
    finished_one_off = F.coalesce(
        (F.lower("continuity") == "no") & F.col("selection_to_attribute_end").isNotNull(), F.lit(False)
    )
    return rules.filter(
        (F.col("public") == "NO") & F.col("selection_to_attribute_start").isNull() & ~finished_one_off
    )


def active_hubs(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Hub accounts (not the placeholder) with at least one unstarted private rule."""
    waiting = rules.filter((F.col("public") == "NO") & F.col("selection_to_attribute_start").isNull())
    return (
        accounts.filter((F.col("account_type") == "datahub") & (F.col("account_id") != PLACEHOLDER_HUB))
        .join(waiting.select(F.col("datahub").alias("account_id")), "account_id", "left_semi")
        .select("account_id")
        .distinct()
    )


def _feed_side(feed: DataFrame, carry) -> DataFrame:
    return feed.select("path", "line_no", "datahub", *stripped_accessions(feed), *[F.col(c).alias("_feed_" + c) for c in carry])


def _out(carry) -> list[str]:
    return MATCH_COLUMNS + ["_feed_" + c for c in carry]


def match_hub_rules(rules: DataFrame, feed: DataFrame, carry=()) -> DataFrame:
    """Hub-wide rules: every row of the rule's hub.  A study or run on the rule is ignored."""
    r = _scope(rules, "datahub").select("selection_id", "datahub")
    return _feed_side(feed, carry).join(r, "datahub").select(*_out(carry))


def match_study_rules(rules: DataFrame, feed: DataFrame, carry=()) -> DataFrame:
    """Study rules: rows of the rule's hub whose stripped study equals the rule's."""
    r = _scope(rules, "study").select("selection_id", "datahub", strip("study_accession").alias("study_accession"))
    return _feed_side(feed, carry).join(r, ["datahub", "study_accession"]).select(*_out(carry))


def match_run_rules(rules: DataFrame, feed: DataFrame, carry=()) -> DataFrame:
    """Run rules: rows of the rule's hub whose stripped run equals the rule's."""
    r = _scope(rules, "run").select("selection_id", "datahub", strip("run_accession").alias("run_accession"))
    return _feed_side(feed, carry).join(r, ["datahub", "run_accession"]).select(*_out(carry))


def match_rules(rules: DataFrame, feed: DataFrame, carry=()) -> DataFrame:
    """All matches: the bag union of hub, study and run matches (unknown scopes match nothing).

    Computed as one equi-join instead of a union of three: every feed row
    offers three keys - (hub, 'datahub', ''), (hub, 'study', its study) and
    (hub, 'run', its run) - and every rule has exactly one key of its scope,
    so each (rule, row) pair meets at most once and the feed is parsed once.
    ``carry`` names feed columns to keep (prefixed ``_feed_``) so that later
    steps need not join back to the feed.
    """
    keys = F.array(
        F.struct(F.lit("datahub").alias("scope"), F.lit("").alias("value")),
        F.struct(F.lit("study").alias("scope"), F.col("study_accession").alias("value")),
        F.struct(F.lit("run").alias("scope"), F.col("run_accession").alias("value")),
    )
    offered = _feed_side(feed, carry).withColumn("_key", F.explode(keys)).select(
        "*", F.col("_key.scope").alias("_scope"), F.col("_key.value").alias("_value")
    ).drop("_key")
    scope = F.lower("process_type")
    value = (
        F.when(scope == "datahub", F.lit(""))
        .when(scope == "study", strip("study_accession"))
        .when(scope == "run", strip("run_accession"))
    )
    wanted = rules.select("selection_id", "datahub", scope.alias("_scope"), value.alias("_value")).filter(
        F.col("_scope").isin("datahub", "study", "run") & F.col("_value").isNotNull()
    )
    return offered.join(wanted, ["datahub", "_scope", "_value"]).select(*_out(carry))


def processed_runs(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (rule, stripped run) pairs the rule has started.

    For run-scoped rules only unfinished ledger rows count, so a re-armed run
    rule can redo a finished run.  Ledger rows are first reduced per (rule,
    run) - a key without hot spots - and only then joined to the rules.
    """
    per_run = (
        ledger.filter(F.col("process_report_start_time").isNotNull())
        .select("selection_id", strip("run_accession").alias("run_accession"), "process_report_end_time")
        .filter(F.col("run_accession").isNotNull())
        .groupBy("selection_id", "run_accession")
        .agg(F.bool_or(F.col("process_report_end_time").isNull()).alias("_open"))
    )
    kinds = rules.groupBy("selection_id").agg(
        F.bool_or(F.coalesce(F.lower("process_type") == "run", F.lit(False))).alias("_run_rule"),
        F.bool_or(~F.coalesce(F.lower("process_type") == "run", F.lit(False))).alias("_other_rule"),
    )
    return (
        per_run.join(kinds, "selection_id")
        .filter(F.col("_other_rule") | (F.col("_run_rule") & F.col("_open")))
        .select("selection_id", "run_accession")
    )


def new_matches(matches: DataFrame, processed: DataFrame, rules: DataFrame) -> DataFrame:
    """Matches still needing a process: continuous rules drop runs they already
    processed; other rules pass through.  Repeated feed rows are all kept.

    The processed runs are narrowed to continuous rules with a semi-join and
    removed with an anti-join; neither join can multiply rows, so no
    de-duplication is needed on either side.
    """
    continuous = rules.filter(_is_continuous()).select("selection_id")
    done = processed.select("selection_id", "run_accession").join(continuous, "selection_id", "left_semi")
    return matches.join(done, ["selection_id", "run_accession"], "left_anti").select(*matches.columns)


def selection_counts(matches: DataFrame, processed: DataFrame, rules: DataFrame) -> DataFrame:
    """Per continuous pending rule: distinct runs in scope, already processed, and new."""
    cont = pending_rules(rules).filter(_is_continuous()).select("selection_id")
    done = processed.select("selection_id", "run_accession").distinct().withColumn("_done", F.lit(True))
    scoped = (
        matches.select("selection_id", "run_accession")
        .distinct()
        .join(done, ["selection_id", "run_accession"], "left")
        .groupBy("selection_id")
        .agg(F.count("run_accession").alias("in_scope"), F.count("_done").alias("processed"))
    )
    return (
        cont.join(scoped, "selection_id", "left")
        .fillna(0, ["in_scope", "processed"])
        .select(
            "selection_id",
            F.col("in_scope").cast("bigint").alias("in_scope"),
            F.col("processed").cast("bigint").alias("processed"),
            (F.col("in_scope") - F.col("processed")).cast("bigint").alias("new_runs"),
        )
    )


def process_id_column(now) -> Column:
    """``<run>-<ddMMyyyyHHmmss>s<selection_id>n<ordinal>`` for rows with an ``_ordinal``."""
    stamp = utc_text(now, "ddMMyyyyHHmmss")
    return F.concat(
        F.col("run_accession"), F.lit("-"), stamp, F.lit("s"), F.col("selection_id").cast("string"),
        F.lit("n"), F.col("_ordinal").cast("string"),
    )


def assign_process_ids(matches: DataFrame, now) -> DataFrame:
    """Give each match a unique process id from run, pass time, rule and ordinal.

    The ordinal numbers the matches of one (rule, run) by sample accession,
    then path, then line; such groups hold a handful of rows.
    """
    w = Window.partitionBy("selection_id", "run_accession").orderBy("sample_accession", "path", "line_no")
    return (
        matches.withColumn("_ordinal", F.row_number().over(w))
        .withColumn("process_id", process_id_column(now))
        .drop("_ordinal")
    )


def feed_failures(rules: DataFrame, accounts: DataFrame, exports: DataFrame, accepted_per_path: DataFrame) -> DataFrame:
    """Pending rules of active hubs whose latest export is missing, unusable or empty.

    ``exports`` holds each hub's latest export (datahub, path, usable);
    ``accepted_per_path`` the number of accepted rows per path.  The first
    applicable error wins: 'no_feed', 'missing_columns', 'empty'.
    """
    hubs = active_hubs(accounts, rules).withColumnRenamed("account_id", "datahub")
    pend = pending_rules(rules).join(hubs, "datahub", "left_semi").select("selection_id", "datahub")
    status = exports.join(accepted_per_path, "path", "left")
    error = (
        F.when(F.col("path").isNull(), "no_feed")
        .when(~F.col("usable"), "missing_columns")
        .when(F.coalesce(F.col("accepted"), F.lit(0)) == 0, "empty")
    )
    return (
        pend.join(status, "datahub", "left")
        .select("selection_id", "datahub", error.alias("error"))
        .filter(F.col("error").isNotNull())
    )


# ---- reference SQL (DuckDB), one query per scope joined by UNION ALL, independent of the keyed join above ----
_WS = "' ' || chr(9) || chr(13) || chr(10)"

PENDING_RULES_SQL = """
SELECT selection_id, datahub, process_type, study_accession, run_accession, pipeline_name, continuity
FROM selections
WHERE public = 'NO' AND selection_to_attribute_start IS NULL
  AND NOT (coalesce(lower(continuity) = 'no', false) AND selection_to_attribute_end IS NOT NULL)
"""

ACTIVE_HUBS_SQL = """
SELECT DISTINCT a.account_id FROM accounts a
WHERE a.account_type = 'datahub' AND a.account_id <> 'dcc_fake'
  AND EXISTS (SELECT 1 FROM selections s WHERE s.datahub = a.account_id
              AND s.public = 'NO' AND s.selection_to_attribute_start IS NULL)
"""

PROCESSED_RUNS_SQL = f"""
SELECT DISTINCT l.selection_id, trim(l.run_accession, {_WS}) AS run_accession
FROM ledger l JOIN selections s ON s.selection_id = l.selection_id
WHERE l.process_report_start_time IS NOT NULL AND l.run_accession IS NOT NULL
  AND (coalesce(lower(s.process_type) <> 'run', true) OR l.process_report_end_time IS NULL)
"""


def _match_sql(current_feed_sql: str) -> dict[str, str]:
    feed = f"""(SELECT path, line_no, datahub, trim(study_accession, {_WS}) AS study_accession,
                trim(run_accession, {_WS}) AS run_accession, trim(sample_accession, {_WS}) AS sample_accession
         FROM ({current_feed_sql}))"""
    pend = f"({PENDING_RULES_SQL})"
    cols = "r.selection_id, f.path, f.line_no, f.datahub, f.study_accession, f.run_accession, f.sample_accession"
    hub = f"SELECT {cols} FROM {feed} f JOIN {pend} r ON r.datahub = f.datahub WHERE lower(r.process_type) = 'datahub'"
    study = (
        f"SELECT {cols} FROM {feed} f JOIN {pend} r ON r.datahub = f.datahub "
        f"AND trim(r.study_accession, {_WS}) = f.study_accession WHERE lower(r.process_type) = 'study'"
    )
    run = (
        f"SELECT {cols} FROM {feed} f JOIN {pend} r ON r.datahub = f.datahub "
        f"AND trim(r.run_accession, {_WS}) = f.run_accession WHERE lower(r.process_type) = 'run'"
    )
    every = f"{hub} UNION ALL {study} UNION ALL {run}"
    new = f"""
SELECT m.* FROM ({every}) m
WHERE NOT EXISTS (
  SELECT 1 FROM selections s JOIN ({PROCESSED_RUNS_SQL}) p ON p.selection_id = s.selection_id
  WHERE s.selection_id = m.selection_id AND lower(s.continuity) = 'yes' AND p.run_accession = m.run_accession)
"""
    counts = f"""
WITH c AS (SELECT selection_id FROM ({PENDING_RULES_SQL}) WHERE lower(continuity) = 'yes'),
m AS (SELECT DISTINCT selection_id, run_accession FROM ({every}))
SELECT c.selection_id,
       CAST(count(m.run_accession) AS BIGINT) AS in_scope,
       CAST(count(p.run_accession) AS BIGINT) AS processed,
       CAST(count(m.run_accession) - count(p.run_accession) AS BIGINT) AS new_runs
FROM c LEFT JOIN m ON m.selection_id = c.selection_id
LEFT JOIN ({PROCESSED_RUNS_SQL}) p ON p.selection_id = m.selection_id AND p.run_accession = m.run_accession
GROUP BY c.selection_id
"""
    return {
        "match_hub_rules": hub, "match_study_rules": study, "match_run_rules": run,
        "match_rules": every, "new_matches": new, "selection_counts": counts,
    }


def matching_sql(current_feed_sql: str, now_text: str) -> dict[str, str]:
    """Reference SQL for the matching queries over ``current_feed_sql``.

    ``now_text`` is the pass time as 'YYYY-MM-DD HH:MM:SS' (UTC).
    """
    out = _match_sql(current_feed_sql)
    stamp = f"strftime(TIMESTAMP '{now_text}', '%d%m%Y%H%M%S')"
    out["assign_process_ids"] = f"""
SELECT selection_id, path, line_no,
       run_accession || '-' || {stamp} || 's' || CAST(selection_id AS VARCHAR) || 'n' ||
       CAST(row_number() OVER (PARTITION BY selection_id, run_accession
                               ORDER BY sample_accession, path, line_no) AS VARCHAR) AS process_id
FROM ({out['new_matches']})
"""
    return out


def sorted_feed_sql(current_feed_sql: str) -> str:
    return f"""
SELECT datahub, row_number() OVER (PARTITION BY datahub ORDER BY scientific_name, sample_accession, path, line_no)
         AS position, path, line_no, scientific_name, sample_accession, run_accession
FROM ({current_feed_sql})
"""


def selection_job_sql(current_feed_sql: str, now_text: str) -> str:
    """The processes of one pass: matches of pending rules over the latest export of
    every hub account except the placeholder, minus processed runs of continuous rules."""
    hub_feed = (
        f"SELECT * FROM ({current_feed_sql}) WHERE datahub IN "
        "(SELECT account_id FROM accounts WHERE account_type = 'datahub' AND account_id <> 'dcc_fake')"
    )
    ids = matching_sql(hub_feed, now_text)["assign_process_ids"]
    new = matching_sql(hub_feed, now_text)["new_matches"]
    return f"""
SELECT i.process_id, m.selection_id, m.datahub, m.study_accession, m.run_accession, m.sample_accession,
       s.pipeline_name, s.public, s.webin, TIMESTAMPTZ '{now_text}+00' AS process_report_start_time
FROM ({new}) m
JOIN ({ids}) i ON i.selection_id = m.selection_id AND i.path = m.path AND i.line_no = m.line_no
JOIN selections s ON s.selection_id = m.selection_id
"""
