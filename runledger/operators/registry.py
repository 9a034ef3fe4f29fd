"""Registering rules and accounts, and re-arming rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.ranking import positions_within
from runledger.functions.text import strip, utc_clock

REQUIRED_RULE_FIELDS = ["datahub", "pipeline_name", "public", "webin", "process_type", "continuity"]
SCOPES = ["datahub", "study", "run"]


def rule_request_checks(requests: DataFrame) -> DataFrame:
    """``reason`` for each request (NULL when acceptable); first failing check wins."""
    reason = None
    for c in REQUIRED_RULE_FIELDS:
        missing = F.col(c).isNull() | (strip(c) == "")
        reason = F.when(missing, F.lit(f"missing:{c}")) if reason is None else reason.when(missing, F.lit(f"missing:{c}"))
    reason = (
        reason.when(~F.col("public").isin("YES", "NO"), "bad:public")
        .when(~F.lower("process_type").isin(*SCOPES), "bad:process_type")
        .when(~F.lower("continuity").isin("yes", "no"), "bad:continuity")
    )
    return requests.withColumn("reason", reason)


def register_rules(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate rule requests and give accepted ones fresh ids.

    Accepted requests get the table's greatest id (a scalar subquery) plus
    their rank by ``request_id`` among accepted requests.  The rank is computed
    by a distributed sort with per-task offsets, not a single-task window.
    """
    checked = rule_request_checks(requests)
    top = rules.agg(F.coalesce(F.max("selection_id"), F.lit(0))).scalar()
    accepted = positions_within(
        checked.filter(F.col("reason").isNull()).select("request_id").withColumn("_all", F.lit(0)),
        "_all",
        ["request_id"],
        "_rank",
    ).select("request_id", "_rank")
    return checked.join(accepted, "request_id", "left").select(
        "request_id",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.when(F.col("_rank").isNotNull(), top + F.col("_rank")).cast("bigint").alias("selection_id"),
    )


def append_rules(rules: DataFrame, requests: DataFrame, decisions: DataFrame, now) -> DataFrame:
    """Rules table with accepted requests appended under their new ids, provided at
    ``now`` and not yet evaluated (start, end and error empty)."""
    accepted = decisions.filter("accepted").select("request_id", F.col("selection_id").alias("_new_id"))
    joined = requests.drop("selection_id").join(accepted, "request_id")
    stamped = {
        "selection_id": F.col("_new_id"),
        "selection_provided_date": F.lit(now).cast("timestamp"),
        "audit_time": utc_clock(now),
        "selection_to_attribute_start": F.lit(None).cast("timestamp"),
        "selection_to_attribute_end": F.lit(None).cast("timestamp"),
        "selection_to_attribute_error": F.lit(None).cast("string"),
    }
    cols = []
    for field in rules.schema.fields:
        if field.name in stamped:
            cols.append(stamped[field.name].alias(field.name))
        elif field.name in joined.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rules.unionByName(joined.select(*cols))


def write_registration(rules: DataFrame, requests: DataFrame, now, out_dir: str) -> DataFrame:
    """Register ``requests`` and write the outcome under ``out_dir``; returns the decision on each request.

    ``decisions`` comes first and the rest follows from it, so ids stay the
    same: ``rules`` is the next rule table, ``rejected`` the other requests
    with their reason.
    """
    read, out = rules.sparkSession.read, out_dir.rstrip("/")
    register_rules(rules, requests).write.parquet(f"{out}/decisions")
    decisions = read.parquet(f"{out}/decisions")
    append_rules(rules, requests, decisions, now).write.parquet(f"{out}/rules")
    refused = decisions.filter("NOT accepted").select("request_id", "reason")
    requests.join(refused, "request_id").write.parquet(f"{out}/rejected")
    return decisions


def register_accounts(accounts: DataFrame, new: DataFrame) -> DataFrame:
    """Accounts with new ones appended; id and type required, existing ids skipped.

    Returns every request with ``accepted`` and ``reason``.
    """
    reason = (
        F.when(F.col("account_id").isNull() | (strip("account_id") == ""), "missing:account_id")
        .when(F.col("account_type").isNull() | (strip("account_type") == ""), "missing:account_type")
        .when(F.col("_exists"), "duplicate:account_id")
    )
    existing = accounts.select("account_id").withColumn("_exists", F.lit(True))
    first = Window.partitionBy("account_id").orderBy(F.col("email").asc_nulls_last(), "account_type")
    checked = (
        new.join(existing, "account_id", "left")
        .fillna(False, ["_exists"])
        .withColumn("reason", reason)
        .withColumn("_nth", F.row_number().over(first))
    )
    repeated = F.col("reason").isNull() & (F.col("_nth") > 1)
    return checked.select(
        "account_id", "email", "account_type",
        F.when(repeated, F.lit("duplicate:request")).otherwise(F.col("reason")).alias("reason"),
    ).withColumn("accepted", F.col("reason").isNull())


def rearm_rules(rules: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Clear start, end and error of the listed rules (default: rules with an error)."""
    if ids is None:
        hit = F.col("selection_to_attribute_error").isNotNull()
        base = rules
    else:
        base = rules.join(ids.select("selection_id").distinct().withColumn("_hit", F.lit(True)), "selection_id", "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
    return base.select(
        "selection_id",
        *[
            F.when(hit, F.lit(None).cast(t)).otherwise(F.col(c)).alias(c)
            for c, t in (
                ("selection_to_attribute_start", "timestamp"),
                ("selection_to_attribute_end", "timestamp"),
                ("selection_to_attribute_error", "string"),
            )
        ],
    )


# ---- reference SQL (DuckDB) -----------------------------------------------
REARM_RULES_SQL = """
SELECT selection_id,
       CASE WHEN selection_to_attribute_error IS NULL THEN selection_to_attribute_start END AS selection_to_attribute_start,
       CASE WHEN selection_to_attribute_error IS NULL THEN selection_to_attribute_end END AS selection_to_attribute_end,
       CAST(NULL AS VARCHAR) AS selection_to_attribute_error
FROM selections
"""

# Every rule resubmitted as a request with its own id as request id.
REGISTER_RULES_SQL = """
WITH c AS (
  SELECT selection_id AS request_id,
    CASE
      WHEN datahub IS NULL OR trim(datahub, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'missing:datahub'
      WHEN pipeline_name IS NULL OR trim(pipeline_name, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'missing:pipeline_name'
      WHEN public IS NULL OR trim(public, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'missing:public'
      WHEN webin IS NULL OR trim(webin, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'missing:webin'
      WHEN process_type IS NULL OR trim(process_type, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'missing:process_type'
      WHEN continuity IS NULL OR trim(continuity, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'missing:continuity'
      WHEN public NOT IN ('YES', 'NO') THEN 'bad:public'
      WHEN lower(process_type) NOT IN ('datahub', 'study', 'run') THEN 'bad:process_type'
      WHEN lower(continuity) NOT IN ('yes', 'no') THEN 'bad:continuity'
    END AS reason
  FROM selections
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(selection_id) FROM selections)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS selection_id
FROM c
"""


def append_accounts(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accounts table with the accepted requests of ``register_accounts`` appended."""
    return accounts.unionByName(decisions.filter("accepted").select(*accounts.columns))
