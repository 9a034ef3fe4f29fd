"""Reports on retries, accessions and job costs, on rows made up for the tests."""

import datetime as dt

from runledger import entrypoints as ep
from runledger.operators import reports
from tests.conftest import duck


def test_retry_history_equals_sql(spark, sf001):
    got = {tuple(r)[:4] for r in ep.stage_retry_history(spark, sf001).collect()}
    want = {r[:4] for r in duck(sf001).execute(reports.STAGE_RETRY_HISTORY_SQL).fetchall()}
    assert got == want and got


def test_replayed_actions_count_once(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("p", "s", "Reset", t, "a"), ("p", "s", "reset", t, None), ("p", "s", "WAIVE", t, "a"), ("p", "t", "look", t, "a")]
    got = reports.stage_retry_history(spark.createDataFrame(rows, "process_id string, stage_name string, action string, acted_at timestamp, acted_by string"))
    assert [tuple(r) for r in got.collect()] == [("p", "s", 1, 1, t, t)]


def test_accession_audit(spark, sf001):
    columns = "process_id string, analysis_id string, submission_id string"
    ledger = spark.createDataFrame([("a", "E1", "S1"), ("a", "E1", None), ("b", "E2", ""), ("c", "E1", None)], columns)
    receipts = spark.createDataFrame([("a", "E1", "S9"), ("d", "E2", None)], columns)
    got = {tuple(r) for r in reports.accession_audit(ledger, receipts).collect()}
    assert got == {
        ("a", "analysis", "E1", "shared"), ("c", "analysis", "E1", "shared"), ("c", "analysis", "E1", "no_receipt"),
        ("a", "submission", "S1", "no_receipt"), ("a", "submission", "S9", "unrecorded"),
        ("b", "analysis", "E2", "shared"), ("b", "analysis", "E2", "no_receipt"),
        ("d", "analysis", "E2", "shared"), ("d", "analysis", "E2", "unrecorded"),
    }
    assert ep.accession_audit(spark, sf001).count() > 0


def test_compute_usage_counts_every_job(spark, sf001):
    usage, jobs = ep.compute_usage(spark, sf001).collect(), ep.job_resource_stats(spark, sf001).toPandas()
    assert sum(r.jobs for r in usage) == len(jobs)
    assert abs(sum(r.wall_hours or 0 for r in usage) - jobs.wall_seconds.sum() / 3600) < 1e-6
    failed = ep.job_exit_codes(spark, sf001).filter("exit_code <> 0").select("process_id", "stage_name", "job_id")
    assert sum(r.failed for r in usage) == failed.join(spark.createDataFrame(jobs[["process_id", "stage_name", "job_id"]]), ["process_id", "stage_name", "job_id"], "left_semi").count()
