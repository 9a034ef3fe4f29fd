"""Plan checks: relational queries stay on the JVM and never pair all rows."""

import contextlib
import io

import pytest

from runledger import entrypoints as ep

# Queries that run Python by design (file work, tools, streams) are not here.
RELATIONAL = [
    "processing_report", "export_records", "list_rules", "list_accounts", "process_listing", "run_info",
    "analysed_runs", "analysis_catalog", "first_analyses", "submitted_analyses", "stage_durations",
    "stage_throughput_daily", "hub_status_summary", "stale_processes", "process_timeline", "error_catalog",
    "ledger_anomalies", "attribute_values", "pivot_attributes", "ready_for_fetch", "ready_for_execution",
    "ready_for_submission", "ready_for_archival", "process_status", "incomplete_stages", "failed_stages",
    "reset_stages", "waive_errors", "apply_stage_events", "read_run_feed", "rejected_feed_rows",
    "normalize_runs", "split_read_pairs", "pending_rules", "active_hubs", "feed_failures",
    "processed_runs", "match_hub_rules", "match_study_rules", "match_run_rules", "match_rules", "new_matches",
    "selection_counts", "assign_process_ids", "selection_job", "open_processes", "unpivot_attributes",
    "seed_stages", "apply_rule_events", "read_job_logs", "job_exit_codes", "job_resource_stats",
    "job_runtime_quantiles", "error_lines", "stage_outcomes", "collect_errors", "parse_receipts",
    "record_accessions", "submission_documents", "analysis_documents", "templated_documents",
    "resolve_analysis_tools", "tool_arguments", "tool_settings", "select_artifacts", "missing_artifacts",
    "scan_artifacts", "reconcile_checksums", "archive_processes", "input_manifest",
    "close_processes", "rearm_rules", "register_accounts", "validate_tables", "feed_hub_profile",
    "feed_conflicts", "rule_yield", "stage_backlog", "hub_feed_latency", "stage_attempts",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_plan(spark, sf0001, name):
    plan = _plan(getattr(ep, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(ep.ready_for_fetch(spark, sf0001))
    assert "ReadSchema: struct<process_id:string,stage_name:string,selection_id:bigint,stage_start:timestamp,stage_end:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(stage_name), EqualTo(stage_name,data_provider)" in plan
