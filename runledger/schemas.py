"""Declared schemas and fixed vocabularies of the workflow tables."""

from __future__ import annotations

# Stage order of every process.
STAGES = ["data_provider", "core_executor", "analysis_reporter", "process_archival"]
FETCH, EXECUTE, REPORT, ARCHIVE = STAGES

# The twelve run columns a hub export must carry, in the archive's naming.
FEED_COLUMNS = [
    "tax_id",
    "scientific_name",
    "sample_accession",
    "secondary_sample_accession",
    "experiment_accession",
    "study_accession",
    "secondary_study_accession",
    "run_accession",
    "center_name",
    "instrument_platform",
    "fastq_ftp",
    "fastq_md5",
]

# The 32 attribute keys of a process: 5 from its rule, 11 from its feed row,
# 5 derived read-layout keys, 1 always-empty key and 10 result slots.
RULE_KEYS = ["selection_id", "datahub", "pipeline_name", "public", "analyst_webin"]
FEED_KEYS = [
    "tax_id",
    "scientific_name",
    "sample_accession",
    "secondary_sample_acc",
    "experiment_accession",
    "study_accession",
    "secondary_study_acc",
    "run_accession",
    "provider_center_name",
    "instrument_platform",
    "fastq_files",
]
LAYOUT_KEYS = ["fastq1", "fastq2", "fastq1_md5", "fastq2_md5", "pair"]
RESULT_SLOTS = [
    "gzip_analysis_file",
    "tab_analysis_file",
    "tab_analysis_file2",
    "tab_analysis_file3",
    "tab_analysis_file4",
]
RESULT_KEYS = [k for slot in RESULT_SLOTS for k in (slot, slot + "_md5")]
ATTRIBUTE_KEYS = RULE_KEYS + FEED_KEYS + LAYOUT_KEYS + ["provider_webin_id"] + RESULT_KEYS

# Feed column -> attribute key where the names differ.
FEED_TO_ATTRIBUTE = {
    "secondary_sample_accession": "secondary_sample_acc",
    "secondary_study_accession": "secondary_study_acc",
    "center_name": "provider_center_name",
    "fastq_ftp": "fastq_files",
}

TABLE_SCHEMAS = {
    "accounts": "account_id string, email string, account_type string",
    "pipelines": (
        "pipeline_name string, version string, args_single array<string>, "
        "args_paired array<string>, members array<string>, "
        "summaries array<struct<source:string,suffix:string>>, drop_empty boolean"
    ),
    "selections": (
        "selection_id bigint, datahub string, tax_id int, study_accession string, "
        "run_accession string, pipeline_name string, analysis_id string, public string, "
        "selection_provided_date timestamp, selection_to_attribute_start timestamp, "
        "selection_to_attribute_end timestamp, selection_to_attribute_error string, "
        "audit_time timestamp_ntz, audit_user string, webin string, process_type string, "
        "continuity string"
    ),
    "feed_lines": "path string, fetched_at timestamp, line_no int, line string",
    "ledger": (
        "study_accession string, datahub string, run_accession string, process_id string, "
        "selection_id bigint, analysis_id string, process_report_start_time timestamp, "
        "process_report_end_time timestamp, process_report_id bigint, submission_id string"
    ),
    "process_stages": (
        "process_id string, stage_name string, selection_id bigint, audit_time timestamp_ntz, "
        "audit_user string, stage_start timestamp, stage_end timestamp, stage_error string"
    ),
    "process_attrs": "process_id string, attribute_key string, attribute_value string",
    "stage_events": "process_id string, stage_name string, kind string, ts timestamp, error string",
    "job_logs": "file_name string, line_no int, line string",
    "result_files": "process_id string, rel_path string, size bigint",
    "receipts": "process_id string, return_code int, body string, stderr string",
    "stage_interventions": (
        "process_id string, stage_name string, action string, acted_at timestamp, acted_by string, "
        "cleared_error string"
    ),
    "uploads": (
        "process_id string, file_name string, attempt int, remote_md5 string, "
        "uploaded_at timestamp"
    ),
}

# Required (non-NULL) columns and primary keys of the tables that declare them.
REQUIRED = {
    "selections": ["selection_id", "pipeline_name", "audit_time", "webin"],
    "ledger": ["study_accession", "datahub", "process_id", "selection_id"],
    "process_stages": ["process_id", "stage_name", "selection_id", "audit_time"],
    "accounts": ["account_id", "account_type"],
    "process_attrs": [],
}
PRIMARY_KEYS = {
    "selections": ["selection_id"],
    "ledger": ["process_report_id"],
    "process_stages": ["process_id", "stage_name"],
    "accounts": ["account_id"],
    "process_attrs": [],
}
