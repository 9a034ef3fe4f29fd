"""One function per query: ``f(spark, tables_dir) -> DataFrame``.

Each reads the workflow tables it needs from ``tables_dir`` (one Parquet
folder per table, named after the table) and calls the DataFrame job of the
same name with its default parameters.  Jobs with a pass time use
``DEFAULT_NOW`` so that their results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.ranking import positions_within
from runledger.functions.text import utc_text
from runledger.operators import (
    artifacts, attributes, coverage, documents, dossiers, logs, metadata, quality, registry, reports, runs, selection, stages, tools,
    cluster_load as load, run_history as history,
)
from runledger.operators import ledger as ledger_ops
from runledger.plans import reanalysis, selection_pass
from runledger.session import saved, shared_dir
from runledger.sources import feeds
from runledger.sources import logs as job_logs
from runledger.sources import tables as tbl

# Pass time used when a job needs "now" and none is given.
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tbl.read_table(spark, tables_dir, name)


# ---- reports -------------------------------------------------------------

def processing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes, read layouts and submissions per hub, pipeline and study."""
    return reports.processing_report(
        _t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "process_attrs"), _t(spark, tables_dir, "selections")
    )


def _lookup_one(df: DataFrame, column: str) -> DataFrame:
    """A one-row DataFrame holding the smallest non-NULL value of ``column``.

    Lookups (one process, one run, one study) are run for a key taken from the
    tables themselves, without bringing any value to the driver.
    """
    return df.filter(F.col(column).isNotNull()).agg(F.min(column).alias(column))


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger as JSON records keyed by column name, NULLs included."""
    return tbl.write_records(tbl.export_records(_t(spark, tables_dir, "ledger")), shared_dir(spark, "ledger-records"))


def list_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule under its declared schema."""
    return tbl.list_rules(_t(spark, tables_dir, "selections"))


def list_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account, without any secret column."""
    return tbl.list_accounts(_t(spark, tables_dir, "accounts"))


def process_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with its rule's pipeline."""
    return reports.process_listing(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "selections"))


def run_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All processes of one run (the smallest run accession of the ledger)."""
    ledger = _t(spark, tables_dir, "ledger")
    return reports.run_info(ledger, _t(spark, tables_dir, "selections"), _lookup_one(ledger, "run_accession"))


def analysed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed processes of one study (the smallest analysed study accession)."""
    ledger = _t(spark, tables_dir, "ledger")
    study = _lookup_one(ledger.filter(F.col("analysis_id").isNotNull()), "study_accession")
    return reports.analysed_runs(
        ledger, _t(spark, tables_dir, "selections"), _t(spark, tables_dir, "process_attrs"), study=study
    )


def analysis_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog of analysed processes with organism, taxon, provider, pipeline and sample ids."""
    return reports.analysis_catalog(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "process_attrs"))


def first_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog of the five smallest analysed process ids."""
    return reports.first_analyses(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "process_attrs"), 5)


def submitted_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with a submitted analysis."""
    return reports.submitted_analyses(_t(spark, tables_dir, "ledger"))


def stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration of every finished stage row."""
    return reports.stage_durations(_t(spark, tables_dir, "process_stages"))


def stage_throughput_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages finished, succeeded and failed per stage and day."""
    return reports.stage_throughput_daily(_t(spark, tables_dir, "process_stages"))


def hub_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage states counted per hub, pipeline and stage."""
    return reports.hub_status_summary(
        _t(spark, tables_dir, "process_stages"), _t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "selections")
    )


def stale_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages started over seven days before the pass time and still open."""
    return reports.stale_processes(_t(spark, tables_dir, "process_stages"), DEFAULT_NOW, 7)


def process_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of each process."""
    return reports.process_timeline(_t(spark, tables_dir, "ledger"))


def error_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage errors grouped by their first line."""
    return reports.error_catalog(_t(spark, tables_dir, "process_stages"))


def ledger_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that break the workflow's expectations."""
    return reports.ledger_anomalies(
        _t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "selections"), _t(spark, tables_dir, "process_stages")
    )


# ---- attributes ----------------------------------------------------------

def attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The read layout attribute ('pair') of every process."""
    return attributes.attribute_values(_t(spark, tables_dir, "process_attrs"), "pair")


def pivot_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per process with one column per known attribute key."""
    return attributes.pivot_attributes(_t(spark, tables_dir, "process_attrs"))


def attribute_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All attributes of every process, known keys or not, as one map."""
    return attributes.attribute_maps(_t(spark, tables_dir, "process_attrs"))


# ---- stages --------------------------------------------------------------

def ready_for_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes whose fetch stage has not begun."""
    return stages.ready_for_fetch(_t(spark, tables_dir, "process_stages"))


def ready_for_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes whose analysis may start."""
    return stages.ready_for_execution(_t(spark, tables_dir, "process_stages"))


def ready_for_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes whose results may be submitted."""
    return stages.ready_for_submission(_t(spark, tables_dir, "process_stages"))


def ready_for_archival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes whose folders may be archived."""
    return stages.ready_for_archival(_t(spark, tables_dir, "process_stages"))


def process_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stage rows of one process (the smallest process id)."""
    st = _t(spark, tables_dir, "process_stages")
    return stages.process_status(st, _lookup_one(st, "process_id"))


def incomplete_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage rows not yet finished."""
    return stages.incomplete_stages(_t(spark, tables_dir, "process_stages"))


def failed_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage rows that carry an error."""
    return stages.failed_stages(_t(spark, tables_dir, "process_stages"))


def reset_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage table with every failed row cleared so it runs again."""
    return stages.reset_stages(_t(spark, tables_dir, "process_stages"))


WAIVE_PATTERN = "Waiting for PlasmidFinder%"


def waive_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage table with errors like 'Waiting for PlasmidFinder%' accepted."""
    return stages.waive_errors(_t(spark, tables_dir, "process_stages"), WAIVE_PATTERN, DEFAULT_NOW)


def apply_stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage table after applying all stage events."""
    return stages.apply_stage_events(_t(spark, tables_dir, "process_stages"), tbl.read_events(spark, tables_dir))


# ---- hub exports ---------------------------------------------------------

def read_run_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run rows of every export, bound by each file's own header."""
    return feeds.read_run_feed(_t(spark, tables_dir, "feed_lines"))


def rejected_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines whose field count differs from their header's, from the quarantine table they are written to."""
    return saved(feeds.rejected_feed_rows(_t(spark, tables_dir, "feed_lines")), "rejected-feed-rows")


def normalize_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read file paths without archive prefixes, and the sequencer name."""
    return runs.normalize_runs(feeds.read_run_feed(_t(spark, tables_dir, "feed_lines")))


def split_read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read layout of every run row."""
    return runs.split_read_pairs(feeds.read_run_feed(_t(spark, tables_dir, "feed_lines")))


def sorted_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hub's current feed numbered by scientific name, then sample accession."""
    feed = feeds.current_feed(_t(spark, tables_dir, "feed_lines")).select(
        "datahub", "path", "line_no", "scientific_name", "sample_accession", "run_accession"
    )
    numbered = positions_within(feed, "datahub", ["scientific_name", "sample_accession", "path", "line_no"])
    return numbered.select("datahub", "position", "path", "line_no", "scientific_name", "sample_accession", "run_accession")


# ---- selection -----------------------------------------------------------

def pending_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules the next selection pass evaluates."""
    return selection.pending_rules(_t(spark, tables_dir, "selections")).select(
        "selection_id", "datahub", "process_type", "study_accession", "run_accession", "pipeline_name", "continuity"
    )


def active_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hubs whose export must be fetched."""
    return selection.active_hubs(_t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "selections"))


def feed_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rules whose hub export is missing, unusable or empty."""
    return selection_pass.feed_failures(
        _t(spark, tables_dir, "feed_lines"), _t(spark, tables_dir, "selections"), _t(spark, tables_dir, "accounts")
    )


def processed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs each rule has already started."""
    return selection.processed_runs(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "selections"))


def _pending_and_feed(spark, tables_dir):
    rules = selection.pending_rules(_t(spark, tables_dir, "selections"))
    return rules, feeds.current_feed(_t(spark, tables_dir, "feed_lines"))


def match_hub_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub-wide rules against every run of their hub's current feed."""
    return selection.match_hub_rules(*_pending_and_feed(spark, tables_dir))


def match_study_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study rules against their study's runs in the current feed."""
    return selection.match_study_rules(*_pending_and_feed(spark, tables_dir))


def match_run_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run rules against their run's rows in the current feed."""
    return selection.match_run_rules(*_pending_and_feed(spark, tables_dir))


def match_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All matches of pending rules against the current feed."""
    return selection.match_rules(*_pending_and_feed(spark, tables_dir))


def new_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches that still need a process."""
    rules, feed = _pending_and_feed(spark, tables_dir)
    done = selection.processed_runs(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "selections"))
    return selection.new_matches(selection.match_rules(rules, feed), done, rules)


def selection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continuous pending rule: runs in scope, processed and new."""
    rules, feed = _pending_and_feed(spark, tables_dir)
    all_rules = _t(spark, tables_dir, "selections")
    done = selection.processed_runs(_t(spark, tables_dir, "ledger"), all_rules)
    return selection.selection_counts(selection.match_rules(rules, feed), done, all_rules)


def assign_process_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique process id for every new match."""
    return selection.assign_process_ids(new_matches(spark, tables_dir), DEFAULT_NOW).select(
        "selection_id", "path", "line_no", "process_id"
    )


def _pass_inputs(spark, tables_dir):
    return [_t(spark, tables_dir, n) for n in ("feed_lines", "selections", "ledger", "accounts")]


def selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processes one selection pass opens; the tables it changes go to the shared folder."""
    out = selection_pass.run_selection_pass(spark, *_pass_inputs(spark, tables_dir), DEFAULT_NOW, shared_dir(spark, "selection-pass"))
    return spark.read.parquet(out["processes"]).select(*selection_pass.PROCESS_COLUMNS)


def open_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after one selection pass, written to a new table."""
    feed_lines, rules, ledger, accounts = _pass_inputs(spark, tables_dir)
    processes = selection_pass.selection_job(feed_lines, rules, ledger, accounts, DEFAULT_NOW)
    return saved(selection_pass.open_processes(ledger, processes), "next-ledger")


def unpivot_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 attribute rows of every process one selection pass opens."""
    rows = selection_pass.new_process_rows(*_pass_inputs(spark, tables_dir), DEFAULT_NOW)
    return selection_pass.process_attributes(rows)


def seed_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four pending stage rows for every process one selection pass opens."""
    processes = selection_pass.selection_job(*_pass_inputs(spark, tables_dir), DEFAULT_NOW)
    return stages.seed_stages(processes, DEFAULT_NOW)


def apply_rule_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule start, end and error after one selection pass."""
    return selection_pass.apply_rule_events(*_pass_inputs(spark, tables_dir), DEFAULT_NOW)


# ---- job logs ------------------------------------------------------------

def _logs(spark, tables_dir):
    return job_logs.read_job_logs(_t(spark, tables_dir, "job_logs"))


def read_job_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job log lines tagged with stage, process, job and stream."""
    return _logs(spark, tables_dir)


def job_exit_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exit code and completeness of every cluster job."""
    return logs.job_exit_codes(_logs(spark, tables_dir))


def job_resource_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource usage of every cluster job."""
    return logs.job_resource_stats(_logs(spark, tables_dir))


def job_runtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate wall-time percentiles per stage."""
    return logs.job_runtime_quantiles(logs.job_resource_stats(_logs(spark, tables_dir)))


def error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines of job logs with context, plus stderr of failed jobs."""
    lines = _logs(spark, tables_dir)
    return logs.error_lines(lines, logs.outcome_codes(lines))


def stage_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish or error events for running fetch and analysis stages."""
    return logs.stage_outcomes(
        _t(spark, tables_dir, "process_stages"), logs.job_exit_codes(_logs(spark, tables_dir)), DEFAULT_NOW
    )


def collect_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One error message per process and stage from the stage events."""
    return logs.collect_errors(tbl.read_events(spark, tables_dir))


# ---- documents and receipts ----------------------------------------------

def parse_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessions and error text of every receipt."""
    return documents.parse_receipts(_t(spark, tables_dir, "receipts"))


def record_accessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with accessions from receipts stored."""
    parsed = documents.parse_receipts(_t(spark, tables_dir, "receipts"))
    return ledger_ops.record_accessions(_t(spark, tables_dir, "ledger"), parsed)


def submission_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A submission document for every process ready for submission."""
    ready = stages.ready_for_submission(_t(spark, tables_dir, "process_stages"))
    return documents.submission_documents(ready)


def _context(spark, tables_dir):
    pipelines = _t(spark, tables_dir, "pipelines")
    resolved = tools.resolve_analysis_tools(
        _t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "selections"), pipelines
    )
    return resolved, tools.process_context(resolved, _t(spark, tables_dir, "process_attrs"), pipelines)


def analysis_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An analysis document for every process ready for submission."""
    ready = stages.ready_for_submission(_t(spark, tables_dir, "process_stages"))
    described = ready.select("process_id", "selection_id").join(
        attributes.pivot_attributes(_t(spark, tables_dir, "process_attrs")).drop("selection_id"), "process_id", "left"
    )
    versions = _t(spark, tables_dir, "pipelines").groupBy(F.lower("pipeline_name").alias("_name")).agg(F.max("version").alias("version"))
    described = described.join(versions, F.lower("pipeline_name") == F.col("_name"), "left")
    return documents.analysis_documents(described, DEFAULT_NOW)


def templated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The built-in analysis and submission templates filled for every process with a recorded bundle."""
    wide = attributes.pivot_attributes(_t(spark, tables_dir, "process_attrs")).filter(
        F.col("gzip_analysis_file").isNotNull()
    )
    bundle = F.substring_index("gzip_analysis_file", "/", -1)
    centre = F.lit(documents.DEFAULT_CENTER)
    analysis = {
        "alias": documents.template_alias(bundle, "analysis", DEFAULT_NOW),
        "submission_centre": F.col("provider_center_name"),
        "analysis_centre": centre,
        "date_time": utc_text(DEFAULT_NOW, "yyyy-MM-dd'T'HH:mm:ss"),
        "title": F.concat(F.col("pipeline_name"), F.lit(" results of run "), F.col("run_accession")),
        "description": F.concat(F.lit("Run "), F.col("run_accession"), F.lit(" analysed with "), F.col("pipeline_name")),
        "study_accession": F.col("study_accession"),
        "sample_accession": F.col("sample_accession"),
        "run_accession": F.col("run_accession"),
        "file_name": bundle,
        "checksum": F.col("gzip_analysis_file_md5"),
    }
    submission = {
        "alias": documents.template_alias(bundle, "submission", DEFAULT_NOW),
        "analysis_centre": centre,
        "action": F.lit("ADD"),
        "analysis_file": F.lit("analysis.xml"),
    }
    return wide.select(
        "process_id",
        documents.filled_template(documents.BUNDLE_TEMPLATE, analysis).alias("document"),
        documents.filled_template(documents.SUBMISSION_TEMPLATE, submission).alias("submission_document"),
    )


# ---- pipelines, tools and artifacts --------------------------------------

def resolve_analysis_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each process's pipeline definition and version."""
    return _context(spark, tables_dir)[0]


def tool_arguments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The argument list of every process ready for execution."""
    ready = stages.ready_for_execution(_t(spark, tables_dir, "process_stages"))
    return tools.tool_arguments(ready, _context(spark, tables_dir)[1])


def tool_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A settings document for every process with a known pipeline."""
    return tools.tool_settings(_context(spark, tables_dir)[1])


def select_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle members and summaries of every process by its pipeline's spec."""
    return artifacts.select_artifacts(_t(spark, tables_dir, "result_files"), _context(spark, tables_dir)[1])


def missing_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes ready for submission lacking a bundle or first summary."""
    ready = stages.ready_for_submission(_t(spark, tables_dir, "process_stages"))
    return artifacts.missing_artifacts(ready, _context(spark, tables_dir)[1], _t(spark, tables_dir, "result_files"))


def scan_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result file with its empty flag and drop decision."""
    resolved = _context(spark, tables_dir)[0]
    return artifacts.scan_artifacts(_t(spark, tables_dir, "result_files"), resolved, _t(spark, tables_dir, "pipelines"))


def reconcile_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match, mismatch or missing for every recorded result file."""
    return artifacts.reconcile_checksums(_t(spark, tables_dir, "process_attrs"), _t(spark, tables_dir, "uploads"))


def archive_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files each process ready for archival copies to the archive."""
    ready = stages.ready_for_archival(_t(spark, tables_dir, "process_stages"))
    return artifacts.archive_processes(_t(spark, tables_dir, "result_files"), ready)


def input_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer rows for the input files of every process ready for fetch."""
    ready = stages.ready_for_fetch(_t(spark, tables_dir, "process_stages"))
    return artifacts.input_manifest(ready, _t(spark, tables_dir, "process_attrs"))


# ---- ledger and registry updates ------------------------------------------

def close_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with archived processes closed."""
    return ledger_ops.close_processes(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "process_stages"), DEFAULT_NOW)


def rearm_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with every rule that has an error re-armed."""
    return registry.rearm_rules(_t(spark, tables_dir, "selections"))


def register_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule resubmitted as a request, validated and given a fresh id; the next rules and the rejects are written."""
    rules = _t(spark, tables_dir, "selections")
    requests = rules.withColumn("request_id", F.col("selection_id"))
    return registry.write_registration(rules, requests, DEFAULT_NOW, shared_dir(spark, "rule-requests"))


def register_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts requested for every hub and submitter named on a rule."""
    rules = _t(spark, tables_dir, "selections")
    requests = rules.select(F.col("datahub").alias("account_id"), F.lit("datahub").alias("account_type")).unionByName(
        rules.select(F.col("webin").alias("account_id"), F.lit("webin").alias("account_type"))
    ).distinct().withColumn("email", F.lit(None).cast("string"))
    return registry.register_accounts(_t(spark, tables_dir, "accounts"), requests)


# ---- data quality ---------------------------------------------------------

def validate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking required columns or primary keys, counted per table and problem; clean and bad rows are written apart."""
    names = ["selections", "ledger", "process_stages", "process_attrs", "accounts"]
    return quality.write_validated({n: _t(spark, tables_dir, n) for n in names}, shared_dir(spark, "validated-tables"))


def feed_hub_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and approximate distinct runs, studies and samples per hub."""
    return quality.feed_hub_profile(feeds.read_run_feed(_t(spark, tables_dir, "feed_lines")))


def feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose values differ between lines or exports of a hub."""
    return quality.feed_conflicts(feeds.parse_feed(_t(spark, tables_dir, "feed_lines")))



# ---- workflow reports ------------------------------------------------------

def rule_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: processes opened, analysed, submitted, closed, and failed stage rows."""
    return reports.rule_yield(
        _t(spark, tables_dir, "selections"), _t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "process_stages")
    )


def stage_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage: processes ready for it and how long the oldest has waited."""
    return reports.stage_backlog(_t(spark, tables_dir, "process_stages"), _t(spark, tables_dir, "ledger"), DEFAULT_NOW)


def hub_feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub: days from a run's first listing to its first process."""
    return quality.hub_feed_latency(feeds.parse_feed(_t(spark, tables_dir, "feed_lines")), _t(spark, tables_dir, "ledger"))


def stage_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per process and stage: distinct start attempts, errors and finishes from the events."""
    return logs.stage_attempts(_t(spark, tables_dir, "stage_events"))


def stage_retry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resets and waivers of every stage that operators acted on."""
    return reports.stage_retry_history(_t(spark, tables_dir, "stage_interventions"))


def accession_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessions on which ledger and receipts disagree or that several processes claim."""
    return reports.accession_audit(_t(spark, tables_dir, "ledger"), documents.parse_receipts(_t(spark, tables_dir, "receipts")))


def compute_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cluster jobs cost per hub, pipeline and stage."""
    resolved, _ = _context(spark, tables_dir)
    return reports.compute_usage(
        job_resource_stats(spark, tables_dir), job_exit_codes(spark, tables_dir), _t(spark, tables_dir, "ledger"), resolved
    )


def cluster_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full the cluster was hour by hour."""
    return load.cluster_load(job_resource_stats(spark, tables_dir))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which details of each listed run held from when to when."""
    return history.run_history(feeds.parse_feed(_t(spark, tables_dir, "feed_lines")))


def overlapping_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of rules that would run the same pipeline on the same runs in the next pass."""
    return coverage.overlapping_rules(new_matches(spark, tables_dir), _t(spark, tables_dir, "selections"))


def uncovered_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed runs that were never processed and that no pending rule matches."""
    return coverage.uncovered_runs(*[_t(spark, tables_dir, n) for n in ("feed_lines", "selections", "ledger")])


def process_dossiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete record per process, written as JSON lines to the shared folder."""
    names = ("ledger", "selections", "process_stages", "process_attrs", "result_files")
    records = dossiers.process_dossiers(*[_t(spark, tables_dir, n) for n in names])
    return dossiers.write_dossiers(records, shared_dir(spark, "dossiers"))


# ---- follow-up jobs ---------------------------------------------------------

def refresh_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process details by the latest exports; the next attributes table goes to the shared folder."""
    attrs = _t(spark, tables_dir, "process_attrs")
    refreshed = saved(metadata.refresh_metadata(attrs, _t(spark, tables_dir, "feed_lines")), "refreshed-metadata")
    metadata.next_attributes(attrs, refreshed).write.parquet(shared_dir(spark, "next-attributes"))
    return refreshed


def reanalysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New processes that analyse every finished run again; their tables go to the shared folder."""
    tables = [_t(spark, tables_dir, n) for n in ("ledger", "selections", "pipelines", "process_attrs")]
    out = reanalysis.run_reanalysis(spark, *tables, DEFAULT_NOW, shared_dir(spark, "reanalysis"))
    return spark.read.parquet(out["processes"])
