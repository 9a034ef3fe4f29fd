"""The four stage jobs: fetch, execution, submission and archival.

Each job picks the processes ready for its stage, does the file work on the
executors (``operators.transfer``), saves the status table of that side
effect before using it, and returns the stage events (start and finish or
error, at ``now``) that ``stages.apply_stage_events`` turns into the next
stage table.  Outputs go under ``out_dir``, a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.operators import artifacts, documents, ledger, logs, stages, tool_runs, tools, transfer
from runledger.operators.attributes import pivot_attributes
from runledger.schemas import ARCHIVE, EXECUTE, FETCH, REPORT

EVENT_COLUMNS = ["process_id", "stage_name", "kind", "ts", "error"]


def _saved(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _events(outcomes: DataFrame, stage: str, now) -> DataFrame:
    """Start and finish-or-error events from (process_id, ok, error) outcomes."""
    ts = F.lit(now).cast("timestamp")
    start = outcomes.select("process_id", F.lit(stage).alias("stage_name"), F.lit("start").alias("kind"), ts.alias("ts"),
                            F.lit(None).cast("string").alias("error"))
    end = outcomes.select(
        "process_id", F.lit(stage).alias("stage_name"),
        F.when(F.col("ok"), "finish").otherwise("error").alias("kind"), ts.alias("ts"),
        F.when(F.col("ok"), F.lit(None).cast("string")).otherwise(F.coalesce(F.col("error"), F.lit("failed"))).alias("error"),
    )
    return start.unionByName(end).withColumn("seq", F.when(F.col("kind") == "start", 0).otherwise(1))


def fetch_job(spark: SparkSession, stage_rows: DataFrame, attrs: DataFrame, base_uri: str, workdir: str,
              out_dir: str, now, transport=transfer.stream_transport) -> dict[str, DataFrame]:
    """Copy every input file of each process ready for fetch; all must succeed.

    Returns the stage ``events``, the next ``stages`` and the ``transfers``.
    """
    ready = stages.ready_for_fetch(stage_rows)
    manifest = artifacts.input_manifest(ready, attrs, base_uri, workdir)
    status = _saved(spark, transfer.copy_files(manifest, transport), f"{out_dir}/transfers")
    outcomes = transfer.transfer_outcomes(status).select("process_id", "ok", F.col("errors").alias("error"))
    no_files = ready.join(manifest.select("process_id"), "process_id", "left_anti").select(
        "process_id", F.lit(False).alias("ok"), F.lit("no input files").alias("error"))
    events = _saved(spark, _events(outcomes.unionByName(no_files), FETCH, now), f"{out_dir}/events")
    return {"events": events, "stages": stages.apply_stage_events(stage_rows, events), "transfers": status}


def run_tools(spark: SparkSession, ready: DataFrame, context: DataFrame, workdir: str, out_dir: str,
              program: list[str] | None = None, timeout_seconds: float = 3600) -> tuple[DataFrame, DataFrame]:
    """Run the tool of each ready process with a known pipeline in the process's folder.

    Its settings file is written there first.  Returns the saved runs, and all
    that the tools printed as rows of the job log table.
    """
    folder = F.concat(F.lit(workdir.rstrip("/") + "/"), F.col("process_id"))
    context = context.join(ready.select("process_id"), "process_id", "left_semi")
    settings = tools.tool_settings(context, workdir).withColumn("folder", folder)
    prepared = _saved(spark, transfer.prepare_folders(settings), f"{out_dir}/prepared")
    calls = tools.tool_arguments(prepared, context, workdir).withColumn("folder", folder)
    if program:
        calls = calls.withColumn("args", F.concat(F.array(*[F.lit(p) for p in program]), F.col("args")))
    printed = _saved(spark, tool_runs.printed_lines(calls, timeout_seconds), f"{out_dir}/printed")
    runs = _saved(spark, tool_runs.tool_runs(printed), f"{out_dir}/tool_runs")
    return runs, _saved(spark, logs.tool_log_lines(printed, EXECUTE), f"{out_dir}/job_logs")


def execution_job(spark: SparkSession, stage_rows: DataFrame, attrs: DataFrame, context: DataFrame,
                  workdir: str, out_dir: str, now, program: list[str] | None = None,
                  timeout_seconds: float = 3600) -> dict[str, DataFrame]:
    """Run each ready process's tool, then bundle, publish, checksum and record its results.

    ``program`` is put before the pipeline's arguments (for example a
    container launcher).  The folder listing after the run, saved before use,
    decides what goes into the bundle and which summaries are published (copied
    to their published names).  Paths and MD5s of the bundle and summaries are
    written into the attribute slots of processes that succeeded.  A process
    finishes when its tool exits 0 and its bundle is written; otherwise it gets
    an error.  Returns ``events``, next ``stages``, next ``attrs``, the tool
    ``runs``, their ``job_logs`` and the ``bundles``.
    """
    ready = stages.ready_for_execution(stage_rows)
    root = workdir.rstrip("/")

    def in_folder(name_col):
        return F.concat(F.lit(root + "/"), F.col("process_id"), F.lit("/"), name_col)

    folder = F.concat(F.lit(root + "/"), F.col("process_id"))
    context = context.join(ready.select("process_id"), "process_id", "left_semi")
    runs, job_logs = run_tools(spark, ready, context, workdir, out_dir, program, timeout_seconds)
    files = _saved(spark, transfer.list_folders(ready.select("process_id", folder.alias("folder"))), f"{out_dir}/listing")
    selected = artifacts.select_artifacts(files, context)
    bundle_name = F.concat(F.col("name"), F.lit("_analysis_"), F.col("pipeline_name"), F.lit("_all.tar.gz"))
    names = context.select("process_id", bundle_name.alias("rel_path"))
    members = selected.filter(F.col("role") == "member").join(names.withColumnRenamed("rel_path", "bundle"), "process_id").select(
        "process_id",
        in_folder(F.col("rel_path")).alias("source"),
        F.concat(F.col("process_id"), F.lit("/"), F.col("rel_path")).alias("arcname"),
        in_folder(F.col("bundle")).alias("bundle"),
    )
    # A pipeline without members writes its bundle itself.
    own = context.filter(F.size("members") == 0).select("process_id", bundle_name.alias("rel_path")).join(
        files, ["process_id", "rel_path"], "left_semi"
    )
    ready_made = transfer.checksum_files(own.select("process_id", in_folder(F.col("rel_path")).alias("path"))).select(
        "process_id", F.col("path").alias("bundle"), F.lit(1).alias("members"), "md5", F.col("checksum_error").alias("error")
    )
    bundles = _saved(spark, transfer.bundle_results(members).unionByName(ready_made), f"{out_dir}/bundles")
    summaries = selected.filter(F.col("role") == "summary").select(
        "process_id", F.col("slot").alias("position"), in_folder(F.col("rel_path")).alias("source"),
        in_folder(F.col("published_name")).alias("target"),
    )
    published = _saved(spark, transfer.copy_files(summaries), f"{out_dir}/published")
    summed = transfer.checksum_files(published.filter("ok").select("process_id", F.col("position").alias("slot"), F.col("target").alias("path")))
    outcomes = ready.select("process_id").join(runs, "process_id", "left").join(bundles, "process_id", "left").select(
        "process_id",
        F.coalesce((F.col("exit_code") == 0) & F.col("md5").isNotNull(), F.lit(False)).alias("ok"),
        F.when(F.col("exit_code").isNull(), "unknown pipeline")
        .when(F.col("exit_code") != 0, F.concat_ws(": ", F.concat(F.lit("tool exit code "), F.col("exit_code").cast("string")), F.col("last_error")))
        .when(F.col("md5").isNull(), F.coalesce(F.col("error"), F.lit("no bundle"))).alias("error"),
    )
    events = _saved(spark, _events(outcomes, EXECUTE, now), f"{out_dir}/events")
    values = ledger.result_values(
        bundles.select("process_id", F.lit(0).alias("slot"), F.col("bundle").alias("path"), "md5").unionByName(
            summed.select("process_id", "slot", "path", "md5")
        )
    )
    failed = events.filter(F.col("kind") == "error").select("process_id")
    return {
        "events": events,
        "stages": stages.apply_stage_events(stage_rows, events),
        "attrs": ledger.record_artifacts(attrs, values, failed),
        "runs": runs,
        "job_logs": job_logs,
        "bundles": bundles,
    }


def submission_job(spark: SparkSession, stage_rows: DataFrame, attrs: DataFrame, context: DataFrame, files: DataFrame,
                   resolved: DataFrame, ledger_rows: DataFrame, workdir: str, remote_root: str, endpoint_root: str,
                   out_dir: str, now, mode: str = "test", transport=transfer.stream_transport,
                   post=transfer.folder_service) -> dict[str, DataFrame]:
    """Upload results, post documents, store accessions from the receipts.

    Processes missing their bundle or first summary are not submitted, and
    documents are posted only when every upload of the process matches.  A
    process finishes when its receipt names an analysis and no error; in every
    other case its event says what went wrong.
    """
    ready = stages.ready_for_submission(stage_rows)
    missing = artifacts.missing_artifacts(ready, context, files)
    go = ready.join(missing.select("process_id"), "process_id", "left_anti")
    root = workdir.rstrip("/")
    uploads = artifacts.expected_uploads(attrs).join(go.select("process_id"), "process_id", "left_semi").select(
        "process_id", "file_name", F.concat(F.lit(root + "/"), F.col("process_id"), F.lit("/"), F.col("file_name")).alias("source")
    )
    uploaded = _saved(spark, transfer.upload_artifacts(uploads, remote_root, transport), f"{out_dir}/uploads")
    verified = uploaded.groupBy("process_id").agg(F.bool_and(F.col("verdict") == "match").alias("verified"))
    arrived = go.join(verified.filter("verified"), "process_id", "left_semi")
    described = arrived.join(pivot_attributes(attrs).drop("selection_id"), "process_id", "left").join(
        resolved.select("process_id", "version"), "process_id", "left"
    )
    docs = documents.analysis_documents(described, now).select("process_id", F.col("xml").alias("analysis_xml")).join(
        documents.submission_documents(arrived).select("process_id", F.col("xml").alias("submission_xml")), "process_id")
    delivered = _saved(spark, transfer.submit_documents(docs, endpoint_root, mode, post), f"{out_dir}/deliveries")
    receipts = documents.parse_receipts(delivered)
    outcomes = go.select("process_id").join(verified, "process_id", "left").join(
        receipts.select("process_id", "analysis_id", "error"), "process_id", "left"
    ).select(
        "process_id",
        (F.col("analysis_id").isNotNull() & (F.col("analysis_id") != "") & F.col("error").isNull()).alias("ok"),
        F.when(F.col("verified").isNull(), "nothing to upload").when(~F.col("verified"), "upload not verified")
        .otherwise(F.coalesce("error", F.lit("no receipt"))).alias("error"),
    )
    blocked = missing.groupBy("process_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat("problem", F.lit(": "), "file_name"))), "\n").alias("error")
    ).select("process_id", F.lit(False).alias("ok"), "error")
    events = _saved(spark, _events(outcomes.unionByName(blocked), REPORT, now), f"{out_dir}/events")
    return {"events": events, "stages": stages.apply_stage_events(stage_rows, events),
            "ledger": ledger.record_accessions(ledger_rows, receipts), "uploads": uploaded, "deliveries": delivered}


def archival_job(spark: SparkSession, stage_rows: DataFrame, files: DataFrame, ledger_rows: DataFrame, workdir: str,
                 archive_root: str, out_dir: str, now, transport=transfer.stream_transport) -> dict[str, DataFrame]:
    """Copy each ready process's files (not unzipped reads) to the archive.

    A process whose copies all succeeded gets a finish event and is closed in
    the ledger; its source files are listed as ``removable`` for the
    clean-up step, which is left to the operator of the file system.
    """
    ready = stages.ready_for_archival(stage_rows)
    listing = artifacts.archive_processes(files, ready, archive_root)
    root = workdir.rstrip("/")
    manifest = listing.select(
        "process_id",
        F.row_number().over(Window.partitionBy("process_id").orderBy("rel_path")).alias("position"),
        F.concat(F.lit(root + "/"), F.col("process_id"), F.lit("/"), F.col("rel_path")).alias("source"),
        "target",
    )
    status = _saved(spark, transfer.copy_files(manifest, transport), f"{out_dir}/copies")
    copied = transfer.transfer_outcomes(status).select("process_id", "ok", F.col("errors").alias("error"))
    outcomes = ready.select("process_id").join(copied, "process_id", "left").select(
        "process_id", F.coalesce("ok", F.lit(False)).alias("ok"),
        F.when(F.col("ok").isNull(), "no files to archive").otherwise(F.col("error")).alias("error"),
    )
    events = _saved(spark, _events(outcomes, ARCHIVE, now), f"{out_dir}/events")
    archived = events.filter(F.col("kind") == "finish").select("process_id").distinct()
    closed_ledger = ledger_rows.join(archived.withColumn("_done", F.lit(True)), "process_id", "left").withColumn(
        "process_report_end_time",
        F.when(F.col("_done") & F.col("process_report_end_time").isNull(), F.lit(now).cast("timestamp"))
        .otherwise(F.col("process_report_end_time")),
    ).drop("_done")
    removable = status.join(archived, "process_id", "left_semi").select("process_id", "source")
    return {"events": events, "stages": stages.apply_stage_events(stage_rows, events), "ledger": closed_ledger,
            "removable": removable, "copies": status}


def archive_verdicts(spark: SparkSession, stage_rows: DataFrame, files: DataFrame, workdir: str, archive_root: str, out_dir: str,
                     checksum=transfer.stream_checksum) -> DataFrame:
    """Which archived processes' working folders may go, by comparing every archived copy with its source.

    One row per process ready for archival that has files: ``files``,
    ``bad_copies`` and ``removable``, true if every copy is good.  The verdict on
    each copy is saved under ``out_dir`` as ``copies``.  Nothing is removed:
    that is left to whoever runs the file system.
    """
    ready = stages.ready_for_archival(stage_rows)
    source = F.concat(F.lit(workdir.rstrip("/") + "/"), "process_id", F.lit("/"), "rel_path")
    listed = artifacts.archive_processes(files, ready, archive_root).select("process_id", "rel_path", source.alias("source"), "target")
    compared = _saved(spark, transfer.compare_copies(listed, checksum), f"{out_dir}/copies")
    bad = compared.groupBy("process_id").agg(F.count_if(~F.col("good")).alias("bad_copies"))
    counted = files.join(ready.select("process_id"), "process_id", "left_semi").groupBy("process_id").agg(F.count(F.lit(1)).alias("files"))
    bad_copies = F.coalesce("bad_copies", F.lit(0))
    return counted.join(bad, "process_id", "left").select("process_id", "files", bad_copies.alias("bad_copies"), (bad_copies == 0).alias("removable"))
