"""File jobs on a fresh temporary folder with the local transport."""

import hashlib
import io
import os
import tarfile
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from runledger.operators import transfer


def _folder():
    return tempfile.mkdtemp(prefix="runledger-files-")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_copy_and_checksum_round_trip(spark):
    root = _folder()
    texts = {f"{root}/src/a{i}.txt": "line %d\n" % i * (i + 1) for i in range(5)}
    for p, t in texts.items():
        _write(p, t)
    manifest = spark.createDataFrame(
        [("p", i, p, p.replace("/src/", "/dst/")) for i, p in enumerate(sorted(texts))] + [("p", 9, f"{root}/nope", f"{root}/dst/x")],
        "process_id string, position int, source string, target string",
    )
    status = {r.position: r for r in transfer.copy_files(manifest, tries=2).collect()}
    assert all(status[i].ok and status[i].attempts == 1 for i in range(5))
    assert not status[9].ok and status[9].attempts == 2
    sums = transfer.checksum_files(spark.createDataFrame([Row(path=p) for p in texts])).collect()
    for r in sums:
        assert r.md5 == hashlib.md5(texts[r.path].encode()).hexdigest()
        assert open(r.path.replace("/src/", "/dst/")).read() == texts[r.path]
    outcome = transfer.transfer_outcomes(transfer.copy_files(manifest)).collect()
    assert [(r.process_id, r.ok) for r in outcome] == [("p", False)]


def test_bundles_are_reproducible(spark):
    root = _folder()
    for name in ("b/x.txt", "a.txt", "b/y.txt"):
        _write(f"{root}/p1/{name}", name * 3)
    members = spark.createDataFrame(
        [("p1", f"{root}/p1/{n}", f"p1/{n}", f"{root}/out/p1.tar.gz") for n in ("b/x.txt", "a.txt", "b/y.txt")],
        "process_id string, source string, arcname string, bundle string",
    )
    first = transfer.bundle_results(members).collect()[0]
    again = transfer.bundle_results(members.orderBy(F.desc("arcname"))).collect()[0]
    assert first.md5 == again.md5 and first.error is None
    with tarfile.open(f"{root}/out/p1.tar.gz") as tar:
        assert tar.getnames() == ["p1/a.txt", "p1/b/x.txt", "p1/b/y.txt"]
        assert tar.extractfile("p1/b/x.txt").read() == b"b/x.txt" * 3


def test_upload_verifies_the_read_back(spark):
    root = _folder()
    _write(f"{root}/w/p/f.tsv", "data")
    calls = []

    def flaky(source, target):
        n = transfer.local_transport(source, target)
        calls.append(1)
        if len(calls) == 1:
            with open(target, "a") as f:
                f.write("corrupted on the way")  # made-up damage for the test
        return n

    files = spark.createDataFrame([("p", "f.tsv", f"{root}/w/p/f.tsv"), ("p", "g.tsv", f"{root}/w/p/g.tsv")],
                                  "process_id string, file_name string, source string")
    got = {r.file_name: r for r in transfer.upload_artifacts(files.coalesce(1), f"{root}/remote", transport=flaky).collect()}
    assert got["f.tsv"].verdict == "match" and got["f.tsv"].attempts == 2
    assert got["g.tsv"].verdict == "missing"


def test_tool_failures_are_rows(spark):
    calls = spark.createDataFrame(
        [("ok", ["echo", "hi"]), ("bad", ["sh", "-c", "exit 3"]), ("none", ["/no/such/tool"]), ("slow", ["sleep", "5"])],
        "process_id string, args array<string>",
    )
    got = {r.process_id: r for r in transfer.apply_tool(calls, timeout_seconds=1).collect()}
    assert (got["ok"].exit_code, got["ok"].stdout) == (0, "hi\n")
    assert got["bad"].exit_code == 3
    assert got["none"].exit_code == 127
    assert got["slow"].exit_code == 124


def test_documents_are_delivered_to_the_chosen_endpoint(spark):
    root = _folder()
    docs = spark.createDataFrame([("p1", "<A/>", "<S/>")], "process_id string, analysis_xml string, submission_xml string")
    (r,) = transfer.submit_documents(docs, root, mode="PROD").collect()
    assert r.endpoint.endswith("/prod") and (r.return_code, r.body) == (0, None)
    assert io.open(f"{r.endpoint}/p1/analysis.xml").read() == "<A/>"


def test_file_work_is_dealt_over_tasks(spark):
    root = _folder()
    for i in range(40):
        _write(f"{root}/in/{i}", str(i))
    files = spark.range(40).coalesce(1).select(
        F.col("id").cast("string").alias("process_id"), F.lit(1).alias("position"), F.concat(F.lit(f"{root}/in/"), "id").alias("source"),
        F.concat(F.lit(f"{root}/out/"), "id").alias("target"), F.concat(F.lit(f"{root}/in/"), "id").alias("path"),
        F.col("id").cast("string").alias("file_name"), F.col("id").cast("string").alias("arcname"),
        F.concat(F.lit(f"{root}/b/"), "id").alias("bundle"), F.array(F.lit("true")).alias("args"),
        F.lit("<A/>").alias("analysis_xml"), F.lit("<S/>").alias("submission_xml"),
    )
    jobs = [transfer.copy_files(files), transfer.checksum_files(files), transfer.bundle_results(files), transfer.apply_tool(files),
            transfer.upload_artifacts(files, f"{root}/remote"), transfer.submit_documents(files, f"{root}/service")]
    for job in jobs:
        rows = job.withColumn("task", F.spark_partition_id()).collect()
        assert len(rows) == 40 and len({r.task for r in rows}) > 1


def test_tools_run_in_their_folder_with_settings(spark):
    root = _folder()
    folders = spark.createDataFrame([("p", f"{root}/p", "a: 1\n", ["cat", "fastqs/settings.yaml"])],
                                    "process_id string, folder string, settings string, args array<string>")
    assert transfer.prepare_folders(folders).count() == 1
    (r,) = transfer.apply_tool(folders).collect()
    assert (r.exit_code, r.stdout) == (0, "a: 1\n")


def test_everything_a_tool_prints_becomes_log_lines(spark):
    from runledger.operators import logs, tool_runs
    from runledger.sources import logs as job_logs

    calls = [("p-1", "printf 'a\\n\\nb\\r\\n'"), ("p-2", "printf 'bad\\nworse' >&2; exit 3"), ("p-3", "kill -9 $$"), ("p-4", "seq 300000")]
    calls = spark.createDataFrame([(p, ["sh", "-c", c], None) for p, c in calls], "process_id string, args array<string>, folder string")
    printed = tool_runs.printed_lines(calls).persist()
    lines = job_logs.read_job_logs(logs.tool_log_lines(printed, "core_executor"))
    got = sorted(tuple(r) for r in lines.filter("process_id != 'p-4'").select("process_id", "stream", "line_no", "line").collect())
    assert got == [("p-1", "out", 1, "a"), ("p-1", "out", 2, ""), ("p-1", "out", 3, "b\r"), ("p-1", "out", 4, "Successfully completed."),
                   ("p-2", "err", 1, "bad"), ("p-2", "err", 2, "worse"), ("p-2", "out", 1, "Exited with exit code 3."),
                   ("p-3", "out", 1, "Exited with exit code 137.")]
    assert printed.filter("process_id = 'p-4' AND line = CAST(line_no AS STRING)").count() == 300_000
    codes = {r.process_id: r.exit_code for r in logs.job_exit_codes(lines).collect()}
    assert codes == {"p-1": 0, "p-2": 3, "p-3": 137, "p-4": 0}
    assert {r.process_id: r.last_error for r in tool_runs.tool_runs(printed).collect()}["p-2"] == "worse"


def test_timeout_ends_what_a_tool_started():
    import time

    from runledger.operators import tool_runs

    root = _folder()
    script = f"(sleep 3; touch {root}/late) & echo started; wait"
    started = time.monotonic()
    assert list(tool_runs.run_program(["sh", "-c", script], None, 1)) == [("out", [b"started"]), ("err", [b"timeout after 1 s"]), ("exit", 124)]
    assert time.monotonic() - started < 2.5
    time.sleep(3)
    assert not os.path.exists(f"{root}/late")


def test_long_lines_and_large_outputs_pass_in_pieces():
    from runledger.operators import tool_runs

    pieces = tool_runs.run_program(["sh", "-c", "head -c 300000000 /dev/zero"], None, 60)
    sizes = [len(line) for stream, found in pieces if stream == "out" for line in found]
    assert sum(sizes) == 300_000_000 and max(sizes) < 2 * tool_runs.LONGEST_LINE


def test_folder_listing_keeps_empty_and_hidden_files(spark):
    root = _folder()
    _write(f"{root}/p1/out.tsv", "x")
    _write(f"{root}/p1/.hidden", "")
    _write(f"{root}/p1/sub/_part", "abc")
    folders = spark.createDataFrame([("p1", f"{root}/p1"), ("p2", f"{root}/missing")], "process_id string, folder string")
    got = sorted(tuple(r) for r in transfer.list_folders(folders).collect())
    assert got == [("p1", ".hidden", 0), ("p1", "out.tsv", 1), ("p1", "sub/_part", 3)]


def test_log_files_become_numbered_lines(spark):
    from runledger.sources import logs as job_logs

    root = _folder()
    _write(f"{root}/logs/core_executor_P-1.7.out", "first\r\nsecond error\n\nlast\n")
    rows = job_logs.read_log_files(spark, f"{root}/logs").collect()
    assert [(r.file_name, r.line_no, r.line) for r in rows] == [
        ("core_executor_P-1.7.out", 1, "first"), ("core_executor_P-1.7.out", 2, "second error"),
        ("core_executor_P-1.7.out", 3, ""), ("core_executor_P-1.7.out", 4, "last"),
    ]
    tagged = job_logs.read_job_logs(spark.createDataFrame(rows)).select("stage_name", "process_id", "job_id", "stream").distinct()
    assert [tuple(r) for r in tagged.collect()] == [("core_executor", "P-1", 7, "out")]


def test_execution_job_bundles_publishes_and_records(spark, sf0001):
    import datetime as dt
    import tarfile as tf

    from runledger.operators import tools
    from runledger.plans import stage_jobs
    from runledger.schemas import TABLE_SCHEMAS
    from runledger.sources import tables as tbl

    root = _folder()
    pid = "ERR1-01012024000000s1n1"
    for rel, text in (("Assembler/contigs.fa", ">c\nACGT\n"), ("out.tsv", "a\tb\n"), ("cgMLSTFinder/results.txt", "x\n"),
                      ("notes.txt", "not a member\n")):
        _write(f"{root}/work/{pid}/{rel}", text)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    stage_rows = spark.createDataFrame(
        [(pid, "data_provider", 1, dt.datetime(2024, 1, 1), None, t0, t0, None),
         (pid, "core_executor", 1, dt.datetime(2024, 1, 1), None, None, None, None),
         (pid, "analysis_reporter", 1, dt.datetime(2024, 1, 1), None, None, None, None),
         (pid, "process_archival", 1, dt.datetime(2024, 1, 1), None, None, None, None)],
        TABLE_SCHEMAS["process_stages"],
    )
    keys = {"run_accession": "ERR1", "sample_accession": "S1", "pair": "False", "fastq1": "ERR1.fastq.gz",
            "instrument_platform": "ILLUMINA", "gzip_analysis_file": "", "gzip_analysis_file_md5": "",
            "tab_analysis_file": "", "tab_analysis_file_md5": "", "tab_analysis_file2": "", "tab_analysis_file2_md5": ""}
    attrs = spark.createDataFrame([(pid, k, v) for k, v in keys.items()], TABLE_SCHEMAS["process_attrs"])
    resolved = spark.createDataFrame([(pid, "DTU_CGE", "DTU_CGE", "2.3.1", None)],
                                     "process_id string, requested string, pipeline_name string, version string, error string")
    context = tools.process_context(resolved, attrs, tbl.read_table(spark, sf0001, "pipelines"))
    out = stage_jobs.execution_job(spark, stage_rows, attrs, context, f"{root}/work", f"{root}/out", t0, program=["true"])
    assert sorted(r.kind for r in out["events"].collect()) == ["finish", "start"]
    recorded = {r.attribute_key: r.attribute_value for r in out["attrs"].collect()}
    bundle = recorded["gzip_analysis_file"]
    assert bundle.endswith(f"{pid}_S1_analysis_DTU_CGE_all.tar.gz") and len(recorded["gzip_analysis_file_md5"]) == 32
    assert recorded["tab_analysis_file"].endswith(f"{pid}_S1_analysis_DTU_CGE_summary.tsv")
    assert recorded["tab_analysis_file2"].endswith(f"{pid}_S1_cgMLSTFinder_analysis_DTU_CGE_results.tsv")
    with tf.open(bundle) as tar:
        assert tar.getnames() == [f"{pid}/Assembler/contigs.fa", f"{pid}/cgMLSTFinder/results.txt"]
    (row,) = out["stages"].filter("stage_name = 'core_executor'").collect()
    assert row.stage_start is not None and row.stage_end is not None and row.stage_error is None


def test_a_process_goes_from_execution_to_archive(spark, sf0001):
    import datetime as dt

    from runledger.operators import tools
    from runledger.plans import stage_jobs
    from runledger.schemas import TABLE_SCHEMAS
    from runledger.sources import tables as tbl

    root = _folder()
    pid = "ERR2-01012024000000s1n1"
    for rel, text in (("Assembler/contigs.fa", ">c\nACGT\n"), ("out.tsv", "a\tb\n"), ("ERR2.fastq", "@r\nACGT\n+\nIIII\n")):
        _write(f"{root}/work/{pid}/{rel}", text)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    audit = dt.datetime(2024, 1, 1)
    stage_rows = spark.createDataFrame(
        [(pid, "data_provider", 1, audit, None, t0, t0, None)]
        + [(pid, s, 1, audit, None, None, None, None) for s in ("core_executor", "analysis_reporter", "process_archival")],
        TABLE_SCHEMAS["process_stages"],
    )
    keys = {"run_accession": "ERR2", "sample_accession": "S2", "pair": "False", "fastq1": "ERR2.fastq.gz",
            "instrument_platform": "ILLUMINA", "scientific_name": "Escherichia exempla", "study_accession": "P2",
            "selection_id": "1", "pipeline_name": "DTU_CGE"}
    keys.update({k: "" for k in ("gzip_analysis_file", "gzip_analysis_file_md5", "tab_analysis_file", "tab_analysis_file_md5")})
    attrs = spark.createDataFrame([(pid, k, v) for k, v in keys.items()], TABLE_SCHEMAS["process_attrs"])
    resolved = spark.createDataFrame([(pid, "DTU_CGE", "DTU_CGE", "2.3.1", None)],
                                     "process_id string, requested string, pipeline_name string, version string, error string")
    pipelines = tbl.read_table(spark, sf0001, "pipelines")
    context = tools.process_context(resolved, attrs, pipelines)
    ledger_rows = spark.createDataFrame([("P2", "dcc_oak", "ERR2", pid, 1, None, t0, None, 7, None)], TABLE_SCHEMAS["ledger"])

    ran = stage_jobs.execution_job(spark, stage_rows, attrs, context, f"{root}/work", f"{root}/out1", t0, program=["true"])
    stage_rows, attrs = ran["stages"], ran["attrs"]
    files = transfer.list_folders(spark.createDataFrame([(pid, f"{root}/work/{pid}")], "process_id string, folder string"))

    def submit(name, **how):
        return stage_jobs.submission_job(spark, stage_rows, attrs, context, files, resolved, ledger_rows, f"{root}/work",
                                         f"{root}/remote", f"{root}/endpoint", f"{root}/{name}", t0, **how)

    def error_of(job):
        return [r.error for r in job["events"].collect() if r.kind == "error"]

    def broken(source, target):
        raise OSError("no route made up for the test")

    # Answers made up for the test, as the archive's service would give them.
    refusal = "<RECEIPT><MESSAGES><ERROR>bad sample</ERROR></MESSAGES></RECEIPT>"
    assert error_of(submit("none")) == ["no receipt"]
    assert "bad sample" in error_of(submit("refused", post=lambda *_: (0, refusal, "")))[0]
    failed = submit("failed", transport=broken)
    assert error_of(failed) == ["upload not verified"] and failed["deliveries"].count() == 0
    good = '<RECEIPT><ANALYSIS accession="ERZ1234567"/><SUBMISSION accession="ERA7654321"/></RECEIPT>'
    _write(f"{root}/endpoint/test/{pid}/receipt.xml", good)
    sub = submit("out2")
    assert sorted(r.kind for r in sub["events"].collect()) == ["finish", "start"]
    assert {r.verdict for r in sub["uploads"].collect()} == {"match"}
    (led,) = sub["ledger"].collect()
    assert (led.analysis_id, led.submission_id) == ("ERZ1234567", "ERA7654321")
    assert os.path.exists(f"{root}/endpoint/test/{pid}/analysis.xml")

    arc = stage_jobs.archival_job(spark, sub["stages"], files, ledger_rows, f"{root}/work", f"{root}/archive",
                                  f"{root}/out3", t0)
    assert sorted(r.kind for r in arc["events"].collect()) == ["finish", "start"]
    (closed,) = arc["ledger"].collect()
    assert closed.process_report_end_time is not None
    assert os.path.exists(f"{root}/archive/{pid}/out.tsv") and not os.path.exists(f"{root}/archive/{pid}/ERR2.fastq")
    assert os.path.exists(f"{root}/work/{pid}/out.tsv")
    assert {r.source.rsplit("/", 1)[-1] for r in arc["removable"].collect()} >= {"out.tsv"}


def test_fetch_job_copies_every_listed_file(spark):
    import datetime as dt

    from runledger.plans import stage_jobs
    from runledger.schemas import TABLE_SCHEMAS

    root = _folder()
    for name in ("r_1.fastq.gz", "r_2.fastq.gz", "r.fastq.gz"):
        _write(f"{root}/remote/vol/{name}", name)
    audit = dt.datetime(2024, 1, 1)
    stage_rows = spark.createDataFrame(
        [(p, s, 1, audit, None, None, None, None) for p in ("a", "b") for s in ("data_provider", "core_executor")],
        TABLE_SCHEMAS["process_stages"],
    )
    attrs = spark.createDataFrame(
        [("a", "fastq_files", "vol/r.fastq.gz;vol/r_1.fastq.gz;vol/r_2.fastq.gz"), ("b", "fastq_files", "vol/missing.fastq.gz")],
        TABLE_SCHEMAS["process_attrs"],
    )
    t0 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    out = stage_jobs.fetch_job(spark, stage_rows, attrs, f"{root}/remote/", f"{root}/work", f"{root}/out", t0)
    kinds = {(r.process_id, r.kind) for r in out["events"].collect()}
    assert kinds == {("a", "start"), ("a", "finish"), ("b", "start"), ("b", "error")}
    assert sorted(os.listdir(f"{root}/work/a")) == ["r.fastq.gz", "r_1.fastq.gz", "r_2.fastq.gz"]
    nxt = {r.process_id: r for r in out["stages"].filter("stage_name = 'data_provider'").collect()}
    assert nxt["a"].stage_end is not None and nxt["a"].stage_error is None
    assert nxt["b"].stage_error.startswith("1: ")
