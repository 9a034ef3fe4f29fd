"""Hand-built inputs for the corner cases of each job."""

import datetime as dt
import itertools

import duckdb
import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F

from runledger.functions.ranking import positions_within
from runledger.operators import logs, registry, runs, stages
from runledger.schemas import FEED_COLUMNS, STAGES, TABLE_SCHEMAS
from runledger.sources import feeds
from runledger.sources import logs as job_logs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _feed(spark, files):
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((path, T0, i, line))
    return spark.createDataFrame(rows, TABLE_SCHEMAS["feed_lines"])


def _line(values: dict, order) -> str:
    return "\t".join(values.get(c, "") for c in order)


def test_feed_binds_by_each_files_header(spark):
    order_a = FEED_COLUMNS
    order_b = list(reversed(FEED_COLUMNS)) + ["read_count"]
    run = {c: "v" for c in FEED_COLUMNS}
    run.update({"run_accession": "ERR1", "sample_accession": "S1", "fastq_ftp": "a_1;a_2", "tax_id": "9"})
    files = {
        "/x/oak_run_metadata.tsv": ["\t".join(order_a), _line(run, order_a), "too\tshort"],
        "/x/elm_run_metadata.tsv": ["\t".join(order_b) + "\r", _line({**run, "read_count": "5"}, order_b) + "\r"],
        # A header missing a required column makes the file unusable.
        "/x/ash_run_metadata.tsv": ["\t".join(order_a[:-1]), _line(run, order_a[:-1])],
        "/x/yew_run_metadata.tsv": ["\t".join(order_a)],
    }
    got = feeds.read_run_feed(_feed(spark, files)).collect()
    by_hub = {r.datahub: r for r in got}
    assert set(by_hub) == {"dcc_oak", "dcc_elm"}
    for r in got:
        assert (r.run_accession, r.sample_accession, r.fastq_ftp, r.tax_id) == ("ERR1", "S1", "a_1;a_2", "9")
    rejects = feeds.rejected_feed_rows(_feed(spark, files)).collect()
    assert [(r.path, r.fields, r.header_fields) for r in rejects] == [("/x/oak_run_metadata.tsv", 2, 12)]


def test_trailing_empty_fields_are_rejected(spark):
    run = {c: "v" for c in FEED_COLUMNS}
    run["fastq_md5"] = ""
    run["center_name"] = ""
    order = FEED_COLUMNS[:-2] + ["center_name", "fastq_md5"]
    files = {"/x/oak_run_metadata.tsv": ["\t".join(order), _line(run, order)]}
    assert feeds.read_run_feed(_feed(spark, files)).count() == 0
    assert feeds.rejected_feed_rows(_feed(spark, files)).count() == 1


def test_latest_export_decides_the_current_feed(spark):
    header = "\t".join(FEED_COLUMNS)
    run = _line({c: "v" for c in FEED_COLUMNS}, FEED_COLUMNS)
    rows = [
        ("/a/oak_run_metadata.tsv", T0, 0, header), ("/a/oak_run_metadata.tsv", T0, 1, run),
        ("/b/oak_run_metadata.tsv", T0 + dt.timedelta(days=1), 0, header),
    ]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["feed_lines"])
    assert feeds.current_feed(df).count() == 0
    latest = feeds.latest_exports(df).collect()
    assert [(r.datahub, r.path) for r in latest] == [("dcc_oak", "/b/oak_run_metadata.tsv")]


def test_read_layouts(spark):
    cases = [
        ("p/r.fastq.gz", "m", False, "p/r.fastq.gz", "", "m", "", None),
        ("p/r_1.fq;p/r_2.fq", "m1;m2", True, "p/r_1.fq", "p/r_2.fq", "m1", "m2", None),
        ("p/r.fq;p/r_1.fq;p/r_2.fq", "m0;m1;m2", True, "p/r_1.fq", "p/r_2.fq", "m1", "m2", None),
        ("p/r1.fq;p/r2.fq", "m1;m2", True, None, None, None, None, "unpaired list"),
        ("p/r_1.fq;p/r_2.fq", "m1", True, "p/r_1.fq", "p/r_2.fq", "m1", None, None),
        ("ftp.seqarchive.example/vol1/r_1.fq;ftp.hub-private.example/vol1/r_2.fq", "a;b", True, "r_1.fq", "r_2.fq", "a", "b", None),
    ]
    df = spark.createDataFrame([("f", i, c[0], c[1]) for i, c in enumerate(cases)],
                               "path string, line_no int, fastq_ftp string, fastq_md5 string")
    got = {r.line_no: r for r in runs.split_read_pairs(df).collect()}
    for i, c in enumerate(cases):
        r = got[i]
        assert (r.pair, r.fastq1, r.fastq2, r.fastq1_md5, r.fastq2_md5, r.error) == c[2:]


def test_readiness_on_all_4096_states(spark):
    # Each stage is missing or has one of 8 NULL patterns (start, end, error): 9^4 would be
    # more; 8^4 = 4096 covers every pattern with all four rows present.
    patterns = list(itertools.product([None, T0], [None, T0], [None, "e"]))
    rows = []
    for n, combo in enumerate(itertools.product(patterns, repeat=4)):
        for stage, (s, e, x) in zip(STAGES, combo):
            rows.append((f"p{n}", stage, n, dt.datetime(2024, 1, 1), None, s, e, x))
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["process_stages"])
    pdf = pd.DataFrame(rows, columns=[f.split()[0] for f in TABLE_SCHEMAS["process_stages"].split(", ")])
    con = duckdb.connect()
    con.register("process_stages", pdf)
    checks = {
        "fetch": (stages.ready_for_fetch(df), stages.READY_FOR_FETCH_SQL),
        "execution": (stages.ready_for_execution(df), stages.READY_FOR_EXECUTION_SQL),
        "strict": (stages.ready_for_execution(df, strict=True), stages.ready_for_execution_sql(True)),
        "submission": (stages.ready_for_submission(df), stages.READY_FOR_SUBMISSION_SQL),
        "archival": (stages.ready_for_archival(df), stages.READY_FOR_ARCHIVAL_SQL),
    }
    for name, (ours, sql) in checks.items():
        expected = sorted(tuple(r) for r in con.execute(sql).fetchall())
        assert sorted(tuple(r) for r in ours.collect()) == expected, name
    ready = {r.process_id: r.ready_for for r in stages.readiness(df).collect()}
    assert len(ready) == 4096


def test_stage_events_are_order_free_and_idempotent(spark):
    base = spark.createDataFrame(
        [("p", "data_provider", 1, dt.datetime(2024, 1, 1), None, None, None, None)], TABLE_SCHEMAS["process_stages"]
    )
    ev = [
        ("p", "data_provider", "START", T0 + dt.timedelta(hours=2), None, 1),
        ("p", "data_provider", "start", T0 + dt.timedelta(hours=1), None, 2),
        ("p", "data_provider", "finish", T0 + dt.timedelta(hours=3), None, 3),
        ("p", "data_provider", "error", T0 + dt.timedelta(hours=4), "late", 4),
        ("p", "data_provider", "error", T0 + dt.timedelta(hours=4), "later row", 5),
        ("p", None, "seed", T0, None, 0),
        ("q", "data_provider", "start", T0, None, 6),
    ]
    schema = "process_id string, stage_name string, kind string, ts timestamp, error string, seq int"
    events = spark.createDataFrame(ev, schema)
    once = stages.apply_stage_events(base, events).collect()
    replayed = stages.apply_stage_events(base, events.unionByName(events)).collect()
    shuffled = stages.apply_stage_events(base, spark.createDataFrame(list(reversed(ev)), schema)).collect()
    assert once == replayed == shuffled
    r = once[0]
    assert (r.stage_start, r.stage_end, r.stage_error) == (
        dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 3), "later row")


def test_positions_within_matches_a_window(spark):
    rows = [("h" + str(i % 3), f"n{(i * 7) % 11}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k string, i int").repartition(7)
    got = positions_within(df, "g", ["k", "i"]).select("g", "k", "i", "position")
    from pyspark.sql import Window
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k", "i")).cast("bigint"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_exit_codes_take_the_last_outcome(spark):
    lines = [
        ("core_executor_P-1.11.out", 1, "Exited with exit code 1."),
        ("core_executor_P-1.11.out", 2, "Successfully completed."),
        ("core_executor_P-1.12.out", 1, "Successfully completed."),
        ("core_executor_P-1.12.out", 2, "Exited with exit code 137."),
        ("core_executor_P-1.12.out", 3, "Read file <x> for stderr output"),
        ("core_executor_P-1.13.out", 1, "no outcome here"),
        ("bad-name.out", 1, "Successfully completed."),
    ]
    df = job_logs.read_job_logs(spark.createDataFrame(lines, TABLE_SCHEMAS["job_logs"]))
    got = {r.job_id: (r.exit_code, r.complete) for r in logs.job_exit_codes(df).collect()}
    assert got == {11: (0, False), 12: (137, True), 13: (None, False)}


def test_resource_stats_parse_the_summary(spark):
    out = [
        "Job was executed on host(s) <node07>, in queue <normal>, as user <t> in cluster <lab>.",
        "</data/p1> was used as the working directory.",
        "Started at Tue Jan  2 10:00:00 2024",
        "Results reported on Tue Jan  2 10:30:00 2024",
        "    CPU time :               1650.25 sec.",
        "    Max Memory :             -",
        "    Total Requested Memory : 4096.00 MB",
        "    Max Processes :          4",
        "    Max Threads :            9",
    ]
    df = spark.createDataFrame([("data_provider_P.5.out", i + 1, line) for i, line in enumerate(out)],
                               TABLE_SCHEMAS["job_logs"])
    (r,) = logs.job_resource_stats(job_logs.read_job_logs(df)).collect()
    assert (r.host, r.working_dir, r.cpu_seconds, r.max_memory_mb, r.requested_memory_mb) == (
        "node07", "/data/p1", 1650.25, None, 4096.0)
    assert (r.max_processes, r.max_threads, r.wall_seconds) == (4, 9, 1800)


def test_rule_requests_first_failure_wins(spark):
    rules = spark.createDataFrame([Row(selection_id=10)])
    req = spark.createDataFrame(
        [
            (1, "dcc_a", "P", "NO", "W", "study", "yes"),
            (2, "  ", "P", "maybe", "W", "study", "yes"),
            (3, "dcc_a", "P", "No", "W", "study", "yes"),
            (4, "dcc_a", "P", "YES", "W", "sample", "yes"),
            (5, "dcc_a", "P", "YES", "W", "RUN", "NO"),
        ],
        "request_id long, datahub string, pipeline_name string, public string, webin string, "
        "process_type string, continuity string",
    )
    got = {r.request_id: (r.accepted, r.reason, r.selection_id) for r in registry.register_rules(rules, req).collect()}
    assert got == {1: (True, None, 11), 2: (False, "missing:datahub", None), 3: (False, "bad:public", None),
                   4: (False, "bad:process_type", None), 5: (True, None, 12)}
