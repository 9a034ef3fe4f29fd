"""Streams against their batch forms, including a restart from the checkpoint."""

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from runledger.operators import selection as sel
from runledger.operators import stages
from runledger.schemas import FEED_COLUMNS, TABLE_SCHEMAS
from runledger.sources import feeds
from runledger.streaming import readiness_stream, selection_stream

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _arrive(df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` directly inside ``folder``."""
    tmp = tempfile.mkdtemp(prefix="runledger-arrival-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/out")
    os.makedirs(folder, exist_ok=True)
    (part,) = glob.glob(f"{tmp}/out/part-*.parquet")
    shutil.copy(part, f"{folder}/{name}.parquet")


def test_readiness_stream_equals_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="runledger-stream-")
    h = dt.timedelta(hours=1)
    events = [
        ("a", "data_provider", "start", T0 + h, None, 2),
        ("a", None, "seed", T0, None, 1),
        ("a", "data_provider", "finish", T0 + 2 * h, None, 3),
        ("b", "data_provider", "start", T0 + h, None, 4),
        ("b", None, "SEED", T0, None, 5),
        ("b", "data_provider", "error", T0 + 2 * h, "boom", 6),
        ("c", "data_provider", "start", T0, None, 7),
        ("a", "data_provider", "finish", T0 + 2 * h, None, 8),
    ]
    schema = "process_id string, stage_name string, kind string, ts timestamp, error string, seq bigint"
    df = spark.createDataFrame(events, schema)
    # Two arrival files, then a restart that sees a third.
    _arrive(df.filter("seq <= 4"), f"{root}/events", "part1")
    q = readiness_stream.start_continuous_readiness(spark, f"{root}/events", f"{root}/out", f"{root}/ckpt")
    q.awaitTermination()
    _arrive(df.filter("seq > 4"), f"{root}/events", "part2")
    q = readiness_stream.start_continuous_readiness(spark, f"{root}/events", f"{root}/out", f"{root}/ckpt")
    q.awaitTermination()
    got = dict(readiness_stream.current_readiness(spark, f"{root}/out").collect())
    seeded = df.filter(F.lower("kind") == "seed").select("process_id", F.lit(0).cast("bigint").alias("selection_id"))
    base = stages.seed_stages(seeded, T0)
    want = dict(stages.readiness(stages.apply_stage_events(base, df)).collect())
    assert got == want == {"a": "core_executor", "b": None}


def test_readiness_stays_in_the_jvm(spark, tmp_path):
    schema = "process_id string, stage_name string, kind string, ts timestamp, error string, seq bigint"
    updates = readiness_stream.readiness_updates(spark.readStream.schema(schema).parquet(str(tmp_path)))
    plan = updates._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_selection_stream_emits_each_triple_once(spark):
    root = tempfile.mkdtemp(prefix="runledger-stream-")
    header = "\t".join(FEED_COLUMNS)

    def line(run, sample):
        v = {c: "x" for c in FEED_COLUMNS}
        v.update(run_accession=run, sample_accession=sample, study_accession="S")
        return "\t".join(v[c] for c in FEED_COLUMNS)

    exports = [
        ("/e1/oak_run_metadata.tsv", [header, line("R1", "A"), line("R2", "B")]),
        ("/e2/oak_run_metadata.tsv", [header, line("R1", "A"), line("R3", "C"), line(" R3 ", "C")]),
    ]
    for i, (path, lines) in enumerate(exports):
        rows = [(path, T0 + dt.timedelta(days=i), n, text) for n, text in enumerate(lines)]
        _arrive(spark.createDataFrame(rows, TABLE_SCHEMAS["feed_lines"]), f"{root}/exports", f"export{i}")
    rules = spark.createDataFrame(
        [(1, "dcc_oak", None, None, None, "P", None, "NO", None, None, None, None, dt.datetime(2024, 1, 1), None, "W", "datahub", "YES"),
         (2, "dcc_oak", None, None, None, "P", None, "NO", None, None, None, None, dt.datetime(2024, 1, 1), None, "W", "datahub", "no")],
        TABLE_SCHEMAS["selections"],
    )
    ledger = spark.createDataFrame(
        [("S", "dcc_oak", "R2", "R2-x", 1, None, T0, None, 1, None)], TABLE_SCHEMAS["ledger"]
    )
    for q in selection_stream.start_continuous_selection(spark, f"{root}/exports", rules, ledger, f"{root}/work"):
        q.awaitTermination()
    got = sorted(tuple(r) for r in selection_stream.emitted_triples(spark, f"{root}/work").collect())
    assert got == [(1, "R1", "A", "dcc_oak"), (1, "R3", "C", "dcc_oak")]
    # A late export repeating a known run and adding a new one, after a restart.
    late = [("/e3/oak_run_metadata.tsv", T0 + dt.timedelta(days=9), n, text)
            for n, text in enumerate([header, line("R1", "A"), line("R9", "Z")])]
    _arrive(spark.createDataFrame(late, TABLE_SCHEMAS["feed_lines"]), f"{root}/exports", "export9")
    for q in selection_stream.start_continuous_selection(spark, f"{root}/exports", rules, ledger, f"{root}/work"):
        q.awaitTermination()
    got = sorted(tuple(r) for r in selection_stream.emitted_triples(spark, f"{root}/work").collect())
    assert got == [(1, "R1", "A", "dcc_oak"), (1, "R3", "C", "dcc_oak"), (1, "R9", "Z", "dcc_oak")]
    # Every emitted triple opened one process with its ledger row, attributes and stages.
    procs = spark.read.parquet(f"{root}/work/processes")
    assert procs.select("process_id").distinct().count() == 3
    assert spark.read.parquet(f"{root}/work/ledger_rows").count() == 3
    assert spark.read.parquet(f"{root}/work/process_attrs").count() == 3 * 32
    stages_written = spark.read.parquet(f"{root}/work/process_stages")
    assert stages_written.count() == 12 and stages_written.filter("stage_start IS NOT NULL").count() == 0
    ids = {r.process_id for r in procs.collect()}
    assert "R9-10012024000000s1n1" in ids
    assert sel is not None


def test_a_large_export_may_come_in_several_files(spark, tmp_path):
    # Runs made up for the test: one export of ten data lines, one with nothing but its header.
    rows = [("/e1/oak_run_metadata.tsv", T0, 0, "\t".join(FEED_COLUMNS)), ("/e2/elm_run_metadata.tsv", T0, 0, "x")]
    for n in range(1, 11):
        values = {"run_accession": f"R{n}", "sample_accession": "A", "study_accession": "S"}
        rows.append((rows[0][0], T0, n, "\t".join(values.get(c, "x") for c in FEED_COLUMNS)))
    lines = spark.createDataFrame(rows, TABLE_SCHEMAS["feed_lines"])
    sliced = feeds.export_slices(lines, 4)
    counts = sliced.groupBy("path", "slice").agg(F.count("*"), F.count_if(F.col("line_no") == 0)).collect()
    assert {tuple(r) for r in counts} == {
        (rows[0][0], 0, 5, 1), (rows[0][0], 1, 5, 1), (rows[0][0], 2, 3, 1), (rows[1][0], None, 1, 1)
    }
    assert sorted(sliced.drop("slice").distinct().collect()) == sorted(lines.collect())
    for i in (2, 0, 1):
        _arrive(sliced.filter(F.col("slice") == i), f"{tmp_path}/exports", f"part{i}")
    rules = spark.createDataFrame(
        [(1, "dcc_oak", None, None, None, "P", None, "NO", None, None, None, None, T0, None, "W", "datahub", "yes")],
        TABLE_SCHEMAS["selections"],
    )
    ledger = spark.createDataFrame([], TABLE_SCHEMAS["ledger"])
    for q in selection_stream.start_continuous_selection(spark, f"{tmp_path}/exports", rules, ledger, f"{tmp_path}/work"):
        q.awaitTermination()
    got = [tuple(r) for r in selection_stream.emitted_triples(spark, f"{tmp_path}/work").collect()]
    assert sorted(got) == sorted((1, f"R{n}", "A", "dcc_oak") for n in range(1, 11))


def test_an_unfinished_attempt_is_not_read(spark, tmp_path):
    from runledger.streaming.batches import write_once

    base = f"{tmp_path}/rows"
    spark.range(5).write.parquet(f"{base}/_attempt-left-behind")
    for _ in range(2):
        write_once(spark.range(5), f"{base}/batch=0")
    assert spark.read.parquet(base).count() == 5


def test_live_selection_starts_on_an_empty_folder(spark, sf0001, tmp_path):
    from runledger.sources import tables as tbl
    from runledger.streaming.selection_stream import start_continuous_selection

    (tmp_path / "exports").mkdir()
    queries = start_continuous_selection(
        spark, f"{tmp_path}/exports", tbl.read_table(spark, sf0001, "selections"), tbl.read_table(spark, sf0001, "ledger"),
        f"{tmp_path}/work", available_now=False,
    )
    try:
        assert not any(q.awaitTermination(3) for q in queries) and all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
