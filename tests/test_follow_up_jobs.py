"""Dossiers, refreshed attributes and re-analysis: what the jobs write."""

from pyspark.sql import functions as F

from runledger import entrypoints as ep
from runledger.operators import dossiers, metadata
from runledger.plans import reanalysis
from runledger.schemas import RESULT_KEYS, STAGES
from runledger.sources import tables as tbl


def _tables(spark, folder, *names):
    return [tbl.read_table(spark, folder, n) for n in names]


def test_dossiers_equal_a_plain_python_version(spark, sf0001, tmp_path):
    names = ("ledger", "selections", "process_stages", "process_attrs", "result_files")
    tables = _tables(spark, sf0001, *names)
    records = dossiers.process_dossiers(*tables)
    got = {r.process_id: r for r in dossiers.write_dossiers(records, f"{tmp_path}/json").collect()}
    assert got == {r.process_id: r for r in records.collect()}
    ledger, rules, stages, attrs, files = ([r.asDict() for r in t.collect()] for t in tables)
    assert set(got) == {r["process_id"] for r in ledger}
    pipelines = {r["selection_id"]: r["pipeline_name"] for r in rules}
    for process, record in got.items():
        first = min((r for r in ledger if r["process_id"] == process), key=lambda r: r["process_report_id"])
        assert (record.run_accession, record.analysis_id) == (first["run_accession"], first["analysis_id"])
        assert record.pipeline_name == pipelines.get(first["selection_id"])
        mine = {r["stage_name"]: r for r in stages if r["process_id"] == process}
        assert [s.stage_name for s in record.stages] == [s for s in STAGES if s in mine]
        done = lambda r: r and r["stage_start"] and r["stage_end"] and r["stage_error"] is None
        assert record.current_stage == next((s for s in STAGES if not done(mine.get(s))), None)
        assert (record.state == "missing") == (record.current_stage is not None and record.current_stage not in mine)
        values = {}
        for r in attrs:
            if r["process_id"] == process and r["attribute_key"] is not None:
                values.setdefault(r["attribute_key"], []).append(r["attribute_value"])
        want = [(k, max((x for x in v if x is not None), default=None)) for k, v in sorted(values.items())]
        assert [tuple(a) for a in record.attributes] == want
        assert [tuple(f) for f in record.files] == sorted((r["rel_path"], r["size"]) for r in files if r["process_id"] == process)


def test_refreshing_twice_changes_nothing(spark, sf0001, tmp_path):
    attrs, lines = _tables(spark, sf0001, "process_attrs", "feed_lines")
    once = metadata.refresh_metadata(attrs, lines)
    metadata.next_attributes(attrs, once).write.parquet(f"{tmp_path}/next")
    following = spark.read.parquet(f"{tmp_path}/next")
    twice = metadata.refresh_metadata(following, lines)
    assert twice.filter("changed").count() == 0
    assert sorted(once.drop("changed").collect(), key=repr) == sorted(twice.drop("changed").collect(), key=repr)
    others = ~F.coalesce(F.col("attribute_key").isin(list(metadata.DETAILS)), F.lit(False))
    assert following.filter(others).exceptAll(attrs).count() == 0 == attrs.filter(others).exceptAll(following).count()


def test_reanalysis_writes_all_tables_of_the_new_processes(spark, sf0001, tmp_path):
    ledger, rules, pipelines, attrs = _tables(spark, sf0001, "ledger", "selections", "pipelines", "process_attrs")
    out = reanalysis.run_reanalysis(spark, ledger, rules, pipelines, attrs, ep.DEFAULT_NOW, f"{tmp_path}/all")
    new = {name: spark.read.parquet(path) for name, path in out.items()}
    n = new["processes"].count()
    assert n and new["processes"].select("process_id").distinct().count() == n
    assert new["process_stages"].filter("stage_start IS NULL AND stage_error IS NULL").count() == 4 * n
    assert ledger.exceptAll(new["ledger"]).count() == 0 and new["ledger"].count() == ledger.count() + n
    assert new["process_attrs"].filter(F.col("attribute_key").isin(RESULT_KEYS) & (F.col("attribute_value") != "")).count() == 0
    name = new["processes"].first().pipeline_name
    some = reanalysis.renewed_processes(ledger, rules, pipelines, attrs, ep.DEFAULT_NOW, name.upper())
    assert some.count() == new["processes"].filter(F.col("pipeline_name") == name).count()
