"""Results don't depend on the session's time zone, and queries leave the tables that they promise."""

import glob

import pytest

from runledger import entrypoints as ep

QUERIES = ["job_resource_stats", "seed_stages", "stage_throughput_daily", "analysis_documents", "cluster_load", "templated_documents", "job_exit_codes"]


@pytest.fixture
def new_york(spark):
    yield lambda: spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_new_york(spark, sf0001, new_york, name):
    here = sorted(map(repr, getattr(ep, name)(spark, sf0001).collect()))
    new_york()
    assert here and sorted(map(repr, getattr(ep, name)(spark, sf0001).collect())) == here


@pytest.mark.parametrize(
    "name, tables",
    [
        ("selection_job", ["processes", "rejected_feed_rows", "rules", "process_attrs", "process_stages", "ledger"]),
        ("validate_tables", ["clean/ledger", "clean/accounts", "quarantine/ledger", "quarantine/process_stages"]),
        ("register_rules", ["decisions", "rules", "rejected"]),
        ("export_records", [""]),
        ("rejected_feed_rows", [""]),
        ("open_processes", [""]),
    ],
)
def test_tables_are_written(spark, sf0001, name, tables):
    shared = spark.conf.get("spark.checkpoint.dir").removeprefix("file://")
    before = set(glob.glob(f"{shared}/runledger-*"))
    getattr(ep, name)(spark, sf0001).count()
    new = set(glob.glob(f"{shared}/runledger-*")) - before
    assert any(all(glob.glob(f"{folder}/{table}/_SUCCESS") for table in tables) for folder in new)


def test_every_process_ready_for_submission_is_described(spark, sf001):
    documents = ep.analysis_documents(spark, sf001)
    ready = ep.ready_for_submission(spark, sf001)
    assert documents.count() == ready.count() and ready.join(documents, "process_id", "left_anti").count() == 0


def test_dossiers_know_the_hub_of_new_processes(spark, sf0001):
    from runledger.operators import dossiers, ledger

    rows = ep.open_processes(spark, sf0001)
    new = rows.filter("process_report_id IS NULL")
    assert new.count() and ledger.first_records(new, "datahub").filter("datahub IS NULL").count() == 0
    names = ("selections", "process_stages", "process_attrs", "result_files")
    tables = [ep._t(spark, sf0001, n) for n in names]
    assert dossiers.process_dossiers(rows, *tables).filter("datahub IS NULL").count() == 0
