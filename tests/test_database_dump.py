"""Importing a database dump, on a dump made up for the tests."""

import datetime as dt

import pytest

from runledger.sources.database_dump import import_dump, rows_as_cells

DUMP = r"""SET client_encoding = 'UTF8';
COPY public.account (account_id, email, password, account_type) FROM stdin;
dcc_oak	\N	made-up-secret	datahub
COPY public.account (account_id) FROM stdin;		made-up-secret	a\\nb\\\n\tc
Webin-1	a b@x.example	made-up-secret	webin
Webin-1	a b@x.example	made-up-secret	webin
\.

COPY public.other (account_id) FROM stdin;
nobody
\.
COPY process_stages (stage_error, process_id, selection_id, stage_name, audit_time, audit_user, stage_start, stage_end) FROM stdin;
\\N	p1	7	core_executor	2021-03-14 02:30:00.5	\N	2018-09-06 13:48:35+01	\N
\.
"""


@pytest.fixture(params=[("UTC", "128m"), ("America/New_York", "90")])
def conditions(spark, request):
    keys = ("spark.sql.session.timeZone", "spark.sql.files.maxPartitionBytes")
    before = [spark.conf.get(k) for k in keys]
    for k, v in zip(keys, request.param):
        spark.conf.set(k, v)
    yield
    for k, v in zip(keys, before):
        spark.conf.set(k, v)


def test_dump_round_trip(spark, tmp_path, conditions):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "dump.sql").write_bytes(DUMP.encode())
    tables = import_dump(spark, str(tmp_path / "dump"), str(tmp_path / "out"))
    assert {k: t.count() for k, t in tables.items()} == {"accounts": 4, "selections": 0, "ledger": 0, "process_stages": 1, "process_attrs": 0}
    accounts = sorted(map(tuple, tables["accounts"].collect()))
    assert accounts == [
        ("COPY public.account (account_id) FROM stdin;", "", "a\\nb\\\n\tc"),
        ("Webin-1", "a b@x.example", "webin"), ("Webin-1", "a b@x.example", "webin"), ("dcc_oak", None, "datahub"),
    ]
    cells = {c.name: c.value for r in rows_as_cells(tables).filter("table_name = 'process_stages'").collect() for c in r.cells}
    assert list(cells) == sorted(cells) and cells == {
        "process_id": "p1", "selection_id": "7", "stage_name": "core_executor", "stage_error": "\\N", "audit_user": None, "stage_end": None,
        "audit_time": "2021-03-14 02:30:00.500000", "stage_start": "2018-09-06 12:48:35.000000",
    }
    assert tables["process_stages"].first().audit_time == dt.datetime(2021, 3, 14, 2, 30, 0, 500000)
    for written in tmp_path.rglob("*.parquet"):
        assert written.is_dir() or b"made-up-secret" not in written.read_bytes()
