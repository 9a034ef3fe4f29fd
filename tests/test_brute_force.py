"""Queries without reference SQL against plain-Python versions over the real tables."""

import datetime as dt
import json
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from runledger import entrypoints as ep


@pytest.fixture(params=["sf001", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _utc(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _receipt(body, return_code, stderr):
    analysis = submission = None
    errors = ""
    root = None
    if body:
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            root = None
    if root is not None:
        a, s = root.find("ANALYSIS"), root.find("SUBMISSION")
        analysis = a.get("accession") if a is not None else None
        submission = s.get("accession") if s is not None else None
        for m in root.findall("MESSAGES"):
            for e in m.findall("ERROR"):
                errors += "ERROR:" + (e.text or "") + "\n"
    text = body or ""
    if not analysis:
        hit = re.search(r"ERZ\d{7}", text) or re.search(r"ERZ\d{6}", text)
        analysis = hit.group(0) if hit else None
    if not submission:
        hit = re.search(r"ERA\d{7}", text) or re.search(r"ERA\d{6}", text)
        submission = hit.group(0) if hit else None
    if return_code != 0:
        errors += stderr or ""
    return analysis, submission, errors or None


def test_parse_receipts_equals_element_tree(spark, tables):
    receipts = _table(tables, "receipts")
    want = sorted(
        ((r.process_id, int(r.return_code), *_receipt(r.body, r.return_code, r.stderr)) for r in receipts.itertuples()),
        key=repr,
    )
    got = sorted((tuple(r) for r in ep.parse_receipts(spark, tables).collect()), key=repr)
    assert got == want


def test_collect_errors_equals_ordered_join(spark, tables):
    ev = _table(tables, "stage_events").reset_index().rename(columns={"index": "seq"})
    ev = ev[(ev["kind"].str.lower() == "error") & ev["stage_name"].notna() & ev["error"].notna()]
    ev = ev.sort_values(["ts", "seq"])
    want = sorted(
        (p, s, "\n".join(e.replace("'", "") for e in g["error"]))
        for (p, s), g in ev.groupby(["process_id", "stage_name"], sort=False)
    )
    got = sorted(tuple(r) for r in ep.collect_errors(spark, tables).collect())
    assert got == want


def test_apply_stage_events_equals_row_by_row_updates(spark, tables):
    stages = _table(tables, "process_stages")
    ev = _table(tables, "stage_events").reset_index().rename(columns={"index": "seq"})
    ev["kind"] = ev["kind"].str.lower()
    by_key = {k: g for k, g in ev[ev["stage_name"].notna()].groupby(["process_id", "stage_name"])}
    want = []
    for r in stages.itertuples():
        start, end, error = _utc(r.stage_start), _utc(r.stage_end), r.stage_error
        g = by_key.get((r.process_id, r.stage_name))
        if g is not None:
            starts = g[g["kind"] == "start"]["ts"]
            if start is None and len(starts):
                start = _utc(starts.min())
            ends = g[g["kind"] == "finish"]["ts"]
            if len(ends):
                end = _utc(ends.max())
            errs = g[g["kind"] == "error"].sort_values(["ts", "seq"])
            if len(errs):
                last = errs.iloc[-1]["error"]
                error = None if pd.isna(last) else last
        error = None if error is None or (isinstance(error, float) and error != error) else error
        want.append((r.process_id, r.stage_name, int(r.selection_id), start, end, error))
    got = [(r.process_id, r.stage_name, r.selection_id, r.stage_start, r.stage_end, r.stage_error)
           for r in ep.apply_stage_events(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_export_records_round_trip(spark, tables):
    ledger = _table(tables, "ledger")
    rows = ep.export_records(spark, tables).collect()
    assert len(rows) == len(ledger)
    parsed = []
    for r in rows:
        rec = json.loads(r.record)
        assert set(rec) == set(ledger.columns)
        for k in ("process_report_start_time", "process_report_end_time"):
            if rec[k] is not None:
                rec[k] = dt.datetime.fromisoformat(rec[k]).astimezone(dt.timezone.utc).replace(tzinfo=None)
        parsed.append(tuple(rec[c] for c in ledger.columns))
    want = []
    for r in ledger.itertuples(index=False):
        row = []
        for c, v in zip(ledger.columns, r):
            if c.endswith("_time"):
                row.append(_utc(v))
            elif v is None or (isinstance(v, float) and v != v) or v is pd.NA:
                row.append(None)
            else:
                row.append(int(v) if c in ("selection_id", "process_report_id") else v)
        want.append(tuple(row))
    assert sorted(parsed, key=repr) == sorted(want, key=repr)
