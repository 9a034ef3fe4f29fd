"""Properties of jobs whose output is not fixed row by row."""

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from runledger import entrypoints as ep
from runledger.operators import ledger, registry
from runledger.schemas import TABLE_SCHEMAS


def test_record_accessions_take_the_greatest_non_empty_value(spark, sf001):
    parsed = {}
    for r in ep.parse_receipts(spark, sf001).collect():
        a, s = parsed.get(r.process_id, (None, None))
        if r.analysis_id:
            a = max(a, r.analysis_id) if a else r.analysis_id
        if r.submission_id:
            s = max(s, r.submission_id) if s else r.submission_id
        parsed[r.process_id] = (a, s)
    old = {r.process_report_id: r for r in ep._t(spark, sf001, "ledger").collect()}
    for r in ep.record_accessions(spark, sf001).collect():
        a, s = parsed.get(r.process_id, (None, None))
        assert r.analysis_id == (a or old[r.process_report_id].analysis_id)
        assert r.submission_id == (s or old[r.process_report_id].submission_id)


def test_analysis_documents_parse_and_list_their_files(spark, sf001):
    docs = ep.analysis_documents(spark, sf001).collect()
    assert docs
    for d in docs:
        root = ET.fromstring(d.xml)
        analysis = root.find("ANALYSIS")
        assert analysis.get("alias") == d.alias
        files = analysis.findall("FILES/FILE")
        assert len(files) == d.files >= 1
        assert [f.get("filetype") for f in files][:2] in (["tab", "other"], ["other"], ["tab"], ["other", "tab"])
        tags = [a.findtext("TAG") for a in analysis.findall("ANALYSIS_ATTRIBUTES/ANALYSIS_ATTRIBUTE")]
        assert tags == ["SYSTEM_VERSION", "PIPELINE_NAME", "PIPELINE_VERSION"]
        assert analysis.find("RUN_REF").get("accession")


def test_templated_documents_fill_every_placeholder(spark, sf001):
    docs = ep.templated_documents(spark, sf001).collect()
    assert docs
    for d in docs:
        assert "{{" not in d.document + d.submission_document
        assert ET.fromstring(d.submission_document).find("ACTIONS/ACTION/ADD").get("source") == "analysis.xml"
        alias = ET.fromstring(d.document).find("ANALYSIS").get("alias")
        assert alias.endswith("-analysis-2026-01-01T00:00:00")


def test_tool_settings_are_yaml(spark, sf001):
    import yaml

    rows = ep.tool_settings(spark, sf001).collect()
    assert rows
    for r in rows:
        doc = yaml.safe_load(r.settings)
        assert doc["paths"]["input_dir"].endswith(f"/{r.process_id}")
        assert doc["reads"]["layout"] in ("paired", "single")


def test_record_artifacts_updates_existing_keys_only(spark):
    attrs = spark.createDataFrame(
        [("p", "gzip_analysis_file", ""), ("p", "tab_analysis_file", "old"), ("q", "gzip_analysis_file", "")],
        TABLE_SCHEMAS["process_attrs"],
    )
    new = spark.createDataFrame(
        [("p", "gzip_analysis_file", "p_all.tar.gz"), ("p", "tab_analysis_file", ""), ("p", "brand_new", "x"),
         ("q", "gzip_analysis_file", "q_all.tar.gz")],
        TABLE_SCHEMAS["process_attrs"],
    )
    failed = spark.createDataFrame([("q",)], "process_id string")
    got = sorted(tuple(r) for r in ledger.record_artifacts(attrs, new, failed).collect())
    assert got == [("p", "gzip_analysis_file", "p_all.tar.gz"), ("p", "tab_analysis_file", "old"),
                   ("q", "gzip_analysis_file", "")]


def test_register_accounts_rejects_missing_and_existing_ids(spark):
    accounts = spark.createDataFrame([("dcc_a", None, "datahub")], TABLE_SCHEMAS["accounts"])
    new = spark.createDataFrame(
        [("dcc_a", None, "datahub"), ("Webin-1", "a@x", "webin"), ("Webin-1", "b@x", "webin"), (" ", None, "webin"),
         ("dcc_b", None, None)],
        TABLE_SCHEMAS["accounts"],
    )
    got = sorted((r.account_id, r.email, r.accepted, r.reason) for r in registry.register_accounts(accounts, new).collect())
    assert got == [(" ", None, False, "missing:account_id"), ("Webin-1", "a@x", True, None),
                   ("Webin-1", "b@x", False, "duplicate:request"), ("dcc_a", None, False, "duplicate:account_id"),
                   ("dcc_b", None, False, "missing:account_type")]


def test_lookups_over_every_key_give_the_whole_table(spark, sf001):
    from runledger.operators import reports, stages

    st = ep._t(spark, sf001, "process_stages")
    every = stages.process_status(st, st.select("process_id").distinct())
    assert sorted(map(tuple, every.collect()), key=repr) == sorted(
        map(tuple, st.filter("process_id IS NOT NULL").select(*every.columns).collect()), key=repr)
    led, rules, attrs = (ep._t(spark, sf001, n) for n in ("ledger", "selections", "process_attrs"))
    studies = reports.analysed_runs(led, rules, attrs, study=led.select("study_accession").distinct())
    assert studies.count() == led.filter("analysis_id IS NOT NULL AND study_accession IS NOT NULL").count()


def test_runtime_quantiles_stay_within_the_allowed_error(spark):
    from runledger.operators import logs

    n = 200_000
    stats = spark.range(n).select(
        F.lit("core_executor").alias("stage_name"),
        # A skewed spread of wall times made up for the test.
        (F.pow(F.col("id") % 9973, 2) + F.col("id") % 7).cast("bigint").alias("wall_seconds"),
    )
    (got,) = logs.job_runtime_quantiles(stats).collect()
    values = sorted(r[0] for r in stats.select("wall_seconds").collect())
    assert got.jobs == n
    for q, est in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        import math

        rank = math.ceil(q * n)
        exact = values[rank - 1]
        lo, hi = values[max(0, rank - 1 - n // 100)], values[min(n - 1, rank - 1 + n // 100)]
        assert abs(est - exact) <= 0.05 * abs(exact) or lo <= est <= hi


def test_validated_tables_are_split_into_clean_and_quarantined_rows(spark):
    import tempfile

    from runledger.operators import quality

    stages_rows = spark.createDataFrame(
        [("p", "data_provider", 1, None, None, None, None, None),
         ("p", "data_provider", 1, None, None, None, None, None),
         ("q", "core_executor", None, None, None, None, None, None),
         ("r", "core_executor", 2, None, None, None, None, None)],
        TABLE_SCHEMAS["process_stages"],
    ).withColumn("audit_time", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    counts = {(r.table_name, r.problem): r.rows for r in quality.validate_tables({"process_stages": stages_rows}).collect()}
    assert counts == {("process_stages", "duplicate:process_id,stage_name"): 2,
                      ("process_stages", "null:selection_id"): 1}
    out = tempfile.mkdtemp(prefix="runledger-valid-") + "/v"
    quality.write_validated({"process_stages": stages_rows}, out)
    assert [r.process_id for r in spark.read.parquet(f"{out}/clean/process_stages").collect()] == ["r"]
    assert spark.read.parquet(f"{out}/quarantine/process_stages").count() == 3
    accounts = spark.createDataFrame([("dcc_a", None, "datahub")], TABLE_SCHEMAS["accounts"])
    new = spark.createDataFrame([("dcc_a", None, "datahub"), ("Webin-9", None, "webin")], TABLE_SCHEMAS["accounts"])
    grown = registry.append_accounts(accounts, registry.register_accounts(accounts, new))
    assert sorted(r.account_id for r in grown.collect()) == ["Webin-9", "dcc_a"]
