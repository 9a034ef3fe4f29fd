"""The whole selection pass: outputs, their sizes, and repeating the pass."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from runledger.operators import selection as sel
from runledger.plans import selection_pass
from runledger.schemas import ATTRIBUTE_KEYS
from runledger.sources import feeds
from runledger.sources import tables as tbl

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _inputs(spark, d):
    return [tbl.read_table(spark, d, n) for n in ("feed_lines", "selections", "ledger", "accounts")]


def test_pass_writes_consistent_tables(spark, sf0001):
    feed_lines, rules, ledger, accounts = _inputs(spark, sf0001)
    out_dir = os.path.join(tempfile.mkdtemp(prefix="runledger-pass-"), "pass")
    paths = selection_pass.run_selection_pass(spark, feed_lines, rules, ledger, accounts, NOW, out_dir)
    processes = spark.read.parquet(paths["processes"])
    n = processes.count()
    assert n == selection_pass.selection_job(feed_lines, rules, ledger, accounts, NOW).count() > 0
    assert processes.select("process_id").distinct().count() == n
    attrs = spark.read.parquet(paths["process_attrs"])
    assert attrs.count() == 32 * n
    assert attrs.filter(F.col("attribute_value").isNull()).count() == 0
    assert {r.attribute_key for r in attrs.select("attribute_key").distinct().collect()} == set(ATTRIBUTE_KEYS)
    staged = spark.read.parquet(paths["process_stages"])
    assert staged.count() == 4 * n and staged.filter("stage_start IS NOT NULL").count() == 0
    new_ledger = spark.read.parquet(paths["ledger"])
    assert new_ledger.count() == ledger.count() + n
    assert spark.read.parquet(paths["rules"]).count() == rules.count()
    assert spark.read.parquet(paths["rejected_feed_rows"]).count() == feeds.rejected_feed_rows(feed_lines).count()

    # Against the new ledger, continuous rules find nothing new in the same feed.
    pending = sel.pending_rules(rules)
    hub_feed = selection_pass.hub_feed(feed_lines, accounts)
    again = sel.new_matches(sel.match_rules(pending, hub_feed), sel.processed_runs(new_ledger, rules), pending)
    continuous = pending.filter(F.lower("continuity") == "yes").select("selection_id")
    assert again.join(continuous, "selection_id", "left_semi").count() == 0


def test_rule_updates_follow_the_pass(spark, sf0001):
    feed_lines, rules, ledger, accounts = _inputs(spark, sf0001)
    updated = {r.selection_id: r for r in selection_pass.apply_rule_events(feed_lines, rules, ledger, accounts, NOW).collect()}
    opened = {r.selection_id for r in selection_pass.selection_job(feed_lines, rules, ledger, accounts, NOW).select("selection_id").distinct().collect()}
    failed = {r.selection_id: r.error for r in selection_pass.feed_failures(feed_lines, rules, accounts).collect()}
    before = {r.selection_id: r for r in rules.collect()}
    assert set(updated) == set(before)
    for sid, r in updated.items():
        if sid in failed:
            assert r.selection_to_attribute_error == failed[sid]
            assert r.selection_to_attribute_start == before[sid].selection_to_attribute_start
        if sid in opened:
            assert r.selection_to_attribute_start == r.selection_to_attribute_end == NOW.replace(tzinfo=None)


def test_pivot_inverts_unpivot(spark, sf0001):
    from runledger.operators.attributes import pivot_attributes, unpivot_attributes
    from runledger.schemas import ATTRIBUTE_KEYS

    feed_lines, rules, ledger, accounts = _inputs(spark, sf0001)
    long_rows = selection_pass.process_attributes(selection_pass.new_process_rows(feed_lines, rules, ledger, accounts, NOW))
    wide = pivot_attributes(long_rows)
    back = unpivot_attributes(wide)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, long_rows.collect()))
    assert set(wide.columns) == {"process_id", *ATTRIBUTE_KEYS}
