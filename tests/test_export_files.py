"""Export files read in parts and as a stream, on files made up for the tests."""

import os

import pytest

from runledger.operators import transfer
from runledger.schemas import FEED_COLUMNS
from runledger.sources import exports, feeds, tables
from runledger.streaming import export_intake

HEADER = "\t".join([*FEED_COLUMNS[::-1], "read_count"])


def write_export(folder, name, lines):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + "\n" for line in lines).encode())


def data_line(i):
    return "\t".join(f"{c}-{i}" for c in FEED_COLUMNS[::-1]) + f"\t{i}"


@pytest.fixture
def folder(tmp_path):
    folder = tmp_path / "hub exports+%41"
    write_export(folder, "a/oak_run_metadata.tsv", [HEADER, *map(data_line, range(3000))])
    write_export(folder, "b/elm_run_metadata.tsv", [HEADER + "\r", data_line(1) + "\r", "", "too\tshort", data_line(2)])
    write_export(folder, "b/fir_run_metadata.tsv", [HEADER])
    write_export(folder, "b/yew_run_metadata.tsv", [HEADER.replace("tax_id", "taxon"), data_line(1)])
    write_export(folder, "b/ash_run_metadata.tsv", [])
    return folder


def lines_of(folder):
    return {
        (str(p.relative_to(folder)), i, line)
        for p in folder.rglob("*.tsv") for i, line in enumerate(p.read_bytes().decode().split("\n")[:-1])
    }


def test_lines_are_numbered_across_parts(spark, folder):
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = exports.read_export_files(spark, str(folder))
        assert read.rdd.getNumPartitions() > 1
        got = [(r.path, r.line_no, r.line) for r in read.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert len(got) == len(set(got)) and set(got) == lines_of(folder)


def test_intake_resumes_without_loss_or_repeats(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    export_intake.start_export_intake(spark, str(folder), out, files_per_batch=2).awaitTermination()
    write_export(folder, "c/oak_run_metadata.tsv", [HEADER, data_line(7)])
    export_intake.start_export_intake(spark, str(folder), out).awaitTermination()
    export_intake.start_export_intake(spark, str(folder), out).awaitTermination()

    tables = {name: export_intake.taken_in(spark, out, name) for name in export_intake.TABLES}
    assert {(r.path, r.line_no, r.line) for r in tables["feed_lines"].collect()} == lines_of(folder)
    runs = tables["runs"].collect()
    assert len(runs) == 3000 + 2 + 1 and all(r.tax_id.startswith("tax_id-") and r.fastq_md5.startswith("fastq_md5-") for r in runs)
    assert {r.datahub for r in runs} == {"dcc_oak", "dcc_elm"}
    assert {(r.path, r.line_no) for r in tables["rejected_lines"].collect()} == {("b/elm_run_metadata.tsv", 2), ("b/elm_run_metadata.tsv", 3)}
    assert [(r.datahub, r.missing_columns) for r in tables["unusable_files"].collect()] == [("dcc_yew", ["tax_id"])]


def test_fetched_exports_give_the_current_feed(spark, sf0001, tmp_path):
    lines = tables.read_table(spark, sf0001, "feed_lines")
    latest = lines.join(feeds.latest_exports(lines), "path", "left_semi").collect()
    by_file = {}
    for r in latest:
        by_file.setdefault(os.path.basename(r.path), {})[r.line_no] = r.line
    for name, found in by_file.items():
        write_export(tmp_path / "remote", name, [found[i] for i in sorted(found)])
    hubs = feeds.latest_exports(lines).select("datahub")
    fetched = transfer.fetch_feeds(hubs, str(tmp_path / "remote"), str(tmp_path / "fetched")).collect()
    assert fetched and all(r.error is None for r in fetched)

    def rows(feed):
        return sorted(tuple(r) for r in feed.select("datahub", "line_no", *FEED_COLUMNS).collect())

    assert rows(feeds.current_feed(exports.read_export_files(spark, str(tmp_path / "fetched")))) == rows(feeds.current_feed(lines))
