"""File work on a store that is no mounted file system, archive checks, and attributes with open key sets."""

import hashlib
import io
import sys

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import functions as F

from runledger.operators import attributes, transfer
from runledger.plans import stage_jobs


def make_stores(root):
    """Addresses ``store://...`` lead to an Arrow file system that isn't local, kept under ``root`` for the test."""
    def stores(uri):
        if not uri.startswith("store://"):
            return transfer.open_store(uri)
        return fs.SubTreeFileSystem(root, fs.LocalFileSystem()), uri[len("store://"):]

    return stores


def test_uploads_to_a_store_are_read_back_as_streams(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    (tmp_path / "remote").mkdir()
    (tmp_path / "a.gz").write_bytes(b"abc" * 3_000_000)
    stores = make_stores(str(tmp_path / "remote"))
    files = spark.createDataFrame([("p", "a.gz", str(tmp_path / "a.gz")), ("p", "b", str(tmp_path / "b"))], "process_id string, file_name string, source string")

    def copy(source, target):
        return transfer.stream_transport(source, target, stores)

    def checksum(uri):
        return transfer.stream_checksum(uri, stores)

    got = {r.file_name: r for r in transfer.upload_artifacts(files, "store://up", copy, checksum=checksum).collect()}
    assert (got["a.gz"].verdict, got["a.gz"].remote_md5) == ("match", hashlib.md5(b"abc" * 3_000_000).hexdigest())
    assert got["b"].verdict == "missing"
    back = files.filter("file_name = 'a.gz'").select(
        "process_id", F.lit(1).alias("position"), F.lit("store://up/p/a.gz").alias("source"), F.lit(str(tmp_path / "back" / "a.gz")).alias("target")
    )
    (r,) = transfer.copy_files(back, copy).collect()
    assert r.ok and r.bytes == 9_000_000 and (tmp_path / "back" / "a.gz").read_bytes() == (tmp_path / "a.gz").read_bytes()


def test_only_folders_with_good_copies_are_removable(spark, tmp_path):
    stages = [(p, s, None if s == "process_archival" else 1, None if s == "process_archival" else 2) for p in ("good", "bad", "gone")
              for s in ("data_provider", "core_executor", "analysis_reporter", "process_archival")]
    rows = spark.createDataFrame(stages, "process_id string, stage_name string, a int, b int").select(
        "process_id", "stage_name", F.lit(1).cast("long").alias("selection_id"), F.timestamp_seconds("a").alias("stage_start"),
        F.timestamp_seconds("b").alias("stage_end"), F.lit(None).cast("string").alias("stage_error"),
    )
    files = [(p, f, 1) for p in ("good", "bad", "gone", "other") for f in ("x/r.tsv", "reads.fastq")]
    for process, name, _ in files:
        for root in ("work", "archive"):
            path = tmp_path / root / process / name
            path.parent.mkdir(parents=True, exist_ok=True)
            if (root, process, name) != ("archive", "gone", "x/r.tsv") and not (root == "archive" and name == "reads.fastq"):
                with io.open(path, "w") as f:
                    f.write("damaged" if (root, process) == ("archive", "bad") else "content")
    files = spark.createDataFrame(files, "process_id string, rel_path string, size long")
    got = stage_jobs.archive_verdicts(spark, rows, files, str(tmp_path / "work"), str(tmp_path / "archive"), str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [("bad", 2, 1, False), ("gone", 2, 1, False), ("good", 2, 0, True)]
    assert spark.read.parquet(str(tmp_path / "out" / "copies")).count() == 3


def test_attribute_maps_keep_unknown_keys(spark):
    attrs = [("p", "pair", "False"), ("p", "pair", "True"), ("p", "weather", "rain"), ("p", "none", None), ("p", None, "x"), ("", "pair", "x"), ("q", "a", "")]
    got = attributes.attribute_maps(spark.createDataFrame(attrs, "process_id string, attribute_key string, attribute_value string"))
    assert {r.process_id: r.attributes for r in got.collect()} == {"p": {"pair": "True", "weather": "rain", "none": None}, "q": {"a": ""}}
