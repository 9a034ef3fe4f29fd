"""Web archives packed in ZIP files: writing them, and reading records in place.

Each file holds stored WARC files, in which every record is a gzip member of its
own, and indexes in one of the usual CDX forms, with a line for each record: its
file, where it starts there and how long it is.  A reader needs the ZIP
directory, the indexes and the ranges of the records it wants, nothing else.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import sys
import uuid
import zipfile
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers
from runledger.llm import zip_directory
from runledger.llm.components import join_hot
from runledger.session import saved, shared_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"  # as written here; other names are read as well
INDEX_NAME = re.compile(r"\.(cdx|cdxj|cdxj?\.gz)$")
GZIP = b"\x1f\x8b"
ARCHIVE_BYTES = 1 << 30  # an archive is closed when its records reach this size
RANGE_BYTES = 1 << 25  # of records that one group of reads covers
CAPTURED = "2000-01-01T00:00:00Z"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, captured: str) -> bytes:
    """A WARC record: a response with its payload, or a revisit that refers to one."""
    name = lambda x: f"<urn:page:{quote(x or '', safe='')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Date": captured,
        "WARC-Payload-Digest": "sha1:" + digest_of(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is None:
        http += payload
    else:
        head |= {
            "WARC-Refers-To": name(refers_to),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    head["Content-Length"] = len(http)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + b"\r\n\r\n"


def index_line(url: str | None, captured: str, start: int, size: int) -> str:
    """A line of a CDXJ index: the address with its host turned round, the time, and where the record lies."""
    address = quote(url or "", safe="!#$%&'()*+,/:;=?@[]~")
    host, _, rest = address.partition("://")[2].partition("/")
    key = ",".join(reversed(host.split("."))) + ")/" + rest
    place = {"url": address, "filename": DATA.rpartition("/")[2], "offset": str(start), "length": str(size)}
    return f"{key} {''.join(filter(str.isdigit, captured))} {json.dumps(place)}\n"


def read_index(text: str) -> list[tuple[str | None, int, int]]:
    """(file, start, size) of each record in a CDX or CDXJ index.

    A classic CDX names its columns in the first line: S is a record's size, V
    its start and g its file.
    """
    found, columns = [], None
    for line in text.split("\n"):
        if line.lstrip().startswith("CDX "):
            columns = line.split()[1:]
        elif columns and line.strip():
            place = dict(zip(columns, line.split()))
            found.append((place.get("g"), int(place["V"]), int(place["S"])))
        elif "{" in line and not line.startswith("!"):
            place = json.loads(line[line.index("{") :])
            found.append((place.get("filename"), int(place["offset"]), int(place["length"])))
    return found


def _headers(text: bytes) -> dict[str, str]:
    """Header lines by name in lower case; the first line is none."""
    pairs = (line.split(":", 1) for line in text.decode(errors="replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of a record; ``payload_bytes`` and ``payload_digest`` describe the full payload of revisits as well.

    Ids of records that weren't written here are returned as they stand.  What a
    revisit doesn't say of its payload is NULL.
    """
    head, block = record.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = b"", block[: int(warc["content-length"])]
    if warc.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"

    def page(key):
        name = warc.get(key, "").strip("<>")
        return unquote(name.removeprefix("urn:page:")) or None

    said = _headers(http).get("content-length")
    return {
        "page_id": page("warc-record-id"), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
        "refers_to": page("warc-refers-to"),
        "payload_bytes": (said and int(said)) if revisit else len(payload),
        "payload_digest": (warc.get("warc-payload-digest") or "").removeprefix("sha1:") or None if revisit else digest_of(payload),
        "payload": None if revisit else payload,
    }


def _write(batches, folder: str, captured: str):
    """Write archives under names of their own, and name those that are complete."""
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)
    while row is not None:
        name = f"{uuid.uuid4().hex}.zip"
        index, at = [], 0
        with files.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
            with packed.open(DATA, "w", force_zip64=True) as data:
                while row is not None and at < ARCHIVE_BYTES:
                    record = gzip.compress(record_bytes(row["id"], row["url"], row["html"] or b"", row["refers_to"], captured), 3, mtime=0)
                    data.write(record)
                    index.append(index_line(row["url"], captured, at, len(record)))
                    at += len(record)
                    row = next(rows, None)
            packed.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)], pa.int64())], ["path", "n_records"])


def write_archives(pages: DataFrame, folder: str, captured: str = CAPTURED) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder``; returns the complete archives as (path, n_records).

    Of pages with equal html the one with the largest page_id is written as a
    response and the others as revisits of it.  NULL html counts as empty, and
    a NULL url is written empty.  Pages without an id, and repeated rows of the
    response's own id, are responses.  Other columns are not read.

    ``folder`` has to be one that all executors reach.  A task that runs twice
    leaves an archive that the returned table doesn't name.
    """
    ship_to_workers(sys.modules[__name__])
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    rows = pages.select(
        F.col("page_id").alias("id"), F.col("url").alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("html")
    ).withColumn("digest", F.sha1("html"))
    ids = rows.select("id", "digest")
    latest = ids.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = saved(join_hot(ids, latest, "digest").filter("id < refers_to").distinct(), "revisits")
    records = rows.join(revisits, ["id", "digest"], "left").select(
        F.col("id").cast("string").alias("id"), "url", "html", F.col("refers_to").cast("string").alias("refers_to")
    )
    return saved(records.mapInArrow(lambda batches: _write(batches, folder, captured), "path string, n_records bigint"), "archives")


def archive_records(file) -> list[tuple[int, int]]:
    """Start and size of every indexed record in a packed archive, within the ZIP file."""
    members = zip_directory.read_directory(file)
    data = {m.name.rpartition("/")[2]: m for m in members if m.stored and re.search(r"\.warc(\.gz)?$", m.name)}
    indexes = [m for m in members if INDEX_NAME.search(m.name)]
    if not indexes:
        raise ValueError("the archive has no CDX index")
    starts = {name: zip_directory.data_start(file, m) for name, m in data.items()}
    found = set()  # a record may be in several indexes
    for index in indexes:
        if index.stored:
            file.seek(zip_directory.data_start(file, index))
            text = file.read(index.size)
        else:
            text = zipfile.ZipFile(file).read(index.name)
        text = gzip.decompress(text) if text.startswith(GZIP) else text
        for name, start, size in read_index(text.decode()):
            name = name.rpartition("/")[2] if name else next(iter(data))
            found.add((starts[name] + start, size))
    return sorted(found)


def _list_records(batches):
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, local = pyarrow.fs.FileSystem.from_uri(path)
            with files.open_input_file(local) as file:
                found = archive_records(file)
            columns = [path] * len(found), [start for start, _ in found], [size for _, size in found]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["path", "start", "size"])


def _read_records(batches, schema: pa.Schema):
    path = file = None
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if file:
                    file.close()
                path = row["path"]
                files, local = pyarrow.fs.FileSystem.from_uri(path)
                file = files.open_input_file(local)
            file.seek(row["start"])
            stored = file.read(row["size"])
            record = parse_record(gzip.decompress(stored) if stored.startswith(GZIP) else stored)
            found.append({name: record[name] for name in schema.names})
        yield pa.RecordBatch.from_pylist(found, schema)


def read_archives(archives: DataFrame, with_payload: bool = True, partitions: int | None = None) -> DataFrame:
    """The records of ``archives`` (path): page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Any archive will do that stores WARC files and has a CDX or CDXJ index.
    Ids come back as strings.  Revisits have no payload of their own.  Records
    are dealt in ranges of ``RANGE_BYTES`` over ``partitions`` tasks, by default
    four for each core of the cluster, so one large archive is read by many.
    """
    ship_to_workers(sys.modules[__name__])
    ship_to_workers(zip_directory)
    partitions = partitions or 4 * archives.sparkSession.sparkContext.defaultParallelism
    ranges = (
        archives.select("path").repartition(partitions, "path")
        .mapInArrow(_list_records, "path string, start bigint, size bigint")
        .repartition(partitions, "path", F.floor(F.col("start") / RANGE_BYTES))
        .sortWithinPartitions("path", "start")
    )
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string()]
    if with_payload:
        names, kinds = [*names, "payload"], [*kinds, pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))
    sql = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary"}
    return ranges.mapInArrow(lambda batches: _read_records(batches, schema), ", ".join(f"{n} {sql[k]}" for n, k in zip(names, kinds)))


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared checkpoint folder."""
    folder = shared_dir(spark, "web-archives")
    return folder if "://" in folder else folder.replace("file:/", "file:///", 1)
