"""File work on the executors: copying, checksums, bundles, uploads, tool runs.

Each job takes a DataFrame of file or process rows, spreads it over tasks
with ``repartition`` and handles one partition at a time in
``mapInPandas``; the data that moves through Spark is paths and results,
never file contents.  A *transport* copies one file between two addresses;
the one below streams between all stores that Arrow can open.  On a file system,
writes go to a temporary name first and are renamed into place, so a task that
Spark runs twice leaves one complete file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import sys
import tarfile
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers
from runledger.operators import tool_runs

CHUNK = 4 << 20


def local_path(uri: str) -> str:
    """File-system path of a ``file://`` URI or a plain path."""
    return uri[len("file://"):] if uri.startswith("file://") else uri


def local_transport(source: str, target: str) -> int:
    """Copy ``source`` to ``target`` on a shared file system; return bytes copied."""
    src, dst = local_path(source), local_path(target)
    os.makedirs(os.path.dirname(dst) or ".", exist_ok=True)
    tmp = f"{dst}.part-{uuid.uuid4().hex[:8]}"
    copied = 0
    with open(src, "rb") as fin, open(tmp, "wb") as fout:
        while True:
            block = fin.read(CHUNK)
            if not block:
                break
            fout.write(block)
            copied += len(block)
    os.replace(tmp, dst)
    return copied


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``uri`` and the path in it; addresses without a scheme are paths of a shared file system."""
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def stream_transport(source: str, target: str, stores: Callable = open_store) -> int:
    """Copy ``source`` to ``target`` block by block, without a local copy; return bytes copied.

    ``stores`` finds the Arrow file system of an address.  In an object store, a
    copy that broke off may leave a short object, which a checksum tells.
    """
    (src_store, src), (dst_store, dst) = stores(source), stores(target)
    if isinstance(src_store, fs.LocalFileSystem) and isinstance(dst_store, fs.LocalFileSystem):
        return local_transport(src, dst)
    copied = 0
    dst_store.create_dir(dst.rpartition("/")[0], recursive=True)
    with src_store.open_input_stream(src, compression=None) as fin, dst_store.open_output_stream(dst, compression=None) as fout:
        while block := fin.read(CHUNK):
            fout.write(block)
            copied += len(block)
    return copied


def stream_checksum(uri: str, stores: Callable = open_store) -> tuple[str, int]:
    """MD5 and size of a file, taken while it is read."""
    store, path = stores(uri)
    digest, size = hashlib.md5(), 0
    with store.open_input_stream(path, compression=None) as f:
        while block := f.read(CHUNK):
            digest.update(block)
            size += len(block)
    return digest.hexdigest(), size


def md5_of(path: str) -> str:
    """MD5 of a file."""
    return stream_checksum(path)[0]


def _spread(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """``df`` dealt over ``partitions`` tasks, by default one for each core of the cluster.

    Rows of file work are small but slow, so they must not share one task.
    """
    return df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism, *keys)


# ---- copying ----------------------------------------------------------------

COPY_SCHEMA = "process_id string, position int, source string, target string, ok boolean, bytes bigint, attempts int, error string"


def copy_files(manifest: DataFrame, transport: Callable = stream_transport, tries: int = 2, partitions: int | None = None) -> DataFrame:
    """Copy every (source, target) row, ``tries`` attempts each; one status row per file."""
    ship_to_workers(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                ok, copied, error, attempt = False, None, None, 0
                for attempt in range(1, tries + 1):
                    try:
                        copied = transport(r.source, r.target)
                        ok, error = True, None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                out.append((r.process_id, r.position, r.source, r.target, ok, copied, attempt, error))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in COPY_SCHEMA.split(", ")])

    rows = manifest.select("process_id", F.col("position").cast("int"), "source", "target")
    return _spread(rows, partitions).mapInPandas(run, COPY_SCHEMA)


def transfer_outcomes(status: DataFrame) -> DataFrame:
    """One finish or error per process: every file must have been copied."""
    return status.groupBy("process_id").agg(
        F.bool_and("ok").alias("ok"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.when(~F.col("ok"), F.struct("position", "error")))), lambda x: F.concat(x["position"].cast("string"), F.lit(": "), x["error"])),
            "\n",
        ).alias("errors"),
    )


# ---- checksums ----------------------------------------------------------------

def checksum_files(
    files: DataFrame, path_col: str = "path", partitions: int | None = None, checksum: Callable = stream_checksum
) -> DataFrame:
    """Add ``md5`` and ``bytes`` of the file at ``path_col`` (NULL and an error if unreadable)."""
    ship_to_workers(sys.modules[__name__])
    schema = files.schema.simpleString()[len("struct<"):-1]
    out_schema = f"{schema},md5:string,bytes:bigint,checksum_error:string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            md5s, sizes, errors = [], [], []
            for p in b[path_col]:
                try:
                    md5, size = checksum(p)
                    md5s.append(md5)
                    sizes.append(size)
                    errors.append(None)
                except Exception as exc:
                    md5s.append(None)
                    sizes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield b.assign(md5=md5s, bytes=pd.array(sizes, dtype="Int64"), checksum_error=errors)

    return _spread(files, partitions).mapInPandas(run, out_schema)


COMPARISON_SCHEMA = "process_id string, rel_path string, source string, target string, good boolean, error string"


def compare_copies(copies: DataFrame, checksum: Callable = stream_checksum, partitions: int | None = None) -> DataFrame:
    """Whether each copy (process_id, rel_path, source, target) has the content of its source; unreadable ones haven't."""
    ship_to_workers(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                try:
                    good, error = checksum(r.source) == checksum(r.target), None
                except Exception as exc:
                    good, error = False, f"{type(exc).__name__}: {exc}"
                out.append((*r, good, error))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in COMPARISON_SCHEMA.split(", ")])

    return _spread(copies.select("process_id", "rel_path", "source", "target"), partitions).mapInPandas(run, COMPARISON_SCHEMA)


# ---- bundles ------------------------------------------------------------------

BUNDLE_SCHEMA = "process_id string, bundle string, members int, md5 string, error string"


def bundle_results(members: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write one ``.tar.gz`` per process holding its member files under one top folder.

    ``members`` has (process_id, source, arcname, bundle): the file to add,
    its name inside the archive and the bundle path.  Members are added in
    name order with fixed timestamps and owners, so rebuilding a bundle gives
    the same bytes and the same MD5.  Groups hold paths only, one per member
    file of one process.
    """
    ship_to_workers(sys.modules[__name__])

    columns = ["process_id", "bundle", "members", "md5", "error"]

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pid, bundle = pdf["process_id"].iloc[0], pdf["bundle"].iloc[0]
        if bundle is None or pd.isna(bundle):
            return pd.DataFrame([(pid, None, len(pdf), None, "no bundle name")], columns=columns)
        path = local_path(bundle)
        tmp = f"{path}.part-{uuid.uuid4().hex[:8]}"
        try:
            os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
            with open(tmp, "wb") as raw:
                with gzip.GzipFile(filename="", fileobj=raw, mode="wb", mtime=0) as gz:
                    with tarfile.open(fileobj=gz, mode="w", format=tarfile.PAX_FORMAT) as tar:
                        for r in pdf.sort_values("arcname").drop_duplicates("arcname").itertuples(index=False):
                            info = tarfile.TarInfo(r.arcname)
                            info.size = os.path.getsize(local_path(r.source))
                            info.mtime, info.uid, info.gid, info.mode = 0, 0, 0, 0o644
                            with open(local_path(r.source), "rb") as f:
                                tar.addfile(info, f)
            os.replace(tmp, path)
            return pd.DataFrame([(pid, bundle, len(pdf), md5_of(path), None)], columns=columns)
        except Exception as exc:
            if os.path.exists(tmp):
                os.remove(tmp)
            return pd.DataFrame([(pid, bundle, len(pdf), None, f"{type(exc).__name__}: {exc}")], columns=columns)

    return _spread(members, partitions, "process_id").groupBy("process_id").applyInPandas(build, BUNDLE_SCHEMA)


# ---- uploads ------------------------------------------------------------------

UPLOAD_SCHEMA = "process_id string, file_name string, attempts int, local_md5 string, remote_md5 string, verdict string, error string"


def upload_artifacts(files: DataFrame, remote_root: str, transport: Callable = stream_transport, max_tries: int = 3,
                     partitions: int | None = None, checksum: Callable = stream_checksum) -> DataFrame:
    """Upload each (process_id, file_name, source) file, read it back and retry on a mismatch.

    ``checksum`` reads both files as streams, so nothing is copied back.  At most ``max_tries`` attempts per file; the verdict is match, mismatch
    (still different after the last try) or missing (never readable).
    """
    ship_to_workers(sys.modules[__name__])
    root = remote_root.rstrip("/")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                target = f"{root}/{r.process_id}/{r.file_name}"
                local, remote, error, attempt = None, None, None, 0
                try:
                    local = checksum(r.source)[0]
                except Exception as exc:
                    out.append((r.process_id, r.file_name, 0, None, None, "missing", f"{type(exc).__name__}: {exc}"))
                    continue
                for attempt in range(1, max_tries + 1):
                    try:
                        transport(r.source, target)
                        remote = checksum(target)[0]
                        error = None
                    except Exception as exc:
                        remote, error = None, f"{type(exc).__name__}: {exc}"
                    if remote is not None and remote.lower() == local.lower():
                        break
                verdict = "missing" if remote is None else ("match" if remote.lower() == local.lower() else "mismatch")
                out.append((r.process_id, r.file_name, attempt, local, remote, verdict, error))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in UPLOAD_SCHEMA.split(", ")])

    return _spread(files.select("process_id", "file_name", "source"), partitions).mapInPandas(run, UPLOAD_SCHEMA)


# ---- documents ----------------------------------------------------------------

DELIVERY_SCHEMA = "process_id string, endpoint string, return_code int, body string, stderr string"


def write_text(path: str, text: str) -> None:
    """Write ``text`` to a file that appears only when it is complete."""
    path = local_path(path)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    tmp = f"{path}.part-{uuid.uuid4().hex[:8]}"
    with io.open(tmp, "w", encoding="utf-8") as f:
        f.write(text)
    os.replace(tmp, path)


def folder_service(endpoint: str, process_id: str, analysis: str, submission: str) -> tuple[int, str | None, str]:
    """Hand documents to a service that works on a shared folder; its answer lies beside them.

    Returns the return code, the receipt (None if there is none yet) and the error output.
    """
    folder = f"{local_path(endpoint)}/{process_id}"
    write_text(f"{folder}/analysis.xml", analysis)
    write_text(f"{folder}/submission.xml", submission)
    receipt = f"{folder}/receipt.xml"
    if not os.path.exists(receipt):
        return 0, None, ""
    with io.open(receipt, encoding="utf-8") as f:
        return 0, f.read(), ""


def submit_documents(docs: DataFrame, endpoint_root: str, mode: str = "test", post: Callable = folder_service,
                     partitions: int | None = None) -> DataFrame:
    """Post each process's analysis and submission documents and keep the service's answer.

    ``mode`` 'prod' (any case) picks the production endpoint, anything else the
    test one.  ``post`` takes (endpoint, process_id, analysis, submission) and
    returns (return code, receipt, error output); an exception is an answer
    with code 1.  The rows can go to ``documents.parse_receipts``.
    """
    ship_to_workers(sys.modules[__name__])
    endpoint = f"{endpoint_root.rstrip('/')}/{'prod' if mode.lower() == 'prod' else 'test'}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for r in b.itertuples(index=False):
                try:
                    answer = post(endpoint, r.process_id, r.analysis_xml, r.submission_xml)
                except Exception as exc:
                    answer = 1, None, f"{type(exc).__name__}: {exc}"
                out.append((r.process_id, endpoint, *answer))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in DELIVERY_SCHEMA.split(", ")])

    rows = docs.select("process_id", "analysis_xml", "submission_xml")
    return _spread(rows, partitions).mapInPandas(run, DELIVERY_SCHEMA)


# ---- tools --------------------------------------------------------------------

TOOL_SCHEMA = "process_id string, exit_code int, stdout string, stderr string"


def apply_tool(invocations: DataFrame, timeout_seconds: float = 3600, partitions: int | None = None) -> DataFrame:
    """Run each process's argument list as an external program on the executors.

    With a ``folder`` column the program runs in that folder.  No shell is
    involved; a failure to start or a timeout is a result row (exit code 127 or
    124) rather than a task failure.  The output has to fit a row; for tools that
    print a lot, use ``tool_runs.printed_lines``.
    """
    ship_to_workers(sys.modules[__name__])
    ship_to_workers(tool_runs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                printed, code = {"out": [], "err": []}, None
                args = [] if r.args is None else [str(a) for a in r.args]
                for stream, found in tool_runs.run_program(args, r.folder and local_path(r.folder), timeout_seconds):
                    if stream == "exit":
                        code = found
                    else:
                        printed[stream] += [line.decode(errors="replace") + "\n" for line in found]
                yield pd.DataFrame([(r.process_id, code, "".join(printed["out"]), "".join(printed["err"]))], columns=["process_id", "exit_code", "stdout", "stderr"])

    folder = F.col("folder") if "folder" in invocations.columns else F.lit(None).cast("string")
    return _spread(invocations.select("process_id", "args", folder.alias("folder")), partitions).mapInPandas(run, TOOL_SCHEMA)


def prepare_folders(folders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Write ``settings`` as settings.yaml into each process ``folder``; returns the process ids.

    Some tools look for their reads in a folder ``fastqs``; it is a link to the
    process folder, where the reads lie.
    """
    ship_to_workers(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                write_text(f"{r.folder}/settings.yaml", r.settings)
                link = f"{local_path(r.folder)}/fastqs"
                if not os.path.lexists(link):
                    os.symlink(".", link)
            yield b[["process_id"]]

    return _spread(folders.select("process_id", "folder", "settings"), partitions).mapInPandas(run, "process_id string")


# ---- hub exports --------------------------------------------------------------

def fetch_feeds(hubs: DataFrame, remote_root: str, target_dir: str, transport: Callable = stream_transport,
                partitions: int | None = None) -> DataFrame:
    """Pull one fresh export per hub, replacing the previous copy; path, size and error per hub.

    The export of hub ``dcc_<name>`` is ``<remote_root>/<name>_run_metadata.tsv``
    and lands at ``<target_dir>/<name>_run_metadata.tsv``.  A missing or
    empty export is an error value on the hub's row.
    """
    remote, target = remote_root.rstrip("/"), target_dir.rstrip("/")
    name = F.regexp_replace("datahub", "^dcc_", "")
    manifest = hubs.select(
        F.col("datahub").alias("process_id"),
        F.lit(1).alias("position"),
        F.concat(F.lit(remote + "/"), name, F.lit("_run_metadata.tsv")).alias("source"),
        F.concat(F.lit(target + "/"), name, F.lit("_run_metadata.tsv")).alias("target"),
    )
    status = copy_files(manifest, transport, tries=2, partitions=partitions)
    return status.select(
        F.col("process_id").alias("datahub"),
        F.when(F.col("ok"), F.col("target")).alias("path"),
        F.col("bytes").alias("size"),
        F.when(~F.col("ok"), F.col("error")).when(F.col("bytes") == 0, F.lit("empty")).alias("error"),
    )


# ---- folder listings ------------------------------------------------------------

LISTING_SCHEMA = "process_id string, rel_path string, size bigint"


def list_folders(folders: DataFrame, partitions: int | None = None) -> DataFrame:
    """List every file under each process folder: (process_id, rel_path, size).

    ``folders`` has (process_id, folder).  Listing runs on the executors, one
    folder per row, and includes empty files and names starting with '_' or
    '.', which Spark's binary-file reader would skip.  A missing folder lists
    nothing.
    """
    ship_to_workers(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for pid, folder in zip(b["process_id"], b["folder"]):
                root = local_path(folder) if folder else None
                if not root or not os.path.isdir(root):
                    continue
                for here, _, names in os.walk(root):
                    for name in names:
                        full = os.path.join(here, name)
                        out.append((pid, os.path.relpath(full, root).replace(os.sep, "/"), os.path.getsize(full)))
            yield pd.DataFrame(out, columns=["process_id", "rel_path", "size"])

    return _spread(folders.select("process_id", "folder"), partitions).mapInPandas(run, LISTING_SCHEMA)
