"""Summary tables that tools wrote for single processes, combined into one results table."""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Callable, Iterator
from itertools import zip_longest
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from runledger.functions.shipping import ship_to_workers
from runledger.operators import transfer
from runledger.operators.attributes import attribute_table

ROWS = 10_000  # handed to Spark at once
LINES_SCHEMA = "process_id string, rel_path string, line_no bigint, cells array<struct<name:string,value:string>>, error string"


def text_rows(file) -> Iterator[list[str]]:
    """The rows of a tab-separated text file; only a newline ends a row."""
    rest = b""
    while block := file.read(transfer.CHUNK):
        *lines, rest = (rest + block).split(b"\n")
        yield from (line.decode(errors="replace").rstrip("\r").split("\t") for line in lines)
    if rest:
        yield rest.decode(errors="replace").split("\t")


def _column_number(reference: str) -> int:
    """0 for A1, 26 for AA1."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def _plain_number(text: str) -> str:
    """Whole numbers as plain digits, however the workbook stores them."""
    if text.lstrip("-").isdigit():
        return text
    try:
        value = float(text)
    except ValueError:
        return text
    return str(int(value)) if value.is_integer() else text


def workbook_rows(file) -> Iterator[list[str | None]]:
    """The rows of a workbook's first sheet; cells without a value are NULL."""
    with zipfile.ZipFile(file) as book:
        def texts(element):
            return "".join(t.text or "" for t in element.findall(".//{*}t")) if element is not None else ""

        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [texts(e) for e in ElementTree.parse(book.open("xl/sharedStrings.xml")).getroot().findall("{*}si")]
        sheet = min((n for n in book.namelist() if n.startswith("xl/worksheets/") and n.endswith(".xml")), key=lambda n: (len(n), n))
        for _, row in ElementTree.iterparse(book.open(sheet)):
            if row.tag.rpartition("}")[2] != "row":
                continue
            values: dict[int, str | None] = {}
            for i, cell in enumerate(row.findall("{*}c")):
                value, kind = cell.findtext("{*}v"), cell.get("t", "n")
                if kind == "s":
                    value = shared[int(value)]
                elif kind == "inlineStr":
                    value = texts(cell.find("{*}is"))
                elif kind == "n" and value is not None:
                    value = _plain_number(value)
                values[_column_number(cell.get("r")) if cell.get("r") else i] = value
            yield [values.get(i) for i in range(max(values, default=-1) + 1)]
            row.clear()


def summary_lines(files: DataFrame, stores: Callable = transfer.open_store, partitions: int | None = None) -> DataFrame:
    """Every line below the header of each summary file (process_id, rel_path, path), as cells named by that header.

    Files ending in ``.xlsx`` are workbooks, all others tab-separated text.
    Values beyond the header have no name, and missing ones are NULL.  An empty
    file gives no lines; one that can't be read gives a line with an ``error``.
    """
    for module in (transfer, sys.modules[__name__]):
        ship_to_workers(module)
    cell = pa.struct([("name", pa.string()), ("value", pa.string())])
    types = [pa.string(), pa.string(), pa.int64(), pa.list_(cell), pa.string()]
    names = ["process_id", "rel_path", "line_no", "cells", "error"]

    def lines(path: str):
        store, name = stores(path)
        if not store.get_file_info(name).size:
            return
        with store.open_input_file(name) as file:
            rows = workbook_rows(file) if path.lower().endswith(".xlsx") else text_rows(file)
            header = next(rows, [])
            for number, row in enumerate(rows, 1):
                yield number, [{"name": n, "value": v} for n, v in zip_longest(header, row)], None

    def run(batches):
        for r in (r for b in batches for r in b.to_pylist()):
            found = []
            try:
                for line in lines(r["path"]):
                    found.append((r["process_id"], r["rel_path"], *line))
                    if len(found) >= ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                        found = []
            except Exception as exc:
                found.append((r["process_id"], r["rel_path"], 0, None, f"{type(exc).__name__}: {exc}"))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    rows = files.select("process_id", "rel_path", "path").repartition(partitions or files.sparkSession.sparkContext.defaultParallelism)
    return rows.mapInArrow(run, LINES_SCHEMA)


def combine_summaries(lines: DataFrame, attrs: DataFrame, resolved: DataFrame) -> DataFrame:
    """The lines of all readable summaries with each process's run, sample and pipeline."""
    described = attribute_table(attrs, ["run_accession", "sample_accession"])
    return lines.filter("error IS NULL").join(described, "process_id", "left").join(
        resolved.select("process_id", "pipeline_name"), "process_id", "left"
    ).select("process_id", "rel_path", "line_no", "run_accession", "sample_accession", "pipeline_name", "cells")
