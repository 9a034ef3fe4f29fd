"""Running analysis tools and keeping what they print, line by line, while they run."""

from __future__ import annotations

import os
import selectors
import signal
import subprocess
import sys
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers

BLOCK = 1 << 20  # bytes read from a pipe at once
LONGEST_LINE = 8 << 20  # bytes; the rest of a longer line follows as a line of its own
ROWS_BYTES = 4 << 20  # printed text that is handed to Spark at once
NO_PROGRAM, TIMED_OUT = 127, 124  # exit codes, as shells give them

PRINTED_SCHEMA = "process_id string, stream string, line_no bigint, line string, exit_code int"


def run_program(args: list[str], folder: str | None, timeout_seconds: float) -> Iterator[tuple[str, list[bytes] | int]]:
    """Run a program and yield ('out' or 'err', lines) as it prints them, then ('exit', code).

    A program that can't start ends with code 127, one that takes too long with
    124.  Whatever ends the wait also ends the processes that the program started.
    """
    try:
        process = subprocess.Popen(
            args, cwd=folder, stdin=subprocess.DEVNULL, stdout=subprocess.PIPE, stderr=subprocess.PIPE, start_new_session=True
        )
    except (OSError, IndexError, ValueError) as exc:
        yield "err", [(f"{type(exc).__name__}: {exc}" if args else "no arguments").encode()]
        yield "exit", NO_PROGRAM
        return
    deadline, finished = time.monotonic() + timeout_seconds, False
    rest = {"out": b"", "err": b""}
    try:
        with selectors.DefaultSelector() as pipes:
            pipes.register(process.stdout, selectors.EVENT_READ, "out")
            pipes.register(process.stderr, selectors.EVENT_READ, "err")
            while pipes.get_map() and time.monotonic() < deadline:
                for key, _ in pipes.select(max(0.0, deadline - time.monotonic())):
                    block = os.read(key.fd, BLOCK)
                    if not block:
                        pipes.unregister(key.fileobj)
                        continue
                    *lines, rest[key.data] = (rest[key.data] + block).split(b"\n")
                    if len(rest[key.data]) >= LONGEST_LINE:
                        lines.append(rest[key.data])
                        rest[key.data] = b""
                    if lines:
                        yield key.data, lines
        try:
            code = process.wait(max(0.0, deadline - time.monotonic()))
            finished = True
        except subprocess.TimeoutExpired:
            code = TIMED_OUT
        for stream, last in rest.items():
            if last:
                yield stream, [last]
        if not finished:
            yield "err", [f"timeout after {timeout_seconds} s".encode()]
        yield "exit", code
    finally:
        if not finished:
            os.killpg(process.pid, signal.SIGKILL)
            process.wait()
        process.stdout.close()
        process.stderr.close()


def printed_lines(invocations: DataFrame, timeout_seconds: float = 3600, partitions: int | None = None) -> DataFrame:
    """Run each process's ``args`` in its ``folder``; one row per printed line, and one with the exit code.

    Lines are numbered from 1 within process and stream.  Rows leave the task
    while the tool runs, so the amount printed doesn't matter.  The row with the
    exit code has no stream.
    """
    ship_to_workers(sys.modules[__name__])
    names = [c.split()[0] for c in PRINTED_SCHEMA.split(", ")]
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches):
        for call in (r for b in batches for r in b.to_pylist()):
            rows, size, numbers = [], 0, {"out": 0, "err": 0}
            folder = call["folder"] and call["folder"].removeprefix("file://")
            for stream, found in run_program([str(a) for a in call["args"] or []], folder, timeout_seconds):
                if stream == "exit":
                    rows.append((call["process_id"], None, None, None, found))
                    continue
                for line in found:
                    numbers[stream] += 1
                    rows.append((call["process_id"], stream, numbers[stream], line.decode(errors="replace"), None))
                    size += len(line) + 50
                if size >= ROWS_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
            yield batch(rows)

    calls = invocations.select("process_id", "args", "folder").repartition(partitions or invocations.sparkSession.sparkContext.defaultParallelism)
    return calls.mapInArrow(run, PRINTED_SCHEMA)


def tool_runs(printed: DataFrame) -> DataFrame:
    """Per process, the exit code and the last line of error output."""
    return printed.groupBy("process_id").agg(
        F.max("exit_code").alias("exit_code"),
        F.max_by("line", F.when((F.col("stream") == "err") & (F.trim("line") != ""), F.col("line_no"))).alias("last_error"),
    )
