"""Continuous selection: new (rule, run, sample) triples as hub exports arrive.

Exports arrive as files of feed lines (``path, fetched_at, line_no, line``).
A large export may come in several files, each with a copy of its header
(``feeds.export_slices``).  Two chained streams do the work:

1. *candidates*: every micro-batch of export files is parsed with the batch
   parser (an export's header always arrives with its lines), matched against
   the continuous private rules, reduced to distinct triples and stripped of
   runs the rules already processed.  Each batch writes its own
   ``batch=<id>`` folder once.
2. *emitted*: the candidate folders are read as a stream and
   ``dropDuplicates`` on the triple keeps each one once, with the seen keys in
   the state store (RocksDB when configured).  Each batch of new triples is
   written, with the processes it opens (ledger rows, 32 attribute rows and
   four pending stages each), to ``batch=<id>`` folders; a replayed batch
   finds its finished folders and skips them.

No batch ever rereads earlier output, so the cost of a batch depends on the
batch, not on how long the stream has run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runledger.operators import selection as sel
from runledger.operators.stages import seed_stages
from runledger.plans import selection_pass
from runledger.schemas import FEED_COLUMNS, TABLE_SCHEMAS
from runledger.sources import feeds
from runledger.streaming.batches import write_once


TRIPLE = ["selection_id", "run_accession", "sample_accession"]


def continuous_rules(rules: DataFrame) -> DataFrame:
    """Private rules with continuity 'yes' (any case), whatever their start and end."""
    return rules.filter((F.col("public") == "NO") & (F.lower("continuity") == "yes"))


CARRY = FEED_COLUMNS + ["fetched_at"]


def new_triples(batch: DataFrame, rules: DataFrame, processed: DataFrame) -> DataFrame:
    """Distinct triples of a set of export lines whose run the rule has not processed.

    Each triple keeps one of its feed rows (``_feed_*`` columns, with the
    export's fetch time) and its rule's values, so processes can be opened
    from it without going back to the feed.
    """
    cont = continuous_rules(rules)
    matches = sel.match_rules(cont, feeds.parse_feed(batch), carry=CARRY)
    triples = matches.dropDuplicates(TRIPLE).join(
        cont.select("selection_id", "pipeline_name", "public", "webin"), "selection_id"
    )
    fresh = triples.join(processed.select("selection_id", "run_accession"), ["selection_id", "run_accession"], "left_anti")
    return fresh.select(*TRIPLE, "datahub", "study_accession", "pipeline_name", "public", "webin",
                        *[f"_feed_{c}" for c in CARRY])


CANDIDATE_SCHEMA = (
    "selection_id bigint, run_accession string, sample_accession string, datahub string, study_accession string, "
    "pipeline_name string, public string, webin string, "
    + ", ".join(f"_feed_{c} string" for c in FEED_COLUMNS)
    + ", _feed_fetched_at timestamp"
)


def opened_processes(triples: DataFrame) -> DataFrame:
    """Process rows for emitted triples, stamped with their export's fetch time.

    The id follows the selection pass: run, '-', time as ddMMyyyyHHmmss, 's',
    rule, 'n', ordinal of the sample within (rule, run) in this batch.
    """
    w = Window.partitionBy("selection_id", "run_accession").orderBy("sample_accession")
    stamped = triples.withColumn("process_report_start_time", F.col("_feed_fetched_at")).withColumn(
        "_ordinal", F.row_number().over(w)
    )
    return stamped.withColumn("process_id", sel.process_id_column(F.col("process_report_start_time"))).drop("_ordinal")


def _materialise_processed(spark: SparkSession, ledger: DataFrame, rules: DataFrame, work: str) -> DataFrame:
    path = f"{work}/processed-{uuid.uuid4().hex[:12]}"
    sel.processed_runs(ledger, rules).write.parquet(path)
    return spark.read.parquet(path)


def start_continuous_selection(
    spark: SparkSession,
    exports_dir: str,
    rules: DataFrame,
    ledger: DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start both streams over ``exports_dir``; state and output live under ``work_dir``.

    The runs already processed are read from the ledger once per start and
    saved, not recomputed for every batch.  Returns the two queries
    (candidates, emitted).  With ``available_now`` each runs until the files
    present have been processed; the emitted stream starts after the
    candidate stream has finished.  Under ``work_dir`` the emitted stream
    writes, per batch, ``emitted`` triples and the ``processes``,
    ``ledger_rows``, ``process_attrs`` and ``process_stages`` it opens.
    """
    work = work_dir.rstrip("/")
    processed = _materialise_processed(spark, ledger, rules, work)

    def candidates(batch: DataFrame, batch_id: int) -> None:
        write_once(new_triples(batch, rules, processed), f"{work}/candidates/batch={batch_id}")

    def open_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        write_once(opened_processes(batch), f"{work}/processes/{part}")
        procs = spark.read.parquet(f"{work}/processes/{part}")
        write_once(procs.select(*TRIPLE, "datahub"), f"{work}/emitted/{part}")
        write_once(selection_pass.ledger_rows(procs), f"{work}/ledger_rows/{part}")
        write_once(selection_pass.process_attributes(procs), f"{work}/process_attrs/{part}")
        write_once(seed_stages(procs, F.col("process_report_start_time")), f"{work}/process_stages/{part}")

    # The second stream needs the folder of its source to be there before the first batch is.
    write_once(spark.createDataFrame([], CANDIDATE_SCHEMA), f"{work}/candidates/batch=-1")
    exports = (
        spark.readStream.schema(TABLE_SCHEMAS["feed_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(exports_dir)
    )
    first = exports.writeStream.foreachBatch(candidates).option("checkpointLocation", f"{work}/checkpoints/candidates")
    first = first.trigger(availableNow=True) if available_now else first.trigger(processingTime="1 minute")
    q1 = first.start()
    if available_now:
        q1.awaitTermination()
    unique = (
        spark.readStream.schema(CANDIDATE_SCHEMA + ", batch bigint")
        .parquet(f"{work}/candidates")
        .dropDuplicates(TRIPLE)
        .drop("batch")
    )
    second = unique.writeStream.foreachBatch(open_batch).option("checkpointLocation", f"{work}/checkpoints/emitted")
    second = second.trigger(availableNow=True) if available_now else second.trigger(processingTime="1 minute")
    return [q1, second.start()]


def emitted_triples(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every triple the stream has emitted so far."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/emitted").select(*TRIPLE, "datahub")
