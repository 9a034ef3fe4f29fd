"""Main text of web pages: blocks labelled by a recurrent network, kept in page order."""

from __future__ import annotations

import pickle
import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers
from runledger.llm import block_labeller, html_blocks
from runledger.llm.columns import id_and
from runledger.llm.sharing import shared_object


def _extract(batches, shared):
    labeller = pickle.loads(shared.value)
    for batch in batches:
        pages = [html_blocks.leaf_blocks(html.as_py()) for html in batch.column(1)]
        kept = [[b.text for b, main in zip(page, labels) if main] for page, labels in zip(pages, labeller.main_text(pages))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([" ".join(x) for x in kept], pa.string()), pa.array(map(len, pages), pa.int64()), pa.array(map(len, kept), pa.int64())],
            ["id", "text", "n_blocks", "n_kept"],
        )


def extract_text(
    pages: DataFrame, columns: tuple[str, ...] = ("page_id", "url"), html_col: str = "html",
    labeller: block_labeller.BlockLabeller | None = None,
) -> DataFrame:
    """One row per row of ``pages``: ``columns`` as they are, then text, n_blocks and n_kept.

    ``text`` joins the blocks that the labeller takes for main text by single
    spaces.  NULL or empty HTML, and a page without main text, give an empty
    text.  Unclosed or broken markup is read leniently.  Other columns are not
    read.  Without a ``labeller``, one is trained on the driver first (seconds).
    """
    for module in (html_blocks, block_labeller, sys.modules[__name__]):
        ship_to_workers(module)
    shared = shared_object(pages.sparkSession, labeller or block_labeller.trained_labeller())
    rows = pages.select(F.struct(*columns).alias("id"), F.col(html_col).alias("html"))
    found = rows.mapInArrow(
        lambda batches: _extract(batches, shared), id_and(rows, "text string, n_blocks bigint, n_kept bigint")
    )
    return found.select("id.*", "text", "n_blocks", "n_kept")
