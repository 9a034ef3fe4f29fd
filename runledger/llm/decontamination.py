"""Benchmark decontamination with a distributed positional inverted index.

The training documents are indexed in segments: each task posts the positions
of every word of its own documents.  The stored index answers any set of test
items, in slices of bounded size.  A phrase is found by taking the positions of
its rarest term, moved to where the phrase would start, and intersecting them
with the list of the next rarest, and so on.  Neither texts nor postings are
shuffled, only the hits.
"""

from __future__ import annotations

import pickle
import sys
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers
from runledger.llm.sharing import shared_object
from runledger.session import saved, shared_dir

SEGMENT_WORDS = 1_000_000  # a segment is closed when its documents reach this length
SLICE_BYTES = 1 << 22  # of a long text split into words at once
CANDIDATES = 500_000  # intersected at once
GAP = 64  # positions left free between documents, so that no match spans two of them
POSITION = (1 << 32) - 1  # a posting holds the term in its upper half and the position in this one

# Bytes of words: digits, letters (lower-cased) and everything beyond ASCII; all others separate.
WORD_BYTES = bytes(b if chr(b).isdigit() or b >= 128 else b | 32 if chr(b).isalpha() else 32 for b in range(256))


def word_slices(text: bytes | None):
    """The words of ``text``, in lists for slices of bounded size."""
    marked = (text or b"").translate(WORD_BYTES)
    at = 0
    while at < len(marked):
        end = marked.find(b" ", at + SLICE_BYTES)
        end = len(marked) if end < 0 else end
        yield marked[at:end].split()
        at = end


class TestItems:
    """The test items as term numbers, with the start of every window of ``window`` words.

    An item with fewer words, but not none, is one window.
    """

    __test__ = False  # not a test case

    def __init__(self, rows, window: int):
        self.terms: dict[bytes, int] = {}
        self.names: list[str] = []
        words: list[int] = []
        starts: dict[int, list[tuple[int, int]]] = {}
        for name, text in rows:
            item = [self.terms.setdefault(w, len(self.terms)) for part in word_slices(text) for w in part]
            width = min(window, len(item))
            if width:
                first = len(words)
                starts.setdefault(width, []).extend((first + i, len(self.names)) for i in range(len(item) - width + 1))
                self.names.append(name)
                words += item
        self.words = np.array(words, np.int32)
        self.starts = {width: np.array(x, np.int64) for width, x in starts.items()}


def item_slices(rows, size: int):
    """``rows`` of (name, text) in lists of about ``size`` bytes of text; a single empty list if there are none."""
    part, length = [], 0
    for name, text in rows:
        if length >= size:
            yield part
            part, length = [], 0
        part.append((name, text))
        length += len(text or b"")
    yield part


def index_segments(batches, id_type: pa.DataType):
    """One row per segment: its documents and words, and the positions of each word in ascending order."""

    def segment(terms, ids, firsts, sizes, postings):
        found = np.concatenate([np.zeros(0, np.int64), *postings])
        found.sort()
        counts = np.bincount(found >> 32, minlength=len(terms)).astype(np.int32)
        row = [ids], [firsts], [sizes], [b" ".join(terms)], [counts.tobytes()], [found.astype(np.int32).tobytes()]
        kinds = pa.list_(id_type), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.large_binary(), pa.large_binary(), pa.large_binary()
        names = ["ids", "firsts", "sizes", "terms", "counts", "positions"]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, kinds)], names)

    def new_terms():
        terms = defaultdict()
        terms.default_factory = terms.__len__  # the next free number
        return terms

    terms, parts, length = new_terms(), ([], [], [], []), 0
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            size = 0
            for words in word_slices(text.as_py()):
                term = np.fromiter(map(terms.__getitem__, words), np.int64, len(words))
                parts[3].append((term << 32) + np.arange(length + size, length + size + len(words)))
                size += len(words)
            for part, value in zip(parts, (name, length, size)):
                part.append(value)
            length += size + GAP
            if length >= SEGMENT_WORDS:
                yield segment(terms, *parts)
                terms, parts, length = new_terms(), ([], [], [], []), 0
    if parts[0]:
        yield segment(terms, *parts)


def item_postings(terms: dict[bytes, int], row: dict) -> tuple[np.ndarray, np.ndarray]:
    """How often each of the test items' ``terms`` occurs in a segment, and their postings in ascending order."""
    counts, positions = np.frombuffer(row["counts"], np.int32), np.frombuffer(row["positions"], np.int32)
    number = np.fromiter(map(terms.get, row["terms"].split(), repeat(-1)), np.int64, len(counts))
    found = np.zeros(len(terms), np.int64)
    found[number[number >= 0]] = counts[number >= 0]
    term = np.repeat(number, counts)
    return found, np.sort((term[term >= 0] << 32) + positions[term >= 0])


def find_windows(items: TestItems, width: int, counts: np.ndarray, postings: np.ndarray, near: int = 0):
    """Places where the windows of ``width`` words occur: (item, position) arrays.

    With ``near``, the words may stand in any order, each at most ``near``
    words from the rarest one, whose position is returned.
    """
    ends = np.cumsum(counts, dtype=np.int64)
    windows = items.starts[width]
    seen = np.lib.stride_tricks.sliding_window_view(counts[items.words], width)[windows[:, 0]].min(axis=1)
    windows, seen = windows[seen > 0], seen[seen > 0]
    block = np.cumsum(seen, dtype=np.int64) // CANDIDATES
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for k in np.unique(block):
        first, item = windows[block == k].T
        terms = items.words[first[:, None] + np.arange(width)].astype(np.int64)
        rarest = np.argsort(counts[terms], axis=1, kind="stable")
        terms = np.take_along_axis(terms, rarest, axis=1)
        n = counts[terms[:, 0]]
        row = np.repeat(np.arange(len(n)), n)
        place = postings[np.repeat(ends[terms[:, 0]] - np.cumsum(n), n) + np.arange(len(row))] & POSITION
        if not near:
            place -= rarest[row, 0]
        for i in range(1, width):
            wanted = (terms[row, i] << 32) + place + (0 if near else rarest[row, i])
            after = np.searchsorted(postings, wanted)
            hit = postings[np.minimum(after, len(postings) - 1)] - wanted
            ok = (hit >= 0) & (hit <= near)
            if near:
                ok |= (after > 0) & (wanted - postings[after - 1] <= near)
            row, place = row[ok], place[ok]
        found.append((item[row], place))
    return tuple(np.concatenate(x) for x in zip(*found))


HITS = "segment bigint, at int, spans array<struct<start: bigint, end: bigint>>, items array<string>, near_items array<string>"


def search_segments(batches, shared, near: int):
    """The hits of each segment's documents, one row for each document that has any."""
    items: TestItems = pickle.loads(shared.value)
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            first, size = np.array(row["firsts"]), np.array(row["sizes"])
            counts, postings = item_postings(items.terms, row)
            edges = np.zeros(first[-1] + size[-1] + 2, np.int32)
            hits = defaultdict(lambda: ([], set(), set()))
            for width in items.starts:
                item, place = find_windows(items, width, counts, postings)
                np.add.at(edges, place, 1)
                np.add.at(edges, place + width, -1)
                close = find_windows(items, width, counts, postings, near)
                for kind, (item, place) in ((1, (item, place)), (2, close)):
                    pairs = np.stack([np.searchsorted(first, place, "right") - 1, item])
                    for doc, name in np.unique(pairs, axis=1).T.tolist():
                        hits[doc][kind].add(items.names[name])
            change = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False)).reshape(-1, 2)
            docs = np.searchsorted(first, change[:, 0], "right") - 1
            for doc, (start, end) in zip(docs.tolist(), (change - first[docs, None]).tolist()):
                hits[doc][0].append({"start": start, "end": end})
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            kinds = pa.int64(), pa.int32(), span, pa.list_(pa.string()), pa.list_(pa.string())
            columns = zip(*((row["segment"], doc, spans, list(exact), list(near_by)) for doc, (spans, exact, near_by) in hits.items()))
            if hits:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, kinds)], ["segment", "at", "spans", "items", "near_items"]
                )


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positional index of ``docs``, to be saved and searched for any test items with ``search_index``.

    One row per segment of about a million words, or one longer document.
    """
    ship_to_workers(sys.modules[__name__])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    id_type = pa.schema(texts.select("id").limit(0).toArrow().schema).field(0).type
    return texts.mapInArrow(
        lambda batches: index_segments(batches, id_type),
        f"ids array<{kind}>, firsts array<bigint>, sizes array<bigint>, terms binary, counts binary, positions binary",
    ).withColumn("segment", F.monotonically_increasing_id())


def united_spans(spans: DataFrame) -> DataFrame:
    """Per document (segment, at) the union of its word ranges, in order, and how many words they hold."""
    doc = ["segment", "at"]
    order = Window.partitionBy(*doc).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("opens", F.coalesce(reached < F.col("start"), F.lit(True)).cast("int"))
    united = apart.withColumn("span", F.sum("opens").over(order)).groupBy(*doc, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return united.groupBy(*doc).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def search_index(
    index: DataFrame, items: DataFrame, window: int = 10, near: int = 15,
    id_col: str = "doc_id", item_col: str = "item_id", item_text_col: str = "text", slice_bytes: int = 1 << 24,
) -> DataFrame:
    """The result of ``find_contamination`` from a saved index of the documents.

    The test items pass through the driver and the tasks in slices of about
    ``slice_bytes`` of text (or one longer item), so memory does not grow with
    their number; each slice reads the index once.
    """
    if near > GAP:
        raise ValueError(f"near must not exceed {GAP} words")
    ship_to_workers(sys.modules[__name__])
    spark, path, doc = index.sparkSession, shared_dir(index.sparkSession, "hits"), ["segment", "at"]
    rows = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.col(item_text_col).cast("binary"))
    for part in item_slices(rows.toLocalIterator(), slice_bytes):
        shared = shared_object(spark, TestItems(part, window))
        found = index.mapInArrow(lambda batches, shared=shared: search_segments(batches, shared, near), HITS)
        found.write.mode("append").parquet(path)
        shared.destroy()

    hits = spark.read.schema(HITS).parquet(path)
    spans = united_spans(hits.select(*doc, F.explode("spans").alias("span")).select(*doc, "span.*"))
    names = hits.groupBy(*doc).agg(
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items"))
    )
    docs = index.select("segment", F.posexplode(F.arrays_zip("ids", "sizes")).alias("at", "doc"))
    none = F.array().cast("array<string>")
    return docs.join(names.join(spans, doc, "left"), doc, "left").select(
        F.col("doc.ids").alias(id_col), F.col("doc.sizes").alias("n_words"), F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, near: int = 15,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_words, n_hit, spans, items, near_items.

    Words are runs of ASCII letters (in lower case), digits and characters
    beyond ASCII.  ``spans`` are the word ranges (end exclusive) that repeat
    ``window`` consecutive words of a test item, ``n_hit`` counts their words,
    and ``items`` names the test items as sorted strings.  ``near_items`` are
    those of which a window's words all stand within ``near`` words of its
    rarest one, in any order; it includes ``items`` with windows that short.

    NULL and empty texts have no words and no hits, on either side; an item
    without an id is called "".  Repeated rows are answered one by one.  Other
    columns are not read.  To search the same documents for several sets of
    test items, save ``index_documents`` and call ``search_index`` for each.
    """
    index = saved(index_documents(docs, id_col, text_col), "postings")
    return search_index(index, items, window, near, id_col, item_col, item_text_col)
