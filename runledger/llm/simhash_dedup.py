"""SimHash near-duplicates by covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint of its word shingles.  Two documents
are linked when their fingerprints differ in ``RADIUS`` bits at most.  Seven
structured masks cover all such pairs: whichever two bits differ, one mask
hides both, so the pair shares a bucket there.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers
from runledger.llm.columns import id_and
from runledger.llm.components import connected_components, join_hot
from runledger.session import saved

RADIUS = 2
SEED = 42
SLICE_BYTES = 1 << 22


def covering_masks() -> list[int]:
    """Masks of which, for any ``RADIUS`` bits, at least one keeps neither.

    Bits take turns in the non-zero vectors of RADIUS + 1 binary digits.  Mask v
    keeps the bits whose vector has an odd overlap with v; any RADIUS vectors
    have a common v with which both overlaps are even.
    """
    vectors = (1 << (RADIUS + 1)) - 1
    return [sum(1 << i for i in range(64) if (v & (i % vectors + 1)).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of ``text``: a bit is set if over half of the shingles' hashes set it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer words than a shingle are one shingle; without words the hash is 0.
    """
    text = (text or b"").lower()
    votes, total, at, words = np.zeros(64, np.int64), 0, 0, []
    while at < len(text):
        end = at + SLICE_BYTES
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        words = words[len(words) - shingle + 1 :] + text[at:end].split() if total else words + text[at:end].split()
        at = end
        n = len(words) - shingle + 1
        if n < 1 and at < len(text):
            continue
        if n < 1 and not total and words:
            hashes = [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
        else:
            hashes = [xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in zip(*(words[i:] for i in range(shingle)))]
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            votes += bits.sum(axis=0, dtype=np.uint32)
            total += len(hashes)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big")


def _fingerprints(batches, shingle: int):
    for batch in batches:
        prints = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])


def near_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the ids of ``prints`` (print, id; distinct prints) within the radius.

    A bucket with two fingerprints is a pair to compare.  Fuller buckets are
    not compared pair by pair: each fingerprint names itself and every print
    one hidden bit away, and those naming the same print are within two bits of
    each other.  At most 65 fingerprints can name one print.
    """
    masks = covering_masks()
    tables = prints.select(
        F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("kept")) for t, m in enumerate(masks)])).alias("b"),
        "print", "id",
    ).select("b.table", "b.kept", "print", "id")
    entry = F.struct("print", "id")
    buckets = saved(
        tables.groupBy("table", "kept").agg(F.count(F.lit(1)).alias("n"), F.min(entry).alias("x"), F.max(entry).alias("y")).filter("n > 1"),
        "simhash-buckets",
    )
    pairs = buckets.filter((F.col("n") == 2) & (F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= RADIUS)).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")
    )
    hidden = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64) if not m >> i & 1]) for m in masks])
    full = tables.join(buckets.filter("n > 2").select("table", "kept"), ["table", "kept"], "left_semi")
    named = full.select("id", "print", F.explode(hidden[F.col("table")]).alias("bit")).select(
        "id", F.col("print").bitwiseXOR(F.col("bit")).alias("named")
    )
    stars = named.groupBy("named").agg(F.collect_set("id").alias("ids")).filter(F.size("ids") > 1).select(
        F.array_min("ids").alias("a"), F.explode("ids").alias("b")
    )
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  NULL and empty texts have fingerprint 0 and are linked like any
    other.  Rows without an id belong to the component of their fingerprint,
    which is NULL if no row with that fingerprint has an id.  Other columns are
    not read.
    """
    ship_to_workers(sys.modules[__name__])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = saved(texts.mapInArrow(lambda batches: _fingerprints(batches, shingle), id_and(texts, "print bigint")), "simhash")
    prints = saved(rows.groupBy("print").agg(F.min("id").alias("id")), "simhash-prints")
    components = connected_components(near_pairs(prints.filter("id IS NOT NULL")))
    groups = prints.join(components, prints["id"] == components["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return join_hot(rows, groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
