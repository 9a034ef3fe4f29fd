"""Phrases whose words belong together, mined from stripes.

A stripe belongs to a prefix of up to three words and counts which word comes
next.  Tasks build stripes of their own texts, which are then merged entry by
entry.  The merged stripes give everything that scoring needs: an entry is the
count of a longer phrase, the sum of a stripe is the count of its prefix, and
its largest entry tells whether a longer phrase covers the prefix.

Most runs of words are too rare to be part of a phrase.  Earlier passes mark
the words, then pairs, then triples that may be frequent in a bitmap.  Next
words that can't be part of a frequent phrase share one entry of the stripe, so
sums stay exact.
"""

from __future__ import annotations

import sys
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers
from runledger.session import saved

LONGEST = 4  # words of a phrase
BITMAP_BITS = 32768  # bits of one bitmap of Spark's bitmap functions (4 KB)
BITS_PER_PHRASE = 16
MAX_BITMAPS = 65536  # 256 MB; with more frequent phrases, more rare ones get into the stripes
RANGE_BITS = 20  # of a cell's number within the range of cells that one task counts at once
BYTES_PER_CELL = 8  # of text; about as many counters as words
PARTS = 64  # of a language, ranked apart
BUFFER = 1 << 20  # words counted at once
VOCABULARY = 1 << 21  # different words held at once; three word numbers fit 63 bits

# Lower-cases A-Z, turns tabs into spaces and everything that ends a piece into full stops.
TEXT_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
SLICE_BYTES = 1 << 22  # of a long text split into words at once
END = b"."  # stands between pieces and texts, as no word is a full stop


def word_slices(text: bytes):
    """The words of ``text`` with ``END`` between its pieces and after it, in lists for slices of bounded size."""
    marked = text.translate(TEXT_BYTES).replace(END, b" . ")
    at = 0
    while at < len(marked):
        end = marked.find(b" ", at + SLICE_BYTES)
        end = len(marked) if end < 0 else end
        yield marked[at:end].split()
        at = end
    yield [END]


class Words(dict):
    """Numbers for words; ``END`` is 0."""

    def __init__(self):
        self.names: list[bytes] = []
        self[END]

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self.names)
        self.names.append(word)
        return len(self.names) - 1


def hashes(names: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))


def joined_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + (first >> np.uint64(29)))
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Buffer:
    """Words of one language on their way to being counted."""

    def __init__(self, before: list[bytes] = ()):
        self.words = Words()
        self.parts: list[np.ndarray] = []
        self.length = 0
        self.add(before)

    def add(self, found: list[bytes]) -> None:
        self.parts.append(np.fromiter(map(self.words.__getitem__, found), np.int64, len(found)))
        self.length += len(found)

    def is_full(self) -> bool:
        return self.length >= BUFFER or len(self.words) >= VOCABULARY // 2


def buffers(batches):
    """(language, words, numbers) for every ``BUFFER`` words or so of one language.

    The last ``LONGEST - 1`` numbers are only there to be looked at: they are counted with the next buffer.
    """
    pending: dict[str, Buffer] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            for found in word_slices((text.as_py() or "").encode()):
                full = pending.setdefault(lang, Buffer())
                full.add(found)
                if full.is_full():
                    numbers = np.concatenate(full.parts)
                    pending[lang] = Buffer([full.words.names[i] for i in numbers[1 - LONGEST :]])
                    yield lang, full.words, numbers
    for lang, rest in pending.items():
        rest.add([END] * (LONGEST - 1))
        yield lang, rest.words, np.concatenate(rest.parts)


def possible(lang: str, words: Words, numbers: np.ndarray, bitmaps: list) -> tuple[list[np.ndarray], np.ndarray]:
    """For one word, two words and so on: whether the words from each place on are marked in the bitmap of that length.

    The last item is for runs one word longer than the longest bitmap's, with
    both shorter runs marked; their hashes come with it.
    """
    word_hashes = (hashes(words.names) ^ np.uint64(xxhash.xxh64_intdigest(lang)))[numbers]
    h, may, found = word_hashes, numbers > 0, []
    for length, bitmap in enumerate(bitmaps, 1):
        bits = bitmap.value
        cells = h & np.uint64(len(bits) * 8 - 1)
        may = may & ((bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0)
        found.append(may)
        may = may[:-1] & may[1:]
        h = joined_hashes(h[:-1], word_hashes[length:])
    return [*found, may], h


def hit_cells(bitmaps: list, cells: int, min_count: int):
    """Task code: the cells that runs of words hit, up to ``min_count`` times each, one row for each range of cells.

    Within a range, the cells' lower two bytes come first and their third bytes after them, which compresses well.
    """

    def run(batches):
        for lang, words, numbers in buffers(batches):
            may, h = possible(lang, words, numbers, bitmaps)
            size = len(numbers) - LONGEST + 1
            hit, n = np.unique(h[:size][may[-1][:size]] & np.uint64(cells - 1), return_counts=True)
            hit = np.repeat(hit, np.minimum(n, min_count))
            ranges, starts = np.unique(hit >> np.uint64(RANGE_BITS), return_index=True)
            within = hit & np.uint64((1 << RANGE_BITS) - 1)
            low, high = within.astype(np.uint16), (within >> np.uint64(16)).astype(np.uint8)
            packed = [low[a:b].tobytes() + high[a:b].tobytes() for a, b in pairwise([*starts, len(hit)])]
            yield pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int64)), pa.array(packed, pa.binary())], ["range", "cells"])

    return run


def often_hit(min_count: int):
    """Task code: the cells with at least ``min_count`` hits, from rows sorted by range."""

    def run(batches):
        rows = ((r, part) for b in batches for r, part in zip(b.column("range").to_pylist(), b.column("cells").to_pylist()))
        for number, same in groupby(rows, key=lambda r: r[0]):
            hits = np.zeros(1 << RANGE_BITS, np.int64)
            for _, part in same:
                low = np.frombuffer(part, np.uint16, len(part) // 3)
                high = np.frombuffer(part, np.uint8, offset=2 * len(low))
                cells, n = np.unique(low + (high.astype(np.int64) << 16), return_counts=True)
                hits[cells] += n
            yield pa.RecordBatch.from_arrays([pa.array((number << RANGE_BITS) + np.flatnonzero(hits >= min_count))], ["cell"])

    return run


def frequent(texts: DataFrame, min_count: int, cells: int, bitmaps: list):
    """A broadcast bitmap of the runs of words, one longer than those of the last of ``bitmaps``, that may occur ``min_count`` times."""
    hits = texts.mapInArrow(hit_cells(bitmaps, cells, min_count), "range long, cells binary")
    often = saved(
        hits.repartition("range").sortWithinPartitions("range").mapInArrow(often_hit(min_count), "cell long"), "frequent-phrases"
    )
    size = min(MAX_BITMAPS, 1 << (often.count() * BITS_PER_PHRASE // BITMAP_BITS).bit_length(), cells // BITMAP_BITS)
    cell = F.col("cell").bitwiseAND(F.lit(size * BITMAP_BITS - 1))
    rows = often.groupBy(F.shiftright(cell, 15).alias("bitmap")).agg(F.bitmap_construct_agg(cell.bitwiseAND(F.lit(BITMAP_BITS - 1))).alias("bits"))
    bits = np.zeros((size, BITMAP_BITS // 8), np.uint8)
    for r in rows.toLocalIterator():
        bits[r["bitmap"]] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def _tally(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First places and counts of the different rows of ``columns``, sorted by column."""
    key = columns[0]
    for i, column in enumerate(columns[1:], 1):
        if i == 3:  # a fourth number doesn't fit, so the first three are numbered anew
            key = np.unique(key, return_inverse=True)[1]
        key = key * VOCABULARY + column
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return first, n


STRIPE = "lang string, length int, prefix string, next array<struct<word:string,n:bigint>>"


def build_stripes(bitmaps: list):
    """Task code: stripes in which every place in a text counts once, with the longest prefix that may be frequent.

    '' stands for all next words with which the phrase can't be frequent.
    """

    def run(batches):
        for lang, words, numbers in buffers(batches):
            marked, _ = possible(lang, words, numbers, bitmaps)
            size = len(numbers) - LONGEST + 1
            names = np.array([w.decode() for w in words.names], object)
            names[0] = ""
            # The empty prefix counts all words.
            yield _stripes(lang, 0, np.array([""], object), [0], np.array([""], object), np.array([np.count_nonzero(numbers[:size])]))
            for length in range(1, LONGEST):
                goes_on = marked[length][:size]
                here = marked[length - 1][:size]
                places = np.flatnonzero(here if length == LONGEST - 1 else here & ~goes_on)
                if len(places):
                    following = np.where(goes_on[places], numbers[places + length], 0)
                    columns = [numbers[places + i] for i in range(length)] + [following]
                    first, n = _tally(columns)
                    cells = [c[first] for c in columns]
                    starts = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in cells[:-1]], axis=0)])
                    prefix = names[cells[0][starts]]
                    for c in cells[1:-1]:
                        prefix = prefix + " " + names[c[starts]]
                    yield _stripes(lang, length, prefix, starts, names[cells[-1]], n)

    return run


def _stripes(lang, length, prefix, starts, following, n) -> pa.RecordBatch:
    entries = pa.StructArray.from_arrays([pa.array(following, pa.string()), pa.array(n, pa.int64())], ["word", "n"])
    stripes = pa.ListArray.from_arrays(pa.array([*starts, len(n)], pa.int32()), entries)
    columns = [pa.array([lang] * len(prefix)), pa.array([length] * len(prefix), pa.int32()), pa.array(prefix, pa.string()), stripes]
    return pa.RecordBatch.from_arrays(columns, ["lang", "length", "prefix", "next"])


def merged_stripes(stripes: DataFrame) -> DataFrame:
    """All stripes with their full counts, one row per entry: ``lang``, ``prefix``, ``word``, ``n``.

    Merged entry by entry rather than whole, as the stripe of a very common
    word may not fit one task.  What a stripe adds up to is the entry of its
    last word in the stripe of the words before.
    """
    merged = saved(
        stripes.select("lang", "length", "prefix", F.inline("next")).groupBy("lang", "length", "prefix", "word").agg(F.sum("n").alias("n")),
        "merged-stripes",
    )
    entries = ["lang", "prefix", "word", "n"]
    levels = [merged.filter(F.col("length") == LONGEST - 1).select(entries)]
    for length in range(LONGEST - 2, 0, -1):
        longer = levels[-1].groupBy("lang", "prefix").agg(F.sum("n").alias("n")).select(
            "lang", F.substring_index("prefix", " ", length).alias("prefix"), F.substring_index("prefix", " ", -1).alias("word"), "n"
        )
        levels.append(merged.filter(F.col("length") == length).select(entries).unionByName(longer))
    return saved(reduce(DataFrame.unionByName, levels, merged.filter("length = 0").select(entries)), "phrase-stripes")


def _score(a: str, left: str, right: str) -> Column:
    """Whole-number score of a cut; decimals keep products beyond 64 bits exact."""
    return F.expr(f"(2000000 * CAST({a} AS DECIMAL(19, 0))) DIV (CAST({left} AS DECIMAL(19, 0)) + {right})")


def mine_phrases(
    docs: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has two to four words, stays within a piece of text between
    punctuation marks or line ends, and occurs ``a`` times, at least
    ``min_count``.  Cutting it in two gives parts that occur ``l`` and ``r``
    times and the score floor(2000000 a / (l + r)); the cut with the lowest
    score counts, of equals the first.  ``n`` is the number of words of the
    language.  A phrase goes if a longer one that contains it occurs at least
    ``covered_percent`` as often.  Ties in the score go by ``a``, then by the
    phrase's bytes.

    Rows without a language form the language ``und``.  NULL and empty texts
    have no words; repeated rows count as often as they occur.  Without any
    frequent phrase the result is empty.  Other columns are not read.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = max(BITMAP_BITS * 2, 1 << (size // BYTES_PER_CELL).bit_length())
    bitmaps = []
    for _ in range(1, LONGEST):
        bitmaps.append(frequent(texts, min_count, cells, bitmaps[:]))
    stripes = texts.mapInArrow(build_stripes(bitmaps), STRIPE)
    entries = merged_stripes(stripes)
    totals = saved(
        entries.groupBy("lang", "prefix")
        .agg(F.sum("n").alias("n"), F.max(F.when(F.col("word") != "", F.col("n"))).alias("longer"))
        .filter((F.col("n") >= min_count) | (F.col("prefix") == "")),
        "phrase-prefixes",
    )
    words = F.split("phrase", " ")
    phrases = entries.filter((F.col("prefix") != "") & (F.col("word") != "") & (F.col("n") >= min_count)).select(
        "lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), F.col("n").alias("a")
    )

    # Only phrases one word longer need a look: any longer one that contains the phrase occurs no more often than one of them.
    by_end = phrases.select("lang", F.concat_ws(" ", F.slice(words, 2, LONGEST)).alias("phrase"), F.col("a").alias("longer"))
    by_start = totals.select("lang", F.col("prefix").alias("phrase"), "longer").filter(F.col("longer") >= min_count)
    longer = by_end.unionByName(by_start).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.lit(100).cast("decimal(5,0)") * F.col("longer") < F.lit(covered_percent).cast("decimal(5,0)") * F.col("a"))
    )

    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")
    cuts = kept.select("lang", "phrase", "a", cut).select(
        "lang", "phrase", "a", "k",
        F.concat_ws(" ", F.slice(words, F.lit(1), F.col("k"))).alias("start"),
        F.concat_ws(" ", F.slice(words, F.col("k") + 1, F.lit(LONGEST))).alias("rest"),
    )
    for part, count in (("start", "l"), ("rest", "r")):
        cuts = cuts.join(totals.select("lang", F.col("prefix").alias(part), F.col("n").alias(count)), ["lang", part])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))
    return _best(scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), top).join(
        F.broadcast(totals.filter("prefix = ''").select("lang", "n")), "lang"  # one row per language
    ).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each language, found in parts of each language first, so that no task sorts all of a large one."""
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    in_part = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))
    in_language = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    scored = scored.withColumn("part", part).withColumn("rank", in_part).filter(F.col("rank") <= top)
    return scored.withColumn("rank", in_language.cast("long")).filter(F.col("rank") <= top)


ship_to_workers(sys.modules[__name__])
