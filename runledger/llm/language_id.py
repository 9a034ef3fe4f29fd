"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to split it into
pieces, computed by a forward pass; a text's is the product over its words.
"""

from __future__ import annotations

import pickle
import re
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.shipping import ship_to_workers
from runledger.llm.columns import id_and
from runledger.llm.sharing import shared_object
from runledger.llm.vocabulary import WORD_START, read_pieces

UNDETERMINED = "und"
SAMPLE_DOCS = 1000  # labelled documents per language to learn from
LONG = 64  # letters; longer words are scored one at a time
RESCALED = 32  # characters after which a long word's sums are brought back into range
SMOOTHING = 0.5
# Piece probabilities are scaled by this factor per character, alike in all
# languages, which keeps the sums of long words in range.
SCALE = 6.0

LETTERS = re.compile(r"[^\W\d_]+")
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the rolling hash


class Pieces:
    """Vocabulary pieces by a rolling hash of their characters, for matching many words at once."""

    def __init__(self, pieces: list[str]):
        found: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            h = 0
            for c in piece:
                h = (h + ord(c) + 1) * int(STEP) % (1 << 64)
                found.setdefault(h, -1)
            found[h] = number
        self.prefixes = np.array(sorted(found), np.uint64)
        self.numbers = np.array([found[h] for h in sorted(found)], np.int64)
        self.size = len(pieces)

    def arcs(self, chars: np.ndarray):
        """Every piece in each row of ``chars``: (start, end, rows, pieces); a character without a piece is piece ``size``."""
        length = chars.shape[1]
        for start in range(length):
            rows, h = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
            for end in range(start, length):
                h = (h + chars[rows, end] + np.uint64(1)) * STEP
                at = np.minimum(np.searchsorted(self.prefixes, h), len(self.prefixes) - 1)
                prefix = self.prefixes[at] == h
                number = np.where(prefix, self.numbers[at], -1)
                if end == start:
                    number = np.where(number < 0, self.size, number)
                known = number >= 0
                if known.any():
                    yield start, end + 1, rows[known], number[known]
                rows, h = rows[prefix], h[prefix]
                if not len(rows):
                    break


    def all_arcs(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The starts, ends and numbers of all pieces in one long word."""
        found, at, h, length = [], np.arange(len(chars)), np.zeros(len(chars), np.uint64), 0
        while len(at):
            h = (h + chars[at + length] + np.uint64(1)) * STEP
            place = np.minimum(np.searchsorted(self.prefixes, h), len(self.prefixes) - 1)
            prefix = self.prefixes[place] == h
            number = np.where(prefix, self.numbers[place], -1)
            if not length:
                number = np.where(number < 0, self.size, number)
            length += 1
            known = number >= 0
            found.append((at[known], at[known] + length, number[known]))
            on = prefix & (at + length < len(chars))
            at, h = at[on], h[on]
        return tuple(np.concatenate(x) for x in zip(*found))


def by_length(words: list[str]):
    """``words`` as (their places, matrix of code points with the word mark first), one for each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths):
        places = np.flatnonzero(lengths == n)
        text = "".join(WORD_START + words[i] for i in places)
        yield places, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, n + 1).astype(np.uint64)


def word_scores(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, summed over all segmentations."""
    scores = np.zeros((len(words), chances.shape[1]))
    for places, chars in by_length(words):
        if chars.shape[1] > LONG:
            scores[places] = [long_word_score(row, pieces, chances) for row in chars]
            continue
        forward = np.zeros((chars.shape[1] + 1, len(chars), chances.shape[1]))
        forward[0] = 1
        for start, end, rows, number in pieces.arcs(chars):
            forward[end, rows] += forward[start, rows] * chances[number]
        scores[places] = np.log(forward[-1])
    return scores


def long_word_score(chars: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """As ``word_scores``, for one word of any length, as written without spaces in some languages."""
    starts, ends, numbers = pieces.all_arcs(chars)
    reach, order = int((ends - starts).max()), np.argsort(ends, kind="stable")
    starts, ends, gains = starts[order], ends[order], chances[numbers[order]]
    bounds = np.searchsorted(ends, np.arange(1, len(chars) + 2))
    forward, scale = np.zeros((len(chars) + 1, chances.shape[1])), np.zeros(chances.shape[1])
    forward[0] = 1
    for end in range(1, len(chars) + 1):
        arcs = slice(bounds[end - 1], bounds[end])
        forward[end] = (forward[starts[arcs]] * gains[arcs]).sum(0)
        if end % RESCALED == 0:
            level = forward[end].copy()
            scale += np.log(level)
            forward[max(0, end - reach) : end + 1] /= level
    return np.log(forward[-1]) + scale


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; empty if ``text`` has no letter."""
    words = LETTERS.findall((text or "").lower())
    if not any(map(str.isalpha, words)) and not any(c.isalpha() for w in words for c in w):
        return []
    return words


def _piece_counts(batches, shared):
    pieces: Pieces = pickle.loads(shared.value)
    for batch in batches:
        langs, totals = batch.column(0).to_pylist(), {}
        for lang in set(langs):
            counted: dict[str, int] = {}
            for label, text in zip(langs, batch.column(1)):
                for w in words_of(text.as_py()) if label == lang else ():
                    counted[w] = counted.get(w, 0) + 1
            times, total = np.array(list(counted.values()), np.float64), np.zeros(pieces.size + 1)
            for places, chars in by_length(list(counted)):
                if chars.shape[1] > LONG:
                    for place, row in zip(places, chars):
                        np.add.at(total, pieces.all_arcs(row)[2], times[place])
                    continue
                for _, _, rows, number in pieces.arcs(chars):
                    np.add.at(total, number, times[places[rows]])
            totals[lang] = total
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "piece", "n"]
            )


class LanguageModel:
    """Piece probabilities per language."""

    def __init__(self, languages: list[str], chances: np.ndarray, pieces: Pieces):
        self.languages, self.chances, self.pieces = languages, chances, pieces


def learn_languages(
    labelled: DataFrame, vocabulary: str | None = None, sample_docs: int = SAMPLE_DOCS,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """A model of the languages in ``labelled``; rows without a language are left out.

    Learns from about ``sample_docs`` whole documents of each language, chosen
    by a hash of the id, or from all if there are fewer.  A piece counts as
    often as it occurs anywhere in their words.
    """
    ship_to_workers(sys.modules[__name__])
    names = [p.lower() for p in read_pieces(vocabulary)]
    lengths = np.array([len(p) for p in dict.fromkeys(names)] + [1])
    pieces = Pieces(list(dict.fromkeys(names)))
    shared = shared_object(labelled.sparkSession, pieces)
    rows = labelled.filter(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    shares = rows.groupBy("lang").agg((F.lit(sample_docs) / F.count(F.lit(1))).alias("share"))
    place = F.shiftrightunsigned(F.xxhash64("id", F.lit("sample")), 33) / F.lit(float(1 << 31))
    sample = rows.join(F.broadcast(shares), "lang").filter(place < F.col("share")).select("lang", "text")
    counts = sample.mapInArrow(lambda batches: _piece_counts(batches, shared), "lang string, piece bigint, n double")
    table = counts.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(table["lang"]))
    total = np.full((pieces.size + 1, len(languages)), SMOOTHING)
    total[table["piece"], [languages.index(x) for x in table["lang"]]] += table["n"]
    return LanguageModel(languages, total / total.sum(axis=0) * np.exp(SCALE * lengths)[:, None], pieces)


def _identify(batches, shared):
    model: LanguageModel = pickle.loads(shared.value)
    for batch in batches:
        numbers: dict[str, int] = {}  # each distinct word of the batch is scored once
        texts = []
        for text in batch.column(1):
            words = words_of(text.as_py())
            texts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32))
        scores = word_scores(list(numbers), model.pieces, model.chances) if model.languages else None
        found = []
        for text in texts:
            if scores is None or not len(text):
                found.append((UNDETERMINED, 0.0))
                continue
            total = scores[text].sum(axis=0)
            best = int(total.argmax())
            found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        columns = list(zip(*found)) or [(), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64())], ["id", "lang_pred", "score"]
        )


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``lang_pred`` and ``score``, the prediction's posterior probability.

    Whole texts are scored.  A NULL text, or one without any letter, is
    ``und`` with score 0, as is every text if the model knows no language.
    Ties go to the first language by name.  Other columns are not read.
    """
    ship_to_workers(sys.modules[__name__])
    shared = shared_object(docs.sparkSession, model)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = id_and(texts, "lang_pred string, score double")
    return texts.mapInArrow(lambda batches: _identify(batches, shared), schema).withColumnRenamed("id", id_col)
